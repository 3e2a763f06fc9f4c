"""A single-layer attention model with synthetic weights, packaged as an ONNX export for tests."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
_FLOAT, _INT64 = 1, 7


def _encode_varint(value):
    low_bits, high_bits = value & 0x7F, value >> 7
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_message(*fields):
    """Encode ``(field_number, value)`` pairs as protobuf. Values are ints, strings or messages."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_initializer(name, array):
    data_type = _INT64 if array.dtype == np.int64 else _FLOAT
    dims = ((1, size) for size in array.shape)
    return 5, _encode_message(*dims, (2, data_type), (8, name), (9, array.tobytes()))


def _encode_node(op_type, inputs, output, *attribute_fields):
    attributes = [(5, _encode_message(*attribute_fields))] if attribute_fields else []
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attributes
    )


def _encode_value_info(field_number, name, elem_type):
    return field_number, _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
    )


def _encode_graph(embedding_table):
    return _encode_message(
        _encode_node("Gather", ["table", "input_ids"], "tokens"),
        _encode_node(
            "Transpose",
            ["tokens"],
            "keys",
            (1, "perm"),
            (8, 0),
            (8, 2),
            (8, 1),
            (20, 7),
        ),
        _encode_node("MatMul", ["tokens", "keys"], "affinity"),
        _encode_node("Gather", ["penalties", "attention_mask"], "penalty"),
        _encode_node("Unsqueeze", ["penalty", "axis"], "penalty_rows"),
        _encode_node("Add", ["affinity", "penalty_rows"], "masked"),
        _encode_node("Softmax", ["masked"], "attention"),
        _encode_node("MatMul", ["attention", "tokens"], "context"),
        _encode_node("Add", ["tokens", "context"], "last_hidden_state"),
        (2, "attention"),
        _encode_initializer("table", embedding_table),
        _encode_initializer("penalties", np.array([-1e9, 0], np.float32)),
        _encode_initializer("axis", np.array([1])),
        _encode_value_info(11, "input_ids", _INT64),
        _encode_value_info(11, "attention_mask", _INT64),
        _encode_value_info(12, "last_hidden_state", _FLOAT),
    )


def build_model_files(vectors, dimension):
    """Return the model file contents keyed by file name. Special tokens default to zero vectors."""
    vectors = dict.fromkeys(SPECIAL_TOKENS, np.zeros(dimension)) | vectors
    embedding_table = np.array(list(vectors.values()), np.float32)
    tokenizer = Tokenizer(
        models.WordLevel({token: i for i, token in enumerate(vectors)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    return {
        "model.onnx": _encode_message(
            (1, 8), (7, _encode_graph(embedding_table)), (8, _encode_message((2, 17)))
        ),
        "tokenizer.json": tokenizer.to_str().encode(),
    }


def write_model(model_dir, words, dimension=8):
    """Write a model with random token vectors and return the vectors."""
    rng = np.random.default_rng(0)
    vectors = {
        token: rng.normal(0, 0.5, dimension) for token in [*SPECIAL_TOKENS, *words]
    }
    for name, content in build_model_files(vectors, dimension).items():
        (Path(model_dir) / name).write_bytes(content)
    return vectors


def reference_last_hidden_state(vectors, words, window):
    """Compute the expected model output in NumPy, processing the text one window at a time."""
    hidden_states = []
    for start in range(0, len(words) or 1, window - 2):
        tokens = ["[CLS]", *words[start : start + window - 2], "[SEP]"]
        embeddings = np.array(
            [vectors.get(token, vectors["[UNK]"]) for token in tokens]
        )
        attention = np.exp(embeddings @ embeddings.T)
        hidden_states.append(
            embeddings + attention / attention.sum(axis=1, keepdims=True) @ embeddings
        )
    return np.vstack(hidden_states)
