"""Contextual embeddings from a pretrained transformer exported to ONNX."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from titlemill.operators.encoders import UNKNOWN_TOKEN, EncodedBatch, Encoder
from titlemill.runtime import SizeLimitError
from titlemill.sources import files

MODEL_FILES = ("model.onnx", "tokenizer.json")
MAX_FILE_BYTES = 1 << 30
WINDOW_TOKENS = 512


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The transformer needs the file {path}.")
    file_df = spark.read.format("binaryFile").load(path)
    row = file_df.filter(col("length") <= MAX_FILE_BYTES).select("content").first()
    if row is None:
        raise SizeLimitError(
            f"{path} is empty or larger than {MAX_FILE_BYTES:,} bytes."
        )
    return bytes(row.content)


class TransformerEncoder(Encoder):
    """Encode text by mean-pooling a transformer's last hidden state, excluding padding.

    ``model_dir`` must contain ``tokenizer.json`` and ``model.onnx``, whose first output is the last
    hidden state. Texts longer than ``window`` tokens are split into multiple windows rather than
    truncated. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
    """

    def __init__(
        self, spark: SparkSession, model_dir: str, window: int = WINDOW_TOKENS
    ) -> None:
        contents = [
            _read_model_file(spark, f"{model_dir}/{name}") for name in MODEL_FILES
        ]
        self.name = str(model_dir).rstrip("/").rpartition("/")[2]
        self.digest = "-".join(
            hashlib.sha256(content).hexdigest() for content in contents
        )
        self._files = spark.sparkContext.broadcast(contents)
        self._window = window

    def load(self) -> Callable[[list[str]], EncodedBatch]:
        import onnxruntime
        from tokenizers import Tokenizer

        model_bytes, tokenizer_bytes = self._files.value
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            model_bytes, options, ["CPUExecutionProvider"]
        )
        input_names = [model_input.name for model_input in model.get_inputs()]
        tokenizer = Tokenizer.from_str(tokenizer_bytes.decode())
        tokenizer.no_padding()
        tokenizer.enable_truncation(self._window)
        unknown_id = tokenizer.token_to_id(UNKNOWN_TOKEN)

        def sum_hidden_states(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            input_ids = np.zeros(mask.shape, np.int64)
            input_ids[mask] = [token for window in windows for token in window]
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(input_ids),
            }
            hidden_states = model.run(
                None, {name: inputs[name] for name in input_names}
            )[0]
            return np.where(mask[:, :, None], hidden_states, 0).sum(
                axis=1, dtype=np.float64
            )

        def encode_batch(texts: list[str]) -> EncodedBatch:
            windows, offsets = [], []
            for encoding in map(tokenizer.encode, texts):
                offsets.append(len(windows))
                windows += [window.ids for window in (encoding, *encoding.overflowing)]
            batch_size = len(texts)
            window_sums = [
                sum_hidden_states(windows[i : i + batch_size])
                for i in range(0, len(windows), batch_size)
            ]
            n_tokens = np.add.reduceat([len(window) for window in windows], offsets)
            n_unknown = np.add.reduceat(
                [window.count(unknown_id) for window in windows], offsets
            )
            text_sums = np.add.reduceat(np.concatenate(window_sums), offsets)
            return EncodedBatch(
                n_tokens, n_unknown, text_sums / np.maximum(n_tokens, 1)[:, None]
            )

        return encode_batch
