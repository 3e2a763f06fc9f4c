"""Format-preserving pseudonymisation of personally identifiable information (PII).

Card, bank account, social security and phone numbers, IPv4 and email addresses, and dates are
validated and then replaced using a keyed permutation. For a given key, a value maps to the same
pseudonym across documents and runs, so records stay linkable without a lookup table or a shuffle.
Anyone with the key can restore the original values.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length, zeroifnull

from titlemill.llm.chunks import chunked_udf
from titlemill.llm.feistel import FeistelCipher
from titlemill.llm.pii_formats import PII_CANDIDATE_PATTERN, PSEUDONYMISERS, Permutation

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymise_text(text: str, permute: Permutation) -> tuple[str, list[Span]]:
    """Return the pseudonymised text and each pseudonym's (kind, start, end) in code points."""
    parts, spans = [], []
    input_pos = output_pos = search_pos = 0
    while match := PII_CANDIDATE_PATTERN.search(text, search_pos):
        start = match.start()
        search_pos = start + 1
        while match and not (
            pseudonym := PSEUDONYMISERS[match.lastgroup](match[0], permute)
        ):
            # A match on a space-separated value may include the next word, so retry without it.
            match = PII_CANDIDATE_PATTERN.match(
                text, start, start + max(match[0].rfind(" "), 0)
            )
        if match:
            parts += text[input_pos:start], pseudonym
            output_pos += start - input_pos + len(pseudonym)
            spans.append((match.lastgroup, output_pos - len(pseudonym), output_pos))
            input_pos = search_pos = match.end()
    return "".join(parts) + text[input_pos:], spans


def restore_text(text: str, spans: list[Span], inverse_permute: Permutation) -> str:
    """Reverse ``pseudonymise_text`` and return the original text."""
    parts, input_pos = [], 0
    for kind, start, end in spans:
        parts += text[input_pos:start], PSEUDONYMISERS[kind](
            text[start:end], inverse_permute
        )
        input_pos = end
    return "".join(parts) + text[input_pos:]


def pseudonymise_column(text: Column, key: str | bytes) -> Column:
    """Return a struct of the pseudonymised ``text`` and its ``spans`` (kind, start, end).

    Text outside the spans is unchanged, including numbers that fail their checksum and invalid
    dates. Null text stays null and has no spans.
    """
    permute = FeistelCipher(key).shift

    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        results = [
            pseudonymise_text(text, permute)
            for text in texts.filter(may_contain_pii).to_pylist()
        ]
        pseudonymised = pa.array([text for text, _ in results], texts.type)
        texts = pc.replace_with_mask(texts, may_contain_pii, pseudonymised)
        candidate_mask = may_contain_pii.to_numpy(zero_copy_only=False)
        spans = pa.array([[], *(spans for _, spans in results)], _SPANS_TYPE)
        spans = spans.take(np.where(candidate_mask, np.cumsum(candidate_mask), 0))
        return pa.StructArray.from_arrays([texts, spans], ["text", "spans"])

    return chunked_udf(pseudonymise_batch, _RESULT_SCHEMA)(text)


def restore_column(text: Column, spans: Column, key: str | bytes) -> Column:
    """Restore the original text from the ``text`` and ``spans`` of ``pseudonymise_column``.

    A wrong key yields different pseudonyms instead of the original values.
    """
    inverse_permute = partial(FeistelCipher(key).shift, by=-1)

    @arrow_udf("string")
    def restore(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        restored = (
            text
            and restore_text(
                text, [tuple(span.values()) for span in spans], inverse_permute
            )
            for text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
        )
        return pa.array(restored, texts.type)

    return restore(text, spans)


def pseudonymise(
    docs: DataFrame,
    key: str | bytes,
    *,
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """Pseudonymise ``text_col``, keeping all rows and columns. Null or PII-free text is unchanged.

    Replacing a date can change the text length, so ``length_col`` is adjusted if present. Rows are
    processed independently, so duplicates are preserved and empty input yields empty output.
    """
    text = pseudonymise_column(docs[text_col], key)["text"]
    updated_columns = {text_col: text}
    if length_col in docs.columns:
        length_delta = zeroifnull(length(text) - length(docs[text_col]))
        updated_columns[length_col] = docs[length_col] + length_delta
    return docs.withColumns(updated_columns)
