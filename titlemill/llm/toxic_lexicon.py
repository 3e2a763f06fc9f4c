"""A weighted lexicon of toxic words and stems, learned from labelled texts in any language.

To prevent target leakage, a text's training features must not depend on its own label. The lexicon
therefore has one out-of-fold view per fold, plus a final view fitted on all folds for inference.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from titlemill.functions.matrices import to_matrix, to_vectors
from titlemill.llm.chunks import EncodedWords, chunk_slices

N_FOLDS = 5
FULL_VIEW = N_FOLDS
# Word prefixes of these lengths are also entries, so inflected forms share their counts.
STEM_LENGTHS = (4, 5, 6, 7)
MIN_WEIGHT = 0.15
PUNCTUATION = punctuation + "¡¿«»‘’“”„…–—。、！？"

# Counting takes several times the memory of scoring, so it works on smaller chunks.
_COUNT_BATCH_BYTES = 2 << 20
# Z-score for the Wilson lower bound on an entry's observed toxic rate.
_WILSON_Z = 2.5
# Maps leetspeak digits and symbols back to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_OBFUSCATION_PATTERN = rf"^\pL+(?:[013457@$!*#]+\pL+)+$|^(?:\pL[.*_-]){{2,}}\pL$|{_REPEATED_LETTER_PATTERN}"
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(N_FOLDS) for label in ("clean", "toxic")
]


def _deobfuscate(word: str) -> str:
    letters = re.sub(r"[\W_]", "", word.translate(_LEETSPEAK_TABLE))
    return re.sub(r"(.)\1{2,}", r"\1", letters)


def normalise_terms(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase, trim punctuation and deobfuscate words. Return the terms and an obfuscation mask.

    Handles obfuscations such as ``id1ot``, ``i.d.i.o.t`` and ``idiooot``.
    """
    terms = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(terms, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        map(_deobfuscate, terms.filter(is_obfuscated).to_pylist()), terms.type
    )
    return pc.replace_with_mask(terms, is_obfuscated, deobfuscated), is_obfuscated


def _expand_with_stems(terms: pa.Array) -> list[pa.Array]:
    """Return space-terminated terms and their stems. A trailing space marks a whole-word entry."""
    full_terms = pc.binary_join_element_wise(terms.cast(pa.string()), "", " ")
    return [
        full_terms,
        *(pc.utf8_slice_codeunits(full_terms, 0, length) for length in STEM_LENGTHS),
    ]


@dataclass(frozen=True)
class Lexicon:
    """Lexicon entries with per-view weights, from 0 (no evidence) to 1 (certainly toxic)."""

    entries: pa.Array
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with ``entry`` and ``weights`` columns."""
        table = pa.table({"entry": self.entries, "weights": to_vectors(self.weights)})
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        """Read a lexicon written by ``save``."""
        table = spark.read.parquet(path).toArrow()
        weights = to_matrix(table["weights"], np.float32).reshape(-1, FULL_VIEW + 1)
        return cls(table["entry"].combine_chunks(), weights)

    def weigh(
        self, terms: pa.Array, codes: np.ndarray, views: np.ndarray
    ) -> np.ndarray:
        """Return the maximum matching entry weight for each term occurrence in the given view."""
        term_weights = np.zeros((len(terms), FULL_VIEW + 1), np.float32)
        for entries in _expand_with_stems(terms):
            indices = pc.index_in(entries, self.entries).fill_null(-1).to_numpy()
            matched = np.flatnonzero(indices >= 0)
            term_weights[matched] = np.maximum(
                term_weights[matched], self.weights[indices[matched]]
            )
        return term_weights[codes, views]


def _count_document_frequencies(
    texts: pa.Array, group_ids: np.ndarray
) -> pa.RecordBatch:
    """Count the texts that contain each entry, grouped by fold and label."""
    words = EncodedWords.split(texts)
    terms = normalise_terms(words.distinct)[0].dictionary_encode()
    entries = pa.concat_arrays(_expand_with_stems(terms.dictionary)).dictionary_encode()
    term_entries = entries.indices.to_numpy().reshape(
        len(STEM_LENGTHS) + 1, len(terms.dictionary)
    )

    def deduplicate_per_text(
        ids: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(ids.astype(np.int64) * len(texts) + text_ids, axis=None)
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))

    codes, text_ids = deduplicate_per_text(
        terms.indices.to_numpy()[words.codes], words.owners()
    )
    codes, text_ids = deduplicate_per_text(term_entries[:, codes], text_ids)
    n_entries = len(entries.dictionary)
    counts = np.bincount(
        group_ids[text_ids] * n_entries + codes,
        minlength=len(_COUNT_COLUMNS) * n_entries,
    )
    columns = [
        entries.dictionary,
        *counts.reshape(len(_COUNT_COLUMNS), n_entries).astype(np.int32),
    ]
    return pa.record_batch(columns, ["entry", *_COUNT_COLUMNS])


def _entry_weight(view: int, base_rate: float) -> Column:
    """Weight an entry by how far the Wilson lower bound on its toxic rate exceeds ``base_rate``."""
    folds = [fold for fold in range(N_FOLDS) if fold != view]
    toxic = sum(col(f"toxic_{fold}") for fold in folds)
    clean = sum(col(f"clean_{fold}") for fold in folds)
    spread = sqrt(
        zeroifnull(try_divide(toxic * clean, toxic + clean)) + _WILSON_Z**2 / 4
    )
    lower_bound = (toxic + _WILSON_Z**2 / 2 - _WILSON_Z * spread) / (
        toxic + clean + _WILSON_Z**2
    )
    weight = (lower_bound - base_rate) / (1 - base_rate)
    return when(weight >= MIN_WEIGHT, weight).otherwise(0.0)


def learn_lexicon(
    examples: DataFrame, base_rate: float, known_terms: Iterable[str] = ()
) -> Lexicon:
    """Learn the entries that reach ``MIN_WEIGHT`` from texts with a ``fold`` and a ``label``.

    ``known_terms`` are added with a weight of 1.
    """

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, group_ids in (batch.columns for batch in batches):
            for chunk in chunk_slices(texts, _COUNT_BATCH_BYTES):
                yield _count_document_frequencies(
                    texts[chunk], group_ids[chunk].to_numpy().astype(np.int64)
                )

    schema = ", ".join(["entry string", *(f"{name} int" for name in _COUNT_COLUMNS)])
    counts = examples.select("text", 2 * col("fold") + col("label")).mapInArrow(
        count_entries, schema
    )
    counts = counts.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    weights = array(*(_entry_weight(view, base_rate) for view in range(FULL_VIEW + 1)))
    learned = (
        counts.select("entry", weights.alias("weights"))
        .filter(array_max("weights") > 0)
        .toArrow()
        .sort_by("entry")
    )
    known = _expand_with_stems(normalise_terms(pa.array(known_terms, pa.string()))[0])[
        0
    ].unique()
    learned = learned.filter(pc.invert(pc.is_in(learned["entry"], known)))
    matrix = to_matrix(learned["weights"], np.float32).reshape(-1, FULL_VIEW + 1)
    return Lexicon(
        pa.concat_arrays([learned["entry"].combine_chunks().cast(pa.string()), known]),
        np.vstack([matrix, np.ones((len(known), FULL_VIEW + 1), np.float32)]),
    )
