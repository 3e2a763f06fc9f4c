"""Dense text features for toxicity classification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from titlemill.functions.matrices import to_vectors
from titlemill.llm.chunks import (
    EncodedWords,
    chunk_slices,
    lengths_to_offsets,
    segment_sums,
)
from titlemill.llm.toxic_lexicon import PUNCTUATION, Lexicon, normalise_terms

# Minimum lexicon weight for each hit grade.
GRADE_THRESHOLDS = {"weak": 0.2, "likely": 0.45, "strong": 0.7}
# Density is the maximum over sliding windows of this size, so long texts do not dilute toxic hits.
WINDOW_WORDS = 200
# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    tu toi te ton ta tes vous votre vos
    du dich dir dein deine deinen deiner euch euer eure
    tú ti tus usted ustedes vosotros vosotras
    """.split()
FEATURES = (
    *(
        f"{grade}_{metric}"
        for grade in GRADE_THRESHOLDS
        for metric in ("density", "hits")
    ),
    "heaviest_word",
    "second_heaviest_word",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)


def _pronoun_proximity(
    hits: np.ndarray, pronouns: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance, in words, to the nearest pronoun in the same text."""
    proximity = np.zeros(len(hits))
    if len(pronouns):
        next_idx = pronouns.searchsorted(hits)
        for neighbour_idx in (next_idx - 1, next_idx):
            pronoun = pronouns[neighbour_idx.clip(0, len(pronouns) - 1)]
            same_text = text_ids[pronoun] == text_ids[hits]
            proximity = np.maximum(
                proximity, same_text / np.maximum(abs(pronoun - hits), 1)
            )
    return proximity


def feature_matrix(texts: pa.Array, views: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using all words. Texts with no words get zeros."""
    words = EncodedWords.split(texts)
    text_ids = words.owners()
    n_words = np.maximum(words.lengths, 1)
    terms, is_obfuscated = normalise_terms(words.distinct)
    is_obfuscated = np.asarray(is_obfuscated)
    is_pronoun = np.asarray(
        pc.is_in(terms, pa.array(SECOND_PERSON_PRONOUNS, terms.type))
    )
    weights = lexicon.weigh(terms, words.codes, views[text_ids])
    hits = np.flatnonzero(weights)
    weights = weights[hits]
    hit_text_ids = text_ids[hits]
    hit_codes = words.codes[hits]

    def rate(per_word: pa.Array | np.ndarray) -> np.ndarray:
        return (
            segment_sums(np.asarray(per_word, np.int32)[words.codes], words.offsets)
            / n_words
        )

    def sum_by_text(per_hit: np.ndarray) -> np.ndarray:
        return np.bincount(hit_text_ids, per_hit, len(texts))

    def max_by_text(per_hit: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, hit_text_ids, per_hit)
        return maxima

    top_weight = max_by_text(weights)
    top_code = max_by_text(hit_codes * (weights == top_weight[hit_text_ids]))
    pronouns = np.flatnonzero(is_pronoun[words.codes])
    n_letters = np.asarray(pc.utf8_length(pc.utf8_trim(words.distinct, PUNCTUATION)))
    columns = {
        "heaviest_word": top_weight,
        "second_heaviest_word": max_by_text(
            weights * (hit_codes != top_code[hit_text_ids])
        ),
        "second_person_rate": rate(is_pronoun),
        "second_person_proximity": max_by_text(
            weights * _pronoun_proximity(hits, pronouns, text_ids)
        ),
        "capitals_rate": rate(
            np.asarray(pc.utf8_is_upper(words.distinct)) & (n_letters > 1)
        ),
        "punctuation_rate": rate(
            np.asarray(pc.utf8_length(words.distinct)) - n_letters
        ),
        "exclamation_rate": rate(pc.count_substring(words.distinct, "!")),
        "obfuscation_rate": rate(is_obfuscated),
        "obfuscated_hits": sum_by_text(weights * is_obfuscated[hit_codes]),
    }
    text_ends = words.offsets[hit_text_ids + 1]
    window_ends = hits.searchsorted(np.minimum(hits + WINDOW_WORDS, text_ends))
    for grade, threshold in GRADE_THRESHOLDS.items():
        cumulative_hits = lengths_to_offsets(weights >= threshold)
        window_hits = cumulative_hits[window_ends] - cumulative_hits[:-1]
        columns[f"{grade}_hits"] = sum_by_text(weights >= threshold)
        columns[f"{grade}_density"] = max_by_text(window_hits) / np.minimum(
            n_words, WINDOW_WORDS
        )
    return np.column_stack([columns[name] for name in FEATURES])


def toxicity_features(text: Column, view: Column, lexicon: Lexicon) -> Column:
    """Return the ``FEATURES`` of a text as an array column, using the given lexicon view."""

    @arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, views in batches:
            for chunk in chunk_slices(texts):
                yield to_vectors(
                    feature_matrix(texts[chunk], views[chunk].to_numpy(), lexicon)
                )

    return extract_features(text, view)
