"""Clean raw titles, abstracts and bylines for use as model input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from titlemill.functions.missing import null_if_missing, publication_year
from titlemill.functions.text import clean_byline, null_to_empty
from titlemill.functions.tokens import (
    PUNCTUATION,
    tokenize_to_string,
    remove_words,
    word_tokens,
)
from titlemill.operators import lexicon
from titlemill.operators.joins import lookup
from titlemill.runtime import collect_if_small, run_concurrently, materialize

MAX_BROADCAST_LEMMAS = 1_000_000


def _rewrite_tokens(texts: pa.Array, rewrites: pa.RecordBatch) -> pa.Array:
    """Map each matching ``token`` in space-separated texts to its ``lemma``, or drop it if null."""
    token_lists = pc.split_pattern(texts, " ")
    indices = pc.index_in(token_lists.values, rewrites["token"])
    tokens = pc.if_else(
        indices.is_valid(), rewrites["lemma"].take(indices), token_lists.values
    )
    valid_cumsum = np.append(
        0, tokens.is_valid().to_numpy(zero_copy_only=False).cumsum()
    )
    filtered = pa.ListArray.from_arrays(
        valid_cumsum[token_lists.offsets.to_numpy()], tokens.drop_null()
    )
    return pc.binary_join(filtered, " ")


class TextCleaner:
    """Converts text to lowercase, space-separated lemmas without stop words or punctuation tokens.

    A lemma table of up to ``max_broadcast`` rows is broadcast, which makes cleaning a single scan
    without a shuffle. A larger one is joined to the tokens instead.
    """

    def __init__(
        self,
        word_lists: DataFrame,
        language: str = "english",
        max_broadcast: int = MAX_BROADCAST_LEMMAS,
    ) -> None:
        spark = word_lists.sparkSession
        lemmas = lexicon.build_lemma_table(word_lists)
        self.stop_words, collected = run_concurrently(
            spark,
            lambda: lexicon.stop_words(word_lists, language),
            lambda: collect_if_small(lemmas, max_broadcast),
        )
        self._dropped = [*self.stop_words, *PUNCTUATION]
        self._lemmas = materialize(lemmas) if collected is None else None
        self._rewrites = None
        if collected is not None:
            # The first match takes precedence, so a stop word is dropped even if it has a lemma.
            tables = [pa.table({"token": ["", *self._dropped]}), collected]
            table = pa.concat_tables(
                tables, promote_options="permissive"
            ).combine_chunks()
            self._rewrites = spark.sparkContext.broadcast(table.to_batches()[0])

    def clean(
        self, df: DataFrame, keys: Sequence[str], texts: Mapping[str, Column]
    ) -> DataFrame:
        """Add a cleaned column for each name in ``texts``. ``keys`` must uniquely identify a row."""
        if self._rewrites is not None:
            return df.withColumns(
                {name: self._in_place(text) for name, text in texts.items()}
            )
        cleaned = df
        for name, text in texts.items():
            cleaned = cleaned.join(
                self._by_join(df, keys, text, name), list(keys), "left"
            )
        return cleaned.select(
            *df.columns, *(null_to_empty(col(name)).alias(name) for name in texts)
        )

    def _in_place(self, text: Column) -> Column:
        rewrites = self._rewrites

        @arrow_udf("string")
        def rewrite_tokens(texts: pa.Array) -> pa.Array:
            return _rewrite_tokens(texts, rewrites.value)

        return rewrite_tokens(tokenize_to_string(text))

    def _by_join(
        self, df: DataFrame, keys: Sequence[str], text: Column, output_col: str
    ) -> DataFrame:
        filtered_tokens = remove_words(word_tokens(text), self._dropped)
        tokens = df.select(*keys, posexplode(filtered_tokens).alias("pos", "token"))
        lemmas = lookup(tokens, self._lemmas, "token", row_id=struct(*keys))
        lemma = coalesce("lemma", "token").alias("lemma")
        ordered_lemmas = sort_array(collect_list(struct("pos", lemma)))["lemma"]
        return lemmas.groupBy(*keys).agg(
            array_join(ordered_lemmas, " ").alias(output_col)
        )


def require_columns(df: DataFrame, *required: str) -> None:
    """Fail, naming the columns found, if a required one is absent."""
    if missing := [column for column in required if column not in df.columns]:
        raise ValueError(
            f"Required columns {missing} are absent; columns found: {df.columns}"
        )


def with_missing_as_null(papers: DataFrame) -> DataFrame:
    """Replace missing-value markers with null and parse the year, skipping absent columns."""
    text_cols = ("title", "authors", "abstract", "venue", "publisher", "doi", "link")
    col_exprs = {
        name: null_if_missing(col(name)) for name in text_cols if name in papers.columns
    }
    if "pub_year" in papers.columns:
        col_exprs["pub_year"] = publication_year(col("pub_year").cast("string"))
    return papers.withColumns(col_exprs)


def add_cleaned(
    papers: DataFrame, keys: Sequence[str], cleaner: TextCleaner
) -> DataFrame:
    """Add ``cleaned_title``, ``cleaned_authors`` and ``cleaned_abstract`` where the input exists."""
    text_cols = [name for name in ("title", "abstract") if name in papers.columns]
    cleaned = cleaner.clean(
        papers, keys, {f"cleaned_{name}": col(name) for name in text_cols}
    )
    if "authors" in papers.columns:
        cleaned = cleaned.withColumn("cleaned_authors", clean_byline(col("authors")))
    return cleaned


# Columns of the cleaned table, in output order.
CLEANED_COLUMNS = (
    "title",
    "authors",
    "cleaned_title",
    "cleaned_authors",
    "cleaned_abstract",
    "venue",
    "publisher",
    "pub_year",
    "doi",
)


def clean_papers(
    papers: DataFrame, keys: Sequence[str], cleaner: TextCleaner
) -> DataFrame:
    """Clean a corpus and return its ``keys`` plus the available ``CLEANED_COLUMNS``."""
    require_columns(papers, "title", "authors")
    cleaned = add_cleaned(with_missing_as_null(papers.drop("link")), keys, cleaner)
    return cleaned.select(
        *keys, *(name for name in CLEANED_COLUMNS if name in cleaned.columns)
    )


def remove_stop_words_by_language(
    tokens: Column,
    language: Column,
    stop_words_by_language: Mapping[str, Sequence[str]],
) -> Column:
    """Drop punctuation tokens and any stop words defined for each row's language."""

    def should_keep(token: Column) -> Column:
        should_drop = token.isin(*PUNCTUATION)
        for code, words in stop_words_by_language.items():
            should_drop = should_drop | ((language == code) & token.isin(*words))
        return ~should_drop

    return F.filter(tokens, should_keep)
