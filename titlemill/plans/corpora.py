"""Definitions of the search hit and paper corpora, with readers for their raw and cleaned text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from titlemill.functions import tokens
from titlemill.operators import lexicon
from titlemill.operators.cleaning import TextCleaner, clean_papers
from titlemill.operators.encoders import UNKNOWN_TOKEN, Encoder, word_vector_encoder
from titlemill.runtime import run_concurrently, repartition_across_cores
from titlemill.sources.tables import (
    read_with_inferred_schema,
    read_table,
    read_tables,
    require_tables,
    table_path,
)


@dataclass(frozen=True)
class Corpus:
    """A raw table with its key column and text columns."""

    name: str
    table: str
    key: str
    texts: tuple[str, ...]

    @property
    def cleaned_table(self) -> str:
        """The name of the cleaning job's output table for this corpus."""
        return f"{self.name}_cleaned"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw table and repartition it to parallelise per-row text processing."""
        return repartition_across_cores(
            read_table(spark, data_dir, self.table), self.key
        )

    def terms(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return each row's key and the ``terms`` in its raw text, excluding English stop words."""
        _, word_lists = read_tables(spark, data_dir, self.table, "word_lists")
        terms_col = tokens.terms(
            concat_ws(" ", *self.texts), lexicon.stop_words(word_lists)
        )
        return self.read(spark, data_dir).select(self.key, terms_col.alias("terms"))


TITLES = Corpus("titles", "raw_titles", "row_id", ("title",))
METADATA = Corpus("metadata", "raw_metadata", "record_id", ("title", "abstract"))
CORPORA = (TITLES, METADATA)


def get_corpus(name: str) -> Corpus:
    """Look up a corpus by the name given in a job's ``corpus`` option."""
    corpora_by_name = {corpus.name: corpus for corpus in CORPORA}
    if name not in corpora_by_name:
        raise ValueError(f"The corpus is one of {list(corpora_by_name)}, not {name!r}.")
    return corpora_by_name[name]


@dataclass(frozen=True)
class CleanedCorpora:
    """Reader for a job's cleaned text, created by ``Cleaning.open``."""

    spark: SparkSession
    data_dir: str
    cleaned_dir: str | None
    cleaner: TextCleaner

    def table(self, corpus: Corpus) -> DataFrame:
        """Return the cleaned table. Column pruning avoids reading or cleaning unused columns."""
        if self.cleaned_dir:
            return read_with_inferred_schema(
                self.spark, self.cleaned_dir, corpus.cleaned_table
            )
        return clean_papers(
            corpus.read(self.spark, self.data_dir), [corpus.key], self.cleaner
        )

    def titles(self, corpus: Corpus) -> DataFrame:
        """Return the key and ``cleaned_title`` of every row."""
        return self.table(corpus).select(corpus.key, "cleaned_title")

    def source(self, corpus: Corpus) -> str:
        """Return the input path that ``table`` reads, for the run log."""
        if self.cleaned_dir:
            return table_path(self.cleaned_dir, corpus.cleaned_table)
        return table_path(self.data_dir, corpus.table)


@dataclass(frozen=True)
class Cleaning:
    """Configuration for a job's cleaned text source and stop word ``language``.

    Set ``cleaned_dir`` to the output folder of ``clean_titles`` and ``clean_metadata`` to reuse a
    cleaned corpus across jobs. If it is unset, the job cleans the raw table on read.
    """

    language: str = "english"
    cleaned_dir: str | None = None

    def open(self, spark: SparkSession, data_dir: str, *tables: str) -> CleanedCorpora:
        """Check that the input ``tables`` exist, then build the cleaner from ``word_lists``."""
        self._require(spark, data_dir, *tables, "word_lists")
        cleaner = TextCleaner(read_table(spark, data_dir, "word_lists"), self.language)
        return CleanedCorpora(spark, data_dir, self.cleaned_dir, cleaner)

    def open_with_encoder(
        self,
        spark: SparkSession,
        data_dir: str,
        *tables: str,
        encoder: Encoder | None = None,
        unknown_token: str | None = UNKNOWN_TOKEN,
    ) -> tuple[CleanedCorpora, Encoder]:
        """Like ``open``, but also return ``encoder``, built from ``token_vectors`` if not given."""
        if encoder is not None:
            return self.open(spark, data_dir, *tables), encoder
        self._require(spark, data_dir, *tables, "word_lists", "token_vectors")
        token_vectors = read_table(spark, data_dir, "token_vectors")
        cleaned, encoder = run_concurrently(
            spark,
            lambda: self.open(spark, data_dir),
            lambda: word_vector_encoder(token_vectors, unknown_token=unknown_token),
        )
        return cleaned, encoder

    def _require(self, spark: SparkSession, data_dir: str, *tables: str) -> None:
        """Raise if an input is missing. With ``cleaned_dir``, cleaned tables replace raw tables."""
        raw_to_cleaned = {
            corpus.table: corpus.cleaned_table for corpus in CORPORA if self.cleaned_dir
        }
        require_tables(
            spark, data_dir, *(name for name in tables if name not in raw_to_cleaned)
        )
        if cleaned_tables := [
            raw_to_cleaned[name] for name in tables if name in raw_to_cleaned
        ]:
            require_tables(spark, self.cleaned_dir, *cleaned_tables)
