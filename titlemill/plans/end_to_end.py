"""The main job: from landed pages and API answers to named topics in JSON, for both corpora."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from titlemill.operators import collocations, profiles
from titlemill.operators.cleaning import CLEANED_COLUMNS, clean_papers
from titlemill.operators.encoders import Encoder
from titlemill.operators.topic_model import TopicSettings
from titlemill.plans.collection import read_fetched_papers
from titlemill.plans.corpora import Cleaning
from titlemill.plans.features import fit_title_tfidf
from titlemill.plans.topic_stage import TopicStage
from titlemill.runtime import (
    run_concurrently,
    resolve_output_folder,
    repartition_across_cores,
)
from titlemill.sources import files, formats, search_pages
from titlemill.sources.api_answers import PAPER_FIELDS
from titlemill.sources.tables import read_table
from titlemill.tracking import Experiment

__all__ = ["corpus_end_to_end"]

logger = logging.getLogger(__name__)

_KEYS = ("source_id", "item_key")
_TOPIC_COLUMNS = ("content", "topic", "topic_name")
_STARTED, _FINISHED = "started", "finished"


class _Attempt:
    """One pass through all stages, which a later call resumes until it has finished."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        progress = f"{folder}/_progress"
        earlier = files.folders_holding(spark, progress, _STARTED)
        if earlier and not files.exists(spark, f"{progress}/{earlier[-1]}/{_FINISHED}"):
            token, name = earlier[-1].split("-")
        else:
            token = str(time.time_ns())
            name = Experiment.start(spark, folder, "corpus").name
        self.experiment = Experiment(spark, folder, name, token)
        self._markers = f"{progress}/{token}-{name}"
        self.mark(_STARTED)

    def mark(self, name: str) -> None:
        files.touch(self._spark, f"{self._markers}/{name}")

    def stage(self, name: str, work: Callable[[], None]) -> None:
        """Do a stage unless this attempt has completed it. A stage replaces its own output."""
        if files.exists(self._spark, f"{self._markers}/{name}"):
            logger.info("Stage %s is already complete", name)
            return
        work()
        self.mark(name)


def _collected_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = repartition_across_cores(
        read_table(spark, data_dir, "result_pages"), "page_id"
    )
    hits = search_pages.explode_hits(search_pages.with_hits(pages))
    return hits.withColumnsRenamed({"page_id": "source_id", "pos": "item_key"})


def _collected_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = read_fetched_papers(spark, data_dir)
    return papers.withColumnsRenamed({"run_id": "source_id", "paper_id": "item_key"})


def _build_schema(columns: tuple[str, ...], id_type: str = "bigint") -> str:
    texts = (
        f"{formats.HEADERS.get(name, name)} string" for name in ("item_key", *columns)
    )
    return ", ".join([f"source_id {id_type}", *texts])


@dataclass(frozen=True)
class _CorpusPipeline:
    """The stages of one corpus. Each reads only what earlier stages wrote."""

    spark: SparkSession
    name: str
    raw_columns: tuple[str, ...]
    collected: Callable[[], DataFrame]
    topics: TopicStage
    attempt: _Attempt

    @property
    def folder(self) -> str:
        return f"{self.attempt.experiment.folder}/{self.name}"

    @property
    def cleaned_columns(self) -> tuple[str, ...]:
        raw = self.raw_columns
        return tuple(
            name for name in CLEANED_COLUMNS if name.removeprefix("cleaned_") in raw
        )

    def _raw(self) -> DataFrame:
        schema = _build_schema(self.raw_columns)
        return formats.read_csv(self.spark, f"{self.folder}/raw", schema, line_end="\n")

    def _cleaned(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/cleaned_table")

    def collect(self) -> None:
        formats.write_csv(
            self.collected().select(*_KEYS, *self.raw_columns), f"{self.folder}/raw"
        )

    def clean(self) -> None:
        raw = repartition_across_cores(self._raw(), *_KEYS)
        cleaned = clean_papers(raw, _KEYS, self.topics.cleaned.cleaner)
        # Most later stages need only the titles, which Parquet lets them read alone.
        formats.write_table(cleaned, f"{self.folder}/cleaned_table")

    def export_cleaned(self) -> None:
        formats.write_csv(self._cleaned(), f"{self.folder}/cleaned", quote_all=True)

    def profile(self) -> None:
        formats.write_table(profiles.profile(self._cleaned()), f"{self.folder}/profile")

    def word_cloud(self) -> None:
        stop_words = self.topics.cleaned.cleaner.stop_words
        weights = collocations.compute_word_cloud_weights(
            self._cleaned(), "cleaned_title", stop_words
        )
        formats.write_table(weights, f"{self.folder}/word_cloud")

    def vocabulary(self) -> None:
        with self.attempt.experiment.run(f"tfidf_{self.name}", self.folder) as run:
            fit_title_tfidf(run, self._cleaned(), f"{self.folder}/cleaned_table")

    def model_topics(self) -> None:
        with self.attempt.experiment.run(f"topics_{self.name}", self.folder) as run:
            run.params(input=f"{self.folder}/cleaned_table")
            with_topics = self.topics.run(run, self._cleaned(), _KEYS)
            formats.write_json_strings(with_topics, run.artifact("json"))

    def run(self) -> DataFrame:
        def stage(work: Callable[[], None]) -> None:
            self.attempt.stage(f"{self.name}_{work.__name__}", work)

        stage(self.collect)
        stage(self.clean)
        reports = (self.export_cleaned, self.profile, self.word_cloud, self.vocabulary)
        run_concurrently(
            self.spark,
            *(partial(stage, work) for work in (self.model_topics, *reports)),
        )

        schema = _build_schema(self.cleaned_columns + _TOPIC_COLUMNS, id_type="string")
        published = formats.rename_from_headers(
            self.spark.read.json(f"{self.folder}/json", schema)
        )
        return published.select(
            lit(self.name).alias("corpus"),
            col("source_id").cast("bigint"),
            "item_key",
            "title",
            "cleaned_title",
            "cleaned_authors",
            "content",
            col("topic").cast("int"),
            "topic_name",
        )


def corpus_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    language: str = "english",
    settings: TopicSettings = TopicSettings(),
    encoder: Encoder | None = None,
) -> DataFrame:
    """Collect, clean, profile and model both corpora, and publish them with their topics.

    Returns every collected record with its cleaned text and topic. ``source_id`` and ``item_key``
    trace it back: to page and position for a search hit, to run and paper id for a paper.

    Under ``titles`` and ``metadata`` it writes the CSV folders ``raw``, ``cleaned``,
    ``with_topics`` and ``topic_all_titles``; ``cleaned_table``, ``profile``, ``word_cloud``,
    ``vocabulary``, ``model`` and ``topic_map``; and finally ``json``, from which the result is read
    back. Started again after a stop, it skips the completed stages; after a complete run, it starts
    afresh.
    """
    landed = ("result_pages", "api_responses", "collect_runs")
    topics = TopicStage.prepare(
        spark,
        data_dir,
        *landed,
        settings=settings,
        encoder=encoder,
        cleaning=Cleaning(language),
    )
    attempt = _Attempt(spark, resolve_output_folder(spark, output_dir, "corpus"))
    sources = (
        ("titles", search_pages.HIT_FIELDS, _collected_titles),
        ("metadata", PAPER_FIELDS, _collected_papers),
    )
    flows = [
        _CorpusPipeline(
            spark, name, columns, partial(collected, spark, data_dir), topics, attempt
        )
        for name, columns, collected in sources
    ]
    published = run_concurrently(spark, *(flow.run for flow in flows))
    attempt.mark(_FINISHED)
    return reduce(DataFrame.unionByName, published)
