"""Record the parameters, metrics and tags of runs in a log that Spark can query.

The log uses the schema of the ``run_log`` input table, so every report on that table also works
on job logs. Each run writes to its own partition: new runs leave earlier ones untouched, and a
restarted run overwrites only its own entries.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from titlemill.runtime import create_small_dataframe
from titlemill.sources.formats import write_table
from titlemill.sources.tables import read_table, table_path

_ENTRY_SCHEMA = "entry_kind string, entry_key string, entry_value string, ts timestamp"


class Run:
    """Buffered log entries for one run. Logging a key again overwrites its value."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.entries: dict[tuple[str, str], tuple[str | None, datetime]] = {}

    def _log(self, kind: str, values: dict[str, object]) -> None:
        now = datetime.now(timezone.utc)
        for key, value in values.items():
            self.entries[kind, key] = (None if value is None else str(value), now)

    def params(self, **values: object) -> None:
        """Log run parameters."""
        self._log("param", values)

    def metrics(self, **values: float | None) -> None:
        """Log numeric run metrics."""
        self._log("metric", values)

    def tags(self, **values: str) -> None:
        """Log free-text run tags."""
        self._log("tag", values)

    def artifact(self, name: str) -> str:
        """Return an artifact's output path and log it as the ``artifact_<name>`` tag."""
        path = f"{self.folder}/{name}"
        self.tags(**{f"artifact_{name}": path})
        return path


@dataclass(frozen=True)
class Experiment:
    """A named group of runs, logged to the ``run_log`` table in ``folder``."""

    spark: SparkSession
    folder: str
    name: str
    token: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def start(cls, spark: SparkSession, folder: str, prefix: str) -> Experiment:
        """Create an experiment named ``<prefix>_<yyyyMMdd_HHmmss>`` using the current UTC time."""
        return cls(
            spark, folder, f"{prefix}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S}"
        )

    def _tracking_id(self, run_name: str) -> str:
        return hashlib.sha256(f"{self.token}/{run_name}".encode()).hexdigest()[:32]

    def run_folder(self, run_name: str) -> str:
        """Return a run's artifact directory, unique to this experiment."""
        return f"{self.folder}/{self.name}-{self.token[-8:]}/{run_name}"

    @contextmanager
    def run(self, run_name: str, artifact_folder: str | None = None) -> Iterator[Run]:
        """Track a run. Its entries are written when it ends, with a ``status`` tag."""
        run = Run(artifact_folder or self.folder)
        run.tags(artifact_location=run.folder, status="failed")
        try:
            yield run
            run.tags(status="finished")
        finally:
            self._write(run_name, run)

    def _write(self, run_name: str, run: Run) -> None:
        tracking_id = self._tracking_id(run_name)
        rows = [(*key, *value) for key, value in run.entries.items()]
        entries = create_small_dataframe(self.spark, rows, _ENTRY_SCHEMA).select(
            xxhash64(lit(tracking_id), "entry_kind", "entry_key", "ts").alias(
                "entry_id"
            ),
            lit(self.name).alias("experiment"),
            lit(run_name).alias("run_name"),
            "*",
        )
        log_path = table_path(self.folder, "run_log")
        write_table(entries.coalesce(1), f"{log_path}/tracking_id={tracking_id}")

    def entries(self, *run_names: str) -> DataFrame:
        """Return the persisted log entries for the given runs."""
        log_df = read_table(self.spark, self.folder, "run_log")
        return log_df.filter(
            col("tracking_id").isin(*map(self._tracking_id, run_names))
        )
