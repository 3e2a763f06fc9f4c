"""Test that approximate statistics stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.helpers import run_sql, read_table_rows
from titlemill.functions.missing import MISSING_MARKERS
from titlemill.operators.term_counts import frequent_terms
from titlemill.plans import monitoring, statistics
from titlemill.plans.statistics_sql import TERM_FREQUENCY


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_per_day(spark, folder):
    hits_by_day = defaultdict(list)
    for hit in read_table_rows(folder, "raw_titles"):
        hits_by_day[hit["saved_at"].date()].append(hit)
    rows = (
        statistics.approx_corpus_profile(spark, folder).orderBy("saved_day").collect()
    )
    assert [row.saved_day for row in rows] == sorted(hits_by_day)
    cumulative_titles = set()
    for row in rows:
        hits = hits_by_day[row.saved_day]
        titles, authors = (
            {hit[column] for hit in hits} - {None, *MISSING_MARKERS}
            for column in ("title", "authors")
        )
        cumulative_titles |= titles
        expected = pytest.approx(
            [len(titles), len(authors), len(cumulative_titles)], rel=0.05, abs=2
        )
        assert row.n_rows == len(hits)
        assert [row.n_titles, row.n_authors, row.n_titles_so_far] == expected


def assert_frequent_within_bounds(rows, counts, total):
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= {
        row.term for row in rows
    }
    for row in rows:
        assert row.n_total == total
        assert counts[row.term] >= 0.0008 * total
        assert abs(row.n_estimate - counts[row.term]) <= 0.0002 * total


def test_frequent_title_terms(spark, folder):
    counts = Counter({row["term"]: row["n"] for row in run_sql(folder, TERM_FREQUENCY)})
    rows = statistics.approx_frequent_terms(spark, folder).collect()
    assert_frequent_within_bounds(rows, counts, counts.total())


def test_frequent_terms_when_long_tail_exceeds_sketch_capacity(spark):
    total, row_id = 1_000_000, col("id")
    term = (
        when(row_id % 1000 < 100, row_id % 1000).otherwise(row_id + 1000).cast("string")
    )
    rows = frequent_terms(
        spark.range(total).select(term.alias("term")), 0.001, 0.0002
    ).collect()
    assert_frequent_within_bounds(
        rows, Counter({str(n): 1000 for n in range(100)}), total
    )


def test_duration_quantiles(spark, folder):
    groups = defaultdict(list)
    for event in {
        event["event_id"]: event for event in read_table_rows(folder, "request_events")
    }.values():
        if event["duration_s"] is not None and math.isfinite(event["duration_s"]):
            groups[event["ts"].date(), event["request_type"]].append(
                event["duration_s"]
            )
    rows = monitoring.duration_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        durations = sorted(groups[row.event_day, row.request_type])
        assert row.n_requests == len(durations)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * len(durations)), 1)
            assert (
                value
                in durations[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(durations))
                ]
            )
