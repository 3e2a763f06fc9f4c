"""Tests for exact deduplication against a dict-based reference, and for Misra-Gries bounds."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, physical_plan, collect_records, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_documents_df,
    generate_text,
    min_non_null,
    with_conflicting_columns,
)
from titlemill.llm import jobs
from titlemill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from titlemill.llm.jobs_sql import EXACT_DUPLICATES_SQL

HOT_KEY_ROWS = [(100 + n // 2, "hot" + " \n"[n % 2] + "text") for n in range(60)]
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_KEY_ROWS,
    *[(None, "hot without id")] * 30,
    (300, "hot\N{NO-BREAK SPACE}text"),
]


def digest(text):
    return hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()


def reference_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[digest(text)].append(doc_id)
    return [
        (doc_id, min_non_null(ids), len(ids), i == ids.index(min_non_null(ids)), key)
        for key, ids in ids_by_digest.items()
        for i, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "max_heavy", [1, 5, 4096], ids=["none heavy", "some heavy", "all heavy"]
)
def test_dedup_matches_reference_with_and_without_heavy_hitters(spark, max_heavy):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS))
    expected = reference_dedup(ROWS)
    assert sorted_rows(find_exact_duplicates(docs, max_heavy=max_heavy)) == sorted_rows(
        expected
    )

    deduped_df = drop_exact_duplicates(docs, max_heavy=max_heavy)
    assert deduped_df.dtypes == docs.dtypes
    deduped_rows = [(row.doc_id, row.text) for row in deduped_df.collect()]
    assert set(deduped_rows) <= set(ROWS)
    expected_keys = [
        (doc_id, key) for doc_id, _, _, is_kept, key in expected if is_kept
    ]
    assert sorted_rows(
        (doc_id, digest(text)) for doc_id, text in deduped_rows
    ) == sorted_rows(expected_keys)


def test_misra_gries_respects_size_and_error_bounds(spark):
    items = generate_text(1, 3000).split()
    df = make_documents_df(spark, list(enumerate(items))).toDF("n", "digest")
    summary = dict(misra_gries(df, col("n") % 4, n_counters=29).collect())
    assert 0 < len(summary) <= 4 * 29
    for item, count in Counter(items).items():
        assert count - 3000 / 30 <= summary.get(item, 0) <= count


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, small_dir):
    result = jobs.exact_copies(spark, small_dir)
    assert_same_rows(collect_records(result), run_sql(small_dir, EXACT_DUPLICATES_SQL))
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
