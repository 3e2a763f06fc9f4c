"""Test the exact jobs against hand-computed results for ties, window bounds, restarts and nulls."""

import json
import math
from datetime import date

import pytest

from tests.helpers import timestamp_at, write_input_table, collect_records
from titlemill.plans import (
    classification,
    cleaning,
    clustering,
    collection,
    monitoring,
    search,
    statistics,
    topics,
)

WORD_LISTS = [
    {"word": "the", "list_name": "stop_en"},
    {"word": "le", "list_name": "stop_fr"},
    {"word": "cat", "list_name": "noun"},
    {"word": "mouse", "list_name": "noun"},
    {"word": "mice", "list_name": "irregular", "base_form": "mouse"},
]


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_numbered_rows(id_column, value_column, *values, **defaults):
    return table(f"{id_column} {value_column}", *enumerate(values), **defaults)


def pad_vector(*values):
    return [*values, *[0.0] * (32 - len(values))]


@pytest.fixture
def given(tmp_path):
    def write_tables(**tables):
        for name, rows in {"word_lists": WORD_LISTS, **tables}.items():
            write_input_table(tmp_path, name, rows)

    return write_tables


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that checks a job's output (or selected columns), ignoring row order."""

    def assert_job_output(job, *expected_rows, columns="*", **options):
        result_df = job(spark, str(tmp_path), **options).selectExpr(*columns.split())
        actual_rows = [tuple(row.values()) for row in collect_records(result_df)]
        assert len(actual_rows) == len(expected_rows), actual_rows
        for row in expected_rows:
            approx_row = tuple(
                pytest.approx(value) if type(value) is float else value for value in row
            )
            assert approx_row in actual_rows, actual_rows
            actual_rows.remove(approx_row)

    return assert_job_output


def test_page_plan_and_pages_to_resume(given, expect):
    runs = [
        (1, "html", "a  b", 3, True),
        (2, "json", "c", 1, False),
        (3, "html", "d", 0, True),
    ]
    attempts = [
        (1, 0, 200, "", timestamp_at(0)),
        (2, 0, 500, "x", timestamp_at(9)),
        (3, 7, 500, "x", timestamp_at(0)),
    ]
    attempts += [
        (4, 1, 200, None, timestamp_at(5)),
        (5, 1, 429, "x", timestamp_at(5)),
        (6, 1, 503, "x", timestamp_at(4)),
    ]
    given(
        collect_runs=table("run_id collector query_text max_pages keeps_raw", *runs),
        result_pages=table(
            "page_id page_no http_status body fetched_at", *attempts, run_id=1
        ),
    )
    planned_pages = [
        (1, 0, 0, "q=a++b"),
        (1, 1, 10, "q=a++b&start=10"),
        (1, 2, 20, "q=a++b&start=20"),
    ]
    expect(collection.page_plan, *planned_pages, (2, 0, 0, "q=c&start=0"))
    expect(
        collection.pages_to_resume,
        (1, 1, 3, 429, timestamp_at(5)),
        (1, 2, 0, None, None),
    )


def test_paper_id_union_and_unresolved_ids(given, expect):
    def make_papers(ids):
        return [{"paperId": paper_id} for paper_id in ids]

    responses = [
        (1, "fetch_id", "q", 200, json.dumps({"data": make_papers("cb")})),
        (1, "fetch_id", "q", 200, json.dumps({"data": make_papers(["B", "b", ""])})),
        (1, "fetch_id", None, 200, json.dumps({"data": make_papers("bd")})),
        (1, "fetch_id", "q", 429, json.dumps({"data": make_papers("A")})),
        (1, "fetch_metadata", None, 200, json.dumps(make_papers("b"))),
        (2, "fetch_metadata", None, 200, json.dumps(make_papers("d"))),
    ]
    given(
        collect_runs=[{"run_id": 1, "id_limit": 2}],
        api_responses=table(
            "run_id request_type search_query http_status body", *responses
        ),
    )
    expect(collection.paper_id_union, (1, "B", 1), (1, "b", 2), (1, "d", 1))
    expect(collection.unresolved_paper_ids, (1, "B", False), (1, "d", True))


def test_duplicate_titles_and_metadata_matching(given, expect):
    hits = [(5, 1, "p", "A  Cat"), (3, 1, "p", "a cat "), (4, 2, "q", "A  Cat")]
    hits += [(6, 2, "q", "a cat."), (7, 2, "q", "N/A"), (8, 2, "q", "N/A")]
    papers = [
        (1, "old", timestamp_at(0)),
        (2, "tied", timestamp_at(1)),
        (3, "N/A", timestamp_at(1)),
    ]
    given(
        raw_titles=table("row_id run_id search_query title", *hits),
        raw_metadata=table("record_id doi saved_at", *papers, title="A CAT"),
    )
    expect(statistics.duplicate_titles, ("a cat", 3, 2, 2, 3, "a cat "))
    expect(statistics.query_yield, ("p", 1, 2, 0, 1, 0), ("q", 1, 4, 2, 2, 1))
    matched = [(n, 3, 3, None) for n in (3, 4, 5)]
    unmatched = [(n, 0, None, None) for n in (6, 7, 8)]
    expect(statistics.match_titles_to_metadata, *matched, *unmatched)


def test_papers_per_author(given, expect):
    papers = [
        ("; Xu ;Li;  Xu", "2019.0"),
        ("Li; xu", " 2001"),
        ("Li", "2030?"),
        ("N/A", "1999"),
    ]
    given(raw_metadata=table("authors pub_year", *papers))
    counts = [
        ("Xu", 1, 1, 2019, 2019),
        ("Li", 3, 2, 2001, 2019),
        ("xu", 1, 0, 2001, 2001),
    ]
    expect(statistics.author_paper_counts, *counts)


def test_collocations_require_score_above_thirty(given, expect):
    # Among N words, a bigram whose words occur only together scores -2 (n ln p + (N - n) ln (1 - p)).
    titles = [
        *["Red fox"] * 5,
        *["blue jay"] * 4,
        *["the owl's 1999"] * 16,
        *["owls"] * 16,
    ]
    given(raw_titles=make_numbered_rows("row_id", "title", *titles), raw_metadata=[])
    score = -2 * (5 * math.log(0.1) + 45 * math.log(0.9))
    expect(statistics.title_collocations, ("red", "fox", 5, score))

    titles = [title.replace("'s", "") for title in titles]
    given(raw_titles=make_numbered_rows("row_id", "title", *titles))
    term_counts = {"owl": 32, "red fox": 5, "blue": 4, "jay": 4}
    expect(
        statistics.word_cloud_weights,
        *(("titles", term, n, n / 32) for term, n in term_counts.items()),
    )


def test_lemmas_and_stop_words_by_language(given, expect):
    documents = table("doc_id lang text", (1, "en", "The cats le"), (2, "fr", "The le"))
    given(
        raw_metadata=make_numbered_rows("record_id", "abstract", "mice cats dogs"),
        documents=documents,
    )
    lemmas = [("mice", "mouse"), ("cats", "cat"), ("dogs", "dogs")]
    expect(cleaning.token_lemmas, *lemmas, columns="token lemma")
    cleaned = [(1, "cats le"), (2, "the")]
    expect(cleaning.clean_text_by_language, *cleaned, columns="doc_id cleaned")


def test_topic_jobs_with_preassigned_labels(given, expect):
    titles = ["ant bee", "bee ant", "cod", "cod", "doe", "elk"]
    years = ["2001", "2002", "2001", "soon", "2001", "2001"]
    papers = table("record_id title pub_year", *zip(range(6), titles, years))
    given(
        raw_metadata=papers,
        paper_vectors=make_numbered_rows("record_id", "label", 7, 9, 8, 8, -1, None),
    )
    expect(
        topics.topic_distribution,
        (7, 1, 20.0, 3, 1),
        (8, 2, 40.0, 3, 1),
        (9, 1, 20.0, 3, 1),
    )
    shares = [(2001, 7, 1, 100 / 3), (2001, 8, 1, 100 / 3), (2002, 9, 1, 100.0)]
    expect(topics.topic_share_by_year, *shares)
    topic_names = [
        ("7_ant bee_ant_bee",),
        ("9_bee ant_ant_bee",),
        ("8_cod",),
        ("-1_doe",),
    ]
    expect(topics.topic_info, *topic_names, columns="topic_name")
    # Mean terms per topic is floor(9 / 4) = 2; "ant" and "bee" each occur twice, each bigram once.
    cosine = 2 * math.log(2) ** 2 / (2 * math.log(2) ** 2 + math.log(3) ** 2)
    expect(topics.topic_similarity, (7, 8, 0, 0.0), (7, 9, 2, cosine), (8, 9, 0, 0.0))
    expect(topics.topic_merge, (7, 0, 2), (9, 0, 2), (8, 1, 2), (-1, -1, 1))


def test_classification_scores_are_weighted_by_support(given, expect):
    label_pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (-1, 5), (None, 1), (1, None)]
    given(paper_vectors=table("label tagger_label", *label_pairs))
    f1 = (3 * 0.8 + 2 / 3) / 5
    expect(classification.classification_scores, (5, 0.6, (3 * 1 + 0.5) / 5, 0.6, f1))


def test_dashboard_window_excludes_lower_bound_and_handles_counter_reset(given, expect):
    counter = [
        (timestamp_at(700), 1.0),
        (timestamp_at(701), 10.0),
        (timestamp_at(800), 40.0),
        (timestamp_at(800), 40.0),
        (timestamp_at(900), 6.0),
    ]
    counter += [(timestamp_at(1000), 30.0), (timestamp_at(1100), None)]
    series = {"metric": "requests_total", "label_value": "success"}
    samples = table("ts sample_value", *counter, target_host="a", **series)
    samples += table(
        "ts sample_value",
        (timestamp_at(400), 1.0),
        (timestamp_at(701), 5.0),
        target_host="b",
        **series,
    )
    given(metric_samples=samples)
    rate = ("request_rate", "a", "success", 0.2)
    total = ("status_total", "", "success", 35.0)
    expect(monitoring.dashboard_snapshot, rate, total)


def test_poll_gap_must_exceed_five_minutes(given, expect):
    polls = [
        ("a", timestamp_at(0)),
        ("a", timestamp_at(300)),
        ("a", timestamp_at(601)),
        ("b", timestamp_at(300)),
        ("c", timestamp_at(301)),
    ]
    series = {"metric": "m", "label_value": "", "sample_value": 1}
    given(metric_samples=table("target_host ts", *polls, **series))
    expect(
        monitoring.poll_gaps,
        ("a", timestamp_at(601)),
        ("b", None),
        columns="target_host silent_until",
    )


def test_run_totals(given, expect):
    events = [
        (1, 1, "success", False, 7, timestamp_at(2)),
        (2, 1, "failure", False, None, timestamp_at(3.5)),
    ] * 2
    events += [
        (3, 1, "failure", True, 0, timestamp_at(3)),
        (4, 9, "success", False, 1, timestamp_at(9)),
    ]
    given(
        collect_runs=table(
            "run_id started_at",
            (1, timestamp_at(1)),
            (2, timestamp_at(1)),
            collector="html",
        ),
        request_events=table("event_id run_id status raised n_items ts", *events),
    )
    run_timestamp = "20250301_000001"
    totals = [
        (1, run_timestamp, 1, 1, 1, 7, 2.5, False),
        (2, run_timestamp, 0, 0, 0, 0, None, True),
    ]
    expect(monitoring.run_totals, *totals)


def test_event_is_late_when_over_ten_minutes_behind_an_earlier_arrival(given, expect):
    events = [
        (1, timestamp_at(1000), timestamp_at(1000)),
        (2, timestamp_at(0), timestamp_at(1000)),
        (3, timestamp_at(400), timestamp_at(1001)),
    ]
    events += [(4, timestamp_at(399.5), timestamp_at(1001))] * 2
    given(request_events=table("event_id ts arrived_at", *events, request_type="page"))
    expect(monitoring.late_request_events, (date(2025, 3, 1), "page", 4, 1, 1000.0))


def test_failure_streak_requires_five_distinct_consecutive_failures(given, expect):
    statuses = ["failure"] * 4 + ["success"] + ["failure"] * 5
    events = [(n, status, timestamp_at(n // 2)) for n, status in enumerate(statuses)]
    given(
        request_events=table(
            "event_id status ts", *events, events[0], run_id=1, raised=False
        )
    )
    expect(monitoring.failure_streaks, (5, 5), columns="first_event_id n_failures")


def test_window_start_and_bucket_upper_bound_are_inclusive(
    spark, given, expect, tmp_path
):
    events = [
        (1, timestamp_at(300), 0.5),
        (1, timestamp_at(300), 0.5),
        (2, timestamp_at(299.9), 0.51),
        (3, timestamp_at(299.9), None),
    ]
    defaults = {
        "request_type": "page",
        "status": "success",
        "raised": False,
        "n_items": 2,
    }
    given(request_events=table("event_id ts duration_s", *events, **defaults))
    inner_windows = [(timestamp_at(start), 3) for start in range(15, 300, 15)]
    expect(
        monitoring.status_rate,
        (timestamp_at(0), 2),
        *inner_windows,
        (timestamp_at(300), 1),
        columns="window_start n",
    )
    expect(
        monitoring.request_counters,
        ("page", "success", 3, 0, 6, int(timestamp_at(300).timestamp())),
    )
    buckets = dict(
        monitoring.duration_histogram(spark, tmp_path).select("le", "n").collect()
    )
    assert [buckets[bound] for bound in ("0.25", "0.5", "0.75", "+Inf")] == [0, 1, 2, 2]


def test_bylines_are_cleaned_and_parsed(given, expect):
    bylines = [
        "A Bex-Cor - Annals, 1999 - host",
        "B Li, C Xu... - 2001 - a.example",
        "N/A",
    ]
    given(raw_titles=make_numbered_rows("row_id", "authors", *bylines))
    cleaned_authors = [
        (0, "A Bex, 1999", "A Bex-Cor, 1999"),
        (1, "B Li, C Xu", "B Li, C Xu"),
        (2, "", ""),
    ]
    expect(cleaning.clean_authors, *cleaned_authors)
    expect(
        cleaning.byline_fields,
        (0, ["A Bex-Cor"], False, "Annals", 1999, "host"),
        (1, ["B Li", "C Xu"], True, None, 2001, "a.example"),
        (2, None, None, None, None, None),
    )


def test_token_length_stats_include_rows_without_tokens(given, expect):
    given(
        raw_titles=make_numbered_rows(
            "row_id", "title", "Cat\N{NO-BREAK SPACE}cat, yak", " cat ", None, ""
        ),
        raw_metadata=make_numbered_rows("record_id", "title", None),
        token_vectors=table("token weights", ("cat", pad_vector(1.0))),
    )
    no_token_stats = ("metadata", 1, 0.0, 0, None, None)
    expect(
        statistics.token_length_stats, ("titles", 4, 1.0, 3, 2 / 3, 0.5), no_token_stats
    )


def test_combined_corpus_unions_without_deduplicating(given, expect):
    papers = [(0, "NaN", " 2019.0"), (1, "nan ", "2019?")]
    given(
        raw_titles=make_numbered_rows("row_id", "title", " Cat", " Cat"),
        raw_metadata=table("record_id title pub_year", *papers),
    )
    expect(
        statistics.combined_corpus,
        *[("titles", 0, " Cat", None), ("titles", 1, " Cat", None)],
        *[("metadata", 0, None, 2019), ("metadata", 1, "nan ", None)],
        columns="corpus source_id title pub_year",
    )


def test_bigrams_span_stop_words_but_not_papers(given, expect):
    papers = [(1, "Ant the bee, ant", "bee"), (2, None, "ant")]
    given(raw_metadata=table("record_id title abstract", *papers))
    bigrams = [("ant bee", 2, 2, 1), ("bee ant", 2, 1, 1)]
    expect(statistics.content_ngrams, ("ant", 1, 3, 2), ("bee", 1, 2, 1), *bigrams)


def test_silhouettes_and_centroids_include_duplicate_vectors(given, expect):
    papers = [
        (pad_vector(1), 0),
        (pad_vector(1), 0),
        (pad_vector(-3), 0),
        (pad_vector(4), 1),
        (pad_vector(9), -1),
    ]
    given(paper_vectors=table("embedding label", *papers))
    # Mean squared distances (own cluster, other cluster) are (8, 9) at x = 1 and (16, 49) at x = -3.
    silhouette_sum = 2 * (9 - 8) / 9 + (49 - 16) / 49
    expect(
        clustering.silhouette_squared,
        (0, 3, silhouette_sum / 3, silhouette_sum / 4),
        (1, 1, 0.0, silhouette_sum / 4),
    )
    zero_rows = [
        (topic, dim, n, 0.0, 0.0)
        for topic, n in ((0, 3), (1, 1))
        for dim in range(1, 32)
    ]
    expect(
        topics.topic_centroids, (0, 0, 3, 1 / 3, 1.0), (1, 0, 1, 1.0, 1.0), *zero_rows
    )


def test_coherence_of_words_that_always_never_or_sometimes_cooccur(given, expect):
    titles = ["ant bee", "cod", "doe", "elk fox", "elk", "gnu"]
    given(
        raw_metadata=make_numbered_rows("record_id", "title", *titles),
        paper_vectors=make_numbered_rows("record_id", "label", 0, 1, 1, 2, None, 3),
    )
    partial_npmi = math.log(6 / 2) / math.log(6)
    expect(topics.topic_coherence, (0, 1, 1.0), (1, 1, -1.0), (2, 1, partial_npmi))


def test_bucket_rates_count_each_timed_page_request_once(spark, given, tmp_path):
    events = [
        (1, "page", 0.5),
        (1, "page", 0.5),
        (2, "page", math.inf),
        (3, "fetch_id", 0.1),
    ]
    given(
        request_events=table(
            "event_id request_type duration_s", *events, ts=timestamp_at(300)
        )
    )
    rates = collect_records(monitoring.bucket_rate(spark, tmp_path))
    assert len(rates) == 20 * 15
    assert {row["window_start"] for row in rates} == {
        timestamp_at(start) for start in range(15, 301, 15)
    }
    for row in rates:
        assert (row["n"], row["rate"]) == (
            (1, 1 / 300) if float(row["le"]) >= 0.5 else (0, 0)
        )
