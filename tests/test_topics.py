"""Test learned topics, topic maps and exports."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import geometry
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    to_quoted_csv,
    write_input_table,
    read_run_log_values,
    physical_plan,
    collect_records,
    read_table_rows,
)
from titlemill.operators.encoders import word_vector_encoder
from titlemill.plans import topics
from titlemill.plans.cleaned_csv import analyze_cleaned_csv
from titlemill.plans.topic_report import learned_topic_report
from titlemill.runtime import create_small_dataframe
from titlemill.streaming.ingest_sql import CLEANED_CONTENT


def english_stop_words(folder):
    return {
        row["word"]
        for row in read_table_rows(folder, "word_lists")
        if row["list_name"] == "stop_en"
    }


def term_weights(texts, assignments, stop_words):
    counts_by_topic = defaultdict(Counter)
    for text, topic in zip(texts, assignments):
        words = [
            word
            for word in re.findall(r"\w\w+", text.lower())
            if word not in stop_words
        ]
        counts_by_topic[topic].update(
            words + [" ".join(bigram) for bigram in zip(words, words[1:])]
        )
    corpus_counts = sum(counts_by_topic.values(), Counter())
    mean_terms_per_topic = corpus_counts.total() // len(counts_by_topic)
    totals = {
        topic: term_counts.total() for topic, term_counts in counts_by_topic.items()
    }
    return {
        topic: {
            term: count
            / totals[topic]
            * math.log(1 + mean_terms_per_topic / corpus_counts[term])
            for term, count in term_counts.items()
        }
        for topic, term_counts in counts_by_topic.items()
    }


def assert_valid_topics(actual, key, stop_words):
    """Check topic sizes, numbering and names given ``content``, ``topic`` and ``topic_name``."""
    topic_stats = actual[actual.topic != -1].groupby("topic")[key].agg(["size", "min"])
    assert list(topic_stats.index) == list(range(len(topic_stats)))
    assert list(zip(-topic_stats["size"], topic_stats["min"])) == sorted(
        zip(-topic_stats["size"], topic_stats["min"])
    )
    assert (topic_stats["size"] >= 10).all()
    assert (actual.groupby("content").topic.nunique() == 1).all()
    assert (actual.topic[actual.content.str.strip() == ""] == -1).all()
    for topic, weights in term_weights(
        actual.content, actual.topic, stop_words
    ).items():
        top_terms = sorted(weights, key=lambda term: (-weights[term], term))[:4]
        assert set(actual.topic_name[actual.topic == topic]) == {
            "_".join([str(topic), *top_terms])
        }


def make_word_encoder(spark, vectors):
    rows = ((f"w{n}", vector) for n, vector in enumerate(vectors.tolist()))
    vectors_df = create_small_dataframe(
        spark, rows, "token string, weights array<float>"
    )
    return word_vector_encoder(
        vectors_df, dimension=vectors.shape[1], unknown_token=None
    )


def test_learned_topic_report(spark, medium_dir, tmp_path):
    report_df = learned_topic_report(spark, medium_dir, tmp_path)
    actual = report_df.toPandas()
    weights = term_weights(actual.content, actual.topic, english_stop_words(medium_dir))

    def cosine(topic_a, topic_b):
        dot = sum(
            weight * weights[topic_b].get(term, 0)
            for term, weight in weights[topic_a].items()
        )
        return (
            dot
            / math.hypot(*weights[topic_a].values())
            / math.hypot(*weights[topic_b].values())
        )

    for topic, rows in actual.groupby("topic"):
        row, topic_weights = rows.iloc[0], weights[topic]
        assert set(rows.n_papers) == {len(rows)}
        assert (
            list(row.terms)
            == sorted(topic_weights, key=lambda term: (-topic_weights[term], term))[:10]
        )
        np.testing.assert_allclose(
            row.weights, [topic_weights[term] for term in row.terms]
        )
        if topic == -1:
            assert (
                not rows[["nearest_topic", "nearest_cosine", "year_percentage"]]
                .count()
                .any()
            )
            continue
        nearest = max(
            set(weights) - {topic, -1}, key=lambda other: cosine(topic, other)
        )
        assert row.nearest_topic == nearest
        assert row.nearest_cosine == pytest.approx(cosine(topic, nearest))
        year_percentages = 100 * (actual.topic == topic).groupby(actual.pub_year).mean()
        np.testing.assert_allclose(
            rows.year_percentage, rows.pub_year.map(year_percentages)
        )

    assert spark.read.parquet(f"{tmp_path}/model/terms").count() == 10 * len(weights)
    assert (
        spark.read.parquet(f"{tmp_path}/topic_report")
        .where("coherence IS NULL")
        .isEmpty()
    )
    saved_model_report_df = learned_topic_report(
        spark, medium_dir, model_dir=f"{tmp_path}/model"
    )
    assert_same_rows(collect_records(saved_model_report_df), collect_records(report_df))


def test_analysis_reads_cleaned_csv_files(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="no cleaned CSV"):
        analyze_cleaned_csv(spark, odd_dir, csv_path=input_dir)
    (input_dir / "more").mkdir(parents=True)
    title = ' A "cat"\\\nbox '
    (input_dir / "a.csv").write_text(
        to_quoted_csv([("Title", "CleanedTitle"), *[(title, "Cats")] * 2])
    )
    (input_dir / "more/b.csv").write_text(
        "no.,CleanedAbstract,CleanedTitle\n7,,box cat\n8,leaf,N/A\n"
    )
    actual = analyze_cleaned_csv(
        spark, odd_dir, output_dir, csv_path=input_dir
    ).toPandas()
    actual_rows = zip(
        actual.title, actual.content, actual.terms.map(list), actual.weights.map(list)
    )
    assert sorted(actual_rows) == [
        ("", " leaf", [], []),
        ("", "box cat ", ["box", "cat"], pytest.approx([0.5**0.5] * 2)),
        *[(title, "Cats", ["cats"], [1.0])] * 2,
    ]
    assert set(actual.topic) == {-1} and set(actual.cleaned_authors) == {""}
    assert spark.read.parquet(f"{output_dir}/profile").first() == (4, 2, 0, 1.0)
    written_rows = read_csv_rows(output_dir / "with_topics")
    assert (
        " ".join(written_rows[0])
        == "Title no. CleanedAbstract CleanedTitle Content Topic TopicName"
    )
    assert sorted(row["no."] for row in written_rows) == ["", "", "7", "8"]

    (input_dir / "raw.csv").write_text("Title,Authors\n")
    with pytest.raises(ValueError, match="raw.csv has no column CleanedTitle"):
        analyze_cleaned_csv(spark, odd_dir, csv_path=input_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_topic_map_matches_dense_svd(spark, request, tables):
    folder = request.getfixturevalue(tables)
    labels = {
        row["record_id"]: row["label"]
        for row in read_table_rows(folder, "paper_vectors")
    }
    papers = read_table_rows(folder, "raw_metadata")
    papers = [row for row in papers if labels.get(row["record_id"]) is not None]
    texts = [f"{row['title'] or ''} {row['abstract'] or ''}" for row in papers]
    assignments = [labels[row["record_id"]] for row in papers]
    entries = [
        {"topic": topic, "term": term, "weight": weight}
        for topic, weights in term_weights(
            texts, assignments, english_stop_words(folder)
        ).items()
        for term, weight in weights.items()
        if topic != -1
    ]
    actual = topics.topic_map(spark, folder).toPandas()
    assert set(actual.topic) == {entry["topic"] for entry in entries}
    assert list(actual.n_papers) == [assignments.count(topic) for topic in actual.topic]
    matrix = geometry.normalise_rows(
        geometry.to_dense_matrix(entries, actual.topic, "topic")
    )
    axes = (matrix @ np.linalg.svd(matrix, full_matrices=False)[2][:2].T).T
    expected = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    np.testing.assert_allclose([actual.x, actual.y], expected, atol=1e-9)


def test_single_topic_query_uses_partition_pruning(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="'all' or one number"):
        topics.titles_by_topic(spark, odd_dir, topic_query="some")
    titles_df = topics.titles_by_topic(spark, odd_dir, tmp_path, topic_query="-1")
    assert re.search(
        r"PartitionFilters: \[[^\]]*topic#\d+ = -1", physical_plan(titles_df)
    )
    rows = titles_df.collect()
    expected = [{"Title": row.title or "", "TopicName": row.topic_name} for row in rows]
    assert expected
    assert_same_rows(read_csv_rows(tmp_path / "topic_-1_titles"), expected)


def test_topic_assignment_with_tied_and_zero_centroids(spark, tmp_path):
    positive_x = [1.0] + [0.0] * 31
    negative_x = [-1.0] + [0.0] * 31
    papers = [
        (positive_x, 7),
        (positive_x, 3),
        (positive_x, 5),
        (negative_x, 5),
        (positive_x, None),
        (negative_x, None),
    ]
    rows = [
        {"record_id": n, "embedding": embedding, "label": label}
        for n, (embedding, label) in enumerate(papers)
    ]
    write_input_table(tmp_path, "paper_vectors", rows)
    assignments = topics.assign_new_papers(spark, tmp_path).collect()
    assert sorted(map(tuple, assignments)) == [(4, 3, 1.0), (5, -1, 0.0)]
    top_topics = (
        topics.topic_probabilities(spark, tmp_path, tmp_path / "out")
        .where("is_top")
        .toPandas()
    )
    assert list(top_topics.sort_values("record_id").topic) == [3, 3, 3, 5, 3, 5]
    logged_mean = float(
        read_run_log_values(spark, tmp_path / "out")["metric", "mean_top_probability"]
    )
    assert logged_mean == pytest.approx(top_topics.probability.mean())
