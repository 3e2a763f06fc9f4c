"""Test that data collected by topic jobs is linear in model size and independent of task count."""

import numpy as np
import pytest

from tests.geometry import make_vector_df
from tests.helpers import write_input_table, physical_plan
from titlemill.operators import lsa
from titlemill.plans.topic_report import learned_topic_report


@pytest.fixture
def fetched_bytes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected during the test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return sizes


@pytest.mark.parametrize("width", [0, 3])
def test_svd_of_empty_matrix_returns_zeros(spark, width):
    entries_df = spark.createDataFrame([], "row bigint, column bigint, value double")
    actual = lsa.truncated_svd_from_entries(entries_df, width)
    np.testing.assert_equal(actual, (np.zeros(2), np.zeros((2, width))))


def test_report_does_not_broadcast_unused_topic_names(spark, tmp_path):
    titles = ["star"] * 12 + ["cell"] * 10
    write_input_table(
        tmp_path,
        "raw_metadata",
        ({"record_id": n, "title": t} for n, t in enumerate(titles)),
    )
    token_vectors = zip(["star", "cell"], np.eye(32).tolist())
    write_input_table(
        tmp_path,
        "token_vectors",
        ({"token": token, "weights": vector} for token, vector in token_vectors),
    )
    report_df = learned_topic_report(
        spark, write_input_table(tmp_path, "word_lists", [])
    )
    actual = sorted(report_df.select("record_id", "topic", "terms").collect())
    assert actual == [
        (n, int(title == "cell"), [title]) for n, title in enumerate(titles)
    ]
    # Expect one broadcast for the yearly topic shares and one for the topic descriptions.
    assert physical_plan(report_df).count("BroadcastExchange") == 2
