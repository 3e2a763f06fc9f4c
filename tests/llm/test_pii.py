"""Tests for format-preserving, consistent and reversible pseudonymisation. All PII is synthetic."""

import re
from datetime import date, datetime
from functools import partial
from ipaddress import IPv4Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_documents_df,
    with_conflicting_columns,
)
from titlemill.llm import jobs
from titlemill.llm.feistel import FeistelCipher
from titlemill.llm.pii import (
    restore_column,
    pseudonymise,
    pseudonymise_text,
    restore_text,
)

TEST_KEY = "a key made up for the tests"
FORTH = FeistelCipher(TEST_KEY).shift
BACK = partial(FeistelCipher(TEST_KEY).shift, by=-1)


def passes_luhn(text):
    digits = [int(digit) for digit in re.findall(r"\d", text)][::-1]
    return (
        sum(digits[::2]) + sum(int(d) for n in digits[1::2] for d in str(2 * n))
    ) % 10 == 0


def passes_iban_check(text):
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def make_date_parser(date_format):
    return lambda text: datetime.strptime(text, date_format)


PII_CASES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5500-0000-0000-0004", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_iban_check),
    ("iban", "BE68 5390 0754 7034", passes_iban_check),
    ("ssn", "123-45-6789", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    ("phone", "+1 (202) 555-0143", re.compile(r"\+1 ").match),
    ("phone", "202.555.0143", bool),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44 ").match),
    ("ipv4", "203.0.113.42", IPv4Address),
    ("email", "Jo.Doe+7@mail.example.org", re.compile(r".*\.org$").match),
    ("date", "2024-02-29", date.fromisoformat),
    ("date", "12/25/1999", make_date_parser("%m/%d/%Y")),
    ("date", "25/12/1999", make_date_parser("%d/%m/%Y")),
    ("date", "01.02.2003", make_date_parser("%d.%m.%Y")),
]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def pseudonymise_value(text):
    return pseudonymise_text(text, FORTH)[0]


@pytest.mark.parametrize("size", [2, 3, 10, 99, 257])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [FORTH(value, size, "tweak") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(encrypted != value for value, encrypted in enumerate(permuted))
    assert [BACK(encrypted, size, "tweak") for encrypted in permuted] == list(
        range(size)
    )


def test_key_and_tweak_change_the_permutation():
    shift_with_other_key = FeistelCipher("another made-up key").shift
    assert (
        len(
            {
                FORTH(7, 10**9, "a"),
                FORTH(7, 10**9, "b"),
                shift_with_other_key(7, 10**9, "a"),
            }
        )
        == 3
    )
    with pytest.raises(ValueError, match="empty"):
        FeistelCipher("")


@pytest.mark.parametrize(("kind", "value", "is_valid"), PII_CASES)
def test_pseudonym_is_valid_and_preserves_format(kind, value, is_valid):
    pseudonym = pseudonymise_value(value)
    assert (
        pseudonym != value and shape(pseudonym) == shape(value) and is_valid(pseudonym)
    )
    text, spans = pseudonymise_text(f"Été: {value} AND ({value}).", FORTH)
    assert text == f"Été: {pseudonym} AND ({pseudonym})."
    assert [(span_kind, text[start:end]) for span_kind, start, end in spans] == [
        (kind, pseudonym)
    ] * 2


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_value("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_value("4111111111111111")
    assert pseudonymise_value("+12025550143")[2:] == pseudonymise_value(
        "202-555-0143"
    ).replace("-", "")
    assert (
        pseudonymise_value("JO@EXAMPLE.ORG")
        == pseudonymise_value("jo@example.org").upper()
    )
    day = date.fromisoformat(pseudonymise_value("2020-03-07"))
    assert pseudonymise_value("March 7, 2020") == f"{day:%B} {day.day}, {day.year}"
    assert (
        pseudonymise_value("07.03.2020 2020-03-07T10:00")
        == f"{day:%d.%m.%Y} {day}T10:00"
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 GB83WEST12345698765432 000-12-3456 2023-02-29 31/31/2000",
        "256.1.1.1 1.2.3.4.5 01.2.3.4 version 3.11.2 pi 3.4111111111111111 in 1999",
        "x4111111111111111 4111111111111111x a@b @home 1700000000000",
        "9" * 100_000 + " " + "a." * 100_000 + " " + "@" * 100_000,
    ],
    ids=["failed checks", "other numbers", "parts of words", "long runs"],
)
def test_non_pii_lookalikes_are_unchanged(text):
    assert pseudonymise_text(text, FORTH) == (text, [])


def test_detects_adjacent_pii_values():
    for _, first, _ in PII_CASES:
        for _, second, _ in PII_CASES:
            assert (
                pseudonymise_value(f"{first} {second}")
                == f"{pseudonymise_value(first)} {pseudonymise_value(second)}"
            )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([value for _, value, _ in PII_CASES])
        | st.sampled_from(
            ["3/7/2020", "3/07/2020", "05 May 1950", "Sep 9, 2001", "1.1.1900"]
        )
        | st.text("0123456789 .-/+()@aé\n", max_size=12)
    )
)
def test_any_text_can_be_restored(parts):
    assert restore_text(*pseudonymise_text("".join(parts), FORTH), BACK) == "".join(
        parts
    )


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(20, "Born May 1, 1980.")] * 2,
        (None, "x " * 50_000 + "203.0.113.42"),
    ]

    def make_df(records):
        return with_conflicting_columns(make_documents_df(spark, records)).withColumn(
            "n_chars", length("text").cast("bigint")
        )

    actual_df = pseudonymise(make_df(rows), TEST_KEY)
    expected_df = make_df(
        [(doc_id, text and pseudonymise_value(text)) for doc_id, text in rows]
    )
    assert actual_df.dtypes == expected_df.dtypes and sorted_rows(
        actual_df
    ) == sorted_rows(expected_df)
    assert pseudonymise(make_documents_df(spark, []), TEST_KEY).collect() == []


def test_job_pseudonymises_sample_data_reversibly(spark, small_dir):
    spark.conf.set(jobs.SECRET_CONFIG_KEY, TEST_KEY)
    result_df = jobs.pseudonymised_documents(spark, small_dir)
    spark.conf.unset(jobs.SECRET_CONFIG_KEY)
    rows = result_df.withColumn(
        "original", restore_column(col("text"), col("spans"), TEST_KEY)
    ).collect()
    source_texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert {row.doc_id: row.original for row in rows} == source_texts
    assert any(row.n_spans for row in rows)
    for row in rows:
        pii_values = re.findall(
            r"\w+@\w+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+", row.original
        )
        assert not any(value in row.text for value in pii_values)
        assert (row.text == row.original) == (row.n_spans == 0)
