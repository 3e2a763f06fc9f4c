"""Test tokenisation, lemmatisation and the cleaning jobs."""

import csv
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, struct

from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    to_quoted_csv,
    write_input_table,
    physical_plan,
    collect_records,
    read_table_rows,
)
from titlemill.functions.payloads import to_json_record
from titlemill.functions.text import parse_byline, clean_byline, log_key
from titlemill.functions.tokens import cloud_words, word_tokens
from titlemill.operators import lexicon
from titlemill.operators.cleaning import TextCleaner, clean_papers
from titlemill.plans import cleaning
from titlemill.runtime import create_small_dataframe
from titlemill.sources.formats import read_csv
from titlemill.sources.tables import read_table


def evaluate(spark, column_fn, texts):
    df = create_small_dataframe(spark, zip(texts), "text string").select(
        "text", column_fn(col("text"))
    )
    return dict(df.collect())


def word_lists(spark, stop="", nouns="", irregular=()):
    rows = [(word, "stop_en", None) for word in stop.split()]
    rows += [(word, "noun", None) for word in nouns.split()]
    rows += [(word, "irregular", base) for word, base in irregular]
    return create_small_dataframe(
        spark, rows, "word string, list_name string, base_form string"
    )


def test_word_tokens(spark):
    expected = {
        None: "",
        "X-ray and/or 4.0 by John W. Miles.": "x-ray and/or 4.0 by john w. miles .",
        "It ends. It goes on. and on": "it ends . it goes on. and on",
        'He said "no." ': "he said `` no . ''",
        '("quoted")"': "( `` quoted '' ) ''",
        "Don't, they'll; it's 's n't": "do n't , they 'll ; it 's 's n't",
        "shouldn't've": "shouldn't 've",
        "1,000 at 12:30: a,b": "1,000 at 12:30 : a , b",
        "wait.... so---no..": "wait ... . so -- -no..",
        "a\N{NO-BREAK SPACE}b\N{THIN SPACE}c\nd": "a b c d",
        "𝒜𝒜. B 𝒜. B": "𝒜𝒜 . b 𝒜. b",
    }
    actual = evaluate(spark, word_tokens, expected)
    assert {text: " ".join(tokens) for text, tokens in actual.items()} == expected


def test_cloud_words(spark):
    expected = {
        None: [],
        "It's 's ''tis O'Neil's": ["it", "s", "tis", "o'neil"],
        "cats' a''s it's's": ["cats'", "a'", "it's"],
        "2019 90's 1's's 3d 4.0 ２": ["1's", "3d", "２"],
        "a'" * 20_000: ["a'" * 20_000],
    }
    assert evaluate(spark, cloud_words, expected) == expected


def test_titles_are_cleaned_and_lemmatised(spark):
    word_lists_df = word_lists(
        spark,
        stop="a of the and on has what",
        nouns="physic physics technology rotavirus method mile matter",
    )
    expected = {
        "Review of particle physics": "review particle physic",
        "The power of abnormal-social work : a review .": "power abnormal-social work review",
        "Industry 4.0 and related technologies": "industry 4.0 related technology",
        "A review of micropumps": "review micropumps",
        "Rotaviruses: a review": "rotavirus review",
        "Mixed methods : A paradigm whose time has come": "mixed method paradigm whose time come",
        "Note on a paper of John W. Miles": "note paper john w. mile",
        "Review /teacher learning: What matters": "review /teacher learning matter",
        "The... ": "...",
        "Of the": "",
        None: "",
    }
    titles_df = create_small_dataframe(spark, zip(expected), "title string")
    cleaned_df = TextCleaner(word_lists_df).clean(
        titles_df, ["title"], {"cleaned": col("title")}
    )
    assert dict(cleaned_df.collect()) == expected


def test_lemma_selection(spark):
    word_lists_df = word_lists(
        spark,
        nouns="a leaf leave men man axe axis ax foot feet",
        irregular=[
            ("axes", "axis"),
            ("axes", "axe"),
            ("feet", "foot"),
            ("mice", "mouse"),
        ],
    )
    lemmas = dict(lexicon.build_lemma_table(word_lists_df).collect())
    assert (lemmas["leaves"], lemmas["axes"], lemmas["as"]) == ("leaf", "axe", "a")
    assert not {"men", "feet", "mice"} & set(lemmas)


def test_clean_byline(spark):
    expected = {
        "A Bex-Cor - Annals, 1999 - host": ["A Bex, 1999", "A Bex-Cor, 1999"],
        "A B... , C D..": ["A B , C D"] * 2,
        ", - x": [""] * 2,
        "K X\N{NO-BREAK SPACE}…": ["K X …"] * 2,
        None: [""] * 2,
    }

    def clean_in_both_modes(text):
        return array(clean_byline(text), clean_byline(text, strict=True))

    assert evaluate(spark, clean_in_both_modes, expected) == expected


def test_parse_byline(spark):
    expected = {
        "A Bex-Cor, K Xu - Annals, 1999 - a.example": (
            ["A Bex-Cor", "K Xu"],
            False,
            "Annals",
            1999,
            "a.example",
        ),
        "K Xu… - Notes, Letters - B …, 2001": (
            ["K Xu"],
            True,
            "Notes, Letters - B",
            2001,
            None,
        ),
        "K Xu - 2024 - a.example": (["K Xu"], False, None, 2024, "a.example"),
        "RM Cole - Journal of Stat, 1971 - ARCHIVE": (
            ["RM Cole"],
            False,
            "Journal of Stat",
            1971,
            "ARCHIVE",
        ),
        "K Xu - 2024 - Open Shelf": (["K Xu"], False, None, 2024, "Open Shelf"),
        "K Xu - Expo 2024 - Notes": (["K Xu"], False, "Expo 2024 - Notes", None, None),
        "K Xu - Trans. Soc.": (["K Xu"], False, "Trans. Soc.", None, None),
        "K Xu -": (["K Xu"], False, None, None, None),
        None: (None,) * 5,
    }
    actual = evaluate(
        spark, lambda text: struct(*parse_byline(text).values()), expected
    )
    assert {text: tuple(fields) for text, fields in actual.items()} == expected


def test_log_keys_and_json_escapes(spark):
    assert evaluate(spark, log_key, ["width (cm)"]) == {"width (cm)": "width_cm"}
    actual = evaluate(
        spark, lambda text: to_json_record({"T": text}), ['é/🌱"\\\t\x1f\x7f', ""]
    )
    assert list(actual.values()) == ['{"T":"é/🌱\\"\\\\\\t\\u001F\x7f"}', '{"T":null}']


def test_large_dictionary_join_matches_broadcast(spark, odd_dir):
    papers_df, word_lists_df = (
        read_table(spark, odd_dir, name) for name in ("raw_metadata", "word_lists")
    )
    broadcast_df = clean_papers(papers_df, ["record_id"], TextCleaner(word_lists_df))
    joined_df = clean_papers(
        papers_df, ["record_id"], TextCleaner(word_lists_df, max_broadcast=3)
    )
    assert "Exchange" not in physical_plan(broadcast_df)
    assert "Python" not in physical_plan(joined_df)
    assert_same_rows(collect_records(joined_df), collect_records(broadcast_df))


def test_cleaned_csv_round_trips_after_rerun(spark, odd_dir, tmp_path):
    cleaning.clean_titles(spark, odd_dir, tmp_path)
    cleaned_df = cleaning.clean_titles(spark, odd_dir, tmp_path)
    folder = tmp_path / "titles_cleaned"
    expected = [
        {
            "row_id": str(row["row_id"]),
            "Title": row["title"] or "",
            "Authors": row["authors"] or "",
            "CleanedTitle": row["cleaned_title"],
            "CleanedAuthors": row["cleaned_authors"],
        }
        for row in collect_records(cleaned_df)
    ]
    assert_same_rows(read_csv_rows(folder), expected)
    for path in folder.glob("*.csv"):
        text = path.read_bytes().decode()
        assert text == to_quoted_csv(csv.reader(io.StringIO(text, newline="")))
    reloaded_df = read_csv(spark, str(folder), line_end="\n")
    reloaded_df = reloaded_df.withColumn("row_id", col("row_id").cast("bigint"))
    assert_same_rows(
        collect_records(reloaded_df.fillna("")), collect_records(cleaned_df.fillna(""))
    )


def test_required_and_optional_columns(spark, odd_dir, tmp_path):
    write_input_table(tmp_path, "word_lists", read_table_rows(odd_dir, "word_lists"))
    pq.write_table(
        pa.table({"row_id": [1], "title": ["x"]}), tmp_path / "raw_titles.parquet"
    )
    with pytest.raises(
        ValueError, match=r"\['authors'\].*found: \['row_id', 'title'\]"
    ):
        cleaning.clean_titles(spark, tmp_path)

    papers = pa.table(
        {"record_id": [1], "doi": ["d"], "authors": ["A"], "title": ["Cats"]}
    )
    pq.write_table(papers, tmp_path / "raw_metadata.parquet")
    cleaning.clean_metadata(spark, tmp_path, tmp_path / "out")
    [row] = read_csv_rows(tmp_path / "out")
    assert list(row) == [
        "record_id",
        "Title",
        "Authors",
        "CleanedTitle",
        "CleanedAuthors",
        "DOI",
    ]


def test_language_selects_stop_words(spark, odd_dir):
    word_lists_df = read_table(spark, odd_dir, "word_lists")
    assert (
        lexicon.stop_words(word_lists_df, "French")
        == lexicon.stop_words(word_lists_df, "fr")
        == ["le", "été"]
    )
    with pytest.raises(ValueError, match="frnech"):
        lexicon.stop_words(word_lists_df, "frnech")


def test_json_records_keep_all_keys(spark, small_dir):
    keys = ["Title", "Authors", "CleanedTitle", "CleanedAuthors"]
    for row in collect_records(cleaning.title_records_json(spark, small_dir)):
        assert list(json.loads(row["record"])) == keys
