"""Tests for landing raw files as input tables and running downstream jobs on them."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tests.helpers import assert_same_rows, collect_records, read_table_rows
from tests.test_collection import make_title_block
from tests.test_csv_files import OPTIONAL_COLUMNS, accepted_records
from titlemill.plans import cleaning, collection, csv_files, landing
from titlemill.plans.cleaning_sql import CLEANED_TITLES


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_lands_csv_files_as_title_and_metadata_corpora(
    spark, request, tables, tmp_path
):
    folder = request.getfixturevalue(tables)
    sorted_records = sorted(
        accepted_records(folder), key=lambda record: tuple(record[2].values())
    )
    expected, papers = [], {}
    for source_id, (_, header, keys, values) in enumerate(sorted_records, start=1):
        corpus = "metadata" if set(OPTIONAL_COLUMNS) & set(header) else "titles"
        expected.append(
            {"corpus": corpus, "source_id": source_id, **keys, "title": values["title"]}
        )
        papers[source_id] = values | {
            "pub_year": values["pub_year"] and str(values["pub_year"])
        }
    assert_same_rows(
        collect_records(landing.land_csv_corpus(spark, folder, tmp_path)), expected
    )

    for corpus, id_col in (("titles", "row_id"), ("metadata", "record_id")):
        landed = {
            row[id_col]: row for row in read_table_rows(tmp_path, f"raw_{corpus}")
        }
        assert set(landed) == {
            row["source_id"] for row in expected if row["corpus"] == corpus
        }
        for source_id, row in landed.items():
            assert {name: row.get(name) for name in papers[source_id]} == papers[
                source_id
            ]
            assert row["saved_at"] is not None

    csv_files.load_csv_files(spark, folder, tmp_path / "loaded")
    expected_rejects = collect_records(spark.read.parquet(f"{tmp_path}/loaded/rejects"))
    assert expected_rejects or tables == "empty_dir"
    assert_same_rows(read_table_rows(tmp_path, "csv_rejects"), expected_rejects)


def test_initial_run_requires_only_csv_file_and_dictionary(spark, tmp_path):
    # Minimal synthetic data in WordNet's file format.
    (tmp_path / "index.noun").write_text(
        "  1 licence text\nmouse n 4 1 @ \nstudy n 10 2 @ ~ \n"
    )
    (tmp_path / "noun.exc").write_text("mice mouse\naxes ax axis\n")
    (tmp_path / "hits.csv").write_text("Title,Authors\nThe studies of mice,A - B\n")
    tables_dir = tmp_path / "tables"
    word_lists = landing.land_word_lists(spark, tmp_path, tables_dir).toPandas()
    assert sorted(word_lists.word[word_lists.list_name == "noun"]) == ["mouse", "study"]
    assert sorted(word_lists.base_form.dropna()) == ["ax", "axis", "mouse"]

    landing.land_csv_corpus(spark, tmp_path, tables_dir, csv_path=f"{tmp_path}/*.csv")
    [row] = cleaning.clean_titles(spark, tables_dir).collect()
    assert (row.cleaned_title, row.cleaned_authors) == ("study mouse", "A")
    with pytest.raises(AnalysisException, match="already exists"):
        landing.land_word_lists(spark, tmp_path, tables_dir)


def test_lands_only_stop_words_without_dictionary(spark, tmp_path):
    names = {
        row.list_name for row in landing.land_word_lists(spark, tmp_path).collect()
    }
    assert names == {"stop_en", "stop_fr", "stop_de", "stop_es"}


def test_lands_saved_html_and_json_pages(spark, tmp_path):
    (tmp_path / "one.html").write_text(make_title_block("Été"), encoding="utf-8")
    (tmp_path / "two.json").write_text('{"organic_results": [{"title": "J"}]}')
    (tmp_path / "notes.txt").write_text(make_title_block("not a page"))
    tables_dir = tmp_path / "tables"
    assert landing.land_result_pages(spark, tmp_path, tables_dir).count() == 2
    assert collection.collect_html_titles(spark, tables_dir).first().title == "Été"
    assert collection.collect_json_titles(spark, tables_dir).first().title == "J"


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_learns_word_vectors_from_edge_case_titles(spark, request, tables):
    rows = landing.learn_token_vectors(spark, request.getfixturevalue(tables)).collect()
    assert bool(rows) == (tables == "odd_dir")
    assert all(
        len(row.weights) == 32 and np.isfinite(row.weights).all() for row in rows
    )
