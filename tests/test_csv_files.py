"""Tests for the CSV jobs, using Python's csv module as the reference."""

import csv
import io
import json
import re

import pytest

from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    to_quoted_csv,
    write_input_table,
    read_run_log_values,
    collect_records,
    run_sql,
    read_table_rows,
    read_text_lines,
)
from titlemill.functions.missing import MISSING_MARKERS
from titlemill.plans import csv_files
from titlemill.sources.formats import HEADERS
from titlemill.plans.cleaning_sql import CLEANED_METADATA

REQUIRED_COLUMNS = ["Title", "Authors"]
OPTIONAL_COLUMNS = ["Abstract", "Venue", "Publisher", "Year", "DOI"]


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_input_files(folder):
    for file in read_table_rows(folder, "csv_files"):
        text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *rows = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        yield file, header, rows


def to_typed_record(header, row):
    values = dict(reversed(list(zip(header, row + [""] * len(header)))))
    record = {
        name: values.get(name, "") for name in REQUIRED_COLUMNS + OPTIONAL_COLUMNS
    }
    record = {
        name: None if value in MISSING_MARKERS else value
        for name, value in record.items()
    }
    year_match = re.fullmatch(r" *([0-9]{4})(\.0)? *", record["Year"] or "")
    record["Year"] = year_match and int(year_match[1])
    return {
        name.lower().replace("year", "pub_year"): value
        for name, value in record.items()
    }


def accepted_records(folder):
    for file, header, rows in parse_input_files(folder):
        for rec_no, row in enumerate(rows, start=1):
            if set(REQUIRED_COLUMNS) <= set(header) and len(row) <= len(header):
                keys = {"file_id": file["file_id"], "rec_no": rec_no}
                yield file, header, keys, to_typed_record(header, row)


def test_header_check(spark, folder):
    expected = [
        {
            "file_id": file["file_id"],
            "accepted": set(REQUIRED_COLUMNS) <= set(header),
            "found_columns": header,
            "missing_required": [
                name for name in REQUIRED_COLUMNS if name not in header
            ],
            "missing_optional": [
                name for name in OPTIONAL_COLUMNS if name not in header
            ],
            "n_records": len(rows),
            "n_short": sum(len(row) < len(header) for row in rows),
            "n_long": sum(len(row) > len(header) for row in rows),
        }
        for file, header, rows in parse_input_files(folder)
    ]
    assert_same_rows(
        collect_records(csv_files.csv_header_check(spark, folder)), expected
    )


def test_load_csv_files(spark, folder, tmp_path):
    expected = [keys | values for _, _, keys, values in accepted_records(folder)]
    assert_same_rows(
        collect_records(csv_files.load_csv_files(spark, folder, tmp_path)), expected
    )

    expected_rejects = set()
    for file, header, rows in parse_input_files(folder):
        overlong_rec_nos = [
            rec_no for rec_no, row in enumerate(rows, start=1) if len(row) > len(header)
        ]
        rejected_rec_nos = (
            overlong_rec_nos if set(REQUIRED_COLUMNS) <= set(header) else [0]
        )
        expected_rejects |= {(file["file_id"], rec_no) for rec_no in rejected_rec_nos}
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert {(row.file_id, row.rec_no) for row in rejects} == expected_rejects
    assert all(("columns found" in row.reason) == (row.rec_no == 0) for row in rejects)


def test_clean_csv_files(spark, folder, tmp_path):
    accepted = list(accepted_records(folder))
    papers = [
        row | {"record_id": n, "pub_year": None} for n, (*_, row) in enumerate(accepted)
    ]
    write_input_table(tmp_path, "raw_metadata", papers)
    write_input_table(tmp_path, "word_lists", read_table_rows(folder, "word_lists"))
    cleaned = {row["record_id"]: row for row in run_sql(tmp_path, CLEANED_METADATA)}
    expected = [
        keys
        | {
            "output_name": re.sub(
                r"(\.[^.]*)?$", r"_cleaned\1", file["file_name"], count=1
            ),
            "cleaned_title": cleaned[n]["cleaned_title"],
            "cleaned_authors": cleaned[n]["cleaned_authors"],
            "cleaned_abstract": (
                cleaned[n]["cleaned_abstract"] if "Abstract" in header else None
            ),
        }
        for n, (file, header, keys, _) in enumerate(accepted)
    ]
    out_dir = tmp_path / "out"
    assert_same_rows(
        collect_records(csv_files.clean_csv_files(spark, folder, out_dir)), expected
    )

    def get_output_header(header):
        present = (name for name in OPTIONAL_COLUMNS if name in header)
        optional = [name.replace("Abstract", "CleanedAbstract") for name in present]
        return [*REQUIRED_COLUMNS, "CleanedTitle", "CleanedAuthors", *optional]

    assert int(read_run_log_values(spark, out_dir)["metric", "records_cleaned"]) == len(
        accepted
    )
    expected_files = {
        file["file_id"]: [get_output_header(header)]
        for file, header, _ in parse_input_files(folder)
        if set(REQUIRED_COLUMNS) <= set(header)
    }
    for n, (file, header, _, values) in enumerate(accepted):
        fields = {
            HEADERS.get(name): value for name, value in (cleaned[n] | values).items()
        }
        row = [
            "" if fields[name] is None else str(fields[name])
            for name in get_output_header(header)
        ]
        expected_files[file["file_id"]].append(row)
    actual = sorted(list(row.items()) for row in read_csv_rows(out_dir / "cleaned"))
    assert actual == sorted(
        list(zip(columns, row))
        for columns, *rows in expected_files.values()
        for row in rows
    )

    csv_files.clean_csv_files(spark, folder, out_dir, per_file=True)
    for file_id, rows in expected_files.items():
        [path] = out_dir.glob(f"cleaned/output_name=*/file_id={file_id}/part-*")
        assert path.read_bytes().decode() == to_quoted_csv(rows)


def test_csv_to_json(spark, folder, tmp_path):
    fields_by_record = {
        (
            file["file_id"],
            rec_no,
            re.sub(r"\.[^.]*$", "", file["file_name"]) + ".json",
        ): list(dict(zip(header, row + [""] * len(header))).items())
        for file, header, rows in parse_input_files(folder)
        for rec_no, row in enumerate(rows, start=1)
    }
    columns = ("file_id", "rec_no", "field_name", "field_value", "json_name")
    expected = [
        dict(zip(columns, (file_id, rec_no, *field, json_name)))
        for (file_id, rec_no, json_name), fields in fields_by_record.items()
        for field in fields
    ]
    converted_df = csv_files.csv_to_json(spark, folder, tmp_path, per_file=True)
    assert_same_rows(collect_records(converted_df), expected)

    lines = read_text_lines(tmp_path / "records")
    for line, parsed in zip(lines, map(json.loads, lines)):
        *record_key, record = parsed.values()
        assert list(record.items()) == fields_by_record[tuple(record_key)]
        assert line == json.dumps(parsed, ensure_ascii=False, separators=(",", ":"))
    assert read_run_log_values(spark, tmp_path)["metric", "records_converted"] == str(
        len(fields_by_record)
    )

    for file in read_table_rows(folder, "csv_files"):
        [path] = tmp_path.glob(f"arrays/json_name=*/file_id={file['file_id']}/part-*")
        file_records = [
            fields
            for (file_id, *_), fields in fields_by_record.items()
            if file_id == file["file_id"]
        ]
        assert json.loads(path.read_bytes(), object_pairs_hook=list) == file_records


def test_rerun_after_schema_change_leaves_no_stale_records(spark, tmp_path):
    write_input_table(tmp_path, "word_lists", [])
    for text in ("Title,Authors,DOI\nold,A,1", "Title,Authors\nnew,A"):
        write_input_table(
            tmp_path,
            "csv_files",
            [{"file_id": 1, "file_name": "a.csv", "csv_text": text}],
        )
        csv_files.clean_csv_files(spark, tmp_path, tmp_path / "out")
    assert [row["Title"] for row in read_csv_rows(tmp_path / "out/cleaned")] == ["new"]


def test_cleans_non_english_files_from_csv_path(spark, odd_dir, tmp_path):
    (tmp_path / "papers.csv").write_text(
        "Authors,Title,Year\nA - B,Le chat of mice,1999\n"
    )
    [row] = csv_files.clean_csv_files(
        spark,
        odd_dir,
        tmp_path / "out",
        csv_path=f"{tmp_path}/*.csv",
        language="french",
    ).collect()
    assert (row.output_name, row.cleaned_title) == (
        "papers_cleaned.csv",
        "chat of mouse",
    )
    missing_columns = spark.read.parquet(str(tmp_path / "out/absent_columns")).collect()
    assert [row.column for row in missing_columns] == [
        "Abstract",
        "Venue",
        "Publisher",
        "DOI",
    ]


def test_very_long_fields_and_records(spark, tmp_path):
    long_field = 'a "b",\n' * 50_000
    wide_record = "x," * 20_000
    text = (
        f'Title,Authors\n"{long_field.replace('"', '""')}",lone\rreturn\n{wide_record}'
    )
    write_input_table(
        tmp_path,
        "csv_files",
        [{"file_id": 1, "file_name": "long.csv", "csv_text": text}],
    )
    [row] = csv_files.load_csv_files(spark, tmp_path).collect()
    assert (row.title, row.authors) == (long_field, "lone\rreturn")
