"""Tests for extracting records from landed pages and API responses. All pages are synthetic."""

import html
import json
import re
import time
from collections import Counter

import pytest

from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    read_csv_rows,
    write_input_table,
    read_run_log_values,
    collect_records,
    run_sql,
    read_table_rows,
)
from titlemill.plans import collection, collection_sql
from titlemill.sources.html_results import ResultSelectors, extract_hits
from titlemill.streaming.ingest import stream_collect_titles


def block(inner_html):
    return f'<div class="gs_r"><div class="gs_ri">{inner_html}</div></div>'


def make_title_block(inner_html):
    return block(f'<h3 class="gs_rt">{inner_html}</h3>')


PAGES = {
    "": [],
    block(
        '<h3 class="gs_rt"><a href="/a?b=1&amp;c=2">T</a></h3><div class="gs_a">A</div>'
    ): [("T", "A", "/a?b=1&c=2")],
    make_title_block("One <b> two </b>&nbsp;three<br> four"): [
        ("Onetwothreefour", None, None)
    ],
    make_title_block("a < b &lt;i&gt; &hellip;"): [("a < b <i> …", None, None)],
    make_title_block(" &nbsp; "): [],
    make_title_block('<a name="x">T</a><a href="/second">U</a>'): [("TU", None, None)],
    make_title_block("<a title='a > b' data-href='#' href=/x>T</a>"): [
        ("T", None, "/x")
    ],
    make_title_block(
        "T<script>var a = '</h3>x';</script><style>b {}</style><!-- </h3> -->U"
    ): [("TU", None, None)],
    f"<!-- {make_title_block('hidden')} --><script>{make_title_block('hidden')}</script>": [],
    '<DIV CLASS="x gs_r"><div class=gs_ri><H3 CLASS=gs_rt>T</H3></div></DIV>': [
        ("T", None, None)
    ],
    block('<h3 class="GS_RT">T</h3>'): [],
    '<div class="gs_r"><div class="gs_rib"><h3 class="gs_rt">T</h3></div></div>': [],
    '<div class="gs_r"><div class="gs_ri"></div><h3 class="gs_rt">outside</h3></div>': [],
    block(
        '<h3 class="gs_rt">T</h3><div class="gs_age">x</div><div class="gs_a"> </div>'
    ): [("T", "", None)],
    block('<h3 class="gs_rt"><b>open')
    + "after"
    + make_title_block("next</span>"): [
        ("open", None, None),
        ("next", None, None),
    ],
    f'<div class="gs_r">{make_title_block("nested")}</div>': [("nested", None, None)]
    * 2,
    '<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt">cut R&D': [
        ("cut R&D", None, None)
    ],
    '<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt">cut<a href="/x': [
        ("cut", None, None)
    ],
    '<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt">cut<!-- <b>x': [
        ("cut", None, None)
    ],
    "<![odd]>" + make_title_block("T"): [("T", None, None)],
}


@pytest.mark.parametrize("body", PAGES)
def test_extract_hits(body):
    assert [tuple(hit.values()) for hit in extract_hits(body)] == PAGES[body]


def test_unclosed_elements_are_parsed_in_linear_time():
    # Synthetic input: every block is unclosed and contains an unmatched end tag.
    block = "<div class=gs_r><div class=gs_ri><h3 class=gs_rt>T<b>x</h3></span><p>"
    start_time = time.process_time()
    hits = extract_hits(block * 20_000)
    assert hits == [{"title": "Tx", "authors": None, "link": None}] * 20_000
    assert time.process_time() - start_time < 10


def test_extract_hits_with_custom_selectors():
    selectors = ResultSelectors(block="li", entry="article", title="h2", byline="p.by")
    body = '<ul><li><article><h2><a href="/x">T</a></h2><p>no</p><p class="by">A</p></article></ul>'
    assert extract_hits(body, selectors) == [
        {"title": "T", "authors": "A", "link": "/x"}
    ]


def extract_hits_with_regex(body):
    """Extract reference hits with regexes, relying on the landed pages' regular structure."""
    tag_pattern = r"""<(?:"[^"]*"|'[^']*'|[^>"'])*>"""

    def extract_text(markup):
        return "".join(
            html.unescape(fragment).strip()
            for fragment in re.split(tag_pattern, markup)
        )

    visible_html = re.sub(r"(?s)<!--.*?-->|<script>.*?</script>", "", body)
    for entry in visible_html.split('<div class="gs_ri">')[1:]:
        heading = re.match(r'(?is)<h3 class="?gs_rt"?>(.*?)(?:</h3>|$)', entry)
        before_snippet = entry.split("gs_rs")[0]
        byline = re.search(
            r'(?s)<div class="?gs_a(?: gs_more)?"?>(.*?)</div>', before_snippet
        )
        if heading and extract_text(heading[1]):
            link = re.search(r""" href=["']([^"']*)""", heading[1])
            yield extract_text(heading[1]), byline and extract_text(
                byline[1]
            ), link and html.unescape(link[1])


def expected_html_records(folder):
    return [
        {"page_id": page["page_id"], "pos": pos, "run_id": page["run_id"]}
        | dict(zip(("title", "authors", "link"), hit))
        for page in read_table_rows(folder, "result_pages")
        if (page["body_format"], page["http_status"]) == ("html", 200)
        for pos, hit in enumerate(extract_hits_with_regex(page["body"] or ""))
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_page_jobs_match_reference_implementation(spark, request, tables):
    folder = request.getfixturevalue(tables)
    html_records = expected_html_records(folder)
    assert_same_rows(
        collect_records(collection.collect_html_titles(spark, folder)), html_records
    )

    expected = html_records + run_sql(folder, collection_sql.JSON_TITLES)
    streamed_df = stream_collect_titles(spark, folder).drop(
        "search_query", "fetched_at"
    )
    assert_same_rows(collect_records(streamed_df), expected)

    counts_by_page = Counter(row["page_id"] for row in expected)
    outcomes = collect_records(collection.page_outcomes(spark, folder))
    assert len(outcomes) == len(read_table_rows(folder, "result_pages"))
    assert all(row["n_records"] == counts_by_page[row["page_id"]] for row in outcomes)


@pytest.fixture
def failing_pages(spark, tmp_path):
    pages = [
        ("html", 200, make_title_block("T")),
        ("html", None, make_title_block("T")),
        ("html", 429, make_title_block("T")),
        ("json", 200, ""),
        ("json", 200, '{"organic_results": [{}]} trailing'),
        ("json", 200, "null"),
        ("html", 200, "Prove that you are a person. " * 50),
        ("xml", 200, make_title_block("T")),
        ("json", 200, '{"organic_results": [null, {}]}'),
        ("json", 200, '{"page": 1, "page": 2, "organic_results": [{"title": "T"}]}'),
    ]
    fields = ("body_format", "http_status", "body")
    rows = [
        {"page_id": n, "run_id": 1, **dict(zip(fields, page))}
        for n, page in enumerate(pages)
    ]
    return write_input_table(tmp_path / "in", "result_pages", rows)


def test_page_outcomes_report_first_failure_reason(spark, failing_pages):
    outcomes = (
        collection.page_outcomes(spark, failing_pages).orderBy("page_id").collect()
    )
    assert [row.reason for row in outcomes] == [
        None,
        "no_response",
        "http_error",
        "no_body",
        "bad_json",
        "no_records",
        "no_records",
        "no_records",
        None,
        None,
    ]
    assert all((row.status == "success") == (row.reason is None) for row in outcomes)


def test_only_well_formed_json_produces_records(spark, tmp_path):
    # A valid response body and deliberately malformed variants of it.
    valid_body = '{"organic_results": [{"title": "T"}]}'
    suffixes = [
        "",
        " \n",
        "}",
        "]",
        "]}",
        ",",
        ", 1",
        ', "x": 2',
        valid_body,
        '], "values": [1',
    ]
    bodies = [valid_body + suffix for suffix in suffixes] + [
        valid_body[:-1],
        " ",
        valid_body.replace('"', "'"),
    ]
    base_page = {"run_id": 1, "body_format": "json", "http_status": 200}
    pages = [base_page | {"page_id": n, "body": body} for n, body in enumerate(bodies)]
    for row in collection.page_outcomes(
        spark, write_input_table(tmp_path, "result_pages", pages)
    ).collect():
        try:
            expected = (len(json.loads(bodies[row.page_id])["organic_results"]), None)
        except ValueError:
            expected = (0, "bad_json")
        assert (row.n_records, row.reason) == expected, bodies[row.page_id]


def test_writes_title_files_and_reports(spark, failing_pages, tmp_path):
    for _ in range(2):
        collection.collect_html_titles(spark, failing_pages, tmp_path / "html")
    assert read_csv_rows(tmp_path / "html/titles") == [
        {"Title": "T", "Authors": "", "link": ""}
    ]
    [empty_page] = spark.read.parquet(str(tmp_path / "html/empty_pages")).collect()
    assert (empty_page.page_id, len(empty_page.body_start)) == (6, 500)

    collection.collect_json_titles(spark, failing_pages, tmp_path / "json")
    assert len(read_csv_rows(tmp_path / "json/titles")) == 2
    unreadable_pages = spark.read.parquet(
        str(tmp_path / "json/unreadable_pages")
    ).collect()
    assert {row.page_id for row in unreadable_pages} == {3, 4}


@pytest.mark.parametrize("answered_id, n_papers", [("a", 1), ("other", 0)])
def test_metadata_file_and_run_log(spark, tmp_path, answered_id, n_papers):
    bodies = [
        ("fetch_id", '{"data": [{"paperId": "a"}]}'),
        ("fetch_metadata", f'[{{"paperId": "{answered_id}", "year": 2001}}]'),
        ("fetch_metadata", '[{"paperId": "a", "ye'),
    ]
    responses = [
        {
            "response_id": n,
            "request_type": request_type,
            "body": body,
            "fetched_at": timestamp_at(n),
        }
        | {"run_id": 1, "http_status": 200}
        for n, (request_type, body) in enumerate(bodies)
    ]
    write_input_table(tmp_path, "collect_runs", [])
    write_input_table(tmp_path, "api_responses", responses)
    out_dir = tmp_path / "out"
    assert (
        collection.collect_paper_metadata(spark, tmp_path, out_dir).count() == n_papers
    )

    assert (out_dir / "papers").exists() == bool(n_papers)
    headers = ["Title", "Abstract", "Authors", "Venue", "Publisher", "Year", "DOI"]
    expected = dict(zip(headers, ["N/A", "N/A", "", "N/A", "N/A", "2001", "N/A"]))
    assert_same_rows(read_csv_rows(out_dir / "papers"), [expected] * n_papers)
    assert (
        spark.read.parquet(str(out_dir / "unreadable_responses")).first().response_id
        == 2
    )
    log = read_run_log_values(spark, out_dir)
    assert log["metric", "papers_saved"] == str(n_papers)
    assert float(log["metric", "last_success_unixtime"]) == timestamp_at(1).timestamp()


def test_extract_hits_handles_truncation_at_any_offset():
    link = "http://x.example/ab"
    byline = '<div class="gs_a">'
    page = (
        f'<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt">R&D<a href={link}>work</a></h3>'
        f"<!-- note -->{byline}Xu</div></div></div>"
    )
    for end in range(len(page) + 1):
        truncated = page[:end]
        title = (
            truncated.partition('"gs_rt">')[2][:3]
            + truncated.partition(f"{link}>")[2][:4]
        )
        expected_hit = {
            "title": title,
            "authors": (
                truncated.partition(byline)[2][:2] if byline in truncated else None
            ),
            "link": link if f"{link}>" in truncated else None,
        }
        assert extract_hits(truncated) == ([expected_hit] if title else [])
