"""Generate small input tables of edge cases: ties, duplicates, nulls and malformed text.

All content is synthetic test data, including the deliberately corrupted pages and files.
"""

import json
import random

from tests.helpers import timestamp_at, write_input_table
from titlemill.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK = "\N{NO-BREAK SPACE}"
THIN = "\N{THIN SPACE}"

NOUNS = "a cat box glass glasses leaf leave man men study axis ax axe mouse datum bus café".split()
IRREGULAR = [("mice", "mouse"), ("axes", "axis"), ("axes", "axe"), ("data", "datum")]
STOP_WORDS = {
    "en": ["the", "of", "a", "do", "it's", "the"],
    "fr": ["le", "été"],
    "de": ["über"],
}

WORDS = """cats Cats cat boxes glasses glass leaves men studies axes mice data buses cafés as The of
    le été über Über don't it's cat's 'tis they'll O'Neil x-ray and/or 4.0 1,000 12:30 2019 W. naïve
    Straße данные 数据 🌱 H₂O a_b s ss""".split() + [
    "cafe\N{COMBINING ACUTE ACCENT}s",
    "𝒜𝒜",
]
PUNCTUATION_MARKS = [
    *".,:;\"()[]<>?&\\'-",
    "...",
    "....",
    "--",
    "---",
    '."',
    ".)",
    ". ",
    '""',
]
SEPARATORS = [" "] * 8 + ["", "  ", "\t", "\n", "\r\n", NO_BREAK, THIN]
MISSING_VALUES = [None, "", "N/A", "nan", "null", " N/A", " ", NO_BREAK]
BYLINES = [
    "A Bex-Cor - Annals, 1999 - host",
    f"K Xu{NO_BREAK}- Letters,{NO_BREAK}2001{NO_BREAK}-{NO_BREAK}host",
    "A B... , C D..",
    ", - x",
    "A -",
    f"K X{NO_BREAK}…",
    f" ; Ana  Li;Bo Ek; Ana{THIN}Li ;;",
    "Bo Ek; bo ek; Ana Li-Om; C, D",
]
YEARS = [
    "2019",
    "2019.0",
    " 2020 ",
    "2019?",
    "in press",
    "2019\n",
    "20190",
    "２０１９",
    None,
    "N/A",
]


def random_edge_case_text(rng, max_tokens=12):
    tokens = (
        rng.choice(WORDS if rng.random() < 0.7 else PUNCTUATION_MARKS)
        + rng.choice(SEPARATORS)
        for _ in range(rng.randint(1, max_tokens))
    )
    return "".join(tokens).removesuffix(" ")


def _random_title(rng):
    """Return a random title. About a third are case or whitespace variants of the same title."""
    draw = rng.random()
    if draw < 0.33:
        variants = [
            "Cats of boxes studies",
            "CATS  of boxes studies ",
            "cats of boxes studies",
        ]
        return rng.choice(variants)
    return rng.choice(MISSING_VALUES) if draw < 0.43 else random_edge_case_text(rng)


def _random_timestamp(rng):
    """Pick from a small set of timestamps so that ties are common. Some are at day boundaries."""
    return timestamp_at(rng.choice([0, 1.5, 86_399.999999, 86_400, 200_000]))


def _random_vector(rng, cluster_id, noise_std):
    return [float(dim % 5 == cluster_id) + rng.gauss(0, noise_std) for dim in range(32)]


def _maybe_corrupt_payload(rng, payload):
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    invalid_bodies = [
        text[: len(text) // 2],
        text + " x",
        text + text,
        "",
        None,
        "null",
        '{"error": "no"}',
    ]
    return rng.choice(invalid_bodies) if rng.random() < 0.25 else text


def _random_http_status(rng):
    return rng.choice([200] * 6 + [429, None])


def _generate_collect_runs(rng):
    queries = [None, "", " a b ", "x, y,,x", f'"p, q"\r\n{NO_BREAK}r \n\n', "é+&=, \t"]
    return [
        {
            "run_id": run_id,
            "collector": ["html", "json", "metadata"][run_id % 3],
            "query_text": (
                rng.choice(queries)
                if run_id < 26
                else "The cats, box study cat, leaves"
            ),
            "max_pages": rng.choice([None, -1, 0, 1, 4]),
            "id_limit": [None, 3, 0, 5, -1, 10_000][run_id % 6],
            "keeps_raw": run_id < 18,
            "started_at": _random_timestamp(rng),
        }
        for run_id in range(27)
    ]


def _generate_result_pages(rng):
    def random_result():
        valid_result = {
            "title": _random_title(rng),
            "link": "/x",
            "publication_info": {"summary": random_edge_case_text(rng)},
        }
        return rng.choice(
            [valid_result] * 5 + [{}, None, 7, "text", [], {"publication_info": None}]
        )

    def random_html():
        title = random_edge_case_text(rng).replace("&", "&amp;").replace("<", "&lt;")
        entry = (
            f'<h3 class=gs_rt><a href="/x">{title}</a></h3><div class=gs_a>A - B</div>'
        )
        return (
            f'<div class="gs_r"><div class="gs_ri">{entry}</div></div>'
            * rng.randint(0, 3)
        )

    return [
        {
            "page_id": page_id,
            "run_id": rng.randrange(8),
            "search_query": "q",
            "page_no": rng.randrange(5),
            "body_format": body_format,
            "http_status": _random_http_status(rng),
            "body": (
                random_html()
                if body_format == "html"
                else _maybe_corrupt_payload(
                    rng,
                    {
                        "organic_results": [
                            random_result() for _ in range(rng.randrange(5))
                        ]
                    },
                )
            ),
            "fetched_at": _random_timestamp(rng),
        }
        for page_id, body_format in enumerate(["html", "json", "json", "xml"] * 20)
    ]


def _generate_api_responses(rng):
    def random_paper_id():
        return rng.choice(
            [f"p{rng.randrange(14)}"] * 6 + ["", None, " p1", "P1", "é", "🌱", "ｚ"]
        )

    def random_metadata():
        fields = {
            "title": _random_title(rng),
            "abstract": _random_title(rng),
            "venue": rng.choice(["", None, " V "]),
            "year": rng.choice([None, 1999]),
            "authors": rng.choice(
                [None, [], [{"name": "A"}, {}, None, {"name": ""}, {"name": "B"}]]
            ),
            "journal": rng.choice(
                [None, {}, {"name": "", "publisher": "P"}, {"name": "J"}]
            ),
            "externalIds": rng.choice(
                [None, {"CorpusId": 1}, {"DOI": "10.0000/1", "CorpusId": 2}]
            ),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.85
        }
        return rng.choice(
            [{"paperId": random_paper_id(), **sampled_fields}] * 8 + [None, 3]
        )

    def random_payload(request_type):
        if request_type == "fetch_id":
            id_records = [
                rng.choice([{"paperId": random_paper_id()}] * 8 + [{}, None])
                for _ in range(6)
            ]
            return {"data": id_records}
        return rng.choice(
            [[random_metadata() for _ in range(7)]] * 6 + [random_metadata()]
        )

    return [
        {
            "response_id": response_id,
            "run_id": rng.choice([0, 0, 1, 2, 3, 4, 99]),
            "request_type": request_type,
            "search_query": rng.choice([None, "", "q", "Q"]),
            "http_status": _random_http_status(rng),
            "body": _maybe_corrupt_payload(rng, random_payload(request_type)),
            "fetched_at": _random_timestamp(rng),
        }
        for response_id, request_type in enumerate(
            ["fetch_id", "fetch_id", "fetch_metadata"] * 30
        )
    ]


CSV_TEXTS = [
    None,
    "",
    "\n\r\n",
    "\N{BYTE ORDER MARK}",
    "Title,Authors",
    '\N{BYTE ORDER MARK}"Title","Authors"\r\n'
    '"a, ""b""\r\nc",d\\\r\n\r\nN/A,""\r\nshort\r\nx,y,z\r\n',
    '\n\nAuthors,Year,Title,Title,DOI\nA - B, 2019.0 ,Cats,Boxes,nan\n,,,,\n""\n"open,\nto the end',
    "Title,Abstract,Authors,Venue,Publisher,Year,DOI\n"
    'say "hi","x"y,é,V,P,2019?,1\nCats,,A\nCats,,A',
    "title,authors\n mice ,A\n",
    "Title, Authors,,\n1,2,3,4\n",
]


def _generate_csv_files(rng):
    file_names = ["a.csv", "b.v2.csv", "plain", ".hidden", "ends."]
    return [
        {
            "file_id": n,
            "file_name": file_names[n % 5],
            "csv_text": text,
            "landed_at": _random_timestamp(rng),
        }
        for n, text in enumerate(CSV_TEXTS)
    ]


def _generate_raw_titles(rng):
    return [
        {
            "row_id": (index - 100) * 2**40,
            "run_id": rng.randrange(6),
            "search_query": rng.choice(["hot", "hot", "Hot", "", f"rare {index % 20}"]),
            "title": _random_title(rng),
            "authors": rng.choice(BYLINES + MISSING_VALUES),
            "link": rng.choice(["/x", *MISSING_VALUES]),
            "saved_at": _random_timestamp(rng),
        }
        for index in rng.sample(range(400), 400)
    ]


def _generate_raw_metadata(rng):
    papers = [
        {
            "record_id": record_id,
            "run_id": 1,
            "title": _random_title(rng),
            "abstract": rng.choice(
                [random_edge_case_text(rng, 60), rng.choice(MISSING_VALUES)]
            ),
            "authors": rng.choice(BYLINES + MISSING_VALUES[:4]),
            "venue": rng.choice([" V ", *MISSING_VALUES]),
            "publisher": rng.choice(["P, Ltd.", *MISSING_VALUES]),
            "pub_year": rng.choice(YEARS),
            "doi": rng.choice(["10.0000/1", *MISSING_VALUES]),
            "saved_at": _random_timestamp(rng),
        }
        for record_id in range(-10, 150)
    ]
    return [
        *papers,
        {"record_id": 500, "run_id": 1, "title": "The", "saved_at": timestamp_at(0)},
    ]


def _generate_paper_vectors(rng):
    invalid_vectors = [None, [], [1.0] * 31, [1.0] * 33, [0.0] * 32, [-0.0] * 32]
    invalid_vectors += [
        [value] + [1.0] * 31 for value in (None, NAN, INFINITY, -INFINITY)
    ]
    duplicate_vector = _random_vector(rng, 0, 0.1)

    def random_paper(record_id):
        cluster_id = rng.randrange(4)
        embedding = rng.choice(
            [
                duplicate_vector,
                _random_vector(rng, cluster_id, 0.1),
                _random_vector(rng, cluster_id, 0.17),
            ]
        )
        return {
            "record_id": record_id,
            "embedding": (
                invalid_vectors[record_id % 10] if record_id < 20 else embedding
            ),
            "label": rng.choice([cluster_id] * 6 + [None, None, -1, -7]),
            "tagger_label": rng.choice([cluster_id, 0, 12, None]),
        }

    singleton_paper = {
        "record_id": 500,
        "embedding": _random_vector(rng, 4, 0.1),
        "label": 40,
        "tagger_label": 0,
    }
    return [*map(random_paper, range(170)), singleton_paper]


def _generate_request_events(rng):
    def random_event(event_id):
        end_seconds = rng.choice(
            [0, 15, 299.999999, 300, 600, 600.000001, 86_400, rng.uniform(0, 2000)]
        )
        return {
            "event_id": event_id,
            "run_id": rng.choice([0, 0, 1, 2, 99]),
            "request_type": rng.choice(["page", "page", "fetch_id"]),
            "status": rng.choice(["success", "failure", "Success"]),
            "raised": rng.random() < 0.2,
            "n_items": rng.choice([None, 0, 2**31 - 1]),
            "duration_s": rng.choice(
                [None, NAN, INFINITY, 0.005, 0.1, 10.0, -1.0, rng.expovariate(1)]
            ),
            "ts": timestamp_at(end_seconds),
            "arrived_at": timestamp_at(
                rng.choice([end_seconds, end_seconds + 5, 1800, 90_000])
            ),
        }

    events = list(map(random_event, range(200)))
    # Simulate a retry storm in which only every eighth request succeeds.
    retry_statuses = {n: "failure" if n % 8 else "success" for n in range(200, 260)}
    events += [
        random_event(n) | {"run_id": 3, "status": status}
        for n, status in retry_statuses.items()
    ]
    return events + rng.choices(events, k=40)


def _generate_metric_samples(rng):
    series = [
        ("requests_total", "success"),
        ("requests_total", "failure"),
        ("request_duration_seconds_bucket", "+Inf"),
        ("request_duration_seconds_sum", ""),
        ("last_scrape_unixtime", ""),
        ("subtotal", ""),
    ]
    seconds = [
        0,
        0.5,
        15,
        15.000001,
        315,
        1490,
        1500,
        1515,
        1785,
        1799,
        1800,
        1801,
        2100,
        2400,
    ]
    samples = [
        {
            "target_host": host,
            "metric": metric,
            "label_value": label,
            "ts": timestamp_at(second),
            "sample_value": 0.0 if second == 0 else rng.choice([None, NAN, *range(12)]),
        }
        for host in ("", "a", "b")
        for metric, label in series
        for second in rng.sample([*seconds, 2100.000001, 2250, 2399], 15)
    ]
    return samples + rng.choices(samples, k=60)


def _generate_run_log(rng):
    run_names = ["analysis_titles", "analysis_metadata", "analysisX"]
    run_names += ["rf_n10_d5", "rf_n50_dNone", "rfX"]
    keys = [f"silhouette_score_k{k}" for k in (1, 2, 3, 10, 11, "02")]
    keys += ["accuracy", "f1_score", "n_estimators", "max_depth"]
    values = [
        "0.5",
        "5e-1",
        ".5",
        "-1",
        "0.75",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "None",
        "",
        None,
    ]
    entries = [
        {
            "entry_id": entry_id,
            "experiment": rng.choice(["big", "big", f"small {entry_id % 25}"]),
            "tracking_id": rng.choice("tuv"),
            "run_name": rng.choice(run_names),
            "entry_kind": rng.choice(["metric", "metric", "param", "tag"]),
            "entry_key": rng.choice(keys),
            "entry_value": rng.choice(values),
            "ts": _random_timestamp(rng),
        }
        for entry_id in range(900)
    ]
    return entries + rng.choices(entries, k=100)


def _generate_word_lists(rng):
    entries = [(word, "noun", None) for word in NOUNS + NOUNS[:3]]
    entries += [
        (word, "irregular", base) for word, base in [*IRREGULAR, ("buses", None)]
    ]
    entries += [
        (word, f"stop_{lang}", None)
        for lang, words in STOP_WORDS.items()
        for word in words
    ]
    return [dict(zip(("word", "list_name", "base_form"), entry)) for entry in entries]


def _generate_token_vectors(rng):
    vocabulary = [
        "[UNK]",
        "cat",
        "cats",
        "box",
        "study",
        "man",
        "leaf",
        "glass",
        "mouse",
        "naïve",
    ]
    vectors = {
        token: _random_vector(rng, index % 5, 0.3)
        for index, token in enumerate(vocabulary)
    }
    vectors |= {
        "datum": [NAN] * 32,
        "data": [1.0],
        "axe": [None] * 32,
        "le": [0.0] * 32,
    }
    return [{"token": token, "weights": weights} for token, weights in vectors.items()]


def _generate_documents(rng):
    return [
        {
            "doc_id": doc_id,
            "text": rng.choice([random_edge_case_text(rng, 80)] * 5 + [None, ""]),
            "lang": rng.choice(["en", "fr", "de", "EN", "xx", None]),
        }
        for doc_id in range(60)
    ]


_TABLE_GENERATORS = {
    "collect_runs": _generate_collect_runs,
    "result_pages": _generate_result_pages,
    "api_responses": _generate_api_responses,
    "csv_files": _generate_csv_files,
    "raw_titles": _generate_raw_titles,
    "raw_metadata": _generate_raw_metadata,
    "paper_vectors": _generate_paper_vectors,
    "request_events": _generate_request_events,
    "metric_samples": _generate_metric_samples,
    "run_log": _generate_run_log,
    "word_lists": _generate_word_lists,
    "token_vectors": _generate_token_vectors,
    "documents": _generate_documents,
}


def write_edge_case_tables(output_dir, seed=7):
    for name, generate_rows in _TABLE_GENERATORS.items():
        write_input_table(
            output_dir, name, generate_rows(random.Random(f"{seed} {name}"))
        )
    return str(output_dir)


def write_empty_tables(output_dir):
    for name in SCHEMAS:
        write_input_table(output_dir, name, [])
    return str(output_dir)
