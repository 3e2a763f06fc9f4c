"""Fuzz tests comparing the regex-based parsers with character-by-character references."""

import random
import re

from pyspark.sql.functions import col, lit

from titlemill.functions.tokens import word_tokens
from titlemill.runtime import create_small_dataframe
from titlemill.sources.csv_text import split_files

CONTRACTIONS = ("n't", "'s", "'m", "'re", "'ve", "'ll", "'d")


def random_texts(fragments, count):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(count)]


def is_standalone_period(before, after):
    ends_text = all(char.isspace() or char in ")]}>\"'" for char in after)
    ends_word = len(before) > 1 and before[-2:].isalpha() and after[:1].isspace()
    return (ends_text and not before.endswith(".")) or (
        ends_word and after.lstrip()[:1].isupper()
    )


def reference_tokens(text):
    spaced_text, pos = "", 0
    while pos < len(text):
        symbol = next(
            (punct for punct in ("...", "--") if text.startswith(punct, pos)), text[pos]
        )
        before = text[:pos]
        after = text[pos + len(symbol) :]
        pos += len(symbol)
        if symbol == '"':
            symbol = (
                "``"
                if not before or before[-1].isspace() or before[-1] in "([{<"
                else "''"
            )
        is_standalone = (
            len(symbol) > 1
            or symbol in ";@#$%&?![](){}<>"
            or (symbol in ",:" and not re.match("[0-9]", after))
            or (symbol == "." and is_standalone_period(before, after))
        )
        spaced_text += f" {symbol} " if is_standalone else symbol
    for token in spaced_text.lower().split():
        contraction = next(
            (
                suffix
                for suffix in CONTRACTIONS
                if token.endswith(suffix) and token != suffix
            ),
            "",
        )
        yield from filter(None, [token.removesuffix(contraction), contraction])


def test_word_tokens_match_reference(spark):
    fragments = [
        *"....,:;--\"\"''()<>[?_1٣",
        *"  \t\n\N{NO-BREAK SPACE}",
        *CONTRACTIONS,
        "N'T",
    ]
    fragments += [
        "ab",
        "C",
        "É",
        "ΟΣ",
        "İ",
        "𝒜",
        "e\N{COMBINING ACUTE ACCENT}",
        "🌱",
        "ab. C",
    ]
    df = create_small_dataframe(
        spark, zip(random_texts(fragments, 30_000)), "text string"
    )
    for text, tokens in df.select("text", word_tokens(col("text"))).collect():
        assert tokens == list(reference_tokens(text)), text


def reference_csv_records(text):
    fields = [""]
    raw_record = ""
    at_field_start = True
    in_quotes = False
    pos = 0
    while pos < len(text):
        pair = '""' if in_quotes else "\r\n"
        symbol = pair if text.startswith(pair, pos) else text[pos]
        pos += len(symbol)
        if not in_quotes and symbol.endswith("\n"):
            yield from [fields] if raw_record else []
            fields = [""]
            raw_record = ""
            at_field_start = True
            continue
        if symbol == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif symbol == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += symbol[0]
        raw_record = raw_record + symbol
        at_field_start = symbol == "," and not in_quotes
    yield from [fields] if raw_record else []


def test_csv_records_match_reference(spark):
    texts = random_texts([*'""",,\n\r \\aé', "\r\n", '""'], 20_000)
    files_df = create_small_dataframe(
        spark, enumerate(texts), "file_id bigint, csv_text string"
    )
    records_df = split_files(files_df.withColumn("file_name", lit("any.csv"))).dropna(
        subset="fields"
    )
    actual = {(row.file_id, row.rec_no): row.fields for row in records_df.collect()}
    assert actual == {
        (file_id, rec_no): fields
        for file_id, text in enumerate(texts)
        for rec_no, fields in enumerate(reference_csv_records(text))
    }
