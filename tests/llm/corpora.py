"""Small test corpora and reference implementations shared by the operator tests."""

import os
import re
from random import Random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Intermediate and output column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    row id digest place identity group node item size length offset shard position rank features
    label score prediction probability raw count sequence_id component_id winner holder a.b
    """.split()


def generate_text(seed, n_words, vocab_size=400):
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = Random(seed)
    ranks = rng.choices(
        range(vocab_size), [1 / (n + 3) for n in range(vocab_size)], k=n_words
    )
    syllables = "ka lo mi ru te sa vo ne pi du".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One  two\tthree\x0bfour\x0cfive\r\nsix"),
    (5, "One two three four five six"),
    (6, " One two three four five six"),
    (7, "one two ÉTÉ été İ ß 漢字 😀 é \x00 \x1c"),
    (8, "twice the very same row"),
    (8, "twice the very same row"),
    (9, "one id"),
    (9, "with two texts"),
    (None, "no id at all"),
    (None, "no id at all"),
    (None, "One two three four five six"),
    (-(2**63), "word"),
    (2**63 - 1, "two words"),
    (10, generate_text(0, 60_000)),
]


def make_documents_df(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def sorted_rows(rows):
    """Return the rows of an iterable or DataFrame as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def split_ascii_words(text):
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def min_non_null(values):
    return min((value for value in values if value is not None), default=None)


def reachable_sets(n_rows, edges):
    """Return each row's connected component as a set of row indices."""
    components = [{row} for row in range(n_rows)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return components


def tokenizer_file_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as if every executor had been replaced."""
    jsc = spark.sparkContext._jsc
    for rdd in list(jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
