"""Extract the main text of web pages by classifying each block with a decision tree.

The features are the word count and link density of a block and its two neighbours, plus whether
the block is in marked boilerplate, a marked article or the densest container. The tree is fitted on
a small table of labelled pages and converted to a column expression, so extraction takes one scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    split,
    when,
)

from titlemill.llm.chunks import chunked_udf
from titlemill.llm.html_blocks import FEATURES, text_blocks
from titlemill.runtime import materialize

_TREE_PARAMS = {
    "maxDepth": 7,
    "minInstancesPerNode": 20,
    "impurity": "entropy",
    "seed": 42,
}
_BLOCK_TYPE = pa.struct(
    [("text", pa.string()), *((name, pa.float64()) for name in FEATURES)]
)


def extract_blocks(html: Column) -> Column:
    """Return a page's visible blocks in order, as structs of ``text`` and features."""

    def parse(pages: pa.Array) -> pa.Array:
        return pa.array(map(text_blocks, pages.to_pylist()), pa.list_(_BLOCK_TYPE))

    feature_fields = ", ".join(f"{name}: double" for name in FEATURES)
    return chunked_udf(parse, f"array<struct<text: string, {feature_fields}>>")(html)


def _parse_subtree(lines: Iterator[str], block: Column) -> Column:
    """Parse the next subtree of a decision tree's debug string into a boolean column."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\S+)", line):
        return lit(float(leaf[1]) == 1)
    feature_index, threshold = re.search(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _parse_subtree(lines, block)
    next(lines)
    right = _parse_subtree(lines, block)
    return when(
        block[FEATURES[int(feature_index)]] <= float(threshold), left
    ).otherwise(right)


@dataclass(frozen=True)
class MainTextExtractor:
    """Separates article blocks from boilerplate using a decision tree."""

    tree: DecisionTreeClassificationModel

    @classmethod
    def fit(cls, labelled_pages: DataFrame) -> MainTextExtractor:
        """Train on pages with ``html`` and ``main_text`` (one article block per line)."""
        main_blocks = split(coalesce("main_text", lit("")), "\n").alias("wanted")
        blocks = labelled_pages.select(main_blocks, inline(extract_blocks(col("html"))))
        label = array_contains("wanted", col("text")).cast("int").alias("label")
        blocks = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(blocks)
        training_data = materialize(blocks.select("features", label).coalesce(1))
        if training_data.isEmpty():
            raise ValueError("The labelled pages hold no text to learn from.")
        return cls(DecisionTreeClassifier(**_TREE_PARAMS).fit(training_data))

    def is_main(self, block: Column) -> Column:
        """Predict whether a block from ``extract_blocks`` is main text."""
        return _parse_subtree(iter(self.tree.toDebugString.splitlines()[1:]), block)

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add a ``text`` column with all main blocks in document order, one per line.

        Character references are decoded and whitespace within a block is collapsed. Null or empty
        pages, and pages without main blocks, yield an empty string. Malformed HTML is parsed on a
        best-effort basis. Duplicate rows are preserved, and empty input yields empty output.
        """
        main_blocks = F.filter(
            extract_blocks(pages[html_col]), lambda block: self.is_main(block)
        )
        return pages.withColumn("text", array_join(main_blocks["text"], "\n"))
