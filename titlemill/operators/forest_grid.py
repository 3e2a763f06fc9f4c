"""Distributed training of random forests over a grid of tree counts and maximum depths.

A tree without a depth limit has a node for every few rows, so no single process can be expected to
hold a whole forest. The trees stay distributed across the cluster.

1. The *top tree* consists of a tree's upper nodes, which have many rows. One scan aggregates the
   histograms for one level of all top trees.
2. Each bootstrap sample is shuffled once, by top-tree leaf. A single task then builds the whole
   *subtree* under that leaf from a bounded number of rows.
3. For prediction, rows are routed to the subtrees in the same way, and the votes are shuffled back
   and aggregated by block.

Smaller forests reuse the first trees of the largest one; shallower forests use their upper levels.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from titlemill.functions.matrices import to_matrix
from titlemill.functions.trees import (
    OPEN,
    TreeBuilder,
    prune_to_depth,
    traverse_tree,
    feature_gains,
)
from titlemill.operators.forest import (
    MAX_BINS,
    MAX_SUPPORTED_DEPTH,
    TrainingSet,
    importance_table,
    write_index,
)
from titlemill.operators.points import SEED
from titlemill.runtime import materialize
from titlemill.sources import forest_files

BRANCH_ROWS = 100_000
# Approximate sample size for quantile binning, as in Spark ML. Training still uses all rows.
_QUANTILE_ROWS = 10_000
_VOTING_ROWS = 8192

Depth = int | None


def _resolve_max_depth(depth: Depth) -> int:
    return MAX_SUPPORTED_DEPTH if depth is None else depth


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _bin_edges(train: TrainingSet) -> np.ndarray:
    """Return each feature's inclusive upper bin edges, with infinity for last and unused bins."""
    sample_df = train.rows.sample(min(_QUANTILE_ROWS / train.n_rows, 1.0), seed=SEED)
    sample = to_matrix(sample_df.select(vector_to_array("features")).toArrow()[0])
    edges = np.full((sample.shape[1], MAX_BINS), np.inf)
    for feature_edges, column in zip(edges, sample.T):
        values, counts = np.unique(column, return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > MAX_BINS:
            quantiles = counts.cumsum().searchsorted(
                np.arange(1, MAX_BINS) * len(column) / MAX_BINS
            )
            split_indices = np.unique(quantiles.clip(max=len(values) - 2))
        feature_edges[: len(split_indices)] = (
            values[split_indices] + values[split_indices + 1]
        ) / 2
    return edges


def _row_dtype(n_features: int) -> np.dtype:
    return np.dtype([("bins", "u1", (n_features,)), ("label", "i4"), ("weight", "u1")])


def _build_binned_blocks(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """Bin the features of ``rows`` and materialize each partition as one serialized ``block``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in filter(len, batches):
            records = np.ones(batch.num_rows, _row_dtype(len(edges)))
            bins = map(np.searchsorted, edges, to_matrix(batch["cells"]).T)
            records["bins"], records["label"] = (
                np.column_stack(list(bins)),
                batch["label"].to_numpy(),
            )
            chunks.append(records.tobytes())
        if chunks:
            yield pa.record_batch(
                {"block": batch["block"][:1], "rows": [b"".join(chunks)]}
            )

    features_col = vector_to_array("features").alias("cells")
    keyed_df = rows.select(
        spark_partition_id().cast("bigint").alias("block"), features_col, "label"
    )
    return materialize(keyed_df.mapInArrow(pack_partition, "block bigint, rows binary"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)


def _unpack_rows(packed: bytes, builder: TreeBuilder) -> np.ndarray:
    return np.frombuffer(packed, _row_dtype(builder.n_features))


def _unpack_nodes(packed: bytes, builder: TreeBuilder) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), builder.node_type)


def _bootstrap(rows: np.ndarray, *seeds: int) -> np.ndarray:
    weights = np.random.default_rng(seeds).poisson(1, len(rows))
    sample = rows.take(np.flatnonzero(weights))
    sample["weight"] = weights[weights > 0]
    return sample


def _split_large_nodes(
    blocks_df: DataFrame, top_trees: list, large_nodes: dict, builder: TreeBuilder
) -> None:
    """Split the ``large_nodes`` of every top tree in one scan, updating ``top_trees`` in place."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for block, packed in _iter_rows(batches):
            for tree, node_ids in large_nodes.items():
                rows = _bootstrap(
                    _unpack_rows(packed, builder), builder.seed, tree, block
                )
                leaf_ids = traverse_tree(top_trees[tree], rows["bins"])
                row_indices = np.flatnonzero(np.isin(leaf_ids, node_ids))
                paths = top_trees[tree]["path"][node_ids]
                node_positions = node_ids.searchsorted(leaf_ids[row_indices])
                counts = builder.histogram(
                    tree, paths, rows.take(row_indices), node_positions
                )
                histograms[tree] = histograms.get(tree, 0.0) + counts
        for tree, histogram in histograms.items():
            yield pa.record_batch({"tree": [tree], "counts": [histogram.tobytes()]})

    def split_nodes(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        histogram = sum(np.frombuffer(partial.as_py()) for partial in group["counts"])
        histogram = histogram.reshape(
            MAX_BINS, builder.n_classes, len(large_nodes[tree]), -1
        )
        nodes = top_trees[tree].copy()
        children = builder.divide(tree, nodes, large_nodes[tree], histogram, len(nodes))
        packed = zlib.compress(nodes.tobytes() + children.tobytes())
        return pa.table({"tree": [tree], "nodes": [packed]})

    histograms_df = blocks_df.coalesce(_default_parallelism(blocks_df)).mapInArrow(
        compute_histograms, "tree bigint, counts binary"
    )
    updated_trees_df = histograms_df.groupBy("tree").applyInArrow(
        split_nodes, "tree bigint, nodes binary"
    )
    for tree, packed in updated_trees_df.collect():
        top_trees[tree] = _unpack_nodes(packed, builder)


def _grow_top_levels(
    blocks_df: DataFrame, n_rows: int, n_trees: int, builder: TreeBuilder
) -> list[np.ndarray]:
    top_trees = [builder.root() for _ in range(n_trees)]
    large_nodes = {
        tree: np.zeros(1, np.int64) for tree in range(n_trees) if n_rows > BRANCH_ROWS
    }
    while large_nodes:
        _split_large_nodes(blocks_df, top_trees, large_nodes, builder)
        masks = (
            (nodes["feature"] == OPEN) & (nodes["counts"].sum(1) > BRANCH_ROWS)
            for nodes in top_trees
        )
        large_nodes = {
            tree: np.flatnonzero(mask) for tree, mask in enumerate(masks) if mask.any()
        }
    return top_trees


def _group_rows_by_leaf(
    top_tree: np.ndarray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each leaf of a top tree to the indices of the rows that reach it."""
    leaf_ids = traverse_tree(top_tree, rows["bins"])
    groups = np.split(
        leaf_ids.argsort(kind="stable"),
        np.bincount(leaf_ids, minlength=len(top_tree)).cumsum(),
    )
    return {
        leaf: groups[leaf] for leaf in np.flatnonzero(top_tree["feature"] < 0).tolist()
    }


def _route_rows_to_subtrees(
    blocks_df: DataFrame, top_trees: list, builder: TreeBuilder, to_learn: bool
) -> DataFrame:
    """Return the serialized ``rows`` for each ``tree``, top-tree ``leaf`` and ``block``."""

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, packed in _iter_rows(batches):
            block_rows = _unpack_rows(packed, builder)
            for tree, top_tree in enumerate(top_trees):
                rows = (
                    _bootstrap(block_rows, builder.seed, tree, block)
                    if to_learn
                    else block_rows
                )
                # A terminal leaf can have any number of rows and needs no further training.
                needs_rows = (top_tree["feature"] == OPEN) | (not to_learn)
                indices_by_leaf = _group_rows_by_leaf(top_tree, rows)
                payloads = [
                    (
                        rows.take(indices_by_leaf[leaf]).tobytes()
                        if needs_rows[leaf]
                        else b""
                    )
                    for leaf in indices_by_leaf
                ]
                columns = [
                    [tree] * len(payloads),
                    list(indices_by_leaf),
                    [block] * len(payloads),
                    payloads,
                ]
                yield pa.record_batch(columns, ["tree", "leaf", "block", "rows"])

    return blocks_df.mapInArrow(
        route_rows, "tree bigint, leaf bigint, block bigint, rows binary"
    )


@dataclass(frozen=True)
class ForestGrid:
    """Top trees (``crowns``) and a materialized table with one subtree per leaf (``branches``)."""

    grower: TreeBuilder
    edges: np.ndarray
    classes: list[int]
    tree_counts: list[int]
    limits: list[int]
    crowns: list[np.ndarray]
    branches: DataFrame

    @classmethod
    def grow(
        cls,
        train: TrainingSet,
        tree_counts: Collection[int],
        depths: Collection[Depth],
        *,
        seed: int = SEED,
    ) -> ForestGrid:
        """Train a forest per tree count and depth. Each tree uses a bootstrap sample of all rows."""
        if min(tree_counts) < 1:
            raise ValueError("A forest needs at least one tree.")
        max_depths = sorted(set(map(_resolve_max_depth, depths)))
        if not all(0 <= max_depth <= MAX_SUPPORTED_DEPTH for max_depth in max_depths):
            raise ValueError(
                f"A depth is None or lies between 0 and {MAX_SUPPORTED_DEPTH}."
            )
        edges = _bin_edges(train)
        builder = TreeBuilder(
            len(edges),
            MAX_BINS,
            max(len(train.classes), 2),
            max(max_depths, default=0),
            seed,
        )
        blocks_df = _build_binned_blocks(train.rows, edges)
        top_trees = _grow_top_levels(blocks_df, train.n_rows, max(tree_counts), builder)

        def build_subtree(group: pa.Table) -> pa.Table:
            tree = group["tree"][0].as_py()
            leaf = group["leaf"][0].as_py()
            rows = _unpack_rows(b"".join(group["rows"].to_pylist()), builder)
            nodes = builder.finish(tree, top_trees[tree][leaf : leaf + 1], rows)
            pruned_subtrees = [
                prune_to_depth(nodes, max_depth) for max_depth in max_depths
            ]
            gains = [
                feature_gains(pruned, builder.n_features) for pruned in pruned_subtrees
            ]
            subtree = {
                "tree": tree,
                "leaf": leaf,
                "nodes": zlib.compress(nodes.tobytes(), 1),
            }
            return pa.Table.from_pylist(
                [subtree | {"sizes": [*map(len, pruned_subtrees)], "gains": gains}]
            )

        routed_df = _route_rows_to_subtrees(
            blocks_df, top_trees, builder, to_learn=True
        )
        # Building subtrees is expensive for the input size, so these partitions must not be coalesced.
        routed_df = routed_df.repartition(
            max(2 * _default_parallelism(routed_df), 4 * train.n_tasks), "tree", "leaf"
        )
        schema = "tree long, leaf long, nodes binary, sizes array<long>, gains array<array<double>>"
        subtrees_df = materialize(
            routed_df.groupBy("tree", "leaf").applyInArrow(build_subtree, schema)
        )
        return cls(
            builder,
            edges,
            train.classes,
            sorted(set(tree_counts)),
            max_depths,
            top_trees,
            subtrees_df,
        )

    def forest(self, n_trees: int, depth: Depth) -> GridForest:
        """Return the forest with the given tree count and maximum depth."""
        return GridForest(self, n_trees, _resolve_max_depth(depth))

    def _votes(self, blocks_df: DataFrame) -> DataFrame:
        """Compute the votes for each subtree, block and depth.

        ``shares`` holds the class probabilities of the leaves reached, and ``ends`` holds each
        row's index into them.
        """
        builder = self.grower
        top_trees = self.crowns
        max_depths = self.limits

        def compute_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, leaf, packed_nodes, block, packed_rows in _iter_rows(batches):
                if packed_nodes is not None:
                    subtree = _unpack_nodes(packed_nodes, builder)
                    continue
                bins = _unpack_rows(packed_rows, builder)["bins"]
                votes = {"shares": [], "ends": []}
                for max_depth in max_depths:
                    nodes = (
                        subtree if subtree["depth"][0] <= max_depth else top_trees[tree]
                    )
                    leaf_ids, leaf_positions = np.unique(
                        traverse_tree(nodes, bins, max_depth), return_inverse=True
                    )
                    counts = nodes["counts"][leaf_ids]
                    probabilities = counts / counts.sum(axis=1, keepdims=True).clip(1)
                    votes["shares"].append(probabilities.tobytes())
                    votes["ends"].append(leaf_positions.astype(np.int32).tobytes())
                keys = {"block": block, "tree": tree, "leaf": leaf}
                yield pa.RecordBatch.from_pylist([keys | votes])

        routed_df = _route_rows_to_subtrees(
            blocks_df, top_trees, builder, to_learn=False
        ).filter("length(rows) > 0")
        subtrees_df = self.branches.select("tree", "leaf", "nodes")
        schema = "block bigint, tree bigint, leaf bigint, shares array<binary>, ends array<binary>"
        return (
            subtrees_df.unionByName(routed_df, allowMissingColumns=True)
            .repartition(self.branches.rdd.getNumPartitions(), "tree", "leaf")
            # A subtree's block is null, so it sorts before the rows that it scores.
            .sortWithinPartitions("tree", "leaf", "block")
            .mapInArrow(compute_votes, schema)
        )

    def predict(self, labelled_df: DataFrame, key: str) -> DataFrame:
        """Return each materialized row's ``label`` and a prediction column per forest ``name``.

        A forest predicts the training label with the highest mean probability across its trees.
        """
        builder = self.grower
        top_trees = self.crowns
        max_depths = self.limits
        tree_counts = self.tree_counts
        classes = np.array(self.classes, np.int32)
        names = [
            "label",
            *(self.forest(*params).name for params in product(tree_counts, max_depths)),
        ]

        def aggregate_votes(group: pa.Table) -> pa.Table:
            rows = _unpack_rows(group["rows"].drop_null()[0].as_py(), builder)
            tree_ids = group["tree"].fill_null(-1).to_numpy()
            predictions = []
            totals = np.zeros((len(max_depths), len(rows), builder.n_classes))
            for tree, top_tree in enumerate(top_trees):
                indices_by_leaf = _group_rows_by_leaf(top_tree, rows)
                for idx in np.flatnonzero(tree_ids == tree):
                    [votes] = group.slice(idx, 1).to_pylist()
                    for total, probabilities, leaf_positions in zip(
                        totals, votes["shares"], votes["ends"]
                    ):
                        probabilities = np.frombuffer(probabilities).reshape(
                            -1, builder.n_classes
                        )
                        total[indices_by_leaf[votes["leaf"]]] += probabilities[
                            np.frombuffer(leaf_positions, np.int32)
                        ]
                if tree + 1 in tree_counts:
                    predictions.extend(classes[totals.argmax(axis=2)])
            return pa.table([rows["label"].copy(), *predictions], names)

        n_blocks = max(math.ceil(labelled_df.count() / _VOTING_ROWS), 1)
        blocks_df = _build_binned_blocks(
            labelled_df.repartition(n_blocks, key), self.edges
        )
        votes_and_blocks_df = self._votes(blocks_df).unionByName(
            blocks_df, allowMissingColumns=True
        )
        by_block = votes_and_blocks_df.withColumn("block", col("block").cast("int"))
        by_block = by_block.repartitionById(n_blocks, "block").groupBy("block")
        return by_block.applyInArrow(
            aggregate_votes, ", ".join(f"{name} int" for name in names)
        )


@dataclass(frozen=True)
class GridForest:
    """The first ``n_trees`` trees of a grid, pruned to ``depth``."""

    grid: ForestGrid
    n_trees: int
    depth: int

    @property
    def name(self) -> str:
        """The name of this forest's prediction column."""
        return f"n{self.n_trees}_d{self.depth}"

    def _branches(self) -> DataFrame:
        return self.grid.branches.filter(col("tree") < self.n_trees)

    def _summaries(self, column: str) -> list[tuple]:
        value_at_depth = col(column)[self.grid.limits.index(self.depth)]
        # This collects only one small row per top-tree leaf.
        return sorted(self._branches().select("tree", "leaf", value_at_depth).collect())

    def _crowns(self) -> list[np.ndarray]:
        return [
            prune_to_depth(top_tree, self.depth)
            for top_tree in self.grid.crowns[: self.n_trees]
        ]

    def importances(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return Gini feature importances, normalised per tree and averaged, in descending order."""
        totals = np.array(
            [
                feature_gains(top_tree, len(self.grid.edges))
                for top_tree in self._crowns()
            ]
        )
        for tree, _, gains in self._summaries("gains"):
            totals[tree] += gains
        return importance_table(
            spark,
            names,
            sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in totals),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees from the executors as a model with one sub-forest, for ``Forest.load``."""
        builder = self.grid.grower
        edges = self.grid.edges
        depth = self.depth
        top_trees = self._crowns()
        offsets = {}
        n_nodes = [len(top_tree) for top_tree in top_trees]
        for tree, leaf, size in self._summaries("sizes"):
            offsets[tree, leaf] = n_nodes[tree] - 1
            n_nodes[tree] += max(size - 1, 0)
        last_leaves = dict(offsets.keys())

        def to_node_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, leaf, packed in _iter_rows(batches):
                top_tree, offset = top_trees[tree], offsets[tree, leaf]
                if leaf == last_leaves[tree]:
                    ids = np.flatnonzero(
                        [
                            (tree, node_id) not in offsets
                            for node_id in range(len(top_tree))
                        ]
                    )
                    yield forest_files.build_node_batch(
                        tree, top_tree[ids], ids, top_tree["left"][ids], edges
                    )
                if leaf < len(top_tree):
                    nodes = prune_to_depth(_unpack_nodes(packed, builder), depth)
                    ids = np.append(leaf, offset + np.arange(1, len(nodes)))
                    yield forest_files.build_node_batch(
                        tree, nodes, ids, offset + nodes["left"], edges
                    )

        subtrees_df = self._branches().select("tree", "leaf", "nodes")
        subtrees_df = subtrees_df.coalesce(
            math.ceil(sum(n_nodes) / forest_files.NODES_PER_FILE)
        )
        nodes_df = subtrees_df.mapInArrow(to_node_batches, forest_files.NODE_SCHEMA)
        forest_files.write_forest(
            nodes_df, f"{path}/groves/0", builder, self.n_trees, depth
        )
        write_index(spark, path, 1, self.grid.classes, builder.n_features)
