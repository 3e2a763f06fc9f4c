"""Export trees as a saved Spark ML ``RandomForestClassificationModel``, without collecting them."""

from __future__ import annotations

import json
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titlemill.functions.matrices import to_vectors
from titlemill.functions.trees import TreeBuilder
from titlemill.runtime import create_small_dataframe
from titlemill.sources.formats import write_lines, write_table

NODES_PER_FILE = 100_000
NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_node_batch(
    tree_id: int,
    nodes: np.ndarray,
    ids: np.ndarray,
    left_ids: np.ndarray,
    bin_edges: np.ndarray,
) -> pa.RecordBatch:
    """Convert tree nodes to a ``NODE_SCHEMA`` batch, with thresholds from per-feature bin edges."""
    is_internal = nodes["feature"] >= 0
    n_rows = nodes["counts"].sum(axis=1)
    class_probs = nodes["counts"] / n_rows.clip(1)[:, None]
    splits = nodes[is_internal]
    offsets = np.append(0, is_internal.cumsum()).astype(np.int32)
    thresholds = pa.ListArray.from_arrays(
        offsets, bin_edges[splits["feature"], splits["bin"]]
    )
    node_data = _to_struct_array(
        id=ids.astype(np.int32),
        prediction=class_probs.argmax(axis=1).astype(np.float64),
        impurity=(class_probs * (1 - class_probs)).sum(axis=1),
        impurityStats=to_vectors(nodes["counts"].astype(np.float64)),
        rawCount=n_rows,
        gain=np.where(is_internal, nodes["gain"], -1),
        leftChild=np.where(is_internal, left_ids, -1).astype(np.int32),
        rightChild=np.where(is_internal, left_ids + 1, -1).astype(np.int32),
        split=_to_struct_array(
            featureIndex=np.where(is_internal, nodes["feature"], -1),
            leftCategoriesOrThreshold=thresholds,
            numCategories=np.full(len(nodes), -1, np.int32),
        ),
    )
    return pa.record_batch(
        {"treeID": np.full(len(nodes), tree_id, np.int32), "nodeData": node_data}
    )


def write_forest(
    nodes: DataFrame, path: str, builder: TreeBuilder, n_trees: int, depth: int
) -> None:
    """Write complete trees from ``build_node_batch`` rows, along with their training parameters."""
    spark = nodes.sparkSession
    base_params = {
        "impurity": "gini",
        "maxBins": builder.n_bins,
        "maxDepth": depth,
        "seed": builder.seed,
    }

    def build_metadata_json(
        model_type: str, uid: str, params: dict, **dimensions: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
            "paramMap": base_params | params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | dimensions)

    trees = [
        (n, build_metadata_json("DecisionTree", f"tree_{n}", {}), 1.0)
        for n in range(n_trees)
    ]
    trees = create_small_dataframe(
        spark, trees, "treeID int, metadata string, weights double"
    )
    params = {"numTrees": n_trees, "featureSubsetStrategy": "sqrt"}
    params |= {
        "rawPredictionCol": "_votes_0",
        "probabilityCol": "",
        "predictionCol": "",
    }
    dimensions = {
        "numFeatures": builder.n_features,
        "numClasses": builder.n_classes,
        "numTrees": n_trees,
    }
    forest_json = build_metadata_json("RandomForest", "grove", params, **dimensions)
    write_table(nodes, f"{path}/data")
    write_table(trees.coalesce(1), f"{path}/treesMetadata")
    write_lines(
        create_small_dataframe(spark, [[forest_json]], "line string").coalesce(1),
        f"{path}/metadata",
    )
