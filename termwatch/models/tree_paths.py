"""Extraction of root-to-leaf decision paths from fitted trees."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import Row, SparkSession

from termwatch.sources.scratch import create_scratch_folder


class PathStep(NamedTuple):
    """One split on a path: the feature index, threshold, branch taken and change in prediction."""

    slot: int
    threshold: float
    is_above: bool
    change: float


class Leaf(NamedTuple):
    """A leaf, numbered within its tree as in a model's ``leafCol``."""

    tree: int
    number: int
    value: float
    train_rows: int
    steps: tuple[PathStep, ...]


def extract_leaves(spark: SparkSession, model: MLWritable) -> list[Leaf]:
    """Return the leaves of an MLlib tree or ensemble over continuous features.

    PySpark does not expose a model's nodes, so they are read from the saved model's node table,
    whose size depends only on the model's hyperparameters.
    """
    path = f"{create_scratch_folder(spark, 'trees')}/model"
    model.write().save(path)
    nodes_df = spark.read.parquet(f"{path}/data")
    if "treeID" in nodes_df.columns:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.selectExpr("0 AS treeID", "*")

    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    for node in nodes_df.collect():
        trees[node.treeID][node.id] = node
    return [
        Leaf(tree_id, leaf_index, node.prediction, node.rawCount, steps)
        for tree_id, nodes in sorted(trees.items())
        for leaf_index, (node, steps) in enumerate(
            _iter_leaf_paths(nodes, nodes[0], ())
        )
    ]


def _iter_leaf_paths(
    nodes: Mapping[int, Row], node: Row, steps: tuple[PathStep, ...]
) -> Iterator[tuple[Row, tuple[PathStep, ...]]]:
    if node.leftChild < 0:
        yield node, steps
        return
    feature_index, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    for child, is_above in (
        (nodes[node.leftChild], False),
        (nodes[node.rightChild], True),
    ):
        step = PathStep(
            feature_index, threshold, is_above, child.prediction - node.prediction
        )
        yield from _iter_leaf_paths(nodes, child, (*steps, step))
