"""MLlib compatibility for histogram boosting: split thresholds, feature sampling and model format.

PySpark exposes neither the thresholds nor the random draws, so they are fetched from the JVM. This
ensures that the same parameters and seed produce the same trees with either implementation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from termwatch.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from termwatch.sources.files import TemporaryFolder
from termwatch.sources.scratch import get_checkpoint_folder, create_small_dataframe

_SAVED_SPLIT_SCHEMA = build_schema(
    featureIndex=INT, leftCategoriesOrThreshold=ArrayType(DOUBLE), numCategories=INT
)
_SAVED_NODE_SCHEMA = build_schema(
    id=INT,
    prediction=DOUBLE,
    impurity=DOUBLE,
    impurityStats=ArrayType(DOUBLE),
    rawCount=LONG,
    gain=DOUBLE,
    leftChild=INT,
    rightChild=INT,
    split=_SAVED_SPLIT_SCHEMA,
)


@dataclass
class Node:
    """A tree node with its row counts, total weight, weighted residual sum and optional split."""

    rows: int
    positives: int
    weight: float
    total: float
    gain: float = -1.0
    slot: int = -1
    threshold: float | None = None
    children: tuple[int, int] = (-1, -1)

    @property
    def value(self) -> float:
        return self.total / self.weight if self.rows else 0.0


def find_split_thresholds(estimator: GBTClassifier, df: DataFrame) -> list[np.ndarray]:
    """Return the estimator's candidate split thresholds for each feature, in ascending order."""
    spark = df.sparkSession
    java_estimator = estimator._to_java()

    def get_scala_object(name: str) -> JavaObject:
        return getattr(_get_java_class(spark, f"org.apache.spark.{name}$"), "MODULE$")

    num_classes = spark._jvm.scala.Some(2)
    categorical_features = spark._jvm.PythonUtils.toScalaMap({})
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        java_estimator, df._jdf, num_classes
    )
    regression = get_scala_object("mllib.tree.configuration.Algo").Regression()
    strategy = java_estimator.getOldBoostingStrategy(
        categorical_features, regression
    ).treeStrategy()
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def sample_feature_subsets(
    spark: SparkSession, num_features: int, fraction: float, seed: int
) -> Iterator[list[int]]:
    """Yield the candidate feature indices for each successive tree node, by reservoir sampling."""
    subset_size = math.ceil(fraction * num_features)
    if subset_size == num_features:
        yield from repeat(list(range(num_features)))
    rng = _get_java_class(spark, "java.util.Random")(seed)
    while True:
        reservoir = list(range(subset_size))
        for feature, draw in zip(
            range(subset_size, num_features),
            _draw_uniforms(spark, rng.nextLong(), num_features),
        ):
            if (index := int(draw * (feature + 1))) < subset_size:
                reservoir[index] = feature
        yield reservoir


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Sequence[Node]],
    weights: Sequence[float],
    num_features: int,
) -> GBTClassificationModel:
    """Build a model by writing the trees in MLlib's format and loading them. Impurities are NaN."""
    estimator_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata_json(class_name: str, params: dict, **extra_fields: int) -> str:
        common_fields = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        model_fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(common_fields | model_fields | extra_fields)

    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel",
        estimator_params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    tree_metadata = build_metadata_json("regression.DecisionTreeRegressionModel", {})
    trees_metadata_df = create_small_dataframe(
        spark,
        ((tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)),
        build_schema(treeID=INT, metadata=TEXT, weights=DOUBLE),
    )
    nodes_df = create_small_dataframe(
        spark,
        (
            (tree_id, _serialize_node(*node))
            for tree_id, nodes in enumerate(trees)
            for node in enumerate(nodes)
        ),
        build_schema(treeID=INT, nodeData=_SAVED_NODE_SCHEMA),
    )
    metadata_df = create_small_dataframe(
        spark, [(model_metadata,)], build_schema(value=TEXT)
    )
    with TemporaryFolder(
        spark, get_checkpoint_folder(spark), "termwatch-trees"
    ) as folder:
        metadata_df.coalesce(1).write.text(str(folder / "metadata"))
        trees_metadata_df.coalesce(1).write.parquet(str(folder / "treesMetadata"))
        nodes_df.coalesce(1).write.parquet(str(folder / "data"))
        return GBTClassificationModel.load(str(folder))


def _serialize_node(node_id: int, node: Node) -> tuple:
    split = (node.slot, [] if node.threshold is None else [node.threshold], -1)
    impurity_stats = [node.weight, node.total, math.nan]
    return (
        node_id,
        node.value,
        math.nan,
        impurity_stats,
        node.rows,
        node.gain,
        *node.children,
        split,
    )


@lru_cache(maxsize=8)
def _get_java_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, name)


@lru_cache(maxsize=32_768)
def _draw_uniforms(spark: SparkSession, seed: int, count: int) -> np.ndarray:
    """Draw uniform random values. Cached, because fits in a hyperparameter search share a seed."""
    draws = _get_java_class(spark, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).doubles(count)
    return np.array(
        json.loads(_get_java_class(spark, "java.util.Arrays").toString(draws.toArray()))
    )
