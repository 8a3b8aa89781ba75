"""A single decision tree: less accurate than boosting, but easier to interpret."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.models.boosting import SPLIT_CANDIDATES
from termwatch.models.encoding import FeatureEncoding
from termwatch.models.training_set import (
    FEATURES_COLUMN,
    TrainingSet,
    build_feature_vector,
)
from termwatch.models.tree_paths import Leaf, extract_leaves
from termwatch.operators.evaluation import add_prediction
from termwatch.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from termwatch.sources.scratch import create_small_dataframe

RULE_SCHEMA = build_schema(leaf_id=INT, rule=TEXT, train_rows=LONG, probability=DOUBLE)


@dataclass(frozen=True)
class RiskTree:
    """A classification tree whose leaves predict the withdrawal rate of their training rows.

    ``tree`` is None if the training data was missing a class; rules and scores are then empty.
    """

    encoding: FeatureEncoding
    tree: DecisionTreeRegressionModel | None

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        max_depth: int = 6,
        min_leaf_rows: int = 20,
        seed: int = 42,
    ) -> RiskTree:
        """Fit the tree using Gini impurity.

        For a binary target, variance is half the Gini impurity and the mean is the positive rate,
        so MLlib's regressor finds the same splits. Its classifier is avoided because it merges
        sibling leaves with the same majority class, which would conflate risks of 5% and 45%.
        """
        if not training_set.has_both_classes:
            return cls(training_set.encoding, None)
        estimator = DecisionTreeRegressor(
            featuresCol=FEATURES_COLUMN,
            labelCol="target",
            predictionCol="_share",
            leafCol="_leaf",
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_rows,
            maxBins=SPLIT_CANDIDATES,
            seed=seed,
        )
        return cls(training_set.encoding, estimator.fit(training_set.rows))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_id``, ``probability`` and ``prediction`` to snapshot rows."""
        if self.tree is None:
            with_leaf_df = df.limit(0).select("*", *named(_leaf="0", _share="0D"))
        else:
            with_leaf_df = self.tree.transform(
                df.select("*", build_feature_vector(self.encoding))
            )
        scored_df = add_prediction(
            with_leaf_df.select("*", *named(leaf_id="int(_leaf)")), F.col("_share")
        )
        return scored_df.drop(FEATURES_COLUMN, "_leaf", "_share")

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return one row per leaf, with its decision path written as conditions on feature names."""
        leaves = [] if self.tree is None else extract_leaves(spark, self.tree)
        rows = (
            (leaf.number, self._rule(leaf), leaf.train_rows, leaf.value)
            for leaf in leaves
        )
        return create_small_dataframe(spark, rows, RULE_SCHEMA)

    def _rule(self, leaf: Leaf) -> str:
        # Keep the last split for each slot and direction, as it is always the tightest bound.
        bounds = {(step.slot, step.is_above): step.threshold for step in leaf.steps}
        slots = self.encoding.slots
        conditions = [
            f"{slots[slot].name} {'>' if is_above else '<='} {threshold}"
            for (slot, is_above), threshold in bounds.items()
        ]
        return " AND ".join(conditions) or "TRUE"
