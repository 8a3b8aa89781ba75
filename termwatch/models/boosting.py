"""Gradient-boosted trees that estimate a student's probability of withdrawing."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.models.encoding import FeatureEncoding
from termwatch.models.histogram_boosting import fit_by_histograms
from termwatch.models.training_set import (
    FEATURES_COLUMN,
    TrainingSet,
    build_feature_vector,
)
from termwatch.operators.evaluation import DECISION_THRESHOLD, add_prediction
from termwatch.sources.files import HadoopPath

log = logging.getLogger(__name__)

# Under logistic loss, each row adds at most 1/4 to a leaf's weight (its sum of Hessians).
_ROWS_PER_LEAF_WEIGHT = 4

# Split gain is the reduction in residual variance, expressed in thousandths.
_GAIN_UNIT = 0.001

SPLIT_CANDIDATES = 64

# Below this row count, job startup dominates training time, and it is faster within the JVM.
MIN_HISTOGRAM_ROWS = 200_000


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. The defaults define the untuned baseline model.

    Attributes:
        row_share: The fraction of rows sampled for each tree.
        feature_share: The fraction of features considered at each split.
        balanced: Whether to upweight withdrawals so that both classes have equal total weight.
    """

    tree_count: int = 100
    learning_rate: float = 0.3
    max_depth: int = 6
    min_leaf_weight: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_split_gain: float = 0.0
    balanced: bool = False
    seed: int = 42

    def fit(self, training_set: TrainingSet) -> RiskModel:
        if not training_set.has_both_classes:
            log.warning(
                "nothing to learn: the %d training rows lack a class",
                training_set.row_count,
            )
            return RiskModel(training_set.encoding, None)
        estimator = GBTClassifier(
            featuresCol=FEATURES_COLUMN,
            labelCol="target",
            weightCol="class_weight" if self.balanced else "",
            maxIter=self.tree_count,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_weight * _ROWS_PER_LEAF_WEIGHT,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInfoGain=self.min_split_gain * _GAIN_UNIT,
            maxBins=SPLIT_CANDIDATES,
            seed=self.seed,
        )
        if training_set.row_count < MIN_HISTOGRAM_ROWS:
            gbt_model = estimator.fit(training_set.rows)
        else:
            gbt_model = fit_by_histograms(estimator, training_set)
        gbt_model.setProbabilityCol("_classes").setRawPredictionCol(
            ""
        ).setPredictionCol("")
        return RiskModel(training_set.encoding, gbt_model)


# A small, shallow ensemble for jobs that retrain often. It ranks students as well as the baseline.
COMPACT_BOOSTING = Boosting(
    tree_count=20, learning_rate=0.2, max_depth=4, min_leaf_weight=5
)


@dataclass(frozen=True)
class RiskModel:
    """A fitted tree ensemble and its feature encoding.

    ``trees`` is None if the training data was missing a class. Scoring then returns no rows, so a
    new college's first terms produce empty reports rather than spurious risk scores.
    """

    encoding: FeatureEncoding
    trees: GBTClassificationModel | None

    def with_probability(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Add the withdrawal probability to snapshot rows. ``target`` is not required."""
        if self.trees is None:
            return rows.limit(0).withColumn(name, F.expr("double(NULL)"))
        scored_df = self.trees.transform(
            rows.select("*", build_feature_vector(self.encoding))
        )
        probability = F.get(vector_to_array(F.col("_classes")), 1)
        return scored_df.withColumn(name, probability).drop(FEATURES_COLUMN, "_classes")

    def score(
        self, rows: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> DataFrame:
        """Add ``probability`` and ``prediction`` to snapshot rows."""
        return add_prediction(
            self.with_probability(rows), F.col("probability"), threshold
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version. The previous one stays in use until the write completes."""
        version_path = HadoopPath(spark, folder)
        version_path /= (
            f"version={max(version_path.numbered('version'), default=0) + 1}"
        )
        if self.trees is not None:
            self.trees.save(str(version_path / "trees"))
        metadata = {
            "encoding": asdict(self.encoding),
            "has_trees": self.trees is not None,
        }
        (version_path / "model.json").write_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        """Load the latest fully written model version from the folder."""
        for version in reversed(HadoopPath(spark, folder).numbered("version")):
            version_path = HadoopPath(spark, folder) / f"version={version}"
            if (metadata := (version_path / "model.json").read_json()) is not None:
                gbt_model = None
                if metadata["has_trees"]:
                    gbt_model = GBTClassificationModel.load(str(version_path / "trees"))
                return cls(FeatureEncoding(**metadata["encoding"]), gbt_model)
        raise FileNotFoundError(f"no complete model in {folder}")
