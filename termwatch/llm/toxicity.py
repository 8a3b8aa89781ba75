"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termwatch.llm.arrays import (
    to_string_list,
    build_list_array,
    mix_hash64,
    chunk_by_text_bytes,
)
from termwatch.llm.documents import make_unique_column_name
from termwatch.llm.lexicon import learn_lexicon
from termwatch.llm.toxicity_features import compute_text_features
from termwatch.llm.words import hash_word_ngrams, hash_words
from termwatch.sources.scratch import checkpoint, materialized

THRESHOLD = 0.5

_NUM_FOLDS = 5
_OVERSAMPLING_FACTOR = 10
_NEAR_DEDUP_SHINGLE_SIZE = 5
_CHUNK_BYTES = 2 << 20

# Isotonic calibration produces ties. Blending in a little of the raw score preserves the ranking.
_TIE_BREAK_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, a gradient-boosted tree classifier and its calibration model.

    If the training data lacks either class, no classifier is fitted and every text scores
    ``base_rate``. Calibration is skipped if there are too few rows to hold out both classes.
    """

    base_rate: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_terms: int = 50_000,
        tree_count: int = 30,
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` of ``labels`` (``doc_id``, ``toxic``), sampled by hash.

        Null labels and labels with no matching document are ignored, and conflicting labels resolve
        to toxic. Near-duplicates count once, so a heavily duplicated text cannot add its neutral
        words to the lexicon, which is limited to ``max_terms``. One fifth of the rows is held out
        for calibration.
        """
        with materialized(
            _sample_training_texts(documents, labels, max_rows), "labelled"
        ) as sample_df:
            (base_rate,) = sample_df.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
            if base_rate in (0, 1):
                return cls(base_rate)
            lexicon = learn_lexicon(sample_df, base_rate, _NUM_FOLDS, max_terms)
            out_of_fold_col = F.concat(F.lit("without_"), F.col("fold").cast("string"))
            features = _build_feature_vector(
                sample_df.sparkSession, lexicon, out_of_fold_col, "features"
            )
            # Keep the bounded sample in a single sorted partition, regardless of cluster size.
            features_df = sample_df.select(
                "family", "fold", F.col("toxic").alias("label"), features
            )
            training_df = checkpoint(
                checkpoint(features_df).orderBy("family").limit(max_rows)
            )

        classifier = GBTClassifier(
            maxIter=tree_count,
            maxDepth=3,
            minInstancesPerNode=3,
            stepSize=0.2,
            maxBins=64,
            seed=42,
        )
        if training_df.selectExpr("fold = 0", "label").distinct().count() < 4:
            return cls(base_rate, lexicon, classifier.fit(training_df))
        gbt_model = classifier.fit(training_df.filter("fold > 0"))
        holdout_df = gbt_model.transform(training_df.filter("fold = 0"))
        calibration_df = holdout_df.select(
            "label", _positive_class_score("probability").alias("features")
        )
        return cls(
            base_rate, lexicon, gbt_model, IsotonicRegression().fit(calibration_df)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and ``predicted`` (0 or 1).

        Only ``text`` is used, so identical texts get the same score. Null text is treated as empty.
        All rows and their other columns are preserved, including duplicates and rows with no id.
        """
        features_col, probability_col, raw_score_col, calibrated_col = temp_cols = [
            make_unique_column_name(documents, name)
            for name in ("vector", "classes", "estimate", "calibrated")
        ]
        score = F.lit(self.base_rate)
        if self.trees:
            features = _build_feature_vector(
                documents.sparkSession, self.lexicon, F.lit("weight"), features_col
            )
            gbt_model = (
                self.trees.copy()
                .setFeaturesCol(features_col)
                .setProbabilityCol(probability_col)
            )
            gbt_model = gbt_model.setRawPredictionCol("").setPredictionCol("")
            documents = gbt_model.transform(documents.select("*", features))
            documents, score = documents.withColumn(
                raw_score_col, _positive_class_score(probability_col)
            ), F.col(raw_score_col)
        if self.calibration:
            calibrator = self.calibration.copy().setFeaturesCol(raw_score_col)
            documents = calibrator.setPredictionCol(calibrated_col).transform(documents)
            score = (1 - _TIE_BREAK_WEIGHT) * F.col(
                calibrated_col
            ) + _TIE_BREAK_WEIGHT * score
        predicted = (score >= THRESHOLD).cast("int")
        return documents.withColumns({"score": score, "predicted": predicted}).drop(
            *temp_cols
        )


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample one labelled text per near-duplicate cluster (``family``) and assign its ``fold``."""
    labels = labels.filter(F.col("toxic").isNotNull())
    # Downsample by hash first to bound the number of candidate ids that are shuffled.
    sampling_modulus = max(labels.count() // (_OVERSAMPLING_FACTOR * max_rows), 1)
    sampled_labels_df = (
        labels.filter(F.xxhash64("doc_id") % sampling_modulus == 0)
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )

    @F.arrow_udf("long")
    def min_hash_udf(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_text_bytes(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_compute_min_hashes(texts[start:stop]) for start, stop in chunks]
        )

    dedup_window = Window.partitionBy("family").orderBy(
        F.xxhash64("text"), F.desc("toxic")
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("family", F.coalesce(min_hash_udf("text"), F.xxhash64("text")))
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select(
            "text",
            "toxic",
            "family",
            F.pmod(F.hash("family"), F.lit(_NUM_FOLDS)).alias("fold"),
        )
    )


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash, usually shared by near-duplicates, or null if it is too short."""
    word_hashes, offsets = hash_words(to_string_list(texts))
    shingles, starts = hash_word_ngrams(word_hashes, offsets, _NEAR_DEDUP_SHINGLE_SIZE)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    np.minimum.at(min_hashes, text_indices, mix_hash64(shingles).view(np.int64))
    return pa.array(min_hashes, mask=np.diff(offsets) < _NEAR_DEDUP_SHINGLE_SIZE)


def _build_feature_vector(
    spark: SparkSession, lexicon: pa.Table, weight_col: Column, output_col: str
) -> Column:
    """Build the feature vector of ``text``, using the lexicon column named in each row's ``weight_col``."""
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    num_features = len(compute_text_features([""], lexicon, "weight"))

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array, weight_cols: pa.Array) -> pa.Array:
        matrix = np.empty((len(texts), num_features))
        weight_cols = np.asarray(weight_cols)
        for column in set(weight_cols):
            row_indices = np.flatnonzero(weight_cols == column)
            group_texts = (
                texts if len(row_indices) == len(texts) else texts.take(row_indices)
            )
            for start, stop in chunk_by_text_bytes(group_texts, _CHUNK_BYTES):
                features = compute_text_features(
                    to_string_list(group_texts[start:stop]),
                    broadcast_lexicon.value,
                    column,
                )
                matrix[row_indices[start:stop]] = np.column_stack(
                    list(features.values())
                )
        return build_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * num_features
        )

    vector = array_to_vector(features_udf("text", weight_col))
    return vector.alias(output_col, metadata={"ml_attr": {"num_attrs": num_features}})


def _positive_class_score(probability_col: str) -> Column:
    return vector_to_array(F.col(probability_col))[1]
