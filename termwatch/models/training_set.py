"""Encoded training data, partitioned and checkpointed for the hundreds of passes a fit makes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.models.encoding import FeatureEncoding
from termwatch.schemas import STUDENT_TERM_KEY
from termwatch.sources.scratch import checkpoint

FEATURES_COLUMN = "_features"

# Fewer rows do not justify a second task, and more would put a task under memory pressure.
_MIN_TASK_ROWS = 5_000
_MAX_TASK_ROWS = 2_000_000


def build_feature_vector(encoding: FeatureEncoding) -> Column:
    """Build the MLlib vector column. Its metadata saves MLlib a job to infer the vector size."""
    vector = array_to_vector(encoding.values())
    return vector.alias(
        FEATURES_COLUMN, metadata={"ml_attr": {"num_attrs": len(encoding.slots)}}
    )


def content_checksum(encoding: FeatureEncoding) -> Column:
    """Return an order-independent checksum aggregate of the key, feature and target columns."""
    return F.sum(
        F.xxhash64(*_get_content_columns(encoding)).cast("decimal(20, 0)")
    ).cast("string")


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors with their ``target`` and a ``class_weight`` that balances the classes."""

    encoding: FeatureEncoding
    rows: DataFrame
    positives: int
    negatives: int
    checksum: str | None

    @classmethod
    def before(cls, term_code: str, snapshot: DataFrame) -> TrainingSet:
        """Prepare a materialized snapshot's rows before a term, using categories from all terms."""
        train_df = snapshot.filter(F.col("term_code") < term_code)
        return cls.prepare(
            train_df, FeatureEncoding.fit(train_df, categories_from=snapshot)
        )

    @classmethod
    def prepare(
        cls, train_df: DataFrame, encoding: FeatureEncoding | None = None
    ) -> TrainingSet:
        """Encode and checkpoint ``train_df``, which is read repeatedly and should be materialized.

        Rows are partitioned and sorted by content only. This makes seeded sampling deterministic
        across clusters and retries, and prevents any student or term from skewing a partition.
        The checkpoint truncates the lineage, keeping the upstream plan out of every tree's tasks.
        """
        encoding = encoding or FeatureEncoding.fit(train_df)
        class_counts = named(
            positives="count_if(target = 1)", negatives="count_if(target = 0)"
        )
        positives, negatives, checksum = train_df.select(
            *class_counts, content_checksum(encoding)
        ).first()

        num_partitions = _choose_partition_count(positives + negatives)
        content_columns = _get_content_columns(encoding)
        weight_sql = f"if(target = 1, {negatives / max(positives, 1)!r}D, 1D)"
        encoded_df = (
            train_df.repartition(num_partitions, *content_columns)
            .sortWithinPartitions(*content_columns)
            .select(
                build_feature_vector(encoding),
                "target",
                *named(class_weight=weight_sql),
            )
        )
        return cls(encoding, checkpoint(encoded_df), positives, negatives, checksum)

    @property
    def row_count(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both_classes(self) -> bool:
        return self.positives > 0 and self.negatives > 0


def _get_content_columns(encoding: FeatureEncoding) -> list[str]:
    return [*STUDENT_TERM_KEY, *encoding.features, "target"]


def _choose_partition_count(row_count: int) -> int:
    """Scale partition count and size together. Ignores cluster size, which would affect the fit."""
    return math.ceil(
        max(math.sqrt(row_count / _MIN_TASK_ROWS), row_count / _MAX_TASK_ROWS, 1)
    )
