"""Incremental Parquet tables with atomic, idempotent batch writes.

Each batch is written to its own ``version=<n>`` folder and is committed by adding a marker file
with the batch ID to that folder. Committed data is immutable, so writes never affect readers, and
an interrupted batch can simply be retried. A table supports only one writer at a time.

Tiered compaction limits the number of folders to read: every 16 batches are compacted into one
version, every 16 of those into one, and so on. No batch has to wait for a full table rewrite.
Compaction also saves all markers to a history file, so opening a table lists only newer folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwatch.functions import literal, named, quoted
from termwatch.schemas import DATE, INT, build_schema
from termwatch.session import tune_partitioning_for
from termwatch.sources.files import HadoopPath
from termwatch.sources.scratch import materialized, create_small_dataframe

_COMMIT_MARKER_PREFIX = "_applied-"
_COMPACTION_MARKER_PREFIX = f"{_COMMIT_MARKER_PREFIX}compaction-of-"
_HISTORY_FILE = "_history.json"
_PERIOD_COLUMN = "period"


@dataclass
class DeliveryLog:
    """A versioned table in which each batch appends rows.

    Attributes:
        cluster_by: A calendar-based column with bounded cardinality, such as the term. Files are
            partitioned by it (by month for dates) so that reads can use partition pruning.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    cluster_by: str | None = None
    partition_by: Sequence[str] = ()
    compact_every: int = 16
    _markers: list[str] = field(default_factory=list, init=False, repr=False)

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("compacting takes at least two versions")

    def read(self, clusters_of: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the ``cluster_by`` values in ``clusters_of``."""
        return self._combine(self._live_versions(), clusters_of)

    def changes(self, batch_id: str) -> DataFrame:
        """Return the rows written by a committed batch."""
        return self._combine([self._applied().index(_get_batch_marker(batch_id)) + 1])

    def has(self, batch_id: str) -> bool:
        return _get_batch_marker(batch_id) in self._applied()

    def apply(self, batch_id: str, df: DataFrame) -> bool:
        """Commit a batch. Return False without writing if it is already committed."""
        if self.has(batch_id):
            return False
        self._write(_get_batch_marker(batch_id), df)
        batch_count = sum(
            not marker.startswith(_COMPACTION_MARKER_PREFIX)
            for marker in self._applied()
        )
        while batch_count % self.compact_every == 0:
            versions_to_compact = self._live_versions()[-self.compact_every :]
            self._write(
                f"{_COMPACTION_MARKER_PREFIX}{len(versions_to_compact)}",
                self._combine(versions_to_compact),
            )
            (HadoopPath(self.spark, self.folder) / _HISTORY_FILE).write_json(
                self._applied()
            )
            batch_count //= self.compact_every
        return True

    def claim(self, writer_id: str) -> bool:
        """Claim the table if it has no owner, and return whether ``writer_id`` owns it."""
        owner_file = HadoopPath(self.spark, self.folder) / "_writer.json"
        if (owner := owner_file.read_json()) is None:
            owner_file.write_json(owner := writer_id)
        return owner == writer_id

    def superseded_folders(self) -> list[str]:
        """List superseded folders. Their Parquet files may be deleted, but not their markers."""
        superseded = set(range(1, len(self._applied()) + 1)).difference(
            self._live_versions()
        )
        return [str(self._version_folder(version)) for version in sorted(superseded)]

    def _combine(
        self, versions: Sequence[int], clusters_of: DataFrame | None = None
    ) -> DataFrame:
        return self._load(versions, clusters_of).drop("version")

    def _load(
        self, versions: Sequence[int], clusters_of: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType(
            [*self.schema, *build_schema(version=INT, **{_PERIOD_COLUMN: INT})]
        )
        if not versions:
            return create_small_dataframe(self.spark, [], schema).drop(_PERIOD_COLUMN)
        paths = [str(self._version_folder(version)) for version in versions]
        df = tune_partitioning_for(
            self.spark.read.load(paths, "parquet", schema, basePath=self.folder)
        )
        if self.cluster_by is not None and clusters_of is not None:
            df = df.filter(self._same_clusters(clusters_of))
        return df.select(*self.schema.names, "version")

    @property
    def _is_monthly(self) -> bool:
        return self.schema[self.cluster_by].dataType == DATE

    def _period(self) -> Column:
        """Derive the partition column. Strings are hashed, as not all are valid folder names."""
        cluster_col = F.col(self.cluster_by)
        period = (
            F.year(cluster_col) * 100 + F.month(cluster_col)
            if self._is_monthly
            else F.hash(cluster_col)
        )
        return period.alias(_PERIOD_COLUMN)

    def _same_clusters(self, df: DataFrame) -> str:
        """Build a predicate that prunes partitions and filters to the cluster values in ``df``."""
        clusters_df = df.select(self._period(), self.cluster_by).distinct()
        cluster_rows = clusters_df.select(
            *(F.col(c).cast("string") for c in clusters_df.columns)
        ).collect()
        predicates = []
        for name, dtype in clusters_df.dtypes:
            values = {row[name] for row in cluster_rows}
            in_list = ", ".join(
                f"CAST({literal(v)} AS {dtype})" for v in sorted(values - {None})
            )
            conditions = [f"{quoted(name)} IN ({in_list})" if in_list else "false"]
            conditions += [f"{quoted(name)} IS NULL"] * (None in values)
            predicates.append(f"({' OR '.join(conditions)})")
        return " AND ".join(predicates)

    def _write(self, marker: str, df: DataFrame) -> None:
        folder = self._version_folder(len(self._applied()) + 1)
        df = df.select(*self.schema.names)
        partition_columns = list(self.partition_by)
        if self.cluster_by is not None:
            partition_columns.append(_PERIOD_COLUMN)
            df = df.select("*", self._period())
            if self._is_monthly:
                # Rebalance so that each task does not write a small file for every month.
                df = df.hint("rebalance", *partition_columns)
            df = df.sortWithinPartitions(*partition_columns, self.cluster_by)
        writer = df.write.partitionBy(*partition_columns)
        writer.save(
            str(folder), "parquet", "overwrite", partitionOverwriteMode="static"
        )
        (folder / marker).touch()

    def _applied(self) -> list[str]:
        """Return the commit markers in version order, looking up only those not yet cached."""
        self._markers = self._markers or self._noted_markers()
        while new_markers := self._markers_in(len(self._markers) + 1):
            self._markers.append(new_markers[0])
        return self._markers

    def _noted_markers(self) -> list[str]:
        """Read the markers saved at the last compaction; empty if corrupt or out of sync."""
        history = (HadoopPath(self.spark, self.folder) / _HISTORY_FILE).read_json()
        return (
            history
            if history and self._markers_in(len(history)) == history[-1:]
            else []
        )

    def _markers_in(self, version: int) -> list[str]:
        return self._version_folder(version).names(f"{_COMMIT_MARKER_PREFIX}*")

    def _live_versions(self) -> list[int]:
        live_versions: list[int] = []
        for version, marker in enumerate(self._applied(), start=1):
            if marker.startswith(_COMPACTION_MARKER_PREFIX):
                del live_versions[
                    -int(marker.removeprefix(_COMPACTION_MARKER_PREFIX)) :
                ]
            live_versions.append(version)
        return live_versions

    def _version_folder(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, self.folder) / f"version={version}"


@dataclass(kw_only=True)
class UpsertTable(DeliveryLog):
    """A merge-on-read table in which a batch replaces all rows for the ``keys`` it contains.

    A batch writes only those rows, and reads resolve each key to its latest version.
    """

    keys: Sequence[str]

    def merge(
        self,
        batch_id: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Union the updates with existing rows for their keys, apply ``merge_fn`` and upsert."""
        if self.has(batch_id):
            return False
        versions = self._live_versions()
        if not versions:
            return self.apply(batch_id, merge_fn(updates_df))
        with materialized(updates_df, "delivery") as updates_df:
            existing_df = self._load(versions, updates_df)
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in self.keys
            ]
            matched_df = self._latest(
                existing_df.join(updates_df, join_condition, "left_semi")
            )
            return self.apply(
                batch_id,
                merge_fn(
                    updates_df.unionByName(matched_df.select(*updates_df.columns))
                ),
            )

    def _combine(
        self, versions: Sequence[int], clusters_of: DataFrame | None = None
    ) -> DataFrame:
        df = self._load(versions, clusters_of)
        return self._latest(df) if versions[1:] else df.drop("version")

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_version_expr = f"max(version) OVER (PARTITION BY {', '.join(self.keys)})"
        return (
            df.select("*", *named(_latest=latest_version_expr))
            .filter("version = _latest")
            .drop("version", "_latest")
        )


def _get_batch_marker(batch_id: str) -> str:
    return f"{_COMMIT_MARKER_PREFIX}delivery-{quote(batch_id, safe='')}"
