"""Storage for weekly feature snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from termwatch.schemas import INT, SNAPSHOT_SCHEMA
from termwatch.sources import csv_files
from termwatch.sources.files import HadoopPath
from termwatch.sources.scratch import create_small_dataframe

WEEKLY_SNAPSHOT_SCHEMA = StructType([*SNAPSHOT_SCHEMA, StructField("week_number", INT)])

_OUTDATED_MARKER = "_OUTDATED"


class SnapshotStore:
    """A Parquet or CSV table partitioned by ``week_number``, with per-partition overwrites.

    A week is committed once its folder has a success marker. A committed week may be empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        self._format = file_format

    def week_folder(self, week: int) -> HadoopPath:
        return self._folder / f"week_number={week}"

    def weeks(self) -> list[int]:
        """Return the committed weeks, sorted numerically."""
        all_weeks = self._folder.numbered("week_number")
        return [week for week in all_weeks if self.week_folder(week).is_finished()]

    def latest_week(self) -> int:
        weeks = self.weeks()
        if not weeks:
            raise FileNotFoundError(f"no finished snapshot in {self._folder}")
        return weeks[-1]

    def read(self, week: int) -> DataFrame:
        """Read one week's snapshot without listing the files of other partitions."""
        if not self.week_folder(week).is_finished():
            raise FileNotFoundError(
                f"no finished snapshot for week {week} in {self._folder}"
            )
        return self._load([week]).drop("week_number")

    def read_latest(self) -> DataFrame:
        return self.read(self.latest_week())

    def read_all(self) -> DataFrame:
        """Read all committed weeks, including the ``week_number`` column."""
        weeks = self.weeks()
        return (
            self._load(weeks)
            if weeks
            else create_small_dataframe(self._spark, [], WEEKLY_SNAPSHOT_SCHEMA)
        )

    def write(self, snapshot_df: DataFrame, week: int) -> None:
        """Overwrite one week's partition, leaving the others unchanged."""
        self.write_weeks(snapshot_df.withColumn("week_number", F.lit(week)), [week])

    def write_weeks(self, snapshots_df: DataFrame, weeks: Sequence[int]) -> None:
        """Overwrite the given weeks in one pass over a DataFrame with a ``week_number`` column.

        New files are staged and moved in at the end, so a failed job leaves the old weeks intact.
        """
        # Dynamic partition overwrite skips weeks with no new rows, leaving stale data behind.
        # Overwriting a partition removes this marker, so any that remain identify those weeks.
        for week in weeks:
            (self.week_folder(week) / _OUTDATED_MARKER).touch()
        options = csv_files.WRITE_OPTIONS if self._format == "csv" else {}
        df = snapshots_df.filter(F.col("week_number").isin(*weeks)).select(
            *WEEKLY_SNAPSHOT_SCHEMA.names
        )
        writer = df.write.partitionBy("week_number").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(str(self._folder), self._format, "overwrite", **options)
        for folder in map(self.week_folder, weeks):
            if (folder / _OUTDATED_MARKER).exists():
                empty_df = create_small_dataframe(self._spark, [], SNAPSHOT_SCHEMA)
                folder.replace_table(empty_df, self._format, **options)
            folder.mark_finished()

    def _load(self, weeks: list[int]) -> DataFrame:
        options = csv_files.READ_OPTIONS if self._format == "csv" else {}
        return self._spark.read.load(
            [str(self.week_folder(week)) for week in weeks],
            format=self._format,
            schema=WEEKLY_SNAPSHOT_SCHEMA,
            basePath=str(self._folder),
            **options,
        )
