"""Materialize and checkpoint intermediate DataFrames so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwatch.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary folder that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="termwatch-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint folder that is deleted on application exit."""
    return str(_create_temp_folder(spark, purpose))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once so that downstream steps can reuse it.

    The result is written as Parquet rather than cached: it takes no executor memory, needs no
    recomputation when an executor is lost, and gives the planner accurate size statistics.
    """
    return _write_and_read(rows, _create_temp_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up when the block exits. Use for repeated steps."""
    with _create_temp_folder(rows.sparkSession, purpose) as folder:
        yield _write_and_read(rows, folder)


class ChainMaterializer:
    """Materializes a chain of steps in which each step reads only the previous one's output."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize the next DataFrame, then delete the previous one's files."""
        previous_folder, self._latest = self._latest, _create_temp_folder(
            rows.sparkSession, purpose
        )
        materialized_df = _write_and_read(rows, self._latest)
        if previous_folder is not None:
            previous_folder.remove()
        return materialized_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order within partitions."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_folder(spark), f"termwatch-{purpose}")


def _write_and_read(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = str(folder / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
