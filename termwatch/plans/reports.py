"""Write a job's report as a folder of small Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termwatch.session import run_concurrently
from termwatch.sources.files import HadoopPath


def write_report(
    spark: SparkSession,
    folder: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write the tables concurrently, each to ``<folder>/<name>``, and read them back."""

    def write_table(name: str) -> DataFrame:
        path = HadoopPath(spark, folder) / name
        df = table_builders[name]()
        path.replace_table(df)
        return spark.read.schema(df.schema).parquet(str(path))

    return dict(
        zip(
            table_builders,
            run_concurrently(
                spark, [partial(write_table, name) for name in table_builders]
            ),
        )
    )
