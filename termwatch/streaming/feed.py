"""Helpers for reading file streams and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termwatch.schemas import SOURCE_SCHEMAS
from termwatch.session import tune_partitioning_for
from termwatch.sources.files import HadoopPath
from termwatch.sources.incremental import DeliveryLog, UpsertTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_source_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a source table's Parquet files as they arrive in a folder or its subfolders."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[str, DataFrame], object],
    tables: Sequence[DeliveryLog],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, with a batch ID that is stable across replays.

    The query runs every ``trigger_interval``, such as "5 minutes". Without an interval it processes
    all available data and stops, which suits scheduled runs.

    Batch IDs are only valid within one checkpoint. The query fails rather than skip or lose rows if
    the checkpoint is out of sync with the ``tables`` that ``write_batch`` writes to.
    """
    checkpoint_path = HadoopPath(stream_df.sparkSession, folder) / "checkpoint"

    def validate_and_write(batch_df: DataFrame, batch_number: int) -> None:
        query_id = (checkpoint_path / "metadata").read_json()["id"]
        for table in tables:
            is_behind = batch_number > 0 and not table.has(f"batch-{batch_number - 1}")
            if (
                is_behind
                or table.has(f"batch-{batch_number + 1}")
                or not table.claim(query_id)
            ):
                raise RuntimeError(
                    f"{table.folder} is out of step with {checkpoint_path}. "
                    "Restore the two together, or start anew in an empty folder."
                )
        write_batch(f"batch-{batch_number}", tune_partitioning_for(batch_df))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(validate_and_write)
        .option("checkpointLocation", str(checkpoint_path))
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: UpsertTable,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting each batch's changed rows.

    State is never evicted, so the RocksDB state store is used regardless of the session default.
    """

    def upsert_batch(batch_id: str, updates_df: DataFrame) -> None:
        if not table.apply(batch_id, updates_df):
            # State only advances when the output is computed, so evaluate replayed batches too.
            updates_df.write.save(format="noop", mode="overwrite")

    # A query copies the session config when it starts, so the provider can be restored afterwards.
    conf = aggregated_df.sparkSession.conf
    previous_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return start_foreach_batch(
            aggregated_df, upsert_batch, [table], folder, trigger_interval
        )
    finally:
        conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)
