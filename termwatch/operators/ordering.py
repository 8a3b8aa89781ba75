"""Running totals and row replication for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions import named, quoted
from termwatch.sources.scratch import materialize

_COPIES_PER_BLOCK = 100_000


def add_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **measures: str,
) -> DataFrame:
    """Add each measure's running total (including the current row) and its group total.

    For example, ``n="1"`` adds the columns ``running_n``, here the row number, and ``total_n``.
    Measures are SQL expressions and must not be null. Rows that tie in ``order_by`` are summed in
    an arbitrary order.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned,
    and each partition is summed independently and offset by the totals of the preceding ones. The
    partitions are materialized first, because range boundaries are sampled and must not change
    when a task is retried.
    """
    group_fields = ", ".join(["true AS _any", *map(quoted, group_by)])
    partitioned_df = materialize(
        rows.repartitionByRange(*group_by, *order_by).select(
            "*", *named(_group=f"struct({group_fields})", _slice="spark_partition_id()")
        ),
        "slices",
    )

    partition_sums_df = partitioned_df.groupBy("_group", "_slice").agg(
        *named(**{name: f"sum({expr})" for name, expr in measures.items()})
    )
    preceding_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = partition_sums_df.selectExpr(
        "_group",
        "_slice",
        *(
            f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS running_{name}"
            for name in measures
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS total_{name}"
            for name in measures
        ),
    )

    partition_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.expr(f"sum({expr})").over(partition_window)
        for name, expr in measures.items()
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_slice"])
        .withColumns(running_totals)
        .drop("_group", "_slice")
    )


def explode_copies(counted_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column.

    Rows with very large counts are first split into blocks and repartitioned across tasks.
    """
    num_partitions = int(
        counted_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_df = (
        counted_df.filter(f"copies > {_COPIES_PER_BLOCK}")
        .select(
            "*",
            *named(_done=f"explode(sequence(0L, copies - 1, {_COPIES_PER_BLOCK}L))"),
        )
        .repartition(num_partitions, *counted_df.columns, "_done")
        .withColumn("copies", F.expr(f"least(copies - _done, {_COPIES_PER_BLOCK})"))
        .drop("_done")
    )
    return (
        counted_df.filter(f"copies BETWEEN 1 AND {_COPIES_PER_BLOCK}")
        .unionByName(blocks_df)
        .select("*", *named(_copy="explode(sequence(1L, copies))"))
        .drop("copies", "_copy")
    )
