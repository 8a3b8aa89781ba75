"""Tests that running totals and row replication are correct when a group spans many partitions."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from termwatch.operators.ordering import explode_copies, add_running_totals
from tests.colleges import table
from tests.comparing import collect_sorted_rows


def test_running_totals_match_python_reference(spark, many_tasks):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["cold", "rare", None]
    choice = rng.choice
    rows = [
        (choice(groups), choice([0.5, rng.random()]), i, i % 7) for i in range(3000)
    ]
    totals_df = add_running_totals(
        table(spark, "name string, score double, id long, amount long", *rows),
        ["name"],
        [F.desc("score"), "id"],
        rows="1",
        amount="amount",
    )

    row_counts = Counter()
    amount_totals = Counter()
    expected = {}
    for name, _, row_id, amount in sorted(rows, key=lambda row: (-row[1], row[2])):
        row_counts[name] += 1
        amount_totals[name] += amount
        expected[row_id] = (row_counts[name], amount_totals[name])
    actual = collect_sorted_rows(
        totals_df, "id", "running_rows", "running_amount", "total_rows", "total_amount"
    )
    assert actual == [
        (i, *expected[i], row_counts[name], amount_totals[name])
        for name, _, i, _ in rows
    ]


def test_explode_copies_distributes_one_row_across_partitions(spark):
    counts_df = table(
        spark, "name string, copies long", ("hot", 2_000_001), (None, 2), ("gone", 0)
    )
    exploded_df = explode_copies(counts_df)
    assert collect_sorted_rows(exploded_df.groupBy("name").count()) == [
        (None, 2),
        ("hot", 2_000_001),
    ]
    max_partition_size = (
        exploded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_size < 2_000_001 / 3
