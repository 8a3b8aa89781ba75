"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termwatch.operators.joins import find_hot_keys, join_lookup_table
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL", "id"])
def test_skewed_join_matches_plain_join_with_balanced_partitions(
    spark, set_conf, how, hot_key
):
    set_conf("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = (
        spark.range(25_000)
        .union(spark.range(10))
        .selectExpr("id AS key", "string(id) AS name")
    )

    joined_df = join_lookup_table(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


@pytest.mark.parametrize("how", ["inner", "left"])
def test_unique_lookup_with_hot_key_uses_salted_shuffled_hash_join(spark, how):
    skewed_df = spark.range(0, 3_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(2_500).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup_table(skewed_df, lookup_df, ["key"], how, unique=True)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "_salt" in plan
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_all_hot_keys_are_detected_and_assigned_enough_salts(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", 1000)
    skewed_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id % 3 = 0, id + 200, id % 200) AS key"
    )
    (hashes_by_salt_count,) = find_hot_keys(
        [(skewed_df, spark.range(99).toDF("key"), ("key",))]
    )
    expected_hashes = {
        key_hash for (key_hash,) in spark.range(200).select(F.xxhash64("id")).collect()
    }
    assert {
        key_hash for hashes in hashes_by_salt_count.values() for key_hash in hashes
    } == expected_hashes
    assert min(hashes_by_salt_count) >= 200 / 60
