"""Skew-tolerant joins for data where a few keys hold a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.session import estimated_bytes, exceeds_task_size, get_sql_conf

_SMALL_TABLE_BYTES = 1024 * 1024

# Items tracked by each task's top-k sketch per reported item, and Spark's limit on tracked items.
_TRACKED_PER_REPORTED = 16
_MAX_TRACKED = 1_000_000

_BUCKETS = 128

# Hash cells used to prefilter a stored table's keys, per potential hot key, and their upper limit.
_CELLS_PER_REPORTED = 4
_MAX_CELLS = 32_768

# Maps a salt count to the hashes of the hot keys to distribute across that many tasks.
SaltsByKey = dict[int, list[int]]

# Maps a join key's index to its hashed values and the fraction of the table's rows they cover.
HotKeyCandidates = dict[int, tuple[DataFrame, float]]

# Hot keys detected per DataFrame, cached for as long as the DataFrame is referenced.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def broadcast_if_small(code_table: DataFrame) -> DataFrame:
    """Broadcast a stored table of up to 1 MiB, even if automatic broadcasting is disabled.

    Intended for code tables such as the calendar, whose low-cardinality keys would skew a shuffle.
    """
    is_small = estimated_bytes(code_table) <= _SMALL_TABLE_BYTES
    return F.broadcast(code_table) if is_small else code_table


def is_within_broadcast_limit(rows: DataFrame) -> bool:
    """Return whether a table's stored or estimated size is within the auto-broadcast threshold."""
    return estimated_bytes(rows) <= get_sql_conf(rows).autoBroadcastJoinThreshold()


def hint_shuffle_hash_if_large(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the table is too large to broadcast, so neither side is sorted.

    Intended for narrow tables with few rows per key.
    """
    return table if is_within_broadcast_limit(table) else table.hint("shuffle_hash")


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Inner or left join possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    If either side is within the broadcast threshold, this is a plain join. Otherwise each hot key
    is salted in proportion to its share of the rows, and its lookup rows are replicated for every
    salt. Spark's built-in skew handling is not enough: it relies on compressed size, and a million
    duplicates of one row compress to almost nothing.

    Hot keys are detected eagerly in one pass over the key columns, and cached per table and join
    key. If ``rows`` is expensive to compute, pass its stored source table as ``origin``, which
    only needs to contain some of the key columns.

    Set ``unique`` for a narrow ``table`` with a unique key. It partitions evenly, so each task can
    build a hash table from its partition and stream ``rows`` without sorting or buffering them.
    """
    origin = rows if origin is None else origin
    key_columns = tuple(column for column in on if column in origin.columns)
    (hot_keys,) = find_hot_keys([(origin, table, key_columns)])
    if unique and not (
        is_within_broadcast_limit(origin) or is_within_broadcast_limit(table)
    ):
        table = table.hint("shuffle_hash")
    if not hot_keys:
        return rows.join(table, list(on), how)

    key_hash = F.xxhash64(*key_columns)
    num_salts = F.coalesce(
        *(F.when(key_hash.isin(hashes), n) for n, hashes in hot_keys.items()), F.lit(1)
    )
    # Salt by partition ID: it is all that distinguishes duplicate rows, and is stable on retry.
    row_salt = F.pmod(F.spark_partition_id(), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        rows.withColumn("_salt", row_salt)
        .join(table.withColumn("_salt", all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(
    joins: Sequence[tuple[DataFrame, DataFrame, tuple[str, ...]]], stored: bool = False
) -> list[SaltsByKey]:
    """Return the keys that :func:`join_lookup_table` must salt for each (rows, table, on) join.

    A job that knows its joins in advance can analyze them all in one query. Large tables that are
    ``stored``, and therefore cheap to rescan, are prefiltered to drop keys that cannot be hot.
    """
    num_partitions = get_sql_conf(joins[0][0]).numShufflePartitions()
    caches = {
        (df, on): _hot_key_cache.setdefault(df, {})
        for df, lookup_df, on in joins
        if not (is_within_broadcast_limit(df) or is_within_broadcast_limit(lookup_df))
    }
    uncached = [
        (df, on)
        for (df, on), cache in caches.items()
        if (on, num_partitions) not in cache
    ]
    if uncached:
        parts = min(4 * num_partitions, _MAX_TRACKED)
        candidates = {
            key_index: (
                df.select(
                    F.lit(key_index).alias("key"), F.xxhash64(*on).alias("value")
                ),
                1.0,
            )
            for key_index, (df, on) in enumerate(uncached)
        }
        if stored and exceeds_task_size(*(df for df, _ in uncached)):
            candidates = _filter_candidates_by_hash_counts(candidates, parts)
        hot_keys = _sketch(candidates, parts) if candidates else {}
        for key_index, (df, on) in enumerate(uncached):
            caches[df, on][on, num_partitions] = hot_keys.get(key_index, {})
    return [
        caches.get((df, on), {}).get((on, num_partitions), {}) for df, _, on in joins
    ]


def _filter_candidates_by_hash_counts(
    candidates: HotKeyCandidates, parts: int
) -> HotKeyCandidates:
    """Keep the values that could account for more than ``1 / parts`` of the rows.

    A hash cell's row count is an upper bound for every value in it, and counting by cell is much
    cheaper than a sketch. Join keys with no cell above the threshold are dropped entirely.
    """
    hash_cell = F.pmod("value", min(parts * _CELLS_PER_REPORTED, _MAX_CELLS))
    hashes_df = reduce(
        DataFrame.union, (values_df for values_df, _ in candidates.values())
    )
    counts_by_key = defaultdict(dict)
    for key_index, cell_id, row_count in (
        hashes_df.groupBy("key", hash_cell).count().collect()
    ):
        counts_by_key[key_index][cell_id] = row_count
    filtered = {}
    for key_index, cell_counts in counts_by_key.items():
        (values_df, share), total = candidates[key_index], sum(cell_counts.values())
        if hot_cells := {
            cell_id: n for cell_id, n in cell_counts.items() if n * parts > total
        }:
            filtered[key_index] = (
                values_df.filter(hash_cell.isin(*hot_cells)),
                share * sum(hot_cells.values()) / total,
            )
    return filtered


def _sketch(candidates: HotKeyCandidates, parts: int) -> dict[int, SaltsByKey]:
    """Find each join key's hot values and their salt counts, using a small top-k sketch per task.

    A value is hot if its estimated count exceeds a quarter of the average partition size, which is
    guaranteed for any value with half that size. Each join key therefore returns fewer than four
    values per shuffle partition.
    """
    top_k_expr = f"approx_top_k(value, {parts}, {min(parts * _TRACKED_PER_REPORTED, _MAX_TRACKED)})"
    # Counts are summed in buckets. Each bucket also receives the total row count as a null item.
    bucketed_counts_expr = f"""concat(
        transform(filter(frequent, hot -> hot.count > 1 AND hot.count * {parts} > total),
                  hot -> struct(pmod(hot.item, {_BUCKETS}) AS bucket,
                                hot.item AS item, hot.count AS count)),
        transform(sequence(0L, {_BUCKETS - 1}L),
                  bucket -> struct(bucket AS bucket, bigint(NULL) AS item, total AS count)))"""
    shares_df = (
        reduce(DataFrame.union, (values_df for values_df, _ in candidates.values()))
        .withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .agg(*named(frequent=top_k_expr, total="count(*)"))
        .selectExpr("key", f"inline({bucketed_counts_expr})")
        .repartition("key", "bucket")
        .groupBy("key", "bucket", "item")
        .agg(*named(uses="sum(count)"))
        .selectExpr(
            "key", "item", "uses / max(uses) OVER (PARTITION BY key, bucket) AS share"
        )
    )
    hot_keys = {key_index: defaultdict(list) for key_index in candidates}
    for key_index, value, share in shares_df.filter(
        f"item IS NOT NULL AND share * {parts} > 1"
    ).collect():
        if (salts_needed := share * candidates[key_index][1] * parts) > 1:
            hot_keys[key_index][2 ** math.ceil(math.log2(salts_needed))].append(value)
    return hot_keys
