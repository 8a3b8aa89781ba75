"""Parallel JDBC reads with skew-aware range partitioning."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Number of buckets to subdivide a key range into when it holds too many rows.
_HISTOGRAM_BUCKETS = 1024

# Matches comments and quoted text (so their contents are skipped), parentheses, WITH and SELECT.
_SQL_TOKEN_PATTERN = re.compile(
    r"""--.*|/\*(?s:.*?)\*/|'[^']*'|"[^"]*"|`[^`]*`|\[[^]]*]|[()]|\b(?:with|select)\b""",
    re.IGNORECASE,
)


class _KeyRange(NamedTuple):
    """An inclusive key range and its row count. Both bounds are None for the null key."""

    low: int | None
    high: int | None
    rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC connection: its URL, and properties such as the user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        table_or_query: str,
        schema: StructType,
        partition_columns: Sequence[str] = (),
        readers: int = 8,
        count_in: str | None = None,
    ) -> DataFrame:
        """Read a table or SELECT query and cast the result to ``schema``.

        The read is split into about ``readers`` range partitions on the first of the
        ``partition_columns``, which must be an integer. The outer ranges are unbounded and the
        first includes nulls, so every row is read exactly once. IDs tend to be skewed, so ranges
        are balanced by row count rather than width. A hot key with enough rows for several
        partitions is split further on the next column.

        Finding the boundaries takes a few count queries. To avoid rerunning an expensive query for
        them, pass the table that the keys come from as ``count_in``.

        A SELECT is read as a subquery, so it should have no ORDER BY. A leading WITH clause is
        sent as ``prepareQuery``, since SQL Server does not allow CTEs inside a subquery.
        """
        cte, source = _split_cte_and_source(table_or_query)
        cte_options = {"prepareQuery": cte} if cte else {}
        database = replace(self, properties={**self.properties, **cte_options})
        predicates = database._divide(
            count_in or source, "1 = 1", partition_columns, readers
        )
        df = database._load(source, predicates)
        return df.select(
            *(F.col(c.name).cast(c.dataType).alias(c.name) for c in schema)
        )

    def _divide(
        self, source: str, condition: str, keys: Sequence[str], readers: int
    ) -> list[str]:
        """Build predicates that partition the rows matching ``condition``."""
        if not keys or readers < 2:
            return [condition]
        key = keys[0]
        ranges = _deal(self._cells(source, condition, key, readers), readers)
        total_rows = sum(key_range.rows for key_range in ranges)

        predicates = []
        for i, key_range in enumerate(ranges):
            bounds = [condition]
            if i > 0:
                bounds.append(f"{key} >= {key_range.low}")
            if i + 1 < len(ranges):
                upper_bound = f"{key} < {ranges[i + 1].low}"
                bounds.append(
                    upper_bound if i > 0 else f"({upper_bound} OR {key} IS NULL)"
                )
            range_readers = round(readers * key_range.rows / total_rows)
            predicates += self._divide(
                source, " AND ".join(bounds), keys[1:], range_readers
            )
        return predicates or [condition]

    def _cells(
        self, source: str, condition: str, key: str, readers: int
    ) -> list[_KeyRange]:
        """Build a key histogram, nulls first, with one key or up to half a partition per bucket."""
        pending = self._count(
            source, condition, key, f"CASE WHEN {key} IS NULL THEN 0 ELSE 1 END"
        )
        max_bucket_rows = sum(bucket.rows for bucket in pending) / readers / 2
        buckets = []
        while pending:
            bucket, sub_buckets = pending.pop(), []
            if bucket.low != bucket.high and bucket.rows > max_bucket_rows:
                bucket_filter = (
                    f"{condition} AND {key} BETWEEN {bucket.low} AND {bucket.high}"
                )
                width = (bucket.high - bucket.low) // _HISTOGRAM_BUCKETS + 1
                sub_buckets = self._count(
                    source,
                    bucket_filter,
                    key,
                    f"CAST({key} / {width} AS DECIMAL(19, 0))",
                )
            if len(sub_buckets) > 1:
                pending += sub_buckets
            else:
                buckets.append(bucket)
        return sorted(buckets, key=lambda bucket: (bucket.low is not None, bucket.low))

    def _count(
        self, source: str, condition: str, key: str, bucket_expr: str
    ) -> list[_KeyRange]:
        """Query the database for the key range and row count of each ``bucket_expr`` group."""
        counts_df = self._load(
            "(SELECT MIN(split_key) AS low_key, MAX(split_key) AS high_key,"
            " SUM(CAST(1 AS DECIMAL(19, 0))) AS row_total"
            f" FROM (SELECT {key} AS split_key, {bucket_expr} AS cell FROM {source} WHERE {condition})"
            " split_keys GROUP BY cell) key_ranges"
        )
        long_counts_df = counts_df.select(
            *(F.col(name).cast("long") for name in counts_df.columns)
        )
        return [_KeyRange(*row) for row in long_counts_df.collect()]

    def _load(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )


def _split_cte_and_source(table_or_query: str) -> tuple[str, str]:
    """Return the WITH clause, if any, and the table or main SELECT as a FROM clause source."""
    depth, cte_start = 0, None
    for match in _SQL_TOKEN_PATTERN.finditer(table_or_query):
        token = match[0].lower()
        depth += (token == "(") - (token == ")")
        if depth == 0 and token == "with":
            cte_start = match.start()
        elif depth == 0 and token == "select":
            cte = "" if cte_start is None else table_or_query[cte_start : match.start()]
            query = table_or_query[match.start() :].rstrip().removesuffix(";")
            return cte, f"({query}\n) source_rows"
    return "", table_or_query


def _deal(buckets: Sequence[_KeyRange], readers: int) -> list[_KeyRange]:
    """Merge adjacent buckets into balanced partitions, assigning each bucket by its middle row."""
    total_rows = sum(bucket.rows for bucket in buckets)
    cumulative_rows = 0
    ranges: dict[int, _KeyRange] = {}
    for bucket in buckets:
        partition_id = int(readers * (cumulative_rows + bucket.rows / 2) / total_rows)
        current_range = ranges.get(partition_id, bucket._replace(rows=0))
        ranges[partition_id] = _KeyRange(
            current_range.low, bucket.high, current_range.rows + bucket.rows
        )
        cumulative_rows += bucket.rows
    return list(ranges.values())
