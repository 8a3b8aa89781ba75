"""Exact top-k inner product search over a sharded M-tree index.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors spread evenly.
Queries are partitioned into blocks in the same way. Each task searches one tree for one block, and
only each tree's top k per query are shuffled downstream. Every tree is replicated once per block
and every block once per tree, so both are made as large as task memory allows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.llm.mtree import MTree, Page

_PAGE_SCHEMA = (
    "width int, shard int, longest_squared double, page long, is_leaf boolean, "
    "targets array<long>, vectors array<long>, radii array<double>, parent_distances array<double>"
)
_MATCH_SCHEMA = "query_id long, query_version int, vec_id long, score long"

# Cap each shard or block at about 32 MiB of components, regardless of vector dimension.
_MAX_COMPONENTS = 1 << 22
# Use smaller shards for tables that would fill only a few, to increase parallelism.
_SMALL_INDEX_SHARDS = 64
_SMALL_SHARD_ROWS = 10_000


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` quantized to an integer ``vector``, floor(scale * x).

    Drops rows with a null id, and embeddings that are null or contain a null, NaN or infinity.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index, held as a DataFrame of pages that can be persisted and reused."""

    pages: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 100_000, page_size: int = 256
    ) -> VectorIndex:
        """Build an index from the output of :func:`quantize`. Duplicate rows are indexed once."""
        num_shards = _parts(vectors, shard_rows, _SMALL_INDEX_SHARDS)

        def build_shard(rows: pa.Table) -> pa.Table:
            tree = MTree.bulk_load(*_deduplicate_vectors(rows)[:2], page_size)
            num_pages = len(tree.pages)
            is_leaf, *fields = zip(*tree.pages)
            return pa.table(
                {
                    **{
                        name: pa.repeat(rows[name][0], num_pages)
                        for name in ("width", "shard")
                    },
                    "longest_squared": np.full(num_pages, tree.longest_squared),
                    "page": np.arange(num_pages),
                    "is_leaf": is_leaf,
                    **{
                        name: [*map(np.ravel, arrays)]
                        for name, arrays in zip(Page._fields[1:], fields)
                    },
                }
            )

        sharded_df = _assign_partitions(vectors, num_shards, "shard")
        return cls(
            sharded_df.groupBy("width", "shard").applyInArrow(
                build_shard, _PAGE_SCHEMA
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_rows: int = 100_000,
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring matches per query, breaking ties by the smaller id.

        ``queries`` has the output schema of :func:`quantize`; the result has ``query_id``, ``rank``
        (1-based), ``vec_id`` and ``score``. Only vectors with the same dimension as the query are
        candidates. Duplicate queries are searched once.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_shard(shard_pages: pa.Table, query_block: pa.Table) -> pa.Table:
            query_rows, ids, scores = ([np.zeros(0, np.int64)] for _ in range(3))
            if len(shard_pages) and len(query_block):
                query_ids, vectors, first_rows = _deduplicate_vectors(query_block)
                for matches in _tree(shard_pages).search(
                    vectors, k, query_ids if skip_own_id else None
                ):
                    query_rows.append(first_rows[matches.queries])
                    ids.append(matches.ids)
                    scores.append(matches.scores)
            query_keys = query_block.select(["vec_id", "version"]).take(
                np.concatenate(query_rows)
            )
            columns = [*query_keys.columns, np.concatenate(ids), np.concatenate(scores)]
            return pa.table(columns, ["query_id", "query_version", "vec_id", "score"])

        num_blocks = _parts(queries, block_rows, extra_width=k)
        group_keys = ["width", "shard", "block"]
        pages_df = self.pages.withColumn("block", _explode_partition_ids(num_blocks))
        queries_df = _assign_partitions(queries, num_blocks, "block").select(
            "*",
            F.hash("vector").alias("version"),
            _explode_partition_ids(self.shards).alias("shard"),
        )
        rank_window = Window.partitionBy("query_id", "query_version").orderBy(
            F.desc("score"), "vec_id"
        )
        return (
            pages_df.groupBy(*group_keys)
            .cogroup(queries_df.groupBy(*group_keys))
            .applyInArrow(search_shard, _MATCH_SCHEMA)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def _parts(
    vectors: DataFrame, max_rows: int, target_partitions: int = 1, extra_width: int = 0
) -> int:
    """Return the number of partitions. ``extra_width`` reserves space for each vector's matches."""
    num_rows, num_components = vectors.selectExpr(
        "count(*)", "coalesce(sum(size(vector)), 0)"
    ).first()
    required = max(
        num_rows / max_rows, (num_components + num_rows * extra_width) / _MAX_COMPONENTS
    )
    return math.ceil(
        max(
            min(required, num_rows),
            min(num_rows / _SMALL_SHARD_ROWS, target_partitions),
            1,
        )
    )


def _assign_partitions(vectors: DataFrame, num_partitions: int, name: str) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return vectors.select(
        "vec_id", "vector", F.size("vector").alias("width"), partition_id.alias(name)
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vector matrix and first row indices of the distinct (id, vector) pairs."""
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    records = np.column_stack(
        [rows["vec_id"], values.reshape(len(rows), rows["width"][0].as_py())]
    )
    records, first_rows = np.unique(records, axis=0, return_index=True)
    return records[:, 0], records[:, 1:], first_rows


def _tree(rows: pa.Table) -> MTree:
    rows, width, pages = rows.sort_by("page"), rows["width"][0].as_py(), []
    for is_leaf, *fields in zip(*rows.select(Page._fields).columns):
        targets, vectors, radii, parent_distances = (
            field.values.to_numpy() for field in fields
        )
        vectors = vectors.reshape(len(targets), width)
        pages.append(Page(is_leaf.as_py(), targets, vectors, radii, parent_distances))
    return MTree(pages, rows["longest_squared"][0].as_py())
