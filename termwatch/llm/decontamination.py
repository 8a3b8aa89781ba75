"""Detect benchmark contamination in documents, including reordered or edited passages.

A seed is an n-gram of ``min_match`` words. Every tile consists of seeds present on both sides, so
the corpus is scanned once and only words covered by benchmark seeds are kept. A join on seed pairs
these excerpts with candidate items, and greedy string tiling measures each item's coverage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.llm.arrays import (
    Batches,
    to_string_list,
    rebatch_by_text_size,
    build_list_array,
    concat_ranges,
    mix_hash64,
)
from termwatch.llm.documents import ROW_KEY, join_document_column, select_keyed_texts
from termwatch.llm.tiling import Excerpt, Tile
from termwatch.llm.words import hash_word_ngrams, hash_words
from termwatch.operators.joins import join_lookup_table
from termwatch.sources.scratch import materialize

_ITEM_SCHEMA = "item_id long, words array<long>, seeds array<long>"
_EXCERPT_SCHEMA = "doc_id long, version int, excerpt array<long>, positions array<long>, seeds array<long>"
_PAIR_COLUMNS = [*ROW_KEY, "item_id", "item_words", "needed"]
_TILED_PAIR_SCHEMA = (
    "doc_id long, version int, item_id long, item_words long, needed long, "
    "tiles array<struct<item_start: long, text_start: long, length: long>>"
)
_TILE_LIST_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))

_CHUNK_BYTES = 1 << 18

# Cap the Bloom filter at 64 MiB. A larger benchmark sends more false positives to the join.
_MAX_FILTER_CELLS = 1 << 23
_BLOOM_BITS_PER_SEED = 4


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for how much overlap with a benchmark item marks a document as contaminated.

    Attributes:
        min_match: Minimum match length in consecutive words. Case and punctuation are ignored.
        min_coverage: Minimum fraction of the item's words that tiles must cover.
        template_items: Seeds found in more items than this, such as a shared instruction, are
            excluded from the join where that cannot miss a match. They still count in the tiling.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    template_items: int = 8


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Pair each document with the ``benchmark_df`` items (``item_id``, ``text``) that it covers.

    Returns ``doc_id``, ``version``, ``item_id``, ``item_words``, ``coverage`` and ``tiles``.
    Null or empty texts and items shorter than a seed never match. Duplicate rows yield one pair,
    items with identical words are reported under their smallest id, and items with a null id are
    still searched. Other columns are dropped.
    """
    items_df = materialize(
        _prepare_benchmark_items(benchmark_df, thresholds), "benchmark"
    )
    seeds_df = materialize(_seeds(items_df, thresholds), "seeds")
    seed_filter = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds_df)
    )
    (least_needed,) = items_df.agg(F.coalesce(F.min("needed"), F.lit(1))).first()
    extract_fn = partial(
        _extract_excerpts, seed_filter, thresholds.min_match, least_needed
    )
    excerpts_df = materialize(
        select_keyed_texts(docs_df).mapInArrow(extract_fn, _EXCERPT_SCHEMA), "excerpts"
    )
    seed_filter.unpersist()

    doc_seeds_df = excerpts_df.selectExpr(
        *ROW_KEY, "explode(array_distinct(seeds)) AS seed"
    )
    candidates_df = (
        join_lookup_table(doc_seeds_df, seeds_df.filter("NOT is_waived"), ["seed"])
        .groupBy(*ROW_KEY, "item")
        .agg(*named(may_be_enough="sum(weight) >= min(still_needed)"))
        .filter("may_be_enough")
    )
    pairs_df = join_lookup_table(
        materialize(candidates_df, "candidates"), items_df, ["item"]
    )
    # Union and sort each excerpt before its candidate items, so it is shuffled once, not per item.
    return (
        pairs_df.select(*_PAIR_COLUMNS, "item", "words")
        .unionByName(excerpts_df.drop("seeds").distinct(), allowMissingColumns=True)
        .repartition(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY, F.asc_nulls_first("item"))
        .mapInArrow(
            partial(_tile_candidate_pairs, thresholds.min_match), _TILED_PAIR_SCHEMA
        )
        .selectExpr(
            "*", "aggregate(tiles, 0L, (sum, tile) -> sum + tile.length) AS covered"
        )
        .filter("covered >= needed")
        .selectExpr(
            *ROW_KEY,
            "item_id",
            "item_words",
            "covered / item_words AS coverage",
            "tiles",
        )
    )


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Add ``contaminated`` and the top :func:`find_contamination` match to every row with an id.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    the smaller id. Clean documents get a null ``item_id`` and a coverage of 0.
    """
    docs_df, match_col_name = _join_top_contamination(docs_df, benchmark_df, thresholds)
    top_match = F.col(match_col_name)
    output_columns = {
        "contaminated": top_match.isNotNull(),
        "coverage": F.coalesce(-top_match["shortfall"], F.lit(0.0)),
        "item_id": top_match["item_id"],
    }
    return docs_df.withColumns(output_columns).drop(match_col_name)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the rows that have an id and no :func:`find_contamination` match, unchanged."""
    docs_df, match_col_name = _join_top_contamination(docs_df, benchmark_df, thresholds)
    return docs_df.filter(F.col(match_col_name).isNull()).drop(match_col_name)


def _join_top_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, thresholds: OverlapThresholds
) -> tuple[DataFrame, str]:
    top_matches_df = (
        find_contamination(docs_df, benchmark_df, thresholds)
        .groupBy(*ROW_KEY)
        .agg(*named(leak="min(struct(-coverage AS shortfall, item_id))"))
    )
    return join_document_column(
        docs_df, materialize(top_matches_df, "leaks"), "leak", rare=True
    )


def _prepare_benchmark_items(
    benchmark_df: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    """Return each distinct item's words, seeds and minimum covered word count (``needed``)."""

    def tokenize(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            words, offsets = hash_words(to_string_list(batch["text"]))
            seeds, starts = hash_word_ngrams(words, offsets, thresholds.min_match)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": build_list_array(words.view(np.int64), offsets),
                    "seeds": build_list_array(
                        seeds.view(np.int64), np.searchsorted(starts, offsets)
                    ),
                }
            )

    min_covered_words = F.ceil(
        F.size("words") * F.lit(thresholds.min_coverage).cast("decimal(10, 9)")
    )
    return (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(tokenize, _ITEM_SCHEMA)
        .filter("size(seeds) > 0")
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .select("*", *named(item="xxhash64(words)", item_words="bigint(size(words))"))
        .withColumn("needed", F.greatest(min_covered_words.cast("long"), F.lit(1)))
    )


def _seeds(items_df: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Return each item's seeds, with the maximum number of words a seed can cover as ``weight``.

    The most frequent seeds are marked ``is_waived`` as long as they cover fewer than ``needed``
    words. A contaminated document must then match other seeds weighing at least ``still_needed``.
    """
    seed_positions_df = items_df.selectExpr(
        "item", "needed", "posexplode(seeds) AS (start, seed)"
    )
    seed_frequency_df = seed_positions_df.groupBy("seed").agg(
        F.count_distinct("item").alias("holders")
    )
    frequency_order = [F.desc("holders"), "seed"]
    seed_rank = F.row_number().over(
        Window.partitionBy("item", "word").orderBy(*frequency_order)
    )
    cumulative_words = F.sum("new_words").over(
        Window.partitionBy("item").orderBy(*frequency_order)
    )
    waived_words = F.sum(F.expr("if(is_waived, new_words, 0)")).over(
        Window.partitionBy("item")
    )
    return (
        join_lookup_table(seed_positions_df, seed_frequency_df, ["seed"])
        .repartition("item")
        .withColumn(
            "word",
            F.explode(F.sequence("start", F.col("start") + thresholds.min_match - 1)),
        )
        .withColumn("is_new_word", seed_rank == 1)
        .groupBy("item", "needed", "seed", "holders")
        .agg(*named(weight="count(*)", new_words="count_if(is_new_word)"))
        .withColumn(
            "is_waived",
            (F.col("holders") > thresholds.template_items)
            & (cumulative_words < F.col("needed")),
        )
        .withColumn("still_needed", F.col("needed") - waived_words)
        .select("item", "seed", "weight", "is_waived", "still_needed")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a size-capped blocked Bloom filter; each seed sets a few bits in one 64-bit cell."""
    cells = np.zeros(min(2 * seeds.count() + 1, _MAX_FILTER_CELLS), np.int64)
    num_cells = len(cells)

    def compute_bitmasks(batches: Batches) -> Batches:
        for batch in batches:
            cell_indices, bitmasks = _compute_bloom_bits(
                batch["seed"].to_numpy().view(np.uint64), num_cells
            )
            yield pa.record_batch({"cell": cell_indices, "bits": bitmasks})

    bitmasks_df = seeds.select("seed").mapInArrow(
        compute_bitmasks, "cell long, bits long"
    )
    populated_cells = (
        bitmasks_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return cells


def _compute_bloom_bits(
    seeds: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix_hash64(seeds)
    bitmasks = np.zeros(len(seeds), np.uint64)
    for _ in range(_BLOOM_BITS_PER_SEED):
        bitmasks |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return hashes.view(np.int64) % num_cells, bitmasks.view(np.int64)


def _extract_excerpts(
    seed_filter: Broadcast, min_match: int, least_needed: int, batches: Batches
) -> Batches:
    """Yield the seeds that pass the Bloom filter and the words they cover.

    Texts with fewer than ``least_needed`` covered words are skipped.
    """
    cells = seed_filter.value
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        words, offsets = hash_words(to_string_list(batch["text"]))
        seeds, starts = hash_word_ngrams(words, offsets, min_match)
        cell_indices, bitmasks = _compute_bloom_bits(seeds, len(cells))
        passes_filter = cells[cell_indices] & bitmasks == bitmasks
        seeds = seeds[passes_filter]
        starts = starts[passes_filter]

        covered_indices = np.unique(
            concat_ranges(starts, np.full(len(starts), min_match))
        )
        covered_offsets = np.searchsorted(covered_indices, offsets)
        sizes = np.diff(covered_offsets)
        excerpts = {
            **{name: batch[name] for name in ROW_KEY},
            "excerpt": build_list_array(
                words[covered_indices].view(np.int64), covered_offsets
            ),
            "positions": build_list_array(
                covered_indices - np.repeat(offsets[:-1], sizes), covered_offsets
            ),
            "seeds": build_list_array(
                seeds.view(np.int64), np.searchsorted(starts, offsets)
            ),
        }
        yield pa.record_batch(excerpts).filter(pa.array(sizes >= least_needed))


def _tile_candidate_pairs(min_match: int, batches: Batches) -> Batches:
    """Tile each item row in a sorted partition against the closest preceding excerpt row."""
    for batch in batches:
        tiles = []
        for item_words, excerpt_words, positions in zip(
            batch["words"], batch["excerpt"], batch["positions"]
        ):
            if not item_words.is_valid:
                excerpt = Excerpt(
                    excerpt_words.values.to_numpy(),
                    positions.values.to_numpy(),
                    min_match,
                )
            else:
                tiles.append(excerpt.tiles(item_words.values.to_numpy()))
        pairs = batch.select(_PAIR_COLUMNS).filter(batch["words"].is_valid())
        yield pairs.append_column("tiles", pa.array(tiles, _TILE_LIST_TYPE))
