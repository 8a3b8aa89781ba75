"""Group near-duplicate documents using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. The index maps
(byte position, byte value) to a posting list of fingerprints. Scanning the lists counts the bytes
that each pair shares. Pairs below the minimum are pruned, and the remaining candidates are verified
by exact Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is sharded by a few anchor bytes.
Each fingerprint is replicated to one shard for every set of positions that could be the first it
shares with a near duplicate, so no pair is missed. Oversized shards are split on more anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.llm.arrays import (
    Batches,
    to_bytes_list,
    offsets_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    find_run_offsets,
)
from termwatch.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    contract_to_star_edges,
)
from termwatch.llm.documents import ROW_KEY, join_document_column, select_keyed_texts
from termwatch.operators.joins import join_lookup_table
from termwatch.sources.scratch import materialize

_FINGERPRINT_BYTES = 8
_SEED = 42
_MAX_ANCHORS = 4
_SHARD_KEY = ["mask", "anchored"]
_HITS_PER_CHUNK = 1_000_000
_SHINGLES_PER_CHUNK = 65_535


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``version`` and the 64-bit SimHash ``fingerprint`` of each full text.

    Text is split on ASCII whitespace and A-Z is lowercased. Every shingle, including duplicates,
    is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
    A text shorter than a shingle is treated as one shingle, and a text with no words has
    fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_simhash(text, shingle_words) for text in to_bytes_list(texts)
        )
        return pa.array(np.frombuffer(digests, "<i8"))

    return select_keyed_texts(documents).select(
        *ROW_KEY, simhash_udf("text").alias("fingerprint")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_shard_size: int = 256,
) -> DataFrame:
    """Return each row's fingerprint and ``component_id``, the minimum id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical
    fingerprints are deduplicated before the search and never expanded into pairs. All texts with
    no words form one group. Shards with more than ``max_shard_size`` fingerprints are split, which
    affects performance but not the result.

    A null text is treated as empty, duplicate rows are preserved, rows with a null id are skipped,
    and other columns are dropped. Empty input returns no rows.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, so that a byte is shared"
        )
    fingerprints = materialize(
        simhash_fingerprints(documents, shingle_words), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "representatives",
    )
    # Sort in a total order so that a retried task produces identical edges.
    edges = (
        _build_sharded_index(distinct_fingerprints, max_distance, max_shard_size)
        .repartition(*_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY, "fingerprint")
        .mapInArrow(partial(_find_near_duplicate_edges, max_distance), EDGE_SCHEMA)
    )
    components = distinct_fingerprints.join(
        find_connected_components(edges), "node", "left"
    ).selectExpr("fingerprint", "coalesce(parent, node) AS component_id")
    return join_lookup_table(fingerprints, components, ["fingerprint"]).select(
        *ROW_KEY, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    The retained row keeps all its columns and appears once, even if it is duplicated in the input.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicates = (
        groups.filter("doc_id != component_id")
        .select(*ROW_KEY, "component_id")
        .distinct()
    )
    duplicates = materialize(duplicates, "near-duplicates")
    documents, component_col = join_document_column(
        documents, duplicates, "component_id", once=True
    )
    return documents.filter(F.col(component_col).isNull()).drop(component_col)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _choose_anchor_count(max_distance: int) -> int:
    """Choose fewer anchors than guaranteed byte matches, so close pairs share a posting list."""
    return min(_MAX_ANCHORS, _FINGERPRINT_BYTES - max_distance - 1)


def _build_sharded_index(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Return one row per fingerprint and shard, keyed by anchor ``mask`` and ``anchored`` bytes."""

    def build_mask(positions: Sequence[int]) -> Column:
        mask_bytes = bytes(
            255 * (position in positions) for position in range(_FINGERPRINT_BYTES)
        )
        return F.lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")

    def explode_shards(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", "node", F.explode(masks).alias("mask"))
        return exploded.selectExpr("*", "fingerprint & mask AS anchored")

    n_anchors = _choose_anchor_count(max_distance)
    anchor_sets = list(combinations(range(n_anchors + max_distance), n_anchors))
    index = explode_shards(fingerprints, F.array(*map(build_mask, anchor_sets)))
    shard_sizes = index.groupBy(*_SHARD_KEY).count()
    oversized_shards = materialize(
        shard_sizes.filter(F.col("count") > max_shard_size), "crowded-shards"
    )
    if oversized_shards.isEmpty():
        return index

    # Anchoring on all guaranteed byte matches caps a shard at 256 ** max_distance fingerprints.
    full_anchor_sets = list(
        combinations(range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance)
    )
    subshard_masks = F.map_from_arrays(
        F.array(*map(build_mask, anchor_sets)),
        F.array(
            *(
                F.array(
                    *(
                        build_mask(a)
                        for a in full_anchor_sets
                        if a[:n_anchors] == prefix
                    )
                )
                for prefix in anchor_sets
            )
        ),
    )
    masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        subshard_masks[F.col("mask")]
    )
    return explode_shards(
        join_lookup_table(index, oversized_shards, _SHARD_KEY, "left"), masks
    )


def _find_near_duplicate_edges(max_distance: int, batches: Batches) -> Batches:
    """Yield edges connecting near-duplicate fingerprints per shard, given input sorted by shard."""
    n_anchors = _choose_anchor_count(max_distance)
    for batch, shard_ids in _rebatch_by_shard(batches):
        fingerprints, nodes, masks = (
            batch[c].to_numpy() for c in ("fingerprint", "node", "mask")
        )
        is_anchor = _to_byte_matrix(masks) > 0
        is_indexed = ~is_anchor | (is_anchor.cumsum(axis=1) > n_anchors)
        for left, right, n_collisions in _count_pair_collisions(
            shard_ids, _to_byte_matrix(fingerprints), is_indexed
        ):
            is_candidate = n_anchors + n_collisions >= _FINGERPRINT_BYTES - max_distance
            left = left[is_candidate]
            right = right[is_candidate]
            diff_bits = np.unpackbits(
                _to_byte_matrix(fingerprints[left] ^ fingerprints[right]), axis=1
            )
            is_match = diff_bits.sum(axis=1) <= max_distance
            yield contract_to_star_edges(nodes[left[is_match]], nodes[right[is_match]])


def _rebatch_by_shard(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole shards with each row's shard id, dropping single-row shards."""

    def find_shard_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(batch[name].to_numpy() for name in _SHARD_KEY))

    def drop_singletons(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        offsets = find_shard_offsets(batch)
        shard_ids = offsets_to_segment_ids(offsets)
        in_multi_row_shard = np.diff(offsets)[shard_ids] > 1
        return batch.filter(pa.array(in_multi_row_shard)), shard_ids[in_multi_row_shard]

    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_shard_start = int(find_shard_offsets(batch)[-2])
        yield drop_singletons(batch[:last_shard_start])
        pending = [batch[last_shard_start:]]
    yield from map(drop_singletons, pending)


def _count_pair_collisions(
    shard_ids: np.ndarray, byte_values: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs and the number of posting lists they share, in bounded chunks."""
    rows, positions = np.nonzero(is_indexed)
    keys = (shard_ids[rows] * _FINGERPRINT_BYTES + positions) * 256 + byte_values[
        rows, positions
    ]
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    postings = rows[order]
    ranks = np.argsort(order)
    n_following = offsets[offsets_to_segment_ids(offsets) + 1][ranks] - ranks - 1

    hits_per_row = np.bincount(rows, n_following).astype(np.int64)
    for row_range in chunk_by_size(hits_per_row, _HITS_PER_CHUNK):
        chunk = slice(*np.searchsorted(rows, row_range))
        left = np.repeat(rows[chunk], n_following[chunk])
        right = postings[concat_ranges(ranks[chunk] + 1, n_following[chunk])]
        pair_keys, n_collisions = np.unique(
            left * len(shard_ids) + right, return_counts=True
        )
        yield *np.divmod(pair_keys, len(shard_ids)), n_collisions


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
