"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is any ``min_length`` consecutive bytes of a document, and its anchor (minimizer) is the
minimum hash of its half-length substrings. Equal windows have equal anchors, and adjacent windows
usually share one. This allows four stages, none of which shuffles a row per byte:

1. Pack the corpus into compressed blocks and count their anchors. Among exact duplicate documents
   only the first is processed, since the others add no new content.
2. Send runs of windows with a non-unique anchor, the only possible duplicates, to that anchor's
   shard as fragments. Windows with a very common anchor are partitioned by content to avoid skew.
3. Sort the fragments' suffixes in each shard and compute their longest previous factors.
4. Send factors of at least ``min_length`` bytes back to their source block and remove them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.llm.arrays import (
    Batches,
    to_bytes_list,
    build_binary_array,
    rebatch_by_text_size,
    build_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    chunk_by_size,
    concat_ranges,
    find_run_offsets,
    mix_hash64,
)
from termwatch.llm.byte_hashes import (
    sliding_uint64_words,
    sliding_minimum,
    hash_fixed_length_strings,
)
from termwatch.llm.documents import select_keyed_texts
from termwatch.llm.parcels import (
    MESSAGE_SCHEMA,
    pack_messages,
    unpack_messages,
    build_records,
)
from termwatch.llm.previous_factors import longest_previous_factors
from termwatch.operators.joins import join_lookup_table
from termwatch.sources.scratch import checkpoint, materialize

RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, length: long>>"

_BLOCK_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, digests array<binary>, content binary"
)

_ANCHOR_DTYPE = np.dtype([("key", "<u4"), ("uses", "u1")])
_REPEATED_ANCHOR_DTYPE = np.dtype([("key", "<u4"), ("is_common", "?")])
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("length", "<u2")])

_MAX_ANCHOR_COUNT = np.iinfo(_ANCHOR_DTYPE["uses"]).max
_KEY_BITS = np.uint64(32)
_WINDOWS_PER_CHUNK = 1 << 16
_FRAGMENTS_PER_CHUNK = 1 << 18


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    common_uses: int = 10_000,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the ``kept`` bytes and the maximal ``removed`` spans. Matching
    uses the original UTF-8 bytes, before any removal, so a span may split a character. Matches
    never cross document boundaries, and repeats within a document or under the same id are kept.
    Null text is treated as empty. Rows with a null id and all other columns are dropped.

    ``block_bytes`` controls how much data a task processes at a time. Anchors that occur at least
    ``common_uses`` times are distributed across all shards. Neither setting affects the result.
    """
    packed_df = select_keyed_texts(documents).drop("version")
    packed_df = packed_df.mapInArrow(
        lambda batches: _build_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    # Block ids depend on read order, so checkpoint them to keep them stable across retries.
    blocks_df = checkpoint(
        packed_df.withColumn("block", F.monotonically_increasing_id())
    )
    explode_expr = (
        "posexplode(arrays_zip(doc_ids, sizes, digests)) AS (place, document)"
    )
    metadata_df = blocks_df.selectExpr("block", explode_expr).select(
        "block", "place", "document.*"
    )
    metadata_df = materialize(
        metadata_df.toDF("block", "place", "doc_id", "size", "digest"), "contents"
    )
    duplicates_df = _find_exact_duplicates_by_block(
        metadata_df.filter(F.col("size") >= min_length)
    )
    blocks_df = blocks_df.drop("digests").join(duplicates_df, "block", "left")
    (total_bytes,) = metadata_df.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
    stages = _DedupStages(
        min_length, max(math.ceil(total_bytes / block_bytes), 1), common_uses
    )

    def apply_per_block(parcels: DataFrame, stage: Callable, schema: str) -> DataFrame:
        cogrouped = blocks_df.groupBy("block").cogroup(parcels.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda block, messages: stage(_Block.of(block), messages), schema
        )

    def find_repeated_anchors(parcels: pa.Table) -> pa.Table:
        return stages.repeated_anchors(parcels)

    def find_repeated_spans(
        parcels: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return stages.repeated_spans(parcels)

    anchors_df = blocks_df.mapInArrow(
        lambda batches: stages.anchors(batches), MESSAGE_SCHEMA
    )
    repeated_df = anchors_df.groupBy("address").applyInArrow(
        find_repeated_anchors, MESSAGE_SCHEMA
    )
    fragments_df = apply_per_block(repeated_df, stages.fragments, MESSAGE_SCHEMA)
    spans_df = fragments_df.groupBy("address").applyInArrow(
        find_repeated_spans, MESSAGE_SCHEMA
    )
    return apply_per_block(spans_df, _remove_duplicate_spans, RESULT_SCHEMA)


def _find_exact_duplicates_by_block(metadata_df: DataFrame) -> DataFrame:
    """Return, per block, the indices of documents identical to one with a smaller id."""
    id_ranges_df = metadata_df.groupBy("digest").agg(
        *named(first="min(doc_id)", last="max(doc_id)")
    )
    duplicates_df = join_lookup_table(
        metadata_df, id_ranges_df.filter("first < last"), ["digest"]
    ).filter("doc_id > first")
    return materialize(
        duplicates_df.groupBy("block").agg(*named(copies="collect_list(place)")),
        "copies",
    )


@dataclass(frozen=True)
class _Block:
    """A batch of complete documents concatenated into one byte buffer."""

    number: int
    doc_ids: np.ndarray
    is_copy: np.ndarray
    bounds: np.ndarray
    content: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, row: int = 0) -> _Block:
        doc_ids, sizes = (
            rows[name][row].values.to_numpy() for name in ("doc_ids", "sizes")
        )
        content = np.frombuffer(
            zstandard.decompress(rows["content"][row].as_py()), np.uint8
        )
        is_duplicate = np.isin(np.arange(len(sizes)), rows["copies"][row].as_py() or [])
        return cls(
            rows["block"][row].as_py(),
            doc_ids,
            is_duplicate,
            sizes_to_offsets(sizes),
            content,
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages that process blocks and the messages shuffled between stages."""

    min_length: int
    shards: int
    common_uses: int

    @property
    def anchor_length(self) -> int:
        return max((self.min_length - 1) // 2, 1)

    @property
    def reach(self) -> int:
        """The number of anchor positions in a window, which also caps the windows per fragment."""
        return self.min_length - self.anchor_length + 1

    @property
    def fragment(self) -> np.dtype:
        """The dtype for a run of windows. Equal windows share a bucket (``shelf``) in a shard."""
        content_field = ("content", f"S{self.min_length + self.reach - 1}")
        return np.dtype(
            [content_field, *_SPAN_DTYPE.descr, ("doc_id", "<i8"), ("shelf", "u1")]
        )

    def anchors(self, blocks: Batches) -> Batches:
        """Send each block's distinct anchors and their counts to the shards."""
        for batch in blocks:
            for block in (_Block.of(batch, row) for row in range(len(batch))):
                anchors, counts = np.unique(
                    self._anchored_runs(block)[0], return_counts=True
                )
                records = build_records(
                    _ANCHOR_DTYPE,
                    key=anchors,
                    uses=np.minimum(counts, _MAX_ANCHOR_COUNT),
                )
                yield pack_messages(block.number, anchors >> _KEY_BITS, records)

    def repeated_anchors(self, parcels: pa.Table) -> pa.Table:
        """Send a shard's anchors that occur more than once back to their source blocks."""
        block_ids, records = unpack_messages(parcels, _ANCHOR_DTYPE)
        _, anchor_indices = np.unique(records["key"], return_inverse=True)
        counts = records["uses"].astype(np.int64)
        counts[counts == _MAX_ANCHOR_COUNT] = max(self.common_uses, _MAX_ANCHOR_COUNT)
        totals = np.bincount(anchor_indices, counts)[anchor_indices]
        is_common = totals >= self.common_uses
        replies = build_records(
            _REPEATED_ANCHOR_DTYPE, key=records["key"], is_common=is_common
        )
        shard_id = parcels["address"][0].as_py()
        return pa.table(
            pack_messages(shard_id, block_ids[totals > 1], replies[totals > 1])
        )

    def fragments(self, block: _Block, parcels: pa.Table) -> pa.Table:
        """Send a block's candidate duplicate windows to the shards.

        Fragments are first deduplicated within the block, so a passage is sent once no matter how
        many of the block's documents contain it. The spans of these local duplicates are addressed
        to the bitwise complement of the block id.
        """
        shard_ids, replies = unpack_messages(parcels, _REPEATED_ANCHOR_DTYPE)
        repeated_keys = shard_ids.astype(np.uint64) << _KEY_BITS | replies["key"]
        anchors, starts, window_counts = self._anchored_runs(block)
        is_repeated = _is_in(anchors, repeated_keys)
        anchors, starts, window_counts = (
            anchors[is_repeated],
            starts[is_repeated],
            window_counts[is_repeated],
        )
        is_common = _is_in(anchors, repeated_keys[replies["is_common"]])
        padded = np.pad(block.content, (0, self.fragment.itemsize))
        messages = [pack_messages(block.number, anchors[:0], np.zeros(0, _SPAN_DTYPE))]

        def emit_fragments(
            starts: np.ndarray,
            window_counts: np.ndarray,
            routing_keys: np.ndarray,
            is_ready: np.ndarray,
        ) -> np.ndarray:
            """Emit local duplicates and ready runs, and return the remaining window starts."""
            fragments = self._cut(padded, starts, window_counts)
            fragments["doc_id"] = block.doc_ids[block.document_at(starts)]
            fragments["shelf"] = routing_keys
            is_duplicate = _is_later_duplicate(fragments)
            duplicate_spans = _to_span_records(fragments[is_duplicate])
            should_send = is_ready & ~is_duplicate
            messages.append(
                pack_messages(
                    block.number,
                    np.full(len(duplicate_spans), ~block.number),
                    duplicate_spans,
                )
            )
            messages.append(
                pack_messages(
                    block.number,
                    routing_keys[should_send] >> _KEY_BITS,
                    fragments[should_send],
                )
            )
            return concat_ranges(starts, window_counts * (~is_ready & ~is_duplicate))

        words = sliding_uint64_words(block.content)
        for runs in _iter_fragment_slices(len(starts)):
            remaining = emit_fragments(
                starts[runs], window_counts[runs], anchors[runs], ~is_common[runs]
            )
            for window_starts in (
                remaining[chunk] for chunk in _iter_fragment_slices(len(remaining))
            ):
                hashes = hash_fixed_length_strings(
                    lambda offset: words[window_starts + offset], self.min_length
                )
                emit_fragments(
                    window_starts,
                    np.ones_like(window_starts),
                    self._route(hashes),
                    np.True_,
                )
        return pa.Table.from_batches(messages)

    def repeated_spans(self, parcels: Batches) -> Batches:
        """Send a shard's spans that also occur in an earlier document back to their source blocks.

        Exact duplicate fragments are flushed incrementally, so memory use does not grow with the
        number of duplicates.
        """
        buffer, flush_threshold = [], _FRAGMENTS_PER_CHUNK

        def flush_duplicates() -> pa.RecordBatch:
            block_ids, fragments = map(np.concatenate, zip(*buffer))
            is_duplicate = _is_later_duplicate(fragments)
            buffer[:] = [(block_ids[~is_duplicate], fragments[~is_duplicate])]
            return pack_messages(
                shard_id,
                block_ids[is_duplicate],
                _to_span_records(fragments[is_duplicate]),
            )

        buffered_count = 0
        for batch in parcels:
            shard_id = batch["address"][0].as_py()
            if shard_id < 0:
                yield batch.set_column(0, "address", batch["sender"])
                continue
            buffer.append(unpack_messages(batch, self.fragment))
            buffered_count += len(buffer[-1][0])
            if buffered_count > flush_threshold:
                yield flush_duplicates()
                buffered_count = len(buffer[0][0])
                flush_threshold = max(flush_threshold, 2 * buffered_count)
        if not buffer:
            return
        yield flush_duplicates()

        block_ids, fragments = buffer.pop()
        order = np.argsort(fragments["shelf"], kind="stable")
        bucket_offsets = find_run_offsets(fragments["shelf"][order])
        results = []
        for start, stop in chunk_by_size(
            np.diff(bucket_offsets), _WINDOWS_PER_CHUNK // self.reach + 1
        ):
            chunk_indices = order[bucket_offsets[start] : bucket_offsets[stop]]
            fragment_indices, spans = self._previous_factors(fragments[chunk_indices])
            results.append((block_ids[chunk_indices][fragment_indices], spans))
        yield pack_messages(shard_id, *map(np.concatenate, zip(*results)))

    def _previous_factors(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fragment index and span of each maximal factor of at least ``min_length``."""
        width = self.fragment["content"].itemsize
        window_counts = fragments["length"].astype(np.int64) - self.min_length + 1
        fragment_indices = offsets_to_segment_ids(sizes_to_offsets(window_counts))
        offsets = concat_ranges(0, window_counts)
        padded = fragments["content"].astype(f"S{width + self.reach}").view(np.uint8)
        suffixes = sliding_window_view(padded, width)[
            fragment_indices * (width + self.reach) + offsets
        ]
        lengths = fragments["length"][fragment_indices] - offsets
        doc_ids = fragments["doc_id"][fragment_indices]
        factors = longest_previous_factors(suffixes, lengths, doc_ids, self.min_length)
        is_maximal = (factors > 0) & ((offsets == 0) | (factors >= np.roll(factors, 1)))
        starts = fragments["start"][fragment_indices] + offsets
        return fragment_indices[is_maximal], build_records(
            _SPAN_DTYPE, start=starts[is_maximal], length=factors[is_maximal]
        )

    def _anchored_runs(
        self, block: _Block
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the routing key, start and window count of each run that shares an anchor."""
        words = sliding_uint64_words(block.content)
        total_windows = len(block.content) - self.min_length + 1
        runs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for start in range(0, total_windows, _WINDOWS_PER_CHUNK):
            stop = min(start + _WINDOWS_PER_CHUNK, total_windows)
            hashes = hash_fixed_length_strings(
                lambda offset: words[start + offset : stop + self.reach - 1 + offset],
                self.anchor_length,
            )
            min_hashes = sliding_minimum(hashes, self.reach)
            is_run_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
            doc_starts = block.bounds[
                slice(*np.searchsorted(block.bounds, [start, stop]))
            ]
            is_run_start[doc_starts - start] = True
            runs.append(
                (min_hashes[is_run_start], np.flatnonzero(is_run_start) + start)
            )
        anchors, starts = map(np.concatenate, zip(*runs))

        doc_indices = block.document_at(starts)
        doc_stops = block.bounds[doc_indices + 1] - self.min_length + 1
        stops = np.minimum(np.append(starts, total_windows)[1:], doc_stops)
        fragment_counts = (
            np.maximum(-((starts - stops) // self.reach), 0)
            * ~block.is_copy[doc_indices]
        )
        run_indices = offsets_to_segment_ids(sizes_to_offsets(fragment_counts))
        starts = starts[run_indices] + concat_ranges(0, fragment_counts) * self.reach
        return (
            self._route(anchors[run_indices]),
            starts,
            np.minimum(stops[run_indices] - starts, self.reach),
        )

    def _route(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys: the shard id in the high 32 bits, a per-shard key in the low 32."""
        mixed = mix_hash64(hashes)
        return (mixed >> _KEY_BITS) % np.uint64(
            self.shards
        ) << _KEY_BITS | mixed.astype(np.uint32)

    def _cut(
        self, padded: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        width = self.fragment["content"].itemsize
        lengths = window_counts + self.min_length - 1
        content = sliding_window_view(padded, width)[starts]
        content *= np.arange(width) < lengths[:, None]
        content = content.view(f"S{width}").ravel()
        return build_records(
            self.fragment, content=content, start=starts, length=lengths
        )


def _build_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in rebatch_by_text_size(batches, block_bytes):
        texts = to_bytes_list(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": [batch["doc_id"].to_pylist()],
                "sizes": [[len(text) for text in texts]],
                "digests": [[xxhash.xxh3_128_digest(text) for text in texts]],
                "content": [zstandard.compress(b"".join(texts))],
            }
        )


def _remove_duplicate_spans(block: _Block, parcels: pa.Table) -> pa.Table:
    """Remove the bytes of exact duplicate documents and the spans reported by the shards."""
    spans = unpack_messages(parcels, _SPAN_DTYPE)[1]
    starts = np.concatenate([spans["start"], block.bounds[:-1][block.is_copy]])
    stops = np.concatenate(
        [spans["start"] + spans["length"], block.bounds[1:][block.is_copy]]
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    group_ids = np.cumsum(starts > np.roll(max_stops, 1))
    run_offsets = find_run_offsets(group_ids, block.document_at(starts))
    starts = starts[run_offsets[:-1]]
    stops = max_stops[run_offsets[1:] - 1]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), block.bounds[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_offsets = np.searchsorted(starts, block.bounds)
    removed_spans = pa.StructArray.from_arrays(
        [starts - block.bounds[block.document_at(starts)], stops - starts],
        ["start", "length"],
    )
    kept_offsets = block.bounds - sizes_to_offsets(stops - starts)[removed_offsets]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "kept": build_binary_array(block.content[keep_mask], kept_offsets),
            "removed": build_list_array(removed_spans, removed_offsets),
        }
    )


def _iter_fragment_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _FRAGMENTS_PER_CHUNK)
        for start in range(0, count, _FRAGMENTS_PER_CHUNK)
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _is_later_duplicate(fragments: np.ndarray) -> np.ndarray:
    """Return a mask of the fragments that duplicate one from a document with a smaller id."""
    order = np.argsort(fragments["content"])
    run_offsets = find_run_offsets(
        fragments["content"][order], fragments["length"][order]
    )
    doc_ids = fragments["doc_id"][order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, run_offsets[:-1])[
            offsets_to_segment_ids(run_offsets)
        ]
    )
    return is_duplicate


def _to_span_records(fragments: np.ndarray) -> np.ndarray:
    return build_records(
        _SPAN_DTYPE, start=fragments["start"], length=fragments["length"]
    )
