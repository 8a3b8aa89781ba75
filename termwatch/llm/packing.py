"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Each task packs its own partition, one bounded pool of documents at a time. No shuffle is needed,
each text is tokenized once, and a retried task replaces only its own sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from termwatch.llm.arrays import Batches, to_string_list, rebatch_by_text_size
from termwatch.llm.documents import select_keyed_texts
from termwatch.llm.tokenizer import Vocabulary

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)

_CHUNK_BYTES = 4 << 20
_SEQUENCES_PER_TASK = 1 << 32
_SEQUENCES_PER_BATCH = 512
_MIN_FRAGMENT_TOKENS = 8

# Fractions of a pool's pieces to split into fragments, tried in order until padding is low enough.
_FRAGMENTATION_RATIOS = (0, 1 / 8, 1 / 4, 1 / 2, 1)


class Piece(NamedTuple):
    """A contiguous token range of a document, which is identified by its index in the pool."""

    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    pool_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack them into sequences of ``capacity`` tokens.

    Returns one row per sequence, with ``ids`` encoded as little-endian uint32. The ids are padded
    to ``capacity`` with ``end_id``, unless the token count, ``n_tokens``, is a power of two. Each
    entry in ``pieces`` has a ``start`` and ``length`` within its document's ``doc_tokens``, and an
    ``offset`` in the sequence. Every token belongs to exactly one piece. Sequence ids are unique
    but not consecutive.

    Documents are split only if they exceed ``capacity``, or as needed to keep the padding ratio
    under ``max_padding``. A null or empty text produces only ``end_id``. Duplicate rows are packed
    separately, rows with a null id are skipped, and other columns are dropped. Pieces of equal
    length are processed in input order.
    """
    vocabulary = Vocabulary.load(documents.sparkSession, tokenizer_file)

    def tokenize(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        end_token = np.array([end_id], np.uint32)
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            encoded = vocabulary.encode(to_string_list(batch["text"]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield doc_id, np.concatenate([ids, end_token])

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in _group_into_pools(tokenize(batches), pool_tokens):
            windows = pack_windows([len(ids) for _, ids in pool], capacity, max_padding)
            for start in range(0, len(windows), _SEQUENCES_PER_BATCH):
                chunk = windows[start : start + _SEQUENCES_PER_BATCH]
                yield _build_sequence_batch(
                    pool, chunk, next_id + start, np.full(capacity, end_id, np.uint32)
                )
            next_id += len(windows)

    return (
        select_keyed_texts(documents)
        .drop("version")
        .mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their CRC-32."""
    ids_expr = "substring(ids, 4 * offset + 1, 4 * length)"
    placement_cols = ["doc_tokens", "sequence_id", "offset"]
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({ids_expr}) AS ids_crc32",
        *placement_cols,
        f"{ids_expr} AS ids",
    )


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths into windows of at most ``capacity`` tokens.

    Differencing starts at the lower bound on the window count, which is increased while the
    fullest window overflows. If that needs too much padding, some pieces are split into fragments
    to balance the loads, starting with the tails of documents that were already split.
    """
    full_pieces, partial_pieces = [], []
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, capacity):
            piece = Piece(doc_index, start, min(capacity, length - start))
            (full_pieces if piece.length == capacity else partial_pieces).append(piece)
    windows = [[piece] for piece in full_pieces]
    if not partial_pieces:
        return windows

    partial_pieces.sort(key=lambda piece: (piece.start == 0, -piece.length))
    min_windows = math.ceil(sum(piece.length for piece in partial_pieces) / capacity)
    window_budget = int(sum(lengths) / (1 - max_padding) / capacity) - len(full_pieces)
    for ratio in _FRAGMENTATION_RATIOS:
        n_split = math.ceil(ratio * len(partial_pieces))
        pieces = [
            fragment
            for piece in partial_pieces[:n_split]
            for fragment in _split_into_fragments(piece)
        ] + partial_pieces[n_split:]
        sizes = [piece.length for piece in pieces]
        max_windows = len(pieces) if ratio == 1 else max(min_windows, window_budget)
        n_windows = min_windows
        while n_windows <= max_windows:
            partition = partition_by_differencing(sizes, n_windows)
            overflow = max(load for load, _ in partition) / capacity - 1
            if overflow <= 0:
                return windows + [
                    sorted(pieces[item] for item in items) for _, items in partition
                ]
            # Add half the windows needed to absorb the overflow, without skipping max_windows.
            n_windows += max(
                min(int(n_windows * overflow / 2), max_windows - n_windows), 1
            )
    raise AssertionError("a window for each piece cannot overflow")


def partition_by_differencing(
    sizes: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Split items into at most ``n_windows`` balanced windows, returned as (load, items) pairs.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between their maximum and minimum load are merged, pairing the fullest windows of one with the
    emptiest of the other, until one partition remains. Each partition is a heap of its non-empty
    windows, so the cost of a merge is bounded by the smaller side.
    """
    queue = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, left = heappop(queue)
        _, _, right_max_load, right = heappop(queue)
        smaller, larger = sorted((left, right), key=len)
        overlap = range(len(smaller) + len(larger) - n_windows)
        from_smaller, from_larger = [heappop(smaller) for _ in overlap], [
            heappop(larger) for _ in overlap
        ]
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(from_smaller, reversed(from_larger))
        ]
        for window in smaller + merged:
            heappush(larger, window)
        max_load = max(max_load, right_max_load, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heappush(queue, (min_load - max_load, tiebreaker, max_load, larger))
    return queue[0][-1]


def _split_into_fragments(piece: Piece) -> Iterator[Piece]:
    """Split a piece into a half, a quarter and so on, so that gaps of any size can be filled."""
    doc_index, start, remaining = piece
    while remaining >= 2 * _MIN_FRAGMENT_TOKENS:
        yield Piece(doc_index, start, remaining // 2)
        start = start + remaining // 2
        remaining = remaining - remaining // 2
    yield Piece(doc_index, start, remaining)


def _group_into_pools(
    documents: Iterable[tuple[int, np.ndarray]], pool_tokens: int
) -> Iterator[list]:
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        n_tokens += len(document[1])
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _build_sequence_batch(
    pool: list, windows: list[list[Piece]], first_id: int, padding: np.ndarray
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        ids = padding.astype("<u4")
        pieces = []
        n_tokens = 0
        for doc_index, start, length in window:
            doc_id, token_ids = pool[doc_index]
            ids[n_tokens : n_tokens + length] = token_ids[start : start + length]
            pieces.append((doc_id, start, length, len(token_ids), n_tokens))
            n_tokens += length
        id_bytes = (ids[:n_tokens] if n_tokens.bit_count() == 1 else ids).tobytes()
        rows.append(
            dict(
                sequence_id=sequence_id, n_tokens=n_tokens, ids=id_bytes, pieces=pieces
            )
        )
    return pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)
