"""Binned training data cached in packed blocks, and distributed histogram aggregation over it."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from termwatch.models.training_set import FEATURES_COLUMN
from termwatch.sources.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trees per group. Each row has a 32-bit mask recording which trees in the group sample it.
STRETCH_TREES = 32

_CODES_PER_BYTE = 256
_BATCHES_PER_BLOCK = 16
_MIN_TASK_ROWS = 150_000
_MAX_TASK_ROWS = 2_000_000

# Above this total size, histograms are merged on the executors before being collected.
_MAX_COLLECTED_BYTES = 32 * 1024 * 1024


class Split(NamedTuple):
    """A node split: rows with bin <= ``cut`` in ``slot`` go to ``left``, others to ``left + 1``."""

    node: int
    slot: int
    cut: int
    left: int


class TreeUpdate(NamedTuple):
    """A fitted tree: its splits, parents before children, and each leaf's margin increment."""

    splits: Sequence[Split]
    steps: Mapping[int, float]


class LevelRequest(NamedTuple):
    """The statistics to compute for one level of tree number ``tree``, given its ``splits`` so far.

    Attributes:
        summed: The nodes to compute histograms for.
        unmixed: The pure (single-class) nodes, whose residuals may all be equal.
    """

    tree: int
    splits: Sequence[Split]
    summed: Sequence[int]
    unmixed: Sequence[int]


class LevelStats(NamedTuple):
    """The result of a :class:`LevelRequest`. Its size is independent of the row count.

    Attributes:
        histograms: Per ``summed`` node: each bin's row count, positive count and weighted
            residual sum.
        extremes: Per ``unmixed`` node: the maximum residual and the negated minimum residual.
    """

    histograms: np.ndarray
    extremes: np.ndarray

    def merge(self, other: LevelStats) -> LevelStats:
        return LevelStats(
            self.histograms + other.histograms,
            np.maximum(self.extremes, other.extremes),
        )


class BinLayout(NamedTuple):
    """Maps each feature slot's bin index to a mixed-radix digit in one of a row's one-byte codes.

    Slots with few bins share a code, so a single pass over the rows builds all their histograms.
    """

    widths: Sequence[int]
    columns: Sequence[int]
    strides: Sequence[int]

    @classmethod
    def of(cls, widths: Sequence[int]) -> BinLayout:
        columns = [0] * len(widths)
        strides = [1] * len(widths)
        code_counts = [1] * len(widths)
        for slot, width in sorted(enumerate(widths), key=lambda pair: -pair[1]):
            column = next(
                i
                for i, count in enumerate(code_counts)
                if count * width <= _CODES_PER_BYTE
            )
            columns[slot], strides[slot] = column, code_counts[column]
            code_counts[column] *= width
        return cls(widths, columns, strides)

    def codes(self, bins_by_slot: Sequence[np.ndarray]) -> np.ndarray:
        codes = np.zeros((max(self.columns) + 1, len(bins_by_slot[0])), np.uint8)
        for bins, column, stride in zip(bins_by_slot, self.columns, self.strides):
            codes[column] += (bins * stride).astype(np.uint8)
        return codes

    def bins(self, slot: int) -> np.ndarray:
        """Return a lookup table from each code in the slot's column to the slot's bin index."""
        return np.arange(_CODES_PER_BYTE) // self.strides[slot] % self.widths[slot]

    def by_bin(self, code_histograms: np.ndarray) -> np.ndarray:
        """Convert histograms by column and code to histograms by bin, concatenated across slots."""
        slot_histograms = (
            np.tensordot(code_histograms[column], np.eye(width)[self.bins(slot)], 1)
            for slot, (width, column) in enumerate(zip(self.widths, self.columns))
        )
        return np.concatenate(list(slot_histograms), axis=-1)


class Block(NamedTuple):
    """A columnar block of rows: packed bin codes, labels, sampling bitmasks and margins."""

    codes: np.ndarray
    targets: np.ndarray
    picks: np.ndarray | None
    margins: np.ndarray

    @classmethod
    def of(cls, stored: Row) -> Block:
        targets = np.frombuffer(stored.targets, np.uint8)
        codes = np.frombuffer(stored.codes, np.uint8).reshape(-1, len(targets))
        sample_masks = (
            None if stored.picks is None else np.array(stored.picks, np.uint32)
        )
        return cls(codes, targets, sample_masks, np.zeros(len(targets)))

    def after(self, updates: Sequence[TreeUpdate], packing: BinLayout) -> Block:
        margins = self.margins.copy()
        all_rows = np.arange(len(self.margins))
        for splits, leaf_values in updates:
            for leaf, rows in self._deal(all_rows, splits, packing).items():
                margins[rows] += leaf_values[leaf]
        return self._replace(margins=margins)

    def sums_by_code(
        self, level: LevelRequest, packing: BinLayout, positive_weight: float
    ) -> LevelStats:
        if self.picks is None:
            sampled_rows = np.arange(len(self.targets))
        else:
            sampled_rows = np.flatnonzero(
                (self.picks & np.uint32(1 << level.tree % STRETCH_TREES)) != 0
            )
        rows_by_node = self._deal(sampled_rows, level.splits, packing)
        extremes = np.empty((len(level.unmixed), 2))
        for i, node in enumerate(level.unmixed):
            node_residuals = self._residuals(rows_by_node[node], level.tree)
            extremes[i] = node_residuals.max(initial=-np.inf), -node_residuals.min(
                initial=np.inf
            )

        rows = np.concatenate([rows_by_node[node] for node in level.summed])
        sizes = [len(rows_by_node[node]) for node in level.summed]
        targets = self.targets.take(rows)
        residuals = self._residuals(rows, level.tree) * np.take(
            [1.0, positive_weight], targets
        )
        shape = (len(sizes), 2, _CODES_PER_BYTE)
        offsets = (
            np.repeat(np.arange(len(sizes)) * 2, sizes) + targets
        ) * _CODES_PER_BYTE
        histograms = np.empty((len(self.codes), len(sizes), 3, _CODES_PER_BYTE))
        for column, hist in zip(self.codes, histograms):
            flat_indices = offsets + column.take(rows)
            counts, totals = (
                np.bincount(flat_indices, weights, math.prod(shape)).reshape(shape)
                for weights in (None, residuals)
            )
            hist[:, 0], hist[:, 1], hist[:, 2] = (
                counts.sum(axis=1),
                counts[:, 1],
                totals.sum(axis=1),
            )
        return LevelStats(histograms, extremes)

    def _deal(
        self, rows: np.ndarray, splits: Sequence[Split], packing: BinLayout
    ) -> dict[int, np.ndarray]:
        rows_by_node = {0: rows}
        for node, slot, split_bin, left in splits:
            node_rows = rows_by_node.pop(node)
            is_above = (packing.bins(slot) > split_bin).take(
                self.codes[packing.columns[slot]].take(node_rows)
            )
            rows_by_node[left], rows_by_node[left + 1] = node_rows.compress(
                ~is_above
            ), node_rows.compress(is_above)
        return rows_by_node

    def _residuals(self, rows: np.ndarray, tree_index: int) -> np.ndarray:
        """Return -1/+1 labels for the first tree, and the negative log loss gradient afterwards."""
        signs = 2.0 * self.targets.take(rows) - 1
        if tree_index == 0:
            return signs
        with np.errstate(over="ignore"):
            return 4 * signs / (1 + np.exp(2 * signs * self.margins.take(rows)))


class BinnedRows:
    """Training rows with each value replaced by its bin index, the number of thresholds below it.

    Partitioning and row order are preserved because seeded sampling depends on them.
    """

    def __init__(
        self, rows: DataFrame, row_count: int, thresholds: Sequence[np.ndarray]
    ) -> None:
        self.thresholds = thresholds
        self.packing = BinLayout.of([len(edges) + 1 for edges in thresholds])
        self._row_count = row_count
        values_df = rows.select(
            vector_to_array(rows[FEATURES_COLUMN]).alias("values"), "target"
        )
        pack_blocks = partial(_pack_binned_blocks, thresholds, self.packing)
        self._stored = checkpoint(
            values_df.mapInArrow(pack_blocks, "codes binary, targets binary")
        )

    def blocks(
        self, row_share: float, seeds: Sequence[int], concurrent_fits: int
    ) -> RDD[Block]:
        """Return the blocks for a group of trees, using one seed per tree to subsample rows.

        Launching a task costs as much as aggregating a few hundred thousand rows, so each fit uses
        only enough tasks to keep its share of the cores busy.
        """
        mask_sql = " + ".join(
            f"if(rand({seed:d}L) < {float(row_share)!r}D, {1 << bit}L, 0L)"
            for bit, seed in enumerate(seeds)
        )
        mask_array_sql = (
            f"transform(sequence(1, length(targets)), i -> {mask_sql})"
            if row_share < 1
            else "NULL"
        )
        packed_rdd = self._stored.selectExpr("*", f"{mask_array_sql} AS picks").rdd
        cores = packed_rdd.context.defaultParallelism * min(2 / concurrent_fits, 1)
        num_tasks = max(
            min(self._row_count / _MIN_TASK_ROWS, cores),
            self._row_count / _MAX_TASK_ROWS,
        )
        return packed_rdd.coalesce(math.ceil(num_tasks)).map(Block.of)

    def cached_after(
        self, blocks: RDD[Block], updates: Sequence[TreeUpdate]
    ) -> RDD[Block]:
        """Apply tree updates to the margins and persist the blocks for the next tree's passes."""
        updated = blocks.map(
            partial(Block.after, updates=tuple(updates), packing=self.packing)
        )
        return updated.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def aggregate_level_stats(
    blocks: RDD[Block], level: LevelRequest, packing: BinLayout, positive_weight: float
) -> LevelStats:
    """Aggregate the statistics for one tree level in a single pass over the data."""

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[LevelStats]:
        block_stats = (
            block.sums_by_code(level, packing, positive_weight) for block in partition
        )
        if (first := next(block_stats, None)) is not None:
            code_histograms, extremes = reduce(LevelStats.merge, block_stats, first)
            yield LevelStats(packing.by_bin(code_histograms), extremes)

    partition_stats = blocks.mapPartitions(aggregate_partition)
    bytes_per_task = len(level.summed) * sum(packing.widths) * 3 * 8
    if bytes_per_task * blocks.getNumPartitions() > _MAX_COLLECTED_BYTES:
        return partition_stats.treeReduce(LevelStats.merge)
    return reduce(LevelStats.merge, partition_stats.collect())


def _pack_binned_blocks(
    thresholds: Sequence[np.ndarray],
    packing: BinLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values = batch["values"].flatten().to_numpy().reshape(-1, len(thresholds))
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, values.T)
        ]
        return packing.codes(bins), batch["target"].to_numpy().astype(np.uint8)

    binned_batches = (bin_batch(batch) for batch in batches if batch.num_rows)
    while chunk := list(islice(binned_batches, _BATCHES_PER_BLOCK)):
        codes, targets = (
            np.concatenate(arrays, axis=-1).tobytes() for arrays in zip(*chunk)
        )
        yield pa.RecordBatch.from_pylist([{"codes": codes, "targets": targets}])
