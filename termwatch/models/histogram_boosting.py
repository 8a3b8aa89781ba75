"""Histogram-based gradient boosting for large training sets, aggregated by Spark over binned rows.

The trees match those of MLlib's estimator, except where rounding breaks a tie between splits or
determines whether a node's residuals are all equal. MLlib re-bins the rows for each fit, caches
them as objects and processes them row by row. Here they are binned once, into a few bytes each, and
tasks aggregate whole columns. Only the smaller of two siblings is aggregated; the other's histogram
is obtained by subtracting it from the parent's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from threading import Lock
from weakref import WeakKeyDictionary

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from termwatch.models.binned_rows import (
    STRETCH_TREES,
    BinnedRows,
    Block,
    LevelRequest,
    Split,
    TreeUpdate,
    aggregate_level_stats,
)
from termwatch.models.mllib_trees import (
    Node,
    build_gbt_model,
    sample_feature_subsets,
    find_split_thresholds,
)
from termwatch.models.training_set import TrainingSet

# Gains within this relative tolerance are ties, so that summation order does not affect the split.
_TIE_TOLERANCE = 1e-10

# Binned rows per training set, shared by all its fits for as long as the set is referenced.
_binned_rows_cache: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = (
    WeakKeyDictionary()
)

# Estimators that are currently being fitted and so share the available cores.
_active_estimators: list[GBTClassifier] = []


def fit_by_histograms(
    estimator: GBTClassifier, training: TrainingSet
) -> GBTClassificationModel:
    """Fit the same model as ``estimator.fit``, using one Spark job per tree level."""
    _active_estimators.append(estimator)
    try:
        return _fit(estimator, training)
    finally:
        _active_estimators.remove(estimator)


def _fit(estimator: GBTClassifier, training: TrainingSet) -> GBTClassificationModel:
    spark = training.rows.sparkSession
    seed = estimator.getSeed()
    num_trees = estimator.getMaxIter()
    binned = _get_binned_rows(estimator, training)
    num_features = len(binned.packing.widths)
    feature_fraction = float(estimator.getFeatureSubsetStrategy())
    grower = _TreeGrower(
        binned,
        training.negatives / training.positives if estimator.getWeightCol() else 1.0,
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
        estimator.getMinInfoGain(),
    )
    weights = [1.0] + [estimator.getStepSize()] * (num_trees - 1)
    trees, updates, cached_rdds = [], [], []
    try:
        for tree_id, weight in enumerate(weights):
            if tree_id % STRETCH_TREES:
                cached_rdds.append(binned.cached_after(cached_rdds[-1], updates[-1:]))
            else:
                # Rebuilding from the stored rows also keeps the lineage short.
                seeds = range(seed + 1, seed + 1 + len(weights))[
                    tree_id : tree_id + STRETCH_TREES
                ]
                blocks = binned.blocks(
                    estimator.getSubsamplingRate(), seeds, len(_active_estimators)
                )
                cached_rdds.append(binned.cached_after(blocks, updates))
            feature_subsets = sample_feature_subsets(
                spark, num_features, feature_fraction, seed + tree_id
            )
            nodes, splits = grower.grow(cached_rdds[-1], tree_id, feature_subsets)
            trees.append(nodes)
            leaf_values = {
                i: weight * node.value for i, node in enumerate(nodes) if node.slot < 0
            }
            updates.append(TreeUpdate(splits, leaf_values))
            if tree_id:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return build_gbt_model(spark, estimator, trees, weights, num_features)


def _get_binned_rows(estimator: GBTClassifier, training: TrainingSet) -> BinnedRows:
    lock, cache = _binned_rows_cache.setdefault(training.rows, (Lock(), {}))
    key = (estimator.getWeightCol(), estimator.getMaxBins(), estimator.getSeed())
    with lock:
        if key not in cache:
            thresholds = find_split_thresholds(estimator, training.rows)
            cache[key] = BinnedRows(training.rows, training.row_count, thresholds)
    return cache[key]


@dataclass(frozen=True)
class _TreeGrower:
    """Grows a tree level by level, choosing splits from histograms rather than individual rows."""

    binned: BinnedRows
    positive_weight: float
    max_depth: int
    min_leaf_rows: int
    min_gain: float

    def grow(
        self, blocks: RDD[Block], tree_id: int, feature_subsets: Iterator[Sequence[int]]
    ) -> tuple[list[Node], list[Split]]:
        packing = self.binned.packing
        root = aggregate_level_stats(
            blocks, LevelRequest(tree_id, (), [0], []), packing, self.positive_weight
        )
        nodes = [self._node(root.histograms[0, :, : packing.widths[0]].sum(axis=1))]
        splits = []
        frontier = {0: root.histograms[0]}
        for depth in range(1, self.max_depth + 1):
            new_splits = (
                self._split(nodes, frontier, feature_subsets) if frontier else []
            )
            splits += new_splits
            if not new_splits or depth == self.max_depth:
                break
            siblings = [
                sorted(nodes[s.node].children, key=lambda n: nodes[n].rows)
                for s in new_splits
            ]
            children = range(new_splits[0].left, len(nodes))
            single_class = [
                n for n in children if nodes[n].positives in (0, nodes[n].rows)
            ]
            request = LevelRequest(
                tree_id,
                tuple(splits),
                [smaller for smaller, _ in siblings],
                single_class,
            )
            stats = aggregate_level_stats(
                blocks, request, packing, self.positive_weight
            )

            histograms = {}
            for split, (smaller, larger), histogram in zip(
                new_splits, siblings, stats.histograms
            ):
                histograms[smaller], histograms[larger] = (
                    histogram,
                    frontier[split.node] - histogram,
                )
            pure_nodes = {
                n
                for n, spread in zip(single_class, stats.extremes.sum(axis=1))
                if spread == 0
            }
            # Feature subsets are assigned to nodes in reverse order of creation.
            frontier = {
                n: histograms[n] for n in reversed(children) if n not in pure_nodes
            }
        return nodes, splits

    def _split(
        self,
        nodes: list[Node],
        frontier: dict[int, np.ndarray],
        feature_subsets: Iterator[Sequence[int]],
    ) -> list[Split]:
        """Split each frontier node whose best split reduces the residual variance enough."""
        widths = self.binned.packing.widths
        bin_to_feature = np.repeat(np.arange(len(widths)), widths)
        bin_ends = np.cumsum(widths)
        feature_histograms = np.split(
            np.stack(list(frontier.values()), axis=1), bin_ends[:-1], axis=2
        )
        left_sums = np.concatenate(
            [histogram.cumsum(axis=2) for histogram in feature_histograms], axis=2
        )
        right_sums = left_sums[..., bin_ends[bin_to_feature] - 1] - left_sums
        w_left = self._weight(left_sums)
        w_right = self._weight(right_sums)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                w_left
                * w_right
                * (
                    (left_sums[2] / w_left - right_sums[2] / w_right)
                    / (w_left + w_right)
                )
                ** 2
            )
        has_min_rows = np.minimum(left_sums[0], right_sums[0]) >= self.min_leaf_rows
        gains = np.where(has_min_rows & (gains >= self.min_gain), gains, 0)
        feature_bins = np.split(np.arange(bin_ends[-1]), bin_ends[:-1])

        splits = []
        for i, (node_id, subset) in enumerate(zip(frontier, feature_subsets)):
            candidate_bins = np.concatenate(
                [feature_bins[feature] for feature in subset]
            )
            node_gains = gains[i, candidate_bins]
            if node_gains.max() > 0:
                best_bin = candidate_bins[
                    np.argmax(node_gains >= node_gains.max() * (1 - _TIE_TOLERANCE))
                ]
                node, feature = nodes[node_id], int(bin_to_feature[best_bin])
                threshold_index = int(best_bin - feature_bins[feature][0])
                node.gain, node.children = float(gains[i, best_bin]), (
                    len(nodes),
                    len(nodes) + 1,
                )
                node.slot, node.threshold = feature, float(
                    self.binned.thresholds[feature][threshold_index]
                )
                splits.append(Split(node_id, feature, threshold_index, len(nodes)))
                nodes += [
                    self._node(sums[:, i, best_bin]) for sums in (left_sums, right_sums)
                ]
        return splits

    def _weight(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] - sums[1] + self.positive_weight * sums[1]

    def _node(self, sums: np.ndarray) -> Node:
        return Node(
            int(sums[0]), int(sums[1]), float(self._weight(sums)), float(sums[2])
        )
