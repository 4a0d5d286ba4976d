"""Gradient-boosted trees with log loss, trained on histograms that Spark aggregates over the binned training rows.

The trees match those of MLlib's ``GBTClassifier`` and are returned as an MLlib model. MLlib caches and visits several
objects per row for each level of each tree. Here a row takes about 15 bytes in cached arrays, and only the smaller
child of a split is aggregated; its sibling's histogram is derived by subtraction from the parent's.
"""

import gc
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession

import themetide
from themetide.operators.binning import (
    unpack_cells,
    count_rows_per_cell,
    compute_split_thresholds,
)
from themetide.operators.folds import ClassBalance
from themetide.sources.frames import local_frame
from themetide.sources.scratch import scratch_folder

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(themetide)

# With fewer rows per task, startup overhead dominates. Blocks are sized so that their arrays fit in the CPU cache.
_ROWS_PER_TASK = 1_000_000
_ROWS_PER_BLOCK = 65_536

# Intervals, in trees, for refreshing the cached margins and for checkpointing them to shared storage.
_TREES_PER_CACHE = 4
_TREES_PER_CHECKPOINT = 40

# Blocks are already bytes. A serialized storage level would make the JVM deserialize and copy them on every pass.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Gains, and relative differences between gains, below these thresholds are floating-point noise.
_MIN_GAIN = 1e-20
_GAIN_TOLERANCE = 1e-11

# Cells that share a label: (label, bins by feature and cell, row count per cell, margin per cell).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]

# The splits from the root to a node, each as (feature, last bin that goes left, whether the left branch is taken).
Path = tuple[tuple[int, int, bool], ...]

# The tree representation sent to tasks: each leaf's contribution to the margin, ordered left to right.
Leaves = dict[Path, float]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack cells into single-label blocks. Sorting groups cells by label and makes later sums deterministic."""
    if batches := list(batches):
        cells, counts = (
            column.to_numpy()
            for column in pa.Table.from_batches(batches).sort_by("cell").columns
        )
        label_boundaries = np.flatnonzero(np.diff(unpack_cells(cells)[-1])) + 1
        boundaries = sorted(
            {*range(_ROWS_PER_BLOCK, len(cells), _ROWS_PER_BLOCK), *label_boundaries}
        )
        for block_cells, block_counts in zip(
            np.split(cells, boundaries), np.split(counts, boundaries)
        ):
            yield pa.record_batch(
                {"cells": [block_cells.tobytes()], "counts": [block_counts.tobytes()]}
            )


def _unpack_block(packed: Row) -> Block:
    cells, counts = (np.frombuffer(column, np.int64) for column in packed)
    bins = unpack_cells(cells)
    return (
        int(bins[-1, 0]),
        bins[:-1],
        counts.astype(np.min_scalar_type(counts.max())),
        np.zeros(len(cells)),
    )


def _node_mask(bins: np.ndarray, path: Path) -> np.ndarray:
    mask = np.ones(bins.shape[1], dtype=bool)
    for feature, last_bin, is_left in path:
        mask &= bins[feature] <= last_bin if is_left else bins[feature] > last_bin
    return mask


def _leaf_indices(
    bins: np.ndarray, paths: Sequence[Path], leaf_ids: np.ndarray, level: int = 0
) -> np.ndarray:
    """Return each cell's leaf index, given leaves ordered left to right. Each split is evaluated once."""
    if len(paths) == 1:
        return leaf_ids[0]
    (feature, last_bin, _), n_left = paths[0][level], sum(
        path[level][2] for path in paths
    )
    left = _leaf_indices(bins, paths[:n_left], leaf_ids[:n_left], level + 1)
    right = _leaf_indices(bins, paths[n_left:], leaf_ids[n_left:], level + 1)
    return left + (bins[feature] > last_bin).view(np.uint8) * (right - left)


def _update_margins(trees: Sequence[Leaves], block: Block) -> Block:
    label, bins, counts, margins = block
    for leaves in trees:
        leaf_ids = np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves)))
        margins = margins + np.array(list(leaves.values())).take(
            _leaf_indices(bins, list(leaves), leaf_ids)
        )
    return label, bins, counts, margins


def _negative_gradients(sign: float, margins: np.ndarray) -> np.ndarray:
    """Compute the negative gradient of the log loss. Reuses one buffer, as allocation costs more than the math."""
    gradients = 2 * sign * margins
    np.exp(gradients, out=gradients)
    gradients += 1
    return np.divide(4 * sign, gradients, out=gradients)


def _sums_by_bin(
    bins: np.ndarray, stats: Sequence[np.ndarray], n_bins: int
) -> np.ndarray:
    """Return sums indexed by statistic, feature and bin. Each pass takes the marginals of a two-feature histogram."""
    sums = np.empty((len(stats), len(bins), n_bins))
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        joint_bins = (bins[first] * np.uint16(n_bins) + bins[second]).astype(np.intp)
        for stat_sums, stat in zip(sums, stats):
            joint_hist = np.bincount(joint_bins, stat, n_bins**2).reshape(
                n_bins, n_bins
            )
            stat_sums[first], stat_sums[second] = joint_hist.sum(
                axis=1
            ), joint_hist.sum(axis=0)
    return sums


def _compute_histograms(
    n_bins: int,
    trees: Sequence[Leaves] | None,
    paths: Sequence[Path],
    blocks: Iterable[Block],
) -> list[np.ndarray]:
    """Compute a partition's row counts and residual sums, indexed by node, statistic, label, feature and bin.

    ``trees`` holds the trees not yet applied to the margins, or None for the first tree, which is fitted to the labels.
    Every root covers the same rows, so root row counts are computed only for the first tree.
    """
    # Spark runs garbage collection after every task, and scanning the loaded libraries takes longer than this task.
    if not gc.get_freeze_count():
        gc.freeze()
    histograms = None
    for label, *arrays in blocks:
        sign, bins = 2.0 * label - 1, arrays[0]
        if histograms is None:
            histograms = np.zeros((len(paths), 2, 2, len(bins), n_bins))
        for node_hist, path in zip(histograms, paths):
            indices = np.flatnonzero(_node_mask(bins, path)) if path else None
            if path and not len(indices):
                continue
            node_arrays = (
                [array.take(indices, axis=-1, mode="clip") for array in arrays]
                if path
                else arrays
            )
            _, node_bins, counts, margins = _update_margins(
                trees or (), (label, *node_arrays)
            )
            residuals = (
                np.full(len(counts), sign)
                if trees is None
                else _negative_gradients(sign, margins)
            )
            residuals *= counts
            stats = (
                [counts.astype(float), residuals]
                if path or trees is None
                else [residuals]
            )
            node_hist[-len(stats) :, label] += _sums_by_bin(node_bins, stats, n_bins)
    return [] if histograms is None else [histograms]


@dataclass
class _Node:
    path: Path
    n_rows: int
    weight: float
    prediction: float
    gain: float = -1.0
    children: tuple["_Node", ...] = ()

    @classmethod
    def of(cls, path: Path, sums: np.ndarray, label_weights: np.ndarray) -> "_Node":
        weight, residual = sums @ label_weights
        return cls(path, int(sums[0].sum()), float(weight), float(residual / weight))

    def split(self, histogram: np.ndarray, label_weights: np.ndarray) -> bool:
        """Split the node and return True if that reduces residual variance. Ties go to the first feature and bin."""
        left = histogram.cumsum(axis=-1)
        right = left[..., -1:] - left
        (left_weight, left_sum), (right_weight, right_sum) = np.einsum(
            "sklfb,l->skfb", [left, right], label_weights
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left_sum / left_weight - right_sum / right_weight
            gains = np.nan_to_num(
                left_weight * right_weight * (mean_diff / self.weight) ** 2
            )
        if gains.max() <= _MIN_GAIN:
            return False
        feature, last_bin = divmod(
            int(np.argmax(gains >= gains.max() * (1 - _GAIN_TOLERANCE))), gains.shape[1]
        )
        self.gain = float(gains[feature, last_bin])
        self.children = tuple(
            _Node.of(
                (*self.path, (feature, last_bin, side is left)),
                side[..., feature, last_bin],
                label_weights,
            )
            for side in (left, right)
        )
        return True

    def nodes(self) -> list["_Node"]:
        return [self, *(node for child in self.children for node in child.nodes())]


def _summed(
    blocks: RDD, n_bins: int, trees: Sequence[Leaves] | None, paths: Sequence[Path]
) -> np.ndarray:
    return sum(
        blocks.mapPartitions(
            partial(_compute_histograms, n_bins, trees, paths)
        ).collect()
    )


def _grow_tree(
    root_hist: np.ndarray,
    aggregate_histograms: Callable,
    label_weights: np.ndarray,
    depth: int,
) -> _Node:
    """Grow a tree from its root histogram, with one pass over the blocks for each additional level."""
    root = _Node.of((), root_hist[:, :, 0].sum(axis=-1), label_weights)
    level = [(root, root_hist)]
    while parents := [
        (node, histogram)
        for node, histogram in level
        if node.split(histogram, label_weights)
    ]:
        siblings, level = [
            sorted(node.children, key=lambda child: child.n_rows) for node, _ in parents
        ], []
        if len(siblings[0][0].path) < depth:
            child_hists = aggregate_histograms(
                [smaller.path for smaller, _ in siblings]
            )
            for (smaller, larger), (_, parent_hist), hist in zip(
                siblings, parents, child_hists
            ):
                level += [
                    (smaller, hist),
                    (larger, (parent_hist - hist) * (parent_hist[0] > hist[0])),
                ]
    return root


def _run_boosting(
    blocks: RDD,
    n_bins: int,
    label_weights: np.ndarray,
    steps: Sequence[float],
    depth: int,
) -> list[_Node]:
    cached_rdds = [blocks.persist(_CACHE_LEVEL)]
    roots = []
    pending_trees = ()
    try:
        for step in steps:
            if len(pending_trees) == _TREES_PER_CACHE:
                blocks, pending_trees = (
                    blocks.map(partial(_update_margins, pending_trees)),
                    (),
                )
                cached_rdds.append(blocks.persist(_CACHE_LEVEL))
                if len(roots) % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            aggregate_histograms = partial(
                _summed, blocks, n_bins, pending_trees if roots else None
            )
            ((counts, residuals),) = aggregate_histograms([()])
            if not roots:
                root_counts = counts
            roots.append(
                _grow_tree(
                    np.stack([root_counts, residuals]),
                    aggregate_histograms,
                    label_weights,
                    depth,
                )
            )
            pending_trees += (
                {
                    node.path: step * node.prediction
                    for node in roots[-1].nodes()
                    if not node.children
                },
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return roots


_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,"
    " rawCount: bigint, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def _serialize_nodes(root: _Node, thresholds: Sequence[np.ndarray]) -> Iterator[tuple]:
    """Yield MLlib node records. Impurity is saved as NaN, as neither predictions nor feature importances use it."""
    node_ids = {node.path: node_id for node_id, node in enumerate(root.nodes())}
    for node in root.nodes():
        child_ids, split = [-1, -1], (-1, [], -1)
        if node.children:
            feature, last_bin, _ = node.children[0].path[-1]
            child_ids = [node_ids[child.path] for child in node.children]
            split = (feature, [thresholds[feature][last_bin]], -1)
        impurity_stats = [node.weight, node.weight * node.prediction, math.nan]
        yield node_ids[
            node.path
        ], node.prediction, math.nan, impurity_stats, node.n_rows, node.gain, *child_ids, split


def _save_mllib_model(
    spark: SparkSession,
    path: str,
    trees: Sequence[Iterable[tuple]],
    steps: Sequence[float],
    **metadata: object,
) -> None:
    """Write the trees in MLlib's model persistence format."""

    def build_metadata(class_name: str, **extra_fields: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": "surge_trees",
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"timestamp": 0, "paramMap": {}, "defaultParamMap": {}}
            | extra_fields
        )

    model_metadata = build_metadata(
        "classification.GBTClassificationModel", numTrees=len(trees), **metadata
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    tree_rows = [(tree_id, tree_metadata, step) for tree_id, step in enumerate(steps)]
    node_rows = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    for subdir, file_format, rows, schema in (
        ("metadata", "text", [(model_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            tree_rows,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", node_rows, _NODE_DATA_SCHEMA),
    ):
        local_frame(spark, rows, schema).coalesce(1).write.save(
            f"{path}/{subdir}", file_format
        )


def fit_boosted_trees(
    rows: DataFrame, balance: ClassBalance, estimator: GBTClassifier
) -> GBTClassificationModel:
    """Fit on all rows with balanced class weights, using the tree count, depth, step size and seed of ``estimator``."""
    spark = rows.sparkSession
    thresholds = compute_split_thresholds(rows, balance, estimator.getSeed())
    path = scratch_folder(spark)
    cells = count_rows_per_cell(rows, thresholds).repartition(
        math.ceil(balance.n_rows / _ROWS_PER_TASK), "cell"
    )
    blocks = cells.mapInArrow(_pack_batches, "cells binary, counts binary").rdd.map(
        _unpack_block
    )
    label_weights = balance.n_rows / (
        2.0 * np.array([balance.n_negative, balance.n_positive])
    )
    steps = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    roots = _run_boosting(
        blocks,
        max(map(len, thresholds)) + 1,
        label_weights,
        steps,
        estimator.getMaxDepth(),
    )

    parameters = {
        "impurity": "variance",
        "maxIter": estimator.getMaxIter(),
        "maxDepth": estimator.getMaxDepth(),
        "stepSize": estimator.getStepSize(),
        "seed": estimator.getSeed(),
    }
    trees = [_serialize_nodes(root, thresholds) for root in roots]
    _save_mllib_model(
        spark, path, trees, steps, paramMap=parameters, numFeatures=len(thresholds)
    )
    return GBTClassificationModel.read().session(spark).load(path)
