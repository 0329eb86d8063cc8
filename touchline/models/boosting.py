"""Multiclass gradient-boosted trees, trained with one data pass per twenty rounds. Spark ML's GBT is binary only.

The trees are oblivious: all nodes at a level share one split, and each leaf holds a value per class. Boosting runs in
stages, whose trees share a small set of candidate splits. Each pass aggregates the moments of the predicted
probabilities by combination of split results. The stage's trees are grown from that table, which closely approximates
how each tree changes the gradients for the next. The same pass builds the histogram used to select the next stage's
splits, and evaluates each tree of the previous stage on the validation set.

Rows are materialized once, as one byte per feature, and never updated: each pass recomputes their scores from the
stages fitted so far.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.networks import softmax
from touchline.scaling.groups import (
    matrix_to_binary,
    matrix_to_lists,
    lists_to_matrix,
    from_bytes,
)
from touchline.scaling.scratch import ScratchTable
from touchline.scaling.sums import sum_over_batches

MAX_ROUNDS = 1_000
LEARNING_RATE = 0.02
TREE_DEPTH = 5
NUM_BINS = 32
LEAF_L2_PENALTY = 10.0
# Stop boosting after this many rounds without an improvement in validation macro F1.
EARLY_STOPPING_ROUNDS = 50

ROUNDS_PER_STAGE = 20
SPLITS_PER_STAGE = 12
# Candidate splits are ranked by their gain conditional on this many top levels of the latest tree.
CONTEXT_LEVELS = 2
# Approximate number of rows aggregated per batch during a pass.
ROW_BATCH_SIZE = 30_000


class Tree(NamedTuple):
    """An oblivious tree: each level's index into the stage's splits (``questions``), its gain, and the leaf values."""

    questions: list[int]
    gains: list[float]
    leaves: np.ndarray

    def values(self, split_bits: np.ndarray) -> np.ndarray:
        """Return each row's leaf values, given its results for the stage's candidate splits."""
        return self.leaves.take(_pack_bits(split_bits[:, self.questions]), axis=0)


class Stage(NamedTuple):
    """Candidate splits, each testing whether a feature's bin exceeds an edge, and the trees built from them."""

    features: np.ndarray
    edges: np.ndarray
    trees: Sequence[Tree] = ()

    def answers(self, bins: np.ndarray) -> np.ndarray:
        """Evaluate every candidate split for each row."""
        return (bins.T[self.features] > self.edges.astype(bins.dtype)[:, None]).T

    def table(self) -> np.ndarray:
        """Build a lookup table of the summed tree outputs for every combination of split results."""
        patterns = (
            np.arange(2 ** len(self.features)) >> np.arange(len(self.features))[:, None]
            & 1
        )
        split_bits = patterns.astype(bool).T
        return sum(tree.values(split_bits) for tree in self.trees)


@dataclass
class _Scorer:
    """Scores rows with one lookup per stage. Each Spark task builds the tables once and reuses them across batches."""

    stages: Sequence[Stage]
    classes: int

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        return [stage.table() for stage in self.stages]

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(bins), self.classes))
        for stage, table in zip(self.stages, self._tables):
            scores += table.take(_pack_bits(stage.answers(bins)), axis=0)
        return scores


class _PassStats(NamedTuple):
    """Statistics aggregated in one pass over the data.

    Attributes:
        cells: For each combination of split results, the weight of each label, then the weighted probability products.
        histogram: Gradients and Hessians by feature, bin and leaf.
        confusions: Validation confusion matrices, before the last stage and after each of its trees.
    """

    cells: np.ndarray
    histogram: np.ndarray
    confusions: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble: per-feature bin ``thresholds``, stages, and validation F1 initially and after each tree."""

    classes: int
    thresholds: np.ndarray
    stages: Sequence[Stage]
    held_back_f1: Sequence[float]

    @property
    def trees(self) -> list[Tree]:
        """All trees in training order."""
        return [tree for stage in self.stages for tree in stage.trees]

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the class probabilities predicted from ``features``."""
        scorer = _Scorer(self.stages, self.classes)
        thresholds = self.thresholds

        @F.arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            return matrix_to_lists(softmax(scorer(_bin_features(features, thresholds))))

        return rows.withColumn("probability", predict_proba("features"))

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total gain, or zeros if the total gain is zero."""
        gains = np.zeros(len(self.thresholds))
        for stage in self.stages:
            for tree in stage.trees:
                np.add.at(gains, stage.features[tree.questions], tree.gains)
        return gains / (gains.sum() or 1.0)


def fit_boosted_trees(
    rows: DataFrame,
    classes: int,
    rounds: int = MAX_ROUNDS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> BoostedTrees:
    """Fit on materialized rows with ``features``, ``label``, ``weight`` and the validation flag ``held_back``."""
    thresholds = _compute_bin_thresholds(rows)
    bins = F.arrow_udf(
        lambda features: matrix_to_binary(_bin_features(features, thresholds)), "binary"
    )("features")
    binned = ScratchTable(
        rows.select(bins.alias("bins"), "label", "weight", "held_back")
    )
    stages = []
    f1_scores = []
    next_stage = Stage(np.zeros(0, int), np.zeros(0, int))
    try:
        while True:
            stats = _compute_pass_stats(
                binned.rows, stages, next_stage, classes, len(thresholds)
            )
            # The first matrix precedes the last stage, so its score is already recorded from the second pass on.
            for confusion in stats.confusions[bool(f1_scores) :]:
                f1_scores.append(_macro_f1(confusion))
                if (
                    len(f1_scores) > rounds
                    or len(f1_scores) > np.argmax(f1_scores) + patience
                ):
                    return BoostedTrees(
                        classes,
                        thresholds,
                        _truncate_stages(stages, len(f1_scores) - 1),
                        f1_scores,
                    )
            if len(next_stage.features):
                stages.append(next_stage._replace(trees=_grow_trees(stats.cells)))
            next_stage = _select_best_splits(stats.histogram)
    finally:
        binned.discard()


def _compute_bin_thresholds(rows: DataFrame) -> np.ndarray:
    """Compute each feature's bin boundaries from approximate quantiles."""
    quantile_levels = F.lit([edge / NUM_BINS for edge in range(1, NUM_BINS)])
    values_df = rows.select(F.posexplode("features").alias("feature", "value"))
    quantiles = (
        values_df.groupBy("feature")
        .agg(F.percentile_approx("value", quantile_levels, 1_000))
        .collect()
    )
    return np.array([edges for _, edges in sorted(quantiles)])


def _bin_features(features: pa.Array, thresholds: np.ndarray) -> np.ndarray:
    return np.array(
        list(map(np.searchsorted, thresholds, lists_to_matrix(features).T)), np.int8
    ).T


def _compute_pass_stats(
    rows: DataFrame,
    stages: Sequence[Stage],
    next_stage: Stage,
    classes: int,
    width: int,
) -> _PassStats:
    *earlier_stages, last_stage = stages or [next_stage]
    context_splits = last_stage.trees[-1].questions[:CONTEXT_LEVELS] if stages else []
    earlier_scorer = _Scorer(earlier_stages, classes)
    last_scorer = _Scorer(stages[-1:], classes)
    shapes = _PassStats(
        (2 ** len(next_stage.features), 1 + classes, classes),
        (width, NUM_BINS, 2 ** len(context_splits), 2, classes),
        (1 + len(last_stage.trees), classes, classes),
    )

    def compute_confusions(bins: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        scores = earlier_scorer(bins)
        split_bits = last_stage.answers(bins)
        confusions = []
        for update in (0, *(tree.values(split_bits) for tree in last_stage.trees)):
            scores += update
            confusions.append(
                np.bincount(
                    classes * labels + scores.argmax(axis=1), minlength=classes**2
                )
            )
        return confusions

    def compute_train_stats(
        bins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        # Transpose to one column per sample, since NumPy is slow along a short last axis.
        probs = softmax((earlier_scorer(bins) + last_scorer(bins)).T.copy(), axis=0)
        weighted_probs = weights * probs
        weighted_targets = weights * (labels == np.arange(classes)[:, None])
        moments = np.vstack([weighted_targets, *(weighted_probs[:, None] * probs)])
        grad_hess = np.vstack(
            [weighted_probs - weighted_targets, weighted_probs * (1 - probs)]
        )
        num_leaves = 2 ** len(context_splits)
        leaf_ids = _pack_bits(last_stage.answers(bins)[:, context_splits])
        cells = _sum_by_key(
            _pack_bits(next_stage.answers(bins)), moments, shapes.cells[0]
        )
        return cells, [
            _sum_by_key(
                num_leaves * feature_bins.astype(int) + leaf_ids,
                grad_hess,
                NUM_BINS * num_leaves,
            )
            for feature_bins in bins.T
        ]

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        bins = from_bytes(batch["bins"], np.int8)
        labels, weights, is_validation = (
            np.asarray(batch[name]) for name in ("label", "weight", "held_back")
        )
        cells, histogram = compute_train_stats(
            np.asfortranarray(bins[~is_validation]),
            labels[~is_validation],
            weights[~is_validation],
        )
        confusions = compute_confusions(
            np.asfortranarray(bins[is_validation]), labels[is_validation]
        )
        return np.concatenate([cells, histogram, confusions], axis=None)

    end_offsets = np.cumsum(list(map(prod, shapes)))
    sums = sum_over_batches(rows, compute_batch_stats, end_offsets[-1], ROW_BATCH_SIZE)
    return _PassStats(*map(np.reshape, np.split(sums, end_offsets[:-1]), shapes))


def _select_best_splits(histogram: np.ndarray) -> Stage:
    """Select the best split of each top feature by gain, reusing features only if there are too few."""
    cumulative = histogram.cumsum(axis=1)
    gains = _split_gains(cumulative[:, :-1], cumulative[:, -1:])
    rank_in_feature = np.argsort(np.argsort(-gains, kind="stable"))
    best_indices = np.lexsort((-gains.ravel(), rank_in_feature.ravel()))[
        :SPLITS_PER_STAGE
    ]
    return Stage(*np.unravel_index(best_indices, gains.shape))


def _grow_trees(cells: np.ndarray) -> list[Tree]:
    """Grow a stage's trees, approximating gradients from each cell's mean probabilities with a covariance correction."""
    nonempty_cells = np.flatnonzero(cells.any(axis=(1, 2)))
    split_bits = nonempty_cells[:, None] >> np.arange(SPLITS_PER_STAGE) & 1
    weighted_targets = cells[nonempty_cells, 0]
    products = cells[nonempty_cells, 1:]
    weights = weighted_targets.sum(axis=1, keepdims=True)
    means = products.sum(axis=2) / weights
    scatter = products - (weights * means)[:, :, None] * means[:, None]
    score_deltas = np.zeros(weighted_targets.shape)
    trees = []
    for _ in range(ROUNDS_PER_STAGE):
        probs = softmax(np.log(means) + score_deltas)
        gradients = (
            weights * probs
            - weighted_targets
            - np.einsum("cij,cj->ci", scatter, score_deltas)
        )
        hessians = np.maximum(
            weights * probs * (1 - probs) - scatter.diagonal(axis1=1, axis2=2), 0
        )
        trees.append(_grow_tree(split_bits, np.stack([gradients, hessians], axis=1)))
        score_deltas += trees[-1].values(split_bits)
    return trees


def _grow_tree(split_bits: np.ndarray, grad_hess: np.ndarray) -> Tree:
    """Grow a tree level by level, choosing the split with the highest total gain across all leaves."""
    split_indices, gains = [], []
    while True:
        leaf_masks = (
            _pack_bits(split_bits[:, split_indices])
            == np.arange(2 ** len(split_indices))[:, None]
        )
        leaf_sums = np.array([grad_hess[mask].sum(axis=0) for mask in leaf_masks])
        if len(split_indices) == TREE_DEPTH:
            return Tree(split_indices, gains, LEARNING_RATE * _newton_steps(leaf_sums))
        candidate_gains = _split_gains(
            np.stack(
                [
                    np.tensordot(split_bits[mask].T, grad_hess[mask], 1)
                    for mask in leaf_masks
                ],
                axis=1,
            ),
            leaf_sums,
        )
        split_indices.append(int(candidate_gains.argmax()))
        gains.append(max(float(candidate_gains.max()), 0.0))


def _split_gains(child_sums: np.ndarray, parent_sums: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting off ``child_sums``. The last three axes are leaf, gradient/Hessian and class."""

    def score_leaves(sums: np.ndarray) -> np.ndarray:
        return -(_newton_steps(sums) * sums[..., 0, :]).sum(axis=(-2, -1))

    return (
        score_leaves(child_sums)
        + score_leaves(parent_sums - child_sums)
        - score_leaves(parent_sums)
    )


def _newton_steps(sums: np.ndarray) -> np.ndarray:
    return -sums[..., 0, :] / (sums[..., 1, :] + LEAF_L2_PENALTY)


def _sum_by_key(keys: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack([np.bincount(keys, column, size) for column in columns])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.zeros(len(bits), np.min_scalar_type(2 ** bits.shape[1] - 1))
    for bit in bits.astype(bool, copy=False).T[::-1]:
        packed += packed
        packed += bit.view(np.uint8)
    return packed.astype(int)


def _truncate_stages(stages: Sequence[Stage], count: int) -> list[Stage]:
    return [
        stage._replace(trees=stage.trees[:remaining])
        for stage, remaining in zip(stages, range(count, 0, -ROUNDS_PER_STAGE))
    ]


def _macro_f1(confusion: np.ndarray) -> float:
    return float(
        np.mean(
            2
            * confusion.diagonal()
            / np.maximum(confusion.sum(axis=0) + confusion.sum(axis=1), 1)
        )
    )
