"""Gradient-boosted trees for the Cox partial likelihood.

Spark ML's trees do not support censoring, and stop at the first tree that brings no improvement. Here tasks
aggregate gradient histograms over their binned rows, and splits are chosen from the merged histograms.

Each tree is fitted to the residuals of all earlier trees. It takes one pass over the data per level, plus one to
update the baseline hazard and compute the validation loss. Below the root, a pass aggregates only the lower-weight
child of each split, since its sibling can be derived from the parent by histogram subtraction.

The overhead of a pass exceeds its aggregation cost, so later trees can be built speculatively (as drafts) in the same
passes, using approximate residuals. A draft only determines which nodes are aggregated together. Once it is first in
the queue, all splits and values are recomputed from exact residuals, and any levels below a changed split are rebuilt.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from aftercare.models.blocks import Arrays, CachedBlocks, Step, as_matrix
from aftercare.settings import BoostingSettings

# Refresh the cached scores once they are this many trees behind.
MAX_UNSTORED_TREES = 16

# L2 penalty on leaf values and minimum leaf weight, both in units of expected events.
LEAF_L2_PENALTY = 1.0
MIN_LEAF_WEIGHT = 1.0

# Batches are coalesced into blocks of about this many rows to amortise NumPy's per-call overhead.
_BLOCK_ROWS = 130_000

# Bundled features are aggregated in one scan into a joint histogram indexed by leaf and each feature's bin. It must
# fit in the CPU cache and be small relative to the row count.
_MAX_CELLS = 8_192
_ROWS_PER_CELL = 4

# Consecutive trees share one lookup table of summed leaf values, as long as its index fits in a byte.
_LEVELS_PER_LOOKUP = 8

_NO_SPLIT = (0, 1, 0)
_TRAIN, _HELD_OUT = 0, 1


@dataclass(frozen=True)
class Binning:
    """Per-feature upper bin edges (excluding the last bin) and whether each feature is ordered or categorical."""

    edges: Sequence[Sequence[float]]
    ordered: Sequence[bool]

    def bins(self, vectors: pa.Array) -> np.ndarray:
        """Return the bin index of every value, with shape ``(n_features, n_rows)``."""
        edges_and_values = zip(self.edges, as_matrix(vectors).T, strict=True)
        bin_dtype = np.min_scalar_type(max(map(len, self.edges)))
        return np.array(
            [np.searchsorted(edges, values) for edges, values in edges_and_values],
            dtype=bin_dtype,
        )


class _SplitMasks(dict):
    """Lazy cache that maps each split to a packed bitmask of the rows that go right."""

    def __init__(self, bins: np.ndarray) -> None:
        self._bins, self._highest = bins, {}

    def __missing__(self, split: tuple[int, int, int]) -> np.ndarray:
        self[split] = np.packbits(self._goes_right(*split))
        return self[split]

    def _goes_right(self, feature: int, first_bin: int, last_bin: int) -> np.ndarray:
        bins = self._bins[feature]
        if first_bin == last_bin:
            return bins == first_bin
        if feature not in self._highest:
            self._highest[feature] = bins.max(initial=0)
        return (
            bins >= first_bin
            if last_bin >= self._highest[feature]
            else (bins >= first_bin) & (bins <= last_bin)
        )


@dataclass(frozen=True)
class Tree:
    """Leaf values and a ``(feature, first_bin, last_bin)`` split per level and node. Bins in that range go right."""

    levels: Sequence[Sequence[Sequence[int]]] = ()
    values: Sequence[float] = (0.0,)

    def leaves(
        self, bins: np.ndarray, split_masks: _SplitMasks | None = None
    ) -> np.ndarray:
        """Return each row's leaf index. Trees sharing ``split_masks`` for ``bins`` evaluate common splits only once."""
        return _bits_to_indices(
            self.turns(_SplitMasks(bins) if split_masks is None else split_masks),
            bins.shape[1],
        )

    def turns(self, split_masks: Mapping[tuple, np.ndarray]) -> list[np.ndarray]:
        """Return the decision paths as one packed bitmask per level, set for the rows that go right."""
        # Bitwise selection across all nodes' masks, eight rows at a time, is much faster than a per-row split lookup.
        path_masks = []
        for splits in self.levels:
            masks = [split_masks[tuple(split)] for split in splits]
            for path_mask in reversed(path_masks):
                masks = [
                    left ^ (left ^ right) & path_mask
                    for left, right in zip(masks[::2], masks[1::2], strict=True)
                ]
            path_masks += masks
        return path_masks

    def predict(
        self, bins: np.ndarray, split_masks: _SplitMasks | None = None
    ) -> np.ndarray:
        return np.array(self.values).take(self.leaves(bins, split_masks))


@dataclass(frozen=True)
class Ensemble:
    binning: Binning
    trees: Sequence[Tree]

    def score(self, vector: Column) -> Column:
        """Compute each row's log relative hazard from its feature array."""

        @arrow_udf("double")
        def tree_score(vectors: pa.Array) -> pa.Array:
            return pa.array(_predict(self.trees, self.binning.bins(vectors)))

        return tree_score(vector)

    def scores_with(
        self, vector: Column, feature: int, values: Sequence[float]
    ) -> Column:
        """Return an array of each row's :meth:`score` with ``feature`` set to each of ``values``."""
        replacements = np.searchsorted(self.binning.edges[feature], values).tolist()

        @arrow_udf("array<double>")
        def tree_scores(vectors: pa.Array) -> pa.Array:
            scores = _predict_with_replacements(
                self.trees, self.binning.bins(vectors), feature, replacements
            )
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * len(scores), scores.T.ravel()
            )

        return tree_scores(vector)


class _TrainingBlock(NamedTuple):
    """A cached block of rows. ``slot`` is each row's flat index into a ``(held_out, day)`` table."""

    bins: np.ndarray
    slot: np.ndarray
    event: np.ndarray
    draw: np.ndarray
    score: np.ndarray


class _PartialTree(NamedTuple):
    """A partially built tree, its sampled features, and the odd hash multiplier used for row subsampling."""

    tree: Tree
    features: np.ndarray
    multiplier: np.uint64


def fit_ensemble(
    rows: DataFrame,
    binning: Binning,
    horizon_days: int,
    settings: BoostingSettings,
    seed: int,
    tasks: int | None = None,
    drafts: int = 0,
) -> Ensemble:
    """Boost until validation loss has not improved for ``settings.patience`` rounds, and return the best ensemble.

    ``rows`` must have ``key``, the feature array ``x``, ``day`` (at most the horizon), ``event`` and ``held_out``.
    Without validation events the loss cannot improve, and all ``patience`` trees are kept.
    ``tasks`` sets the number of tasks per pass, and defaults to one per partition of ``rows``.
    ``drafts`` sets how many trees are built concurrently, which produces the same trees in fewer passes.
    """
    days = horizon_days + 1
    rng = np.random.default_rng(seed)
    columns = [
        "x",
        f"int(held_out) * {days} + day AS slot",
        "event",
        f"xxhash64(key, {seed}) AS draw",
    ]
    with CachedBlocks(
        rows.selectExpr(*columns),
        partial(_to_training_block, binning),
        tasks,
        _coalesce_blocks,
    ) as blocks:
        trees, pending_trees, losses, build_queue = (
            [],
            [],
            [],
            _TreeBuildQueue(binning, settings, rng),
        )
        daily_steps = [partial(_events_by_day, days), partial(_hazards_by_day, days)]
        events, _, hazards = blocks.total(partial(_run_steps, [], daily_steps))
        while not losses or len(losses) - 1 - np.argmin(losses) < settings.patience:
            if len(pending_trees) >= MAX_UNSTORED_TREES:
                blocks.update(partial(_add_tree_scores, pending_trees))
                pending_trees = []
            # Residuals are exact only after the baseline hazard has been updated for the latest tree.
            is_current = len(losses) == len(trees)
            steps = build_queue.counts(
                max(drafts, is_current), _breslow_baseline_hazard(events, hazards)
            )
            if is_current:
                histograms = blocks.total(
                    partial(
                        _run_on_train_rows,
                        days,
                        partial(_run_steps, pending_trees, steps),
                    )
                )
            else:
                steps.append(partial(_hazards_by_day, days))
                *histograms, event_scores, hazards = blocks.total(
                    partial(_run_steps, pending_trees, steps)
                )
                losses.append(
                    _cox_loss(
                        events[_HELD_OUT], event_scores[_HELD_OUT], hazards[_HELD_OUT]
                    )
                )
            completed_trees = build_queue.grow(histograms, is_current)
            trees, pending_trees = [*trees, *completed_trees], [
                *pending_trees,
                *completed_trees,
            ]
    return Ensemble(
        binning,
        trees[
            : np.argmin(losses) + 1 if events[_HELD_OUT].any() else settings.patience
        ],
    )


class _TreeBuildQueue:
    """Queue of partial trees in boosting order. Only the first can be completed; the rest are speculative."""

    def __init__(
        self, binning: Binning, settings: BoostingSettings, rng: np.random.Generator
    ) -> None:
        self._binning = binning
        self._settings = settings
        self._random = rng
        self._widths = [len(edges) + 1 for edges in binning.edges]
        self._saplings: list[_PartialTree] = []
        # Histograms and lower-weight children of the first tree's latest splits. Set once it has used exact residuals.
        self._certain: tuple[np.ndarray, list[int]] | None = None

    def counts(self, max_queue_size: int, baseline_hazard: np.ndarray) -> list[Step]:
        """Enqueue a new tree if below ``max_queue_size``, and return each tree's histogram step for the next pass."""
        settings, steps = self._settings, []
        if len(self._saplings) < max_queue_size:
            self._saplings.append(_init_tree(len(self._widths), settings, self._random))
        for position, partial_tree in enumerate(self._saplings):
            truncated = partial_tree._replace(
                tree=Tree(partial_tree.tree.levels[: settings.max_depth - 1])
            )
            leaf_ids = (
                self._certain[1]
                if self._certain and not position
                else list(range(2 ** len(truncated.tree.levels)))
            )
            earlier_trees = [other.tree for other in self._saplings[:position]]
            step = partial(
                _compute_histograms,
                earlier_trees,
                truncated,
                leaf_ids,
                self._widths,
                baseline_hazard,
                settings.row_share,
            )
            steps.append(partial(_run_as_float32, step) if position else step)
        return steps

    def grow(self, tree_histograms: Arrays, is_current: bool) -> list[Tree]:
        """Grow each tree from its histograms, then dequeue and return the first tree if it is complete."""
        for position, (partial_tree, histograms) in enumerate(
            zip(self._saplings, tree_histograms, strict=True)
        ):
            levels = []
            if self._certain and not position:
                levels = list(partial_tree.tree.levels)
                histograms = _derive_sibling_histograms(*self._certain, histograms)
            while 2 ** len(levels) <= len(histograms) and levels == list(
                partial_tree.tree.levels[: len(levels)]
            ):
                node_histograms = histograms.reshape(
                    2 ** len(levels), -1, *histograms.shape[1:]
                ).sum(axis=1, dtype=float)
                splits, values, smaller_children = _find_best_splits(
                    partial_tree,
                    self._binning,
                    self._settings.learning_rate,
                    node_histograms,
                )
                levels.append(splits)
            self._saplings[position] = partial_tree._replace(tree=Tree(levels, values))
            if is_current and not position:
                self._certain = node_histograms, smaller_children
        if (
            not is_current
            or len(self._saplings[0].tree.levels) < self._settings.max_depth
        ):
            return []
        self._certain = None
        return [self._saplings.pop(0).tree]


def _init_tree(
    n_features: int, settings: BoostingSettings, rng: np.random.Generator
) -> _PartialTree:
    features = rng.choice(
        n_features, max(round(settings.feature_share * n_features), 1), replace=False
    )
    return _PartialTree(
        Tree(), np.sort(features), rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
    )


def _derive_sibling_histograms(
    parents: np.ndarray, child_ids: list[int], child_histograms: np.ndarray
) -> np.ndarray:
    """Return histograms for all children, deriving each sibling by subtracting the known child from its parent."""
    children = np.repeat(parents - child_histograms, 2, axis=0)
    children[child_ids] = child_histograms
    return children


def _find_best_splits(
    partial_tree: _PartialTree,
    binning: Binning,
    learning_rate: float,
    histograms: np.ndarray,
) -> tuple[list, list, list]:
    """Find each leaf's highest-gain split: a threshold for ordered features, or one-vs-rest for categorical ones.

    Returns the splits, the child leaf values, and the index of each split's lower-weight child.
    """
    candidates = []
    feature_histograms = []
    right_sums = []
    for feature in partial_tree.features.tolist():
        n_bins, is_ordered = len(binning.edges[feature]) + 1, binning.ordered[feature]
        feature_histograms.append(
            histograms[..., len(candidates) : len(candidates) + n_bins]
        )
        candidates += [
            (feature, first_bin, n_bins - 1 if is_ordered else first_bin)
            for first_bin in range(n_bins)
        ]
        right_sums.append(
            _reverse_cumsum(feature_histograms[-1])
            if is_ordered
            else feature_histograms[-1]
        )
    splits, values, smaller_children = [], [], []
    for total, right in zip(
        feature_histograms[0].sum(axis=-1),
        np.concatenate(right_sums, axis=-1),
        strict=True,
    ):
        residual, weight = np.stack([total[:, None] - right, right], axis=1)
        split_scores = np.where(
            weight.min(axis=0) >= MIN_LEAF_WEIGHT,
            (residual**2 / (weight + LEAF_L2_PENALTY)).sum(0),
            0,
        )
        # Compare in float32 so that equally good splits tie regardless of the order in which task results were summed.
        best = split_scores.astype(np.float32).argmax()
        parent_residual, parent_weight = total
        if split_scores[best] > parent_residual**2 / (parent_weight + LEAF_L2_PENALTY):
            splits.append(candidates[best])
            smaller_children.append(len(values) + int(weight[:, best].argmin()))
            values += list(residual[:, best] / (weight[:, best] + LEAF_L2_PENALTY))
        else:
            splits.append(_NO_SPLIT)
            smaller_children.append(len(values) + 1)
            values += [parent_residual / (parent_weight + LEAF_L2_PENALTY), 0.0]
    return splits, (learning_rate * np.array(values)).tolist(), smaller_children


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[..., ::-1], axis=-1)[..., ::-1]


def _breslow_baseline_hazard(events: np.ndarray, hazards: np.ndarray) -> np.ndarray:
    """Compute the Breslow estimate of the cumulative baseline hazard per day from the training rows."""
    at_risk = _reverse_cumsum(hazards[_TRAIN])
    return np.cumsum(events[_TRAIN] / np.where(at_risk > 0, at_risk, 1))


def _cox_loss(events: np.ndarray, event_scores: float, hazards: np.ndarray) -> float:
    """Compute the negative partial log-likelihood from daily events, daily hazards and the sum of event scores."""
    event_days = events > 0
    return (
        events[event_days] @ np.log(_reverse_cumsum(hazards)[event_days]) - event_scores
    )


def _to_training_block(binning: Binning, batch: pa.RecordBatch) -> _TrainingBlock:
    slot, event, row_hash = (
        batch[name].to_numpy() for name in ("slot", "event", "draw")
    )
    slot = slot.astype(np.int32)
    event = event.astype(np.int8)
    return _TrainingBlock(
        binning.bins(batch["x"]),
        slot,
        event,
        row_hash.view(np.uint64),
        np.zeros(batch.num_rows),
    )


def _coalesce_blocks(blocks: Iterable[Arrays]) -> Iterator[Arrays]:
    """Coalesce blocks into larger ones, each sorted by slot so that validation rows come last."""
    block_iter = iter(blocks)
    for first_block in block_iter:
        group, n_rows = [first_block], len(first_block[-1])
        while n_rows < _BLOCK_ROWS and (block := next(block_iter, None)) is not None:
            group, n_rows = [*group, block], n_rows + len(block[-1])
        merged = _TrainingBlock(
            *(np.concatenate(arrays, axis=-1) for arrays in zip(*group, strict=True))
        )
        order = merged.slot.argsort(kind="stable")
        yield [array.take(order, axis=-1) for array in merged]


def _bits_to_indices(path_masks: Sequence[np.ndarray], rows: int) -> np.ndarray:
    """Combine each row's bits in ``path_masks`` into an integer index, most significant bit first."""
    indices = np.zeros(rows, np.min_scalar_type(2 ** len(path_masks) - 1))
    for path_mask in path_masks:
        indices += indices
        indices += np.unpackbits(path_mask, count=rows)
    return indices.astype(np.intp)


def _predict(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    score = np.zeros(bins.shape[1])
    split_masks = _SplitMasks(bins)
    for tree_batch in _batch_trees(trees):
        score += _sum_leaf_values(tree_batch, split_masks, len(score))
    return score


def _predict_with_replacements(
    trees: Sequence[Tree], bins: np.ndarray, feature: int, replacements: list[int]
) -> np.ndarray:
    """Predict scores for each replacement bin of ``feature``. Tree batches that do not use it are evaluated once."""
    n_rows = bins.shape[1]
    split_masks = _SplitMasks(bins)
    scores = np.zeros((len(replacements), n_rows))
    for tree_batch in _batch_trees(trees):
        splits = {
            tuple(split)
            for tree in tree_batch
            for level in tree.levels
            for split in level
            if split[0] == feature
        }
        if not splits:
            scores += _sum_leaf_values(tree_batch, split_masks, n_rows)
            continue
        for score, replacement in zip(scores, replacements, strict=True):
            overrides = {
                split: np.packbits(np.full(n_rows, split[1] <= replacement <= split[2]))
                for split in splits
            }
            score += _sum_leaf_values(
                tree_batch, ChainMap(overrides, split_masks), n_rows
            )
    return scores


def _batch_trees(trees: Sequence[Tree]) -> list[Sequence[Tree]]:
    batch_size = max(
        _LEVELS_PER_LOOKUP // max([1, *(len(tree.levels) for tree in trees)]), 1
    )
    return [
        trees[start : start + batch_size] for start in range(0, len(trees), batch_size)
    ]


def _sum_leaf_values(
    trees: Sequence[Tree], split_masks: Mapping[tuple, np.ndarray], rows: int
) -> np.ndarray:
    values, path_masks = np.zeros(1), []
    for tree in trees:
        values = np.add.outer(values, tree.values)
        path_masks = path_masks + tree.turns(split_masks)
    return values.take(_bits_to_indices(path_masks, rows))


def _add_tree_scores(trees: Sequence[Tree], block: Arrays) -> _TrainingBlock:
    rows = _TrainingBlock(*block)
    return (
        rows._replace(score=rows.score + _predict(trees, rows.bins)) if trees else rows
    )


def _run_steps(
    pending_trees: Sequence[Tree], steps: Sequence[Step], block: Arrays
) -> Arrays:
    rows = _add_tree_scores(pending_trees, block)
    return [sums for step in steps for sums in step(rows)]


def _run_on_train_rows(days: int, step: Step, block: Arrays) -> Arrays:
    """Run ``step`` without the block's trailing validation rows. Blocks with no training rows are passed unchanged."""
    end = np.count_nonzero(_TrainingBlock(*block).slot < days) or None
    return step([array[..., :end] for array in block])


def _run_as_float32(step: Step, block: Arrays) -> Arrays:
    """Run a speculative ``step`` and cast to float32, as task results over one buffer are much slower to return."""
    return [sums.astype(np.float32) for sums in step(block)]


def _events_by_day(days: int, block: Arrays) -> Arrays:
    """Count events per day for the training and validation sets."""
    rows = _TrainingBlock(*block)
    return [np.bincount(rows.slot[rows.event > 0], minlength=2 * days).reshape(2, days)]


def _hazards_by_day(days: int, block: Arrays) -> Arrays:
    """Return total event scores and daily sums of relative hazards for the training and validation sets."""
    rows = _TrainingBlock(*block)
    event_idx = np.flatnonzero(rows.event > 0)
    event_scores = np.bincount(
        rows.slot.take(event_idx) // days, rows.score.take(event_idx), 2
    )
    return [
        event_scores,
        np.bincount(rows.slot, np.exp(rows.score), 2 * days).reshape(2, days),
    ]


def _compute_histograms(
    pending_trees: Sequence[Tree],
    partial_tree: _PartialTree,
    leaf_ids: list[int],
    bins_per_feature: list[int],
    baseline_hazard: np.ndarray,
    share: float,
    block: Arrays,
) -> Arrays:
    """Build per-leaf histograms of residuals (observed minus expected events) and expected events over sampled rows.

    The bins of the tree's features are concatenated along the last axis. ``leaf_ids`` must list either all leaves or
    one child of each parent.
    """
    is_train = _TrainingBlock(*block).slot < len(baseline_hazard)
    total_leaves = 2 ** len(partial_tree.tree.levels)
    end = len(is_train) - is_train[::-1].argmax()
    rows = _add_tree_scores(pending_trees, [array[..., :end] for array in block])
    leaf = partial_tree.tree.leaves(rows.bins)
    n_leaves = len(leaf_ids)
    in_sample = is_train[:end] & (
        rows.draw * partial_tree.multiplier < int(share * 2**64)
    )
    if n_leaves < total_leaves:
        in_sample, leaf = (
            in_sample & (np.bincount(leaf_ids, minlength=total_leaves) > 0).take(leaf),
            leaf >> 1,
        )
    # Put the few event rows first so they can be counted without a second full scan.
    event_idx, censored_idx = (
        np.flatnonzero(in_sample & (rows.event == event)) for event in (1, 0)
    )
    sample_idx = np.concatenate([event_idx, censored_idx])
    leaf = leaf.astype(np.min_scalar_type(n_leaves))
    expected_events = baseline_hazard.take(rows.slot.take(sample_idx)) * np.exp(
        rows.score.take(sample_idx)
    )
    histograms = {}
    max_cells = min(len(sample_idx) // _ROWS_PER_CELL, _MAX_CELLS)
    ones = np.ones(max(max_cells, *bins_per_feature))
    for bundle in _bundle_features(
        partial_tree.features.tolist(), bins_per_feature, max_cells // n_leaves
    ):
        cell_idx, n_cells = leaf, n_leaves
        for feature in bundle:
            n_cells *= bins_per_feature[feature]
            cell_idx = (
                cell_idx.astype(np.min_scalar_type(n_cells), copy=False)
                * bins_per_feature[feature]
            )
            cell_idx += rows.bins[feature]
        sample_cells = cell_idx.take(sample_idx).astype(np.intp)
        weight = np.bincount(sample_cells, expected_events, n_cells)
        joint = np.stack(
            [
                np.bincount(sample_cells[: len(event_idx)], minlength=n_cells) - weight,
                weight,
            ],
            dtype=float,
        )
        for feature in bundle:
            joint = joint.reshape(2, n_leaves, bins_per_feature[feature], -1)
            # On axes this short, a dot product with ones is faster than a sum.
            histograms[feature], joint = (
                joint @ ones[: joint.shape[3]],
                ones[: joint.shape[2]] @ joint,
            )
    return [
        np.concatenate(
            [histograms[feature] for feature in partial_tree.features.tolist()], axis=-1
        ).swapaxes(0, 1)
    ]


def _bundle_features(
    features: list[int], bins_per_feature: list[int], max_combinations: int
) -> list[list[int]]:
    """Greedily pack ``features`` into bundles with at most ``max_combinations`` bin combinations, or a single feature.

    The feature with the most bins comes last in each bundle, where it is cheapest to marginalise out.
    """
    bundles, sizes = [], []
    for feature in sorted(features, key=bins_per_feature.__getitem__, reverse=True):
        bundle_idx = next(
            (
                i
                for i, size in enumerate(sizes)
                if size * bins_per_feature[feature] <= max_combinations
            ),
            len(sizes),
        )
        if bundle_idx == len(sizes):
            bundles, sizes = [*bundles, []], [*sizes, 1]
        bundles[bundle_idx].insert(0, feature)
        sizes[bundle_idx] *= bins_per_feature[feature]
    return bundles
