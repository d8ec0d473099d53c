"""Test boosting optimizations. Training makes thousands of passes, so each must be cheap without changing results."""

from __future__ import annotations

import numpy as np
import pytest

from aftercare.models import blocks, trees
from aftercare.settings import BoostingSettings


def test_each_pass_runs_one_job_with_requested_task_count(spark):
    columns = (
        "id AS key",
        "array(double(id % 4)) AS x",
        "1 + id % 5 AS day",
        "int(id % 8 < 3) AS event",
    )
    df = spark.range(400, numPartitions=5).selectExpr(*columns, "false AS held_out")
    sc = spark.sparkContext
    settings = BoostingSettings(patience=3)
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        trees.fit_ensemble(
            df, trees.Binning([[0, 1, 2]], [True]), 5, settings, seed=1, tasks=2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    _repartition_job, *pass_jobs = sorted(tracker.getJobIdsForGroup("boosting"))
    num_trees = 1 + settings.patience
    assert len(pass_jobs) == 1 + num_trees * (settings.max_depth + 1)
    assert {
        tracker.getStageInfo(max(tracker.getJobInfo(job).stageIds)).numTasks
        for job in pass_jobs
    } == {2}


def test_joint_counts_and_sibling_subtraction_match_per_leaf_histograms():
    rng = np.random.default_rng(3)
    num_rows = 2_000
    num_bins = [2, 32, 4, 300, 1, 256, 32, 32, 2]
    bins = np.array([rng.integers(n, size=num_rows) for n in num_bins], np.uint16)
    slot = rng.integers(6, size=num_rows)
    event = rng.integers(2, size=num_rows)
    score = rng.normal(size=num_rows)
    block = [bins, slot, event, np.zeros(num_rows, np.uint64), score]
    baseline = np.array([0.1, 0.2, 0.4])
    levels = [[(1, 9, 31)], [(3, 280, 299), (0, 1, 0)]]

    def compute_histograms(depth, leaf_ids):
        partial_tree = trees._PartialTree(
            trees.Tree(levels[:depth], [0.0] * 2**depth),
            np.arange(len(num_bins)),
            np.uint64(1),
        )
        return trees._compute_histograms(
            [], partial_tree, leaf_ids, num_bins, baseline, 1.0, block
        )[0]

    parents = trees._derive_sibling_histograms(
        compute_histograms(0, [0]), [1], compute_histograms(1, [1])
    )
    children = trees._derive_sibling_histograms(
        parents, [0, 3], compute_histograms(2, [0, 3])
    )
    expected = np.zeros((4, 2, sum(num_bins)))
    offsets = np.cumsum(num_bins) - num_bins
    for row in np.flatnonzero(slot < len(baseline)):
        leaf = 2 if bins[1, row] >= 9 else int(bins[3, row] >= 280)
        expected_events = baseline[slot[row]] * np.exp(score[row])
        expected[leaf, :, offsets + bins[:, row]] += [
            event[row] - expected_events,
            expected_events,
        ]
    assert children == pytest.approx(expected, abs=1e-9)


def test_updates_are_checkpointed_periodically_and_survive_cache_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    with blocks.CachedBlocks(
        spark.range(100, numPartitions=3),
        lambda batch: [batch["id"].to_numpy()],
        tasks=2,
    ) as cached:
        for num_updates in (1, 2, 3):
            cached.update(lambda block: [2 * block[0]])
            assert cached._blocks.unpersist(blocking=True).isCheckpointed() == (
                num_updates == 2
            )
            assert cached.total(lambda block: [np.sum(block)]) == [
                4_950 * 2**num_updates
            ]


@pytest.fixture
def learn(spark, monkeypatch):
    """Provide a function that trains on six random features (two informative) and returns the trees and pass count."""
    features = ", ".join(f"double(pmod(hash(id, {i}), 8))" for i in range(6))
    df = spark.range(3_000, numPartitions=2).selectExpr(
        "id AS key", f"array({features}) AS x"
    )
    event_expr = (
        "int(pmod(hash(key), 40) < 4 + 2 * x[0] + IF(x[5] = 3, 12, 0)) AS event"
    )
    df = df.selectExpr("*", "1 + key % 5 AS day", event_expr, "key % 7 = 0 AS held_out")
    binning = trees.Binning([list(range(7))] * 6, [True] * 5 + [False])
    original_total = blocks.CachedBlocks.total
    passes = []
    monkeypatch.setattr(
        blocks.CachedBlocks,
        "total",
        lambda *args: passes.append(1) or original_total(*args),
    )

    def fit(settings, drafts):
        passes.clear()
        return trees.fit_ensemble(
            df, binning, 5, settings, seed=1, tasks=2, drafts=drafts
        ).trees, len(passes)

    return fit


# At higher learning rates, each tree has more effect on the next tree's splits, invalidating more speculative drafts.
@pytest.mark.parametrize(("rate", "share_of_passes"), [(0.15, 0.6), (1.5, 0.9)])
def test_speculative_drafts_produce_same_trees_in_fewer_passes(
    learn, rate, share_of_passes
):
    settings = BoostingSettings(learning_rate=rate, patience=3)
    (sequential, sequential_passes), (speculative, speculative_passes) = learn(
        settings, drafts=0
    ), learn(settings, drafts=2)
    assert [tree.levels for tree in speculative] == [tree.levels for tree in sequential]
    assert np.array([tree.values for tree in speculative]) == pytest.approx(
        np.array([tree.values for tree in sequential])
    )
    assert speculative_passes < share_of_passes * sequential_passes


@pytest.mark.parametrize("wrong_level", range(4))
def test_draft_tree_is_rebuilt_below_incorrect_split(wrong_level):
    rng, num_rows = np.random.default_rng(5), 4_000
    bins = rng.integers(8, size=(6, num_rows), dtype=np.uint8)
    event = rng.integers(2, size=num_rows)
    block = [
        bins,
        np.zeros(num_rows, int),
        event,
        np.zeros(num_rows, np.uint64),
        np.zeros(num_rows),
    ]
    binning = trees.Binning([list(range(7))] * 6, [True] * 6)
    baseline = np.array([0.5])

    def build_tree(draft):
        queue = trees._TreeBuildQueue(binning, BoostingSettings(), rng)
        queue._saplings.append(trees._PartialTree(draft, np.arange(6), np.uint64(1)))
        for num_passes in range(1, 5):
            if finished := queue.grow(
                trees._run_steps([], queue.counts(1, baseline), block), is_current=True
            ):
                return finished[0], num_passes

    expected_tree, _ = build_tree(trees.Tree())
    levels = [list(splits) for splits in expected_tree.levels]
    levels[wrong_level][-1] = (2, 3, 4)
    rebuilt_tree, num_passes = build_tree(trees.Tree(levels, [9.0] * 16))
    assert rebuilt_tree.levels == expected_tree.levels
    assert rebuilt_tree.values == pytest.approx(expected_tree.values)
    assert num_passes == 4 - wrong_level


def test_predict_evaluates_shared_splits_once_and_matches_tree_traversal(monkeypatch):
    rng = np.random.default_rng(7)
    splits = [[0, 3, 7], [1, 2, 2], [2, 5, 7], [0, 1, 0]]
    bins = rng.integers(8, size=(3, 101), dtype=np.uint8)
    ensemble = []
    for _ in range(5):
        levels = [
            [splits[index] for index in rng.integers(4, size=2**depth)]
            for depth in range(4)
        ]
        ensemble.append(trees.Tree(levels, rng.normal(size=16).tolist()))

    def predict_row(tree, row):
        node = 0
        for level in tree.levels:
            feature, min_bin, max_bin = level[node]
            node = 2 * node + (min_bin <= row[feature] <= max_bin)
        return tree.values[node]

    original_packbits = np.packbits
    packbits_calls = []
    monkeypatch.setattr(
        np, "packbits", lambda mask: packbits_calls.append(1) or original_packbits(mask)
    )
    assert trees._predict(ensemble, bins) == pytest.approx(
        [sum(predict_row(tree, row) for tree in ensemble) for row in bins.T]
    )
    assert len(packbits_calls) == len(splits)


@pytest.mark.parametrize("depth", [1, 4, 9])
def test_predict_uses_one_comparison_per_split_at_any_depth(depth):
    comparison_flags = []

    class ComparisonCountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            comparison_flags.append(
                ufunc in (np.equal, np.greater_equal, np.less_equal)
            )
            return getattr(ufunc, method)(*map(np.asarray, inputs), **kwargs)

    rng = np.random.default_rng(9)
    splits = [(0, 3, 7), (1, 2, 2), (2, 5, 7)]
    bins = rng.integers(8, size=(3, 101), dtype=np.uint8)
    ensemble = [
        trees.Tree([[split] * 2**level for level in range(depth)], rng.random(2**depth))
        for split in splits
    ]
    right_masks = [
        (bins[feature] >= min_bin) & (bins[feature] <= max_bin)
        for feature, min_bin, max_bin in splits
    ]
    expected = sum(
        np.where(mask, tree.values[-1], tree.values[0])
        for mask, tree in zip(right_masks, ensemble, strict=True)
    )
    assert trees._predict(
        ensemble, bins.view(ComparisonCountingArray)
    ) == pytest.approx(expected)
    assert sum(comparison_flags) == len(splits)


def test_long_horizon_pass_returns_only_one_per_day_table(spark, monkeypatch):
    columns = (
        "id AS key",
        "array(double(id % 4)) AS x",
        "1 + id % 365 AS day",
        "int(id % 8 < 3) AS event",
    )
    df = spark.range(400).selectExpr(*columns, "id % 8 = 7 AS held_out")
    original_total = blocks.CachedBlocks.total
    results = []
    monkeypatch.setattr(
        blocks.CachedBlocks,
        "total",
        lambda *args: results.append(original_total(*args)) or results[-1],
    )
    trees.fit_ensemble(
        df,
        trees.Binning([[0, 1, 2]], [True]),
        365,
        BoostingSettings(patience=2),
        seed=1,
        tasks=2,
        drafts=2,
    )
    table_bytes = np.zeros((2, 366)).nbytes
    assert (
        table_bytes
        < max(sum(sums.nbytes for sums in result) for result in results[1:])
        < 2 * table_bytes
    )
