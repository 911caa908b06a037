"""Test the per-task histogram aggregation and feature binning used in tree training."""

import gc

import numpy as np
import pytest

from tillcast.models.histograms import (
    BLOCK_ROWS,
    make_blocks,
    squared_descent,
    sum_by_bin,
    to_bins,
)


@pytest.mark.parametrize("width", [5, 300])
def test_task_aggregates_all_blocks_into_one_histogram(width):
    rng = np.random.default_rng(0)
    size = 2 * BLOCK_ROWS + 9
    dense = rng.integers(width, size=size)
    labels = rng.random(size)
    sparse = np.where(rng.random(size) < 0.1, rng.integers(width, size=size), 2)
    blocks = list(
        make_blocks(
            [[np.arange(size), labels, dense, sparse]], [np.arange(width - 1) + 0.5] * 2
        )
    )
    args = ([], [(1, {1: (0, 1)}, 1, [0, 1])], squared_descent, [width, width], 1.0, 9)
    ((sums,),) = sum_by_bin(blocks, *args)
    assert len(blocks) == 3 and not list(sum_by_bin([], *args))
    for feature, values in enumerate([dense, sparse]):
        for node, mask in enumerate([dense <= 1, dense > 1]):
            expected = [
                np.bincount(values[mask], weights, width)
                for weights in (None, 2 * labels[mask])
            ]
            np.testing.assert_allclose(sums[feature][:, node], expected)


def test_modules_are_excluded_from_gc_only_on_workers(spark):
    def is_numpy_tracked_by_gc(_):
        list(sum_by_bin([], [], [], squared_descent, [], 1.0, 9))
        return any(obj is np for obj in gc.get_objects())

    assert spark.sparkContext.parallelize([0], 1).map(
        is_numpy_tracked_by_gc
    ).collect() == [False]
    assert is_numpy_tracked_by_gc(0)


@pytest.mark.parametrize("cuts", [[], [0.5], [-2.0, 0.0, 3.5], np.arange(400) / 8])
def test_to_bins_matches_searchsorted(cuts):
    cuts = np.array(cuts)
    values = np.array([0, -0.0, 0.5, -2, 3.5, 4, 49, np.inf, -np.inf, np.nan])
    assert to_bins(values, cuts).tolist() == cuts.searchsorted(values).tolist()
