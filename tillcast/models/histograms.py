"""Executor-side routines for tree training and scoring: feature binning, row routing and histogram aggregation.

Nodes use binary heap indexing: the root is 1, and the children of node n are 2n (left) and 2n + 1 (right).
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce

import numpy as np
from pyspark import TaskContext

# Maps each internal node to (feature index, threshold). Values or bins at or below the threshold go left.
Splits = dict[int, tuple[int, float]]
# (splits, tree depth, score contribution of each node at that depth).
TreeStep = tuple[Splits, int, np.ndarray]
# (tree index, splits so far, level to split next, candidate features).
Level = tuple[int, Splits, int, Sequence[int]]
# Maps each feature to the counts and target sums of the sampled rows, as an array of shape (2, nodes, bins).
Histograms = dict[int, np.ndarray]

# Sized so that row indices within a block fit in 16 bits.
BLOCK_ROWS = 1 << 16


def route_rows(
    splits: Splits, level: int, get_column: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Return each row's node offset within ``level``. Rows that have already reached a leaf are routed left."""
    offsets = np.zeros(1, np.min_scalar_type(2**level))
    for start in (2**depth for depth in range(level)):
        masks = {
            node: get_column(feature) > threshold
            for node, (feature, threshold) in splits.items()
            if node // start == 1
        }
        right_masks = [
            mask if node == 1 else mask & (offsets == node - start)
            for node, mask in masks.items()
        ]
        offsets = offsets + offsets + reduce(np.logical_or, right_masks).view(np.uint8)
    return offsets


def add_tree_scores(
    scores: np.ndarray,
    steps: Iterable[TreeStep],
    get_column: Callable[[int], np.ndarray],
) -> np.ndarray:
    """Return ``scores`` plus the output of each tree. Features may have any shape that broadcasts to ``scores``."""
    scores = scores.copy()
    for splits, depth, outputs in steps:
        scores += outputs.take(route_rows(splits, depth, get_column), mode="clip")
    return scores


def _compress_bins(bins: np.ndarray) -> tuple:
    """Encode ``bins`` as sparse ``(mode, non-mode indices, their bins)``, or dense ``(mode, None, bins)`` if smaller."""
    mode_bin = int(np.bincount(bins).argmax())
    indices = np.flatnonzero(bins != mode_bin)
    return (
        (mode_bin, indices.astype(np.uint16), bins[indices])
        if 3 * len(indices) < len(bins)
        else (mode_bin, None, bins)
    )


def to_bins(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Bin each value by the number of ``cuts`` below it. Most demand is zero, so the lowest bin skips the search."""
    bins = np.zeros(len(values), np.min_scalar_type(len(cuts)))
    if len(cuts):
        search_indices = np.flatnonzero(~(values <= cuts[0]))
        bins[search_indices] = cuts.searchsorted(values.take(search_indices))
    return bins


def make_blocks(
    batches: Iterable[Sequence[np.ndarray]], edges: Sequence[np.ndarray]
) -> Iterator[dict]:
    """Bin batches of ``(sort_key, label, *features)`` columns and split them into blocks ordered by ``sort_key``."""
    buffers = [[] for _ in range(len(edges) + 2)]
    for sort_key, label, *features in batches:
        for buffer, values in zip(
            buffers, [sort_key.copy(), label.copy(), *map(to_bins, features, edges)]
        ):
            buffer.append(values)
    if not buffers[0]:
        return
    sort_keys = np.concatenate(buffers.pop(0))
    labels = np.concatenate(buffers.pop(0))
    rows_by_block = np.array_split(
        sort_keys.argsort(), -(-len(sort_keys) // BLOCK_ROWS)
    )
    # Split one column at a time across all blocks, while it is still in the CPU cache.
    full_columns = (np.concatenate(buffers.pop(0)) for _ in edges)
    compressed_columns = [
        [_compress_bins(bins.take(rows)) for rows in rows_by_block]
        for bins in full_columns
    ]
    for rows, *columns in zip(rows_by_block, *compressed_columns):
        block_labels = labels[rows]
        int8_labels = block_labels.clip(-128, 127).astype(np.int8)
        yield {
            "key": int(sort_keys[rows[0]]) % 2**64,
            "labels": (
                int8_labels
                if np.array_equal(int8_labels, block_labels)
                else block_labels
            ),
            "scores": np.zeros(len(rows)),
            "columns": columns,
        }


def _make_column_reader(block: dict) -> Callable[[int], np.ndarray]:
    @cache
    def get_column(feature: int) -> np.ndarray:
        mode_bin, indices, bins = block["columns"][feature]
        if indices is None:
            return bins
        dense_bins = np.full(len(block["labels"]), mode_bin, bins.dtype)
        dense_bins[indices.astype(np.intp)] = bins
        return dense_bins

    return get_column


def advance(block: dict, steps: Sequence[TreeStep]) -> dict:
    """Return a copy of ``block`` with the outputs of the trees in ``steps`` added to its scores."""
    return {
        **block,
        "scores": add_tree_scores(block["scores"], steps, _make_column_reader(block)),
    }


def squared_descent(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return 2 * (labels - scores)


def logistic_descent(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the logistic loss. Labels are -1 or 1, and scores are half the log-odds."""
    return 2 * (labels - np.tanh(scores))


@cache
def _prepare_worker() -> None:
    """Reduce per-task overhead, once per worker, because training runs hundreds of short tasks in sequence.

    Workers run garbage collection after every task, which traverses all loaded modules unless they are frozen. The C
    allocator also returns temporary arrays to the OS after every block, unless it has previously freed a larger one.
    """
    gc.collect()
    gc.freeze()
    np.empty(16 * BLOCK_ROWS, complex)


def _sum_by_slot(
    columns: Sequence[tuple],
    n_bins: int,
    stats: np.ndarray,
    slot_ids: np.ndarray,
    n_slots: int,
) -> np.ndarray:
    """Sum the per-row ``stats`` into an array of shape (columns, bins, slots)."""
    sums = np.zeros((len(columns), n_bins * n_slots), complex)
    slot_totals = np.zeros(n_slots, complex)
    np.add.at(slot_totals, slot_ids.astype(np.intp), stats)
    index_dtype = np.min_scalar_type(n_bins * n_slots)
    for column_sums, (_, indices, bins) in zip(sums, columns):
        bin_offsets = bins.astype(index_dtype) * n_slots
        if indices is None:
            np.add.at(column_sums, (bin_offsets + slot_ids).astype(np.intp), stats)
        else:
            rows = indices.astype(np.intp)
            np.add.at(
                column_sums,
                (bin_offsets + slot_ids.take(rows)).astype(np.intp),
                stats.take(rows),
            )
    sums = sums.reshape(-1, n_bins, n_slots)
    remainder = slot_totals - sums.sum(axis=1)
    sums[np.arange(len(columns)), [mode_bin for mode_bin, _, _ in columns]] += np.where(
        remainder.imag > 0, remainder, 0
    )
    return sums


def sum_by_bin(
    blocks: Iterable[dict],
    steps: Sequence[TreeStep],
    levels: Sequence[Level],
    descent: Callable,
    widths: Sequence[int],
    row_fraction: float,
    seed: int,
) -> Iterator[list[Histograms]]:
    """Aggregate histograms over ``blocks`` for each of ``levels``. ``steps`` are trees not yet included in the scores.

    Row sampling depends only on the seed, tree and block, so it is deterministic across levels and task retries.
    """
    if TaskContext.get():
        _prepare_worker()
    totals = {}
    for block in blocks:
        get_column = _make_column_reader(block)
        labels = block["labels"].astype(float)
        # The imaginary part counts rows, so a single pass over a column yields both sums and counts.
        residuals = (
            descent(labels, add_tree_scores(block["scores"], steps, get_column)) + 1j
        )
        for i, (tree_id, splits, level, features) in enumerate(levels):
            sampled = (
                np.random.default_rng([seed, tree_id, block["key"]]).random(
                    len(labels), np.float32
                )
                < row_fraction
            )
            # Slot 0 is reserved for unsampled rows.
            slot_ids = (route_rows(splits, level, get_column) + 1) * sampled.view(
                np.uint8
            )
            columns = [block["columns"][feature] for feature in features]
            n_bins = max(widths[feature] for feature in features)
            sums = _sum_by_slot(
                columns,
                n_bins,
                residuals if tree_id else labels + 1j,
                slot_ids,
                2**level + 1,
            )
            totals[i] = totals.get(i, 0) + sums
    if totals:
        yield [
            _split_by_feature(totals[i], features, widths)
            for i, (*_, features) in enumerate(levels)
        ]


def _split_by_feature(
    sums: np.ndarray, features: Sequence[int], widths: Sequence[int]
) -> Histograms:
    histograms = np.stack([sums.imag, sums.real], axis=1).transpose(0, 1, 3, 2)
    return {
        feature: histogram[:, 1:, : widths[feature]]
        for feature, histogram in zip(features, histograms)
    }


def merge(one: Sequence[Histograms], other: Sequence[Histograms]) -> list[Histograms]:
    return [
        {feature: sums + right[feature] for feature, sums in left.items()}
        for left, right in zip(one, other)
    ]
