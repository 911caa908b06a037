"""Longest common subsequence in linear space (Hirschberg, 1975) with bit-parallel rows (Crochemore et al., 2001).

A row of the dynamic programming (DP) table increases by at most 1 per column. It is stored as a bit vector in which
bit ``j`` is set if there is no increase at column ``j``, so computing the next row takes a few big-integer operations.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

import numpy as np

# To bound memory, longer sequences are split in half and their DP rows are computed in strips of this width.
_STRIP_WIDTH = 4096


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int], strip_width: int = _STRIP_WIDTH
) -> list[int]:
    """Return the ascending indices in ``left`` of one longest common subsequence (LCS) with ``right``."""
    shared = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in shared]
    left, right = [left[i] for i in indices], [
        value for value in right if value in shared
    ]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = len(left) - suffix_len
    middle = _hirschberg_lcs(
        left[prefix_len:end], right[prefix_len : len(right) - suffix_len], strip_width
    )
    return (
        indices[:prefix_len] + [indices[prefix_len + i] for i in middle] + indices[end:]
    )


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _hirschberg_lcs(left: list[int], right: list[int], strip_width: int) -> list[int]:
    if not left or not right:
        return []
    if max(len(left), len(right)) <= strip_width:
        return _backtrack_lcs(left, right)
    mid = (len(left) + 1) // 2
    fwd = _lcs_lengths(left[:mid], right, strip_width)
    bwd = _lcs_lengths(left[mid:][::-1], right[::-1], strip_width)
    split = int(np.argmax(fwd + bwd[::-1]))
    first_half = longest_common_subsequence(left[:mid], right[:split], strip_width)
    return first_half + [
        mid + i
        for i in longest_common_subsequence(left[mid:], right[split:], strip_width)
    ]


def _rows(left: list[int], right: list[int], carries: bytearray) -> Iterator[int]:
    """Yield the DP row for each element of ``left``, updating the previous strip's ``carries`` for the next strip."""
    match_masks: dict[int, int] = defaultdict(int)
    for column, value in enumerate(right):
        match_masks[value] |= 1 << column
    row = full_mask = (1 << len(right)) - 1
    for i, value in enumerate(left):
        matched = row & match_masks.get(value, 0)
        total = row + matched + carries[i]
        row, carries[i] = (total & full_mask) | (row ^ matched), total >> len(right)
        yield row


def _backtrack_lcs(left: list[int], right: list[int]) -> list[int]:
    """Backtrack through the full DP table, selecting each index whose row has a longer LCS than the previous row."""
    deltas = [0, *(~row for row in _rows(left, right, bytearray(len(left))))]
    indices, width = [], len(right)
    for i in reversed(range(len(left))):
        previous, current = (row & ((1 << width) - 1) for row in deltas[i : i + 2])
        if current.bit_count() > previous.bit_count():
            indices.append(i)
            width = current.bit_length() - 1
    return indices[::-1]


def _lcs_lengths(left: list[int], right: list[int], strip_width: int) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    deltas = np.zeros(len(right) + 1, bool)
    carries = bytearray(len(left))
    for start in range(0, len(right) if left else 0, strip_width):
        columns = right[start : start + strip_width]
        (last_row,) = deque(_rows(left, columns, carries), maxlen=1)
        deltas[start + 1 : start + strip_width + 1] = [
            not last_row >> column & 1 for column in range(len(columns))
        ]
    return np.cumsum(deltas)
