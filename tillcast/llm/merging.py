"""Standard byte-pair encoding (BPE) merges, used for the leaves and boundary windows of the tree in ``byte_bpe``."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

from tillcast.llm.arrays import get_bytes_and_offsets

# Vectorized merging is quadratic in piece length, so longer pieces are merged individually with a heap.
_MAX_MATRIX_WIDTH = 32
_NO_MERGE = 2**31


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode ``piece`` with BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
    size, get_rank = len(piece), ranks.get
    # Linked list by byte offset: the end of the part starting there (0 if none), and the start of the previous part.
    ends = [*range(1, size + 1), 0]
    starts = [*range(-1, size)]
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(piece[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class BatchMerger:
    """Vectorized ``merge_bytes`` for a batch of pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as int32 values.

        Pieces with the same number of parts form the rows of a matrix. Each iteration applies one merge to every row
        that has one, shrinking the matrix by a column, then appends the pieces whose byte length equals the new width.
        """
        data, offsets = get_bytes_and_offsets(pieces)
        lengths = np.diff(offsets)
        byte_values = np.frombuffer(data, np.uint8)
        finished = [np.flatnonzero((lengths < 2) | (lengths > _MAX_MATRIX_WIDTH))]
        fallback_ids = (
            merge_bytes(data[offsets[i] : offsets[i + 1]], self._ranks)
            for i in finished[0]
        )
        packed = [
            pa.array(
                [np.array(ids, np.int32).tobytes() for ids in fallback_ids], pa.binary()
            )
        ]
        active = np.empty(0, np.int64)
        parts = np.empty((0, _MAX_MATRIX_WIDTH), np.int64)
        for width in range(_MAX_MATRIX_WIDTH, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            active = np.append(active, new_indices)
            parts = np.vstack(
                [
                    parts,
                    self._byte_ids[
                        byte_values[offsets[new_indices, None] + np.arange(width)]
                    ],
                ]
            )
            pairs = parts[:, :-1] << 32 | parts[:, 1:]
            ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            merge_pos = ranks.argmin(axis=1, keepdims=True)
            min_ranks = np.take_along_axis(ranks, merge_pos, axis=1)
            done = min_ranks[:, 0] == _NO_MERGE
            finished.append(active[done])
            packed.append(_pack_rows(parts[done]))
            np.put_along_axis(parts, merge_pos, min_ranks, axis=1)
            active = active[~done]
            parts = np.where(
                np.arange(width - 1) <= merge_pos, parts[:, :-1], parts[:, 1:]
            )[~done]
        return pa.concat_arrays([*packed, _pack_rows(parts)]).take(
            np.argsort(np.concatenate([*finished, active]))
        )


def _pack_rows(ids: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(ids.astype(np.int32).tobytes())]
    return pa.Array.from_buffers(pa.binary(4 * ids.shape[1]), len(ids), buffers).cast(
        pa.binary()
    )
