"""Batched construction and search of the Vamana graph (Subramanya et al., 2019) for one index shard.

A graph is an adjacency array with one row of out-neighbours per point, padded with ``NONE``.
"""

import numpy as np

NONE = -1

_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
# Use one entry point per this many points. Searches start from the best ones, which keeps distant clusters reachable.
_POINTS_PER_ENTRY = 16


def entry_points(num_points: int, width: int) -> np.ndarray:
    """Return the entry points for a search over the first ``num_points`` points, which must be in random order."""
    return np.arange(min(num_points, max(width, num_points // _POINTS_PER_ENTRY)))


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the top ``width`` visited points by inner product for each query, once all of them are expanded."""
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_ids] = visited[:, NONE] = True
    scores = queries @ points[entry_ids].T
    top_k = np.argsort(-scores, axis=1)[:, :width]
    beam = entry_ids[top_k]
    scores = np.take_along_axis(scores, top_k, axis=1)
    unexpanded = np.ones(beam.shape, bool)
    while (active := np.flatnonzero(unexpanded.any(axis=1))).size:
        candidates = [beam[active]]
        candidate_scores = [scores[active]]
        for _ in range(_EXPANSIONS_PER_STEP):
            # The beam is sorted, so argmax picks the best unexpanded point. If there is none, it picks a point whose
            # neighbours have all been visited.
            beam_idx = unexpanded[active].argmax(axis=1)
            unexpanded[active, beam_idx] = False
            neighbours = graph[beam[active, beam_idx]]
            unvisited = np.nonzero(~visited[active[:, None], neighbours])
            query_idx = active[unvisited[0]]
            point_idx = neighbours[unvisited]
            visited[query_idx, point_idx] = True
            products = np.full(neighbours.shape, -np.inf, scores.dtype)
            products[unvisited] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx, axis=0),
                points.take(point_idx, axis=0),
            )
            candidates.append(neighbours)
            candidate_scores.append(products)
        candidates = np.hstack(candidates)
        candidate_scores = np.hstack(candidate_scores)
        pending = np.ones(candidates.shape, bool)
        pending[:, : beam.shape[1]] = unexpanded[active]
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-candidate_scores, axis=1)[:, : beam.shape[1]],
        )
        beam[active], scores[active], unexpanded[active] = (
            candidates[top_k],
            candidate_scores[top_k],
            pending[top_k],
        )
    return beam


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse out-neighbours from each source's candidates. Points must be unit vectors.

    Candidates are considered nearest first, and one is skipped if a selected neighbour is ``alpha`` times closer to it
    than the source is. A first pass with factor 1 ensures an edge in every direction, and a relaxed second pass fills
    the remaining slots.
    """
    distances = 2 - 2 * np.einsum("scd,sd->sc", points[candidates], points[sources])
    order = np.argsort(
        np.where(candidates == NONE, np.inf, distances), axis=1, kind="stable"
    )
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points[candidates]
    pairwise_distances = 2 - 2 * vectors @ np.ascontiguousarray(
        vectors.transpose(0, 2, 1)
    )
    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(sources), degree)
    for factor in 1.0, alpha:
        occludes = factor**2 * pairwise_distances <= distances[:, None, :]
        eligible = (candidates != NONE) & ~selected
        for i in range(candidates.shape[1]):
            accepted = eligible[:, i] & (free_slots > 0)
            selected[:, i] |= accepted
            free_slots -= accepted
            eligible &= ~(occludes[:, i] & selected[:, i, None])
    return _compact_and_resize(np.where(selected, candidates, NONE), degree)


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build a graph with out-degree at most ``degree``. ``points`` must be unit vectors in random order.

    Points are inserted in growing batches. A greedy search of the current graph finds candidates, pruning selects the
    neighbours, and reverse edges are added. Each point also has an edge to the next, so that all points are reachable.
    """
    num_points, prune_degree = len(points), degree - 1
    graph = np.full((num_points, prune_degree + prune_degree // 2), NONE, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        batch = np.arange(
            num_inserted,
            min(num_points, num_inserted + min(_BATCH_SIZE, num_inserted // 4 + 1)),
        )
        candidates = beam_search(
            points[:num_inserted],
            graph,
            points[batch],
            entry_points(num_inserted, width),
            width,
        )
        graph[batch, :prune_degree] = robust_prune(
            points, batch, candidates, prune_degree, alpha
        )
        targets, incoming = _reverse_edges(batch, graph[batch])
        merged = np.hstack([graph[targets], incoming])
        graph[targets] = _prune_overflow(
            points, targets, merged, graph.shape[1], prune_degree, alpha
        )
        num_inserted += len(batch)
    graph = _prune_overflow(
        points, np.arange(num_points), graph, prune_degree, prune_degree, alpha
    )
    successors = np.roll(np.arange(num_points, dtype=np.int32), -1)[:, None]
    return np.hstack([np.where(graph == successors, NONE, graph), successors])


def _compact_and_resize(adjacency: np.ndarray, num_columns: int) -> np.ndarray:
    """Move each row's neighbours to the front, then truncate or pad to ``num_columns``."""
    resized = np.full((len(adjacency), num_columns), NONE, np.int32)
    resized[:, : adjacency.shape[1]] = -np.sort(-adjacency, axis=1)[:, :num_columns]
    return resized


def _reverse_edges(
    sources: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge targets in ``adjacency`` and a row of incoming sources for each."""
    row, column = np.nonzero(adjacency != NONE)
    order = np.argsort(adjacency[row, column], kind="stable")
    targets, starts, counts = np.unique(
        adjacency[row, column][order], return_index=True, return_counts=True
    )
    target_idx = np.repeat(np.arange(len(targets)), counts)
    incoming = np.full((len(targets), counts.max()), NONE, np.int32)
    incoming[target_idx, np.arange(len(order)) - starts[target_idx]] = sources[
        row[order]
    ]
    return targets, incoming


def _prune_overflow(
    points: np.ndarray,
    sources: np.ndarray,
    adjacency: np.ndarray,
    num_columns: int,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Resize ``adjacency`` to ``num_columns``, pruning rows that do not fit down to ``degree`` neighbours."""
    sizes = np.count_nonzero(adjacency != NONE, axis=1)
    resized = _compact_and_resize(adjacency, num_columns)
    overflow_rows = np.flatnonzero(sizes > num_columns)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        pruned = robust_prune(
            points,
            sources[batch],
            _compact_and_resize(adjacency[batch], sizes[batch].max()),
            degree,
            alpha,
        )
        resized[batch] = _compact_and_resize(pruned, num_columns)
    return resized
