"""Exact top-k inner product search over sparse, non-negative vectors with a block-max index (Ding and Suel, 2011)."""

import numpy as np

from tillcast.llm.arrays import ranges


class BlockMaxIndex:
    """An inverted index whose posting lists are split at shared row boundaries into runs, each with its maximum weight.

    The maxima give an upper bound on the score of any row in a block. Blocks are scored in descending order of that
    bound, and the search terminates when no remaining block can reach the k-th best score.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_rows: int = 64,
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        self._block_count = int(rows.max(initial=0)) // block_rows + 1
        run_keys = (
            terms[order].astype(np.int64) * self._block_count + self._rows // block_rows
        )
        runs, starts = np.unique(run_keys, return_index=True)
        self._run_bounds = np.append(starts, len(order))
        self._run_block = runs % self._block_count
        self._run_max = np.maximum.reduceat(self._weights, starts)
        self._term_bounds = np.searchsorted(
            runs // self._block_count, np.arange(term_count + 1)
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows sharing a term with the query, and their scores. Ties go to the lower row index."""
        runs, term_indices = ranges(
            self._term_bounds[terms], self._term_bounds[terms + 1]
        )
        query_weights = weights[term_indices]
        blocks = self._run_block[runs]
        # Bounds and scores sum their terms in the same order, so rounding cannot make a score exceed its bound.
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_max[runs], self._block_count
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            in_batch = np.zeros(self._block_count, bool)
            in_batch[pending[:batch_size]] = True
            batch_rows, batch_scores = self._score(
                runs[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_rows = np.append(top_rows, batch_rows)
            scores = np.append(scores, batch_scores)
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[order]
            scores = scores[order]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_rows, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, run_indices = ranges(
            self._run_bounds[runs], self._run_bounds[runs + 1]
        )
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, query_weights[run_indices] * self._weights[postings]
        )
