"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

The indexed vectors are split into blocks, and the index stores each term's maximum weight per block
(Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). This gives an upper
bound on the score of any vector in a block. A query scans blocks in descending order of that bound
and terminates early once the next bound is below its kth score.
"""

from dataclasses import dataclass

import numpy as np

from pollhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    chunk_by_weight,
    concat_ranges,
)

BLOCK_VECTORS = 128

_CELLS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseVectors:
    """CSR vectors: vector `i` spans `bounds[i]:bounds[i + 1]` of `terms` and positive `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray | slice) -> "SparseVectors":
        lengths = self.lengths()[rows]
        indices = concat_ranges(self.bounds[:-1][rows], lengths)
        return SparseVectors(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )


class BlockMaxIndex:
    """Block-max inverted index. Score bounds are tightest when similar vectors are adjacent."""

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_vectors: int = BLOCK_VECTORS
    ):
        self._block_vectors = block_vectors
        self._n_blocks = -(-len(vectors) // block_vectors)
        blocks, positions = np.divmod(parent_indices(vectors.lengths()), block_vectors)
        # Group postings into one run per (term, block) pair.
        run_ids = vectors.terms * self._n_blocks + blocks
        order = np.argsort(run_ids, kind="stable")
        self._places = positions[order].astype(np.int16)
        self._weights = vectors.weights[order]
        run_lengths = np.bincount(run_ids, minlength=n_terms * self._n_blocks)
        self._run_bounds = lengths_to_offsets(run_lengths).astype(np.int32)
        self._block_max = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._block_max, (vectors.terms, blocks), vectors.weights)
        self.blocks_read = 0

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` inner products and the corresponding vector indices.

        Ties go to the lower index. If fewer than `k` vectors share a term with the query, the
        result is padded with score 0 and index -1.
        """
        scores = np.zeros((len(queries), k))
        indices = np.full((len(queries), k), -1)
        nonempty_rows = np.flatnonzero(queries.lengths())
        cell_counts = queries.lengths()[nonempty_rows] * max(
            self._n_blocks, self._block_vectors
        )
        for chunk in chunk_by_weight(cell_counts, _CELLS_PER_BATCH):
            rows = nonempty_rows[chunk]
            scores[rows], indices[rows] = self._search(queries.take(rows), k)
        return scores, indices

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros((len(queries), k))
        indices = np.full((len(queries), k), -1)
        term_bounds = self._block_max[queries.terms] * queries.weights[:, None]
        upper_bounds = np.add.reduceat(term_bounds, queries.bounds[:-1])
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            bound = upper_bounds[active, blocks[active]]
            active = active[
                (bound > 0) & (bound + _ROUNDING_TOLERANCE >= scores[active, -1])
            ]
            if not len(active):
                break
            self.blocks_read += len(active)
            vector_indices = blocks[active, None] * self._block_vectors + np.arange(
                self._block_vectors
            )
            candidate_scores = np.hstack(
                [scores[active], self._score(queries.take(active), blocks[active])]
            )
            candidate_indices = np.hstack([indices[active], vector_indices])
            top_k = np.lexsort([candidate_indices, -candidate_scores])[:, :k]
            scores[active] = np.take_along_axis(candidate_scores, top_k, 1)
            indices[active] = np.take_along_axis(candidate_indices, top_k, 1)
        return scores, indices

    def _score(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's inner product with every vector in its block."""
        query_indices = parent_indices(queries.lengths())
        run_ids = queries.terms * self._n_blocks + blocks[query_indices]
        lengths = self._run_bounds[run_ids + 1] - self._run_bounds[run_ids]
        postings = concat_ranges(self._run_bounds[run_ids], lengths)
        flat_indices = (
            np.repeat(query_indices * self._block_vectors, lengths)
            + self._places[postings]
        )
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        sums = np.bincount(flat_indices, products, len(queries) * self._block_vectors)
        return sums.reshape(len(queries), -1)
