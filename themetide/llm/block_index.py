"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

Indexed vectors are grouped into blocks, and each term's postings record their maximum weight per block. These maxima
give an upper bound on a query's similarity to any vector in a block. A query scans blocks in descending order of upper
bound and terminates at the first block that cannot improve its current top-k.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from themetide.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

# Similarities are quantised to this step before ranking so that floating-point error cannot break ties.
_STEP = 1e-9
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class SparseVectors:
    """A batch of sparse vectors, each stored as distinct term ids with positive weights."""

    terms: RaggedArray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    def take(self, rows: np.ndarray) -> Self:
        return SparseVectors(
            self.terms.take(rows), self.terms.holding(self.weights).take(rows).values
        )

    def normalised(self) -> Self:
        norms = np.sqrt(self.terms.holding(self.weights**2).reduce())
        return SparseVectors(self.terms, self.weights / norms[self.terms.owners()])


class BlockMaxIndex:
    """An index of non-empty unit vectors. Stores two numbers per (term, block) pair and two per posting."""

    def __init__(self, vectors: SparseVectors, n_terms: int, block_size: int = 128):
        self._n_terms = n_terms
        self._block_size = block_size
        self._n_blocks = -(-len(vectors) // block_size)
        # Cluster vectors by their highest-weighted term to keep that term's maximum low in the other blocks.
        top_postings = np.lexsort((-vectors.weights, vectors.terms.owners()))[
            vectors.terms.bounds[:-1]
        ]
        self._row_in_slot = np.lexsort(
            (-vectors.weights[top_postings], vectors.terms.values[top_postings])
        )
        sorted_vectors = vectors.take(self._row_in_slot)

        block, lane = np.divmod(sorted_vectors.terms.owners(), block_size)
        cells = sorted_vectors.terms.values * self._n_blocks + block
        order = np.argsort(cells, kind="stable")
        self._lanes = lane[order].astype(np.int32)
        self._weights = sorted_vectors.weights[order]
        self._cell_starts = sizes_to_offsets(
            np.bincount(cells, minlength=n_terms * self._n_blocks)
        )
        self._block_max = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._block_max.ravel(), cells, sorted_vectors.weights)

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the exact similarity between each query and every vector in its assigned block."""
        query_ids = queries.terms.owners()
        cells = queries.terms.values * self._n_blocks + blocks[query_ids]
        starts = self._cell_starts[cells]
        sizes = self._cell_starts[cells + 1] - starts
        postings = concat_ranges(starts, sizes)
        score_indices = (
            np.repeat(query_ids, sizes) * self._block_size + self._lanes[postings]
        )
        products = np.repeat(queries.weights, sizes) * self._weights[postings]
        return np.bincount(
            score_indices, products, len(queries) * self._block_size
        ).reshape(len(queries), -1)

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        dense = np.zeros((len(queries), self._n_terms))
        dense[queries.terms.owners(), queries.terms.values] = queries.weights
        upper_bounds = dense @ self._block_max

        # Pack similarity and slot into one integer sort key: higher similarity ranks first, then the earlier slot.
        n_slots = self._n_blocks * self._block_size
        top_k = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, blocks[active]]
            active = active[
                (upper_bound > 0)
                & (upper_bound / _STEP + 1 >= top_k[active, -1] // n_slots)
            ]
            if not len(active):
                break
            scores = np.rint(
                self._score_blocks(queries.take(active), blocks[active]) / _STEP
            ).astype(np.int64)
            slots = blocks[active, None] * self._block_size + np.arange(
                self._block_size
            )
            ranked = np.sort(
                np.hstack([top_k[active], scores * n_slots + n_slots - 1 - slots]),
                axis=1,
            )
            top_k[active] = ranked[:, ::-1][:, :k]
        scores, reversed_slots = np.divmod(top_k, n_slots)
        return (
            np.where(
                scores > 0,
                self._row_in_slot.take(n_slots - 1 - reversed_slots, mode="clip"),
                -1,
            ),
            scores * _STEP,
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the ``k`` nearest neighbours of each unit-length query.

        Results are padded with row -1 and similarity 0 if fewer than ``k`` vectors share a term with the query.
        """
        rows = np.full((len(queries), k), -1)
        cosines = np.zeros((len(queries), k))
        query_ids = np.flatnonzero(queries.terms.sizes() > 0) if self._n_blocks else []
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
            rows[batch_ids], cosines[batch_ids] = self._search(
                queries.take(batch_ids), k
            )
        return rows, cosines
