"""Exact top-k dot-product search over a block-max inverted index (Ding and Suel, SIGIR 2011).

Queries are full documents with hundreds of terms each. They are processed in batches so that a block's long posting
lists can be scored with a single matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

from ratebook.llm.batches import concat_aranges

# Round scores because the last digits of a matrix product vary with a query's position in its batch.
_SCORE_DECIMALS = 9
# A posting list that covers at least this fraction of its block is stored as a dense row.
_DENSE_FRACTION = 0.05
_QUERY_BATCH_SIZE = 256


class SparseRows(NamedTuple):
    """Sparse vectors in a CSR-like layout. Row i has `sizes[i]` distinct term ids with positive weights."""

    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select the vectors at the given row indices."""
        entries = np.repeat(
            (np.cumsum(self.sizes) - self.sizes)[rows], self.sizes[rows]
        ) + concat_aranges(self.sizes[rows])
        return SparseRows(self.sizes[rows], self.terms[entries], self.weights[entries])

    def in_parts(self, chunk_size: int) -> list["SparseRows"]:
        """Split the vectors into chunks of at most `chunk_size` rows."""
        return [
            self.take(rows)
            for rows in np.split(
                np.arange(len(self.sizes)),
                range(chunk_size, len(self.sizes), chunk_size),
            )
        ]


class PostingBlock:
    """Posting lists for a block of consecutive vectors."""

    def __init__(self, vectors: SparseRows, vocab_size: int):
        self.size = len(vectors.sizes)
        row_ids = vectors.owners()
        doc_freqs = np.bincount(vectors.terms, minlength=vocab_size)
        is_dense = doc_freqs >= max(_DENSE_FRACTION * self.size, 4)
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense), 0).astype(np.int32)
        self._dense = np.zeros((np.count_nonzero(is_dense) + 1, self.size))
        self._dense[self._dense_rows[vectors.terms], row_ids] = vectors.weights
        self._dense[0] = 0
        order = np.argsort(vectors.terms)
        order = order[~is_dense[vectors.terms[order]]]
        self._starts = np.append(0, np.cumsum(doc_freqs * ~is_dense)).astype(np.int32)
        self._places = row_ids[order].astype(np.int32)
        self._weights = vectors.weights[order]

    def scores(self, queries: SparseRows) -> np.ndarray:
        """Compute the dot product of each query with each vector in the block."""
        query_ids = queries.owners()
        dense_queries = np.zeros((len(queries.sizes), len(self._dense)))
        dense_queries[query_ids, self._dense_rows[queries.terms]] = queries.weights
        lengths = self._starts[queries.terms + 1] - self._starts[queries.terms]
        postings = np.repeat(
            self._starts[queries.terms] - np.cumsum(lengths) + lengths, lengths
        )
        postings += np.arange(len(postings))
        flat_indices = (
            np.repeat(query_ids * self.size, lengths) + self._places[postings]
        )
        scores = dense_queries @ self._dense
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        return (
            scores
            + np.bincount(flat_indices, products, scores.size).reshape(scores.shape)
        ).round(_SCORE_DECIMALS)


class BlockMaxIndex:
    """Inverted index split into `blocks` of consecutive vectors, storing each term's maximum weight per block.

    The maxima give an upper bound on the score of any vector in a block. Each query scores the block with the highest
    bound first, then skips blocks whose bound is below its current k-th best score. Pruning works best when similar
    vectors are adjacent.
    """

    def __init__(self, vectors: SparseRows, vocab_size: int, block_size: int = 512):
        self._block_size = block_size
        chunks = vectors.in_parts(block_size)
        self.blocks = [PostingBlock(chunk, vocab_size) for chunk in chunks]
        self._maxima = np.zeros((len(chunks), vocab_size), np.float32)
        for maxima, chunk in zip(self._maxima, chunks, strict=True):
            np.maximum.at(
                maxima,
                chunk.terms,
                np.nextafter(chunk.weights.astype(np.float32), np.inf),
            )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top `k` vectors.

        Ties are broken by lowest index. A score of 0 means no match.
        """
        results = (
            self._nearest(batch, k) for batch in queries.in_parts(_QUERY_BATCH_SIZE)
        )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        num_queries = len(queries.sizes)
        query_ids = queries.owners()
        bounds = np.stack(
            [
                np.bincount(
                    query_ids, queries.weights * maxima[queries.terms], num_queries
                )
                for maxima in self._maxima
            ]
        )
        rows = np.zeros((num_queries, k), int)
        scores = np.zeros((num_queries, k))
        best_block = bounds.argmax(axis=0)
        for is_first_pass in (True, False):
            for block_id, block in enumerate(self.blocks):
                can_improve = (bounds[block_id] > 0) & (
                    bounds[block_id] >= scores[:, -1] - 10**-_SCORE_DECIMALS
                )
                if len(
                    active := np.flatnonzero(
                        ((best_block == block_id) == is_first_pass) & can_improve
                    )
                ):
                    block_scores = block.scores(queries.take(active))
                    row_offset = block_id * self._block_size
                    rows[active], scores[active] = _merge_top_k(
                        rows[active], scores[active], block_scores, row_offset
                    )
        return rows, scores


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, block_scores: np.ndarray, row_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's scores into each query's running top-k results."""
    num_queries, k = rows.shape
    kth = max(block_scores.shape[1] - k, 0)
    thresholds = np.maximum(
        scores[:, -1], np.partition(block_scores, kth, axis=1)[:, kth]
    )
    hit_queries, hit_rows = np.nonzero(
        (block_scores >= thresholds[:, None]) & (block_scores > 0)
    )
    query_ids = np.append(np.repeat(np.arange(num_queries), k), hit_queries)
    rows = np.append(rows, hit_rows + row_offset)
    scores = np.append(scores, block_scores[hit_queries, hit_rows])
    top_k = np.lexsort((rows, -scores, query_ids))[
        concat_aranges(np.bincount(query_ids)) < k
    ]
    return rows[top_k].reshape(num_queries, k), scores[top_k].reshape(num_queries, k)
