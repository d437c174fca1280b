"""Exact top-k BM25 search within one shard, using Block-Max MaxScore (Chakrabarti, Chaudhuri and Ganti, ICDE 2011).

Documents are processed in windows so that each step is vectorized. Before each window, the posting lists are split by
their score upper bounds: the lowest-scoring lists, which together cannot exceed the k-th best score, are non-essential.
Candidates come only from the essential lists. The block maxima of the non-essential lists then prune most candidates,
and only blocks with a remaining candidate are decompressed.
"""

from dataclasses import dataclass

import numpy as np

from ratebook.llm.postings import PostingLists

_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH_FACTOR = 6
_IMPACT_SCALE = 1_000_000


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores do not depend on summation order. `k1` is in tenths, `b` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def length_factors(
        self, lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, in percent, for a corpus of the given size."""
        scaled = lengths.astype(object) * (self.b_percent * documents) // total_terms
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(
        self, frequencies: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of a unit-weight term to each document, in millionths."""
        return (
            1000
            * _IMPACT_SCALE
            * frequencies
            // (1000 * frequencies + self.k1_tenths * length_factors)
        )

    def block_maxima(
        self, headers: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return an upper bound on the impacts in each block, allowing for rounding of the length factor."""
        base_factor = 99 - self.b_percent
        factor_per_hit = np.minimum(base_factor, base_factor / headers["top_frequency"])
        factor_per_hit = factor_per_hit + headers["words_per_hit"] * (
            self.b_percent * documents / total_terms
        )
        return (
            1000
            * _IMPACT_SCALE
            / (1000 + self.k1_tenths * np.maximum(factor_per_hit, 0))
        ).astype(np.int64) + 1


class ShardSearcher:
    """Runs top-k queries against the posting lists of one shard.

    `lengths` is indexed by document ordinal within the shard; `documents` and `total_terms` are corpus-wide counts.
    """

    def __init__(
        self,
        posting_lists: PostingLists,
        lengths: np.ndarray,
        scoring: Bm25,
        documents: int,
        total_terms: int,
    ):
        self._lists = posting_lists
        self._scoring = scoring
        self._factors = scoring.length_factors(lengths, documents, total_terms)
        # The last entry is a sentinel for "no block".
        self._block_maxima = np.append(
            scoring.block_maxima(posting_lists.headers, documents, total_terms), 0
        )
        self._list_maxima = np.maximum.reduceat(
            self._block_maxima, posting_lists.first_blocks
        )

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ordinals and scores of the top `k` documents scoring above 0. Ties go to the lower ordinal."""
        list_weights = np.zeros(len(self._list_maxima), np.int64)
        list_weights[list_ids] = weights
        list_ids = list_ids[np.argsort(weights * self._list_maxima[list_ids])]
        cumulative_bounds = np.cumsum(
            list_weights[list_ids] * self._list_maxima[list_ids]
        )
        ordinals = scores = np.empty(0, np.int64)
        start, end, threshold = 0, _INITIAL_WINDOW_SIZE, 0
        while start < len(self._factors) and threshold < cumulative_bounds[-1]:
            non_essential, essential = np.split(
                list_ids, [np.searchsorted(cumulative_bounds, threshold, "right")]
            )
            candidates = self._candidates(
                essential, list_weights, start, min(end, len(self._factors))
            )
            new_ordinals, new_scores = self._completed(
                *candidates, non_essential[::-1], list_weights, threshold
            )
            ordinals = np.append(ordinals, new_ordinals)
            scores = np.append(scores, new_scores)
            top_k = np.argsort(-scores, kind="stable")[:k]
            ordinals, scores = ordinals[top_k], scores[top_k]
            start = end
            end = end * _WINDOW_GROWTH_FACTOR
            threshold = scores[-1] if len(top_k) == k else 0
        return ordinals, scores

    def _candidates(
        self, essential: np.ndarray, list_weights: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ordinals in the window that occur in the essential lists, with their partial scores."""
        list_ids, ordinals, impacts = self._impacts(
            self._lists.blocks_between(essential, start, end - 1)
        )
        in_window = (ordinals >= start) & (ordinals < end)
        scores = np.zeros(end - start, np.int64)
        np.add.at(
            scores,
            ordinals[in_window] - start,
            (list_weights[list_ids] * impacts)[in_window],
        )
        return np.flatnonzero(scores) + start, scores[scores > 0]

    def _completed(
        self,
        ordinals: np.ndarray,
        scores: np.ndarray,
        list_ids: np.ndarray,
        list_weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates above the threshold, replacing each list's block maximum with its exact impact."""
        scores = scores + sum(
            list_weights[list_id]
            * self._block_maxima[self._lists.block_at(list_id, ordinals)]
            for list_id in list_ids
        )
        for list_id in list_ids:
            ordinals, scores = ordinals[scores > threshold], scores[scores > threshold]
            if not len(ordinals):
                break
            blocks = self._lists.block_at(list_id, ordinals)
            scores -= list_weights[list_id] * self._block_maxima[blocks]
            _, posting_ordinals, impacts = self._impacts(np.unique(blocks[blocks >= 0]))
            _, candidate_idx, posting_idx = np.intersect1d(
                ordinals, posting_ordinals, assume_unique=True, return_indices=True
            )
            scores[candidate_idx] += list_weights[list_id] * impacts[posting_idx]
        return ordinals[scores > threshold], scores[scores > threshold]

    def _impacts(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        list_ids, ordinals, frequencies = self._lists.decompress(blocks)
        return (
            list_ids,
            ordinals,
            self._scoring.impacts(frequencies, self._factors[ordinals]),
        )
