"""Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into m parts and assign each a threshold of at least -1. If the thresholds sum to d - m + 1, two
fingerprints within Hamming distance d are within the threshold on at least one part. This holds for any such
allocation, so each fingerprint uses the thresholds that yield the fewest candidates: a part with a very frequent
value is skipped (-1), and the other parts are probed with larger thresholds to compensate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import to_star_edges
from ratebook.llm.corpus import sample_at_most
from ratebook.operators.keyed import lookup_join
from ratebook.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_MAX_HISTOGRAM_BITS = 11
_CORRELATION_SAMPLE_SIZE = 10_000
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
_SLICE_ROWS = 1_000


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1_000
) -> DataFrame:
    """Return edges with the same connected components as all distinct `fingerprint` pairs within `max_distance`.

    Every such pair is found and verified, but each task emits only enough edges to preserve connectivity, so the
    edge count is linear in the size of a dense cluster. Oversized buckets are split into blocks of about
    `block_size`. The input is scanned several times. Counts and estimates affect only performance, never the result.
    """
    total = fingerprints.count()
    sample = sample_at_most(
        fingerprints, "fingerprint", _CORRELATION_SAMPLE_SIZE, total
    ).toArrow()["fingerprint"]
    parts = partition_bits_by_correlation(
        sample.to_numpy(), cheapest_part_count(total, max_distance)
    )
    estimator = CandidateEstimator(fingerprints, parts, max_distance)
    probes = fingerprints.mapInArrow(
        partial(_generate_probes, estimator), "part int, value long, fingerprint long"
    )
    # Match each pair only from the side of the smaller fingerprint.
    has_match = f"exists(members, other -> bit_count(other ^ fingerprint) <= {max_distance} AND fingerprint < other)"
    return (
        lookup_join(
            probes,
            _buckets(fingerprints, parts, block_size),
            ["part", "value"],
            "inner",
        )
        .filter(has_match)
        .select("fingerprint", "members")
        .mapInArrow(
            partial(_verify_candidates, max_distance), "node long, neighbour long"
        )
    )


def cheapest_part_count(total: int, max_distance: int) -> int:
    """Return the part count that minimises cost for random fingerprints. Larger inputs favour fewer, wider parts."""

    def estimate_cost(num_parts: int) -> float:
        width, (base, remainder) = _FINGERPRINT_BITS // num_parts, divmod(
            max_distance + 1, num_parts
        )
        probes = remainder * _hamming_ball_size(width, base) + (
            num_parts - remainder
        ) * _hamming_ball_size(width, base - 1)
        return probes * (_PROBE_COST + total / 2 ** (_FINGERPRINT_BITS / num_parts))

    return min(
        range(1, min(max_distance + 1, _FINGERPRINT_BITS) + 1), key=estimate_cost
    )


def partition_bits_by_correlation(
    sample: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Partition the bit positions greedily, extending each part with the bit most correlated with its current bits.

    This confines skew to a few parts, which the affected fingerprints can then skip.
    """
    bits = (sample[:, None] >> np.arange(_FINGERPRINT_BITS) & 1).astype(float)
    bits -= bits.sum(axis=0) / max(len(bits), 1)
    bits /= np.maximum(np.linalg.norm(bits, axis=0), 1e-9)
    correlation = np.abs(bits.T @ bits) * (1 - np.eye(_FINGERPRINT_BITS))
    unassigned = list(range(_FINGERPRINT_BITS))
    parts = []
    for remaining in range(num_parts, 0, -1):
        width = len(unassigned) // remaining
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that miss no match, by part and fingerprint, using dynamic programming.

    `costs[part, fingerprint, allocation]` is the cost of the threshold `allocation - 1`. The allocations of all
    parts must sum to the largest possible allocation, which is the maximum distance plus 1.
    """
    _, num_fingerprints, levels = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = np.full((num_fingerprints, levels, levels), np.inf)
        for allocation in range(levels):
            options[:, allocation:, allocation] = (
                min_costs[:, : levels - allocation] + part_costs[:, [allocation]]
            )
        min_costs = options.min(axis=2)
        backpointers.append(options.argmin(axis=2))
    remaining = np.full(num_fingerprints, levels - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.insert(0, backpointer[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocations[0]
    return np.array([remaining, *allocations]) - 1


class CandidateEstimator:
    """Estimates the number of candidates within each threshold of each part of a fingerprint.

    Parts are split into subparts of at most 11 bits. Each subpart has an exact, fixed-size histogram over all
    fingerprints, and the subparts of a part are assumed to be independent.
    """

    def __init__(
        self, fingerprints: DataFrame, parts: list[np.ndarray], max_distance: int
    ):
        self.parts = parts
        self._distances = range(max_distance + 1)
        self._pieces = [
            (part_id, subpart)
            for part_id, part in enumerate(parts)
            for subpart in np.array_split(part, -(-len(part) // _MAX_HISTOGRAM_BITS))
        ]
        masked = _explode_masked_parts(
            fingerprints, [subpart for _, subpart in self._pieces]
        )
        subpart_ids, values, counts = map(
            np.array, masked.groupBy("part", "value").count().toArrow().columns
        )
        self._total = counts[subpart_ids == 0].sum()
        self._shares_by_distance = []
        for subpart_id, (_, subpart) in enumerate(self._pieces):
            in_subpart, bins = subpart_ids == subpart_id, np.arange(2 ** len(subpart))
            histogram = np.bincount(
                _extract_bits(values[in_subpart], subpart),
                counts[in_subpart] / self._total,
                len(bins),
            )
            flip_masks = (
                _generate_flip_masks(np.arange(len(subpart)), distance)
                for distance in self._distances
            )
            self._shares_by_distance.append(
                np.array(
                    [histogram[bins ^ masks[:, None]].sum(0) for masks in flip_masks]
                ).T
            )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the estimated probe and verification cost, indexed by part, fingerprint and threshold plus 1."""
        candidates = np.zeros(
            (len(self.parts), len(fingerprints), len(self._distances))
        )
        candidates[:, :, 0] = self._total
        for (part, subpart), table in zip(
            self._pieces, self._shares_by_distance, strict=True
        ):
            fractions = table[_extract_bits(fingerprints, subpart)]
            for distance in reversed(self._distances):
                candidates[part, :, distance] = (
                    candidates[part, :, : distance + 1] * fractions[:, distance::-1]
                ).sum(axis=1)
        probes = np.array(
            [
                [comb(len(part), distance) for distance in self._distances]
                for part in self.parts
            ],
            float,
        )
        return np.pad(
            np.cumsum(candidates + _PROBE_COST * probes[:, None], axis=2),
            [(0, 0), (0, 0), (1, 0)],
        )


def _buckets(
    fingerprints: DataFrame, parts: list[np.ndarray], block_size: int
) -> DataFrame:
    """Collect fingerprints into `members` by `part` and `value`, salting large buckets to keep the lists short."""
    entries = _explode_masked_parts(fingerprints, parts)
    block_counts = entries.groupBy("part", "value").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        lookup_join(
            entries, materialize(block_counts.filter("blocks > 1")), ["part", "value"]
        )
        .groupBy(
            "part", "value", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .drop("block")
    )


def _explode_masked_parts(
    fingerprints: DataFrame, parts: list[np.ndarray]
) -> DataFrame:
    """Return one row per fingerprint and `part`, where `value` is the fingerprint masked to that part's bits."""
    values = F.array(
        *(F.col("fingerprint").bitwiseAND(_build_bit_mask(part)) for part in parts)
    )
    return fingerprints.select(
        "fingerprint", F.posexplode(values).alias("part", "value")
    )


def _generate_probes(
    estimator: CandidateEstimator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every value within the allocated threshold, for each fingerprint and part."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            fingerprints = batch["fingerprint"].slice(start, _SLICE_ROWS).to_numpy()
            for part, thresholds in enumerate(
                allocate_thresholds(estimator.costs(fingerprints))
            ):
                bits = estimator.parts[part]
                for distance in range(thresholds.max() + 1):
                    queries = fingerprints[thresholds >= distance]
                    flip_masks = _generate_flip_masks(bits, distance)
                    values = (
                        (queries & _build_bit_mask(bits))[:, None] ^ flip_masks
                    ).ravel()
                    columns = [
                        np.full(len(values), part, np.int32),
                        values,
                        np.repeat(queries, len(flip_masks)),
                    ]
                    yield pa.record_batch(columns, ["part", "value", "fingerprint"])


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            queries, members = batch.slice(start, _SLICE_ROWS).columns
            left = np.repeat(queries.to_numpy(), members.value_lengths())
            right = members.flatten().to_numpy()
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(to_star_edges(left[is_match], right[is_match])),
                ["node", "neighbour"],
            )


def _build_bit_mask(bits: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(1 << bits))


def _generate_flip_masks(bits: np.ndarray, distance: int) -> np.ndarray:
    """Return every mask with exactly `distance` of the given bits set."""
    return np.array(
        [sum(subset) for subset in combinations((1 << bits).tolist(), distance)],
        np.int64,
    )


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into the low bits of an integer."""
    return (fingerprints[:, None] >> bits & 1) @ (1 << np.arange(len(bits)))


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(comb(width, distance) for distance in range(threshold + 1))
