"""Find near-duplicate 64-bit fingerprints using the generalised pigeonhole principle.

The method is from Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into
m partitions and assign each a threshold of at least -1, so that they sum to distance - m + 1. Any two
fingerprints within that Hamming distance are then within the threshold in at least one partition.
Each fingerprint uses its lowest-cost thresholds; any valid allocation finds the same edges.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, expr, lit, posexplode, when

from tallyhouse.llm.fitting import sum_over_batches
from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch

FINGERPRINT_BITS = 64
# Candidate counts are estimated from exact histograms over partition chunks of this many bits.
HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 10
PROBES_PER_BATCH = 1 << 20

_BUCKET_COLUMNS = ["part", "key"]


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    num_parts: int,
    max_bucket_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges connecting all fingerprints within ``distance``.

    ``fingerprints`` has one column of distinct values and is scanned several times. Every edge is
    within the distance, and every pair within it is connected by at most two edges. Buckets larger
    than ``max_bucket_size`` are never compared pairwise; see ``_find_dense_bucket_edges``.
    """
    cooccurrences = sum_over_batches(
        fingerprints, _count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    )
    parts = group_correlated_bits(
        cooccurrences.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS),
        fingerprints.count(),
        num_parts,
    )
    counts = sum_over_batches(
        fingerprints,
        lambda batch: build_histograms(_fingerprints_to_numpy(batch), parts).ravel(),
        histogram_size(parts),
    )
    planner = ProbePlanner(parts, counts, distance)
    # Repartition because Spark sizes tasks by input, but each fingerprint yields dozens of probes.
    num_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = fingerprints.repartition(num_tasks, "fingerprint")
    probes = repartitioned.mapInArrow(
        planner.probes, "part tinyint, key bigint, fingerprint bigint"
    )

    masks = lit(_to_signed([_build_mask(bits) for bits in parts]))
    index = fingerprints.select("fingerprint", posexplode(masks)).selectExpr(
        "tinyint(pos) AS part", "fingerprint & col AS key", "fingerprint AS other"
    )
    dense_buckets = scratch.save(
        index.groupBy(_BUCKET_COLUMNS)
        .count()
        .where(f"count > {max_bucket_size:d}")
        .drop("count")
    )
    # Collapse each dense bucket into a single index entry with a null fingerprint.
    entries = skew_join(index, dense_buckets, _BUCKET_COLUMNS, "left_anti").unionByName(
        dense_buckets, True
    )
    match_condition = (
        f"other < fingerprint AND bit_count(fingerprint ^ other) <= {distance:d}"
    )
    matches = skew_join(probes, entries, _BUCKET_COLUMNS).where(
        f"other IS NULL OR {match_condition}"
    )
    matches = scratch.save(matches.select("fingerprint", "other"))

    dense_members = skew_join(
        index, dense_buckets, _BUCKET_COLUMNS, "left_semi"
    ).select("other")
    dense_candidates = (
        matches.where("other IS NULL")
        .select("fingerprint")
        .union(dense_members)
        .distinct()
    )
    return matches.where("other IS NOT NULL").union(
        _find_dense_bucket_edges(dense_candidates, distance)
    )


def _find_dense_bucket_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Connect fingerprints through shared Hamming midpoints, at a fixed cost per fingerprint.

    Each fingerprint is exploded to all points within ``ceil(distance / 2)``. Fingerprints that share
    a point are linked to the smallest fingerprint within ``floor(distance / 2)`` of that point.
    """
    flip_masks = lit(
        _enumerate_flip_masks(range(FINGERPRINT_BITS), (distance + 1) // 2)
    )
    is_close = bit_count("flip") <= distance // 2
    representative = F.min(when(is_close, col("fingerprint"))).over(
        Window.partitionBy("point")
    )
    return (
        fingerprints.withColumn("flip", explode(flip_masks))
        .withColumn("point", expr("fingerprint ^ flip"))
        .select("fingerprint", representative.alias("other"))
        .where("other != fingerprint")
    )


def group_correlated_bits(
    cooccurrences: np.ndarray, count: int, num_parts: int
) -> list[list[int]]:
    """Build evenly sized bit partitions by greedily adding the most correlated unassigned bit.

    ``cooccurrences`` counts how often two bits are both set. Grouping correlated bits keeps the
    other partitions selective, and threshold allocation can then skip an unselective partition.
    """
    rates = cooccurrences / max(count, 1)
    covariance = rates - np.outer(rates.diagonal(), rates.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(correlation, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in map(len, np.array_split(unassigned, num_parts)):
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        parts.append(bits)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed as ``[partition, fingerprint]``.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the distance.
    Dynamic programming splits a budget of distance + 1 units across the partitions, and a partition
    that gets no units is not probed.
    """
    num_parts, num_budgets, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_budgets)
        ]
        choices.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])

    units = np.zeros((num_parts, num_fingerprints), int)
    units[0] = num_budgets - 1
    for part in range(num_parts - 1, 0, -1):
        units[part] = choices[part - 1][units[0], np.arange(num_fingerprints)]
        units[0] -= units[part]
    return units - 1


def histogram_size(parts: Sequence[Sequence[int]]) -> int:
    return sum(len(_chunk_bits(bits)) for bits in parts) << HISTOGRAM_BITS


def build_histograms(values: np.ndarray, parts: Sequence[Sequence[int]]) -> np.ndarray:
    """Count fingerprints by chunk value, for each chunk of each bit partition."""
    chunk_values = (
        _gather_bits(values, chunk) for bits in parts for chunk in _chunk_bits(bits)
    )
    return np.stack(
        [np.bincount(chunk, minlength=1 << HISTOGRAM_BITS) for chunk in chunk_values]
    )


class ProbePlanner:
    """Chooses per-fingerprint thresholds from ``build_histograms`` counts and generates probes."""

    def __init__(
        self, parts: Sequence[Sequence[int]], counts: np.ndarray, distance: int
    ):
        self._parts, self._distance = parts, distance
        counts = counts.reshape(-1, 1 << HISTOGRAM_BITS)
        self._count = counts[0].sum()
        # Precompute the fraction of fingerprints at each distance from each value of each chunk.
        values = np.arange(1 << HISTOGRAM_BITS)
        self._shares = np.zeros((len(counts), distance + 1, len(values)))
        for mask in _enumerate_flip_masks(range(HISTOGRAM_BITS), distance).tolist():
            self._shares[:, mask.bit_count()] += counts[:, values ^ mask] / max(
                self._count, 1
            )

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return the thresholds that minimise the estimated cost of candidates and probes."""
        costs = np.zeros((len(self._parts), self._distance + 2, len(values)))
        tables = iter(self._shares)
        for part, bits in enumerate(self._parts):
            fractions, *others = (
                next(tables)[:, _gather_bits(values, chunk)]
                for chunk in _chunk_bits(bits)
            )
            for other in others:
                convolved = [
                    (fractions[: d + 1] * other[d::-1]).sum(axis=0)
                    for d in range(len(fractions))
                ]
                fractions = np.stack(convolved)
            probe_counts = np.array(
                [[float(comb(len(bits), d))] for d in range(len(fractions))]
            )
            costs[part, 1:] = (
                self._count * fractions + PROBE_COST * probe_counts
            ).cumsum(axis=0)
        return allocate_thresholds(costs)

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield probes for all buckets within each fingerprint's per-partition thresholds."""
        for values in map(_fingerprints_to_numpy, batches):
            for part, thresholds in enumerate(self.thresholds(values)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from self._within(
                        values[thresholds == threshold], part, threshold
                    )

    def _within(
        self, values: np.ndarray, part: int, threshold: int
    ) -> Iterator[pa.RecordBatch]:
        bits = self._parts[part]
        flip_masks, (mask,) = _enumerate_flip_masks(bits, threshold), _to_signed(
            [_build_mask(bits)]
        )
        for batch in np.array_split(
            values, len(values) * len(flip_masks) // PROBES_PER_BATCH + 1
        ):
            keys = ((batch & mask)[:, None] ^ flip_masks).ravel()
            columns = [
                np.full(len(keys), part, np.int8),
                keys,
                np.repeat(batch, len(flip_masks)),
            ]
            yield pa.record_batch(columns, names=[*_BUCKET_COLUMNS, "fingerprint"])


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()


def _count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
    bits = (
        _fingerprints_to_numpy(batch)[:, None] >> np.arange(FINGERPRINT_BITS) & 1
    ).astype(float)
    return (bits.T @ bits).ravel()


def _chunk_bits(bits: Sequence[int]) -> list[Sequence[int]]:
    return [bits[i : i + HISTOGRAM_BITS] for i in range(0, len(bits), HISTOGRAM_BITS)]


def _gather_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _to_signed(masks: Sequence[int]) -> np.ndarray:
    return np.array(masks, np.uint64).view(np.int64)


def _enumerate_flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` of the given bits set."""
    return _to_signed(
        [
            _build_mask(subset)
            for n in range(max_flips + 1)
            for subset in combinations(bits, n)
        ]
    )
