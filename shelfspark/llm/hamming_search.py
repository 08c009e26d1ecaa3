"""Link all 64-bit fingerprints within a Hamming radius using the general pigeonhole principle.

Split the bits into m partitions, with thresholds of -1 or more that sum to radius - m + 1. Two
fingerprints within the radius are then within the threshold in some partition (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). Correlated bits are grouped together, so that a
fingerprint is common in some partitions and rare in others. Dynamic programming then selects the
thresholds that minimize the estimated number of candidates for each fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import changes, ragged_range, find_runs
from shelfspark.llm.components import (
    LINK_SCHEMA,
    LINKS_PER_BLOCK,
    Links,
    contract_to_stars,
)
from shelfspark.operators.joins import join_dimension
from shelfspark.scratch import materialize, materialize_counted
from shelfspark.session import task_count

TILE_ROWS = 2048

_BITS = 64
_HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
_FINGERPRINTS_PER_BATCH = 4096
_FINGERPRINTS_PER_TASK = 20_000
_PAIRS_PER_BATCH = 1 << 19
_SAMPLES_PER_TILE = 64


def find_neighbor_links(
    fingerprints: DataFrame,
    fingerprint_count: int,
    radius: int,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``radius``.

    Not every pair is listed. ``fingerprints`` is one column of ``fingerprint_count`` distinct
    longs. More bit ``partitions`` mean fewer probes but more candidates; the default is derived
    from ``fingerprint_count``. A skewed key is split into tiles of about ``tile_rows`` index entries
    and as many probes, and every tile is verified. Neither setting affects connectivity.
    """
    partitions = partitions or choose_partition_count(fingerprint_count, radius)
    if not 2 <= partitions <= _BITS or radius < 0:
        raise ValueError(
            f"there must be 2 to {_BITS} partitions, and a radius of 0 or more"
        )
    num_tasks = task_count(fingerprints.sparkSession)
    fingerprints = materialize(
        fingerprints.repartition(
            min(num_tasks, fingerprint_count // _FINGERPRINTS_PER_TASK + 1)
        )
    )
    cooccurrences = _aggregate_counts(
        fingerprints, _count_bit_cooccurrences, _BITS * _BITS
    ).reshape(_BITS, _BITS)
    layout = PartitionLayout(
        partition_bits_by_correlation(cooccurrences, fingerprint_count, partitions)
    )
    histograms = _aggregate_counts(
        fingerprints, layout.histograms, layout.histogram_size
    )

    def generate_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        neighbourhoods = layout.neighbourhoods(histograms, radius)
        for values in _iter_fingerprint_batches(batches):
            costs = layout.costs(values, neighbourhoods, fingerprint_count, radius)
            yield from layout.signatures(values, allocate_thresholds(costs))

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = (
            matches
            for columns in _iter_complete_tiles(batches)
            for matches in _verify_candidates(columns, radius)
        )
        return contract_to_stars(links, LINKS_PER_BLOCK)

    def to_signatures(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            generate_signatures, "key long, is_probe boolean, fingerprint long"
        )

    fraction = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    sample = to_signatures(fingerprints.sample(fraction=fraction, seed=0))
    tiled = _tile_skewed_keys(to_signatures(fingerprints), sample, fraction * tile_rows)
    shuffled = tiled.repartition("key", "tile").sortWithinPartitions(
        "key", "tile", "is_probe"
    )
    return shuffled.mapInArrow(verify, LINK_SCHEMA)


def choose_partition_count(fingerprint_count: int, radius: int) -> int:
    """Choose enough partitions to keep thresholds near 1, or fewer if candidate cost dominates."""

    def estimate_cost(num_partitions: int) -> float:
        width = _BITS // num_partitions
        hamming_balls = (
            range((radius + 1 + partition) // num_partitions)
            for partition in range(num_partitions)
        )
        probe_count = sum(
            math.comb(width, distance) for ball in hamming_balls for distance in ball
        )
        return probe_count * (
            _PROBE_COST + fingerprint_count / 2 ** (_BITS / num_partitions)
        )

    return min(range(2, max(2, math.ceil((radius + 1) / 2)) + 1), key=estimate_cost)


def partition_bits_by_correlation(
    cooccurrences: np.ndarray, fingerprint_count: int, num_partitions: int
) -> list[list[int]]:
    """Build partitions of nearly equal size by greedily adding the most correlated bit to each.

    ``cooccurrences[i, j]`` is the number of fingerprints with both bits ``i`` and ``j`` set.
    """
    frequencies = cooccurrences / max(fingerprint_count, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    std_devs = np.sqrt(covariance.diagonal()) + 1e-12
    abs_correlation = np.abs(covariance) / np.outer(std_devs, std_devs)
    np.fill_diagonal(abs_correlation, 0)
    unassigned, groups = list(range(_BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_partitions):
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)]
            group.append(
                unassigned.pop(
                    int((scores.sum(axis=1) if group else scores.max(axis=1)).argmax())
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that miss no pair, indexed by partition and fingerprint.

    ``costs[p, t + 1, f]`` is the cost of threshold ``t``, from -1 to the radius, for fingerprint
    ``f`` in partition ``p``. A threshold uses ``t + 1`` units, and the units of all partitions must
    sum to radius + 1.
    """
    num_partitions, num_choices, fingerprint_count = costs.shape
    min_costs, best_units = costs[0], np.zeros(costs.shape, int)
    best_units[0] = np.arange(num_choices)[:, None]
    for partition in range(1, num_partitions):
        options = [
            costs[partition, : units + 1] + min_costs[units::-1]
            for units in range(num_choices)
        ]
        best_units[partition] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])
    units = np.zeros((num_partitions, fingerprint_count), int)
    remaining = np.full(fingerprint_count, num_choices - 1)
    for partition in reversed(range(num_partitions)):
        units[partition] = best_units[
            partition, remaining, np.arange(fingerprint_count)
        ]
        remaining -= units[partition]
    return units - 1


@dataclass(frozen=True)
class PartitionLayout:
    """The bit positions of each partition. Cost estimates split them into independent sections."""

    partitions: list[list[int]]

    @property
    def sections(self) -> list[tuple[int, np.ndarray]]:
        return [
            (partition, section)
            for partition, bits in enumerate(self.partitions)
            for section in np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
        ]

    @property
    def histogram_size(self) -> int:
        return len(self.sections) << _HISTOGRAM_BITS

    def histograms(self, values: np.ndarray) -> np.ndarray:
        sections = (_extract_bits(values, bits) for _, bits in self.sections)
        return np.array(
            [
                np.bincount(section, minlength=1 << _HISTOGRAM_BITS)
                for section in sections
            ]
        )

    def neighbourhoods(self, histograms: np.ndarray, radius: int) -> np.ndarray:
        """Return the fraction of fingerprints at each exact distance, as [section, distance, value]."""
        counts = histograms.reshape(len(self.sections), -1)
        fractions = np.zeros((len(counts), radius + 1, counts.shape[1]))
        fractions[:, 0] = counts / max(counts[0].sum(), 1)
        for bit in range(_HISTOGRAM_BITS):
            fractions[:, 1:] += fractions[
                :, :-1, np.arange(counts.shape[1]) ^ (1 << bit)
            ]
        return fractions

    def costs(
        self,
        values: np.ndarray,
        neighbourhoods: np.ndarray,
        fingerprint_count: int,
        radius: int,
    ) -> np.ndarray:
        """Return the estimated candidate count plus probe cost, for ``allocate_thresholds``."""
        at_distance = np.zeros((len(self.partitions), radius + 1, len(values)))
        at_distance[:, 0] = fingerprint_count
        for (partition, bits), fractions in zip(self.sections, neighbourhoods):
            accumulated, distribution = (
                at_distance[partition],
                fractions[:, _extract_bits(values, bits)],
            )
            at_distance[partition] = [
                (accumulated[: distance + 1] * distribution[distance::-1]).sum(axis=0)
                for distance in range(radius + 1)
            ]
        for partition, bits in enumerate(self.partitions):
            probe_counts = [
                [math.comb(len(bits), distance)] for distance in range(radius + 1)
            ]
            at_distance[partition] += _PROBE_COST * np.array(probe_counts, float)
        return np.pad(at_distance.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))

    def signatures(
        self, values: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and its probes within the threshold, per partition."""

        def build_batch(
            keys: np.ndarray, is_probe: bool, fingerprints: np.ndarray
        ) -> pa.RecordBatch:
            flags = np.full(len(keys), is_probe)
            return pa.record_batch(
                {"key": keys, "is_probe": flags, "fingerprint": fingerprints}
            )

        for partition, bits in enumerate(self.partitions):
            keys = _extract_bits(values, bits) | partition << (_BITS // 2)
            yield build_batch(keys, False, values)
            for distance in range(min(thresholds[partition].max(), len(bits)) + 1):
                flip_masks = [
                    sum(bit_masks)
                    for bit_masks in combinations(1 << np.arange(len(bits)), distance)
                ]
                probe_indices = np.flatnonzero(thresholds[partition] >= distance)
                for chunk in np.array_split(
                    probe_indices,
                    len(probe_indices) * len(flip_masks) // _PAIRS_PER_BATCH + 1,
                ):
                    probes = (keys[chunk, None] ^ flip_masks).ravel()
                    yield build_batch(
                        probes, True, np.repeat(values[chunk], len(flip_masks))
                    )


def _extract_bits(values: np.ndarray, bits: Iterable[int]) -> np.ndarray:
    """Pack the given bits of each value into an integer, least significant bit first."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(_BITS) & 1).astype(np.float32)
    return (bits.T @ bits).astype(np.int64)


def _iter_fingerprint_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
            yield batch[0].slice(start, _FINGERPRINTS_PER_BATCH).to_numpy()


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size count arrays returned by ``count_fn`` over all fingerprints."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(values).ravel() for values in _iter_fingerprint_batches(batches)),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "count": sums[sums > 0]})

    partial_counts = fingerprints.mapInArrow(
        aggregate_partition, "cell long, count long"
    )
    totals = np.zeros(size)
    for cell, count in partial_counts.groupBy("cell").agg(F.sum("count")).collect():
        totals[cell] = count
    return totals


def _tile_skewed_keys(
    signatures: DataFrame, sample: DataFrame, samples_per_tile: float
) -> DataFrame:
    """Salt each skewed key into a grid where every entry-probe pair shares exactly one tile."""

    def count_buckets(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / samples_per_tile), F.lit(1))

    is_probe = F.col("is_probe")
    grid_shape = count_buckets(is_probe).alias("down"), count_buckets(~is_probe).alias(
        "across"
    )
    grids = sample.groupBy("key").agg(*grid_shape)
    grids, skewed_key_count = materialize_counted(
        grids.filter(F.col("down") * F.col("across") > 1)
    )
    signatures = join_dimension(
        signatures,
        grids,
        "key",
        "left",
        spread_by="fingerprint",
        key_source=sample,
        at_most=skewed_key_count,
    )
    height, width = (
        F.coalesce(dimension, F.lit(1)) for dimension in ("down", "across")
    )
    row_start = F.pmod(F.xxhash64("fingerprint"), height) * width
    row_tiles = F.sequence(row_start, row_start + width - 1)
    column_tiles = F.sequence(
        F.pmod(F.xxhash64("fingerprint"), width), height * width - 1, width
    )
    tile = F.explode(F.when(is_probe, row_tiles).otherwise(column_tiles))
    return signatures.select("key", tile.alias("tile"), "is_probe", "fingerprint")


def _iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield the sorted rows as column arrays, rebatched at tile boundaries."""
    buffered: list[np.ndarray] = []
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        columns = [np.concatenate(pair) for pair in zip(buffered, columns)] or columns
        last_tile_start = np.flatnonzero(changes(*columns[:2]))[-1]
        yield [column[:last_tile_start] for column in columns]
        buffered = [column[last_tile_start:] for column in columns]
    if buffered:
        yield buffered


def _verify_candidates(columns: list[np.ndarray], radius: int) -> Iterator[Links]:
    """Compare each probe with the index entries in its tile, in bounded batches of pairs."""
    keys, tiles, is_probe, values = columns
    tile_starts, tile_sizes = find_runs(changes(keys, tiles))
    entry_counts = np.repeat(
        np.add.reduceat(~is_probe, tile_starts, dtype=int), tile_sizes
    )
    probe_indices = np.flatnonzero(is_probe & (entry_counts > 0))
    tile_starts = np.repeat(tile_starts, tile_sizes)[probe_indices]
    candidate_counts = entry_counts[probe_indices]
    for start, length in zip(
        *find_runs(changes(np.cumsum(candidate_counts) // _PAIRS_PER_BATCH))
    ):
        chunk = slice(start, start + length)
        probes = np.repeat(values[probe_indices[chunk]], candidate_counts[chunk])
        entries = values[ragged_range(tile_starts[chunk], candidate_counts[chunk])]
        distances = np.bitwise_count((probes ^ entries).view(np.uint64))
        is_match = (distances <= radius) & (entries < probes)
        yield probes[is_match], entries[is_match]
