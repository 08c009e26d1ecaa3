"""Sharding: split ordered, indivisible groups into contiguous shards, minimizing the largest shard.

Spark computes each group's offset with distributed running totals. A binary search then finds the
smallest capacity at which greedy packing fits in the requested number of shards. The search never
collects all groups. It keeps a sparse index of their boundaries and refines it with Spark only
where a greedy split may fall, so it is exact at any scale. No Python runs on the executors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import (
    RunningTotal,
    with_position,
    with_running_totals,
)
from shelfspark.operators.search import with_count_below
from shelfspark.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

CELLS_PER_PASS = 1 << 13

_MIN_SPLIT_BITS = 4


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size_column: str = "size",
    group_column: str = "text",
    order_columns: Sequence[str] = ("doc_id",),
    cells_per_pass: int = CELLS_PER_PASS,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` in that shard.

    Rows with equal ``group_column`` stay together. Groups are ordered by their hash, which also
    shuffles the corpus, and rows within a group by a hash of ``order_columns``. The result
    minimizes the largest shard over all contiguous partitions. A group that exceeds the capacity
    required by the others gets its own shard, and no shard is empty unless there are fewer groups
    than shards.

    Null keys form their own group, and a size that is null or below 1 counts as 1. Duplicate rows
    get consecutive slots, and empty input gives empty output. Other columns pass through and are
    shuffled once, so pass only those needed. ``cells_per_pass`` limits the rows collected in each
    search pass and does not affect the result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.col(group_column).isNull(), group_column).alias("group"),
        F.xxhash64(*order_columns).alias("rank"),
        F.monotonically_increasing_id().alias("serial"),
        F.greatest(F.col(size_column).cast("long"), F.lit(1)).alias("size"),
    )
    keyed_df, metrics = materialize_with_metrics(
        keyed_df, columnar=True, count=F.count("*"), size=F.sum("size")
    )
    row_offsets = [0]
    if metrics["count"]:
        groups_df, group_count = _compute_group_offsets(keyed_df)
        splits = _find_minimax_splits(
            _BoundaryIndex(groups_df, metrics["size"], cells_per_pass), num_shards
        )
        row_offsets += _compute_split_row_offsets(groups_df, group_count, splits)

    ranked_df = with_position(
        keyed_df, ["group", "rank", "serial"], "position", metrics["count"]
    )
    shard_starts = F.lit(row_offsets).cast("array<bigint>")
    ranked_df = with_count_below(
        ranked_df, "begun", shard_starts, F.col("position"), len(row_offsets)
    )
    shard = F.col("begun") - 1
    slot = F.col("position") - 1 - shard_starts[shard]
    row = F.col("row").withField("shard", shard).withField("slot", slot)
    return ranked_df.select(row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with consecutive slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


class _BoundaryIndex:
    """Sparse index of group boundaries, stored as offsets from the start of the first group.

    Adjacent entries enclose either one group or a gap whose boundaries haven't been fetched yet.
    Each gap lies within one cell: a range of offsets that are equal after a given right shift.
    """

    def __init__(self, groups_df: DataFrame, total: int, cells_per_pass: int):
        self.total = total
        self._groups = groups_df
        self._cells_per_pass = max(cells_per_pass, 1 << _MIN_SPLIT_BITS)
        self._known = [0, total]
        self._gap_shifts = {0: total.bit_length()}

    def greedy_ends(
        self, capacity: int, num_shards: int
    ) -> tuple[list[int], list[int]]:
        """Return lower and upper bounds on each shard's end offset under greedy packing."""

        def compute_ends(end_fn: Callable[[int, int], int]) -> list[int]:
            ends = [0]
            for _ in range(num_shards):
                ends.append(
                    self.total if ends[-1] == self.total else end_fn(ends[-1], capacity)
                )
            return ends[1:]

        return compute_ends(self._earliest_end), compute_ends(self._latest_end)

    def sharpen(self, earliest: list[int], latest: list[int]) -> None:
        """Subdivide the first gaps that may contain a shard end, using one bounded aggregation."""
        candidate_gaps = {
            start
            for low, high in zip(earliest, latest)
            for start in self._known[self._index(low) : self._index(high) + 1]
            if start in self._gap_shifts
        }
        selected_gaps = sorted(candidate_gaps)[
            : self._cells_per_pass >> _MIN_SPLIT_BITS
        ]
        split_bits = (self._cells_per_pass // len(selected_gaps)).bit_length() - 1
        cells_by_shift = defaultdict(list)
        for gap in selected_gaps:
            shift = self._gap_shifts.pop(gap)
            cells_by_shift[shift].append(gap >> shift)
        subcell_shift = F.coalesce(
            *(
                F.when(
                    F.shiftright("start", shift).isin(cell_ids),
                    max(shift - split_bits, 0),
                )
                for shift, cell_ids in cells_by_shift.items()
            )
        )
        boundaries_df = self._groups.select(
            "start", subcell_shift.alias("shift")
        ).dropna()
        by_subcell = boundaries_df.groupBy("shift", F.expr("shiftright(start, shift)"))
        subcell_stats = by_subcell.agg(
            F.min("start"), F.max("start"), F.count("*")
        ).collect()
        boundaries = set(self._known)
        for shift, _, first, last, count in subcell_stats:
            boundaries.update((first, last))
            if count > 2:
                self._gap_shifts[first] = shift
        self._known = sorted(boundaries)

    def _index(self, offset: int) -> int:
        return bisect_right(self._known, offset) - 1

    def _earliest_end(self, start: int, capacity: int) -> int:
        """Return the shard end assuming no gap can be split. Its first group is always included."""
        end = self._known[self._index(start + capacity)]
        return (
            end
            if start in self._gap_shifts
            else max(end, self._known[self._index(start) + 1])
        )

    def _latest_end(self, start: int, capacity: int) -> int:
        """Return the shard end assuming a gap can be split at any offset."""
        end = self._known[self._index(start + capacity)]
        end = start + capacity if end in self._gap_shifts else end
        return max(end, self._known[self._index(start) + 1])


def _find_minimax_splits(index: _BoundaryIndex, num_shards: int) -> list[int]:
    """Return the start offset of each shard after the first, at the smallest feasible capacity."""
    low, high = 1, index.total
    while True:
        capacity = (low + high) // 2
        earliest, latest = index.greedy_ends(capacity, num_shards)
        if low == high and earliest == latest:
            return earliest[:-1]
        if low < high and earliest[-1] == index.total:
            high = capacity
        elif latest[-1] < index.total:
            low = capacity + 1
        else:
            index.sharpen(earliest, latest)


def _compute_group_offsets(keyed_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the cumulative size, rows and groups before each group, and the total group count."""
    groups_df = keyed_df.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    groups_df, group_count = materialize_counted(groups_df)
    totals = [
        RunningTotal("end", "size"),
        RunningTotal("last_row", "rows"),
        RunningTotal("number"),
    ]
    offsets_df = with_running_totals(
        groups_df, ["group"], *totals, row_count=group_count
    ).select(
        (F.col("end") - F.col("size")).alias("start"),
        (F.col("last_row") - F.col("rows")).alias("rows_before"),
        (F.col("number") - 1).alias("groups_before"),
    )
    return materialize(offsets_df), group_count


def _compute_split_row_offsets(
    groups_df: DataFrame, group_count: int, splits: list[int]
) -> list[int]:
    """Return each split's row offset, moving trailing splits back so every shard gets a group."""
    splits = splits[: group_count - 1]
    is_trailing = F.col("groups_before") >= group_count - len(splits)
    candidates_df = groups_df.filter(F.col("start").isin(splits) | is_trailing)
    rows_before = dict(candidates_df.select("start", "rows_before").collect())
    latest_starts = sorted(rows_before)[len(rows_before) - len(splits) :]
    return [
        rows_before[min(split, latest)] for split, latest in zip(splits, latest_starts)
    ]
