"""Global row numbers and running totals without a single-partition sort.

Rows are range partitioned on boundaries sampled from the data. A window computes the running total
within each range, and a small offset table adds the totals of the preceding ranges. The boundaries
are literals in the plan, so partitioning stays deterministic when a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfspark.functions.logic import all_of
from shelfspark.operators.search import with_count_below
from shelfspark.session import task_count

ROWS_PER_RANGE = 20_000

_MAX_RANGES = 1 << 15
_RANGES_PER_TASK = 2
_SAMPLES_PER_RANGE = 32
_RANGE_COL = "_range"
_OFFSET_COL = "_carried"


class RunningTotal(NamedTuple):
    """An output column: the cumulative sum of ``of``, or the row number if ``of`` is None.

    The total resets for each group of ``within``, which must be the leading sort columns.
    """

    name: str
    of: str | None = None
    within: Sequence[str] = ()


class IdStats(NamedTuple):
    """The count, minimum and maximum of a table's unique ids."""

    rows: int
    lowest: int | None
    highest: int | None

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> IdStats:
        return cls(*df.agg(F.count("*"), F.min(id_column), F.max(id_column)).first())

    @property
    def has_no_gaps(self) -> bool:
        """Whether ids are contiguous, so position and existence can be derived without a shuffle."""
        return self.rows > 0 and self.highest - self.lowest + 1 == self.rows


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    *totals: RunningTotal,
    row_count: int | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``totals`` in ascending order of ``order_by``, which must be unique and non-null.

    A skewed group is spread over several ranges. ``df`` is read more than once, so materialize it
    if it is expensive to compute. Pass ``row_count`` to avoid an extra count.
    """
    row_count = df.count() if row_count is None else row_count
    max_ranges = min(_MAX_RANGES, _RANGES_PER_TASK * task_count(df.sparkSession))
    num_ranges = min(max_ranges, row_count // rows_per_range + 1)
    boundaries = _range_boundaries(df.select(*order_by), row_count, num_ranges)
    ranged_df = with_count_below(
        df, _RANGE_COL, boundaries, F.struct(*order_by), num_ranges - 1
    )

    result = ranged_df.repartitionById(num_ranges, _RANGE_COL)
    for total in totals:
        result = result.withColumn(total.name, _running_total_in_range(total, order_by))
    for total in totals if num_ranges > 1 else ():
        offsets = F.broadcast(_range_offsets(ranged_df, boundaries, total))
        result = result.join(offsets, [_RANGE_COL, *total.within], "left")
        global_total = F.col(total.name) + F.coalesce(_OFFSET_COL, F.lit(0))
        result = result.withColumn(total.name, global_total).drop(_OFFSET_COL)
    return result.select(*df.columns, *(total.name for total in totals))


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, in ascending order of ``order_by``."""
    return with_running_totals(
        df, order_by, RunningTotal(output_col), row_count=row_count
    )


def _range_boundaries(keys: DataFrame, row_count: int, num_ranges: int) -> Column:
    """Return a literal array of up to ``num_ranges - 1`` boundary keys for similarly sized ranges."""
    sampled_keys: list[str] = []
    if num_ranges > 1:
        sample = keys.sample(
            fraction=min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
        )
        sorted_keys = F.sort_array(F.collect_list(F.struct(*keys.columns)))
        sampled_keys = sample.agg(
            F.transform(sorted_keys, lambda key: F.to_json(key))
        ).first()[0]
    indices = sorted(
        {
            len(sampled_keys) * i // num_ranges
            for i in range(1, num_ranges)
            if sampled_keys
        }
    )
    boundaries_json = ",".join(sampled_keys[i] for i in indices)
    return F.from_json(F.lit(f"[{boundaries_json}]"), ArrayType(keys.schema))


def _running_total_in_range(total: RunningTotal, order_by: Sequence[str]) -> Column:
    window = Window.partitionBy(_RANGE_COL, *total.within).orderBy(
        *order_by[len(total.within) :]
    )
    if total.of is None:
        return F.row_number().over(window).cast("long")
    return F.sum(total.of).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _range_offsets(
    ranged_df: DataFrame, boundaries: Column, total: RunningTotal
) -> DataFrame:
    """Return each range's offset: the total so far of the group that spans its lower boundary.

    There is one row per range, so ``_MAX_RANGES`` bounds both the window here and the broadcast.
    """
    upper_bound = F.get(boundaries, F.col(_RANGE_COL))
    in_last_group = all_of(F.col(name) == upper_bound[name] for name in total.within)
    agg_expr = F.count("*") if total.of is None else F.sum(total.of)
    subtotals = (
        ranged_df.filter(in_last_group)
        .groupBy(_RANGE_COL, *total.within)
        .agg(agg_expr.alias(_OFFSET_COL))
    )
    cumulative_sum = F.sum(_OFFSET_COL).over(
        Window.partitionBy(*total.within).orderBy(_RANGE_COL)
    )
    return subtotals.withColumn(_OFFSET_COL, cumulative_sum).withColumn(
        _RANGE_COL, F.col(_RANGE_COL) + 1
    )
