"""Incremental column statistics, computed once per partition and then merged.

``<table>_statistics`` has one row per partition and one struct per column: null count, min/max or
lengths, a HyperLogLog sketch of distinct values and, for numeric and date columns, a KLL quantile
sketch. These merge into monthly or table-level statistics, so each write only needs to analyze its
own rows.

Skewed columns get a histogram. Without one, the optimizer assumes a uniform distribution: it would
treat a store with a third of all lines as average, and let one outlier stretch the value range.
"""

from __future__ import annotations

from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructField

from shelfspark.functions.measures import sum_or_zero
from shelfspark.operators.joins import stack
from shelfspark.schema import Table
from shelfspark.sources.catalog import COMMIT_NO, parse_commit_number, value_of
from shelfspark.sources.warehouse import Commit

HISTOGRAM_BINS = 64

# At this size a KLL sketch takes about 20 kB, and its rank error is below 0.5%.
_KLL_SIZE = 800
# A column counts as uniform if no quantile deviates by more than this fraction of its range.
_UNIFORMITY_TOLERANCE = 0.03


def statistics_table_name(table: Table) -> str:
    return f"{table.name}_statistics"


def analyze(commit: Commit, table: Table) -> None:
    """Analyze partitions that have no statistics yet, and update the optimizer's statistics."""
    stats_table = statistics_table_name(table)
    state = commit.state(table.name)
    if state.statistics:
        return
    file_bytes = F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_size"))
    df = commit.scan(table.name, file_bytes.alias("file_bytes"))
    existing_stats_dfs = []
    if stats_table in commit.table_names:
        last_analyzed = min(commit.state(stats_table).changed, commit.number - 1)
        df = df.filter(F.col(COMMIT_NO) > last_analyzed)
        active_partitions = {
            (parse_commit_number(partition), value_of(partition))
            for partition in state.partitions
        }
        active_partitions |= {(state.created, None)} if state.source else set()
        retained_keys = [
            f"{commit_no} {month or ''}".strip()
            for commit_no, month in active_partitions
            if commit_no <= last_analyzed
        ]
        existing_stats_dfs.append(
            commit.read(stats_table).filter(
                F.concat_ws(" ", "written_by", "month").isin(retained_keys)
            )
        )

    month = (
        F.col("month") if state.month_of else F.lit(None).cast("date").alias("month")
    )
    new_stats_df = df.groupBy(
        F.col(COMMIT_NO).cast("long").alias("written_by"), month
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("file_bytes").alias("bytes"),
        *map(_summarize_column, table.schema),
    )
    stats_df = commit.replace(stats_table, stack(new_stats_df, *existing_stats_dfs))
    commit.set_statistics(
        table.name,
        _to_catalog_statistics(
            table, merge_partition_statistics(stats_df, table).collect()
        ),
    )


def merge_partition_statistics(
    stats_df: DataFrame, table: Table, *keys: str
) -> DataFrame:
    """Merge partition statistics into one row per column and ``keys`` group.

    Without keys, rows are returned even if there are no partitions. Counts and min/max values are
    exact, the latter cast to strings. Distinct counts are estimated to about 2%. ``bin_edges``
    define approximately equi-height bins for numeric columns and dates (as days since the epoch).
    """
    row_count = sum_or_zero("row_count")
    ranks = F.lit([edge / HISTOGRAM_BINS for edge in range(1, HISTOGRAM_BINS)])

    def merge_column_stats(name: str) -> Column:
        null_count = sum_or_zero(f"{name}.nulls")
        distinct_count = F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch"))
        kll_sketch = F.kll_merge_agg_double(f"{name}.spread", _KLL_SIZE)
        has_complete_sketch = (row_count > null_count) & (
            F.kll_sketch_get_n_double(kll_sketch) == row_count - null_count
        )
        data_type = table.schema[name].dataType
        min_value = F.min(f"{name}.lowest")
        max_value = F.max(f"{name}.highest")
        first_edge, last_edge = (
            F.array(_to_histogram_value(bound, data_type))
            for bound in (min_value, max_value)
        )
        edges = F.concat(
            first_edge, F.kll_sketch_get_quantile_double(kll_sketch, ranks), last_edge
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            null_count.alias("null_count"),
            min_value.cast("string").alias("min_value"),
            max_value.cast("string").alias("max_value"),
            F.least(distinct_count, row_count - null_count).alias("distinct_estimate"),
            F.ceil(
                F.try_divide(F.sum(f"{name}.text_bytes"), row_count - null_count)
            ).alias("mean_length"),
            F.max(f"{name}.longest").alias("max_length"),
            sum_or_zero("bytes").alias("bytes"),
            F.when(has_complete_sketch, edges).alias("bin_edges"),
        )

    column_stats = F.array(*map(merge_column_stats, table.schema.fieldNames())).alias(
        "columns"
    )
    return stats_df.groupBy(*keys).agg(column_stats).select(*keys, F.inline("columns"))


def _summarize_column(field: StructField) -> Column:
    value = F.col(field.name)
    is_string = isinstance(field.dataType, StringType)
    min_max_input = F.lit(None).cast("int") if is_string else value
    length = F.octet_length(value) if is_string else F.lit(None).cast("int")
    return F.struct(
        F.count_if(value.isNull()).alias("nulls"),
        F.min(min_max_input).alias("lowest"),
        F.max(min_max_input).alias("highest"),
        F.sum(length).alias("text_bytes"),
        F.max(length).alias("longest"),
        # Hash the value first, because the HLL sketch supports few types and ignores empty strings.
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value))).alias("sketch"),
        F.kll_sketch_agg_double(
            _to_histogram_value(value, field.dataType), _KLL_SIZE
        ).alias("spread"),
    ).alias(field.name)


def _to_histogram_value(value: Column, data_type: DataType) -> Column:
    """Convert a value to the double used in optimizer histograms, or null for unsupported types."""
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("double")
    return (value if isinstance(data_type, NumericType) else F.lit(None)).cast("double")


def _build_histogram(stats: Row) -> dict[str, Any] | None:
    """Build an equi-height histogram if the column is skewed. Frequent values fill whole bins."""
    if not stats.bin_edges:
        return None
    min_value = stats.bin_edges[0]
    value_range = stats.bin_edges[-1] - stats.bin_edges[0]
    uniform_edges = (
        min_value + value_range * edge / HISTOGRAM_BINS
        for edge in range(HISTOGRAM_BINS + 1)
    )
    if all(
        abs(a - b) <= _UNIFORMITY_TOLERANCE * value_range
        for a, b in zip(stats.bin_edges, uniform_edges)
    ):
        return None
    bins = list(pairwise(stats.bin_edges))
    frequent_values = {low for low, high in bins if low == high}
    avg_ndv = (stats.distinct_estimate - len(frequent_values)) / sum(
        low < high for low, high in bins
    )
    ndv_per_bin = max(round(avg_ndv), 2)
    return {
        "height": (stats.row_count - stats.null_count) / HISTOGRAM_BINS,
        "bins": [
            {"lo": lo, "hi": hi, "ndv": ndv_per_bin if lo < hi else 1}
            for lo, hi in bins
        ],
    }


def _to_catalog_statistics(table: Table, column_stats: list[Row]) -> dict[str, Any]:
    """Convert the statistics for ``table.supplied_columns`` to Spark's catalog format."""

    def to_catalog_stat(stats: Row) -> dict[str, Any]:
        fields = {
            "distinctCount": stats.distinct_estimate,
            "nullCount": stats.null_count,
            "min": stats.min_value,
            "max": stats.max_value,
            "avgLen": stats.mean_length,
            "maxLen": stats.max_length,
            "histogram": _build_histogram(stats),
        }
        return {key: value for key, value in fields.items() if value is not None}

    supplied_stats = {
        c.column_name: to_catalog_stat(c)
        for c in column_stats
        if c.column_name in table.supplied_columns
    }
    return {
        "rowCount": column_stats[0].row_count,
        "sizeInBytes": column_stats[0].bytes,
        "colStats": supplied_stats,
    }
