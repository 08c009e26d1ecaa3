"""Write to the four star schema tables, keeping their layout, statistics and change log in sync.

A fact table starts as unclustered files, which are the fastest to bulk-load. Once it is clustered,
every write maintains the following for data skipping:

- monthly partitions, for date filters;
- files sorted by store and date, so Parquet statistics can serve store filters;
- Parquet Bloom filters, for product and order lookups;
- any ``Layout`` options that the table was clustered with.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import month_of
from shelfspark.operators.changes import SIGN, Changes
from shelfspark.schema import Table
from shelfspark.sources import change_log, statistics
from shelfspark.sources.catalog import value_of
from shelfspark.sources.warehouse import Commit, Snapshot

MONTH_PARTITION = ("month", "date")
# Bloom filters skip whole row groups. At this size, each filter needs at most 1 MB.
ROWS_PER_ROW_GROUP = 250_000
TILE_ROWS = ROWS_PER_ROW_GROUP // 10

_PAGES_PER_TILE = 25
_LOOKUP_COLUMNS = ("order_id", "product_id")
_BLOOM_FILTER_FPP = 0.001


class Layout(NamedTuple):
    """Layout options for a clustered table. Each trades off some data skipping by store.

    With the same ``order_buckets``, orders and the ledger join without a shuffle, and an order
    lookup reads only one bucket. ``by_product`` sorts each file, which covers a few stores, by
    product first. It suits a product catalog so small that every row group would otherwise contain
    every product, making Bloom filters ineffective.

    ``tile_rows`` enables skipping by both store and product. Each file is split, in store order,
    into tiles of that many rows, and each tile is sorted by product and split into small Parquet
    pages. Using page statistics, a store filter reads only the matching tiles, and a product filter
    reads one page per tile. Both splits are by rank, so id gaps and hot keys don't affect them. It
    cannot be combined with the other options.
    """

    order_buckets: int = 0
    by_product: bool = False
    tile_rows: int = 0


def append_rows(commit: Commit, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows without rewriting existing files, and return them as read back."""
    previous_version = commit.state(table.name).changed
    written_df = _append_clustered(commit, table, rows)
    _record_changes(
        commit, table, previous_version, written_df.withColumn(SIGN, F.lit(1))
    )
    return written_df


def append_sorted(commit: Commit, table: Table, rows: DataFrame) -> DataFrame:
    """Like ``append_rows`` on a clustered table, for wide rows that are too expensive to shuffle.

    Each input partition must be sorted by ``month``, store and date. A file may then span all
    stores, so it uses small row groups and pages, whose statistics let a store filter skip data.
    """
    previous_version = commit.state(table.name).changed
    options = _parquet_write_options(TILE_ROWS) | {"compression": "zstd"}
    options["parquet.page.row.count.limit"] = str(TILE_ROWS // _PAGES_PER_TILE)
    written_df = commit.append(table.name, rows, **options)
    _record_changes(
        commit, table, previous_version, written_df.withColumn(SIGN, F.lit(1))
    )
    return written_df


def replace_rows(commit: Commit, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite the table, preserving its layout. Incremental readers will do a full refresh."""
    if table.name in commit.table_names and is_clustered(commit, table):
        create_clustered_table(commit, table, get_layout(commit, table))
    else:
        commit.create(table.name, table.schema)
    written_df = _append_clustered(commit, table, rows)
    _refresh_statistics(commit, table)
    return written_df


def apply_changes(commit: Commit, changes: Changes) -> None:
    """Apply inserts, updates and deletes.

    In a clustered table, only months with updated or deleted rows are rewritten, and their
    unchanged rows are not shuffled. Any other table is fully rewritten, and a fact table is
    clustered in the process. Insert-only changes are appended.
    """
    table = changes.table
    previous_version = commit.state(changes.table.name).changed
    if not changes.count:
        return
    if not changes.withdrawn:
        _append_clustered(commit, table, changes.new_rows())
    elif is_clustered(commit, table):
        unchanged_df = changes.untouched(
            _pop_months(commit, table, changes.months_left)
        )
        _append_clustered(commit, table, changes.new_rows(), in_order=unchanged_df)
    else:
        rows = changes.untouched(commit.read(table.name)).unionByName(
            changes.new_rows()
        )
        if table.day_column:
            create_clustered_table(commit, table)
        else:
            commit.create(table.name, table.schema)
        _append_clustered(commit, table, rows)
    _record_changes(commit, table, previous_version, changes.signed())


def cluster(commit: Commit, table: Table, layout: Layout = Layout()) -> DataFrame:
    """Rewrite a whole fact table in the clustered layout, and return it as read back."""
    previous_version = commit.state(table.name).changed
    rows = commit.read(table.name)
    create_clustered_table(commit, table, layout)
    written_df = _append_clustered(commit, table, rows)
    _record_changes(commit, table, previous_version, None)
    return written_df


def compact(commit: Commit, table: Table) -> None:
    """Rewrite each month from ``get_uncompacted_months`` as one partition of a few sorted files."""
    previous_version = commit.state(table.name).changed
    months = get_uncompacted_months(commit, table)
    if months:
        _append_clustered(commit, table, _pop_months(commit, table, months))
        _record_changes(commit, table, previous_version, None)
    commit.set_mark(_compaction_marker_key(table), commit.number)


def create_clustered_table(
    commit: Commit, table: Table, layout: Layout = Layout()
) -> None:
    """Create an empty clustered fact table, replacing any existing one."""
    if (
        layout.tile_rows < 0
        or layout.tile_rows
        and (layout.order_buckets or layout.by_product)
    ):
        raise ValueError(f"tiles need a positive size, and no other option: {layout}")
    bucket_by = ("order_id", layout.order_buckets) if layout.order_buckets else None
    partitioning = {
        "partition_by": MONTH_PARTITION,
        "month_of": table.day_column,
        "bucket_by": bucket_by,
    }
    commit.create(table.name, table.schema, **partitioning)
    commit.set_mark(f"layout of {table.name}", list(layout))
    commit.set_mark(_compaction_marker_key(table), commit.number)


def is_clustered(snapshot: Snapshot, table: Table) -> bool:
    return snapshot.state(table.name).month_of is not None


def get_layout(snapshot: Snapshot, table: Table) -> Layout:
    return Layout(*snapshot.mark(f"layout of {table.name}"))


def is_compacted(snapshot: Snapshot, table: Table) -> bool:
    """Return whether the table is clustered and unchanged since clustering or last compaction."""
    version = snapshot.state(table.name).changed
    return is_clustered(snapshot, table) and version <= snapshot.mark(
        _compaction_marker_key(table)
    )


def get_uncompacted_months(snapshot: Snapshot, table: Table) -> list[str]:
    """Return the non-empty months written to since the table was last clustered or compacted."""
    new_partitions = snapshot.state(table.name).written_after(
        snapshot.mark(_compaction_marker_key(table))
    )
    return sorted(set(map(value_of, new_partitions)))


def _compaction_marker_key(table: Table) -> str:
    return f"tidied {table.name}"


def _pop_months(commit: Commit, table: Table, months: Collection) -> DataFrame:
    """Drop the partitions for the given months, and return their rows."""
    month_values = set(map(str, months))
    rows = commit.scan(table.name).filter(
        F.col("month").cast("string").isin(month_values)
    )
    commit.drop_partitions(
        table.name, lambda partition: value_of(partition) in month_values
    )
    return rows.select(*table.schema.fieldNames())


def _append_clustered(
    commit: Commit, table: Table, rows: DataFrame, in_order: DataFrame | None = None
) -> DataFrame:
    """Append ``rows`` and any ``in_order`` rows, which are pre-sorted and need no shuffle."""
    if not is_clustered(commit, table):
        return commit.append(table.name, rows)
    month = month_of(table.day_column)
    sort_cols = ["store_id", table.day_column]
    num_buckets, by_product, tile_rows = get_layout(commit, table)
    bucket_exprs = (
        [F.pmod(F.hash("order_id"), F.lit(num_buckets))] if num_buckets else []
    )
    # Add the primary key last so that even one store's rows for one day can be split across tasks.
    rows = rows.withColumn("month", month).repartitionByRange(
        "month", *bucket_exprs, *sort_cols, *table.keys
    )
    if in_order is not None:
        rows = rows.unionByName(in_order.withColumn("month", month))
    options = _parquet_write_options(ROWS_PER_ROW_GROUP)
    if tile_rows:
        options["parquet.page.row.count.limit"] = str(
            max(tile_rows // _PAGES_PER_TILE, 1)
        )
        return commit.append(
            table.name, _sort_into_tiles(rows, sort_cols, tile_rows), **options
        )
    file_sort_cols = ["product_id", *sort_cols] if by_product else sort_cols
    return commit.append(table.name, rows, file_sort_cols, **options)


def _parquet_write_options(rows_per_row_group: int) -> dict[str, str]:
    options = {"parquet.block.row.count.limit": str(rows_per_row_group)}
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    for column in _LOOKUP_COLUMNS:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.fpp#{column}"] = str(_BLOOM_FILTER_FPP)
    return options


def _sort_into_tiles(
    rows: DataFrame, sort_cols: list[str], tile_rows: int
) -> DataFrame:
    """Apply Sort-Tile-Recursive packing (Leutenegger et al., 1997) with two sorts per partition."""
    index_in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_df = rows.sortWithinPartitions("month", *sort_cols)
    tiled_df = sorted_df.withColumn("tile", F.floor(index_in_partition / tile_rows))
    return tiled_df.sortWithinPartitions(
        "month", "tile", "product_id", *sort_cols
    ).drop("tile")


def _record_changes(
    commit: Commit, table: Table, previous_version: int, signed_df: DataFrame | None
) -> None:
    change_log.record(commit, table, previous_version, signed_df)
    _refresh_statistics(commit, table)


def _refresh_statistics(commit: Commit, table: Table) -> None:
    if statistics.statistics_table_name(table) in commit.table_names:
        statistics.analyze(commit, table)
