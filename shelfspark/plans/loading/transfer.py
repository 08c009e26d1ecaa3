"""Lossless export and import of a whole warehouse as CSV."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.csv_fields import format_record
from shelfspark.operators.joins import stack
from shelfspark.plans.loading.csv_loads import load_files
from shelfspark.plans.maintenance.quarantine import validate_tables
from shelfspark.schema import STAR_TABLES, Table
from shelfspark.session import run_concurrently
from shelfspark.sources.csv_files import export_csv
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def table_folders(base_dir: str) -> dict[Table, str]:
    return {table: f"{base_dir}/{table.name}" for table in STAR_TABLES}


def export_warehouse(source: Star, folders: Mapping[Table, str]) -> dict[str, int]:
    """Export the rows that a strict load accepts, and return the rejected row count per table."""
    results = validate_tables(source)
    exports = [
        partial(export_csv, results[t].kept, t, folder) for t, folder in folders.items()
    ]
    run_concurrently(source.stores.sparkSession, exports)
    rejected_counts = {table.name: results[table].broken_count for table in folders}
    for name, count in rejected_counts.items():
        log.info("%d rows of %s break its rules and were not exported", count, name)
    return rejected_counts


def import_warehouse(warehouse: Warehouse, folders: Mapping[Table, str]) -> None:
    """Create any missing tables, then load the folders in one atomic commit."""
    warehouse.create_missing({table.name: table.schema for table in STAR_TABLES})
    load_files(warehouse, folders)


def to_csv_records(star: Star) -> DataFrame:
    """Serialize every row of the four tables as CSV so that two warehouses can be compared."""

    def serialize(table: Table) -> DataFrame:
        record = format_record(table.supplied_schema)
        return star.read(table).select(F.lit(table.name), table.keys[0], record)

    return stack(
        *(
            serialize(table).toDF("table_name", "row_id", "record")
            for table in STAR_TABLES
        )
    )
