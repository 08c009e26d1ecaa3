"""CSV ingestion with table constraints enforced. Each load is applied atomically.

``load_records`` ingests raw records from a landing table, any number of loads at once.
``load_files`` ingests a single load directly from CSV files.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.csv_fields import with_typed_fields
from shelfspark.functions.logic import any_of
from shelfspark.functions.measures import sum_if
from shelfspark.operators.constraints import (
    ConstraintViolation,
    count_violations,
    failed_checks,
    find_first_key_occurrences,
    has_missing_required,
)
from shelfspark.operators.joins import join_dimension, stack
from shelfspark.operators.lookups import narrowed_to
from shelfspark.schema import CSV_SOURCES, Table
from shelfspark.scratch import materialize, materialize_counted
from shelfspark.session import estimated_bytes, run_concurrently, task_count
from shelfspark.sources.csv_files import read_csv
from shelfspark.sources.tables import append_rows
from shelfspark.sources.warehouse import Warehouse, conform_to_table

log = logging.getLogger(__name__)

LOAD_JOURNAL = "csv_loads"
CSV_QUARANTINE = "csv_quarantine"

_FILE_KEYS = ["load_id", "target"]
_HEADER_RECORD = 1
_BYTES_PER_TASK = 1 << 18


class LoadOutcome(NamedTuple):
    """``loads`` has one status row per load; ``added`` has each table's new rows as read back."""

    loads: DataFrame
    added: dict[Table, DataFrame]
    failed_loads: int


class ParsedRecords(NamedTuple):
    rows: DataFrame
    row_count: int


def parse_records(records: DataFrame, table: Table) -> ParsedRecords:
    """Parse non-header records into typed columns, with the first row-level error as ``fault``.

    ``fault`` is "format", "missing", "range" or null. Decimals are rounded to their column's scale,
    half away from zero. The rows are materialized to avoid parsing them again for every check.
    """
    records = _repartition_for_parsing(
        records.filter(F.col("record_no") != _HEADER_RECORD)
    )
    records = records.select("record_id", "load_id", "record")
    error_type = (
        F.when(F.col("malformed"), "format")
        .when(has_missing_required(table), "missing")
        .when(any_of(failed_checks(table).values()), "range")
    )
    typed = with_typed_fields(records, table.supplied_schema)
    validated = typed.withColumn("fault", error_type).drop("malformed")
    return ParsedRecords(*materialize_counted(validated, columnar=True))


def validate_records(
    parsed: ParsedRecords, table: Table, warehouse: Warehouse
) -> DataFrame:
    """Return each parsed record's rejection ``reason``, or null if the record is valid.

    A well-formed record counts in duplicate detection even if it or its load fails for another
    reason.
    """
    rows, count = parsed
    well_formed = rows.filter(~F.col("fault").eqNullSafe("format"))
    first_ids = find_first_key_occurrences(
        well_formed, count, table, "record_id", warehouse.read(table.name)
    )
    reason = F.when(F.col("is_first").isNull(), "duplicate")
    if table.foreign_key:
        _, key, parent = table.foreign_key
        parents = narrowed_to(warehouse.read(parent.name), rows, count, key)
        parents = parents.select(key, F.lit(True).alias("has_parent"))
        # A small batch prefilters the parents to its keys, so its row count bounds both join sides.
        rows = join_dimension(
            rows, parents, key, "left", spread_by="record_id", at_most=count
        )
        reason = reason.when(F.col("has_parent").isNull(), "orphan")
    flagged = rows.join(
        first_ids.withColumn("is_first", F.lit(True)), "record_id", "left"
    )
    return flagged.select(
        "record_id", "load_id", F.coalesce("fault", reason).alias("reason")
    )


def load_records(
    warehouse: Warehouse, sources: Mapping[Table, DataFrame]
) -> LoadOutcome:
    """Append the loads that have no rejected record in any source.

    Rows are committed atomically with the journal, which holds the latest outcome of every file. A
    rerun skips the files already applied and revalidates the others. Either way, the result has
    one status row per input load.
    """
    spark = warehouse.spark
    pending = {
        table: _filter_unapplied(warehouse, table, rows)
        for table, rows in sources.items()
    }
    parse_tasks = [
        partial(parse_records, rows, table) for table, rows in pending.items()
    ]
    parsed = dict(zip(pending, run_concurrently(spark, parse_tasks)))
    validated = {
        table: validate_records(rows, table, warehouse)
        for table, rows in parsed.items()
    }
    is_header = F.col("record_no") == _HEADER_RECORD
    headers = {
        table: rows.filter(is_header).select("load_id")
        for table, rows in pending.items()
    }
    journal = input_outcomes = outcomes = materialize(
        _file_outcomes(
            stack(_union_with_target(validated), _union_with_target(headers))
        ),
        columnar=True,
    )
    if LOAD_JOURNAL in warehouse.table_names:
        journal = stack(
            outcomes,
            warehouse.read(LOAD_JOURNAL).join(outcomes, _FILE_KEYS, "left_anti"),
        )
        input_outcomes = journal.join(
            _union_with_target(sources).select(*_FILE_KEYS).distinct(), _FILE_KEYS
        )
    loads = _load_outcomes(input_outcomes)
    committed = outcomes.filter("committed").select("load_id").distinct()
    with warehouse.commit() as commit:
        commit.replace(LOAD_JOURNAL, journal)

        def append_to_table(table: Table) -> tuple[Table, DataFrame]:
            rows = join_dimension(
                parsed[table].rows, committed, "load_id", spread_by="record_id"
            )
            return table, append_rows(commit, table, conform_to_table(rows, table))

        added = dict(
            run_concurrently(
                spark, [partial(append_to_table, table) for table in parsed]
            )
        )

    failed_loads = loads.filter(~F.col("committed")).count()
    if failed_loads:
        log.warning(
            "%d loads failed; the table %s lists them", failed_loads, LOAD_JOURNAL
        )
    return LoadOutcome(loads, added, failed_loads)


def quarantine_bad_records(
    warehouse: Warehouse, sources: Mapping[Table, DataFrame]
) -> DataFrame:
    """Quarantine every record that would fail its load, with its position, reason and raw text."""

    def find_rejected(table: Table) -> DataFrame:
        validated = validate_records(
            parse_records(sources[table], table), table, warehouse
        )
        return to_quarantine_rows(validated, sources[table], table)

    rejected_dfs = run_concurrently(
        warehouse.spark, [partial(find_rejected, table) for table in sources]
    )
    return warehouse.publish(CSV_QUARANTINE, stack(*rejected_dfs))


def to_quarantine_rows(
    validated: DataFrame, records: DataFrame, table: Table
) -> DataFrame:
    """Convert the records that have a rejection ``reason`` to quarantine table rows."""
    reasons = validated.filter(F.col("reason").isNotNull()).select(
        "record_id", "reason"
    )
    source = F.lit(CSV_SOURCES[table].name).alias("source")
    return records.join(reasons, "record_id").select(
        source, "record_id", "load_id", "record_no", "reason", "record"
    )


def load_files(
    warehouse: Warehouse, paths: Mapping[Table, str]
) -> dict[Table, DataFrame]:
    """Append a CSV file or folder to each table, or raise before anything is written.

    A malformed record, a constraint violation or a path without CSV files fails the whole load. A
    foreign key may reference an existing row or one in the same load.
    """
    spark = warehouse.spark
    read_tasks = [
        partial(read_csv, spark, path, table) for table, path in paths.items()
    ]
    incoming = dict(zip(paths, run_concurrently(spark, read_tasks)))

    def check_constraints(table: Table) -> None:
        parents = None
        if table.foreign_key:
            parent = table.foreign_key.parent
            parents = warehouse.read(parent.name)
            parents = (
                stack(parents, incoming[parent]) if parent in incoming else parents
            )
        counts = count_violations(
            incoming[table], table, parents, warehouse.read(table.name)
        )
        violations = [
            f"{row.rule} ({row.breaches})" for row in counts.collect() if row.breaches
        ]
        if violations:
            raise ConstraintViolation(
                f"{paths[table]} breaks rules: {', '.join(violations)}"
            )

    run_concurrently(spark, [partial(check_constraints, table) for table in paths])
    with warehouse.commit() as commit:
        writes = [
            partial(append_rows, commit, t, conform_to_table(incoming[t], t))
            for t in paths
        ]
        return dict(zip(paths, run_concurrently(spark, writes)))


def _repartition_for_parsing(records: DataFrame) -> DataFrame:
    """Repartition the records if too few input files would limit parallelism.

    Parsing costs far more than a shuffle, and a few highly compressed files yield few tasks.
    """
    num_partitions = min(
        estimated_bytes(records) // _BYTES_PER_TASK, task_count(records.sparkSession)
    )
    has_few_files = 0 < len(records.inputFiles()) < num_partitions
    return (
        records.repartition(num_partitions, "record_id") if has_few_files else records
    )


def _filter_unapplied(
    warehouse: Warehouse, table: Table, records: DataFrame
) -> DataFrame:
    if LOAD_JOURNAL not in warehouse.table_names:
        return records
    journal = warehouse.read(LOAD_JOURNAL)
    applied = journal.filter(
        F.col("committed") & (F.col("target") == table.name)
    ).select("load_id")
    return join_dimension(
        records, applied, "load_id", "left_anti", spread_by="record_id"
    )


def _union_with_target(dfs: Mapping[Table, DataFrame]) -> DataFrame:
    return stack(
        *(df.withColumn("target", F.lit(table.name)) for table, df in dfs.items())
    )


def _file_outcomes(validated: DataFrame) -> DataFrame:
    """Return each file's record counts and whether its load can be committed.

    Header rows have a null ``record_id``, so they give an empty file a row without being counted.
    """
    file_counts = validated.groupBy(*_FILE_KEYS).agg(
        F.count("record_id").alias("records"), F.count("reason").alias("bad_records")
    )
    bad_records_in_load = F.sum("bad_records").over(Window.partitionBy("load_id"))
    return file_counts.withColumn("committed", bad_records_in_load == 0)


def _load_outcomes(file_outcomes: DataFrame) -> DataFrame:
    def count_added(table: Table) -> Column:
        return sum_if(F.col("committed") & (F.col("target") == table.name), "records")

    return file_outcomes.groupBy("load_id").agg(
        F.sum("records").alias("records"),
        F.sum("bad_records").alias("bad_records"),
        F.bool_and("committed").alias("committed"),
        *(count_added(table).alias(f"{table.name}_added") for table in CSV_SOURCES),
    )
