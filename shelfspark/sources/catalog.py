"""Register warehouse tables as partitioned external tables in the Spark catalog.

This enables partition pruning, bucketed joins and statistics-based planning. Tables are updated by
adding and dropping partitions, which never deletes files because all tables are external.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelfspark.schema import FIRST_ORDER_DAY, LAST_ORDER_DAY, STAR_TABLES, Table

# Every table is partitioned by the commit and the write that added its rows.
COMMIT_NO, WRITE_ID = "commit_no", "write_id"

_STAR_TABLES_BY_NAME = {table.name: table for table in STAR_TABLES}
_PARTITIONS_PER_STATEMENT = 100
_ALLOWED_MONTHS = {
    f"{date.fromordinal(day):%Y-%m-01}"
    for day in range(FIRST_ORDER_DAY.toordinal(), LAST_ORDER_DAY.toordinal() + 1)
}


@dataclass(frozen=True)
class TableState:
    """Table metadata normally kept in a metastore, for sessions that run without one.

    ``partition_by`` is the name and type of an additional partition column. If that is a month,
    ``month_of`` is the date column it derives from. ``bucket_by`` is a column and a bucket count.
    ``source`` is the path to external Parquet data holding the table's initial rows. ``created``
    and ``changed`` are commit numbers.
    """

    columns: dict[str, Any]
    created: int
    changed: int
    partition_by: Sequence[str] | None = None
    month_of: str | None = None
    bucket_by: Sequence[Any] | None = None
    source: str | None = None
    partitions: Sequence[str] = ()
    statistics: dict[str, Any] | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def partition_columns(self) -> dict[str, str]:
        extra_columns = [self.partition_by] if self.partition_by else []
        return dict([(COMMIT_NO, "bigint"), (WRITE_ID, "string"), *extra_columns])

    def written_after(self, commit_no: int) -> list[str]:
        return [
            partition
            for partition in self.partitions
            if parse_commit_number(partition) > commit_no
        ]


def parse_commit_number(partition: str) -> int:
    return int(_parse_partition_values(partition)[COMMIT_NO])


def value_of(partition: str) -> str | None:
    """Return the value of the table's ``partition_by`` column, or None if it has none."""
    return next(iter([*_parse_partition_values(partition).values()][2:]), None)


def table_name(database: str, name: str, state: TableState) -> str:
    """Return the backing table's name, unique per definition so no definition is ever altered."""
    definition = [
        state.schema.simpleString(),
        state.partition_columns,
        *(state.bucket_by or ()),
    ]
    return qualified_name(database, f"{name}_{_hash_definition(definition)}")


def sync_table(
    spark: SparkSession, database: str, name: str, folder: str, state: TableState
):
    """Sync a table's partitions, statistics and view ``name`` with ``state``."""
    backing_table = table_name(database, name, state)
    partition_columns = state.partition_columns
    layout = f"PARTITIONED BY ({', '.join(map(quoted, partition_columns))})"
    if state.bucket_by:
        layout += f" CLUSTERED BY ({quoted(state.bucket_by[0])}) INTO {state.bucket_by[1]} BUCKETS"
    _create_table(
        spark,
        backing_table,
        _get_column_types(state.schema) | partition_columns,
        folder,
        layout,
    )

    existing_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
    }
    for specs in _batch_partition_specs(existing_partitions - set(state.partitions)):
        spark.sql(f"ALTER TABLE {backing_table} DROP {', '.join(specs)}")
    for specs in _batch_partition_specs(set(state.partitions) - existing_partitions):
        spark.sql(f"ALTER TABLE {backing_table} ADD {' '.join(specs)}")

    base_tables = [backing_table] if state.partitions or not state.source else []
    if state.source:
        base_tables.append(
            qualified_name(
                database, f"{name}_{_hash_definition([state.source, state.created])}"
            )
        )
        _create_table(
            spark, base_tables[-1], _get_column_types(state.schema), state.source
        )
    if state.statistics and len(base_tables) == 1:
        _set_statistics(spark, base_tables[0], state.statistics)
    elif not state.partition_by:
        for table in base_tables:
            spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")

    columns = ", ".join(map(quoted, state.schema.fieldNames()))
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM {table} stored" for table in base_tables
    )
    create_view(
        spark, database, name, state.schema, query + _partition_pruning_join(state)
    )


def create_view(
    spark: SparkSession, database: str, name: str, schema: StructType, query: str
):
    """Create or replace a view, applying any comments declared for the table of the same name."""
    table = _STAR_TABLES_BY_NAME.get(name) or Table(name, schema)
    comments = {
        name: f" COMMENT {sql_literal(text)}"
        for name, text in table.column_comments.items()
    }
    columns = ", ".join(
        quoted(column) + comments.get(column, "") for column in schema.fieldNames()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name(database, name)} ({columns}) "
        f"COMMENT {sql_literal(table.comment)} AS {query}"
    )


def create_database(spark: SparkSession, database: str, root: str) -> None:
    location = sql_literal(f"{root}/_database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")


def qualified_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_pruning_join(state: TableState) -> str:
    """Build a semi join that keeps every row but lets date filters prune month partitions.

    Spark cannot infer the month partition from the date column. It does propagate a date filter to
    a calendar joined on that column, and then scans only the partitions of the remaining months.
    The calendar covers the table's existing months plus all months the constraints allow, so it has
    the same bound as the partitions, and a query defined before a load still sees that load's rows.
    """
    if not state.month_of:
        return ""
    months = sorted({*_ALLOWED_MONTHS, *map(value_of, state.partitions)})
    month_literals = ", ".join(f"DATE '{month}'" for month in months)
    return f"""
        LEFT SEMI JOIN (
            SELECT /*+ BROADCAST */ month, explode(sequence(month, last_day(month))) AS day
            FROM VALUES {month_literals} AS months(month)) calendar
        ON stored.month = calendar.month AND stored.{quoted(state.month_of)} = calendar.day
    """


def _create_table(
    spark: SparkSession,
    full_name: str,
    types: dict[str, str],
    location: str,
    layout: str = "",
) -> None:
    columns = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in types.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({columns}) USING parquet {layout} "
        f"LOCATION {sql_literal(location)}"
    )


def _set_statistics(
    spark: SparkSession, full_name: str, statistics: dict[str, Any]
) -> None:
    """Set catalog statistics without the full scan that ``ANALYZE TABLE ... FOR COLUMNS`` needs."""
    jvm = spark._jvm
    session_state = spark._jsparkSession.sessionState()
    # Pass the statistics as JSON because Py4J cannot pass Scala BigInt values.
    jackson = jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper()
    mapper.registerModule(jackson.module.scala.DefaultScalaModule())
    mapper.configure(jackson.databind.DeserializationFeature.USE_LONG_FOR_INTS, True)
    stats_class = jvm.java.lang.Class.forName(
        "org.apache.spark.sql.catalyst.catalog.CatalogStatistics"
    )
    catalog_stats = jvm.scala.Some(
        mapper.readValue(json.dumps(statistics), stats_class)
    )
    session_state.catalog().alterTableStats(
        session_state.sqlParser().parseTableIdentifier(full_name), catalog_stats
    )


def _batch_partition_specs(partitions: Iterable[str]) -> list[list[str]]:
    pairs = (
        _parse_partition_values(partition).items() for partition in sorted(partitions)
    )
    specs = [
        f"PARTITION ({', '.join(f'{quoted(k)} = {sql_literal(v)}' for k, v in p)})"
        for p in pairs
    ]
    batch_size = _PARTITIONS_PER_STATEMENT
    return [
        specs[start : start + batch_size] for start in range(0, len(specs), batch_size)
    ]


def _parse_partition_values(partition: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in partition.split("/"))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _hash_definition(definition: list) -> str:
    return f"{zlib.crc32(repr(definition).encode()):08x}"
