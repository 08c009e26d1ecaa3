"""A directory of Parquet tables with atomic multi-table commits.

Every write is a plain ``DataFrame.write`` of new partitions. A commit then saves one small JSON
manifest, which lists each table's partitions and the jobs' progress, and syncs the changes to the
Spark catalog. A job that fails before that has no visible effect. No file is modified or deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfspark.operators.joins import stack
from shelfspark.operators.lookups import narrowed_to
from shelfspark.schema import Table
from shelfspark.scratch import materialize_counted, scratch_folder
from shelfspark.sources import catalog
from shelfspark.sources.catalog import COMMIT_NO, WRITE_ID, TableState, value_of
from shelfspark.sources.files import FileSystemClient
from shelfspark.sources.inputs import input_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a required table doesn't exist in the warehouse."""


class Snapshot:
    """The tables and progress markers of a warehouse as of commit ``number``."""

    spark: SparkSession
    root: str
    number: int
    _tables: dict[str, TableState]
    _marks: dict[str, Any]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    @property
    def mark_names(self) -> list[str]:
        return sorted(self._marks)

    def mark(self, name: str) -> Any:
        """Return the progress marker stored under ``name``, or None."""
        return self._marks.get(name)

    def state(self, name: str) -> TableState:
        if name not in self._tables:
            raise MissingTableError(f"the warehouse at {self.root} has no table {name}")
        return self._tables[name]

    def folders(self, name: str) -> list[str]:
        state = self.state(name)
        partition_paths = [
            f"{self.root}/{name}/{partition}" for partition in state.partitions
        ]
        return [state.source, *partition_paths] if state.source else partition_paths

    def read(self, name: str) -> DataFrame:
        return self.scan(name).select(
            *map(catalog.quoted, self.state(name).schema.fieldNames())
        )

    def scan(self, name: str, *extra_cols: Column) -> DataFrame:
        """Scan the table's current files, including partition columns and any ``extra_cols``."""
        return self._scan(name, self.state(name), *extra_cols)

    def _scan(self, name: str, state: TableState, *extra_cols: Column) -> DataFrame:
        schema = state.schema
        base_path = f"{self.root}/{name}"
        for column, data_type in state.partition_columns.items():
            if column not in schema.fieldNames():
                schema.add(column, DataType.fromDDL(data_type))
        dfs = []
        if state.partitions or not state.source:
            reader = self.spark.read.schema(schema)
            reader = (
                reader.option("basePath", base_path) if state.partitions else reader
            )
            partitions_df = reader.parquet(
                *(f"{base_path}/{partition}" for partition in state.partitions)
            )
            dfs.append(partitions_df.select("*", *extra_cols))
        if state.source:
            source_df = self.spark.read.schema(state.schema).parquet(state.source)
            dfs.append(
                source_df.select(
                    "*", F.lit(state.created).alias(COMMIT_NO), *extra_cols
                )
            )
        return stack(*dfs)


class Warehouse(Snapshot):
    """The tables under ``root``, as of when this instance was opened or last committed.

    Only one writer is supported at a time: a conflicting commit raises FileExistsError.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = self.files.absolute(root)
        manifest = {"id": uuid.uuid4().hex, "number": 0, "tables": {}, "marks": {}}
        manifest_files = [
            n
            for n in self.files.names_in(f"{self.root}/_manifests")
            if n.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads(
                self.files.read_text(f"{self.root}/_manifests/{manifest_files[-1]}")
            )
        self._id = manifest["id"]
        self.number = manifest["number"]
        self._marks = manifest["marks"]
        self._tables = {
            name: TableState(**state) for name, state in manifest["tables"].items()
        }
        self._database = f"shelfspark_{uuid.uuid5(uuid.UUID(self._id), self.root).hex}"
        self._entered: dict[str, TableState] = {}
        self._entering = threading.Lock()

    def read(self, name: str) -> DataFrame:
        """Read a table. Partitioned tables are read from the catalog via ``table``."""
        state = self.state(name)
        if not state.partition_by:
            return self.spark.read.schema(state.schema).parquet(*self.folders(name))
        return self.table(name).select(*map(catalog.quoted, state.schema.fieldNames()))

    def table(self, name: str) -> DataFrame:
        """Read a partitioned table from the catalog, which reflects the latest commit."""
        return self.spark.table(
            catalog.table_name(self._database, name, self._enter(name))
        )

    def view_name(self, name: str) -> str:
        """Return the qualified name of the table's view, which every commit keeps up to date."""
        self._enter(name)
        return catalog.qualified_name(self._database, name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes, and commit them atomically if the block exits without an error."""
        yield (pending := Commit(self))
        tables = {name: asdict(state) for name, state in pending._tables.items()}
        manifest = {
            "id": self._id,
            "number": pending.number,
            "tables": tables,
            "marks": pending._marks,
        }
        self.files.create_text(self._pointer_path(pending.number), json.dumps(manifest))
        changed_tables = [
            name for name in tables if pending._tables[name] != self._tables.get(name)
        ]
        self.number, self._tables, self._marks = (
            pending.number,
            pending._tables,
            pending._marks,
        )
        for name in changed_tables:
            if self.spark.catalog.tableExists(
                catalog.qualified_name(self._database, name)
            ):
                self._enter(name)

    def create_missing(
        self, schemas: Mapping[str, StructType], **table_options: Any
    ) -> None:
        """Create an empty table for each name in ``schemas`` that doesn't exist yet."""
        missing = schemas.keys() - set(self.table_names)
        if missing:
            with self.commit() as commit:
                for name in missing:
                    commit.create(name, schemas[name], **table_options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return it as read back."""
        with self.commit() as commit:
            return commit.replace(name, df)

    def export_folder(self, table: Table) -> str:
        """Return the default directory for the table's CSV exports."""
        return f"{self.root}/exports/{table.name}"

    def _pointer_path(self, commit_no: int) -> str:
        return f"{self.root}/_manifests/{commit_no:012d}.json"

    def _enter(self, name: str) -> TableState:
        """Sync the table's catalog entry to the latest commit by any writer; return that state."""
        if self.files.is_file(self._pointer_path(self.number + 1)):
            return Warehouse(self.spark, self.root)._enter(name)
        state = self.state(name)
        with self._entering:
            if self._entered.get(name) != state:
                catalog.create_database(self.spark, self._database, self.root)
                catalog.sync_table(
                    self.spark, self._database, name, f"{self.root}/{name}", state
                )
                self._entered[name] = state
        return state


class Commit(Snapshot):
    """A snapshot that includes staged writes. Each write returns its rows as read back."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.files = warehouse.files
        self.root = warehouse.root
        self.number = warehouse.number + 1
        self._tables = dict(warehouse._tables)
        self._marks = dict(warehouse._marks)

    def create(self, name: str, schema: StructType, **table_options: Any) -> None:
        """Create or replace the table. ``table_options`` sets additional ``TableState`` fields."""
        self._tables[name] = TableState(
            schema.jsonValue(), self.number, self.number, **table_options
        )

    def append(
        self, name: str, df: DataFrame, sort_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Append ``df`` with the given Parquet options. It must include any partition column."""
        if name not in self._tables:
            self.create(name, df.schema)
        state = self.state(name)
        new_partitions = [
            f"{COMMIT_NO}={self.number}/{WRITE_ID}=w{uuid.uuid4().hex[:12]}"
        ]
        output_path = f"{self.root}/{name}/{new_partitions[0]}"
        _write(df, output_path, state, sort_by, options)
        if state.partition_by:
            new_partitions = [
                f"{new_partitions[0]}/{n}"
                for n in self.files.names_in(output_path)
                if "=" in n
            ]
            if _NULL_PARTITION in map(value_of, new_partitions):
                raise ValueError(f"some rows of {name} have no {state.partition_by[0]}")
        written_df = self._scan(
            name, replace(state, source=None, partitions=new_partitions)
        )
        # An empty unpartitioned write still creates a file, but must not count as a change.
        if (
            state.partition_by
            or state.changed == self.number
            or not written_df.isEmpty()
        ):
            self._set_partitions(name, [*state.partitions, *new_partitions])
        return written_df.select(*map(catalog.quoted, state.schema.fieldNames()))

    def append_missing(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append only rows whose key isn't in the table yet, so reruns are idempotent."""
        if name in self._tables:
            df, row_count = materialize_counted(df)
            df = df.join(
                narrowed_to(self.read(name), df, row_count, key), key, "left_anti"
            )
        return self.append(name, df)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        self.create(name, df.schema)
        return self.append(name, df)

    def replace_partitions(
        self, name: str, df: DataFrame, values: Collection
    ) -> DataFrame:
        """Overwrite the partitions matching ``values`` with ``df``."""
        partition_values = set(map(str, values))
        self.drop_partitions(
            name, lambda partition: value_of(partition) in partition_values
        )
        # Rebalancing writes one file per small partition while still splitting large ones.
        return self.append(name, df.hint("rebalance", self.state(name).partition_by[0]))

    def drop_partitions(self, name: str, should_drop: Callable[[str], bool]) -> None:
        self._set_partitions(
            name, [p for p in self.state(name).partitions if not should_drop(p)]
        )

    def set_statistics(self, name: str, statistics: dict[str, Any]) -> None:
        """Set optimizer statistics, which remain valid until the table's data changes."""
        self._tables[name] = replace(self.state(name), statistics=statistics)

    def set_mark(self, name: str, value: Any = True) -> None:
        """Record progress atomically with the data, so a restart neither skips nor repeats work."""
        self._marks[name] = value

    def _set_partitions(self, name: str, partitions: list[str]) -> None:
        if partitions != list(self.state(name).partitions):
            updates = {
                "partitions": partitions,
                "changed": self.number,
                "statistics": None,
            }
            self._tables[name] = replace(self.state(name), **updates)


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse initialized with the given input tables.

    The input files are referenced rather than copied, and are never modified.
    """
    warehouse = create_scratch_warehouse(spark)
    with warehouse.commit() as commit:
        for table in tables:
            source_path = warehouse.files.absolute(input_path(data_dir, table))
            commit.create(table.name, table.schema, source=source_path)
    return warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, scratch_folder(spark))


def conform_to_table(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the table schema. A null ``created_timestamp`` becomes the current time."""
    missing_fields = [
        f for f in table.schema if f.name not in (*df.columns, *table.supplied_columns)
    ]
    df = df.select(
        "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
    )
    if "created_timestamp" in table.schema.fieldNames():
        created_timestamp = F.coalesce("created_timestamp", F.localtimestamp())
        df = df.withColumn("created_timestamp", created_timestamp)
    return df.select(*(F.col(f.name).cast(f.dataType) for f in table.schema))


def _write(
    df: DataFrame,
    output_path: str,
    state: TableState,
    sort_by: Sequence[str],
    options: dict[str, str],
) -> None:
    partition_by = list(state.partition_by or ())[:1]
    if sort_by and not state.bucket_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.options(**_encoding_options(df), **options)
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    if not state.bucket_by:
        return writer.parquet(output_path)
    # Bucketing requires saveAsTable. The staging table is external, so dropping it keeps the files.
    bucket_col, num_buckets = state.bucket_by
    writer = writer.bucketBy(num_buckets, bucket_col)
    staging_table = f"shelfspark_{uuid.uuid4().hex}"
    writer.sortBy(*sort_by or [bucket_col]).saveAsTable(
        staging_table, format="parquet", path=output_path
    )
    df.sparkSession.sql(f"DROP TABLE {staging_table}")


def _encoding_options(df: DataFrame) -> dict[str, str]:
    """Use delta instead of dictionary encoding for numbers, which halves fact table size."""
    non_string_cols = [name for name, data_type in df.dtypes if data_type != "string"]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in non_string_cols
    }
    return {"parquet.writer.version": "v2", **dictionary_options}
