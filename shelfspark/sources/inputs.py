"""Typed readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.schema import Table

FILES_PER_BATCH = 1000


def input_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.input_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the table as a file stream, including files that arrive later."""
    parent_dir, _, name = input_path(data_dir, table).rpartition("/")
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a single file path, but accepts a glob that matches one.
    return reader.parquet(f"{parent_dir}/{{{name}}}")
