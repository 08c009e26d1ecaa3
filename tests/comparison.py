"""Test helpers for comparing Spark results with DuckDB and inspecting plans and metrics."""

from __future__ import annotations

import io
import json
import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def disable_broadcast_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable automatic broadcast joins to simulate large tables."""
    return broadcast_limit(spark, -1)


@contextmanager
def broadcast_limit(spark: SparkSession, size: int) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size))
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame, casting decimal columns to double."""
    casts = {
        name: df[name].cast("double") for name, dtype in df.dtypes if "decimal" in dtype
    }
    return df.withColumns(casts).toArrow().to_pandas()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def capture_job_plans(job: Callable[[], DataFrame]) -> str:
    """Run a job and return the query plans of its checkpoints, Parquet writes and final result."""
    plans = []
    checkpoint = ClassicDataFrame.checkpoint
    parquet = DataFrameWriter.parquet

    def capture_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return checkpoint(df)

    def capture_parquet_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        parquet(writer, *args, **kwargs)

    with (
        patch.object(ClassicDataFrame, "checkpoint", capture_checkpoint),
        patch.object(DataFrameWriter, "parquet", capture_parquet_write),
    ):
        plans.append(get_query_plan(job()))
    return "\n".join(plans)


@dataclass
class JobMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Count the rows read and shuffled within the block, using an event log parsed on exit."""
    metrics = JobMetrics()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, (Path(log_dir) / "block").read_text().splitlines()
        ):
            if task := event.get("Task Metrics"):
                metrics.rows_read += task["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
):
    """Assert that rows match, comparing floats to a tolerance of 1e-9 and other values exactly."""
    actual, expected = list(actual), list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str):
    """Assert that ``df`` has the same columns and rows as the result of a DuckDB query.

    Row order is also checked if the query ends with an ORDER BY on its own line.
    """
    expected = connect_duckdb(data_dir).execute(query)
    columns = [column[0] for column in expected.description]
    assert df.columns == columns, f"{df.columns} != {columns}"
    ordered = bool(re.search(r"\nORDER BY .*\n\Z", query))
    assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> list:
    return [(v is None, round(v, 5) if isinstance(v, float) else v) for v in row]
