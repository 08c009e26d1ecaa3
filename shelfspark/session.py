"""Spark session setup, parallelism and broadcast sizing, and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

Result = TypeVar("Result")

# These settings do not affect results, so jobs can also run in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.cbo.planStats.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_JOBS = 8
_SLOT_BYTES = 8
# Assumed bytes per variable-length value. Data too large to broadcast at this size is not measured.
_VARIABLE_BYTES = 256
_LOOKUP_THRESHOLD_MULTIPLIER = 32


def open_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfspark")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which for a scan is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether ``df`` fits within the session's broadcast join threshold.

    Spark greatly overestimates sizes after a join or filter. If ``row_count`` is given, the size is
    computed from it and the column widths instead. Measuring variable-length columns triggers a
    job, so a DataFrame that has any should be materialized or cheap to compute.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if row_count is None:
        return estimated_bytes(df) <= threshold
    if row_count * _estimate_value_bytes(df.schema, _VARIABLE_BYTES) > threshold:
        return False
    size_expr = _variable_length_bytes(F.col("row"), df.schema)
    if size_expr is None or not row_count:
        return True
    variable_bytes = (
        df.select(F.struct("*").alias("row")).agg(F.sum(size_expr)).first()[0] or 0
    )
    return row_count * _estimate_value_bytes(df.schema) + variable_bytes <= threshold


def fits_lookup_broadcast(lookup_df: DataFrame, row_count: int) -> bool:
    """Return whether to broadcast a numeric table whose rows are each looked up hundreds of times.

    Shuffling the other side would cost proportionally more, so the session's threshold is scaled by
    ``_LOOKUP_THRESHOLD_MULTIPLIER``, to 320 MB by default. Returns False if broadcasts are off.
    """
    return fits_broadcast(
        lookup_df, math.ceil(row_count / _LOOKUP_THRESHOLD_MULTIPLIER)
    )


def _estimate_value_bytes(data_type: DataType, variable_bytes: int = 0) -> int:
    """Estimate a value's in-row size, adding ``variable_bytes`` per variable-length field."""
    if isinstance(data_type, StructType):
        return _SLOT_BYTES + sum(
            _estimate_value_bytes(field.dataType, variable_bytes) for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return _SLOT_BYTES + variable_bytes
    return _SLOT_BYTES


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return a value's size beyond ``_estimate_value_bytes``, or None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        sizes = [F.octet_length(value)]
    elif isinstance(data_type, StructType):
        sizes = [
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, MapType):
        arrays = (F.map_keys(value), data_type.keyType), (
            F.map_values(value),
            data_type.valueType,
        )
        sizes = [
            _variable_length_bytes(array, ArrayType(element_type))
            for array, element_type in arrays
        ]
    elif isinstance(data_type, ArrayType):

        def add_element_bytes(acc: Column, element: Column) -> Column:
            size_expr = _variable_length_bytes(element, data_type.elementType)
            return (
                acc
                + _estimate_value_bytes(data_type.elementType)
                + (0 if size_expr is None else size_expr)
            )

        sizes = [F.aggregate(value, F.lit(0).cast("long"), add_element_bytes)]
    else:
        sizes = []
    terms = [
        F.coalesce(size, F.lit(0)).cast("long") for size in sizes if size is not None
    ]
    return sum(terms[1:], terms[0]) if terms else None


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
