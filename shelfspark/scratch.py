"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import task_count

_root_lock = threading.Lock()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, configured by ``spark.checkpoint.dir``.

    Local sessions default to a subdirectory of the SQL warehouse. The setting is required on a
    cluster, where the warehouse directory may be on a single node's local disk.
    """
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shelfspark-scratch"
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused directory path under the scratch root."""
    return f"{scratch_root(spark)}/shelfspark-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, columnar: bool = False) -> DataFrame:
    """Compute ``rows`` once and return the result with its lineage truncated.

    Uses a checkpoint by default, which has less setup overhead. ``columnar`` writes Parquet
    instead, which is better for large or repeatedly scanned DataFrames.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    if not columnar:
        return rows.checkpoint()
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and immediately clean up the upstream shuffle files.

    The files would otherwise use executor disk space until a later garbage collection.
    """
    materialized_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def materialize_bucketed(rows: DataFrame, *keys: str) -> DataFrame:
    """Materialize ``rows`` in sorted buckets to avoid reshuffling them in joins on ``keys``."""
    spark = rows.sparkSession
    table = f"shelfspark_{uuid.uuid4().hex}"
    writer = rows.repartition(task_count(spark), *keys).write.bucketBy(
        task_count(spark), *keys
    )
    writer.sortBy(*keys).saveAsTable(
        table, format="parquet", path=scratch_folder(spark)
    )
    bucketed_df = spark.table(table)
    # Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
    spark.sql(f"DROP TABLE {table}")
    return bucketed_df


def materialize_with_metrics(
    rows: DataFrame, columnar: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_exprs), columnar),
        observation.get,
    )


def materialize_counted(
    rows: DataFrame, columnar: bool = False
) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(
        rows, columnar, count=F.count("*")
    )
    return materialized_df, metrics["count"]
