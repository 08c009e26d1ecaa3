from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from shelfspark.schema import ORDERS, PRODUCTS, STORES
from shelfspark.scratch import materialize, scratch_folder, scratch_root
from shelfspark.sources import catalog
from shelfspark.sources.sql_catalog import register_table, register_views
from shelfspark.sources.warehouse import Warehouse, create_working_copy
from tests.datasets import make_dataframe, order


def read_ids(warehouse: Warehouse, table_name: str) -> list[int]:
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return sorted(row.id for row in reopened.read(table_name).collect())


def test_failed_commit_leaves_tables_unchanged(spark, warehouse):
    warehouse.publish("a", spark.range(2))
    with pytest.raises(InterruptedError), warehouse.commit() as commit:
        commit.append("a", spark.range(5, 7))
        commit.append("b", spark.range(3))
        commit.set_mark("done")
        raise InterruptedError
    assert read_ids(warehouse, "a") == [0, 1]
    assert warehouse.table_names == ["a"] and warehouse.mark("done") is None


def test_stale_snapshot_is_readable_but_rejects_writes(spark, warehouse):
    warehouse.publish("a", spark.range(2))
    stale_snapshot = Warehouse(spark, warehouse.root)
    warehouse.publish("a", spark.range(7, 8))
    assert stale_snapshot.read("a").count() == 2
    with pytest.raises(FileExistsError):
        stale_snapshot.publish("a", spark.range(9))
    assert read_ids(warehouse, "a") == [7]


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    def with_partition_column(df):
        return df.withColumn("part", (F.col("id") % 3).cast("int"))

    with warehouse.commit() as commit:
        commit.create("a", spark.range(0).schema, partition_by=("part", "int"))
        commit.append("a", with_partition_column(spark.range(6)))
    before = set(warehouse.folders("a"))
    with warehouse.commit() as commit:
        commit.replace_partitions("a", with_partition_column(spark.range(10, 11)), [1])
    assert read_ids(warehouse, "a") == [0, 2, 3, 5, 10]
    assert [folder[-6:] for folder in before - set(warehouse.folders("a"))] == [
        "part=1"
    ]
    with pytest.raises(ValueError, match="have no part"), warehouse.commit() as commit:
        commit.append(
            "a",
            with_partition_column(
                spark.range(1).select(F.lit(None).cast("long").alias("id"))
            ),
        )


def test_append_missing_is_noop_when_all_keys_exist(spark, warehouse):
    warehouse.publish("a", spark.range(2))
    before = warehouse.state("a")
    with warehouse.commit() as commit:
        commit.append_missing("a", spark.range(2), "id")
    assert warehouse.state("a") == before


def test_register_table_repairs_stale_catalog_after_interrupted_publish(
    spark, warehouse, monkeypatch
):
    warehouse.publish("a", spark.range(2))
    register_table(warehouse, "a", "mended")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(catalog, "create_view", Mock(side_effect=InterruptedError))
        warehouse.publish("a", spark.range(5).withColumn("id", F.col("id").cast("int")))
    assert spark.table("mended.a").count() == 2
    register_table(Warehouse(spark, warehouse.root), "a", "mended")
    assert spark.table("mended.a").count() == 5


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table orders"):
        warehouse.read("orders")


def test_working_copy_is_queryable_via_sql_and_does_not_modify_source(
    spark, awkward_data
):
    source_path = Path(awkward_data) / "retail_orders.parquet"
    original_bytes = source_path.read_bytes()
    working_copy = create_working_copy(spark, awkward_data, ORDERS)
    initial_count = working_copy.read("orders").count()
    with working_copy.commit() as commit:
        commit.append("orders", make_dataframe(spark, ORDERS, [order(1)]))
    register_table(working_copy, "orders", "copies")
    register_views(working_copy)
    assert (
        spark.table("copies.orders").count()
        == spark.table("orders").count()
        == initial_count + 1
    )
    assert source_path.read_bytes() == original_bytes


def test_register_table_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(5).write.saveAsTable("default.precious")
    warehouse.publish("precious", spark.range(1))
    with pytest.raises(ValueError, match="could lose data"):
        register_table(warehouse, "precious", "default")
    assert spark.table("default.precious").count() == 5


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).rglob("rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).rglob("rdd-*")) > before
    assert scratch_folder(spark).startswith(checkpoint_dir)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def make_small_split_session(spark, max_partition_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2500)
    return session
