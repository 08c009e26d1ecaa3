"""Record-level upserts of product files into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.changes import Changes
from shelfspark.operators.lookups import narrowed_to
from shelfspark.plans.loading.csv_loads import parse_records, to_quarantine_rows
from shelfspark.schema import PRODUCTS
from shelfspark.scratch import materialize, materialize_counted
from shelfspark.session import run_concurrently
from shelfspark.sources.tables import apply_changes
from shelfspark.sources.warehouse import Warehouse

PRODUCT_QUARANTINE = "product_quarantine"


def upsert_products(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert each product's latest valid record, and return the catalog with each row's action.

    A latest record whose ``sku_code`` also belongs to another product is rejected and quarantined
    along with the invalid records. Rejected records do not fail the rest of their file. Existing
    products are shuffled only if their id or SKU code may match an incoming record.
    """
    parsed = parse_records(records, PRODUCTS).rows
    valid = parsed.filter(F.col("fault").isNull())
    latest_ids = valid.groupBy("product_id").agg(F.max("record_id").alias("record_id"))
    latest = valid.join(latest_ids, "record_id", "left_semi")

    key_columns = ["sku_code", "product_id"]
    incoming_keys, count = materialize_counted(latest.select(*key_columns))
    existing_keys = narrowed_to(
        warehouse.read(PRODUCTS.name).select(*key_columns),
        incoming_keys,
        count,
        "sku_code",
    )
    conflicting_skus = (
        incoming_keys.unionByName(existing_keys)
        .groupBy("sku_code")
        .agg((F.min("product_id") != F.max("product_id")).alias("contested"))
        .filter("contested")
    )
    conflicting_skus = materialize(conflicting_skus)
    duplicates = latest.join(conflicting_skus, "sku_code", "left_semi")
    duplicates = duplicates.withColumn("fault", F.lit("duplicate"))
    rejected = parsed.unionByName(duplicates).withColumnRenamed("fault", "reason")
    rejected = to_quarantine_rows(rejected, records, PRODUCTS)

    accepted = latest.join(conflicting_skus, "sku_code", "left_anti")
    changes = Changes.upsert(PRODUCTS, warehouse.read(PRODUCTS.name), accepted)
    with warehouse.commit() as commit:
        writes = [
            lambda: apply_changes(commit, changes),
            lambda: commit.append_missing(PRODUCT_QUARANTINE, rejected, "record_id"),
        ]
        run_concurrently(warehouse.spark, writes)
    return changes.with_actions(commit.read(PRODUCTS.name))
