"""Order feed ingestion, either append-only or as an upsert that applies corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.changes import Changes
from shelfspark.operators.constraints import (
    ConstraintViolation,
    failed_checks,
    find_first_key_occurrences,
    has_missing_required,
)
from shelfspark.operators.joins import broadcast_if_small, join_dimension, stack
from shelfspark.operators.lookups import narrowed_to
from shelfspark.schema import ORDERS, STORES
from shelfspark.scratch import materialize_counted
from shelfspark.session import run_concurrently
from shelfspark.sources.tables import append_rows, apply_changes
from shelfspark.sources.warehouse import Commit, Warehouse, conform_to_table

FEED_QUARANTINE = "order_quarantine"
FEED_VERDICTS = "order_verdicts"


def with_violations(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``violations``, a comma-separated list of the row-level rules each delivery violates.

    ``feed`` may be a streaming DataFrame.
    """
    known_stores = stores.select("store_id", F.lit(True).alias("store_known"))
    unknown_store = F.col("store_id").isNotNull() & F.col("store_known").isNull()
    rules = {
        "missing": has_missing_required(ORDERS),
        **failed_checks(ORDERS),
        "store": unknown_store,
    }
    violations = F.concat_ws(
        ",", *(F.when(violated, name) for name, violated in rules.items())
    )
    joined = join_dimension(
        feed, known_stores, "store_id", spread_by="delivery_id", how="left"
    )
    return joined.select(*feed.columns, violations.alias("violations"))


def is_valid() -> Column:
    return F.col("violations") == ""


def latest_deliveries(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """Return the highest ``delivery_id`` for each ``order_id``, with that delivery's ``columns``."""
    # One max_by per column keeps this a hash aggregation, which a struct would not.
    latest = [F.max_by(name, "delivery_id").alias(name) for name in columns]
    return deliveries.groupBy("order_id").agg(
        *latest, F.max("delivery_id").alias("delivery_id")
    )


def validate_and_append_feed(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> DataFrame:
    """Append valid deliveries of new orders, quarantine the rest, and return validation results.

    Results are committed with the rows, and a replayed delivery keeps its original result. With
    ``strict``, any new rejection raises ConstraintViolation before anything is written.
    """
    deduplicated = feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    pending, prior_results = deduplicated, []
    if FEED_VERDICTS in warehouse.table_names:
        prior_results = [
            narrowed_to(
                warehouse.read(FEED_VERDICTS), feed, feed.count(), "delivery_id"
            )
        ]
        pending = deduplicated.join(prior_results[0], "delivery_id", "left_anti")
    validated = with_violations(pending, warehouse.read(STORES.name))
    deliveries, count = materialize_counted(validated, columnar=True)
    valid = deliveries.filter(is_valid())
    existing_orders = warehouse.read(ORDERS.name)
    first_ids, accepted_count = materialize_counted(
        find_first_key_occurrences(valid, count, ORDERS, "delivery_id", existing_orders)
    )
    if strict and accepted_count < count:
        raise ConstraintViolation(
            f"{count - accepted_count} deliveries break the order rules"
        )

    first_ids = broadcast_if_small(
        first_ids.withColumn("accepted", F.lit(True)), accepted_count
    )
    is_accepted = F.col("accepted").isNotNull()
    violations = F.when(is_valid() & ~is_accepted, "duplicate").otherwise(
        F.col("violations")
    )
    results = deliveries.join(first_ids, "delivery_id", "left").withColumns(
        {"violations": violations, "accepted": is_accepted}
    )
    new_lines = conform_to_table(results.filter(is_valid()), ORDERS)
    rejected = results.filter(~is_valid()).select(*feed.columns, "violations")
    with warehouse.commit() as commit:
        writes = [
            lambda: append_rows(commit, ORDERS, new_lines),
            lambda: commit.append_missing(FEED_QUARANTINE, rejected, "delivery_id"),
            lambda: commit.append(
                FEED_VERDICTS, results.select("delivery_id", "violations")
            ),
        ]
        *_, written_results = run_concurrently(warehouse.spark, writes)
    all_results = deduplicated.join(
        stack(written_results, *prior_results), "delivery_id"
    )
    is_accepted = is_valid().alias("accepted")
    return all_results.select(
        "delivery_id", "order_id", "copies", "violations", is_accepted
    )


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert each order's latest valid delivery, and return the table with each row's action."""
    with warehouse.commit() as commit:
        changes = stage_feed(warehouse, commit, feed)
    return changes.with_actions(commit.read(ORDERS.name))


def stage_feed(warehouse: Warehouse, commit: Commit, feed: DataFrame) -> Changes:
    """Upsert the orders and quarantine the invalid deliveries as part of ``commit``."""
    deliveries = with_violations(feed, warehouse.read(STORES.name))
    latest = latest_deliveries(
        deliveries.filter(is_valid()), ORDERS.supplied_columns[1:]
    )
    rejected = deliveries.filter(~is_valid()).distinct()
    changes = Changes.upsert(ORDERS, warehouse.read(ORDERS.name), latest)
    writes = [
        lambda: apply_changes(commit, changes),
        lambda: commit.append_missing(FEED_QUARANTINE, rejected, "delivery_id"),
    ]
    run_concurrently(warehouse.spark, writes)
    return changes
