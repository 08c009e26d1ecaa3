"""Mix sources according to target weights, with a cap on the number of epochs per source.

This module uses only built-in Spark functions. The driver collects just one row of aggregates at a
time, so it scales to high-cardinality sources such as web hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.draws import DEFAULT_SEED
from shelfspark.llm.columns import join_lookup, null_safe_key
from shelfspark.operators.joins import join_dimension, unique_column_name
from shelfspark.operators.ordering import RunningTotal, with_running_totals
from shelfspark.scratch import materialize_counted, materialize_with_metrics


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size_column: str = "size",
    source_column: str = "source",
    draw_columns: tuple[str, ...] = ("doc_id", "text"),
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each document's repeat count, ``repeats``, and its source's size and target.

    ``weights`` has the source column and ``weight``. The budget, ``budget_share`` of the total
    size, is allocated by weight. A source's ``target`` is capped at ``max_epochs`` times its
    ``source_size``, and the excess is redistributed until no source exceeds its cap. If all are
    capped, the mix is smaller than the budget. Each document is included once per full epoch. For
    the partial epoch, a source's documents are ordered by a seeded hash of ``draw_columns`` and
    selected up to the cutoff nearest the target, so the total is off by at most half a document.

    Null is treated as a separate source. A null or negative size or weight counts as 0, as does a
    missing weight, and multiple weights for a source are summed. Rows with the same source and
    ``draw_columns`` are sampled as a unit. A source of size 0 is never sampled, and empty input
    gives empty output. Other columns pass through, and are shuffled only if there are too many
    sources to broadcast.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    source_key = null_safe_key(source_column)
    sample_hash = F.xxhash64(F.lit(seed), *draw_columns)
    size = F.greatest(F.col(size_column).cast("long"), F.lit(0))
    sampling_units = docs.select(
        source_key.alias("key"), sample_hash.alias("draw"), size.alias("size")
    )
    sampling_units, unit_count = materialize_counted(
        sampling_units.groupBy("key", "draw").agg(F.sum("size").alias("size")),
        columnar=True,
    )

    weight = F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0)))
    weights = weights.groupBy(source_key.alias("key")).agg(weight.alias("weight"))
    sources = sampling_units.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        sources.join(weights, "key", "left").fillna({"weight": 0}),
        count=F.count("*"),
        size=F.sum("source_size"),
    )
    targets = _water_fill(sources, budget_share * (metrics["size"] or 0), max_epochs)
    sampling_plan = _with_partial_epoch_cutoffs(
        targets, metrics["count"], sampling_units, unit_count
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        extra_repeat = F.when(sample_hash <= match["last_draw"], 1).otherwise(0)
        return {
            "source_size": match["source_size"],
            "target": match["target"],
            "repeats": (match["whole_epochs"] + extra_repeat).cast("int"),
        }

    spread_by = draw_columns[0]
    return join_lookup(
        docs,
        source_key,
        sampling_plan,
        build_output_columns,
        at_most=metrics["count"],
        spread_by=spread_by,
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Replicate each row ``repeats`` times, adding a zero-based ``epoch`` column."""
    epoch_column = unique_column_name("epoch", mixed)
    selected = mixed.filter(F.col("repeats") > 0)
    repeated = selected.withColumn(
        epoch_column, F.explode(F.sequence(F.lit(0), F.col("repeats") - 1))
    )
    return repeated.withColumn("epoch", F.col(epoch_column)).drop(epoch_column)


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by raising the level (size per unit weight) until no new source is capped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, previous_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        capped_count, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == previous_capped_count or not uncapped_weight:
            break
        level = max(level, (budget - capped_size) / uncapped_weight)
        previous_capped_count = capped_count
    target = F.least(cap, weight * level)
    whole_epochs = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    )
    return sources.withColumns({"target": target, "whole_epochs": whole_epochs}).drop(
        "weight"
    )


def _with_partial_epoch_cutoffs(
    targets: DataFrame, source_count: int, sampling_units: DataFrame, unit_count: int
) -> DataFrame:
    """Add ``last_draw``, the highest hash in each source's partial epoch, or null if it is empty.

    The running totals are range-partitioned, so a skewed source is spread across many tasks.
    """
    sampling_units = sampling_units.withColumn(
        "queue", F.xxhash64(F.col("key.value").isNull(), "key")
    )
    running_size = RunningTotal("so_far", "size", within=["queue"])
    cumulative = with_running_totals(
        sampling_units, ["queue", "draw"], running_size, row_count=unit_count
    )
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    remainders = targets.select("key", remainder.alias("rest"))
    cumulative = join_dimension(
        cumulative,
        remainders,
        "key",
        spread_by="draw",
        key_source=sampling_units,
        at_most=source_count,
    )
    selected = cumulative.filter(F.col("so_far") - F.col("size") / 2 < F.col("rest"))
    return targets.join(
        selected.groupBy("key").agg(F.max("draw").alias("last_draw")), "key", "left"
    )
