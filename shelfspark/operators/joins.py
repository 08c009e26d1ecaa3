"""Skew-tolerant joins for cases where neither side is known to be small."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.scratch import materialize_bucketed
from shelfspark.session import fits_broadcast, task_count

_HOT_KEYS = 256
_HOT_KEY_SAMPLE = 0.01
# Roughly the rows one task can sort (facts) or hold in a hash table (dimension) in a few hundred MB.
_FACTS_PER_TASK = 3_000_000
_DIMENSION_ROWS_PER_TASK = 200_000

_hot_key_hash_cache: WeakKeyDictionary[DataFrame, dict[str, list[int]]] = (
    WeakKeyDictionary()
)
_sampling_lock = threading.Lock()


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by an aggregation can replace a join, and is not affected by hot keys.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the size of ``df`` is within the session's broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df, row_count) else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str | Column = "order_id",
    key_source: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension`` without sending all rows of a hot key to one task.

    The dimension is broadcast if it fits the session's broadcast threshold; ``at_most`` is its row
    count, if known. Otherwise hot keys are salted by a hash of ``spread_by`` to distribute their
    facts across all tasks, and only those keys' dimension rows are replicated. ``key_source`` is an
    optional, cheaper DataFrame than ``facts`` to sample for hot keys. Hot keys cannot be detected
    in a stream, so every key of a streaming DataFrame is salted across a third of the tasks.
    """
    if fits_broadcast(dimension, at_most):
        return facts.join(F.broadcast(dimension), key, how)
    if facts.isStreaming:
        num_salts = F.lit(task_count(facts.sparkSession) // 3 + 1)
    else:
        num_salts = _salt_count(facts if key_source is None else key_source, key)
    salt = unique_column_name("salt", facts, dimension)
    salted_facts = facts.withColumn(salt, _assign_salt(num_salts, spread_by))
    return salted_facts.join(
        dimension.withColumn(salt, _explode_salts(num_salts)), [key, salt], how
    ).drop(salt)


def join_dimension_sorted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    sort_columns: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Left join to a wide dimension, with each partition sorted by ``sort_columns``.

    The facts are shuffled once and sorted before the join widens them. If the dimension can be
    broadcast, they are range-partitioned on the sort columns. Otherwise they are hash-partitioned
    on the join key, with hot keys salted as in ``join_dimension``.
    """

    def sort_partitions(df: DataFrame) -> DataFrame:
        # Spark eliminates a sort that feeds a join directly; observe() in between preserves it.
        return df.sortWithinPartitions(*sort_columns).observe(
            uuid.uuid4().hex, F.count("*")
        )

    if fits_broadcast(dimension):
        range_partitioned = facts.repartitionByRange(*sort_columns, spread_by)
        return sort_partitions(range_partitioned).join(
            F.broadcast(dimension), key, "left"
        )
    min_partitions = max(
        facts.count() / _FACTS_PER_TASK, dimension.count() / _DIMENSION_ROWS_PER_TASK
    )
    num_partitions = max(
        math.ceil(min_partitions), facts.sparkSession.sparkContext.defaultParallelism
    )
    num_salts = _salt_count(facts, key)
    salt = unique_column_name("salt", facts, dimension)
    salted_facts = facts.withColumn(
        salt, _assign_salt(num_salts, spread_by)
    ).repartition(num_partitions, key, salt)
    salted_dim = dimension.withColumn(salt, _explode_salts(num_salts)).repartition(
        num_partitions, key, salt
    )
    return (
        sort_partitions(salted_facts)
        .join(salted_dim.hint("shuffle_hash"), [key, salt], "left")
        .drop(salt)
    )


def prepare_repeated_join(
    facts: DataFrame,
    key: str,
    dimension_template: DataFrame,
    at_most: int,
    spread_by: str,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins fixed ``facts`` to a dimension that changes each iteration.

    This is the iterative form of ``join_dimension``, for dimensions like ``dimension_template``. If
    they are too large to broadcast, the facts are salted and materialized in buckets once, so each
    join shuffles only the dimension.
    """
    if fits_broadcast(dimension_template, at_most):
        return lambda dimension: facts.join(F.broadcast(dimension), key)
    num_salts = _salt_count(facts, key)
    salt = unique_column_name("salt", facts, dimension_template)
    bucketed_facts = materialize_bucketed(
        facts.withColumn(salt, _assign_salt(num_salts, spread_by)), key, salt
    )

    def join(dimension: DataFrame) -> DataFrame:
        return bucketed_facts.join(
            dimension.withColumn(salt, _explode_salts(num_salts)), [key, salt]
        ).drop(salt)

    return join


def _salt_count(df: DataFrame, key: str) -> Column:
    return F.when(_is_hot_key(df, key), 4 * task_count(df.sparkSession)).otherwise(1)


def _assign_salt(num_salts: Column, spread_by: str | Column) -> Column:
    return F.pmod(F.xxhash64(spread_by), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate for keys that are null or among the most frequent in a sample.

    Sampling only affects partitioning, never results. Hot keys are cached, so each DataFrame is
    sampled once per key column regardless of how many joins use it.
    """
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType.simpleString()))
    with _sampling_lock:
        cached_hashes = _hot_key_hash_cache.setdefault(df, {})
        if key not in cached_hashes:
            sample = df.select(key_hash.alias("hash")).sample(
                fraction=_HOT_KEY_SAMPLE, seed=0
            )
            counts = sample.groupBy("hash").count().filter(F.col("count") > 1)
            hot_keys = counts.orderBy(F.desc("count"), "hash").take(_HOT_KEYS)
            cached_hashes[key] = [row["hash"] for row in hot_keys]
    return F.col(key).isNull() | key_hash.isin(cached_hashes[key])
