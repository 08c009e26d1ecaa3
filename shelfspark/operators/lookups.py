"""Prefilter a large table by join key before any shuffle.

An outer or anti join cannot broadcast its left side, so without this even the smallest load would
shuffle the whole stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfspark.scratch import materialize
from shelfspark.session import fits_broadcast

MAX_IN_LIST_KEYS = 1000
# 32 MB. The false positive rate is about 1 in 20,000 at one key per word, 1 in 250 at four keys
# per word, and 1 in 4 at sixteen.
MAX_BLOOM_WORDS = 1 << 22

_BITS_PER_KEY = 6
_WORDS_PER_BLOCK = 1 << 10


def build_key_prefilter(
    keys: DataFrame, at_most: int, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to ``keys``, possibly with some false positives.

    ``at_most`` is an upper bound on the key count. Small sets of integer keys use an IN list, so
    the scan can prune buckets and row groups. Larger sets use a min/max range filter, followed by
    a broadcast semi join if they fit, or a Bloom filter otherwise.
    """
    keys, in_range = keys.select(key), F.lit(True)
    if isinstance(keys.schema[key].dataType, IntegralType):
        if at_most <= MAX_IN_LIST_KEYS:
            in_list = _in_list_predicate(keys, key)
            return lambda stored: stored.filter(in_list)
        in_range = F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())
    if fits_broadcast(keys, at_most):
        return lambda stored: _join_on_keys(
            stored.filter(in_range), F.broadcast(keys), key, "left_semi"
        )
    might_contain = bloom_filter(keys, at_most, key)
    return lambda stored: stored.filter(in_range & might_contain)


def narrowed_to(
    stored: DataFrame, keys: DataFrame, at_most: int, key: str
) -> DataFrame:
    return build_key_prefilter(keys, at_most, key)(stored)


def without_keys(
    stored: DataFrame, keys: DataFrame, at_most: int, key: str
) -> DataFrame:
    """Anti join ``stored`` with ``keys``, shuffling only the rows that might match."""
    keys = keys.select(key)
    if fits_broadcast(keys, at_most):
        return _join_on_keys(stored, F.broadcast(keys), key, "left_anti")
    might_contain = bloom_filter(keys, at_most, key)
    false_positives = _join_on_keys(
        stored.filter(might_contain), keys, key, "left_anti"
    )
    return stored.filter(~might_contain).unionByName(false_positives)


def bloom_filter(keys: DataFrame, at_most: int, key: str) -> Column:
    """Build a Bloom filter predicate on ``key`` that matches all ``keys`` and few other values.

    Each key sets a few bits in one 64-bit word, so a membership test is one array lookup. Spark
    builds the array (at most ``MAX_BLOOM_WORDS`` words) and sends it to tasks as a scalar subquery.
    """
    num_words = min(max(at_most, 1), MAX_BLOOM_WORDS)
    key_hash = F.xxhash64(F.col(key).cast(keys.schema[key].dataType))
    word_index = F.pmod(key_hash.bitwiseAND((1 << 28) - 1), F.lit(num_words)).cast(
        "int"
    )
    shifts = (
        F.shiftright(key_hash, 28 + 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))
        for shift in shifts
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)

    def collect_sorted(sort_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_col, value_col)))[value_col]

    zero_words = keys.sparkSession.range(num_words).select(
        F.col("id").cast("int"), F.lit(0)
    )
    words = keys.select(word_index.alias("place"), mask.alias("word")).union(zero_words)
    words = words.groupBy("place").agg(F.bit_or("word").alias("word"))
    blocks = words.groupBy(F.floor(F.col("place") / _WORDS_PER_BLOCK).alias("block"))
    blocks = blocks.agg(collect_sorted("place", "word").alias("words"))
    bitset = materialize(
        blocks.agg(F.flatten(collect_sorted("block", "words")).alias("words"))
    ).scalar()
    return F.bitwise_not(F.get(bitset, word_index)).bitwiseAND(mask) == 0


def _in_list_predicate(ids: DataFrame, key: str) -> Column:
    values = sorted({row[0] for row in ids.dropna().collect()})
    return (
        F.expr(f"`{key}` IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


def _join_on_keys(stored: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    return stored.join(keys, key, how).select(*stored.columns)
