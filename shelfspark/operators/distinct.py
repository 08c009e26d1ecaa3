"""Exact distinct counts of integer ids, using bitmaps to reduce shuffle size.

Adjacent ids share a 64-bit word, so a task shuffles one word where ``count_distinct`` would shuffle
up to 64 rows. Grouping by word index spreads a large group across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import line_totals, merged_totals
from shelfspark.operators.joins import stack

WORD_BITS = 64


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the bitmap word that contains the id's bit."""
    return F.shiftright(id_column, 6)


def bitmap_bit_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    bit_offset = F.col(id_column).bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)


def explode_bits(
    words: DataFrame, bits: Column, alias: str, num_bits: int = WORD_BITS
) -> DataFrame:
    """Emit a row per set bit in the lowest ``num_bits`` of a ``word``, with its id as ``alias``."""
    exploded = words.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1)))
    )
    set_bits = exploded.filter(F.bit_get(bits, "_place") == 1)
    return set_bits.withColumn(alias, F.col("word") * WORD_BITS + F.col("_place")).drop(
        "_place"
    )


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, alias: str
) -> DataFrame:
    """Count the distinct values of ``id_column`` per group, as column ``alias``."""
    return (
        _count_ids_per_word(df, keys, id_column, alias)
        .groupBy(*keys)
        .agg(F.sum(alias).alias(alias))
    )


def totals_with_distinct_ids(
    order_lines: DataFrame, keys: Sequence[str], id_columns: Mapping[str, str]
) -> DataFrame:
    """Aggregate order lines into sales totals and distinct id counts per group.

    ``id_columns`` maps each output column name to the id column to count.
    """
    (first_alias, first_id_column), *remaining = id_columns.items()
    partials = [
        _count_ids_per_word(
            order_lines, keys, first_id_column, first_alias, *line_totals()
        )
    ]
    partials += [
        _count_ids_per_word(order_lines, keys, id_column, alias)
        for alias, id_column in remaining
    ]
    unioned = stack(*partials)
    return unioned.groupBy(*keys).agg(
        *merged_totals(), *(F.sum(c).alias(c) for c in id_columns)
    )


def _count_ids_per_word(
    df: DataFrame, keys: Sequence[str], id_column: str, alias: str, *aggregates: Column
) -> DataFrame:
    id_count = F.bit_count(F.bit_or(bitmap_bit_mask(id_column))).alias(alias)
    return df.groupBy(*keys, bitmap_word_index(id_column).alias("_word")).agg(
        id_count, *aggregates
    )
