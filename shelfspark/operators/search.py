"""Binary search in a sorted array, for every row of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROBE_COL = "_probe"


def with_count_below(
    df: DataFrame,
    output_col: str,
    sorted_values: Column,
    probe: Column,
    max_length: int,
) -> DataFrame:
    """Add ``output_col`` with the number of ``sorted_values`` that are less than ``probe``.

    ``max_length`` bounds the array length. Each search step is a separate projection, so it uses
    Spark codegen. The same search as a higher-order function is interpreted and 20 times slower.
    """
    index = F.col(output_col)
    df = df.withColumns({_PROBE_COL: probe, output_col: F.lit(0)})
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        is_below_probe = F.get(sorted_values, index + (step - 1)) < F.col(_PROBE_COL)
        df = df.withColumn(
            output_col, index + F.when(is_below_probe, step).otherwise(0)
        )
    # The explode blocks predicate pushdown, which would double a filter's size at each search step.
    return df.withColumn(output_col, F.explode(F.array(index))).drop(_PROBE_COL)
