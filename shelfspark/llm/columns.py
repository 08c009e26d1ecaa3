"""Text column expressions, and helpers for joining operator results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import (
    broadcast_if_small,
    join_dimension,
    unique_column_name,
)

# In Java regexes, whitespace is only the space character and code points 9 to 13.
WORD_PATTERN = r"\S+"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, Kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
# A run of Unicode letters, marks and digits, or a single such character in an unspaced script.
TERM_PATTERN = rf"[[a-z][\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def extract_terms(text: Column | str) -> Column:
    """Extract lowercase terms, dropping punctuation. Null gives an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TERM_PATTERN), 0)


def shingles(tokens: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` tokens; empty if there are too few tokens."""

    def build_ngrams(arr: Column) -> Column:
        start_tokens = F.slice(arr, 1, F.greatest(F.size(arr) - (length - 1), F.lit(0)))
        return F.transform(
            start_tokens,
            lambda token, i: F.concat_ws(
                " ", token, *(arr[i + n] for n in range(1, length))
            ),
        )

    return let(tokens, build_ngrams)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    # Aggregating an empty array just binds the initial value. transform() would also deep-copy
    # the result.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def null_safe_key(value: Column | str) -> Column:
    """Build a null-safe join key, under which null equals null."""
    return F.named_struct(F.lit("value"), value)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("digest")
    )


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    *,
    at_most: int | None = None,
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column and add the ``build_columns`` output.

    ``build_columns`` receives the matched row as a struct, or null if there is no match. All input
    columns are preserved, whatever their names, unless a new column replaces one. ``at_most`` is
    the row count of ``lookup_df``, if known. Pass ``spread_by`` if the join key may be skewed.
    """
    key_column = unique_column_name("key", df)
    match_column = unique_column_name("found", df)
    keyed_df = df.withColumn(key_column, key)
    payload = F.struct(*(name for name in lookup_df.columns if name != "key"))
    packed_df = lookup_df.select(
        F.col("key").alias(key_column), payload.alias(match_column)
    )
    if spread_by is not None:
        joined_df = join_dimension(
            keyed_df,
            packed_df,
            key_column,
            "left",
            spread_by=spread_by,
            at_most=at_most,
        )
    else:
        packed_df = (
            packed_df if at_most is None else broadcast_if_small(packed_df, at_most)
        )
        joined_df = keyed_df.join(packed_df, key_column, "left")
    return joined_df.withColumns(build_columns(F.col(match_column))).drop(
        key_column, match_column
    )


def filter_preserving_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows selected by ``filter_func``, with exactly their original columns and values.

    Columns not in ``input_columns`` are temporarily renamed so new columns can't overwrite them.
    """
    temp_names = [
        name if name in input_columns else unique_column_name(f"column{i}", df)
        for i, name in enumerate(df.columns)
    ]
    return filter_func(df.toDF(*temp_names)).select(*temp_names).toDF(*df.columns)
