"""Recommend product families that a store has not ordered yet but is likely to.

A family's score is the number of stores that order it, times the store's affinity (``taste``) for
its category (``shelf``). Affinity is smoothed towards a prior of 1, so a store with few order lines
gets close to the popularity ranking. The same formula applies to stores of every size.

Candidate generation avoids a cross join of stores and families. All stores share the same ranking
within a category, so a store's best candidates are the top popularity ranks absent from its bitmap.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.measures import or_zero
from shelfspark.functions.money import integer_divide
from shelfspark.operators.distinct import (
    WORD_BITS,
    bitmap_bit_mask,
    explode_bits,
    bitmap_word_index,
)
from shelfspark.operators.joins import broadcast_if_small, join_dimension
from shelfspark.operators.ordering import RunningTotal, with_running_totals
from shelfspark.schema import CATEGORY_CODES
from shelfspark.scratch import materialize, materialize_counted
from shelfspark.session import run_concurrently
from shelfspark.sources.star import Star

# Pseudo-count, in order lines, that smooths category affinity towards 1.
PRIOR_LINES = 300

# ``shelf`` is a category index: one per declared category, plus 0 for unknown categories.
_SHELF_COUNT = len(CATEGORY_CODES) + 1
_STORE_SHELF_KEYS = ["store_id", "shelf"]


def assortment_recommendations(
    star: Star, picks: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Return each store's top ``picks`` new families, flagging those ordered in the holdout."""
    catalog_df = _index_catalog(star.products)
    history_df = _family_history(star, catalog_df, held_out_days)
    holdout_only_df = history_df.filter(F.col("lines") == 0).select(
        "store_id", "family_id", "lines"
    )
    score_window = Window.partitionBy("store_id").orderBy(F.desc("score"), "psku_code")
    is_hit = F.col("lines").isNotNull().alias("hit")
    return (
        _generate_candidates(history_df.filter(F.col("lines") > 0), catalog_df, picks)
        .withColumn("score", F.col("stores") * F.col("taste"))
        .withColumn("position", F.row_number().over(score_window))
        .filter(F.col("position") <= picks)
        .join(holdout_only_df, ["store_id", "family_id"], "left")
        .select("store_id", "position", "psku_code", "score", is_hit)
    )


def _index_catalog(products_df: DataFrame) -> DataFrame:
    """Map products to a numeric family ID, for cheaper grouping, and its category index."""
    category_index = F.array_position(
        F.lit(list(CATEGORY_CODES)), F.col("category")
    ).cast("int")
    families_df = products_df.groupBy("psku_code").agg(
        F.min("product_id").alias("family_id"), F.max(category_index).alias("shelf")
    )
    skus_df = products_df.select("product_id", "psku_code")
    indexed_df = join_dimension(
        skus_df, families_df, "psku_code", spread_by="product_id"
    )
    return materialize(indexed_df, columnar=True)


def _family_history(star: Star, catalog_df: DataFrame, held_out_days: int) -> DataFrame:
    """Count training ``lines`` per store and family; 0 if ordered only in the holdout period."""
    lines_df = star.lines(store=[])
    lines_df = join_dimension(
        lines_df, catalog_df.drop("psku_code"), "product_id", key_source=star.orders
    )
    with_age_df = lines_df.withColumn(
        "age", F.datediff(star.latest_order_date(), "order_date")
    )
    training_count = F.count_if(F.col("age") >= held_out_days).alias("lines")
    return materialize(
        with_age_df.groupBy("store_id", "family_id", "shelf").agg(training_count),
        columnar=True,
    )


def _generate_candidates(
    training_df: DataFrame, catalog_df: DataFrame, picks: int
) -> DataFrame:
    """Return the top new families per store and category, with their popularity and affinity."""
    input_dfs = [
        _popularity_ranks(training_df, catalog_df),
        _shelf_affinities(training_df),
    ]
    (ranks_df, rank_count), (affinities_df, affinity_count) = run_concurrently(
        training_df.sparkSession, [partial(materialize_counted, df) for df in input_dfs]
    )
    join_ranks = partial(join_dimension, spread_by="store_id", at_most=rank_count)
    # With n families already ordered, the top missing ranks cannot exceed n + picks.
    max_word_index = integer_divide(F.col("owned") + picks, WORD_BITS)
    ordered_bitmap_df = (
        join_ranks(training_df, ranks_df.select("family_id", "rank"), "family_id")
        .join(broadcast_if_small(affinities_df, affinity_count), _STORE_SHELF_KEYS)
        .filter(bitmap_word_index("rank") <= max_word_index)
        .groupBy(*_STORE_SHELF_KEYS, bitmap_word_index("rank").alias("word"))
        .agg(F.bit_or(bitmap_bit_mask("rank")).alias("bits"))
    )
    bitmap_df = affinities_df.withColumn(
        "word", F.explode(F.sequence(F.lit(0), max_word_index))
    )
    bitmap_df = bitmap_df.join(ordered_bitmap_df, [*_STORE_SHELF_KEYS, "word"], "left")
    candidates_df = _explode_lowest_set_bits(
        bitmap_df.withColumn("bits", F.bitwise_not(or_zero("bits"))), picks
    )
    join_key = F.struct("shelf", "rank").alias("place")
    candidates_df = materialize(candidates_df.select("store_id", join_key, "taste"))
    return join_ranks(
        candidates_df,
        ranks_df.select(join_key, "family_id", "psku_code", "stores"),
        "place",
    )


def _popularity_ranks(training_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each family's store count and zero-based popularity ``rank`` within its category."""
    family_codes_df = catalog_df.filter(F.col("product_id") == F.col("family_id"))
    families_df, family_count = materialize_counted(
        training_df.groupBy("shelf", "family_id")
        .agg(F.count("*").alias("stores"), (-F.count("*")).alias("descending"))
        .join(family_codes_df.select("family_id", "psku_code"), "family_id")
    )
    sort_keys = ["shelf", "descending", "psku_code"]
    rank_spec = RunningTotal("rank", within=["shelf"])
    ranks_df = with_running_totals(
        families_df, sort_keys, rank_spec, row_count=family_count
    )
    return ranks_df.withColumn("rank", F.col("rank") - 1).drop("descending")


def _shelf_affinities(training_df: DataFrame) -> DataFrame:
    """Return the family count (``owned``) and affinity (``taste``) for every store and category.

    Affinity is the smoothed ratio of the store's line count in the category to the expected count
    for a store of its size.
    """
    store_categories = training_df.groupBy(*_STORE_SHELF_KEYS)
    store_categories = materialize(
        store_categories.agg(F.count("*").alias("owned"), F.sum("lines").alias("lines"))
    )
    market_share = F.sum("lines") / store_categories.agg(F.sum("lines")).scalar()
    market_shares_df = store_categories.groupBy("shelf").agg(
        market_share.alias("market_share")
    )

    all_categories_df = (
        store_categories.groupBy("store_id")
        .agg(F.sum("lines").alias("size"))
        .withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(_SHELF_COUNT - 1))))
        .join(broadcast_if_small(market_shares_df, _SHELF_COUNT), "shelf")
        .join(store_categories, _STORE_SHELF_KEYS, "left")
    )
    affinity = (or_zero("lines") + PRIOR_LINES) / (
        F.col("size") * F.col("market_share") + PRIOR_LINES
    )
    return all_categories_df.select(
        *_STORE_SHELF_KEYS, or_zero("owned"), affinity.alias("taste")
    )


def _explode_lowest_set_bits(bitmap_df: DataFrame, picks: int) -> DataFrame:
    """Explode the lowest ``picks`` set bits per store and category into one row per ``rank``."""
    bits = F.col("bits")
    word_window = Window.partitionBy(*_STORE_SHELF_KEYS).orderBy("word")
    leading_words_df = (
        bitmap_df.filter(bits != 0)
        .withColumn("nth", F.row_number().over(word_window))
        .filter(F.col("nth") <= picks)
        .withColumn(
            "in_earlier_words",
            F.sum(F.bit_count(bits)).over(word_window) - F.bit_count(bits),
        )
        .filter(F.col("in_earlier_words") < picks)
    )
    ranks_df = explode_bits(leading_words_df, bits, "rank")
    row_number = F.row_number().over(
        Window.partitionBy(*_STORE_SHELF_KEYS).orderBy("rank")
    )
    return ranks_df.withColumn("nth", row_number).filter(F.col("nth") <= picks)
