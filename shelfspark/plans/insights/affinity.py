"""Market basket analysis of the sub-categories that stores order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.baskets import Baskets
from shelfspark.sources.star import Star


def sub_category_affinity(star: Star) -> DataFrame:
    """Compute support, confidence and lift for each ordered pair of co-occurring sub-categories."""
    baskets = Baskets(star.orders, star.products, "sub_category")
    pair_count = F.col("baskets")
    # Pair counts include self-pairs, so an item's maximum pair count is its own basket count.
    item_counts = {
        f"with_{c}": F.max(pair_count).over(Window.partitionBy(c))
        for c in ("item", "partner")
    }
    pairs_df = (
        baskets.pair_counts()
        .withColumns(item_counts)
        .filter(F.col("item") != F.col("partner"))
    )
    confidence = pair_count / F.col("with_item")
    return pairs_df.select(
        F.col("item").alias("antecedent"),
        F.col("partner").alias("consequent"),
        "baskets",
        (pair_count / baskets.count).alias("support"),
        confidence.alias("confidence"),
        (confidence * baskets.count / F.col("with_partner")).alias("lift"),
    )


def frequent_sub_category_sets(star: Star, min_support: float = 0.005) -> DataFrame:
    """Return sub-category itemsets of any size whose support is at least ``min_support``."""
    baskets = Baskets(star.orders, star.products, "sub_category")
    return baskets.frequent_sets(min_support).select(
        F.col("items").alias("sub_categories"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / baskets.count).alias("support"),
    )
