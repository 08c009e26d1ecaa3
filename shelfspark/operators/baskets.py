"""Market basket analysis using bitmaps. A basket is all order lines for one store and day.

Each basket is aggregated to one bit per item during the scan, so its size doesn't matter, and
baskets with identical bitmaps are collapsed into one weighted row. Baskets are never exploded into
pairs: an item's co-occurrences are counted by summing the bits of the baskets that contain it, 64
counters at a time. Frequent itemsets are mined from materialized projections, which keep only the
bits that can still extend each itemset, so more baskets are merged or pruned on every pass.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.measures import sum_or_zero
from shelfspark.operators.distinct import (
    WORD_BITS,
    bitmap_bit_mask,
    explode_bits,
    bitmap_word_index,
)
from shelfspark.operators.joins import broadcast_if_small, join_dimension, stack
from shelfspark.operators.ordering import with_position
from shelfspark.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

BASKET = ["store_id", "order_date"]


class Baskets:
    """The baskets in ``orders``, with items taken from the ``item_column`` of ``products``.

    Unknown products add no item, but their baskets are included in ``count``.
    """

    def __init__(self, orders: DataFrame, products: DataFrame, item_column: str):
        catalog = products.select("product_id", F.col(item_column).alias("name"))
        item_names, catalog_metrics = materialize_with_metrics(
            catalog.groupBy("name").count(),
            items=F.count("*"),
            products=sum_or_zero("count"),
        )
        self._item_count = catalog_metrics["items"]
        self._places = min(max(self._item_count, 1), WORD_BITS)
        items = with_position(
            item_names.select("name"), ["name"], "number", self._item_count
        )
        items = items.withColumn("number", F.col("number") - 1)
        self._items = broadcast_if_small(items, self._item_count)

        catalog = catalog.join(self._items, "name").drop("name")
        order_lines = join_dimension(
            orders, catalog, "product_id", "left", at_most=catalog_metrics["products"]
        )
        bitmaps = (
            self._contents(order_lines)
            .groupBy("words")
            .agg(F.count("*").alias("baskets"))
        )
        self._contents_seen, metrics = materialize_with_metrics(
            bitmaps, count=sum_or_zero("baskets")
        )
        self.count: int = metrics["count"]

    def pair_counts(self) -> DataFrame:
        """Return the number of ``baskets`` for each co-occurring ``item`` and ``partner``.

        Each pair appears in both directions, and each item is also paired with itself.
        """
        words = self._contents_seen.select("*", F.inline("words"))
        item_baskets = explode_bits(words, F.col("bits"), "item", self._places)
        counts = self._partner_counts(item_baskets, "item")
        decoded = self._named(self._named(counts, "item"), "partner")
        return decoded.select("item", "partner", "baskets")

    def frequent_sets(self, min_support: float) -> DataFrame:
        """Return the sorted ``items`` and ``baskets`` count of each frequent itemset.

        ``min_support`` is a fraction of all baskets. Each pass extends only the frequent itemsets
        of the previous pass, by one item.
        """
        min_baskets = max(1, math.ceil(Fraction(str(min_support)) * self.count))
        projected = self._contents_seen.withColumn(
            "members", F.array().cast("array<bigint>")
        )
        is_after_prefix = F.col("partner") > F.coalesce(
            F.array_max("members"), F.lit(-1)
        )
        levels = []
        while True:
            counts = self._partner_counts(projected, "members")
            frequent = counts.filter(
                is_after_prefix & (F.col("baskets") >= min_baskets)
            )
            frequent, itemset_count = materialize_counted(frequent)
            levels.append(frequent)
            # Apriori property: a frequent itemset of size k + 1 has k + 1 frequent k-item subsets.
            if itemset_count < len(levels) + 1:
                break
            projected = self._holders_of(frequent, itemset_count, projected)

        itemsets = stack(*levels)
        itemsets = itemsets.withColumn(
            "members", F.array_append("members", F.col("partner"))
        )
        decoded = self._named(itemsets.withColumn("item", F.explode("members")), "item")
        items = F.sort_array(F.collect_list("item")).alias("items")
        return (
            decoded.groupBy("members", "baskets").agg(items).select("items", "baskets")
        )

    def _contents(self, order_lines: DataFrame) -> DataFrame:
        """Return one row per basket, with the non-zero words of its bitmap in ``words``."""
        bits = F.coalesce(F.bit_or(bitmap_bit_mask("number")), F.lit(0)).alias("bits")
        if self._item_count <= WORD_BITS:
            single_word = F.struct(F.lit(0).cast("long").alias("word"), bits)
            return order_lines.groupBy(*BASKET).agg(F.array(single_word).alias("words"))
        words = order_lines.groupBy(
            *BASKET, bitmap_word_index("number").alias("word")
        ).agg(bits)
        nonzero_word = F.when(F.col("bits") != 0, F.struct("word", "bits"))
        return words.groupBy(*BASKET).agg(
            F.sort_array(F.collect_list(nonzero_word)).alias("words")
        )

    def _partner_counts(self, baskets: DataFrame, key: str) -> DataFrame:
        """Count the baskets that contain each ``partner`` item, grouped by ``key``."""
        counters_sql = ", ".join(
            f"sum(bit_get(bits, {i}) * baskets)" for i in range(self._places)
        )
        per_word = (
            baskets.select(key, "baskets", F.inline("words"))
            .groupBy(key, "word")
            .agg(F.expr(f"array({counters_sql})").alias("counters"))
        )
        per_bit = per_word.select(
            key, "word", F.posexplode("counters").alias("place", "baskets")
        )
        partner = (F.col("word") * WORD_BITS + F.col("place")).alias("partner")
        return per_bit.filter(F.col("baskets") > 0).select(key, partner, "baskets")

    def _holders_of(
        self, frequent: DataFrame, itemset_count: int, baskets: DataFrame
    ) -> DataFrame:
        """Project baskets onto each frequent extension, keeping only higher-numbered extensions."""
        extensions = frequent.groupBy(
            _bitmap_word_key(bitmap_word_index("partner")).alias("set_word")
        ).agg(F.bit_or(bitmap_bit_mask("partner")).alias("extensions"))
        words = baskets.withColumn("holder", F.col("words")).select(
            "*", F.inline("words")
        )
        words = words.withColumn("set_word", _bitmap_word_key(F.col("word"))).drop(
            "words"
        )
        words = join_dimension(
            words, extensions, "set_word", spread_by="holder", at_most=itemset_count
        )
        words = words.withColumn("bits", F.col("bits").bitwiseAND(F.col("extensions")))
        pruned = (
            words.filter(F.col("bits") != 0)
            .groupBy("members", "holder", "baskets")
            .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
        )

        words = pruned.select("*", F.inline("words"))
        extended = explode_bits(words, F.col("bits"), "number", self._places)
        higher_bits_mask = F.expr(f"shiftleft(-2L, CAST(number % {WORD_BITS} AS int))")
        masked_word = F.struct(
            "word", F.col("bits").bitwiseAND(higher_bits_mask).alias("bits")
        )
        suffix = F.array_prepend(
            F.filter("words", lambda w: w["word"] > F.col("word")), masked_word
        )
        projected = extended.select(
            F.array_append("members", F.col("number")).alias("members"),
            F.filter(suffix, lambda w: w["bits"] != 0).alias("words"),
            "baskets",
        )
        merged = projected.groupBy("members", "words").agg(
            F.sum("baskets").alias("baskets")
        )
        return materialize(merged.filter(F.size("words") > 0))

    def _named(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the item indices in ``column`` with item names."""
        joined = df.withColumnRenamed(column, "number").join(self._items, "number")
        return joined.drop("number").withColumnRenamed("name", column)


def _bitmap_word_key(word_index: Column) -> Column:
    return F.struct("members", word_index.alias("word"))
