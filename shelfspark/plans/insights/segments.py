"""Store segmentation by the revenue mix of the categories that each store orders."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.draws import DEFAULT_SEED
from shelfspark.functions.measures import merged_revenue
from shelfspark.functions.money import money_sum
from shelfspark.operators.joins import broadcast_if_small
from shelfspark.scratch import materialize, materialize_counted
from shelfspark.session import run_concurrently
from shelfspark.sources.star import Star
from shelfspark.sources.warehouse import Warehouse

SEGMENT_CENTRES = "segment_centres"

_CONCURRENT_STARTS = 3
_MAX_STARTS = 30
_STORES_PER_TASK = 100_000


def store_profiles(star: Star) -> DataFrame:
    """Return each store's ``revenue`` and ``mix``, a map of category to share of revenue.

    Only order lines with a positive value are included.
    """
    lines = star.lines(store=[], product=["category"]).filter(F.col("total_value") > 0)
    sales = lines.groupBy("store_id", "category").agg(
        money_sum("total_value").alias("revenue")
    )
    by_category = F.map_from_entries(F.collect_list(F.struct("category", "revenue")))
    stores = sales.groupBy("store_id").agg(merged_revenue(), by_category.alias("mix"))
    shares = F.transform_values(
        "mix", lambda _, amount: (amount / F.col("revenue")).cast("double")
    )
    return stores.withColumn("mix", shares)


def segment_stores(
    star: Star, warehouse: Warehouse, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster stores with k-means, save the centroids, and return each store's segment and distance.

    Segments are numbered in order of their lowest ``store_id``. There are fewer than
    ``num_segments`` only if there are fewer distinct profiles.
    """
    categories = sorted(star.products.agg(F.collect_set("category")).first()[0])
    clustered = _fit_clusters(
        _with_features(store_profiles(star), categories), num_segments, seed
    )
    centroids = warehouse.publish(
        SEGMENT_CENTRES, _compute_centroids(clustered, categories)
    )
    assigned = clustered.join(broadcast_if_small(centroids, num_segments), "cluster")
    distance = _distance(F.col("mix"), F.col("centre")).alias("distance")
    return assigned.select("store_id", "revenue", "segment", distance)


def assign_store_segments(star: Star, warehouse: Warehouse) -> DataFrame:
    """Assign each store, including new ones, to the saved segment with the nearest centroid."""
    centroids = warehouse.read(SEGMENT_CENTRES).agg(
        F.collect_list(F.struct("segment", "centre"))
    )

    def score_centroid(centroid: Column) -> Column:
        distance = _distance(F.col("mix"), centroid["centre"])
        return F.struct(
            distance.alias("distance"), centroid["segment"].alias("segment")
        )

    stores = store_profiles(star).withColumn("centres", centroids.scalar())
    assigned = stores.withColumn(
        "nearest", F.array_min(F.transform("centres", score_centroid))
    )
    return assigned.select("store_id", "revenue", "nearest.segment", "nearest.distance")


def _with_features(profiles: DataFrame, categories: list[str]) -> DataFrame:
    """Add ``shares``, a feature array with one revenue share per category.

    MLlib seeds each partition, so partitioning and row order must be deterministic.
    """
    profiles, store_count = materialize_counted(profiles)
    shares = [
        F.coalesce(F.try_element_at("mix", F.lit(name)), F.lit(0))
        for name in categories
    ]
    points = profiles.withColumn("shares", F.array(*shares).cast("array<double>"))
    num_partitions = store_count // _STORES_PER_TASK + 1
    return materialize(
        points.repartition(num_partitions, "store_id").sortWithinPartitions("store_id")
    )


def _fit_clusters(points: DataFrame, at_most: int, seed: int) -> DataFrame:
    """Add ``cluster`` from the lowest-cost of several k-means runs that has no empty cluster."""
    k = min(at_most, points.select("shares").distinct().count())
    if k < 2:
        return points.withColumn("cluster", F.lit(0))
    vectors = points.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(k=k, predictionCol="cluster", initSteps=k, maxIter=500)
    for first_seed in range(seed, seed + _MAX_STARTS, _CONCURRENT_STARTS):
        seeds = range(first_seed, first_seed + _CONCURRENT_STARTS)
        fit_tasks = [partial(kmeans.copy({kmeans.seed: s}).fit, vectors) for s in seeds]
        models = run_concurrently(points.sparkSession, fit_tasks)
        valid_models = [
            m for m in models if sum(size > 0 for size in m.summary.clusterSizes) == k
        ]
        if valid_models:
            return min(
                valid_models, key=lambda m: round(m.summary.trainingCost, 9)
            ).transform(vectors)
    raise RuntimeError(
        f"k-means found no {k} non-empty segments in {_MAX_STARTS} starts"
    )


def _compute_centroids(clustered: DataFrame, categories: list[str]) -> DataFrame:
    """Return one row per cluster, with its mean mix as ``centre`` and its number as ``segment``."""
    means = chain(
        *((F.lit(c), F.avg(F.col("shares")[i])) for i, c in enumerate(categories))
    )
    return clustered.groupBy("cluster").agg(
        F.row_number().over(Window.orderBy(F.min("store_id"))).alias("segment"),
        F.create_map(*means).cast("map<string,double>").alias("centre"),
    )


def _distance(mix: Column, centroid: Column) -> Column:
    def squared_diff(_: Column, a: Column, b: Column) -> Column:
        return (F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0))) ** 2

    squared_diffs = F.sort_array(
        F.map_values(F.map_zip_with(mix, centroid, squared_diff))
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
