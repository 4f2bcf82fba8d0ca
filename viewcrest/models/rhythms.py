"""Clustering of pages by their hour-of-day traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, zip_with

from viewcrest.functions.aggregates import array_sum
from viewcrest.functions.hours import HOURS_PER_DAY
from viewcrest.functions.literals import array_literal
from viewcrest.plans.records import page_totals
from viewcrest.plans.traffic import peak_hour, views_by_hour_of_day
from viewcrest.schemas import PAGE_KEY
from viewcrest.storage import materialize

NUM_CLUSTERS = 4
MIN_HOURS = 24
SEED = 1


def cluster_daily_profiles(
    records: DataFrame, num_clusters: int = NUM_CLUSTERS, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Return each regularly viewed page's `peak_hour`, `cluster_id` and squared centroid `distance`.

    A page's feature vector is the fraction of its views in each hour of day. K-means can converge to
    a poor local optimum, so its result is used only if it has lower inertia than a baseline that
    assigns pages to equal-width buckets by peak hour.
    """
    profiles = materialize(_hourly_profiles(records, min_hours), "rhythms")
    pages = profiles.withColumn("features", array_to_vector(col("profile")))
    peak_hour_bucket = (col("peak_hour") * num_clusters / HOURS_PER_DAY).cast("int")
    clusterings = [pages.withColumn("cluster_id", peak_hour_bucket)]
    if not profiles.isEmpty():
        k_means = KMeans(k=num_clusters, seed=SEED, predictionCol="cluster_id")
        clusterings.append(k_means.fit(pages).transform(pages))

    candidates = [
        (*_inertia_and_centroids(clustering, num_clusters), clustering)
        for clustering in clusterings
    ]
    _, centroids, best_clustering = min(candidates, key=lambda candidate: candidate[0])
    centroid = array_literal(centroids, "array<double>")[col("cluster_id")]
    distance = _squared_distance(col("profile"), centroid)
    return best_clustering.select(
        *PAGE_KEY, "peak_hour", "cluster_id", distance.alias("distance")
    )


def _hourly_profiles(records: DataFrame, min_hours: int) -> DataFrame:
    pages = (
        page_totals(records, "view_hour")
        .withColumnRenamed("views", "count_views")
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("hours_seen"),
            F.sum("count_views").alias("views"),
            views_by_hour_of_day().alias("hourly_views"),
        )
    )
    return pages.filter(col("hours_seen") >= min_hours).select(
        *PAGE_KEY,
        peak_hour(col("hourly_views")).alias("peak_hour"),
        transform("hourly_views", lambda views: views / col("views")).alias("profile"),
    )


def _inertia_and_centroids(
    clustering: DataFrame, num_clusters: int
) -> tuple[float, list[list[float]]]:
    """Return the within-cluster sum of squared distances and the centroid of each cluster."""
    moments = Summarizer.metrics("count", "mean", "variance").summary(col("features"))
    summaries = clustering.groupBy("cluster_id").agg(moments).collect()
    inertia = 0.0
    centroids = [[0.0] * HOURS_PER_DAY] * num_clusters
    for cluster_id, (count, mean, variance) in summaries:
        inertia += (count - 1) * variance.toArray().sum()
        centroids[cluster_id] = mean.toArray().tolist()
    return inertia, centroids


def _squared_distance(left: Column, right: Column) -> Column:
    return array_sum(zip_with(left, right, lambda x, y: (x - y) * (x - y)))
