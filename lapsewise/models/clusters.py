"""Provider segments learned with k-means from the segmentation table."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.functions.amounts import coalesce_zero, signed_log
from lapsewise.session import checkpoint_to_shared_dir

AMOUNT_COLUMNS = ("revenue_total", "total_cost_to_serve", "profit_total")
CLUSTERING_FEATURES = (*AMOUNT_COLUMNS, "days_since_last_order", "current_cycle_months")


def cluster_providers(
    segmentation_df: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return the cluster and distance to its centroid for each provider with no missing features.

    The result has fewer than ``num_clusters`` clusters only if there are fewer distinct points.
    """
    points_df = _standardise_features(segmentation_df)
    if points_df.isEmpty():
        assignments_df = points_df.withColumn("cluster", F.lit(0))
    else:
        vectors_df = points_df.withColumn("features", array_to_vector(F.col("point")))
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
        )
        assignments_df = kmeans.fit(vectors_df).transform(vectors_df)
    summaries = _summarise_clusters(assignments_df)
    # k-means may leave clusters empty. Fill each one with an extreme point from another cluster.
    while len(summaries) < num_clusters and (
        splittable := [c for c in summaries if c.least != c.greatest]
    ):
        empty_cluster_id = min(
            set(range(num_clusters)) - {c.cluster for c in summaries}
        )
        is_max_point = F.col("point") == F.lit(splittable[0].greatest)
        cluster = F.when(is_max_point, empty_cluster_id).otherwise(F.col("cluster"))
        assignments_df = assignments_df.withColumn("cluster", cluster)
        summaries = _summarise_clusters(assignments_df)
    distances = (
        F.when(F.col("cluster") == c.cluster, _distance(c.mean)) for c in summaries
    )
    return assignments_df.select(
        "provider_id",
        F.col("cluster").cast("bigint"),
        F.coalesce(*distances, F.lit(None).cast("double")).alias("distance"),
    )


def _standardise_features(segmentation_df: DataFrame) -> DataFrame:
    feature_cols = (
        signed_log(c).alias(c) if c in AMOUNT_COLUMNS else F.col(c)
        for c in CLUSTERING_FEATURES
    )
    features_df = checkpoint_to_shared_dir(
        segmentation_df.dropna(subset=CLUSTERING_FEATURES).select(
            "provider_id", *feature_cols
        )
    )
    stats = features_df.agg(
        *(F.struct(F.avg(c), F.stddev(c)) for c in CLUSTERING_FEATURES)
    ).first()
    z_scores = (
        coalesce_zero(
            F.try_divide(F.col(feature) - F.lit(mean), F.lit(stddev).cast("double"))
        )
        for feature, (mean, stddev) in zip(CLUSTERING_FEATURES, stats, strict=True)
    )
    return features_df.select("provider_id", F.array(*z_scores).alias("point"))


def _summarise_clusters(assignments_df: DataFrame) -> list[Row]:
    """Collect each cluster's centroid and its lexicographically smallest and largest points."""
    centroid = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(CLUSTERING_FEATURES)))
    )
    summary_df = assignments_df.groupBy("cluster").agg(
        centroid.alias("mean"),
        F.min("point").alias("least"),
        F.max("point").alias("greatest"),
    )
    return sorted(summary_df.collect())


def _distance(centroid: list[float]) -> Column:
    return F.sqrt(
        reduce(add, ((F.col("point")[i] - x) ** 2 for i, x in enumerate(centroid)))
    )
