"""Cluster products by sales seasonality."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.runtime import durable

MONTHS = range(1, 13)


def cluster_by_seasonality(
    sales: DataFrame, num_clusters: int = 4, min_lines: int = 24, seed: int = 1
) -> DataFrame:
    """Cluster products by k-means on the share of their units sold in each month."""
    profiles = durable(_build_seasonal_profiles(sales, min_lines))
    if profiles.isEmpty():
        assignments = profiles.withColumns(
            {"cluster": F.lit(0), "distance": F.lit(0.0)}
        )
    else:
        features = profiles.withColumn("features", array_to_vector(F.col("profile")))
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="cluster"
        )
        assignments = _fill_empty_clusters(
            kmeans.fit(features).transform(features), num_clusters
        )
    return assignments.selectExpr(
        "product_name",
        "line_count",
        "peak_month",
        "cluster + 1 AS cluster_no",
        "distance",
    )


def _build_seasonal_profiles(sales: DataFrame, min_lines: int) -> DataFrame:
    units = F.array(
        *[F.expr(f"sum(if(month = {month}, quantity, 0))") for month in MONTHS]
    )
    return (
        sales.where(
            "quantity > 0 AND product_name IS NOT NULL AND sale_date IS NOT NULL"
        )
        .withColumn("month", F.month("sale_date"))
        .groupBy("product_name")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("all"),
            units.alias("units"),
        )
        .where(F.col("line_count") >= min_lines)
        .selectExpr(
            "product_name",
            "line_count",
            "int(array_position(units, array_max(units))) AS peak_month",
            "transform(units, sold -> sold / `all`) AS profile",
        )
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Add centroid distances and reseed any empty k-means cluster with the farthest profile."""
    while True:
        centroid = F.array(*[F.expr(f"avg(profile[{month - 1}])") for month in MONTHS])
        centroids = dict(assignments.groupBy("cluster").agg(centroid).collect())
        with_distances = _with_centroid_distance(assignments, centroids)
        empty_clusters = set(range(num_clusters)) - set(centroids)
        if not empty_clusters:
            return with_distances
        variation_flags = assignments.groupBy("cluster").agg(
            F.expr("min(profile) != max(profile) AS varied")
        )
        splittable_clusters = [
            row.cluster for row in variation_flags.collect() if row.varied
        ]
        candidates = with_distances.where(
            F.col("cluster").isin(splittable_clusters)
        ).orderBy(F.desc("distance"), "product_name")
        farthest = candidates.first()
        if farthest is None:
            return with_distances
        new_cluster = F.when(
            F.col("profile") == F.lit(farthest.profile), min(empty_clusters)
        )
        assignments = assignments.withColumn(
            "cluster", new_cluster.otherwise(F.col("cluster"))
        )


def _with_centroid_distance(
    assignments: DataFrame, centroids: dict[int, list[float]]
) -> DataFrame:
    centroid_cases = [
        F.when(F.col("cluster") == cluster_id, F.lit(centroid))
        for cluster_id, centroid in centroids.items()
    ]
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    distance = F.expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return assignments.withColumn("centre", F.coalesce(*centroid_cases)).withColumn(
        "distance", distance
    )
