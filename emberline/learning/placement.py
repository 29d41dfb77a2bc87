"""Place standby posts by running k-means on the coordinates of historical incidents."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.analytics.selections import select_primary_incidents, select_geolocated
from emberline.sources.scratch import materialize

Position = tuple[float, float]


def place_posts(
    raw: DataFrame, num_posts: int = 12, tolerance: float = 0.001, seed: int = 1
) -> DataFrame:
    """Return up to `num_posts` posts, capped at one per position, with their incident counts.

    Every post is nearest to at least one incident and lies within `tolerance` degrees of its
    cluster's centroid. Spark's k-means guarantees neither, so its result is refined until both hold.
    """
    points_df = select_geolocated(
        select_primary_incidents(raw).groupBy("point").count()
    )
    positions_df = materialize(
        points_df.groupBy("lon", "lat").agg(F.sum("count").alias("incidents"))
    )
    k = min(num_posts, positions_df.count())
    posts = (
        _fit_cluster_centres(positions_df, k, tolerance, seed)
        if k > 1
        else [(0.0, 0.0)]
    )
    while True:
        clusters_df = _aggregate_by_nearest_post(positions_df, posts)
        clusters = clusters_df.collect()
        shifts = (
            math.dist(cluster.centre, (cluster.lon, cluster.lat))
            for cluster in clusters
        )
        if len(clusters) == k and all(shift <= tolerance for shift in shifts):
            return clusters_df.drop("centre", "farthest").orderBy("post")
        # Recentering and reseeding both reduce the total squared distance, so the loop terminates.
        posts = [tuple(cluster.centre) for cluster in clusters]
        if len(posts) < k:
            farthest_point = max(cluster.farthest for cluster in clusters)
            posts.append((farthest_point.lon, farthest_point.lat))


def _fit_cluster_centres(
    positions_df: DataFrame, k: int, tolerance: float, seed: int
) -> list[Position]:
    features_df = positions_df.withColumn(
        "features", array_to_vector(F.array("lon", "lat"))
    )
    kmeans = KMeans(k=k, weightCol="incidents", tol=tolerance, maxIter=100, seed=seed)
    return [
        (float(lon), float(lat))
        for lon, lat in kmeans.fit(features_df).clusterCenters()
    ]


def _aggregate_by_nearest_post(
    positions_df: DataFrame, posts: list[Position]
) -> DataFrame:
    """Aggregate positions by nearest post, omitting unused posts. The lowest post number wins ties."""
    candidates = F.transform(
        F.lit([list(post) for post in sorted(posts)]),
        lambda post, index: F.struct(
            ((F.col("lon") - post[0]) ** 2 + (F.col("lat") - post[1]) ** 2).alias(
                "squared"
            ),
            (index + 1).alias("post"),
            post[0].alias("lon"),
            post[1].alias("lat"),
        ),
    )
    return (
        positions_df.withColumns(
            {"at": F.struct("lon", "lat"), "nearest": F.array_min(candidates)}
        )
        .select("at", "incidents", "nearest.*")
        .groupBy("post", "lon", "lat")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.expr("sum(incidents * squared) AS squared_distance"),
            F.struct(
                *(
                    F.expr(f"sum(incidents * at.{axis}) / sum(incidents)")
                    for axis in ("lon", "lat")
                )
            ).alias("centre"),
            F.expr("max(struct(squared, at.lon, at.lat)) AS farthest"),
        )
    )
