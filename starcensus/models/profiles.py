"""Health profiles: k-means over size and bus factor, from solo projects to large communities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.functions.numbers import finite_or_null
from starcensus.models.features import ENRICHED_COUNTS, log_count, assemble_features
from starcensus.sources.scratch import materialize

COUNTS = ("stars", *ENRICHED_COUNTS)
FEATURES = (*COUNTS, "eco_dds")

Point = Sequence[float]


def health_profiles(repos: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Return each fully enriched repository's cluster and its distance from the cluster mean.

    Clusters are numbered in ascending order of committer count. There are ``k`` clusters unless
    the data has fewer than ``k`` distinct feature vectors.
    """
    points = _standardize_features(repos)
    if points.isEmpty():
        return points.selectExpr("repo_id", "0 AS cluster", "0D AS distance")
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(
        points.select(assemble_features(FEATURES))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    # K-means can leave a cluster empty. Seed a new one with the point furthest from its centroid.
    clusters = _summarize_clusters(points, centroids)
    while len(clusters) < k and (
        splittable := [cluster for cluster in clusters if cluster.mixed]
    ):
        centroids.append(max(cluster.furthest for cluster in splittable).point)
        clusters = _summarize_clusters(points, centroids)

    clusters.sort(
        key=lambda cluster: cluster.mean[FEATURES.index("eco_total_committers")]
    )
    when_clauses = " ".join(
        f"WHEN {cluster.centre} THEN struct({index} AS cluster, {_distance_sql(cluster.mean)} AS distance)"
        for index, cluster in enumerate(clusters)
    )
    return (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .selectExpr("repo_id", f"CASE nearest.centre {when_clauses} END AS profile")
        .select("repo_id", "profile.*")
    )


def _standardize_features(repos: DataFrame) -> DataFrame:
    unscaled = materialize(
        repos.select("repo_id", *COUNTS, finite_or_null("eco_dds").alias("eco_dds"))
        .dropna()
        .withColumns({name: F.expr(log_count(name)) for name in COUNTS})
    )
    moments = unscaled.select(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ]
    ).first()
    return unscaled.withColumns(
        {
            name: (
                (F.col(name) - mean) / stddev if has_variance and stddev else F.lit(0.0)
            )
            for name, (mean, stddev, has_variance) in zip(FEATURES, moments)
        }
    )


def _summarize_clusters(points: DataFrame, centroids: Sequence[Point]) -> list:
    """Collect each non-empty cluster's mean, its furthest point, and whether its points differ."""
    return (
        points.withColumns(
            {"nearest": _nearest_centroid(centroids), "point": F.array(*FEATURES)}
        )
        .groupBy("nearest.centre")
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("mean"),
            F.expr("max(struct(nearest.distance, point)) AS furthest"),
            F.expr("min(point) < max(point) AS mixed"),
        )
        .collect()
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    candidates = ", ".join(
        f"struct({_distance_sql(centroid)} AS distance, {index} AS centre)"
        for index, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({candidates}))")


def _distance_sql(point: Point) -> str:
    squared_diffs = (
        f"pow({name} - ({value!r}D), 2)" for name, value in zip(FEATURES, point)
    )
    return f"sqrt({' + '.join(squared_diffs)})"
