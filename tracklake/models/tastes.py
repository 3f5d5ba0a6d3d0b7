"""Clustering libraries by their mix of genres."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, to_json
from pyspark.sql.types import StructType

from tracklake.operators.joins import lookup
from tracklake.operators.ranking import number_all_rows
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import checkpoint


def cluster_tastes(
    staged: DataFrame, clusters: int = 6, restarts: int = 3
) -> DataFrame:
    """Each library's k-means ``cluster``, learned from its share of tracks in each genre.

    ``distance`` is the squared distance to the cluster's mean profile.
    """
    counts = staged.filter("genre IS NOT NULL").groupBy("library_id", "genre").count()
    libraries = counts.groupBy("library_id").agg(
        expr("sum(count) AS tracks"),
        expr("min_by(genre, struct(-count, genre)) AS top_genre"),
    )
    shares = checkpoint(
        lookup(counts, libraries, "library_id").withColumn(
            "share", expr("count / tracks")
        )
    )
    labels = _assign_clusters(shares, clusters, restarts)

    members = shares.join(labels, "library_id")
    means = (
        members.groupBy("cluster", "genre")
        .agg(expr("sum(share) AS total"))
        .join(labels.groupBy("cluster").count(), "cluster")
        .selectExpr("cluster", "genre", "total / count AS mean")
    )
    # A genre that a library lacks adds its squared mean, so start from all of them.
    origins = means.groupBy("cluster").agg(expr("sum(mean * mean) AS from_origin"))
    library = ["library_id", "tracks", "top_genre", "cluster"]
    return (
        lookup(members, means, ["cluster", "genre"])
        .groupBy(*library)
        .agg(expr("sum(share * (share - 2 * mean)) AS own"))
        .transform(lookup, origins, "cluster")
        .selectExpr(*library, "greatest(from_origin + own, 0D) AS distance")
    )


def _assign_clusters(shares: DataFrame, clusters: int, restarts: int) -> DataFrame:
    """Every genre has a dimension of its own. Genres are free text, so the profiles are sparse."""
    genres = checkpoint(
        number_all_rows(shares.select("genre").distinct(), ["genre"], "place")
    )
    width = genres.count()
    if not width:
        return shares.selectExpr("library_id", "0 AS cluster")

    profiles = checkpoint(
        lookup(shares, genres, "genre")
        .groupBy("library_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(int(place - 1) AS index, share))) AS profile"
            )
        )
        .select(
            "library_id",
            _sparse_vector(width, "profile.index", "profile.share").alias("features"),
        )
    )

    def merit(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    # The block solver fails if there are fewer distinct profiles than clusters.
    fits = [
        partial(
            KMeans(k=clusters, seed=seed, predictionCol="cluster", solver="row").fit,
            profiles,
        )
        for seed in range(restarts)
    ]
    best = max(run_in_parallel(shares.sparkSession, *fits), key=merit)
    return checkpoint(best.transform(profiles).select("library_id", "cluster"))


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """A sparse vector. SQL has no function that builds one, but it can read one from JSON."""
    stored = (
        f"struct(0Y AS type, {size} AS size, {indices} AS indices, {values} AS values)"
    )
    text = to_json(expr(f"struct({stored} AS vector)"))
    return from_json(text, StructType().add("vector", VectorUDT())).vector
