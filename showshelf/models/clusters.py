"""Shelves of similar titles, by k-means on the directions of their embeddings."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.runtime import materialize
from showshelf.sources.warehouse import Warehouse

_SEED = 1
_TITLES_PER_TASK = 20_000
_MIN_TASKS = 8


def _normalize_embeddings(vectors: DataFrame) -> DataFrame:
    """The titles whose embedding is not all zeros, with it as the unit vector ``features``.

    K-means draws its first centres partition by partition. Laying the titles out by their id
    alone makes the clusters the same for any file layout and any cluster size.
    """
    pointing = vectors.filter("array_min(embedding) != 0 OR array_max(embedding) != 0")
    tasks = max(_MIN_TASKS, math.ceil(vectors.count() / _TITLES_PER_TASK))
    laid_out = pointing.repartition(tasks, "anime_id").sortWithinPartitions("anime_id")
    unscaled = laid_out.select(
        "anime_id", array_to_vector("embedding").alias("unscaled")
    )
    scale = Normalizer(inputCol="unscaled", outputCol="features")
    return materialize(scale.transform(unscaled).drop("unscaled"))


def cluster_titles(
    warehouse: Warehouse, vectors: DataFrame, clusters: int = 16
) -> DataFrame:
    """Each title's cluster, its size and the distance to its centre; zero vectors are left out.

    Table ``cluster_centres`` gets one row per cluster, with the mean of its final members.
    """
    points = _normalize_embeddings(vectors)
    if points.isEmpty():
        members = points.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=clusters, seed=_SEED, predictionCol="cluster_id", maxIter=40, tol=0.01
        )
        members = k_means.fit(points).transform(points)

    table = warehouse.table("cluster_centres")
    table.replace(
        members.groupBy("cluster_id").agg(
            F.expr("count(*) AS cluster_size"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        )
    )
    squares = "zip_with(point, centre, (own, mean) -> (own - mean) * (own - mean))"
    return (
        members.withColumn("point", vector_to_array("features"))
        .join(F.broadcast(table.read()), "cluster_id")
        .selectExpr(
            "anime_id",
            "cluster_id",
            "cluster_size",
            f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square)) AS distance",
        )
    )
