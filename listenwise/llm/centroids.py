"""Groups embeddings around centroids in exact integer arithmetic, with built-in Spark functions only.

Components become whole numbers, so sums and distances have no rounding: every run, on any number of
machines, gives the same clusters. The centroids of a round are literal arrays in the query, distances
are computed by ``zip_with`` and ``aggregate``, and new centroids come from plain column sums, which
Spark combines within each task before it shuffles one row per cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenwise.session import materialize

SCALE = 64
RESULT = (
    "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): each component times ``scale``, rounded down, of the vectors that are complete.

    Left out are null vectors, those of another length, and those that hold a null, NaN or infinite component.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where((F.size("embedding") == dimensions) & ~broken).select("vec_id", whole.alias("v"))


def first_centroids(whole: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose seeded id has the smallest digest; fewer if there are fewer vectors.

    Equal digests (a repeated id) are ordered by the vector itself; rows without an id are never chosen.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = whole.where(F.col("vec_id").isNotNull()).orderBy(digest, "v").limit(k)
    return [list(row["v"]) for row in chosen.select("v").collect()]


def nearest(v: Column, centroids: list[list[int]]) -> Column:
    """A struct (distance, cluster): the smallest squared distance; ties go to the smaller cluster."""
    return F.array_min(F.array(*[
        F.struct(
            F.aggregate(
                F.zip_with(v, F.lit(np.array(c, dtype="int64")), lambda x, y: (x - y) * (x - y)),
                F.lit(0).cast("long"),
                lambda total, square: total + square,
            ).alias("distance"),
            F.lit(i).alias("cluster"),
        )
        for i, c in enumerate(centroids)
    ]))


def moved(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    found = whole.withColumn("cluster", nearest(F.col("v"), centroids)["cluster"])
    after = list(centroids)
    for cluster, n, *totals in found.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        after[cluster] = [total // n for total in totals]
    return after


def centroid_clusters(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, seed: int = 1
) -> DataFrame:
    """Clusters of ``vectors`` (vec_id, embedding) after ``rounds`` moves of ``k`` centroids.

    One row per complete vector, repeated rows included: vec_id, cluster, distance (squared, to its
    centroid), cluster_inertia and inertia (distances summed over its cluster and over all), and
    centroid_sha256, a digest of the centroid's components. Vectors that ``whole_vectors`` leaves out have
    no row; an empty table gives an empty result. Other columns are ignored. Components so large that a
    squared distance does not fit 64 bits stop the job with an overflow error.
    """
    whole = whole_vectors(vectors, dimensions)
    centroids = first_centroids(whole, k, seed)
    if not centroids:
        return whole.sparkSession.createDataFrame([], RESULT)
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    placed = materialize(
        whole.select("vec_id", nearest(F.col("v"), centroids).alias("found")).select("vec_id", "found.*"), "clusters"
    )
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = F.create_map(*[
        x
        for cluster, own in inertia.items()
        for x in (F.lit(cluster), F.struct(
            F.lit(own).cast("long").alias("cluster_inertia"),
            F.lit(sum(inertia.values())).cast("long").alias("inertia"),
            F.lit(hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()).alias("centroid_sha256"),
        ))
    ])
    return placed.select("vec_id", "cluster", "distance", F.element_at(facts, F.col("cluster")).alias("facts")).select(
        "vec_id", "cluster", "distance", "facts.*"
    )
