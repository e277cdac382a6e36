"""Model steps: taste vectors from implicit-feedback ALS, K-means cohorts, silhouette.

MLlib supplies the solvers (Hu, Koren and Volinsky 2008 for implicit ALS; k-means|| of
Bahmani et al. 2012; the silhouette of Rousseeuw 1987). This module prepares their inputs
(dense integer ids, a fixed partitioning so a seed gives the same fit), maps results back
to ids and settles the edge cases the solvers leave open.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenwise.operators.features import index_songs, index_users, indexed_ratings, rank_densely
from listenwise.operators.kmeans import fit_centres, mean_silhouette, nearest_centres
from listenwise.session import checkpoint_root, materialize


# MLlib fits up to so many cohorts; its start takes about the square of their number on one core.
MLLIB_COHORTS = 1000

# Ratings that one block of the factorisation holds; up to ten times as many use MLlib's usual ten blocks. Each vector is
# sent to every block that rates it in every iteration, so more blocks mean more data shuffled.
RATINGS_PER_BLOCK = 15_000_000


@dataclass(frozen=True)
class TasteModel:
    """Settings of the implicit-feedback factorisation (the defaults of the batch job)."""

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    alpha: float = 1.0
    seed: int = 46


@dataclass(frozen=True)
class CohortModel:
    """Settings of the K-means cohort fit (the defaults of the batch job).

    ``tol`` is the largest centre move that counts as converged; with ``tol=0`` and enough
    rounds the fit stops only at a fixed point, where every vector is nearest to the mean
    of its own cohort.
    """

    k: int = 20000
    max_iter: int = 10
    seed: int = 46
    tol: float = 1e-4


# Run Lloyd rounds until no centre moves: the grouping is then a fixed point.
CONVERGED_COHORTS = CohortModel(max_iter=300, tol=0.0)


def _stable_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    # A seed only fixes a fit for a fixed data layout: pin partition count and row order.
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_taste_vectors(ratings: DataFrame, model: TasteModel = TasteModel(),
                      partitions: int | None = None, size: int | None = None):
    """Fit implicit ALS on ``(user_index, song_index, frequency)``; returns the ``ALSModel``.

    Confidence is ``1 + alpha * frequency``, preference 1 for every played pair, and the
    regularisation of each row is ``reg_param`` times its number of played pairs. ``size`` is the
    number of ratings; without it they are counted.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)  # ALS truncates its lineage every checkpointInterval iterations
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(10, (ratings.count() if size is None else size) // RATINGS_PER_BLOCK)
    als = ALS(
        rank=model.rank, maxIter=model.max_iter, regParam=model.reg_param, alpha=model.alpha,
        implicitPrefs=True, nonnegative=False, seed=model.seed,
        numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=10,
        userCol="user_index", itemCol="song_index", ratingCol="frequency",
    )
    return als.fit(_stable_layout(ratings, "user_index", n))


def taste_vectors(counts: DataFrame, model: TasteModel = TasteModel(), stored: bool = False):
    """Index users and songs, fit ALS and return ``(users, songs, als_model)``.

    ``users`` and ``songs`` are the materialised id dictionaries. The counts are stored first, as both
    indexes and the ratings read them, unless they are ``stored`` already. The ratings are stored, too, as
    the solver reads them more than once.
    """
    counts = counts if stored else materialize(counts, "play-counts")
    users = materialize(index_users(counts), "users")
    songs = materialize(index_songs(counts), "songs")
    ratings = materialize(
        indexed_ratings(counts, users, songs).withColumn("frequency", F.col("frequency").cast("float")), "ratings")
    return users, songs, fit_taste_vectors(ratings, model, size=counts.count())


def user_factors(counts: DataFrame, model: TasteModel = TasteModel()) -> DataFrame:
    """``(side, entity_id, factors)``: one taste vector per user (side 'user') and song ('song')."""
    users, songs, als = taste_vectors(counts, model)
    u = als.userFactors.join(users, als.userFactors["id"] == users["user_index"]).select(
        F.lit("user").alias("side"), F.col("user_id").alias("entity_id"), F.col("features").alias("factors"))
    s = als.itemFactors.join(songs, als.itemFactors["id"] == songs["song_index"]).select(
        F.lit("song").alias("side"), F.col("song_id").alias("entity_id"), F.col("features").alias("factors"))
    return u.unionByName(s)


def preferences(songs: np.ndarray, user: np.ndarray) -> np.ndarray:
    """A user's predicted preference for each song: products of their vectors.

    Added up in the same order for every song, so that equal vectors score the same.
    """
    total = np.zeros(len(songs))
    for k, x in enumerate(user):
        total += songs[:, k] * x
    return total


def factor_vectors(df: DataFrame, column: str = "factors", out: str = "features") -> DataFrame:
    """Widen a float array column to a dense double vector for MLlib, with no scaling."""
    return df.withColumn(out, array_to_vector(F.col(column)))


def valid_vectors(df: DataFrame, column: str, dim: int) -> Column:
    """True for a non-null array of exactly ``dim`` non-null finite numbers."""
    c = F.col(column)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return c.isNotNull() & (F.size(c) == dim) & finite


def fit_cohorts(points: DataFrame, id_col: str, array_col: str, model: CohortModel = CohortModel(),
                partitions: int | None = None) -> DataFrame:
    """``(id, cohort_id)``: Euclidean K-means cohorts of the vectors in ``array_col``.

    When there are at most ``k`` distinct vectors every distinct vector is its own cohort
    (equal vectors share one), numbered densely in vector order; this is exact and needs no
    fit. Otherwise K-means (k-means|| start, ``max_iter`` Lloyd rounds) is fitted on a fixed
    layout so the seed reproduces the fit: by MLlib, or by ``fit_centres`` for many cohorts.
    """
    spark = points.sparkSession
    distinct = points.select(F.col(array_col).cast(T.ArrayType(T.DoubleType())).alias("_v")).distinct()
    # More than k hashes mean more than k vectors; only fewer need the vectors themselves.
    hashes = points.select(F.xxhash64(array_col)).distinct().limit(model.k + 1).count()
    if hashes <= model.k:
        distinct = materialize(distinct, "distinct-vectors")
    if hashes <= model.k and distinct.count() <= model.k:
        numbered = rank_densely(distinct, [F.col("_v").asc()], ["_v"], "cohort_id")
        return points.select(id_col, F.col(array_col).cast(T.ArrayType(T.DoubleType())).alias("_v")).join(
            numbered, "_v").select(id_col, "cohort_id")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if model.k > MLLIB_COHORTS:
        weighted = points.groupBy(F.col(array_col).alias("vector")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
        weighted = materialize(_stable_layout(weighted, "vector", n), "weighted-vectors")
        _, placed = fit_centres(weighted, len(weighted.first()["vector"]), model.k, model.max_iter, model.seed, model.tol, n)
        return materialize(
            points.select(id_col, F.col(array_col).alias("vector")).join(placed, "vector").select(
                id_col, F.col("cohort").alias("cohort_id")), "cohorts")
    data = _stable_layout(factor_vectors(points.select(id_col, array_col), array_col), id_col, n)
    km = KMeans(k=model.k, maxIter=model.max_iter, seed=model.seed, tol=model.tol, featuresCol="features",
                predictionCol="cohort_id").fit(data)
    return km.transform(data).select(id_col, F.col("cohort_id").cast("int"))


def cohort_silhouette(points: DataFrame, array_col: str, cohort_col: str) -> DataFrame:
    """One row ``silhouette``: mean silhouette under squared Euclidean distance.

    A point alone in its cohort scores 0; the result is null with fewer than two cohorts.
    """
    spark = points.sparkSession
    schema = T.StructType([T.StructField("silhouette", T.DoubleType())])
    cohorts = points.select(cohort_col).distinct().limit(2).count()
    if cohorts < 2:
        return spark.createDataFrame([(None,)], schema)
    value = mean_silhouette(points.select(cohort_col, array_col), array_col, cohort_col)
    return spark.createDataFrame([(value,)], schema)


def cohort_centres(points: DataFrame, array_col: str, cohort_col: str) -> DataFrame:
    """``(cohort_id, centre)``: element-wise mean of each cohort's vectors, in double."""
    exploded = points.select(F.col(cohort_col).alias("cohort_id"), F.posexplode(array_col).alias("_i", "_x"))
    per_dim = exploded.groupBy("cohort_id", "_i").agg(F.avg(F.col("_x").cast("double")).alias("_m"))
    return per_dim.groupBy("cohort_id").agg(
        F.array_sort(F.collect_list(F.struct("_i", "_m"))).alias("_dims")
    ).select("cohort_id", F.transform("_dims", lambda d: d["_m"]).alias("centre"))


def _nearest(ids: np.ndarray, centres: np.ndarray):
    """A function of a vector column: ``(cohort_id, squared_distance)`` of the nearest centre."""

    @F.pandas_udf("cohort_id int, squared_distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        at, distance = nearest_centres(np.array(vectors.tolist(), "float64").reshape(-1, centres.shape[1]), centres)
        return pd.DataFrame({"cohort_id": ids[at], "squared_distance": distance})

    # Otherwise a join on the cohort would search a second time, in a filter of its own.
    return nearest.asNondeterministic()


def assign_nearest(points: DataFrame, array_col: str, centres: DataFrame) -> DataFrame:
    """Add ``cohort_id`` (nearest centre; exact ties to the smaller id) and ``squared_distance``.

    ``centres`` has one row per cohort, so at most the k of the fit: they travel to every task, as the centres of
    a fitted K-means model do. The vectors in ``array_col`` must be complete and as long as the centres.
    Without centres both new columns are null.
    """
    table = centres.orderBy("cohort_id").toPandas()
    if table.empty:
        return points.withColumns({"cohort_id": F.lit(None).cast("int"), "squared_distance": F.lit(None).cast("double")})
    nearest = _nearest(table["cohort_id"].to_numpy("int32"), np.array(table["centre"].tolist(), "float64"))
    return points.withColumn("_best", nearest(array_col)).select(
        *[c for c in points.columns if c not in ("cohort_id", "squared_distance")], "_best.*")


def save_cohorts(points: DataFrame, array_col: str, cohort_col: str, path: str) -> None:
    """Save fitted cohorts as the new folder ``path``: each cohort's id and the mean of its vectors."""
    cohort_centres(points, array_col, cohort_col).write.mode("errorifexists").parquet(path)


def load_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """``(cohort_id, centre)`` as saved by ``save_cohorts``, for ``assign_nearest`` and ``assign_cohorts``."""
    return spark.read.schema("cohort_id int, centre array<double>").parquet(path)


def assign_cohorts(points: DataFrame, array_col: str, centres: DataFrame) -> DataFrame:
    """Add ``cohort_id``: the nearest of fitted ``centres`` (``cohort_id``, ``centre``)."""
    return assign_nearest(points, array_col, centres).drop("squared_distance")


def user_cohorts(users: DataFrame, assignment: DataFrame) -> DataFrame:
    """``(user_id, cohort_id)``: an assignment on ``user_index`` mapped back to user ids."""
    return users.join(assignment.select("user_index", "cohort_id"), "user_index").select(
        "user_id", F.col("cohort_id").cast("int").alias("cohort_id")
    )


def learned_users(counts: DataFrame, taste: TasteModel = TasteModel(), cohorts: CohortModel = CohortModel(),
                  stored: bool = False) -> DataFrame:
    """``(user_id, factors, cohort_id, user_index)``: each user's taste vector and learned cohort, stored once.

    ``stored`` tells that the counts are a stored table already.
    """
    users, _, als = taste_vectors(counts, taste, stored)
    vectors = materialize(als.userFactors.select(F.col("id").alias("user_index"), F.col("features").alias("factors")),
                          "user-vectors")
    assignment = fit_cohorts(vectors, "user_index", "factors", cohorts)
    labelled = vectors.join(assignment, "user_index").join(users, "user_index")
    return materialize(
        labelled.select("user_id", "factors", F.col("cohort_id").cast("int").alias("cohort_id"), "user_index"), "user-cohorts")


def learn_user_cohorts(counts: DataFrame, taste: TasteModel = TasteModel(),
                       cohorts: CohortModel = CohortModel(), stored: bool = False):
    """``(cohorts, vectors)``: a cohort per user learned from listening alone.

    ``vectors`` is ``(user_index, factors, cohort_id)`` for the silhouette. ``stored`` is as in ``learned_users``.
    """
    learned = learned_users(counts, taste, cohorts, stored)
    return learned.select("user_id", "cohort_id"), learned.select("user_index", "factors", "cohort_id")


def silhouette_by_k(vectors: DataFrame, ks: list[int], max_iter: int = 10, seed: int = 46) -> DataFrame:
    """``(k, cohorts, silhouette)`` for each candidate k, to choose k instead of fixing it."""
    spark = vectors.sparkSession
    vectors, rows = materialize(vectors, "user-vectors"), []
    for k in ks:  # one distributed fit per candidate; the loop is over settings, not data
        assigned = fit_cohorts(vectors, "user_index", "factors", CohortModel(k=k, max_iter=max_iter, seed=seed))
        labelled = materialize(vectors.join(assigned, "user_index"), "labelled-vectors")
        n = labelled.select("cohort_id").distinct().count()
        s = cohort_silhouette(labelled, "factors", "cohort_id").first()["silhouette"]
        rows.append((k, n, s))
    schema = "k int, cohorts long, silhouette double"
    return spark.createDataFrame(rows, schema)
