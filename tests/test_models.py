import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from listenwise.operators import features, models


def test_silhouette_matches_pairwise_definition(spark):
    pts = [([0.0, 0.0], 0), ([0.0, 1.0], 0), ([5.0, 5.0], 1), ([5.0, 6.0], 1), ([20.0, 20.0], 2)]
    df = spark.createDataFrame(pts, "v array<double>, c int")
    got = models.cohort_silhouette(df, "v", "c").first()["silhouette"]
    assert got == pytest.approx(0.7840015840015839, abs=1e-12)
    singles = spark.createDataFrame([(p, i) for i, (p, _) in enumerate(pts)], "v array<double>, c int")
    assert models.cohort_silhouette(singles, "v", "c").first()["silhouette"] == pytest.approx(0.0)
    one = spark.createDataFrame([(p, 0) for p, _ in pts], "v array<double>, c int")
    assert models.cohort_silhouette(one, "v", "c").first()["silhouette"] is None


def test_dense_index_equals_string_indexer_on_pairs(spark):
    rng = np.random.default_rng(7)
    pairs = {(f"u{rng.integers(0, 60)}", f"s{rng.integers(0, 90)}") for _ in range(700)}
    counts = spark.createDataFrame([(u, s, 1) for u, s in pairs], "user_id string, song_id string, frequency long")
    ours = {r.user_id: r.user_index for r in features.index_users(counts).collect()}
    fitted = StringIndexer(inputCol="user_id", outputCol="i", stringOrderType="frequencyDesc").fit(counts)
    theirs = {label: i for i, label in enumerate(fitted.labels)}
    assert ours == theirs
    assert sorted(ours.values()) == list(range(len(ours)))


def planted_counts(spark):
    rng = np.random.default_rng(11)
    rows = []
    for u in range(40):
        base = 0 if u < 20 else 15
        for s in rng.choice(15, size=6, replace=False):
            rows.append((f"user{u:02d}", f"song{base + s:02d}", int(rng.integers(1, 6))))
    return spark.createDataFrame(rows, "user_id string, song_id string, frequency long")


def test_als_user_vectors_solve_their_normal_equations(spark):
    counts = planted_counts(spark)
    out = models.user_factors(counts)
    vec = {(r.side, r.entity_id): np.array(r.factors, dtype=float) for r in out.collect()}
    songs = sorted(k for k in vec if k[0] == "song")
    Y = np.array([vec[k] for k in songs])
    col = {k[1]: i for i, k in enumerate(songs)}
    rows = counts.collect()
    for user in ("user03", "user27"):
        mine = [(col[r.song_id], r.frequency) for r in rows if r.user_id == user]
        c = np.ones(len(songs))
        p = np.zeros(len(songs))
        for j, f in mine:
            c[j] = 1.0 + f
            p[j] = 1.0
        A = Y.T @ (c[:, None] * Y) + 0.1 * len(mine) * np.eye(Y.shape[1])
        x = np.linalg.solve(A, Y.T @ (c * p))
        assert np.allclose(vec[("user", user)], x, rtol=1e-3, atol=1e-4)


def test_kmeans_recovers_planted_groups(spark):
    counts = planted_counts(spark)
    users, _, als = models.taste_vectors(counts)
    vectors = als.userFactors.select(F.col("id").alias("user_index"), F.col("features").alias("factors"))
    assigned = models.fit_cohorts(vectors, "user_index", "factors", models.CohortModel(k=2))
    named = {r.user_id: r.cohort_id for r in models.user_cohorts(users, assigned).collect()}
    first = {named[f"user{u:02d}"] for u in range(20)}
    second = {named[f"user{u:02d}"] for u in range(20, 40)}
    assert len(first) == 1 and len(second) == 1 and first != second


def test_fit_cohorts_gives_each_distinct_vector_its_own_cohort_when_k_allows(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [2.0, 2.0]), (4, [5.0, 1.0])],
                               "vec_id long, e array<float>")
    got = {r.vec_id: r.cohort_id for r in models.fit_cohorts(df, "vec_id", "e", models.CohortModel(k=10)).collect()}
    assert got[1] == got[2] and len({got[1], got[3], got[4]}) == 3


def test_nearest_centre_breaks_exact_ties_to_smaller_cohort(spark):
    centres = spark.createDataFrame([(3, [0.0, 0.0]), (1, [2.0, 0.0])], "cohort_id int, centre array<double>")
    pts = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.9, 0.0])], "vec_id long, e array<float>")
    got = {r.vec_id: (r.cohort_id, r.squared_distance) for r in models.assign_nearest(pts, "e", centres).collect()}
    assert got[1] == (1, 1.0)
    assert got[2][0] == 1 and got[2][1] == pytest.approx(0.01, abs=1e-6)


def test_taste_vectors_are_fitted_on_stored_ratings(spark, monkeypatch):
    given = []
    monkeypatch.setattr(models, "fit_taste_vectors", lambda ratings, *_, **__: given.append(ratings))
    models.taste_vectors(planted_counts(spark))
    assert "Join" not in given[0]._jdf.queryExecution().optimizedPlan().toString()
