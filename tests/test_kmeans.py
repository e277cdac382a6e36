import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from listenwise.operators import models


@pytest.fixture(scope="module")
def fitted(spark):
    points = np.random.default_rng(3).normal(size=(3000, 6)).round(2)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(points.tolist() + points[:40].tolist())], "id long, v array<double>")
    settings = models.CohortModel(k=1100, max_iter=300, tol=0.0)
    return df.join(models.fit_cohorts(df, "id", "v", settings), "id").localCheckpoint()


def test_many_cohorts_are_all_used_and_hold_the_vectors_nearest_to_their_mean(fitted):
    rows = fitted.collect()
    x, c = np.array([r.v for r in rows]), np.array([r.cohort_id for r in rows])
    assert sorted(set(c)) == list(range(1100))
    means = np.array([x[c == k].mean(axis=0) for k in range(1100)])
    apart = ((x[:, None] - means[None]) ** 2).sum(-1)
    assert np.all(apart[np.arange(len(x)), c] <= apart.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_silhouette_of_many_cohorts_equals_that_of_spark(fitted):
    expected = ClusteringEvaluator(predictionCol="cohort").evaluate(
        models.factor_vectors(fitted, "v").withColumn("cohort", F.col("cohort_id").cast("double")))
    assert models.cohort_silhouette(fitted, "v", "cohort_id").first()["silhouette"] == pytest.approx(expected, abs=1e-9)


def test_nearest_centre_is_exact_for_vectors_far_from_the_origin():
    rng = np.random.default_rng(5)
    centres, points = 1e6 + rng.normal(size=(300, 4)), 1e6 + rng.normal(size=(200, 4))
    apart = ((points[:, None] - centres[None]) ** 2).sum(-1)
    at, distance = models.nearest_centres(points, centres)
    assert (at == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_choosing_the_number_of_cohorts_stores_labelled_vectors_once_and_no_distinct_ones(spark, monkeypatch):
    stored, write = [], models.materialize
    monkeypatch.setattr(models, "materialize", lambda df, name: stored.append(name) or write(df, name))
    points = np.random.default_rng(9).normal(size=(60, 3)).tolist()
    df = spark.createDataFrame(list(enumerate(points)), "user_index int, factors array<float>")
    rows = models.silhouette_by_k(df, [2, 3]).collect()
    assert [(r.k, r.cohorts) for r in rows] == [(2, 2), (3, 3)]
    assert stored == ["user-vectors", "labelled-vectors", "labelled-vectors"]
