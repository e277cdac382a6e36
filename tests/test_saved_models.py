"""Saved cohort models, and taste vectors judged on later plays, against plain computations."""

import tempfile

import numpy as np
import pytest

from listenwise.operators import models


def test_vectors_are_compared_with_the_centres_once_also_before_a_join(spark):
    points = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(9)], "id int, v array<float>")
    centres = spark.createDataFrame([(0, [0.0, 1.0]), (1, [8.0, 1.0])], "cohort_id int, centre array<double>")
    joined = models.assign_nearest(points, "v", centres).join(centres, "cohort_id")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert joined.count() == 9


def test_a_loaded_model_gives_the_same_cohorts(spark):
    points = spark.createDataFrame([(i, [float(i % 7), float(i % 3)], 5) for i in range(60)], "id int, v array<float>, cohort_id int")
    fitted = points.drop("cohort_id").join(models.fit_cohorts(points, "id", "v", models.CohortModel(k=21)), "id")
    path = tempfile.mkdtemp(prefix="cohorts-") + "/model"
    models.save_cohorts(fitted, "v", "cohort_id", path)
    again = models.assign_cohorts(points, "v", models.load_cohorts(spark.newSession(), path))
    assert sorted(map(tuple, again.select("id", "cohort_id").collect())) == sorted(map(tuple, fitted.select("id", "cohort_id").collect()))


def test_ties_go_to_the_first_centre():
    centres = np.array([[1.0, 0.0], [-1.0, 0.0], [1.0, 0.0], [0.0, 5.0]])
    at, distance = models.nearest_centres(np.array([[0.0, 0.0], [-1.0, 0.0], [2.0, 0.0]]), centres)
    assert at.tolist() == [0, 1, 0] and distance.tolist() == [1.0, 0.0, 1.0]
