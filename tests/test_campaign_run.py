"""The whole job writes five headed exports that equal the separate queries."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from listenwise.operators.profiles import pairs_of_plays
from listenwise.plans import campaign
from listenwise.plans.exports import (CTR_EXPORT, LISTENER_AUDIENCE_EXPORT, SELECTED_CTR_EXPORT, USER_PROFILES_EXPORT,
                                      COHORT_AUDIENCE_EXPORT, campaign_report_job, run_campaign)
from listenwise.sources import schemas
from listenwise.sources.tables import Tables
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def run(spark):
    t = Tables(spark, data_dir("odd"))
    out = os.path.join(tempfile.mkdtemp(prefix="exports-"), "campaign")
    return run_campaign(t.listens, t.song_artists, t.notification_clicks, t.notification_artists, out)


def read_back(spark, folder):
    return spark.read.option("header", True).csv(folder)


EXPECTED = [
    (LISTENER_AUDIENCE_EXPORT, "UserID,ClusterID,ArtistID,NotificationID", campaign.listener_audience_job),
    (USER_PROFILES_EXPORT, "UserID,NewCommonClusterID,PopularArtistID", campaign.user_profiles_job),
    (COHORT_AUDIENCE_EXPORT, "UserID,NewCommonClusterID,PopularArtistID,NotificationID", campaign.cohort_audience_job),
    (CTR_EXPORT, "NotificationID,CTR", campaign.click_through_rate_job),
    (SELECTED_CTR_EXPORT, "NotificationID,CTR", campaign.selected_ctr_job),
]


@pytest.mark.parametrize("folder,header,job", EXPECTED, ids=[e[0] for e in EXPECTED])
def test_export_equals_the_separate_query(spark, run, folder, header, job):
    path = run.export(folder)
    parts = [p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) > 0]
    with open(parts[0]) as f:
        assert f.readline().strip() == header
    if folder in (CTR_EXPORT, SELECTED_CTR_EXPORT):
        assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    exported = read_back(spark, path)
    separate = job(spark, data_dir("odd"))
    as_text = separate.select(*[F.col(c).cast("string") for c in separate.columns])
    assert rows_of(exported.collect()) == rows_of(as_text.collect())


def test_results_do_not_depend_on_ansi_mode(spark):
    root = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = rows_of(campaign.selected_ctr_job(spark, root).collect())
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = rows_of(campaign.selected_ctr_job(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert off == on


def test_learned_cohorts_give_a_consistent_campaign(spark):
    from listenwise.operators import models
    from listenwise.operators.features import play_counts

    t = Tables(spark, data_dir("sf0.001"))
    cohorts, labelled = models.learn_user_cohorts(play_counts(t.plays), cohorts=models.CohortModel(k=5))
    assert cohorts.select("cohort_id").distinct().count() <= 5
    assert cohorts.count() == cohorts.select("user_id").distinct().count()
    out = os.path.join(tempfile.mkdtemp(prefix="exports-"), "learned")
    run = run_campaign(t.listens, t.song_artists, t.notification_clicks, t.notification_artists, out,
                       cohorts=cohorts, max_cohorts=5)
    profiles = read_back(spark, run.export(USER_PROFILES_EXPORT))
    assert profiles.count() == profiles.select("UserID").distinct().count()
    labels = profiles.select("NewCommonClusterID", "PopularArtistID").distinct()
    assert labels.count() == labels.select("NewCommonClusterID").distinct().count() \
        == labels.select("PopularArtistID").distinct().count()
    ctr = {r.NotificationID: float(r.CTR) for r in read_back(spark, run.export(CTR_EXPORT)).collect()}
    assert all(0 < v <= 100 for v in ctr.values())
    # recompute the rates from the exported profiles and the raw inputs
    targets = t.targets.select("notification_id", F.col("artist_id").alias("PopularArtistID")).distinct()
    pushes = profiles.join(targets, "PopularArtistID").select(F.col("UserID").alias("user_id"), "notification_id")
    clicked = pushes.join(t.clicks.select("user_id", "notification_id"), ["user_id", "notification_id"], "left_semi")
    pushed_n = {r.notification_id: r["count"] for r in pushes.groupBy("notification_id").count().collect()}
    clicked_n = {r.notification_id: r["count"] for r in clicked.groupBy("notification_id").count().collect()}
    assert ctr == {k: (clicked_n[k] / pushed_n[k]) * 100 for k in clicked_n}
    silhouette = models.cohort_silhouette(labelled, "factors", "cohort_id").first()["silhouette"]
    assert silhouette is None or -1.0 <= silhouette <= 1.0


def test_whole_job_counts_the_plays_once(spark, monkeypatch, tmp_path):
    # Plays, credits and clicks made up for the test.
    rows = {
        "listens": [{"user_id": f"u{i}", "song_id": f"s{i % 3 + j}"} for i in range(6) for j in range(2)],
        "song_artists": [{"song_id": f"s{i}", "artist_id": "a"} for i in range(4)],
        "notification_clicks": [{"notification_id": "1000", "user_id": "u1"}],
        "notification_artists": [{"notification_id": "1000", "artist_id": "a"}],
    }
    for name, table in rows.items():
        schema = schemas.BY_NAME[name]
        values = [tuple(row.get(column) for column in schema.names) for row in table]
        nullable = StructType([StructField(f.name, f.dataType) for f in schema])
        spark.createDataFrame(values, nullable).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(campaign, "play_counts", lambda plays: pytest.fail("the plays were counted again"))
    report = campaign_report_job(spark, str(tmp_path)).collect()
    assert [(r.notification_id, r.ctr) for r in report] == [("1000", pytest.approx(100 / 6))]


def test_pairs_of_plays_are_not_collected_before_the_shuffle(spark):
    plays = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "x")], "user_id string, song_id string")
    pairs = pairs_of_plays(plays)
    assert rows_of(pairs.collect()) == [("a", "x"), ("b", "x")]
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]
