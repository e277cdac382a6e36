"""Approximate reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from listenwise.operators import approx
from listenwise.plans.campaign import HashCohortCampaign
from listenwise.sources.tables import Tables
from tests.conftest import data_dir


def relative_errors(est, exact, keys):
    joined = est.join(exact, keys)
    return joined.select((F.abs(F.col("listeners") - F.col("exact")) / F.col("exact")).alias("e"), "exact")


def test_song_listeners_within_error(spark):
    plays = Tables(spark, data_dir("odd")).plays
    exact = plays.groupBy("song_id").agg(F.countDistinct("user_id").alias("exact"))
    est = approx.approx_song_listeners(plays)
    assert est.count() == exact.count()
    e = relative_errors(est, exact, ["song_id"])
    stats = e.agg(F.max("e"), F.avg((F.col("e") <= 0.1).cast("double")),
                  F.max(F.when(F.col("exact") <= 100, F.col("e")))).first()
    assert stats[0] <= 0.25 and stats[1] >= 0.95 and (stats[2] or 0.0) <= 0.1
    assert est.agg(F.min("listeners")).first()[0] >= 1


def test_daily_listeners_within_five_percent(spark):
    plays = Tables(spark, data_dir("odd")).plays
    exact = plays.where(F.col("play_date").isNotNull()).groupBy("play_date").agg(
        F.countDistinct("user_id").alias("exact"))
    e = relative_errors(approx.approx_daily_listeners(plays), exact, ["play_date"])
    assert e.agg(F.max("e")).first()[0] <= 0.05


def test_artist_reach_per_cohort_within_error(spark):
    listens = HashCohortCampaign(spark, data_dir("odd")).listens
    exact = listens.groupBy("cohort_id", "artist_id").agg(F.countDistinct("user_id").alias("exact"))
    e = relative_errors(approx.approx_artist_reach_per_cohort(listens), exact, ["cohort_id", "artist_id"])
    stats = e.agg(F.max("e"), F.avg((F.col("e") <= 0.1).cast("double"))).first()
    assert stats[0] <= 0.25 and stats[1] >= 0.95


def test_quantiles_and_heavy_songs(spark):
    plays = Tables(spark, data_dir("odd")).plays
    per_user = sorted(r["n"] for r in plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(per_user)
    for row in approx.approx_plays_per_user_quantiles(plays).collect():
        ranks = [i for i, v in enumerate(per_user, start=1) if v == row.plays]
        assert ranks and min(abs(r - row.quantile * n) for r in ranks) <= 0.01 * n + 1
    total = plays.count()
    exact = {r.song_id: r["n"] for r in plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    heavy = {r.song_id: r.plays for r in approx.heavy_songs(plays).collect()}
    assert {s for s, c in exact.items() if c >= 0.005 * total} <= set(heavy)
    assert all(exact[s] >= 0.004 * total and abs(exact[s] - p) <= 0.001 * total for s, p in heavy.items())
