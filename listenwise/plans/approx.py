"""Approximate reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenwise.operators import approx
from listenwise.plans.campaign import HashCohortCampaign
from listenwise.sources.tables import Tables


def approx_song_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per song (HLL sketches)."""
    return approx.approx_song_listeners(Tables(spark, root).plays)


def approx_daily_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per day of play (HLL sketches)."""
    return approx.approx_daily_listeners(Tables(spark, root).plays)


def approx_artist_reach_per_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per hash cohort and artist (HLL sketches)."""
    return approx.approx_artist_reach_per_cohort(HashCohortCampaign(spark, root).listens)


def approx_plays_per_user_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plays per user."""
    return approx.approx_plays_per_user_quantiles(Tables(spark, root).plays)


def approx_heavy_songs_job(spark: SparkSession, root: str) -> DataFrame:
    """Songs with at least half a percent of all plays, in one pass."""
    return approx.heavy_songs(Tables(spark, root).plays)
