"""Streaming jobs over a folder of raw tables: each ``*_job(spark, root)`` runs the stream
until it has caught up with the files present and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenwise.plans.campaign import HashCohortCampaign
from listenwise.session import materialize, work_path
from listenwise.sources import schemas
from listenwise.sources.tables import Tables
from listenwise.streaming import clicks as click_streams
from listenwise.streaming import listens as listen_streams
from listenwise.streaming.common import stream_table
from listenwise.streaming.listens import StreamPaths


def fresh_paths(spark: SparkSession, name: str) -> StreamPaths:
    base = work_path(spark, name)
    return StreamPaths(f"{base}/checkpoint", f"{base}/output")


def stream_ingest_listens_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean play table fed by a stream, written exactly once per micro-batch."""
    paths = fresh_paths(spark, "stream-ingest-listens")
    listen_streams.ingest_listens(stream_table(spark, root, "listens"), paths)
    return listen_streams.clean_listens_table(spark, paths, schemas.LISTENS)


def stream_dedup_listens_job(spark: SparkSession, root: str) -> DataFrame:
    """Play reports with byte-identical retries removed, appended once each."""
    paths = fresh_paths(spark, "stream-dedup-listens")
    listen_streams.dedup_listens(stream_table(spark, root, "listens"), paths)
    return listen_streams.unique_listens_table(spark, paths)


def stream_late_listens_job(spark: SparkSession, root: str) -> DataFrame:
    """Reports received more than an hour after the play, with their delay."""
    paths = fresh_paths(spark, "stream-late-listens")
    listen_streams.divert_late_listens(stream_table(spark, root, "listens"), paths)
    return spark.read.parquet(paths.part("late")).select(
        "user_id", "played_at", "song_id", "play_date", "received_at", "delay_seconds")


def stream_play_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Running user-by-song play counts kept by a stream."""
    paths = fresh_paths(spark, "stream-play-counts")
    listen_streams.running_play_counts(stream_table(spark, root, "listens"), paths)
    return listen_streams.play_counts_table(spark, paths)


def stream_daily_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Running plays and distinct listeners per day kept by a stream."""
    paths = fresh_paths(spark, "stream-daily-listeners")
    listen_streams.running_daily_listeners(stream_table(spark, root, "listens"), paths)
    return listen_streams.daily_listeners_table(spark, paths)


def stream_cohort_artist_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Cohort-by-artist listen counts from the heard pairs a stream remembers."""
    paths = fresh_paths(spark, "stream-cohort-artist-counts")
    listen_streams.remember_heard_pairs(stream_table(spark, root, "listens"), paths)
    return listen_streams.cohort_artist_counts_table(spark, paths, Tables(spark, root).credits)


def stream_hourly_plays_job(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per hour, late plays left out, emitted as hours close."""
    paths = fresh_paths(spark, "stream-hourly-plays")
    listen_streams.hourly_plays(stream_table(spark, root, "listens"), paths)
    return listen_streams.hourly_plays_table(spark, paths)


def stream_click_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Running click rows and clickers per notification kept by a stream."""
    paths = fresh_paths(spark, "stream-click-totals")
    click_streams.running_clicks(stream_table(spark, root, "notification_clicks"), paths)
    return click_streams.click_totals_table(spark, paths)


def stream_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rates updated from a click stream against fixed profiles and routes."""
    paths = fresh_paths(spark, "stream-ctr")
    campaign = HashCohortCampaign(spark, root)
    profiles, routes = materialize(campaign.profiles, "profiles"), materialize(campaign.routes, "routes")
    click_streams.attributed_clicks(stream_table(spark, root, "notification_clicks"), profiles, routes, paths)
    return click_streams.stream_ctr_table(spark, paths, profiles, routes)


def stream_sent_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    """Click-through on real sends, kept current while sends and clicks both stream in."""
    paths = fresh_paths(spark, "stream-sent-ctr")
    click_streams.remember_first_sends(stream_table(spark, root, "notification_sends"), paths)
    click_streams.remember_last_clicks(stream_table(spark, root, "notification_clicks"), paths)
    return click_streams.sent_ctr_table(spark, paths)


STREAM_INGEST_LISTENS_SQL = """
SELECT user_id, song_id, played_at, received_at FROM listens
WHERE user_id IS NOT NULL AND user_id <> '' AND song_id IS NOT NULL AND song_id <> ''"""

STREAM_DEDUP_LISTENS_SQL = """
SELECT DISTINCT user_id, played_at, song_id, play_date, received_at FROM listens
WHERE user_id IS NOT NULL AND user_id <> '' AND song_id IS NOT NULL AND song_id <> ''"""

STREAM_LATE_LISTENS_SQL = """
SELECT user_id, played_at, song_id, play_date, received_at,
       floor((epoch_us(received_at) - epoch_us(played_at)) / 1000000.0)::BIGINT AS delay_seconds
FROM listens
WHERE played_at IS NOT NULL AND epoch_us(received_at) - epoch_us(played_at) > 3600000000"""

STREAM_DAILY_LISTENERS_SQL = """
SELECT play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM listens
WHERE user_id IS NOT NULL AND user_id <> '' AND song_id IS NOT NULL AND song_id <> '' AND play_date IS NOT NULL
GROUP BY play_date"""

STREAM_CLICK_TOTALS_SQL = """
SELECT notification_id, count(*) AS click_rows, count(DISTINCT user_id) AS clickers FROM notification_clicks
WHERE notification_id IS NOT NULL AND notification_id <> '' AND user_id IS NOT NULL AND user_id <> ''
GROUP BY notification_id"""

STREAM_HOURLY_PLAYS_SQL = """
WITH plays AS (
  SELECT user_id, played_at, received_at FROM listens
  WHERE user_id IS NOT NULL AND user_id <> '' AND song_id IS NOT NULL AND song_id <> '' AND played_at IS NOT NULL
),
prior AS (
  SELECT *, max(played_at) OVER (ORDER BY received_at
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS before
  FROM plays
),
kept AS (SELECT * FROM prior WHERE before IS NULL OR played_at >= before - INTERVAL 2 HOUR)
SELECT make_timestamp((floor(epoch_us(played_at) / 3600000000.0)::BIGINT * 3600000000)) AS window_start,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM kept GROUP BY 1"""
