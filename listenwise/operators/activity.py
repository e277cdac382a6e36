"""Listening and click activity reports.

Most of them start from ``play_counts`` (one row per user and song with its frequency)
rather than from the raw plays: per-song and per-user totals are then sums over pairs,
which avoids distinct aggregates and keeps the shuffles small even when one user or a
few songs hold a large share of all plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenwise.functions.time import micros_between, utc_date, whole_seconds_between

_HOUR_MICROS = 3_600_000_000


def song_stats(counts: DataFrame) -> DataFrame:
    """``(song_id, plays, listeners)`` per played song."""
    return counts.groupBy("song_id").agg(
        F.sum("frequency").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )


def song_popularity(counts: DataFrame, song_artists: DataFrame) -> DataFrame:
    """``(song_id, plays, listeners, credited)``: credited when a row with an artist names it."""
    credited = (
        song_artists.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
        .select("song_id").distinct().withColumn("_credited", F.lit(True))
    )
    return song_stats(counts).join(credited, "song_id", "left").select(
        "song_id", "plays", "listeners", F.coalesce(F.col("_credited"), F.lit(False)).alias("credited")
    )


def artist_reach(counts: DataFrame, credits: DataFrame) -> DataFrame:
    """``(artist_id, listeners, plays, songs_played)`` per artist credited on a played song.

    Repeated credit rows count once. Plays and songs come from per-song totals joined to
    the credits (one row per song, no skew); listeners need distinct (user, artist) pairs.
    """
    distinct_credits = credits.select("song_id", "artist_id").distinct()
    per_song = song_stats(counts).join(distinct_credits, "song_id").groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("songs_played")
    )
    listeners = (
        counts.select("user_id", "song_id").join(distinct_credits, "song_id")
        .select("user_id", "artist_id").distinct()
        .groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    )
    return per_song.join(listeners, "artist_id").select("artist_id", "listeners", "plays", "songs_played")


def top_songs_per_artist(counts: DataFrame, credits: DataFrame, n: int = 3) -> DataFrame:
    """``(artist_id, rank, song_id, listeners, plays)``: each artist's ``n`` most heard songs."""
    distinct_credits = credits.select("song_id", "artist_id").distinct()
    w = Window.partitionBy("artist_id").orderBy(
        F.col("listeners").desc(), F.col("plays").desc(), F.col("song_id").asc()
    )
    return (
        song_stats(counts).join(distinct_credits, "song_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("artist_id", "rank", "song_id", "listeners", "plays")
    )


def user_artist_affinity(counts: DataFrame, credits: DataFrame) -> DataFrame:
    """``(user_id, artist_id, songs, plays)``: per user and artist, credit rows and plays.

    Every credit row of a played song contributes once (a repeated credit counts again).
    """
    return (
        counts.join(credits.select("song_id", "artist_id"), "song_id")
        .groupBy("user_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("songs"), F.sum("frequency").alias("plays"))
    )


def user_activity_summary(plays: DataFrame) -> DataFrame:
    """``(user_id, plays, songs, first_played_at, last_played_at, active_days)``.

    Songs and days are counted apart: counted together, a task would hold every play twice.
    """
    per_song = plays.groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min("played_at").alias("first"), F.max("played_at").alias("last"))
    days = (
        plays.where(F.col("play_date").isNotNull()).select("user_id", "play_date").distinct()
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("days"))
    )
    return per_song.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.count("song_id").alias("songs"),
        F.min("first").alias("first_played_at"),
        F.max("last").alias("last_played_at"),
    ).join(days, "user_id", "left").select(
        "user_id", "plays", "songs", "first_played_at", "last_played_at", F.coalesce("days", F.lit(0)).alias("active_days"))


def daily_listening(plays: DataFrame) -> DataFrame:
    """``(play_date, plays, listeners, songs)``; plays without a date form one null-date row."""
    return plays.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
    )


def late_listens_by_day(listens: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``(play_date, report_rows, late_rows, max_delay_seconds)`` over all dated reports.

    The delay is whole seconds from play to receipt, rounded down; a report is late when
    the delay exceeds ``late_after_seconds``.
    """
    dated = listens.where(F.col("played_at").isNotNull() & F.col("play_date").isNotNull())
    delay = whole_seconds_between("played_at", "received_at")
    return dated.withColumn("_delay", delay).groupBy("play_date").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.when(F.col("_delay") > late_after_seconds, 1)).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def heavy_listeners(plays: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, user_id, plays, share)``: the ``n`` users with most plays and their share.

    The ordering and limit run as a per-partition top-n followed by a merge of n rows per
    partition; the total is a scalar subquery, not a join.
    """
    per_user = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    total = plays.agg(F.count(F.lit(1)).alias("n")).scalar()
    top = per_user.orderBy(F.col("plays").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("plays").desc(), F.col("user_id").asc())
    return top.withColumn("_total", total).select(
        F.row_number().over(w).alias("rank"),
        "user_id",
        "plays",
        (F.col("plays").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def users_without_profile(counts: DataFrame, credits: DataFrame) -> DataFrame:
    """``(user_id, plays, songs)`` for users none of whose songs has a credit."""
    credited = credits.select("song_id").distinct()
    profiled = counts.join(credited, "song_id", "left_semi").select("user_id").distinct()
    return (
        counts.groupBy("user_id")
        .agg(F.sum("frequency").alias("plays"), F.count(F.lit(1)).alias("songs"))
        .join(profiled, "user_id", "left_anti")
    )


def orphan_songs(counts: DataFrame, credits: DataFrame) -> DataFrame:
    """``(song_id, plays, listeners)`` for played songs without any credit."""
    credited = credits.select("song_id").distinct()
    return song_stats(counts).join(credited, "song_id", "left_anti").select("song_id", "plays", "listeners")


def first_clicks(clicks: DataFrame) -> DataFrame:
    """``(notification_id, user_id, first_clicked_at, clicks)`` per user and notification."""
    return clicks.groupBy("notification_id", "user_id").agg(
        F.min("clicked_at").alias("first_clicked_at"), F.count(F.lit(1)).alias("clicks")
    )


def clicks_per_day(clicks: DataFrame) -> DataFrame:
    """``(click_date, notification_id, click_rows, clickers)`` by UTC day of the click."""
    timed = clicks.where(F.col("clicked_at").isNotNull()).withColumn("click_date", utc_date("clicked_at"))
    return timed.groupBy("click_date", "notification_id").agg(
        F.count(F.lit(1)).alias("click_rows"), F.countDistinct("user_id").alias("clickers")
    )


def is_late(played_at: str = "played_at", received_at: str = "received_at",
            allowance_micros: int = _HOUR_MICROS):
    """True when a report was received more than ``allowance_micros`` after the play."""
    return F.col(played_at).isNotNull() & (micros_between(played_at, received_at) > allowance_micros)
