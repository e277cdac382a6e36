"""Validation reports of the raw inputs, one row per named check.

Each report groups the table by all its columns once: rows in a group are identical, so
every per-row check is a sum of group sizes and the repeated rows are the group sizes
minus one. Nulls compare equal in the grouping, as they must for repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenwise.functions.ids import has_id, is_padded
from listenwise.functions.time import micros_between

_HOUR_MICROS = 3_600_000_000


def _report(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    sums = [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long").alias(name)
            for name, cond in checks.items()]
    sums.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    return groups.agg(*sums)


def _unpivot(wide: DataFrame, names: list[str]) -> DataFrame:
    return wide.unpivot([], names, "check_name", "failing_rows").select(
        "check_name", F.col("failing_rows").cast("long").alias("failing_rows")
    )


def listens_quality_report(listens: DataFrame) -> DataFrame:
    """Checks: missing_user, missing_song, missing_time, padded_id, repeated_row, late_row."""
    checks = {
        "missing_user": ~has_id("user_id"),
        "missing_song": ~has_id("song_id"),
        "missing_time": F.col("played_at").isNull(),
        "padded_id": is_padded("user_id") | is_padded("song_id"),
        "late_row": F.col("played_at").isNotNull()
        & (micros_between("played_at", "received_at") > _HOUR_MICROS),
    }
    wide = _report(listens.select("user_id", "played_at", "song_id", "play_date", "received_at"), checks)
    return _unpivot(wide, ["missing_user", "missing_song", "missing_time", "padded_id", "repeated_row", "late_row"])


def credits_quality_report(song_artists: DataFrame) -> DataFrame:
    """Checks: missing_song, missing_artist, padded_id, repeated_row, multi_artist_song."""
    checks = {
        "missing_song": ~has_id("song_id"),
        "missing_artist": ~has_id("artist_id"),
        "padded_id": is_padded("song_id") | is_padded("artist_id"),
    }
    groups = song_artists.select("song_id", "artist_id")
    wide = _report(groups, checks)
    multi = (
        groups.where(has_id("song_id") & has_id("artist_id"))
        .groupBy("song_id").agg(F.countDistinct("artist_id").alias("_artists"))
        .where(F.col("_artists") >= 2)
        .agg(F.count(F.lit(1)).alias("multi_artist_song"))
    )
    wide = wide.withColumn("multi_artist_song", multi.scalar())
    return _unpivot(wide, ["missing_song", "missing_artist", "padded_id", "repeated_row", "multi_artist_song"])


def clicks_quality_report(notification_clicks: DataFrame, notification_artists: DataFrame) -> DataFrame:
    """Checks: missing_notification, missing_user, missing_time, repeated_row, unknown_notification."""
    known = notification_artists.select(F.col("notification_id").alias("_known")).distinct()
    clicks = notification_clicks.select("notification_id", "user_id", "clicked_at")
    groups = clicks.groupBy(*clicks.columns).agg(F.count(F.lit(1)).alias("_n"))
    flagged = groups.join(known, groups["notification_id"] == known["_known"], "left")
    checks = {
        "missing_notification": ~has_id("notification_id"),
        "missing_user": ~has_id("user_id"),
        "missing_time": F.col("clicked_at").isNull(),
        "unknown_notification": has_id("notification_id") & F.col("_known").isNull(),
    }
    sums = [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long").alias(name)
            for name, cond in checks.items()]
    sums.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    wide = flagged.agg(*sums)
    return _unpivot(wide, ["missing_notification", "missing_user", "missing_time", "repeated_row",
                           "unknown_notification"])
