"""Notification targeting: personal listeners, cohort routes and push lists.

Two audiences mean different things. The *listener audience* of a notification is the
users who themselves played an artist it names. The *cohort audience* is every member
of each merged cohort whose popular artist it names, whether or not they ever played
that artist. Push lists and click-through rates use the cohort audience.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenwise.functions.ids import HASH_COHORT_BUCKETS
from listenwise.session import bounded_broadcast


def selected(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Rows whose ``notification_id`` equals one of ``ids`` exactly as text.

    Ids are strings, so ``'01000'`` or ``' 1000'`` never match ``'1000'`` and a
    non-numeric id never raises, with ANSI mode on or off.
    """
    return df.where(F.col("notification_id").isin([str(i) for i in ids]))


def listener_audience(pairs: DataFrame, credits: DataFrame, targets: DataFrame,
                      ids: Sequence[str]) -> DataFrame:
    """``(user_id, cohort_id, artist_id, notification_id)`` for the selected notifications.

    The credits are first narrowed to the artists the selected notifications name (a tiny
    table), and only then joined to the user-song pairs, so the large join never carries
    listen rows of other artists.
    """
    chosen = selected(targets, ids).select("notification_id", "artist_id").distinct()
    chosen_credits = credits.join(chosen.select("artist_id").distinct(), "artist_id", "left_semi")
    return (
        pairs.join(chosen_credits, "song_id")
        .select("user_id", "cohort_id", "artist_id")
        .distinct()
        .join(chosen, "artist_id")
        .select("user_id", "cohort_id", "artist_id", "notification_id")
    )


def cohort_notifications(merged: DataFrame, targets: DataFrame) -> DataFrame:
    """``(merged_cohort_id, popular_artist_id, notification_id)``: routes of every notification."""
    popular = merged.select("merged_cohort_id", "popular_artist_id").distinct()
    return (
        popular.join(targets.select("notification_id", F.col("artist_id").alias("popular_artist_id")),
                     "popular_artist_id")
        .select("merged_cohort_id", "popular_artist_id", "notification_id")
        .distinct()
    )


def cohort_audience(profiles: DataFrame, routes: DataFrame, ids: Sequence[str]) -> DataFrame:
    """``(user_id, merged_cohort_id, popular_artist_id, notification_id)`` for selected ids."""
    return push_targets(profiles, selected(routes, ids)).select(
        "user_id", "merged_cohort_id", "popular_artist_id", "notification_id"
    )


def push_targets(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """Profiles joined to the routes of their merged cohort and artist.

    A user has one profile and a label determines its artist, so each (user, notification)
    appears once without a distinct: the routes are distinct per label and notification.
    """
    return profiles.join(routes, ["merged_cohort_id", "popular_artist_id"])


def push_list(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """``(user_id, notification_id)``: recipients of every notification."""
    return push_targets(profiles, routes).select("user_id", "notification_id")


def unrouted_notifications(plays: DataFrame, credits: DataFrame, targets: DataFrame,
                           merged: DataFrame, max_cohorts: int = HASH_COHORT_BUCKETS) -> DataFrame:
    """``(notification_id, named_artists, listeners)`` for notifications that reach nobody.

    ``plays`` has a row for each play or for each distinct user and song; repeats don't count.
    """
    popular = bounded_broadcast(merged.select(F.col("popular_artist_id").alias("artist_id")).distinct(),
                                max_cohorts)
    named = targets.select("notification_id", "artist_id").distinct()
    routed = named.join(popular, "artist_id", "left_semi").select("notification_id").distinct()
    lonely = named.join(routed, "notification_id", "left_anti")
    song_notes = credits.join(lonely, "artist_id").select("song_id", "notification_id").distinct()
    listeners = (
        plays.select("user_id", "song_id").join(song_notes, "song_id")
        .select("notification_id", "user_id").distinct()
        .groupBy("notification_id").agg(F.count(F.lit(1)).alias("listeners"))
    )
    return (
        lonely.groupBy("notification_id").agg(F.count(F.lit(1)).alias("named_artists"))
        .join(listeners, "notification_id", "left")
        .select("notification_id", "named_artists",
                F.coalesce(F.col("listeners"), F.lit(0)).cast("long").alias("listeners"))
    )


def audience_overlap(spark: SparkSession, listeners: DataFrame, members: DataFrame,
                     ids: Sequence[str]) -> DataFrame:
    """``(notification_id, listeners_only, cohort_only, in_both)`` for each selected id.

    ``listeners`` and ``members`` are the listener and cohort audiences of ``ids``; every
    selected id gets a row, with zeros when both audiences are empty.
    """
    a = listeners.select("notification_id", "user_id").distinct().withColumn("_l", F.lit(1))
    b = members.select("notification_id", "user_id").distinct().withColumn("_c", F.lit(1))
    both = a.join(b, ["notification_id", "user_id"], "full")
    counts = both.groupBy("notification_id").agg(
        F.count(F.when(F.col("_c").isNull(), 1)).alias("listeners_only"),
        F.count(F.when(F.col("_l").isNull(), 1)).alias("cohort_only"),
        F.count(F.when(F.col("_l").isNotNull() & F.col("_c").isNotNull(), 1)).alias("in_both"),
    )
    id_schema = T.StructType([T.StructField("notification_id", T.StringType(), False)])
    wanted = spark.createDataFrame([(str(i),) for i in dict.fromkeys(ids)], id_schema)
    return wanted.join(counts, "notification_id", "left").select(
        "notification_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("listeners_only", "cohort_only", "in_both")],
    )
