"""Cohort profiling: listens per cohort and artist, top artists, merged cohorts, profiles.

A *listen row* is one distinct (user, song) pair of the plays joined to every credit row
of that song: how often the pair was played plays no part, a song credited twice to one
artist gives two rows, and a song without credits gives none.

``pairs`` below is a table with one row per distinct (user_id, song_id) and the user's
``cohort_id`` (see ``with_cohorts`` and ``with_hash_cohorts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenwise.functions.ids import HASH_COHORT_BUCKETS, hash_cohort
from listenwise.session import bounded_broadcast


def distinct_pairs(counts: DataFrame) -> DataFrame:
    """``(user_id, song_id)`` of the play counts (already one row per pair)."""
    return counts.select("user_id", "song_id")


def pairs_of_plays(plays: DataFrame) -> DataFrame:
    """Distinct ``(user_id, song_id)`` of plays, found after the shuffle.

    Most plays are a pair of their own, so looking for repeats before the shuffle would fill a task's memory with
    nearly all the plays it reads.
    """
    return plays.select("user_id", "song_id").repartition("user_id", "song_id").distinct()


def with_hash_cohorts(pairs: DataFrame, buckets: int = HASH_COHORT_BUCKETS) -> DataFrame:
    """Attach the hash cohort of each user; a column expression, so no join or shuffle."""
    return pairs.withColumn("cohort_id", hash_cohort("user_id", buckets))


def with_cohorts(pairs: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Attach a given ``(user_id, cohort_id)`` assignment; users without one drop out."""
    return pairs.join(cohorts.select("user_id", "cohort_id"), "user_id")


def cohort_listens(pairs: DataFrame, credits: DataFrame) -> DataFrame:
    """``(user_id, cohort_id, song_id, artist_id)``: one row per pair and credit row of its song."""
    return pairs.join(credits.select("song_id", "artist_id"), "song_id").select(
        "user_id", "cohort_id", "song_id", "artist_id"
    )


def cohort_artist_counts(pairs: DataFrame, credits: DataFrame) -> DataFrame:
    """``(cohort_id, artist_id, listen_count)``: listen rows per cohort and artist.

    Equal to grouping ``cohort_listens`` but aggregated before the credit join: pairs are
    first reduced to listeners per (cohort, song), so the join sees at most one row per
    cohort and song instead of one per listener, and a hot song cannot skew it.
    """
    per_song = pairs.groupBy("cohort_id", "song_id").agg(F.count(F.lit(1)).alias("_listeners"))
    return (
        per_song.join(credits.select("song_id", "artist_id"), "song_id")
        .groupBy("cohort_id", "artist_id")
        .agg(F.sum("_listeners").alias("listen_count"))
    )


def cohort_top_artist(counts: DataFrame) -> DataFrame:
    """``(cohort_id, popular_artist_id)``: the artist with most listen rows per cohort.

    Ties go to the smallest artist id in code-point order, so there is exactly one per
    cohort. A single min over (-count, artist) is a partial hash aggregation, no sort.
    """
    best = F.min(F.struct((-F.col("listen_count")).alias("neg"), F.col("artist_id").alias("artist_id")))
    return counts.groupBy("cohort_id").agg(best.alias("_best")).select(
        "cohort_id", F.col("_best.artist_id").alias("popular_artist_id")
    )


def top_artists_per_cohort(counts: DataFrame, n: int = 5) -> DataFrame:
    """``(cohort_id, rank, artist_id, listen_count)``: the ``n`` most popular artists per cohort."""
    w = Window.partitionBy("cohort_id").orderBy(F.col("listen_count").desc(), F.col("artist_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cohort_id", "rank", "artist_id", "listen_count")
    )


def merge_cohorts(top: DataFrame) -> DataFrame:
    """``(cohort_id, merged_cohort_id, popular_artist_id)``: cohorts sharing a top artist merge.

    The label is the smallest member cohort id, compared as an integer, plus ``_common``,
    so cohorts 2 and 10 both become ``2_common``. Labels and artists are one-to-one.
    ``top`` has one row per cohort, so the window is over at most k rows.
    """
    w = Window.partitionBy("popular_artist_id")
    label = F.concat(F.min("cohort_id").over(w).cast("string"), F.lit("_common"))
    return top.select("cohort_id", label.alias("merged_cohort_id"), "popular_artist_id")


def profiled_users(pairs: DataFrame, credits: DataFrame) -> DataFrame:
    """``(user_id, cohort_id)`` of users with at least one listen row (a credited song)."""
    credited = credits.select("song_id").distinct()
    return pairs.join(credited, "song_id", "left_semi").select("user_id", "cohort_id").distinct()


def user_profiles(pairs: DataFrame, credits: DataFrame, merged: DataFrame,
                  max_cohorts: int = HASH_COHORT_BUCKETS) -> DataFrame:
    """``(user_id, merged_cohort_id, popular_artist_id)``: one row per profiled user.

    Users whose songs all lack credits get no profile. ``merged`` has one row per cohort,
    at most ``max_cohorts``, which bounds its broadcast.
    """
    return profiled_users(pairs, credits).join(bounded_broadcast(merged, max_cohorts), "cohort_id").select(
        "user_id", "merged_cohort_id", "popular_artist_id"
    )


def merged_cohort_summary(merged: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(merged_cohort_id, popular_artist_id, member_cohorts, users)``."""
    members = merged.groupBy("merged_cohort_id").agg(
        F.first("popular_artist_id").alias("popular_artist_id"),
        F.count(F.lit(1)).alias("member_cohorts"),
    )
    users = profiles.groupBy("merged_cohort_id").agg(F.count(F.lit(1)).alias("users"))
    return members.join(users, "merged_cohort_id", "left").select(
        "merged_cohort_id",
        "popular_artist_id",
        "member_cohorts",
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


def cohort_sizes(plays: DataFrame, credits: DataFrame, cohort_of) -> DataFrame:
    """``(cohort_id, users, profiled_users, plays)`` per cohort with at least one play.

    ``cohort_of`` maps a user id column to its cohort column (a pure expression).
    """
    per_user = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_plays"))
    credited = credits.select("song_id").distinct()
    profiled = plays.select("user_id", "song_id").join(credited, "song_id", "left_semi").select(
        "user_id").distinct().withColumn("_profiled", F.lit(1))
    return (
        per_user.join(profiled, "user_id", "left")
        .withColumn("cohort_id", cohort_of(F.col("user_id")))
        .groupBy("cohort_id")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("_profiled").alias("profiled_users"),
            F.sum("_plays").alias("plays"),
        )
    )
