"""Audiences for notifications that would reach nobody: the cohort whose popular artist has the most similar listeners.

Similarity of two audiences is the users in both over the users in either. Each user's popular artists are
held as bits, 64 to a word, so one sum per bit counts the users that a notification shares with every popular
artist, and no pair of artists is ever built per user. That holds for users who heard everything, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenwise.functions.ids import HASH_COHORT_BUCKETS
from listenwise.session import bounded_broadcast, materialize

_BITS = 64


def similar_artist_routes(pairs: DataFrame, credits: DataFrame, targets: DataFrame, merged: DataFrame,
                          profiles: DataFrame, max_cohorts: int = HASH_COHORT_BUCKETS) -> DataFrame:
    """``(notification_id, merged_cohort_id, popular_artist_id, similarity, recipients)`` for unrouted notifications.

    One row per notification none of whose artists is popular, for the popular artist with the most similar
    listeners; ties go to the smallest artist id. ``recipients`` counts the members of its merged cohort.
    Notifications that share no listener with any popular artist are left out. Repeated rows change nothing.
    """
    in_order = Window.orderBy("popular_artist_id")  # one row per merged cohort
    popular = bounded_broadcast(
        merged.select("merged_cohort_id", "popular_artist_id").distinct()
        .withColumn("place", F.row_number().over(in_order) - 1), max_cohorts)
    named = targets.select("notification_id", "artist_id").distinct()
    routed = named.join(popular, named["artist_id"] == popular["popular_artist_id"], "left_semi").select("notification_id")
    lonely = named.join(routed.distinct(), "notification_id", "left_anti")
    relevant = lonely.select("artist_id").union(popular.select("popular_artist_id")).distinct()
    heard = materialize(
        pairs.select("user_id", "song_id")
        .join(credits.join(relevant, "artist_id", "left_semi").select("song_id", "artist_id").distinct(), "song_id")
        .select("user_id", "artist_id").distinct(), "heard-artists")
    own = heard.join(popular, heard["artist_id"] == popular["popular_artist_id"])
    bits = own.groupBy("user_id", F.floor(F.col("place") / _BITS).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, place % {_BITS})")).alias("bits"))
    audience = materialize(heard.join(lonely, "artist_id").select("notification_id", "user_id").distinct(), "audiences")
    shared = audience.join(bits, "user_id").groupBy("notification_id", "word").agg(
        F.array(*[F.sum(F.getbit("bits", F.lit(i))) for i in range(_BITS)]).alias("counts"))
    shared = shared.select("notification_id", "word", F.posexplode("counts").alias("bit", "both")).where("both > 0")
    sizes = audience.groupBy("notification_id").agg(F.count(F.lit(1)).alias("users"))
    listeners = own.groupBy("place").agg(F.count(F.lit(1)).alias("listeners"))
    members = profiles.groupBy("merged_cohort_id").agg(F.count(F.lit(1)).alias("recipients"))
    scored = (
        shared.withColumn("place", F.col("word") * _BITS + F.col("bit"))
        .join(sizes, "notification_id").join(listeners, "place").join(popular, "place")
        .withColumn("similarity", F.col("both").cast("double") / (F.col("users") + F.col("listeners") - F.col("both")))
    )
    best = F.min(F.struct((-F.col("similarity")).alias("least"), "popular_artist_id", "merged_cohort_id"))
    return (
        scored.groupBy("notification_id").agg(best.alias("best")).select("notification_id", "best.*")
        .join(members, "merged_cohort_id")
        .select("notification_id", "merged_cohort_id", "popular_artist_id", (-F.col("least")).alias("similarity"), "recipients")
    )
