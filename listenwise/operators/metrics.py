"""Campaign measurement: pushed and clicked counts and click-through rates.

Logged clicks are *replayed* against the computed audience: a click counts only when
its user is a computed recipient of that notification, repeated clicks count once and
click times play no part. The rate is therefore what the targeting would have scored on
past behaviour, not the rate of an actual send.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenwise.operators.targeting import selected


def ctr_percent(clicked: str | Column, pushed: str | Column) -> Column:
    """``(clicked / pushed) * 100`` in doubles, dividing first and not rounded."""
    clicked = F.col(clicked) if isinstance(clicked, str) else clicked
    pushed = F.col(pushed) if isinstance(pushed, str) else pushed
    return (clicked.cast("double") / pushed.cast("double")) * F.lit(100.0)


def distinct_clickers(clicks: DataFrame) -> DataFrame:
    """``(user_id, notification_id)``: one row per user and notification clicked."""
    return clicks.select("user_id", "notification_id").distinct()


def recipients_by_label(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """``(notification_id, merged_cohort_id, pushed)``: recipients of each route.

    A user has one label, so a route reaches as many users as its label has members: nothing is
    multiplied by the notifications a user receives.
    """
    members = profiles.groupBy("merged_cohort_id").agg(F.count(F.lit(1)).alias("pushed"))
    return routes.join(members, "merged_cohort_id").select("notification_id", "merged_cohort_id", "pushed")


def clicking_recipients(profiles: DataFrame, routes: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, user_id, merged_cohort_id)``: each recipient who clicked, once per notification."""
    labels = profiles.select("user_id", "merged_cohort_id")
    return distinct_clickers(clicks).join(labels, "user_id").join(
        routes.select("merged_cohort_id", "notification_id"), ["merged_cohort_id", "notification_id"]
    ).select("notification_id", "user_id", "merged_cohort_id")


def outcomes_by_label(profiles: DataFrame, routes: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, merged_cohort_id, pushed, clicked)`` for every route with recipients."""
    clicked = clicking_recipients(profiles, routes, clicks).groupBy("notification_id", "merged_cohort_id").agg(
        F.count(F.lit(1)).alias("clicked"))
    return recipients_by_label(profiles, routes).join(clicked, ["notification_id", "merged_cohort_id"], "left").select(
        "notification_id", "merged_cohort_id", "pushed", F.coalesce("clicked", F.lit(0)).cast("long").alias("clicked"))


def campaign_outcomes(profiles: DataFrame, routes: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, pushed_count, clicked_count)`` for every notification with recipients."""
    return outcomes_by_label(profiles, routes, clicks).groupBy("notification_id").agg(
        F.sum("pushed").alias("pushed_count"), F.sum("clicked").alias("clicked_count"))


def pushed_counts(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """``(notification_id, pushed_count)``: recipients per notification."""
    return recipients_by_label(profiles, routes).groupBy("notification_id").agg(F.sum("pushed").alias("pushed_count"))


def clicked_counts(profiles: DataFrame, routes: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, clicked_count)``: distinct recipients who clicked, where at least one did."""
    return clicking_recipients(profiles, routes, clicks).groupBy("notification_id").agg(
        F.count(F.lit(1)).alias("clicked_count"))


def click_through_rate(outcomes: DataFrame) -> DataFrame:
    """``(notification_id, ctr)`` for notifications with at least one clicking recipient.

    Notifications with recipients but no click are absent, so ``0 < ctr <= 100``.
    """
    return outcomes.where(F.col("clicked_count") > 0).select(
        "notification_id", ctr_percent("clicked_count", "pushed_count").alias("ctr")
    )


def ctr_with_zero_clicks(outcomes: DataFrame) -> DataFrame:
    """``(notification_id, pushed_count, clicked_count, ctr)`` for all notifications with recipients."""
    return outcomes.select(
        "notification_id", "pushed_count", "clicked_count",
        ctr_percent("clicked_count", "pushed_count").alias("ctr"),
    )


def selected_ctr(ctr: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The click-through rows of the selected notifications only."""
    return selected(ctr, ids).select("notification_id", "ctr")


def ctr_by_merged_cohort(profiles: DataFrame, routes: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, merged_cohort_id, pushed, clicked, ctr)``."""
    return outcomes_by_label(profiles, routes, clicks).withColumn("ctr", ctr_percent("clicked", "pushed"))


def unattributed_clicks(profiles: DataFrame, routes: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, click_rows, clickers, unattributed_clickers)`` per clicked notification.

    Includes notifications that are unknown or have no recipients; clickers whom the notification
    was not routed to are the clicks the targeting cannot explain.
    """
    per_notification = (
        clicks.groupBy("notification_id", "user_id").agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("notification_id").agg(F.sum("_rows").alias("click_rows"), F.count(F.lit(1)).alias("clickers"))
    )
    explained = clicked_counts(profiles, routes, clicks)
    return per_notification.join(explained, "notification_id", "left").select(
        "notification_id", "click_rows", "clickers",
        (F.col("clickers") - F.coalesce("clicked_count", F.lit(0))).alias("unattributed_clickers"),
    )


def campaign_funnel(pairs: DataFrame, credits: DataFrame, targets: DataFrame, profiles: DataFrame,
                    routes: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, named_artists, potential_listeners, pushed, clicked_pushed, all_clickers)``.

    One row per notification named in ``targets``; potential listeners are users with a
    listen row for any artist it names.
    """
    named = targets.select("notification_id", "artist_id").distinct()
    artists = named.groupBy("notification_id").agg(F.count(F.lit(1)).alias("named_artists"))
    # Each user's named artists first: a song or an artist with many notifications then multiplies no plays.
    songs = credits.join(named.select("artist_id").distinct(), "artist_id", "left_semi").select("song_id", "artist_id").distinct()
    potential = (
        pairs.select("user_id", "song_id").join(songs, "song_id").select("user_id", "artist_id").distinct()
        .join(named, "artist_id").select("notification_id", "user_id").distinct()
        .groupBy("notification_id").agg(F.count(F.lit(1)).alias("potential_listeners"))
    )
    outcome = campaign_outcomes(profiles, routes, clicks).select(
        "notification_id", F.col("pushed_count").alias("pushed"), F.col("clicked_count").alias("clicked_pushed")
    )
    clickers = clicks.select("notification_id", "user_id").distinct().groupBy("notification_id").agg(
        F.count(F.lit(1)).alias("all_clickers")
    )
    out = artists
    for part in (potential, outcome, clickers):
        out = out.join(part, "notification_id", "left")
    counts = ["potential_listeners", "pushed", "clicked_pushed", "all_clickers"]
    return out.select(
        "notification_id", "named_artists",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
