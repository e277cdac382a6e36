"""Campaign measurement on real sends: who was sent a notification, and who clicked it afterwards.

Ids compare exactly as stored. A user clicked a notification if they have a click on it at or after
their first send of it; repeated sends and clicks change nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenwise.functions.ids import has_id
from listenwise.operators.metrics import ctr_percent

_PAIR = ["notification_id", "user_id"]
# Redraws of the users behind an interval; more give steadier ends.
REDRAWS = 10_000


def complete_sends(sends: DataFrame) -> DataFrame:
    """Sends with both ids and a time."""
    return sends.where(has_id("notification_id") & has_id("user_id") & F.col("sent_at").isNotNull())


def complete_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with both ids and a time."""
    return clicks.where(has_id("notification_id") & has_id("user_id") & F.col("clicked_at").isNotNull())


def sent_users(sends: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, user_id, first_sent_at, sends, clicked)``: one row per notification and user sent to.

    ``sends`` counts distinct times.
    """
    first = sends.select(*_PAIR, "sent_at").distinct().groupBy(*_PAIR).agg(
        F.min("sent_at").alias("first_sent_at"), F.count(F.lit(1)).alias("sends"))
    last_click = clicks.groupBy(*_PAIR).agg(F.max("clicked_at").alias("_last"))
    return first.join(last_click, _PAIR, "left").select(
        *_PAIR, "first_sent_at", "sends", F.coalesce(F.col("_last") >= F.col("first_sent_at"), F.lit(False)).alias("clicked"))


def sent_click_through(users: DataFrame) -> DataFrame:
    """``(notification_id, sends, sent_users, clicked_users, ctr)`` from ``sent_users``."""
    return users.groupBy("notification_id").agg(
        F.sum("sends").alias("sends"), F.count(F.lit(1)).alias("sent_users"), F.count_if("clicked").alias("clicked_users"),
    ).withColumn("ctr", ctr_percent("clicked_users", "sent_users"))


def attribute_clicks(sends: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, user_id, clicked_at, sent_at, delay_seconds)``: the latest send before each distinct click.

    Sends and clicks of a user and notification are put in order of time together, so a click only
    looks back at the send before it and no click meets all sends. Clicks without a send keep nulls.
    """
    events = (
        sends.select(*_PAIR, F.col("sent_at").alias("_at"), F.lit(False).alias("_click")).distinct()
        .union(clicks.select(*_PAIR, "clicked_at", F.lit(True)).distinct())
    )
    so_far = Window.partitionBy(*_PAIR).orderBy("_at", "_click").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sent = F.last(F.when(~F.col("_click"), F.col("_at")), ignorenulls=True).over(so_far)
    delay = F.floor((F.unix_micros("clicked_at") - F.unix_micros("sent_at")) / F.lit(1_000_000))
    return (
        events.withColumn("sent_at", sent).where("_click").withColumnRenamed("_at", "clicked_at")
        .select(*_PAIR, "clicked_at", "sent_at", delay.cast("long").alias("delay_seconds"))
    )


def click_through_by_earlier_sends(users: DataFrame) -> DataFrame:
    """``(earlier_sends, deliveries, clicked, ctr)``: click-through by how many other notifications came first.

    ``users`` is ``sent_users``. A user's rows are at most one per notification, which bounds the window.
    """
    earlier = F.rank().over(Window.partitionBy("user_id").orderBy("first_sent_at")) - 1
    return users.select(earlier.cast("long").alias("earlier_sends"), "clicked").groupBy("earlier_sends").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("clicked").alias("clicked"),
    ).withColumn("ctr", ctr_percent("clicked", "deliveries"))


def not_yet_sent(pushes: DataFrame, sends: DataFrame) -> DataFrame:
    """``(notification_id, user_id)``: recipients in ``pushes`` without a send of that notification, at whatever time."""
    sent = sends.where(has_id("notification_id") & has_id("user_id")).select(*_PAIR).distinct()
    return pushes.select(*_PAIR).join(sent, _PAIR, "left_anti")


def targeting_lift(users: DataFrame, profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """Sent users, clicks and click-through per notification, inside and outside the computed audience.

    ``users`` is ``sent_users``. A rate is null where nobody of that kind was sent the notification.
    """
    routed = routes.select("notification_id", "merged_cohort_id", F.lit(True).alias("_routed"))
    labelled = users.join(profiles.select("user_id", "merged_cohort_id"), "user_id", "left").join(
        routed, ["notification_id", "merged_cohort_id"], "left")
    inside = F.col("_routed").isNotNull()
    counts = labelled.groupBy("notification_id").agg(
        F.count_if(inside).alias("targeted_sent"), F.count_if(inside & F.col("clicked")).alias("targeted_clicked"),
        F.count_if(~inside).alias("untargeted_sent"), F.count_if(~inside & F.col("clicked")).alias("untargeted_clicked"))

    def rate(kind: str):
        return F.when(F.col(f"{kind}_sent") > 0, ctr_percent(f"{kind}_clicked", f"{kind}_sent")).alias(f"{kind}_ctr")

    return counts.select(
        "notification_id", "targeted_sent", "targeted_clicked", rate("targeted"),
        "untargeted_sent", "untargeted_clicked", rate("untargeted"))


def redrawn_interval(users: np.ndarray, sent: np.ndarray, clicked: np.ndarray, redraws: int = REDRAWS) -> tuple[float, float]:
    """2.5th and 97.5th percentile of the click-through rate when all users are redrawn with replacement.

    Users who were sent and clicked equally much are alike, so only the number drawn of each kind matters:
    ``users`` of a kind got ``sent`` notifications and clicked ``clicked`` of them. Redraws without a send do
    not count. Draws depend on nothing but these numbers, so the same users always give the same interval.
    """
    draw, rates = np.random.default_rng(46), []
    at_once = max(1, 2_000_000 // len(users))
    for i in range(0, redraws, at_once):
        drawn = draw.multinomial(users.sum(), users / users.sum(), min(at_once, redraws - i))
        all_sent = drawn @ sent
        rates.append((drawn @ clicked)[all_sent > 0] / all_sent[all_sent > 0] * 100)
    low, high = np.quantile(np.concatenate(rates), [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


def click_through_intervals(users: DataFrame) -> DataFrame:
    """``(notification_id, sent, clicked, ctr, ctr_low, ctr_high)``: click-through with a 95 % interval.

    ``users`` is ``sent_users``. The row with a null id is for all notifications together, where a user's
    sends and clicks stay together. Users are first counted by kind, so no user is drawn one by one: a
    notification has two kinds, and all together have one per distinct pair of a user's totals.
    """
    by_user = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("sent"), F.count_if("clicked").alias("clicked"))
    together = by_user.groupBy("sent", "clicked").agg(F.count(F.lit(1)).alias("users")).select(
        F.lit(None).cast("string").alias("notification_id"), "sent", "clicked", "users")
    single = users.groupBy("notification_id", F.col("clicked").cast("long").alias("clicked")).agg(
        F.count(F.lit(1)).alias("users")).select("notification_id", F.lit(1).cast("long").alias("sent"), "clicked", "users")
    everyone = users.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    kinds = single.union(together).withColumn("everyone", everyone)

    def interval(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["sent", "clicked"])
        n, sent, clicked = (own[c].to_numpy("int64") for c in ("users", "sent", "clicked"))
        rest = own["everyone"].iloc[0] - n.sum()
        low, high = redrawn_interval(np.append(n, rest), np.append(sent, 0), np.append(clicked, 0))
        total, hits = int(n @ sent), int(n @ clicked)
        return pd.DataFrame({"notification_id": own["notification_id"].iloc[:1], "sent": total, "clicked": hits,
                             "ctr": hits / total * 100, "ctr_low": low, "ctr_high": high})

    return kinds.groupBy("notification_id").applyInPandas(
        interval, "notification_id string, sent long, clicked long, ctr double, ctr_low double, ctr_high double")


def capped_pushes(candidates: DataFrame, sends: DataFrame, rates: DataFrame, most: int = 5, hours: int = 168) -> DataFrame:
    """``(user_id, notification_id, ctr)``: which ``candidates`` each user gets when ``most`` a week are allowed.

    ``sends`` are complete sends; those in the ``hours`` before the latest one count towards a user's limit,
    each distinct time once. ``rates`` holds a ``ctr`` per notification, 0 where it has none. A user gets the
    candidates with the highest rates; ties go to the smaller id. As every notification takes one place, no
    other choice within the limit has a higher total.
    """
    distinct = sends.select(*_PAIR, "sent_at").distinct()
    latest = sends.agg(F.max("sent_at")).scalar()
    recent = distinct.where(F.unix_micros("sent_at") > F.unix_micros(latest) - hours * 3_600_000_000)
    used = recent.groupBy("user_id").agg(F.count(F.lit(1)).alias("_used"))
    by_value = Window.partitionBy("user_id").orderBy(F.col("ctr").desc(), "notification_id")
    return (
        candidates.join(rates.select("notification_id", "ctr"), "notification_id", "left")
        .withColumn("ctr", F.coalesce("ctr", F.lit(0.0)))
        .withColumn("_place", F.row_number().over(by_value)).where(F.col("_place") <= most)
        .join(used, "user_id", "left")
        .where(F.col("_place") <= most - F.coalesce("_used", F.lit(0)))
        .select("user_id", "notification_id", "ctr")
    )
