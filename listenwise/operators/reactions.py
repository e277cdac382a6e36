"""What users do after a notification: play its artists, go on listening, or stop.

A delivery is the first send of a notification to a user. Plays count by whether there are any in a period, so
they are reduced to one per user and minute, or per user, artist and time, before they meet deliveries: a shared
device with very many plays then weighs no more than any user who listens every minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenwise.operators.metrics import ctr_percent

_MINUTE = 60_000_000
_DAY = 24 * 60 * _MINUTE
_PAIR = ["notification_id", "user_id"]


def _deliveries(users: DataFrame) -> DataFrame:
    return users.select(*_PAIR, F.unix_micros("first_sent_at").alias("at"))


def _artist_plays(plays: DataFrame, credits: DataFrame, targets: DataFrame) -> DataFrame:
    """``(user_id, artist_id, played)``: plays of artists that a notification names, each time once."""
    named = credits.join(targets.select("artist_id").distinct(), "artist_id", "left_semi").distinct()
    return plays.select("user_id", "song_id", F.unix_micros("played_at").alias("played")).join(named, "song_id").select(
        "user_id", "artist_id", "played").distinct()


def plays_after_sends(users: DataFrame, plays: DataFrame, credits: DataFrame, targets: DataFrame) -> DataFrame:
    """``(notification_id, sent_users, played_before, played_after)``: who played the named artists around a delivery.

    ``users`` is ``sent_users`` of the sends; ``plays`` have a time. The periods are the day before the delivery
    and the day from it on; a play at its very time comes after it.
    """
    sent = _deliveries(users)
    naming = sent.join(targets.select("notification_id", "artist_id").distinct(), "notification_id")
    gap = F.col("played") - F.col("at")
    around = naming.join(_artist_plays(plays, credits, targets), ["user_id", "artist_id"]).where((gap >= -_DAY) & (gap < _DAY))
    played = around.groupBy(*_PAIR).agg(F.max((gap < 0).cast("long")).alias("before"), F.max((gap >= 0).cast("long")).alias("after"))
    counts = played.groupBy("notification_id").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return sent.groupBy("notification_id").agg(F.count(F.lit(1)).alias("sent_users")).join(counts, "notification_id", "left").select(
        "notification_id", "sent_users", *[F.coalesce(c, F.lit(0)).alias(f"played_{c}") for c in ("before", "after")])


def _played_within(plays: DataFrame, probes: DataFrame) -> DataFrame:
    """Adds ``found`` to ``probes`` (user_id, ..., since, until): whether the user played in that period.

    Plays and the ends of the periods are put in order of time together, so each period looks only at the last
    play before its end.
    """
    keep = [c for c in probes.columns if c != "user_id"]
    minutes = plays.select("user_id", (F.unix_micros("played_at") - F.pmod(F.unix_micros("played_at"), F.lit(_MINUTE))).alias("time")).distinct()
    events = minutes.select("user_id", "time", F.lit(True).alias("play"), F.lit(None).alias("probe")).union(
        probes.select("user_id", "until", F.lit(False), F.struct(*keep)))
    # At equal times the end of a period comes first, as it is not part of it.
    before = Window.partitionBy("user_id").orderBy("time", "play").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("play"), F.col("time")), ignorenulls=True).over(before)
    return events.withColumn("last", last).where(~F.col("play")).select(
        "user_id", "probe.*", F.coalesce(F.col("last") >= F.col("probe.since"), F.lit(False)).alias("found"))


def stopped_after_sends(users: DataFrame, plays: DataFrame, credits: DataFrame, targets: DataFrame, days: int = 7) -> DataFrame:
    """``(on_taste, active_days, deliveries, stopped)``: who stopped listening after a notification on or off their taste.

    ``users`` is ``sent_users`` of sends, which are logged to the whole minute; ``plays`` have a time. A delivery
    counts if the user played in the ``days`` before it and as many days of plays follow it in the log. It is on
    the user's taste if they had played an artist that it names. ``stopped`` counts users without a play in the
    ``days`` from the delivery on.
    """
    latest = F.unix_micros(plays.agg(F.max("played_at")).scalar())
    sent = _deliveries(users).where(F.col("at") <= latest - days * _DAY)
    day = F.explode(F.sequence(F.lit(-1), F.lit(days - 1)))
    # Day 0 is the last one before the delivery; -1 stands for all days after it.
    periods = sent.select(*_PAIR, "at", day.alias("day")).select(
        *_PAIR, "at", "day",
        F.when(F.col("day") < 0, F.col("at")).otherwise(F.col("at") - (F.col("day") + 1) * _DAY).alias("since"),
        F.when(F.col("day") < 0, F.col("at") + days * _DAY).otherwise(F.col("at") - F.col("day") * _DAY).alias("until"))
    activity = _played_within(plays, periods).groupBy(*_PAIR, "at").agg(
        F.count_if(F.col("found") & (F.col("day") >= 0)).cast("int").alias("active_days"),
        F.count_if(F.col("found") & (F.col("day") < 0)).alias("after"),
    ).where("active_days > 0")
    first = _artist_plays(plays, credits, targets).groupBy("user_id", "artist_id").agg(F.min("played").alias("first"))
    known = (
        sent.join(targets.select("notification_id", "artist_id").distinct(), "notification_id").join(first, ["user_id", "artist_id"])
        .where(F.col("first") < F.col("at")).select(*_PAIR).distinct().withColumn("known", F.lit(True)))
    return activity.join(known, _PAIR, "left").groupBy(F.col("known").isNotNull().alias("on_taste"), "active_days").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("after") == 0).alias("stopped"))


def backtest(members: DataFrame, users: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to ``members`` (user_id, popular_artist_id, ...) how they took later sends that fit their artist, and others.

    ``users`` is ``sent_users`` of the later deliveries. New columns: targeted_sent, targeted_clicked, untargeted_sent,
    untargeted_clicked per user, and targeted_ctr and untargeted_ctr over all users, null without sends of that kind.
    """
    naming = targets.select("notification_id", F.col("artist_id").alias("popular_artist_id")).distinct().withColumn("fits", F.lit(True))
    fits = F.col("fits").isNotNull()
    per_user = (
        users.join(members.select("user_id", "popular_artist_id"), "user_id")
        .join(naming, ["notification_id", "popular_artist_id"], "left")
        .groupBy("user_id").agg(
            F.count_if(fits).alias("targeted_sent"), F.count_if(fits & F.col("clicked")).alias("targeted_clicked"),
            F.count_if(~fits).alias("untargeted_sent"), F.count_if(~fits & F.col("clicked")).alias("untargeted_clicked"))
    )
    counts = ["targeted_sent", "targeted_clicked", "untargeted_sent", "untargeted_clicked"]
    rates = [
        per_user.agg(F.when(F.sum(f"{kind}_sent") > 0, ctr_percent(F.sum(f"{kind}_clicked"), F.sum(f"{kind}_sent")))).scalar().alias(f"{kind}_ctr")
        for kind in ("targeted", "untargeted")]
    return members.join(per_user, "user_id", "left").select(
        *members.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], *rates)
