"""Jobs on what users do after a notification, and a test of the targeting on later sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenwise.operators import models, reactions
from listenwise.operators import sends as ops
from listenwise.operators.features import play_counts
from listenwise.operators.holdout import split_by_receipt
from listenwise.plans.campaign import Campaign
from listenwise.plans.sends import SENT_CTES
from listenwise.plans.sql_common import CLEAN_CTES
from listenwise.session import materialize
from listenwise.sources.tables import Tables


def _sent_users(t: Tables) -> DataFrame:
    return ops.sent_users(ops.complete_sends(t.notification_sends), ops.complete_clicks(t.notification_clicks))


def plays_after_send_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether notifications get people to listen: who played their artists in the day before and after."""
    t = Tables(spark, root)
    return reactions.plays_after_sends(_sent_users(t), t.plays.where("played_at is not null"), t.credits, t.targets)


def stopped_after_sends_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether unfitting notifications drive users away: who stops listening, by taste and earlier activity."""
    t = Tables(spark, root)
    return reactions.stopped_after_sends(_sent_users(t), t.plays.where("played_at is not null"), t.credits, t.targets)


def campaign_backtest_job(
    spark: SparkSession, root: str, taste: models.TasteModel = models.TasteModel(), cohorts: models.CohortModel = models.CohortModel()
) -> DataFrame:
    """Cohorts learned from all but the last week of plays, judged by the click-through of that week's real sends."""
    t = Tables(spark, root)
    training, _ = split_by_receipt(t.plays)
    counts = materialize(play_counts(training), "training-counts")
    if counts.isEmpty():
        members = spark.createDataFrame([], "user_id string, factors array<float>, cohort_id int, popular_artist_id string")
    else:
        learned = models.learned_users(counts, taste, cohorts, stored=True).select("user_id", "factors", "cohort_id")
        campaign = Campaign(training, t.credits, t.clicks, t.targets, cohorts=learned, max_cohorts=cohorts.k)
        campaign.counts = counts
        members = materialize(
            learned.join(campaign.profiles.select("user_id", "popular_artist_id"), "user_id", "left"), "members")
    latest = F.unix_micros(t.plays.agg(F.max("received_at")).scalar())
    later = _sent_users(t).where(F.unix_micros("first_sent_at") > latest - 168 * 3_600_000_000)
    return reactions.backtest(members, later, t.targets)


_TIMED = "WITH" + CLEAN_CTES + "," + SENT_CTES + """,
timed AS (SELECT DISTINCT user_id, song_id, played_at FROM plays WHERE played_at IS NOT NULL),
artist_plays AS (SELECT DISTINCT user_id, artist_id, played_at FROM timed JOIN credits USING (song_id)),
around AS (
  SELECT d.notification_id, d.user_id, d.first_sent_at AS sent_at, p.played_at
  FROM deliveries d JOIN targets USING (notification_id) JOIN artist_plays p USING (user_id, artist_id)
)"""

PLAYS_AFTER_SEND_SQL = _TIMED + """,
b AS (SELECT notification_id, count(DISTINCT user_id) AS n FROM around
      WHERE played_at >= sent_at - INTERVAL 24 HOURS AND played_at < sent_at GROUP BY notification_id),
a AS (SELECT notification_id, count(DISTINCT user_id) AS n FROM around
      WHERE played_at >= sent_at AND played_at < sent_at + INTERVAL 24 HOURS GROUP BY notification_id)
SELECT notification_id, count(*) AS sent_users, coalesce(any_value(b.n), 0) AS played_before, coalesce(any_value(a.n), 0) AS played_after
FROM deliveries LEFT JOIN b USING (notification_id) LEFT JOIN a USING (notification_id) GROUP BY notification_id"""

STOPPED_AFTER_SENDS_SQL = _TIMED + """,
activity AS (
  SELECT d.notification_id, d.user_id,
         count(DISTINCT CASE WHEN p.played_at < d.first_sent_at
                             THEN (epoch_us(d.first_sent_at) - epoch_us(p.played_at) - 1) // 86400000000 END)::INTEGER AS active_days,
         count(*) FILTER (WHERE p.played_at >= d.first_sent_at) AS later
  FROM deliveries d JOIN timed p ON p.user_id = d.user_id
   AND p.played_at >= d.first_sent_at - INTERVAL 168 HOURS AND p.played_at < d.first_sent_at + INTERVAL 168 HOURS
  WHERE d.first_sent_at <= (SELECT max(played_at) FROM timed) - INTERVAL 168 HOURS
  GROUP BY d.notification_id, d.user_id
),
known AS (SELECT DISTINCT notification_id, user_id FROM around WHERE played_at < sent_at)
SELECT k.user_id IS NOT NULL AS on_taste, active_days, count(*) AS deliveries, count(*) FILTER (WHERE later = 0) AS stopped
FROM activity a LEFT JOIN known k ON k.notification_id = a.notification_id AND k.user_id = a.user_id
WHERE active_days > 0 GROUP BY ALL"""
