"""Jobs on real sends: the sent-campaign report, click attribution, send fatigue, next sends and targeting lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from listenwise.operators import sends as ops
from listenwise.plans.campaign import HashCohortCampaign
from listenwise.plans.sql_common import ALL_CTES
from listenwise.session import materialize, work_path
from listenwise.sources.csv import read_report, write_report
from listenwise.sources.ingest import ingest
from listenwise.sources.tables import Tables

SEND_RULES = {"notification_id": "missing_notification", "user_id": "missing_user", "sent_at": "missing_time"}
CLICK_RULES = {"notification_id": "missing_notification", "user_id": "missing_user", "clicked_at": "missing_time"}

SENT_REPORT_SCHEMA = T.StructType([
    T.StructField("notification_id", T.StringType()), T.StructField("sends", T.LongType()),
    T.StructField("sent_users", T.LongType()), T.StructField("clicked_users", T.LongType()),
    T.StructField("ctr", T.DoubleType())])


def write_sent_report(sends: DataFrame, clicks: DataFrame, ingested: str, report: str) -> None:
    """Set incomplete sends and clicks aside under ``ingested``, with reasons, and overwrite the CSV ``report``."""
    spark = sends.sparkSession
    clean_sends = ingest(sends, SEND_RULES, list(SEND_RULES), f"{ingested}/sends").clean(spark)
    clean_clicks = ingest(clicks, CLICK_RULES, list(CLICK_RULES), f"{ingested}/clicks").clean(spark)
    write_report(ops.sent_click_through(ops.sent_users(clean_sends, clean_clicks)), report, single_file=True)


def sent_campaign_report_job(spark: SparkSession, root: str) -> DataFrame:
    """True click-through per notification: users who clicked after their first send, by users sent to."""
    t = Tables(spark, root)
    report = work_path(spark, "sent-report")
    write_sent_report(t.notification_sends, t.notification_clicks, work_path(spark, "sent-ingest"), report)
    return read_report(spark, report, SENT_REPORT_SCHEMA)


def _sent_users(t: Tables) -> DataFrame:
    return ops.sent_users(ops.complete_sends(t.notification_sends), ops.complete_clicks(t.notification_clicks))


def click_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """The send that led to each click, and the delay between them."""
    t = Tables(spark, root)
    return ops.attribute_clicks(ops.complete_sends(t.notification_sends), ops.complete_clicks(t.notification_clicks))


def ctr_by_earlier_sends_job(spark: SparkSession, root: str) -> DataFrame:
    """Click-through by the number of notifications a user had been sent before."""
    return ops.click_through_by_earlier_sends(_sent_users(Tables(spark, root)))


def write_next_batch(pushes: DataFrame, sends: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the recipients who have not been sent their notification yet."""
    ops.not_yet_sent(pushes, sends).write.mode("overwrite").parquet(path)


def next_send_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The next sends: computed recipients without a send, as a table for the sending service."""
    path = work_path(spark, "next-sends")
    write_next_batch(HashCohortCampaign(spark, root).pushes, Tables(spark, root).notification_sends, path)
    return spark.read.schema("notification_id string, user_id string").parquet(path)


def targeting_lift_job(spark: SparkSession, root: str) -> DataFrame:
    """Click-through of real sends inside and outside the computed audience."""
    campaign = HashCohortCampaign(spark, root)
    return ops.targeting_lift(_sent_users(campaign.tables), campaign.profiles, campaign.routes)


def ctr_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    """How certain each click-through rate on real sends is: a 95 % interval from redrawn users."""
    return ops.click_through_intervals(materialize(_sent_users(Tables(spark, root)), "sent-users"))


def capped_push_list_job(spark: SparkSession, root: str) -> DataFrame:
    """The notifications that each user gets next when nobody may get more than five in a week."""
    t = Tables(spark, root)
    sends = ops.complete_sends(t.notification_sends)
    rates = ops.sent_click_through(_sent_users(t))
    return ops.capped_pushes(ops.not_yet_sent(HashCohortCampaign(spark, root).pushes, t.notification_sends), sends, rates)


SENT_CTES = """
sends AS (
  SELECT DISTINCT notification_id, user_id, sent_at FROM notification_sends
  WHERE notification_id <> '' AND user_id <> '' AND sent_at IS NOT NULL
),
timed_clicks AS (
  SELECT DISTINCT notification_id, user_id, clicked_at FROM notification_clicks
  WHERE notification_id <> '' AND user_id <> '' AND clicked_at IS NOT NULL
),
deliveries AS (
  SELECT notification_id, user_id, min(sent_at) AS first_sent_at, count(*) AS sends
  FROM sends GROUP BY notification_id, user_id
),
sent AS (
  SELECT d.*, EXISTS (SELECT 1 FROM timed_clicks c WHERE c.notification_id = d.notification_id
                      AND c.user_id = d.user_id AND c.clicked_at >= d.first_sent_at) AS clicked
  FROM deliveries d
)"""

SENT_CAMPAIGN_REPORT_SQL = "WITH" + SENT_CTES + """
SELECT notification_id, sum(sends)::BIGINT AS sends, count(*) AS sent_users,
       count(*) FILTER (WHERE clicked) AS clicked_users,
       (count(*) FILTER (WHERE clicked))::DOUBLE / count(*)::DOUBLE * 100.0 AS ctr
FROM sent GROUP BY notification_id"""

STREAM_SENT_CTR_SQL = f"SELECT notification_id, sent_users, clicked_users, ctr FROM ({SENT_CAMPAIGN_REPORT_SQL})"

CLICK_ATTRIBUTION_SQL = "WITH" + SENT_CTES + """
SELECT c.notification_id, c.user_id, c.clicked_at, max(s.sent_at) AS sent_at,
       (epoch_us(c.clicked_at) - epoch_us(max(s.sent_at))) // 1000000 AS delay_seconds
FROM timed_clicks c LEFT JOIN sends s
  ON s.notification_id = c.notification_id AND s.user_id = c.user_id AND s.sent_at <= c.clicked_at
GROUP BY c.notification_id, c.user_id, c.clicked_at"""

CTR_BY_EARLIER_SENDS_SQL = "WITH" + SENT_CTES + """
SELECT earlier_sends, count(*) AS deliveries, count(*) FILTER (WHERE clicked) AS clicked,
       (count(*) FILTER (WHERE clicked))::DOUBLE / count(*)::DOUBLE * 100.0 AS ctr
FROM (SELECT a.clicked, (SELECT count(*) FROM sent b WHERE b.user_id = a.user_id
                         AND b.first_sent_at < a.first_sent_at) AS earlier_sends FROM sent a)
GROUP BY earlier_sends"""

NEXT_SEND_BATCH_SQL = ALL_CTES + """
SELECT notification_id, user_id FROM push p WHERE NOT EXISTS (
  SELECT 1 FROM notification_sends s WHERE s.notification_id = p.notification_id AND s.user_id = p.user_id)"""

CAPPED_PUSH_LIST_SQL = ALL_CTES + "," + SENT_CTES + """,
rates AS (
  SELECT notification_id, (count(*) FILTER (WHERE clicked))::DOUBLE / count(*)::DOUBLE * 100.0 AS ctr
  FROM sent GROUP BY notification_id
),
used AS (
  SELECT user_id, count(*) AS n FROM sends
  WHERE sent_at > (SELECT max(sent_at) FROM sends) - INTERVAL 168 HOURS GROUP BY user_id
),
candidates AS (
  SELECT p.user_id, p.notification_id, coalesce(r.ctr, 0.0) AS ctr FROM push p LEFT JOIN rates r USING (notification_id)
  WHERE NOT EXISTS (SELECT 1 FROM notification_sends s WHERE s.notification_id = p.notification_id AND s.user_id = p.user_id)
)
SELECT user_id, notification_id, ctr FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY ctr DESC, notification_id) AS place, coalesce(u.n, 0) AS n
  FROM candidates c LEFT JOIN used u USING (user_id)
) WHERE place <= 5 - n"""

TARGETING_LIFT_SQL = ALL_CTES + "," + SENT_CTES + """,
marked AS (
  SELECT s.*, p.user_id IS NOT NULL AS inside
  FROM sent s LEFT JOIN push p ON p.notification_id = s.notification_id AND p.user_id = s.user_id
),
counted AS (
  SELECT notification_id, count(*) FILTER (WHERE inside) AS ts, count(*) FILTER (WHERE inside AND clicked) AS tc,
         count(*) FILTER (WHERE NOT inside) AS us, count(*) FILTER (WHERE NOT inside AND clicked) AS uc
  FROM marked GROUP BY notification_id
)
SELECT notification_id, ts AS targeted_sent, tc AS targeted_clicked,
       CASE WHEN ts > 0 THEN tc::DOUBLE / ts::DOUBLE * 100.0 END AS targeted_ctr,
       us AS untargeted_sent, uc AS untargeted_clicked,
       CASE WHEN us > 0 THEN uc::DOUBLE / us::DOUBLE * 100.0 END AS untargeted_ctr
FROM counted"""
