"""Streaming jobs over notification clicks: running totals and click-through rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenwise.functions.ids import has_id
from listenwise.operators.metrics import clicking_recipients, ctr_percent, pushed_counts
from listenwise.operators.sends import complete_clicks, complete_sends, sent_click_through, sent_users
from listenwise.streaming.common import latest_per_key, read_batches, run_until_caught_up, write_batch
from listenwise.streaming.listens import StreamPaths

_CLICKER_SCHEMA = T.StructType([T.StructField("notification_id", T.StringType()),
                                T.StructField("user_id", T.StringType()),
                                T.StructField("click_rows", T.LongType())])

_RECIPIENT_SCHEMA = T.StructType([T.StructField("notification_id", T.StringType()),
                                  T.StructField("user_id", T.StringType()),
                                  T.StructField("merged_cohort_id", T.StringType())])
_SEND_SCHEMA = T.StructType(_RECIPIENT_SCHEMA.fields[:2] + [T.StructField("first_sent_at", T.TimestampType())])
_CLICK_SCHEMA = T.StructType(_RECIPIENT_SCHEMA.fields[:2] + [T.StructField("last_clicked_at", T.TimestampType())])


def _complete_clicks(stream: DataFrame) -> DataFrame:
    return stream.where(has_id("notification_id") & has_id("user_id"))


def running_clicks(stream: DataFrame, paths: StreamPaths):
    """Keep click rows per (notification, user) in state; each batch logs changed counts.

    Per-notification totals are derived from this table (``click_totals_table``), so a
    notification drawing a third of all clicks never becomes one large state value.
    """
    per_user = _complete_clicks(stream).groupBy("notification_id", "user_id").agg(
        F.count(F.lit(1)).alias("click_rows"))
    writer = (per_user.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, paths.part("changes"), batch_id))
              .option("checkpointLocation", paths.checkpoint))
    return run_until_caught_up(writer)


def clickers_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    changes = read_batches(spark, paths.part("changes"), _CLICKER_SCHEMA)
    return latest_per_key(changes, ["notification_id", "user_id"], ["click_rows"])


def click_totals_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``(notification_id, click_rows, clickers)`` from the running per-user counts."""
    return clickers_table(spark, paths).groupBy("notification_id").agg(
        F.sum("click_rows").alias("click_rows"), F.count(F.lit(1)).alias("clickers"))


def attributed_clicks(stream: DataFrame, profiles: DataFrame, routes: DataFrame, paths: StreamPaths):
    """Look up arriving clickers in fixed ``profiles`` and ``routes`` and log each clicking recipient.

    Both tables are stored before the stream starts. A batch keeps each recipient once; those who click
    in several batches are counted once when the log is read, so no state is kept.
    """
    def log(df: DataFrame, batch_id: int) -> None:
        write_batch(clicking_recipients(profiles, routes, df), paths.part("clicked"), batch_id)

    writer = _complete_clicks(stream).writeStream.foreachBatch(log).option("checkpointLocation", paths.checkpoint)
    return run_until_caught_up(writer)


def stream_ctr_table(spark: SparkSession, paths: StreamPaths, profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """``(notification_id, ctr)`` for notifications with a clicking recipient so far."""
    clicked = read_batches(spark, paths.part("clicked"), _RECIPIENT_SCHEMA).select("notification_id", "user_id").distinct()
    clicked = clicked.groupBy("notification_id").agg(F.count(F.lit(1)).alias("clicked_count"))
    return clicked.join(pushed_counts(profiles, routes), "notification_id").select(
        "notification_id", ctr_percent("clicked_count", "pushed_count").alias("ctr"))


def remember_first_sends(stream: DataFrame, paths: StreamPaths):
    """Log each batch's first send per notification and user."""
    return _log_per_user(complete_sends(stream), F.min("sent_at").alias("first_sent_at"), paths.checkpoint + "/sends",
                         paths.part("sends"))


def remember_last_clicks(stream: DataFrame, paths: StreamPaths):
    """Log each batch's last click per notification and user."""
    return _log_per_user(complete_clicks(stream), F.max("clicked_at").alias("last_clicked_at"),
                         paths.checkpoint + "/clicks", paths.part("clicks"))


def _log_per_user(rows: DataFrame, value: Column, checkpoint: str, out: str):
    def log(df: DataFrame, batch_id: int) -> None:
        write_batch(df.groupBy("notification_id", "user_id").agg(value), out, batch_id)

    return run_until_caught_up(rows.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint))


def sent_ctr_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``(notification_id, sent_users, clicked_users, ctr)`` on real sends so far.

    The first send and last click of a user follow from those of the batches, in any order of arrival.
    """
    sends = read_batches(spark, paths.part("sends"), _SEND_SCHEMA).withColumnRenamed("first_sent_at", "sent_at")
    clicks = read_batches(spark, paths.part("clicks"), _CLICK_SCHEMA).withColumnRenamed("last_clicked_at", "clicked_at")
    return sent_click_through(sent_users(sends, clicks)).select("notification_id", "sent_users", "clicked_users", "ctr")
