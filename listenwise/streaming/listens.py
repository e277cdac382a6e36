"""Streaming jobs over play reports: ingest, dedup, late rows, running counts, hourly plays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenwise.functions.ids import has_id, hash_cohort
from listenwise.functions.time import micros_between, whole_seconds_between
from listenwise.operators.profiles import cohort_artist_counts
from listenwise.sources import schemas
from listenwise.sources.ingest import REQUIRED, tag_reasons
from listenwise.streaming.common import (batch_folder, latest_per_key, read_batches, run_until_caught_up,
                                         write_batch)

_HOUR_MICROS = 3_600_000_000
CLEAN_LISTEN_COLUMNS = ["user_id", "song_id", "played_at", "received_at"]


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job (shared storage on a cluster)."""

    checkpoint: str
    output: str

    def part(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


# ---- continuous ingest -----------------------------------------------------------------

def ingest_listens(stream: DataFrame, paths: StreamPaths):
    """Split arriving reports into a clean play table and a quarantine, exactly once.

    Each micro-batch is tagged once and written to ``clean/batch_id=N`` and
    ``quarantine/batch_id=N``; a batch replayed after a restart overwrites its folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_reasons(batch, REQUIRED["listens"]).persist()
        write_batch(tagged.where(F.col("status") == "clean").select(*CLEAN_LISTEN_COLUMNS),
                    paths.part("clean"), batch_id)
        write_batch(tagged.where(F.col("status") == "quarantine").drop("status"),
                    paths.part("quarantine"), batch_id)
        tagged.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return run_until_caught_up(writer)


def clean_listens_table(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    fields = T.StructType([schema[c] for c in CLEAN_LISTEN_COLUMNS])
    return read_batches(spark, paths.part("clean"), fields).select(*CLEAN_LISTEN_COLUMNS)


# ---- de-duplication of retried reports ---------------------------------------------------

_LISTEN_COLUMNS = ["user_id", "played_at", "song_id", "play_date", "received_at"]


def dedup_listens(stream: DataFrame, paths: StreamPaths):
    """Append each distinct play report once, dropping byte-identical retries, in whatever order files arrive.

    A retry repeats its receipt time too. So each micro-batch is compared only with what earlier batches
    stored for the receipt dates it holds. Nulls compare equal. A batch replayed after a restart replaces
    its own output and is not compared with it.
    """
    root = paths.part("unique")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        received_on = F.coalesce(F.date_format("received_at", "yyyy-MM-dd"), F.lit("none"))
        plays = batch.where(has_id("user_id") & has_id("song_id")).select(*_LISTEN_COLUMNS).distinct()
        plays = plays.withColumn("received_on", received_on).persist()
        if batch_id:
            dates = [r[0] for r in plays.select("received_on").distinct().collect()]
            stored = spark.read.schema(_UNIQUE_LISTENS).parquet(root).where(
                (F.col("batch_id") < batch_id) & F.col("received_on").isin(dates))
            same = [plays[c].eqNullSafe(stored[c]) for c in ["received_on", *_LISTEN_COLUMNS]]
            new = plays.join(stored, same, "left_anti")
        else:
            new = plays
        new.write.mode("overwrite").partitionBy("received_on").parquet(batch_folder(root, batch_id))
        plays.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return run_until_caught_up(writer)


_UNIQUE_LISTENS = T.StructType([
    *schemas.LISTENS.fields, T.StructField("batch_id", T.LongType()), T.StructField("received_on", T.StringType())])


def unique_listens_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The distinct play reports stored so far."""
    return spark.read.schema(_UNIQUE_LISTENS).parquet(paths.part("unique")).select(*_LISTEN_COLUMNS)


# ---- late reports --------------------------------------------------------------------------

def divert_late_listens(stream: DataFrame, paths: StreamPaths, allowance_micros: int = _HOUR_MICROS):
    """Append reports received more than an hour after the play, with their delay, to a table."""
    late = stream.where(F.col("played_at").isNotNull()
                        & (micros_between("played_at", "received_at") > allowance_micros))
    late = late.withColumn("delay_seconds", whole_seconds_between("played_at", "received_at"))
    writer = (late.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.part("late")))
    return run_until_caught_up(writer)


# ---- running play counts -------------------------------------------------------------------

def running_play_counts(stream: DataFrame, paths: StreamPaths):
    """Keep user-by-song play counts in the state store; each batch logs the changed counts.

    The aggregation runs in update mode, so a batch emits only the pairs it changed, with
    their new totals; ``play_counts_table`` reduces the log to the latest total per pair.
    """
    counts = (stream.where(has_id("user_id") & has_id("song_id"))
              .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("frequency")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, paths.part("changes"), batch_id))
              .option("checkpointLocation", paths.checkpoint))
    return run_until_caught_up(writer)


_COUNT_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("song_id", T.StringType()),
                              T.StructField("frequency", T.LongType())])


def play_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    changes = read_batches(spark, paths.part("changes"), _COUNT_SCHEMA)
    return latest_per_key(changes, ["user_id", "song_id"], ["frequency"])


# ---- daily listeners -----------------------------------------------------------------------

def running_daily_listeners(stream: DataFrame, paths: StreamPaths):
    """Keep plays per day and user in state; late reports update their own day.

    The state is per (play_date, user) so no day's listener set is ever held as one value;
    ``daily_listeners_table`` derives plays and distinct listeners per day from it.
    """
    per_user = (stream.where(has_id("user_id") & has_id("song_id") & F.col("play_date").isNotNull())
                .groupBy("play_date", "user_id").agg(F.count(F.lit(1)).alias("plays")))
    writer = (per_user.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, paths.part("changes"), batch_id))
              .option("checkpointLocation", paths.checkpoint))
    return run_until_caught_up(writer)


_DAY_USER_SCHEMA = T.StructType([T.StructField("play_date", T.StringType()),
                                 T.StructField("user_id", T.StringType()), T.StructField("plays", T.LongType())])


def daily_listeners_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = latest_per_key(read_batches(spark, paths.part("changes"), _DAY_USER_SCHEMA),
                            ["play_date", "user_id"], ["plays"])
    return latest.groupBy("play_date").agg(F.sum("plays").alias("plays"),
                                            F.count(F.lit(1)).alias("listeners"))


# ---- heard pairs for cohort-by-artist counts -----------------------------------------------

def remember_heard_pairs(stream: DataFrame, paths: StreamPaths):
    """Append each (user, song) pair the first time it is heard, across all batches.

    Later plays of a heard pair add nothing, so the listen-row counts per cohort and artist
    (``cohort_artist_counts_table``) are those of the batch job at every point.
    """
    pairs = (stream.where(has_id("user_id") & has_id("song_id"))
             .select("user_id", "song_id").dropDuplicates(["user_id", "song_id"]))
    writer = (pairs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.part("pairs")))
    return run_until_caught_up(writer)


def cohort_artist_counts_table(spark: SparkSession, paths: StreamPaths, credits: DataFrame) -> DataFrame:
    pairs = spark.read.parquet(paths.part("pairs")).withColumn("cohort_id", hash_cohort("user_id"))
    return cohort_artist_counts(pairs, credits)


# ---- hourly plays with a lateness allowance ------------------------------------------------

_HOUR_RANGE = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("first_hour", T.LongType()),
                            T.StructField("last_hour", T.LongType())])
# One row per micro-batch: the largest play time so far, the plays left out as late in this
# batch, and the batches whose stored plays may still fall into an hour that is not closed.
_HOURLY_STATE = T.StructType([T.StructField("max_played_micros", T.LongType()),
                              T.StructField("late_rows", T.LongType()),
                              T.StructField("open_batches", T.ArrayType(_HOUR_RANGE))])
_HOURLY = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("plays", T.LongType()),
                        T.StructField("listeners", T.LongType())])
_PENDING = T.StructType([T.StructField("hour_micros", T.LongType()), T.StructField("user_id", T.StringType()),
                         T.StructField("plays", T.LongType())])


def _previous_state(spark: SparkSession, paths: StreamPaths, batch_id: int):
    """State row of batch ``batch_id - 1`` (micro-batch ids are consecutive), or None."""
    if batch_id == 0:
        return None
    try:
        return spark.read.schema(_HOURLY_STATE).parquet(batch_folder(paths.part("state"), batch_id - 1)).first()
    except AnalysisException:
        return None


def hourly_plays(stream: DataFrame, paths: StreamPaths, allowance_micros: int = 2 * _HOUR_MICROS,
                 bucket_micros: int = 60_000_000):
    """Plays and distinct listeners per UTC hour of play, leaving out late plays.

    Plays are taken in receipt order; a play is late when its ``played_at`` is more than
    ``allowance_micros`` before the largest ``played_at`` of the plays received strictly
    earlier. That largest earlier time is a prefix maximum: across batches it is one
    number carried in the batch state; within a batch it is the maximum of the earlier
    receipt buckets (a table of one row per bucket) and of the earlier rows of the row's
    own bucket (a window per bucket), so no window spans the whole batch.

    Kept plays are stored per (hour, user). An hour is emitted once the largest play time
    is more than the allowance past its end, because no later play can then fall into it;
    ``hourly_plays_table`` adds the hours still open when the input ends. Late plays are
    counted per batch in the state.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _previous_state(spark, paths, batch_id)
        carried = None if previous is None else previous["max_played_micros"]
        still_open = [] if previous is None else [tuple(r) for r in previous["open_batches"]]
        plays = (batch.where(has_id("user_id") & has_id("song_id") & F.col("played_at").isNotNull())
                 .select("user_id", F.unix_micros("played_at").alias("_p"), F.unix_micros("received_at").alias("_r"))
                 .withColumn("_b", F.floor(F.col("_r") / F.lit(bucket_micros)).cast("long")))
        buckets = plays.groupBy("_b").agg(F.max("_p").alias("_bmax"))
        earlier_buckets = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        bucket_prior = buckets.select("_b", F.max("_bmax").over(earlier_buckets).alias("_before"))
        earlier_rows = Window.partitionBy("_b").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
        carried_col = F.lit(carried).cast("long")
        rows = (plays.withColumn("_in", F.max("_p").over(earlier_rows))
                .join(F.broadcast(bucket_prior), "_b")
                .withColumn("_prior", F.greatest(carried_col, F.col("_before"), F.col("_in"))))
        rows = rows.withColumn("_kept", F.col("_prior").isNull()
                               | (F.col("_p") >= F.col("_prior") - F.lit(allowance_micros))).persist()
        hour = (F.col("_p") - F.pmod(F.col("_p"), F.lit(_HOUR_MICROS))).alias("hour_micros")
        pending = rows.where("_kept").groupBy(hour, "user_id").agg(F.count(F.lit(1)).alias("plays"))
        write_batch(pending, paths.part("pending"), batch_id)
        kept_hour = F.when(F.col("_kept"), F.col("_p") - F.pmod(F.col("_p"), F.lit(_HOUR_MICROS)))
        summary = rows.agg(F.max("_p").alias("m"), F.count(F.when(~F.col("_kept"), 1)).alias("late"),
                           F.min(kept_hour).alias("h0"), F.max(kept_hour).alias("h1")).first()
        rows.unpersist()
        known = [v for v in (carried, summary["m"]) if v is not None]
        newest = max(known) if known else None
        if summary["h1"] is not None:
            still_open.append((batch_id, summary["h0"], summary["h1"]))
        closed_until = None if newest is None else newest - allowance_micros  # hours ending by then are final
        opened_after = None if carried is None else carried - allowance_micros
        # batches holding an hour that closes now; batches whose hours are all closed are dropped
        needed = [b for b, h0, h1 in still_open if closed_until is not None and h0 + _HOUR_MICROS <= closed_until
                  and (opened_after is None or h1 + _HOUR_MICROS > opened_after)]
        keep = [(b, h0, h1) for b, h0, h1 in still_open if closed_until is None or h1 + _HOUR_MICROS > closed_until]
        state = spark.createDataFrame([(newest, summary["late"], keep)], _HOURLY_STATE)
        write_batch(state, paths.part("state"), batch_id)
        if closed_until is None:
            return
        done = F.col("hour_micros") + F.lit(_HOUR_MICROS) <= F.lit(closed_until)
        if opened_after is not None:
            done = done & (F.col("hour_micros") + F.lit(_HOUR_MICROS) > F.lit(opened_after))
        stored = _read_pending(spark, paths, needed).where(done)
        write_batch(_per_hour(stored), paths.part("hourly"), batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return run_until_caught_up(writer)


def _read_pending(spark: SparkSession, paths: StreamPaths, batch_ids: list | None = None) -> DataFrame:
    """Stored (hour, user, plays) of the given batches (all batches when None)."""
    root = paths.part("pending")
    if batch_ids is None:
        try:
            return read_batches(spark, root, _PENDING)
        except AnalysisException:  # nothing stored yet
            return spark.createDataFrame([], T.StructType(_PENDING.fields + [T.StructField("batch_id", T.LongType())]))
    if not batch_ids:
        return spark.createDataFrame([], _PENDING)
    folders = [batch_folder(root, b) for b in batch_ids]
    return spark.read.schema(_PENDING).parquet(*folders)


def _per_hour(pending: DataFrame) -> DataFrame:
    per_user = pending.groupBy("hour_micros", "user_id").agg(F.sum("plays").alias("plays"))
    return per_user.groupBy("hour_micros").agg(F.sum("plays").cast("long").alias("plays"),
                                               F.count(F.lit(1)).alias("listeners")).select(
        F.timestamp_micros("hour_micros").alias("window_start"), "plays", "listeners")


def hourly_plays_table(spark: SparkSession, paths: StreamPaths, include_open: bool = True) -> DataFrame:
    """Emitted hours, plus (when ``include_open``) the hours still open at the end of input."""
    try:
        emitted = spark.read.schema(_HOURLY).parquet(paths.part("hourly")).select("window_start", "plays", "listeners")
    except AnalysisException:  # no hour has closed yet
        emitted = spark.createDataFrame([], _HOURLY)
    if not include_open:
        return emitted
    pending = _read_pending(spark, paths)
    closed = emitted.select(F.unix_micros("window_start").alias("hour_micros"))
    still_open = pending.join(closed, "hour_micros", "left_anti")
    return emitted.unionByName(_per_hour(still_open))


def late_play_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``(batch_id, late_rows)``: plays left out as late, per batch."""
    return read_batches(spark, paths.part("state"), _HOURLY_STATE).select("batch_id", "late_rows")
