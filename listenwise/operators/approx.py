"""Cheap estimates at scale: sketches instead of exact distinct counts and sorts.

Distinct counts use Apache DataSketches HyperLogLog sketches (``hll_sketch_agg``). A
group with few distinct values keeps a short list of hashed coupons instead of a full
register array, so the many small groups (songs with a handful of listeners) stay small
and are counted essentially exactly, while large groups stay within about 1.6% (lgK 12)
or 0.8% (lgK 14) relative standard error. Sketches are mergeable, so per-day or
per-cohort sketches can be stored and unioned later. Quantiles use Greenwald-Khanna
summaries (``percentile_approx``), merged across tasks without sorting the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenwise.session import materialize

# log2 of the sketch size: 12 for per-song and per-cohort counts, 14 where every
# estimate must stay within a few percent (daily listeners).
SKETCH_LG_K = 12
PRECISE_SKETCH_LG_K = 14
# Rank error of 1 / 10000 of the row count for the quantile summaries.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct values of ``column`` in a group, as a bigint."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))).cast("long")


def approx_song_listeners(plays: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(song_id, listeners)``: estimated distinct listeners per played song."""
    return plays.groupBy("song_id").agg(distinct_estimate("user_id", lg_k).alias("listeners"))


def approx_daily_listeners(plays: DataFrame, lg_k: int = PRECISE_SKETCH_LG_K) -> DataFrame:
    """``(play_date, listeners)``: estimated distinct listeners per dated day of play."""
    return plays.where(F.col("play_date").isNotNull()).groupBy("play_date").agg(
        distinct_estimate("user_id", lg_k).alias("listeners"))


def approx_artist_reach_per_cohort(listens: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(cohort_id, artist_id, listeners)``: estimated distinct users per cohort and artist."""
    return listens.groupBy("cohort_id", "artist_id").agg(distinct_estimate("user_id", lg_k).alias("listeners"))


def approx_plays_per_user_quantiles(plays: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(quantile, plays)``: approximate quantiles of the plays per user."""
    per_user = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    qs = [float(q) for q in quantiles]
    summary = per_user.agg(F.percentile_approx("plays", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("plays"))
    return summary.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").cast(T.DoubleType()).alias("quantile"),
        F.col("_p.plays").cast(T.LongType()).alias("plays"),
    )


def _frequent_items(column: str, counters: int):
    """Per-partition Misra-Gries summary: at most ``counters`` (value, lower-bound count) rows.

    Counts of each Arrow batch are added to the counters; when more than ``counters``
    values are held, the (counters+1)-th largest count is subtracted from all and the
    non-positive ones are dropped. Every kept count undercounts its value by at most
    rows / (counters + 1). One extra row (value null) carries the partition's row count.
    """
    def summarize(batches):
        held = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            held = held.add(batch[column].value_counts(), fill_value=0)
            if len(held) > counters:
                cut = held.nlargest(counters + 1).iloc[-1]
                held = held[held > cut] - cut
        yield pd.DataFrame({column: pd.Series(held.index, dtype=object),
                            "plays": held.to_numpy(dtype="int64"), "rows": 0})
        yield pd.DataFrame({column: pd.Series([None], dtype=object), "plays": [0], "rows": [rows]})

    return summarize


def heavy_songs(plays: DataFrame, share: float = 0.005, error: float = 0.001) -> DataFrame:
    """``(song_id, plays)``: every song with at least ``share`` of all plays, in one pass.

    Each task reduces its plays to a Misra-Gries summary of ``1 / error`` counters, so the
    shuffle carries at most that many rows per task however many songs there are. Summed
    over tasks, a song's estimate undercounts its plays by at most ``error`` x N, so the
    songs estimated at ``share - error`` of N or more include every song at ``share`` and
    no song below ``share - error``. The summaries are written once; the total N and the
    merge are computed from them, not from a second scan.
    """
    counters = int(math.ceil(1.0 / error))
    schema = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("plays", T.LongType()),
                           T.StructField("rows", T.LongType())])
    summaries = materialize(plays.select("song_id").mapInPandas(_frequent_items("song_id", counters), schema),
                            "frequent-songs")
    total = summaries.agg(F.sum("rows").alias("n")).scalar()
    merged = summaries.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.sum("plays").alias("plays"))
    return merged.withColumn("_n", total).where(
        F.col("plays").cast("double") >= F.lit(share - error) * F.col("_n").cast("double")
    ).select("song_id", F.col("plays").cast("long").alias("plays"))
