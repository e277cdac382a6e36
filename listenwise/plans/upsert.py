"""A persistent user-by-song play-count table kept current by merging loads of plays into it.

A load is any set of plays under a name of its own: a day, or a late part of one. Applying a load adds its
counts to the table; applying it again changes nothing, as the table remembers the loads it holds. Only
the new plays are counted then: their counts are stored beside the earlier ones. Once many such pieces have
gathered they are merged into one, with a row per user and song, so reading stays cheap however long the
history is. Each change is published as a whole (``sources.versions``), so a stopped run leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenwise.session import work_path
from listenwise.sources.tables import Tables
from listenwise.sources.versions import VersionedFolder

# Pieces that a reader may have to add up.
MOST_PIECES = 16
_COUNTS = "user_id string, song_id string, frequency long"
_CONTENTS = "pieces array<string>, loads array<string>"


def _contents(table: VersionedFolder) -> tuple[list[str], list[str], str | None]:
    """Folders of counts and names of loads in the table, and the version that says so."""
    version = table.latest()
    if version is None:
        return [], [], None
    row = table.spark.read.schema(_CONTENTS).parquet(f"{version}/contents").first()
    return row["pieces"], row["loads"], version


def _sum(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "song_id").agg(F.sum("frequency").alias("frequency"))


def apply_loads(plays: DataFrame, path: str, load: Column) -> None:
    """Merge the plays of every load that the table at ``path`` does not hold yet.

    ``load`` names the load of each row of ``plays`` (user_id, song_id, ...); the rows without a name are one
    load too. A load must come whole: later plays need a name of their own.
    """
    spark = plays.sparkSession
    table = VersionedFolder(spark, path)
    pieces, known, version = _contents(table)
    # A missing name and an empty one are loads of their own.
    named = plays.withColumn("_load", F.coalesce(F.concat(F.lit("load "), load.cast("string")), F.lit("none")))
    fresh = sorted({r["_load"] for r in named.select("_load").distinct().collect()} - set(known))
    if not fresh:
        return
    counts = named.where(F.col("_load").isin(fresh)).groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("frequency"))
    if len(pieces) >= MOST_PIECES:
        counts, pieces = _sum(counts.union(spark.read.schema(_COUNTS).parquet(*pieces))), []
    following = table.new()
    counts.write.parquet(f"{following}/counts")
    spark.createDataFrame([([*pieces, f"{following}/counts"], [*known, *fresh])], _CONTENTS).write.parquet(f"{following}/contents")
    table.publish(following, version)


def read_play_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, song_id, frequency)``: the merged play counts of all loads applied to the table at ``path``."""
    pieces, _, _ = _contents(VersionedFolder(spark, path))
    if not pieces:
        return spark.createDataFrame([], _COUNTS)
    return _sum(spark.read.schema(_COUNTS).parquet(*pieces))


def upsert_play_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every day's plays of the folder into a fresh table and read it back."""
    table = work_path(spark, "play-count-table")
    apply_loads(Tables(spark, root).plays, table, F.col("play_date"))
    return read_play_counts(spark, table)
