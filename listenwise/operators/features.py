"""Play counts and the dense user and song indexes of the user-by-song matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenwise.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def play_counts(plays: DataFrame) -> DataFrame:
    """``(user_id, song_id, frequency)``: plays per user and song, the implicit rating.

    Repeated reports each count. The aggregation is partial per task first, so a user or
    song holding a large share of all plays is combined map-side before the shuffle.
    """
    return plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("frequency"))


def rank_densely(df: DataFrame, order: list[Column], keep: list[str], index_name: str,
                 partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 in ``order`` (which must be a total order).

    Works without a single-partition window: rows are range-partitioned on the order,
    sorted within partitions and tagged with their partition and position; the table is
    materialised so the sampled range boundaries cannot change between uses; each
    partition's offset is the number of rows in the partitions before it (a table with
    one row per partition, so its broadcast is bounded by the partition count).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ordered.select(
            *keep,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        ),
        name="dense-index",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *keep, (F.col("_offset") + position).cast("int").alias(index_name)
    )


def _index_by_partners(pairs: DataFrame, key: str, index_name: str) -> DataFrame:
    partners = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_partners"))
    partners = materialize(partners, name=f"{key}-partners")
    order = [F.col("_partners").desc(), F.col(key).asc()]
    return rank_densely(partners, order, [key], index_name)


def index_users(counts: DataFrame) -> DataFrame:
    """``(user_id, user_index)``: users numbered from 0 by distinct songs played, most first.

    ``counts`` has one row per distinct user and song (``play_counts``), so repeated plays
    of a song do not raise a user. Ties go to the smaller user id in code-point order.
    """
    return _index_by_partners(counts.select("user_id", "song_id"), "user_id", "user_index")


def index_songs(counts: DataFrame) -> DataFrame:
    """``(song_id, song_index)``: songs numbered from 0 by distinct listeners, most first."""
    return _index_by_partners(counts.select("user_id", "song_id"), "song_id", "song_index")


def indexed_ratings(counts: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """``(user_index, song_index, frequency)``: the sparse matrix in coordinate form."""
    return counts.join(users, "user_id").join(songs, "song_id").select(
        "user_index", "song_index", "frequency"
    )


def user_song_matrix_stats(counts: DataFrame) -> DataFrame:
    """One row describing the size and sparsity of the user-by-song matrix."""
    users = counts.groupBy("user_id").agg(F.sum("frequency").alias("plays"), F.max("frequency").alias("mx"))
    songs = counts.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    u = users.agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("plays").alias("plays"),
        F.max("mx").alias("max_pair_frequency"),
    )
    s = songs.agg(F.count(F.lit(1)).alias("songs"), F.sum("n").alias("pairs"))
    u = u.withColumn("songs", s.select("songs").scalar()).withColumn("pairs", s.select("pairs").scalar())
    return u.select(
        F.col("users").cast("long").alias("users"),
        F.col("songs").cast("long").alias("songs"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("plays"), F.lit(0)).cast("long").alias("plays"),
        F.try_divide(F.col("pairs").cast("double"), F.col("users") * F.col("songs")).alias("density"),
        F.col("max_pair_frequency").cast("long").alias("max_pair_frequency"),
    )
