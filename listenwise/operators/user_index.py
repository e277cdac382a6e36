"""A lasting dictionary of user numbers: every load numbers its new users and leaves all others alone.

Models that were fitted on the numbers stay valid, as no user is ever renumbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenwise.operators.features import index_users
from listenwise.sources.versions import VersionedFolder

_ENTRIES = "user_id string, user_index int, first_load int"
_PIECES = "pieces array<string>, users long"


def _state(dictionary: VersionedFolder) -> tuple[list[str], int, str | None]:
    """Folders of entries, number of users, and the version that says so."""
    version = dictionary.latest()
    if version is None:
        return [], 0, None
    return *dictionary.spark.read.schema(_PIECES).parquet(f"{version}/contents").first(), version


def read_user_index(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, user_index, first_load)`` of every user in the dictionary at ``path``."""
    pieces, *_ = _state(VersionedFolder(spark, path))
    return spark.read.schema(_ENTRIES).parquet(*pieces) if pieces else spark.createDataFrame([], _ENTRIES)


def extend_user_index(counts: DataFrame, path: str, load: int) -> None:
    """Give the users of ``counts`` (user_id, song_id, ...: play counts) who have no number yet the next free ones.

    New users are ordered as ``index_users`` does: most distinct songs first, then by id, and keep ``load`` as
    the one that brought them. A load without new users, such as one that is run again, changes nothing. Only new
    users are sorted and written; the join that finds them reads the ids of the others.
    """
    spark = counts.sparkSession
    dictionary = VersionedFolder(spark, path)
    pieces, users, version = _state(dictionary)
    fresh = counts.join(read_user_index(spark, path).select("user_id"), "user_id", "left_anti") if pieces else counts
    following = dictionary.new()
    index_users(fresh).select(
        "user_id", (F.col("user_index") + users).cast("int").alias("user_index"), F.lit(load).alias("first_load")
    ).write.parquet(f"{following}/users")
    added = spark.read.schema(_ENTRIES).parquet(f"{following}/users").count()
    if added:
        contents = [([*pieces, f"{following}/users"], users + added)]
        spark.createDataFrame(contents, _PIECES).write.parquet(f"{following}/contents")
        dictionary.publish(following, version)
