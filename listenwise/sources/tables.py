"""Reading the raw Parquet tables and their complete-row views.

``read_table`` reads one table of a folder with its declared schema, so column pruning
and filters reach the Parquet scan. The ``*_complete`` views keep the rows whose used
ids are present (not null, not empty); ids are never trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenwise.functions.ids import has_id
from listenwise.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(root, name))


def complete(df: DataFrame, *columns: str) -> DataFrame:
    """Rows whose ``columns`` all hold a present id."""
    cond = None
    for c in columns:
        cond = has_id(c) if cond is None else cond & has_id(c)
    return df.where(cond)


def plays(listens: DataFrame) -> DataFrame:
    """Play reports with both a user and a song; repeated reports stay (each is a play)."""
    return complete(listens, "user_id", "song_id")


def credits(song_artists: DataFrame) -> DataFrame:
    """Song credits with both ids; repeated credit rows stay."""
    return complete(song_artists, "song_id", "artist_id").select("song_id", "artist_id")


def clicks(notification_clicks: DataFrame) -> DataFrame:
    """Clicks with both a notification and a user; repeated clicks stay."""
    return complete(notification_clicks, "notification_id", "user_id")


def notification_targets(notification_artists: DataFrame) -> DataFrame:
    """Notification-to-artist rows with both ids."""
    return complete(notification_artists, "notification_id", "artist_id").select(
        "notification_id", "artist_id"
    )


class Tables:
    """The four raw inputs of a folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def listens(self) -> DataFrame:
        return read_table(self.spark, self.root, "listens")

    @property
    def song_artists(self) -> DataFrame:
        return read_table(self.spark, self.root, "song_artists")

    @property
    def notification_clicks(self) -> DataFrame:
        return read_table(self.spark, self.root, "notification_clicks")

    @property
    def notification_sends(self) -> DataFrame:
        return read_table(self.spark, self.root, "notification_sends")

    @property
    def notification_artists(self) -> DataFrame:
        return read_table(self.spark, self.root, "notification_artists")

    @property
    def embeddings(self) -> DataFrame:
        return read_table(self.spark, self.root, "embeddings")

    @property
    def plays(self) -> DataFrame:
        return plays(self.listens)

    @property
    def credits(self) -> DataFrame:
        return credits(self.song_artists)

    @property
    def clicks(self) -> DataFrame:
        return clicks(self.notification_clicks)

    @property
    def targets(self) -> DataFrame:
        return notification_targets(self.notification_artists)
