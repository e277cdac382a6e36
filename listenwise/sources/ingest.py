"""Ingest with quarantine: one scan, one write, clean and rejected rows side by side.

Each input row is tagged with the reasons it fails (``missing_user``, ...), and the table
is written once, partitioned by ``status`` = ``clean`` or ``quarantine``. Rejected rows
keep all their columns and the reason, so a bad load can be inspected and replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenwise.functions.ids import has_id
from listenwise.sources import schemas
from listenwise.sources.tables import table_path

# Required id columns of each raw table and the quarantine reason when one is missing.
REQUIRED = {
    "listens": {"user_id": "missing_user", "song_id": "missing_song"},
    "song_artists": {"song_id": "missing_song", "artist_id": "missing_artist"},
    "notification_clicks": {"notification_id": "missing_notification", "user_id": "missing_user"},
    "notification_artists": {"notification_id": "missing_notification", "artist_id": "missing_artist"},
}


@dataclass(frozen=True)
class Ingested:
    path: str
    columns: tuple[str, ...]
    schema: T.StructType

    def _read(self, spark: SparkSession) -> DataFrame:
        # the declared schema lets an empty side (no clean or no rejected rows) read as empty
        return spark.read.schema(self.schema).parquet(self.path)

    def clean(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).where(F.col("status") == "clean").select(*self.columns)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).where(F.col("status") == "quarantine").drop("status")


def tag_reasons(df: DataFrame, required: dict[str, str]) -> DataFrame:
    """Add ``reason`` (comma-separated failures, empty when clean) and ``status``."""
    present = {c: has_id(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c).isNotNull() for c in required}
    reason = F.concat_ws(",", *[F.when(~present[c], F.lit(r)) for c, r in required.items()])
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason") == "", F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def ingest(df: DataFrame, required: dict[str, str], keep: list[str], out: str) -> Ingested:
    """Write ``df`` to the new folder ``out`` split into clean and quarantined rows.

    ``out`` must not exist yet: a load never replaces an earlier one.
    """
    tagged = tag_reasons(df, required)
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out)
    return Ingested(out, tuple(keep), tagged.schema)


def ingest_table(spark: SparkSession, root: str, name: str, keep: list[str], out: str) -> Ingested:
    """Read ``<root>/<name>.parquet`` with its declared schema and ingest it into ``out``."""
    raw = spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(root, name))
    return ingest(raw, REQUIRED[name], keep, out)
