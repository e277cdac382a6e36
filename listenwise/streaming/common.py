"""Stream sources, idempotent batch writers and run helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listenwise.sources import schemas


# Files count as new by name, however old they are: by default Spark skips files dated a week behind the newest.
MAX_FILE_AGE = "36500d"


def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path``, a folder or a glob of files and folders, as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` in ``root`` as a stream: single files or folders of part files named ``<name>*.parquet``."""
    return stream_files(spark, f"{root.rstrip('/')}/{name}*.parquet", schemas.BY_NAME[name], max_files_per_trigger)


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now in as many batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Overwrite the folder of ``batch_id``: replaying a batch replaces its own output."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` as one table with a ``batch_id`` column."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(root)


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Reduce a change log to the value written by the latest batch for each key."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


BatchFn = Callable[[DataFrame, int], None]
