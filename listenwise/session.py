"""Shared work folders, reliable materialisation and size-checked broadcasts.

Jobs never write to a machine-local folder on a cluster: intermediate tables and
streaming checkpoints go under the session's ``spark.checkpoint.dir``, which on a
cluster must name shared storage. Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A table is broadcast by a hint only when a structural bound on its rows is known
# and lies below this many rows (for example one row per cohort).
BROADCAST_ROW_LIMIT = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this application, registering it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name shared storage "
                "(HDFS, S3, ...) so that checkpoints survive lost executors"
            )
        configured = tempfile.mkdtemp(prefix="listenwise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one intermediate table or stream of this run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of recomputing
    the whole upstream plan) and computes ``df`` exactly once, unlike an uncached
    ``checkpoint()`` which evaluates its input twice.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Hint a broadcast when ``row_bound`` (a proven upper bound on rows) is small enough.

    Without a proven bound nothing is hinted: adaptive execution still turns a join into a
    broadcast when the runtime size of a side is below its threshold.
    """
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df
