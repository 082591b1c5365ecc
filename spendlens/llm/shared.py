"""Intermediate tables in the shared folder, and joins that broadcast only what has been counted."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table of at most this many narrow rows (ids and counts) may be sent whole to every executor.
SMALL_ROWS = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder. Only a session in one process may fall back to a new local folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set; executors need a shared folder for intermediate tables")
        path = tempfile.mkdtemp(prefix="spendlens-shared-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so a lost executor costs no recomputation."""
    path = f"{shared_dir(df.sparkSession)}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)  # takes a fraction of a checkpoint's room, which holds rows as they are in memory
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, buckets: int, key: str) -> DataFrame:
    """``df`` written once to the shared folder in buckets by ``key``; later joins and groupings by it need no shuffle."""
    spark = df.sparkSession
    name = f"rows_by_{key}_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", f"{shared_dir(spark)}/{name}").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files of a table with a path stay
    return stored


def small(stored: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """``stored`` (narrow and already materialised) marked for broadcast if it has at most ``most`` rows.

    Beyond that it is returned unmarked, and Spark joins it by a shuffle.
    """
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")
