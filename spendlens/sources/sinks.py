"""Where jobs write their tables.

Outputs go under a shared folder: the ``spendlens.output.dir`` setting if
given, else a ``spendlens`` folder inside the cluster's ``spark.checkpoint.dir``.
Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return path.rstrip("/")


def has_root(spark: SparkSession) -> bool:
    """Whether the session names a folder for outputs."""
    names = ("spendlens.output.dir", "spark.checkpoint.dir")
    return any(spark.conf.get(n, None) for n in names) or bool(spark.sparkContext.getCheckpointDir())


def output_root(spark: SparkSession, data_dir: str) -> str:
    """The folder for the outputs of one input folder; other inputs in the same session have their own."""
    root = (spark.conf.get("spendlens.output.dir", None) or f"{shared_dir(spark)}/spendlens").rstrip("/")
    return f"{root}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``; none if ``path`` doesn't exist. Other errors rise."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return [name for f in fs.listStatus(folder) if (name := f.getPath().getName()).startswith(prefix)]


def source_stamp(spark: SparkSession, path: str) -> str:
    """A short name that changes when the files at ``path`` do: from their number, total size and newest change."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.getContentSummary(folder)
    stamp = f"{files.getFileCount()}-{files.getLength()}-{fs.getFileStatus(folder).getModificationTime()}"
    return hashlib.sha256(stamp.encode()).hexdigest()[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path``."""
    return bool(folders(spark, path, ""))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version of the table at ``path``."""
    for name in sorted(folders(spark, path, "version="), reverse=True):
        if folders(spark, f"{path}/{name}", "_SUCCESS"):
            return f"{path}/{name}"
    return None


def write_version(df: DataFrame, path: str, *partition_by: str) -> str:
    """Write ``df`` as the new version of the whole table at ``path``, and return that version's folder.

    Readers change over when the version is complete. A failed write leaves the version before
    it in use, and rows that ``df`` no longer has are gone with the old version.
    """
    version = f"{path}/version={time.time_ns():020d}"
    df.write.partitionBy(*partition_by).parquet(version)
    return version


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if none was written yet."""
    version = latest_version(spark, path)
    return spark.read.parquet(version) if version else None


def replace_keys(spark: SparkSession, new: DataFrame, path: str, keys: list[str], partition_by: str) -> None:
    """A new version of the table at ``path`` with ``new`` in place of the rows that have its ``keys``."""
    existing = read_version(spark, path)
    if existing is not None:
        new = existing.join(new.select(*keys).distinct(), keys, "left_anti").select(*new.columns).unionByName(new)
    write_version(new, path, partition_by)


def read_keys(spark: SparkSession, path: str, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the table at ``path`` whose keys appear in ``keys_df``."""
    return read_version(spark, path).join(keys_df, keys, "left_semi")


def _snapshot(as_of) -> str:
    """Snapshots are kept by day, whether ``as_of`` is a date or a time."""
    return f"as_of={str(as_of)[:10]}"


def write_snapshot(df: DataFrame, path: str, as_of) -> str:
    """Write ``df`` as the snapshot of the day ``as_of``; a later run for the same day takes its place."""
    return write_version(df, f"{path}/{_snapshot(as_of)}")


def write_set(spark: SparkSession, tables: dict[str, DataFrame], root: str, name: str, as_of) -> None:
    """Write snapshots of ``tables`` that belong together under ``root``, then one record that names them.

    Readers of the set see the tables of one run or those of the run before, never a mixture.
    """
    versions = [(table, write_snapshot(df, f"{root}/{table}", as_of)[len(root) + 1:]) for table, df in tables.items()]
    write_snapshot(spark.createDataFrame(versions, "table string, path string").coalesce(1), f"{root}/{name}", as_of)


def read_set(spark: SparkSession, root: str, name: str, as_of) -> dict[str, DataFrame]:
    """The tables that the newest complete set of the day ``as_of`` names."""
    record = read_snapshot(spark, f"{root}/{name}", as_of)  # one row per table
    return {row.table: spark.read.parquet(f"{root}/{row.path}") for row in record.collect()}


def read_snapshot(spark: SparkSession, path: str, as_of) -> DataFrame:
    return read_version(spark, f"{path}/{_snapshot(as_of)}")


def snapshot_before(spark: SparkSession, path: str, as_of) -> DataFrame | None:
    """The newest complete snapshot of a day before ``as_of``, or None when there is none."""
    for name in sorted(folders(spark, path, "as_of="), reverse=True):
        if name < _snapshot(as_of) and (found := read_version(spark, f"{path}/{name}")) is not None:
            return found
    return None
