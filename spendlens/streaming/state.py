"""Tables that a stream keeps current: readable after every batch, replayable, and compacted now and then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.sources import sinks


class CurrentRows:
    """Per key, the rows of the newest batch that wrote any.

    Each batch writes a folder of its own, so a batch that is replayed after a crash replaces what
    it wrote before. Every ``every`` batches the current rows are written as one folder, and
    readers start from there; older folders are no longer read and can be deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, every: int = 20):
        self.spark, self.path, self.keys, self.schema, self.every = spark, path, keys, schema, every

    def put(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if batch_id % self.every == self.every - 1:
            self._read().write.mode("overwrite").parquet(f"{self.path}/compacted/upto={batch_id}")

    def changed_in(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/changes/batch_id={batch_id}")

    def current(self) -> DataFrame:
        return self._read().drop("batch_id")

    def _complete(self, folder: str, prefix: str) -> list[int]:
        """Numbers of the completely written folders."""
        path = f"{self.path}/{folder}"
        return sorted(int(name[len(prefix):]) for name in sinks.folders(self.spark, path, prefix)
                      if sinks.folders(self.spark, f"{path}/{name}", "_SUCCESS"))

    def _read(self) -> DataFrame:
        compacted = self._complete("compacted", "upto=")[-1:]
        start = compacted[0] if compacted else -2  # batch -1 holds rows from before the stream
        changes = [b for b in self._complete("changes", "batch_id=") if b > start]
        schema = f"{self.schema}, batch_id int"
        parts = [self.spark.read.schema(schema).parquet(f"{self.path}/compacted/upto={b}") for b in compacted]
        if changes:
            parts.append(self.spark.read.schema(schema).option("basePath", f"{self.path}/changes").parquet(
                *[f"{self.path}/changes/batch_id={b}" for b in changes]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        newest = F.max("batch_id").over(Window.partitionBy(*self.keys))
        return rows.withColumn("newest", newest).filter("batch_id = newest").drop("newest")
