"""Structured Streaming jobs over raw ledger files as they land.

Raw rows arrive as parquet files in a landing folder. Every job reads them
with ``readStream`` (declared schema), keeps its progress in a checkpoint
folder, and writes each micro-batch through ``foreachBatch`` into a folder
named by the batch id with overwrite. A batch that is replayed after a crash
carries the same id and the same files, so it replaces its own output: the
result is exactly-once without any external transaction.

Stateful jobs use streaming aggregations in update mode: the state store
keeps one running aggregate per key, and each batch emits the keys it changed.
What follows from them (goal progress, day labels) is derived and written in
the same batch, so it is current at any time and after a restart. No watermark
is set, because a late row must still update its day; the state is bounded
by ledgers x days (or x distinct amounts), never by rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config
from spendlens.functions.parsing import date_literal
from spendlens.operators import daily as daily_ops
from spendlens.operators import goals as goal_ops
from spendlens.operators import ledger as ledger_ops
from spendlens.operators import patterns as pattern_ops
from spendlens.operators import split as split_ops
from spendlens.sources import sheets, sinks
from spendlens.sources.tables import RAW_LEDGER_SCHEMA
from spendlens.streaming.state import CurrentRows


#: Files that wait are read together up to this size. Every batch has costs of its own, whatever it holds, so
#: their number follows the amount of data and not the number of files that it lies in. In bytes.
BATCH_SIZE = 1 << 30


def raw_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw rows, files taken oldest first: up to ``BATCH_SIZE``, or so many, at a time."""
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(RAW_LEDGER_SCHEMA).option(*limit).parquet(landing_dir)


def run_stream(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.parquet(path)


# --- typed ledger ---------------------------------------------------------------------------------

TYPED_SCHEMA = (
    "ledger_id bigint, row_no bigint, ts timestamp_ntz, kind string, category string, amount decimal(18,2), "
    "amount_ok boolean, discretionary boolean, loaded_at timestamp_ntz"
)


def ledger_stream_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         cfg: Config = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Append every arriving raw row to the typed ledger, and unreadable rows to the quarantine.

    Both read the batch's files, which costs less than keeping all of its text between them.
    """
    typed_path, quarantine_path = f"{out_dir}/typed_ledger", f"{out_dir}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        ledger_ops.clean_ledger(batch, cfg, extra=("loaded_at",)).write.mode("overwrite").parquet(
            f"{typed_path}/batch_id={batch_id}"
        )
        ledger_ops.quarantine_rows(batch, cfg).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}"
        )

    run_stream(raw_stream(spark, landing_dir, files_per_batch), write, checkpoint_dir)
    return _read_batches(spark, typed_path, TYPED_SCHEMA).select(*ledger_ops.TYPED_COLUMNS)


# --- per-day discretionary spend ------------------------------------------------------------------

DAILY_SCHEMA = "ledger_id bigint, day date, amount decimal(28,2), entries bigint, last_loaded_at timestamp_ntz"


def daily_spend_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       cfg: Config = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Running discretionary spend per (ledger, day); late rows reopen their own day."""
    typed = ledger_ops.clean_ledger(raw_stream(spark, landing_dir, files_per_batch), cfg, extra=("loaded_at",))
    per_day = (
        typed.filter(F.col("discretionary") & F.col("ts").isNotNull())
        .groupBy("ledger_id", F.to_date("ts").alias("day"))
        .agg(
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.count(F.lit(1)).alias("entries"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    days = CurrentRows(spark, f"{out_dir}/daily_spend", ["ledger_id", "day"], DAILY_SCHEMA)
    run_stream(per_day, days.put, checkpoint_dir, "update")
    return days.current()


# --- large-event alerts -------------------------------------------------------------------------


def large_event_alerts_stream(spark: SparkSession, landing_dir: str, sheet_params: DataFrame, out_dir: str,
                              checkpoint_dir: str, cfg: Config = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Alert on each arriving discretionary expense above its ledger's stored threshold."""
    thresholds = (
        sheets.params_latest(sheet_params)
        .filter((F.col("name") == "大額事件門檻(P95)") & F.col("number").isNotNull())
        .select("ledger_id", F.col("number").alias("threshold"))
    )
    typed = ledger_ops.clean_ledger(raw_stream(spark, landing_dir, files_per_batch), cfg)
    alerts = (
        typed.filter(F.col("discretionary"))
        .join(thresholds, "ledger_id")
        .filter(F.col("amount").cast("double") > F.col("threshold"))
        .select("ledger_id", "row_no", "ts", "category", "amount", "threshold")
    )
    path = f"{out_dir}/alerts"
    run_stream(alerts, lambda batch, i: batch.write.mode("overwrite").parquet(f"{path}/batch_id={i}"), checkpoint_dir)
    schema = "ledger_id bigint, row_no bigint, ts timestamp_ntz, category string, amount decimal(18,2), threshold double"
    return _read_batches(spark, path, schema).drop("batch_id")


# --- results that follow from all of a ledger's entries -------------------------------------------


def _follow(state: CurrentRows, results: CurrentRows, derive: Callable[[DataFrame, DataFrame], DataFrame]):
    """A batch writer that stores changed state rows and then the new results of the ledgers they belong to.

    ``derive(rows, ledgers)`` gives all results of ``ledgers`` from their state rows. A late entry can
    shift its ledger's threshold and with it any earlier result, so a ledger is always derived whole;
    its state is bounded by days, categories and distinct amounts.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        state.put(changed, batch_id)
        # from the stored rows: every further use of ``changed`` could run the stream's own aggregation again
        ledgers = state.changed_in(batch_id).select("ledger_id").distinct()
        rows = state.current().join(ledgers, "ledger_id", "left_semi").persist()
        results.put(derive(rows, ledgers), batch_id)
        rows.unpersist()

    return write


CUBE_SCHEMA = (
    "ledger_id bigint, day date, category string, amount decimal(18,2), n bigint, ts_min timestamp_ntz, "
    "ts_max timestamp_ntz"
)


def day_patterns(spark: SparkSession, out_dir: str) -> CurrentRows:
    """The labels that ``pattern_assign_stream`` keeps current under ``out_dir``."""
    return CurrentRows(spark, f"{out_dir}/patterns", ["ledger_id"], "ledger_id bigint, day date, cluster int, distance double")


def pattern_assign_stream(spark: SparkSession, landing_dir: str, sheet_centroids: DataFrame, out_dir: str,
                          checkpoint_dir: str, cfg: Config = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Label days with stored patterns as entries arrive; ``day_patterns`` reads the labels after any batch."""
    typed = ledger_ops.clean_ledger(raw_stream(spark, landing_dir, files_per_batch), cfg)
    model = pattern_ops.centroid_model(sheets.centroid_sheet_read(sheet_centroids))

    def labels(cube: DataFrame, _) -> DataFrame:
        classified = split_ops.classify(cube, split_ops.large_threshold(cube, cfg))
        day_amounts = daily_ops.habitual_by_day(classified, ("category",))
        return pattern_ops.assign_pattern(day_amounts, daily_ops.daily_totals(classified), model).select(
            "ledger_id", "day", "cluster", "distance")

    cube = CurrentRows(spark, f"{out_dir}/spend_cube", ["ledger_id", "day", "category", "amount"], CUBE_SCHEMA)
    results = day_patterns(spark, out_dir)
    run_stream(split_ops.spend_cube(typed), _follow(cube, results, labels), checkpoint_dir, "update")
    return results.current()


GOAL_STATE_SCHEMA = (
    "ledger_id bigint, in_window boolean, kind string, category string, single decimal(18,2), amount decimal(28,2), n bigint"
)


def goal_results(spark: SparkSession, out_dir: str) -> CurrentRows:
    """The progress that ``goal_progress_stream`` keeps current under ``out_dir``."""
    schema = "ledger_id bigint, goal_id int, goal_type string, target double, progress double, ratio double"
    return CurrentRows(spark, f"{out_dir}/goal_progress", ["ledger_id"], schema)


def goal_progress_stream(spark: SparkSession, landing_dir: str, sheet_goals: DataFrame, as_of, out_dir: str,
                         checkpoint_dir: str, cfg: Config = DEFAULT, files_per_batch: int | None = None) -> DataFrame:
    """Month-to-date goal progress, kept current as entries arrive; ``goal_results`` reads it after any batch.

    The state counts entries by discretionary amount, from which a ledger's threshold follows
    exactly, and sums those inside the goal window by kind and category.
    """
    day = date_literal(as_of)
    start = F.trunc(day, "month").cast("timestamp_ntz")
    end = F.date_add(day, 1).cast("timestamp_ntz")
    inside: Column = F.coalesce((F.col("ts") >= start) & (F.col("ts") < end), F.lit(False))
    typed = ledger_ops.clean_ledger(raw_stream(spark, landing_dir, files_per_batch), cfg).withColumn("in_window", inside)
    entries = (
        typed.filter(F.col("in_window") | F.col("discretionary"))
        .groupBy("ledger_id", "in_window", "kind", F.when(F.col("in_window"), F.col("category")).alias("category"),
                 F.when(F.col("discretionary"), F.col("amount")).alias("single"))
        .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count(F.lit(1)).alias("n"))
    )
    month_goals = sheet_goals.filter(F.col("goal_month") == F.date_format(day, "yyyy-MM"))
    columns = ["ledger_id", "goal_id", "goal_type", "target", "progress", "ratio"]

    def progress(rows: DataFrame, ledgers: DataFrame) -> DataFrame:
        amounts = rows.filter(F.col("single").isNotNull()).select("ledger_id", F.col("single").alias("amount"), "n")
        thresholds = split_ops.large_threshold(amounts, cfg)
        large = F.col("in_window") & (F.col("single").cast("double") > F.col("threshold"))
        signed = F.when(F.col("kind") == "income", F.col("amount")).when(F.col("kind") == "expense", -F.col("amount"))
        per_category = rows.join(thresholds, "ledger_id", "left").groupBy("ledger_id", "category").agg(
            F.sum(F.when(F.col("in_window"), signed)).alias("balance"),
            F.sum(F.when(large, F.col("n"))).alias("events"),
            F.sum(F.when(F.col("in_window") & (F.col("kind") == "expense"), F.col("amount"))).cast("double").alias("spent"),
        )
        totals = per_category.groupBy("ledger_id").agg(
            F.sum("balance").cast("double").alias("balance"), F.sum("events").cast("double").alias("events"),
            F.map_from_entries(F.collect_list(F.when(F.col("spent").isNotNull(), F.struct("category", "spent")))).alias("spend"))
        goals = month_goals.join(ledgers, "ledger_id", "left_semi")
        return goal_ops.progress_from_totals(goals, totals).select(*columns)

    state = CurrentRows(spark, f"{out_dir}/goal_entries", ["ledger_id", "in_window", "kind", "category", "single"], GOAL_STATE_SCHEMA)
    results = goal_results(spark, out_dir)
    nothing = spark.createDataFrame([], GOAL_STATE_SCHEMA)
    results.put(progress(nothing, month_goals.select("ledger_id").distinct()), -1)  # goals of ledgers without entries
    run_stream(entries, _follow(state, results, progress), checkpoint_dir, "update")
    return results.current()


# Reference SQL (DuckDB): what the streams hold once every arrival is read.
def _stream_sql() -> dict[str, str]:
    from spendlens.operators.ledger import TYPED_LEDGER_SQL
    from spendlens.sources.sheets import PARAMS_LATEST_SQL

    daily = f"""
SELECT ledger_id, ts::DATE AS day, sum(amount)::DECIMAL(28,2) AS amount, count(*)::BIGINT AS entries,
       max(loaded_at) AS last_loaded_at
FROM ({TYPED_LEDGER_SQL}) t WHERE discretionary AND ts IS NOT NULL GROUP BY ALL"""
    alerts = f"""
WITH p AS ({PARAMS_LATEST_SQL})
SELECT t.ledger_id, row_no, ts, category, amount, p.number AS threshold
FROM ({TYPED_LEDGER_SQL}) t JOIN p ON t.ledger_id = p.ledger_id AND p.name = '大額事件門檻(P95)' AND p.number IS NOT NULL
WHERE discretionary AND amount::DOUBLE > p.number"""
    return {"daily_spend_stream": daily, "large_event_alerts_stream": alerts}


STREAM_SQL = _stream_sql()
