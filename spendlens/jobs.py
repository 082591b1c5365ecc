"""Runnable jobs: each takes a SparkSession and the folder holding the ledger tables.

Every function here reads the tables it needs from ``data_dir`` and returns
the job's result as a lazy DataFrame. Optional keyword arguments carry the
job's parameters (``as_of``, ``cutoff``, ``seed``); their defaults make a run
reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, PARAM_THRESHOLD, Config
from spendlens.functions.parsing import date_literal
from spendlens.operators import association as assoc_ops
from spendlens.operators import backtest as backtest_ops
from spendlens.operators import daily as daily_ops
from spendlens.operators import forecast as forecast_ops
from spendlens.operators import goals as goal_ops
from spendlens.operators import ledger as ledger_ops
from spendlens.operators import monthly as monthly_ops
from spendlens.operators import outlook as outlook_ops
from spendlens.operators import patterns as pattern_ops
from spendlens.operators import publish as publish_ops
from spendlens.operators import peers as peer_ops
from spendlens.operators import replay as replay_ops
from spendlens.operators import report as report_ops
from spendlens.operators import split as split_ops
from spendlens.operators import tail as tail_ops
from spendlens.operators import trend as trend_ops
from spendlens.plans.frames import LedgerFrames
from spendlens.sources import sheets, sinks

# Reproducible default parameters: a month close run on the 10th of December 2026,
# and a point-in-time view of the ledger as of mid 2024.
DEFAULT_AS_OF = dt.date(2026, 12, 10)
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)
DEFAULT_CREATED_AT = dt.datetime(2026, 12, 10, 8, 0, 0)
DEFAULT_SEED = 42


# --- typed ledger ---------------------------------------------------------------------------


def ledger_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Type every raw row, write the typed ledger by month and the quarantine, and return the typed ledger.

    Later jobs over the same raw files read this ledger instead of parsing their text again.
    """
    root = out_dir or sinks.output_root(spark, data_dir)
    frames = LedgerFrames(spark, data_dir, cfg, root=root)
    stored = frames.store_typed()
    sinks.write_version(
        ledger_ops.quarantine_rows(frames.raw, cfg).withColumn("month", F.date_format("loaded_at", "yyyy-MM")),
        f"{root}/quarantine",
        "month",
    )
    return stored.typed


def quarantine_rows(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return ledger_ops.quarantine_rows(LedgerFrames(spark, data_dir, cfg).raw, cfg)


def ledger_as_loaded(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, cfg: Config = DEFAULT) -> DataFrame:
    return ledger_ops.ledger_as_loaded(LedgerFrames(spark, data_dir, cfg).raw, cutoff, cfg)


def ledger_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Merge the raw arrivals into the typed ledger of earlier merges, store it as a new version, and return it.

    Each typed row keeps its raw cells, because they decide between rows that were loaded together.
    """
    path = f"{out_dir or sinks.output_root(spark, data_dir)}/merged_ledger"
    stored = sinks.read_version(spark, path)
    existing = stored.select("ledger_id", "row_no", "raw.*") if stored is not None else None
    merged = ledger_ops.merge_raw(existing, LedgerFrames(spark, data_dir, cfg).raw)
    raw = F.struct(*[c for c in merged.columns if c not in ("ledger_id", "row_no")])
    typed = ledger_ops.clean_ledger(merged.withColumn("raw", raw), cfg, extra=("loaded_at", "raw"))
    sinks.write_version(ledger_ops.with_month(typed), path, "month")
    return sinks.read_version(spark, path).drop("amount_ok", "raw", "month")


def ledger_quality_report(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return ledger_ops.ledger_quality_report(LedgerFrames(spark, data_dir, cfg).raw, cfg)


def double_entries(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Transactions that seem to have been entered twice under different sheet rows."""
    raw = LedgerFrames(spark, data_dir, cfg).raw
    return ledger_ops.double_entries(ledger_ops.clean_ledger(raw, cfg, extra=("item", "loaded_at")))


def late_month_reopen(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return ledger_ops.late_month_reopen(LedgerFrames(spark, data_dir, cfg).typed_loaded)


# --- routine versus large spending -----------------------------------------------------------


def large_threshold(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return split_ops.split_counts(LedgerFrames(spark, data_dir, cfg).classified)


def large_threshold_approx(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    approx = split_ops.large_threshold_approx(frames.typed, cfg)
    return split_ops.split_counts(split_ops.classify(frames.cube, approx))


def large_events(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return split_ops.large_events(frames.typed, frames.thresholds)


def event_rate(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return split_ops.event_rate(LedgerFrames(spark, data_dir, cfg).classified, cfg)


def event_month_counts(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return split_ops.event_month_counts(LedgerFrames(spark, data_dir, cfg).classified)


# --- daily series and features ---------------------------------------------------------------


def daily_totals(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).daily


def calendar_features(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return daily_ops.calendar_features(LedgerFrames(spark, data_dir, cfg).daily, cfg)


def lag_features(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return daily_ops.lag_features(LedgerFrames(spark, data_dir, cfg).daily)


def low_spend_flags(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return daily_ops.low_spend_flags(LedgerFrames(spark, data_dir, cfg).daily, cfg)


def streak_rates(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return daily_ops.streak_rates(LedgerFrames(spark, data_dir, cfg).features)


def model_frame(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).model_frame


# --- month close ----------------------------------------------------------------------------


def monthly_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).last_month(as_of)[0]


def category_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).last_month(as_of)[1]


def discretionary_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          cfg: Config = DEFAULT) -> DataFrame:
    start, _ = monthly_ops.previous_month(as_of)
    return monthly_ops.discretionary_ranking(LedgerFrames(spark, data_dir, cfg).months(start, start), as_of)


def monthly_advice(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return monthly_ops.monthly_advice(*LedgerFrames(spark, data_dir, cfg).last_month(as_of), cfg)


def month_end_projection(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """What this month's expense will come to, from the spending so far and the stored trend level."""
    frames = LedgerFrames(spark, data_dir, cfg)
    day = date_literal(as_of)
    return monthly_ops.month_end_projection(
        frames.months(day, day), frames.ledgers, sheets.params_latest(frames.table("sheet_params")), as_of)


def ledger_month_rollup(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return monthly_ops.ledger_month_rollup(LedgerFrames(spark, data_dir, cfg).typed)


def category_month_history(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return monthly_ops.category_month_history(LedgerFrames(spark, data_dir, cfg).typed)


# --- goals ----------------------------------------------------------------------------------


def next_month_goals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    metrics = sheets.metrics_latest(frames.table("sheet_metrics"))
    return goal_ops.next_month_goals(*frames.last_month(as_of), metrics, as_of, cfg)


def goal_sheet_write(spark: SparkSession, data_dir: str, as_of=DEFAULT_CREATED_AT, seed: int = DEFAULT_SEED,
                     out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Write next month's goals, replacing only each written (ledger, month), and return them."""
    goals = goal_ops.goal_sheet(next_month_goals(spark, data_dir, as_of, cfg), as_of, seed, cfg)
    return _write_goals(spark, goals, out_dir or sinks.output_root(spark, data_dir))


def _write_goals(spark: SparkSession, goals: DataFrame, root: str) -> DataFrame:
    path = f"{root}/goals"
    sinks.replace_keys(spark, goals, path, ["ledger_id", "goal_month"], partition_by="goal_month")
    return sinks.read_keys(spark, path, goals.select("ledger_id", "goal_month").distinct(),
                           ["ledger_id", "goal_month"]).select(*goals.columns)


def goal_progress(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    day = date_literal(as_of)
    return goal_ops.goal_progress(frames.table("sheet_goals"), frames.months(day, day), frames.thresholds, as_of)


def goal_outcomes(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    goals = frames.table("sheet_goals")
    typed = frames.typed
    if frames.stored is not None:  # only the months that have goals are read
        months = goals.select(F.col("goal_month").alias("month")).distinct()
        typed = frames.stored.join(months, "month", "left_semi").select(*ledger_ops.TYPED_COLUMNS)
    return goal_ops.goal_outcomes(goals, typed, frames.thresholds)


# --- stored sheets --------------------------------------------------------------------------


def params_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.params_latest(LedgerFrames(spark, data_dir).table("sheet_params"))


def metrics_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.metrics_latest(LedgerFrames(spark, data_dir).table("sheet_metrics"))


def centroid_sheet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.centroid_sheet_read(LedgerFrames(spark, data_dir).table("sheet_centroids"))


def diagnostics_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.diagnostics_sections(LedgerFrames(spark, data_dir).table("sheet_diagnostics"))


def forecast_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.forecast_sections(LedgerFrames(spark, data_dir).table("sheet_forecast"))


def weekend_lead(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return report_ops.weekend_lead(diagnostics_sections(spark, data_dir), cfg)


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.report_overview(params_latest(spark, data_dir), metrics_latest(spark, data_dir))


# --- backtest -------------------------------------------------------------------------------


def walk_forward_folds(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return backtest_ops.walk_forward_folds(LedgerFrames(spark, data_dir, cfg).model_frame, cfg)


def ewma_forecast(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return backtest_ops.ewma_forecast(LedgerFrames(spark, data_dir, cfg).fold_rows, cfg)


def median_forecast(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return backtest_ops.median_forecast(LedgerFrames(spark, data_dir, cfg).fold_rows)


def ridge_forecast(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).ridge[0]


def backtest_scores(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return backtest_ops.backtest_scores(
        frames.daily,
        backtest_ops.ewma_forecast(frames.fold_rows, cfg),
        backtest_ops.median_forecast(frames.fold_rows),
        frames.ridge[0],
    )


def coef_ranking(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return backtest_ops.coef_ranking(LedgerFrames(spark, data_dir, cfg).ridge[1])


# --- large-event tail -----------------------------------------------------------------------


def tail_fit(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return tail_ops.tail_fit(LedgerFrames(spark, data_dir, cfg).classified)


# --- category association -------------------------------------------------------------------


def frequent_categories(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).frequent


def category_matrix(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).matrix


def day_standardize(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).standardized.drop("constant")


def category_corr(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).corr


def corr_matrix_report(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return assoc_ops.corr_matrix_report(frames.cells, frames.frequent, frames.corr)


def lagged_corr(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).lagged


def top_corr_pairs(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return assoc_ops.top_corr_pairs(LedgerFrames(spark, data_dir, cfg).corr)


def top_lagged_pairs(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return assoc_ops.top_lagged_pairs(LedgerFrames(spark, data_dir, cfg).lagged, cfg=cfg)


# --- spending patterns ----------------------------------------------------------------------


def cluster_days(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).clusters


def assign_pattern(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).assigned.select("ledger_id", "day", "cluster", "distance")


def pattern_silhouette(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return pattern_ops.pattern_silhouette(LedgerFrames(spark, data_dir, cfg).assigned)


def pattern_profile(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return pattern_ops.assigned_profile(LedgerFrames(spark, data_dir, cfg).assigned, cfg).drop("category_means")


def latest_pattern(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return pattern_ops.latest_pattern(frames.assigned, pattern_ops.assigned_profile(frames.assigned, cfg))


def pattern_drift(spark: SparkSession, data_dir: str, recent: int = 30, cfg: Config = DEFAULT) -> DataFrame:
    """Share of each ledger's recent days whose stored pattern differs from that of a fresh clustering."""
    frames = LedgerFrames(spark, data_dir, cfg).materialize()
    span = frames.cells.groupBy("ledger_id").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    stored = sheets.centroid_sheet_read(frames.table("sheet_centroids"))
    return pattern_ops.pattern_drift(frames.assigned, stored, frames.clusters, frames.cluster_profile, span, recent)


# --- trend ----------------------------------------------------------------------------------


def stl_decompose(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).components


def trend_params(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return LedgerFrames(spark, data_dir, cfg).trend


def actual_vs_trend(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return trend_ops.actual_vs_trend(frames.daily, frames.components)


# --- publishing -----------------------------------------------------------------------------


def _scores(frames: LedgerFrames) -> DataFrame:
    return backtest_ops.backtest_scores(
        frames.daily, backtest_ops.ewma_forecast(frames.fold_rows, frames.cfg),
        backtest_ops.median_forecast(frames.fold_rows), frames.ridge[0],
    )


def _metrics(frames: LedgerFrames, as_of) -> DataFrame:
    return publish_ops.metrics_table(
        frames.ledgers, _scores(frames), backtest_ops.coef_ranking(frames.ridge[1]),
        split_ops.event_rate(frames.classified, frames.cfg), tail_ops.tail_fit(frames.classified), frames.clusters, as_of,
    )


def _diagnostics(frames: LedgerFrames, as_of) -> DataFrame:
    return publish_ops.diagnostics_table(
        daily_ops.streak_rates(frames.features), backtest_ops.coef_ranking(frames.ridge[1]),
        assoc_ops.top_corr_pairs(frames.corr), assoc_ops.top_lagged_pairs(frames.lagged, cfg=frames.cfg), as_of,
    )


def _centroids(frames: LedgerFrames) -> DataFrame:
    return publish_ops.centroid_table(frames.cluster_profile, assoc_ops.category_scaler(frames.cells, frames.frequent))


def _params(frames: LedgerFrames, as_of, root: str) -> DataFrame:
    base = sinks.snapshot_before(frames.spark, f"{root}/params", as_of)
    old = frames.table("sheet_params")
    new = publish_ops.new_param_values(frames.thresholds, frames.trend).checkpoint()  # a few rows per ledger, read many times
    if base is not None:
        old = publish_ops.with_calibrated(old, base, new)
    ledgers = frames.ledgers.unionByName(old.select("ledger_id")).distinct()
    return publish_ops.params_upsert(old.select("ledger_id", "row_no", "name", "value", "note"), new, ledgers,
                                     as_of, frames.cfg)


def _publish(spark: SparkSession, df: DataFrame, root: str, name: str, as_of) -> DataFrame:
    path = f"{root}/{name}"
    sinks.write_snapshot(df, path, as_of)
    return sinks.read_snapshot(spark, path, as_of).select(*df.columns)


def metrics_publish(spark: SparkSession, data_dir: str, as_of=DEFAULT_CREATED_AT, out_dir: str | None = None,
                    cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return _publish(spark, _metrics(frames, as_of), out_dir or sinks.output_root(spark, data_dir), "metrics", as_of)


def diagnostics_publish(spark: SparkSession, data_dir: str, as_of=DEFAULT_CREATED_AT, out_dir: str | None = None,
                        cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return _publish(spark, _diagnostics(frames, as_of), out_dir or sinks.output_root(spark, data_dir), "diagnostics", as_of)


def centroid_publish(spark: SparkSession, data_dir: str, as_of=DEFAULT_CREATED_AT, out_dir: str | None = None,
                     cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return _publish(spark, _centroids(frames), out_dir or sinks.output_root(spark, data_dir), "centroids", as_of)


def params_publish(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
                   cfg: Config = DEFAULT) -> DataFrame:
    root = out_dir or sinks.output_root(spark, data_dir)
    frames = LedgerFrames(spark, data_dir, cfg)
    return _publish(spark, _params(frames, as_of, root), root, "params", as_of)


def calibration_status(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    frames = LedgerFrames(spark, data_dir, cfg)
    return publish_ops.calibration_status(
        frames.ledgers, frames.typed, frames.daily, backtest_ops.walk_forward_folds(frames.model_frame, cfg),
        frames.frequent, split_ops.split_counts(frames.classified),
    )


CALIBRATION = "calibration"


def _calibrate(frames: LedgerFrames, as_of, root: str) -> dict[str, DataFrame]:
    """Fit everything once, publish the four tables of results as one set, and return them as published."""
    frames.materialize().materialize_models()
    results = {
        "metrics": _metrics(frames, as_of),
        "params": _params(frames, as_of, root),
        "centroids": _centroids(frames),
        "diagnostics": _diagnostics(frames, as_of),
    }
    sinks.write_set(frames.spark, results, root, CALIBRATION, as_of)
    return sinks.read_set(frames.spark, root, CALIBRATION, as_of)


def calibration_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_CREATED_AT, out_dir: str | None = None,
                    cfg: Config = DEFAULT) -> DataFrame:
    """The whole calibration: publish metrics, parameters, centroids and diagnostics for every ledger.

    The per-day intermediates and fitted models are checkpointed once and shared by the four
    tables. Returns one row per ledger with what it could calibrate and the published headline values.
    """
    root = out_dir or sinks.output_root(spark, data_dir)
    frames = LedgerFrames(spark, data_dir, cfg, root=root)
    metrics = _calibrate(frames, as_of, root)["metrics"]
    status = calibration_status_from(frames)
    headline = metrics.groupBy("ledger_id").agg(
        F.max(F.when(F.col("metric") == "model_best_winner", F.col("text"))).alias("winner"),
        F.max(F.when(F.col("metric") == "event_lambda_monthly", F.col("value"))).alias("event_rate"),
        F.max(F.when(F.col("metric") == "pattern_cluster_k", F.col("value"))).alias("pattern_k"),
    )
    return status.join(headline, "ledger_id", "left")


def calibration_status_from(frames: LedgerFrames) -> DataFrame:
    return publish_ops.calibration_status(
        frames.ledgers, frames.typed, frames.daily, backtest_ops.walk_forward_folds(frames.model_frame, frames.cfg),
        frames.frequent, split_ops.split_counts(frames.classified),
    )


def month_close_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_CREATED_AT, seed: int = DEFAULT_SEED,
                    out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """The whole month close for every ledger: summary, ranking, advice, stored results, goals and their sheet.

    Returns one report row per ledger; the goal sheet is written as a side effect.
    """
    frames = LedgerFrames(spark, data_dir, cfg)
    summary, ranking = frames.last_month(as_of)
    advice = monthly_ops.monthly_advice(summary, ranking, cfg)
    metrics = sheets.metrics_latest(frames.table("sheet_metrics"))
    overview = report_ops.report_overview(sheets.params_latest(frames.table("sheet_params")), metrics)
    lead = report_ops.weekend_lead(sheets.diagnostics_sections(frames.table("sheet_diagnostics")), cfg)
    goals = goal_sheet_write(spark, data_dir, as_of, seed, out_dir, cfg)
    goal_counts = goals.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("goals"), F.count(F.when(F.col("shown"), 1)).alias("goals_shown")
    )
    patterns = sheets.centroid_sheet_read(frames.table("sheet_centroids")).groupBy("ledger_id").agg(
        F.countDistinct(F.when(F.col("kind") == "centroid", F.col("cluster"))).alias("stored_patterns")
    )
    sections = sheets.forecast_sections(frames.table("sheet_forecast")).groupBy("ledger_id").agg(
        F.countDistinct("section_no").alias("forecast_sections")
    )
    top8 = ranking.filter(F.col("rank") <= 8).groupBy("ledger_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "category", "amount"))).alias("top_categories")
    )
    return (
        summary.join(advice.drop("balance"), "ledger_id")
        .join(top8, "ledger_id", "left")
        .join(overview, "ledger_id", "left")
        .join(lead.select("ledger_id", F.col("ratio").alias("weekend_ratio"), F.col("warning").alias("weekend_warning")),
              "ledger_id", "left")
        .join(goal_counts, "ledger_id", "left")
        .join(patterns, "ledger_id", "left")
        .join(sections, "ledger_id", "left")
    )


def monthly_cycle_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED,
                      out_dir: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Calibrate every ledger, then close last month and set goals from the results just published.

    The raw ledger is typed and stored once; calibration and close both read the stored one. The
    close reads no sheet of an earlier run. One row per ledger; what a thin ledger lacks is NULL.
    """
    root = out_dir or sinks.output_root(spark, data_dir)
    ledger_ingest(spark, data_dir, root, cfg)
    frames = LedgerFrames(spark, data_dir, cfg, root=root)
    published = _calibrate(frames, as_of, root)
    metrics = published["metrics"]
    summary, ranking = frames.last_month(as_of)
    rates = metrics.select("ledger_id", "metric", F.col("value").alias("number"))
    goals = _write_goals(
        spark, goal_ops.goal_sheet(goal_ops.next_month_goals(summary, ranking, rates, as_of, cfg), as_of, seed, cfg), root)
    headline = metrics.groupBy("ledger_id").agg(
        F.max(F.when(F.col("metric") == "event_lambda_monthly", F.col("value"))).alias("event_rate"),
        F.max(F.when(F.col("metric") == "model_best_winner", F.col("text"))).alias("winner"),
        F.max(F.when(F.col("metric") == "model_top_feature", F.col("text"))).alias("top_feature"),
    )
    threshold = sheets.params_latest(published["params"]).filter(F.col("name") == PARAM_THRESHOLD).select(
        "ledger_id", F.col("number").alias("threshold"))
    return (
        summary.join(threshold, "ledger_id", "left")
        .join(headline, "ledger_id", "left")
        .join(goals.groupBy("ledger_id").agg(F.count(F.lit(1)).cast("int").alias("goals")), "ledger_id", "left")
        .join(_latest_published_pattern(frames, published["centroids"]), "ledger_id", "left")
        .select("ledger_id", "period", "income", "expense", "balance", "threshold", "event_rate", "winner", "top_feature",
                F.bround("event_rate", 0).alias("event_goal"), F.coalesce("goals", F.lit(0)).alias("goals"), "latest_pattern")
    )


def _latest_published_pattern(frames: LedgerFrames, centroids: DataFrame) -> DataFrame:
    """The name that the published centroids give to each ledger's latest day."""
    rows = sheets.centroid_sheet_read(publish_ops.centroid_sheet_rows(centroids))
    days = frames.daily.groupBy("ledger_id").agg(F.max("day").alias("day"))
    spend = daily_ops.habitual_by_day(frames.classified.join(days, ["ledger_id", "day"], "left_semi"), ("category",))
    labels = rows.filter(F.col("kind") == "centroid").select("ledger_id", "cluster", F.col("label").alias("latest_pattern")).distinct()
    assigned = pattern_ops.assign_pattern(spend, days, pattern_ops.centroid_model(rows))
    return assigned.join(labels, ["ledger_id", "cluster"]).select("ledger_id", "latest_pattern")


# --- forecasts and what-ifs -------------------------------------------------------------------


def weekday_profile(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return forecast_ops.weekday_profile(LedgerFrames(spark, data_dir, cfg).daily)


def spend_forecast(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Habitual spend of the next 30 days, by the model that won each ledger's backtest."""
    frames = LedgerFrames(spark, data_dir, cfg).materialize()
    return forecast_ops.spend_forecast(frames.features, frames.model_frame, _scores(frames), cfg)


def cold_start_forecast(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Habitual spend of the next 30 days for ledgers too young for a model of their own."""
    frames = LedgerFrames(spark, data_dir, cfg)
    return forecast_ops.cold_start_forecast(frames.daily, _scores(frames))


def weekday_bucket_trial(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Would seven weekday indicators forecast better than the weekend flag?"""
    frames = LedgerFrames(spark, data_dir, cfg)
    return backtest_ops.weekday_bucket_trial(frames.fold_rows, frames.ridge[0], cfg)


def calibration_backfill(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The threshold history that monthly calibrations would have left, one run per past month start."""
    typed = LedgerFrames(spark, data_dir, cfg).typed_loaded
    return replay_ops.calibration_backfill(replay_ops.loaded_amounts(typed).checkpoint(eager=True), cfg)


def year_forecast_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, seed: int = DEFAULT_SEED,
                        cfg: Config = DEFAULT) -> DataFrame:
    """The year after ``as_of``'s month: income, expense, balance and large events with their intervals."""
    frames = LedgerFrames(spark, data_dir, cfg).materialize()
    end = date_literal(as_of)
    months = outlook_ops.past_months(frames.months(F.add_months(end, -outlook_ops.MONTHS), end), as_of)
    return outlook_ops.year_outlook(
        frames.components, split_ops.event_rate(frames.classified, cfg), tail_ops.tail_fit(frames.classified),
        frames.thresholds, months, as_of, seed, cfg)


# --- across households ------------------------------------------------------------------------


def peer_comparison(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Every household's monthly spending by category, and how it compares with all others."""
    return peer_ops.peer_comparison(category_month_history(spark, data_dir, cfg))


def category_suggestions(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Suggested categories for entries that have none, from how the same memo is filed elsewhere."""
    raw = LedgerFrames(spark, data_dir, cfg).raw
    return peer_ops.category_suggestions(ledger_ops.clean_ledger(raw, cfg, extra=("item",)))
