"""The data behind the monthly report, as a set of small DataFrames per ledger.

Each table feeds one part of the report (trend chart, model health, predictor
ranking, correlation heat map, pattern shares, category ranking, overview);
rendering them is left to whatever draws the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config
from spendlens.operators import monthly as monthly_ops
from spendlens.operators import report as report_ops
from spendlens.operators import trend as trend_ops
from spendlens.operators.association import corr_matrix_report
from spendlens.plans.frames import LedgerFrames
from spendlens.sources import sheets

MODEL_METRICS = {"model_mae_ewma": "EWMA", "model_mae_median": "Median", "model_mae_ridge": "Ridge"}


def model_errors(metrics: DataFrame) -> DataFrame:
    """The three stored mean absolute errors per ledger, flagging the stored winner."""
    names = F.create_map(*[x for kv in MODEL_METRICS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    errors = metrics.filter(F.col("metric").isin(*MODEL_METRICS)).select(
        "ledger_id", F.element_at(names, F.col("metric")).alias("model"), F.col("number").alias("mae")
    )
    winner = metrics.filter(F.col("metric") == "model_best_winner").select("ledger_id", F.col("value").alias("w"))
    return errors.join(winner, "ledger_id", "left").select(
        "ledger_id", "model", "mae", F.coalesce(F.col("model") == F.col("w"), F.lit(False)).alias("is_winner")
    )


def signed_coefficients(sections: DataFrame) -> DataFrame:
    """Stored ridge coefficients with their sign, in stored order."""
    return sections.filter(F.col("section") == report_ops.COEF_SECTION).select(
        "ledger_id", "position", F.col("item").alias("feature"), F.col("number").alias("coef"),
        F.when(F.col("number") < 0, "negative").when(F.col("number") > 0, "positive").alias("sign"),
    )


def pattern_shares(centroids: DataFrame) -> DataFrame:
    """Stored patterns with their day counts and shares, for the pattern pie."""
    return (
        centroids.filter(F.col("kind") == "centroid")
        .groupBy("ledger_id", "cluster")
        .agg(F.first("label").alias("label"), F.first("days").alias("days"), F.first("share_pct").alias("share_pct"))
    )


def report_tables(spark: SparkSession, data_dir: str, as_of, cfg: Config = DEFAULT) -> dict[str, DataFrame]:
    """Every table the monthly report shows, keyed by report part."""
    frames = LedgerFrames(spark, data_dir, cfg)
    metrics = sheets.metrics_latest(frames.table("sheet_metrics"))
    params = sheets.params_latest(frames.table("sheet_params"))
    sections = sheets.diagnostics_sections(frames.table("sheet_diagnostics"))
    ranking = monthly_ops.category_ranking(frames.typed, as_of)
    return {
        "actual_vs_trend": trend_ops.actual_vs_trend(frames.daily, frames.components),
        "model_errors": model_errors(metrics),
        "coefficients": signed_coefficients(sections),
        "correlation_matrix": corr_matrix_report(frames.cells, frames.frequent, frames.corr),
        "pattern_shares": pattern_shares(sheets.centroid_sheet_read(frames.table("sheet_centroids"))),
        "top_categories": ranking.filter(F.col("rank") <= 8),
        "overview": report_ops.report_overview(params, metrics).join(
            report_ops.weekend_lead(sections, cfg).select("ledger_id", "ratio", "warning"), "ledger_id", "left"
        ),
    }
