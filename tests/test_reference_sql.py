"""Every query that has reference SQL gives the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import assert_same
from spendlens import jobs
from spendlens.operators import association, backtest, daily, goals, ledger, monthly, publish, report, split
from spendlens.sources import sheets

CASES = {
    "ledger_ingest": (lambda s, d: jobs.ledger_as_loaded(s, d, cutoff="2999-01-01"), ledger.LEDGER_INGEST_SQL),
    "quarantine_rows": (jobs.quarantine_rows, ledger.QUARANTINE_ROWS_SQL),
    "ledger_as_loaded": (jobs.ledger_as_loaded, ledger.LEDGER_AS_LOADED_SQL),
    "ledger_upsert": (jobs.ledger_upsert, ledger.LEDGER_UPSERT_SQL),
    "ledger_quality_report": (jobs.ledger_quality_report, ledger.LEDGER_QUALITY_REPORT_SQL),
    "late_month_reopen": (jobs.late_month_reopen, ledger.LATE_MONTH_REOPEN_SQL),
    "large_threshold": (jobs.large_threshold, split.LARGE_THRESHOLD_SQL),
    "large_events": (jobs.large_events, split.LARGE_EVENTS_SQL),
    "event_rate": (jobs.event_rate, split.EVENT_RATE_SQL),
    "event_month_counts": (jobs.event_month_counts, split.EVENT_MONTH_COUNTS_SQL),
    "daily_totals": (jobs.daily_totals, daily.DAILY_TOTALS_SQL),
    "calendar_features": (jobs.calendar_features, daily.CALENDAR_FEATURES_SQL),
    "lag_features": (jobs.lag_features, daily.LAG_FEATURES_SQL),
    "low_spend_flags": (jobs.low_spend_flags, daily.LOW_SPEND_FLAGS_SQL),
    "streak_rates": (jobs.streak_rates, daily.STREAK_RATES_SQL),
    "model_frame": (jobs.model_frame, daily.MODEL_FRAME_SQL),
    "walk_forward_folds": (jobs.walk_forward_folds, backtest.BACKTEST_SQL["walk_forward_folds"]),
    "ewma_forecast": (jobs.ewma_forecast, backtest.BACKTEST_SQL["ewma_forecast"]),
    "median_forecast": (jobs.median_forecast, backtest.BACKTEST_SQL["median_forecast"]),
    "frequent_categories": (jobs.frequent_categories, association.ASSOCIATION_SQL["frequent_categories"]),
    "category_matrix": (jobs.category_matrix, association.ASSOCIATION_SQL["category_matrix"]),
    "day_standardize": (jobs.day_standardize, association.ASSOCIATION_SQL["day_standardize"]),
    "category_corr": (jobs.category_corr, association.ASSOCIATION_SQL["category_corr"]),
    "corr_matrix_report": (jobs.corr_matrix_report, association.ASSOCIATION_SQL["corr_matrix_report"]),
    "top_corr_pairs": (jobs.top_corr_pairs, association.ASSOCIATION_SQL["top_corr_pairs"]),
    "lagged_corr": (jobs.lagged_corr, association.ASSOCIATION_SQL["lagged_corr"]),
    "top_lagged_pairs": (jobs.top_lagged_pairs, association.ASSOCIATION_SQL["top_lagged_pairs"]),
    "calibration_status": (jobs.calibration_status, publish.CALIBRATION_STATUS_SQL),
    "params_latest": (jobs.params_latest, sheets.PARAMS_LATEST_SQL),
    "metrics_latest": (jobs.metrics_latest, sheets.METRICS_LATEST_SQL),
    "diagnostics_sections": (jobs.diagnostics_sections, sheets.DIAGNOSTICS_SECTIONS_SQL),
    "forecast_sections": (jobs.forecast_sections, sheets.FORECAST_SECTIONS_SQL),
    "weekend_lead": (jobs.weekend_lead, report.REPORT_SQL["weekend_lead"]),
    "report_overview": (jobs.report_overview, report.REPORT_SQL["report_overview"]),
    **{name: (getattr(jobs, name), sql) for name, sql in monthly.MONTHLY_SQL.items()},
    **{name: (getattr(jobs, name), sql) for name, sql in goals.GOALS_SQL.items()},
}


# Queries whose rules are most exposed to nulls, repeated rows and repeated keys, also run on the odd tables.
ODD = (
    "ledger_ingest", "quarantine_rows", "ledger_upsert", "ledger_quality_report", "late_month_reopen",
    "large_threshold", "daily_totals", "low_spend_flags", "frequent_categories", "category_corr", "params_latest",
    "metrics_latest", "diagnostics_sections", "forecast_sections", "weekend_lead", "goal_progress", "goal_outcomes",
    "next_month_goals", "monthly_summary",
)


# The DuckDB statement of the lagged p-value sums one term per day pair, so these run on sf0.01;
# sf0.001 holds a ledger whose mistyped year stretches its span to two centuries.
LONG_SPAN = ("lagged_corr", "top_lagged_pairs")


@pytest.mark.parametrize(
    "folder,name",
    [("sf0.001", n) for n in sorted(CASES) if n not in LONG_SPAN]
    + [("sf0.01", n) for n in LONG_SPAN]
    + [("odd", n) for n in ODD],
)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), data_dir, sql)
