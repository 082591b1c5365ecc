"""Report views over the stored calibration results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, PARAM_DRIFT, PARAM_LEVEL, PARAM_THRESHOLD, PARAM_WEEKEND, Config

# Section title of the ranked ridge coefficients in the diagnostics sheet.
COEF_SECTION = "Ridge係數排序"


def weekend_lead(sections: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Does the weekend flag still lead the stored coefficients, and by how much over the runner-up?"""
    coefs = sections.filter(F.col("section") == COEF_SECTION)
    magnitude = F.abs("number")
    order = Window.partitionBy("ledger_id").orderBy(F.desc_nulls_last(magnitude), "position")
    ranked = coefs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= 2)
    per_ledger = ranked.groupBy("ledger_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("item"))).alias("top_item"),
        F.max(F.when(F.col("rank") == 1, magnitude)).alias("top_abs"),
        F.max(F.when(F.col("rank") == 2, F.col("item"))).alias("runner_up"),
        F.max(F.when(F.col("rank") == 2, magnitude)).alias("runner_abs"),
        F.max(F.when(F.col("rank") == 2, F.lit(True))).alias("has_runner"),
    )
    ratio = F.when(
        (F.col("top_item") == "IsWeekend") & F.col("has_runner").isNotNull() & (F.col("runner_abs") != 0),
        F.col("top_abs") / F.col("runner_abs"),
    )
    return per_ledger.select(
        "ledger_id",
        "top_item",
        "runner_up",
        ratio.alias("ratio"),
        F.when(ratio.isNotNull(), ratio < cfg.weekend_lead_floor).alias("warning"),
    )


def report_overview(params: DataFrame, metrics: DataFrame) -> DataFrame:
    """One overview row per ledger from the latest stored parameters and metrics."""

    def param(name: str, alias: str):
        return F.max(F.when(F.col("name") == name, F.col("number"))).alias(alias)

    p = params.groupBy("ledger_id").agg(
        param(PARAM_LEVEL, "level"),
        param(PARAM_DRIFT, "drift"),
        param(PARAM_WEEKEND, "weekend_fold"),
        param(PARAM_THRESHOLD, "threshold"),
    )
    m = metrics.groupBy("ledger_id").agg(
        F.max(F.when(F.col("metric") == "model_top_feature", F.col("value"))).alias("top_feature"),
        F.max(F.when(F.col("metric") == "model_best_winner", F.col("value"))).alias("winner"),
        F.max(F.when(F.col("metric") == "event_lambda_monthly", F.col("number"))).alias("event_rate"),
    )
    return p.join(m, "ledger_id", "full").select(
        "ledger_id", "level", "drift", "weekend_fold", "threshold", "top_feature", "winner", "event_rate"
    )


def _report_sql() -> dict[str, str]:
    from spendlens.sources.sheets import DIAGNOSTICS_SECTIONS_SQL, METRICS_LATEST_SQL, PARAMS_LATEST_SQL

    lead = f"""
WITH s AS ({DIAGNOSTICS_SECTIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY abs(number) DESC NULLS LAST, position) AS rk
      FROM s WHERE section = '{COEF_SECTION}'),
g AS (SELECT ledger_id, max(item) FILTER (WHERE rk = 1) AS top_item, max(abs(number)) FILTER (WHERE rk = 1) AS ta,
             max(item) FILTER (WHERE rk = 2) AS runner_up, max(abs(number)) FILTER (WHERE rk = 2) AS ra,
             bool_or(rk = 2) AS has_runner FROM r GROUP BY ledger_id)
SELECT ledger_id, top_item, runner_up,
       CASE WHEN top_item = 'IsWeekend' AND has_runner AND ra <> 0 THEN ta / ra END AS ratio,
       CASE WHEN top_item = 'IsWeekend' AND has_runner AND ra <> 0 THEN ta / ra < 1.5 END AS warning
FROM g"""
    overview = f"""
WITH p AS ({PARAMS_LATEST_SQL}), m AS ({METRICS_LATEST_SQL}),
pp AS (SELECT ledger_id, max(number) FILTER (WHERE name = '{PARAM_LEVEL}') AS level,
              max(number) FILTER (WHERE name = '{PARAM_DRIFT}') AS drift,
              max(number) FILTER (WHERE name = '{PARAM_WEEKEND}') AS weekend_fold,
              max(number) FILTER (WHERE name = '{PARAM_THRESHOLD}') AS threshold FROM p GROUP BY ledger_id),
mm AS (SELECT ledger_id, max(value) FILTER (WHERE metric = 'model_top_feature') AS top_feature,
              max(value) FILTER (WHERE metric = 'model_best_winner') AS winner,
              max(number) FILTER (WHERE metric = 'event_lambda_monthly') AS event_rate FROM m GROUP BY ledger_id)
SELECT coalesce(pp.ledger_id, mm.ledger_id) AS ledger_id, level, drift, weekend_fold, threshold, top_feature, winner,
       event_rate
FROM pp FULL JOIN mm ON pp.ledger_id = mm.ledger_id"""
    return {"weekend_lead": lead, "report_overview": overview}


REPORT_SQL = _report_sql()
