"""The tables a calibration publishes: metrics, diagnostics, centroids and the smoothed parameter sheet.

All are small per ledger (tens of rows) and are built by projecting and
unioning the per-ledger results; publishing replaces each ledger's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import (
    DEFAULT,
    PARAM_CALIBRATED,
    PARAM_DRIFT,
    PARAM_LEVEL,
    PARAM_THRESHOLD,
    PARAM_WEEKEND,
    Config,
)
from spendlens.functions.parsing import date_literal, ntz_literal, plain_number

METRIC_NAMES = (
    "model_mae_ewma",
    "model_mae_median",
    "model_mae_ridge",
    "model_best_winner",
    "model_top_feature",
    "event_lambda_monthly",
    "event_tail_shape_c",
    "event_expected_magnitude",
    "pattern_cluster_k",
    "pattern_silhouette_score",
)


def _stamp(as_of) -> Column:
    return ntz_literal(as_of)


def metrics_table(ledgers: DataFrame, scores: DataFrame, coef_rank: DataFrame, rate: DataFrame, tail: DataFrame,
                  clusters: DataFrame, as_of) -> DataFrame:
    """Ten summary metrics per ledger; numbers in ``value``, text in ``text``, NULL when unavailable."""
    top = coef_rank.filter(F.col("rank") == 1).select("ledger_id", F.col("feature").alias("top_feature"))
    k = clusters.groupBy("ledger_id").agg(F.first("k").alias("k"), F.first("silhouette").alias("sil"))
    wide = (
        ledgers.join(scores, "ledger_id", "left")
        .join(top, "ledger_id", "left")
        .join(rate.select("ledger_id", "rate"), "ledger_id", "left")
        .join(tail.select("ledger_id", "shape", "expected_size"), "ledger_id", "left")
        .join(k, "ledger_id", "left")
    )
    null_text = F.lit(None).cast("string")
    null_value = F.lit(None).cast("double")
    entries = F.array(
        F.struct(F.lit(0).alias("i"), F.col("mae_ewma").alias("value"), null_text.alias("text")),
        *[
            F.struct(F.lit(i).alias("i"), v.alias("value"), t.alias("text"))
            for i, v, t in [
                (1, F.col("mae_median"), null_text),
                (2, F.col("mae_ridge"), null_text),
                (3, null_value, F.col("winner")),
                (4, null_value, F.col("top_feature")),
                (5, F.bround("rate", 2), null_text),
                (6, F.bround("shape", 3), null_text),
                (7, F.bround("expected_size", 0), null_text),
                (8, F.col("k").cast("double"), null_text),
                (9, F.bround("sil", 3), null_text),
            ]
        ],
    )
    names = F.array(*[F.lit(n) for n in METRIC_NAMES])
    return wide.select("ledger_id", F.explode(entries).alias("e")).select(
        "ledger_id",
        F.element_at(names, F.col("e.i") + 1).alias("metric"),
        F.col("e.value").alias("value"),
        F.col("e.text").alias("text"),
        _stamp(as_of).alias("updated_at"),
    )


def diagnostics_table(rates: DataFrame, coef_rank: DataFrame, top_corr: DataFrame, top_lagged: DataFrame,
                      as_of) -> DataFrame:
    """Health rates, ranked coefficients and the top same-day and lagged pairs, one section each."""
    health = rates.select(
        "ledger_id",
        F.explode(F.array(
            F.struct(F.lit(1).alias("rank"), F.lit("low_raw_rate").alias("item"), F.col("low_raw_rate").alias("value")),
            F.struct(F.lit(2).alias("rank"), F.lit("streak2_rate").alias("item"), F.col("streak2_rate").alias("value")),
            F.struct(F.lit(3).alias("rank"), F.lit("streak3_rate").alias("item"), F.col("streak3_rate").alias("value")),
        )).alias("e"),
    ).select(
        "ledger_id", F.lit("health").alias("section"), "e.rank", "e.item", "e.value",
        F.lit(None).cast("string").alias("note"),
    )
    coefs = coef_rank.select(
        "ledger_id", F.lit("coefficients").alias("section"), "rank", F.col("feature").alias("item"),
        F.bround("coef", 1).alias("value"), F.col("direction").alias("note"),
    )
    same_day = top_corr.select(
        "ledger_id", F.lit("same_day").alias("section"), "rank", F.col("label").alias("item"),
        F.bround("r", 3).alias("value"), F.lit(None).cast("string").alias("note"),
    )
    note = F.concat(
        F.lit("p="), F.format_string("%.3f", F.bround("p", 3)), F.lit(", "),
        F.when(F.col("p") < 0.05, F.lit("p<0.05")).otherwise(F.lit("not significant")),
    )
    lagged = top_lagged.select(
        "ledger_id", F.lit("lagged").alias("section"), "rank", F.col("label").alias("item"),
        F.bround("r", 3).alias("value"), note.alias("note"),
    )
    return (
        health.unionByName(coefs).unionByName(same_day).unionByName(lagged)
        .withColumn("rank", F.col("rank").cast("int"))
        .withColumn("updated_at", _stamp(as_of))
    )


def centroid_table(profile: DataFrame, scaler_values: DataFrame) -> DataFrame:
    """Centroids (names, days, share, mean total, category means) and the scaler, in long form.

    ``profile`` comes from ``cluster_profile``; the scaler is the per-category
    mean and deviation that standardised the days, so new days can be labelled.
    Rounding follows the published sheet: share 1 decimal, money 0, scaler 2.
    """
    position = F.row_number().over(Window.partitionBy("ledger_id").orderBy("category")).cast("int")
    cats = scaler_values.select("ledger_id", "category", "mean", "scale", position.alias("position"))
    centroids = profile.select(
        "ledger_id", "cluster", "name", "days", "share_pct", "total_mean", F.explode("category_means")
    ).withColumnRenamed("key", "category").join(cats.select("ledger_id", "category", "position"),
                                                 ["ledger_id", "category"])
    centroid_rows = centroids.select(
        "ledger_id", F.lit("centroid").alias("kind"), F.col("cluster").cast("int").alias("cluster"),
        F.col("name").alias("label"), F.col("days").cast("bigint").alias("days"),
        F.bround("share_pct", 1).alias("share_pct"), F.bround("total_mean", 0).alias("total_mean"),
        "position", "category", F.bround("value", 0).alias("value"),
    )

    def scaler(kind: str, col: str) -> DataFrame:
        return cats.select(
            "ledger_id", F.lit(kind).alias("kind"), F.lit(None).cast("int").alias("cluster"),
            F.lit(kind.upper()).alias("label"), F.lit(None).cast("bigint").alias("days"),
            F.lit(None).cast("double").alias("share_pct"), F.lit(None).cast("double").alias("total_mean"),
            "position", "category", F.bround(col, 2).alias("value"),
        )

    return centroid_rows.unionByName(scaler("scaler_mean", "mean")).unionByName(scaler("scaler_std", "scale"))


def centroid_sheet_rows(table: DataFrame) -> DataFrame:
    """Render the centroid table in the sheet layout: header, one row per cluster, a blank row, two scaler rows."""
    header_names = ["群集", "標籤", "天數", "佔比(%)", "平均總花費"]

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    by_row = table.groupBy("ledger_id", "kind", "cluster").agg(
        F.first("label").alias("label"), F.first("days").alias("days"), F.first("share_pct").alias("share_pct"),
        F.first("total_mean").alias("total_mean"),
        F.array_sort(F.collect_list(F.struct("position", "category", "value"))).alias("cells"),
    )
    first_cell = F.when(F.col("kind") == "centroid", F.col("cluster").cast("string")).otherwise(F.upper("kind"))
    body = by_row.select(
        "ledger_id",
        F.when(F.col("kind") == "centroid", F.col("cluster") + 2)
        .when(F.col("kind") == "scaler_mean", F.lit(10_000))
        .otherwise(F.lit(10_001)).alias("order"),
        F.concat(
            F.array(first_cell, text(F.col("label")), text(F.col("days")), text(F.col("share_pct")),
                    text(F.col("total_mean"))),
            F.transform("cells", lambda c: text(c["value"])),
        ).alias("cells"),
    )
    header = by_row.filter(F.col("kind") == "scaler_mean").select(
        "ledger_id", F.lit(1).alias("order"),
        F.concat(F.array(*[F.lit(h) for h in header_names]), F.transform("cells", lambda c: c["category"])).alias("cells"),
    )
    blank = header.select("ledger_id", F.lit(9_999).alias("order"), F.transform("cells", lambda c: F.lit("")).alias("cells"))
    rows = header.unionByName(body).unionByName(blank)
    return rows.select(
        "ledger_id", F.row_number().over(Window.partitionBy("ledger_id").orderBy("order")).cast("int").alias("row_no"),
        "cells",
    )


def with_calibrated(sheet: DataFrame, snapshot: DataFrame, new_values: DataFrame) -> DataFrame:
    """The parameter sheet as it is now, with the values that the last calibration wrote.

    Only names that calibrations write are taken from ``snapshot``; hand-set rows and ledgers
    that joined since come from ``sheet``.
    """
    names = new_values.select("name").distinct()
    newest = Window.partitionBy("ledger_id", "name").orderBy(F.desc("row_no"))
    written = (
        snapshot.join(names, "name", "left_semi").withColumn("place", F.row_number().over(newest)).filter("place = 1")
        .select("ledger_id", "name", F.col("value").alias("written"), F.col("note").alias("written_note"), F.col("row_no").alias("k"))
    )
    target = sheet.groupBy("ledger_id", "name").agg(F.max("row_no").alias("row_no"))
    matched = written.join(target, ["ledger_id", "name"], "left")
    hits = matched.filter("row_no IS NOT NULL").select("ledger_id", "row_no", "written")
    last = sheet.groupBy("ledger_id").agg(F.max("row_no").alias("last"))
    place = F.row_number().over(Window.partitionBy("ledger_id").orderBy("k"))
    added = matched.filter("row_no IS NULL").join(last, "ledger_id", "left").select(
        "ledger_id", (F.coalesce("last", F.lit(0)) + place).cast("int").alias("row_no"), "name",
        F.col("written").alias("value"), F.col("written_note").alias("note"))
    kept = sheet.join(hits, ["ledger_id", "row_no"], "left").select(
        "ledger_id", "row_no", "name", F.coalesce("written", "value").alias("value"), "note")
    return kept.unionByName(added)


def params_upsert(old: DataFrame, new_values: DataFrame, ledgers: DataFrame, as_of, cfg: Config = DEFAULT) -> DataFrame:
    """Smoothed merge of new calibration values into each ledger's parameter sheet.

    ``new_values`` has (ledger_id, name, new, order). For each name, the old row
    with that exact name and the largest row_no gets round(a*new + (1-a)*old, 1)
    when its old value is a number, else round(new, 1); its note stays. Names
    without an old row are appended in ``order``; the calibration date row is
    then set or appended. Every other row is unchanged.
    """
    a = cfg.smoothing
    date_row = ledgers.select("ledger_id", F.lit(PARAM_CALIBRATED).alias("name"),
                              F.lit(None).cast("double").alias("new"), F.lit(99).alias("order"))
    updates = new_values.unionByName(date_row)
    target_rows = old.filter(F.col("name").isNotNull()).groupBy("ledger_id", "name").agg(
        F.max("row_no").alias("row_no")
    )
    matched = updates.join(target_rows, ["ledger_id", "name"], "left")
    date_text = F.date_format(date_literal(as_of), "yyyy-MM-dd")

    def new_text(old_value: Column) -> Column:
        old_num = plain_number(old_value)
        smoothed = F.bround(F.lit(a) * F.col("new") + F.lit(1 - a) * old_num, 1)
        value = F.when(old_num.isNotNull(), smoothed).otherwise(F.bround(F.col("new"), 1))
        return F.when(F.col("name") == PARAM_CALIBRATED, date_text).otherwise(
            value.cast("decimal(38,1)").cast("string"))  # a double would turn to 2.0E7 from ten millions on

    hits = matched.filter(F.col("row_no").isNotNull())
    updated = (
        old.alias("o")
        .join(hits.select("ledger_id", "row_no", "new", F.col("name").alias("hit_name")), ["ledger_id", "row_no"], "left")
        .select(
            "ledger_id", "row_no", "name",
            F.when(F.col("hit_name").isNotNull(), new_text(F.col("value"))).otherwise(F.col("value")).alias("value"),
            "note",
        )
    )
    last_row = old.groupBy("ledger_id").agg(F.max("row_no").alias("last_row"))
    appended = (
        matched.filter(F.col("row_no").isNull())
        .join(last_row, "ledger_id", "left")
        .withColumn("k", F.row_number().over(Window.partitionBy("ledger_id").orderBy("order")))
        .select(
            "ledger_id",
            (F.coalesce("last_row", F.lit(0)) + F.col("k")).cast("int").alias("row_no"),
            "name",
            new_text(F.lit(None).cast("string")).alias("value"),
            F.when(F.col("name") == PARAM_CALIBRATED, F.lit("last calibration date"))
            .otherwise(F.lit("added by calibration")).alias("note"),
        )
    )
    return updated.unionByName(appended)


def new_param_values(thresholds: DataFrame, trend: DataFrame) -> DataFrame:
    """Long (ledger_id, name, new, order) rows of freshly calibrated values; a failed trend adds none."""
    thr = thresholds.select("ledger_id", F.lit(PARAM_THRESHOLD).alias("name"), F.col("threshold").alias("new"),
                            F.lit(0).alias("order"))
    ok = trend.filter(F.col("status") == "ok")
    parts = [
        ok.select("ledger_id", F.lit(name).alias("name"), F.col(col).alias("new"), F.lit(i).alias("order"))
        for i, (name, col) in enumerate([(PARAM_LEVEL, "level"), (PARAM_DRIFT, "drift"),
                                         (PARAM_WEEKEND, "weekday_fold")], start=1)
    ]
    out = thr
    for p in parts:
        out = out.unionByName(p)
    return out.filter(F.col("new").isNotNull() & ~F.isnan("new"))


def calibration_status(ledgers: DataFrame, typed: DataFrame, daily: DataFrame, folds: DataFrame,
                       frequent: DataFrame, split: DataFrame) -> DataFrame:
    """Which calibration parts each ledger has enough data for."""
    disc = typed.groupBy("ledger_id").agg(F.count(F.when(F.col("discretionary"), 1)).alias("discretionary_rows"))
    days = daily.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("series_days"))
    nfolds = folds.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("folds"))
    nfreq = frequent.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("frequent"))
    events = split.select("ledger_id", F.col("large").alias("events"))
    joined = (
        ledgers.join(disc, "ledger_id", "left").join(days, "ledger_id", "left").join(nfolds, "ledger_id", "left")
        .join(nfreq, "ledger_id", "left").join(events, "ledger_id", "left")
    )
    z = F.lit(0)
    out = joined.select(
        "ledger_id",
        F.coalesce("discretionary_rows", z).cast("bigint").alias("discretionary_rows"),
        F.coalesce("series_days", z).cast("bigint").alias("series_days"),
        F.coalesce("folds", z).cast("int").alias("folds"),
        F.coalesce("frequent", z).cast("int").alias("frequent"),
        F.coalesce("events", z).cast("bigint").alias("events"),
    )
    return out.select(
        "*",
        (F.col("folds") > 0).alias("can_backtest"),
        (F.col("frequent") >= 2).alias("can_correlate"),
        ((F.col("frequent") >= 1) & (F.col("series_days") >= 3)).alias("can_cluster"),
        (F.col("events") >= 2).alias("can_fit_tail"),
    )


def _calibration_status_sql() -> str:
    from spendlens.operators.association import ASSOCIATION_SQL
    from spendlens.operators.backtest import BACKTEST_SQL
    from spendlens.operators.daily import DAILY_TOTALS_SQL
    from spendlens.operators.ledger import TYPED_LEDGER_SQL
    from spendlens.operators.split import LARGE_THRESHOLD_SQL

    return f"""
WITH t AS ({TYPED_LEDGER_SQL}),
l AS (SELECT ledger_id, count(*) FILTER (WHERE discretionary) AS disc FROM t GROUP BY ledger_id),
dd AS (SELECT ledger_id, count(*) AS days FROM ({DAILY_TOTALS_SQL}) x GROUP BY ledger_id),
ff AS (SELECT ledger_id, count(*) AS folds FROM ({BACKTEST_SQL["walk_forward_folds"]}) x GROUP BY ledger_id),
fq AS (SELECT ledger_id, count(*) AS frequent FROM ({ASSOCIATION_SQL["frequent_categories"]}) x GROUP BY ledger_id),
ev AS (SELECT ledger_id, large FROM ({LARGE_THRESHOLD_SQL}) x)
SELECT l.ledger_id, l.disc::BIGINT AS discretionary_rows, coalesce(dd.days, 0)::BIGINT AS series_days,
       coalesce(ff.folds, 0)::INT AS folds, coalesce(fq.frequent, 0)::INT AS frequent,
       coalesce(ev.large, 0)::BIGINT AS events, coalesce(ff.folds, 0) > 0 AS can_backtest,
       coalesce(fq.frequent, 0) >= 2 AS can_correlate,
       coalesce(fq.frequent, 0) >= 1 AND coalesce(dd.days, 0) >= 3 AS can_cluster,
       coalesce(ev.large, 0) >= 2 AS can_fit_tail
FROM l LEFT JOIN dd USING (ledger_id) LEFT JOIN ff USING (ledger_id) LEFT JOIN fq USING (ledger_id)
       LEFT JOIN ev USING (ledger_id)
"""


CALIBRATION_STATUS_SQL = _calibration_status_sql()
