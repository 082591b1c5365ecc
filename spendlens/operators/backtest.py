"""Walk-forward backtest of three forecasters of routine daily spend.

Each model-frame row is exploded into the (at most four) folds it belongs to,
tagged as a training or test row. The folds are then plain grouping keys:

* EWMA and median forecasts are aggregates per (ledger, fold), which carry the
  few test amounts along, so that their error needs no second look at the rows;
* ridge regression runs on one ledger's folds at a time. These are bounded by
  the ledger's calendar span, never by its transaction count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, FEATURE_COLUMNS, FEATURE_NAMES, Config

MODEL_ORDER = ("EWMA", "Median", "Ridge")


def fold_count(n: Column, cfg: Config = DEFAULT) -> Column:
    """Whole folds only: max(0, floor((n - train) / test))."""
    return F.greatest(F.floor((n - cfg.train_days) / cfg.test_days), F.lit(0)).cast("int")


def walk_forward_folds(model_frame: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per ledger and fold, the first and last training and test days.

    The model frame is a dense run of days, so idx i falls on the first day plus i.
    """
    per_ledger = model_frame.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("day0")
    )
    folds = per_ledger.withColumn("folds", fold_count(F.col("n"), cfg)).filter(F.col("folds") > 0)
    exploded = folds.select("ledger_id", "day0", F.explode(F.sequence(F.lit(0), F.col("folds") - 1)).alias("fold"))
    start = F.col("fold") * cfg.test_days
    return exploded.select(
        "ledger_id",
        F.col("fold").cast("int").alias("fold"),
        F.date_add("day0", start).alias("train_first"),
        F.date_add("day0", start + cfg.train_days - 1).alias("train_last"),
        F.date_add("day0", start + cfg.train_days).alias("test_first"),
        F.date_add("day0", start + cfg.train_days + cfg.test_days - 1).alias("test_last"),
    )


def fold_rows(model_frame: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Model-frame rows repeated once per fold they belong to, with ``is_train`` and position ``pos``.

    Row idx belongs to fold f when 30f <= idx < 30f + 120, so each row appears
    in at most (train + test) / test folds; nothing grows with history length.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("ledger_id"))
    span = cfg.train_days + cfg.test_days
    with_n = model_frame.withColumn("folds", fold_count(n, cfg))
    lo = F.greatest(F.ceil((F.col("idx") - (span - 1)) / cfg.test_days), F.lit(0)).cast("int")
    hi = F.least(F.floor(F.col("idx") / cfg.test_days), F.col("folds") - 1).cast("int")
    candidates = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    exploded = with_n.select("*", F.explode(candidates).alias("fold")).drop("folds")
    pos = F.col("idx") - F.col("fold") * cfg.test_days
    return exploded.withColumn("pos", pos.cast("int")).withColumn("is_train", F.col("pos") < cfg.train_days)


def _flat_forecast(rows: DataFrame, forecast: Column) -> DataFrame:
    """The forecast aggregated from each fold's rows, and its mean absolute error over the fold's test days."""
    folds = rows.groupBy("ledger_id", F.col("fold").cast("int").alias("fold")).agg(
        forecast.alias("forecast"), F.collect_list(F.when(~F.col("is_train"), F.col("y"))).alias("test"))
    error = F.aggregate("test", F.lit(0.0), lambda total, y: total + F.abs(y - F.col("forecast"))) / F.size("test")
    return folds.filter(F.size("test") > 0).select("ledger_id", "fold", "forecast", error.alias("mae"))


def ewma_forecast(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Last value of the recursive EWMA over the training days, held flat over the test days.

    With s_0 = y_0 and s_t = a*y_t + (1-a)*s_{t-1}, the last value is a
    weighted sum: y_0 weighs (1-a)^(T-1), y_p weighs a*(1-a)^(T-1-p).
    """
    return _flat_forecast(rows, F.sum(F.when(F.col("is_train"), ewma_weight(cfg) * F.col("y"))))


def ewma_weight(cfg: Config = DEFAULT) -> Column:
    a = cfg.ewma_alpha
    last = cfg.train_days - 1
    return F.when(F.col("pos") == 0, F.pow(F.lit(1 - a), F.lit(last))).otherwise(
        F.lit(a) * F.pow(F.lit(1 - a), F.lit(last) - F.col("pos"))
    )


def median_forecast(rows: DataFrame) -> DataFrame:
    """Training median (mean of the two middle values), held flat over the test days."""
    return _flat_forecast(rows, F.percentile(F.when(F.col("is_train"), F.col("y")), 0.5))


def solve_ridge(gram: pd.Series, rhs: pd.Series, alpha: pd.Series) -> pd.Series:
    """Solve (G + alpha*I) w = r for a batch of folds at once."""
    r = np.stack([np.asarray(v, dtype=float) for v in rhs])
    k = r.shape[1]
    g = np.stack([np.asarray(v, dtype=float).reshape(k, k) for v in gram])
    g = g + alpha.to_numpy(dtype=float)[:, None, None] * np.eye(k)[None, :, :]
    w = np.linalg.solve(g, r[:, :, None])[:, :, 0]
    return pd.Series(list(w))


RIDGE_SCHEMA = ("ledger_id long, fold int, intercept double, coef array<double>, day array<date>, y array<double>, "
                "predicted array<double>, fold_mae double")


def _fit_ledger(alpha: float, columns: tuple[str, ...]):
    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("fold", "ascending"), ("day", "ascending")])
        train, y = (rows[c].to_numpy() for c in ("is_train", "y"))
        x = np.column_stack([rows[c].to_numpy() for c in columns])
        folds, starts = np.unique(rows["fold"].to_numpy(), return_index=True)
        fits = []
        for fold, at in zip(folds, np.split(np.arange(len(y)), starts[1:])):
            learn, test = at[train[at]], at[~train[at]]
            if not len(learn):
                continue
            near = x[at[0]]  # measured from one of its values, a constant predictor is exactly 0
            known = x[learn] - near
            mean, sd = known.mean(0), known.std(0)
            scale = np.where(sd == 0, 1.0, sd)
            z, intercept = (known - mean) / scale, y[learn].mean()
            fits.append((fold, intercept, z.T @ z, z.T @ (y[learn] - intercept), test, (x[test] - near - mean) / scale))
        coefs = solve_ridge(*map(pd.Series, ([f[2].ravel() for f in fits], [f[3] for f in fits], [alpha] * len(fits)))) if fits else []
        tests = [f[4] for f in fits]
        predicted = [np.maximum(0.0, f[1] + f[5] @ w) for f, w in zip(fits, coefs)]
        ends = pa.array(np.cumsum([0, *map(len, tests)]), pa.int32())
        at = np.concatenate([*tests, np.empty(0, int)])
        return pa.table({
            "ledger_id": rows["ledger_id"][:1].take([0] * len(fits)),
            "fold": pa.array([f[0] for f in fits], pa.int32()),
            "intercept": pa.array([f[1] for f in fits], pa.float64()),
            "coef": pa.array(list(coefs), pa.list_(pa.float64())),
            "day": pa.ListArray.from_arrays(ends, rows["day"].take(at).combine_chunks()),
            "y": pa.ListArray.from_arrays(ends, pa.array(y[at], pa.float64())),
            "predicted": pa.array(predicted, pa.list_(pa.float64())),
            "fold_mae": pa.array([np.abs(y[t] - p).mean() if len(t) else None for t, p in zip(tests, predicted)], pa.float64()),
        })

    return fit


def ridge_fit(rows: DataFrame, cfg: Config = DEFAULT, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """One row per fold: its ridge regression, and the predictions max(0, b + z.w) for its test days with their error.

    Predictors are standardised with the fold's training mean and population deviation (0 counts as
    1). The intercept is the training mean of y, because standardised predictors have zero training
    mean; the slopes solve (Z'Z + alpha*I) w = Z'(y - ybar).
    """
    number = [F.col(c).cast("double").alias(c) for c in columns]
    return rows.select("ledger_id", F.col("fold").cast("int").alias("fold"), "day", "is_train", "y", *number).groupBy(
        "ledger_id").applyInArrow(_fit_ledger(float(cfg.ridge_alpha), columns), RIDGE_SCHEMA)


def ridge_results(fits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test-day predictions with their fold's error, and the coefficients per fold."""
    preds = fits.select("ledger_id", "fold", F.inline(F.arrays_zip("day", "y", "predicted")), "fold_mae")
    return preds, fits.select("ledger_id", "fold", "intercept", "coef")


def ridge_forecast(rows: DataFrame, cfg: Config = DEFAULT,
                   columns: tuple[str, ...] = FEATURE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Test-day predictions with the fold's error; also returns the coefficients."""
    return ridge_results(ridge_fit(rows, cfg, columns))


def backtest_scores(daily: DataFrame, ewma: DataFrame, median: DataFrame, ridge: DataFrame) -> DataFrame:
    """Mean fold error of each model (half-even to 1 decimal) and the winner; ties go to EWMA, then Median."""
    per_model = (
        ewma.select("ledger_id", "fold", F.lit(0).alias("m"), "mae")
        .unionByName(median.select("ledger_id", "fold", F.lit(1).alias("m"), "mae"))
        .unionByName(ridge.select("ledger_id", "fold", F.lit(2).alias("m"), F.col("fold_mae").alias("mae")).distinct())
    )
    means = per_model.groupBy("ledger_id", "m").agg(
        F.bround(F.avg("mae"), 1).alias("mae"), F.countDistinct("fold").alias("folds")
    )
    scores = means.groupBy("ledger_id").agg(
        F.max(F.when(F.col("m") == 0, F.col("mae"))).alias("mae_ewma"),
        F.max(F.when(F.col("m") == 1, F.col("mae"))).alias("mae_median"),
        F.max(F.when(F.col("m") == 2, F.col("mae"))).alias("mae_ridge"),
        F.min(F.struct("mae", "m")).alias("best"),
        F.max("folds").cast("int").alias("folds"),
    )
    names = F.array(*[F.lit(n) for n in MODEL_ORDER])
    ledgers = daily.select("ledger_id").distinct()
    joined = ledgers.join(scores, "ledger_id", "left")
    return joined.select(
        "ledger_id",
        F.coalesce("folds", F.lit(0)).cast("int").alias("folds"),
        "mae_ewma",
        "mae_median",
        "mae_ridge",
        F.when(F.col("best").isNotNull(), F.element_at(names, F.col("best.m") + 1)).alias("winner"),
        F.when(F.col("best").isNotNull(), "ok").otherwise("insufficient_data").alias("status"),
    )


def weekday_bucket_trial(rows: DataFrame, weekend_ridge: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mean fold error of ridge with the weekend flag and with one indicator per weekday, and the better of the two.

    ``weekend_ridge`` is the forecast of the usual nine predictors over the same fold rows. The
    indicators take the place of the weekday number and the flag; a tie goes to the flag.
    """
    buckets = tuple(f"on_weekday_{d}" for d in range(7))
    flagged = rows.withColumns({name: (F.col("weekday") == d).cast("int") for d, name in enumerate(buckets)})
    others = tuple(c for c in FEATURE_COLUMNS if c not in ("weekday", "is_weekend"))
    bucket_ridge, _ = ridge_forecast(flagged, cfg, buckets + others)

    def mean_error(forecast: DataFrame, name: str) -> DataFrame:
        folds = forecast.groupBy("ledger_id", "fold").agg(F.first("fold_mae").alias("mae"))
        return folds.groupBy("ledger_id").agg(F.count(F.lit(1)).cast("int").alias("folds"), F.bround(F.avg("mae"), 1).alias(name))

    both = mean_error(weekend_ridge, "mae_weekend").join(mean_error(bucket_ridge, "mae_buckets").drop("folds"), "ledger_id")
    return both.withColumn("better", F.when(F.col("mae_buckets") < F.col("mae_weekend"), "buckets").otherwise("weekend"))


def coef_ranking(coefs: DataFrame) -> DataFrame:
    """The last fold's standardised coefficients ranked by magnitude, with direction (0 counts as negative)."""
    last = coefs.groupBy("ledger_id").agg(F.max_by("coef", "fold").alias("coef"))
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES])
    exploded = last.select("ledger_id", F.posexplode("coef").alias("feature_no", "coef")).withColumn(
        "feature", F.element_at(names, F.col("feature_no") + 1)
    )
    order = Window.partitionBy("ledger_id").orderBy(F.desc(F.abs("coef")), "feature_no")
    return exploded.select(
        "ledger_id",
        "feature",
        F.row_number().over(order).cast("int").alias("rank"),
        "coef",
        F.when(F.col("coef") > 0, "positive").otherwise("negative").alias("direction"),
    )


# Reference SQL (DuckDB) for the folds and the two flat forecasters.
def _backtest_sql() -> dict[str, str]:
    from spendlens.operators.daily import DAILY_CTE

    rows = f"""
{DAILY_CTE},
nf AS (SELECT ledger_id, count(*) AS n, min(day) AS day0, greatest(floor((count(*) - 90) / 30), 0)::INT AS folds
       FROM mf GROUP BY ledger_id),
nfold AS (SELECT ledger_id, day0, unnest(range(0, folds)) AS fold FROM nf),
fr AS (SELECT mf.*, f.fold, mf.idx - 30 * f.fold AS pos, mf.idx - 30 * f.fold < 90 AS is_train
       FROM mf JOIN nfold f USING (ledger_id)
       WHERE mf.idx >= 30 * f.fold AND mf.idx < 30 * f.fold + 120)"""
    folds = f"""
WITH {rows}
SELECT ledger_id, fold::INT AS fold, (day0 + (fold * 30)::INT)::DATE AS train_first, (day0 + (fold * 30 + 89)::INT)::DATE AS train_last,
       (day0 + (fold * 30 + 90)::INT)::DATE AS test_first, (day0 + (fold * 30 + 119)::INT)::DATE AS test_last
FROM nfold"""

    def flat(forecast: str) -> str:
        return f"""
WITH {rows},
fc AS (SELECT ledger_id, fold, {forecast} AS forecast FROM fr WHERE is_train GROUP BY ALL)
SELECT fr.ledger_id, fr.fold::INT AS fold, any_value(fc.forecast) AS forecast, avg(abs(fr.y - fc.forecast)) AS mae
FROM fr JOIN fc USING (ledger_id, fold) WHERE NOT fr.is_train GROUP BY ALL"""

    ewma = flat("sum(y * CASE WHEN pos = 0 THEN pow(0.75, 89) ELSE 0.25 * pow(0.75, 89 - pos) END)")
    return {"walk_forward_folds": folds, "ewma_forecast": ewma, "median_forecast": flat("quantile_cont(y, 0.5)")}


BACKTEST_SQL = _backtest_sql()
