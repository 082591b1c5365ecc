"""Forecasts of habitual daily spend beyond the end of each ledger's series.

A ledger with a backtest winner is forecast by that model. Ridge forecasts are recursive: each
predicted day feeds the lags, means, low-spend baseline and streak of the days after it. All that
the recursion needs of a ledger fits in one row, so a whole batch of ledgers moves on day by day
together. Ledgers too young for a model follow the weekly rhythm that established ones share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, FEATURE_COLUMNS, Config
from spendlens.operators.backtest import ewma_weight, ridge_fit

HORIZON = 30


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Days, mean and median habitual spend per ledger and weekday (Monday 0); days without spending count."""
    amount = F.col("amount").cast("double")
    return daily.groupBy("ledger_id", F.weekday("day").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(amount).alias("mean_amount"), F.percentile(amount, 0.5).alias("median_amount"))


def _training_rows(model_frame: DataFrame, cfg: Config) -> DataFrame:
    """The newest training window of each ledger, as a single fold."""
    last = F.max("idx").over(Window.partitionBy("ledger_id"))
    pos = F.col("idx") - last + cfg.train_days - 1
    return model_frame.withColumn("pos", pos).filter("pos >= 0").withColumns({"fold": F.lit(0), "is_train": F.lit(True)})


def _state(features: DataFrame, cfg: Config) -> DataFrame:
    """Per ledger the newest amounts, as many as the low-spend baseline looks back on, and the low streak so far."""
    back = Window.partitionBy("ledger_id").orderBy(F.desc("day"))
    newest = features.withColumn("back", F.row_number().over(back)).filter(F.col("back") <= 7 * cfg.low_lookback)
    history = F.transform(F.array_sort(F.collect_list(F.struct("day", "y"))), lambda r: r["y"])
    latest = lambda c: F.max_by(c, "day").alias(c)
    return newest.groupBy("ledger_id").agg(
        history.alias("history"), F.max(F.unix_date("day")).alias("last_day"), latest("is_low_raw"), latest("low_streak"))


def predictors(day: np.ndarray, history: np.ndarray, streak: np.ndarray, cfg: Config) -> np.ndarray:
    """The nine predictors of one coming day (counted from 1970) for every ledger; ``history`` ends the day before."""
    month = day.astype("datetime64[D]").astype("datetime64[M]")
    first, following = (m.astype("datetime64[D]").astype(int) for m in (month, month + 1))
    of_month, to_month_end = day - first + 1, following - 1 - day
    weekday = (day + 3) % 7  # 1 January 1970 was a Thursday
    to_payday = np.where(of_month <= cfg.payday, cfg.payday - of_month, to_month_end + cfg.payday)
    columns = {
        "weekday": weekday, "is_weekend": weekday >= 5,
        "lag_1": history[:, -1], "lag_7": history[:, -7],
        "mean_3": history[:, -3:].mean(1), "mean_7": history[:, -7:].mean(1),
        "days_to_month_end": to_month_end, "days_to_payday": to_payday, "low_streak": streak,
    }
    return np.column_stack([np.asarray(columns[c], float) for c in FEATURE_COLUMNS])


def _ridge_days(rows: pd.DataFrame, cfg: Config) -> np.ndarray:
    """Predicted amounts, one row per ledger and one column per day."""
    history, mean, sd, coef = (np.stack(rows[c].to_list()).astype(float) for c in ("history", "means", "sds", "coef"))
    streak, low = rows["low_streak"].to_numpy(), rows["is_low_raw"].to_numpy() == 1
    last_day = rows["last_day"].to_numpy(np.int64)
    for step in range(1, HORIZON + 1):
        streak = np.where(low, streak + 1, 0)
        x = predictors(last_day + step, history, streak, cfg)
        z = (x - mean) / np.where(sd == 0, 1.0, sd)
        predicted = np.maximum(0.0, rows["intercept"].to_numpy() + (z * coef).sum(1))
        low = predicted < np.quantile(history[:, ::-1][:, 6::7][:, :cfg.low_lookback], cfg.low_quantile, axis=1)
        history = np.column_stack([history, predicted])
    return history[:, -HORIZON:]


def spend_forecast(features: DataFrame, model_frame: DataFrame, winners: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Habitual spend of the days after each ledger's series, by the model that won its backtest.

    ``winners`` has (ledger_id, winner); ledgers without a winner are left out.
    """
    known = winners.filter(F.col("winner").isNotNull()).select("ledger_id", F.col("winner").alias("model"))
    train = _training_rows(model_frame, cfg).join(known, "ledger_id")
    number = [F.col(c).cast("double") for c in FEATURE_COLUMNS]
    flat = F.when(F.col("model") == "EWMA", F.sum(ewma_weight(cfg) * F.col("y"))).otherwise(F.percentile("y", 0.5))
    fitted = train.groupBy("ledger_id", "model").agg(
        flat.alias("flat"), F.array(*map(F.avg, number)).alias("means"), F.array(*map(F.stddev_pop, number)).alias("sds"))
    coefs = ridge_fit(train.filter("model = 'Ridge'"), cfg)
    rows = (
        fitted.join(_state(features, cfg), "ledger_id")
        .join(coefs.select("ledger_id", "intercept", "coef"), "ledger_id", "left")
    )

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            amounts = np.repeat(batch["flat"].to_numpy(float)[:, None], HORIZON, 1)
            ridge = (batch["model"] == "Ridge").to_numpy()
            if ridge.any():
                amounts[ridge] = _ridge_days(batch[ridge], cfg)
            out = batch[["ledger_id", "last_day", "model"]].loc[batch.index.repeat(HORIZON)]
            yield out.assign(step=np.tile(np.arange(1, HORIZON + 1), len(batch)), predicted=amounts.ravel())

    return rows.mapInPandas(forecast, "ledger_id long, last_day long, model string, step long, predicted double").select(
        "ledger_id", F.date_from_unix_date((F.col("last_day") + F.col("step")).cast("int")).alias("day"), "model", "predicted")


def cold_start_forecast(daily: DataFrame, winners: DataFrame) -> DataFrame:
    """Habitual spend after the end of young ledgers' series, from the weekly rhythm of established ones.

    Established ledgers have a backtest winner. A weekday's factor is the median, over these
    ledgers, of its mean amount relative to the ledger's overall mean. A young ledger's level is
    its total divided by the factors of its days.
    """
    amount = F.col("amount").cast("double")
    days = daily.join(winners.select("ledger_id", F.col("winner").isNotNull().alias("established")), "ledger_id")
    per_weekday = days.groupBy("ledger_id", "established", F.weekday("day").alias("weekday")).agg(
        F.sum(amount).alias("total"), F.count(F.lit(1)).alias("days"), F.max("day").alias("last_day"))
    all_days = Window.partitionBy("ledger_id")
    overall = F.sum("total").over(all_days) / F.sum("days").over(all_days)
    medians = (
        per_weekday.filter("established").withColumn("overall", overall).filter("overall > 0")
        .groupBy("weekday").agg(F.percentile(F.col("total") / F.col("days") / F.col("overall"), 0.5).alias("median"))
    )
    week = daily.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    factors = F.broadcast(week.join(medians, "weekday", "left").select("weekday", F.coalesce("median", F.lit(1.0)).alias("factor")))
    young = per_weekday.filter("NOT established").join(factors, "weekday").groupBy("ledger_id").agg(
        F.sum("total").alias("total"), F.sum(F.col("days") * F.col("factor")).alias("weight"), F.max("last_day").alias("last_day"))
    level = F.when(F.col("weight") > 0, F.col("total") / F.col("weight")).otherwise(0.0)
    ahead = F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", HORIZON)))
    return (
        young.select("ledger_id", ahead.alias("day"), level.alias("level")).withColumn("weekday", F.weekday("day"))
        .join(factors, "weekday")
        .select("ledger_id", "day", "level", F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias("predicted"))
    )
