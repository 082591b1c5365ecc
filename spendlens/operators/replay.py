"""The large-event threshold as monthly calibrations would have left it, replayed from load times.

Every run sees all rows loaded before it, so a ledger needs the exact quantile of each growing
prefix of its rows. Amounts are first counted in coarse ranges per month of arrival. From these
counts follows which ranges hold the quantiles of all runs; only there are single amounts told
apart. What is gathered for one ledger is therefore bounded by months and ranges, not by rows.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config
from spendlens.operators.split import amount_range

NEEDED_SCHEMA = "ledger_id long, range long"
RUNS_SCHEMA = "ledger_id long, run_date date, threshold double, smoothed double, large long, rate double"


def loaded_amounts(typed: DataFrame) -> DataFrame:
    """Rows counted by ledger, month of arrival and discretionary amount (NULL for all other rows)."""
    amount = F.when(F.col("discretionary"), F.col("amount"))
    # as numbers, because pandas has no times beyond the year 2262
    time = F.when(F.col("discretionary"), F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts")))
    return typed.groupBy("ledger_id", F.trunc("loaded_at", "month").alias("loaded"), amount.alias("amount")).agg(
        F.count(F.lit(1)).alias("n"), F.min(time).alias("first_ts"), F.max(time).alias("last_ts"))


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def prefix_ranks(run: np.ndarray, column: np.ndarray, n: np.ndarray, quantile: Fraction) -> tuple[np.ndarray, ...]:
    """Where the quantile of each run lies among the columns, which are in rising order.

    ``n`` rows arrived before run ``run`` in ``column``. Returns per run: rows seen, the columns of
    the two neighbouring rows, the part of the way between them as a numerator, and rows above.
    """
    seen = np.zeros((run.max() + 1, column.max() + 1), np.int64)
    np.add.at(seen, (run, column), n)
    upto = seen.cumsum(0).cumsum(1)
    total = upto[:, -1]
    place = quantile.numerator * np.maximum(total - 1, 0)
    low, part = place // quantile.denominator, place % quantile.denominator
    at_low, at_high = ((upto > rank[:, None]).argmax(1) for rank in (low, low + (part > 0)))
    return total, at_low, at_high, part, total - upto[np.arange(len(upto)), at_low]


def _needed(quantile: Fraction):
    def ranges(pdf: pd.DataFrame) -> pd.DataFrame:
        values, column = np.unique(pdf["range"], return_inverse=True)
        run = (pdf["month"] - pdf["month"].min()).to_numpy()
        _, low, high, _, _ = prefix_ranks(run, column, pdf["n"].to_numpy(), quantile)
        return pd.DataFrame({"ledger_id": pdf["ledger_id"].iloc[0], "range": values[np.union1d(low, high)]})

    return ranges


def _runs(cfg: Config, quantile: Fraction, smoothing: Fraction):
    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["range", "cents"])
        column = (pdf[["range", "cents"]] != pdf[["range", "cents"]].shift()).any(axis=1).cumsum().to_numpy() - 1
        cents = np.zeros(column.max() + 1, np.int64)
        cents[column] = pdf["cents"].to_numpy()
        first = int(pdf["month"].min())
        run = (pdf["month"] - first).to_numpy()
        _, low, high, part, large = prefix_ranks(run, column, pdf["n"].to_numpy(), quantile)
        dated = pdf.assign(run=run).groupby("run").agg({"first_ts": "min", "last_ts": "max"}).reindex(range(run.max() + 1))
        seconds = dated["last_ts"].cummax().ffill() - dated["first_ts"].cummin().ffill()
        days = (seconds // 86400).fillna(0).to_numpy()
        rows, smoothed = [], None
        for month in range(first, int(pdf["last_month"].iloc[0]) + 1):
            i = min(month - first, len(low) - 1)  # months without arrivals see what the one before saw
            below, above = int(cents[low[i]]), int(cents[high[i]])
            threshold = (below + (above - below) * Fraction(int(part[i]), quantile.denominator)) / 100
            smoothed = round(threshold if smoothed is None else smoothing * threshold + (1 - smoothing) * smoothed, 1)
            rows.append((pd.Timestamp(month // 12, month % 12 + 1, 1).date(), float(threshold), float(smoothed), int(large[i]),
                         large[i] / max(days[i] / cfg.month_days, 1.0)))
        out = pd.DataFrame(rows, columns=["run_date", "threshold", "smoothed", "large", "rate"])
        out.insert(0, "ledger_id", int(pdf["ledger_id"].iloc[0]))
        return out

    return replay


def calibration_backfill(counts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per ledger and month start: threshold, smoothed threshold, large events and their rate as of that time.

    ``counts`` are stored ``loaded_amounts``. A ledger's runs begin once it has a discretionary row and
    end with the first month start after its last arrival. Smoothing rounds exact decimal values.
    """
    quantile, smoothing = Fraction(str(cfg.large_quantile)), Fraction(str(cfg.smoothing))
    last = counts.groupBy("ledger_id").agg(F.max(month_number(F.col("loaded"))).alias("last_month"))
    rows = counts.filter(F.col("amount").isNotNull()).select(
        "*", month_number(F.col("loaded")).alias("month"), amount_range(F.col("amount")).alias("range"))
    needed = (
        rows.groupBy("ledger_id", "month", "range").agg(F.sum("n").alias("n"))
        .groupBy("ledger_id").applyInPandas(_needed(quantile), NEEDED_SCHEMA)
    )
    cents = F.when(F.col("exact"), (F.col("amount") * 100).cast("long")).otherwise(0)
    refined = (
        rows.join(needed.withColumn("exact", F.lit(True)), ["ledger_id", "range"], "left")
        .groupBy("ledger_id", "month", "range", cents.alias("cents"))
        .agg(F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    )
    return refined.join(last, "ledger_id").groupBy("ledger_id").applyInPandas(_runs(cfg, quantile, smoothing), RUNS_SCHEMA)
