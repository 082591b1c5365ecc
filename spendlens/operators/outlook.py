"""A year-ahead outlook per ledger: income, expense, balance and large events, with intervals.

Many possible years are simulated for each ledger. Daily spending keeps the weekly season and the
level of the last year, moved towards that of the last quarter as far as the two differ by more than
chance, with deviations drawn from the ledger's own past ones. Large events come at the ledger's
rate with sizes from its fitted tail; income and fixed costs repeat months of the last year. What
a simulation needs of a ledger fits in one row, and its seed comes from the ledger's id, so
results depend neither on other ledgers nor on how they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config
from spendlens.functions.parsing import date_literal
from spendlens.operators.monthly import in_range

PATHS = 400
MONTHS = 12
QUARTER = 90
INTERVAL = (0.05, 0.5, 0.95)
MEASURES = ("income", "expense", "balance", "events")
OUTLOOK_SCHEMA = "ledger_id long, month int, " + ", ".join(f"{m}_{q} double" for m in MEASURES for q in ("low", "mid", "high"))


def past_months(typed: DataFrame, as_of) -> DataFrame:
    """Income and fixed costs (bills, investments) of the last twelve full months from the ledger's first one on."""
    end = F.trunc(date_literal(as_of), "month")
    start = F.add_months(end, -MONTHS)
    month = F.trunc(F.col("ts").cast("date"), "month")
    fixed = (F.col("kind") == "expense") & ~F.col("discretionary")
    sums = typed.filter(in_range(F.col("ts"), start, end)).groupBy("ledger_id", month.alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "income", F.col("amount"))), F.lit(0)).cast("double").alias("income"),
        F.coalesce(F.sum(F.when(fixed, F.col("amount"))), F.lit(0)).cast("double").alias("fixed"))
    per_ledger = sums.groupBy("ledger_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", F.struct("income", "fixed")))).alias("by_month"))
    months = F.sequence(F.col("first"), F.add_months(end, -1), F.expr("interval 1 month"))
    value = lambda name: F.transform(months, lambda m: F.coalesce(F.element_at("by_month", m)[name], F.lit(0.0))).alias(name)
    return per_ledger.select("ledger_id", value("income"), value("fixed"))


def rhythm(components: DataFrame, as_of) -> DataFrame:
    """Mean weekly season, and what the log spending of the last year's days was without it, newest first."""
    newest = Window.partitionBy("ledger_id").orderBy(F.desc("day"))
    rows = components.filter((F.col("status") == "ok") & (F.col("day") <= date_literal(as_of))).withColumn(
        "back", F.row_number().over(newest)).filter("back <= 365")
    usual = F.avg("seasonal").over(Window.partitionBy("ledger_id", "weekday"))  # a single week's season can be far off
    rows = rows.withColumn("weekday", F.weekday("day")).withColumn("usual", usual)
    season = F.sort_array(F.collect_list(F.when(F.col("back") <= 7, F.struct("weekday", "usual"))))
    without = F.col("trend") + F.col("seasonal") + F.col("resid") - F.col("usual")
    level = F.sort_array(F.collect_list(F.struct("back", without.alias("level"))))
    return rows.groupBy("ledger_id").agg(
        F.transform(season, lambda s: s["usual"]).alias("season"), F.transform(level, lambda v: v["level"]).alias("levels"))


def recent_shift(levels: np.ndarray) -> float:
    """How far the level of the last quarter differs from the whole year's, less what chance explains."""
    if len(levels) <= QUARTER:
        return 0.0
    shift = levels[:QUARTER].mean() - levels.mean()
    chance = levels.var() * (1 / QUARTER - 1 / len(levels))
    return float(shift * max(0.0, 1 - chance / shift**2)) if shift else 0.0


def _simulated(row, first: np.datetime64, seed: int, month_days: float) -> np.ndarray:
    """Simulated (measure, path, month) totals of one ledger."""
    rng = np.random.default_rng([seed, row.ledger_id & (2**63 - 1)])
    starts = (first + np.arange(MONTHS + 1)).astype("datetime64[D]")
    days = np.arange(starts[0], starts[-1])
    month = days.astype("datetime64[M]").astype(int) - first.astype(int)
    routine = np.zeros((PATHS, MONTHS))
    if row.season is not None and len(row.season) == 7:
        levels = np.asarray(row.levels)
        season = np.asarray(row.season)[(days.astype(int) + 3) % 7]
        daily = np.expm1(rng.choice(levels, (PATHS, len(days))) + recent_shift(levels) + season)
        routine = np.add.reduceat(daily, np.searchsorted(month, np.arange(MONTHS)), axis=1)
    # the rate itself is uncertain, the more so the fewer events there were
    rate = rng.gamma(row.large + 0.5, row.rate / max(row.large, 1), (PATHS, 1))
    events = rng.poisson(rate * np.diff(starts).astype(int) / month_days, (PATHS, MONTHS))
    u = 1 - rng.random(int(events.sum()))
    if row.status == "ok":
        excess = -np.log(u) * row.scale if abs(row.shape_) < 1e-9 else row.scale * (u ** -row.shape_ - 1) / row.shape_
        sizes = row.threshold + excess
    else:
        sizes = np.full(len(u), row.expected_size)
    large = np.bincount(np.repeat(np.arange(events.size), events.ravel()), sizes, events.size).reshape(events.shape)
    past = rng.integers(0, len(row.income), (PATHS, MONTHS))
    income, fixed = np.asarray(row.income)[past], np.asarray(row.fixed)[past]
    expense = routine + large + fixed
    return np.stack([income, expense, income - expense, events])


def year_outlook(components: DataFrame, rate: DataFrame, tail: DataFrame, thresholds: DataFrame, months: DataFrame, as_of,
                 seed: int, cfg: Config = DEFAULT) -> DataFrame:
    """Per ledger the twelve months after ``as_of``'s, and their total (period NULL).

    Each measure has a middle value and the bounds of an interval that holds nine simulated years in ten.
    Ledgers without entries in the last twelve full months have no outlook. Routine spending counts as
    0 where the series is too short for a trend.
    """
    rows = (
        thresholds.join(rate.select("ledger_id", "rate", "large"), "ledger_id")
        .join(tail.select("ledger_id", "status", F.col("shape").alias("shape_"), "scale", "expected_size"), "ledger_id")
        .join(months, "ledger_id").join(rhythm(components, as_of), "ledger_id", "left")
    )
    first = np.datetime64(str(as_of)[:7]) + 1

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                paths = _simulated(row, first, seed, cfg.month_days)
                with_total = np.concatenate([paths, paths.sum(2, keepdims=True)], axis=2)
                bounds = np.quantile(with_total, INTERVAL, axis=1).transpose(2, 1, 0).reshape(MONTHS + 1, -1)
                out = pd.DataFrame(bounds, columns=[c.split()[0] for c in OUTLOOK_SCHEMA.split(", ")[2:]])
                out.insert(0, "month", np.arange(MONTHS + 1))
                out.insert(0, "ledger_id", row.ledger_id)
                yield out

    start = F.add_months(F.trunc(date_literal(as_of), "month"), F.col("month") + 1)
    simulated = rows.repartition("ledger_id").mapInPandas(simulate, OUTLOOK_SCHEMA)
    return simulated.select("ledger_id", F.when(F.col("month") < MONTHS, start).alias("period"), *simulated.columns[2:])
