"""Robust seasonal-trend decomposition (STL) of each ledger's log daily habitual spend.

STL is a sequence of local regressions over one ordered series, so each
ledger's dense daily series (bounded by its calendar span) is decomposed in a
grouped pandas function. The kernel follows Cleveland, Cleveland, McRae and
Terpenning (1990): cycle-subseries LOESS, a low-pass filter of moving
averages and LOESS, trend LOESS, and bisquare robustness weights at six
times the median absolute residual. With period 7 the spans are 7
(seasonal), 15 (trend) and 9 (low-pass), all of degree 1, with 2 inner and 15
outer iterations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config

# --- LOESS kernel -----------------------------------------------------------------------------


def _loess_at(x: np.ndarray, y: np.ndarray, rw: np.ndarray | None, xs: float, left: int, right: int,
              span: int, n: int, degree: int) -> float | None:
    """Local weighted regression at ``xs`` using points left..right (inclusive, 0-based)."""
    xw = x[left:right + 1]
    h = max(xs - x[left], x[right] - xs)
    if span > n:
        h += (span - n) // 2
    r = np.abs(xw - xs)
    w = np.zeros_like(xw, dtype=float)
    if h > 0:
        inner = r <= 0.999 * h
        w[inner] = (1.0 - (r[inner] / h) ** 3) ** 3
        w[r <= 0.001 * h] = 1.0
    else:
        w[:] = 1.0
    if rw is not None:
        w = w * rw[left:right + 1]
    total = w.sum()
    if total <= 0:
        return None
    w = w / total
    if h > 0 and degree > 0:
        a = (w * xw).sum()
        c = (w * (xw - a) ** 2).sum()
        rng = x[-1] - x[0]
        if np.sqrt(c) > 0.001 * rng:
            b = (xs - a) / c
            w = w * (b * (xw - a) + 1.0)
    return float((w * y[left:right + 1]).sum())


def loess(y: np.ndarray, span: int, degree: int = 1, rw: np.ndarray | None = None) -> np.ndarray:
    """LOESS smooth of an equally spaced series at every point, all windows at once."""
    n = len(y)
    x = np.arange(1, n + 1, dtype=float)
    if span >= n:
        out = np.empty(n)
        for i in range(n):
            v = _loess_at(x, y, rw, x[i], 0, n - 1, span, n, degree)
            out[i] = y[i] if v is None else v
        return out
    half = (span + 1) // 2
    left = np.clip(np.arange(n) - half + 1, 0, n - span)
    idx = left[:, None] + np.arange(span)[None, :]
    xw, yw, xs = x[idx], y[idx], x[:, None]
    h = np.maximum(xs[:, 0] - x[left], x[left + span - 1] - xs[:, 0])[:, None]
    r = np.abs(xw - xs)
    w = np.where(r <= 0.999 * h, (1.0 - (r / h) ** 3) ** 3, 0.0)
    w = np.where(r <= 0.001 * h, 1.0, w)
    if rw is not None:
        w = w * rw[idx]
    total = w.sum(1, keepdims=True)
    ok = total[:, 0] > 0
    w = w / np.where(total > 0, total, 1.0)
    if degree > 0:
        a = (w * xw).sum(1, keepdims=True)
        c = (w * (xw - a) ** 2).sum(1, keepdims=True)
        linear = np.sqrt(c) > 0.001 * (x[-1] - x[0])
        b = (xs - a) / np.where(linear, c, 1.0)
        w = np.where(linear, w * (b * (xw - a) + 1.0), w)
    return np.where(ok, (w * yw).sum(1), y)


def _subseries_smooth(y: np.ndarray, period: int, span: int, rw: np.ndarray) -> np.ndarray:
    """Smooth each cycle-subseries and extend it one cycle at both ends (length n + 2 * period)."""
    n = len(y)
    out = np.zeros(n + 2 * period)
    for j in range(period):
        idx = np.arange(j, n, period)
        k = len(idx)
        ys, ws = y[idx], rw[idx]
        x = np.arange(1, k + 1, dtype=float)
        smooth = loess(ys, span, 1, ws)
        first = _loess_at(x, ys, ws, 0.0, 0, min(span, k) - 1, span, k, 1)
        last = _loess_at(x, ys, ws, k + 1.0, max(0, k - span), k - 1, span, k, 1)
        ext = np.concatenate([[smooth[0] if first is None else first], smooth,
                              [smooth[-1] if last is None else last]])
        out[j::period][: k + 2] = ext
    return out


def _moving_average(y: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], y]))
    return (c[length:] - c[:-length]) / length


def _robust_weights(resid: np.ndarray) -> np.ndarray:
    r = np.abs(resid)
    cmad = 6.0 * np.median(r)
    w = np.zeros_like(r)
    w[r <= 0.001 * cmad] = 1.0
    mid = (r > 0.001 * cmad) & (r <= 0.999 * cmad)
    if cmad > 0:
        w[mid] = (1.0 - (r[mid] / cmad) ** 2) ** 2
    return w


def stl(y: np.ndarray, period: int = 7, robust: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompose y into (trend, seasonal, residual)."""
    n = len(y)
    seasonal_span = 7
    trend_span = int(np.ceil(1.5 * period / (1.0 - 1.5 / seasonal_span)))
    trend_span += 1 - trend_span % 2
    low_span = period + 1 + (1 - (period + 1) % 2)
    inner, outer = (2, 15) if robust else (5, 0)
    trend = np.zeros(n)
    seasonal = np.zeros(n)
    rw = np.ones(n)
    for it in range(outer + 1):
        for _ in range(inner):
            cycle = _subseries_smooth(y - trend, period, seasonal_span, rw)
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = loess(low, low_span, 1)
            seasonal = cycle[period:n + period] - low
            trend = loess(y - seasonal, trend_span, 1, rw)
        if it < outer:
            rw = _robust_weights(y - seasonal - trend)
    return trend, seasonal, y - seasonal - trend


# --- Spark operators --------------------------------------------------------------------------

COMPONENT_SCHEMA = "ledger_id long, day date, trend double, seasonal double, resid double, status string"


def _decompose_group(cfg: Config):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["amount"].to_numpy(dtype=float)
        out = pd.DataFrame({"ledger_id": pdf["ledger_id"].to_numpy(), "day": pdf["day"].to_numpy()})
        if len(y) < 2 * cfg.stl_period:
            status = "insufficient_data"
        elif not np.all(np.isfinite(y) & (y > -1)):  # log1p needs daily totals above -1
            status = "failed"
        else:
            trend, seasonal, resid = stl(np.log1p(y), cfg.stl_period, robust=True)
            return out.assign(trend=trend, seasonal=seasonal, resid=resid, status="ok")
        return out.assign(trend=np.nan, seasonal=np.nan, resid=np.nan, status=status).astype(
            {"trend": float, "seasonal": float, "resid": float}
        )

    return run


def stl_decompose(daily: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Trend, weekly seasonal and residual components of log1p(daily habitual spend), per ledger."""
    return (
        daily.select("ledger_id", "day", F.col("amount").cast("double").alias("amount"))
        .groupBy("ledger_id")
        .applyInPandas(_decompose_group(cfg), COMPONENT_SCHEMA)
    )


def trend_params(components: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Trend level in money, its change over ``drift_offset`` days, and the weekday fold change.

    The fold change is exp(max - min) of the per-weekday *mean* seasonal
    component, so one noisy day cannot set it.
    """
    by_day = components.withColumn("weekday", F.weekday("day"))
    ok = by_day.filter(F.col("status") == "ok")
    ranked = ok.withColumn(
        "back", F.row_number().over(Window.partitionBy("ledger_id").orderBy(F.desc("day")))
    )
    per_ledger = ranked.groupBy("ledger_id").agg(
        F.max_by("trend", "day").alias("last_trend"),
        F.max(F.when(F.col("back") == cfg.drift_offset + 1, F.col("trend"))).alias("lagged_trend"),
        F.min_by("trend", "day").alias("first_trend"),
        F.count(F.lit(1)).alias("days"),
    )
    weekday = ok.groupBy("ledger_id", "weekday").agg(F.avg("seasonal").alias("s")).groupBy("ledger_id").agg(
        F.exp(F.max("s") - F.min("s")).alias("weekday_fold")
    )
    level = F.expm1("last_trend")
    before = F.when(F.col("days") >= cfg.drift_offset + 1, F.expm1("lagged_trend")).otherwise(F.expm1("first_trend"))
    status = components.groupBy("ledger_id").agg(F.first("status").alias("status"))
    return status.join(per_ledger.join(weekday, "ledger_id"), "ledger_id", "left").select(
        "ledger_id",
        level.alias("level"),
        (level - before).alias("drift"),
        "weekday_fold",
        "status",
    )


def actual_vs_trend(daily: DataFrame, components: DataFrame) -> DataFrame:
    """Daily habitual spend beside its decomposed trend in money units, for the report chart."""
    return daily.join(components, ["ledger_id", "day"]).select(
        "ledger_id", "day", F.col("amount").cast("double").alias("actual"), F.expm1("trend").alias("trend"), "status"
    )
