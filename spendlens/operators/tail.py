"""Generalised Pareto fit of large-event excesses, per ledger.

Grimshaw's reduction turns the two-parameter maximum-likelihood problem into a search over one
parameter, theta = shape / scale. For a fixed theta the best shape is the mean of log1p(theta * e)
over the excesses e, and the log-likelihood follows from it.

The search never sees single excesses. They are summed up in narrow ranges, and four power sums
per range give the sum of logarithms to about ten digits. A ledger thus becomes one row of bounded
size, however many events it has, and the whole search runs on that row.

theta lies above -1 / max(e). The search runs over s in (-1, 1), with theta = s / max(e) for
s <= 0 and s / (1 - s) / max(e) for s > 0. The shape is kept at or above -1, where the likelihood
is bounded; the boundary itself is a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.split import split_counts

GRID = 64
REFINE_GRID = 24
PASSES = 8
_EDGE = 1e-12
FIT_SCHEMA = "ledger_id long, mean double, shape double, scale double, loglik double"


def _power_sums(excess: DataFrame) -> DataFrame:
    """One row per ledger with power sums of its excesses by range.

    Ranges are about one percent wide. In the upper half they are ranges of the distance to the
    largest excess, because there the logarithm is steep for negative theta.
    """
    largest = excess.groupBy("ledger_id").agg(F.max("e").alias("emax"))
    upper = F.col("e") > F.col("emax") / 2
    b = F.when(upper, F.col("emax") - F.col("e")).otherwise(F.col("e"))
    based = excess.join(largest, "ledger_id").withColumns({"upper": upper, "b": b})
    sums = based.groupBy("ledger_id", "emax", "upper", F.when(F.col("b") > 0, F.floor(64 * F.log2("b"))).alias("range")).agg(
        F.array(*[F.sum(F.col("w") * F.pow("b", F.lit(k))) for k in range(5)]).alias("sums"))
    return sums.groupBy("ledger_id", "emax").agg(F.sort_array(F.collect_list(F.struct("upper", "sums"))).alias("ranges"))


def _fit(emax: float, upper: np.ndarray, sums: np.ndarray) -> tuple[float, float | None, float | None, float | None]:
    """Mean excess, and the (shape, scale, log-likelihood) with the greatest likelihood if there are two excesses."""
    n, total = sums[:, 0], sums[:, 0].sum()
    m, m2, m3, m4 = (sums[:, k] / n for k in range(1, 5))
    c2, c3, c4 = m2 - m**2, m3 - 3 * m * m2 + 2 * m**3, m4 - 4 * m * m3 + 6 * m**2 * m2 - 3 * m**4
    mean = float(np.where(upper, emax - m, m) @ n / total)
    if total < 2:
        return mean, None, None, None
    best = (-1.0, emax, -total * np.log(emax))  # shape -1: uniform up to the largest excess
    lo, hi, points = -1 + _EDGE, 1 - _EDGE, GRID
    for _ in range(PASSES + 1):
        s = np.linspace(lo, hi, points)
        scaled = np.where(s <= 0, s, s / (1 - s))
        theta = scaled / emax
        start = np.where(upper, 1 + scaled[:, None], 1.0)  # 1 + theta * e = start + slope * b
        slope = np.where(upper, -theta[:, None], theta[:, None])
        at = start + slope * m
        r = slope / at
        logs = (np.log(at) - r**2 * c2 / 2 + r**3 * c3 / 3 - r**4 * c4 / 4) @ n
        flat = np.abs(scaled) < 1e-9
        shape = np.where(flat, 0.0, logs / total)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(flat, mean, shape / theta)
            loglik = np.where((scale > 0) & (shape >= -1), -total * (np.log(scale) + shape + 1), -np.inf)
        i = int(np.nanargmax(loglik))
        if loglik[i] > best[2]:
            best = (float(shape[i]), float(scale[i]), float(loglik[i]))
        lo, hi, points = s[max(i - 1, 0)], s[min(i + 1, points - 1)], REFINE_GRID
    return mean, *best


def gpd_fit(excess: DataFrame) -> DataFrame:
    """Maximum-likelihood (shape, scale) per ledger from rows (ledger_id, e, w): w excesses of size e > 0.

    A single excess has a mean but no fit.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ledger, emax, ranges in zip(batch["ledger_id"], batch["emax"], batch["ranges"]):
                upper, sums = np.array([r["upper"] for r in ranges]), np.array([r["sums"] for r in ranges], float)
                rows.append((ledger, *_fit(emax, upper, sums)))
            yield pd.DataFrame(rows, columns=["ledger_id", "mean", "shape", "scale", "loglik"])

    return _power_sums(excess).mapInPandas(fit, FIT_SCHEMA)


def tail_fit(classified: DataFrame) -> DataFrame:
    """Per ledger: events, fitted shape and scale, and the expected size of a large event.

    ``classified`` is the spend cube with each ledger's threshold. Without events, shape and
    expected size are 0; a single event has no shape, and its own size is what is expected.
    """
    excess = classified.filter("is_large").select(
        "ledger_id", (F.col("amount").cast("double") - F.col("threshold")).alias("e"), F.col("n").alias("w"))
    joined = (
        split_counts(classified).select("ledger_id", "threshold", F.col("large").alias("events"))
        .join(gpd_fit(excess), "ledger_id", "left")
    )
    fitted = (F.col("events") >= 2) & F.col("shape").isNotNull()
    expected = (
        F.when(F.col("events") == 0, 0.0)
        .when(fitted & (F.col("shape") < 1), F.col("threshold") + F.col("scale") / (F.lit(1.0) - F.col("shape")))
        .otherwise(F.col("threshold") + F.col("mean"))
    )
    return joined.select(
        "ledger_id",
        F.col("events").cast("bigint").alias("events"),
        F.when(fitted, F.col("shape")).when(F.col("events") == 0, 0.0).alias("shape"),
        F.when(fitted, F.col("scale")).alias("scale"),
        expected.alias("expected_size"),
        F.when(fitted, "ok").otherwise("insufficient_data").alias("status"),
    )
