"""Correlations checked against numpy on a made-up ledger."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import EXPENSE_LABEL, frames, raw_rows
from spendlens.operators import association, patterns


def _ledger(spark, seed=4, days=60):
    """Made-up spending: b copies a two days later, c is constant on its days, d is sparse; 0-amount rows occur."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 3, days) * rng.integers(20, 90, days)
    series = {"a": a, "b": np.roll(a, 2) + rng.integers(0, 5, days) * (rng.uniform(size=days) < 0.5),
              "c": np.full(days, 30), "d": (rng.uniform(size=days) < 0.3) * 40}
    rows, n = [], 2
    start = dt.date(2024, 1, 1)
    for cat, vals in series.items():
        for i, v in enumerate(vals):
            if v or cat == "a":
                rows.append((1, n, (start + dt.timedelta(days=i)).strftime("%Y/%m/%d"), EXPENSE_LABEL, cat, str(int(v))))
                n += 1
    # Undated large rows lift the threshold above every dated amount; their category has no dated cell.
    rows += [(1, n + i, "bad", EXPENSE_LABEL, "z", "100000") for i in range(40)]
    series["z"] = np.zeros(days, dtype=int)
    return raw_rows(spark, rows), series, days


def _dense_r(x, y):
    if x.min() == x.max() or y.min() == y.max():
        return None
    return float(np.corrcoef(x, y)[0, 1])


def test_lagged_correlation_matches_brute_force(spark):
    raw, series, days = _ledger(spark)
    f = frames(spark, raw)
    got = {(r.cat_a, r.cat_b, r.lag): r for r in association.lagged_corr(f.cells, f.frequent).collect()}
    cats = sorted({key[0] for key in got})
    assert {"a", "b", "c", "z"} <= set(cats)
    for a in cats:
        for b in cats:
            if a == b:
                continue
            for lag in (1, 2, 3):
                want = _dense_r(series[a][: days - lag].astype(float), series[b][lag:].astype(float))
                row = got[(a, b, lag)]
                assert row.n == days - lag
                if want is None:
                    assert row.r is None and row.p is None and row.significant is False
                else:
                    assert row.r == pytest.approx(want, abs=1e-9)
    top = max((r for r in got.values() if r.r is not None), key=lambda r: abs(r.r))
    assert (top.cat_a, top.cat_b, top.lag) == ("a", "b", 2) and top.significant


def test_same_day_correlation_matches_brute_force(spark):
    raw, series, days = _ledger(spark, seed=9)
    f = frames(spark, raw)
    got = {(r.cat_a, r.cat_b): r.r for r in association.category_corr(f.cells, f.frequent).collect()}
    for (a, b), r in got.items():
        want = _dense_r(series[a].astype(float), series[b].astype(float))
        assert (r is None and want is None) or r == pytest.approx(want, abs=1e-9)


def test_p_values_are_computed_for_the_ranked_pairs_only(spark):
    lagged = spark.createDataFrame([(1, "a", c, 1, 60, r) for c, r in zip("bcdef", (0.1, -0.6, None, 0.3, 0.05))],
                                   "ledger_id long, cat_a string, cat_b string, lag int, n long, r double")
    top = association.top_lagged_pairs(lagged, 2)
    assert [(t.cat_b, t.significant) for t in top.orderBy("rank").collect()] == [("c", True), ("e", True)]
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("Window")  # what runs first stands last


def test_scaler_and_profile_of_non_zero_cells_equal_those_of_the_full_matrix(spark):
    rows = [(1, i, f"2024/{1 + i % 3}/{1 + i % 27}", EXPENSE_LABEL, ("餐費", "飲料")[i % 5 == 0], str(20 + i * 37 % 90)) for i in range(140)]
    f = frames(spark, raw_rows(spark, rows))
    scaler = {r.category: (r.mean, r.scale) for r in association.category_scaler(f.cells, f.frequent).collect()}
    for r in f.standardized.select("category", "mean", "scale").distinct().collect():
        assert scaler[r.category] == pytest.approx((r.mean, r.scale))
    labels = f.matrix.select("ledger_id", "day", F.weekday("day").alias("cluster")).distinct()
    means = {(r.cluster, r.category): r.mean for r in labels.join(f.matrix, ["ledger_id", "day"]).groupBy("cluster", "category").agg(
        F.avg(F.col("amount").cast("double")).alias("mean")).collect()}
    profile = patterns.cluster_profile(labels, f.cells, f.frequent).collect()
    assert {(r.cluster, c): m for r in profile for c, m in r.category_means.items()} == pytest.approx(means)
    assert sum(r.days for r in profile) == labels.count()
