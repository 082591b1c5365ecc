"""Model kernels checked against numpy brute force and planted, made-up data."""

import datetime as dt

import numpy as np
import pytest
from helpers import EXPENSE_LABEL, frames, raw_rows
from pyspark.sql import functions as F

from spendlens.config import FEATURE_COLUMNS
from spendlens.functions.stats import pearson_p_value
from spendlens.operators import backtest, patterns, tail, trend


def test_ridge_solve_small_case():
    import pandas as pd

    w = backtest.solve_ridge(pd.Series([[4.0]]), pd.Series([[20.0]]), pd.Series([1.0]))
    assert w[0][0] == pytest.approx(4.0)


def test_ridge_matches_numpy_normal_equations(spark):
    rng = np.random.default_rng(7)
    rows = []
    for fold in range(2):
        for pos in range(120):
            x = rng.normal(size=len(FEATURE_COLUMNS)) * np.arange(1, 10)
            y = float(x @ np.linspace(-2, 2, 9) + rng.normal() + 50)
            rows.append((1, fold, dt.date(2024, 1, 1) + dt.timedelta(days=pos), pos, pos < 90, y, *map(float, x)))
    schema = "ledger_id long, fold int, day date, pos int, is_train boolean, y double, " + ", ".join(
        f"{c} double" for c in FEATURE_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    preds, coefs = backtest.ridge_forecast(df)
    got = {r.fold: (r.intercept, np.array(r.coef)) for r in coefs.collect()}
    for fold in range(2):
        train = np.array([r[6:] for r in rows if r[1] == fold and r[4]])
        y = np.array([r[5] for r in rows if r[1] == fold and r[4]])
        sd = train.std(0)
        z = (train - train.mean(0)) / np.where(sd == 0, 1, sd)
        w = np.linalg.solve(z.T @ z + np.eye(9), z.T @ (y - y.mean()))
        assert got[fold][0] == pytest.approx(y.mean())
        assert np.allclose(got[fold][1], w, rtol=1e-8, atol=1e-8)
    assert preds.filter(F.col("predicted") < 0).count() == 0
    assert preds.count() == 60


@pytest.mark.parametrize("r,n,p", [(0.5, 30, 0.004900), (0.5, 31, 0.004181), (-0.3, 4, 0.7), (0.0, 12, 1.0)])
def test_pearson_p_value(spark, r, n, p):
    got = spark.createDataFrame([(r, n)], "r double, n long").select(pearson_p_value(F.col("r"), F.col("n"))).first()[0]
    assert got == pytest.approx(p, abs=5e-7)


def test_silhouette_uses_plain_euclidean_distance():
    x = np.array([[0.0], [1.0], [4.0], [5.0]])
    assert patterns.silhouette(x, np.ones(4), np.array([0, 0, 1, 1])) == pytest.approx(0.746032, abs=1e-6)


def test_silhouette_weights_equal_repeated_points():
    x = np.array([[0.0, 0.0], [0.0, 0.0], [0.0, 1.0], [5.0, 5.0], [6.0, 5.0]])
    labels = np.array([0, 0, 0, 1, 1])
    uniq, w, inverse = patterns.unique_points(x)
    ulabels = np.array([labels[list(inverse).index(i)] for i in range(len(uniq))])
    assert patterns.silhouette(uniq, w, ulabels) == pytest.approx(patterns.silhouette(x, np.ones(5), labels))


def test_kmeans_recovers_planted_clusters():
    rng = np.random.default_rng(3)
    centers = np.array([[0, 0, 0, 0, 0, 0], [8, 0, 8, 0, 8, 0], [0, 9, 0, 9, 0, 9]], dtype=float)
    truth = np.repeat([0, 1, 2], 50)
    x = centers[truth] + rng.normal(scale=0.3, size=(150, 6))
    scores = {}
    for k in (2, 3, 4, 5, 6):
        labels, _ = patterns.kmeans(x, np.ones(150), k, 42, 10)
        scores[k] = patterns.silhouette(x, np.ones(150), labels)
    assert max(scores, key=scores.get) == 3
    labels, cent = patterns.kmeans(x, np.ones(150), 3, 42, 10)
    assert len({(t, l) for t, l in zip(truth, labels)}) == 3
    d = ((x[:, None, :] - cent[None, :, :]) ** 2).sum(-1)
    assert np.array_equal(d.argmin(1), labels)


def test_silhouettes_of_several_labelings_equal_single_ones():
    rng = np.random.default_rng(5)
    x, w = rng.normal(size=(600, 3)), rng.integers(1, 4, 600).astype(float)
    labelings = [rng.integers(0, k, 600) for k in (2, 4)] + [np.zeros(600, int)]
    got = patterns.silhouettes(x, w, labelings)
    assert np.isnan(got[2])
    whole = np.repeat(np.arange(600), w.astype(int))  # every point as often as it weighs
    d = np.sqrt(((x[whole][:, None] - x[whole][None]) ** 2).sum(-1))
    for score, labels in zip(got, labelings[:2]):
        own = labels[whole]
        sums = np.stack([d[:, own == c].sum(1) for c in np.unique(own)], axis=1)
        size, rows = np.bincount(own), np.arange(len(own))
        a = sums[rows, own] / (size[own] - 1)
        other = sums / size
        other[rows, own] = np.inf
        b = other.min(1)
        assert score == pytest.approx(((b - a) / np.maximum(a, b)).mean(), abs=1e-9)


def test_days_are_clustered_once_for_all_that_reads_the_patterns(spark):
    start = dt.date(2024, 1, 1)
    rows = [(1, 2 * i + j, str(start + dt.timedelta(days=i)).replace("-", "/"), EXPENSE_LABEL, category, str(amount))
            for i in range(40) for j, (category, amount) in enumerate([("餐費", 100 + 50 * (i % 3)), ("飲料", 20 + i % 5)])]
    made = frames(spark, raw_rows(spark, rows))
    assert made.cluster_profile.count() >= 2
    assert "InPandas" not in made.cluster_profile._jdf.queryExecution().toString()


@pytest.mark.parametrize("shape", [-0.2, 0.3, 1.2])
def test_tail_fit_recovers_planted_shape(spark, shape):
    rng = np.random.default_rng(11)
    sigma = 100.0
    u = rng.uniform(size=5000)
    e = sigma * ((1 - u) ** (-shape) - 1) / shape
    df = spark.createDataFrame([(1, float(v), 1) for v in e], "ledger_id long, e double, w long")
    got = tail.gpd_fit(df).collect()[0]
    assert got.shape == pytest.approx(shape, abs=0.1)


def test_tail_fit_reaches_the_likelihood_maximum(spark):
    rng = np.random.default_rng(5)
    e = rng.pareto(3.0, 400) * 250 + 1
    df = spark.createDataFrame([(7, float(v), 1) for v in e], "ledger_id long, e double, w long")
    got = tail.gpd_fit(df).collect()[0]
    best = -np.inf
    for th in np.concatenate([-np.geomspace(1e-9, 1, 3000)[::-1] / e.max(), np.geomspace(1e-9, 1e6, 6000) / e.max()]):
        xi = np.mean(np.log1p(th * e))
        s = xi / th
        if xi >= -1 and s > 0:
            best = max(best, -len(e) * (np.log(s) + xi + 1))
    assert got.loglik >= best - 1e-6 * abs(best)


def test_tail_fit_of_few_events_reaches_the_boundary(spark):
    ledgers = [[3.0, 5.0], [10.0, 11.0, 12.0], [7.0, 7.0], [1.0, 1.0, 2.0, 9.0, 40.0]]
    df = spark.createDataFrame([(i, e, 1) for i, events in enumerate(ledgers) for e in events], "ledger_id long, e double, w long")
    got = {r.ledger_id: r for r in tail.gpd_fit(df).collect()}
    for i, events in enumerate(ledgers):
        e = np.array(events)
        best = -len(e) * np.log(e.max())
        for th in np.concatenate([-np.geomspace(1e-6, 1 - 1e-9, 4000) / e.max(), np.geomspace(1e-6, 1e6, 4000) / e.max()]):
            xi = np.mean(np.log1p(th * e))
            if xi >= -1 and xi / th > 0:
                best = max(best, -len(e) * (np.log(xi / th) + xi + 1))
        assert got[i].loglik >= best - 1e-6 * abs(best) and got[i].shape >= -1


def test_days_with_more_refunds_than_spending(spark):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    rows = [(ledger, day(i), low if i == 9 else 50.0) for ledger, low in ((1, -0.5), (2, -20.0)) for i in range(40)]
    got = trend.stl_decompose(spark.createDataFrame(rows, "ledger_id long, day date, amount double")).collect()
    assert {(r.ledger_id, r.status) for r in got} == {(1, "ok"), (2, "failed")}
    assert all(abs(r.trend + r.seasonal + r.resid - np.log1p(-0.5)) < 1e-9 for r in got if r.ledger_id == 1 and r.day == day(9))


def test_stl_recovers_trend_weekly_pattern_and_spike():
    rng = np.random.default_rng(1)
    t = np.arange(210)
    weekend = (t % 7) >= 5
    y = 5 + 0.002 * t + np.log(2) * weekend + rng.normal(0, 0.05, 210)
    y[100] += 3
    tr, se, re = trend.stl(y, 7)
    assert np.allclose(tr + se + re, y)
    assert se[weekend].mean() - se[~weekend].mean() == pytest.approx(np.log(2), abs=0.05)
    assert np.polyfit(t[20:190], tr[20:190], 1)[0] == pytest.approx(0.002, abs=5e-4)
    assert re[100] > 2.5


def test_trend_params_fold_change_and_drift(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(210)]
    amounts = [float(np.expm1(5 + 0.002 * i + np.log(2) * (d.weekday() >= 5))) for i, d in enumerate(days)]
    series = spark.createDataFrame([(1, d, a) for d, a in zip(days, amounts)], "ledger_id long, day date, amount double")
    got = trend.trend_params(trend.stl_decompose(series)).collect()[0]
    assert got.status == "ok"
    assert got.weekday_fold == pytest.approx(2.0, rel=0.1)
    assert got.drift > 0


def test_vectorised_p_value_equals_the_spark_series(spark):
    from spendlens.functions.stats import pearson_p_value_series

    rows = [(0.5, 30), (0.5, 31), (-0.3, 4), (0.99, 3), (0.02, 2921), (0.07, 500), (None, 40), (0.1, 2)]
    df = spark.createDataFrame(rows, "r double, n long")
    got = df.select(pearson_p_value(F.col("r"), F.col("n")).alias("a"),
                    pearson_p_value_series(F.col("r"), F.col("n")).alias("b")).collect()
    for a, b in got:
        assert (a is None and b is None) or a == pytest.approx(b, abs=1e-12)
