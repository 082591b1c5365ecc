"""Split, daily series, features and folds on small made-up ledgers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import EXPENSE_LABEL, expenses, frames, raw_rows
from spendlens.operators import backtest, daily, split


def test_threshold_interpolates_like_numpy(spark):
    f = frames(spark, expenses(spark, list(range(10, 201, 10))))
    row = split.split_counts(f.classified).collect()[0]
    assert row.threshold == pytest.approx(190.5)
    assert (row.large, row.habitual) == (1, 19)
    f = frames(spark, expenses(spark, list(range(1, 22))))
    row = split.split_counts(f.classified).collect()[0]
    assert row.threshold == pytest.approx(20.0) and row.large == 1


def test_undated_and_zero_rows_count_toward_the_threshold(spark):
    raw = raw_rows(spark, [(1, i + 2, "2024/1/1" if i < 5 else "bad", EXPENSE_LABEL, "餐費", str(a))
                           for i, a in enumerate([1, 2, 3, 4, 5, "abc", 100])])
    row = split.split_counts(frames(spark, raw).classified).collect()[0]
    # amounts 1..5, 0 (unreadable) and 100: seven rows, P95 between 5 and 100
    assert row.threshold == pytest.approx(5 + 0.7 * 95)
    assert row.large + row.habitual == 7


def test_daily_totals_zero_fill(spark):
    raw = raw_rows(spark, [
        (1, 2, "2024/1/1", EXPENSE_LABEL, "餐費", "100"),
        (1, 3, "2024/1/1 12:00", EXPENSE_LABEL, "餐費", "50"),
        (1, 4, "2024/1/3", EXPENSE_LABEL, "餐費", "30"),
        (1, 5, "2024/1/4", EXPENSE_LABEL, "餐費", "60"),
    ] + [(1, 10 + i, "bad", EXPENSE_LABEL, "餐費", "1000") for i in range(30)])
    got = frames(spark, raw).daily.orderBy("day").collect()
    assert [float(r.amount) for r in got] == [150, 0, 30, 60]
    assert [r.entries for r in got] == [2, 0, 1, 1]


def test_lags_and_trailing_means(spark):
    f = frames(spark, expenses(spark, [150, 0, 30, 60] + [500] * 30))
    got = daily.lag_features(f.daily).orderBy("day").limit(4).collect()
    assert [r.lag_1 for r in got] == [0, 150, 0, 30]
    assert [r.mean_3 for r in got] == [0, 150, 75, 60]


def test_low_spend_baseline_flags_and_streak(spark):
    raw = expenses(spark, [100, 100, 100, 100, 10, 5, 200, 100])
    f = daily.daily_totals(split.classify(split.spend_cube(frames(spark, raw).typed),
                                          spark.createDataFrame([(1, 1e9)], "ledger_id long, threshold double")))
    got = daily.low_spend_flags(f).orderBy("day").collect()
    assert [r.baseline for r in got] == [None, None, None, None, 100, 100, 32.5, 55]
    assert [r.low_streak for r in got] == [0, 0, 0, 0, 0, 1, 2, 0]


def test_days_to_payday_has_no_clamp(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 5),), (dt.date(2024, 2, 6),), (dt.date(2023, 2, 6),),
                                (dt.date(2024, 1, 31),)], "day date")
    got = [r[0] for r in df.select(daily.days_to_payday(F.col("day"), 5)).collect()]
    assert got == [0, 28, 27, 5]


def test_features_never_look_ahead(spark):
    """Changing day t changes no predictor of days up to and including t."""
    base = [float(50 + (i * 37) % 200) for i in range(60)]
    changed = list(base)
    changed[40] = 5000.0
    cols = ["lag_1", "lag_7", "mean_3", "mean_7", "baseline", "is_low", "low_streak"]

    def table(values):
        series = spark.createDataFrame(
            [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
            "ledger_id long, day date, amount double",
        ).withColumn("amount", F.col("amount").cast("decimal(28,2)"))
        return {r.day: tuple(r[c] for c in cols) for r in daily.feature_table(series).collect()}

    a, b = table(base), table(changed)
    cut = dt.date(2024, 1, 1) + dt.timedelta(days=40)
    assert all(a[d] == b[d] for d in a if d <= cut)
    assert any(a[d] != b[d] for d in a if d > cut)


@pytest.mark.parametrize("days,folds", [(123, 0), (124, 1), (153, 1), (154, 2)])
def test_fold_counts(spark, days, folds):
    f = frames(spark, expenses(spark, [10.0] * days))
    assert backtest.walk_forward_folds(f.model_frame).count() == folds


def test_ewma_closed_form(spark):
    rows = spark.createDataFrame(
        [(1, 0, i, i < 3, float(v)) for i, v in enumerate([100, 0, 40, 7])],
        "ledger_id long, fold int, pos int, is_train boolean, y double",
    )
    from spendlens.config import Config

    got = backtest.ewma_forecast(rows, Config(train_days=3)).collect()[0]
    assert got.forecast == pytest.approx(66.25)
    assert got.mae == pytest.approx(59.25)


def test_forecasts_read_the_rows_of_a_fold_once(spark):
    rows = spark.createDataFrame(
        [(1, 0, dt.date(2024, 1, 1 + i), i, i < 3, float(v), 5.1, float(i)) for i, v in enumerate([100, 0, 40, 7])],
        "ledger_id long, fold int, day date, pos int, is_train boolean, y double, same double, rising double",
    )
    preds, coefs = backtest.ridge_forecast(rows, columns=("same", "rising"))
    for found in (backtest.ewma_forecast(rows), backtest.median_forecast(rows), preds, coefs):
        assert "Window" not in found._jdf.queryExecution().toString()
    assert coefs.first().coef[0] == 0  # a constant predictor explains nothing
    assert [r.day for r in preds.collect()] == [dt.date(2024, 1, 4)]


def test_approximate_threshold_rank_error_is_within_one_percent(spark, sf001):
    from spendlens import jobs
    from spendlens.plans.frames import LedgerFrames

    approx = {r.ledger_id: r for r in jobs.large_threshold_approx(spark, sf001).collect()}
    disc = LedgerFrames(spark, sf001).typed.filter("discretionary").select("ledger_id", "amount").collect()
    for ledger, row in approx.items():
        amounts = [float(r.amount) for r in disc if r.ledger_id == ledger]
        n = len(amounts)
        below = sum(a < row.threshold for a in amounts)
        at_or_below = sum(a <= row.threshold for a in amounts)
        assert below <= -(-(0.96 * n) // 1)
        assert at_or_below >= (0.94 * n) // 1
        assert row.large + row.habitual == n and row.habitual == at_or_below


def test_adding_a_ledger_changes_no_other_ledger(spark):
    from spendlens.operators import split as split_ops

    one = [(1, i + 2, f"2024/1/{1 + i % 28}", EXPENSE_LABEL, "餐費", str(10 + (i * 37) % 90)) for i in range(60)]
    other = [(2, i + 2, f"2024/2/{1 + i % 28}", EXPENSE_LABEL, "飲料", str(5000 + i)) for i in range(60)]

    def results(rows):
        f = frames(spark, raw_rows(spark, rows))
        keep = F.col("ledger_id") == 1
        return (
            sorted(map(tuple, split_ops.split_counts(f.classified).filter(keep).collect())),
            sorted(map(tuple, f.features.filter(keep).collect())),
        )

    assert results(one) == results(one + other)
