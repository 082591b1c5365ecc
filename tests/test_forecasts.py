"""Forecasts, replays and projections against plain loops over small made-up ledgers."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import EXPENSE_LABEL, INCOME_LABEL, expenses, frames, raw_rows
from spendlens.config import DEFAULT
from spendlens.operators import backtest, forecast, replay, split, tail
from spendlens.operators.ledger import clean_ledger, double_entries
from spendlens.operators.monthly import month_end_projection


def series(rng, n, start=dt.date(2023, 1, 1)):
    days = [start + dt.timedelta(days=i) for i in range(n)]
    return days, [0.0 if rng.random() < 0.3 else round(float(rng.gamma(2, 60) * (1 + (d.weekday() > 4))), 2) for d in days]


def day_predictors(days, y, t):
    """The nine predictors of day t and whether it is low, from the days before it."""
    def low(i):
        same = y[i - 7::-7][:12] if i >= 7 else []
        past = same if len(same) >= 4 else y[:i]
        return len(past) >= 4 and y[i] < np.quantile(past, 0.25)

    streak = 0
    while t - 1 - streak >= 0 and low(t - 1 - streak):
        streak += 1
    d = days[t]
    length = ((d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)).day
    return [d.weekday(), d.weekday() > 4, y[t - 1], y[t - 7], np.mean(y[t - 3:t]), np.mean(y[t - 7:t]), length - d.day,
            5 - d.day if d.day <= 5 else length - d.day + 5, streak]


def test_forecast_equals_a_loop_over_days(spark):
    rng = np.random.default_rng(4)
    data = {ledger: series(rng, n) for ledger, n in ((1, 200), (2, 180), (3, 170), (4, 260), (5, 160))}
    daily = spark.createDataFrame([(k, d, a) for k, (days, y) in data.items() for d, a in zip(days, y)], "ledger_id long, day date, amount double")
    winner = {1: "EWMA", 2: "Median", 3: "Ridge", 4: "Ridge", 5: None}
    f = frames(spark, None)
    f.__dict__["daily"] = daily
    got = forecast.spend_forecast(f.features, f.model_frame, spark.createDataFrame([*winner.items()], "ledger_id long, winner string"))
    found = {(r.ledger_id, r.day): (r.model, r.predicted) for r in got.collect()}
    assert len(found) == 4 * 30
    for ledger, (days, y) in data.items():
        if winner[ledger] is None:
            continue
        train = y[-90:]
        if winner[ledger] == "EWMA":
            s = train[0]
            for v in train[1:]:
                s = 0.25 * v + 0.75 * s
            want = [s] * 30
        elif winner[ledger] == "Median":
            want = [np.median(train)] * 30
        else:
            x = np.array([day_predictors(days, y, t) for t in range(len(y) - 90, len(y))], float)
            sd = np.where(x.std(0) == 0, 1, x.std(0))
            z = (x - x.mean(0)) / sd
            w = np.linalg.solve(z.T @ z + np.eye(9), z.T @ (np.array(train) - np.mean(train)))
            for _ in range(30):
                days.append(days[-1] + dt.timedelta(days=1))
                now = np.array(day_predictors(days, y, len(y)), float)
                y.append(max(0.0, float(np.mean(train) + ((now - x.mean(0)) / sd) @ w)))
            want = y[-30:]
            days = days[:-30]
        for k, value in enumerate(want):
            model, predicted = found[ledger, days[-1] + dt.timedelta(days=k + 1)]
            assert model == winner[ledger] and predicted == pytest.approx(value, abs=1e-6)


def test_young_ledgers_follow_the_week_of_established_ones(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(1, monday + dt.timedelta(days=i), 10.0 * (1 + (i % 7 > 4))) for i in range(140)]
    rows += [(2, monday + dt.timedelta(days=i), 100.0) for i in range(5)] + [(2, monday + dt.timedelta(days=i), 200.0) for i in (5, 6)]
    daily = spark.createDataFrame(rows, "ledger_id long, day date, amount double")
    winners = spark.createDataFrame([(1, "Ridge"), (2, None)], "ledger_id long, winner string")
    got = {r.day: r.predicted for r in forecast.cold_start_forecast(daily, winners).collect()}
    assert len(got) == 30 and min(got) == dt.date(2024, 1, 8)
    assert got[dt.date(2024, 1, 14)] == pytest.approx(200) and got[dt.date(2024, 1, 8)] == pytest.approx(100)
    alone = forecast.cold_start_forecast(daily.filter("ledger_id = 2"), winners).collect()
    assert {round(r.predicted, 6) for r in alone} == {round(900 / 7, 6)}


def test_weekday_buckets_win_where_a_single_weekday_differs(spark):
    rng = np.random.default_rng(2)
    start = dt.date(2023, 1, 2)
    rows = []
    for i in range(300):
        day = start + dt.timedelta(days=i)
        rows.append((1, day, 100 + 900 * (day.weekday() == 2) + float(rng.normal(0, 5))))
        rows.append((2, day, 100 + float(rng.normal(0, 20))))
    f = frames(spark, None)
    f.__dict__["daily"] = spark.createDataFrame(rows, "ledger_id long, day date, amount double")
    got = {r.ledger_id: r for r in backtest.weekday_bucket_trial(f.fold_rows, f.ridge[0]).collect()}
    assert got[1].better == "buckets" and got[1].mae_buckets < got[1].mae_weekend
    by_fold = {(r.ledger_id, r.fold): r.fold_mae for r in f.ridge[0].collect()}
    for ledger, r in got.items():
        errors = [e for (k, _), e in by_fold.items() if k == ledger]
        assert r.folds == len(errors) and r.mae_weekend == pytest.approx(np.mean(errors), abs=0.051)


def test_threshold_equals_percentile(spark):
    rng = np.random.default_rng(8)
    amounts = {1: rng.integers(1, 30, 500) * 10.0, 2: np.round(rng.pareto(1.5, 999) * 100, 2), 3: [5.0], 4: [-3.0, -3.5, 0.0, 7.0],
               5: [50.0] * 30, 6: range(1, 22), 7: range(10, 201, 10), 8: [0.01, 1e11]}
    rows = [(k, float(a), int(n)) for k, values in amounts.items() for a, n in zip(*np.unique(list(values), return_counts=True))]
    cube = spark.createDataFrame(rows, "ledger_id long, amount double, n long").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {r.ledger_id: r.threshold for r in split.large_threshold(cube).collect()}
    assert got == {k: pytest.approx(np.quantile(list(v), 0.95), rel=1e-12) for k, v in amounts.items()}


def test_replayed_thresholds_equal_a_run_per_month(spark):
    rng = np.random.default_rng(6)
    rows = []
    for ledger in (1, 2, 3):
        for i in range(150):
            loaded = dt.datetime(2023, 1, 31) + dt.timedelta(hours=int(rng.integers(0, 24 * 300)) if ledger < 3 else 24 * 200 * (i % 2))
            date = None if i % 11 == 0 else (loaded - dt.timedelta(days=int(rng.integers(0, 90)))).strftime("%Y/%m/%d")
            kind = INCOME_LABEL if ledger == 2 and loaded < dt.datetime(2023, 4, 1) else EXPENSE_LABEL
            rows.append((ledger, i, date, kind, "股票" if i % 13 == 0 else "餐費", str(round(float(rng.pareto(2) * 300), 2)), loaded))
    typed = clean_ledger(raw_rows(spark, rows), extra=("loaded_at",)).cache()
    got = {(r.ledger_id, r.run_date): r for r in replay.calibration_backfill(replay.loaded_amounts(typed)).collect()}
    table, expected = typed.toPandas(), 0
    for ledger, part in table.groupby("ledger_id"):
        smoothed = None
        for month in range(2, 16):
            run = dt.date(2023 + (month - 1) // 12, (month - 1) % 12 + 1, 1)
            before = part[part.loaded_at < np.datetime64(run)]
            seen = before[before.discretionary]
            done = part.loaded_at.max() < np.datetime64(run) and part.loaded_at.max() < np.datetime64(run) - np.timedelta64(31, "D")
            if done or seen.empty:
                continue
            a = sorted(seen.amount)
            place = Decimal("0.95") * (len(a) - 1)
            i = int(place)
            exact = a[i] + (a[min(i + 1, len(a) - 1)] - a[i]) * (place - i)
            tenth = lambda v: v.quantize(Decimal("0.1"), ROUND_HALF_EVEN)
            smoothed = tenth(exact if smoothed is None else Decimal("0.3") * exact + Decimal("0.7") * smoothed)
            r = got[ledger, run]
            large = sum(v > exact for v in a)
            days = (seen.ts.max() - seen.ts.min()).days if seen.ts.notna().any() else 0
            assert (r.threshold, r.smoothed, r.large) == (pytest.approx(float(exact)), float(smoothed), large)
            assert r.rate == pytest.approx(large / max(days / 30, 1))
            expected += 1
    assert len(got) == expected > 20


def test_smoothing_of_replayed_thresholds(spark):
    rows = [(1, i, "2024/1/5", EXPENSE_LABEL, "餐費", str(a), dt.datetime(2024, m, 5)) for i, (a, m) in enumerate([(100, 1), *[(200, 2)] * 40])]
    rows.append((1, 99, None, INCOME_LABEL, "", "1", dt.datetime(2024, 3, 31)))
    counts = replay.loaded_amounts(clean_ledger(raw_rows(spark, rows), extra=("loaded_at",)))
    got = replay.calibration_backfill(counts).orderBy("run_date").collect()
    assert [(r.run_date.month, r.threshold, r.smoothed) for r in got] == [(2, 100, 100), (3, 200, 130), (4, 200, 151)]


@pytest.mark.parametrize("amounts,shape,size,status", [
    ([50] * 30, 0.0, 0.0, "insufficient_data"),
    ([*[10] * 19, 210], None, 210.0, "insufficient_data"),
])
def test_tail_of_ledgers_with_few_events(spark, amounts, shape, size, status):
    got = tail.tail_fit(frames(spark, expenses(spark, amounts)).classified).first()
    assert (got.shape, got.scale, got.expected_size, got.status) == (shape, None, pytest.approx(size), status)


def test_month_end_projection(spark):
    rows = [(1, 2, "2024/2/1", EXPENSE_LABEL, "股票", "2000"), (1, 3, "2024/2/19 23:59", EXPENSE_LABEL, "餐費", "4000"),
            (1, 4, "2024/2/20", EXPENSE_LABEL, "餐費", "9"), (1, 5, None, EXPENSE_LABEL, "餐費", "9"), (2, 2, "2020/1/1", INCOME_LABEL, "", "1")]
    typed = frames(spark, raw_rows(spark, rows)).typed
    params = spark.createDataFrame([(1, "基礎消費水位(STL)", 300.0)], "ledger_id long, name string, number double")
    run = lambda day: {r.ledger_id: (r.spent, r.days_left, r.projected)
                       for r in month_end_projection(typed, typed.select("ledger_id").distinct(), params, day).collect()}
    assert run(dt.date(2024, 2, 19)) == {1: (Decimal(6000), 10, 9000.0), 2: (Decimal(0), 10, None)}
    assert run(dt.date(2024, 2, 29)) == {1: (Decimal(6009), 0, 6009.0), 2: (Decimal(0), 0, 0.0)}


def test_double_entries(spark):
    rows = [(1, 2, "2024/2/1", EXPENSE_LABEL, "餐費", "20"), (1, 2, "2024/2/1", EXPENSE_LABEL, " 餐費", "20.00"),
            (1, 7, "2024/2/1", EXPENSE_LABEL, "餐費", "NT$20"), (1, 8, "2024/2/1", EXPENSE_LABEL, "餐費", "21"),
            (1, 9, "bad", EXPENSE_LABEL, "餐費", "20"), (1, 10, "bad", EXPENSE_LABEL, "餐費", "20"), (2, 3, "2024/2/1", EXPENSE_LABEL, "餐費", "20"),
            (1, 11, "2024/2/2", EXPENSE_LABEL, "餐費", "5"), (1, 11, "2024/2/2", EXPENSE_LABEL, "餐費", "5")]
    got = double_entries(clean_ledger(raw_rows(spark, rows), DEFAULT, extra=("item", "loaded_at"))).collect()
    assert [(r.ledger_id, r.entries, r.first_row_no, r.overcount, r.item) for r in got] == [(1, 2, 2, Decimal(20), None)]
