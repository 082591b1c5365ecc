"""Streaming jobs give the batch answer whatever the batch split, and resume after a stop without double counting."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import EXPENSE_LABEL, INCOME_LABEL, raw_rows
from spendlens.operators import goals, ledger, patterns
from spendlens.operators.daily import habitual_by_day
from spendlens.plans.frames import LedgerFrames
from spendlens.sources import sheets
from spendlens.streaming import jobs as stream_jobs
from spendlens.streaming.state import CurrentRows


def _arrivals(spark):
    """Made-up entries: repeats, a late row for an old day, an undated row and junk amounts."""
    rows = []
    for i in range(40):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 10)
        loaded = dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * i)
        rows.append((1 + i % 2, i + 2, day.strftime("%Y/%m/%d"), EXPENSE_LABEL, "餐費", str(10 + i), loaded))
    rows.append((1, 100, "2024/1/2", EXPENSE_LABEL, "飲料", "NT$55", dt.datetime(2024, 3, 1)))
    rows.append((1, 100, "2024/1/2", EXPENSE_LABEL, "飲料", "NT$55", dt.datetime(2024, 3, 1)))
    rows.append((2, 101, "bad", EXPENSE_LABEL, "飲料", "abc", dt.datetime(2024, 3, 2)))
    rows.append((2, 102, "2024/1/3", INCOME_LABEL, "薪資", "1,000", dt.datetime(2024, 3, 3)))
    return rows


def _land(spark, rows, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        if chunk:
            raw_rows(spark, chunk).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{p:03d}"))


def test_daily_spend_resumes_without_double_counting(spark, out_dir):
    rows = _arrivals(spark)
    landing, out, ckpt = (os.path.join(out_dir, x) for x in ("landing", "out", "ckpt"))
    half = len(rows) // 2
    _land(spark, rows[:half], landing + "/a", 3)
    stream_jobs.daily_spend_stream(spark, landing + "/*/*", out, ckpt, files_per_batch=1)
    _land(spark, rows[half:], landing + "/b", 4)
    got = stream_jobs.daily_spend_stream(spark, landing + "/*/*", out, ckpt, files_per_batch=1)
    expected = {}
    for r in ledger.clean_ledger(raw_rows(spark, rows), extra=("loaded_at",)).collect():
        if r.discretionary and r.ts is not None:
            key = (r.ledger_id, r.ts.date())
            amount, n, last = expected.get(key, (0, 0, None))
            expected[key] = (amount + r.amount, n + 1, max(last, r.loaded_at) if last else r.loaded_at)
    assert {(r.ledger_id, r.day): (r.amount, r.entries, r.last_loaded_at) for r in got.collect()} == expected


def test_stream_ingest_equals_batch_ingest(spark, out_dir):
    rows = _arrivals(spark)
    landing, out, ckpt = (os.path.join(out_dir, x) for x in ("landing", "out", "ckpt"))
    _land(spark, rows, landing, 5)
    got = stream_jobs.ledger_stream_ingest(spark, landing + "/*", out, ckpt, files_per_batch=2)
    again = stream_jobs.ledger_stream_ingest(spark, landing + "/*", out, ckpt, files_per_batch=2)
    batch = ledger.clean_ledger(raw_rows(spark, rows))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))


def test_small_files_are_read_in_one_batch(spark, out_dir):
    rows = _arrivals(spark)
    landing, out, ckpt = (os.path.join(out_dir, x) for x in ("landing", "out", "ckpt"))
    _land(spark, rows, landing, 6)
    assert stream_jobs.daily_spend_stream(spark, landing + "/*", out, ckpt).count() > 0
    assert os.listdir(f"{out}/daily_spend/changes") == ["batch_id=0"]


def test_following_results_run_the_aggregation_once(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, x) for x in ("landing", "out", "ckpt"))
    _land(spark, _arrivals(spark), landing, 1)
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        seen.add(1)
        return n

    totals = stream_jobs.raw_stream(spark, landing + "/*").groupBy("ledger_id").agg(F.count("*").alias("n"))
    state, results = (CurrentRows(spark, f"{out}/{x}", ["ledger_id"], "ledger_id bigint, n bigint") for x in ("state", "results"))

    def derive(rows, ledgers):  # reads its rows twice, as thresholds and what they split do
        return rows.join(rows.groupBy("ledger_id").agg(F.sum("n").alias("total")), "ledger_id").drop("total")

    changed = totals.select("ledger_id", counted("n").alias("n"))
    stream_jobs.run_stream(changed, stream_jobs._follow(state, results, derive), ckpt, "update")
    assert {r.ledger_id: r.n for r in results.current().collect()} == {1: 22, 2: 22}
    assert seen.value == 2


def test_current_rows_survive_replays_and_compaction(spark, out_dir):
    rows = lambda *r: spark.createDataFrame(r, "k int, v int")
    table = CurrentRows(spark, f"{out_dir}/t", ["k"], "k int, v int", every=3)
    assert table.current().count() == 0
    newest = {}
    for batch in range(8):
        for _ in range(2):  # each batch is replayed once
            table.put(rows((batch % 4, batch), (batch % 4, batch + 100)), batch)
        newest[batch % 4] = {batch, batch + 100}
        found = {}
        for r in table.current().collect():
            found.setdefault(r.k, set()).add(r.v)
        assert found == newest


def test_goal_progress_is_current_after_every_stop(spark, out_dir):
    rows, as_of = _arrivals(spark), dt.date(2024, 1, 8)
    goal_rows = spark.createDataFrame(
        [(1, 1, "balance_min", 50.0, "", "2024-01"), (1, 2, "event_count_max", 1.0, "", "2024-01"),
         (2, 1, "category_reduce", 100.0, "餐費", "2024-01"), (3, 1, "balance_min", 5.0, "", "2024-01"), (1, 3, "balance_min", 5.0, "", "2023-12")],
        "ledger_id long, goal_id int, goal_type string, target double, category string, goal_month string")
    landing, out, ckpt = (os.path.join(out_dir, x) for x in ("landing", "out", "ckpt"))
    for part in (slice(0, 25), slice(25, None)):
        _land(spark, rows[part], f"{landing}/{part.start}", 3)
        got = stream_jobs.goal_progress_stream(spark, landing + "/*/*", goal_rows, as_of, out, ckpt, files_per_batch=1)
        seen = LedgerFrames(spark, "unused", raw=raw_rows(spark, rows[:part.stop]))
        batch = goals.goal_progress(goal_rows, seen.typed, seen.thresholds, as_of)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
        assert sorted(map(tuple, stream_jobs.goal_results(spark, out).current().collect())) == sorted(map(tuple, batch.collect()))


def test_day_labels_are_current_after_every_stop(spark, out_dir):
    rows = _arrivals(spark)
    cells = [["群集", "標籤", "天數", "佔比(%)", "平均總花費", "餐費", "飲料"], ["0", "low", "1", "50", "9", "10", "0"],
             ["1", "high", "1", "50", "9", "60", "20"], ["SCALER_MEAN", "", "", "", "", "30", "5"], ["SCALER_STD", "", "", "", "", "10", "5"]]
    sheet = spark.createDataFrame([(k, i + 1, c) for k in (1, 2) for i, c in enumerate(cells)], "ledger_id long, row_no int, cells array<string>")
    landing, out, ckpt = (os.path.join(out_dir, x) for x in ("landing", "out", "ckpt"))
    model = patterns.centroid_model(sheets.centroid_sheet_read(sheet))
    for part in (slice(0, 25), slice(25, None)):
        _land(spark, rows[part], f"{landing}/{part.start}", 2)
        got = stream_jobs.pattern_assign_stream(spark, landing + "/*/*", sheet, out, ckpt, files_per_batch=1)
        seen = LedgerFrames(spark, "unused", raw=raw_rows(spark, rows[:part.stop]))
        batch = patterns.assign_pattern(habitual_by_day(seen.classified, ("category",)), seen.daily, model)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.select("ledger_id", "day", "cluster", "distance").collect()))
        assert {r.cluster for r in got.collect()} == {0, 1}


def test_ingest_reads_a_batch_again_instead_of_keeping_it(spark, out_dir, monkeypatch):
    _land(spark, _arrivals(spark), os.path.join(out_dir, "landing"), 2)
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: kept.append(df) or df)
    got = stream_jobs.ledger_stream_ingest(spark, os.path.join(out_dir, "landing", "*"), os.path.join(out_dir, "out"),
                                           os.path.join(out_dir, "checkpoint"))
    assert got.count() == len(_arrivals(spark))
    assert spark.read.parquet(os.path.join(out_dir, "out", "quarantine")).count() == 1
    assert not kept
