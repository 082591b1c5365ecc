"""Written tables: new versions replace old rows, and parameters are smoothed once a day."""

import datetime as dt

from helpers import expenses, raw_rows
from spendlens import jobs
from spendlens.config import EXPENSE_LABEL
from spendlens.sources import sinks

PARAMS = "ledger_id bigint, row_no int, name string, value string, note string"


def test_a_corrected_date_leaves_no_stale_row(spark, out_dir):
    row = lambda date: raw_rows(spark, [(1, 2, date, EXPENSE_LABEL, "餐費", "100"), (1, 3, "2024/1/6", EXPENSE_LABEL, "餐費", "50")])
    for date in ("2224/3/1", "2024/3/1"):
        row(date).write.mode("overwrite").parquet(f"{out_dir}/in/raw_ledger.parquet")
        assert jobs.ledger_ingest(spark, f"{out_dir}/in", f"{out_dir}/out").count() == 2


def test_merged_rows_are_stored_and_replaced(spark, out_dir):
    def merge(*rows):
        cells = [(1, no, date, EXPENSE_LABEL, "餐費", amount) for no, date, amount in rows]
        raw_rows(spark, cells).write.mode("overwrite").parquet(f"{out_dir}/in/raw_ledger.parquet")
        return sorted((r.row_no, str(r.amount)) for r in jobs.ledger_upsert(spark, f"{out_dir}/in", f"{out_dir}/out").collect())

    assert merge((2, "2024/1/5", "100"), (3, "2024/1/6", "50")) == [(2, "100.00"), (3, "50.00")]
    both = [(2, "100.00"), (3, "70.00"), (4, "9.00")]
    assert merge((3, "2024/2/6", "70"), (4, None, "9")) == both == merge((3, "2024/2/6", "70"), (4, None, "9"))


def test_replacing_keys_keeps_other_rows(spark, out_dir):
    rows = lambda *r: spark.createDataFrame(r, "ledger_id bigint, goal_month string, target double")
    path = f"{out_dir}/goals"
    sinks.replace_keys(spark, rows((1, "2026-01", 1.0), (2, "2026-01", 2.0)), path, ["ledger_id", "goal_month"], "goal_month")
    sinks.replace_keys(spark, rows((1, "2026-01", 9.0)), path, ["ledger_id", "goal_month"], "goal_month")
    assert {r.ledger_id: r.target for r in sinks.read_version(spark, path).collect()} == {1: 9.0, 2: 2.0}


def test_parameters_by_day(spark, out_dir):
    folder, out = f"{out_dir}/in", f"{out_dir}/out"
    expenses(spark, [20_000_000] * 60).write.parquet(f"{folder}/raw_ledger.parquet")
    sheet = lambda *r: spark.createDataFrame(r, PARAMS).write.mode("overwrite").parquet(f"{folder}/sheet_params.parquet")
    sheet((1, 2, "mine", "5", None))
    run = lambda as_of: {(r.ledger_id, r.name): r.value for r in jobs.params_publish(spark, folder, as_of, out).collect()}
    first = run(dt.date(2026, 1, 1))
    assert "20000000.0" in first.values()
    sheet((1, 2, "mine", "6", None), (7, 2, "theirs", "1", None))
    second = run(dt.date(2026, 2, 1))
    assert (second[1, "mine"], second[7, "theirs"]) == ("6", "1")
    assert run(dt.datetime(2026, 2, 1, 9)) == second
