"""Month close, goals, sheets and publishing rules on small made-up ledgers and sheets."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import EXPENSE_LABEL, INCOME_LABEL, frames, raw_rows
from spendlens.operators import goals, monthly, publish, report
from spendlens.sources import sheets


def test_previous_month_is_half_open(spark):
    raw = raw_rows(spark, [
        (1, 2, "2024/02/01 00:00", EXPENSE_LABEL, "餐費", "10"),
        (1, 3, "2024/02/29 18:00", EXPENSE_LABEL, "餐費", "20"),
        (1, 4, "2024/03/01 00:00", EXPENSE_LABEL, "餐費", "40"),
        (2, 2, "2023/01/01", INCOME_LABEL, "薪資", "5"),
    ])
    got = {r.ledger_id: r for r in monthly.monthly_summary(frames(spark, raw).typed, dt.date(2024, 3, 10)).collect()}
    assert got[1].expense == Decimal("30.00") and got[1].balance == Decimal("-30.00")
    assert got[2].expense == Decimal("0.00") and got[2].period == dt.date(2024, 2, 1)


@pytest.mark.parametrize("amounts,top,expected", [
    ({"餐費": 40, "飲料": 30, "交通": 30}, "餐費", "spread"),
    ({"餐費": 41, "飲料": 30, "交通": 29}, "餐費", "concentrated"),
    ({"股票": 90, "飲料": 10}, "股票", "fixed"),
])
def test_advice_concentration(spark, amounts, top, expected):
    rows = [(1, i + 2, "2024/2/10", EXPENSE_LABEL, c, str(a)) for i, (c, a) in enumerate(amounts.items())]
    typed = frames(spark, raw_rows(spark, rows)).typed
    as_of = dt.date(2024, 3, 10)
    advice = monthly.monthly_advice(monthly.monthly_summary(typed, as_of), monthly.category_ranking(typed, as_of))
    row = advice.collect()[0]
    assert (row.top_category, row.concentration, row.balance_state) == (top, expected, "deficit")


def _goals_for(spark, balance_rows, rate):
    typed = frames(spark, raw_rows(spark, balance_rows)).typed
    as_of = dt.date(2024, 3, 10)
    metrics = spark.createDataFrame([(1, "event_lambda_monthly", str(rate), rate)],
                                    "ledger_id long, metric string, value string, number double")
    return goals.next_month_goals(
        monthly.monthly_summary(typed, as_of), monthly.category_ranking(typed, as_of), metrics, as_of
    ).orderBy("goal_id").collect()


def test_goal_rules_round_half_even(spark):
    rows = [
        (1, 2, "2024/2/1", INCOME_LABEL, "薪資", "4749"),
        (1, 3, "2024/2/2", EXPENSE_LABEL, "餐費", "1250"),
        (1, 4, "2024/2/3", EXPENSE_LABEL, "飲料", "999"),
    ]
    got = _goals_for(spark, rows, 2.5)
    assert [(g.goal_type, g.target, g.category, g.baseline) for g in got] == [
        ("balance_min", 2200.0, "", None),
        ("event_count_max", 2.0, "", None),
        ("category_reduce", 1120.0, "餐費", 1250.0),
    ]
    assert all(g.goal_month == dt.date(2024, 3, 1) for g in got)


def test_negative_balance_goal_is_zero(spark):
    got = _goals_for(spark, [(1, 2, "2024/2/2", EXPENSE_LABEL, "其他", "1")], float("nan"))
    assert [(g.goal_type, g.target) for g in got] == [("balance_min", 0.0)]


def test_goal_draw_is_seeded_and_bounded(spark):
    rows = [(l, i, "x", 100.0, "", None, dt.date(2024, 3, 1)) for l in (1, 2) for i in range(1, 6)]
    goal_rows = spark.createDataFrame(rows, "ledger_id long, goal_id int, goal_type string, target double, "
                                            "category string, baseline double, goal_month date")
    a = goals.goal_sheet(goal_rows, dt.datetime(2024, 3, 1), seed=7).collect()
    b = goals.goal_sheet(goal_rows, dt.datetime(2024, 3, 1), seed=7).collect()
    only_one = goals.goal_sheet(goal_rows.filter("ledger_id = 1"), dt.datetime(2024, 3, 1), seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for ledger in (1, 2):
        assert sum(r.shown for r in a if r.ledger_id == ledger) == 3
    assert {r.goal_id for r in a if r.ledger_id == 1 and r.shown} == {r.goal_id for r in only_one if r.shown}


def test_goal_progress_ratios(spark):
    goal_rows = spark.createDataFrame([
        (1, 1, "balance_min", 200.0, ""), (1, 2, "category_reduce", 200.0, " 餐費 "),
        (1, 3, "balance_min", 0.0, ""), (1, 4, "unknown", 5.0, ""),
    ], "ledger_id long, goal_id int, goal_type string, target double, category string")
    totals = spark.createDataFrame([(1, 300.0, 0.0, {"餐費": 300.0})],
                                   "ledger_id long, balance double, events double, spend map<string,double>")
    got = {r.goal_id: (r.progress, r.ratio) for r in goals.progress_from_totals(goal_rows, totals).collect()}
    assert got == {1: (300.0, 1.0), 2: (300.0, 1.5), 3: (300.0, 0.0), 4: (None, 0.0)}
    totals = spark.createDataFrame([(1, -100.0, 0.0, {})], "ledger_id long, balance double, events double, "
                                                          "spend map<string,double>")
    assert goals.progress_from_totals(goal_rows.filter("goal_id = 1"), totals).first().ratio == -0.5


def test_forecast_sections_keep_repeated_titles_apart(spark):
    rows = [(1, 1, "x", "1", ""), (1, 2, "【A】", "", ""), (1, 3, " a ", "-5", ""), (1, 4, "", "", ""),
            (1, 5, "【B】", None, None), (1, 6, "【A】", "", ""), (1, 7, "b", "7", "d")]
    sheet = spark.createDataFrame(rows, "ledger_id long, row_no int, label string, value string, description string")
    got = [(r.section_no, r.title, r.line, r.label, r.negative) for r in sheets.forecast_sections(sheet).collect()]
    assert sorted(got) == [(1, "A", 1, "a", True), (3, "A", 1, "b", False)]


def test_weekend_lead(spark):
    def lead(values):
        rows = [(1, 1, "類別", "項目", "數值/內容", None, None)] + [
            (1, i + 2, report.COEF_SECTION, name, value, None, None) for i, (name, value) in enumerate(values)
        ]
        sheet = spark.createDataFrame(rows, "ledger_id long, row_no int, section string, item string, value string, "
                                            "note string, updated_at string")
        return report.weekend_lead(sheets.diagnostics_sections(sheet)).first()

    r = lead([("IsWeekend", "60.0"), ("Lag_1", "-50.0")])
    assert r.ratio == pytest.approx(1.2) and r.warning is True
    r = lead([("Lag_1", "50.0"), ("IsWeekend", "-75.0")])
    assert r.ratio == pytest.approx(1.5) and r.warning is False
    r = lead([("Lag_1", "80.0"), ("IsWeekend", "75.0")])
    assert r.ratio is None and r.warning is None


def test_params_upsert_smooths_and_appends(spark):
    old = spark.createDataFrame([
        (1, 1, "參數名稱", "數值", "說明"),
        (1, 2, "大額事件門檻(P95)", "100", "kept note"),
        (1, 3, "基礎消費水位(STL)", "n/a", "x"),
        (1, 4, "手動", "7", "unrelated"),
    ], "ledger_id long, row_no int, name string, value string, note string")
    new = spark.createDataFrame([(1, "大額事件門檻(P95)", 200.0, 0), (1, "基礎消費水位(STL)", 200.0, 1),
                                 (1, "30天趨勢漂移", 200.0, 2)], "ledger_id long, name string, new double, order int")
    ledgers = spark.createDataFrame([(1,)], "ledger_id long")
    got = {r.row_no: (r.name, r.value, r.note) for r in
           publish.params_upsert(old, new, ledgers, dt.date(2024, 3, 10)).collect()}
    assert got[2] == ("大額事件門檻(P95)", "130.0", "kept note")
    assert got[3][1] == "200.0"
    assert got[4] == ("手動", "7", "unrelated")
    assert got[5][:2] == ("30天趨勢漂移", "200.0")
    assert got[6][:2] == ("上次校準日期", "2024-03-10")


def test_centroid_round_trip_through_the_sheet_layout(spark):
    table = spark.createDataFrame([
        (1, "centroid", 0, "省錢日", 10, 50.0, 100.0, 1, "a", 60.0),
        (1, "centroid", 0, "省錢日", 10, 50.0, 100.0, 2, "b", 40.0),
        (1, "centroid", 1, "一般日", 10, 50.0, 300.0, 1, "a", 100.0),
        (1, "centroid", 1, "一般日", 10, 50.0, 300.0, 2, "b", 200.0),
        (1, "scaler_mean", None, "SCALER_MEAN", None, None, None, 1, "a", 80.0),
        (1, "scaler_mean", None, "SCALER_MEAN", None, None, None, 2, "b", 120.0),
        (1, "scaler_std", None, "SCALER_STD", None, None, None, 1, "a", 20.0),
        (1, "scaler_std", None, "SCALER_STD", None, None, None, 2, "b", 80.0),
    ], "ledger_id long, kind string, cluster int, label string, days long, share_pct double, total_mean double, "
       "position int, category string, value double")
    back = sheets.centroid_sheet_read(publish.centroid_sheet_rows(table))
    got = sorted((r.kind, r.cluster, r.category, r.value) for r in back.collect())
    want = sorted((r.kind, r.cluster, r.category, r.value) for r in table.collect())
    assert got == want
    assert back.filter(F.col("kind") == "centroid").select("days").distinct().first()[0] == 10.0


def test_report_tables_cover_every_part(spark, sf0001):
    from spendlens.plans.report import report_tables

    tables = report_tables(spark, sf0001, dt.date(2026, 12, 10))
    assert set(tables) == {"actual_vs_trend", "model_errors", "coefficients", "correlation_matrix", "pattern_shares",
                           "top_categories", "overview"}
    errors = tables["model_errors"].collect()
    assert errors and all(r.model in ("EWMA", "Median", "Ridge") for r in errors)
    for ledger in {r.ledger_id for r in errors}:
        assert sum(r.is_winner for r in errors if r.ledger_id == ledger) <= 1
    assert tables["top_categories"].groupBy("ledger_id").count().filter("count > 8").count() == 0


def test_csv_exports_read_like_parquet(spark, sf0001, out_dir):
    from spendlens.sources.tables import read_raw_ledger, scan_ledger

    raw = read_raw_ledger(spark, sf0001)
    (raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out_dir + "/csv"))
    back = scan_ledger(spark, out_dir + "/csv", "csv")
    # An empty cell and a missing one may swap in CSV; the typed ledger treats both alike.
    from spendlens.operators.ledger import clean_ledger

    typed = sorted(map(tuple, clean_ledger(raw, extra=("loaded_at",)).collect()))
    assert sorted(map(tuple, clean_ledger(back, extra=("loaded_at",)).collect())) == typed
