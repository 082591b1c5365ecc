"""Cleaning rules on small ledgers; every row here is made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import EXPENSE_LABEL, INCOME_LABEL, raw_rows
from spendlens.operators import ledger


def _typed(spark, amounts=None, dates=None, types=None, categories=None):
    n = max(len(x or []) for x in (amounts, dates, types, categories))
    rows = []
    for i in range(n):
        rows.append((
            1, i + 2,
            (dates or ["2024/1/5"] * n)[i],
            (types or [EXPENSE_LABEL] * n)[i],
            (categories or ["餐費"] * n)[i],
            (amounts or ["1"] * n)[i],
        ))
    return ledger.clean_ledger(raw_rows(spark, rows)).orderBy("row_no").collect()


def test_amounts_keep_sign_and_drop_currency_noise(spark):
    # U+3000 is the full-width space a spreadsheet export leaves inside numbers.
    got = _typed(spark, amounts=["NT$1,200", "-NT$50", "1e3", "1T2", "1　200", " 350 ", "350.555"])
    assert [r.amount for r in got] == [Decimal(x) for x in ("1200", "-50", "1000", "12", "1200", "350", "350.56")]
    assert all(r.amount_ok for r in got)


def test_unreadable_amounts_are_zero_and_flagged(spark):
    odd = ["", "abc", "(100)", "US$5", "12d", "nan", "inf", "１２", "0x1p3", "-", None]
    got = _typed(spark, amounts=odd)
    assert [r.amount for r in got] == [Decimal("0.00")] * len(odd)
    assert not any(r.amount_ok for r in got)


def test_dates_accept_three_formats_and_reject_junk(spark):
    dates = ["2025/1/5", "2025-01-06", "2025/01/07 10:00", "bad", "2021/2/30", "2024/13/40", None, " 2025/1/8 ",
             "2025/01/07 10:00:59", "2025/01/07 25:00", "昨天"]
    got = _typed(spark, dates=dates)
    assert [r.ts for r in got] == [
        dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 7, 10, 0), None, None, None, None,
        dt.datetime(2025, 1, 8), dt.datetime(2025, 1, 7, 10, 0, 59), None, None,
    ]


def test_category_trim_and_kind(spark):
    # Tab, U+00A0 and U+3000 padding all come from real spreadsheet exports.
    got = _typed(
        spark,
        categories=["\t餐費", " 飲料　", None, "", " 股票 "],
        types=[EXPENSE_LABEL, " " + EXPENSE_LABEL, INCOME_LABEL, "轉帳", EXPENSE_LABEL],
    )
    assert [r.category for r in got] == ["餐費", "飲料", "", "", "股票"]
    assert [r.kind for r in got] == ["expense", "other", "income", "other", "expense"]
    assert [r.discretionary for r in got] == [True, False, False, False, False]


def test_quarantine_lists_reasons_in_order(spark):
    raw = raw_rows(spark, [
        (1, 2, "bad", "x", "餐費", "abc"),
        (1, 3, "2024/1/1", EXPENSE_LABEL, "餐費", "10"),
        (1, 4, "2024/1/1", EXPENSE_LABEL, "餐費", "1,2,3e"),
    ])
    got = {r.row_no: r.reasons for r in ledger.quarantine_rows(raw).collect()}
    assert got == {2: ["bad_date", "bad_amount", "other_kind"], 4: ["bad_amount"]}


def test_upsert_latest_load_wins_and_is_idempotent(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = raw_rows(spark, [(1, 2, "2024/1/1", EXPENSE_LABEL, "餐費", "10", early),
                             (1, 3, "2024/1/1", EXPENSE_LABEL, "餐費", "10", early)])
    second = raw_rows(spark, [(1, 2, "2024/1/1", EXPENSE_LABEL, "餐費", "99", late),
                              (1, 2, "2024/1/1", EXPENSE_LABEL, "餐費", "99", late)])
    merged = ledger.merge_raw(ledger.merge_raw(None, first), second)
    again = ledger.merge_raw(merged, second)
    view = sorted((r.row_no, r.amount) for r in ledger.upserted_view(again).collect())
    assert view == [(2, Decimal("99.00")), (3, Decimal("10.00"))]
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))


def test_as_loaded_cutoff_is_pushed_to_the_scan(spark, sf0001):
    from spendlens import jobs

    df = jobs.ledger_as_loaded(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" in plan and "PushedFilters" in plan
    assert df.filter(F.col("ledger_id").isNull()).count() == 0


def test_quality_report_counts_repeats_and_late_rows(spark):
    on_time, late = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 1)
    rows = [
        (1, 2, "2024/1/5", EXPENSE_LABEL, "餐費", "10", on_time),
        (1, 2, "2024/1/5", EXPENSE_LABEL, "餐費", "10", on_time),
        (1, 3, "2024/1/6", EXPENSE_LABEL, "", "abc", late),
        (1, 4, "bad", "轉帳", "餐費", "5", late),
    ]
    got = ledger.ledger_quality_report(raw_rows(spark, rows)).first()
    assert (got.rows, got.repeated_rows, got.bad_date, got.bad_amount, got.other_kind, got.blank_category,
            got.late_rows) == (4, 1, 1, 1, 1, 1, 1)
    assert (got.first_day, got.last_day) == (dt.date(2024, 1, 5), dt.date(2024, 1, 6))


def test_partitioning_does_not_change_results(spark, sf0001):
    from spendlens.operators import split
    from spendlens.plans.frames import LedgerFrames
    from spendlens.sources.tables import read_raw_ledger

    raw = read_raw_ledger(spark, sf0001)

    def thresholds(df):
        return sorted(map(tuple, split.split_counts(LedgerFrames(spark, sf0001, raw=df).classified).collect()))

    assert thresholds(raw.repartition(1)) == thresholds(raw.repartition(7, "row_no"))


def test_every_white_space_character_is_removed(spark):
    text = "".join(chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F)
    row = _typed(spark, amounts=[f"{text}NT$1,{text}200{text}"], dates=[f"{text}2024/1/5 08:30{text}"], categories=[f"{text}餐 費{text}"])[0]
    assert (row.amount, row.ts, row.category) == (Decimal("1200.00"), dt.datetime(2024, 1, 5, 8, 30), "餐 費")
