"""Builders of small raw ledgers for tests."""

from __future__ import annotations

import datetime as dt

from spendlens.config import EXPENSE_LABEL, INCOME_LABEL
from spendlens.plans.frames import LedgerFrames
from spendlens.sources.tables import RAW_LEDGER_SCHEMA

LOADED = dt.datetime(2030, 1, 1)


def raw_rows(spark, rows):
    """rows: (ledger_id, row_no, txn_date, txn_type, category, amount[, loaded_at]) tuples."""
    full = []
    for r in rows:
        ledger, row_no, date, kind, category, amount = r[:6]
        loaded = r[6] if len(r) > 6 else LOADED
        full.append((ledger, row_no, date, kind, category, None, amount, loaded))
    return spark.createDataFrame(full, RAW_LEDGER_SCHEMA)


def expenses(spark, amounts, ledger=1, start=dt.date(2024, 1, 1), category="餐費", step_days=1):
    """One expense per day with the given amounts."""
    rows = [
        (ledger, i + 2, (start + dt.timedelta(days=i * step_days)).strftime("%Y/%m/%d"), EXPENSE_LABEL, category,
         str(a))
        for i, a in enumerate(amounts)
    ]
    return raw_rows(spark, rows)


def frames(spark, raw) -> LedgerFrames:
    return LedgerFrames(spark, data_dir="unused", raw=raw)


__all__ = ["EXPENSE_LABEL", "INCOME_LABEL", "raw_rows", "expenses", "frames"]
