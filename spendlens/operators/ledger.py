"""Typed ledger: cleaning, validation side output, merge and point-in-time views.

Cleaning is a single projection of built-in expressions, so it runs
inside the parquet scan's code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config
from spendlens.functions.parsing import (
    amount_ok,
    amount_text,
    clean_category,
    ntz_literal,
    parse_amount,
    strip_ws,
    ts_from_text,
    txn_kind,
)

TYPED_COLUMNS = ("ledger_id", "row_no", "ts", "kind", "category", "amount", "amount_ok", "discretionary")


def discretionary_flag(kind: Column, category: Column, cfg: Config = DEFAULT) -> Column:
    """Expenses outside the fixed-bill and investment categories."""
    return (kind == "expense") & ~category.isin(*cfg.excluded_categories)


def clean_ledger(raw: DataFrame, cfg: Config = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Type every raw row; repeated rows stay, unreadable cells become 0 / NULL.

    ``extra`` names raw columns to carry along unchanged, such as ``loaded_at``.
    The work is staged in projections so that the white-space strip, the date
    split and the amount clean-up each run once per row; Spark does not
    re-inline such non-trivial expressions into the next projection.
    """
    kind = txn_kind(F.col("txn_type"))
    category = clean_category(F.col("category"))
    staged = raw.select(
        "ledger_id", "row_no", *extra,
        strip_ws(F.col("txn_date")).alias("_date"),
        amount_text(F.col("amount")).alias("_amount"),
        kind.alias("kind"),
        category.alias("category"),
    )
    typed = staged.select(
        "ledger_id", "row_no", *extra,
        ts_from_text(F.col("_date")).alias("ts"),
        "kind",
        "category",
        parse_amount(F.col("_amount"), cleaned=True).alias("amount"),
        amount_ok(F.col("_amount"), cleaned=True).alias("amount_ok"),
        discretionary_flag(F.col("kind"), F.col("category"), cfg).alias("discretionary"),
    )
    return typed.select(*TYPED_COLUMNS, *extra)


def with_month(typed: DataFrame) -> DataFrame:
    """Add the ledger month ('YYYY-MM', NULL for undated rows) used to partition the typed ledger."""
    return typed.withColumn("month", F.date_format("ts", "yyyy-MM"))


def problem_reasons(ts: Column, ok: Column, kind: Column) -> Column:
    """Array of the reasons a row cannot be fully read, in a fixed order."""
    reasons = F.array(
        F.when(ts.isNull(), F.lit("bad_date")),
        F.when(~ok, F.lit("bad_amount")),
        F.when(kind == "other", F.lit("other_kind")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def quarantine_rows(raw: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Raw rows with an unreadable date, amount or type, with their raw text kept for repair."""
    cols = ["ledger_id", "row_no", "txn_date", "txn_type", "category", "amount", "loaded_at"]
    staged = raw.select(
        *cols, strip_ws(F.col("txn_date")).alias("_date"), amount_text(F.col("amount")).alias("_amount")
    )
    ts, ok, kind = ts_from_text(F.col("_date")), amount_ok(F.col("_amount"), cleaned=True), txn_kind(F.col("txn_type"))
    # reasons are put together for the few rows that have any
    return staged.filter(ts.isNull() | ~ok | (kind == "other")).select(*cols, problem_reasons(ts, ok, kind).alias("reasons"))


def ledger_as_loaded(raw: DataFrame, cutoff, cfg: Config = DEFAULT) -> DataFrame:
    """The typed ledger as it stood before ``cutoff``; the filter reaches the parquet scan."""
    return clean_ledger(raw.filter(F.col("loaded_at") < ntz_literal(cutoff)), cfg)


def merge_raw(existing: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Merge raw arrivals into a raw ledger keyed by (ledger_id, row_no).

    The row with the latest ``loaded_at`` wins; ties go to the greatest
    (amount, txn_date, txn_type, category) text, NULL lowest, so identical
    copies and any batch order give the same table.
    """
    cols = ["ledger_id", "row_no", "txn_date", "txn_type", "category", "item", "amount", "loaded_at"]
    rows = arrivals.select(*cols)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    order = F.struct("loaded_at", "amount", "txn_date", "txn_type", "category", "item")
    winner = F.max_by(F.struct(*cols[2:]), order)
    return (
        rows.groupBy("ledger_id", "row_no")
        .agg(winner.alias("w"))
        .select("ledger_id", "row_no", "w.*")
    )


def upserted_view(merged_raw: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Typed columns of a merged raw ledger, with the winner's load time."""
    return clean_ledger(merged_raw, cfg, extra=("loaded_at",)).drop("amount_ok")


def ledger_quality_report(raw: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per ledger: raw rows, repeats, unreadable dates and amounts, untyped, uncategorised and late rows.

    Identical raw rows are first collapsed to one group with a count, so the
    per-ledger totals are summed from groups, never from a per-ledger row list.
    """
    cols = ["ledger_id", "row_no", "txn_date", "txn_type", "category", "item", "amount", "loaded_at"]
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    typed = clean_ledger(groups, cfg, extra=("loaded_at", "copies"))
    month_after = F.add_months(F.trunc(F.col("ts").cast("date"), "month"), 1)
    late = F.col("ts").isNotNull() & (F.col("loaded_at") >= month_after.cast("timestamp_ntz"))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("copies")).otherwise(0)).cast("bigint")

    return typed.groupBy("ledger_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        count_if(F.col("ts").isNull()).alias("bad_date"),
        count_if(~F.col("amount_ok")).alias("bad_amount"),
        count_if(F.col("kind") == "other").alias("other_kind"),
        count_if(F.col("category") == "").alias("blank_category"),
        count_if(late).alias("late_rows"),
        F.min(F.col("ts").cast("date")).alias("first_day"),
        F.max(F.col("ts").cast("date")).alias("last_day"),
    )


def double_entries(typed: DataFrame) -> DataFrame:
    """Transactions that stand in more than one sheet row with the same content, and what they add to the totals.

    ``typed`` carries ``item`` and ``loaded_at``. A sheet row that was delivered twice is one entry.
    Unreadable dates, amounts or types are left out, because they make unlike rows look alike.
    """
    keys = ["ledger_id", "ts", "kind", "category", "item", "amount"]
    readable = F.col("ts").isNotNull() & F.col("amount_ok") & (F.col("kind") != "other")
    rows = typed.filter(readable).groupBy(*keys, "row_no").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    groups = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"), F.min("row_no").alias("first_row_no"),
        F.min("first_loaded_at").alias("first_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"))
    return groups.filter("entries > 1").select(
        *keys, "entries", "first_row_no", "first_loaded_at", "last_loaded_at",
        (F.col("amount") * (F.col("entries") - 1)).cast("decimal(28,2)").alias("overcount"))


def late_month_reopen(typed_with_load: DataFrame) -> DataFrame:
    """Closed months that received rows on or after the first day of the next month."""
    period = F.trunc(F.col("ts").cast("date"), "month")
    late = F.col("loaded_at") >= F.add_months(period, 1).cast("timestamp_ntz")
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        typed_with_load.filter(F.col("ts").isNotNull() & late)
        .groupBy("ledger_id", period.alias("period"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.coalesce(F.sum(F.when(F.col("kind") == "income", F.col("amount"))), zero)
            .cast("decimal(28,2)").alias("late_income"),
            F.coalesce(F.sum(F.when(F.col("kind") == "expense", F.col("amount"))), zero)
            .cast("decimal(28,2)").alias("late_expense"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


# Reference SQL (DuckDB) for the typed ledger, used by the tests to check the
# Spark cleaning rules. RE2's \s is ASCII only, so Unicode white space is
# spelled out as \s, the separator categories \pZ, U+0085 and U+000B.
_SQL_WS = r"[\s\pZ\x{0085}\x{000B}]"
_SQL_DATE = r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"
TYPED_LEDGER_SQL = rf"""
SELECT ledger_id, row_no, loaded_at, txn_date, txn_type, category AS raw_category, amount AS raw_amount,
       CASE WHEN regexp_full_match(d, '{_SQL_DATE}')
            THEN try_strptime(
                regexp_extract(d, '{_SQL_DATE}', 1) || '-' || lpad(regexp_extract(d, '{_SQL_DATE}', 2), 2, '0') || '-' ||
                lpad(regexp_extract(d, '{_SQL_DATE}', 3), 2, '0') || ' ' ||
                coalesce(nullif(regexp_extract(d, '{_SQL_DATE}', 4), ''), '00') || ':' ||
                coalesce(nullif(regexp_extract(d, '{_SQL_DATE}', 5), ''), '00') || ':' ||
                coalesce(nullif(regexp_extract(d, '{_SQL_DATE}', 6), ''), '00'),
                '%Y-%m-%d %H:%M:%S') END AS ts,
       CASE WHEN txn_type = '支出' THEN 'expense' WHEN txn_type = '收入' THEN 'income' ELSE 'other' END AS kind,
       coalesce(regexp_replace(category, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), '') AS category,
       coalesce(CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(round_even(try_cast(a AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END,
                0)::DECIMAL(18,2) AS amount,
       coalesce(regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND try_cast(round_even(try_cast(a AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) IS NOT NULL,
                false) AS amount_ok
FROM (SELECT *, regexp_replace(txn_date, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS d,
             regexp_replace(amount, '[NT$,]|{_SQL_WS}', '', 'g') AS a
      FROM raw_ledger) r
"""
TYPED_LEDGER_SQL = f"""
SELECT *, kind = 'expense' AND category NOT IN ('股票', '固定帳單') AS discretionary
FROM ({TYPED_LEDGER_SQL}) t
"""

# Reference SQL: the typed ledger with the public columns only.
LEDGER_INGEST_SQL = f"""
SELECT ledger_id, row_no, ts, kind, category, amount, amount_ok, discretionary FROM ({TYPED_LEDGER_SQL}) x
"""


# Reference SQL (DuckDB) for the ledger-family queries.
QUARANTINE_ROWS_SQL = f"""
SELECT ledger_id, row_no, txn_date, txn_type, raw_category AS category, raw_amount AS amount, loaded_at,
       list_filter([CASE WHEN ts IS NULL THEN 'bad_date' END, CASE WHEN NOT amount_ok THEN 'bad_amount' END,
                    CASE WHEN kind = 'other' THEN 'other_kind' END], lambda x: x IS NOT NULL) AS reasons
FROM ({TYPED_LEDGER_SQL}) t
WHERE ts IS NULL OR NOT amount_ok OR kind = 'other'
"""
LEDGER_AS_LOADED_SQL = f"""
SELECT ledger_id, row_no, ts, kind, category, amount, amount_ok, discretionary FROM ({TYPED_LEDGER_SQL}) t
WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00'
"""
LEDGER_UPSERT_SQL = f"""
WITH t AS ({TYPED_LEDGER_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger_id, row_no
                                   ORDER BY loaded_at DESC, raw_amount DESC NULLS LAST, txn_date DESC NULLS LAST,
                                            txn_type DESC NULLS LAST, raw_category DESC NULLS LAST) AS rk FROM t)
SELECT ledger_id, row_no, ts, kind, category, amount, discretionary, loaded_at FROM r WHERE rk = 1
"""
LEDGER_QUALITY_REPORT_SQL = f"""
WITH t AS ({TYPED_LEDGER_SQL}),
d AS (SELECT ledger_id, count(*) AS n FROM (SELECT DISTINCT * FROM raw_ledger) x GROUP BY ledger_id)
SELECT t.ledger_id, count(*)::BIGINT AS rows, (count(*) - any_value(d.n))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS bad_date,
       count(*) FILTER (WHERE NOT amount_ok)::BIGINT AS bad_amount,
       count(*) FILTER (WHERE kind = 'other')::BIGINT AS other_kind,
       count(*) FILTER (WHERE category = '')::BIGINT AS blank_category,
       count(*) FILTER (WHERE ts IS NOT NULL AND loaded_at >= date_trunc('month', ts) + INTERVAL 1 MONTH)::BIGINT
         AS late_rows,
       min(ts)::DATE AS first_day, max(ts)::DATE AS last_day
FROM t JOIN d USING (ledger_id) GROUP BY t.ledger_id
"""
LATE_MONTH_REOPEN_SQL = f"""
WITH t AS ({TYPED_LEDGER_SQL})
SELECT ledger_id, date_trunc('month', ts)::DATE AS period, count(*)::BIGINT AS late_rows,
       coalesce(sum(amount) FILTER (WHERE kind = 'income'), 0)::DECIMAL(28,2) AS late_income,
       coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0)::DECIMAL(28,2) AS late_expense,
       max(loaded_at) AS last_loaded_at
FROM t WHERE ts IS NOT NULL AND loaded_at >= date_trunc('month', ts) + INTERVAL 1 MONTH
GROUP BY ALL
"""
