"""Month close: last month's summary, category rankings, advice and monthly history.

Every summary is one aggregation keyed by ledger (and month or category),
so the per-ledger partial sums are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, PARAM_LEVEL, Config
from spendlens.functions.parsing import date_literal
from spendlens.operators.split import money_sum, zero_money


def previous_month(as_of) -> tuple[Column, Column]:
    """First day of the month before ``as_of``'s month, and the first day of ``as_of``'s month."""
    this_month = F.trunc(date_literal(as_of), "month")
    return F.add_months(this_month, -1), this_month


def in_range(ts: Column, start: Column, end: Column) -> Column:
    """Half-open [start, end) on timestamps, so late hours of the last day count."""
    return (ts >= start.cast("timestamp_ntz")) & (ts < end.cast("timestamp_ntz"))


def months_between(first, last) -> Column:
    """Whether the ledger month ('YYYY-MM') of a row lies between the months of two days, both included."""
    return F.col("month").between(F.date_format(first, "yyyy-MM"), F.date_format(last, "yyyy-MM"))


def monthly_summary(typed: DataFrame, as_of, ledgers: DataFrame | None = None) -> DataFrame:
    """Income, expense and balance of the month before ``as_of`` for every ledger; empty months give zeros.

    ``typed`` may hold that month's rows alone if ``ledgers`` lists the ledgers to report.
    """
    start, end = previous_month(as_of)
    month = in_range(F.col("ts"), start, end)
    agg = typed.groupBy("ledger_id").agg(
        money_sum(F.when(month & (F.col("kind") == "income"), F.col("amount"))).alias("income"),
        money_sum(F.when(month & (F.col("kind") == "expense"), F.col("amount"))).alias("expense"),
    )
    if ledgers is not None:
        nothing = {c: F.coalesce(c, zero_money()) for c in ("income", "expense")}
        agg = ledgers.select("ledger_id").join(agg, "ledger_id", "left").withColumns(nothing)
    return agg.select(
        "ledger_id",
        start.alias("period"),
        "income",
        "expense",
        (F.col("income") - F.col("expense")).cast("decimal(28,2)").alias("balance"),
    )


def _ranking(rows: DataFrame) -> DataFrame:
    by_ledger = Window.partitionBy("ledger_id")
    ranked = rows.groupBy("ledger_id", "category").agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))
    total = F.sum("amount").over(by_ledger)
    return ranked.select(
        "ledger_id",
        "category",
        "amount",
        F.row_number().over(Window.partitionBy("ledger_id").orderBy(F.desc("amount"), "category"))
        .cast("int").alias("rank"),
        F.when(total > 0, F.col("amount").cast("double") / total.cast("double") * 100.0)
        .otherwise(0.0).alias("share_pct"),
    )


def _month_expenses(typed: DataFrame, as_of) -> DataFrame:
    start, end = previous_month(as_of)
    return typed.filter((F.col("kind") == "expense") & in_range(F.col("ts"), start, end))


def category_ranking(typed: DataFrame, as_of) -> DataFrame:
    """Last month's expense per category, largest first, with its share of total expense."""
    return _ranking(_month_expenses(typed, as_of))


def discretionary_ranking(typed: DataFrame, as_of) -> DataFrame:
    """As ``category_ranking`` without fixed bills and investments; large items stay."""
    return _ranking(_month_expenses(typed, as_of).filter(F.col("discretionary")))


def monthly_advice(summary: DataFrame, ranking: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Surplus or deficit, and whether the top category is fixed, concentrated or spread."""
    top = ranking.filter(F.col("rank") == 1).select(
        "ledger_id", F.col("category").alias("top_category"), F.col("share_pct").alias("top_share_pct")
    )
    joined = summary.join(top, "ledger_id", "left")
    concentration = (
        F.when(F.col("top_category").isNull(), F.lit(None).cast("string"))
        .when(F.col("top_category").isin(*cfg.excluded_categories), "fixed")
        .when(F.col("top_share_pct") > cfg.concentration_pct, "concentrated")
        .otherwise("spread")
    )
    return joined.select(
        "ledger_id",
        "balance",
        F.when(F.col("balance") < 0, "deficit").otherwise("surplus").alias("balance_state"),
        "top_category",
        "top_share_pct",
        concentration.alias("concentration"),
    )


def ledger_month_rollup(typed: DataFrame) -> DataFrame:
    """Income, expense, balance and row count of every month of every ledger's history."""
    from spendlens.operators.daily import fill_gaps

    dated = typed.filter(F.col("ts").isNotNull()).withColumn("period", F.trunc(F.col("ts").cast("date"), "month"))
    months = dated.groupBy("ledger_id", "period").agg(
        money_sum(F.when(F.col("kind") == "income", F.col("amount"))).alias("income"),
        money_sum(F.when(F.col("kind") == "expense", F.col("amount"))).alias("expense"),
        F.count(F.lit(1)).alias("rows"),
    )
    dense = fill_gaps(months, "ledger_id", "period",
                      {"income": F.col("income"), "expense": F.col("expense"), "rows": F.col("rows")}, months=True)
    return dense.select(
        "ledger_id",
        "period",
        F.col("income").cast("decimal(28,2)").alias("income"),
        F.col("expense").cast("decimal(28,2)").alias("expense"),
        (F.col("income") - F.col("expense")).cast("decimal(28,2)").alias("balance"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def category_month_history(typed: DataFrame) -> DataFrame:
    """Expense per category for every month of every ledger, ranked within the month."""
    dated = typed.filter((F.col("kind") == "expense") & F.col("ts").isNotNull()).withColumn(
        "period", F.trunc(F.col("ts").cast("date"), "month")
    )
    agg = dated.groupBy("ledger_id", "period", "category").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count(F.lit(1)).alias("entries")
    )
    order = Window.partitionBy("ledger_id", "period").orderBy(F.desc("amount"), "category")
    return agg.withColumn("rank", F.row_number().over(order).cast("int"))


def month_end_projection(typed: DataFrame, ledgers: DataFrame, params: DataFrame, as_of) -> DataFrame:
    """Month-to-date expense, and what it comes to by the month's end if each day left costs the stored trend level.

    ``params`` is the key-value view of the parameter sheet. Without a level there is no
    projection, except on the last day of a month.
    """
    day = date_literal(as_of)
    so_far = typed.filter(
        (F.col("kind") == "expense") & in_range(F.col("ts"), F.trunc(day, "month"), F.date_add(day, 1))
    ).groupBy("ledger_id").agg(F.sum("amount").alias("spent"))
    level = params.filter(F.col("name") == PARAM_LEVEL).select("ledger_id", F.col("number").alias("level"))
    left = F.datediff(F.last_day(day), day)
    projected = F.col("spent").cast("double") + F.when(left == 0, 0.0).otherwise(F.col("level") * left)
    return (
        ledgers.join(so_far, "ledger_id", "left").join(level, "ledger_id", "left")
        .withColumn("spent", F.coalesce("spent", zero_money()).cast("decimal(28,2)"))
        .select("ledger_id", day.alias("as_of"), "spent", left.alias("days_left"), "level", projected.alias("projected"))
    )


# Reference SQL (DuckDB) for the month-close queries with as_of 2026-12-10 (month 2026-11).
def _monthly_sql() -> dict[str, str]:
    from spendlens.operators.ledger import TYPED_LEDGER_SQL

    t = f"t AS ({TYPED_LEDGER_SQL})"
    win = "ts >= TIMESTAMP '2026-11-01' AND ts < TIMESTAMP '2026-12-01'"
    summary = f"""
WITH {t}
SELECT ledger_id, DATE '2026-11-01' AS period,
       coalesce(sum(amount) FILTER (WHERE {win} AND kind = 'income'), 0)::DECIMAL(28,2) AS income,
       coalesce(sum(amount) FILTER (WHERE {win} AND kind = 'expense'), 0)::DECIMAL(28,2) AS expense,
       (coalesce(sum(amount) FILTER (WHERE {win} AND kind = 'income'), 0)
        - coalesce(sum(amount) FILTER (WHERE {win} AND kind = 'expense'), 0))::DECIMAL(28,2) AS balance
FROM t GROUP BY ledger_id"""

    def ranking(extra: str) -> str:
        return f"""
WITH {t}, g AS (SELECT ledger_id, category, sum(amount)::DECIMAL(28,2) AS amount FROM t
                WHERE kind = 'expense' AND {win} {extra} GROUP BY ALL)
SELECT ledger_id, category, amount,
       row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC, category)::INT AS rank,
       CASE WHEN sum(amount) OVER (PARTITION BY ledger_id) > 0
            THEN amount::DOUBLE / (sum(amount) OVER (PARTITION BY ledger_id))::DOUBLE * 100 ELSE 0 END AS share_pct
FROM g"""

    cat = ranking("")
    advice = f"""
WITH s AS ({summary}), r AS ({cat})
SELECT s.ledger_id, s.balance, CASE WHEN s.balance < 0 THEN 'deficit' ELSE 'surplus' END AS balance_state,
       r.category AS top_category, r.share_pct AS top_share_pct,
       CASE WHEN r.category IS NULL THEN NULL WHEN r.category IN ('股票', '固定帳單') THEN 'fixed'
            WHEN r.share_pct > 40 THEN 'concentrated' ELSE 'spread' END AS concentration
FROM s LEFT JOIN r ON s.ledger_id = r.ledger_id AND r.rank = 1"""
    rollup = f"""
WITH {t}, m AS (SELECT ledger_id, date_trunc('month', ts)::DATE AS period, kind, amount FROM t WHERE ts IS NOT NULL),
b AS (SELECT ledger_id, min(period) lo, max(period) hi FROM m GROUP BY ledger_id),
s AS (SELECT ledger_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS period FROM b),
a AS (SELECT ledger_id, period, coalesce(sum(amount) FILTER (WHERE kind = 'income'), 0) AS income,
             coalesce(sum(amount) FILTER (WHERE kind = 'expense'), 0) AS expense, count(*) AS rows FROM m GROUP BY ALL)
SELECT s.ledger_id, s.period, coalesce(income, 0)::DECIMAL(28,2) AS income, coalesce(expense, 0)::DECIMAL(28,2) AS expense,
       (coalesce(income, 0) - coalesce(expense, 0))::DECIMAL(28,2) AS balance, coalesce(rows, 0)::BIGINT AS rows
FROM s LEFT JOIN a USING (ledger_id, period)"""
    history = f"""
WITH {t}, g AS (SELECT ledger_id, date_trunc('month', ts)::DATE AS period, category, sum(amount)::DECIMAL(28,2) AS amount,
                       count(*)::BIGINT AS entries FROM t WHERE kind = 'expense' AND ts IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY ledger_id, period ORDER BY amount DESC, category)::INT AS rank FROM g"""
    return {
        "monthly_summary": summary,
        "category_ranking": cat,
        "discretionary_ranking": ranking("AND discretionary"),
        "monthly_advice": advice,
        "ledger_month_rollup": rollup,
        "category_month_history": history,
    }


MONTHLY_SQL = _monthly_sql()
