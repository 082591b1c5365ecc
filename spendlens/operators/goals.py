"""Budget goals: generate next month's goals, write them with a seeded draw, and track progress.

Progress is computed from per-ledger (and per-category) window sums joined
to the goal rows, never by looping over goals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config
from spendlens.functions.parsing import date_literal, ntz_literal, strip_ws

GOAL_TYPES = ("balance_min", "event_count_max", "category_reduce")


def _round_to(value: Column, places: int) -> Column:
    """Half-even rounding in exact decimal arithmetic (``places`` may be negative)."""
    return F.bround(value.cast("decimal(30,4)"), places).cast("double")


def next_month_goals(summary: DataFrame, ranking: DataFrame, metrics: DataFrame, as_of,
                     cfg: Config = DEFAULT) -> DataFrame:
    """Goals for ``as_of``'s month: a balance floor, an event cap and category budgets.

    ``summary`` and ``ranking`` describe the month before ``as_of``; ``metrics``
    is the key-value view of the published metrics.
    """
    factor = F.lit(str(cfg.goal_factor)).cast("decimal(10,4)")
    goal_month = F.trunc(date_literal(as_of), "month")
    balance = summary.select(
        "ledger_id",
        F.lit(0).alias("type_no"),
        F.lit(0).alias("cat_no"),
        F.lit("balance_min").alias("goal_type"),
        F.when(F.col("balance") > 0, _round_to(F.col("balance") * factor, -2)).otherwise(0.0).alias("target"),
        F.lit("").alias("category"),
        F.lit(None).cast("double").alias("baseline"),
    )
    rate = metrics.filter(
        (F.col("metric") == "event_lambda_monthly") & (F.abs("number") < float("inf"))
    )
    events = summary.select("ledger_id").join(rate, "ledger_id").select(
        "ledger_id",
        F.lit(1).alias("type_no"),
        F.lit(0).alias("cat_no"),
        F.lit("event_count_max").alias("goal_type"),
        F.bround(F.col("number"), 0).alias("target"),
        F.lit("").alias("category"),
        F.lit(None).cast("double").alias("baseline"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in cfg.goal_categories]), F.col("category"))
    categories = (
        summary.select("ledger_id")
        .join(ranking, "ledger_id")
        .filter(F.col("category").isin(*cfg.goal_categories) & (F.col("amount") >= cfg.goal_min_baseline))
        .select(
            "ledger_id",
            F.lit(2).alias("type_no"),
            order.cast("int").alias("cat_no"),
            F.lit("category_reduce").alias("goal_type"),
            _round_to(F.col("amount") * factor, -1).alias("target"),
            "category",
            F.col("amount").cast("double").alias("baseline"),
        )
    )
    goals = balance.unionByName(events).unionByName(categories)
    goal_id = F.row_number().over(Window.partitionBy("ledger_id").orderBy("type_no", "cat_no"))
    return goals.select(
        "ledger_id",
        goal_id.cast("int").alias("goal_id"),
        "goal_type",
        "target",
        "category",
        "baseline",
        goal_month.alias("goal_month"),
    )


def goal_description(goal_type: Column, target: Column, category: Column) -> Column:
    """A readable sentence stating the goal and its target."""
    amount = F.format_number(target, 0)
    return (
        F.when(goal_type == "balance_min", F.concat(F.lit("Keep this month's balance at or above "), amount))
        .when(goal_type == "event_count_max", F.concat(F.lit("Keep large expenses to at most "), amount,
                                                        F.lit(" this month")))
        .when(goal_type == "category_reduce", F.concat(F.lit("Keep spending on "), category, F.lit(" within "),
                                                        amount))
        .otherwise(F.concat(F.lit("Goal "), goal_type))
    )


def goal_sheet(goals: DataFrame, created_at, seed: int, cfg: Config = DEFAULT) -> DataFrame:
    """Goals with description, creation time and a seeded draw of the goals to show.

    The draw orders each (ledger, month)'s goals by a hash of the seed and the
    goal key, so it is reproducible and independent of other ledgers.
    """
    draw = F.xxhash64(F.lit(seed), F.col("ledger_id"), F.col("goal_month"), F.col("goal_id"))
    rank = F.row_number().over(Window.partitionBy("ledger_id", "goal_month").orderBy(draw, "goal_id"))
    return goals.select(
        "ledger_id",
        "goal_id",
        "goal_type",
        goal_description(F.col("goal_type"), F.col("target"), F.col("category")).alias("description"),
        "target",
        "category",
        "baseline",
        "goal_month",
        ntz_literal(created_at).alias("created_at"),
        (rank <= cfg.goals_shown).alias("shown"),
    )


def _ratio(goal_type: Column, progress: Column, target: Column) -> Column:
    raw = F.when(
        F.col("goal_type").isin(*GOAL_TYPES) & target.isNotNull() & (target != 0), progress / target
    ).otherwise(0.0)
    return F.when(goal_type == "balance_min", F.least(raw, F.lit(1.0))).otherwise(raw)


def _progress(goal_type: Column, balance: Column, events: Column, cat_expense: Column) -> Column:
    return (
        F.when(goal_type == "balance_min", balance)
        .when(goal_type == "event_count_max", events)
        .when(goal_type == "category_reduce", cat_expense)
    )


def window_totals(typed: DataFrame, thresholds: DataFrame, keys: list[str], in_window: Column) -> DataFrame:
    """Per key: balance and large-event count of the rows in a window, and a category -> expense map.

    Two chained aggregations over one scan: first by key and category, then by
    key, so every goal type is answered from one row per key. The window is a
    condition inside the sums rather than a filter, so the optimizer cannot
    push it into the date parse and evaluate that parse twice.
    """
    rows = typed.withColumn("_in", in_window).join(thresholds, "ledger_id", "left")
    inside = F.coalesce(F.col("_in"), F.lit(False))
    large = inside & F.col("discretionary") & (F.col("amount").cast("double") > F.col("threshold"))
    signed = F.when(F.col("kind") == "income", F.col("amount")).when(F.col("kind") == "expense", -F.col("amount"))
    per_category = rows.groupBy(*keys, "category").agg(
        F.sum(F.when(inside, signed)).alias("balance"),
        F.count(F.when(large, 1)).alias("events"),
        F.sum(F.when(inside & (F.col("kind") == "expense"), F.col("amount"))).alias("cat_expense"),
    )
    return per_category.groupBy(*keys).agg(
        F.sum("balance").cast("double").alias("balance"),
        F.sum("events").cast("double").alias("events"),
        F.map_from_entries(F.collect_list(F.when(F.col("cat_expense").isNotNull(), F.struct(
            "category", F.col("cat_expense").cast("double"))))).alias("spend"),
    )


def progress_from_totals(month_goals: DataFrame, totals: DataFrame, keys: tuple[str, ...] = ("ledger_id",)) -> DataFrame:
    """Progress and ratio of goals from per-key totals (balance, events, category -> expense map)."""
    joined = month_goals.withColumn("goal_category", strip_ws(F.col("category"))).join(totals, list(keys), "left")
    progress = _progress(
        F.col("goal_type"),
        F.coalesce("balance", F.lit(0.0)),
        F.coalesce("events", F.lit(0.0)),
        F.coalesce(F.element_at(F.col("spend"), F.col("goal_category")), F.lit(0.0)),
    )
    return joined.withColumn("progress", progress).withColumn(
        "ratio", _ratio(F.col("goal_type"), F.col("progress"), F.col("target"))
    )


def goal_progress(goals: DataFrame, typed: DataFrame, thresholds: DataFrame, as_of) -> DataFrame:
    """Month-to-date progress and ratio of the stored goals of ``as_of``'s month."""
    day = date_literal(as_of)
    start = F.trunc(day, "month").cast("timestamp_ntz")
    end = F.date_add(day, 1).cast("timestamp_ntz")
    month_goals = goals.filter(F.col("goal_month") == F.date_format(day, "yyyy-MM"))
    totals = window_totals(
        typed, thresholds, ["ledger_id"], F.col("ts").isNotNull() & (F.col("ts") >= start) & (F.col("ts") < end)
    )
    return progress_from_totals(month_goals, totals).select(
        "ledger_id", "goal_id", "goal_type", "target", "progress", "ratio"
    )


def goal_outcomes(goals: DataFrame, typed: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each stored goal's progress over its whole month, and whether it was met."""
    valid = goals.filter(F.col("goal_month").rlike("^[0-9]{4}-[0-9]{2}$")).withColumn(
        "period", F.try_to_date(F.concat(F.col("goal_month"), F.lit("-01")), "yyyy-MM-dd")
    ).filter(F.col("period").isNotNull())
    # Every month is summed in one conditional aggregation (a few rows per ledger, month and
    # category), then joined to the goals; no filter on the parsed date reaches the scan.
    dated = typed.withColumn("period", F.trunc(F.col("ts").cast("date"), "month"))
    totals = window_totals(dated, thresholds, ["ledger_id", "period"], F.col("ts").isNotNull())
    out = progress_from_totals(valid, totals, ("ledger_id", "period")).select(
        "ledger_id", "goal_month", "goal_id", "goal_type", "target", "progress", "ratio"
    )
    met = (
        F.when(F.col("progress").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("goal_type") == "balance_min", F.col("progress") >= F.col("target"))
        .when(F.col("goal_type").isin("event_count_max", "category_reduce"), F.col("progress") <= F.col("target"))
    )
    return out.withColumn("met", met)


# Reference SQL (DuckDB) for the goal queries with as_of 2026-12-10.
def _goals_sql() -> dict[str, str]:
    from spendlens.operators.monthly import MONTHLY_SQL
    from spendlens.operators.split import SPLIT_CTE
    from spendlens.sources.sheets import METRICS_LATEST_SQL

    goals = f"""
WITH s AS ({MONTHLY_SQL["monthly_summary"]}), r AS ({MONTHLY_SQL["category_ranking"]}), m AS ({METRICS_LATEST_SQL}),
cats AS (SELECT unnest(['飲料', '餐費', '點心/消夜', '居家生活', '娛樂/旅遊/玩具', '服飾/理髮', '3C/家電']) AS category,
                unnest(range(1, 8)) AS cat_no),
g AS (
  SELECT ledger_id, 0 AS type_no, 0 AS cat_no, 'balance_min' AS goal_type,
         CASE WHEN balance > 0 THEN round_even(balance * 0.9, -2)::DOUBLE ELSE 0 END AS target,
         '' AS category, NULL::DOUBLE AS baseline FROM s
  UNION ALL
  SELECT s.ledger_id, 1, 0, 'event_count_max', round_even(m.number, 0), '', NULL FROM s JOIN m USING (ledger_id)
  WHERE m.metric = 'event_lambda_monthly' AND m.number IS NOT NULL AND NOT isnan(m.number)
  UNION ALL
  SELECT r.ledger_id, 2, cats.cat_no, 'category_reduce', round_even(r.amount * 0.9, -1)::DOUBLE, r.category,
         r.amount::DOUBLE FROM r JOIN cats USING (category) WHERE r.amount >= 1000)
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY type_no, cat_no)::INT AS goal_id, goal_type,
       target, category, baseline, DATE '2026-12-01' AS goal_month FROM g"""

    def progress(goal_filter: str, window: str, keys: str, join_on: str, period_expr: str) -> str:
        return f"""
WITH {SPLIT_CTE},
gl AS (SELECT *, regexp_replace(category, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS goal_category, {period_expr} AS period
       FROM sheet_goals WHERE {goal_filter}),
w AS (SELECT t.*, thr.threshold, {"date_trunc('month', ts)::DATE" if keys else "NULL::DATE"} AS period
      FROM t LEFT JOIN thr USING (ledger_id) WHERE ts IS NOT NULL AND {window}),
pl AS (SELECT ledger_id, period,
              coalesce(sum(CASE WHEN kind = 'income' THEN amount WHEN kind = 'expense' THEN -amount END), 0)::DOUBLE AS balance,
              count(*) FILTER (WHERE discretionary AND amount::DOUBLE > threshold)::DOUBLE AS events
       FROM w GROUP BY ALL),
pc AS (SELECT ledger_id, period, category, sum(amount)::DOUBLE AS cat_expense FROM w WHERE kind = 'expense' GROUP BY ALL),
j AS (SELECT gl.*,
             CASE goal_type WHEN 'balance_min' THEN coalesce(pl.balance, 0)
                            WHEN 'event_count_max' THEN coalesce(pl.events, 0)
                            WHEN 'category_reduce' THEN coalesce(pc.cat_expense, 0) END AS progress
      FROM gl LEFT JOIN pl ON gl.ledger_id = pl.ledger_id {join_on.format(a='pl')}
              LEFT JOIN pc ON gl.ledger_id = pc.ledger_id AND pc.category = gl.goal_category {join_on.format(a='pc')})
SELECT *, CASE WHEN goal_type = 'balance_min' THEN least(r, 1) ELSE r END AS ratio FROM (
  SELECT *, CASE WHEN goal_type IN ('balance_min', 'event_count_max', 'category_reduce') AND target IS NOT NULL
                       AND target <> 0 THEN progress / target ELSE 0 END AS r FROM j) x"""

    current = progress(
        "goal_month = '2026-12'", "ts >= TIMESTAMP '2026-12-01' AND ts < TIMESTAMP '2026-12-11'", "", "",
        "NULL::DATE",
    )
    outcomes = progress(
        "regexp_full_match(goal_month, '[0-9]{4}-[0-9]{2}') AND try_strptime(goal_month || '-01', '%Y-%m-%d') IS NOT NULL",
        "true", "period", "AND {a}.period = gl.period", "try_strptime(goal_month || '-01', '%Y-%m-%d')::DATE",
    )
    return {
        "next_month_goals": goals,
        "goal_progress": f"SELECT ledger_id, goal_id, goal_type, target, progress, ratio FROM ({current}) q",
        "goal_outcomes": f"""SELECT ledger_id, goal_month, goal_id, goal_type, target, progress, ratio,
       CASE WHEN progress IS NULL THEN NULL WHEN goal_type = 'balance_min' THEN progress >= target
            WHEN goal_type IN ('event_count_max', 'category_reduce') THEN progress <= target END AS met
FROM ({outcomes}) q""",
    }


GOALS_SQL = _goals_sql()
