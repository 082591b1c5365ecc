"""Routine versus large one-off spending.

Discretionary rows are first collapsed to a *spend cube*: one row per
(ledger, day, category, amount) with a count. Map-side partial aggregation
shrinks a hot ledger long before the shuffle, and every later step (the
exact percentile, the habitual daily series, category support) reads the cube
instead of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config

def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def spend_cube(typed: DataFrame) -> DataFrame:
    """Discretionary rows as (ledger_id, day, category, amount, n, ts_min, ts_max).

    ``day`` is NULL for rows without a readable date; such rows still count
    toward the threshold, the event count and category support.
    """
    return (
        typed.filter(F.col("discretionary"))
        .groupBy("ledger_id", F.to_date("ts").alias("day"), "category", "amount")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ts").alias("ts_min"),
            F.max("ts").alias("ts_max"),
        )
    )


def amount_range(amount: Column) -> Column:
    """The number of the range that an amount lies in; greater amounts never have a smaller number.

    Ranges are about one percent wide, so there are some thousand of them whatever the amounts.
    """
    cents = F.abs(amount).cast("double") * 100
    return (F.signum(amount.cast("double")) * F.floor(64 * F.log2(cents + 1))).cast("long")


def large_threshold(cube: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Exact, linearly interpolated quantile of discretionary amounts per ledger.

    Amounts are counted by range first. Only in the range that holds a ledger's quantile are
    single amounts told apart, so no task holds all amounts of a ledger that many people share.
    """
    ledger = Window.partitionBy("ledger_id")
    position = F.lit(cfg.large_quantile) * (F.sum("n").over(ledger) - 1)
    ranges = cube.groupBy("ledger_id", amount_range(F.col("amount")).alias("range")).agg(
        F.sum("n").alias("n"), F.min("amount").alias("least"), F.max("amount").alias("most"))
    counted = ranges.withColumns({"position": position, "upto": F.sum("n").over(ledger.orderBy("range"))})
    rank = {"below": F.floor("position"), "above": F.ceil("position")}
    holds = {side: (F.col("upto") > r) & (F.col("upto") - F.col("n") <= r) for side, r in rank.items()}
    found = counted.groupBy("ledger_id").agg(
        F.first("position").alias("position"),
        # where the two neighbours lie in different ranges, one ends its range and the other begins the next
        F.max(F.when(holds["below"], F.col("most"))).alias("below"),
        F.min(F.when(holds["above"], F.col("least"))).alias("above"),
        F.max(F.when(holds["below"] & holds["above"] & (F.col("least") < F.col("most")), F.col("range"))).alias("range"),
        F.max(F.when(holds["below"], F.col("upto") - F.col("n"))).alias("before"),
    )
    open_range = found.filter(F.col("range").isNotNull()).select("ledger_id", "range", "position", "before")
    amounts = (
        cube.withColumn("range", amount_range(F.col("amount"))).join(open_range, ["ledger_id", "range"])
        .groupBy("ledger_id", "position", "before", "amount").agg(F.sum("n").alias("n"))
        .withColumn("upto", F.col("before") + F.sum("n").over(ledger.orderBy("amount")))
    )
    single = amounts.groupBy("ledger_id").agg(*[
        F.max(F.when(holds[side], F.col("amount"))).alias(f"single_{side}") for side in rank])
    below, above = (F.coalesce(f"single_{side}", side).cast("double") for side in rank)
    between = (rank["above"] - F.col("position")) * below + (F.col("position") - rank["below"]) * above
    return found.join(single, "ledger_id", "left").select(
        "ledger_id", F.when(below == above, below).when(rank["below"] == F.col("position"), below).otherwise(between).alias("threshold"))


def large_threshold_approx(typed: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mergeable-sketch quantile for very large ledgers; rank error is 1/accuracy of n."""
    return (
        typed.filter(F.col("discretionary"))
        .groupBy("ledger_id")
        .agg(
            F.percentile_approx(F.col("amount").cast("double"), cfg.large_quantile, cfg.approx_accuracy)
            .alias("threshold")
        )
    )


def classify(cube: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach each ledger's threshold and the ``is_large`` flag to the cube."""
    return cube.join(thresholds, "ledger_id").withColumn(
        "is_large", F.col("amount").cast("double") > F.col("threshold")
    )


def split_counts(classified: DataFrame) -> DataFrame:
    """Threshold with the number of large and habitual rows per ledger."""
    return classified.groupBy("ledger_id").agg(
        F.first("threshold").alias("threshold"),
        F.sum(F.when(F.col("is_large"), F.col("n")).otherwise(0)).cast("bigint").alias("large"),
        F.sum(F.when(~F.col("is_large"), F.col("n")).otherwise(0)).cast("bigint").alias("habitual"),
    )


def large_events(typed: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each discretionary row above its ledger's threshold, with its excess."""
    rows = typed.filter(F.col("discretionary")).join(thresholds, "ledger_id")
    amount = F.col("amount").cast("double")
    return rows.filter(amount > F.col("threshold")).select(
        "ledger_id", "row_no", "ts", "category", "amount", (amount - F.col("threshold")).alias("excess")
    )


def event_rate(classified: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Poisson rate of large events per month over each ledger's elapsed history."""
    per_ledger = classified.groupBy("ledger_id").agg(
        F.sum(F.when(F.col("is_large"), F.col("n")).otherwise(0)).cast("bigint").alias("large"),
        F.min("ts_min").alias("first_ts"),
        F.max("ts_max").alias("last_ts"),
    )
    days = F.coalesce(F.timestamp_diff("DAY", F.col("first_ts"), F.col("last_ts")), F.lit(0)).cast("bigint")
    return per_ledger.select(
        "ledger_id",
        "large",
        days.alias("days"),
        (F.col("large") / F.greatest(days / cfg.month_days, F.lit(1.0))).alias("rate"),
    )


def event_month_counts(classified: DataFrame) -> DataFrame:
    """Large events and their amount per ledger and month, empty months included."""
    from spendlens.operators.daily import fill_gaps

    dated = classified.filter(F.col("day").isNotNull()).withColumn("period", F.trunc("day", "month"))
    counts = dated.groupBy("ledger_id", "period").agg(
        F.sum(F.when(F.col("is_large"), F.col("n")).otherwise(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("is_large"), F.col("amount") * F.col("n"))), zero_money()).alias("event_amount"),
    )
    dense = fill_gaps(counts, "ledger_id", "period",
                      {"events": F.col("events"), "event_amount": F.col("event_amount")}, months=True)
    return dense.select(
        "ledger_id",
        "period",
        F.col("events").cast("bigint").alias("events"),
        F.col("event_amount").cast("decimal(28,2)").alias("event_amount"),
    )


def money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), zero_money()).cast("decimal(28,2)")


# Reference SQL (DuckDB). SPLIT_CTE defines t (typed ledger), d (discretionary
# rows), thr (exact threshold) and c (discretionary rows with is_large).
def _split_cte() -> str:
    from spendlens.operators.ledger import TYPED_LEDGER_SQL

    return f"""
t AS ({TYPED_LEDGER_SQL}),
d AS (SELECT * FROM t WHERE discretionary),
thr AS (SELECT ledger_id, quantile_cont(amount::DOUBLE, 0.95) AS threshold FROM d GROUP BY ledger_id),
c AS (SELECT d.*, thr.threshold, amount::DOUBLE > thr.threshold AS is_large FROM d JOIN thr USING (ledger_id))
"""


SPLIT_CTE = _split_cte()

LARGE_THRESHOLD_SQL = f"""
WITH {SPLIT_CTE}
SELECT ledger_id, any_value(threshold) AS threshold,
       count(*) FILTER (WHERE is_large)::BIGINT AS large, count(*) FILTER (WHERE NOT is_large)::BIGINT AS habitual
FROM c GROUP BY ledger_id
"""

LARGE_EVENTS_SQL = f"""
WITH {SPLIT_CTE}
SELECT ledger_id, row_no, ts, category, amount, amount::DOUBLE - threshold AS excess FROM c WHERE is_large
"""

EVENT_RATE_SQL = f"""
WITH {SPLIT_CTE}
SELECT ledger_id, count(*) FILTER (WHERE is_large)::BIGINT AS large,
       coalesce(floor((epoch(max(ts)) - epoch(min(ts))) / 86400), 0)::BIGINT AS days,
       count(*) FILTER (WHERE is_large) / greatest(coalesce(floor((epoch(max(ts)) - epoch(min(ts))) / 86400), 0) / 30.0, 1.0)
         AS rate
FROM c GROUP BY ledger_id
"""

EVENT_MONTH_COUNTS_SQL = f"""
WITH {SPLIT_CTE},
m AS (SELECT ledger_id, date_trunc('month', ts)::DATE AS period, is_large, amount FROM c WHERE ts IS NOT NULL),
b AS (SELECT ledger_id, min(period) lo, max(period) hi FROM m GROUP BY ledger_id),
s AS (SELECT ledger_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS period FROM b),
a AS (SELECT ledger_id, period, count(*) FILTER (WHERE is_large) AS events,
             sum(amount) FILTER (WHERE is_large) AS event_amount FROM m GROUP BY ALL)
SELECT s.ledger_id, s.period, coalesce(events, 0)::BIGINT AS events,
       coalesce(event_amount, 0)::DECIMAL(28,2) AS event_amount
FROM s LEFT JOIN a USING (ledger_id, period)
"""
