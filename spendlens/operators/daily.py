"""Dense daily habitual series and its leak-free predictors.

Everything here runs on one row per ledger and day, so a ten-year ledger is
about 3,650 rows however many transactions it holds. Windows are always
partitioned by ledger; none spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, FEATURE_COLUMNS, Config

def by_day() -> Window:
    """Each ledger's days in order."""
    return Window.partitionBy("ledger_id").orderBy("day")


def habitual_by_day(classified: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Habitual (not large) dated spend summed per ledger, day and optional extra keys."""
    return (
        classified.filter(~F.col("is_large") & F.col("day").isNotNull())
        .groupBy("ledger_id", "day", *by)
        .agg(
            F.sum(F.col("amount") * F.col("n")).alias("amount"),
            F.sum("n").cast("bigint").alias("entries"),
        )
    )


def day_spine(bounds: DataFrame, first: str = "lo", last: str = "hi") -> DataFrame:
    """One row per ledger and calendar day between two date columns."""
    return bounds.select("ledger_id", F.explode(F.sequence(F.col(first), F.col(last))).alias("day"))


def fill_gaps(rows: DataFrame, key: str, col: str, values: dict[str, Column], months: bool = False) -> DataFrame:
    """Densify a series with one row per (key, col): every missing day (or month) gets zero values.

    Each row expands to itself plus the empty steps up to the next row, found
    with ``lead`` over the key's partition; the whole fill is one window and
    one generator, with no spine to join back.
    """
    rows = rows.withColumn("_next", F.lead(col).over(Window.partitionBy(key).orderBy(col)))
    nxt = F.col("_next")
    if months:
        last = F.coalesce(F.add_months(nxt, -1), F.col(col))
        steps = F.sequence(F.col(col), last, F.expr("interval 1 month"))
    else:
        steps = F.sequence(F.col(col), F.coalesce(F.date_sub(nxt, 1), F.col(col)))
    expanded = rows.select("*", F.explode(steps).alias("_step"))
    first = F.col("_step") == F.col(col)
    return expanded.select(
        key, F.col("_step").alias(col), *[F.when(first, v).otherwise(F.lit(0)).alias(name) for name, v in values.items()]
    )


def daily_totals(classified: DataFrame) -> DataFrame:
    """Zero-filled habitual spend per ledger and day, first to last habitual day."""
    totals = habitual_by_day(classified)
    dense = fill_gaps(totals, "ledger_id", "day", {"amount": F.col("amount"), "entries": F.col("entries")})
    return dense.select(
        "ledger_id",
        "day",
        F.col("amount").cast("decimal(28,2)").alias("amount"),
        F.col("entries").cast("bigint").alias("entries"),
    )


def days_to_payday(day: Column, payday: int) -> Column:
    """Days until the next payday; past it, counts through this month's length (no clamp)."""
    d = F.dayofmonth(day)
    return F.when(d <= payday, F.lit(payday) - d).otherwise(F.dayofmonth(F.last_day(day)) - d + payday)


def _calendar_columns(cfg: Config) -> list[Column]:
    weekday = F.weekday("day")
    return [
        weekday.cast("int").alias("weekday"),
        F.when(weekday >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.datediff(F.last_day("day"), F.col("day")).cast("int").alias("days_to_month_end"),
        days_to_payday(F.col("day"), cfg.payday).cast("int").alias("days_to_payday"),
    ]


def _lag_columns() -> list[Column]:
    y = F.col("y")
    return [
        F.lag(y, 1, 0.0).over(by_day()).alias("lag_1"),
        F.lag(y, 7, 0.0).over(by_day()).alias("lag_7"),
        F.coalesce(F.avg(y).over(by_day().rowsBetween(-3, -1)), F.lit(0.0)).alias("mean_3"),
        F.coalesce(F.avg(y).over(by_day().rowsBetween(-7, -1)), F.lit(0.0)).alias("mean_7"),
    ]


def _baseline(cfg: Config) -> Column:
    """Quantile of the previous same-weekday values, else of all previous days.

    On a dense series the fallback is only needed while fewer than
    ``low_min_samples`` weeks have passed, so its frame is bounded to that many
    weeks of rows and never grows with the ledger's history.
    """
    y = F.col("y")
    by_weekday = (
        Window.partitionBy("ledger_id", F.weekday("day")).orderBy("day").rowsBetween(-cfg.low_lookback, -1)
    )
    recent = by_day().rowsBetween(-7 * cfg.low_min_samples, -1)
    same_weekday = F.when(
        F.count(y).over(by_weekday) >= cfg.low_min_samples, F.percentile(y, cfg.low_quantile).over(by_weekday)
    )
    all_previous = F.when(
        F.count(y).over(recent) >= cfg.low_min_samples, F.percentile(y, cfg.low_quantile).over(recent)
    )
    return F.coalesce(same_weekday, all_previous)


def feature_table(daily: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The daily series with every predictor, computed in one partitioning by ledger.

    All windows are partitioned by ``ledger_id`` (the weekday window by
    ledger and weekday, which the same hash partitioning satisfies), so the
    whole table costs a single shuffle of the daily rows.
    """
    series = daily.select("ledger_id", "day", F.col("amount").cast("double").alias("y"))
    base = series.select("*", *_calendar_columns(cfg), *_lag_columns(), _baseline(cfg).alias("baseline"))
    flagged = base.withColumn(
        "is_low_raw", F.when(F.col("y") < F.col("baseline"), 1).otherwise(0).cast("int")
    ).withColumn("is_low", F.lag("is_low_raw", 1, 0).over(by_day()).cast("int"))
    indexed = flagged.withColumn("pos", F.row_number().over(by_day()))
    last_break = F.max(F.when(F.col("is_low") == 0, F.col("pos"))).over(
        by_day().rowsBetween(Window.unboundedPreceding, 0)
    )
    return indexed.withColumn("low_streak", (F.col("pos") - last_break).cast("int")).drop("pos")


def calendar_features(daily: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Weekday (Monday 0), weekend flag, days to month end and days to payday."""
    return daily.select("ledger_id", "day", *_calendar_columns(cfg))


def lag_features(daily: DataFrame) -> DataFrame:
    """Amounts 1 and 7 days back and trailing means of the 3 and 7 days before."""
    return daily.select("ledger_id", "day", F.col("amount").cast("double").alias("y")).select(
        "ledger_id", "day", *_lag_columns()
    )


def low_spend_flags(daily: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Leak-free low-spend baseline, the raw and shifted low flags, and the running streak."""
    return feature_table(daily, cfg).select("ledger_id", "day", "baseline", "is_low_raw", "is_low", "low_streak")


def streak_rates(flags: DataFrame) -> DataFrame:
    """Share of days that are low, low after the shift, and in streaks of at least 2 and 3."""
    return flags.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("is_low_raw").alias("low_raw_rate"),
        F.avg("is_low").alias("low_rate"),
        F.avg(F.when(F.col("low_streak") >= 2, 1).otherwise(0)).alias("streak2_rate"),
        F.avg(F.when(F.col("low_streak") >= 3, 1).otherwise(0)).alias("streak3_rate"),
    )


def model_frame(daily: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Daily target with the nine predictors, warm-up days dropped and renumbered from 0."""
    kept = feature_table(daily, cfg).filter(F.col("baseline").isNotNull())
    return kept.select(
        "ledger_id",
        (F.row_number().over(by_day()) - 1).cast("int").alias("idx"),
        "day",
        "y",
        *FEATURE_COLUMNS,
    )


# Reference SQL (DuckDB). DAILY_CTE extends the split CTE with daily (the dense
# habitual series) and feat (the series with every predictor).
def _daily_cte() -> str:
    from spendlens.operators.split import SPLIT_CTE

    return f"""
{SPLIT_CTE},
h AS (SELECT ledger_id, ts::DATE AS day, amount FROM c WHERE NOT is_large AND ts IS NOT NULL),
hb AS (SELECT ledger_id, min(day) lo, max(day) hi FROM h GROUP BY ledger_id),
hs AS (SELECT ledger_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM hb),
ha AS (SELECT ledger_id, day, sum(amount) amount, count(*) entries FROM h GROUP BY ALL),
daily AS (SELECT hs.ledger_id, hs.day, coalesce(ha.amount, 0)::DECIMAL(28,2) AS amount,
                 coalesce(ha.entries, 0)::BIGINT AS entries FROM hs LEFT JOIN ha USING (ledger_id, day)),
f0 AS (
  SELECT ledger_id, day, amount::DOUBLE AS y, (isodow(day) - 1)::INT AS weekday,
         (CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END)::INT AS is_weekend,
         (day(last_day(day)) - day(day))::INT AS days_to_month_end,
         (CASE WHEN day(day) <= 5 THEN 5 - day(day) ELSE day(last_day(day)) - day(day) + 5 END)::INT AS days_to_payday,
         coalesce(lag(amount::DOUBLE, 1) OVER w, 0) AS lag_1,
         coalesce(lag(amount::DOUBLE, 7) OVER w, 0) AS lag_7,
         coalesce(avg(amount::DOUBLE) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS mean_3,
         coalesce(avg(amount::DOUBLE) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS mean_7,
         CASE WHEN count(*) OVER (PARTITION BY ledger_id, isodow(day) ORDER BY day
                                  ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) >= 4
              THEN quantile_cont(amount::DOUBLE, 0.25) OVER (PARTITION BY ledger_id, isodow(day) ORDER BY day
                                  ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
              WHEN count(*) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 4
              THEN quantile_cont(amount::DOUBLE, 0.25) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         END AS baseline,
         row_number() OVER w AS pos
  FROM daily WINDOW w AS (PARTITION BY ledger_id ORDER BY day)),
f1 AS (SELECT *, (CASE WHEN y < baseline THEN 1 ELSE 0 END)::INT AS is_low_raw FROM f0),
f2 AS (SELECT *, coalesce(lag(is_low_raw, 1) OVER (PARTITION BY ledger_id ORDER BY day), 0)::INT AS is_low FROM f1),
feat AS (SELECT *, (pos - max(CASE WHEN is_low = 0 THEN pos END)
                    OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT
                   AS low_streak FROM f2),
mf AS (SELECT ledger_id, (row_number() OVER (PARTITION BY ledger_id ORDER BY day) - 1)::INT AS idx, day, y,
              weekday, is_weekend, lag_1, lag_7, mean_3, mean_7, days_to_month_end, days_to_payday, low_streak
       FROM feat WHERE baseline IS NOT NULL)
"""


DAILY_CTE = _daily_cte()

DAILY_TOTALS_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"
CALENDAR_FEATURES_SQL = (
    f"WITH {DAILY_CTE} SELECT ledger_id, day, weekday, is_weekend, days_to_month_end, days_to_payday FROM feat"
)
LAG_FEATURES_SQL = f"WITH {DAILY_CTE} SELECT ledger_id, day, lag_1, lag_7, mean_3, mean_7 FROM feat"
LOW_SPEND_FLAGS_SQL = (
    f"WITH {DAILY_CTE} SELECT ledger_id, day, baseline, is_low_raw, is_low, low_streak FROM feat"
)
STREAK_RATES_SQL = f"""
WITH {DAILY_CTE}
SELECT ledger_id, count(*)::BIGINT AS days, avg(is_low_raw) AS low_raw_rate, avg(is_low) AS low_rate,
       avg(CASE WHEN low_streak >= 2 THEN 1 ELSE 0 END) AS streak2_rate,
       avg(CASE WHEN low_streak >= 3 THEN 1 ELSE 0 END) AS streak3_rate
FROM feat GROUP BY ledger_id
"""
MODEL_FRAME_SQL = f"WITH {DAILY_CTE} SELECT * FROM mf"
