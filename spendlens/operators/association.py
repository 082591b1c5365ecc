"""Which spending categories move together, on the same day and one to three days apart.

The day-by-category matrix is built from the spend cube and standardised per
category. Correlations read the matrix's non-zero cells only, because
zero-filled days add nothing to a sum. Each category's own sums are exact
decimals until the final division; the sums of products of two categories come
from one matrix product per ledger and lag. Together they give Pearson's r for
the whole zero-filled span, lagged sub-spans included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config
from spendlens.functions.stats import pearson_p_value
from spendlens.operators.daily import day_spine


def frequent_categories(classified: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Discretionary categories with at least ``min_category_rows`` habitual rows (undated rows count)."""
    return (
        classified.filter(~F.col("is_large"))
        .groupBy("ledger_id", "category")
        .agg(F.sum("n").cast("bigint").alias("habitual_rows"))
        .filter(F.col("habitual_rows") >= cfg.min_category_rows)
    )


def category_matrix(classified: DataFrame, frequent: DataFrame) -> DataFrame:
    """Habitual spend per (ledger, day, frequent category), zero-filled over the span of those rows."""
    rows = classified.filter(~F.col("is_large") & F.col("day").isNotNull()).join(
        frequent.select("ledger_id", "category"), ["ledger_id", "category"], "left_semi"
    )
    sums = rows.groupBy("ledger_id", "day", "category").agg(F.sum(F.col("amount") * F.col("n")).alias("amount"))
    bounds = sums.groupBy("ledger_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = day_spine(bounds).join(frequent.select("ledger_id", "category"), "ledger_id")
    return grid.join(sums, ["ledger_id", "day", "category"], "left").select(
        "ledger_id", "day", "category", F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount")
    )


def day_standardize(matrix: DataFrame) -> DataFrame:
    """z = (amount - mean) / scale per (ledger, category), population deviation, 0 counted as 1."""
    by_cat = Window.partitionBy("ledger_id", "category")
    x = F.col("amount").cast("double")
    sd = F.stddev_pop(x).over(by_cat)
    constant = F.min(x).over(by_cat) == F.max(x).over(by_cat)
    scale = F.when(constant | (sd == 0), 1.0).otherwise(sd)
    mean = F.avg(x).over(by_cat)
    return matrix.select(
        "ledger_id", "day", "category", ((x - mean) / scale).alias("z"), mean.alias("mean"), scale.alias("scale"),
        constant.alias("constant"),
    )


def sparse_cells(classified: DataFrame, frequent: DataFrame) -> DataFrame:
    """The non-zero cells of the day x category matrix, with each ledger's span (lo, hi, days).

    Zero-filled days add nothing to a sum of products, so correlations are
    built from these cells alone.
    """
    rows = classified.filter(~F.col("is_large") & F.col("day").isNotNull()).join(
        frequent.select("ledger_id", "category"), ["ledger_id", "category"], "left_semi"
    )
    cells = rows.groupBy("ledger_id", "day", "category").agg(F.sum(F.col("amount") * F.col("n")).alias("v"))
    span = Window.partitionBy("ledger_id")
    return cells.select(
        "*",
        F.min("day").over(span).alias("lo"),
        F.max("day").over(span).alias("hi"),
    ).withColumn("days", F.datediff("hi", "lo") + 1)


def category_scaler(cells: DataFrame, frequent: DataFrame) -> DataFrame:
    """Mean and scale of every frequent category over its ledger's span (lo to hi), as in ``day_standardize``.

    Built from the non-zero cells and exact per-category sums, so the dense day x category table is
    never materialised.
    """
    span = cells.select("ledger_id", "lo", "hi", "days").distinct()
    sums = cells.groupBy("ledger_id", "category").agg(
        F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("q"), F.count("v").alias("c"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax"),
    )
    stats = frequent.select("ledger_id", "category").join(span, "ledger_id").join(
        sums, ["ledger_id", "category"], "left"
    )
    n = F.col("days")
    s_, q_ = F.coalesce(F.col("s"), F.lit(0)), F.coalesce(F.col("q"), F.lit(0))
    zeros = n - F.coalesce(F.col("c"), F.lit(0))
    low = F.when(zeros > 0, F.least(F.coalesce(F.col("vmin"), F.lit(0)), F.lit(0))).otherwise(F.col("vmin"))
    high = F.when(zeros > 0, F.greatest(F.coalesce(F.col("vmax"), F.lit(0)), F.lit(0))).otherwise(F.col("vmax"))
    variance = (n * q_ - s_ * s_).cast("double") / (n.cast("double") * n.cast("double"))
    scale = F.when((low == high) | (variance <= 0), F.lit(1.0)).otherwise(F.sqrt(variance))
    return stats.select("ledger_id", "category", (s_.cast("double") / n).alias("mean"), scale.alias("scale"), "lo", "hi")


def day_vectors(cells: DataFrame, frequent: DataFrame) -> DataFrame:
    """One row per ledger and span day: the standardised spend vector over frequent categories (name order).

    An absent cell is a zero, whose z is -mean/scale. ``total`` is the day's habitual spend in money.
    """
    per_ledger = category_scaler(cells, frequent).groupBy("ledger_id").agg(
        F.array_sort(F.collect_list(F.struct("category", "mean", "scale"))).alias("dims"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
    )
    per_day = cells.groupBy("ledger_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("category", F.col("v").cast("double")))).alias("spend"),
        F.sum("v").cast("double").alias("total"),
    )
    days = per_ledger.select("ledger_id", "dims", F.explode(F.sequence("lo", "hi")).alias("day"))
    joined = days.join(per_day, ["ledger_id", "day"], "left")
    z = F.transform(
        "dims", lambda d: (F.coalesce(F.element_at(F.col("spend"), d["category"]), F.lit(0.0)) - d["mean"]) / d["scale"]
    )
    return joined.select("ledger_id", "day", z.alias("z"), F.coalesce("total", F.lit(0.0)).alias("total"))


def _side_stats(cells: DataFrame, keep: Column, suffix: str, keys: list[str]) -> DataFrame:
    """Exact sums of one series over a sub-span: sum, sum of squares, non-zero count, min and max."""
    v = F.when(keep, F.col("v"))
    return cells.groupBy(*keys).agg(
        F.sum(v).alias(f"s{suffix}"),
        F.sum(v * v).alias(f"q{suffix}"),
        F.count(v).alias(f"c{suffix}"),
        F.min(v).alias(f"lo{suffix}"),
        F.max(v).alias(f"hi{suffix}"),
    )


def _pearson(n: Column, sa: str, sb: str, qa: str, qb: str, sab: str, ca: str, cb: str, la: str, ha: str,
             lb: str, hb: str) -> Column:
    """Pearson r of two zero-filled series over n days from their exact non-zero sums; NULL if one is constant."""

    def constant(c: str, lo: str, hi: str) -> Column:
        zeros = n - F.coalesce(F.col(c), F.lit(0))
        low = F.when(zeros > 0, F.least(F.coalesce(F.col(lo), F.lit(0)), F.lit(0))).otherwise(F.col(lo))
        high = F.when(zeros > 0, F.greatest(F.coalesce(F.col(hi), F.lit(0)), F.lit(0))).otherwise(F.col(hi))
        return low == high

    def d(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    nd = n.cast("double")
    cov = nd * d(sab) - d(sa) * d(sb)
    va = nd * d(qa) - d(sa) * d(sa)
    vb = nd * d(qb) - d(sb) * d(sb)
    r = F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0))
    return F.when(~constant(ca, la, ha) & ~constant(cb, lb, hb), r)


def _category_pairs(cells: DataFrame, frequent: DataFrame, ordered: bool) -> DataFrame:
    """Every pair of a ledger's frequent categories (a < b, or a != b when ``ordered``) with the span length."""
    span = cells.select("ledger_id", "days").distinct()
    a = frequent.select("ledger_id", F.col("category").alias("cat_a"))
    b = frequent.select("ledger_id", F.col("category").alias("cat_b"))
    pairs = a.join(b, "ledger_id").filter(
        (F.col("cat_a") != F.col("cat_b")) if ordered else (F.col("cat_a") < F.col("cat_b"))
    )
    return pairs.join(span, "ledger_id")


def _cross_sums(cells: DataFrame, lags: tuple[int, ...]) -> DataFrame:
    """Sum over days of a(t) * b(t + lag) for every ordered pair of a ledger's categories and each lag.

    One ledger's cells are laid out by day and category at a time, so that no cell is joined with
    another. The layout is bounded by the ledger's span and its frequent categories.
    """
    def multiply(rows: pa.Table) -> pa.Table:
        names, place = np.unique(rows["category"].to_numpy(zero_copy_only=False), return_inverse=True)
        day = rows["at"].to_numpy()
        spend = np.zeros((day.max() + 1, len(names)))
        np.add.at(spend, (day, place), rows["v"].to_numpy())
        sums = [(spend[:max(len(spend) - lag, 0)].T @ spend[lag:]).ravel() for lag in lags]
        pairs = len(names) ** 2
        return pa.table({
            "ledger_id": rows["ledger_id"].take(np.zeros(pairs * len(lags), int)),
            "cat_a": pa.array(np.tile(np.repeat(names, len(names)), len(lags)), pa.string()),
            "cat_b": pa.array(np.tile(names, len(names) * len(lags)), pa.string()),
            "lag": pa.array(np.repeat(lags, pairs), pa.int32()),
            "sab": pa.array(np.concatenate(sums), pa.float64()),
        })

    return cells.select("ledger_id", "category", F.datediff("day", "lo").alias("at"), F.col("v").cast("double").alias("v")).groupBy(
        "ledger_id").applyInArrow(multiply, "ledger_id long, cat_a string, cat_b string, lag int, sab double")


def category_corr(cells: DataFrame, frequent: DataFrame) -> DataFrame:
    """Same-day Pearson r for every pair of frequent categories (cat_a < cat_b), zero days included."""
    keys = ["ledger_id", "category"]
    stats = _side_stats(cells, F.lit(True), "", keys)
    cross = _cross_sums(cells, (0,)).drop("lag")

    def side(x: str) -> DataFrame:
        return stats.select("ledger_id", F.col("category").alias(f"cat_{x}"),
                            *[F.col(c).alias(f"{c}{x}") for c in ("s", "q", "c", "lo", "hi")])

    joined = (
        _category_pairs(cells, frequent, ordered=False)
        .join(side("a"), ["ledger_id", "cat_a"], "left")
        .join(side("b"), ["ledger_id", "cat_b"], "left")
        .join(cross, ["ledger_id", "cat_a", "cat_b"], "left")
    )
    r = _pearson(F.col("days"), "sa", "sb", "qa", "qb", "sab", "ca", "cb", "loa", "hia", "lob", "hib")
    return joined.select("ledger_id", "cat_a", "cat_b", r.alias("r"), F.col("days").cast("bigint").alias("days"))


def corr_matrix_report(cells: DataFrame, frequent: DataFrame, corr: DataFrame) -> DataFrame:
    """The full symmetric matrix: both orders of every pair and the diagonal (NULL for a constant series)."""
    stats = _side_stats(cells, F.lit(True), "", ["ledger_id", "category"])
    span = cells.select("ledger_id", "days").distinct()
    diag = frequent.select("ledger_id", "category").join(span, "ledger_id").join(
        stats, ["ledger_id", "category"], "left"
    )
    zeros = F.col("days") - F.coalesce(F.col("c"), F.lit(0))
    low = F.when(zeros > 0, F.least(F.coalesce(F.col("lo"), F.lit(0)), F.lit(0))).otherwise(F.col("lo"))
    high = F.when(zeros > 0, F.greatest(F.coalesce(F.col("hi"), F.lit(0)), F.lit(0))).otherwise(F.col("hi"))
    diagonal = diag.select(
        "ledger_id", F.col("category").alias("row_cat"), F.col("category").alias("col_cat"),
        F.when(low != high, F.lit(1.0)).alias("r"),
    )
    upper = corr.select("ledger_id", F.col("cat_a").alias("row_cat"), F.col("cat_b").alias("col_cat"), "r")
    lower = corr.select("ledger_id", F.col("cat_b").alias("row_cat"), F.col("cat_a").alias("col_cat"), "r")
    return diagonal.unionByName(upper).unionByName(lower)


def lagged_corr(cells: DataFrame, frequent: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """r of a(t) with b(t + lag) for a != b and each lag, over the n days with both in the span, with its p-value."""
    lags = F.array(*[F.lit(lag) for lag in cfg.corr_lags])
    with_lag = cells.select("*", F.explode(lags).alias("lag"))
    keys = ["ledger_id", "category", "lag"]
    leads = _side_stats(with_lag, F.col("day") <= F.date_sub("hi", F.col("lag")), "", keys)
    follows = _side_stats(with_lag, F.col("day") >= F.date_add("lo", F.col("lag")), "", keys)
    cross = _cross_sums(cells, cfg.corr_lags)

    def side(stats: DataFrame, x: str) -> DataFrame:
        return stats.select("ledger_id", "lag", F.col("category").alias(f"cat_{x}"),
                            *[F.col(c).alias(f"{c}{x}") for c in ("s", "q", "c", "lo", "hi")])

    pairs = _category_pairs(cells, frequent, ordered=True).select(
        "*", F.explode(lags).alias("lag")
    ).withColumn("n", (F.col("days") - F.col("lag")).cast("bigint")).filter(F.col("n") >= cfg.min_lag_pairs)
    joined = (
        pairs.join(side(leads, "a"), ["ledger_id", "lag", "cat_a"], "left")
        .join(side(follows, "b"), ["ledger_id", "lag", "cat_b"], "left")
        .join(cross, ["ledger_id", "cat_a", "cat_b", "lag"], "left")
    )
    r = _pearson(F.col("n"), "sa", "sb", "qa", "qb", "sab", "ca", "cb", "loa", "hia", "lob", "hib")
    out = joined.select("ledger_id", "cat_a", "cat_b", F.col("lag").cast("int").alias("lag"), "n", r.alias("r"))
    return _with_p_value(out, cfg)


def _with_p_value(pairs: DataFrame, cfg: Config) -> DataFrame:
    return pairs.withColumn("p", pearson_p_value(F.col("r"), F.col("n"))).withColumn(
        "significant", F.coalesce(F.col("p") < cfg.significance, F.lit(False))
    )


def top_corr_pairs(corr: DataFrame, k: int = 10) -> DataFrame:
    """The k strongest same-day pairs per ledger by |r|; NULL r ranks last."""
    order = Window.partitionBy("ledger_id").orderBy(F.desc_nulls_last(F.abs("r")), "cat_a", "cat_b")
    ranked = corr.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        "ledger_id", F.col("rank").cast("int").alias("rank"), "cat_a", "cat_b",
        F.concat("cat_a", F.lit("×"), "cat_b").alias("label"), "r",
    )


def top_lagged_pairs(lagged: DataFrame, k: int = 10, cfg: Config = DEFAULT) -> DataFrame:
    """The k strongest lead-lag pairs per ledger by |r|, then lag, then names; NULL r ranks last.

    p-values cost far more than ranking, so they are computed for the ranked pairs and not for all.
    """
    order = Window.partitionBy("ledger_id").orderBy(F.desc_nulls_last(F.abs("r")), "lag", "cat_a", "cat_b")
    pairs = lagged.select("ledger_id", "cat_a", "cat_b", "lag", "n", "r")
    ranked = _with_p_value(pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), cfg)
    label = F.concat(F.col("cat_a"), F.lit("(t)→"), F.col("cat_b"), F.lit("(t+"), F.col("lag").cast("string"),
                     F.lit(")"))
    return ranked.select(
        "ledger_id", F.col("rank").cast("int").alias("rank"), "cat_a", "cat_b", "lag", label.alias("label"), "r", "p",
        "significant",
    )


# Reference SQL (DuckDB) for the association queries (the p-value series is not restated in SQL).
def _association_sql() -> dict[str, str]:
    from spendlens.operators.split import SPLIT_CTE

    cte = f"""
{SPLIT_CTE},
fq AS (SELECT ledger_id, category, count(*)::BIGINT AS habitual_rows FROM c WHERE NOT is_large GROUP BY ALL
       HAVING count(*) >= 20),
hr AS (SELECT c.ledger_id, ts::DATE AS day, c.category, amount FROM c JOIN fq USING (ledger_id, category)
       WHERE NOT is_large AND ts IS NOT NULL),
mb AS (SELECT ledger_id, min(day) lo, max(day) hi FROM hr GROUP BY ledger_id),
ms AS (SELECT ledger_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM mb),
ma AS (SELECT ledger_id, day, category, sum(amount) AS amount FROM hr GROUP BY ALL),
mx AS (SELECT ms.ledger_id, ms.day, fq.category, coalesce(ma.amount, 0)::DECIMAL(28,2) AS amount
       FROM ms JOIN fq USING (ledger_id) LEFT JOIN ma USING (ledger_id, day, category)),
st AS (SELECT *, avg(amount::DOUBLE) OVER w AS mean,
              CASE WHEN min(amount) OVER w = max(amount) OVER w OR stddev_pop(amount::DOUBLE) OVER w = 0 THEN 1
                   ELSE stddev_pop(amount::DOUBLE) OVER w END AS scale,
              min(amount) OVER w = max(amount) OVER w AS constant
       FROM mx WINDOW w AS (PARTITION BY ledger_id, category)),
cc AS (SELECT a.ledger_id, a.category AS cat_a, b.category AS cat_b,
              CASE WHEN NOT (bool_or(a.constant) OR bool_or(b.constant))
                   THEN corr(a.amount::DOUBLE, b.amount::DOUBLE) END AS r, count(*)::BIGINT AS days
       FROM st a JOIN st b ON a.ledger_id = b.ledger_id AND a.day = b.day AND a.category < b.category GROUP BY ALL)"""
    # Lagged pairs on the dense matrix; the t-series terms in closed form: even degrees of freedom
    # add c^j * C(2j, j) / 4^j, odd ones c^j * 4^j * (j!)^2 / (2j+1)!.
    lagged = f"""WITH {cte},
lg AS (SELECT unnest([1, 2, 3])::INTEGER AS lag),
pr AS (SELECT a.ledger_id, a.category AS cat_a, b.category AS cat_b, lg.lag, count(*)::BIGINT AS n,
              CASE WHEN min(a.amount) = max(a.amount) OR min(b.amount) = max(b.amount) THEN NULL
                   ELSE corr(a.amount::DOUBLE, b.amount::DOUBLE) END AS r
       FROM mx a CROSS JOIN lg JOIN mx b ON a.ledger_id = b.ledger_id AND b.day = a.day + lg.lag
                                        AND a.category <> b.category
       GROUP BY ALL HAVING count(*) >= 30),
pv AS (SELECT *, n - 2 AS nu, abs(r) AS s, 1 - r * r AS c FROM pr),
ps AS (SELECT *,
         CASE WHEN r IS NULL THEN NULL
              WHEN nu % 2 = 0 THEN 1 - s * (1 + coalesce((SELECT sum(CASE WHEN c = 0 THEN 0 ELSE
                     exp(j * ln(c) + lgamma(2 * j + 1) - 2 * lgamma(j + 1) - j * ln(4)) END)
                     FROM range(1, nu // 2) t(j)), 0))
              ELSE 1 - 2 / pi() * (asin(s) + CASE WHEN (nu - 1) // 2 >= 1 THEN s * sqrt(c) * (1 + coalesce((SELECT
                     sum(CASE WHEN c = 0 THEN 0 ELSE exp(j * ln(c) + j * ln(4) + 2 * lgamma(j + 1) - lgamma(2 * j + 2)) END)
                     FROM range(1, (nu - 1) // 2) t(j)), 0)) ELSE 0 END)
         END AS p_raw FROM pv)
SELECT ledger_id, cat_a, cat_b, lag, n, r, least(greatest(p_raw, 0), 1) AS p,
       coalesce(least(greatest(p_raw, 0), 1) < 0.05, false) AS significant
FROM ps"""
    top_lagged = f"""WITH lagged AS ({lagged}),
rk AS (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY abs(r) DESC NULLS LAST, lag, cat_a, cat_b)::INT
               AS rank FROM lagged)
SELECT ledger_id, rank, cat_a, cat_b, lag, cat_a || '(t)→' || cat_b || '(t+' || lag || ')' AS label, r, p, significant
FROM rk WHERE rank <= 10"""
    return {
        "lagged_corr": lagged,
        "top_lagged_pairs": top_lagged,
        "frequent_categories": f"WITH {cte} SELECT * FROM fq",
        "category_matrix": f"WITH {cte} SELECT * FROM mx",
        "day_standardize": f"WITH {cte} SELECT ledger_id, day, category, (amount::DOUBLE - mean) / scale AS z, mean, "
                           "scale FROM st",
        "category_corr": f"WITH {cte} SELECT * FROM cc",
        "corr_matrix_report": f"""WITH {cte}
SELECT ledger_id, cat_a AS row_cat, cat_b AS col_cat, r FROM cc UNION ALL
SELECT ledger_id, cat_b, cat_a, r FROM cc UNION ALL
SELECT DISTINCT ledger_id, category, category, CASE WHEN NOT constant THEN 1.0 END FROM st""",
        "top_corr_pairs": f"""WITH {cte}, rk AS (
  SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY abs(r) DESC NULLS LAST, cat_a, cat_b)::INT AS rank FROM cc)
SELECT ledger_id, rank, cat_a, cat_b, cat_a || '×' || cat_b AS label, r FROM rk WHERE rank <= 10""",
    }


ASSOCIATION_SQL = _association_sql()
