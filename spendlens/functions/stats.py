"""Statistical column expressions that Spark lacks: the t-test p-value of a Pearson correlation.

``pearson_p_value_series`` states the exact finite series with Spark's
higher-order functions; ``pearson_p_value`` evaluates the same series for a
whole Arrow batch with numpy, which is much faster when n is large.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _series(c: Column, terms: Column, ratio) -> Column:
    """1 + sum_{j=1}^{terms-1} prod_{i<=j} ratio(i), the finite series of the t distribution."""
    step = F.aggregate(
        F.sequence(F.lit(1), F.greatest(terms - 1, F.lit(1))),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, j: F.struct(
            (acc["term"] * c * ratio(j)).alias("term"), (acc["total"] + acc["term"] * c * ratio(j)).alias("total")
        ),
        lambda acc: acc["total"],
    )
    return F.when(terms <= 0, F.lit(0.0)).when(terms == 1, F.lit(1.0)).otherwise(step)


def pearson_p_value_series(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r over n pairs, from Student's t with n - 2 degrees of freedom.

    Uses the closed finite series of the t distribution function
    (Abramowitz and Stegun 26.7.3 and 26.7.4) with s = |r| and c = 1 - r^2,
    which is exact for integer degrees of freedom.
    """
    nu = n - 2
    s = F.abs(r)
    c = F.lit(1.0) - r * r
    even = s * _series(c, F.floor(nu / 2).cast("int"), lambda j: (2 * j - 1) / (2 * j))
    odd = F.lit(2.0 / math.pi) * (
        F.asin(s) + s * F.sqrt(c) * _series(c, F.floor((nu - 1) / 2).cast("int"), lambda j: (2 * j) / (2 * j + 1))
    )
    a = F.when(nu % 2 == 0, even).otherwise(odd)
    p = F.least(F.greatest(F.lit(1.0) - a, F.lit(0.0)), F.lit(1.0))
    return F.when(r.isNotNull() & (nu >= 1), p)


def pearson_p(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised two-sided p-values of Pearson r over n pairs (the same exact series, all rows at once)."""
    r = r.to_numpy(dtype=float)
    nu = n.to_numpy(dtype=float) - 2
    s = np.abs(r)
    c = 1.0 - r * r
    even = np.mod(nu, 2) == 0
    terms = np.where(even, np.floor(nu / 2), np.floor((nu - 1) / 2))
    total = np.where(terms >= 1, 1.0, 0.0)
    term = np.ones_like(r)
    top = int(np.nanmax(terms)) if len(terms) and np.isfinite(np.nanmax(terms)) else 0
    for j in range(1, top):
        term = term * c * np.where(even, (2 * j - 1) / (2 * j), (2 * j) / (2 * j + 1))
        total = total + np.where(j < terms, term, 0.0)
    with np.errstate(invalid="ignore"):
        a = np.where(even, s * total, (2.0 / math.pi) * (np.arcsin(np.clip(s, 0, 1)) + s * np.sqrt(np.clip(c, 0, 1)) * total))
    p = np.clip(1.0 - a, 0.0, 1.0)
    p[np.isnan(r) | (nu < 1)] = np.nan
    return pd.Series(p)


def pearson_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r over n pairs, from Student's t with n - 2 degrees of freedom.

    Spark has no t distribution, so the exact finite series (see
    ``pearson_p_value_series``) is evaluated here as an Arrow-batched pandas
    UDF: a numpy loop over series terms for a whole batch of rows, instead of
    a per-row interpreted loop of up to n/2 iterations. NULL r gives NULL.
    """
    p = F.pandas_udf(pearson_p, "double")(r.cast("double"), n.cast("double"))
    return F.when(r.isNotNull() & ((n - 2) >= 1), p)
