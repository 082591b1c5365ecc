"""Spending patterns: cluster each ledger's days, label days with stored centroids, profile and name them.

Clustering needs iterative fits, so each ledger runs k-means in a grouped
pandas function. A group holds one ledger's *days* (bounded by the
calendar span, never by its transaction count), and identical day vectors
(typically the many zero days) are collapsed into one weighted point first.
Labelling days with stored centroids and profiling are plain Spark
expressions: each day carries its ledger's centroid array and the nearest one
is found with higher-order array functions, so no day is paired with
another day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT, Config

# --- numeric kernels (run inside grouped pandas functions) ---------------------------------


def unique_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows, their multiplicities, and the index of each original row's distinct row."""
    uniq, inverse, counts = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    return uniq, counts.astype(float), inverse.reshape(-1)


def kmeans(x: np.ndarray, w: np.ndarray, k: int, seed: int, restarts: int):
    """Weighted k-means++ with Lloyd iterations, best of ``restarts`` by inertia; returns (labels, centers).

    Each start runs until no point changes its cluster or the inertia no longer falls, which it can do
    finitely often only. Points are laid out along the last axis, where numpy reduces over clusters fastest.
    """
    columns, weighted, share = np.ascontiguousarray(x.T), x * w[:, None], w / w.sum()
    norms = (x * x).sum(1)

    def sq_dist(c: np.ndarray) -> np.ndarray:
        d = norms - (2.0 * c) @ columns
        d += (c * c).sum(1)[:, None]
        return np.maximum(d, 0.0, out=d)

    best = None
    for start in range(restarts):
        rng = np.random.default_rng([seed, k, start])
        centers = np.empty((k, x.shape[1]))
        centers[0] = x[rng.choice(len(x), p=share)]
        nearest = np.full(len(x), np.inf)
        for j in range(1, k):
            nearest = np.minimum(nearest, sq_dist(centers[j - 1:j])[0])
            d2 = nearest * w
            total = d2.sum()
            centers[j] = x[rng.choice(len(x), p=d2 / total) if total > 0 else rng.integers(len(x))]
        inertia, before = np.inf, None
        while True:
            d2 = sq_dist(centers)
            nearest = d2.min(0)
            member = d2 == nearest
            if np.count_nonzero(member) > len(x):  # equally near to several centers: the first one counts
                member &= member.cumsum(0) == 1
            now = float(nearest @ w)
            if not now < inertia:
                break
            inertia = now
            if before is not None and np.array_equal(member, before):
                break
            before = member
            ones = member.astype(float)
            mass, sums = ones @ w, ones @ weighted
            for j in np.flatnonzero(mass <= 0):
                sums[j] = x[(nearest * w).argmax()]
                mass[j] = 1.0
                before = None  # the new center can draw points although none has moved yet
            centers = sums / mass[:, None]
        if best is None or inertia < best[0] - 1e-9:
            best = (inertia, member.argmax(0), centers)
    return best[1], best[2]


#: Distances are computed for so many points at a time, so that they stay in the processor's cache.
STEP = 256


def silhouette_scores(x: np.ndarray, w: np.ndarray, labelings: list[np.ndarray], some: slice) -> list[np.ndarray]:
    """Silhouettes (Euclidean, singletons score 0) of some of the weighted distinct points, measured against all.

    One array for each way to label the points; the distances, which cost the most, are computed once for all of them.
    """
    clusters = [np.unique(labels) for labels in labelings]
    members = [(labels[:, None] == c) * w[:, None] for labels, c in zip(labelings, clusters)]
    every, norms, columns = np.concatenate(members, axis=1), (x * x).sum(1), np.ascontiguousarray(x.T)
    lo, hi, _ = some.indices(len(x))
    sums = np.empty((hi - lo, every.shape[1]))
    for at in range(lo, hi, STEP):
        to = min(at + STEP, hi)
        d = (-2.0 * x[at:to]) @ columns
        d += norms[at:to, None]
        d += norms
        sums[at - lo:to - lo] = np.sqrt(np.maximum(d, 0.0, out=d), out=d) @ every
    ends = np.cumsum([len(c) for c in clusters])[:-1]
    return [_scores(part, member.sum(0), np.searchsorted(c, labels[some]))
            for part, member, c, labels in zip(np.split(sums, ends, axis=1), members, clusters, labelings)]


def _scores(sums: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Silhouettes from each point's summed distances to every cluster, the clusters' sizes and its own cluster."""
    rows = np.arange(len(own))
    own_size = sizes[own]
    a = np.where(own_size > 1, sums[rows, own] / np.maximum(own_size - 1, 1), 0.0)
    other = sums / sizes[None, :]
    other[rows, own] = np.inf
    b = other.min(1)
    denom = np.maximum(a, b)
    return np.where((own_size > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1), 0.0)


def silhouettes(x: np.ndarray, w: np.ndarray, labelings: list[np.ndarray]) -> list[float]:
    """Mean silhouette of weighted distinct points for each way to label them; NaN with fewer than two clusters."""
    with np.errstate(invalid="ignore"):  # a single cluster has no other to be measured against
        scores = silhouette_scores(x, w, labelings, slice(None))
    return [float((score * w).sum() / w.sum()) if len(np.unique(labels)) > 1 else float("nan")
            for labels, score in zip(labelings, scores)]


def silhouette(x: np.ndarray, w: np.ndarray, labels: np.ndarray) -> float:
    """Mean silhouette of weighted distinct points; NaN with fewer than two clusters."""
    return silhouettes(x, w, [labels])[0]


# --- clustering -----------------------------------------------------------------------------

CLUSTER_SCHEMA = "ledger_id long, k int, day date, cluster int, silhouette double"


def _cluster_ledger(cfg: Config):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        uniq, w, inverse = unique_points(np.stack(pdf["z"].to_list()).astype(float))
        ks = [k for k in cfg.k_values if k <= len(uniq)]
        labelings = [kmeans(uniq, w, k, cfg.seed, cfg.restarts)[0] for k in ks]
        scores = silhouettes(uniq, w, labelings) if ks else []
        found = [(score, -k, labels) for score, k, labels in zip(scores, ks, labelings) if not np.isnan(score)]
        if not found:
            return pd.DataFrame(columns=["ledger_id", "k", "day", "cluster", "silhouette"])
        score, k, labels = max(found, key=lambda f: f[:2])
        day_labels = labels[inverse]
        # Renumber clusters by rising mean daily total, so ids follow the pattern names.
        totals = pdf["total"].astype(float).groupby(day_labels).mean()
        order = {old: new for new, old in enumerate(sorted(totals.index, key=lambda c: (totals[c], c)))}
        return pd.DataFrame({
            "ledger_id": pdf["ledger_id"].to_numpy(),
            "k": -k,
            "day": pdf["day"].to_numpy(),
            "cluster": [order[c] for c in day_labels],
            "silhouette": score,
        })

    return fit


def cluster_days(vectors: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Label each day with its pattern, choosing k by the highest silhouette (ties to the smaller k).

    ``vectors`` has one row per (ledger_id, day) with the standardised spend
    vector ``z`` and the money ``total`` (see ``association.day_vectors``). Each
    day travels to Python once, and every k is fitted there on the same points.
    """
    return vectors.groupBy("ledger_id").applyInPandas(_cluster_ledger(cfg), CLUSTER_SCHEMA)


def cluster_profile(labels: DataFrame, cells: DataFrame, frequent: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per cluster: days, share, mean daily total, per-category mean spend and main category, with names.

    ``cells`` are the non-zero cells of the labelled days; a cluster's mean over all its days needs no others.
    """
    days = labels.groupBy("ledger_id", "cluster").agg(F.count(F.lit(1)).alias("days"))
    spent = labels.select("ledger_id", "day", "cluster").join(cells, ["ledger_id", "day"]).groupBy(
        "ledger_id", "cluster", "category").agg(F.sum("v").cast("double").alias("x"))
    sums = days.join(frequent.select("ledger_id", "category"), "ledger_id").join(
        spent, ["ledger_id", "cluster", "category"], "left").withColumn("x", F.coalesce("x", F.lit(0.0)))
    per_cluster = sums.groupBy("ledger_id", "cluster", "days").agg((F.sum("x") / F.col("days")).alias("total_mean"))
    return _named(per_cluster, sums.select("ledger_id", "cluster", "category", (F.col("x") / F.col("days")).alias("mean")), cfg)


def _profile(labelled: DataFrame, cfg: Config) -> DataFrame:
    """``labelled`` has (ledger_id, day, cluster, category, x): one row per labelled day and category."""
    per_day = labelled.groupBy("ledger_id", "cluster", "day").agg(F.sum("x").alias("total"))
    per_cluster = per_day.groupBy("ledger_id", "cluster").agg(
        F.count(F.lit(1)).alias("days"), F.avg("total").alias("total_mean")
    )
    return _named(per_cluster, labelled.groupBy("ledger_id", "cluster", "category").agg(F.avg("x").alias("mean")), cfg)


def _named(per_cluster: DataFrame, cat_means: DataFrame, cfg: Config) -> DataFrame:
    """Profiles from each cluster's days and mean daily total and its mean spend per category."""
    top = cat_means.groupBy("ledger_id", "cluster").agg(
        F.min_by("category", F.struct(-F.col("mean"), F.col("category"))).alias("top_category"),
        F.map_from_entries(F.collect_list(F.struct("category", "mean"))).alias("category_means"),
    )
    ledger_days = Window.partitionBy("ledger_id")
    rank = F.row_number().over(Window.partitionBy("ledger_id").orderBy("total_mean", "cluster"))
    names = F.array(*[F.lit(n) for n in cfg.pattern_names])
    name = F.when(rank <= len(cfg.pattern_names), F.element_at(names, rank)).otherwise(
        F.concat(F.lit("群"), F.col("cluster").cast("string"))
    )
    return per_cluster.join(top, ["ledger_id", "cluster"]).select(
        "ledger_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("days").cast("bigint").alias("days"),
        (F.col("days") / F.sum("days").over(ledger_days) * 100.0).alias("share_pct"),
        "total_mean",
        "top_category",
        name.alias("name"),
        "category_means",
    )


def latest_pattern(labels: DataFrame, profile: DataFrame) -> DataFrame:
    """The pattern of each ledger's latest labelled day, with that pattern's name and main category."""
    latest = labels.groupBy("ledger_id").agg(F.max_by("cluster", "day").alias("cluster"), F.max("day").alias("day"))
    return latest.join(profile.select("ledger_id", "cluster", "name", "top_category"), ["ledger_id", "cluster"]).select(
        "ledger_id", "day", "cluster", "name", "top_category"
    )


# --- stored centroids -----------------------------------------------------------------------


def centroid_model(centroid_rows: DataFrame) -> DataFrame:
    """One row per ledger: stored categories, scaler arrays and usable centroids (all in position order).

    A centroid with any missing category value is ignored; a missing or zero
    deviation counts as 1 and a missing mean as 0.
    """
    by_pos = F.array_sort(F.collect_list(F.struct("position", "category", "value")))
    scalers = (
        centroid_rows.filter(F.col("kind") != "centroid")
        .groupBy("ledger_id", "position")
        .agg(
            F.max_by(F.when(F.col("kind") == "scaler_mean", F.col("value")),
                     F.when(F.col("kind") == "scaler_mean", F.col("row_no"))).alias("mean"),
            F.max_by(F.when(F.col("kind") == "scaler_std", F.col("value")),
                     F.when(F.col("kind") == "scaler_std", F.col("row_no"))).alias("std"),
        )
    )
    positions = centroid_rows.select("ledger_id", "position", "category").distinct()
    scaler = positions.join(scalers, ["ledger_id", "position"], "left").groupBy("ledger_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "position", "category",
            F.coalesce("mean", F.lit(0.0)).alias("mean"),
            F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
        ))).alias("dims")
    )
    centroids = (
        centroid_rows.filter(F.col("kind") == "centroid")
        .groupBy("ledger_id", "row_no", "cluster")
        .agg(by_pos.alias("cells"), F.count(F.when(F.col("value").isNull(), 1)).alias("missing"))
        .filter(F.col("missing") == 0)
        .groupBy("ledger_id")
        .agg(F.collect_list(F.struct("cluster", F.transform("cells", lambda c: c["value"]).alias("v"))).alias("centroids"))
    )
    return scaler.join(centroids, "ledger_id")


def assign_pattern(day_amounts: DataFrame, days: DataFrame, model: DataFrame) -> DataFrame:
    """Nearest stored centroid of each day in standardised space (ties to the smaller cluster).

    ``day_amounts`` holds habitual spend per (ledger_id, day, category); ``days``
    the (ledger_id, day) rows to label; ``model`` the output of ``centroid_model``.
    """
    amounts = day_amounts.groupBy("ledger_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("category", F.col("amount").cast("double")))).alias("spend")
    )
    rows = days.select("ledger_id", "day").join(model, "ledger_id").join(amounts, ["ledger_id", "day"], "left")
    x = F.transform("dims", lambda d: F.coalesce(F.element_at(F.col("spend"), d["category"]), F.lit(0.0)))
    rows = rows.withColumn("x", x).withColumn(
        "z", F.zip_with("x", "dims", lambda v, d: (v - d["mean"]) / d["scale"])
    )

    def dist(c: Column) -> Column:
        cz = F.zip_with(c["v"], F.col("dims"), lambda v, d: (v - d["mean"]) / d["scale"])
        sq = F.aggregate(F.zip_with(F.col("z"), cz, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, t: s + t)
        return F.struct(F.sqrt(sq).alias("distance"), c["cluster"].alias("cluster"))

    nearest = F.array_min(F.transform("centroids", dist))
    return rows.select(
        "ledger_id", "day", nearest["cluster"].cast("int").alias("cluster"), nearest["distance"].alias("distance"),
        "z", "x", F.transform("dims", lambda d: d["category"]).alias("categories"),
    )


#: The silhouettes of so many points are one task's work.
BLOCK = 2048


def _block_scores(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("place")
    x, labels, w = np.stack(points["z"].to_list()).astype(float), points["cluster"].to_numpy(float), points["n"].to_numpy(float)
    some = slice(key[1] * BLOCK, (key[1] + 1) * BLOCK)
    scores = silhouette_scores(x, w, [labels], some)[0]
    return pd.DataFrame({"ledger_id": [key[0]], "days": [int(w[some].sum())], "clusters": [len(np.unique(labels))],
                         "score": [float((scores * w[some]).sum())]})


def pattern_silhouette(assigned: DataFrame) -> DataFrame:
    """Mean silhouette of each ledger's labelled days; ledgers using one label give no row.

    Equal days are one weighted point. The work grows with the square of a ledger's points, so it
    is dealt out in blocks of them, each measured against all points of the ledger. A Python worker
    holds the points of one ledger at a time, however many ledgers there are.
    """
    ledger = Window.partitionBy("ledger_id")
    points = assigned.groupBy("ledger_id", "cluster", "z").agg(F.count(F.lit(1)).alias("n")).select(
        "*", (F.row_number().over(ledger.orderBy("z", "cluster")) - 1).alias("place"), F.count(F.lit(1)).over(ledger).alias("size"),
        (F.min("cluster").over(ledger) < F.max("cluster").over(ledger)).alias("differ"))
    blocks = F.sequence(F.lit(0), F.floor((F.col("size") - 1) / BLOCK).cast("int"))
    dealt = points.filter("differ").select("ledger_id", "z", "cluster", "n", "place", F.explode(blocks).alias("block"))
    scored = dealt.groupBy("ledger_id", "block").applyInPandas(
        _block_scores, "ledger_id long, days long, clusters int, score double")
    return scored.groupBy("ledger_id").agg(
        F.sum("days").alias("days"), F.first("clusters").alias("clusters"), (F.sum("score") / F.sum("days")).alias("silhouette"))


def pattern_drift(assigned: DataFrame, stored: DataFrame, fresh: DataFrame, fresh_names: DataFrame, span: DataFrame,
                  recent: int) -> DataFrame:
    """How many of each ledger's latest ``recent`` labelled days a fresh clustering would name differently.

    ``stored`` are the centroid sheet's long rows, ``fresh`` new day labels with the names
    ``fresh_names``, and ``span`` (ledger_id, lo, hi) the days that a clustering covers. Patterns are
    compared by name, because every clustering numbers its clusters anew.
    """
    names = stored.filter("kind = 'centroid'").groupBy("ledger_id", "cluster").agg(F.max_by("label", "row_no").alias("stored_name"))
    renamed = fresh.join(fresh_names.select("ledger_id", "cluster", "name"), ["ledger_id", "cluster"])
    back = F.row_number().over(Window.partitionBy("ledger_id").orderBy(F.desc("day")))
    days = (
        assigned.select("ledger_id", "day", "cluster").withColumn("back", back).filter(F.col("back") <= recent)
        .join(names, ["ledger_id", "cluster"], "left")
        .join(renamed.select("ledger_id", "day", "name"), ["ledger_id", "day"], "left")
        .join(span, "ledger_id", "left")
    )
    compared = F.col("day").between(F.col("lo"), F.col("hi"))
    counts = days.groupBy("ledger_id").agg(
        F.count(F.when(compared, 1)).cast("int").alias("compared"), F.count(F.when(compared, F.col("name"))).alias("named"),
        F.count(F.when(compared & ~F.col("stored_name").eqNullSafe(F.col("name")), 1)).cast("int").alias("changed"))
    changed = F.when(F.col("named") > 0, F.col("changed"))
    return counts.select("ledger_id", "compared", changed.alias("changed"), (changed / F.col("compared")).alias("share"))


def assigned_profile(assigned: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Profile of the clusters that stored centroids give today's days."""
    labelled = assigned.select(
        "ledger_id", "day", "cluster", F.explode(F.arrays_zip("categories", "x")).alias("cx")
    ).select("ledger_id", "day", "cluster", F.col("cx.categories").alias("category"), F.col("cx.x").alias("x"))
    return _profile(labelled, cfg)
