"""Jobs with fitted or published results, run over the test tables and checked against numpy or each other."""

import os

import numpy as np
import pytest

from spendlens import jobs
from spendlens.config import FEATURE_COLUMNS, FEATURE_NAMES
from spendlens.operators import association, patterns, publish
from spendlens.plans.frames import LedgerFrames
from spendlens.sources import sheets, sinks
from spendlens.sources.tables import SHEET_SCHEMAS


@pytest.fixture(scope="module")
def folds(spark, sf0001):
    """Per ledger the model frame's rows of each walk-forward fold."""
    frame = jobs.model_frame(spark, sf0001).toPandas().sort_values("idx")
    return {ledger: [rows.iloc[30 * k:30 * k + 120] for k in range(max(0, (len(rows) - 90) // 30))]
            for ledger, rows in frame.groupby("ledger_id")}


def ridge(fold):
    x, y = fold[list(FEATURE_COLUMNS)].to_numpy(float), fold.y.to_numpy(float)
    mean, sd = x[:90].mean(0), x[:90].std(0)
    z = (x - mean) / np.where(sd < 1e-12, 1, sd)
    w = np.linalg.solve(z[:90].T @ z[:90] + np.eye(9), z[:90].T @ (y[:90] - y[:90].mean()))
    return w, np.abs(y[90:] - np.maximum(0, y[:90].mean() + z[90:] @ w)).mean()


def ewma(y):
    s = y[0]
    for v in y[1:]:
        s = 0.25 * v + 0.75 * s
    return s


def test_backtest_scores_and_coefficients(spark, sf0001, folds):
    scores = {r.ledger_id: r for r in jobs.backtest_scores(spark, sf0001).collect()}
    ranks = jobs.coef_ranking(spark, sf0001).toPandas()
    for ledger, parts in folds.items():
        if not parts:
            assert scores[ledger].winner is None and scores[ledger].status == "insufficient_data"
            continue
        y = [p.y.to_numpy(float) for p in parts]
        flat = lambda f: np.mean([np.abs(v[90:] - f(v[:90])).mean() for v in y])
        errors = {"EWMA": flat(ewma), "Median": flat(np.median), "Ridge": np.mean([ridge(p)[1] for p in parts])}
        r = scores[ledger]
        got = {"EWMA": r.mae_ewma, "Median": r.mae_median, "Ridge": r.mae_ridge}
        assert got == pytest.approx(errors, abs=0.0501) and r.folds == len(parts)
        assert r.winner == min(got, key=got.get)
        w = ridge(parts[-1])[0]
        order = np.argsort(-np.abs(w), kind="stable")
        mine = ranks[ranks.ledger_id == ledger].sort_values("rank")
        assert list(mine.feature) == [FEATURE_NAMES[i] for i in order]
        assert np.allclose(mine.coef, w[order], atol=1e-6)


def test_patterns_of_stored_centroids(spark, sf0001):
    """Labels against the nearest centroid, profile and latest pattern against pandas, silhouette against all pairs."""
    frames = LedgerFrames(spark, sf0001)
    rows = frames.assigned.toPandas()
    labels = jobs.assign_pattern(spark, sf0001).toPandas()
    assert len(labels) == len(rows) > 0
    centroids = sheets.centroid_sheet_read(frames.table("sheet_centroids")).toPandas()
    rows["total"] = rows.x.map(sum)
    profile = jobs.pattern_profile(spark, sf0001).toPandas().set_index(["ledger_id", "cluster"])
    latest = {r.ledger_id: r for r in jobs.latest_pattern(spark, sf0001).collect()}
    scores = {r.ledger_id: r for r in jobs.pattern_silhouette(spark, sf0001).collect()}
    for ledger, part in rows.groupby("ledger_id"):
        own = centroids[(centroids.ledger_id == ledger)]
        wide = own[own.kind == "centroid"].pivot_table(index="cluster", columns="position", values="value", dropna=False).dropna()
        scaler = {k: own[own.kind == k].sort_values("position").value.fillna(0).to_numpy() for k in ("scaler_mean", "scaler_std")}
        sd = np.where(scaler["scaler_std"] == 0, 1, scaler["scaler_std"])
        distance = np.sqrt((((np.stack(part.x)[:, None] - wide.to_numpy()[None]) / sd) ** 2).sum(2))
        assert np.allclose(part.distance, distance.min(1), atol=1e-6)
        z = np.stack(part.z)
        for cluster, days in part.groupby("cluster"):
            p = profile.loc[ledger, cluster]
            assert p.days == len(days) and p.total_mean == pytest.approx(days.total.mean()) and p.share_pct == pytest.approx(100 * len(days) / len(part))
            means = dict(zip(days.categories.iloc[0], np.stack(days.x).mean(0)))
            assert means[p.top_category] == pytest.approx(max(means.values()))
        by_total = profile.loc[ledger].sort_values("total_mean")
        assert list(by_total.name) == list(frames.cfg.pattern_names[:len(by_total)])
        last = part.loc[part.day.idxmax()]
        assert (latest[ledger].day, latest[ledger].cluster) == (last.day, last.cluster)
        assert latest[ledger].name == profile.loc[ledger, last.cluster]["name"]
        if part.cluster.nunique() > 1:
            uniq, w, inverse = patterns.unique_points(np.column_stack([z, part.cluster]))
            assert scores[ledger].silhouette == pytest.approx(patterns.silhouette(uniq[:, :-1], w, uniq[:, -1]), abs=1e-9)
            assert scores[ledger].days == len(part)
        else:
            assert ledger not in scores


def test_silhouette_is_the_same_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(9)
    z = np.round(rng.normal(size=(60, 2)), 1)
    z[30:] += 3
    rows = [(1, z[i].tolist(), int(i >= 30)) for i in [*range(60), *range(20)]] + [(2, [0.0], 0), (2, [1.0], 0)]
    df = spark.createDataFrame(rows, "ledger_id long, z array<double>, cluster int")
    whole = patterns.pattern_silhouette(df).collect()
    monkeypatch.setattr(patterns, "BLOCK", 7)
    parts = patterns.pattern_silhouette(df).collect()
    x, labels = np.array([r[1] for r in rows[:80]]), np.array([r[2] for r in rows[:80]])
    assert len(whole) == len(parts) == 1
    assert whole[0].silhouette == pytest.approx(parts[0].silhouette) == pytest.approx(patterns.silhouette(x, np.ones(80), labels))


def test_silhouette_gathers_no_ledger_in_one_row(spark):
    """Rows go to Python in batches of thousands, so a row must not hold all days of a ledger."""
    df = spark.createDataFrame([(k, i % 2, [float(i)]) for k in range(3) for i in range(6)], "ledger_id long, cluster int, z array<double>")
    found = patterns.pattern_silhouette(df)
    assert "collect_list" not in found._jdf.queryExecution().toString()
    assert sorted((r.ledger_id, r.days, r.clusters) for r in found.collect()) == [(k, 6, 2) for k in range(3)]


def test_clusters_of_days(spark, sf0001):
    """The chosen k has the best silhouette of its own labels, and names follow rising totals."""
    frames = LedgerFrames(spark, sf0001)
    vectors = association.day_vectors(frames.cells, frames.frequent).toPandas()
    got = jobs.cluster_days(spark, sf0001).toPandas()
    assert got.ledger_id.nunique() >= 1
    for ledger, part in got.groupby("ledger_id"):
        rows = vectors[vectors.ledger_id == ledger].merge(part, on="day")
        assert len(rows) == len(part) and part.k.nunique() == 1 and part.cluster.nunique() == part.k.iloc[0]
        uniq, w, _ = patterns.unique_points(np.column_stack([np.stack(rows.z), rows.cluster]))
        assert part.silhouette.iloc[0] == pytest.approx(patterns.silhouette(uniq[:, :-1], w, uniq[:, -1]), abs=1e-9)
        assert rows.groupby("cluster").total.apply(lambda t: t.astype(float).mean()).is_monotonic_increasing


@pytest.fixture(scope="module")
def cycle(spark, sf0001, tmp_path_factory):
    """A monthly cycle with its outputs in a folder of its own."""
    root = str(tmp_path_factory.mktemp("cycle"))
    run = lambda: sorted(map(tuple, jobs.monthly_cycle_run(spark, sf0001, out_dir=root).collect()), key=repr)
    df = jobs.monthly_cycle_run(spark, sf0001, out_dir=root)
    rows = df.collect()
    return root, rows, run


def published(spark, root):
    return sinks.read_set(spark, root, jobs.CALIBRATION, jobs.DEFAULT_AS_OF)


def test_cycle_closes_the_month_from_what_it_published(spark, sf0001, cycle):
    root, rows, run = cycle
    tables = published(spark, root)
    assert set(tables) == {"metrics", "params", "centroids", "diagnostics"}
    metrics = {(r.ledger_id, r.metric): r for r in tables["metrics"].collect()}
    params = {r.ledger_id: r.number for r in sheets.params_latest(tables["params"]).filter("name = '大額事件門檻(P95)'").collect()}
    summary = {r.ledger_id: r for r in jobs.monthly_summary(spark, sf0001).collect()}
    goals = sinks.read_version(spark, f"{root}/goals").toPandas()
    assert {r.ledger_id for r in rows} == set(summary) and len(rows) == len(summary)
    for r in rows:
        rate = metrics[r.ledger_id, "event_lambda_monthly"].value
        assert (r.income, r.expense, r.balance) == tuple(summary[r.ledger_id][2:5])
        assert (r.threshold, r.event_rate, r.winner) == (params.get(r.ledger_id), rate, metrics[r.ledger_id, "model_best_winner"].text)
        own = goals[goals.ledger_id == r.ledger_id]
        assert r.goals == len(own) and r.event_goal == (None if rate is None else round(rate))
        assert list(own[own.goal_type == "event_count_max"].target) == ([] if rate is None else [r.event_goal])
    assert any(r.latest_pattern for r in rows)
    assert run() == sorted(map(tuple, rows), key=repr)


def test_published_tables_follow_their_queries(spark, sf0001, cycle):
    tables = published(spark, cycle[0])
    value = {(r.ledger_id, r.metric): r.value if r.text is None else r.text for r in tables["metrics"].collect()}
    rounded = lambda v, places: None if v is None else pytest.approx(v, abs=0.5001 * 10**-places)
    for r in jobs.tail_fit(spark, sf0001).collect():
        assert value[r.ledger_id, "event_tail_shape_c"] == rounded(r["shape"], 3)
        assert value[r.ledger_id, "event_expected_magnitude"] == rounded(r.expected_size, 0)
    for r in jobs.event_rate(spark, sf0001).collect():
        assert value[r.ledger_id, "event_lambda_monthly"] == rounded(r.rate, 2)
    for r in jobs.coef_ranking(spark, sf0001).filter("rank = 1").collect():
        assert value[r.ledger_id, "model_top_feature"] == r.feature
    diagnostics = tables["diagnostics"].toPandas()
    rates = {r.ledger_id: r for r in jobs.streak_rates(spark, sf0001).collect()}
    health = diagnostics[diagnostics.section == "health"]
    assert len(health) == 3 * len(rates)
    for r in health.itertuples():
        assert r.value == pytest.approx(rates[r.ledger_id][r.item])
    pairs = jobs.top_corr_pairs(spark, sf0001).toPandas()
    same_day = diagnostics[diagnostics.section == "same_day"]
    assert set(zip(same_day.ledger_id, same_day["rank"], same_day["item"])) == set(zip(pairs.ledger_id, pairs["rank"], pairs.label))


def test_fresh_centroids_show_no_drift(spark, sf0001, cycle, out_dir):
    """Days labelled with centroids published from the same data are named as a new clustering names them."""
    for name in ("raw_ledger", *SHEET_SCHEMAS):
        if name != "sheet_centroids":
            os.path.exists(f"{out_dir}/{name}.parquet") or os.symlink(f"{sf0001}/{name}.parquet", f"{out_dir}/{name}.parquet")
    publish.centroid_sheet_rows(published(spark, cycle[0])["centroids"]).write.parquet(f"{out_dir}/sheet_centroids.parquet")
    drift = jobs.pattern_drift(spark, out_dir).collect()
    assert drift and all(r.share is None or r.share <= 0.1 for r in drift) and any(r.compared == 30 for r in drift)


def test_single_publishers_and_month_close(spark, sf0001, cycle, out_dir):
    tables = published(spark, cycle[0])
    as_of = jobs.DEFAULT_AS_OF
    plain = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    for name, job in (("metrics", jobs.metrics_publish), ("diagnostics", jobs.diagnostics_publish), ("centroids", jobs.centroid_publish)):
        assert plain(job(spark, sf0001, as_of, out_dir)) == plain(tables[name])
    status = jobs.calibration_run(spark, sf0001, out_dir=out_dir).toPandas()
    winners = {r.ledger_id: r.winner for r in cycle[1]}
    assert {r.ledger_id: r.winner if isinstance(r.winner, str) else None for r in status.itertuples()} == winners
    sheet = jobs.goal_sheet_write(spark, sf0001, out_dir=out_dir).toPandas()
    goals = jobs.next_month_goals(spark, sf0001).toPandas()
    assert len(sheet) == len(goals) and sheet.groupby("ledger_id").shown.sum().max() <= 3
    close = jobs.month_close_run(spark, sf0001, out_dir=out_dir).toPandas()
    assert dict(zip(close.ledger_id, close.goals)) == goals.groupby("ledger_id").size().to_dict()


def test_month_jobs_read_one_month_of_the_stored_ledger(spark, sf0001, cycle, capsys):
    frames = LedgerFrames(spark, sf0001, root=cycle[0])
    frames.last_month(jobs.DEFAULT_AS_OF)[1].explain("formatted")
    plan = capsys.readouterr().out
    assert "month" in plan.split("PartitionFilters: ")[1].split("\n")[0] and "2026-11" in plan
    raw = LedgerFrames(spark, "unused", raw=frames.raw)
    for stored, fresh in zip(frames.last_month(jobs.DEFAULT_AS_OF), raw.last_month(jobs.DEFAULT_AS_OF)):
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, fresh.collect()))
