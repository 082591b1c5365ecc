"""Comparison across households and suggested categories on small made-up tables."""

import datetime as dt
from collections import Counter

import numpy as np

from spendlens.operators import peers


def test_position_among_peers(spark):
    month, later = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [(i, month, "餐費", a) for i, a in enumerate([100.0, 200.0, 200.0, 500.0])] + [(0, later, "餐費", 7.0), (1, month, "", 7.0)]
    df = spark.createDataFrame(rows, "ledger_id long, period date, category string, amount double")
    got = {(r.ledger_id, r.period, r.category): (r.ledgers, r.median_amount, r.position) for r in peers.peer_comparison(df).collect()}
    assert got == {(0, month, "餐費"): (4, 200, 0), (1, month, "餐費"): (4, 200, 0.25), (2, month, "餐費"): (4, 200, 0.25),
                   (3, month, "餐費"): (4, 200, 0.75), (0, later, "餐費"): (1, 7, 0), (1, month, ""): (1, 7, 0)}


def test_suggestions_equal_a_loop_over_rows(spark):
    rng = np.random.default_rng(3)
    pick = lambda values: values[int(rng.integers(len(values)))]
    rows = [(int(rng.integers(4)), i, pick(["expense", "income", "other"]), pick(["", "a", "b", "B"]), pick([None, "", "x", " x", "X", "y", "z"]))
            for i in range(120)] + [(9, 900, "expense", "", "only here")]
    df = spark.createDataFrame(rows, "ledger_id long, row_no long, kind string, category string, item string")
    got = {r.row_no: (r.suggestion, r.source, r.support) for r in peers.category_suggestions(df).collect()}
    top = lambda counts: min(counts.items(), key=lambda c: (-c[1], c[0]))
    for ledger, no, kind, category, item in rows:
        if category or kind == "other":
            assert no not in got
            continue
        memo = (item or "").strip()
        evidence = [(k, c) for k, _, other, c, m in rows if memo and c and other == kind and (m or "").strip() == memo]
        own = Counter(c for k, c in evidence if k == ledger)
        others = Counter(c for _, c in set(evidence))
        want = (*top(own), "own") if own else (*top(others), "others") if others else (None, 0, None)
        assert got[no] == (want[0], want[2], want[1])
