"""Fill-in-the-middle texts, licence scans and importance resampling against brute force on small rows."""

import hashlib
import math
import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
from rows import FOLD, documents, texts

from spendlens.llm import fill_in_middle as fim
from spendlens.llm import importance_resampling as ir
from spendlens.llm import license_scan as ls

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, (text or "").translate(FOLD))


def with_marks():
    return [*texts(), "a <S> b", "<", "<P", "S><M", "\U0001F9FF" * 40]


def test_skip_list_reaches_every_rank():
    widths = np.array([random.Random(3).randint(1, 9) for _ in range(1000)])
    units = fim.SkipList(widths)
    assert len(units.lanes) == 3
    assert [units.code_points_before(r) for r in range(1001)] == [0, *np.cumsum(widths).tolist()]


def test_texts_are_cut_and_restored(spark):
    values = with_marks()
    out = fim.fill_in_middle(documents(spark, values))
    rows = {r.doc_id: r for r in out.select("*", fim.restored(out.output, out.form).alias("back")).collect()}
    forms = Counter()
    for i, text in enumerate(values):
        text, got = text or "", rows[i]
        h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (got.n, got.form, got.prefix_chars, got.middle_chars, got.output) == (len(text), *want)
        assert got.back == text
        forms[got.form] += 1
    assert len(forms) == 3


def test_texts_are_cut_between_words(spark):
    text = "  one two　three, four   five "
    docs = documents(spark, [text] * 40)
    got = fim.fill_in_middle(docs, unit=r"\S+", percent=100, suffix_first=0).collect()
    for r in got:
        prefix, suffix, middle = re.fullmatch("<P>(.*)<S>(.*)<M>(.*)", r.output, re.S).groups()
        assert r.n == 5 and prefix + middle + suffix == text
        assert len(prefix.split()) + len(middle.split()) + len(suffix.split()) == 5


def licence_texts():
    own = ls.NOTICES[13]
    notice = f"{own.key}, {own.after}".capitalize()
    return [*texts(), "Released under the MIT License.", "mit license mit license, MIT-License", "mit", "license",
            "GNU General Public\n * License, version 3; Apache License 2.0", "cc by", "CC BY-NC 4.0 cc", "ccby by cc",
            notice, notice.replace("documentation", "other"), "x " * 50 + notice + " cc by", "gnu general public", None]


def test_licences_match_a_search_for_every_phrase(spark):
    values = licence_texts()
    got = {r.doc_id: r for r in ls.licenses(documents(spark, values)).collect()}
    assert len(got) == len(values)
    for i, text in enumerate(values):
        w = words(text)
        places = lambda notices: [(k, n.label) for n in notices for k in range(len(w))
                                  if w[k:k + len(n.key.split())] == n.key.split()]
        base, every = places(ls.NAMES), places(ls.NAMES + ls.NOTICES)
        joined = lambda found: ",".join(sorted({label for _, label in found}))
        starts = [k for k, _ in base] or [None]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(w), len(base), starts[0] if base == [] else min(starts), None if base == [] else max(starts))
        assert (got[i].base_labels, got[i].labels) == (joined(base), joined(every))
        assert (got[i].score > 0) == bool(every) and got[i].score <= 1
    complete, changed = (got[i].score for i, t in enumerate(values) if t and t.startswith("Permission is"))
    assert complete == pytest.approx(1) and 0.5 < changed < 1


def brute_force_draw(values, target):
    def features(text):
        w = words(text)
        return [zlib.crc32(f.encode()) % 10000 for f in [*w, *map(" ".join, zip(w, w[1:]))]]

    s, t = (Counter(b for text in side for b in features(text)) for side in (values, target))
    total = lambda c: sum(c.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    rows = {}
    for i, text in enumerate(values):
        f = features(text)
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i, text in enumerate(values) if len(words(text)) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[:25 * len(order) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_matches_brute_force(spark):
    values = [*texts(), "y" * 47 + " " + "z" * 48 + " " + "q" * 49]
    target = [values[12], values[15], None]
    got = ir.resample(documents(spark, values), documents(spark, target)).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == brute_force_draw(values, target)
    assert len(got) == len(values) and max(r["rank"] or 0 for r in got) > 5


def test_ranks_are_exact_with_many_ties_and_segments(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(400)]), rng.randint(0, 3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, score bigint").repartition(7)
    got = ir.ranked(df, runs=5, segments=11).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))
    assert [(r.doc_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == order
    assert sorted(r["rank"] for r in got) == list(range(1, 3001))


@pytest.mark.parametrize("operator", [fim.fill_in_middle, ls.licenses, lambda docs: ir.resample(docs, docs)])
def test_empty_tables(spark, operator):
    assert operator(documents(spark).limit(0)).count() == 0
