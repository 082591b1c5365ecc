"""Operators that learn or estimate: planted cases, held-out accuracy, and properties that must hold."""

import math
import os
import random
import re
import sys
from collections import Counter

import numpy as np

sys.path.insert(0, os.path.dirname(__file__))
from rows import ASCII_SPACE, FOLD, documents, sentence, texts

from spendlens.llm import line_alignment, ngram_trie, toxicity


def test_patience_diff_keeps_order():
    assert line_alignment.aligned([1, 2, 3, 4, 5], [9, 1, 2, 8, 4, 5]) == [(0, 1), (1, 2), (3, 4), (4, 5)]
    assert line_alignment.aligned([1, 7, 7, 2], [1, 7, 7, 2]) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert line_alignment.aligned([7, 8, 1, 7, 9], [7, 5, 8, 1, 6, 7]) == [(0, 0), (1, 2), (2, 3), (3, 5)]
    assert line_alignment.aligned([1, 2], [3]) == [] == line_alignment.aligned([], [])
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = line_alignment.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x < y and u < v for (x, u), (y, v) in zip(pairs, pairs[1:]))


def test_shared_lines_leave_the_later_document(spark):
    block = "\n".join(f"shared line number {i} of the block" for i in range(4))
    values = [f"first\n{block}\nend", f"other\n\n{block}\nshort", None, "", "alone in this document", f"{block}"]
    values += [f"own {i}\na common line that stands in every one of many documents" for i in range(60)]
    out = line_alignment.cleaned(documents(spark, values))
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == [*documents(spark, values).columns, "deleted_lines"]
    assert [got[i] for i in range(6)] == [values[0], "other\n\nshort", None, "", values[4], ""]
    assert got[6] == values[6] and [got[i] for i in range(7, 66)] == [f"own {i - 6}" for i in range(7, 66)]


def test_blocks_of_short_lines_leave_all_documents_but_the_first(spark):
    block = "\n".join(f"short line {i} of it" for i in range(3))
    values = [f"own {i}\n{block}\nend {i}" for i in range(60)] + [f"own 60\n{block}\nmore\n{block}"]
    got = {r.doc_id: r.text for r in line_alignment.cleaned(documents(spark, values)).collect()}
    assert got == {0: values[0]} | {i: f"own {i}\nend {i}" for i in range(1, 60)} | {60: "own 60\nmore"}


def test_toxicity_on_texts_it_has_not_seen(spark):
    rng = random.Random(3)
    toxic = [i % 4 == 0 for i in range(400)]
    values = [f"{sentence(rng, 30)} {rng.choice(['nasty', 'vile', 'rotten']) if t else 'nice'} {sentence(rng, 30)}" for t in toxic] + [None, ""]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])] + [(300, None), (None, 1)], "doc_id bigint, toxic int")
    docs = documents(spark, values)
    got = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.fit(*toxicity.labelled_sample(docs, labels))).collect()}
    assert all((got[i] >= 0.5) == toxic[i] for i in range(300, 400)) and all(0 <= s < 0.5 for s in (got[400], got[401]))


def test_without_labels_nothing_is_called_toxic(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = documents(spark, ["some text", None])
    model = toxicity.fit(*toxicity.labelled_sample(docs, labels))
    assert [r.score for r in toxicity.scored(docs, model).collect()] == [0.25, 0.25]


def test_factors_learn_pairs_that_single_terms_miss():
    rng = np.random.default_rng(1)
    a, b = rng.random((2, 4000)) < 0.5
    cells = [np.flatnonzero([False, x, y]) for x, y in zip(a, b)]
    toxic = (a & b).astype(float)
    model = toxicity.fit(toxic, cells)
    both, one = model.scores(model.place[[1, 2, 1]].astype(int), np.array([2, 1]))
    assert both > 0.5 > one


def test_rising_sequences_find_what_they_hold():
    rng = np.random.default_rng(0)
    for top, n in ((50, 30), (2**40, 1000), (2**61, 5), (2**33, 5000), (1, 1)):
        values = np.unique(rng.integers(0, top, n)).astype(np.uint64)
        rising = ngram_trie.Rising(*ngram_trie.Rising.of(values))
        assert (rising.get(np.arange(len(values))) == values.astype(np.int64)).all()
        asked = np.unique(np.concatenate([values.astype(np.int64), rng.integers(0, 2 * top, 500)]))
        place = rising.find(asked)
        assert (place[np.isin(asked, values.astype(np.int64))] == np.arange(len(values))).all()
        assert (place[~np.isin(asked, values.astype(np.int64))] == -1).all()


def test_text_scores(spark):
    values = texts() * 3
    learn = lambda ids: ids % 5 != 0
    got = {r.doc_id: r for r in ngram_trie.text_scores(documents(spark, values), learn).collect()}
    words = {i: [*(v or "").lower().split(), None] for i, v in enumerate(["a b a", "a c", None, "", "b b", "a b"])}
    assert len(got) == len(values) and all(r.score < 0 and r.n_known <= r.n_tokens for r in got.values())
    held_out = [r for i, r in got.items() if i % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)

    got = {r.doc_id: r for r in ngram_trie.text_scores(documents(spark, ["a b a", "a c", None, "", "b b", "a b"]), lambda ids: ids < 4).collect()}
    seen = [w for i in range(4) for w in words[i]]
    for i, own in words.items():
        base = sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), len(seen)) and math.isclose(got[i].base_score, base)


def test_text_scores_equal_plain_counting(spark):
    values = [v for v in texts() if v is None or len(v) < 3000] + ["a b a b c", "a b a b c", "b a"]
    got = {r.doc_id: r for r in ngram_trie.text_scores(documents(spark, values), lambda ids: ids % 5 != 0).collect()}
    cut = lambda v: [*re.findall(ASCII_SPACE, (v or "").translate(FOLD)), None]
    counts = Counter()  # of sequences of one to three words, by (words before, word)
    for i, own in enumerate(map(cut, values)):
        for k, word in enumerate(own if i % 5 else []):
            before = ("<", "<", *own)[k:k + 2]
            counts.update([((), word), (before[1:], word), (before, word)])
    total, fan = Counter(), Counter()
    for (before, _), n in counts.items():
        total[before] += n
        fan[before] += 1
    unseen = min(0.5, sum(n == 1 for (before, _), n in counts.items() if not before) / total[()])
    for i, own in enumerate(map(cut, values)):
        score = 0.0
        for k, word in enumerate(own):
            n, before = counts[(), word], ("<", "<", *own)[k:k + 2]
            p = (1 - unseen) * n / total[()] if n else unseen
            for b in (before[1:], before):
                if total[b]:
                    p = max(counts[b, word] - 0.75, 0) / total[b] + 0.75 * fan[b] / total[b] * p
            score += math.log10(p)
        # each of a word's factors is rounded to a 24th of a decade
        assert abs(got[i].score - score) <= len(own) * 2.01 / 48, i


def test_text_scores_without_anything_to_learn_from(spark):
    got = ngram_trie.text_scores(documents(spark, ["a b", None]), lambda ids: ids < 0).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0), (3, 0, 0)] and all(r.score < 0 for r in got)
    assert ngram_trie.text_scores(documents(spark).limit(0), lambda ids: ids > 0).count() == 0
