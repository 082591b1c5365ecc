"""Operators whose result can be worked out by brute force on small rows."""

import hashlib
import os
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from rows import ASCII_SPACE, FOLD, SCHEMA, documents, texts

import corpus_pipeline
from spendlens.llm import bpe, components, jaccard_join, phrase_index, quality, unigram_counts, warc


def test_quality_measures(spark):
    got = {r.doc_id: r for r in quality.judge(documents(spark)).collect()}
    for i, text in enumerate(texts()):
        words = re.findall(ASCII_SPACE, text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(k, k + 5))
        lines = [x for x in (text or "").split("\n") if re.search(ASCII_SPACE, x)]
        assert got[i].n_words == len(words) and got[i].word_chars == sum(map(len, words))
        assert got[i].n_repeat_words == len(covered) and got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_a_bad_host_is_rejected_but_a_small_one_is_not(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 else "$$$$ $$$$ " + " ".join("#" * (i + k) for k in range(1, 12)), None, host, 0, None, 0, None)
            for i, host in enumerate(["clean"] * 200)]
    junk = " ".join(f"{'#' * (k + 2)}{k}" for k in range(30))
    rows += [(1000 + i, junk if i % 10 else good, None, "junk", 0, None, 0, None) for i in range(200)]
    rows += [(2000, good, None, "tiny", 0, None, 0, None), (2001, good, None, None, 0, None, 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert {1, 2, 2000, 2001} <= kept and not any(1000 <= i < 2000 for i in kept)
    assert kept == {r.doc_id for r in quality.judge(docs).filter("kept").collect()}
    with_host = quality.keep_good(docs.withColumn("host", docs.source))
    assert "host" in with_host.columns and {r.doc_id for r in with_host.collect()} == kept


def test_similar_groups_match_all_pairs(spark):
    sets = {}
    for i, text in enumerate(texts()):
        w = re.findall(ASCII_SPACE, (text or "").translate(FOLD))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents(spark)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len({*group.values()}) < len(group) - 6
    left = jaccard_join.one_of_each_group(documents(spark))
    assert {r.doc_id for r in left.collect()} == set(group.values()) and left.columns == documents(spark).columns


def test_the_corpus_keeps_one_of_two_texts_with_a_few_changed_words(spark):
    words = [f"word{i}" for i in range(200)]
    changed = [f"other{i}" if i % 50 == 25 else w for i, w in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(changed), " ".join(words[::-1])])
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}}


def test_contamination_matches_every_window(spark):
    values = texts()
    items = [(1, " ".join(values[12].split()[3:25])), (10, "Two, WORDS"), (2, values[9]), (2, values[9]), (3, None), (4, "!?"), (5, "one")]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    windows = defaultdict(set)
    for item, text in items:
        w = cut(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 10])].add(item)
    got = {r.doc_id: r for r in phrase_index.contamination(documents(spark), spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert len(got) == len(values)
    for i, text in enumerate(values):
        w, hit, found = cut(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == (len(w), len(hit), len(found), digest)


def test_near_finds_terms_close_together(spark):
    docs = documents(spark, ["alpha x x beta", "alpha x x x x x beta", "beta alpha", None])
    terms = phrase_index.term_ids(phrase_index.phrases(spark.createDataFrame([(1, "alpha beta")], "item_id bigint, text string")))
    index = phrase_index.build_index(docs, terms)
    got = phrase_index.near(index, terms.filter("term_id != -1"), 4).collect()
    assert sorted(map(tuple, got)) == [(0, 0, 4), (2, 0, 2)]


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode_documents(documents(spark), path).collect()}
    for i, text in enumerate(texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_the_best_of_all_cuts():
    scores = {"_": -2.0, "a": -3.0, "ab": -3.5, "b": -2.5, "ba": -4.0, "_a": -4.2, "aba": -5.0}

    def best(word: str) -> tuple[float, int]:
        options = [(0.0, 0)] if not word else []
        for k in range(1, len(word) + 1):
            own = scores.get(word[:k], min(scores.values()) - unigram_counts.UNKNOWN if k == 1 else None)
            if own is not None:
                rest = best(word[k:])
                options.append((own + rest[0], 1 + rest[1]))
        return max(options, key=lambda o: o[0])

    words = sorted(["_", "_a", "_ab", "_aba", "_abab", "_abba", "_b", "_bab", "_c", "_cab", "_abab"])
    assert unigram_counts.count_tokens(words, scores) == [best(w)[1] for w in words]


def test_characters_outside_the_vocabulary_are_counted_by_their_bytes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], unigram_counts.PIECES)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    words = sorted(["\U0001F9FF", "\U00012000\U00012001", "\u1200"])
    counts = unigram_counts.count_tokens(["\u2581" + w for w in words], *unigram_counts.piece_scores(path))
    assert counts == [len(model.encode(w)) for w in words] and max(counts) > 8


def test_archives_hold_every_page(spark, out_dir):
    html = ["<p>é</p>" * 30, "short", None, "", "<p>é</p>" * 30, "other " * 40, "<p>é</p>" * 30, "short"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/é \n{i}", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    manifest = warc.write_archives(pages, f"{out_dir}/a", file_bytes=300)
    assert manifest.agg({"records": "sum"}).first()[0] == len(html) and manifest.count() > 1
    got = {r.page_id: r for r in warc.read_archives(manifest, f"{out_dir}/a").collect()}
    for i, text in enumerate(html):
        payload, first = (text or "").encode(), html.index(text)
        refers = first if len(payload) >= 100 and first < i else None
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == ("response" if refers is None else "revisit", refers)
        assert refers is not None or got[i].html == (text or "")
    warc.write_archives(pages, f"{out_dir}/b", file_bytes=300)
    read = lambda d: {f: open(f"{out_dir}/{d}/{f}", "rb").read() for f in os.listdir(f"{out_dir}/{d}") if f.endswith("gz")}
    assert read("a") == read("b")


def test_archives_are_the_same_in_every_run(spark, out_dir):
    pages = spark.range(3000).select(
        (F.col("id") * F.col("id")).alias("page_id"), F.lit("http://x").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 5).alias("html"))
    held = []
    for run, parts in (("a", 3), ("b", 7)):
        manifest = warc.write_archives(pages.repartition(parts), f"{out_dir}/{run}", file_bytes=50_000)
        held.append({r.file: open(f"{out_dir}/{run}/{r.file}", "rb").read() for r in manifest.collect()})
    assert held[0] == held[1] and len(held[0]) > 8
    assert manifest.agg({"records": "sum"}).first()[0] == 3000


def test_hosts_of_one_document_are_not_rejected_for_it(spark):
    words = lambda i, n: " ".join(f"word{i}x{k}" for k in range(n))
    rows = [(i, words(i, 30) + (" #####" * 12 if i % 10 == 0 else ""), f"host{i}") for i in range(300)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert got.filter("kept").count() + got.filter("base_failed").count() == 300


@pytest.mark.parametrize("operator", [
    quality.judge, quality.keep_good, jaccard_join.similar_groups, jaccard_join.one_of_each_group,
])
def test_empty_tables(spark, operator):
    assert operator(documents(spark).limit(0)).count() == 0


def test_hashes_tell_words_apart():
    from spendlens.llm import word_arrays as wa

    words = sorted({w for t in texts() for w in (t or "").split()} | {"ab", "ba", "aab", "aba"})
    data = np.frombuffer("\n".join(words).encode(), np.uint8)
    begin, end, _ = wa.pieces(data, np.array([0, len(data)]), wa.LINE_END)
    assert len(set(wa.hashes(data, begin, end).tolist())) == len(words) == len(begin)
