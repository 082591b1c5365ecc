"""Licence names and notices in texts, found by the places of their rarest words.

Every phrase to find has a key part that must stand in a text word for word. An index holds the
places of each key's two rarest words, by their frequency over all documents. A text looks up
only these words; where both point to the same start, the whole key is checked, and then how
much of the notice around it stands in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import word_arrays as wa
from spendlens.llm.shared import read

#: Words are runs of digits, a-z and all characters beyond ASCII, after A-Z are lower-cased.
BETWEEN = wa.table(lambda b: b <= 0x2F or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F)


class Notice(NamedTuple):
    label: str
    key: str  # must stand in the text word for word
    before: str = ""  # words that usually surround the key
    after: str = ""


#: The names by which texts mention a licence.
NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

#: Versions, further licences, and the opening sentences of the licences themselves.
NOTICES = (
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("mpl", "mozilla public license"),
    Notice("bsd", "bsd license"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0"),
    Notice("all-rights-reserved", "all rights reserved"),
    Notice("gpl", "redistribute it and or modify it under the terms of the gnu", "this program is free software you can",
           "general public license as published by the free software foundation"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "",
           "of this software and associated documentation files the software to deal in the software without restriction"),
    Notice("apache-2.0", "you may not use this file except in compliance with the license",
           "licensed under the apache license version 2 0 the license", "you may obtain a copy of the license at"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "",
           "are permitted provided that the following conditions are met"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "",
           "with or without fee is hereby granted"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "", "v 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
)

PLACES = "doc_id bigint, n_words bigint, places array<struct<notice: int, start: bigint, words: int, share: double>>"


def _hashed(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    begin, end, _ = wa.pieces(data, np.array([0, len(data)]), BETWEEN)
    return wa.hashes(data, begin, end)


class Index(NamedTuple):
    """The phrases as numbers of their words, and the anchors: two places in each key, rarest words first."""

    terms: np.ndarray  # sorted hashes of all words that occur in the phrases
    phrases: list[tuple[np.ndarray, int, int]]  # word numbers, start and end of the key
    anchors: list[tuple[int, int]]
    weights: np.ndarray  # inverse document frequency of each word


def _phrases(notices: tuple[Notice, ...]) -> tuple[np.ndarray, list[tuple[np.ndarray, int, int]]]:
    parts = [(n.before.split(), n.key.split(), n.after.split()) for n in notices]
    hashes = [_hashed(before + key + after) for before, key, after in parts]
    terms = np.unique(np.concatenate(hashes))
    return terms, [(np.searchsorted(terms, h), len(b), len(b) + len(k)) for h, (b, k, _) in zip(hashes, parts)]


def _words(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, number of each word in ``terms`` or -1, words before each text) for parts of the batches."""
    for batch in batches:
        for rows, data, at in wa.groups(batch):
            data = wa.fold(data)
            begin, end, first = wa.pieces(data, at, BETWEEN)
            hashes = wa.hashes(data, begin, end)
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            yield rows, np.where(terms[place] == hashes, place, -1), first


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each of ``terms`` occurs, and the number of texts. Only these sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)  # the last one counts texts
        for rows, numbers, first in _words(batches, terms):
            known = np.flatnonzero(numbers >= 0)
            text = np.searchsorted(first, known, "right") - 1
            once = np.unique(text * len(terms) + numbers[known]) % len(terms)
            total += np.bincount(once, minlength=len(total))
            total[-1] += rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(terms) + 1, np.int64)
    for row in sums.collect():  # one row per word of the phrases
        out[row.term] = row.n
    return out[:-1], int(out[-1])


def build_index(docs: DataFrame, notices: tuple[Notice, ...]) -> Index:
    terms, phrases = _phrases(notices)
    frequency, texts = document_frequencies(docs, terms)
    weights = np.log((texts + 1) / (frequency + 1)) + 1e-9
    anchors = []
    for words, start, end in phrases:
        rarest = start + np.argsort(-weights[words[start:end]], kind="stable")
        anchors.append((int(rarest[0]), int(rarest[min(1, len(rarest) - 1)])))
    return Index(terms, phrases, anchors, weights)


def _find(index: Index, numbers: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(text, notice, word where its key starts, share of the notice in place) for each place of a key."""
    known = np.flatnonzero(numbers >= 0)
    by_term = known[np.argsort(numbers[known], kind="stable")]
    bounds = np.searchsorted(numbers[by_term], np.arange(len(index.terms) + 1))
    postings = lambda term: by_term[bounds[term]:bounds[term + 1]]
    for notice, ((words, start, end), (a, b)) in enumerate(zip(index.phrases, index.anchors)):
        key = words[start:end]
        starts = np.intersect1d(postings(words[a]) - a + start, postings(words[b]) - b + start, assume_unique=True)
        texts = np.searchsorted(first, starts, "right") - 1
        inside = (starts >= 0) & (starts + len(key) <= first[np.minimum(texts + 1, len(first) - 1)])
        for text, at in zip(texts[inside], starts[inside]):
            if not np.array_equal(numbers[at:at + len(key)], key):
                continue
            lo, hi = max(first[text], at - start), min(first[text + 1], at - start + len(words))
            expected = words[lo - (at - start):hi - (at - start)]
            matched = index.weights[expected][numbers[lo:hi] == expected].sum()
            yield int(text), notice, int(at - first[text]), float(matched / index.weights[words].sum())


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES) -> DataFrame:
    """Per row of ``docs``: its words, and each place of a notice (its number in ``notices``, start, key words, share).

    Needs doc_id and text; other columns are ignored. Null and empty texts have no words and no
    places. Repeated rows are scanned one by one, and every place of every phrase is returned.
    """
    index = build_index(docs, notices)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, numbers, first in _words(batches, index.terms):
            places = [[] for _ in range(rows.num_rows)]
            for text, notice, start, share in _find(index, numbers, first):
                _, lo, hi = index.phrases[notice]
                places[text].append({"notice": notice, "start": start, "words": hi - lo, "share": share})
            kind = pa.list_(pa.struct([("notice", pa.int32()), ("start", pa.int64()), ("words", pa.int32()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(first)), pa.array(places, kind)], ["doc_id", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, PLACES)


def licenses(docs: DataFrame, names: tuple[Notice, ...] = NAMES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Per row of ``docs`` the licences that it names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about ``names`` alone,
    ``labels`` about both. ``score`` tells how much licence text there is: 0 without any, 0.5
    where licences are only named, up to 1 where a notice stands complete. For nulls, empty texts
    and repeated rows see ``scan``.
    """
    labels = F.array(*[F.lit(n.label) for n in names + notices])
    quoted = F.array(*[F.lit(bool(n.before or n.after)) for n in names + notices])
    named = F.filter("places", lambda p: p["notice"] < len(names))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(
        F.transform(places, lambda p: F.get(labels, p["notice"])))), ",")
    starts = F.transform(named, lambda p: p["start"])
    strength = F.transform("places", lambda p: F.when(F.get(quoted, p["notice"]), (1 + p["share"]) / 2).otherwise(0.5))
    return scan(docs, names + notices).select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.least(F.coalesce(F.array_max(strength), F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses(read(spark, sf_dir, "documents"))
