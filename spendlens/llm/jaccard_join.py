"""Similarity join of documents on their word n-grams, with prefix filters under several token orders.

If two sets are similar enough, then under *any* order of all tokens their first few tokens share
one. A pair therefore has to share a prefix token under each of several orders before its sets are
compared. The first order puts rare tokens first, so that passages which many documents hold make
no candidates; how common a token is comes from a table of counts of fixed size. Any such table
gives right results, a finer one gives fewer candidates.

Rows also carry a few bits of parity: for each of ``PARITY_BITS`` cells, whether an odd number of the
set's tokens fall into it. Every cell in which two sets differ stands for a token that only one of them
has, so a join on a prefix token can pass over pairs that are too far apart without making rows of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import word_arrays as wa
from spendlens.llm.components import components
from spendlens.llm.shared import kept, read, small

SHINGLE_WORDS = 3
#: Two documents link when ``100 * intersection >= PERCENT * union``.
PERCENT = 90
ORDERS = 3
#: The count table has 2**COUNT_BITS cells of four bytes, sent in slices.
COUNT_BITS = 20
SLICES = 64
PARITY_BITS = 256
PARITY = [f"parity_{k}" for k in range(PARITY_BITS // 64)]


def _sets(batch: pa.RecordBatch, size: int, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The sorted distinct shingle hashes of each row."""
    for rows, data, at in wa.groups(batch, text):
        data = wa.fold(data)
        begin, end, before = wa.pieces(data, at, wa.SPACE)
        words = wa.hashes(data, begin, end)
        yield rows, [np.unique(wa.shingles(words[a:b], size)) for a, b in zip(before, before[1:])]


def token_counts(docs: DataFrame, size: int, bits: int = COUNT_BITS) -> np.ndarray:
    """How many documents hold the tokens of each cell, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, sets in _sets(batch, size):
                cells += np.bincount((np.concatenate(sets) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        parts = [zlib.compress(p.astype(np.int64).tobytes(), 1) for p in np.split(cells, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "cells"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in parts:
            for x in batch.column("cells"):
                total = total + np.frombuffer(zlib.decompress(x.as_py()), np.int64)
        total = np.minimum(total, 2**31 - 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "cells"])

    schema = "slice int, cells binary"
    # SLICES rows, 2**bits cells in all, whatever the number of documents
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    if not rows:
        return np.zeros(1 << bits, np.int32)
    return np.concatenate([np.frombuffer(r["cells"], np.int32) for r in sorted(rows, key=lambda r: r["slice"])])


def signed_sets(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per row: doc_id, set size n, a 128-bit signature of the set, its parities, and its prefixes under the first and the further orders."""
    shared_counts = docs.sparkSession.sparkContext.broadcast(counts)
    bits = len(counts).bit_length() - 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = shared_counts.value
        for batch in batches:
            for rows, sets in _sets(batch, size):
                signatures, prefixes, further = [], [], []
                parities = np.zeros((len(sets), len(PARITY)), np.int64)
                for row, tokens in enumerate(sets):
                    parities[row] = parity(tokens)
                    pair = (tokens.sum(dtype=np.uint64), wa.mix(tokens ^ np.uint64(len(tokens))).sum(dtype=np.uint64))
                    signatures.append(b"".join(int(x).to_bytes(8, "little") for x in pair))
                    common = cells[(tokens >> np.uint64(64 - bits)).astype(np.int64)]
                    prefixes.append(tokens[np.lexsort((tokens, common))[:prefix_length(len(tokens), percent)]].view(np.int64))
                    further.append(further_prefixes(tokens, percent))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(signatures, pa.binary()),
                     pa.array(prefixes, pa.list_(pa.int64())), pa.array(further, pa.binary()), *map(pa.array, parities.T)],
                    ["doc_id", "n", "signature", "prefix", "further", *PARITY])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n bigint, signature binary, prefix array<bigint>, further binary, " + ", ".join(f"{p} bigint" for p in PARITY))


def parity(tokens: np.ndarray) -> np.ndarray:
    """Whether each cell has an odd number of ``tokens``, in 64-bit integers."""
    cells = (tokens % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64)


def may_link(percent: int) -> Column:
    """Whether the sizes and parities of a row (n, ...) and another (other_n, ...) leave room for enough similarity.

    Sets that link have at most ``(100 - percent) / (100 + percent)`` of the sum of their sizes in tokens of one only.
    """
    other = {name: F.col(f"other_{name}") for name in ["n", *PARITY]}
    differing = sum((F.bit_count(F.col(p).bitwiseXOR(other[p])) for p in PARITY), F.lit(0))
    return (100 * F.least("n", other["n"]) >= percent * F.greatest("n", other["n"])) & (
        (100 + percent) * differing <= (100 - percent) * (F.col("n") + other["n"]))


def prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1 if n else 0


def further_prefixes(tokens: np.ndarray, percent: int) -> bytes:
    """The size of a set and its prefixes under the further orders, in four bytes each.

    At most ``prefix_length - 1`` tokens of a set may be missing in a similar one. These prefixes
    are longer by ``more`` tokens than that, so similar sets share ``more`` of them, not just one.
    """
    n = len(tokens)
    missing = max(prefix_length(n, percent) - 1, 0)
    more = missing + 8
    orders = [np.sort(wa.mix(tokens + np.uint64(k)))[:missing + more] >> np.uint64(32) for k in range(1, ORDERS)]
    return np.concatenate([[n], *orders]).astype("<u4").tobytes()


def may_be_similar(x: bytes, y: bytes, percent: int) -> bool:
    """Whether two sets share enough of their prefixes under every further order; false only if they are not similar."""
    sides = [np.frombuffer(s, "<u4") for s in (x, y)]
    orders = [s[1:].reshape(ORDERS - 1, -1) for s in sides]
    needed = min(o.shape[1] - max(prefix_length(int(s[0]), percent) - 1, 0) for s, o in zip(sides, orders))
    for own, other in zip(*orders):
        different = np.unique(own)  # tokens that are equal in four bytes count as shared
        if len(np.intersect1d(different, np.unique(other), assume_unique=True)) + len(own) - len(different) < needed:
            return False
    return True


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def with_sides(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """The stored ``pairs`` (a, b) with the ``value`` of a as x and that of b as y."""
    later = rows.join(small(pairs), F.col("doc_id") == F.col("a")).select("a", "b", F.col(value).alias("x"))
    earlier = rows.join(small(kept(pairs.select("b").distinct())), F.col("doc_id") == F.col("b"), "left_semi").select(
        F.col("doc_id").alias("b"), F.col(value).alias("y"))
    return later.join(earlier, "b").select("a", "b", "x", "y")


def verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough.

    The filters of the further orders come first, on short prefixes. Only what passes them all is
    compared whole; for that, texts are joined, which are smaller than their sets.
    """

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(x, y, percent) for x, y in sides], pa.bool_()))

    found = with_sides(kept(pairs.select("a", "b").distinct()), signed, "further")
    pairs = kept(found.mapInArrow(sift, "a bigint, b bigint").distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                x, y = ([own for _, sets in _sets(part, size, side) for own in sets] for side in ("x", "y"))
                yield part.select(["a", "b"]).filter(pa.array([similar(*both, percent) for both in zip(x, y)], pa.bool_()))

    return kept(with_sides(pairs, docs, "text").mapInArrow(compare, "a bigint, b bigint"))


def shared_tokens(rows: DataFrame, count: int) -> DataFrame:
    """(doc_id, token) for the prefix tokens that more than one of the ``count`` rows has.

    Most tokens have no partner. They are told apart before anything but ids moves, and by as many
    bits only as keep different tokens from meeting often.
    """
    bits = min(64, 24 + count.bit_length())
    tokens = rows.select("doc_id", F.explode("prefix").alias("token")).withColumn("token", F.shiftrightunsigned("token", 64 - bits))
    repeated = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("token")
    return tokens.join(repeated, "token", "left_semi")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, and the smallest doc_id reachable over links.

    Equal sets become one class first. Of the classes that share a prefix token, all are compared
    with one; that joins large groups of near copies with a number of pairs in proportion to
    their size. Where a token's classes are still apart, they are compared with another one for
    each token, and what is apart after this, all with each other. So no link is lost.

    A document without words links with nothing. Rows that share a doc_id count as linked. Rows
    without a doc_id are returned without a component.
    """
    docs = docs.select("doc_id", "text")
    signed = kept(signed_sets(docs, token_counts(docs, size), size, percent))
    classes = signed.filter("n > 0 AND doc_id IS NOT NULL").groupBy("signature").agg(F.min("doc_id").alias("class_id"))
    members = kept(signed.select("doc_id", "n", "signature").join(classes, "signature", "left").select("doc_id", "n", "class_id"))
    firsts = kept(members.filter("doc_id = class_id").select("doc_id").distinct())
    candidates = signed.filter("n > 0").join(small(firsts), "doc_id", "left_semi")
    placed = kept(shared_tokens(candidates, signed.count()).join(candidates.select("doc_id", "n", *PARITY), "doc_id").withColumn("group", F.col("doc_id")))
    row = ["doc_id", "n", *PARITY, "group"]
    links = None
    for choice in (F.col("doc_id"), F.xxhash64("doc_id", "token"), None):
        if choice is None:
            other = placed.select("token", *(F.col(c).alias(f"other_{c}") for c in row))
            pairs = placed.join(other, "token").filter((F.col("group") < F.col("other_group")) & may_link(percent))
        else:
            pivots = placed.groupBy("token").agg(F.min(F.struct(choice.alias("rank"), *row)).alias("p")).select(
                "token", *(F.col(f"p.{c}").alias(f"other_{c}") for c in row))
            pairs = placed.join(pivots, "token").filter((F.col("group") != F.col("other_group")) & may_link(percent))
        found = verified(pairs.select(F.greatest("doc_id", "other_doc_id").alias("a"), F.least("doc_id", "other_doc_id").alias("b")), signed, docs, size, percent)
        links = found if links is None else links.unionByName(found)
        groups = kept(components(links))
        if choice is not None:
            placed = placed.drop("group").join(small(groups), F.col("doc_id") == F.col("node"), "left").select(
                "token", "doc_id", "n", *PARITY, F.coalesce("component", "doc_id").alias("group"))
            mixed = placed.groupBy("token").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x < y").select("token")
            placed = kept(placed.join(mixed, "token", "left_semi"))

    return members.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without those that link, directly or over others, to a document with a smaller doc_id."""
    extra = kept(similar_groups(docs, size, percent).filter("doc_id != component_id").select("doc_id").distinct())
    return docs.join(small(extra), "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return similar_groups(read(spark, sf_dir, "documents"))
