"""Draws documents that resemble a target corpus, each with a chance that follows its importance weight.

Words and word pairs are hashed into buckets. A bucket that is fuller in the target than in the
documents has a positive gain, and a document's weight is the mean gain of its words and pairs.
Random noise of the Gumbel distribution on top turns "the highest scores" into a weighted draw
without replacement. Exact ranks come from sorting by regular sampling: each partition is a sorted
run, every so-manieth row of the runs gives the cuts between segments, and each segment is sorted
on its own and counts on from the segments before it.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm import word_arrays as wa
from spendlens.llm.license_scan import BETWEEN
from spendlens.llm.shared import kept, read

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: Sorted runs and segments. Their product bounds the rows from which the driver chooses the cuts.
RUNS = 400
SEGMENTS = 400
#: Words of more bytes are hashed one by one; they are rare.
SHORT = 48
_PLACE = (1 << 33) - 1  # monotonically_increasing_id counts the rows of a partition in these bits

SCORES = "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, begin: np.ndarray, end: np.ndarray, start: np.ndarray | int = 0) -> np.ndarray:
    """The CRC-32 of each piece of ``data``, continued from the sums ``start``."""
    size = end - begin
    order = np.argsort(-size, kind="stable")
    at, size = begin[order], size[order]
    state = np.broadcast_to(np.asarray(start, np.uint32), len(begin))[order] ^ np.uint32(0xFFFFFFFF)
    long = int(np.searchsorted(-size, -SHORT, "left"))
    for i in range(long):
        piece = data[at[i]:at[i] + size[i]].tobytes()
        state[i] = zlib.crc32(piece, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    ends = np.searchsorted(-size, -np.arange(SHORT), "left")  # pieces with more than k bytes come first
    for k in range(SHORT):
        some = slice(long, int(ends[k]))
        if some.start >= some.stop:
            break
        state[some] = _CRC[(state[some] ^ data[at[some] + k]) & 0xFF] ^ (state[some] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = state ^ np.uint32(0xFFFFFFFF)
    return out


def features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, bucket of each word, bucket of it and the next word or -1 at a text's end, words before each text)."""
    space = np.frombuffer(b" ", np.uint8)
    for batch in batches:
        for rows, data, at in wa.groups(batch):
            data = wa.fold(data)
            begin, end, first = wa.pieces(data, at, BETWEEN)
            single = crc32(data, begin, end)
            pair = np.full(len(begin), -1, np.int64)
            follows = np.ones(len(begin), bool)
            follows[first[1:][first[1:] > 0] - 1] = False
            here = np.flatnonzero(follows)
            spaced = crc32(space, np.zeros(len(here), np.int64), np.ones(len(here), np.int64), single[here])
            pair[here] = crc32(data, begin[here + 1], end[here + 1], spaced) % BUCKETS
            yield rows, (single % BUCKETS).astype(np.int64), pair, first


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words and pairs of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, single, pair, _ in features(batches):
            total += np.bincount(single, minlength=BUCKETS) + np.bincount(pair[pair >= 0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # one row per bucket
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """Words, features, weight and score of each text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, single, pair, first in features(batches):
            both = gain[single] + np.where(pair >= 0, gain[pair], 0)
            sums = np.diff(np.concatenate([[0], np.cumsum(both)])[first])
            words = np.diff(first)
            n = np.maximum(2 * words - 1, 0)
            weight = sums // np.maximum(n, 1)
            ids = rows.column(0)
            chance = np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, (words, n, weight, weight + chance))], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, SCORES)


def ranked(rows: DataFrame, runs: int = RUNS, segments: int = SEGMENTS) -> DataFrame:
    """``rows`` (stored, with doc_id and score) and their exact ``rank`` by falling score, then rising doc_id, nulls last.

    A segment gets at most ``1 / segments`` of the rows and one step of each run more, whatever
    the scores are, as long as doc_ids tell equal scores apart.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    step = max(1, rows.count() // (runs * segments))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE))
    key = [(-F.col("score")).alias("falling"), F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id")]
    tuples = lambda keys: zip(keys["falling"].tolist(), keys["unnamed"].tolist(), keys["id"].tolist())
    regular = (
        rows.select("score", "doc_id").coalesce(runs).sortWithinPartitions(*order)
        .withColumn("place", place).filter(F.col("place") % step == step - 1).select(*key).toPandas()
    )
    samples = sorted(tuples(regular))
    cuts = samples[len(samples) // segments::max(1, len(samples) // segments)]

    @F.pandas_udf("int")
    def segment(keys: pd.DataFrame) -> pd.Series:
        return pd.Series([bisect.bisect_right(cuts, k) for k in tuples(keys)], dtype="int32")

    dealt = kept(rows.withColumn("segment", segment(F.struct(*key))))
    sizes = sorted(map(tuple, dealt.groupBy("segment").count().collect()))  # one row per segment
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    starts = rows.sparkSession.createDataFrame(
        [(s, b) for (s, _), b in zip(sizes, before)], "segment int, before bigint")
    own = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return (
        dealt.withColumn("own", own).join(F.broadcast(starts), "segment")
        .withColumn("rank", F.col("before") + F.col("own")).drop("segment", "own", "before")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` its features, weight, score and, if it is drawn, its rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn. Needs doc_id and text
    of ``docs`` and text of ``target``; other columns are ignored. Null and empty texts have no
    features and weight 0. Repeated rows are drawn one by one; equal scores go by doc_id, rows
    without an id last. An empty target, or one without words, counts as evenly spread.
    """
    scores = kept(scored(docs, gains(bucket_counts(docs), bucket_counts(target)), seed))
    long_enough = scores.filter(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked(long_enough).select(*columns, rank.alias("rank")).unionByName(
        scores.filter(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def drawn_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn to resemble the benchmark, ranked, and the weights of all."""
    return resample(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
