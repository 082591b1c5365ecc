"""Deletion of blocks of lines that a document shares with an earlier one.

Lines that only a few documents hold tell which documents overlap. Each document is aligned with
the first holder of each such line by patience diff, and the aligned blocks leave the later
document. Blocks that stand in documents line for line need no alignment, however many hold them
and however often: each run of lines that is just long enough leaves all documents but its first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import word_arrays as wa
from spendlens.llm.shared import SMALL_ROWS, kept, read, small

#: Lines in more documents than this say nothing about overlap and start no alignment.
RARE_DOCS = 50
#: A block is deleted if it has at least so many characters; shorter ones repeat by chance.
BLOCK_CHARS = 40


def line_table(docs: DataFrame) -> DataFrame:
    """(doc_id, line, place, hash, chars) of each line with more than white space.

    Lines are numbered from 0. ``place`` counts those with more than white space only.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in wa.groups(batch):
                filled = np.concatenate([[0], np.cumsum(~wa.SPACE[data])])
                breaks = np.concatenate([[0], np.cumsum(wa.LINE_END[data])])
                begin, end, before = wa.pieces(data, at, wa.LINE_END)
                own = np.diff(before)
                number = breaks[begin] - np.repeat(breaks[at[:-1]], own)
                used = filled[end] > filled[begin]
                counted = np.concatenate([[0], np.cumsum(used)])
                place = counted[:-1] - np.repeat(counted[before[:-1]], own)
                ids = np.repeat(rows.column("doc_id").to_numpy(zero_copy_only=False), own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[used], pa.int64()), pa.array(number[used], pa.int32()), pa.array(place[used], pa.int32()),
                     pa.array(wa.hashes(data, begin, end).view(np.int64)[used]), pa.array((end - begin)[used], pa.int32())],
                    ["doc_id", "line", "place", "hash", "chars"])

    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        lines, "doc_id bigint, line int, place int, hash bigint, chars int")


def aligned(first: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Patience diff: pairs of positions of equal lines, rising on both sides.

    What lies between two matches is aligned again by itself, as lines may occur once in it that
    occur more often elsewhere.
    """
    pairs, open_ = [], [(0, len(first), 0, len(later))]
    while open_:
        a, b, c, d = open_.pop()
        found = [(a + i, c + j) for i, j in _anchored(first[a:b], later[c:d])]
        pairs += found
        for (i, j), (k, m) in zip([(a - 1, c - 1), *found], [*found, (b, d)] if found else []):
            if k - i > 1 and m - j > 1:
                open_.append((i + 1, k, j + 1, m))
    return sorted(pairs)


def _anchored(first: list[int], later: list[int]) -> list[tuple[int, int]]:
    """One pass of the patience diff.

    Lines that occur once on each side are matched along their longest rising chain; between and
    around these anchors, equal lines next to a match are taken in.
    """
    single = lambda lines: {h: i for i, h in enumerate(lines) if seen[h] == 1}
    seen: dict[int, int] = {}
    for h in first:
        seen[h] = seen.get(h, 0) + 1
    one = single(first)
    seen = {}
    for h in later:
        seen[h] = seen.get(h, 0) + 1
    anchors = [(one[h], j) for h, j in single(later).items() if h in one]
    tops, piles, back = [], [], {}
    for i, j in anchors:
        k = bisect_left(tops, i)
        back[j] = piles[k - 1] if k else None
        tops[k:k + 1], piles[k:k + 1] = [i], [(i, j)]
    chain, last = [], piles[-1] if piles else None
    while last:
        chain.append(last)
        last = back[last[1]]
    pairs, done = [], (-1, -1)
    stops = [*chain[-2::-1], (len(first), len(later))] if chain else []
    for (i, j), stop in zip(chain[::-1], stops):
        a, b = i, j
        while a - 1 > done[0] and b - 1 > done[1] and first[a - 1] == later[b - 1]:
            a, b = a - 1, b - 1
        pairs += zip(range(a, i), range(b, j))
        while i < stop[0] and j < stop[1] and first[i] == later[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        done = (i - 1, j - 1)
    return pairs


def line_runs(sequences: DataFrame, block_chars: int) -> DataFrame:
    """(run, doc_id, lines): the shortest runs of adjacent lines with ``block_chars`` that begin or end at each line.

    Together, those inside a longer block cover all of it. ``run`` is a hash of the lines' texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("lines").flatten()
            line, place, text, chars = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(4))
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("lines")).to_numpy(zero_copy_only=False))
            block = np.cumsum(np.concatenate([[True], (np.diff(place) != 1) | (np.diff(doc) != 0)])[:len(line)])
            sums, at = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)]), np.arange(len(line))
            start = np.concatenate([at, np.searchsorted(sums, sums[1:] - block_chars, "right") - 1])
            stop = np.concatenate([np.searchsorted(sums, sums[:-1] + block_chars), at + 1])
            whole = (start >= 0) & (stop <= len(line))
            start, stop = start[whole], stop[whole]
            inside = block[start] == block[stop - 1]
            start, stop = np.unique(np.stack([start[inside], stop[inside]]), axis=1)
            run = np.zeros(len(start), np.uint64)
            for k in range(int((stop - start).max(initial=0))):
                more = np.flatnonzero(start + k < stop)
                run[more] = wa.mix(run[more] * np.uint64(31) + text[start[more] + k].view(np.uint64) + np.uint64(1))
            offsets = np.concatenate([[0], np.cumsum(stop - start)])
            held = line[np.repeat(start - offsets[:-1], stop - start) + np.arange(offsets[-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), batch.column("doc_id").take(pa.array(doc[start])),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(held, pa.int32()))], ["run", "doc_id", "lines"])

    return sequences.mapInArrow(cut, "run bigint, doc_id bigint, lines array<int>")


def shared_blocks(docs: DataFrame, rare_docs: int = RARE_DOCS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, line): the lines to delete. Only lines that several documents hold are moved at all."""
    lines = kept(line_table(docs))
    holders = (
        lines.groupBy("hash", "doc_id").agg(F.lit(1).alias("one")).groupBy("hash")
        .agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_id")).filter("docs > 1")
    )
    common = kept(lines.join(holders, "hash"))

    pairs = common.filter((F.col("docs") <= rare_docs) & (F.col("doc_id") != F.col("first_id"))).select("first_id", "doc_id").distinct()
    sequences = kept(common.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line", "place", "hash", "chars"))).alias("lines")))
    runs = line_runs(sequences, block_chars)
    repeated = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    exact = runs.join(small(kept(repeated.select("run", "first_id"))), "run").filter("doc_id != first_id").select("doc_id", F.explode("lines").alias("line"))

    sides = (
        pairs.join(sequences, "doc_id").withColumnRenamed("lines", "later")
        .join(sequences.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("first")), "first_id")
        .select("doc_id", F.col("first.hash").alias("first"), F.col("later.hash").alias("hashes"),
                F.col("later.line").alias("numbers"), F.col("later.chars").alias("chars"))
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, gone = [], []
            for doc_id, first, later, numbers, chars in zip(*[c.to_pylist() for c in batch.columns]):
                block: list[tuple[int, int]] = []
                for pair in [*aligned(first, later), None]:
                    if block and (pair is None or pair != (block[-1][0] + 1, block[-1][1] + 1)):
                        if sum(chars[j] for _, j in block) >= block_chars:
                            gone += [numbers[j] for _, j in block]
                            ids += [doc_id] * len(block)
                        block = []
                    if pair:
                        block.append(pair)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(gone, pa.int32())], ["doc_id", "line"])

    found = sides.mapInArrow(align, "doc_id bigint, line int")
    return kept(found.unionByName(exact).distinct())


def cleaned(docs: DataFrame, rare_docs: int = RARE_DOCS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the shared blocks deleted from ``text``, and their numbers in ``deleted_lines`` (null: none).

    The document with the smallest doc_id keeps a shared block. Null and empty texts and rows
    without a doc_id stay as they are. Rows that share a doc_id count as one document.
    """
    lines = shared_blocks(docs, rare_docs, block_chars)
    gone = lines.groupBy("doc_id").agg(F.collect_list("line").alias("deleted_lines"))
    if lines.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        gone = F.broadcast(gone)
    marked = docs.drop("deleted_lines").join(gone, "doc_id", "left")
    marked = marked.select(*[c for c in docs.columns if c != "deleted_lines"], "deleted_lines")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, gone = batch.schema.get_field_index("text"), batch.column("deleted_lines")
            touched = pc.and_(gone.is_valid(), batch.column(at).is_valid())
            texts = []
            for text, drop in zip(batch.column(at).filter(touched).to_pylist(), gone.filter(touched).to_pylist()):
                drop = set(drop)
                texts.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop))
            columns = list(batch.columns)
            columns[at] = pc.replace_with_mask(batch.column(at), touched, pa.array(texts, batch.column(at).type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return marked.mapInArrow(rewrite, marked.schema)


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the blocks of lines that an earlier document has."""
    return cleaned(read(spark, sf_dir, "documents")).select("doc_id", "deleted_lines", "text")
