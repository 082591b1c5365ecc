"""Work on each distinct word once, and bring the answers back to every place where the word stands.

Joining one row per word of the corpus would move many times the corpus. Instead, texts are cut
into blocks of some megabytes; a block keeps its texts as numbers into its own list of distinct
words. Only these lists are dealt out by word. Each distinct word then meets its copies from all
blocks in one task, is worked on once, and its answer goes back to the blocks that asked.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.llm import word_arrays as wa
from spendlens.llm.shared import bucketed

BLOCK_BYTES = 8 << 20
_SCHEMA = "block bigint, part int, doc_ids array<bigint>, sizes array<int>, words binary, counts binary, parts binary"
_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]
_TYPES = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]


def packed(values: np.ndarray) -> bytes:
    """Unsigned numbers below 2**32, compressed byte by byte: all lowest bytes, then all second ones, and so on."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def word_blocks(docs: DataFrame, fold: bool = False, counted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as blocks, stored in the shared folder in buckets by block.

    A row without ``part`` holds the texts of a block as word numbers; each other row holds the
    block's distinct words of one part, and how often they stand in the documents that
    ``counted`` picks. There are as many parts as shuffle partitions, so set these by the size
    of the data, as for any shuffle. ``fold`` takes A-Z as a-z. Words are parted by ASCII white space.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for rows, data, at in wa.groups(batch):
                data = wa.fold(data) if fold else data
                begin, end, before = wa.pieces(data, at, wa.SPACE)
                held.append((data.tobytes(), begin, end, wa.hashes(data, begin, end), np.diff(before), rows.column("doc_id").to_pylist()))
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield block(next(numbers), held)
                    held, size = [], 0
        if held:
            yield block(next(numbers), held)

    def block(number: int, held: list[tuple]) -> pa.RecordBatch:
        texts, begins, ends, hashed, sizes, ids = zip(*held)
        begin = np.concatenate([b + s for b, s in zip(begins, np.cumsum([0, *map(len, texts)]))])
        length = np.concatenate([e - b for b, e in zip(begins, ends)])
        data, sizes, ids = b"".join(texts), np.concatenate(sizes), [i for x in ids for i in x]
        own, first, inverse, times = np.unique(np.concatenate(hashed), return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")  # frequent words get small numbers, which compress well
        rank = np.empty(len(own), np.int64)
        rank[order] = np.arange(len(own))
        sequence, part = rank[inverse], (own[order] % np.uint64(parts)).astype(np.int64)
        words = [data[b:b + n] for b, n in zip(begin[first[order]].tolist(), length[first[order]].tolist())]
        times = None
        if counted:
            chosen = np.repeat(counted(np.array([-1 if i is None else i for i in ids], np.int64)), sizes)
            times = np.bincount(sequence[chosen], minlength=len(own))
        rows = [(number, None, ids, sizes.astype(np.int32), packed(sequence), None, packed(part))]
        by_part = np.argsort(part, kind="stable")
        for mine in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
            if len(mine):
                rows.append((number, int(part[mine[0]]), None, None, zlib.compress(b"\n".join([words[i] for i in mine]), 1),
                             packed(times[mine]) if counted else None, None))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)

    return bucketed(docs.select("doc_id", "text").mapInArrow(cut, _SCHEMA), parts, "block")


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (length[0] of them), start[1], ..."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))


Answer = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]


def answered(blocks: DataFrame, answer: Answer) -> DataFrame:
    """(block, part, lengths, answers, distinct, once): ``answer`` called once for the sorted distinct words of each part.

    It gets the words and their counts over all blocks (0 if none were taken). It returns how
    many numbers each word is answered with, and then all these numbers, each below 2**32.
    ``distinct`` and ``once`` sum to the numbers of distinct counted words and of those counted once.
    """

    def work(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, numbers = [], {}
        for batch in batches:
            for block, words, counts in zip(*[batch.column(c).to_pylist() for c in ("block", "words", "counts")]):
                own = np.array([numbers.setdefault(w, len(numbers)) for w in zlib.decompress(words).split(b"\n")], np.int64)
                asked.append((block, own, counts))
        words = list(numbers)
        order = sorted(range(len(words)), key=words.__getitem__)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        times = np.zeros(len(words), np.int64)
        for _, own, counts in asked:
            if counts is not None:
                times[place[own]] += unpacked(counts)
        lengths, values = answer([words[i] for i in order], times)
        start = np.cumsum(lengths) - lengths
        stats = [int((times > 0).sum()), int((times == 1).sum())]  # in one row of each part, so that they can be added up
        for block, own, _ in asked:
            own = place[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([key[0].as_py()], pa.int32()), pa.array([packed(lengths[own])]),
                 pa.array([packed(values[spread(start[own], lengths[own])])]), *[pa.array([n], pa.int64()) for n in stats]],
                ["block", "part", "lengths", "answers", "distinct", "once"])
            stats = [0, 0]

    asks = blocks.filter("part IS NOT NULL").select("part", "block", "words", "counts")
    return asks.groupBy("part").applyInArrow(work, "block bigint, part int, lengths binary, answers binary, distinct bigint, once bigint")


def assembled(blocks: DataFrame, answers: DataFrame, finish: Callable[..., dict], schema: str) -> DataFrame:
    """The rows that ``finish(doc_ids, sizes, sequence, start, length, values)`` returns for each block, as columns.

    ``sequence`` has the word numbers of all texts one after the other, ``sizes`` the words of
    each text. Word i is answered with the ``length[i]`` numbers from ``values[start[i]]`` on.
    """

    types = to_arrow_schema(StructType.fromDDL(schema))

    def join(texts: pa.Table, asked: pa.Table) -> pa.Table:
        doc_ids, sizes, sequence, part = (texts.column(c)[0].as_py() for c in ("doc_ids", "sizes", "words", "parts"))
        by_part = np.argsort(unpacked(part), kind="stable")
        rows = sorted(zip(*[asked.column(c).to_pylist() for c in ("part", "lengths", "answers")]))
        none = [np.zeros(0, np.int64)]
        lengths = np.concatenate(none + [unpacked(x) for _, x, _ in rows]).astype(np.int64)
        values = np.concatenate(none + [unpacked(x) for _, _, x in rows]).astype(np.int64)
        if len(lengths) != len(by_part):
            raise RuntimeError(f"{len(by_part)} words were asked for and {len(lengths)} answered")
        start, length = np.empty_like(lengths), np.empty_like(lengths)
        start[by_part], length[by_part] = np.cumsum(lengths) - lengths, lengths
        columns = finish(doc_ids, np.array(sizes, np.int64), unpacked(sequence).astype(np.int64), start, length, values)
        return pa.table(columns, schema=types)

    texts = blocks.filter("part IS NULL").select("block", "doc_ids", "sizes", "words", "parts")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)
