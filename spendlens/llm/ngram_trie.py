"""Language-model scores from a trie of one- to three-word sequences whose levels are Elias-Fano coded.

The first level holds the words and their counts. Each further level holds contexts (one word, or
two), pointers from each context to its successors, and the successors with their smoothed shares
in one byte each. Contexts and pointers are rising sequences, kept in little more than the bits
that tell neighbours apart. Every sequence that was seen is stored. A level is cut into ranges of
hashes; there are more of them the more text there is, so a task's memory stays the same. Each
range is a file in the shared folder that scoring tasks map into memory.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import word_arrays as wa
from spendlens.llm.shared import read, shared_dir

#: Words in the longest sequences.
ORDER = 3
#: Text whose sequences one file of each level holds.
RANGE_BYTES = 12 << 20
#: Texts are counted and scored in blocks of about so many tokens.
BLOCK_TOKENS = 1_000_000
DISCOUNT = 0.75
#: Log-probabilities are kept as steps of 1/STEPS of a decade, in one byte.
STEPS = 24
START, END = np.uint64(1), np.uint64(2 << 30)  # stand for the borders of a text among the 62-bit word hashes
WORD_BITS = 62
HALF = np.uint64(32)
_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
_NTH = np.array([[([k for k in range(8) if b >> k & 1] + [0] * 8)[n] for n in range(8)] for b in range(256)], np.int64)


def nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Where the n-th (from 0) set bit of each 64-bit word stands: first its byte, by the bits up to each byte, then a table."""
    u = np.uint64
    sums = words - (words >> u(1) & u(0x5555555555555555))
    sums = (sums & u(0x3333333333333333)) + (sums >> u(2) & u(0x3333333333333333))
    sums = (sums + (sums >> u(4)) & u(0x0F0F0F0F0F0F0F0F)) * _ONES
    n = n.astype(u)
    byte = ((((n * _ONES | _TOPS) - sums & _TOPS) >> u(7)) * _ONES >> u(56)) * u(8)
    inside = n - ((sums << u(8)) >> byte & u(255))
    return byte.astype(np.int64) + _NTH[(words >> byte & u(255)).astype(np.int64), inside.astype(np.int64)]


class Rising:
    """An Elias-Fano sequence: low bytes as they are, high parts as the distances between set bits."""

    def __init__(self, least: np.ndarray, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.least, self.low, self.high, self.ones = int(least[0]), low, high, ones
        self.zeros = np.arange(len(ones)) * 64 - ones

    @staticmethod
    def of(values: np.ndarray) -> list[np.ndarray]:
        """The arrays for ``values``: at least one number below 2**62, in rising order."""
        least, n = values[:1].astype(np.int64), len(values)
        values = values.astype(np.int64) - least
        width = min(7, int(math.log2(max(1, int(values[-1]) // n)) + 5) // 8)  # a byte more where it saves 8 bits
        low = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].copy()
        at = (values >> 8 * width) + np.arange(n)
        bits = np.zeros(-(-(int(at[-1]) + 2) // 64) * 64, np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        return [least, low, high, np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])]

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the k-th (from 0) bit of this kind stands."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        return word * 64 + nth_bit(self.high[word] if bit else ~self.high[word], k - before[word])

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self._select(i, 1) - i << 8 * self.low.shape[1]) + self._low(i) + self.least

    def _low(self, i: np.ndarray) -> np.ndarray:
        return sum((self.low[i, k].astype(np.int64) << 8 * k for k in range(self.low.shape[1])), np.zeros(len(i), np.int64))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1: a search among the elements with the same high part."""
        shift, values = 8 * self.low.shape[1], values.astype(np.int64) - self.least
        high, found = values >> shift, np.full(len(values), -1, np.int64)
        inside = np.flatnonzero((high >= 0) & (high < self.zeros[-1]))
        high, wanted = high[inside], values[inside] & (1 << shift) - 1
        end = self._select(high, 0) - high
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        found[inside] = searched(self._low, first, end, wanted)
        return found


def searched(element: Callable[[np.ndarray], np.ndarray], first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands from ``first`` up to ``end``, between which the elements rise; -1: nowhere."""
    first, last = first.copy(), end.copy()
    open_ = np.flatnonzero(first < last)
    while open_.size:
        middle = (first[open_] + last[open_]) // 2
        less = element(middle) < wanted[open_]
        first[open_[less]], last[open_[~less]] = middle[less] + 1, middle[~less]
        open_ = open_[first[open_] < last[open_]]
    here = np.flatnonzero(first < end)
    here = here[element(first[here]) == wanted[here]]
    out = np.full(len(first), -1, np.int64)
    out[here] = first[here]
    return out


def quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-30)) * STEPS), 0, 255).astype(np.uint8)


#: 255 stands for a probability too small to matter.
PROBABILITY = np.append(10.0 ** (-np.arange(255) / STEPS), 0.0)


class Level:
    """Contexts -> pointers -> successors, with a byte for each successor's share and each context's rest."""

    def __init__(self, arrays: list[np.ndarray]):
        self.contexts, self.pointers = Rising(*arrays[:4]), Rising(*arrays[4:8])
        self.successors, self.shares, self.rests = arrays[8:]

    @staticmethod
    def of(contexts: np.ndarray, owner: np.ndarray, successors: np.ndarray, times: np.ndarray) -> list[np.ndarray]:
        """``owner``: the place of each successor's context. Shares are discounted; the rest goes to the shorter contexts."""
        total, fan = np.bincount(owner, times), np.bincount(owner)
        pointers = np.concatenate([[0], np.cumsum(fan)])
        return [*Rising.of(contexts), *Rising.of(pointers), successors.astype("<u4"),
                quantised((times - DISCOUNT) / total[owner]), quantised(DISCOUNT * fan / total)]

    def look_up(self, contexts: np.ndarray, owner: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each successor its share after ``contexts[owner]``, and the rest that this context leaves."""
        share, rest = np.zeros(len(owner)), np.ones(len(owner))
        place = self.contexts.find(contexts)
        held = place >= 0
        first, end = np.zeros((2, len(contexts)), np.int64)
        first[held], end[held] = self.pointers.get(place[held]), self.pointers.get(place[held] + 1)
        left = np.ones(len(contexts))
        left[held] = PROBABILITY[self.rests[place[held]]]
        at = searched(lambda i: self.successors[i], first[owner], end[owner], successors)
        share[at >= 0] = PROBABILITY[self.shares[at[at >= 0]]]
        return share, rest * left[owner]


def store_arrays(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Writes the arrays to one file, which takes its name when it is whole."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    data = io.BytesIO()
    for a in arrays:
        np.save(data, np.ascontiguousarray(a))
        data.write(bytes(-data.tell() % 64))
    temporary = f"{root}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        out.write(data.getbuffer())
    store.move(temporary, f"{root}/{name}")


def mapped_arrays(folder: str, name: str) -> list[np.ndarray] | None:
    """The arrays of a file, read page by page as they are used where the file system allows it. None: no such file."""
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if store.get_file_info(path).type != fs.FileType.File:
        return None
    data = pa.memory_map(path).read_buffer() if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path).read_buffer()
    source, arrays = pa.BufferReader(data), []
    while source.tell() < data.size:
        np.lib.format.read_magic(source)
        shape, _, kind = np.lib.format.read_array_header_1_0(source)
        n = int(np.prod(shape))
        arrays.append(np.frombuffer(data, kind, n, source.tell()).reshape(shape) if n else np.zeros(shape, kind))
        source.seek(-(-(source.tell() + n * kind.itemsize) // 64) * 64)
    return arrays


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: all lowest bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(doc_ids, tokens of each text, tokens): the hashed words of each whole text and an end."""
    ids, sizes, held, size = [], [], [], 0
    for batch in batches:
        for rows, data, at in wa.groups(batch):
            data = wa.fold(data)
            begin, end, before = wa.pieces(data, at, wa.SPACE)
            words = np.maximum(wa.hashes(data, begin, end) >> np.uint64(64 - WORD_BITS), np.uint64(3 << 30))
            held.append(np.insert(words, before[1:], END))
            sizes.append(np.diff(before) + 1)
            ids += rows.column("doc_id").to_pylist()
            size += len(held[-1])
            if size >= BLOCK_TOKENS:
                yield ids, np.concatenate(sizes), np.concatenate(held)
                ids, sizes, held, size = [], [], [], 0
    if ids:
        yield ids, np.concatenate(sizes), np.concatenate(held)


def context_bits(ranges: int) -> int:
    """Bits of a context's hash: 36 within its range, so two contexts are as rarely taken for one in large corpora as in small ones."""
    return 36 + ranges.bit_length()


def contexts_of(tokens: np.ndarray, sizes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The hash of the word before each token, then that of the two words before it, and so on."""
    starts, before, context = np.cumsum(sizes) - sizes, tokens, np.zeros(len(tokens), np.uint64)
    for length in range(1, ORDER):
        before = np.concatenate([[START], before[:-1]])
        before[starts] = START
        context = wa.mix(context * np.uint64(31) + before + np.uint64(length))
        yield context >> np.uint64(64 - bits)


def owned(contexts: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct contexts, and for each successor its context's place and its own 32-bit hash in one number."""
    distinct, place = np.unique(contexts, return_inverse=True)
    return distinct, (place.astype(np.uint64) << HALF) + successors


def edges(hashes: np.ndarray, bits: int, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes begins among the sorted ``hashes``, and the end."""
    return np.searchsorted((hashes >> np.uint64(bits - 32)) * np.uint64(ranges) >> HALF, np.arange(ranges + 1, dtype=np.uint64))


def sequence_counts(docs: DataFrame, learn: Callable[[np.ndarray], np.ndarray], ranges: int) -> DataFrame:
    """Counted sequences in packed runs, by the level and the range of hashes that they belong to."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught = (b.filter(pa.array(learn(b.column("doc_id").fill_null(-1).to_numpy()), pa.bool_())) for b in batches)
        for _, sizes, tokens in token_blocks(taught):
            words, times = np.unique(tokens, return_counts=True)
            at = edges(words, WORD_BITS, ranges)
            rows = [(0, r, packed(np.diff(words[a:b], prepend=np.uint64(0))), None, None, packed(times[a:b]))
                    for r, (a, b) in enumerate(zip(at, at[1:])) if a < b]
            for level, contexts in enumerate(contexts_of(tokens, sizes, context_bits(ranges)), 1):
                contexts, keys = owned(contexts, tokens >> np.uint64(WORD_BITS - 32))
                keys, times = np.unique(keys, return_counts=True)
                fan = np.bincount((keys >> HALF).astype(np.int64))
                at = edges(contexts, context_bits(ranges), ranges)
                place = np.concatenate([[0], np.cumsum(fan)])[at]
                rows += [(level, r, packed(np.diff(contexts[a:b], prepend=np.uint64(0))), packed(fan[a:b]),
                          packed(keys[c:d] & np.uint64(2**32 - 1)), packed(times[c:d]))
                         for r, (a, b, c, d) in enumerate(zip(at, at[1:], place, place[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 4])],
                ["level", "range", "keys", "fan", "successors", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "level int, range bigint, keys binary, fan binary, successors binary, times binary")


def build(counts: DataFrame, folder: str) -> tuple[int, int, int]:
    """Writes the trie's files and returns the numbers of tokens, of distinct ones and of those seen once."""

    def write(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, number = (k.as_py() for k in key)
        keys, successors, times = [], [], []
        for batch in batches:
            for own, fan, after, n in zip(*[batch.column(c).to_pylist() for c in ("keys", "fan", "successors", "times")]):
                own = np.cumsum(unpacked(own), dtype=np.uint64)
                keys.append(np.repeat(own, unpacked(fan).astype(np.int64)) if level else own)
                successors.append(unpacked(after).astype(np.uint32) if level else None)
                times.append(unpacked(n).astype(np.uint32))
        keys, times, stats = np.concatenate(keys), np.concatenate(times), (0, 0, 0)
        if level:
            successors = np.concatenate(successors)
            contexts, keys = owned(keys, successors)
            del successors
        keys, place = np.unique(keys, return_inverse=True)
        times = np.bincount(place, times).astype(np.int64)
        if level:
            arrays = Level.of(contexts, (keys >> HALF).astype(np.int64), keys & np.uint64(2**32 - 1), times)
        else:
            arrays, stats = [*Rising.of(keys), times], (int(times.sum()), len(times), int((times == 1).sum()))
        store_arrays(folder, f"level-{level}-{number}", arrays)
        yield pa.RecordBatch.from_arrays([pa.array([n]) for n in stats], ["tokens", "types", "once"])

    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "once")]
    return tuple(counts.groupBy("level", "range").applyInArrow(write, "tokens bigint, types bigint, once bigint").agg(*sums).first())


def text_scores(docs: DataFrame, learn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score (add-one single words) and score (log10).

    The model learns from the rows whose doc_id ``learn`` picks: a function of an array of ids
    (-1: none) that returns booleans. The share of a word after two others is interpolated with
    that after one and with its own, each discounted. Null and empty texts have one token, the end.
    Repeated rows are learned and scored one by one. If nothing is learned, all words are unknown.
    """

    folder = f"{shared_dir(docs.sparkSession)}/ngrams-{uuid.uuid4().hex}"
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    total, types, once = build(sequence_counts(docs, learn, ranges), folder)
    unseen = min(0.5, max(once, 1) / max(total, 2))  # Good-Turing: what was seen once tells how much is still unseen

    def word_counts(tokens: np.ndarray) -> np.ndarray:
        words, place = np.unique(tokens, return_inverse=True)
        times, at = np.zeros(len(words), np.int64), edges(words, WORD_BITS, ranges)
        for r in np.flatnonzero(np.diff(at)):
            if arrays := mapped_arrays(folder, f"level-0-{r}"):
                found = Rising(*arrays[:4]).find(words[at[r]:at[r + 1]])
                times[at[r]:at[r + 1]] = np.where(found >= 0, arrays[4][found], 0)
        return times[place]

    def after(level: int, contexts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        contexts, keys = owned(contexts, tokens >> np.uint64(WORD_BITS - 32))
        keys, place = np.unique(keys, return_inverse=True)
        owner, successors = (keys >> HALF).astype(np.int64), keys & np.uint64(2**32 - 1)
        share, rest = np.zeros(len(keys)), np.ones(len(keys))
        at = edges(contexts, context_bits(ranges), ranges)
        own = np.searchsorted(owner, at)
        for r in np.flatnonzero(np.diff(at)):
            if arrays := mapped_arrays(folder, f"level-{level}-{r}"):
                mine = slice(own[r], own[r + 1])
                share[mine], rest[mine] = Level(arrays).look_up(contexts[at[r]:at[r + 1]], owner[mine] - at[r], successors[mine])
        return share[place], rest[place]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, tokens in token_blocks(batches):
            seen = word_counts(tokens)
            p = np.where(seen > 0, (1 - unseen) * seen / max(total, 1), unseen)
            for level, contexts in enumerate(contexts_of(tokens, sizes, context_bits(ranges)), 1):
                share, rest = after(level, contexts, tokens)
                p *= rest
                p += share
            sums = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
            columns = [np.array(ids, object), sizes, sums((seen > 0).astype(np.int64)), np.full(len(ids), total),
                       sums(np.log10((seen + 1) / (total + types + 1))), sums(np.log10(p))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [*[pa.int64()] * 4, *[pa.float64()] * 2]
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def _learned(ids: np.ndarray) -> np.ndarray:
    import zlib

    return np.array([zlib.crc32(str(i).encode()) % 7 != 2 for i in ids.tolist()], bool)


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document's text is; a seventh of the ids is never learned from and measures the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_scores(read(spark, sf_dir, "documents"), _learned).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
