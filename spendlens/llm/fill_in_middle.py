"""Fill-in-the-middle training texts: a text is cut twice and its parts are put in another order.

A model that reads prefix and suffix first learns to write what belongs between them. Both cuts
are counted in units (code points, or whatever a pattern describes) and found in an indexable
skip list, so words or lines can be cut as exactly as single characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import read
from spendlens.llm.word_arrays import groups

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 16
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class SkipList:
    """The units of a text in lanes of links, each carrying its width in units and in code points.

    The lowest lane has one link per unit; each lane above joins ``FAN`` links of the one below.
    """

    def __init__(self, code_points: np.ndarray):
        """``code_points`` is the number of code points of each unit."""
        units = np.broadcast_to(np.int64(1), len(code_points))
        self.lanes = [(units, code_points)]
        while len(units) > FAN:
            towers = np.arange(0, len(units), FAN)
            units, code_points = np.add.reduceat(units, towers), np.add.reduceat(code_points, towers)
            self.lanes.append((units, code_points))

    def code_points_before(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        link = passed = at = 0
        for units, code_points in reversed(self.lanes):
            link *= FAN
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                at += int(code_points[link])
                link += 1
        return at


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points of each unit. What stands between two matches of ``unit`` belongs to the later one."""
    if unit is None:
        return np.broadcast_to(np.int64(1), len(text))
    ends = [m.end() for m in unit.finditer(text) if m.end() > m.start()]
    if ends:
        ends[-1] = len(text)
    return np.diff(np.array([0, *ends], np.int64))


def rearranged(doc_id: int | None, text: str, unit: re.Pattern | None, percent: int, suffix_first: int, seed: int) -> tuple:
    """The row of ``SCHEMA`` for one text. All choices follow from the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    widths = unit_widths(text, unit)
    n = len(widths)
    if not text or chance % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return doc_id, n, "plain", None, None, text
    units = SkipList(widths)
    a, b = (units.code_points_before(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return doc_id, n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return doc_id, n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, unit: str | None = None, percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """One training text (``output``) for each row of ``docs``, with its form and the sizes of its parts.

    Needs doc_id and text; other columns are ignored. ``unit`` is a pattern of the units to cut
    between, by default every code point. ``percent`` of the texts are rearranged, and
    ``suffix_first`` percent of those start with the suffix (form spm, else psm). Empty and null
    texts, and texts that hold one of the marks already, stay as they are (form plain). Repeated
    rows give equal results; rows without an id share one pair of random cuts.
    """
    pattern = re.compile(unit) if unit else None

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in groups(batch):
                rows = [rearranged(i, t or "", pattern, percent, suffix_first, seed)
                        for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                names = [c.split()[0] for c in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rearrange, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` of this form was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def document_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form and cuts of every document's training text, with digests of it and of the text restored from it."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(read(spark, sf_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"),
        sha(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
