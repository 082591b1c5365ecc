"""Small made-up corpora for tests: random words, copies, near copies, and odd rows."""

from __future__ import annotations

import random

ASCII_SPACE = r"[^\x20\x09-\x0D]+"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, n bigint, term string"


def sentence(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choice(["ka", "lo", "Mi", "é", "tu", "ß"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " \n\t", "one", "two words", "a b c", "Of " * 300, "x" * 5000, "ÀÉ İK ﬁ   don't 12a--b <|endoftext|> z\u0000z"]
    shared = "\n".join(sentence(rng, 12) for _ in range(5))
    for i in range(30):
        lines = [sentence(rng, rng.randint(3, 15)) for _ in range(rng.randint(1, 12))]
        if i % 5 == 0:
            lines.insert(len(lines) // 2, shared)
        out.append("\n".join(lines))
    long = " ".join(sentence(rng, 10) for _ in range(30)).split(" ")
    for k in range(6):  # near copies of one text, with one word more changed in each
        out.append(" ".join([*long[:k * 7], *["changed"] * k, *long[k * 7 + k:]]))
    return out + out[9:15]


def documents(spark, values=None):
    """Rows with nulls in every other column and with columns that operators might use themselves."""
    values = texts() if values is None else values
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None if i % 2 else len(t or ""), None, i, "the") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
