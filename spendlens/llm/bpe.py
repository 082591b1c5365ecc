"""BPE encoding and decoding with a table of distinct words.

The tokenizer never joins characters across white space, so a text's ids are its words' ids one
after the other. Each distinct word of the corpus is encoded once; ids become text again through
the vocabulary's table of pieces.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.shared import read
from spendlens.llm.word_table import answered, assembled, spread, word_blocks

TOKENIZER = "word_bpe_49k.json"


def _model(path: str) -> str:
    """The tokenizer's definition, read once where the job is started; executors may not see the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads would only cost memory
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def encoded(docs: DataFrame, tokenizer_path: str, finish, schema: str) -> DataFrame:
    """What ``finish(doc_id, ids, text)`` returns for each document; ``text`` decodes its ids. Null texts are empty."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(_model(tokenizer_path))  # a vocabulary file, some megabytes

    def encode(words: list[bytes], _) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = _tokenizer(definition.value)
        lengths, values = np.zeros(len(words), np.int64), []
        for first in range(0, len(words), 10_000):
            part = [w.decode("utf-8", "replace") for w in words[first:first + 10_000]]
            for i, e in enumerate(tokenizer.encode_batch(part, add_special_tokens=False), first):
                lengths[i] = len(e.ids)
                values += e.ids
        return lengths, np.array(values, np.int64)

    def texts(doc_ids, sizes, sequence, start, length, values) -> dict:
        tokenizer = _tokenizer(definition.value)
        pieces = np.array([tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)], object)
        rows, at = [], 0
        for doc_id, size in zip(doc_ids, sizes.tolist()):
            words = sequence[at:at + size]
            ids = values[spread(start[words], length[words])]
            rows.append(finish(doc_id, ids, " ".join(pieces[ids].tolist())))
            at += size
        names = [c.split()[0] for c in schema.split(", ")]
        return dict(zip(names, zip(*rows)))

    blocks = word_blocks(docs)
    return assembled(blocks, answered(blocks, encode), texts, schema)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, decoded) of each row of ``docs``, in any order; rows may share a doc_id or have none."""
    return encoded(docs, tokenizer_path, lambda i, ids, text: (i, ids.astype(np.int32), text), "doc_id bigint, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``docs`` the number of tokens and SHA-256 digests of its ids and of the text they decode to."""
    sha = lambda data: hashlib.sha256(data).hexdigest()
    return encoded(
        docs, tokenizer_path,
        lambda i, ids, text: (i, len(ids), sha(ids.astype("<u4").tobytes()), sha(text.encode())),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return encoding_digests(read(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
