"""Token counts under a unigram tokenizer, with one walk over the trie of all distinct words.

The best way to cut a word up to some character depends on the characters before it only. Words
are taken in sorted order, which is the order of a walk through their trie: the scores along a
shared prefix are computed once and stay on a stack while the walk is below it.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.shared import read
from spendlens.llm.word_table import answered, assembled, word_blocks

PIECES = "piece_bpe_32k.model"
WORD_START = "▁"
#: A token for what is outside the vocabulary costs this much more than the rarest piece.
UNKNOWN = 10.0


def piece_scores(path: str) -> tuple[dict[str, float], bool]:
    """log-probabilities of the vocabulary's pieces, and whether it has pieces for single bytes.

    The file ranks the pieces; Zipf's law makes ranks probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / r for r in range(1, len(pieces) + 1))
    return {p: -math.log(r * total) for r, p in enumerate(pieces, 1)}, any(map(model.is_byte, range(model.get_piece_size())))


def count_tokens(words: list[str], scores: dict[str, float], by_bytes: bool = False) -> list[int]:
    """Tokens of the best cut of each word; ``words`` in sorted order.

    A character outside the vocabulary is one token, or with ``by_bytes`` one for each byte of its UTF-8 form.
    """
    longest, unknown = max(map(len, scores), default=1), min(scores.values(), default=0.0) - UNKNOWN
    best, tokens, last, counts = [0.0], [0], "", []  # of the prefixes of the last word
    for word in words:
        shared = len(os.path.commonprefix((word, last)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, number = best[end - 1] + unknown, tokens[end - 1] + (len(word[end - 1].encode()) if by_bytes else 1)
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(number)
        counts.append(tokens[-1])
        last = word
    return counts


def token_counts(docs: DataFrame, pieces_path: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of each row of ``docs``; null and empty texts have none."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(piece_scores(pieces_path))

    def count(words: list[bytes], _) -> tuple[np.ndarray, np.ndarray]:
        # the order of UTF-8 bytes is that of characters
        counts = count_tokens([WORD_START + w.decode("utf-8", "replace") for w in words], *vocabulary.value)
        return np.ones(len(words), np.int64), np.array(counts, np.int64)

    def total(doc_ids, sizes, sequence, start, length, values) -> dict:
        sums = np.concatenate([[0], np.cumsum(values[start[sequence]])]).astype(np.int64)
        ends = np.cumsum(sizes)
        return {"doc_id": doc_ids, "n_words": sizes, "n_tokens": sums[ends] - sums[ends - sizes]}

    blocks = word_blocks(docs)
    return assembled(blocks, answered(blocks, count), total, "doc_id bigint, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, for planning training runs."""
    return token_counts(read(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
