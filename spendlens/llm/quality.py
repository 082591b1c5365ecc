"""Quality rules per document and per host.

Each document is measured by plain column expressions. The failures of every rule are then
counted per host, the rates are shrunk towards the corpus by a beta prior fitted to the hosts
themselves, and a host whose shrunk rate is too high takes its documents with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.shared import kept, read, small

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
#: A host is dropped when the shrunk share of its documents that fail one rule is above this.
HOST_LIMIT = 0.5


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _windows(words: Column) -> Column:
    """The hash of each window of five words, in text order."""
    hashes = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW_WORDS)]),
    )
    return F.when(
        F.size(words) >= WINDOW_WORDS, _bound(F.transform(words, lambda w: F.xxhash64(w)), hashes)
    ).otherwise(F.array().cast("array<bigint>"))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more: each repeated window adds the words after the last one covered."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = _bound(by_hash, lambda s: F.zip_with(
        s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
    repeated = F.sort_array(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        repeated,
        start,
        lambda acc, p: F.struct(
            (acc["n"] + p + WINDOW_WORDS - F.greatest(acc["end"], p)).cast("bigint").alias("n"),
            (p + WINDOW_WORDS).alias("end"),
        ),
        lambda acc: acc["n"],
    )


def _repeat_words(words: Column) -> Column:
    """Most texts repeat no window; only the others are sorted."""
    return _bound(
        _windows(words),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(_covered(w)),
    )


def measured(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and the counts of each text; a null text counts as an empty one."""
    t = F.coalesce(F.col("text"), F.lit(""))
    long = lambda c: c.cast("bigint")
    by_words = _bound(words_of(t), lambda w: F.struct(long(F.size(w)).alias("n"), _repeat_words(w).alias("repeated")))
    dup_lines = _bound(
        F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: long(F.size(lines) - F.size(F.array_distinct(lines))),
    )
    measures = F.struct(
        by_words.alias("words"),
        long(F.length(F.regexp_replace(t, SPACE, ""))).alias("word_chars"),
        long(F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        dup_lines.alias("n_dup_lines"),
    )
    # a generator keeps the optimizer from copying the measures into each column that reads them
    return docs.select(*columns, F.inline(F.array(measures))).select(
        *columns, F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def rule_failures(m: DataFrame) -> dict[str, Column]:
    """The rules counted per host, as 0/1 columns over the measures."""
    return {
        "short": m.n_words < 10,
        "repeated": 100 * m.n_repeat_words > 20 * m.n_words,
        "symbols": 10 * m.n_symbols > m.word_chars,
        "long_words": m.word_chars > 20 * m.n_words,
        "same_lines": 5 * m.n_dup_lines > m.n_words,
    }


def host_verdicts(measures: DataFrame, host: str, limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host and rule: documents, failures, shrunk rate, and whether the host is rejected for it.

    The prior of a rule is a beta distribution fitted to the hosts by moments: it is as wide as
    their rates differ beyond what chance alone does to hosts of their sizes. A host of three
    documents therefore stays near the corpus rate, while a host of millions keeps its own.
    Hosts are counted before anything is moved, so the size of a host does not matter.
    """
    rules = rule_failures(measures)
    counts = (
        measures.filter(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c.cast("bigint")).alias(k) for k, c in rules.items()])
    )
    long = counts.select("host", "n", F.explode(F.array(*[
        F.struct(F.lit(k).alias("rule"), F.col(k).alias("failed")) for k in rules
    ])).alias("r")).select("host", "n", "r.rule", "r.failed")
    n, mean, chance = F.col("docs"), F.col("mean"), F.col("hosts") - 1
    # the share of the variance of single documents that lies between hosts, from size-weighted squares
    between = F.try_divide(
        F.col("squares") - n * mean * mean - mean * (1 - mean) * chance, mean * (1 - mean) * (n - F.col("sizes") / n - chance))
    prior = long.groupBy("rule").agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.sum("n").cast("double").alias("docs"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"), F.sum(F.col("n").cast("double") * F.col("n")).alias("sizes"),
    ).select(
        "rule", "mean",
        # alpha + beta, at least one document's worth; hosts that differ by chance only give a strong prior
        F.when(between > 0.001, F.greatest(1 / between - 1, F.lit(1.0))).otherwise(F.lit(1000.0)).alias("weight"),
    )
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return long.join(F.broadcast(prior), "rule").select(  # one row per rule
        "host", "rule", "n", "failed", shrunk.alias("rate"), (shrunk > limit).alias("rejected"))


def rejected_hosts(measures: DataFrame, host: str, limit: float = HOST_LIMIT) -> DataFrame:
    bad = host_verdicts(measures, host, limit).filter("rejected").select("host").distinct()
    return small(kept(bad))


def judge(docs: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Per document its measures, ``base_failed`` and ``kept``.

    Needs doc_id, text and source (the host); other columns are ignored. Repeated rows are judged
    one by one. Documents without a source are judged by their own text only, and an empty table
    gives an empty result.
    """
    m = kept(measured(docs, "doc_id", "source"))
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return (
        m.join(rejected_hosts(m, "source", limit), F.col("source") == F.col("host"), "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & F.col("host").isNull()).alias("kept"), "source")
    )


def keep_good(docs: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    The measures are computed again for the rows themselves rather than joined by id: texts are
    then never moved, and rows without an id or with a repeated one are judged rightly.
    """
    m = kept(measured(docs, "source"))
    bad = rejected_hosts(m, "source", limit).withColumnRenamed("host", "rejected source")  # ``docs`` may have a host column
    words = words_of(F.col("text"))
    passes = _bound(words, lambda w: ~base_failed(F.size(w), _repeat_words(w)))
    return docs.filter(passes).join(bad, F.col("source") == F.col("rejected source"), "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and the keep-or-reject verdict of every document."""
    return judge(read(spark, sf_dir, "documents"))
