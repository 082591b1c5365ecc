"""A positional inverted index of the corpus, and exact phrase and proximity search in it.

The index stores, for the terms that the search phrases use, every position of every document.
It is written by document, so building it moves no text. A phrase is found from its rarest terms:
their postings, each shifted by the term's place in the phrase, meet where the phrase can start;
only there are the postings of its other terms looked up. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.shared import kept, read, small

#: Words are runs of digits, a-z and all characters beyond ASCII, after A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
#: Stands behind the last word of each text in the index; it is no word, so no phrase holds it.
END = "\n"


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def build_index(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """Postings (term_id, doc_id, pos) of ``terms`` (term, term_id); END's position is the number of words."""
    tokens = docs.select("doc_id", F.posexplode(F.array_append(words(F.col(text)), END)).alias("pos", "term"))
    return kept(tokens.join(terms, "term").select("term_id", "doc_id", "pos"))


def phrases(items: DataFrame) -> DataFrame:
    """(item_id, phrase, n, at, term): the words of each distinct item text."""
    return (
        items.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0).distinct()
        .select("item_id", F.xxhash64("item_id", "w").alias("phrase"), F.size("w").alias("n"),
                F.posexplode("w").alias("at", "term"))
    )


def term_ids(placed: DataFrame) -> DataFrame:
    """A number for each distinct term of the phrases, and -1 for END."""
    numbered = placed.select("term").distinct().select("term", F.xxhash64("term").alias("term_id"))
    end = placed.sparkSession.range(1).select(F.lit(END).alias("term"), F.lit(-1).cast("bigint").alias("term_id"))
    return kept(numbered.unionByName(end))


def rarest(placed: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """(phrase, at, term_id): for each window of each phrase, its two words with the fewest postings."""
    frequency = index.groupBy("term_id").agg(F.count(F.lit(1)).alias("postings"))
    known = placed.join(frequency, "term_id", "left").withColumn("postings", F.coalesce("postings", F.lit(0)))
    size = F.least(F.col("n"), F.lit(window))
    starts = F.sequence(F.greatest(F.col("at") - size + 1, F.lit(0)), F.least(F.col("at"), F.col("n") - size))
    rank = F.row_number().over(Window.partitionBy("phrase", "start").orderBy("postings", "at"))
    return (
        known.select("phrase", "at", "term_id", "postings", F.explode(starts).alias("start"))
        .withColumn("rank", rank).filter("rank <= 2").select("phrase", "at", "term_id").distinct()
    )


def occurrences(index: DataFrame, placed: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, item_id, start, end): stretches of documents that equal a stretch of an item, each at least a window long.

    ``end`` is the position behind the last word. An item shorter than the window must occur whole.
    """
    anchors = small(kept(rarest(placed, index, window)))
    lengths = placed.groupBy("phrase").agg(F.first("n").alias("n"))
    starts = (
        index.join(anchors, "term_id").groupBy("doc_id", "phrase", (F.col("pos") - F.col("at")).alias("shift"))
        .agg(F.min("at").alias("x"), F.max("at").alias("y"))
        .join(lengths, "phrase").filter("x < y OR n = 1").select("doc_id", "phrase", "shift")
    )
    starts = kept(starts)
    nearby = index.join(small(kept(starts.select("doc_id").distinct())), "doc_id", "left_semi")
    wanted = starts.join(placed, "phrase").select(
        "doc_id", "phrase", "item_id", "n", "shift", "at", "term_id", (F.col("at") + F.col("shift")).alias("pos"))
    equal = nearby.join(wanted, ["doc_id", "pos", "term_id"]).distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc_id", "phrase", "shift").orderBy("at"))
    return (
        equal.withColumn("run", run).groupBy("doc_id", "phrase", "shift", "run")
        .agg(F.first("item_id").alias("item_id"), F.first("n").alias("n"), F.min("pos").alias("start"), F.max("pos").alias("last"))
        .filter(F.col("last") - F.col("start") + 1 >= F.least(F.col("n"), F.lit(window)))
        .select("doc_id", "item_id", "start", (F.col("last") + 1).alias("end"))
    )


def near(index: DataFrame, terms: DataFrame, within: int) -> DataFrame:
    """(doc_id, start, end): the shortest stretches of at most ``within`` words that hold every term of ``terms``.

    Each posting is taken as the end of a stretch; the latest posting of each other term before
    it gives the start.
    """
    n = terms.select("term_id").distinct().count()
    found = index.join(small(kept(terms.select("term_id").distinct())), "term_id")
    before = Window.partitionBy("doc_id").orderBy("pos").rangeBetween(1 - within, 0)
    latest = F.collect_list(F.struct("term_id", "pos")).over(before)  # at most ``within`` postings
    ids = F.array_distinct(F.transform("near", lambda p: p["term_id"]))
    first = F.array_min(F.transform(ids, lambda t: F.array_max(
        F.transform(F.filter("near", lambda p: p["term_id"] == t), lambda p: p["pos"]))))
    return (
        found.withColumn("near", latest).filter(F.size(ids) == n)
        .select("doc_id", first.alias("start"), (F.col("pos") + 1).alias("end"))
    )


def search(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """(occurrences, words per document) of the windows of ``items`` in ``docs``."""
    placed = phrases(items)
    terms = term_ids(placed)
    placed = kept(placed.withColumn("term_id", F.xxhash64("term")).drop("term"))
    index = build_index(docs, small(terms), "text")
    lengths = index.filter("term_id = -1").select("doc_id", F.col("pos").cast("bigint").alias("n_words"))
    return occurrences(index, placed, window), lengths


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document, the words that lie in an occurrence of a window of an item, and the items found.

    Needs doc_id and text, and item_id and text. Null texts have no words; items without words
    are never found, an item without an id is found but not named. Repeated items count once.
    Rows without a doc_id are returned as not contaminated; rows that share one share its hits.
    """
    found, lengths = search(docs, items, window)
    found = kept(found.distinct())
    per_item = found.groupBy("doc_id", "item_id").agg(F.lit(1).alias("one"))
    named = per_item.groupBy("doc_id").agg(
        F.count("item_id").alias("n_items"),
        F.array_join(F.array_sort(F.collect_list(F.col("item_id").cast("string"))), ",").alias("items"))
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("doc_id", "start", "end").distinct()
    hit = (
        spans.withColumn("from", F.greatest("start", F.coalesce(reached, F.lit(0)))).filter("end > from")
        .groupBy("doc_id").agg(F.sum(F.col("end") - F.col("from")).cast("bigint").alias("n_hit"))
    )
    none = F.lit(0).cast("bigint")
    return (
        lengths.join(small(kept(hit.join(named, "doc_id"))), "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
                F.sha2(F.coalesce("items", F.lit("")).cast("binary"), 256).alias("items_sha256"),
                F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
    )


def without_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that hold a window of an item."""
    found, _ = search(docs, items, window)
    return docs.join(small(kept(found.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, and how much of them."""
    return contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
