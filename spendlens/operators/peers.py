"""What a household can learn from all others: where its spending stands, and what a memo is usually filed under."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parsing import strip_ws


def peer_comparison(history: DataFrame) -> DataFrame:
    """Each ledger's monthly spending in a category beside that of all ledgers that spent on it in that month.

    ``position`` is the share of these ledgers that spent less. Equal amounts are counted first, so
    what is ranked for a popular category is its distinct amounts, not its ledgers.
    """
    group = ["period", "category"]
    every = Window.partitionBy(*group)
    amounts = history.groupBy(*group, "amount").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(every.orderBy("amount"))
    placed = amounts.select(*group, "amount", (upto - F.col("n")).alias("lower"), F.sum("n").over(every).alias("ledgers"))
    median = amounts.groupBy(*group).agg(F.percentile(F.col("amount").cast("double"), 0.5, F.col("n")).alias("median_amount"))
    return history.join(placed, [*group, "amount"]).join(median, group).select(
        "ledger_id", *group, "amount", "ledgers", "median_amount", (F.col("lower") / F.col("ledgers")).alias("position"))


def category_suggestions(typed: DataFrame) -> DataFrame:
    """A category for each entry without one: what its memo is mostly filed under, in its own ledger or else in others.

    ``typed`` carries ``item``, the memo. In the own ledger entries count, elsewhere ledgers, so that one
    busy ledger cannot outvote the rest. Ties go to the smaller category. ``support`` is the winning count.
    """
    memo = strip_ws(F.col("item"))
    rows = typed.filter(F.col("kind") != "other").select("ledger_id", "row_no", "kind", "category", F.when(memo != "", memo).alias("memo"))
    blank = rows.filter("category = ''").drop("category")
    asked = blank.filter("memo IS NOT NULL").select("kind", "memo").distinct()
    uses = (
        rows.filter("category != ''").join(asked, ["kind", "memo"], "left_semi")
        .groupBy("ledger_id", "kind", "memo", "category").agg(F.count(F.lit(1)).alias("n"))
    )
    winner = lambda name: F.min(F.struct((-F.col("n")).alias("n"), "category")).alias(name)
    own = uses.groupBy("ledger_id", "kind", "memo").agg(winner("own"))
    ledgers = uses.groupBy("kind", "memo", "category").agg(F.count(F.lit(1)).alias("n"))
    others = ledgers.groupBy("kind", "memo").agg(winner("others"))
    best = F.coalesce("own", "others")
    return blank.join(own, ["ledger_id", "kind", "memo"], "left").join(others, ["kind", "memo"], "left").select(
        "ledger_id", "row_no", "kind", best["category"].alias("suggestion"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("others").isNotNull(), "others").alias("source"),
        F.coalesce(-best["n"], F.lit(0)).cast("bigint").alias("support"))
