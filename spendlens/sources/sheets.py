"""Readers of the side sheets that earlier runs, or people, wrote per ledger.

Sheets are small per ledger (they grow with ledgers, not entries), and every
reader keeps the ledger as its leading key, so windows are per-ledger and
never span the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.parsing import percent_number, plain_number, sci_number, strip_ws


def key_value_latest(sheet: DataFrame, key: str, number_reader) -> DataFrame:
    """Latest value per (ledger, key): blank keys and short rows are skipped, the lowest row wins."""
    kept = sheet.filter(F.col("value").isNotNull() & F.col(key).isNotNull() & (F.col(key) != ""))
    latest = kept.groupBy("ledger_id", key).agg(F.max_by("value", "row_no").alias("value"))
    return latest.select("ledger_id", key, "value", number_reader(F.col("value")).alias("number"))


def params_latest(sheet_params: DataFrame) -> DataFrame:
    """Parameter name to value per ledger, with the value read as a plain decimal number."""
    return key_value_latest(sheet_params, "name", plain_number)


def metrics_latest(sheet_metrics: DataFrame) -> DataFrame:
    """Metric name to value per ledger, with the value read as a number (exponent allowed)."""
    return key_value_latest(sheet_metrics, "metric", sci_number)


def centroid_sheet_read(sheet_centroids: DataFrame) -> DataFrame:
    """Stored centroids and scaler rows in long form: one row per kept sheet row and category."""
    header = sheet_centroids.groupBy("ledger_id").agg(
        F.min_by("cells", "row_no").alias("header"), F.min("row_no").alias("header_row")
    )
    first = F.col("cells")[0]
    kind = (
        F.when(first.rlike("^-?[0-9]+$"), "centroid")
        .when(first == "SCALER_MEAN", "scaler_mean")
        .when(first == "SCALER_STD", "scaler_std")
    )
    rows = (
        sheet_centroids.join(header, "ledger_id")
        .filter(F.col("row_no") != F.col("header_row"))
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
    )
    categories = F.slice(F.col("header"), 6, F.greatest(F.size("header") - 5, F.lit(0)))
    exploded = rows.select("*", F.posexplode(categories).alias("pos0", "category"))
    is_centroid = F.col("kind") == "centroid"

    def cell(i) -> F.Column:
        return F.try_element_at(F.col("cells"), i)

    def number(i) -> F.Column:
        return sci_number(cell(i))

    return exploded.select(
        "ledger_id",
        "row_no",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "kind",
        F.when(is_centroid, first.try_cast("int")).alias("cluster"),
        cell(F.lit(2)).alias("label"),
        F.when(is_centroid, number(F.lit(3))).alias("days"),
        F.when(is_centroid, number(F.lit(4))).alias("share_pct"),
        F.when(is_centroid, number(F.lit(5))).alias("total_mean"),
        "category",
        number(F.col("pos0") + 6).alias("value"),
    )


def diagnostics_sections(sheet_diagnostics: DataFrame) -> DataFrame:
    """Diagnostics rows grouped by section, header dropped, values read as numbers ('27.7%' is 0.277)."""
    header = Window.partitionBy("ledger_id")
    body = (
        sheet_diagnostics.withColumn("header_row", F.min("row_no").over(header))
        .filter((F.col("row_no") != F.col("header_row")) & F.col("section").isNotNull())
    )
    position = F.row_number().over(Window.partitionBy("ledger_id", "section").orderBy("row_no"))
    return body.select(
        "ledger_id",
        "section",
        position.cast("int").alias("position"),
        "item",
        "value",
        percent_number(F.col("value")).alias("number"),
        "note",
    )


def forecast_sections(sheet_forecast: DataFrame) -> DataFrame:
    """Cut the forecast sheet into sections at '【title】' rows; rows before the first title are dropped."""
    label = F.coalesce(strip_ws(F.col("label")), F.lit(""))
    cells = sheet_forecast.select(
        "ledger_id",
        "row_no",
        label.alias("label"),
        F.coalesce(strip_ws(F.col("value")), F.lit("")).alias("value"),
        F.coalesce(strip_ws(F.col("description")), F.lit("")).alias("description"),
    )
    is_title = F.col("label").startswith("【") & F.col("label").endswith("】") & (F.length("label") >= 2)
    ordered = Window.partitionBy("ledger_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    marked = cells.withColumn("is_title", is_title).withColumn(
        "section_no", F.sum(F.col("is_title").cast("int")).over(ordered).cast("int")
    ).withColumn(
        "title",
        F.last(F.when(F.col("is_title"), F.expr("substring(label, 2, length(label) - 2)")), ignorenulls=True)
        .over(ordered),
    )
    body = marked.filter(~F.col("is_title") & (F.col("section_no") > 0) & (F.col("label") != ""))
    line = F.row_number().over(Window.partitionBy("ledger_id", "section_no").orderBy("row_no"))
    return body.select(
        "ledger_id",
        "section_no",
        "title",
        line.cast("int").alias("line"),
        "label",
        "value",
        "description",
        F.col("value").startswith("-").alias("negative"),
    )


# Reference SQL (DuckDB) for the sheet readers.
_KV = """
SELECT ledger_id, {key}, arg_max(value, row_no) AS value,
       CASE WHEN regexp_full_match(arg_max(value, row_no), '{pattern}') THEN arg_max(value, row_no)::DOUBLE END AS number
FROM {table} WHERE value IS NOT NULL AND {key} IS NOT NULL AND {key} <> '' GROUP BY ledger_id, {key}
"""
PARAMS_LATEST_SQL = _KV.format(key="name", table="sheet_params", pattern=r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
METRICS_LATEST_SQL = _KV.format(
    key="metric", table="sheet_metrics", pattern=r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
)
DIAGNOSTICS_SECTIONS_SQL = r"""
WITH b AS (SELECT *, min(row_no) OVER (PARTITION BY ledger_id) AS header_row FROM sheet_diagnostics)
SELECT ledger_id, section, row_number() OVER (PARTITION BY ledger_id, section ORDER BY row_no)::INT AS position,
       item, value,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)%')
                 THEN rtrim(value, '%')::DOUBLE / 100
            WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN value::DOUBLE END AS number,
       note
FROM b WHERE row_no <> header_row AND section IS NOT NULL
"""
_SQL_WS = r"[\s\pZ\x{0085}\x{000B}]"
FORECAST_SECTIONS_SQL = rf"""
WITH c AS (
  SELECT ledger_id, row_no,
         coalesce(regexp_replace(label, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), '') AS label,
         coalesce(regexp_replace(value, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), '') AS value,
         coalesce(regexp_replace(description, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), '') AS description
  FROM sheet_forecast),
m AS (SELECT *, starts_with(label, '【') AND ends_with(label, '】') AND length(label) >= 2 AS is_title FROM c),
s AS (SELECT *, sum(is_title::INT) OVER (PARTITION BY ledger_id ORDER BY row_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INT AS section_no FROM m),
t AS (SELECT ledger_id, section_no, substring(label, 2, length(label) - 2) AS title FROM s WHERE is_title)
SELECT s.ledger_id, s.section_no, t.title,
       row_number() OVER (PARTITION BY s.ledger_id, s.section_no ORDER BY row_no)::INT AS line,
       label, value, description, starts_with(value, '-') AS negative
FROM s JOIN t USING (ledger_id, section_no)
WHERE NOT is_title AND s.section_no > 0 AND label <> ''
"""
