"""Declared schemas and readers of the ledger tables.

Tables are read with an explicit schema, never inferred, so a malformed
export fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LEDGER_SCHEMA = (
    "ledger_id bigint, row_no bigint, txn_date string, txn_type string, category string, "
    "item string, amount string, loaded_at timestamp_ntz"
)
SHEET_SCHEMAS = {
    "raw_ledger": RAW_LEDGER_SCHEMA,
    "sheet_params": "ledger_id bigint, row_no int, name string, value string, note string",
    "sheet_metrics": "ledger_id bigint, row_no int, metric string, value string, updated_at string",
    "sheet_diagnostics": (
        "ledger_id bigint, row_no int, section string, item string, value string, note string, updated_at string"
    ),
    "sheet_centroids": "ledger_id bigint, row_no int, cells array<string>",
    "sheet_forecast": "ledger_id bigint, row_no int, label string, value string, description string",
    "sheet_goals": (
        "ledger_id bigint, goal_id int, goal_type string, description string, target double, category string, "
        "baseline double, goal_month string, created_at timestamp_ntz, shown boolean"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one ledger table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SHEET_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_ledger")


def scan_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw ledger files at ``path`` (parquet, or CSV exports with a header row) with the declared schema.

    Every cell of a CSV export stays text except the ledger id, row number and
    load time, exactly as the typed ledger expects. Padding is kept (a padded
    type label is not an expense), and quoted memos may span lines.
    """
    reader = spark.read.schema(RAW_LEDGER_SCHEMA)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported ledger format: {fmt}")
