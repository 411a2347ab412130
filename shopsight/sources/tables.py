"""Reading the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table, read with its explicit schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def unique_messages(df: DataFrame, key: str = "log_offset", cols: list[str] | None = None) -> DataFrame:
    """One row per message key.

    Rows sharing the key are identical copies (a re-read offset), so the
    distinct projected rows are the messages. Grouping on all projected
    columns keeps the aggregation hash-based (no sort, no ``first()``
    buffers), and because the key is among them the shuffle has no hot
    partition even when one device sends a third of the traffic.
    """
    if cols is not None:
        df = df.select(*dict.fromkeys([key, *cols]))
    return df.distinct()
