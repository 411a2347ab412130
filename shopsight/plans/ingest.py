"""Collector jobs over the raw upload intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import ingest as ig
from shopsight.session import run_dir
from shopsight.sources.storage import read_stored
from shopsight.sources.tables import read_table
from shopsight.sources.topics import write_topics


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_app_log")


def collect_logs(spark: SparkSession, raw: DataFrame, root: str, servers: str | None = None,
                 batch_id: int = 0) -> DataFrame:
    """Validate, stamp and route one batch of uploads.

    The stamped batch is written once to ``root/stamped``; the per-day text
    archive (``root/archive/log_date=...``), the topics (Kafka when
    ``servers`` is given, else ``root/topics/topic=...``) and the quarantine
    (``root/rejects``) are all fed from that one computation. Stored output
    sits under ``batch=<batch_id>`` and replaces only that batch's folders,
    so re-running a batch after a failure leaves no duplicates; topics are
    delivered at least once, as a broker would.
    """
    accepted, rejects = ig.stamp_and_route(raw)
    batch = F.lit(batch_id).cast("long").alias("batch")

    def replace(df: DataFrame, path: str, *parts: str, fmt: str = "parquet") -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).format(fmt).save(path))

    replace(rejects.select("*", batch), f"{root}/rejects", "batch")
    replace(accepted.select("*", batch), f"{root}/stamped", "batch")
    rows = accepted.select("*", batch)
    stamped = (read_stored(spark, f"{root}/stamped", rows.columns, rows)
               .where(F.col("batch") == batch_id).drop("batch"))
    replace(stamped.select("log_date", "value", batch), f"{root}/archive", "log_date", "batch",
            fmt="text")
    write_topics(stamped.withColumns({"log_offset": F.col("line_id"), "topic_ms": F.col("recv_ms")}), servers=servers, landing_dir=f"{root}/topics")
    return stamped


def ingest_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp and route every valid upload; returns the stamped logs."""
    root = run_dir(spark, "collector")
    return collect_logs(spark, raw_logs(spark, data_dir), root).select(
        "line_id", "recv_ms", "log_date", "topic", "value")


IS_OBJECT_SQL = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"

APP_LOG_REJECTS_SQL = f"""
SELECT line_id, recv_ms, body,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty' ELSE 'malformed' END AS reason
FROM raw_app_log
WHERE body IS NULL OR regexp_full_match(body, '\\s*') OR NOT ({IS_OBJECT_SQL})
"""


def app_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads the collector cannot accept, with the reason."""
    _, rejects = ig.stamp_and_route(raw_logs(spark, data_dir))
    return rejects


STALE_CLIENT_CLOCKS_SQL = f"""
WITH s AS (SELECT recv_ms, abs(recv_ms - CAST(json_extract(body, '$.ts') AS DOUBLE)) AS skew
           FROM raw_app_log
           WHERE body IS NOT NULL AND NOT regexp_full_match(body, '\\s*') AND {IS_OBJECT_SQL}
             AND CASE WHEN json_valid(body) THEN json_type(body, '$.ts') END
                 IN ('BIGINT', 'UBIGINT', 'INTEGER', 'DOUBLE', 'HUGEINT'))
SELECT (DATE '1970-01-01' + CAST(floor(recv_ms / 86400000) AS INTEGER)) AS log_date,
       count(*) AS uploads, count(*) FILTER (WHERE skew > 300000) AS skewed,
       CAST(max(skew) AS BIGINT) AS max_abs_skew_ms
FROM s GROUP BY 1
"""


def stale_client_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, uploads whose client clock is off by more than five minutes."""
    return ig.stale_client_clocks(raw_logs(spark, data_dir))
