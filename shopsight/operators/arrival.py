"""Arrival-batch views of the startup topic.

The streaming job consumes the topic in 5-second arrival batches
(``topic_ms div 5000``). These operators replay that batching over a stored
topic: which batch first held each device-day, what each batch contributed,
and the original seen-set rule that looked devices up under the processing
day instead of the log's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.timecols import ms_date, ms_hour
from shopsight.session import ensure_checkpoint_dir

BATCH_MS = 5_000


def _batched(startups: DataFrame, batch_ms: int, tz: str) -> DataFrame:
    rows = startups.where(F.col("mid").isNotNull())
    return rows.select("log_offset", "mid", "uid", "ts", "topic_ms",
                       ms_date("ts", tz).alias("log_date"),
                       F.floor(F.col("topic_ms") / F.lit(batch_ms)).alias("batch"))


def dau_first_arrival(startups: DataFrame, batch_ms: int = BATCH_MS, tz: str = "UTC") -> DataFrame:
    """Per device-day, the row kept under the first-arrival rule.

    The earliest batch holding the pair wins; inside it, the least ts, then
    the smaller uid (null last), then the smaller offset. One aggregation of
    a ranking struct, combined map-side, so hot devices do not skew it.
    """
    rows = _batched(startups, batch_ms, tz)
    key = F.struct("batch", "ts", F.col("uid").isNull().alias("uid_null"), "uid", "log_offset")
    best = rows.groupBy("log_date", "mid").agg(F.min(key).alias("r"))
    return best.select("log_date", "mid", (F.col("r.batch") * batch_ms).cast("long").alias("batch_start"),
                       F.col("r.ts").alias("ts"), F.col("r.uid").alias("uid"),
                       ms_hour(F.col("r.ts"), tz).alias("log_hour"))


def dedup_stage_counts(startups: DataFrame, batch_ms: int = BATCH_MS, tz: str = "UTC") -> DataFrame:
    """Per arrival batch: rows parsed, rows whose device-day was not seen in an
    earlier batch, and the first startups kept (distinct unseen device-days).

    Rows are first counted per (batch, device-day), which collapses a busy
    device before it meets the first-batch table.
    """
    rows = _batched(startups, batch_ms, tz).distinct()
    per_pair = rows.groupBy("batch", "log_date", "mid").agg(F.count(F.lit(1)).alias("n"))
    first = per_pair.groupBy("log_date", "mid").agg(F.min("batch").alias("first_batch"))
    joined = per_pair.join(first, ["log_date", "mid"])
    is_first = F.col("batch") == F.col("first_batch")
    return joined.groupBy((F.col("batch") * batch_ms).cast("long").alias("batch_start")).agg(
        F.sum("n").cast("long").alias("parsed"),
        F.sum(F.when(is_first, F.col("n")).otherwise(0)).cast("long").alias("unseen"),
        F.count_if(is_first).alias("kept"))


def wallclock_seen_filter(spark: SparkSession, startups: DataFrame, batch_ms: int = BATCH_MS,
                          tz: str = "UTC") -> DataFrame:
    """DAU rows under the original rule: a row is dropped when its device is in
    the seen set of the *processing* day, while kept rows are recorded under
    their *log* day; a device-day kept again later overwrites the stored row.

    Let F(d) be the first batch that keeps a row logged on day d. A row in
    batch b processed on day p survives iff b <= F(p). When day p's own
    batches hold a row logged on p, F(p) is its earliest batch; otherwise
    F(p) comes from late rows into p, which depend on later days. Later days
    are resolved first, in rounds of joins until nothing changes; a device whose
    clock runs ahead can need as many rounds as days on which it was used.
    """
    ensure_checkpoint_dir(spark)
    # One row per device-day and arrival batch (the batch's best row): a busy
    # device collapses to one row per 5-second batch before any join.
    best = F.struct("ts", F.col("uid").isNull().alias("uid_null"), "uid", "log_offset")
    rows = (_batched(startups, batch_ms, tz).distinct()
            .groupBy("log_date", "mid", "batch").agg(F.min(best).alias("r"))
            .withColumn("proc_date", ms_date(F.col("batch") * batch_ms, tz))
            .checkpoint())
    # Earliest batch per device-day among rows processed on their own log day.
    first = (rows.where(F.col("proc_date") == F.col("log_date"))
             .groupBy("mid", "log_date").agg(F.min("batch").alias("fb")))

    def survivors_of(first_batches: DataFrame) -> DataFrame:
        gate = first_batches.select("mid", F.col("log_date").alias("proc_date"),
                                    F.col("fb").alias("gate"))
        return (rows.join(gate, ["mid", "proc_date"], "left")
                .where(F.col("gate").isNull() | (F.col("batch") <= F.col("gate"))))

    while True:
        new_first = (survivors_of(first).groupBy("mid", "log_date")
                     .agg(F.min("batch").alias("fb")).checkpoint())
        old = first.withColumnRenamed("fb", "old_fb")
        changed = (new_first.join(old, ["mid", "log_date"], "full_outer")
                   .where(~F.col("fb").eqNullSafe(F.col("old_fb"))).limit(1).count())
        first = new_first
        if changed == 0:
            break
    # A later batch that keeps the same device-day again overwrites the stored row.
    last = survivors_of(first).groupBy("log_date", "mid").agg(
        F.max_by("r", "batch").alias("r"), F.max("batch").alias("batch"),
        F.count(F.lit(1)).alias("times_kept"))
    return last.select("log_date", "mid", ms_hour(F.col("r.ts"), tz).alias("log_hour"),
                       F.col("r.uid").alias("uid"), F.col("r.ts").alias("ts"),
                       F.col("r.log_offset").alias("log_offset"),
                       (F.col("batch") * batch_ms).cast("long").alias("batch_start"),
                       "times_kept")
