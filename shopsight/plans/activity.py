"""Daily-active-device jobs over the startup topic.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the landed
tables, and returns a DataFrame. The ``*_SQL`` constants state what a job
returns in plain SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import activity as act
from shopsight.operators.arrival import dau_first_arrival, dedup_stage_counts, wallclock_seen_filter
from shopsight.operators.sketches import approx_distinct_by
from shopsight.functions.timecols import DAY_MS, ms_date
from shopsight.schemas import DAU_COLUMNS
from shopsight.session import run_dir
from shopsight.sources.storage import insert_if_absent, keyed_merge, keyed_upsert, read_stored
from shopsight.sources.tables import read_table

# Shared SQL fragments: UTC day and two-digit hour of an epoch-ms column.
_DAY = "(DATE '1970-01-01' + CAST(floor({c} / 86400000) AS INTEGER))"
_HOUR = "lpad(CAST(CAST(floor({c} / 3600000) AS BIGINT) % 24 AS VARCHAR), 2, '0')"


def day_sql(c: str) -> str:
    return _DAY.format(c=c)


def hour_sql(c: str) -> str:
    return _HOUR.format(c=c)


def startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_log")


# ---------------------------------------------------------------- counts

DAU_TOTAL_SQL = f"""
SELECT {day_sql('ts')} AS log_date, count(DISTINCT mid) AS dau
FROM startup_log WHERE mid IS NOT NULL GROUP BY 1
"""


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices with a startup on each UTC day."""
    return act.dau_total(startups(spark, data_dir))


# Each device's earliest startup of the day, with all tie-breaks applied.
FIRST_STARTUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {day_sql('ts')} AS log_date, mid, {hour_sql('ts')} AS log_hour, uid, appid, area, os, ch,
         vs, ts, log_offset,
         row_number() OVER (PARTITION BY {day_sql('ts')}, mid
                            ORDER BY ts, uid NULLS LAST, log_offset) AS rn
  FROM startup_log WHERE mid IS NOT NULL) WHERE rn = 1
"""

DAU_BY_HOUR_SQL = f"""
SELECT log_date, log_hour, count(*) AS dau FROM ({FIRST_STARTUP_SQL}) GROUP BY 1, 2
"""


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day by the hour of their first startup that day."""
    return act.dau_by_hour(startups(spark, data_dir))


HOURLY_ACTIVE_DEVICES_SQL = f"""
SELECT {day_sql('ts')} AS log_date, {hour_sql('ts')} AS log_hour, count(DISTINCT mid) AS devices
FROM startup_log WHERE mid IS NOT NULL GROUP BY 1, 2
"""


def hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices with a startup in each hour."""
    return act.hourly_active_devices(startups(spark, data_dir))


CUMULATIVE_DAU_SQL = f"""
WITH h AS ({DAU_BY_HOUR_SQL}),
d AS (SELECT DISTINCT log_date FROM h),
g AS (SELECT log_date, lpad(CAST(x AS VARCHAR), 2, '0') AS log_hour
      FROM d, range(24) t(x))
SELECT g.log_date, g.log_hour,
       CAST(sum(coalesce(h.dau, 0)) OVER (PARTITION BY g.log_date ORDER BY g.log_hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS dau_so_far
FROM g LEFT JOIN h USING (log_date, log_hour)
"""


def cumulative_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of active devices hour by hour through each day."""
    return act.cumulative_dau(startups(spark, data_dir))


LAUNCH_COUNT_SQL = f"""
SELECT {day_sql('ts')} AS log_date, count(DISTINCT log_offset) AS launches,
       count(DISTINCT uid) AS accounts, count(DISTINCT mid) AS devices
FROM startup_log GROUP BY 1
"""


def launch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches per day before deduplication."""
    return act.launch_count(startups(spark, data_dir))


NEW_DEVICES_SQL = f"""
SELECT {day_sql('t')} AS log_date, count(*) AS new_mid
FROM (SELECT mid, min(ts) AS t FROM startup_log WHERE mid IS NOT NULL GROUP BY mid) GROUP BY 1
"""


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose first startup ever falls on each day."""
    return act.new_devices(startups(spark, data_dir))


_FIRST_EVER_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, uid NULLS LAST, log_offset) AS rn
  FROM startup_log WHERE mid IS NOT NULL) WHERE rn = 1
"""

NEW_DEVICES_BY_CHANNEL_SQL = f"""
SELECT {day_sql('ts')} AS first_date, ch, os, count(*) AS new_devices
FROM ({_FIRST_EVER_SQL}) GROUP BY 1, 2, 3
"""


def new_devices_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per first day by channel and OS of the first startup ever."""
    return act.new_devices_by_channel(startups(spark, data_dir))


DEVICE_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT mid, {day_sql('ts')} AS d FROM startup_log WHERE mid IS NOT NULL),
c AS (SELECT mid, min(d) AS cohort_date FROM days GROUP BY mid),
p AS (SELECT c.mid, c.cohort_date,
             max(CASE WHEN days.d - c.cohort_date = 1 THEN 1 ELSE 0 END) AS d1,
             max(CASE WHEN days.d - c.cohort_date = 3 THEN 1 ELSE 0 END) AS d3,
             max(CASE WHEN days.d - c.cohort_date = 7 THEN 1 ELSE 0 END) AS d7
      FROM c JOIN days USING (mid) GROUP BY 1, 2)
SELECT cohort_date, count(*) AS cohort_size, CAST(sum(d1) AS BIGINT) AS day1,
       CAST(sum(d3) AS BIGINT) AS day3, CAST(sum(d7) AS BIGINT) AS day7
FROM p GROUP BY 1
"""


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention of new devices after 1, 3 and 7 days."""
    return act.device_retention(startups(spark, data_dir))


DEVICE_FIRST_SEEN_SQL = f"""
WITH f AS ({_FIRST_EVER_SQL}),
s AS (SELECT mid, max(ts) AS last_ts, count(DISTINCT {day_sql('ts')}) AS active_days
      FROM startup_log WHERE mid IS NOT NULL GROUP BY mid)
SELECT f.mid, f.ts AS first_ts, s.last_ts, {day_sql('f.ts')} AS first_date, s.active_days,
       f.area, f.os, f.ch, f.vs
FROM f JOIN s USING (mid)
"""


def device_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device dimension, maintained as a keyed table folded batch by batch.

    The registered run folds the whole topic as one batch into a fresh table;
    a scheduled job calls ``update_device_dimension`` with each new batch.
    """
    path = f"{run_dir(spark, 'device_first_seen')}/devices"
    update_device_dimension(spark, startups(spark, data_dir), path)
    rows = act.device_dimension_batch(startups(spark, data_dir))
    return act.device_dimension_view(read_stored(spark, path, rows.columns, rows))


def update_device_dimension(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Fold a batch of startups into the device dimension stored at ``path``.

    The dimension is stored as its mergeable state (first-row struct, last
    ts, active dates), partitioned by a device bucket, so folding batches in
    any split or order, or again, gives the same table.
    """
    keyed_merge(spark, act.device_dimension_batch(batch), path, "bucket", ["mid", "bucket"],
                act.merge_device_dimension)


def device_first_seen_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device dimension folded day by day, as a nightly job would: each batch holds one day's arrivals."""
    path = f"{run_dir(spark, 'device_first_seen_incremental')}/devices"
    topic = startups(spark, data_dir)
    arrivals = topic.select(F.floor(F.col("topic_ms") / DAY_MS).alias("day")).distinct().orderBy("day").collect()
    for r in arrivals:
        first = r["day"] * DAY_MS
        update_device_dimension(spark, topic.where((F.col("topic_ms") >= first) & (F.col("topic_ms") < first + DAY_MS)), path)
    rows = act.device_dimension_batch(topic)
    return act.device_dimension_view(read_stored(spark, path, rows.columns, rows))


# ---------------------------------------------------------------- the DAU table

DAILY_ACTIVE_DEVICES_SQL = f"""
SELECT log_date, mid, log_hour, uid, appid, area, os, ch, vs, ts, log_offset
FROM ({FIRST_STARTUP_SQL})
"""


def load_daily_active_devices(spark: SparkSession, batch: DataFrame, table: str, seen: str,
                              rejects: str, tz: str = "UTC") -> None:
    """Upsert one batch of startups into the DAU table.

    Startups without a device id go to the rejects folder (one folder per
    batch: a re-run replaces it); the batch's first
    startups are merged into the table partitioned by ``log_date`` and keyed
    by ``(log_date, mid)`` (the earliest startup wins), and each day's seen
    devices are recorded. Re-running a batch leaves every table unchanged.
    """
    accepted, rejected = act.split_startups(batch)
    rejected.write.mode("overwrite").parquet(rejects)
    rows = act.dau_table(accepted, tz).persist()
    try:
        keyed_upsert(spark, rows, table, ["log_date", "mid"], "log_date", act.dau_order())
        insert_if_absent(spark, rows.select("log_date", "mid"), seen, ["log_date", "mid"], "log_date")
    finally:
        rows.unpersist()


def repair_dau_from_archive(spark: SparkSession, archive: str, table: str, days: list[str],
                            tz: str = "UTC") -> None:
    """Rebuild the given days of the DAU table from the collector's daily archive.

    The archive holds every stamped log as JSON text under ``log_date=<day>``
    of its receive time, which is also the log's ``ts``; a day is read from
    its own partition only. The day's first startups are merged with the
    earliest-wins upsert, so a repair never loses an earlier stored row.
    Archived logs carry no topic offset, so ties fall to the smaller uid.
    """
    paths = [f"{archive}/log_date={d}" for d in days]
    values = spark.read.text(paths).select(F.col("value"))
    logs = act.parse_startups(values).where(F.col("type") == "startup")
    rows = act.dau_table(logs.withColumn("log_offset", F.lit(None).cast("long")), tz)
    keyed_upsert(spark, rows.where(F.col("log_date").isin([F.lit(d).cast("date") for d in days])),
                 table, ["log_date", "mid"], "log_date", act.dau_order())


def daily_active_devices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DAU table from the whole startup topic and return it."""
    root = run_dir(spark, "daily_active_devices")
    table = f"{root}/dau"
    load_daily_active_devices(spark, startups(spark, data_dir), table, f"{root}/seen",
                              f"{root}/rejects")
    return read_stored(spark, table, DAU_COLUMNS, act.dau_table(startups(spark, data_dir)))


def dau_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU table's rows computed in one pass (no store)."""
    return act.dau_table(startups(spark, data_dir))


DAU_BY_DIMENSION_SQL = f"""
SELECT log_date, area, os, ch, vs, count(*) AS devices FROM ({FIRST_STARTUP_SQL}) GROUP BY ALL
"""


def dau_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices by area, OS, channel and version of the first startup."""
    return act.dau_by_dimension(dau_rows(spark, data_dir))


VERSION_ADOPTION_SQL = f"""
WITH f AS ({FIRST_STARTUP_SQL})
SELECT log_date, vs, count(*) AS devices,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY log_date) AS share
FROM f GROUP BY log_date, vs
"""


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's active devices on each app version."""
    return act.version_adoption(dau_rows(spark, data_dir))


# ---------------------------------------------------------------- arrival batches

DAU_FIRST_ARRIVAL_SQL = f"""
WITH u AS (SELECT DISTINCT ON (log_offset) * FROM startup_log WHERE mid IS NOT NULL),
r AS (SELECT {day_sql('ts')} AS log_date, mid, (topic_ms // 5000) * 5000 AS batch_start, ts, uid,
             {hour_sql('ts')} AS log_hour,
             row_number() OVER (PARTITION BY {day_sql('ts')}, mid
                                ORDER BY topic_ms // 5000, ts, uid NULLS LAST, log_offset) AS rn
      FROM u)
SELECT log_date, mid, batch_start, ts, uid, log_hour FROM r WHERE rn = 1
"""


def dau_first_arrival_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU under the first-arrival rule of 5-second arrival batches."""
    return dau_first_arrival(startups(spark, data_dir))


DEDUP_STAGE_COUNTS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (log_offset) * FROM startup_log WHERE mid IS NOT NULL),
r AS (SELECT {day_sql('ts')} AS d, mid, topic_ms // 5000 AS b FROM u),
f AS (SELECT d, mid, min(b) AS fb FROM r GROUP BY 1, 2)
SELECT r.b * 5000 AS batch_start, count(*) AS parsed,
       count(*) FILTER (WHERE r.b = f.fb) AS unseen,
       count(DISTINCT CASE WHEN r.b = f.fb THEN r.mid || '|' || CAST(r.d AS VARCHAR) END) AS kept
FROM r JOIN f USING (d, mid) GROUP BY 1
"""


def dedup_stage_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch: startups parsed, not yet seen that day, and first startups kept."""
    return dedup_stage_counts(startups(spark, data_dir))


def dau_wallclock_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU rows under the original seen-set rule that reads the processing day's set."""
    return wallclock_seen_filter(spark, startups(spark, data_dir))


# ---------------------------------------------------------------- sketches


def approx_dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active devices from mergeable HLL sketches."""
    s = startups(spark, data_dir).where(F.col("mid").isNotNull())
    return approx_distinct_by(s, [ms_date("ts").alias("log_date")], "mid", "approx_dau")
