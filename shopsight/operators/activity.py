"""Daily active devices: parse startups, keep each device's first startup per
day, and the counts the dashboard and analysts read from them.

Every "first row per key" here is an aggregation of a struct that starts with
the ranking fields (``min(struct(ts, uid is null, uid, log_offset, ...))``),
not a window over the group. The aggregate is combined map-side before the
shuffle, so a device that holds a third of all rows still reaches the reducer
as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.timecols import ms_date, ms_hour
from shopsight.schemas import DAU_COLUMNS, STARTUP_LOG

STARTUP_ATTRS = ["uid", "appid", "area", "os", "ch", "vs"]


def parse_startups(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed startup rows from startup-topic JSON, with an explicit schema.

    Numeric ids in the JSON become text. Extra columns of ``values`` (such as
    ``log_offset`` or ``topic_ms``) are kept when present.
    """
    fields = [f.name for f in STARTUP_LOG.fields if f.name not in values.columns]
    parsed = F.from_json(F.col(value_col), STARTUP_LOG)
    keep = [c for c in values.columns if c != value_col]
    return values.select(*keep, *[parsed[f].alias(f) for f in fields])


def drop_seen_devices(startups: DataFrame, seen: DataFrame, tz: str = "UTC") -> DataFrame:
    """Startups of devices not yet recorded for their log day.

    ``seen`` holds ``(log_date, mid)`` pairs. An anti-join lets the optimizer
    pick the strategy by measured size: the seen set grows with daily
    devices, so it is never forced into a broadcast.
    """
    rows = startups.withColumn("log_date", ms_date("ts", tz))
    return rows.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def stage_counts(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """One row: startups ``parsed``, those whose device isn't in ``seen`` for their day, and device-days ``kept``."""
    rows = startups.where(F.col("mid").isNotNull())
    unseen = drop_seen_devices(rows, seen).agg(F.count(F.lit(1)).alias("unseen"), F.count_distinct("log_date", "mid").alias("kept"))
    return rows.agg(F.count(F.lit(1)).alias("parsed")).join(unseen)


def split_startups(startups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): a startup without a device id cannot be counted."""
    return startups.where(F.col("mid").isNotNull()), startups.where(F.col("mid").isNull())


def with_log_day_hour(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``log_date`` and two-digit ``log_hour`` of ``ts``."""
    return df.withColumn("log_date", ms_date("ts", tz)).withColumn("log_hour", ms_hour("ts", tz))


def first_row_key(*tail: str) -> Column:
    """Ranking struct: least ts, then smaller uid (null last), then smaller offset (null last)."""
    return F.struct(F.col("ts"), F.col("uid").isNull().alias("uid_null"), F.col("uid"),
                    F.col("log_offset").isNull().alias("offset_null"), F.col("log_offset"),
                    *[F.col(c) for c in tail])


def first_startup(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """The earliest startup of each device on each day (the DAU table rows).

    Ties on ``ts`` go to the smaller ``uid`` (null last), then the smaller
    ``log_offset``; repeated messages therefore change nothing.
    """
    rows = startups.where(F.col("mid").isNotNull()).withColumn("log_date", ms_date("ts", tz))
    best = (rows.groupBy("log_date", "mid")
            .agg(F.min(first_row_key("appid", "area", "os", "ch", "vs")).alias("r")))
    return best.select(
        "log_date", "mid", ms_hour(F.col("r.ts"), tz).alias("log_hour"),
        *[F.col(f"r.{c}").alias(c) for c in STARTUP_ATTRS],
        F.col("r.ts").alias("ts"), F.col("r.log_offset").alias("log_offset"))


def dau_order() -> list[Column]:
    """Winner order of the DAU table: least ts, smaller uid (null last), smaller offset."""
    return [F.col("ts").asc(), F.col("uid").asc_nulls_last(),
            F.col("log_offset").asc_nulls_last()]


def device_days(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct (log_date, mid) pairs with the day's earliest ts."""
    return (startups.where(F.col("mid").isNotNull())
            .groupBy(ms_date("ts", tz).alias("log_date"), "mid")
            .agg(F.min("ts").alias("first_ts")))


def dau_total(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct devices per day. Counts devices, not accounts."""
    return (device_days(startups, tz).groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("dau")))


def dau_by_hour(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices per day by the hour of their first startup; hours sum to the day's DAU."""
    return (device_days(startups, tz)
            .groupBy("log_date", ms_hour("first_ts", tz).alias("log_hour"))
            .agg(F.count(F.lit(1)).alias("dau")))


def dau_by_hour_from_table(dau: DataFrame) -> DataFrame:
    """The same series read from stored DAU rows."""
    return dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def hourly_active_devices(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct devices with a startup in each hour; a device counts in every hour it used."""
    return (startups.where(F.col("mid").isNotNull())
            .select(ms_date("ts", tz).alias("log_date"), ms_hour("ts", tz).alias("log_hour"), "mid")
            .distinct()
            .groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices")))


def day_hours(days: DataFrame, date_col: str = "log_date") -> DataFrame:
    """24 rows per day, hours '00' to '23'."""
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")
    return (days.select(date_col).distinct().select(date_col, hours)
            .select(date_col, F.lpad(F.col("h").cast("string"), 2, "0").alias("log_hour")))


def cumulative_dau(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Running DAU through each day: 24 rows per active day, last hour equals the day's DAU."""
    by_hour = dau_by_hour(startups, tz)
    dense = (day_hours(by_hour).join(by_hour, ["log_date", "log_hour"], "left")
             .fillna(0, subset=["dau"]))
    w = (Window.partitionBy("log_date").orderBy("log_hour")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dense.select("log_date", "log_hour", F.sum("dau").over(w).cast("long").alias("dau_so_far"))


def launch_count(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Startups per day before deduplication: messages, accounts and devices.

    A re-read offset is one message; a re-sent startup under a new offset is a
    new one. Distinct counts make copies harmless without a separate dedup.
    """
    return (startups.groupBy(ms_date("ts", tz).alias("log_date"))
            .agg(F.count_distinct("log_offset").alias("launches"),
                 F.count_distinct("uid").alias("accounts"),
                 F.count_distinct("mid").alias("devices")))


def first_startup_ever(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per device, its first startup ever with attributes, plus last ts and active days."""
    rows = startups.where(F.col("mid").isNotNull())
    per_day = rows.groupBy("mid", ms_date("ts", tz).alias("d")).agg(
        F.min(first_row_key("area", "os", "ch", "vs")).alias("r"),
        F.max("ts").alias("last_ts"))
    agg = per_day.groupBy("mid").agg(F.min("r").alias("r"), F.max("last_ts").alias("last_ts"),
                                      F.count(F.lit(1)).alias("active_days"))
    return agg.select(
        "mid", F.col("r.ts").alias("first_ts"), "last_ts",
        ms_date(F.col("r.ts"), tz).alias("first_date"), "active_days",
        F.col("r.area").alias("area"), F.col("r.os").alias("os"),
        F.col("r.ch").alias("ch"), F.col("r.vs").alias("vs"))


DEVICE_BUCKETS = 64


def merge_device_dimension(both: DataFrame) -> DataFrame:
    """Fold device-dimension state rows of the same device.

    Rows carry ``mid, bucket, first`` (the first startup with its ranking
    fields), ``last_ts`` and ``active_dates``; the merge keeps the earlier
    first row, the later last ts, and the union of active dates.
    """
    agg = both.groupBy("mid", "bucket").agg(
        F.min("first").alias("first"), F.max("last_ts").alias("last_ts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("active_dates")))).alias("active_dates"))
    return agg


def device_dimension_batch(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Device dimension state of one batch, in the form ``merge_device_dimension`` folds."""
    rows = startups.where(F.col("mid").isNotNull())
    per_day = rows.groupBy("mid", ms_date("ts", tz).alias("d")).agg(
        F.min(first_row_key("area", "os", "ch", "vs")).alias("first"),
        F.max("ts").alias("last_ts"))
    return per_day.groupBy("mid").agg(
        F.min("first").alias("first"), F.max("last_ts").alias("last_ts"),
        F.array_sort(F.collect_list("d")).alias("active_dates")
    ).withColumn("bucket", F.pmod(F.xxhash64("mid"), F.lit(DEVICE_BUCKETS)).cast("int"))


def device_dimension_view(state: DataFrame, tz: str = "UTC") -> DataFrame:
    """Readable device dimension from its stored state."""
    return state.select(
        "mid", F.col("first.ts").alias("first_ts"), "last_ts",
        ms_date(F.col("first.ts"), tz).alias("first_date"),
        F.size("active_dates").cast("long").alias("active_days"),
        F.col("first.area").alias("area"), F.col("first.os").alias("os"),
        F.col("first.ch").alias("ch"), F.col("first.vs").alias("vs"))


def new_devices(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices per day whose first startup ever falls on that day."""
    firsts = startups.where(F.col("mid").isNotNull()).groupBy("mid").agg(F.min("ts").alias("t"))
    return (firsts.groupBy(ms_date("t", tz).alias("log_date"))
            .agg(F.count(F.lit(1)).alias("new_mid")))


def new_devices_by_channel(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """New devices per first day by channel and OS of their first startup ever."""
    rows = startups.where(F.col("mid").isNotNull())
    firsts = rows.groupBy("mid").agg(F.min(first_row_key("ch", "os")).alias("r"))
    return (firsts.groupBy(ms_date(F.col("r.ts"), tz).alias("first_date"),
                           F.col("r.ch").alias("ch"), F.col("r.os").alias("os"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def device_retention(startups: DataFrame, tz: str = "UTC", offsets=(1, 3, 7)) -> DataFrame:
    """Cohort retention: of the devices first seen on a day, those active again N days later."""
    days = startups.where(F.col("mid").isNotNull()).select(
        "mid", ms_date("ts", tz).alias("d")).distinct()
    cohort = days.groupBy("mid").agg(F.min("d").alias("cohort_date"))
    gap = F.date_diff(F.col("d"), F.col("cohort_date"))
    joined = days.join(cohort, "mid")
    per_device = joined.groupBy("mid", "cohort_date").agg(
        *[F.max((gap == n).cast("int")).alias(f"day{n}") for n in offsets])
    return per_device.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"day{n}").cast("long").alias(f"day{n}") for n in offsets])


def dau_by_dimension(dau: DataFrame) -> DataFrame:
    """DAU rows counted by the area, OS, channel and version of each first startup."""
    return (dau.groupBy("log_date", "area", "os", "ch", "vs")
            .agg(F.count(F.lit(1)).alias("devices")))


def version_adoption(dau: DataFrame) -> DataFrame:
    """Share of each day's active devices on each app version."""
    per_version = dau.groupBy("log_date", "vs").agg(F.count(F.lit(1)).alias("devices"))
    per_day = dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("day_devices"))
    return (per_version.join(per_day, "log_date")
            .select("log_date", "vs", "devices",
                    (F.col("devices") / F.col("day_devices")).cast("double").alias("share")))


def dau_table(startups: DataFrame, tz: str = "UTC") -> DataFrame:
    """First startups with the stored table's column order."""
    return first_startup(startups, tz).select(*DAU_COLUMNS)
