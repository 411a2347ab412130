"""Dashboard read side: headline tiles, hourly series and day-over-day change.

The publisher answers for one day ``D`` (and the calendar day before). Every
report reads only those days: the startup filters are ranges on ``ts`` that
reach the Parquet scan, and stored tables are pruned by their date partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.timecols import DAY_MS
from shopsight.operators import activity as act

# The headline tiles: id, label shown on the dashboard, in display order.
TILES = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]
CHART_IDS = ["dau", "order_amount"]


def _day_ms(day: str) -> int:
    d = dt.date.fromisoformat(day)
    return (d - dt.date(1970, 1, 1)).days * DAY_MS


def startups_on(startups: DataFrame, day: str, days: int = 1) -> DataFrame:
    """Startups whose ts falls on ``day`` (and the ``days - 1`` days after)."""
    lo = _day_ms(day)
    return startups.where((F.col("ts") >= lo) & (F.col("ts") < lo + days * DAY_MS))


def _prev(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


def dashboard_tiles(startups: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Three rows: active devices, new devices and order value of ``day``."""
    lo = _day_ms(day)
    with_mid = startups.where(F.col("mid").isNotNull())
    active = startups_on(with_mid, day).select("mid").distinct()
    earlier = with_mid.where(F.col("ts") < lo).select("mid").distinct()
    dau = active.agg(F.count(F.lit(1)).cast("double").alias("value"))
    new_mid = (active.join(earlier, "mid", "left_anti")
               .agg(F.count(F.lit(1)).cast("double").alias("value")))
    amount = (orders.where(F.col("create_date") == F.lit(day).cast("date"))
              .agg(F.sum("total_amount").cast("double").alias("value")))
    parts = [dau, new_mid, amount]
    out = None
    for pos, ((tid, name), part) in enumerate(zip(TILES, parts), start=1):
        row = part.select(F.lit(pos).cast("int").alias("position"), F.lit(tid).alias("id"),
                          F.lit(name).alias("name"), "value")
        out = row if out is None else out.unionByName(row)
    return out


def daily_series(dau_by_day: DataFrame, gmv_by_day: DataFrame) -> DataFrame:
    """(metric, day, value) for daily active devices and order value."""
    d = dau_by_day.select(F.lit("dau").alias("metric"), F.col("log_date").alias("day"),
                          F.col("dau").cast("double").alias("value"))
    o = gmv_by_day.select(F.lit("order_amount").alias("metric"), F.col("create_date").alias("day"),
                          F.col("amount").cast("double").alias("value"))
    return d.unionByName(o)


def day_over_day(series: DataFrame) -> DataFrame:
    """Value, previous calendar day's value and percent change per metric and day."""
    prev = series.select("metric", F.date_add("day", 1).alias("day"),
                         F.col("value").alias("prev_value"))
    j = series.join(prev, ["metric", "day"], "left")
    pct = F.when(F.col("prev_value").isNotNull() & (F.col("prev_value") != 0)
                 & F.col("value").isNotNull(),
                 (F.col("value") - F.col("prev_value")) / F.col("prev_value") * 100)
    return j.select("metric", "day", "value", "prev_value", pct.cast("double").alias("pct_change"))


def hourly_values(startups: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """(id, day, hour, value) for ``day`` and the day before: devices by hour of
    their first startup, and order value by creation hour."""
    return stored_hourly_values(act.dau_table(startups_on(startups, _prev(day), days=2)), orders, day)


def stored_hourly_values(devices: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """``hourly_values`` from the stored tables, of which only the partitions of the two days are read."""
    days = [F.lit(d).cast("date") for d in (_prev(day), day)]
    dau = (act.dau_by_hour_from_table(devices.where(F.col("log_date").isin(days)))
           .select(F.lit("dau").alias("id"), F.col("log_date").alias("day"),
                   F.col("log_hour").alias("hour"), F.col("dau").cast("double").alias("value")))
    o = (orders.where(F.col("create_date").isin(days))
         .groupBy("create_date", "create_hour").agg(F.sum("total_amount").cast("double").alias("value"))
         .select(F.lit("order_amount").alias("id"), F.col("create_date").alias("day"),
                 F.col("create_hour").alias("hour"), "value"))
    return dau.unionByName(o)


def dashboard_hour_series(spark: SparkSession, values: DataFrame, day: str) -> DataFrame:
    """48 rows: every hour of both charts, yesterday against today, 0 when empty."""
    y = _prev(day)
    grid = (spark.createDataFrame([(i,) for i in CHART_IDS], "id string")
            .select("id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
            .select("id", F.lpad(F.col("h").cast("string"), 2, "0").alias("hour")))
    is_y = F.col("day") == F.lit(y).cast("date")
    is_t = F.col("day") == F.lit(day).cast("date")
    pivoted = values.groupBy("id", "hour").agg(
        F.sum(F.when(is_y, F.col("value"))).alias("yesterday"),
        F.sum(F.when(is_t, F.col("value"))).alias("today"))
    return (grid.join(pivoted, ["id", "hour"], "left")
            .select("id", "hour", F.coalesce("yesterday", F.lit(0.0)).cast("double").alias("yesterday"),
                    F.coalesce("today", F.lit(0.0)).cast("double").alias("today")))


def dashboard_hour_maps(spark: SparkSession, values: DataFrame, day: str) -> DataFrame:
    """Per chart id, sparse hour-to-value maps for yesterday and today."""
    y = _prev(day)
    entry = F.struct(F.col("hour"), F.col("value"))

    def day_map(which: str) -> F.Column:
        ok = F.col("day") == F.lit(which).cast("date")
        return F.map_from_entries(F.array_sort(F.collect_list(F.when(ok, entry))))

    maps = values.groupBy("id").agg(day_map(y).alias("yesterday"), day_map(day).alias("today"))
    ids = spark.createDataFrame([(i,) for i in CHART_IDS], "id string")
    empty = F.create_map().cast("map<string,double>")
    return (ids.join(maps, "id", "left")
            .select("id", F.coalesce("yesterday", empty).alias("yesterday"),
                    F.coalesce("today", empty).alias("today")))


def figures_of_days(spark: SparkSession, devices: DataFrame, orders: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Per given day: its active devices (0 if none) and order value (null if none), from the stored tables.

    Only the partitions of these days are read.
    """
    wanted = [F.lit(d) for d in days]
    dau = devices.where(F.col("log_date").isin(wanted)).groupBy(F.col("log_date").alias("day")).agg(F.count(F.lit(1)).alias("dau"))
    amount = (orders.where(F.col("create_date").isin(wanted)).groupBy(F.col("create_date").alias("day"))
              .agg(F.sum("total_amount").cast("double").alias("order_amount")))
    return (spark.createDataFrame([(d,) for d in days], "day date").join(dau, "day", "left").join(amount, "day", "left")
            .select("day", F.coalesce("dau", F.lit(0)).alias("dau"), "order_amount"))


def daily_figures(devices: DataFrame, orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per day of the stored tables: active and new devices, order value, both by hour, and alerts.

    ``devices`` has one row for each device and day. Each table is first
    aggregated by day and hour, so only its figures are joined.
    """
    def hours(key: str, value: str) -> Column:
        return F.map_from_entries(F.array_sort(F.collect_list(F.struct(key, value))))

    dau = (devices.groupBy(F.col("log_date").alias("day"), "log_hour").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("day").agg(F.sum("n").alias("dau"), hours("log_hour", "n").alias("dau_hours")))
    new = (devices.groupBy("mid").agg(F.min("log_date").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("new_mid")))
    amount = (orders.groupBy(F.col("create_date").alias("day"), "create_hour").agg(F.sum("total_amount").alias("v"))
              .withColumn("shown", F.col("v").cast("double"))
              .groupBy("day").agg(F.sum("v").cast("double").alias("order_amount"), hours("create_hour", "shown").alias("amount_hours")))
    found = alerts.groupBy(F.col("alert_date").alias("day")).agg(F.count(F.lit(1)).alias("alerts"))
    rows = dau.join(new, "day", "full").join(amount, "day", "full").join(found, "day", "full")
    return rows.select(
        "day", F.coalesce("dau", F.lit(0)).alias("dau"), F.coalesce("dau_hours", F.create_map().cast("map<string,long>")).alias("dau_hours"),
        F.coalesce("new_mid", F.lit(0)).alias("new_mid"), "order_amount",
        F.coalesce("amount_hours", F.create_map().cast("map<string,double>")).alias("amount_hours"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"))
