"""Dashboard jobs: headline tiles, hourly chart series and maps, day-over-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import activity as act
from shopsight.operators import orders as od
from shopsight.operators import reports as rp
from shopsight.plans.activity import DAU_BY_HOUR_SQL, DAU_TOTAL_SQL, day_sql
from shopsight.plans.orders import GMV_TOTAL_SQL, STORED_ORDERS_SQL, stored_orders
from shopsight.sources.tables import read_table

# The day the dashboard shows in the registered jobs.
DASHBOARD_DAY = "2025-03-07"


def _startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_log")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_orders(spark, data_dir, "create_date", "create_hour", "total_amount")


DASHBOARD_TILES_SQL = f"""
SELECT 1 AS position, 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(DISTINCT mid) FROM startup_log
             WHERE mid IS NOT NULL AND {day_sql('ts')} = DATE '{DASHBOARD_DAY}') AS DOUBLE) AS value
UNION ALL
SELECT 2, 'new_mid', '新增设备',
       CAST((SELECT count(*) FROM (SELECT mid, min(ts) AS t FROM startup_log WHERE mid IS NOT NULL GROUP BY 1)
             WHERE {day_sql('t')} = DATE '{DASHBOARD_DAY}') AS DOUBLE)
UNION ALL
SELECT 3, 'order_amount', '新增交易额',
       CAST((SELECT sum(total_amount) FROM ({STORED_ORDERS_SQL}) WHERE create_date = DATE '{DASHBOARD_DAY}') AS DOUBLE)
"""


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three headline tiles for the dashboard day."""
    return rp.dashboard_tiles(_startups(spark, data_dir), _orders(spark, data_dir), DASHBOARD_DAY)


DAY_OVER_DAY_SQL = f"""
WITH s AS (SELECT 'dau' AS metric, log_date AS day, CAST(dau AS DOUBLE) AS value FROM ({DAU_TOTAL_SQL})
           UNION ALL SELECT 'order_amount', create_date, amount FROM ({GMV_TOTAL_SQL}))
SELECT a.metric, a.day, a.value, b.value AS prev_value,
       CASE WHEN b.value IS NOT NULL AND b.value <> 0 AND a.value IS NOT NULL
            THEN (a.value - b.value) / b.value * 100 END AS pct_change
FROM s a LEFT JOIN s b ON a.metric = b.metric AND b.day = a.day - INTERVAL 1 DAY
"""


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices and order value against the previous calendar day."""
    st = _startups(spark, data_dir)
    series = rp.daily_series(act.dau_total(st), od.gmv_total(_orders(spark, data_dir)))
    return rp.day_over_day(series)


_HOURLY_VALUES_SQL = f"""
SELECT 'dau' AS id, log_date AS day, log_hour AS hour, CAST(dau AS DOUBLE) AS value
FROM ({DAU_BY_HOUR_SQL}) WHERE log_date IN (DATE '{DASHBOARD_DAY}' - 1, DATE '{DASHBOARD_DAY}')
UNION ALL
SELECT 'order_amount', create_date, create_hour, CAST(sum(total_amount) AS DOUBLE)
FROM ({STORED_ORDERS_SQL}) WHERE create_date IN (DATE '{DASHBOARD_DAY}' - 1, DATE '{DASHBOARD_DAY}')
GROUP BY 1, 2, 3
"""

DASHBOARD_HOUR_SERIES_SQL = f"""
WITH v AS ({_HOURLY_VALUES_SQL}),
g AS (SELECT id, lpad(CAST(h AS VARCHAR), 2, '0') AS hour
      FROM (VALUES ('dau'), ('order_amount')) i(id), range(24) t(h))
SELECT g.id, g.hour,
       coalesce(sum(v.value) FILTER (WHERE v.day = DATE '{DASHBOARD_DAY}' - 1), 0) AS yesterday,
       coalesce(sum(v.value) FILTER (WHERE v.day = DATE '{DASHBOARD_DAY}'), 0) AS today
FROM g LEFT JOIN v USING (id, hour) GROUP BY 1, 2
"""


def _day_map_sql(offset: int) -> str:
    return f"""coalesce((SELECT map_from_entries(list((v.hour, v.value)))
                 FROM v WHERE v.id = i.id AND v.day = DATE '{DASHBOARD_DAY}' - {offset}),
                MAP {{}}::MAP(VARCHAR, DOUBLE))"""


DASHBOARD_HOUR_MAPS_SQL = f"""
WITH v AS ({_HOURLY_VALUES_SQL}),
i AS (SELECT * FROM (VALUES ('dau'), ('order_amount')) t(id))
SELECT i.id, {_day_map_sql(1)} AS yesterday, {_day_map_sql(0)} AS today FROM i
"""


def hourly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hourly_values(_startups(spark, data_dir), _orders(spark, data_dir), DASHBOARD_DAY)


def dashboard_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """48 dense hourly rows: both charts, yesterday against today."""
    return rp.dashboard_hour_series(spark, hourly_values(spark, data_dir), DASHBOARD_DAY)


def dashboard_hour_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse hour-to-value maps for yesterday and today, per chart id."""
    return rp.dashboard_hour_maps(spark, hourly_values(spark, data_dir), DASHBOARD_DAY)
