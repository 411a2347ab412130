"""Behaviour-log and cross-source jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import activity as act
from shopsight.operators import behaviour as bh
from shopsight.plans.activity import day_sql, hour_sql
from shopsight.plans.orders import GMV_BY_HOUR_SQL, STORED_ORDERS_SQL, stored_orders
from shopsight.sources.tables import read_table
from shopsight.operators import orders as od


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_log")


_UNIQUE_EVENTS = "(SELECT DISTINCT ON (log_offset) * FROM event_log)"
_UNIQUE_STARTUPS = "(SELECT DISTINCT ON (log_offset) * FROM startup_log)"

EVENT_KIND_DAILY_SQL = f"""
SELECT {day_sql('ts')} AS log_date, evid, count(*) AS events, count(DISTINCT mid) AS devices,
       count(DISTINCT uid) AS accounts
FROM {_UNIQUE_EVENTS} GROUP BY 1, 2
"""


def event_kind_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume of each event kind with its devices and accounts."""
    return bh.event_kind_daily(_events(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
SELECT pgid, npgid, count(*) AS moves,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY pgid) AS share
FROM {_UNIQUE_EVENTS} GROUP BY 1, 2
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-next-page transition counts and shares."""
    return bh.page_transitions(_events(spark, data_dir))


TOP_ITEMS_BY_EVENT_SQL = f"""
WITH c AS (SELECT {day_sql('ts')} AS log_date, evid, itemid, count(*) AS events
           FROM {_UNIQUE_EVENTS}
           WHERE evid IN ('clickItem', 'addCart', 'coupon') AND itemid IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY log_date, evid ORDER BY events DESC, itemid) AS rk FROM c)
SELECT log_date, evid, CAST(rk AS INTEGER) AS rank, itemid, events, s.sku_name
FROM r LEFT JOIN sku_info s ON s.sku_id = r.itemid WHERE rk <= 10
"""


def top_items_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten items per day for clicks, cart additions and coupon claims."""
    return bh.top_items_by_event(_events(spark, data_dir), read_table(spark, data_dir, "sku_info"))


COUPON_CLAIMS_BY_DEVICE_DAY_SQL = f"""
SELECT {day_sql('ts')} AS log_date, mid, count(*) AS claims, count(DISTINCT uid) AS accounts,
       count(DISTINCT itemid) AS items, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_UNIQUE_EVENTS} WHERE evid = 'coupon' AND mid IS NOT NULL GROUP BY 1, 2
"""


def coupon_claims_by_device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: coupon claims and distinct claiming accounts."""
    return bh.coupon_claims_by_device_day(_events(spark, data_dir))


MULTI_ACCOUNT_DEVICES_SQL = f"""
WITH r AS (SELECT ts, mid, uid FROM {_UNIQUE_STARTUPS} UNION ALL SELECT ts, mid, uid FROM {_UNIQUE_EVENTS})
SELECT {day_sql('ts')} AS log_date, mid, count(DISTINCT uid) AS accounts, count(*) AS rows
FROM r WHERE mid IS NOT NULL AND uid IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT uid) >= 5
"""


def multi_account_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days used by five or more accounts across both logs."""
    return bh.multi_account_devices(_startups(spark, data_dir), _events(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT 'startup' AS topic, ts, topic_ms - ts AS lag FROM {_UNIQUE_STARTUPS}
           UNION ALL SELECT 'event', ts, topic_ms - ts FROM {_UNIQUE_EVENTS})
SELECT topic, {day_sql('ts')} AS log_date,
       CASE WHEN lag < 60000 THEN 'on_time' WHEN lag < 3600000 THEN 'minutes'
            WHEN lag < 86400000 THEN 'hours' ELSE 'days' END AS band,
       count(*) AS messages, max(lag) AS max_lag_ms
FROM r GROUP BY 1, 2, 3
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late messages reach each topic, per day and lag band."""
    return bh.late_arrivals({"startup": _startups(spark, data_dir), "event": _events(spark, data_dir)})


def _dup_sql(topic: str, table: str, cols: str) -> str:
    return f"""
SELECT '{topic}' AS topic, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(DISTINCT log_offset) FROM {table}) AS offsets,
       (SELECT count(*) FROM {table}) - (SELECT count(DISTINCT log_offset) FROM {table}) AS reread,
       (SELECT coalesce(sum(n - 1), 0) FROM (
           SELECT count(*) AS n FROM (SELECT DISTINCT ON (log_offset) * FROM {table})
           GROUP BY {cols})) AS resent
"""


_STARTUP_CONTENT = "mid, uid, appid, area, os, ch, type, vs, ts"
_EVENT_CONTENT = "mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts"
DUPLICATE_DELIVERIES_SQL = (_dup_sql("startup", "startup_log", _STARTUP_CONTENT) + " UNION ALL "
                            + _dup_sql("event", "event_log", _EVENT_CONTENT))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-read offsets and re-sent messages per log topic."""
    return (bh.duplicate_deliveries("startup", _startups(spark, data_dir))
            .unionByName(bh.duplicate_deliveries("event", _events(spark, data_dir))))


ACCOUNT_ACTIVITY_SQL = f"""
WITH s AS (SELECT uid, mid FROM {_UNIQUE_STARTUPS} WHERE uid IS NOT NULL),
e AS (SELECT uid, mid, evid FROM {_UNIQUE_EVENTS} WHERE uid IS NOT NULL),
o AS (SELECT user_id AS uid, count(*) AS orders FROM ({STORED_ORDERS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1),
ids AS (SELECT uid FROM s UNION SELECT uid FROM e UNION SELECT uid FROM o),
dv AS (SELECT uid, count(DISTINCT mid) AS devices FROM (SELECT uid, mid FROM s UNION ALL SELECT uid, mid FROM e) GROUP BY 1)
SELECT ids.uid,
       (SELECT count(*) FROM s WHERE s.uid = ids.uid) AS launches,
       (SELECT count(*) FROM e WHERE e.uid = ids.uid) AS events,
       (SELECT count(*) FROM e WHERE e.uid = ids.uid AND e.evid = 'coupon') AS coupons,
       coalesce(dv.devices, 0) AS devices, coalesce(o.orders, 0) AS orders,
       ids.uid IN (SELECT user_id FROM user_info) AS known
FROM ids LEFT JOIN dv USING (uid) LEFT JOIN o USING (uid)
"""


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: launches, events, coupon claims, devices, stored orders, known."""
    return bh.account_activity(_startups(spark, data_dir), _events(spark, data_dir),
                               stored_orders(spark, data_dir, "user_id"), read_table(spark, data_dir, "user_info"))


COUPON_TO_ORDER_CONVERSION_SQL = f"""
WITH c AS (SELECT uid, {day_sql('ts')} AS claim_date, min(ts) AS claim_ts FROM event_log
           WHERE evid = 'coupon' AND uid IS NOT NULL GROUP BY 1, 2),
o AS (SELECT user_id AS uid,
             epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 8 * 3600000 AS order_ts
      FROM ({STORED_ORDERS_SQL})
      WHERE user_id IS NOT NULL AND regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
m AS (SELECT DISTINCT c.uid, c.claim_date FROM c JOIN o ON c.uid = o.uid
      AND o.order_ts >= c.claim_ts AND o.order_ts < c.claim_ts + 86400000)
SELECT c.claim_date, count(*) AS claimers, count(m.uid) AS converted,
       CAST(count(m.uid) AS DOUBLE) / count(*) AS rate
FROM c LEFT JOIN m USING (uid, claim_date) GROUP BY 1
"""


def coupon_to_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim day: claiming accounts and those ordering within 24 hours."""
    return bh.coupon_to_order_conversion(_events(spark, data_dir), stored_orders(spark, data_dir, "user_id", "create_time"))


HOURLY_CONVERSION_SQL = f"""
WITH d AS (SELECT {day_sql('ts')} AS day, {hour_sql('ts')} AS hour, count(DISTINCT mid) AS devices
           FROM startup_log WHERE mid IS NOT NULL GROUP BY 1, 2),
o AS (SELECT create_date AS day, create_hour AS hour, order_count AS orders FROM ({GMV_BY_HOUR_SQL}))
SELECT day, hour, coalesce(devices, 0) AS devices, coalesce(orders, 0) AS orders,
       CASE WHEN coalesce(devices, 0) > 0 THEN CAST(coalesce(orders, 0) AS DOUBLE) / devices END AS orders_per_device
FROM d FULL OUTER JOIN o USING (day, hour)
"""


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and hour: orders placed against devices active."""
    return bh.hourly_conversion(act.hourly_active_devices(_startups(spark, data_dir)),
                                od.gmv_by_hour(stored_orders(spark, data_dir, "create_date", "create_hour", "total_amount")))


def approx_hourly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per hour over both logs."""
    return bh.approx_hourly_active_devices(_startups(spark, data_dir), _events(spark, data_dir))
