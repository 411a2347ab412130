"""The whole platform in one run: uploads and order changes in, daily figures out.

Uploads and order inserts are published to three topics. The DAU, alert and
order jobs read them into stored tables, which then answer for every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import orders as od
from shopsight.operators.activity import dau_table
from shopsight.operators.reports import daily_figures
from shopsight.plans.activity import DAILY_ACTIVE_DEVICES_SQL
from shopsight.plans.alerts import COUPON_ALERTS_SQL
from shopsight.plans.ingest import IS_OBJECT_SQL, collect_logs, raw_logs
from shopsight.plans.orders import STORED_ORDERS_SQL, changes, read_orders
from shopsight.schemas import STARTUP_LOG
from shopsight.session import run_dir
from shopsight.sources.storage import read_stored
from shopsight.sources.topics import write_topics
from shopsight.streaming import jobs

_FIELDS_SQL = ", ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in
                        ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "evid", "pgid", "npgid", "itemid"])

DASHBOARD_FROM_RAW_LOGS_SQL = f"""
WITH logs AS (SELECT line_id AS log_offset, recv_ms AS topic_ms, recv_ms AS ts, {_FIELDS_SQL}
              FROM (SELECT line_id, recv_ms, CASE WHEN {IS_OBJECT_SQL} THEN body END AS body FROM raw_app_log) WHERE body IS NOT NULL),
startup_log AS (SELECT * FROM logs WHERE type = 'startup'),
event_log AS (SELECT * FROM logs WHERE type IS DISTINCT FROM 'startup'),
d AS ({DAILY_ACTIVE_DEVICES_SQL}),
o AS ({STORED_ORDERS_SQL}),
a AS ({COUPON_ALERTS_SQL}),
days AS (SELECT log_date AS day FROM d UNION SELECT create_date FROM o UNION SELECT alert_date FROM a),
dh AS (SELECT log_date AS day, log_hour AS h, count(*) AS n FROM d GROUP BY 1, 2),
oh AS (SELECT create_date AS day, create_hour AS h, CAST(sum(total_amount) AS DOUBLE) AS v FROM o GROUP BY 1, 2)
SELECT day, (SELECT count(*) FROM d WHERE log_date = day) AS dau,
       coalesce((SELECT map_from_entries(list((h, n))) FROM dh WHERE dh.day = days.day), MAP {{}}::MAP(VARCHAR, BIGINT)) AS dau_hours,
       (SELECT count(*) FROM (SELECT min(log_date) AS f FROM d GROUP BY mid) WHERE f = day) AS new_mid,
       (SELECT CAST(sum(total_amount) AS DOUBLE) FROM o WHERE create_date = day) AS order_amount,
       coalesce((SELECT map_from_entries(list((h, v))) FROM oh WHERE oh.day = days.day), MAP {{}}::MAP(VARCHAR, DOUBLE)) AS amount_hours,
       (SELECT count(*) FROM a WHERE alert_date = day) AS alerts
FROM days
"""


def publish(spark: SparkSession, uploads: DataFrame, order_changes: DataFrame, root: str, batch_id: int = 0) -> str:
    """Collect a batch of uploads and order changes into the topics below ``root``; returns their folder."""
    collect_logs(spark, uploads, f"{root}/collector", batch_id=batch_id)
    topics = f"{root}/collector/topics"
    write_topics(od.order_messages(order_changes), landing_dir=topics)
    return topics


def update_tables(spark: SparkSession, topics: str, root: str, close: bool = False) -> None:
    """Bring the stored devices, orders and alerts up to date with the topics. ``close``: the event topic has ended."""
    jobs.dau_stream_from_topic(spark, f"{root}/devices", landing_dir=topics, report=True)
    jobs.order_stream_from_topic(spark, f"{root}/orders", landing_dir=topics)
    jobs.alert_stream_from_topic(spark, f"{root}/alerts", landing_dir=topics, close=close, partitions=1)


def stored_figures(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures for every day, from the tables that ``update_tables`` keeps."""
    like = dau_table(spark.createDataFrame([], STARTUP_LOG))
    devices = read_stored(spark, f"{root}/devices/dau", like.columns, like)
    return daily_figures(devices, read_orders(spark, f"{root}/orders/orders"), jobs.stored_alert_table(spark, f"{root}/alerts"))


def dashboard_from_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures of the dashboard, from raw uploads and order changes through topics and stored tables."""
    root = run_dir(spark, "platform")
    topics = publish(spark, raw_logs(spark, data_dir), changes(spark, data_dir), root)
    update_tables(spark, topics, root, close=True)
    return stored_figures(spark, root)
