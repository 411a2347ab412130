"""The dashboard at the end of each day, against what its days finally came to.

Logs arrive late and orders are inserted again, so a day's figures go on
changing after it was shown. The job loads one arrival day after the other into
the stored device and order tables. After each it keeps what the dashboard
shows then, and for that reads only the two days on display.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.timecols import DAY_MS, ms_date
from shopsight.operators import orders as od
from shopsight.operators.activity import dau_order, dau_table, split_startups
from shopsight.operators.reports import figures_of_days
from shopsight.plans.activity import day_sql, startups
from shopsight.plans.orders import STORABLE_SQL, changes, load_orders, read_orders
from shopsight.schemas import STARTUP_LOG
from shopsight.session import run_dir
from shopsight.sources.storage import keyed_upsert, read_stored
from shopsight.sources.tables import read_table

_EXEC_DAYS_SQL = f"SELECT DISTINCT position, {day_sql('exec_ms')} AS arrived FROM order_binlog"

DASHBOARD_AS_SHOWN_SQL = f"""
WITH days AS (SELECT {day_sql('topic_ms')} AS d FROM startup_log UNION SELECT {day_sql('exec_ms')} FROM order_binlog
              UNION SELECT {day_sql('exec_ms')} FROM order_reload),
s AS (SELECT d AS shown_on, CAST(d - n AS DATE) AS day FROM days, (VALUES (0), (1)) t(n)),
u AS (SELECT DISTINCT {day_sql('ts')} AS day, mid, {day_sql('topic_ms')} AS arrived FROM startup_log WHERE mid IS NOT NULL),
i AS (SELECT 0 AS piece, * FROM ({STORABLE_SQL}) JOIN ({_EXEC_DAYS_SQL}) USING (position)
      UNION ALL SELECT 1, * FROM ({STORABLE_SQL.replace("FROM order_binlog", "FROM order_reload")})
                JOIN ({_EXEC_DAYS_SQL.replace("FROM order_binlog", "FROM order_reload")}) USING (position)),
a AS (SELECT id, piece, position, row_index, arrived,
             CAST(try_strptime(split_part(create_time, ' ', 1), '%Y-%m-%d') AS DATE) AS day,
             CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(total_amount AS DECIMAL(18, 2)) END AS amount
      FROM i),
ends AS (SELECT d AS seen FROM days UNION SELECT DATE '9999-12-31'),
o AS (SELECT seen, day, sum(amount) AS amount
      FROM (SELECT seen, a.* FROM ends JOIN a ON arrived <= seen
            QUALIFY row_number() OVER (PARTITION BY seen, id ORDER BY piece DESC, position DESC, row_index DESC) = 1)
      GROUP BY 1, 2)
SELECT shown_on, s.day,
       (SELECT count(DISTINCT mid) FROM u WHERE u.day = s.day AND u.arrived <= s.shown_on) AS dau,
       CAST(o.amount AS DOUBLE) AS order_amount,
       (SELECT count(DISTINCT mid) FROM u WHERE u.day = s.day) AS final_dau,
       CAST(f.amount AS DOUBLE) AS final_amount
FROM s LEFT JOIN o ON o.seen = s.shown_on AND o.day = s.day
LEFT JOIN o f ON f.seen = DATE '9999-12-31' AND f.day = s.day
"""


def arrival_days(topic: DataFrame, feed: DataFrame) -> list[date]:
    """The days on which startups or order changes arrived; as many as the period has days."""
    days = topic.select(ms_date("topic_ms").alias("day")).union(feed.select(ms_date("exec_ms").alias("day"))).distinct()
    return sorted(r["day"] for r in days.collect())


def by_arrival_day(spark: SparkSession, rows: DataFrame, ms: str, place: str, path: str) -> DataFrame:
    """Store ``rows`` at ``path`` by their day of arrival (``arrived``), so that a day is read without the others."""
    (rows.withColumn("arrived", ms_date(ms)).repartition(place)
     .write.mode("overwrite").partitionBy("arrived").parquet(path))
    return spark.read.schema(rows.withColumn("arrived", ms_date(ms)).schema).parquet(path)


def load_arrivals(spark: SparkSession, topic: DataFrame, feed: DataFrame, root: str, day: date) -> None:
    """Bring the stored devices and orders below ``root`` up to date with what arrived on ``day``.

    An insert that can't be stored leaves its order as it was.
    """
    low = (day - date(1970, 1, 1)).days * DAY_MS

    def arrived(ms: str) -> F.Column:
        return (F.col(ms) >= low) & (F.col(ms) < low + DAY_MS)

    def devices() -> None:
        started, _ = split_startups(topic.where(arrived("topic_ms")))
        keyed_upsert(spark, dau_table(started), f"{root}/dau", ["log_date", "mid"], "log_date", dau_order())

    def orders() -> None:
        inserts = od.inserted_orders(feed.where(arrived("exec_ms")))
        storable = od.with_reject_reason(inserts).where(F.col("reason").isNull()).drop("reason")
        load_orders(spark, storable, f"{root}/orders", f"{root}/rejects/{day}")

    # The tables don't depend on each other, so their many short jobs run side by side.
    with ThreadPoolExecutor(2) as pool:
        for load in [pool.submit(devices), pool.submit(orders)]:
            load.result()


def stored_figures(spark: SparkSession, root: str, days: list[date]) -> DataFrame:
    """Active devices and order value of ``days``, reading only their partitions."""
    like = dau_table(spark.createDataFrame([], STARTUP_LOG))
    return figures_of_days(spark, read_stored(spark, f"{root}/dau", like.columns, like), read_orders(spark, f"{root}/orders"), days)


def dashboard_as_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dashboard showed at the end of each day for that day and the one before, beside the final figures."""
    root = run_dir(spark, "day_end")
    topic = startups(spark, data_dir)
    feed = changes(spark, data_dir).unionByName(read_table(spark, data_dir, "order_reload"))
    shown_days = arrival_days(topic, feed)
    topic = by_arrival_day(spark, topic, "topic_ms", "log_offset", f"{root}/arrived/startups")
    feed = by_arrival_day(spark, feed, "exec_ms", "position", f"{root}/arrived/changes")
    for day in shown_days:
        today = F.col("arrived") == F.lit(day)
        load_arrivals(spark, topic.where(today).drop("arrived"), feed.where(today).drop("arrived"), root, day)
        (stored_figures(spark, root, [day, day - timedelta(days=1)]).withColumn("shown_on", F.lit(day))
         .coalesce(1).write.mode("overwrite").parquet(f"{root}/shown/{day}"))
    final = stored_figures(spark, root, sorted({d - timedelta(days=n) for d in shown_days for n in (0, 1)}))
    final = final.select("day", F.col("dau").alias("final_dau"), F.col("order_amount").alias("final_amount"))
    shown = spark.read.schema("day date, dau long, order_amount double, shown_on date").parquet(
        *[f"{root}/shown/{day}" for day in shown_days]) if shown_days else spark.createDataFrame(
        [], "day date, dau long, order_amount double, shown_on date")
    return shown.join(final, "day").select("shown_on", "day", "dau", "order_amount", "final_dau", "final_amount")
