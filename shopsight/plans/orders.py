"""Order jobs over the order database's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import orders as od
from shopsight.schemas import ORDER_BINLOG, ORDER_COLUMNS
from shopsight.session import run_dir
from shopsight.sources.storage import (
    index_partitions, insert_if_absent, keyed_merge, keyed_upsert, path_exists, read_stored, table_exists, touched_partitions)
from shopsight.sources.tables import read_table

_FIELDS = ", ".join(
    f"list_filter(after_rows[i], lambda x: x.name = '{f}')[1].value AS {f}" for f in ORDER_COLUMNS[:18])

# Every inserted order_info row of the subscribed database, once per position.
INSERTED_ORDERS_SQL = f"""
SELECT position, CAST(i - 1 AS INTEGER) AS row_index, {_FIELDS}
FROM (SELECT DISTINCT ON (position) * FROM order_binlog
      WHERE entry_type = 'ROWDATA' AND database = 'shop_oltp' AND table_name = 'order_info'
        AND event_type = 'INSERT') e,
     generate_series(1, len(after_rows)) t(i)
"""

_REASON = """CASE WHEN id IS NULL THEN 'no_id'
     WHEN create_time IS NULL OR strpos(create_time, ' ') = 0 THEN 'no_time'
     WHEN NOT regexp_full_match(split_part(create_time, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          OR try_strptime(split_part(create_time, ' ', 1), '%Y-%m-%d') IS NULL THEN 'bad_date'
END"""

ORDER_REJECTS_SQL = f"""
SELECT position, row_index, id, create_time, reason
FROM (SELECT *, {_REASON} AS reason FROM ({INSERTED_ORDERS_SQL})) WHERE reason IS NOT NULL
"""

# The stored orders table: accepted inserts, greatest position per id.
STORED_ORDERS_SQL = f"""
SELECT id, province_id, consignee, order_comment,
       substr(consignee_tel, 1, 4) || '*********' AS consignee_tel, order_status, payment_way,
       user_id, img_url,
       CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST(total_amount AS DECIMAL(18, 2)) END AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
       out_trade_no, trade_body,
       CAST(try_strptime(split_part(create_time, ' ', 1), '%Y-%m-%d') AS DATE) AS create_date,
       split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) AS create_hour
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY position DESC, row_index DESC) AS rn
      FROM (SELECT *, {_REASON} AS reason FROM ({INSERTED_ORDERS_SQL})) WHERE id IS NOT NULL)
WHERE rn = 1 AND reason IS NULL
"""


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_binlog")


def stored_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The stored orders table (or some columns of it) computed in one pass over the feed."""
    return od.stored_orders(changes(spark, data_dir), columns or ORDER_COLUMNS)


def load_orders(spark: SparkSession, records: DataFrame, table: str, rejects: str) -> list:
    """Upsert one batch of inserted order records into the orders table.

    Inserted orders that cannot be stored are written to ``rejects`` (one
    folder per batch: a re-run replaces it). The latest insert of each id is
    merged into the table partitioned by ``create_date``. The greatest feed
    position wins over all days, so replays change nothing and an id counts
    once. An index beside the table, ``_days``, says on which days an id is
    stored, so a batch only reads the days of its own orders. Returns these days.
    """
    od.order_rejects(records).write.mode("overwrite").parquet(rejects)
    index, place = f"{table}/_days", ["id", "create_date", "block"]
    rows = od.latest_inserts(records).persist()
    try:
        if table_exists(spark, table) and not path_exists(spark, f"{index}/_SUCCESS"):
            stored = spark.read.schema(rows.schema).parquet(table).withColumn("block", od.id_block())
            insert_if_absent(spark, stored, index, place, "block")
        # The index comes first: an entry without an order is harmless, an order without one could count twice.
        held = index_partitions(spark, index, rows.withColumn("block", od.id_block()), "id", "block", "create_date")
        keyed_merge(spark, rows, table, "create_date", ["id", "create_date"], od.merge_inserts, together=["id"], held=held)
        return sorted({*touched_partitions(rows, "create_date"), *held} - {od.NO_DAY})
    finally:
        rows.unpersist()


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """The stored orders: one row for each id."""
    like = od.latest_inserts(od.inserted_orders(spark.createDataFrame([], ORDER_BINLOG)))
    return read_stored(spark, table, [*ORDER_COLUMNS, "live"], like).where("live").select(*ORDER_COLUMNS)


def order_changes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored orders table from the whole change feed and return it."""
    root = run_dir(spark, "orders")
    load_orders(spark, od.inserted_orders(changes(spark, data_dir)), f"{root}/orders", f"{root}/rejects")
    return read_orders(spark, f"{root}/orders")


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted orders that cannot be stored, with the reason."""
    return od.order_rejects(od.inserted_orders(changes(spark, data_dir)))


ORDER_CURRENT_STATE_SQL = f"""
WITH c AS (
  SELECT position, CAST(i - 1 AS INTEGER) AS row_index, event_type,
         list_filter(after_rows[i], lambda x: x.name = 'id')[1].value AS id,
         list_filter(after_rows[i], lambda x: x.name = 'order_status')[1].value AS order_status,
         list_filter(after_rows[i], lambda x: x.name = 'total_amount')[1].value AS total_amount,
         list_filter(after_rows[i], lambda x: x.name = 'create_time')[1].value AS create_time,
         list_filter(after_rows[i], lambda x: x.name = 'operate_time')[1].value AS operate_time
  FROM (SELECT DISTINCT ON (position) * FROM order_binlog
        WHERE entry_type = 'ROWDATA' AND database = 'shop_oltp' AND table_name = 'order_info') e,
       generate_series(1, len(after_rows)) t(i)),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY position DESC, row_index DESC) AS rn,
             count(*) OVER (PARTITION BY id) AS changes
      FROM c WHERE id IS NOT NULL)
SELECT id, order_status,
       CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]+)?')
            THEN CAST(total_amount AS DECIMAL(18, 2)) END AS total_amount,
       create_time, operate_time, position AS last_position, changes
FROM k WHERE rn = 1 AND event_type IS DISTINCT FROM 'DELETE'
"""


def load_order_state(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one batch of change entries into the order state table.

    Keyed by id (partitioned by an id bucket); the change with the greatest
    position wins and change keys are united, so replays change nothing.
    Deletes are kept as the latest change and hidden by the view.
    """
    keyed_merge(spark, od.order_state_rows(batch), table, "bucket", ["id", "bucket"], od.merge_order_state)


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's current state after inserts, updates and deletes, from a merged table."""
    table = f"{run_dir(spark, 'order_state')}/state"
    load_order_state(spark, changes(spark, data_dir), table)
    rows = od.order_state_rows(changes(spark, data_dir))
    return od.order_state_view(read_stored(spark, table, rows.columns, rows))


ORDER_HISTORY_SQL = """
WITH c AS (
  SELECT position, i AS row_index, exec_ms, event_type,
         list_filter(after_rows[i], lambda x: x.name = 'id')[1].value AS id,
         list_filter(after_rows[i], lambda x: x.name = 'order_status')[1].value AS order_status,
         list_filter(after_rows[i], lambda x: x.name = 'total_amount')[1].value AS amount
  FROM (SELECT DISTINCT ON (position) * FROM order_binlog
        WHERE entry_type = 'ROWDATA' AND database = 'shop_oltp' AND table_name = 'order_info') e,
       generate_series(1, len(after_rows)) t(i)),
v AS (SELECT *, lead(exec_ms) OVER w AS valid_to, count(*) FILTER (WHERE event_type IS DISTINCT FROM 'DELETE') OVER w AS version
      FROM c WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY position, row_index))
SELECT id, version, position, order_status,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(amount AS DECIMAL(18, 2)) END AS total_amount,
       exec_ms AS valid_from, valid_to
FROM v WHERE event_type IS DISTINCT FROM 'DELETE'
"""


def load_order_history(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Add a piece of the change feed to the stored order history; a replayed piece changes nothing."""
    keyed_upsert(spark, od.order_history_rows(batch), table, ["position", "row_index"], "block", [F.col("position")])


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order and when it held, from a stored history."""
    table = f"{run_dir(spark, 'order_history')}/changes"
    load_order_history(spark, changes(spark, data_dir), table)
    rows = od.order_history_rows(changes(spark, data_dir))
    return od.order_versions(read_stored(spark, table, rows.columns, rows))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH c AS (
  SELECT position, i AS row_index, exec_ms,
         list_filter(after_rows[i], lambda x: x.name = 'id')[1].value AS id,
         list_filter(after_rows[i], lambda x: x.name = 'order_status')[1].value AS order_status
  FROM (SELECT DISTINCT ON (position) * FROM order_binlog
        WHERE entry_type = 'ROWDATA' AND database = 'shop_oltp' AND table_name = 'order_info') e,
       generate_series(1, len(after_rows)) t(i)),
m AS (SELECT exec_ms, order_status,
             lag(order_status) OVER (PARTITION BY id ORDER BY position, row_index) AS from_status,
             row_number() OVER (PARTITION BY id ORDER BY position, row_index) AS n
      FROM c WHERE id IS NOT NULL)
SELECT (DATE '1970-01-01' + CAST(floor(exec_ms / 86400000) AS INTEGER)) AS exec_date, from_status,
       order_status AS to_status, count(*) AS moves
FROM m WHERE n > 1 AND from_status IS DISTINCT FROM order_status GROUP BY 1, 2, 3
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status moves per day, from the feed's inserts, updates and deletes."""
    return od.order_status_transitions(changes(spark, data_dir))


STORABLE_SQL = f"SELECT * FROM (SELECT *, {_REASON} AS reason FROM ({INSERTED_ORDERS_SQL})) WHERE reason IS NULL"
ORDER_MOVES_SQL = f"""
WITH i AS (SELECT 0 AS piece, * FROM ({STORABLE_SQL})
           UNION ALL SELECT 1, * FROM ({STORABLE_SQL.replace("FROM order_binlog", "FROM order_reload")})),
d AS (SELECT id, piece, position, row_index,
             CAST(try_strptime(split_part(create_time, ' ', 1), '%Y-%m-%d') AS DATE) AS to_date,
             CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(total_amount AS DECIMAL(18, 2)) END AS to_amount
      FROM i),
p AS (SELECT *, lag(to_date) OVER w AS from_date, lag(to_amount) OVER w AS from_amount
      FROM d WINDOW w AS (PARTITION BY id ORDER BY piece, position, row_index))
SELECT id, row_number() OVER (PARTITION BY id ORDER BY piece, position, row_index) AS move,
       from_date, from_amount, to_date, to_amount
FROM p WHERE from_date != to_date
"""


def order_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders inserted again on another day, over the change feed and its later piece."""
    return od.order_moves([changes(spark, data_dir), read_table(spark, data_dir, "order_reload")])


CHANGE_FEED_STATS_SQL = """
WITH p AS (SELECT position, database, table_name, entry_type, event_type,
                  (DATE '1970-01-01' + CAST(floor(exec_ms / 86400000) AS INTEGER)) AS exec_date,
                  count(*) AS copies, max(coalesce(len(after_rows), 0)) AS n_rows
           FROM order_binlog GROUP BY ALL)
SELECT exec_date, database, table_name, entry_type, event_type, count(*) AS entries,
       CAST(sum(copies - 1) AS BIGINT) AS replays, CAST(sum(n_rows) AS BIGINT) AS changed_rows
FROM p GROUP BY ALL
"""


def change_feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed volume by database, table, entry type and event type."""
    return od.change_feed_stats(changes(spark, data_dir))


GMV_TOTAL_SQL = f"""
SELECT create_date, count(*) AS order_count, CAST(sum(total_amount) AS DOUBLE) AS amount
FROM ({STORED_ORDERS_SQL}) GROUP BY 1
"""


def gmv_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross order value per creation day."""
    return od.gmv_total(stored_orders(spark, data_dir, "create_date", "total_amount"))


GMV_BY_HOUR_SQL = f"""
SELECT create_date, create_hour, count(*) AS order_count, CAST(sum(total_amount) AS DOUBLE) AS amount
FROM ({STORED_ORDERS_SQL}) GROUP BY 1, 2
"""


def gmv_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross order value per creation day and hour."""
    return od.gmv_by_hour(stored_orders(spark, data_dir, "create_date", "create_hour", "total_amount"))


GMV_BY_PROVINCE_DAY_SQL = f"""
SELECT o.create_date, o.province_id, p.name, count(*) AS orders,
       CAST(sum(o.total_amount) AS DOUBLE) AS amount
FROM ({STORED_ORDERS_SQL}) o LEFT JOIN base_province p USING (province_id) GROUP BY 1, 2, 3
"""


def gmv_by_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and value per province and creation day."""
    return od.gmv_by_province_day(stored_orders(spark, data_dir, "create_date", "province_id", "total_amount"),
                                  read_table(spark, data_dir, "base_province"))


ORDERS_BY_STATUS_PAYMENT_SQL = f"""
SELECT create_date, order_status, payment_way, count(*) AS orders,
       CAST(sum(total_amount) AS DOUBLE) AS amount
FROM ({STORED_ORDERS_SQL}) GROUP BY 1, 2, 3
"""


def orders_by_status_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and value per day by status and payment way."""
    return od.orders_by_status_payment(stored_orders(spark, data_dir, "create_date", "order_status", "payment_way", "total_amount"))


BUYER_DAILY_STATS_SQL = f"""
WITH o AS ({STORED_ORDERS_SQL}),
f AS (SELECT user_id, min(create_date) AS first_day FROM o WHERE user_id IS NOT NULL GROUP BY 1)
SELECT create_date, count(*) AS orders, count(DISTINCT o.user_id) AS buyers,
       CAST(avg(total_amount) AS DOUBLE) AS avg_amount,
       count(*) FILTER (WHERE f.first_day < o.create_date) AS returning_orders
FROM o LEFT JOIN f USING (user_id) GROUP BY 1
"""


def buyer_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders, buyers, mean order value and returning buyers' orders."""
    return od.buyer_daily_stats(stored_orders(spark, data_dir, "create_date", "user_id", "total_amount"))


BUYER_SEGMENTS_SQL = f"""
WITH b AS (SELECT user_id, max(create_date) AS last_date, count(*) AS orders, coalesce(sum(total_amount), 0) AS amount
           FROM ({STORED_ORDERS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, last_date, orders, amount,
       1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS money
FROM b
"""


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers scored from 1 to 5 by how recently, how often and for how much they ordered."""
    return od.buyer_segments(stored_orders(spark, data_dir, "user_id", "create_date", "total_amount"))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order value quantiles per creation day."""
    return od.order_amount_quantiles(stored_orders(spark, data_dir, "create_date", "total_amount"))
