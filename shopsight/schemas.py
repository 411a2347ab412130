"""Explicit schemas of every input and stored table.

Inputs are never schema-inferred: a changed producer must fail loudly rather
than silently change column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

RAW_APP_LOG = T.StructType([
    T.StructField("line_id", L, False),
    T.StructField("recv_ms", L, False),
    T.StructField("body", S),
])

STARTUP_LOG = T.StructType([
    T.StructField("log_offset", L, False),
    T.StructField("topic_ms", L, False),
    T.StructField("mid", S), T.StructField("uid", S), T.StructField("appid", S),
    T.StructField("area", S), T.StructField("os", S), T.StructField("ch", S),
    T.StructField("type", S), T.StructField("vs", S),
    T.StructField("ts", L, False),
])

EVENT_LOG = T.StructType([
    T.StructField("log_offset", L, False),
    T.StructField("topic_ms", L, False),
    T.StructField("mid", S), T.StructField("uid", S), T.StructField("appid", S),
    T.StructField("area", S), T.StructField("os", S), T.StructField("type", S),
    T.StructField("evid", S), T.StructField("pgid", S), T.StructField("npgid", S),
    T.StructField("itemid", S),
    T.StructField("ts", L, False),
])

# A message as read from any topic: its text, its place in the topic, and when it was appended.
TOPIC_MESSAGE = T.StructType([T.StructField("value", S), T.StructField("log_offset", L), T.StructField("topic_ms", L)])

CHANGE_ROW = T.ArrayType(T.StructType([
    T.StructField("name", S), T.StructField("value", S)]))

ORDER_BINLOG = T.StructType([
    T.StructField("position", L, False),
    T.StructField("exec_ms", L, False),
    T.StructField("entry_type", S), T.StructField("database", S),
    T.StructField("table_name", S), T.StructField("event_type", S),
    T.StructField("after_rows", T.ArrayType(CHANGE_ROW)),
])

ORDER_DETAIL = T.StructType([
    T.StructField("order_detail_id", S), T.StructField("order_id", S),
    T.StructField("sku_id", S), T.StructField("sku_price", T.DecimalType(18, 2)),
    T.StructField("sku_num", L),
])

USER_INFO = T.StructType([
    T.StructField("user_id", S), T.StructField("user_gender", S),
    T.StructField("birthday", T.DateType()), T.StructField("user_level", T.IntegerType()),
])

SKU_INFO = T.StructType([
    T.StructField("sku_id", S), T.StructField("spu_id", S), T.StructField("sku_name", S),
    T.StructField("sku_tm_id", S), T.StructField("category3_id", S),
    T.StructField("price", T.DecimalType(18, 2)),
])

BASE_PROVINCE = T.StructType([
    T.StructField("province_id", S), T.StructField("name", S),
    T.StructField("area_code", S), T.StructField("iso_code", S),
])

TABLES = {
    "raw_app_log": RAW_APP_LOG,
    "startup_log": STARTUP_LOG,
    "event_log": EVENT_LOG,
    "order_binlog": ORDER_BINLOG,
    "order_reload": ORDER_BINLOG,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "sku_info": SKU_INFO,
    "base_province": BASE_PROVINCE,
}

# The order record as published on the order topic: every field is text,
# in the column order of the order database.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
ORDER_RECORD = T.StructType([T.StructField(f, S) for f in ORDER_FIELDS])

# Columns of the stored daily active device table, in order.
DAU_COLUMNS = ["log_date", "mid", "log_hour", "uid", "appid", "area", "os", "ch", "vs",
               "ts", "log_offset"]

# Columns of the stored orders table, in order.
ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]

# Columns of the stored alert table, in order.
ALERT_COLUMNS = ["doc_id", "mid", "uids", "item_ids", "events", "ts", "alert_date"]

MONEY = T.DecimalType(18, 2)
