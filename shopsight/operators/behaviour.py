"""Behaviour-log analytics: event volumes, navigation, popular items, coupon
signals, delivery quality of the log topics, and cross-source account views.

Counts of messages deduplicate on the topic offset (copies of one offset are
identical rows); distinct counts and extremes need no deduplication at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.timecols import local_text_to_ms, ms_date, ms_hour
from shopsight.operators.sketches import approx_distinct_by
from shopsight.schemas import EVENT_LOG
from shopsight.sources.tables import unique_messages

COUPON = "coupon"


def parse_events(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed event rows from event-topic JSON with an explicit schema.

    Page and item ids arrive as JSON numbers and are read as text. Extra
    columns of ``values`` (such as ``log_offset``) are kept.
    """
    fields = [f.name for f in EVENT_LOG.fields if f.name not in values.columns]
    parsed = F.from_json(F.col(value_col), EVENT_LOG)
    keep = [c for c in values.columns if c != value_col]
    return values.select(*keep, *[parsed[f].alias(f) for f in fields])


def event_kind_daily(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily events of each kind with the devices and accounts behind them."""
    rows = unique_messages(events, cols=["ts", "evid", "mid", "uid"])
    return rows.groupBy(ms_date("ts", tz).alias("log_date"), "evid").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices"),
        F.count_distinct("uid").alias("accounts"))


def page_transitions(events: DataFrame) -> DataFrame:
    """Page-to-next-page moves and their share of the moves leaving the page."""
    rows = unique_messages(events, cols=["pgid", "npgid"])
    moves = rows.groupBy("pgid", "npgid").agg(F.count(F.lit(1)).alias("moves"))
    # After aggregation a page has one row per next page, so the window over
    # a page is small whatever the traffic.
    page_moves = F.sum("moves").over(Window.partitionBy("pgid"))
    return moves.select("pgid", "npgid", "moves",
                        (F.col("moves") / page_moves).cast("double").alias("share"))


def top_items_by_event(events: DataFrame, skus: DataFrame, kinds=("clickItem", "addCart", COUPON),
                       k: int = 10, tz: str = "UTC") -> DataFrame:
    """Per day and event kind, the ``k`` items with the most events (ties by id)."""
    rows = unique_messages(events, cols=["ts", "evid", "itemid"]).where(
        F.col("evid").isin(*kinds) & F.col("itemid").isNotNull())
    counts = rows.groupBy(ms_date("ts", tz).alias("log_date"), "evid", "itemid").agg(
        F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("log_date", "evid").orderBy(F.col("events").desc(), F.col("itemid"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = skus.select(F.col("sku_id").alias("itemid"), "sku_name")
    return (top.join(names, "itemid", "left")
            .select("log_date", "evid", F.col("rank").cast("int").alias("rank"), "itemid",
                    "events", "sku_name"))


def coupon_claims_by_device_day(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per device and day: coupon claims, distinct claiming accounts and items."""
    rows = unique_messages(events, cols=["ts", "evid", "mid", "uid", "itemid"]).where(
        (F.col("evid") == COUPON) & F.col("mid").isNotNull())
    return rows.groupBy(ms_date("ts", tz).alias("log_date"), "mid").agg(
        F.count(F.lit(1)).alias("claims"), F.count_distinct("uid").alias("accounts"),
        F.count_distinct("itemid").alias("items"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def multi_account_devices(startups: DataFrame, events: DataFrame, min_accounts: int = 5,
                          tz: str = "UTC") -> DataFrame:
    """Device-days used by at least ``min_accounts`` accounts across both logs."""
    def prep(df: DataFrame, topic: str) -> DataFrame:
        rows = unique_messages(df, cols=["ts", "mid", "uid"])
        return rows.where(F.col("mid").isNotNull() & F.col("uid").isNotNull()).select(
            ms_date("ts", tz).alias("log_date"), "mid", "uid")
    both = prep(startups, "startup").unionByName(prep(events, "event"))
    per_uid = both.groupBy("log_date", "mid", "uid").agg(F.count(F.lit(1)).alias("n"))
    return (per_uid.groupBy("log_date", "mid")
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("n").cast("long").alias("rows"))
            .where(F.col("accounts") >= min_accounts))


LAG_BANDS = [(60_000, "on_time"), (3_600_000, "minutes"), (86_400_000, "hours")]


def late_arrivals(topics: dict[str, DataFrame], tz: str = "UTC") -> DataFrame:
    """How late messages reach each topic, per topic, day and lag band."""
    parts = []
    for topic, df in topics.items():
        rows = unique_messages(df, cols=["ts", "topic_ms"])
        parts.append(rows.select(F.lit(topic).alias("topic"), "ts",
                                 (F.col("topic_ms") - F.col("ts")).alias("lag")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    band = F.when(F.col("lag") < LAG_BANDS[0][0], LAG_BANDS[0][1])
    for limit, name in LAG_BANDS[1:]:
        band = band.when(F.col("lag") < limit, name)
    band = band.otherwise("days")
    return rows.groupBy("topic", ms_date("ts", tz).alias("log_date"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_ms"))


def duplicate_deliveries(topic: str, df: DataFrame) -> DataFrame:
    """Re-read offsets and re-sent messages of one topic.

    A message is re-sent when its content (all columns but the offset and
    append time) equals that of a smaller offset; nulls compare equal. Copies
    of an offset are counted first, then offsets are grouped by content, and
    one final aggregate sums both levels, so no join is needed.
    """
    content = [c for c in df.columns if c not in ("log_offset", "topic_ms")]
    per_offset = df.groupBy("log_offset", *content).agg(F.count(F.lit(1)).alias("copies"))
    per_content = per_offset.groupBy(*content).agg(
        F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies"))
    totals = per_content.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("offsets"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("resent"))
    return totals.select(F.lit(topic).alias("topic"), "rows", "offsets",
                         (F.col("rows") - F.col("offsets")).alias("reread"), "resent")


def account_activity(startups: DataFrame, events: DataFrame, orders: DataFrame,
                     users: DataFrame) -> DataFrame:
    """Per account: launches, events, coupon claims, devices, stored orders, known."""
    s = unique_messages(startups, cols=["uid", "mid"]).where(F.col("uid").isNotNull())
    e = unique_messages(events, cols=["uid", "mid", "evid"]).where(F.col("uid").isNotNull())
    logs = (s.select("uid", "mid", F.lit(1).alias("launch"), F.lit(0).alias("event"),
                     F.lit(0).alias("coupon"))
            .unionByName(e.select("uid", "mid", F.lit(0).alias("launch"), F.lit(1).alias("event"),
                                  (F.col("evid") == COUPON).cast("int").alias("coupon"))))
    per_log = logs.groupBy("uid").agg(
        F.sum("launch").cast("long").alias("launches"), F.sum("event").cast("long").alias("events"),
        F.coalesce(F.sum("coupon"), F.lit(0)).cast("long").alias("coupons"),
        F.count_distinct("mid").alias("devices"))
    per_order = (orders.where(F.col("user_id").isNotNull())
                 .groupBy(F.col("user_id").alias("uid")).agg(F.count(F.lit(1)).alias("orders")))
    known = users.select(F.col("user_id").alias("uid"), F.lit(True).alias("known")).distinct()
    out = per_log.join(per_order, "uid", "full_outer").join(known, "uid", "left")
    return out.select(
        "uid", F.coalesce("launches", F.lit(0)).cast("long").alias("launches"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("coupons", F.lit(0)).cast("long").alias("coupons"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("known", F.lit(False)).alias("known"))


def coupon_to_order_conversion(events: DataFrame, orders: DataFrame, utc_offset_hours: int = 8,
                               tz: str = "UTC") -> DataFrame:
    """Per claim day: accounts that claimed a coupon and those that ordered within 24 h.

    The 24-hour range condition is evaluated after an equi-join on the
    account and day bucket: an order can only match the claim day itself or
    the next one, so each order is offered to two buckets and the join never
    pairs an account's claims with all of its orders.
    """
    claims = (events.where((F.col("evid") == COUPON) & F.col("uid").isNotNull())
              .groupBy("uid", ms_date("ts", tz).alias("claim_date"))
              .agg(F.min("ts").alias("claim_ts")))
    order_ts = local_text_to_ms("create_time", utc_offset_hours)
    o = (orders.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("uid"),
                                                           order_ts.alias("order_ts"))
         .where(F.col("order_ts").isNotNull()))
    o = o.select("uid", "order_ts", F.explode(F.array(
        ms_date("order_ts", tz), F.date_sub(ms_date("order_ts", tz), 1))).alias("claim_date")).distinct()
    matched = (claims.join(o, ["uid", "claim_date"])
               .where((F.col("order_ts") >= F.col("claim_ts"))
                      & (F.col("order_ts") < F.col("claim_ts") + F.lit(86_400_000)))
               .select("uid", "claim_date").distinct().withColumn("converted", F.lit(1)))
    joined = claims.join(matched, ["uid", "claim_date"], "left")
    return joined.groupBy("claim_date").agg(
        F.count(F.lit(1)).alias("claimers"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("long").alias("converted")).withColumn(
        "rate", (F.col("converted") / F.col("claimers")).cast("double"))


def hourly_conversion(hourly_devices: DataFrame, hourly_orders: DataFrame) -> DataFrame:
    """Orders against active devices per day and hour, joined as given."""
    d = hourly_devices.select(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"),
                              "devices")
    o = hourly_orders.select(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"),
                             F.col("order_count").alias("orders"))
    j = d.join(o, ["day", "hour"], "full_outer")
    devices = F.coalesce("devices", F.lit(0)).cast("long")
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    return j.select("day", "hour", devices.alias("devices"), orders.alias("orders"),
                    F.when(devices > 0, (orders / devices).cast("double")).alias("orders_per_device"))


def active_device_rows(startups: DataFrame, events: DataFrame) -> DataFrame:
    """``(ts, mid)`` of every startup and event with a device."""
    cols = ["ts", "mid"]
    return (startups.select(*cols).unionByName(events.select(*cols))
            .where(F.col("mid").isNotNull()))


def approx_hourly_active_devices(startups: DataFrame, events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Estimated distinct devices per hour over both logs, from HLL sketches."""
    rows = active_device_rows(startups, events).select(
        ms_date("ts", tz).alias("log_date"), ms_hour("ts", tz).alias("log_hour"), "mid")
    return approx_distinct_by(rows, ["log_date", "log_hour"], "mid", "approx_devices")
