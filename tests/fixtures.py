"""Small hand-built inputs with known answers (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from shopsight.schemas import EVENT_LOG, ORDER_BINLOG, ORDER_FIELDS, RAW_APP_LOG, STARTUP_LOG

DAY0 = dt.datetime(2021, 1, 12, tzinfo=dt.timezone.utc)
BASE_MS = int(DAY0.timestamp() * 1000)          # 2021-01-12 00:00:00 UTC
ARRIVAL_MS = BASE_MS + 86_400_000               # arrivals start the next day, batch-aligned


def ms(hh: int, mi: int, ss: float, day_offset: int = 0) -> int:
    return BASE_MS + day_offset * 86_400_000 + int(((hh * 60 + mi) * 60 + ss) * 1000)


# (batch, mid, uid, ts)
STARTUP_CASES = [
    (1, "mid_1", "1", ms(23, 59, 59.999, -1)),
    (2, "mid_1", "2", ms(0, 0, 0)),
    (2, "mid_2", "3", ms(10, 0, 2)),
    (2, "mid_2", "4", ms(10, 0, 1)),
    (3, "mid_2", "5", ms(9, 59, 59)),
    (3, "mid_3", "6", ms(10, 30, 0)),
    (3, "mid_3", "7", ms(10, 30, 0)),
]


def startups(spark):
    rows = []
    for i, (batch, mid, uid, ts) in enumerate(STARTUP_CASES):
        rows.append((i + 1, ARRIVAL_MS + batch * 5000 + i, mid, uid, "shop", "beijing", "ios",
                     "appstore", "startup", "1.2.0", ts))
    return spark.createDataFrame(rows, STARTUP_LOG)


# Alert cases: one device each; (kind, account, seconds after BASE_MS).
ALERT_CASES = {
    "hit": [("coupon", "a", 0), ("coupon", "b", 10), ("coupon", "c", 20)],
    "repeat_account": [("coupon", "a", 0), ("coupon", "b", 10), ("coupon", "b", 20)],
    "not_a_coupon": [("coupon", "a", 0), ("coupon", "b", 10), ("addCart", "x", 20)],
    "null_account": [("coupon", "a", 0), ("coupon", "b", 10), ("coupon", None, 20)],
    "click_between": [("coupon", "a", 0), ("clickItem", "x", 5), ("coupon", "b", 10),
                      ("coupon", "c", 20)],
    "click_after": [("coupon", "a", 0), ("coupon", "b", 10), ("coupon", "c", 20),
                    ("clickItem", "x", 100)],
    "click_expires": [("clickItem", "x", 0), ("coupon", "a", 10), ("coupon", "b", 20),
                      ("coupon", "c", 30)],
    "edge_inside": [("coupon", "a", 0), ("coupon", "b", 10), ("coupon", "c", 299.999)],
    "edge_outside": [("coupon", "a", 0), ("coupon", "b", 10), ("coupon", "c", 300)],
}
# case -> (alerting windows, stored alerts)
ALERT_EXPECTED = {
    "hit": (56, 6), "repeat_account": (0, 0), "not_a_coupon": (0, 0), "null_account": (0, 0),
    "click_between": (0, 0), "click_after": (16, 2), "click_expires": (2, 1),
    "edge_inside": (1, 1), "edge_outside": (0, 0),
}


def alert_event_rows(repeat_offsets: bool = False):
    rows, off = [], 0
    for case, events in ALERT_CASES.items():
        for kind, uid, sec in events:
            off += 1
            ts = BASE_MS + int(sec * 1000)
            row = (off, ts + 1000, case, uid, "shop", "beijing", "ios", "event", kind, "1", "2",
                   "17", ts)
            rows.append(row)
            if repeat_offsets:
                rows.append(row)
    return rows


def alert_events(spark, repeat_offsets: bool = False):
    return spark.createDataFrame(alert_event_rows(repeat_offsets), EVENT_LOG)


def _order(id_, create_time, amount, phone):
    values = {f: None for f in ORDER_FIELDS}
    values.update({"id": id_, "create_time": create_time, "total_amount": amount,
                   "consignee_tel": phone, "user_id": "u" + str(id_), "province_id": "1",
                   "order_status": "1001"})
    return [{"name": k, "value": v} for k, v in values.items()]


# (position, table, event, id, create_time, amount, phone)
ORDER_CASES = [
    (10, "order_info", "INSERT", "1", "2021-01-12 09:05:00", "100.10", "13800000000"),
    (10, "order_info", "INSERT", "1", "2021-01-12 09:05:00", "100.10", "13800000000"),
    (20, "order_info", "INSERT", "2", "2021-01-12 09:59:59", "0.20", "12"),
    (30, "order_info", "INSERT", "3", "2021-01-12 23:00:00", "50.00", None),
    (40, "order_info", "INSERT", "4", "2021-01-11 23:59:59", "7.00", "13900000000"),
    (50, "order_info", "INSERT", "5", "2021-01-12", "9.00", "13900000000"),
    (60, "order_info", "UPDATE", "1", "2021-01-12 09:05:00", "999.00", "13800000000"),
    (70, "order_info", "DELETE", "2", "2021-01-12 09:59:59", "0.20", "12"),
    (80, "order_detail", "INSERT", "6", "2021-01-12 09:00:00", "5.00", None),
]


def order_changes(spark):
    rows = [(pos, BASE_MS, "ROWDATA", "shop_oltp", table, event,
             [_order(id_, ct, amt, tel)])
            for pos, table, event, id_, ct, amt, tel in ORDER_CASES]
    rows.append((5, BASE_MS, "TRANSACTIONBEGIN", "shop_oltp", "", None, None))
    rows.append((90, BASE_MS, "ROWDATA", "shop_sandbox", "order_info", "INSERT",
                 [_order("7", "2021-01-12 10:00:00", "1.00", "1")]))
    return spark.createDataFrame(rows, ORDER_BINLOG)


# Uploads for the collector (made-up client payloads).
UPLOADS = [
    (1, 1000, '{"type":"startup","mid":"m1","ts":1}'),
    (2, 2000, '{"type":"event","mid":"m1","itemid":17,"extra":{"k":[1,"中"]}}'),
    (3, 3000, '{"type":"Startup"}'),
    (4, 4000, '{}'),
    (5, 5000, '{bad'),
    (6, 6000, None),
    (7, 7000, '   '),
    (8, 8000, '[1, 2]'),
    (9, 9000, '{"type":" startup","ts":9000000}'),
]


def uploads(spark):
    return spark.createDataFrame(UPLOADS, RAW_APP_LOG)
