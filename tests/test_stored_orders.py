"""Stored tables: orders inserted again, and jobs that have nothing to store.

The change entries and uploads are made up for these tests.
"""

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsight.functions.text import plain_decimal
from shopsight.operators import activity, arrival
from shopsight.operators.graph import component_roots
from shopsight.operators.ingest import with_parsed_body
from shopsight.plans import orders
from shopsight.schemas import ORDER_BINLOG, STARTUP_LOG, TABLES


def _insert(position, order_id, created, amount="5.00", user="u1"):
    fields = {"id": order_id, "create_time": created, "total_amount": amount, "user_id": user, "province_id": "1"}
    row = {"position": position, "exec_ms": 0, "entry_type": "ROWDATA", "database": "shop_oltp",
           "table_name": "order_info", "event_type": "INSERT",
           "after_rows": [[{"name": k, "value": v} for k, v in fields.items()]]}
    return tuple(row[f.name] for f in ORDER_BINLOG)


FEED = [
    _insert(1, "moved", "2025-03-01 10:00:00"), _insert(2, "spoilt", "2025-03-01 11:00:00"),
    _insert(3, "stays", "2025-03-02 09:00:00"), _insert(4, "moved", "2025-03-02 12:00:00", "7.00"),
    _insert(5, "spoilt", "no date"),
]
EXPECTED = {("moved", datetime.date(2025, 3, 2), "12"), ("stays", datetime.date(2025, 3, 2), "09")}


@pytest.fixture(scope="module")
def empty_tables(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_only_one_json_object_is_an_upload(spark):
    bodies = {'{"a":1}': True, ' {"a":1} ': True, "{}": True, '{"a":1} junk': False, '{"a":1}{"b":2}': False,
              '{"a":1},{"b":2}': False, "[1]": False, "1": False, '{"a":': False, "": False, '{"a":1}]': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["body"]: r["ok"] for r in with_parsed_body(rows).select("body", F.col("obj").isNotNull().alias("ok")).collect()}
    assert got == bodies


def test_amounts_end_with_a_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1.5",), ("1,5",)], "t string")
    got = {r["t"]: r["v"] for r in rows.select("t", plain_decimal("t").alias("v")).collect()}
    assert [float(got[k]) if got[k] is not None else None for k in ("12", "12\n", "1.5", "1,5")] == [12.0, None, 1.5, None]


def _startups(spark, rows):
    names = [f.name for f in STARTUP_LOG]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STARTUP_LOG)


def test_a_known_offset_wins_over_none(spark):
    rows = _startups(spark, [{"mid": "m", "uid": "u", "topic_ms": 1, "ts": 1, "log_offset": n} for n in (0, 7)])
    rows = rows.withColumn("log_offset", F.nullif("log_offset", F.lit(0)))
    assert activity.first_startup(rows).head()["log_offset"] == 7


def test_seen_filter_follows_a_fast_clock_to_the_end(spark):
    """A phone whose clock runs a day ahead hides every second of its days, however many there are."""
    day, days = 86_400_000, 70
    rows = [{"mid": "m", "uid": "u", "log_offset": d, "topic_ms": d * day, "ts": (d + 1) * day} for d in range(1, days + 1)]
    assert arrival.wallclock_seen_filter(spark, _startups(spark, rows)).count() == days // 2


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (5, 5), (None, 3)]
    roots = component_roots(spark, spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    assert {tuple(r) for r in roots.collect()} == {(i, 0) for i in range(1, 201)} | {(301, 300)}
