"""Plan shape: no Python evaluation, filters reach the scan, day scans prune partitions."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from shopsight.plans import activity, day_end, orders, reports
from shopsight.sources.storage import scan_day


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_reads_push_ts_range_to_scan(spark, root):
    plan = _plan(reports.hourly_values(spark, f"{root}/sf0.001"))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_day_scan_prunes_partitions(spark, root):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dau"
    activity.dau_rows(spark, f"{root}/sf0.001").write.partitionBy("log_date").parquet(path)
    day = scan_day(spark, path, "log_date", "2025-03-07")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(log_date" in plan
    assert day.where(F.col("log_date") != F.lit("2025-03-07").cast("date")).count() == 0


def test_order_value_shuffles_only_what_it_needs(spark, root):
    latest = [x for x in _plan(orders.gmv_total(spark, f"{root}/sf0.001")).splitlines() if "max_by" in x]
    assert latest and all("total_amount" in x and "trade_body" not in x for x in latest)


def test_a_day_of_arrivals_is_read_alone(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/arrived"
    rows = spark.createDataFrame([(i, i * 43_200_000) for i in range(6)], "log_offset long, topic_ms long")
    stored = day_end.by_arrival_day(spark, rows, "topic_ms", "log_offset", path)
    assert sorted(map(tuple, stored.select("log_offset", "topic_ms").collect())) == [(i, i * 43_200_000) for i in range(6)]
    day = stored.where(F.col("arrived") == F.lit(dt.date(1970, 1, 2)))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrived" in plan
    assert sorted(r["log_offset"] for r in day.collect()) == [2, 3]
