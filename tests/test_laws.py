"""Laws and brute-force checks for jobs without an exact SQL statement."""

import datetime as dt
import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

import compare
import fixtures
from shopsight.plans import activity, behaviour, ingest, orders, reports
from shopsight.sources.tables import read_table


def test_hours_sum_to_day(spark, root):
    data = f"{root}/sf0.01"
    total = {r["log_date"]: r["dau"] for r in activity.dau_total(spark, data).collect()}
    by_hour = defaultdict(int)
    for r in activity.dau_by_hour(spark, data).collect():
        by_hour[r["log_date"]] += r["dau"]
    assert dict(by_hour) == total
    cum = {r["log_date"]: r["dau_so_far"] for r in activity.cumulative_dau(spark, data)
           .where(F.col("log_hour") == "23").collect()}
    assert cum == total


def test_approx_dau_within_five_percent(spark, root):
    for scale in ("sf0.01", "odd"):
        data = f"{root}/{scale}"
        exact = {r["log_date"]: r["dau"] for r in activity.dau_total(spark, data).collect()}
        approx = {r["log_date"]: r["approx_dau"] for r in activity.approx_dau_by_day(spark, data).collect()}
        assert set(approx) == set(exact)
        for d, n in exact.items():
            assert abs(approx[d] - n) <= 0.05 * n


def test_approx_hourly_devices_within_five_percent(spark, root):
    data = f"{root}/sf0.01"
    con = compare.duck(data)
    exact = {(str(r[0]), r[1]): r[2] for r in con.sql(
        f"""SELECT {activity.day_sql('ts')}, {activity.hour_sql('ts')}, count(DISTINCT mid)
            FROM (SELECT ts, mid FROM startup_log UNION ALL SELECT ts, mid FROM event_log)
            WHERE mid IS NOT NULL GROUP BY 1, 2""").fetchall()}
    approx = {(str(r["log_date"]), r["log_hour"]): r["approx_devices"]
              for r in behaviour.approx_hourly_active_devices(spark, data).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_amount_quantiles_rank_bound(spark, root):
    data = f"{root}/sf0.01"
    amounts = defaultdict(list)
    for r in orders.stored_orders(spark, data).where(F.col("total_amount").isNotNull()).collect():
        amounts[r["create_date"]].append(float(r["total_amount"]))
    for r in orders.order_amount_quantiles(spark, data).collect():
        vals = sorted(amounts[r["create_date"]])
        assert r["orders"] == len(vals) and r["max_amount"] == vals[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            share = sum(1 for x in vals if x <= v) / len(vals)
            below = sum(1 for x in vals if x < v) / len(vals)
            # v is a data value whose rank range meets [q - 1%, q + 1%]
            assert v in vals and below <= q + 0.01 and share >= q - 0.01


def test_wallclock_rule_counts_each_device_day_once_or_more(spark, root):
    data = f"{root}/sf0.01"
    wall = activity.dau_wallclock_seen_filter(spark, data)
    exact = activity.dau_rows(spark, data).select("log_date", "mid")
    # every stored device-day is a real device-day, and on-time device-days are all present
    assert wall.select("log_date", "mid").subtract(exact).count() == 0
    assert wall.where(F.col("times_kept") < 1).count() == 0


def test_dashboard_maps_match_series(spark, root):
    data = f"{root}/sf0.01"
    series = {(r["id"], r["hour"]): (r["yesterday"], r["today"])
              for r in reports.dashboard_hour_series(spark, data).collect()}
    maps = {r["id"]: (r["yesterday"], r["today"]) for r in reports.dashboard_hour_maps(spark, data).collect()}
    assert set(maps) == {"dau", "order_amount"}
    for cid, (y, t) in maps.items():
        for h, v in t.items():
            assert math.isclose(series[(cid, h)][1], v or 0.0, abs_tol=1e-6)
        for h, v in y.items():
            assert math.isclose(series[(cid, h)][0], v or 0.0, abs_tol=1e-6)
    dau_today = sum(v for (cid, _), (_, v) in series.items() if cid == "dau")
    tiles = {r["id"]: r["value"] for r in reports.dashboard_tiles(spark, data).collect()}
    assert dau_today == tiles["dau"]


def test_stale_clocks_against_python(spark, root):
    data = f"{root}/odd"
    want = defaultdict(lambda: [0, 0, 0])
    for r in read_table(spark, data, "raw_app_log").collect():
        try:
            obj = json.loads(r["body"])
        except Exception:
            continue
        if not isinstance(obj, dict) or "ts" not in obj:
            continue
        ts = obj["ts"]
        if isinstance(ts, bool) or not isinstance(ts, (int, float)):
            continue
        day = r["recv_ms"] // 86_400_000
        skew = abs(r["recv_ms"] - ts)
        w = want[day]
        w[0] += 1
        w[1] += skew > 300_000
        w[2] = max(w[2], skew)
    got = {(r["log_date"] - dt.date(1970, 1, 1)).days: [r["uploads"], r["skewed"], r["max_abs_skew_ms"]]
           for r in ingest.stale_client_clocks(spark, data).collect()}
    assert got == {k: list(v) for k, v in want.items()}


def test_order_hours_sum_to_day_and_split_changes_nothing(spark, root):
    data = f"{root}/sf0.01"
    day = {r["create_date"]: r["amount"] for r in orders.gmv_total(spark, data).collect()}
    hours = defaultdict(float)
    for r in orders.gmv_by_hour(spark, data).collect():
        hours[r["create_date"]] += r["amount"] or 0.0
    for d, amount in day.items():
        assert math.isclose(hours[d], amount or 0.0, abs_tol=1e-6)
    # the same job over a differently partitioned input gives the same rows
    from shopsight.operators import activity as act
    startups = read_table(spark, data, "startup_log")
    a = sorted(map(tuple, act.dau_total(startups).collect()))
    b = sorted(map(tuple, act.dau_total(startups.repartition(37, "uid")).collect()))
    assert a == b


def test_version_shares_sum_to_one_and_dimensions_sum_to_dau(spark, root):
    data = f"{root}/odd"
    shares = defaultdict(float)
    for r in activity.version_adoption(spark, data).collect():
        shares[r["log_date"]] += r["share"]
    assert all(math.isclose(v, 1.0, abs_tol=1e-9) for v in shares.values())
    total = {r["log_date"]: r["dau"] for r in activity.dau_total(spark, data).collect()}
    by_dim = defaultdict(int)
    for r in activity.dau_by_dimension(spark, data).collect():
        by_dim[r["log_date"]] += r["devices"]
    assert dict(by_dim) == total


def test_new_device_laws(spark, root):
    data = f"{root}/odd"
    per_day = {r["log_date"]: r["new_mid"] for r in activity.new_devices(spark, data).collect()}
    devices = read_table(spark, data, "startup_log").where(F.col("mid").isNotNull()) \
        .select("mid").distinct().count()
    assert sum(per_day.values()) == devices
    by_channel = defaultdict(int)
    for r in activity.new_devices_by_channel(spark, data).collect():
        by_channel[r["first_date"]] += r["new_devices"]
    assert dict(by_channel) == per_day
    cohorts = {r["cohort_date"]: r["cohort_size"] for r in activity.device_retention(spark, data).collect()}
    assert cohorts == per_day
