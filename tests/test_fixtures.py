"""Edge cases with hand-built inputs: day boundaries, ties, late rows, window
edges, replays, malformed uploads."""

import json

from pyspark.sql import functions as F

import fixtures
from shopsight.operators import activity as act
from shopsight.operators import arrival, ingest


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_startup_counts(spark):
    s = fixtures.startups(spark)
    day = "2021-01-12"
    on = F.col("log_date") == F.lit(day).cast("date")
    assert _by(act.dau_total(s).where(on), "log_date", "dau") == {fixtures.DAY0.date(): 3}
    assert _by(act.dau_by_hour(s).where(on), "log_hour", "dau") == {"00": 1, "09": 1, "10": 1}
    assert _by(act.new_devices(s).where(on), "log_date", "new_mid") == {fixtures.DAY0.date(): 2}
    assert _by(act.launch_count(s).where(on), "log_date", "launches") == {fixtures.DAY0.date(): 6}
    hourly = act.hourly_active_devices(s).where(on)
    assert _by(hourly, "log_hour", "devices") == {"00": 1, "09": 1, "10": 2}


def test_first_startup_tie_breaks(spark):
    rows = {r["mid"]: r for r in act.first_startup(fixtures.startups(spark))
            .where(F.col("log_date") == F.lit("2021-01-12").cast("date")).collect()}
    assert rows["mid_2"]["uid"] == "5"      # earlier event that arrived later
    assert rows["mid_3"]["uid"] == "6"      # tie on ts goes to the smaller uid
    assert rows["mid_1"]["log_hour"] == "00"


def test_first_arrival_rule(spark):
    fa = arrival.dau_first_arrival(fixtures.startups(spark)).where(
        F.col("log_date") == F.lit("2021-01-12").cast("date"))
    hours = {}
    for r in fa.collect():
        hours[r["log_hour"]] = hours.get(r["log_hour"], 0) + 1
    assert hours == {"00": 1, "10": 2}
    stages = sorted((r["parsed"], r["unseen"], r["kept"])
                    for r in arrival.dedup_stage_counts(fixtures.startups(spark)).collect())
    assert stages == sorted([(1, 1, 1), (3, 3, 2), (3, 2, 1)])


def test_collector_routes_and_stamps(spark):
    accepted, rejects = ingest.stamp_and_route(fixtures.uploads(spark))
    acc = {r["line_id"]: r for r in accepted.collect()}
    assert acc[1]["topic"] == "startup"
    assert {acc[i]["topic"] for i in (2, 3, 4, 9)} == {"event"}
    for line_id, row in acc.items():
        value = json.loads(row["value"])
        assert value["ts"] == row["recv_ms"]
    assert json.loads(acc[2]["value"])["extra"] == {"k": [1, "中"]}
    assert json.loads(acc[2]["value"])["itemid"] == 17
    assert dict((r["line_id"], r["reason"]) for r in rejects.collect()) == {
        5: "malformed", 6: "empty", 7: "empty", 8: "malformed"}


def test_collector_output_parses_into_typed_logs(spark):
    from shopsight.operators.behaviour import parse_events
    accepted, _ = ingest.stamp_and_route(fixtures.uploads(spark))
    starts = act.parse_startups(accepted.where(F.col("topic") == "startup").select("line_id", "value"))
    row = starts.first()
    assert row["mid"] == "m1" and row["ts"] == 1000 and row["type"] == "startup"
    events = parse_events(accepted.where(F.col("line_id") == 2).select("value"))
    assert events.first()["itemid"] == "17"


def test_drop_seen_devices(spark):
    s = fixtures.startups(spark)
    seen = spark.createDataFrame([("2021-01-12", "mid_2")], "log_date string, mid string").select(
        F.col("log_date").cast("date").alias("log_date"), "mid")
    left = act.drop_seen_devices(s, seen)
    assert left.where(F.col("mid") == "mid_2").count() == 0
    assert left.count() == 4


def test_repair_days_from_collector_archive(spark):
    import tempfile
    from shopsight.plans.activity import repair_dau_from_archive
    from shopsight.plans.ingest import collect_logs
    from shopsight.schemas import DAU_COLUMNS
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    collect_logs(spark, fixtures.uploads(spark), work)
    table = f"{work}/dau"
    repair_dau_from_archive(spark, f"{work}/archive", table, ["1970-01-01"])
    rows = spark.read.parquet(table).select(*DAU_COLUMNS).collect()
    assert [(r["mid"], r["ts"], r["log_hour"]) for r in rows] == [("m1", 1000, "00")]
    repair_dau_from_archive(spark, f"{work}/archive", table, ["1970-01-01"])
    assert spark.read.parquet(table).count() == 1


def test_wallclock_seen_filter_rule(spark):
    """All fixture rows arrive the day after they happened, so the processing
    day's seen set never holds them and every batch keeps its device-days
    again; the later batch overwrites the stored row."""
    rows = {(str(r["log_date"]), r["mid"]): r
            for r in arrival.wallclock_seen_filter(spark, fixtures.startups(spark)).collect()}
    assert set(rows) == {("2021-01-11", "mid_1"), ("2021-01-12", "mid_1"),
                         ("2021-01-12", "mid_2"), ("2021-01-12", "mid_3")}
    assert rows[("2021-01-12", "mid_2")]["uid"] == "5"
    assert rows[("2021-01-12", "mid_2")]["times_kept"] == 2
    # on-time rows: a device already kept on its processing day is dropped
    on_time = fixtures.startups(spark).withColumn("topic_ms", F.col("ts") + 1000)
    kept = arrival.wallclock_seen_filter(spark, on_time)
    assert kept.where(F.col("times_kept") > 1).count() == 0


def test_collector_rerun_of_a_batch_leaves_no_duplicates(spark):
    import tempfile
    from shopsight.plans.ingest import collect_logs
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    collect_logs(spark, fixtures.uploads(spark), work, batch_id=1)
    collect_logs(spark, fixtures.uploads(spark), work, batch_id=1)
    assert spark.read.parquet(f"{work}/stamped").count() == 5
    assert spark.read.text(f"{work}/archive").count() == 5
    assert spark.read.parquet(f"{work}/rejects").count() == 4
