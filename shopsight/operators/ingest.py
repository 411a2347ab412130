"""Collector job: validate uploads, stamp receive time, route, archive.

A body is accepted when it parses as one JSON object. Parsing goes through
Spark's VARIANT type, which keeps every value's JSON type (numbers stay
numbers, nested objects and Unicode text survive) without a schema, so the
stamped log is the client's object with ``ts`` replaced by the receive time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.timecols import ms_date

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"


def with_parsed_body(raw: DataFrame) -> DataFrame:
    """Add ``obj``: the body as ``map<string, variant>``, NULL unless it is one JSON object.

    The parser stops after the first value and ignores what follows. Inside
    brackets a second value or other text shows, so the body must be the only
    element of a list and the value of a field.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"b":'), "body", F.lit("}")))
    return raw.withColumn("obj", F.when(F.size(listed) == 1, F.try_variant_get(field, "$.b", "map<string,variant>")))


def reject_reason() -> Column:
    """'empty' for null or blank bodies, 'malformed' for anything but one JSON object."""
    blank = F.col("body").isNull() | F.col("body").rlike(r"^\s*$")
    return F.when(blank, F.lit("empty")).when(F.col("obj").isNull(), F.lit("malformed"))


def stamp(obj: Column, received_ms: Column) -> Column:
    """The object as JSON text with ``ts`` set to the receive time (added when absent)."""
    without_ts = F.map_filter(obj, lambda k, _: k != F.lit("ts"))
    ts = F.create_map(F.lit("ts"), received_ms.cast("variant"))
    return F.to_json(F.map_concat(without_ts, ts))


def route(obj: Column) -> Column:
    """Startup topic when ``type`` is exactly the string 'startup'; event topic otherwise."""
    typ = F.try_variant_get(obj.getItem("type"), "$", "string")
    return F.when(typ.eqNullSafe(F.lit(STARTUP_TOPIC)), F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def stamp_and_route(raw: DataFrame, received_col: str = "recv_ms") -> tuple[DataFrame, DataFrame]:
    """(accepted ``line_id, recv_ms, log_date, topic, value``, rejects with reason)."""
    parsed = with_parsed_body(raw).withColumn("reason", reject_reason())
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_id", "recv_ms", "body", "reason")
    ok = parsed.where(F.col("reason").isNull())
    accepted = ok.select("line_id", "recv_ms", ms_date(received_col).alias("log_date"),
                         route(F.col("obj")).alias("topic"),
                         stamp(F.col("obj"), F.col(received_col)).alias("value"))
    return accepted, rejects


def client_clock_skew(raw: DataFrame) -> DataFrame:
    """Uploads that carry a numeric client ``ts``, with ``skew = recv_ms - ts``."""
    parsed = with_parsed_body(raw).where(F.col("obj").isNotNull())
    ts_v = F.col("obj").getItem("ts")
    kind = F.schema_of_variant(ts_v)
    numeric = kind.startswith("BIGINT") | kind.startswith("INT") | kind.startswith("DECIMAL") \
        | kind.startswith("DOUBLE") | kind.startswith("FLOAT") | kind.startswith("SMALLINT") \
        | kind.startswith("TINYINT")
    client = F.try_variant_get(ts_v, "$", "double")
    return (parsed.where(ts_v.isNotNull() & numeric)
            .select("line_id", "recv_ms", (F.col("recv_ms") - client).alias("skew")))


def stale_client_clocks(raw: DataFrame, threshold_ms: int = 300_000) -> DataFrame:
    """Per receive day: uploads with a client clock, those off by more than the
    threshold, and the largest absolute skew."""
    s = client_clock_skew(raw)
    return s.groupBy(ms_date("recv_ms").alias("log_date")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_if(F.abs("skew") > threshold_ms).alias("skewed"),
        F.max(F.abs("skew")).cast("long").alias("max_abs_skew_ms"))
