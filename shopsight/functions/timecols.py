"""Day and hour buckets derived from epoch-millisecond instants.

In UTC the buckets are pure integer arithmetic, which stays inside
whole-stage code generation and does not depend on the session time zone.
Another zone shifts the instant to local wall time first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_ms(ms: str | Column, tz: str) -> Column:
    ms = _col(ms)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return ms
    local = F.from_utc_timestamp(F.timestamp_millis(ms), tz)
    return F.unix_millis(F.to_utc_timestamp(local, "UTC"))


def ms_date(ms: str | Column, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-ms instant in ``tz``."""
    local = _local_ms(ms, tz)
    return F.date_from_unix_date(F.floor(local / F.lit(DAY_MS)).cast("int"))


def ms_hour(ms: str | Column, tz: str = "UTC") -> Column:
    """Two-digit hour ('00'-'23') of an epoch-ms instant in ``tz``."""
    local = _local_ms(ms, tz)
    hour = F.pmod(F.floor(local / F.lit(HOUR_MS)), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def with_log_day_hour(df, ts: str = "ts", tz: str = "UTC", date_col: str = "log_date",
                      hour_col: str = "log_hour"):
    """Add the day and two-digit hour of the ``ts`` instant."""
    return df.withColumn(date_col, ms_date(ts, tz)).withColumn(hour_col, ms_hour(ts, tz))


def local_text_to_ms(text: str | Column, utc_offset_hours: int) -> Column:
    """Epoch ms of 'yyyy-MM-dd HH:mm:ss' local text at a fixed UTC offset.

    Computed from the text's fields, so the session time zone plays no part.
    Anything that is not a full, valid timestamp gives NULL.
    """
    text = _col(text)
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    hh = F.substring(text, 12, 2).cast("int")
    mi = F.substring(text, 15, 2).cast("int")
    ss = F.substring(text, 18, 2).cast("int")
    in_range = (hh < 24) & (mi < 60) & (ss < 60)
    ms = (F.unix_date(day).cast("long") * F.lit(DAY_MS) + hh * F.lit(HOUR_MS)
          + mi * F.lit(60_000) + ss * F.lit(1000) - F.lit(utc_offset_hours * HOUR_MS))
    return F.when(well_formed & in_range, ms)
