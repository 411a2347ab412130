"""Column helpers: day and hour buckets in any zone, local time text, masks, decimals."""

import datetime as dt

from shopsight.functions import (hour_after_space, local_text_to_ms, mask_phone, ms_date, ms_hour,
                                 plain_decimal, strict_date, text_before_space)


def _one(spark, col, value, type_):
    return spark.createDataFrame([(value,)], f"v {type_}").select(col).first()[0]


def test_day_and_hour_in_utc_and_other_zones(spark):
    t = 1_741_305_599_999            # 2025-03-06 23:59:59.999 UTC
    assert _one(spark, ms_date("v"), t, "bigint") == dt.date(2025, 3, 6)
    assert _one(spark, ms_hour("v"), t, "bigint") == "23"
    assert _one(spark, ms_date("v", "Asia/Shanghai"), t, "bigint") == dt.date(2025, 3, 7)
    assert _one(spark, ms_hour("v", "Asia/Shanghai"), t, "bigint") == "07"
    assert _one(spark, ms_hour("v"), -1, "bigint") == "23"      # before 1970 stays in range


def test_local_text_to_ms(spark):
    assert _one(spark, local_text_to_ms("v", 8), "2025-03-07 08:00:00", "string") == 1_741_305_600_000
    for bad in ("2025-03-07", "2025-03-07T08:00:00", "2025-02-30 08:00:00", "2025-03-07 24:00:00", None):
        assert _one(spark, local_text_to_ms("v", 8), bad, "string") is None


def test_text_helpers(spark):
    assert _one(spark, mask_phone("v"), "+86 13800000000", "string") == "+86 *********"
    assert _one(spark, mask_phone("v"), None, "string") is None
    assert float(_one(spark, plain_decimal("v"), "12", "string")) == 12.0
    for bad in ("", "12,50", "1e3", " 5"):
        assert _one(spark, plain_decimal("v"), bad, "string") is None
    assert _one(spark, text_before_space("v"), "2025-03-07", "string") is None
    assert _one(spark, hour_after_space("v"), "2025-03-07 09", "string") == "09"
    assert _one(spark, hour_after_space("v"), "2025-03-07 09:15:00", "string") == "09"
    assert _one(spark, strict_date("v"), "0000-00-00", "string") is None
    assert _one(spark, strict_date("v"), "2025-3-7", "string") is None
