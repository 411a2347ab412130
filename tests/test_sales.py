"""Sale search and sales figures on a few rows worked out by hand (all made up)."""

import datetime as dt

import pytest

from shopsight.operators import sales as sl

DAY = dt.date(2025, 3, 7)
COLUMNS = "order_detail_id string, sku_id string, sku_name string, sku_num long, province_id string, user_age int, user_gender string, dt date"


@pytest.fixture(scope="module")
def sold(spark):
    rows = [
        ("d1", "7", "Red Phone Case", 2, "1", 19, "M", DAY),
        ("d2", "8", "red PHONE", 1, "1", 20, "F", DAY),
        ("d3", "9", "Phone stand", 5, "1", 30, "f", DAY),
        ("d4", "7", "Red Phone Case", 3, "2", 31, "", DAY),
        ("d5", "8", "red PHONE", 5, "1", None, None, DAY),
        ("d6", "7", "Red Phone Case", 9, "1", 40, "M", DAY + dt.timedelta(days=1)),
        ("d7", "5", None, 1, "1", 40, "M", DAY),
        ("d8", "6", "Cable", 5, "1", 40, "M", DAY),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def _ids(df):
    return sorted(r["order_detail_id"] for r in df.collect())


def test_search_needs_every_term_in_any_case(sold):
    assert _ids(sl.search_sales(sold, "2025-03-07", "phone RED")) == ["d1", "d2", "d4", "d5"]
    assert _ids(sl.search_sales(sold, "2025-03-07", "phone")) == ["d1", "d2", "d3", "d4", "d5"]
    assert _ids(sl.search_sales(sold, "2025-03-08", "phone")) == ["d6"]
    assert _ids(sl.search_sales(sold, "2025-03-07", "cable phone")) == []


def test_ages_and_genders_are_shared_out(sold):
    found = sl.search_sales(sold, "2025-03-07", "phone")
    ages = {r["name"]: (r["value"], r["pct"]) for r in sl.sales_by_age_band(found).collect()}
    assert ages == {"under_20": (1, 20.0), "20_30": (2, 40.0), "over_30": (1, 20.0), "unknown": (1, 20.0)}
    genders = {r["name"]: r["value"] for r in sl.sales_by_gender(found).collect()}
    assert genders == {"male": 1, "female": 1, "unknown": 3}


def test_equal_quantities_rank_by_sku_id(sold):
    top = sl.province_top_skus(sold.where("dt = DATE '2025-03-07'")).collect()
    assert sorted((r["province_id"], r["rank"], r["sku_id"], r["quantity"]) for r in top) == [
        ("1", 1, "8", 6), ("1", 2, "6", 5), ("1", 3, "9", 5), ("2", 1, "7", 3)]


def test_a_page_counts_all_matches(spark):
    rows = [(f"d{i}", "o", "n", 1.0, 1) for i in range(5)]
    found = spark.createDataFrame(rows, "order_detail_id string, order_id string, sku_name string, sku_price double, sku_num long")
    page = sl.page_sales(found, 3, 10).select("row_no", "order_detail_id", "total").collect()
    assert [tuple(r) for r in page] == [(3, "d3", 5), (4, "d4", 5)]
    for nothing in (found.where("sku_num = 2"), found.limit(0)):
        assert sl.page_sales(nothing, 0, 10).count() == 0


def test_age_counts_completed_years(spark):
    cases = [("2000-03-07", 25), ("2000-03-08", 24), ("2004-02-29", 21), ("2025-03-07", 0), (None, None)]
    orders = spark.createDataFrame([(str(i), str(i), "1", DAY) for i in range(len(cases))], "id string, user_id string, province_id string, create_date date")
    lines = spark.createDataFrame([(f"d{i}", str(i), "7", 1) for i in range(len(cases))], "order_detail_id string, order_id string, sku_id string, sku_num long")
    users = spark.createDataFrame([(str(i), "M", dt.date.fromisoformat(b) if b else None, 1) for i, (b, _) in enumerate(cases)],
                                  "user_id string, user_gender string, birthday date, user_level int")
    skus = spark.createDataFrame([("7", "Case", "b")], "sku_id string, sku_name string, sku_tm_id string")
    wide = sl.sale_detail(lines.selectExpr("*", "1.5 AS sku_price"), orders, users, skus)
    assert {int(r["order_id"]): r["user_age"] for r in wide.collect()} == {i: age for i, (_, age) in enumerate(cases)}
