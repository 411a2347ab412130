"""Sale search and sales-map jobs over the wide sale-detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.operators import sales as sl
from shopsight.plans.orders import STORED_ORDERS_SQL, stored_orders
from shopsight.session import run_dir
from shopsight.sources.storage import read_stored
from shopsight.sources.tables import read_table

# Search parameters of the sale search page's default request.
SEARCH_DAY = "2025-03-07"
SEARCH_KEYWORD = "phone black"
PAGE_OFFSET = 20
PAGE_SIZE = 10

SALE_DETAIL_SQL = f"""
WITH l AS (SELECT DISTINCT ON (order_detail_id) * FROM order_detail),
o AS ({STORED_ORDERS_SQL})
SELECT l.order_detail_id, l.order_id, o.user_id, l.sku_id, u.user_gender,
       CAST(CASE WHEN u.birthday IS NULL THEN NULL
            WHEN o.create_date >= u.birthday THEN
                 year(o.create_date) - year(u.birthday)
                 - CASE WHEN month(o.create_date) * 100 + day(o.create_date)
                             < month(u.birthday) * 100 + day(u.birthday) THEN 1 ELSE 0 END
            ELSE -(year(u.birthday) - year(o.create_date)
                 - CASE WHEN month(u.birthday) * 100 + day(u.birthday)
                             < month(o.create_date) * 100 + day(o.create_date) THEN 1 ELSE 0 END)
       END AS INTEGER) AS user_age,
       u.user_level, l.sku_price, s.sku_name, s.sku_tm_id, o.create_date AS dt, l.sku_num,
       o.province_id
FROM l JOIN o ON l.order_id = o.id
LEFT JOIN user_info u ON u.user_id = o.user_id
LEFT JOIN sku_info s ON s.sku_id = l.sku_id
"""


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide sale rows computed from the inputs."""
    return sl.sale_detail(read_table(spark, data_dir, "order_detail"),
                          stored_orders(spark, data_dir, "id", "user_id", "province_id", "create_date"),
                          read_table(spark, data_dir, "user_info"),
                          read_table(spark, data_dir, "sku_info"))


def write_sale_detail(wide: DataFrame, path: str) -> None:
    """Store the wide table partitioned by day, so searches read one day."""
    wide.write.mode("overwrite").partitionBy("dt").parquet(path)


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the wide sale-detail table, and return it."""
    path = f"{run_dir(spark, 'sale_detail')}/sales"
    wide = sales(spark, data_dir)
    write_sale_detail(wide, path)
    return read_stored(spark, path, sl.SALE_COLUMNS, wide)


def _terms_sql(keyword: str) -> str:
    terms = sl.keyword_terms(keyword)
    return " AND ".join(["TRUE"] + [f"contains(lower(sku_name), lower('{t}'))" for t in terms])


SEARCH_SALES_SQL = f"""
SELECT * FROM ({SALE_DETAIL_SQL})
WHERE dt = DATE '{SEARCH_DAY}' AND sku_name IS NOT NULL AND {_terms_sql(SEARCH_KEYWORD)}
"""


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.search_sales(sales(spark, data_dir), SEARCH_DAY, SEARCH_KEYWORD)


def search_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's sale rows whose SKU name contains every keyword term."""
    return matches(spark, data_dir)


PAGE_SALES_SQL = f"""
SELECT CAST(rn - 1 AS BIGINT) AS row_no, order_detail_id, order_id, sku_name, sku_price, sku_num, total
FROM (SELECT *, row_number() OVER (ORDER BY order_detail_id) AS rn, count(*) OVER () AS total
      FROM ({SEARCH_SALES_SQL}))
WHERE rn - 1 >= {PAGE_OFFSET} AND rn - 1 < {PAGE_OFFSET + PAGE_SIZE}
"""


def page_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of search results plus the total match count."""
    return sl.page_sales(matches(spark, data_dir), PAGE_OFFSET, PAGE_SIZE)


SALES_BY_AGE_BAND_SQL = f"""
WITH m AS ({SEARCH_SALES_SQL}),
b AS (SELECT * FROM (VALUES ('under_20'), ('20_30'), ('over_30'), ('unknown')) t(name)),
c AS (SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
                  WHEN user_age <= 30 THEN '20_30' ELSE 'over_30' END AS name, count(*) AS n
      FROM m GROUP BY 1)
SELECT b.name, coalesce(c.n, 0) AS value,
       CASE WHEN (SELECT count(*) FROM m) > 0
            THEN coalesce(c.n, 0) * 100.0 / (SELECT count(*) FROM m) END AS pct
FROM b LEFT JOIN c USING (name)
"""


def sales_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matching sale lines per buyer age band."""
    return sl.sales_by_age_band(matches(spark, data_dir))


SALES_BY_GENDER_SQL = f"""
WITH m AS ({SEARCH_SALES_SQL}),
b AS (SELECT * FROM (VALUES ('male'), ('female'), ('unknown')) t(name)),
c AS (SELECT CASE WHEN user_gender = 'M' THEN 'male' WHEN user_gender = 'F' THEN 'female'
                  ELSE 'unknown' END AS name, count(*) AS n FROM m GROUP BY 1)
SELECT b.name, coalesce(c.n, 0) AS value,
       CASE WHEN (SELECT count(*) FROM m) > 0
            THEN coalesce(c.n, 0) * 100.0 / (SELECT count(*) FROM m) END AS pct
FROM b LEFT JOIN c USING (name)
"""


def sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matching sale lines per buyer gender."""
    return sl.sales_by_gender(matches(spark, data_dir))


SALES_BY_PROVINCE_SQL = f"""
SELECT p.province_id, p.name, coalesce(c.n, 0) AS value
FROM base_province p LEFT JOIN (SELECT province_id, count(*) AS n FROM ({STORED_ORDERS_SQL}) GROUP BY 1) c
USING (province_id)
"""


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.sales_by_province(stored_orders(spark, data_dir, "province_id"),
                                read_table(spark, data_dir, "base_province"))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per province, every province listed."""
    return province_totals(spark, data_dir)


PROVINCE_SALES_BANDS_SQL = f"""
SELECT province_id, value, CAST(CASE WHEN value >= 600 THEN 7 ELSE floor(value / 100) + 1 END AS INTEGER) AS band
FROM ({SALES_BY_PROVINCE_SQL})
"""


def province_sales_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's order count in the map legend's six bands."""
    return sl.province_sales_bands(province_totals(spark, data_dir))


PROVINCE_TOP_SKUS_SQL = f"""
WITH q AS (SELECT province_id, sku_id, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS quantity,
                  max(sku_name) AS sku_name
           FROM ({SALE_DETAIL_SQL}) WHERE province_id IS NOT NULL GROUP BY 1, 2)
SELECT province_id, CAST(rk AS INTEGER) AS rank, sku_id, sku_name, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY quantity DESC, sku_id) AS rk FROM q)
WHERE rk <= 3
"""


def province_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling SKUs per province by quantity."""
    return sl.province_top_skus(sales(spark, data_dir))


USER_SKU_DAILY_SQL = f"""
SELECT user_id, sku_id, dt, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS sku_num,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(sku_price * sku_num) AS DECIMAL(38, 2)) AS order_amount
FROM ({SALE_DETAIL_SQL}) GROUP BY 1, 2, 3
"""


def user_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, orders and amount per buyer, SKU and day."""
    return sl.user_sku_daily(sales(spark, data_dir))


SKU_SALES_RANKING_SQL = f"""
WITH q AS (SELECT sku_id, max(sku_name) AS sku_name, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS quantity,
                  CAST(sum(sku_price * sku_num) AS DECIMAL(38, 2)) AS revenue, count(DISTINCT order_id) AS orders
           FROM ({SALE_DETAIL_SQL}) GROUP BY 1)
SELECT CAST(rk AS INTEGER) AS rank, sku_id, sku_name, quantity, revenue, orders
FROM (SELECT *, row_number() OVER (ORDER BY quantity DESC, sku_id) AS rk FROM q) WHERE rk <= 20
"""


def sku_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-selling SKUs over all days."""
    return sl.sku_sales_ranking(sales(spark, data_dir))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id <> '0'),
p AS (SELECT x.sku_id, y.sku_id AS other_sku_id, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id <> y.sku_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY orders DESC, other_sku_id) AS rk FROM p)
SELECT r.sku_id, CAST(rk AS INTEGER) AS rank, other_sku_id, orders, orders / CAST(n AS DOUBLE) AS share
FROM r JOIN (SELECT sku_id, count(*) AS n FROM b GROUP BY 1) h ON h.sku_id = r.sku_id WHERE rk <= 5
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five most often bought in the same order."""
    return sl.bought_together(read_table(spark, data_dir, "order_detail"))
