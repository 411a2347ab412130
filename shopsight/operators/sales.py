"""Sale search and sales maps over the wide sale-detail table.

``sale_detail`` joins each order line to its stored order, the buyer and the
SKU. Join strategy is left to the optimizer: the account and SKU tables are
broadcast only when their measured size is under the broadcast threshold,
and adaptive execution splits the sort-merge partitions of very active
accounts. The reports then read one day of the wide table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
                "user_level", "sku_price", "sku_name", "sku_tm_id", "dt", "sku_num", "province_id"]


def completed_years(birthday: Column, day: Column) -> Column:
    """Whole years from ``birthday`` to ``day``; negative when the birthday is later.

    Counted on the calendar: a year is complete once the month and day are
    reached, so 29 February birthdays complete on 1 March in common years.
    """
    def forward(a: Column, b: Column) -> Column:
        # whole years from a to b, for a <= b
        md_a = F.month(a) * 100 + F.dayofmonth(a)
        md_b = F.month(b) * 100 + F.dayofmonth(b)
        return F.year(b) - F.year(a) - F.when(md_b < md_a, 1).otherwise(0)
    return F.when(day >= birthday, forward(birthday, day)).otherwise(-forward(day, birthday))


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """One wide row per order line of a stored order."""
    lines = lines.distinct()
    o = orders.select(F.col("id").alias("order_id"), "user_id", "province_id",
                      F.col("create_date").alias("dt"))
    u = users.select("user_id", "user_gender", "birthday", "user_level")
    s = skus.select("sku_id", "sku_name", "sku_tm_id")
    wide = (lines.join(o, "order_id")
            .join(u, "user_id", "left")
            .join(s, "sku_id", "left"))
    age = F.when(F.col("birthday").isNotNull(), completed_years(F.col("birthday"), F.col("dt")))
    return wide.withColumn("user_age", age.cast("int")).select(*SALE_COLUMNS)


def keyword_terms(keyword: str) -> list[str]:
    """Whitespace-separated search terms (none for an empty keyword)."""
    return keyword.split()


def search_sales(sales: DataFrame, day: str, keyword: str) -> DataFrame:
    """A day's sale rows whose SKU name contains every term, ignoring case."""
    rows = sales.where(F.col("dt") == F.lit(day).cast("date"))
    terms = keyword_terms(keyword)
    if not terms:
        return rows
    name = F.lower(F.col("sku_name"))
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.contains(name, F.lower(F.lit(t)))
    return rows.where(F.col("sku_name").isNotNull() & cond)


def page_sales(matches: DataFrame, offset: int, size: int) -> DataFrame:
    """One page of matches in ``order_detail_id`` order, plus the total.

    The page comes from a bounded top-(offset + size) sort, so no task sorts
    all matches. They are counted as they pass, so the search runs once; it runs
    here, and at most ``size`` rows come to the driver.
    """
    columns = ["order_detail_id", "order_id", "sku_name", "sku_price", "sku_num"]
    passed = Observation()
    page = (matches.select(*columns).observe(passed, F.count(F.lit(1)).alias("n"))
            .orderBy("order_detail_id").offset(offset).limit(size))
    rows = page.collect()
    total = passed.get["n"] if rows else 0
    numbered = [(offset + i, *row, total) for i, row in enumerate(rows)]
    fields = [StructField("row_no", LongType()), *page.schema.fields, StructField("total", LongType())]
    return matches.sparkSession.createDataFrame(numbered, StructType(fields))


AGE_BANDS = ["under_20", "20_30", "over_30", "unknown"]
GENDERS = ["male", "female", "unknown"]


def _shares(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of per-name counts into rows (name, value, pct)."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    long = counts.selectExpr("n_all", f"stack({len(names)}, {pairs}) AS (name, value)")
    return long.select("name", F.col("value").cast("long").alias("value"),
                       F.when(F.col("n_all") > 0, F.col("value") / F.col("n_all") * 100)
                       .cast("double").alias("pct"))


def sales_by_age_band(matches: DataFrame) -> DataFrame:
    """Matching rows per buyer age band: <20, 20-30 inclusive, >30, unknown."""
    age = F.col("user_age")
    band = (F.when(age.isNull(), "unknown").when(age < 20, "under_20")
            .when(age <= 30, "20_30").otherwise("over_30"))
    counts = matches.select(band.alias("b")).agg(
        F.count(F.lit(1)).alias("n_all"),
        *[F.count_if(F.col("b") == n).alias(n) for n in AGE_BANDS])
    return _shares(counts, AGE_BANDS)


def sales_by_gender(matches: DataFrame) -> DataFrame:
    """Matching rows per buyer gender: exactly 'M' male, exactly 'F' female, else unknown."""
    g = F.col("user_gender")
    name = F.when(g == "M", "male").when(g == "F", "female").otherwise("unknown")
    counts = matches.select(F.coalesce(name, F.lit("unknown")).alias("g")).agg(
        F.count(F.lit(1)).alias("n_all"),
        *[F.count_if(F.col("g") == n).alias(n) for n in GENDERS])
    return _shares(counts, GENDERS)


def sales_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Stored orders per province, every province listed, zeros kept."""
    per = orders.groupBy("province_id").agg(F.count(F.lit(1)).alias("value"))
    return (provinces.select("province_id", "name").join(per, "province_id", "left")
            .select("province_id", "name", F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def province_sales_bands(totals: DataFrame, lo: int = 0, hi: int = 600, n: int = 6) -> DataFrame:
    """Equal-width legend bands; values at or above ``hi`` go to band n + 1."""
    band = F.width_bucket(F.col("value").cast("double"), F.lit(float(lo)), F.lit(float(hi)), F.lit(n))
    return totals.select("province_id", "value", band.cast("int").alias("band"))


def province_top_skus(sales: DataFrame, k: int = 3) -> DataFrame:
    """Per province, the ``k`` SKUs with the greatest quantity (ties by SKU id)."""
    q = (sales.where(F.col("province_id").isNotNull())
         .groupBy("province_id", "sku_id")
         .agg(F.coalesce(F.sum("sku_num"), F.lit(0)).cast("long").alias("quantity"),
              F.first("sku_name", ignorenulls=True).alias("sku_name")))
    w = Window.partitionBy("province_id").orderBy(F.col("quantity").desc(), F.col("sku_id"))
    return (q.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("province_id", F.col("rank").cast("int").alias("rank"), "sku_id", "sku_name",
                    "quantity"))


def user_sku_daily(sales: DataFrame) -> DataFrame:
    """Quantity, orders and amount per buyer, SKU and day."""
    amount = F.when(F.col("sku_price").isNotNull() & F.col("sku_num").isNotNull(),
                    F.col("sku_price") * F.col("sku_num"))
    return sales.groupBy("user_id", "sku_id", "dt").agg(
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("long").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(amount).cast("decimal(38,2)").alias("order_amount"))


def sku_sales_ranking(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with the greatest quantity sold (ties by SKU id), with revenue and orders."""
    amount = F.when(F.col("sku_price").isNotNull() & F.col("sku_num").isNotNull(), F.col("sku_price") * F.col("sku_num"))
    top = (sales.groupBy("sku_id").agg(
        F.first("sku_name", ignorenulls=True).alias("sku_name"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("long").alias("quantity"),
        F.sum(amount).cast("decimal(38,2)").alias("revenue"), F.count_distinct("order_id").alias("orders"))
        .orderBy(F.col("quantity").desc(), "sku_id").limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("quantity").desc(), "sku_id")).cast("int")
    return top.select(rank.alias("rank"), "sku_id", "sku_name", "quantity", "revenue", "orders")


def bought_together(lines: DataFrame, k: int = 5, unknown: str = "0") -> DataFrame:
    """Per SKU, the ``k`` others most often in the same order (ties by id), and the share of its orders.

    Each pair of an order is counted once and mirrored after counting.
    """
    baskets = (lines.where((F.col("sku_id") != unknown) & F.col("order_id").isNotNull())
               .select("order_id", "sku_id").distinct())
    pairs = (baskets.join(baskets.select("order_id", F.col("sku_id").alias("other_sku_id")), "order_id")
             .where(F.col("sku_id") < F.col("other_sku_id"))
             .groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders")))
    sides = F.array(F.struct(F.col("sku_id").alias("a"), F.col("other_sku_id").alias("b")),
                    F.struct(F.col("other_sku_id").alias("a"), F.col("sku_id").alias("b")))
    both = pairs.select(F.explode(sides).alias("s"), "orders").select(
        F.col("s.a").alias("sku_id"), F.col("s.b").alias("other_sku_id"), "orders")
    w = Window.partitionBy("sku_id").orderBy(F.col("orders").desc(), "other_sku_id")
    held = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("held"))
    return (both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).join(held, "sku_id")
            .select("sku_id", "rank", "other_sku_id", "orders", (F.col("orders") / F.col("held")).alias("share")))
