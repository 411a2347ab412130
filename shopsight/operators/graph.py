"""Connected components, and the account-device graph of coupon claims.

Components are found by contracting stars. In each round every node's larger
neighbours are linked to its least neighbour, then its smaller neighbours are,
until each component is one star around its least node. The number of rounds
grows with the logarithm of the longest chain. Each round is two equi-joins and
two grouped minimums (combined map-side, so a node with very many neighbours is
no hot task). Its links are checkpointed to the shared checkpoint folder, so
lineage stays short and a lost executor only repeats the current round.

Accounts that claim coupons on a shared device are linked; rings of accounts
are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.session import ensure_checkpoint_dir


def coupon_edges(events: DataFrame) -> DataFrame:
    """Distinct (uid, mid) pairs of coupon claims with both ids present."""
    return (events.where((F.col("evid") == "coupon") & F.col("uid").isNotNull()
                         & F.col("mid").isNotNull())
            .select("uid", "mid").distinct())


def _contract(links: DataFrame) -> DataFrame:
    """One round over links (high, low) with high > low."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    larger = (both.join(least, "high").where("low > high")
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    links = larger.distinct()
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    smaller = (links.join(least, "high").where("low != least")
               .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return smaller.union(least).distinct()


def component_roots(spark: SparkSession, links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node that isn't the least one of its component.

    ``links`` holds pairs in columns ``a`` and ``b``, in either order and with
    repeats; pairs with a null and links of a node to itself say nothing. Nodes
    that no row of the result names are their own root.
    """
    ensure_checkpoint_dir(spark)
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).alias("state")
    before = links.agg(state).head()["state"]
    while before[0]:
        links = _contract(links).checkpoint()
        after = links.agg(state).head()["state"]
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def account_components(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Per account: its component (least account id), and the component's account and device counts."""
    ensure_checkpoint_dir(spark)
    edges = coupon_edges(events).checkpoint()
    device = edges.groupBy("mid").agg(F.min("uid").alias("first_uid"))
    roots = component_roots(spark, edges.join(device, "mid"), "uid", "first_uid")
    root_of = F.coalesce("root", "uid")
    accounts = (edges.select("uid").distinct().join(roots, F.col("uid") == F.col("node"), "left")
                .select("uid", root_of.alias("component")))
    devices = (device.join(roots, F.col("first_uid") == F.col("node"), "left")
               .groupBy(F.coalesce("root", "first_uid").alias("component"))
               .agg(F.count(F.lit(1)).alias("devices")))
    sizes = accounts.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return (accounts.join(sizes, "component").join(devices, "component")
            .select("uid", "component", "accounts", "devices"))
