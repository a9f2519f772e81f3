"""Customers who have bought everything on a shopping list, for all lists at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.sources.tables import read_tables
from platewise.sources.workspace import stored

SIGNS = 128


def _signs(part: str) -> list[Column]:
    """One bit of SIGNS that stands for a part, as 64-bit integers of which all but one are 0."""
    bit = F.pmod(F.xxhash64(part), F.lit(SIGNS)).cast("int")
    return [F.when(F.floor(bit / 64) == k, F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)).otherwise(F.lit(0).cast("long"))
            for k in range(SIGNS // 64)]


def customers_for_lists(lists: DataFrame, bought: DataFrame) -> DataFrame:
    """Every (``list``, ``customer``) where the customer bought each ``part`` of the list.

    ``lists`` has columns ``list`` and ``part``, ``bought`` has ``customer`` and ``part``.
    Repeated rows change nothing; rows with a null are left out, and so are lists without parts.

    Only buyers of a list's rarest part can have bought all of it. Every customer carries marks of
    the parts that they have bought, SIGNS bits in all, so most of those who lack another part are
    dropped at once. The others are reduced to buyers of the list's second rarest part, and the few
    that are left are compared with the whole list. A part in a third of all baskets thus matters
    only for lists that hold nothing rarer.
    """
    lists = stored(lists.select("list", "part").dropna().distinct(), "shopping-lists")
    basket = Window.partitionBy("customer")
    bought = stored(bought.select("customer", "part").dropna().repartition("customer").distinct()
                    .select("customer", "part", *[F.bit_or(sign).over(basket).alias(f"has{k}") for k, sign in enumerate(_signs("part"))]),
                    "bought-parts")
    buyers = bought.groupBy("part").agg(F.count(F.lit(1)).alias("buyers"))
    rarity = F.row_number().over(Window.partitionBy("list").orderBy("buyers", "part"))
    keys = (lists.join(buyers, "part", "left").select("list", "part", F.coalesce("buyers", F.lit(0)).alias("buyers"))
            .withColumn("place", rarity).groupBy("list")
            .agg(F.count(F.lit(1)).alias("size"), F.max(F.when(F.col("place") == 1, F.col("part"))).alias("part"),
                 F.max(F.when(F.col("place") == 2, F.col("part"))).alias("second"),
                 *[F.bit_or(sign).alias(f"needs{k}") for k, sign in enumerate(_signs("part"))]))
    fits = reduce(Column.__and__, [F.col(f"needs{k}").bitwiseAND(F.col(f"has{k}")) == F.col(f"needs{k}") for k in range(SIGNS // 64)])
    candidates = stored(keys.join(bought, "part").where(fits).select("list", "size", "customer", F.col("second").alias("part")),
                        "list-candidates")
    bought = bought.select("customer", "part")
    single = candidates.where("size = 1").select("list", "customer")
    pairs = stored(candidates.where("size > 1").join(bought, ["customer", "part"], "left_semi").select("list", "size", "customer"),
                   "list-pairs")
    longer = (pairs.where("size > 2").join(lists, "list").join(bought, ["customer", "part"], "left_semi")
              .groupBy("list", "customer", "size").agg(F.count(F.lit(1)).alias("n")).where("n = size"))
    return (single.unionByName(pairs.where("size = 2").select("list", "customer"))
            .unionByName(longer.select("list", "customer")))


def customers_for_order_lists(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Takes every order as a shopping list: who has bought all of its parts, in whatever orders."""
    lines = lineitem.select("l_orderkey", "l_partkey").join(
        orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey"), "l_orderkey")
    found = customers_for_lists(lines.select(F.col("l_orderkey").alias("list"), F.col("l_partkey").alias("part")),
                                lines.select(F.col("o_custkey").alias("customer"), F.col("l_partkey").alias("part")))
    return found.select(F.col("list").alias("list_orderkey"), F.col("customer").alias("custkey"))


def run_customers_for_shopping_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["orders", "lineitem"])
    return customers_for_order_lists(t["orders"], t["lineitem"])


CUSTOMERS_FOR_SHOPPING_LISTS_SQL = """
WITH lines AS (SELECT DISTINCT o_orderkey, o_custkey, l_partkey FROM orders JOIN lineitem ON l_orderkey = o_orderkey
               WHERE l_partkey IS NOT NULL),
lists AS (SELECT DISTINCT o_orderkey, l_partkey FROM lines),
sizes AS (SELECT o_orderkey, count(*) AS size FROM lists GROUP BY o_orderkey),
bought AS (SELECT DISTINCT o_custkey, l_partkey FROM lines WHERE o_custkey IS NOT NULL)
SELECT l.o_orderkey AS list_orderkey, b.o_custkey AS custkey
FROM lists l JOIN bought b ON b.l_partkey = l.l_partkey JOIN sizes s ON s.o_orderkey = l.o_orderkey
GROUP BY l.o_orderkey, b.o_custkey, s.size HAVING count(*) = s.size
"""
