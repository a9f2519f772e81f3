"""Sales analysis over orders, sales lines, customers, suppliers and parts.

A sales line is a ``lineitem`` row joined to its ``orders`` row. The two fact tables are
joined with a shuffle on the order key (AQE broadcasts a side it finds small after
filters). Subqueries become semi- and anti-joins on distinct keys; ``NOT IN`` keeps SQL's
NULL rules through :func:`platewise.operators.relational.not_in`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.relational import SALT, contains_all, join_on_hot_key, not_in
from platewise.sources.tables import read_table, read_tables

SALES_TABLES = ["lineitem", "orders", "customer", "supplier", "part"]
PAIRS_PER_BLOCK, BLOCKS_PER_PARTITION = 1_000_000, 8


def sales_lines(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales lines: every lineitem row with its order's customer and date (orphans dropped)."""
    return lineitem.join(orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"),
                         lineitem["l_orderkey"] == F.col("o_orderkey")).drop("o_orderkey")


def sales_lines_in_months(lineitem: DataFrame, orders: DataFrame, months: Sequence[int],
                          min_price: float | None = None) -> DataFrame:
    """Sales lines whose order month (any year) is listed, optionally priced at least ``min_price``."""
    in_months = orders.where(F.month("o_orderdate").isin(list(months)))
    lines = lineitem
    if min_price is not None:
        lines = lines.where(F.col("l_extendedprice") >= F.lit(float(min_price)))
    return (sales_lines(lines, in_months)
            .select("l_orderkey", "l_linenumber", "o_custkey", "l_suppkey", "l_partkey",
                    "l_quantity", "l_extendedprice", "o_orderdate"))


def _customer_lines(lineitem: DataFrame, orders: DataFrame, custkey: int) -> DataFrame:
    return sales_lines(lineitem, orders.where(F.col("o_custkey") == F.lit(custkey)))


def supplier_nations_per_line(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                              custkey: int) -> DataFrame:
    """The supplier's nation once per sales line bought by one customer (repeats kept)."""
    lines = _customer_lines(lineitem, orders, custkey)
    return (lines.join(supplier.select("s_suppkey", "s_nationkey"),
                       lines["l_suppkey"] == F.col("s_suppkey"))
            .select("s_nationkey"))


def supplier_nations_for_customer(lineitem: DataFrame, orders: DataFrame, supplier: DataFrame,
                                  custkey: int) -> DataFrame:
    """The nation of each supplier that served one customer, once per supplier row."""
    served = _customer_lines(lineitem, orders, custkey).select(F.col("l_suppkey").alias("s_suppkey"))
    return supplier.join(served, "s_suppkey", "left_semi").select("s_nationkey")


def colocated_customer_supplier_pairs(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Every (customer, supplier) pair in the same nation.

    The output is the product of per-nation counts and all of it is the answer. It is far
    larger than both tables, so the work is cut by pairs, not by rows read: the customers of a
    nation are dealt into blocks of at most about ``PAIRS_PER_BLOCK`` pairs, and its suppliers
    are copied to each block.
    """
    customers = customer.select("c_custkey", F.col("c_name").alias("customer_name"),
                                F.col("c_nationkey").alias("nationkey")).where(F.col("nationkey").isNotNull())
    suppliers = supplier.select("s_suppkey", F.col("s_name").alias("supplier_name"),
                                F.col("s_nationkey").alias("nationkey"))
    count = lambda rows, name: rows.groupBy("nationkey").agg(F.count(F.lit(1)).alias(name))
    blocks = count(customers, "c").join(count(suppliers, "s"), "nationkey").select(
        "nationkey", F.ceil(F.col("c") * F.col("s") / PAIRS_PER_BLOCK).cast("int").alias("blocks"))
    partitions = -(-(blocks.agg(F.sum("blocks")).first()[0] or 1) // BLOCKS_PER_PARTITION)
    spread = (customers.join(blocks, "nationkey")
              .withColumn(SALT, F.pmod(F.xxhash64("c_custkey", "customer_name"), F.col("blocks")).cast("int")).drop("blocks"))
    copied = (suppliers.join(blocks, "nationkey")
              .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    pairs = spread.repartition(partitions, "nationkey", SALT).join(copied, ["nationkey", SALT])
    return pairs.select("c_custkey", "customer_name", "s_suppkey", "supplier_name", "nationkey")


def reachable_parts(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                    nationkey: int) -> DataFrame:
    """Distinct parts sold by any supplier that served a customer of one nation, descending.

    The suppliers are reduced to a distinct set first, so the two hops never form the
    quadratic line-to-line pairing of a self-join.
    """
    lines = sales_lines(lineitem.select("l_orderkey", "l_suppkey", "l_partkey"), orders)
    customers = customer.where(F.col("c_nationkey") == F.lit(nationkey)).select(
        F.col("c_custkey").alias("o_custkey"))
    suppliers = (lines.join(customers, "o_custkey", "left_semi")
                 .select("l_suppkey").where(F.col("l_suppkey").isNotNull()).distinct())
    return (lines.join(suppliers, "l_suppkey", "left_semi")
            .select("l_partkey").where(F.col("l_partkey").isNotNull()).distinct()
            .orderBy(F.col("l_partkey").desc()))


def sales_via_supplier_nation(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                              part: DataFrame, supplier: DataFrame, nationkey: int) -> DataFrame:
    """Customer, part and supplier names of every sales line supplied from one nation.

    The selective supplier filter is joined first, so only that nation's lines travel on.
    """
    suppliers = supplier.where(F.col("s_nationkey") == F.lit(nationkey)).select(
        F.col("s_suppkey").alias("l_suppkey"), F.col("s_name").alias("supplier_name"))
    lines = lineitem.select("l_orderkey", "l_suppkey", "l_partkey").join(suppliers, "l_suppkey")
    lines = sales_lines(lines, orders)
    customers = customer.select(F.col("c_custkey").alias("o_custkey"), F.col("c_name").alias("customer_name"))
    parts = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("part_name"))
    return (lines.join(customers, "o_custkey").join(parts, "l_partkey")
            .select("customer_name", "part_name", "supplier_name"))


def audit_line_totals(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Lines whose stored price differs from quantity x list price x (1 - discount), to the cent.

    The prices arrive as doubles; they are read as the decimals they print as and the
    product is formed and rounded (half away from zero) exactly, so a product ending in a
    half cent rounds up instead of falling on whichever side its binary form lies.
    """
    joined = lineitem.join(part.select("p_partkey", "p_retailprice"),
                           lineitem["l_partkey"] == F.col("p_partkey"))
    quantity = F.col("l_quantity").cast("decimal(12,4)")
    price = F.col("p_retailprice").cast("decimal(14,4)")
    keep = F.lit(1).cast("decimal(1,0)") - F.col("l_discount").cast("decimal(9,6)")
    checked = F.round(quantity * price * keep, 2)
    stored = F.round(F.col("l_extendedprice").cast("decimal(18,4)"), 2)
    return (joined.withColumn("_checked", checked).withColumn("_stored", stored)
            .where(F.col("_checked").isNotNull() & F.col("_stored").isNotNull()
                   & (F.col("_checked") != F.col("_stored")))
            .select("l_orderkey", "l_linenumber", "l_quantity", "p_retailprice", "l_extendedprice",
                    F.col("_checked").cast("double").alias("checked_total"),
                    (F.col("_checked") == F.col("_stored")).alias("totals_match")))


def idle_customers(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order; NULL order customers are ignored."""
    buyers = orders.select(F.col("o_custkey").alias("c_custkey")).where(F.col("c_custkey").isNotNull()).distinct()
    return customer.join(buyers, "c_custkey", "left_anti").select("c_custkey", "c_name")


def idle_customers_not_in(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose key is NOT IN all order customer keys (empty if any is NULL)."""
    return not_in(customer, "c_custkey", orders, "o_custkey").select("c_custkey", "c_name")


def _order_totals(orders: DataFrame) -> DataFrame:
    """Per-customer order value, summed as exact decimals.

    Floating-point sums depend on the order rows arrive in, which changes with partitioning
    and retries; a decimal sum gives the same total on every run and cluster size.
    """
    price = F.col("o_totalprice").cast("decimal(28,10)")
    return orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.sum(price).alias("_total"))


def customer_totals(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Total order value per customer, 0 without orders; aggregated before the join."""
    return (customer.select("c_custkey", "c_name").join(_order_totals(orders), "c_custkey", "left")
            .select("c_custkey", "c_name",
                    F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total"))
            .orderBy(F.col("c_name").desc_nulls_first()))


def name_totals(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Total order value per customer name (namesakes merged), 0 for names without orders."""
    per_customer = customer.select("c_custkey", "c_name").join(_order_totals(orders), "c_custkey", "left")
    return (per_customer.groupBy("c_name").agg(F.sum("_total").alias("_total"))
            .select("c_name", F.coalesce(F.col("_total").cast("double"), F.lit(0.0)).alias("total"))
            .orderBy(F.col("c_name").desc_nulls_first()))


def customers_via_supplier_nations(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                                   supplier: DataFrame, nations: Sequence[int]) -> DataFrame:
    """Customers served by at least one supplier located in the listed nations."""
    suppliers = supplier.where(F.col("s_nationkey").isin(list(nations))).select(
        F.col("s_suppkey").alias("l_suppkey"))
    lines = lineitem.select("l_orderkey", "l_suppkey").join(suppliers, "l_suppkey", "left_semi")
    buyers = sales_lines(lines, orders).select(F.col("o_custkey").alias("c_custkey")).distinct()
    return customer.join(buyers, "c_custkey", "left_semi").select("c_custkey", "c_name", "c_nationkey")


def distinct_customer_supplier_pairs(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Distinct (customer, supplier) key pairs on sales lines; NULL is a value of its own."""
    return sales_lines(lineitem.select("l_orderkey", "l_suppkey"), orders).select(
        "o_custkey", "l_suppkey").distinct()


def customers_with_local_supplier(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                                  supplier: DataFrame) -> DataFrame:
    """Distinct (customer name, supplier name) of pairs that traded and share a nation.

    Traded key pairs are de-duplicated before the dimension joins, so the work is bounded
    by the number of distinct trading pairs, never by same-nation pairs.
    """
    pairs = distinct_customer_supplier_pairs(orders, lineitem)
    customers = customer.select(F.col("c_custkey").alias("o_custkey"),
                                F.col("c_name").alias("customer_name"), "c_nationkey")
    suppliers = supplier.select(F.col("s_suppkey").alias("l_suppkey"),
                                F.col("s_name").alias("supplier_name"), "s_nationkey")
    return (pairs.join(customers, "o_custkey").join(suppliers, "l_suppkey")
            .where(F.col("c_nationkey") == F.col("s_nationkey"))
            .select("customer_name", "supplier_name").distinct())


def customers_not_via_supplier(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                               suppkey: int) -> DataFrame:
    """Customers NOT IN the buyers through one supplier (empty if a buyer key is NULL)."""
    buyers = sales_lines(lineitem.where(F.col("l_suppkey") == F.lit(suppkey)).select("l_orderkey"), orders)
    return not_in(customer, "c_custkey", buyers, "o_custkey").select("c_custkey", "c_name")


def parts_avoided_by_supplier_clients(orders: DataFrame, lineitem: DataFrame,
                                      suppkeys: Sequence[int]) -> DataFrame:
    """Part keys of sales lines for parts no client of the listed suppliers bought, one per line."""
    lines = sales_lines(lineitem.select("l_orderkey", "l_suppkey", "l_partkey"), orders)
    clients = (lines.where(F.col("l_suppkey").isin(list(suppkeys)))
               .select("o_custkey").where(F.col("o_custkey").isNotNull()).distinct())
    bought = lines.join(clients, "o_custkey", "left_semi").select("l_partkey")
    probe = lines.where(F.col("l_partkey").isNotNull()).select("l_partkey")
    return not_in(probe, "l_partkey", bought, "l_partkey").orderBy(F.col("l_partkey").desc())


def parts_at_or_above_average_price(part: DataFrame) -> DataFrame:
    """Parts priced at or above the mean list price, compared exactly.

    Prices are read as exact decimals and the test ``price >= sum / n`` is cross-multiplied
    to ``price * n >= sum``, so a price exactly at the mean is kept. Sum and count come
    from one scalar subquery evaluated once.
    """
    price = F.col("p_retailprice").cast("decimal(23,10)")
    stats = part.select(F.struct(F.sum(price).alias("total"),
                                 F.count("p_retailprice").cast("decimal(14,0)").alias("n"))).scalar()
    return (part.where(price * stats["n"] >= stats["total"])
            .select("p_partkey", "p_name").orderBy(F.col("p_name").desc_nulls_first()))


def supplier_count_by_nation(supplier: DataFrame) -> DataFrame:
    return supplier.groupBy("s_nationkey").agg(F.count(F.lit(1)).alias("n_suppliers"))


def customers_in_least_supplied_nation(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Customers of the single nation with the fewest suppliers (ties to the smaller key)."""
    counts = supplier_count_by_nation(supplier).where(F.col("s_nationkey").isNotNull())
    fewest = counts.orderBy("n_suppliers", "s_nationkey").limit(1).select(
        F.col("s_nationkey").alias("c_nationkey"))
    return customer.join(fewest, "c_nationkey", "left_semi").select("c_custkey", "c_name", "c_nationkey")


def customers_in_most_supplied_nations(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Customers of every nation tied for the most suppliers."""
    counts = supplier_count_by_nation(supplier).where(F.col("s_nationkey").isNotNull())
    most = counts.select(F.max("n_suppliers")).scalar()
    top = counts.where(F.col("n_suppliers") == most).select(F.col("s_nationkey").alias("c_nationkey"))
    return customer.join(top, "c_nationkey", "left_semi").select("c_custkey", "c_name", "c_nationkey")


def customers_who_bought_all_parts(orders: DataFrame, lineitem: DataFrame,
                                   partkeys: Sequence[int]) -> DataFrame:
    """Customers with at least one sales line for every listed part (any list length)."""
    lines = sales_lines(lineitem.select("l_orderkey", "l_partkey"), orders)
    return contains_all(lines, "o_custkey", "l_partkey", partkeys)


def orders_by_total(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Sales lines with customer name and part, by price ascending, unknown prices last."""
    lines = sales_lines(lineitem.select("l_orderkey", "l_partkey", "l_extendedprice"), orders)
    names = customer.select(F.col("c_custkey").alias("o_custkey"), "c_name")
    return (lines.join(names, "o_custkey").select("c_name", "l_partkey", "l_extendedprice")
            .orderBy(F.col("l_extendedprice").asc_nulls_last()))


def customers_sharing_balance(customer: DataFrame, nations: Sequence[int]) -> DataFrame:
    """Customers whose balance equals that of some customer in the listed nations."""
    balances = (customer.where(F.col("c_nationkey").isin(list(nations)))
                .select("c_acctbal").where(F.col("c_acctbal").isNotNull()).distinct())
    return (customer.where(F.col("c_acctbal").isNotNull())
            .join(balances, "c_acctbal", "left_semi")
            .select("c_custkey", "c_name", "c_nationkey", "c_acctbal"))


def order_totals(orders: DataFrame) -> DataFrame:
    """Every order's key and total price (a pure projection; the scan reads two columns)."""
    return orders.select("o_orderkey", "o_totalprice")


def parts_sized_above(part: DataFrame, size: int) -> DataFrame:
    """Parts whose size is strictly above ``size``; the size itself is not returned."""
    return part.where(F.col("p_size") > F.lit(size)).select("p_partkey", "p_name", "p_retailprice")


def customers_in_nation(customer: DataFrame, nationkey: int) -> DataFrame:
    """Customers of one nation; the filter is pushed into the Parquet scan."""
    return customer.where(F.col("c_nationkey") == F.lit(nationkey)).select("c_name", "c_nationkey")


def suppliers_outside_nations(supplier: DataFrame, nations: Sequence[int]) -> DataFrame:
    """Suppliers in none of the listed nations; a supplier without a nation is dropped."""
    return supplier.where(~F.col("s_nationkey").isin(list(nations))).select("s_name")


def supplier_named(supplier: DataFrame, name: str) -> DataFrame:
    """Suppliers whose name equals ``name`` exactly."""
    return supplier.where(F.col("s_name") == F.lit(name)).select("s_name", "s_nationkey")


def parts_outside_brands_priced(part: DataFrame, brands: Sequence[str], min_price: float) -> DataFrame:
    """Parts of none of the listed brands priced at least ``min_price`` (all part columns)."""
    return part.where(~F.col("p_brand").isin(list(brands)) & (F.col("p_retailprice") >= F.lit(float(min_price))))


def orders_of_customer(orders: DataFrame, custkey: int) -> DataFrame:
    """All orders of one customer (all columns); the key filter reaches the scan."""
    return orders.where(F.col("o_custkey") == F.lit(custkey))


def lines_of_suppliers(lineitem: DataFrame, suppkeys: Sequence[int]) -> DataFrame:
    """Sales lines supplied by any listed supplier (all lineitem columns)."""
    return lineitem.where(F.col("l_suppkey").isin(list(suppkeys)))


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables, with the report's standard parameters.

def _t(spark: SparkSession, source_dir: str):
    return read_tables(spark, source_dir, SALES_TABLES)


def run_sales_lines_in_months(spark: SparkSession, source_dir: str, months: Sequence[int] = (3, 5),
                              min_price: float | None = 50000) -> DataFrame:
    t = _t(spark, source_dir)
    return sales_lines_in_months(t["lineitem"], t["orders"], months, min_price)


def run_supplier_nations_per_line(spark: SparkSession, source_dir: str, custkey: int = 6) -> DataFrame:
    t = _t(spark, source_dir)
    return supplier_nations_per_line(t["lineitem"], t["orders"], t["supplier"], custkey)


def run_supplier_nations_for_customer(spark: SparkSession, source_dir: str, custkey: int = 6) -> DataFrame:
    t = _t(spark, source_dir)
    return supplier_nations_for_customer(t["lineitem"], t["orders"], t["supplier"], custkey)


def run_colocated_customer_supplier_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return colocated_customer_supplier_pairs(t["customer"], t["supplier"])


def run_reachable_parts(spark: SparkSession, source_dir: str, nationkey: int = 3) -> DataFrame:
    t = _t(spark, source_dir)
    return reachable_parts(t["lineitem"], t["orders"], t["customer"], nationkey)


def run_sales_via_supplier_nation(spark: SparkSession, source_dir: str, nationkey: int = 3) -> DataFrame:
    t = _t(spark, source_dir)
    return sales_via_supplier_nation(t["lineitem"], t["orders"], t["customer"], t["part"], t["supplier"], nationkey)


def run_audit_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return audit_line_totals(t["lineitem"], t["part"])


def run_idle_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return idle_customers(t["customer"], t["orders"])


def run_idle_customers_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return idle_customers_not_in(t["customer"], t["orders"])


def run_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customer_totals(t["customer"], t["orders"])


def run_name_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return name_totals(t["customer"], t["orders"])


def run_customers_via_supplier_nations(spark: SparkSession, source_dir: str,
                                       nations: Sequence[int] = (3, 8)) -> DataFrame:
    t = _t(spark, source_dir)
    return customers_via_supplier_nations(t["customer"], t["orders"], t["lineitem"], t["supplier"], nations)


def run_customers_with_local_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers_with_local_supplier(t["customer"], t["orders"], t["lineitem"], t["supplier"])


def run_customers_not_via_supplier(spark: SparkSession, source_dir: str, suppkey: int = 3) -> DataFrame:
    t = _t(spark, source_dir)
    return customers_not_via_supplier(t["customer"], t["orders"], t["lineitem"], suppkey)


def run_parts_avoided_by_supplier_clients(spark: SparkSession, source_dir: str,
                                          suppkeys: Sequence[int] = (2, 3)) -> DataFrame:
    t = _t(spark, source_dir)
    return parts_avoided_by_supplier_clients(t["orders"], t["lineitem"], suppkeys)


def run_parts_at_or_above_average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return parts_at_or_above_average_price(_t(spark, source_dir)["part"])


def run_distinct_customer_supplier_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return distinct_customer_supplier_pairs(t["orders"], t["lineitem"])


def run_supplier_count_by_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    return supplier_count_by_nation(_t(spark, source_dir)["supplier"])


def run_customers_in_least_supplied_nation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers_in_least_supplied_nation(t["customer"], t["supplier"])


def run_customers_in_most_supplied_nations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return customers_in_most_supplied_nations(t["customer"], t["supplier"])


def run_customers_who_bought_all_parts(spark: SparkSession, source_dir: str,
                                       partkeys: Sequence[int] = (1, 7)) -> DataFrame:
    t = _t(spark, source_dir)
    return customers_who_bought_all_parts(t["orders"], t["lineitem"], partkeys)


def run_orders_by_total(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return orders_by_total(t["customer"], t["orders"], t["lineitem"])


def run_customers_sharing_balance(spark: SparkSession, source_dir: str,
                                  nations: Sequence[int] = (3, 8)) -> DataFrame:
    return customers_sharing_balance(_t(spark, source_dir)["customer"], nations)


def run_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(_t(spark, source_dir)["orders"])


def run_parts_sized_above(spark: SparkSession, source_dir: str, size: int = 40) -> DataFrame:
    return parts_sized_above(_t(spark, source_dir)["part"], size)


def run_customers_in_nation(spark: SparkSession, source_dir: str, nationkey: int = 3) -> DataFrame:
    return customers_in_nation(_t(spark, source_dir)["customer"], nationkey)


def run_suppliers_outside_nations(spark: SparkSession, source_dir: str,
                                  nations: Sequence[int] = (3, 8)) -> DataFrame:
    return suppliers_outside_nations(_t(spark, source_dir)["supplier"], nations)


def run_parts_outside_brands_priced(spark: SparkSession, source_dir: str,
                                    brands: Sequence[str] = ("Brand#2", "Brand#4"),
                                    min_price: float = 950) -> DataFrame:
    return parts_outside_brands_priced(_t(spark, source_dir)["part"], brands, min_price)


def run_orders_of_customer(spark: SparkSession, source_dir: str, custkey: int = 6) -> DataFrame:
    return orders_of_customer(_t(spark, source_dir)["orders"], custkey)


def run_lines_of_suppliers(spark: SparkSession, source_dir: str, suppkeys: Sequence[int] = (2, 3)) -> DataFrame:
    return lines_of_suppliers(_t(spark, source_dir)["lineitem"], suppkeys)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_LINES = "lines AS (SELECT * FROM lineitem JOIN orders ON o_orderkey = l_orderkey)"

SALES_LINES_IN_MONTHS_SQL = "WITH " + _LINES + """
SELECT l_orderkey, l_linenumber, o_custkey, l_suppkey, l_partkey, l_quantity, l_extendedprice, o_orderdate
FROM lines WHERE month(o_orderdate) IN (3, 5) AND l_extendedprice >= 50000
"""

SUPPLIER_NATIONS_PER_LINE_SQL = "WITH " + _LINES + """
SELECT s.s_nationkey FROM lines JOIN supplier s ON s.s_suppkey = lines.l_suppkey WHERE o_custkey = 6
"""

SUPPLIER_NATIONS_FOR_CUSTOMER_SQL = "WITH " + _LINES + """
SELECT s_nationkey FROM supplier WHERE s_suppkey IN (SELECT l_suppkey FROM lines WHERE o_custkey = 6)
"""

COLOCATED_CUSTOMER_SUPPLIER_PAIRS_SQL = """
SELECT c_custkey, c_name AS customer_name, s_suppkey, s_name AS supplier_name, c_nationkey AS nationkey
FROM customer JOIN supplier ON c_nationkey = s_nationkey
"""

REACHABLE_PARTS_SQL = "WITH " + _LINES + """
SELECT DISTINCT l_partkey FROM lines
WHERE l_partkey IS NOT NULL AND l_suppkey IN (
  SELECT l_suppkey FROM lines WHERE o_custkey IN (SELECT c_custkey FROM customer WHERE c_nationkey = 3))
"""

SALES_VIA_SUPPLIER_NATION_SQL = "WITH " + _LINES + """
SELECT c.c_name AS customer_name, p.p_name AS part_name, s.s_name AS supplier_name
FROM lines JOIN supplier s ON s.s_suppkey = lines.l_suppkey JOIN customer c ON c.c_custkey = lines.o_custkey
JOIN part p ON p.p_partkey = lines.l_partkey WHERE s.s_nationkey = 3
"""

AUDIT_LINE_TOTALS_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, p_retailprice, l_extendedprice,
       CAST(checked AS DOUBLE) AS checked_total, checked = stored AS totals_match
FROM (SELECT *, round(CAST(CAST(l_quantity AS DECIMAL(12,4)) * CAST(p_retailprice AS DECIMAL(14,4)) AS DECIMAL(27,8))
                      * CAST(1 - CAST(l_discount AS DECIMAL(9,6)) AS DECIMAL(10,6)), 2) AS checked,
             round(CAST(l_extendedprice AS DECIMAL(18,4)), 2) AS stored
      FROM lineitem JOIN part ON p_partkey = l_partkey)
WHERE checked IS NOT NULL AND stored IS NOT NULL AND checked <> stored
"""

IDLE_CUSTOMERS_SQL = """
SELECT c_custkey, c_name FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)
"""

IDLE_CUSTOMERS_NOT_IN_SQL = "SELECT c_custkey, c_name FROM customer WHERE c_custkey NOT IN (SELECT o_custkey FROM orders)"

CUSTOMER_TOTALS_SQL = """
SELECT c_custkey, c_name, coalesce(CAST((SELECT sum(CAST(o_totalprice AS DECIMAL(28,10))) FROM orders
                                         WHERE o_custkey = c_custkey) AS DOUBLE), 0.0) AS total
FROM customer
"""

NAME_TOTALS_SQL = """
SELECT c_name, coalesce(CAST(sum(CAST(o_totalprice AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS total
FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY c_name
"""

CUSTOMERS_VIA_SUPPLIER_NATIONS_SQL = "WITH " + _LINES + """
SELECT c_custkey, c_name, c_nationkey FROM customer WHERE c_custkey IN (
  SELECT o_custkey FROM lines WHERE l_suppkey IN (SELECT s_suppkey FROM supplier WHERE s_nationkey IN (3, 8)))
"""

CUSTOMERS_WITH_LOCAL_SUPPLIER_SQL = "WITH " + _LINES + """
SELECT DISTINCT c.c_name AS customer_name, s.s_name AS supplier_name
FROM customer c JOIN supplier s ON c.c_nationkey = s.s_nationkey
WHERE EXISTS (SELECT 1 FROM lines WHERE o_custkey = c.c_custkey AND l_suppkey = s.s_suppkey)
"""

CUSTOMERS_NOT_VIA_SUPPLIER_SQL = "WITH " + _LINES + """
SELECT c_custkey, c_name FROM customer WHERE c_custkey NOT IN (SELECT o_custkey FROM lines WHERE l_suppkey = 3)
"""

PARTS_AVOIDED_BY_SUPPLIER_CLIENTS_SQL = "WITH " + _LINES + """
SELECT l_partkey FROM lines WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (
  SELECT l_partkey FROM lines WHERE o_custkey IN (SELECT o_custkey FROM lines WHERE l_suppkey IN (2, 3)))
"""

PARTS_AT_OR_ABOVE_AVERAGE_PRICE_SQL = """
SELECT p_partkey, p_name FROM part
WHERE CAST(p_retailprice AS DECIMAL(23,10)) * (SELECT count(p_retailprice) FROM part)
      >= (SELECT sum(CAST(p_retailprice AS DECIMAL(23,10))) FROM part)
"""

DISTINCT_CUSTOMER_SUPPLIER_PAIRS_SQL = "WITH " + _LINES + " SELECT DISTINCT o_custkey, l_suppkey FROM lines"

SUPPLIER_COUNT_BY_NATION_SQL = "SELECT s_nationkey, count(*) AS n_suppliers FROM supplier GROUP BY s_nationkey"

CUSTOMERS_IN_LEAST_SUPPLIED_NATION_SQL = """
SELECT c_custkey, c_name, c_nationkey FROM customer WHERE c_nationkey = (
  SELECT s_nationkey FROM supplier WHERE s_nationkey IS NOT NULL
  GROUP BY s_nationkey ORDER BY count(*), s_nationkey LIMIT 1)
"""

CUSTOMERS_IN_MOST_SUPPLIED_NATIONS_SQL = """
WITH counts AS (SELECT s_nationkey, count(*) AS n FROM supplier WHERE s_nationkey IS NOT NULL GROUP BY 1)
SELECT c_custkey, c_name, c_nationkey FROM customer
WHERE c_nationkey IN (SELECT s_nationkey FROM counts WHERE n = (SELECT max(n) FROM counts))
"""

CUSTOMERS_WHO_BOUGHT_ALL_PARTS_SQL = "WITH " + _LINES + """
SELECT DISTINCT o_custkey FROM lines
WHERE o_custkey IN (SELECT o_custkey FROM lines WHERE l_partkey = 1)
  AND o_custkey IN (SELECT o_custkey FROM lines WHERE l_partkey = 7)
"""

ORDERS_BY_TOTAL_SQL = "WITH " + _LINES + """
SELECT c.c_name, l_partkey, l_extendedprice FROM lines JOIN customer c ON c.c_custkey = lines.o_custkey
"""

CUSTOMERS_SHARING_BALANCE_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_acctbal FROM customer
WHERE c_acctbal IN (SELECT c_acctbal FROM customer WHERE c_nationkey IN (3, 8))
"""

ORDER_TOTALS_SQL = "SELECT o_orderkey, o_totalprice FROM orders"

PARTS_SIZED_ABOVE_SQL = "SELECT p_partkey, p_name, p_retailprice FROM part WHERE p_size > 40"

CUSTOMERS_IN_NATION_SQL = "SELECT c_name, c_nationkey FROM customer WHERE c_nationkey = 3"

SUPPLIERS_OUTSIDE_NATIONS_SQL = "SELECT s_name FROM supplier WHERE s_nationkey <> 3 AND s_nationkey <> 8"

PARTS_OUTSIDE_BRANDS_PRICED_SQL = """
SELECT * FROM part WHERE p_brand <> 'Brand#2' AND p_brand <> 'Brand#4' AND p_retailprice >= 950
"""

ORDERS_OF_CUSTOMER_SQL = "SELECT * FROM orders WHERE o_custkey = 6"

LINES_OF_SUPPLIERS_SQL = "SELECT * FROM lineitem WHERE l_suppkey IN (2, 3)"


def run_supplier_named(spark: SparkSession, source_dir: str, name: str = "Supplier#000000007") -> DataFrame:
    return supplier_named(read_table(spark, source_dir, "supplier"), name)


SUPPLIER_NAMED_SQL = "SELECT s_name, s_nationkey FROM supplier WHERE s_name = 'Supplier#000000007'"
