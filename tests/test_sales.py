"""Sales analysis queries against reference SQL, plus SQL NOT IN and ordering rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewise.operators.relational import contains_all, not_in
from platewise.plans import sales
from tests.compare import assert_columns, assert_same

CUSTOMER_COLS = "c_custkey bigint, c_name string, c_nationkey int"
CASES = [
    (sales.run_sales_lines_in_months, sales.SALES_LINES_IN_MONTHS_SQL,
     "l_orderkey bigint, l_linenumber int, o_custkey bigint, l_suppkey bigint, l_partkey bigint, "
     "l_quantity double, l_extendedprice double, o_orderdate timestamp_ntz"),
    (sales.run_supplier_nations_per_line, sales.SUPPLIER_NATIONS_PER_LINE_SQL, "s_nationkey int"),
    (sales.run_supplier_nations_for_customer, sales.SUPPLIER_NATIONS_FOR_CUSTOMER_SQL, "s_nationkey int"),
    (sales.run_colocated_customer_supplier_pairs, sales.COLOCATED_CUSTOMER_SUPPLIER_PAIRS_SQL,
     "c_custkey bigint, customer_name string, s_suppkey bigint, supplier_name string, nationkey int"),
    (sales.run_reachable_parts, sales.REACHABLE_PARTS_SQL, "l_partkey bigint"),
    (sales.run_sales_via_supplier_nation, sales.SALES_VIA_SUPPLIER_NATION_SQL,
     "customer_name string, part_name string, supplier_name string"),
    (sales.run_audit_line_totals, sales.AUDIT_LINE_TOTALS_SQL,
     "l_orderkey bigint, l_linenumber int, l_quantity double, p_retailprice double, l_extendedprice double, "
     "checked_total double, totals_match boolean"),
    (sales.run_idle_customers, sales.IDLE_CUSTOMERS_SQL, "c_custkey bigint, c_name string"),
    (sales.run_idle_customers_not_in, sales.IDLE_CUSTOMERS_NOT_IN_SQL, "c_custkey bigint, c_name string"),
    (sales.run_customer_totals, sales.CUSTOMER_TOTALS_SQL, "c_custkey bigint, c_name string, total double"),
    (sales.run_name_totals, sales.NAME_TOTALS_SQL, "c_name string, total double"),
    (sales.run_customers_via_supplier_nations, sales.CUSTOMERS_VIA_SUPPLIER_NATIONS_SQL, CUSTOMER_COLS),
    (sales.run_customers_with_local_supplier, sales.CUSTOMERS_WITH_LOCAL_SUPPLIER_SQL,
     "customer_name string, supplier_name string"),
    (sales.run_customers_not_via_supplier, sales.CUSTOMERS_NOT_VIA_SUPPLIER_SQL, "c_custkey bigint, c_name string"),
    (sales.run_parts_avoided_by_supplier_clients, sales.PARTS_AVOIDED_BY_SUPPLIER_CLIENTS_SQL, "l_partkey bigint"),
    (sales.run_parts_at_or_above_average_price, sales.PARTS_AT_OR_ABOVE_AVERAGE_PRICE_SQL,
     "p_partkey bigint, p_name string"),
    (sales.run_distinct_customer_supplier_pairs, sales.DISTINCT_CUSTOMER_SUPPLIER_PAIRS_SQL,
     "o_custkey bigint, l_suppkey bigint"),
    (sales.run_supplier_count_by_nation, sales.SUPPLIER_COUNT_BY_NATION_SQL, "s_nationkey int, n_suppliers bigint"),
    (sales.run_customers_in_least_supplied_nation, sales.CUSTOMERS_IN_LEAST_SUPPLIED_NATION_SQL, CUSTOMER_COLS),
    (sales.run_customers_in_most_supplied_nations, sales.CUSTOMERS_IN_MOST_SUPPLIED_NATIONS_SQL, CUSTOMER_COLS),
    (sales.run_customers_who_bought_all_parts, sales.CUSTOMERS_WHO_BOUGHT_ALL_PARTS_SQL, "o_custkey bigint"),
    (sales.run_orders_by_total, sales.ORDERS_BY_TOTAL_SQL, "c_name string, l_partkey bigint, l_extendedprice double"),
    (sales.run_customers_sharing_balance, sales.CUSTOMERS_SHARING_BALANCE_SQL,
     "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double"),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, columns):
    source = request.getfixturevalue(which)
    df = job(spark, source)
    assert_columns(df, columns)
    assert_same(df, source, sql)


def test_not_in_null_rules(spark):
    # Made-up keys: a probe set with a NULL, and value sets with and without NULL.
    probe = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "v long")
    plain = spark.createDataFrame([(1,)], "v long")
    empty = spark.createDataFrame([], "v long")
    assert not_in(probe, "k", with_null, "v").count() == 0
    assert sorted(r.k for r in not_in(probe, "k", plain, "v").collect()) == [2]
    assert not_in(probe, "k", empty, "v").count() == 3


def test_contains_all_any_length(spark):
    # Made-up purchases: customer 1 bought parts 1, 7, 9; customer 2 only part 1; NULL customer all.
    rows = [(1, 1), (1, 7), (1, 9), (2, 1), (None, 1), (None, 7)]
    df = spark.createDataFrame(rows, "o_custkey long, l_partkey long")
    assert [r.o_custkey for r in contains_all(df, "o_custkey", "l_partkey", [1, 7]).collect()] == [1]
    assert sorted(r.o_custkey for r in contains_all(df, "o_custkey", "l_partkey", [1]).collect()) == [1, 2]
    assert [r.o_custkey for r in contains_all(df, "o_custkey", "l_partkey", [1, 7, 9]).collect()] == [1]


def test_orderings(spark, odd_dir):
    totals = [r.l_extendedprice for r in sales.run_orders_by_total(spark, odd_dir).collect()]
    known = [t for t in totals if t is not None]
    assert known == sorted(known) and totals[: len(known)] == known
    parts = [r.l_partkey for r in sales.run_reachable_parts(spark, odd_dir).collect()]
    assert parts == sorted(parts, reverse=True)
    names = [r.c_name for r in sales.run_customer_totals(spark, odd_dir).collect()]
    non_null = [n for n in names if n is not None]
    assert non_null == sorted(non_null, reverse=True) and names[len(names) - len(non_null):] == non_null


def test_average_price_boundary_is_kept(spark):
    # Made-up prices whose mean (20.1) equals one of them exactly.
    part = spark.createDataFrame([(1, "a", 10.1), (2, "b", 20.1), (3, "c", 30.1)],
                                 "p_partkey long, p_name string, p_retailprice double")
    got = sorted(r.p_partkey for r in sales.parts_at_or_above_average_price(part).collect())
    assert got == [2, 3]


def test_colocated_pairs_plan_is_salted_equi_join(spark, small_dir):
    plan = sales.run_colocated_customer_supplier_pairs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert F is not None


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_alternative_forms_agree(spark, request, which):
    source = request.getfixturevalue(which)
    orders = spark.read.parquet(f"{source}/orders.parquet")
    idle = sorted(sales.run_idle_customers(spark, source).collect())
    idle_not_in = sorted(sales.run_idle_customers_not_in(spark, source).collect())
    if orders.where(F.col("o_custkey").isNull()).count():
        assert idle_not_in == []
    else:
        assert idle_not_in == idle
    per_line = {r.s_nationkey for r in sales.run_supplier_nations_per_line(spark, source).collect()}
    per_supplier = {r.s_nationkey for r in sales.run_supplier_nations_for_customer(spark, source).collect()}
    assert per_line == per_supplier
    assert sales.run_supplier_nations_per_line(spark, source).count() >= len(per_supplier)


def test_pairs_of_one_nation_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sales, "PAIRS_PER_BLOCK", 1000)
    customer = spark.range(300).selectExpr("id c_custkey", "'c' c_name", "if(id = 0, null, 1) c_nationkey")
    supplier = spark.range(300).selectExpr("id s_suppkey", "'s' s_name", "1 s_nationkey")
    pairs = sales.colocated_customer_supplier_pairs(customer, supplier)
    made = pairs.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.countDistinct("c_custkey", "s_suppkey").alias("d")).collect()
    assert sum(r.n for r in made) == sum(r.d for r in made) == 299 * 300
    assert max(r.n for r in made) < 299 * 300 / 3
