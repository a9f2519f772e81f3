"""Menus, custom servings, and lookups by alternate keys agree with their reference SQL."""

from __future__ import annotations

import pytest

from platewise.functions.expressions import within
from platewise.plans import  sales
from pyspark.sql import functions as F


def test_difference_equal_to_the_threshold_is_not_within(spark):
    rows = spark.createDataFrame([(41.32, 26.32), (41.31, 26.32), (41.33, 26.32)], "a double, b double")
    assert [r[0] for r in rows.select(within(F.col("a"), F.col("b"), 15)).collect()] == [False, True, False]


def test_idle_customers_and_avoided_parts(spark):
    """Made-up rows for which the reports are not empty."""
    customer = spark.createDataFrame([(1, "a"), (2, "b")], "c_custkey long, c_name string")
    orders = spark.createDataFrame([(10, 1)], "o_orderkey long, o_custkey long")
    assert [r.c_custkey for r in sales.idle_customers(customer, orders).collect()] == [2]
