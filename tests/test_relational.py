"""Joins on keys that hold a large share of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewise.operators import relational
from platewise.operators.relational import join_on_hot_key
from platewise.plans import audits, choices


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_and_null_keys_join_as_usual(spark, how):
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id"))
    big = spark.range(3000).withColumn("k", key.cast("long"))
    small = spark.range(0, 2000, 1).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    assert sorted(map(str, join_on_hot_key(big, small, ["k"], how).collect())) == sorted(
        map(str, big.join(small, "k", how).select(*join_on_hot_key(big, small, ["k"], how).columns).collect()))


def test_hot_and_null_keys_are_spread(spark):
    """Half of the rows share one key, the others have none; no partition gets most of either."""
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        big = spark.range(8000).withColumn("k", F.when(F.col("id") % 2 == 0, 1).cast("long"))
        joined = join_on_hot_key(big, spark.createDataFrame([(1, "a")], "k long, v string"), ["k"], "left")
        counts = joined.groupBy(F.spark_partition_id(), "k").count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in counts) < 2500


def test_long_tables_get_more_partitions(spark, monkeypatch):
    """One task holds no more rows of a long table than of a short one."""
    monkeypatch.setattr(relational, "ROWS_PER_PARTITION", 100)
    feed = spark.range(5000).selectExpr("id athlete_pid", "id % 500 did", "id mid", "timestamp_ntz'2025-01-01 10:00:00' made_at")
    deliveries = spark.range(500).selectExpr("id did", "timestamp_ntz'2025-01-01 09:00:00' event_time")
    for rows in (choices.late_selections(feed, deliveries), choices.current_selections(feed, relational.partitions_for(feed)),
                 audits.repeated_selection_keys(feed.union(feed))):
        held = rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in held) == 5000 and max(r["count"] for r in held) < 500
    assert relational.partitions_for(feed.limit(10)) is None
