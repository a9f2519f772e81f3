"""Scalar expressions that must not depend on session settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewise.functions.expressions import floor_div, full_name, micros_between


def test_time_difference_ignores_session_time_zone(spark):
    # Made-up wall-clock times; 02:30 on 2025-03-09 does not exist in US Pacific time.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS a, timestamp_ntz'2025-03-12 12:00:00' AS b "
                       "UNION ALL SELECT timestamp_ntz'2025-11-02 00:30:00', timestamp_ntz'2025-11-02 03:00:00.000250'")
        got = [r.us for r in df.select(micros_between("a", "b").alias("us")).collect()]
        back = [r.us for r in df.select(micros_between("b", "a").alias("us")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(3 * 86400 + 9 * 3600 + 30 * 60) * 10 ** 6, 9000 * 10 ** 6 + 250]
    assert back == [-x for x in got]


def test_floor_division_rounds_down(spark):
    df = spark.createDataFrame([(-1,), (-1_000_000,), (-1_000_001,), (0,), (1_999_999,)], "us long")
    got = [r.s for r in df.select(floor_div(F.col("us"), 1_000_000).alias("s")).collect()]
    assert got == [-1, -1, -2, 0, 1]


def test_full_name_is_null_when_a_part_is_null(spark):
    # Made-up names.
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), ("Ann", None)], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["Ann Lee", None, None]
