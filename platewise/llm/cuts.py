"""Weighted cut points of many groups at once, found through histograms instead of sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION_BITS = 60
DIGIT_BITS = 12
MOST_BROADCAST = 100_000


def cut_points(rows: DataFrame, budgets: DataFrame, like_slack: float = 1.0) -> DataFrame:
    """For each group the position below which its rows weigh about its budget.

    ``rows``: ``group``, ``position`` (0 to 2^60 - 1), ``weight``. ``budgets``: ``group``,
    ``budget`` and ``slack``; null is a group. Returns ``group`` and ``cut``.

    Each step sums weights by the next 12 bits of the position, finds the bin in which the
    budget runs out, and looks only into that bin afterwards. A bin that weighs no more than
    the slack stays whole; rows that differ in the last 12 bits alone stay together up to
    ``like_slack`` times the slack. The last bin counts in if that comes nearer to the budget. A
    larger budget always takes all that a smaller one takes. Up to MOST_BROADCAST groups are
    broadcast, so that a group with very many rows is not gathered for the joins.
    """
    small = F.broadcast if budgets.count() <= MOST_BROADCAST else lambda df: df
    state = budgets.select("group", F.col("budget").alias("left"), "slack", F.lit(0).cast("long").alias("prefix"),
                           F.lit(None).cast("long").alias("cut"))
    kept = ["slack", "prefix", "cut", "left"]
    for shift in range(POSITION_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        digit = F.shiftright("position", shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        inside = (rows.alias("r").join(small(state).alias("s"), F.expr("r.group <=> s.group"))
                  .where(F.shiftright("position", shift + DIGIT_BITS) == F.col("prefix")))
        bins = inside.groupBy("s.group", digit.alias("digit"), *kept).agg(F.sum("weight").alias("weight"))
        upto = F.sum("weight").over(Window.partitionBy("group").orderBy("digit"))
        last = F.max("digit").over(Window.partitionBy("group"))
        # the bin in which the budget runs out; the last one if it doesn't
        ends = (bins.withColumn("upto", upto).withColumn("last", last)
                .where((F.col("upto") > F.col("left")) | (F.col("digit") == F.col("last")))
                .groupBy("group", *kept).agg(F.min_by(F.struct("digit", "weight", "upto"), "digit").alias("bin")))
        rest = F.col("left") - (F.col("bin.upto") - F.col("bin.weight"))
        prefix = F.shiftleft("prefix", DIGIT_BITS) + F.col("bin.digit")
        edge = F.shiftleft(prefix + (2 * rest >= F.col("bin.weight")).cast("long"), shift)
        allowed = F.col("slack") * (like_slack if shift == DIGIT_BITS else 1.0)
        done = F.lit(True) if not shift else F.col("bin.weight") <= allowed
        state = ends.select("group", rest.alias("left"), "slack", prefix.alias("prefix"),
                            F.coalesce("cut", F.when(done, edge)).alias("cut"))
    return state.select("group", "cut")


def hashed_position(*columns) -> Column:
    """A position that depends only on the values of ``columns``, spread evenly."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - POSITION_BITS)
