"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import stored
from platewise.operators.relational import SALTS, join_on_hot_key


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """For every node on an edge, the smallest node reachable from it: ``node``, ``root``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Paths shrink to stars in a logarithmic
    number of rounds. Minima are aggregated before they are joined back, and the edges of a node
    that has very many are spread over tasks for that join.
    """
    now = (edges.where(F.col(left) != F.col(right))
           .select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")).distinct())
    now, before = stored(now, "components"), None
    while (seen := _fingerprint(now)) != before:
        before = seen
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select("lo", "hi"))
        larger = (_with_least(both, "u", "v", 2 * seen[0]).where("v > u")
                  .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())
        smaller = (_with_least(larger, "hi", "lo", seen[0])
                   .select(F.explode(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                                             F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                   .select("e.*").where("hi <> lo").distinct())
        now = stored(smaller, "components")
    return (now.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .union(now.select("lo", "lo").distinct()))


def _with_least(edges: DataFrame, node: str, neighbour: str, total: int) -> DataFrame:
    """``edges`` with ``m``, the node's smallest neighbour. ``total`` is about the number of edges."""
    least = edges.groupBy(node).agg(F.min(neighbour).alias("m"), F.count(F.lit(1)).alias("n"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hubs = least.where(F.col("n") * 1000 >= max(total, 1000 * parts)).select(
        node, F.ceil(F.col("n") * parts / F.lit(max(total, 1))).cast("int").alias(SALTS))
    return join_on_hot_key(edges, least.drop("n"), [node], hot=hubs)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)
