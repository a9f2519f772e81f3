"""Relational building blocks that Spark has no single operator for.

Each is a composition of DataFrame operations, so Catalyst still prunes columns, pushes
filters and picks join strategies (AQE may turn any shuffle join into a broadcast at run
time once it has measured the smaller side).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT, SALTS = "_salt", "_salts"
ROWS_PER_PARTITION = 1_000_000


def partitions_for(table: DataFrame, made_of_each: float = 1) -> int | None:
    """How many partitions keep the memory of one task the same however many rows ``table`` has.

    ``made_of_each`` is how many rows a later step makes of each row, on average. None if the
    session's shuffle partitions are enough. Counting a stored table only reads the footers of
    its files.
    """
    needed = math.ceil(table.count() * made_of_each / ROWS_PER_PARTITION)
    return needed if needed > _shuffle_partitions(table) else None


def dealt(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``df`` in that many partitions by ``keys``; unchanged if ``partitions`` is None."""
    return df.repartition(partitions, *keys) if partitions else df


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts first under ``order`` (give descending orders).

    A row-number window partitioned by the key: one shuffle on the key, a sort inside each
    partition, and Spark's partial group limit drops surplus rows of a key before the
    shuffle when they meet in the same input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rn", rank).where(F.col("_rn") == 1).drop("_rn")


def not_in(probe: DataFrame, probe_col: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows of ``probe`` whose ``probe_col`` is NOT IN ``values.value_col``, with SQL rules.

    If the value set holds a NULL nothing qualifies; if it is empty every probe row
    qualifies, NULL probes included; otherwise NULL probes are dropped. The set difference
    is an anti-join on the distinct non-null values (shuffled or broadcast as AQE decides);
    the guard is one scalar subquery (has a NULL, is non-empty), so the full value set is
    never broadcast.
    """
    column = F.col(value_col)
    keys = values.select(column.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    guard = values.select(F.struct(F.max(column.isNull()).alias("has_null"),
                                   (F.count(F.lit(1)) > 0).alias("non_empty"))).scalar()
    kept = probe.join(keys, probe[probe_col] == keys["_v"], "left_anti")
    return kept.where(~F.coalesce(guard["has_null"], F.lit(False))
                      & (F.col(probe_col).isNotNull() | ~guard["non_empty"]))


def contains_all(df: DataFrame, group_col: str, item_col: str, items: Sequence) -> DataFrame:
    """Groups (non-null ``group_col``) that hold every value of ``items`` at least once.

    Relational division for a list of any length: filter to the listed items, then count
    the distinct items per group. Partial aggregation runs before the shuffle.
    """
    wanted = sorted(set(items))
    if not wanted:
        return df.select(group_col).where(F.col(group_col).isNotNull()).distinct()
    return (df.where(F.col(item_col).isin(wanted) & F.col(group_col).isNotNull())
            .groupBy(group_col)
            .agg(F.countDistinct(item_col).alias("_n"))
            .where(F.col("_n") == len(wanted))
            .select(group_col))


def hot_keys(df: DataFrame, on: Sequence[str], max_keys: int = 1000) -> DataFrame:
    """Key values that hold at least ``1 / max_keys`` of the rows of ``df``, with their ``_salts``.

    By counting, at most ``max_keys`` values can pass, so the result has a proven size bound
    and may be broadcast. Counting per key uses partial aggregation, so a hot key costs one
    row per task before the shuffle. ``_salts`` is the number of shuffle partitions that the
    key's share of the rows would fill.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    share = F.ceil(F.col("_n") * F.lit(_shuffle_partitions(df)) / total).cast("int")
    return counts.where(F.col("_n") * F.lit(max_keys) >= total).select(*on, share.alias(SALTS))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_on_hot_key(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                    max_hot_keys: int = 1000, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join where a single key of ``big`` may hold a large share of its rows.

    Hot keys (see :func:`hot_keys`) are found first. Rows of ``big`` with a hot key are
    spread over as many sub-keys as the key's share of the rows would fill partitions, by a
    deterministic hash of the row, and only the ``small`` rows of hot keys are replicated once
    per sub-key; every other row joins as usual. All hot keys together have at most
    ``max_hot_keys`` sub-keys more than there are shuffle partitions. Rows whose key holds a
    NULL match nothing and are spread over all partitions. Each ``big`` row meets exactly one
    replica, so inner, left outer, semi and anti joins keep their meaning.

    When ``big`` is derived from a base table through shuffles, pass ``hot`` (the result of
    :func:`hot_keys` for that base table), so finding hot keys costs one scan of the key column
    instead of re-running ``big``'s plan.
    """
    if how not in {"inner", "left", "left_outer", "left_semi", "left_anti"}:
        raise ValueError(f"salted join does not support how={how!r}")
    keys = list(on)
    hot = F.broadcast(hot if hot is not None else hot_keys(big, keys, max_hot_keys))
    row, unknown = F.xxhash64(*big.columns), reduce(Column.__or__, [F.col(key).isNull() for key in keys])
    sub_key = (F.when(unknown, F.pmod(row, F.lit(_shuffle_partitions(big))))
               .when(F.col(SALTS).isNotNull(), F.pmod(row, F.col(SALTS))).otherwise(0).cast("int"))
    big_salted = big.join(hot, keys, "left").withColumn(SALT, sub_key).drop(SALTS)
    copies = F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)
    small_salted = small.join(hot, keys, "left").withColumn(SALT, F.explode(copies)).drop(SALTS)
    return big_salted.join(small_salted, keys + [SALT], how).drop(SALT)


def top_k_with_ties(df: DataFrame, partition_cols: Sequence[str], order: Column, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows ordered strictly before them) is at most ``k``.

    Spark plans a partial window group limit before the shuffle, so each input partition
    sends at most ``k`` rows (plus ties) per group and no task ever holds a whole group.
    """
    ranked = df.withColumn(rank_col, F.rank().over(Window.partitionBy(*partition_cols).orderBy(order)))
    return ranked.where(F.col(rank_col) <= k)


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of one column."""
    out = df.select(F.col(column).alias(alias or column))
    return out.where(F.col(alias or column).isNotNull()).distinct()
