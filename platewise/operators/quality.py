"""Data-quality checks: each rule of a table's declaration becomes a distributed job that
returns the violating rows (or keys), never a per-row test on the Spark driver.

NULL handling follows SQL constraint semantics: CHECK and FOREIGN KEY rules let an unknown
value pass, NOT NULL and PRIMARY KEY rules do not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.relational import dealt, partitions_for


def missing_values(df: DataFrame, table_name: str, key_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per (table_name, key, column_name) where some row of the key misses the column.

    One scan: the names of a row's NULL columns are gathered into an array, exploded and
    de-duplicated, so repeated rows report once.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.lit(table_name).alias("table_name"), F.col(key_col).alias(key_col),
                      F.explode(F.array_compact(names)).alias("column_name"))
            .distinct())


def repeated_keys(df: DataFrame, keys: Sequence[str], value_col: str,
                  rows_name: str = "n_rows", values_name: str = "n_values") -> DataFrame:
    """Keys with more than one row, with the number of distinct values (NULL counted as one)."""
    distinct_values = (F.countDistinct(value_col)
                       + F.max(F.col(value_col).isNull().cast("int")))
    return (dealt(df, partitions_for(df), *keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(rows_name), distinct_values.cast("bigint").alias(values_name))
            .where(F.col(rows_name) > 1))


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat or hold a NULL part, with their row count."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | any_null)


def unique_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Repeated alternate-key values; rows with a NULL part never conflict."""
    return (df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child values with no parent row, with the number of child rows holding each.

    Values of both tables are counted together in one aggregation. Each task first counts its own,
    so a value held by a large share of the child table (a popular meal) is shuffled as a few rows,
    and no task sorts or joins child rows.
    """
    kind = child.schema[child_col].dataType
    held = (child.select(F.col(child_col).alias("value"), F.lit(1).alias("held"))
            .union(parent.select(parent_col, F.lit(0))).where(F.col("value").isNotNull()))
    return (held.groupBy("value").agg(F.sum("held").alias("n_rows"), F.min("held").alias("least")).where("least = 1")
            .select(F.col("value").cast(kind).alias("value"), "n_rows"))


def composite_orphans(child: DataFrame, column_map: Mapping[str, str], parent: DataFrame) -> DataFrame:
    """Child rows whose multi-column reference (child column -> parent column) has no parent.

    A row with any NULL part passes, as SQL's default MATCH SIMPLE rule has it.
    """
    filled = child.dropna(subset=list(column_map))
    parents = parent.select(*[F.col(p).alias(c) for c, p in column_map.items()]).distinct()
    return filled.join(parents, list(column_map), "left_anti")


def domain_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false; an unknown result passes, as a CHECK would."""
    return df.where(~predicate)


def overlong(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows whose string is longer than ``limit`` characters; trailing spaces do not count."""
    return df.where(F.length(F.rtrim(F.col(column))) > limit)
