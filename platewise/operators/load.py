"""Write-path operators: conform a batch to a table by column name, fill omitted columns with
their defaults, append after validating the whole batch, and assign surrogate keys.

Parquet tables have no constraints or transactions, so validation is an explicit Spark job
over the materialised batch, and a table is only written once the batch has passed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.sources.workspace import read_parquet_or_none


class ValidationError(ValueError):
    """A batch broke at least one rule; nothing was written."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        detail = ", ".join(f"{rule}: {n}" for rule, n in self.counts.items() if n)
        super().__init__(f"batch rejected, violations per rule: {detail}")


def conform(batch: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """The batch with the target's columns in the target's order and types, matched by name.

    A column the batch omits takes its declared default; one without a default, or a batch
    column the target does not have, is an error. A column that is present keeps its
    values, NULLs included: only omitted columns are filled.
    """
    defaults = dict(defaults or {})
    present = set(batch.columns)
    wanted = [f.name for f in schema.fields]
    extra = sorted(present - set(wanted))
    missing = [c for c in wanted if c not in present and c not in defaults]
    if extra or missing:
        raise ValueError(f"batch does not match the table: extra columns {extra}, missing columns {missing}")
    columns = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in present else F.lit(defaults[field.name])
        columns.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*columns)


def append_by_name(spark: SparkSession, target_path: str, batch: DataFrame,
                   schema: StructType | None = None) -> DataFrame:
    """Append a batch to a Parquet table, matching columns by name; returns the table read back.

    The target's schema is taken from the stored table (or ``schema`` for a new one); a
    batch with a missing or extra column is rejected before anything is written.
    """
    existing = read_parquet_or_none(spark, target_path, schema)
    table_schema = schema or (existing.schema if existing is not None else None)
    if table_schema is None:
        raise ValueError(f"no table at {target_path} and no schema given")
    conform(batch, table_schema).write.mode("append").parquet(target_path)
    return spark.read.schema(table_schema).parquet(target_path)


def create_empty_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


Rule = Callable[[DataFrame, DataFrame], DataFrame]


def violation_counts(batch: DataFrame, target: DataFrame, rules: Mapping[str, Rule]) -> dict[str, int]:
    """Number of violating rows per rule, computed in one Spark job (one small row per rule)."""
    parts = [rule(batch, target).select(F.lit(name).alias("rule")) for name, rule in rules.items()]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    found = {r["rule"]: r["n"] for r in counted.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: int(found.get(name, 0)) for name in rules}


def validated_append(spark: SparkSession, target_path: str, batch: DataFrame,
                     rules: Mapping[str, Rule], schema: StructType | None = None) -> DataFrame:
    """Append ``batch`` only if it breaks none of ``rules``; otherwise raise and write nothing.

    The batch is conformed and checkpointed to the shared checkpoint folder first, so the
    rules and the write see exactly the same rows even if the source changes or an
    executor is lost. Each rule receives the batch and the current target, so key rules can
    span both. Only per-rule counts reach the Spark driver.
    """
    target = read_parquet_or_none(spark, target_path, schema)
    table_schema = schema or target.schema
    if target is None:
        target = spark.createDataFrame([], table_schema)
    frozen = conform(batch, table_schema).checkpoint(eager=True)
    counts = violation_counts(frozen, target, rules)
    if any(counts.values()):
        raise ValidationError(counts)
    frozen.write.mode("append").parquet(target_path)
    return spark.read.schema(table_schema).parquet(target_path)


def assign_surrogate_keys(new_rows: DataFrame, existing: DataFrame, id_col: str,
                          order_by: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Give new rows unique ids ``max(existing id) + 1, + 2, ...`` in ``order_by`` order.

    No single task numbers all rows: the batch is range-partitioned and sorted on the order
    columns and checkpointed so its partitions are fixed; every row gets its position inside
    its partition; per-partition row counts (one small row per partition) give each
    partition's offset. Ids continue after the current maximum, so they never collide with
    ids that were supplied explicitly.
    """
    spark = new_rows.sparkSession
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    start = existing.select(F.max(id_col)).first()[0] or 0
    ordered = (new_rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    partition = F.shiftright(F.col("_pos"), 33)
    index = F.col("_pos").bitwiseAND((1 << 33) - 1)
    counts = dict(ordered.groupBy(partition.alias("_p")).count().collect())
    parts = sorted(counts)
    offsets = dict(zip(parts, accumulate([0] + [counts[p] for p in parts[:-1]])))
    if offsets:
        offset_map = F.create_map(*[F.lit(x) for p in parts for x in (int(p), int(offsets[p]))])
        offset = F.element_at(offset_map, partition)
    else:
        offset = F.lit(0)
    new_id = (F.lit(int(start)) + offset + index + 1).cast("bigint")
    return ordered.withColumn(id_col, new_id).drop("_pos")
