"""Typed scans of the raw tables.

Every table is one Parquet dataset ``<source_dir>/<name>.parquet``. Scans always pass the
declared schema, so Spark skips schema inference and the parquet reader prunes columns and
pushes filters down as soon as a plan selects or filters on them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from platewise.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full scan of one table under its declared column names and types."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


def read_table_stream(spark: SparkSession, source_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream source with the declared schema.

    The table may be one file, several files whose names start with its name, or a folder of
    part files. Files that are added under the same pattern are picked up by later
    micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")
