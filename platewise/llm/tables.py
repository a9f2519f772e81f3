"""Reading document tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.sources.tables import table_path
from platewise.sources.workspace import new_work_dir

MOST_BROADCAST_IDS = 1_000_000


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and losing an executor loses
    nothing. Each call takes a new folder.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_results(df: DataFrame, results: list[str], columns: list[str]) -> list[str]:
    """The input columns to pass on next to ``results``: those whose names do not clash."""
    taken = {name.lower() for name in results}
    return [c for c in columns if c.lower() not in taken]


def rows_with_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` stands in the stored table ``ids``, one for each value.

    Up to MOST_BROADCAST_IDS ids (about 16 MB) are sent to all tasks, which then pass on only
    the rows asked for. More ids are joined by a shuffle of both tables.
    """
    asked = ids.select(column)
    if ids.count() <= MOST_BROADCAST_IDS:
        asked = F.broadcast(asked)
    return df.join(asked, column, "left_semi").dropDuplicates([column])
