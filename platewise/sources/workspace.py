"""Shared working folders for jobs that write tables.

Jobs that publish tables, keep streaming progress or cut lineage write below the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. Each run takes a
new sub-folder, so a run never touches another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; sets a private one only when none is named.

    A session without ``spark.checkpoint.dir`` (a unit test on ``local[*]``) gets a fresh
    folder of its own; on a cluster the setting is expected to point at shared storage.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")
        root = tempfile.mkdtemp(prefix="platewise-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/platewise/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder below the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and losing an executor loses nothing.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_or_none(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if any(tag in str(err) for tag in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise
