"""Structured Streaming jobs over the selection feed.

Every job reads the feed as a file stream with the declared schema and keeps its progress
(and any operator state) in a checkpoint folder, so a stopped job restarts where it left
off. Results go to Parquet: plain appends use the file sink, whose commit log makes
output exactly-once; running counts are written by ``foreachBatch`` into one folder per
micro-batch id, which a replayed micro-batch overwrites instead of duplicating.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas
from platewise.operators.relational import partitions_for
from platewise.sources.tables import read_table, read_table_stream
from platewise.sources.workspace import new_work_dir, read_parquet_or_none

SELECTION_SCHEMA = schemas.MEAL_TABLES["selections"]


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Queries started within keep their state in that many partitions; None leaves the session's number.

    A query takes the session's number when it first starts, and its checkpoint keeps it from then on.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        if partitions:
            spark.conf.set(key, str(partitions))
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# ---------------------------------------------------------------------------------------
# Ingest: the raw feed appended to a table, exactly once.

def ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True):
    """Append every streamed row to a Parquet table (repeats kept); returns the started query."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once).start()


def run_selections_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "selections_stream_ingest")
    stream = read_table_stream(spark, source_dir, "selections", max_files_per_trigger)
    _run(ingest(stream, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(SELECTION_SCHEMA).parquet(f"{out}/table")


# ---------------------------------------------------------------------------------------
# De-duplication: only first occurrences of each exact row.

def deduplicate(stream: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True):
    """Append each distinct row once, whatever the batching; seen rows live in operator state.

    The feed has no bound on how late a repeat may arrive, so no watermark limits the state:
    it holds every distinct row, spread over the state store's partitions by row hash.
    """
    writer = (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once).start()


def run_selections_stream_dedupe(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "selections_stream_dedupe")
    stream = read_table_stream(spark, source_dir, "selections", max_files_per_trigger)
    _run(deduplicate(stream, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(SELECTION_SCHEMA).parquet(f"{out}/table")


# ---------------------------------------------------------------------------------------
# Running counts of selection rows per meal and day of choice.

COMPACT_EVERY = 20


def newest_epoch(spark: SparkSession, folder: str) -> int:
    """Number of the last micro-batch that is completely written below ``folder``, -1 if there is none.

    Lists one name for each micro-batch and none of their files.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/epoch=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((int(str(mark.getPath().getParent().getName()).split("=")[1]) for mark in found), default=-1)


def read_latest(spark: SparkSession, log_dir: str, keys: list[str], schema: str, before: int | None = None,
                compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The latest values per key in an update log, optionally only from micro-batches < ``before``.

    The log holds ``kind=delta/epoch=N`` folders (keys changed by micro-batch N) and, for every
    ``compact_every``-th micro-batch, a ``kind=full/epoch=N`` snapshot of all keys. The folders to
    read follow from the numbers alone: the newest snapshot and the deltas after it.
    """
    last = newest_epoch(spark, f"{log_dir}/kind=delta") if before is None else before - 1
    if last < 0:
        return spark.createDataFrame([], schema)
    since = last // compact_every * compact_every
    paths = [f"{log_dir}/kind=delta/epoch={n}" for n in range(since + 1 if since else 0, last + 1)]
    if since:
        paths.append(f"{log_dir}/kind=full/epoch={since}")
    rows = spark.read.option("basePath", log_dir).schema(f"{schema}, kind string, epoch long").parquet(*paths)
    return _resolve(rows, keys, schema)


def _resolve(rows: DataFrame, keys: list[str], schema: str) -> DataFrame:
    values = [c.split(" ")[0] for c in schema.split(", ") if c.split(" ")[0] not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _write_epoch(log_dir: str, keys: list[str], schema: str, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` writer for an update log with periodic full snapshots.

    Every micro-batch writes its changed keys to ``kind=delta/epoch=<id>``; every
    ``compact_every`` micro-batches it also writes the resolved latest values of all keys to
    ``kind=full/epoch=<id>``. Both writes overwrite their own folder, so a replayed
    micro-batch leaves the same files. A log keeps the ``compact_every`` it was begun with.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, delta = batch.sparkSession, f"{log_dir}/kind=delta/epoch={epoch_id}"
        batch.write.mode("overwrite").parquet(delta)
        if epoch_id > 0 and epoch_id % compact_every == 0:
            older = read_latest(spark, log_dir, keys, schema, epoch_id, compact_every).withColumn("epoch", F.lit(epoch_id - 1))
            newer = spark.read.schema(schema).parquet(delta).withColumn("epoch", F.lit(epoch_id))
            _resolve(older.unionByName(newer), keys, schema).write.mode("overwrite").parquet(f"{log_dir}/kind=full/epoch={epoch_id}")
    return write


def count_meal_popularity(stream: DataFrame, updates_dir: str, checkpoint_dir: str, once: bool = True,
                          compact_every: int = COMPACT_EVERY):
    """Keep running row counts per (mid, made_date); each micro-batch writes its changed counts."""
    counts = (stream.where(F.col("mid").isNotNull())
              .groupBy("mid", F.to_date("made_at").alias("made_date"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_epoch(updates_dir, POPULARITY_KEYS, POPULARITY_SCHEMA, compact_every)))
    return _trigger(writer, once).start()


POPULARITY_KEYS = ["mid", "made_date"]
POPULARITY_SCHEMA = "mid long, made_date date, n_rows long"
CHOICE_KEYS = ["athlete_pid", "did"]
CHOICE_SCHEMA = "athlete_pid long, did long, mid long"


def run_meal_popularity_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               compact_every: int = COMPACT_EVERY) -> DataFrame:
    out = out_dir or new_work_dir(spark, "meal_popularity_stream")
    stream = read_table_stream(spark, source_dir, "selections", max_files_per_trigger)
    _run(count_meal_popularity(stream, f"{out}/updates", f"{out}/checkpoint", compact_every=compact_every))
    return read_latest(spark, f"{out}/updates", POPULARITY_KEYS, POPULARITY_SCHEMA, compact_every=compact_every).select(
        "mid", "made_date", F.col("n_rows").cast("bigint"))


# ---------------------------------------------------------------------------------------
# Kitchen counts: current choice per (athlete, delivery) as state, counts per day and meal as a table.

COUNT_SCHEMA = "event_date date, mid long, n_selections long"


def _move_counts(choices_dir: str, counts_dir: str, deliveries: DataFrame, compact_every: int):
    """A ``foreachBatch`` writer that carries changed choices into the table of counts.

    A changed choice takes one from its old meal and gives one to its new meal; the old meal is
    looked up in the log of choices before this micro-batch. Each micro-batch writes the table
    anew from that of the micro-batch before, so a replayed one leaves the same counts.
    """
    log_choices = _write_epoch(choices_dir, CHOICE_KEYS, CHOICE_SCHEMA, compact_every)
    days = deliveries.select("did", F.to_date("event_time").alias("event_date"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        log_choices(batch, epoch_id)
        new = spark.read.schema(CHOICE_SCHEMA).parquet(f"{choices_dir}/kind=delta/epoch={epoch_id}")
        old = read_latest(spark, choices_dir, CHOICE_KEYS, CHOICE_SCHEMA, epoch_id, compact_every).join(
            new.select(*CHOICE_KEYS), CHOICE_KEYS, "left_semi")
        moves = (new.select("did", "mid", F.lit(1).alias("n")).union(old.select("did", "mid", F.lit(-1)))
                 .where(F.col("mid").isNotNull()).groupBy("did", "mid").agg(F.sum("n").alias("n_selections")).where("n_selections <> 0"))
        changes = moves.join(days, "did").select("event_date", "mid", "n_selections")
        counts = read_counts(spark, counts_dir, epoch_id - 1).unionByName(changes)
        (counts.groupBy("event_date", "mid").agg(F.sum("n_selections").alias("n_selections")).where("n_selections > 0")
         .write.mode("overwrite").parquet(f"{counts_dir}/epoch={epoch_id}"))
    return write


def read_counts(spark: SparkSession, counts_dir: str, epoch: int | None = None) -> DataFrame:
    """The table of counts as the given micro-batch left it, by default the newest one."""
    epoch = newest_epoch(spark, counts_dir) if epoch is None else epoch
    if epoch < 0:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{counts_dir}/epoch={epoch}")


def count_current_choices(stream: DataFrame, deliveries: DataFrame, out_dir: str, once: bool = True,
                          compact_every: int = COMPACT_EVERY, partitions: int | None = None):
    """Keep the number of current choices per delivery day and meal up to date as choices arrive.

    The stream is aggregated per (athlete, delivery) with ``max(struct(made_at, mid))``:
    struct order is the choice order (later first, then larger meal, a NULL meal lowest),
    so the running maximum is the current choice. The aggregation runs in the JVM state
    store; in update mode each micro-batch emits only the keys that it touched. Choices of
    unknown deliveries are not counted, and counts that fall to zero have no row.

    Few choices are made twice, so they are dealt out as they come instead of being sorted and
    merged in every file's task first. A long feed needs more ``partitions`` than the session's.
    """
    current = (stream.repartition("athlete_pid", "did").groupBy("athlete_pid", "did")
               .agg(F.max(F.struct("made_at", "mid")).alias("choice"))
               .select("athlete_pid", "did", "choice.mid"))
    writer = (current.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(_move_counts(f"{out_dir}/choices", f"{out_dir}/counts", deliveries, compact_every)))
    with _state_partitions(stream.sparkSession, partitions):
        return _trigger(writer, once).start()


def run_kitchen_counts_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              deliveries_dir: str | None = None,
                              compact_every: int = COMPACT_EVERY) -> DataFrame:
    out = out_dir or new_work_dir(spark, "kitchen_counts_stream")
    stream = read_table_stream(spark, source_dir, "selections", max_files_per_trigger)
    deliveries = read_table(spark, deliveries_dir or source_dir, "deliveries")
    feed = read_parquet_or_none(spark, f"{source_dir.rstrip('/')}/selections*.parquet", SELECTION_SCHEMA)
    _run(count_current_choices(stream, deliveries, out, compact_every=compact_every,
                               partitions=partitions_for(feed) if feed is not None else None))
    return read_counts(spark, f"{out}/counts")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the final state of each job.

SELECTIONS_STREAM_INGEST_SQL = "SELECT athlete_pid, did, mid, made_at FROM selections"

SELECTIONS_STREAM_DEDUPE_SQL = "SELECT DISTINCT athlete_pid, did, mid, made_at FROM selections"

MEAL_POPULARITY_STREAM_SQL = """
SELECT mid, CAST(made_at AS DATE) AS made_date, count(*) AS n_rows
FROM selections WHERE mid IS NOT NULL GROUP BY 1, 2
"""

KITCHEN_COUNTS_STREAM_SQL = """
SELECT CAST(d.event_time AS DATE) AS event_date, c.mid, count(*) AS n_selections
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY athlete_pid, did ORDER BY made_at DESC, mid DESC NULLS LAST) AS rn
        FROM selections) WHERE rn = 1) c
JOIN deliveries d ON d.did = c.did
WHERE c.mid IS NOT NULL GROUP BY 1, 2
"""


