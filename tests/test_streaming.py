"""Streaming jobs: final results equal the batch answer, across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platewise.operators import relational
from platewise.streaming import selections_stream as ss
from tests.compare import assert_same


def _split_feed(spark, source_dir: str, parts: int) -> str:
    """Copy the selection feed into ``parts`` files of a new folder, plus the deliveries."""
    folder = tempfile.mkdtemp(prefix="platewise-feed-")
    table = pq.read_table(os.path.join(source_dir, "selections.parquet"))
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"selections-{i:03d}.parquet"))
    return folder


def _move_half(folder: str, staging: str) -> list[str]:
    names = sorted(n for n in os.listdir(folder) if n.startswith("selections-"))
    later = names[len(names) // 2:]
    for name in later:
        os.rename(os.path.join(folder, name), os.path.join(staging, name))
    return later


JOBS = [
    (ss.run_selections_stream_ingest, ss.SELECTIONS_STREAM_INGEST_SQL),
    (ss.run_selections_stream_dedupe, ss.SELECTIONS_STREAM_DEDUPE_SQL),
    (ss.run_meal_popularity_stream, ss.MEAL_POPULARITY_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_restart_gives_batch_answer(spark, odd_dir, job, sql):
    feed = _split_feed(spark, odd_dir, 6)
    staging = tempfile.mkdtemp(prefix="platewise-staging-")
    later = _move_half(feed, staging)
    out = tempfile.mkdtemp(prefix="platewise-out-")
    job(spark, feed, out_dir=out, max_files_per_trigger=1)
    for name in later:
        os.rename(os.path.join(staging, name), os.path.join(feed, name))
    result = job(spark, feed, out_dir=out, max_files_per_trigger=1)
    assert_same(result, odd_dir, sql)


@pytest.mark.parametrize("job,sql", [*JOBS, (ss.run_kitchen_counts_stream, ss.KITCHEN_COUNTS_STREAM_SQL)],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_table_stored_as_a_folder_of_part_files(spark, odd_dir, job, sql):
    folder = tempfile.mkdtemp(prefix="platewise-folder-")
    spark.read.parquet(f"{odd_dir}/selections.parquet").repartition(3).write.parquet(f"{folder}/selections.parquet")
    options = {"deliveries_dir": odd_dir} if job is ss.run_kitchen_counts_stream else {}
    out = tempfile.mkdtemp(prefix="platewise-out-")
    assert_same(job(spark, folder, out_dir=out, **options), odd_dir, sql)


def test_kitchen_counts_follow_changed_choices_across_restarts(spark, odd_dir):
    feed = _split_feed(spark, odd_dir, 6)
    staging = tempfile.mkdtemp(prefix="platewise-staging-")
    later = _move_half(feed, staging)
    out = tempfile.mkdtemp(prefix="platewise-out-")
    ss.run_kitchen_counts_stream(spark, feed, out_dir=out, max_files_per_trigger=2, deliveries_dir=odd_dir)
    for name in later:
        os.rename(os.path.join(staging, name), os.path.join(feed, name))
    result = ss.run_kitchen_counts_stream(spark, feed, out_dir=out, max_files_per_trigger=2,
                                          deliveries_dir=odd_dir)
    assert_same(result, odd_dir, ss.KITCHEN_COUNTS_STREAM_SQL)


def test_replayed_micro_batch_does_not_double_count(spark, odd_dir):
    feed = _split_feed(spark, odd_dir, 2)
    out = tempfile.mkdtemp(prefix="platewise-out-")
    ss.run_meal_popularity_stream(spark, feed, out_dir=out, max_files_per_trigger=1)
    again = ss.run_meal_popularity_stream(spark, feed, out_dir=out, max_files_per_trigger=1)
    assert_same(again, odd_dir, ss.MEAL_POPULARITY_STREAM_SQL)


def test_compacted_logs_give_the_same_answer(spark, odd_dir):
    feed = _split_feed(spark, odd_dir, 7)
    out = tempfile.mkdtemp(prefix="platewise-out-")
    popularity = ss.run_meal_popularity_stream(spark, feed, out_dir=out, max_files_per_trigger=1, compact_every=2)
    assert_same(popularity, odd_dir, ss.MEAL_POPULARITY_STREAM_SQL)
    assert any("kind=full" in p for p in spark.read.parquet(f"{out}/updates").inputFiles())
    out = tempfile.mkdtemp(prefix="platewise-out-")
    counts = ss.run_kitchen_counts_stream(spark, feed, out_dir=out, max_files_per_trigger=1,
                                          deliveries_dir=odd_dir, compact_every=2)
    assert_same(counts, odd_dir, ss.KITCHEN_COUNTS_STREAM_SQL)


def test_counts_of_a_replayed_micro_batch_stay_the_same(spark):
    """Made-up choices: one moves to another meal, one is withdrawn, one is for an unknown delivery."""
    out = tempfile.mkdtemp(prefix="platewise-out-")
    deliveries = spark.createDataFrame([(1, "2026-01-05 10:00:00")], "did long, event_time string").withColumn(
        "event_time", F.col("event_time").cast("timestamp_ntz"))
    move = ss._move_counts(f"{out}/choices", f"{out}/counts", deliveries, compact_every=2)
    steps = [[(1, 1, 7), (2, 1, 7), (3, 1, None), (4, 9, 7)], [(1, 1, 8), (3, 1, 7)], [(2, 1, None)], [(3, 1, 8), (2, 1, 5)]]
    expected = [{7: 2}, {7: 2, 8: 1}, {7: 1, 8: 1}, {5: 1, 8: 2}]
    for epoch, (rows, counts) in enumerate(zip(steps, expected)):
        for _ in range(2):
            move(spark.createDataFrame(rows, ss.CHOICE_SCHEMA), epoch)
            assert {r.mid: r.n_selections for r in ss.read_counts(spark, f"{out}/counts").collect()} == counts


def test_a_long_feed_keeps_its_choices_in_more_partitions(spark, odd_dir, monkeypatch):
    """The state has more partitions than the session, also after a restart with other settings."""
    feed = _split_feed(spark, odd_dir, 4)
    n_choices = spark.read.parquet(f"{odd_dir}/selections.parquet").count()
    later = _move_half(feed, staging := tempfile.mkdtemp(prefix="platewise-staging-"))
    out, before = tempfile.mkdtemp(prefix="platewise-out-"), spark.conf.get("spark.sql.shuffle.partitions")
    for rows_per_partition in (n_choices // 25, n_choices):
        monkeypatch.setattr(relational, "ROWS_PER_PARTITION", rows_per_partition)
        counts = ss.run_kitchen_counts_stream(spark, feed, out_dir=out, deliveries_dir=odd_dir)
        assert sum(name.isdigit() for name in os.listdir(f"{out}/checkpoint/state/0")) > int(before)
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        for name in later:
            os.rename(os.path.join(staging, name), os.path.join(feed, name))
        later = []
    assert_same(counts, odd_dir, ss.KITCHEN_COUNTS_STREAM_SQL)


def test_choices_are_dealt_out_before_they_are_merged(spark, odd_dir):
    """One exchange of raw choices, with no sort or merge below it."""
    out = tempfile.mkdtemp(prefix="platewise-out-")
    stream = ss.read_table_stream(spark, odd_dir, "selections")
    query = ss.count_current_choices(stream, ss.read_table(spark, odd_dir, "deliveries"), out)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_no_choices_yet_give_no_counts(spark, odd_dir):
    empty, out = (tempfile.mkdtemp(prefix="platewise-") for _ in range(2))
    assert ss.run_kitchen_counts_stream(spark, empty, out_dir=out, deliveries_dir=odd_dir).count() == 0
