"""Write path: conforming by name, defaults, validated appends, keys, quarantine and publishing."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F

from platewise import schemas
from platewise.operators import load, quality
from platewise.plans import choices, loading
from platewise.sources.tables import read_table
from tests.compare import assert_same


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="platewise-load-") + "/table"


def test_append_matches_columns_by_name_and_rejects_mismatch(spark, small_dir):
    people = read_table(spark, small_dir, "people")
    target = _fresh()
    people.where("pid % 2 = 0").write.parquet(target)
    out = load.append_by_name(spark, target, people.where("pid % 2 = 1").select("email", "last_name", "first_name", "pid"))
    assert [f.name for f in out.schema] == ["pid", "first_name", "last_name", "email"]
    assert sorted(out.collect()) == sorted(people.collect())
    with pytest.raises(ValueError):
        load.append_by_name(spark, target, people.select("pid", "first_name"))
    with pytest.raises(ValueError):
        load.append_by_name(spark, target, people.withColumn("extra", F.lit(1)))


def test_defaults_fill_only_omitted_columns(spark, odd_dir):
    lines = read_table(spark, odd_dir, "ingredients_in_meals")
    filled = loading.recipe_lines_with_defaults(lines.drop("number_of_servings"))
    assert filled.where(F.col("number_of_servings") != 1).count() == 0
    kept = loading.recipe_lines_with_defaults(lines)
    assert kept.where(F.col("number_of_servings").isNull()).count() == lines.where(
        F.col("number_of_servings").isNull()).count() > 0


def test_validated_append_is_all_or_nothing(spark, odd_dir):
    t = {n: read_table(spark, odd_dir, n) for n in ["roster", "teams", "sport_positions", "athletes"]}
    target = _fresh()
    load.create_empty_table(spark, target, schemas.MEAL_TABLES["roster"])
    with pytest.raises(load.ValidationError) as err:
        loading.append_roster(spark, target, t["roster"], t["teams"], t["sport_positions"], t["athletes"])
    assert err.value.counts["invalid_position"] > 0
    assert spark.read.parquet(target).count() == 0


def test_key_rule_spans_batch_and_target(spark):
    # Made-up roster rows: the second batch repeats a membership already stored.
    teams = spark.createDataFrame([(1, "Rugby", "A")], "tid long, sport string, name string")
    positions = spark.createDataFrame([("Rugby", "Prop")], "sport_name string, positions_name string")
    athletes = spark.createDataFrame([(10,), (11,)], "pid long")
    target = _fresh()
    load.create_empty_table(spark, target, schemas.MEAL_TABLES["roster"])
    first = spark.createDataFrame([(10, 1, "Prop")], "athlete_pid long, tid long, position string")
    assert loading.append_roster(spark, target, first, teams, positions, athletes).count() == 1
    second = spark.createDataFrame([(11, 1, "Prop"), (10, 1, "Prop")], "athlete_pid long, tid long, position string")
    with pytest.raises(load.ValidationError) as err:
        loading.append_roster(spark, target, second, teams, positions, athletes)
    assert err.value.counts == {"invalid_position": 0, "unknown_athlete": 0, "unknown_team": 0,
                                "repeated_membership": 1, "missing_value": 0}
    assert spark.read.parquet(target).count() == 1


def test_surrogate_keys_continue_after_maximum(spark):
    # Made-up ids 1 and 35 exist; three new rows arrive spread over several partitions.
    existing = spark.createDataFrame([(1, "a"), (35, "b")], "mid long, name string")
    new = spark.createDataFrame([("zeta",), ("alpha",), ("mid",)], "name string").repartition(3)
    got = sorted((r.mid, r.name) for r in load.assign_surrogate_keys(new, existing, "mid", ["name"], 4).collect())
    assert got == [(36, "alpha"), (37, "mid"), (38, "zeta")]


def test_surrogate_keys_unique_and_ordered_at_scale(spark, small_dir):
    meals = read_table(spark, small_dir, "meals")
    new = meals.select(F.concat("name", F.lit(" again")).alias("name"))
    out = load.assign_surrogate_keys(new, meals, "mid", ["name"], 5).collect()
    top = meals.agg(F.max("mid")).first()[0]
    ids = sorted(r.mid for r in out)
    assert ids == list(range(top + 1, top + 1 + len(out)))
    by_name = [r.mid for r in sorted(out, key=lambda r: r.name)]
    assert by_name == sorted(by_name)


def test_upsert_batches_equal_one_merge(spark, odd_dir):
    feed = read_table(spark, odd_dir, "selections")
    table = tempfile.mkdtemp(prefix="platewise-current-")
    for part in feed.randomSplit([0.5, 0.25, 0.25], seed=3):
        current = loading.upsert_current_selections(spark, table, part)
    assert sorted(current.collect()) == sorted(choices.current_selections(feed).collect())


@pytest.mark.parametrize("files", [0, 1])
def test_merge_after_an_interrupted_one(spark, odd_dir, files):
    """An unfinished version, empty or with some of its files, does not count."""
    feed = read_table(spark, odd_dir, "selections")
    table = tempfile.mkdtemp(prefix="platewise-current-")
    loading.upsert_current_selections(spark, table, feed.where("did % 2 = 0"))
    broken = f"{table}/version=2-interrupted"
    os.makedirs(broken)
    if files:
        pq.write_table(feed.limit(5).toArrow(), f"{broken}/part-00000.parquet")
    current = loading.upsert_current_selections(spark, table, feed.where("did % 2 = 1"))
    assert sorted(current.collect()) == sorted(choices.current_selections(feed).collect())


def test_selection_load_quarantines_with_reasons(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="platewise-selload-")
    clean = loading.run_validated_selections_load(spark, odd_dir, out)
    assert_same(clean, odd_dir, loading.VALIDATED_SELECTIONS_LOAD_SQL)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() > 0 and quarantine.where(F.col("reason").isNull()).count() == 0


def test_publish_replaces_on_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="platewise-publish-")
    first = loading.run_meal_catalog_publish(spark, small_dir, out).count()
    second = loading.run_meal_catalog_publish(spark, small_dir, out)
    assert second.count() == first
    assert spark.table("meal_nutrition").count() == first
    assert_same(second, small_dir, loading.MEAL_CATALOG_PUBLISH_SQL)


def test_raw_load_accounts_for_every_row(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="platewise-rawload-")
    summary = {(r.table_name, r.outcome): r.n_rows for r in loading.run_raw_tables_load(spark, odd_dir, out).collect()}
    people = read_table(spark, odd_dir, "people")
    assert summary[("people", "clean")] + summary.get(("people", "quarantined"), 0) == people.distinct().count()
    assert summary.get(("selections", "quarantined"), 0) > 0
    clean = {name: spark.read.parquet(f"{out}/{name}") for name in schemas.MEAL_TABLES}
    for child, column, parent, parent_column in schemas.REFERENCES:
        assert quality.orphans(clean[child], column, clean[parent], parent_column).isEmpty(), (child, column)
