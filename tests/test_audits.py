"""Audits and data-quality checks against reference SQL and made-up edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewise.operators import quality
from platewise.plans import audits
from tests.compare import assert_columns, assert_same

CASES = [
    (audits.run_roster_position_violations, audits.ROSTER_POSITION_VIOLATIONS_SQL,
     "athlete_pid bigint, tid bigint, position string"),
    (audits.run_missing_required_values, audits.MISSING_REQUIRED_VALUES_SQL,
     "table_name string, pid bigint, column_name string"),
    (audits.run_repeated_recipe_keys, audits.REPEATED_RECIPE_KEYS_SQL,
     "iid bigint, mid bigint, n_rows bigint, n_values bigint"),
    (audits.run_repeated_selection_keys, audits.REPEATED_SELECTION_KEYS_SQL,
     "athlete_pid bigint, did bigint, n_rows bigint, n_meals bigint"),
    (audits.run_orphan_references, audits.ORPHAN_REFERENCES_SQL,
     "child_table string, child_column string, value bigint, n_rows bigint"),
    (audits.run_ratio_target_orphans, audits.RATIO_TARGET_ORPHANS_SQL,
     "position string, sport string, hours_before_game int"),
    (audits.run_invalid_genders, audits.INVALID_GENDERS_SQL, "pid bigint, gender string"),
    (audits.run_invalid_eat_times, audits.INVALID_EAT_TIMES_SQL, "did bigint, hours_before_game int"),
    (audits.run_overlong_zip_codes, audits.OVERLONG_ZIP_CODES_SQL, "aid bigint, zip_code string"),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, columns):
    source = request.getfixturevalue(which)
    df = job(spark, source)
    assert_columns(df, columns)
    assert_same(df, source, sql)


def test_audits_find_dirt(spark, odd_dir):
    assert audits.run_roster_position_violations(spark, odd_dir).count() > 0
    assert audits.run_orphan_references(spark, odd_dir).count() > 0
    assert audits.run_invalid_genders(spark, odd_dir).count() > 0


def test_roster_rule_unknown_fails(spark):
    # Made-up teams: team 2 has no sport, team 3 does not exist.
    teams = spark.createDataFrame([(1, "Rugby", "A"), (2, None, "B")], "tid long, sport string, name string")
    positions = spark.createDataFrame([("Rugby", "Prop"), ("Soccer", "Keeper")],
                                      "sport_name string, positions_name string")
    roster = spark.createDataFrame([(10, 1, "Prop"), (11, 1, "Keeper"), (12, 2, "Prop"), (13, 3, "Prop"),
                                    (10, 1, "Prop")], "athlete_pid long, tid long, position string")
    got = sorted(tuple(r) for r in audits.roster_position_violations(roster, teams, positions).collect())
    assert got == [(11, 1, "Keeper"), (12, 2, "Prop"), (13, 3, "Prop")]


def test_overlong_ignores_trailing_spaces_only(spark):
    # Made-up zip codes around the six-character limit.
    df = spark.createDataFrame([(1, "12345 "), (2, "123456   "), (3, " 123456"), (4, "12345-0000"), (5, None)],
                               "aid long, zip_code string")
    got = sorted(r.aid for r in audits.overlong_zip_codes(df, 6).collect())
    assert got == [3, 4]


def test_primary_and_unique_keys(spark):
    # Made-up rows: key 1 twice, a NULL key, and a NULL alternate key twice.
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None), (3, None)], "k long, alt string")
    assert sorted((r.k, r.n) for r in quality.primary_key_violations(df, ["k"]).collect()
                  if r.k is not None) == [(1, 2)]
    assert quality.primary_key_violations(df, ["k"]).where(F.col("k").isNull()).count() == 1
    assert quality.unique_violations(df, ["alt"]).count() == 0


def test_values_are_counted_before_they_are_shuffled(spark):
    child = spark.createDataFrame([(7,)] * 50 + [(1,), (None,), (9,)], "ref int")
    parent = spark.createDataFrame([(1,), (1,), (None,), (3,)], "id long")
    found = quality.orphans(child, "ref", parent, "id")
    assert dict(found.dtypes) == {"value": "int", "n_rows": "bigint"}
    assert sorted(map(tuple, found.collect())) == [(7, 50), (9, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Join" not in plan
