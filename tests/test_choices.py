"""Current-choice merge and the choice reports against reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from platewise.operators import relational
from platewise.plans import choices
from platewise.plans import meals
from platewise.sources.tables import read_table
from tests.compare import assert_columns, assert_same, duck

CASES = [
    (choices.run_current_selections, choices.CURRENT_SELECTIONS_SQL,
     "athlete_pid bigint, did bigint, mid bigint, made_at timestamp_ntz"),
    (choices.run_kitchen_prep_list, choices.KITCHEN_PREP_LIST_SQL,
     "event_date date, mid bigint, meal_name string, n_selections bigint"),
    (choices.run_ingredient_demand_by_day, choices.INGREDIENT_DEMAND_BY_DAY_SQL,
     "event_date date, iid bigint, base_serving_unit string, total_quantity decimal(38,8), n_selections bigint"),
    (choices.run_team_calorie_report, choices.TEAM_CALORIE_REPORT_SQL,
     "tid bigint, month date, team_name string, n_selections bigint, avg_calories double"),
    (choices.run_athlete_calorie_history, choices.ATHLETE_CALORIE_HISTORY_SQL,
     "athlete_pid bigint, month date, n_meals bigint, total_calories decimal(38,8), avg_calories double"),
    (choices.run_delivery_meal_counts, choices.DELIVERY_MEAL_COUNTS_SQL,
     "did bigint, event_time timestamp_ntz, address_aid bigint, n_chosen bigint, n_unchosen bigint, total_meals bigint"),
    (choices.run_selection_lead_times, choices.SELECTION_LEAD_TIMES_SQL,
     "did bigint, n_choices bigint, min_lead_s bigint, max_lead_s bigint, avg_lead_s double, n_late bigint"),
    (choices.run_missing_selections, choices.MISSING_SELECTIONS_SQL, "did bigint, athlete_pid bigint"),
    (choices.run_late_selections, choices.LATE_SELECTIONS_SQL,
     "athlete_pid bigint, did bigint, mid bigint, made_at timestamp_ntz, event_time timestamp_ntz, minutes_late bigint"),
    (choices.run_top_meals_per_sport, choices.TOP_MEALS_PER_SPORT_SQL,
     "sport string, mid bigint, n_selections bigint, rank int"),
    (choices.run_undelivered_selections, choices.UNDELIVERED_SELECTIONS_SQL,
     "athlete_name string, position string, name string, hours_before_game int, contact_name string, "
     "address string, address2 string, city string, state string, zip_code string, count_down_us bigint"),
    (choices.run_unchosen_selections, choices.UNCHOSEN_SELECTIONS_SQL,
     "athlete_pid bigint, did bigint, made_at timestamp_ntz"),
    (choices.run_roster_by_sport_position, choices.ROSTER_BY_SPORT_POSITION_SQL,
     "sport string, position string, n_athletes bigint"),
    (choices.run_people_named, choices.PEOPLE_NAMED_SQL,
     "pid bigint, first_name string, last_name string, email string"),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, columns):
    source = request.getfixturevalue(which)
    df = job(spark, source)
    assert_columns(df, columns)
    assert_same(df, source, sql)


def test_batched_merge_equals_single_merge(spark, odd_dir):
    feed = read_table(spark, odd_dir, "selections")
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=7)
    stored = None
    for part in parts:
        stored = choices.merge_current_selections(stored, part)
    once = choices.current_selections(feed)
    assert sorted(stored.collect()) == sorted(once.collect())


def test_merge_tie_rules(spark):
    # Made-up rows: one key with a NULL meal, a tie on made_at and a later change.
    rows = [(1, 10, None, "2025-01-01 10:00:00"), (1, 10, 3, "2025-01-01 10:00:00"),
            (1, 10, 2, "2025-01-01 10:00:00"), (2, 10, 5, "2025-01-01 09:00:00"),
            (2, 10, None, "2025-01-01 11:00:00")]
    df = spark.createDataFrame(rows, "athlete_pid long, did long, mid long, made_at string").withColumn(
        "made_at", F.col("made_at").cast("timestamp_ntz"))
    got = {(r.athlete_pid, r.mid) for r in choices.current_selections(df).collect()}
    assert got == {(1, 3), (2, None)}


def test_approx_distinct_within_bounds(spark, medium_dir):
    est = {r.mid: r.n_athletes for r in choices.run_approx_distinct_athletes_per_meal(spark, medium_dir).collect()}
    exact = dict(duck(medium_dir).execute(
        "SELECT mid, count(DISTINCT athlete_pid) FROM selections WHERE mid IS NOT NULL GROUP BY mid").fetchall())
    assert set(est) == set(exact)
    close = sum(abs(est[m] - x) <= max(2, 0.05 * x) for m, x in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[m] - x) <= max(3, 0.10 * x) for m, x in exact.items())


def test_approx_quantiles_are_population_values_near_rank(spark, small_dir):
    got = choices.run_approx_calorie_quantiles(spark, small_dir).collect()
    assert len(got) == 1
    sql = ("WITH " + choices._CURRENT + ", " + choices._NUTRITION +
           " SELECT CAST(n.total_calories AS DOUBLE) FROM current c JOIN nutrition n ON n.mid = c.mid"
           " WHERE n.total_calories IS NOT NULL ORDER BY 1")
    values = [r[0] for r in duck(small_dir).execute(sql).fetchall()]
    size = len(values)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        v = got[0][name]
        assert v in values
        want = math.ceil(q * size)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(r - want) for r in ranks) <= max(1, 0.01 * size)


def test_top_meals_plan_limits_before_shuffle(spark, small_dir):
    plan = choices.run_top_meals_per_sport(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_many_tasks_sum_the_ingredients_of_a_long_feed(spark, request, monkeypatch, which):
    source = request.getfixturevalue(which)
    n_choices = read_table(spark, source, "selections").count()
    monkeypatch.setattr(relational, "ROWS_PER_PARTITION", n_choices // 8)
    demand = choices.run_ingredient_demand_by_day(spark, source)
    assert demand.rdd.getNumPartitions() > 16
    assert_same(demand, source, choices.INGREDIENT_DEMAND_BY_DAY_SQL)


def test_average_calories_golden_rounding(spark):
    # Made-up nutrition totals: 996.25 rounds to 996, 2.5 rounds to 3, no selection gives NULL.
    nutrition = spark.createDataFrame(
        [(1, "996.25"), (2, "2.5"), (3, None)], "mid long, total_calories string").select(
        "mid", F.col("total_calories").cast("decimal(38,8)").alias("total_calories"))
    athletes = spark.createDataFrame([(9,), (10,), (11,)], "pid long")
    selections = spark.createDataFrame(
        [(9, 1, 1), (10, 2, 2), (10, 3, 3), (12, 4, 1)], "athlete_pid long, did long, mid long")
    got = {r.athlete_pid: r.average_calories for r in meals.average_calories(athletes, selections, nutrition).collect()}
    assert got == {9: 996, 10: 3, 11: None}
