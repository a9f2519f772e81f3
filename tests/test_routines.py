"""SQL text calls the lookup routines, with constants and once per row, and gets the DataFrame answers."""

from __future__ import annotations

import pytest

from platewise.plans import links, meals, routines
from tests.compare import rows_of


@pytest.fixture(scope="module")
def registered(spark, odd_dir):
    routines.register_meal_routines(spark, odd_dir)
    courses = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "num long, name string")
    needs = spark.createDataFrame([(3, 1), (3, 2), (2, 1), (3, 1), (9, 9)], "course_num long, pre_req_num long")
    routines.register_course_routines(courses, needs)
    return courses, needs


def test_constants(spark, odd_dir, registered):
    asked = "('Prop', 'Rugby', 1, 15)"
    assert rows_of(spark.sql(f"SELECT * FROM meals_for_ratio{asked}")) == rows_of(meals.run_meals_for_ratio(spark, odd_dir))
    assert rows_of(spark.sql(f"SELECT * FROM named_meals_for_ratio{asked}")) == rows_of(meals.run_named_meals_for_ratio(spark, odd_dir))
    assert rows_of(spark.sql("SELECT * FROM macro_percentages_of_meal(1)")) == rows_of(meals.run_macro_percentages_of_meal(spark, odd_dir, 1))
    courses, needs = registered
    assert rows_of(spark.sql("SELECT * FROM prerequisites_of(3)")) == rows_of(links.prerequisites_of(courses, needs, 3))
    assert rows_of(spark.sql("SELECT * FROM courses_requiring(1)")) == rows_of(links.courses_requiring(courses, needs, 1))


def test_unknown_arguments(spark, registered):
    assert spark.sql("SELECT average_calories(-5)").first()[0] is None
    for call in ("meals_for_ratio('Prop', 'Chess', 1, 15)", "macro_percentages_of_meal(-1)", "prerequisites_of(77)", "courses_requiring(NULL)"):
        assert spark.sql(f"SELECT * FROM {call}").count() == 0


def test_once_per_row(spark, odd_dir, registered):
    every = meals.run_average_calories(spark, odd_dir)
    assert rows_of(spark.sql("SELECT pid, average_calories(pid) FROM (SELECT athlete_pid AS pid FROM athlete_calories)")) == rows_of(every)
    got = spark.sql("SELECT c.num, p.num FROM courses c, LATERAL prerequisites_of(c.num) p")
    assert sorted(map(tuple, got.collect())) == [(2, 1), (3, 1), (3, 2)]
    shares = spark.sql("SELECT s.mid, p.* FROM meal_shares s, LATERAL macro_percentages_of_meal(s.mid) p")
    assert rows_of(shares) == rows_of(meals.run_macro_percentages(spark, odd_dir))


def test_meals_per_target(spark, odd_dir, registered):
    found = {tuple(r)[:3]: r.n_meals for r in routines.meals_per_target(spark).collect()}
    matches = meals.run_meal_target_matches(spark, odd_dir, threshold=20)
    expected = {tuple(r)[:3]: r["count"] for r in matches.groupBy("position", "sport", "hours_before_game").count().collect()}
    keys = {tuple(r) for r in spark.table("ratios").select("position", "sport", "hours_before_game").distinct().collect()}
    assert found == {key: expected.get(key, 0) for key in keys} and sum(found.values()) > 0
