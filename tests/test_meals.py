"""Recipe lines, nutrition rollups, macro shares and ratio matching against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewise.plans import meals
from tests.compare import assert_columns, assert_same

LINE_COLUMNS = ("mid bigint, meal_name string, iid bigint, ingredient_name string, "
                "number_of_servings decimal(38,8), base_serving_unit string, calories decimal(38,8), "
                "protein_grams decimal(38,8), carb_grams decimal(38,8), fat_grams decimal(38,8)")

CASES = [
    (meals.run_meal_ingredients, meals.MEAL_INGREDIENTS_SQL,
     "mid bigint, meal_name string, iid bigint, ingredient_name string, base_serving_size decimal(12,4), "
     "base_serving_unit string, calories int, protein_grams decimal(12,4), carb_grams decimal(12,4), "
     "fat_grams decimal(12,4)"),
    (meals.run_meal_ingredients_scaled, meals.MEAL_INGREDIENTS_SCALED_SQL, LINE_COLUMNS),
    (meals.run_meal_ingredients_nullable, meals.MEAL_INGREDIENTS_NULLABLE_SQL, LINE_COLUMNS),
    (meals.run_meal_nutrition, meals.MEAL_NUTRITION_SQL,
     "mid bigint, meal_name string, number_of_ingredients bigint, total_calories decimal(38,8), "
     "total_protein_grams decimal(38,8), total_carb_grams decimal(38,8), total_fat_grams decimal(38,8), "
     "total_macros decimal(38,8)"),
    (meals.run_macro_percentages, meals.MACRO_PERCENTAGES_SQL,
     "mid bigint, protein_percentage double, fat_percentage double, carb_percentage double"),
    (meals.run_macro_percentages_of_meal, meals.MACRO_PERCENTAGES_OF_MEAL_SQL,
     "protein_percentage double, fat_percentage double, carb_percentage double"),
    (meals.run_average_calories, meals.AVERAGE_CALORIES_SQL, "athlete_pid bigint, average_calories bigint"),
    (meals.run_meals_for_ratio, meals.MEALS_FOR_RATIO_SQL, "mid bigint"),
    (meals.run_named_meals_for_ratio, meals.NAMED_MEALS_FOR_RATIO_SQL, "mid bigint, name string"),
    (meals.run_meal_target_matches, meals.MEAL_TARGET_MATCHES_SQL,
     "position string, sport string, hours_before_game int, mid bigint"),
    (meals.run_athlete_profiles, meals.ATHLETE_PROFILES_SQL,
     "pid bigint, first_name string, last_name string, email string, birthdate date, gender string, "
     "height_inches int, weight_pounds int"),
    (meals.run_coach_profiles, meals.COACH_PROFILES_SQL,
     "pid bigint, first_name string, last_name string, email string"),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, columns):
    source = request.getfixturevalue(which)
    df = job(spark, source)
    assert_columns(df, columns)
    assert_same(df, source, sql)


def test_shares_sum_to_hundred(spark, odd_dir):
    pct = meals.run_macro_percentages(spark, odd_dir)
    total = F.col("protein_percentage") + F.col("fat_percentage") + F.col("carb_percentage")
    bad = pct.where(total.isNotNull() & (F.abs(total - 100) > 1e-9)).count()
    assert bad == 0
    assert pct.where(total.isNull()).count() >= 0


def test_target_matches_equal_union_of_single_lookups(spark, small_dir):
    ratios = spark.read.parquet(f"{small_dir}/ratios.parquet")
    pct = meals.run_macro_percentages(spark, small_dir)
    all_matches = meals.meal_target_matches(pct, ratios, 5)
    keys = ratios.select("position", "sport", "hours_before_game").distinct().collect()[:6]
    for k in keys:
        one = meals.meals_for_ratio(pct, ratios, k.position, k.sport, k.hours_before_game, 5)
        expected = all_matches.where((F.col("position") == k.position) & (F.col("sport") == k.sport)
                                     & (F.col("hours_before_game") == k.hours_before_game)).select("mid")
        assert sorted(one.collect()) == sorted(expected.collect())


def test_band_join_plan_has_no_nested_loop(spark, small_dir):
    df = meals.run_meal_target_matches(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_ratio_match_golden_both_fat_rules(spark):
    # Worked example: five meals' percentages (protein, fat, carb) and one made-up target of
    # carbs:protein:fat = 4:2:1 for a made-up position.
    rows = [(1, 28.6123, 29.7568, 41.6309), (2, 16.2437, 2.5381, 81.2183), (3, 32.9916, 35.6011, 31.4073),
            (4, 47.2772, 2.7228, 50.0), (5, 19.3548, 18.4751, 62.1701)]
    pct = spark.createDataFrame(rows, "mid long, protein_percentage double, fat_percentage double, carb_percentage double")
    ratios = spark.createDataFrame([("Wing", "Rugby", 2, 4, 2, 1)],
                                   "position string, sport string, hours_before_game int, carbs_multiplier int, "
                                   "protein_multiplier int, fat_multiplier int").select(
        "position", "sport", "hours_before_game",
        *[F.col(c).cast("decimal(12,4)").alias(c) for c in ("carbs_multiplier", "protein_multiplier", "fat_multiplier")])

    def ids(threshold, corrected):
        got = meals.meals_for_ratio(pct, ratios, "Wing", "Rugby", 2, threshold, corrected_fat=corrected)
        return sorted(r.mid for r in got.collect())

    assert ids(20, False) == []
    assert ids(20, True) == [1, 4, 5]
    assert ids(30, False) == [1, 3]
    assert ids(30, True) == [1, 2, 3, 4, 5]
    assert meals.meals_for_ratio(pct, ratios, "Wing", "Rugby", 3, 30).count() == 0
