"""The lookup routines as SQL functions of a session.

Once registered, SQL text can call them with constants or, under LATERAL, once for every row of a
table. Their bodies are SQL themselves, so Spark plans a call for many rows as one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import meals
from platewise.sources.tables import read_table

MEAL_ROUTINES = (
    """average_calories(athlete BIGINT COMMENT 'id of an athlete') RETURNS BIGINT
    COMMENT 'Mean calories of the meals that an athlete selected; NULL for unknown athletes'
    RETURN (SELECT max(c.average_calories) FROM athlete_calories c WHERE c.athlete_pid = athlete)""",
    """macro_percentages_of_meal(meal BIGINT)
    RETURNS TABLE (protein_percentage DOUBLE, fat_percentage DOUBLE, carb_percentage DOUBLE)
    COMMENT 'Share of each macronutrient in the grams of a meal'
    RETURN SELECT s.protein_percentage, s.fat_percentage, s.carb_percentage FROM meal_shares s
      WHERE s.mid = meal""",
    """meals_for_ratio(for_position STRING, for_sport STRING, hours INT, threshold DOUBLE) RETURNS TABLE (mid BIGINT)
    COMMENT 'Meals whose three percentages all lie within the threshold of the target of a position'
    RETURN SELECT s.mid FROM ratio_targets t CROSS JOIN meal_shares s
      WHERE t.position = for_position AND t.sport = for_sport
        AND t.hours_before_game = hours
        AND round(abs(s.protein_percentage - t.protein_target), 9) < threshold
        AND round(abs(s.fat_percentage - t.fat_target), 9) < threshold
        AND round(abs(s.carb_percentage - t.carb_target), 9) < threshold""",
    """named_meals_for_ratio(for_position STRING, for_sport STRING, hours INT, threshold DOUBLE)
    RETURNS TABLE (mid BIGINT, name STRING)
    COMMENT 'As meals_for_ratio, with the names of the meals'
    RETURN SELECT s.mid, s.name FROM ratio_targets t CROSS JOIN named_meal_shares s
      WHERE t.position = for_position AND t.sport = for_sport
        AND t.hours_before_game = hours
        AND round(abs(s.protein_percentage - t.protein_target), 9) < threshold
        AND round(abs(s.fat_percentage - t.fat_target), 9) < threshold
        AND round(abs(s.carb_percentage - t.carb_target), 9) < threshold""",
)

COURSE_ROUTINES = (
    """prerequisites_of(course BIGINT) RETURNS TABLE (num BIGINT, name STRING)
    COMMENT 'Courses that a course directly requires'
    RETURN SELECT c.num, c.name FROM course_links l JOIN courses c ON c.num = l.pre_req_num WHERE l.course_num = course""",
    """courses_requiring(course BIGINT) RETURNS TABLE (num BIGINT, name STRING)
    COMMENT 'Courses that directly require a course'
    RETURN SELECT c.num, c.name FROM course_links l JOIN courses c ON c.num = l.course_num WHERE l.pre_req_num = course""",
)

MEALS_PER_TARGET = """
SELECT r.position, r.sport, r.hours_before_game, count(m.mid) AS n_meals
FROM (SELECT DISTINCT position, sport, hours_before_game FROM ratios) r
LEFT JOIN LATERAL meals_for_ratio(r.position, r.sport, r.hours_before_game, {threshold:d}) m
GROUP BY r.position, r.sport, r.hours_before_game
"""


def _create(spark: SparkSession, routines: tuple[str, ...]) -> None:
    for routine in routines:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {routine}")


def register_meal_routines(spark: SparkSession, source_dir: str) -> None:
    """Make average_calories, macro_percentages_of_meal, meals_for_ratio and named_meals_for_ratio callable.

    They read the temporary views ``ratios``, ``ratio_targets``, ``meal_shares``,
    ``named_meal_shares`` and ``athlete_calories``, which this sets up over the tables of
    ``source_dir``. Views are evaluated by each statement, so answers follow the tables.
    """
    ratios, shares = read_table(spark, source_dir, "ratios"), meals.run_macro_percentages(spark, source_dir)
    ratios.createOrReplaceTempView("ratios")
    meals.ratio_targets(ratios).createOrReplaceTempView("ratio_targets")
    shares.createOrReplaceTempView("meal_shares")
    meals.named_meals(shares, read_table(spark, source_dir, "meals")).createOrReplaceTempView("named_meal_shares")
    meals.run_average_calories(spark, source_dir).createOrReplaceTempView("athlete_calories")
    _create(spark, MEAL_ROUTINES)


def register_course_routines(courses: DataFrame, prerequisites: DataFrame) -> None:
    """Make prerequisites_of and courses_requiring callable over these tables (views ``courses`` and ``course_links``)."""
    courses.select("num", "name").createOrReplaceTempView("courses")
    prerequisites.select("course_num", "pre_req_num").distinct().createOrReplaceTempView("course_links")
    _create(courses.sparkSession, COURSE_ROUTINES)


def meals_per_target(spark: SparkSession, threshold: int = 20) -> DataFrame:
    """Number of meals that fit each target ratio, asked through the registered SQL functions."""
    return spark.sql(MEALS_PER_TARGET.format(threshold=threshold))
