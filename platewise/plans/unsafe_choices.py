"""Chosen meals that break the athlete's dietary needs, each with the allowed meal most like it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.expressions import timestamp_literal
from platewise.operators.relational import join_on_hot_key, partitions_for
from platewise.plans import choices, meals as meal_plans, needs as need_plans
from platewise.plans.recommendations import WHOLE, best_meals, menu_of_each_need, whole
from platewise.sources.tables import read_tables
from platewise.sources.workspace import stored

AS_OF = "2026-01-01 00:00:00"
QUESTION = ["hours_before_game", "needs", "chosen_mid"]
PARTS = {"protein": "total_protein_grams", "fat": "total_fat_grams", "carbs": "total_carb_grams", "multiplier_sum": "total_macros"}


def unsafe_choices(selections: DataFrame, coming: DataFrame, accommodative: DataFrame, accommodations: DataFrame) -> DataFrame:
    """Current choices for the ``coming`` deliveries that leave a need of the athlete unmet, with ``missing`` needs."""
    needs = (accommodations.where(F.col("accommodation").isNotNull()).groupBy("athlete_pid")
             .agg(F.array_sort(F.collect_set("accommodation")).alias("needs")))
    satisfied = accommodative.groupBy("mid").agg(F.collect_set("accommodation").alias("satisfied"))
    chosen = (choices.current_selections(selections, partitions_for(selections)).where(F.col("mid").isNotNull())
              .join(coming.select("did", "hours_before_game"), "did").join(needs, "athlete_pid")
              .select("did", "athlete_pid", "mid", "hours_before_game", "needs"))
    checked = join_on_hot_key(chosen, satisfied, ["mid"], "left", hot=choices.hot_meals(selections))
    missing = F.array_except("needs", F.coalesce("satisfied", need_plans.no_needs()))
    return checked.withColumn("missing", missing).where(F.size("missing") > 0).drop("satisfied")


def with_replacements(unsafe: DataFrame, timeframes: DataFrame, accommodative: DataFrame, nutrition: DataFrame) -> DataFrame:
    """``unsafe`` with the meal on the athlete's menu whose macro percentages are nearest to the chosen meal's.

    Choices of one meal with equal needs and eating time share one search. ``unsafe`` and
    ``nutrition`` are read several times, so they should be stored tables.
    """
    unsafe = unsafe.withColumnRenamed("mid", "chosen_mid")
    target = nutrition.where("total_macros <> 0").select(
        F.col("mid").alias("chosen_mid"), *[whole(total, 8).cast(WHOLE).alias(part) for part, total in PARTS.items()])
    questions = unsafe.select(*QUESTION).distinct().join(target, "chosen_mid").checkpoint()
    menus = menu_of_each_need(questions, timeframes, accommodative, nutrition).checkpoint()
    best = best_meals(questions, menus, 1, QUESTION, ("protein", "fat", "carbs")).select(*QUESTION, F.col("mid").alias("replacement_mid"), "gap")
    return join_on_hot_key(unsafe, best, QUESTION, "left").select(
        "did", "athlete_pid", F.col("chosen_mid").alias("mid"), F.array_join("missing", ", ").alias("missing"), "replacement_mid", "gap")


def run_unsafe_selections(spark: SparkSession, source_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    t = read_tables(spark, source_dir, ["selections", "deliveries", "ingredients_in_meals", "ingredients", "meals", "meal_timeframes",
                                        "accommodative_meals", "athlete_accommodations"])
    coming = t["deliveries"].where(F.col("event_time") > timestamp_literal(as_of))
    unsafe = stored(unsafe_choices(t["selections"], coming, t["accommodative_meals"], t["athlete_accommodations"]), "unsafe_choices")
    nutrition = stored(meal_plans.meal_nutrition(t["ingredients_in_meals"], t["ingredients"], t["meals"]), "meal_nutrition")
    return with_replacements(unsafe, t["meal_timeframes"], t["accommodative_meals"], nutrition)


UNSAFE_SELECTIONS_SQL = """
WITH cur AS (SELECT athlete_pid, did, mid FROM selections
  QUALIFY row_number() OVER (PARTITION BY athlete_pid, did ORDER BY made_at DESC, mid DESC NULLS LAST) = 1),
need AS (SELECT DISTINCT athlete_pid, accommodation AS a FROM athlete_accommodations),
bad AS (SELECT c.did, c.athlete_pid, c.mid, d.hours_before_game, string_agg(n.a, ', ' ORDER BY n.a) AS missing
  FROM cur c JOIN deliveries d ON d.did = c.did AND d.event_time > TIMESTAMP '2026-01-01 00:00:00' JOIN need n ON n.athlete_pid = c.athlete_pid
  WHERE c.mid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accommodative_meals x WHERE x.mid = c.mid AND x.accommodation = n.a) GROUP BY ALL),
share AS (SELECT l.mid, sum(coalesce(l.number_of_servings, 1) * i.protein_grams) AS p, sum(coalesce(l.number_of_servings, 1) * i.fat_grams) AS f,
    sum(coalesce(l.number_of_servings, 1) * i.carb_grams) AS c
  FROM (SELECT DISTINCT * FROM ingredients_in_meals) l JOIN ingredients i USING (iid) JOIN meals m ON m.mid = l.mid GROUP BY l.mid),
pct AS (SELECT mid, 100.0 * p / (p + f + c) AS p, 100.0 * f / (p + f + c) AS f, 100.0 * c / (p + f + c) AS c FROM share WHERE p + f + c <> 0),
found AS (SELECT b.did, b.athlete_pid, s.mid AS replacement_mid, round(greatest(abs(s.p - o.p), abs(s.f - o.f), abs(s.c - o.c)), 6) AS gap
  FROM bad b JOIN pct o ON o.mid = b.mid JOIN (SELECT DISTINCT * FROM meal_timeframes) t USING (hours_before_game) JOIN pct s ON s.mid = t.mid
  WHERE NOT EXISTS (SELECT 1 FROM need n WHERE n.athlete_pid = b.athlete_pid
    AND NOT EXISTS (SELECT 1 FROM accommodative_meals x WHERE x.mid = s.mid AND x.accommodation = n.a))
  QUALIFY row_number() OVER (PARTITION BY b.did, b.athlete_pid ORDER BY gap, s.mid) = 1)
SELECT b.did, b.athlete_pid, b.mid, b.missing, f.replacement_mid, f.gap FROM bad b LEFT JOIN found f USING (did, athlete_pid)
"""
