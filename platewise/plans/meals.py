"""Recipes and nutrition: recipe lines, scaled nutrients, per-meal rollups, macro shares and
matching meals to a position's target macronutrient ratio.

The recipe tables grow with the catalogue, so every join here is a shuffle join on ``mid``
unless AQE measures a side small enough to broadcast. Only ``ingredients`` (a reference
table of bounded size) is broadcast unconditionally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.expressions import EXACT, round_half_away_ratio, scaled, within
from platewise.operators.relational import hot_keys, join_on_hot_key
from platewise.sources.tables import read_tables

MEASURES = ["calories", "protein_grams", "carb_grams", "fat_grams"]
LINE_COLUMNS = ["mid", "meal_name", "iid", "ingredient_name"]
PERCENTAGES = ["protein_percentage", "fat_percentage", "carb_percentage"]


def lines_with_ingredients(ingredients_in_meals: DataFrame, ingredients: DataFrame,
                            meals: DataFrame) -> DataFrame:
    """Distinct recipe lines with servings, ingredient attributes and meal name.

    The lines are hash-partitioned on ``mid`` once; the de-duplication and the join to
    ``meals`` both reuse that partitioning, so the fact side is shuffled a single time.
    """
    lines = ingredients_in_meals.select("iid", "mid", "number_of_servings")
    lines = lines.repartition("mid").distinct()
    ingredient_cols = ingredients.select(
        "iid", F.col("name").alias("ingredient_name"), "base_serving_size",
        "base_serving_unit", *MEASURES)
    meal_names = meals.select("mid", F.col("name").alias("meal_name"))
    return (lines.join(F.broadcast(ingredient_cols), "iid")
            .join(meal_names, "mid"))


def meal_ingredients(ingredients_in_meals: DataFrame, ingredients: DataFrame,
                     meals: DataFrame) -> DataFrame:
    """Every recipe line of every meal with the ingredient's unscaled base nutrients."""
    joined = lines_with_ingredients(ingredients_in_meals, ingredients, meals)
    return joined.select(*LINE_COLUMNS, "base_serving_size", "base_serving_unit", *MEASURES)


def _scaled_lines(ingredients_in_meals: DataFrame, ingredients: DataFrame, meals: DataFrame,
                  fallback: bool) -> DataFrame:
    joined = lines_with_ingredients(ingredients_in_meals, ingredients, meals)
    servings = F.col("number_of_servings")
    return joined.select(
        *LINE_COLUMNS,
        scaled("base_serving_size", servings, fallback).alias("number_of_servings"),
        "base_serving_unit",
        *[scaled(m, servings, fallback).alias(m) for m in MEASURES],
    )


def meal_ingredients_scaled(ingredients_in_meals: DataFrame, ingredients: DataFrame,
                            meals: DataFrame) -> DataFrame:
    """Recipe lines with size and nutrients times servings; NULL servings keeps the base value.

    The output column ``number_of_servings`` is the scaled serving size (servings times base
    size), not a count.
    """
    return _scaled_lines(ingredients_in_meals, ingredients, meals, fallback=True)


def meal_ingredients_nullable(ingredients_in_meals: DataFrame, ingredients: DataFrame,
                              meals: DataFrame) -> DataFrame:
    """As :func:`meal_ingredients_scaled`, but a variable-quantity line stays NULL."""
    return _scaled_lines(ingredients_in_meals, ingredients, meals, fallback=False)


def meal_nutrition_from_lines(scaled_lines: DataFrame) -> DataFrame:
    """Per-meal rollup of scaled recipe lines: line count and exact nutrient totals.

    Grouping on (mid, meal_name) reuses the lines' partitioning on ``mid``. Each addend is
    narrowed to decimal(30,8) before the three macros are added, so the sum keeps all eight
    decimals instead of Spark dropping a digit of scale for overflow headroom.
    """
    def narrow(c: str):
        return F.col(c).cast("decimal(30,8)")

    macros = narrow("protein_grams") + narrow("carb_grams") + narrow("fat_grams")
    return (scaled_lines.groupBy("mid", "meal_name")
            .agg(F.count(F.lit(1)).alias("number_of_ingredients"),
                 F.sum("calories").cast(EXACT).alias("total_calories"),
                 F.sum("protein_grams").cast(EXACT).alias("total_protein_grams"),
                 F.sum("carb_grams").cast(EXACT).alias("total_carb_grams"),
                 F.sum("fat_grams").cast(EXACT).alias("total_fat_grams"),
                 F.sum(macros).cast(EXACT).alias("total_macros")))


def meal_nutrition(ingredients_in_meals: DataFrame, ingredients: DataFrame,
                   meals: DataFrame) -> DataFrame:
    """Per-meal nutrition over the scaled lines; meals without lines are absent."""
    return meal_nutrition_from_lines(
        meal_ingredients_scaled(ingredients_in_meals, ingredients, meals))


def macro_percentages_from_nutrition(nutrition: DataFrame) -> DataFrame:
    """Each macro's share of the meal's total macro grams, in percent.

    A meal whose total is zero (only zero-macro ingredients) gets NULL shares rather than
    failing the whole job on a division by zero.
    """
    total = F.col("total_macros")

    def share(c: str):
        return F.when(total != 0, F.col(c).cast("double") / total.cast("double") * 100)

    return nutrition.select(
        "mid",
        share("total_protein_grams").alias("protein_percentage"),
        share("total_fat_grams").alias("fat_percentage"),
        share("total_carb_grams").alias("carb_percentage"),
    )


def macro_percentages(ingredients_in_meals: DataFrame, ingredients: DataFrame,
                      meals: DataFrame) -> DataFrame:
    return macro_percentages_from_nutrition(
        meal_nutrition(ingredients_in_meals, ingredients, meals))


def macro_percentages_of_meals(percentages: DataFrame, meal_ids: DataFrame) -> DataFrame:
    """Percentages of every meal id in ``meal_ids`` (column ``mid``); unknown ids give no row."""
    return percentages.join(meal_ids.select("mid").distinct(), "mid", "left_semi")


def ratio_targets(ratios: DataFrame, corrected_fat: bool = False) -> DataFrame:
    """Target macro percentages per (position, sport, hours_before_game).

    By default the fat target is computed from the carbs multiplier, which is how these
    targets have always been published; ``corrected_fat=True`` uses the fat multiplier.
    Rows whose multipliers sum to zero have no target. Repeated ratio rows are copies and
    count once.
    """
    keys = ["position", "sport", "hours_before_game"]
    carbs, protein, fat = (F.col(c).cast("double") for c in
                           ("carbs_multiplier", "protein_multiplier", "fat_multiplier"))
    total = F.col("carbs_multiplier") + F.col("protein_multiplier") + F.col("fat_multiplier")
    total_d = total.cast("double")
    return (ratios.where(total > 0)
            .select(*keys,
                    (carbs / total_d * 100).alias("carb_target"),
                    (protein / total_d * 100).alias("protein_target"),
                    ((fat if corrected_fat else carbs) / total_d * 100).alias("fat_target"))
            .distinct())


def match_targets(percentages: DataFrame, targets: DataFrame, threshold: float) -> DataFrame:
    """All (target, meal) pairs within ``threshold`` on all three percentages (strictly).

    A three-dimensional band join written as an equi-join: meals fall into square bins of
    side ``threshold`` on (carb, protein); each target is copied to every bin its band can
    touch (a margin of one bin absorbs floating-point edge effects), and the exact test on
    all three axes runs after the join. Targets come from the bounded ratios table, so
    their binned copies are broadcast; meals are never shuffled and no pairs outside the
    neighbouring bins are formed.
    """
    target_keys = [c for c in targets.columns
                   if c not in {"carb_target", "protein_target", "fat_target"}]
    if threshold <= 0:
        # No absolute difference is below a non-positive threshold.
        empty = targets.select(*target_keys).withColumn("mid", F.lit(None).cast("bigint"))
        return empty.where(F.lit(False))
    width = float(threshold)

    def bins(target: str):
        low = F.floor((F.col(target) - width) / width) - 1
        high = F.floor((F.col(target) + width) / width) + 1
        return F.explode(F.sequence(low.cast("bigint"), high.cast("bigint")))

    binned_targets = (targets.withColumn("_cb", bins("carb_target"))
                      .withColumn("_pb", bins("protein_target")))
    meal_bins = (percentages
                 .where(F.col("protein_percentage").isNotNull()
                        & F.col("fat_percentage").isNotNull()
                        & F.col("carb_percentage").isNotNull())
                 .withColumn("_cb", F.floor(F.col("carb_percentage") / width).cast("bigint"))
                 .withColumn("_pb", F.floor(F.col("protein_percentage") / width).cast("bigint")))
    matched = meal_bins.join(F.broadcast(binned_targets), ["_cb", "_pb"]).where(
        within(F.col("carb_percentage"), F.col("carb_target"), width)
        & within(F.col("protein_percentage"), F.col("protein_target"), width)
        & within(F.col("fat_percentage"), F.col("fat_target"), width))
    return matched.select(*target_keys, "mid")


def meals_for_ratio(percentages: DataFrame, ratios: DataFrame, position: str, sport: str,
                    hours_before_game: int, threshold: float,
                    corrected_fat: bool = False) -> DataFrame:
    """Meals whose three macro percentages lie strictly within ``threshold`` of the target.

    No ratios row for the triple, or multipliers summing to zero, gives no rows.
    """
    chosen = ratios.where((F.col("position") == position) & (F.col("sport") == sport)
                          & (F.col("hours_before_game") == hours_before_game))
    targets = ratio_targets(chosen, corrected_fat).drop("position", "sport", "hours_before_game")
    return match_targets(percentages, targets, threshold).select("mid").distinct()


def meal_target_matches(percentages: DataFrame, ratios: DataFrame, threshold: float,
                        corrected_fat: bool = False) -> DataFrame:
    """Every ratios row matched against every meal: one row per (target, mid) within threshold."""
    return match_targets(percentages, ratio_targets(ratios, corrected_fat), threshold)


def named_meals(meal_ids: DataFrame, meals: DataFrame) -> DataFrame:
    return meal_ids.join(meals.select("mid", "name"), "mid")


def average_calories(athletes: DataFrame, selections: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Mean calories of the meals in each athlete's selection rows, rounded half away from zero.

    Every raw selection row counts (repeats and changed choices too). Rows are first counted
    per (athlete, meal), which also collapses repeated rows before any shuffle on the meal;
    the join to the nutrition rollup is salted because one meal carries a large share of all
    selections. The mean is rounded exactly from the decimal sum.
    """
    counts = (selections.where(F.col("mid").isNotNull())
              .groupBy("athlete_pid", "mid").agg(F.count(F.lit(1)).alias("n")))
    calories = nutrition.where(F.col("total_calories").isNotNull()).select("mid", "total_calories")
    hot = hot_keys(selections.select("mid").where(F.col("mid").isNotNull()), ["mid"])
    weighted = join_on_hot_key(counts, calories, ["mid"], "inner", hot=hot)
    contribution = (F.col("total_calories").cast("decimal(28,8)")
                    * F.col("n").cast("decimal(9,0)"))
    per_athlete = (weighted.groupBy("athlete_pid")
                   .agg(F.sum(contribution).alias("_s"), F.sum("n").alias("_n")))
    keys = athletes.select(F.col("pid").alias("athlete_pid")).where(
        F.col("athlete_pid").isNotNull()).distinct()
    return (keys.join(per_athlete, "athlete_pid", "left")
            .select("athlete_pid",
                    round_half_away_ratio(F.col("_s"), F.col("_n")).alias("average_calories")))


def athlete_profiles(people: DataFrame, athletes: DataFrame) -> DataFrame:
    """One row per athlete with a person record: person columns then athlete attributes."""
    return (people.distinct().join(athletes, "pid")
            .select("pid", "first_name", "last_name", "email", "birthdate", "gender",
                    "height_inches", "weight_pounds"))


def coach_profiles(people: DataFrame, deliveries: DataFrame) -> DataFrame:
    """People who placed at least one team order, with all person columns.

    There is no coach table among the raw tables; a coach is whoever placed an order
    (``deliveries.order_placed_by_pid``), which is how orders are defined.
    """
    placers = deliveries.select(F.col("order_placed_by_pid").alias("pid")).distinct()
    return people.distinct().join(placers, "pid", "left_semi")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.

RECIPE_TABLES = ["ingredients_in_meals", "ingredients", "meals"]


def _recipe(spark: SparkSession, source_dir: str):
    t = read_tables(spark, source_dir, RECIPE_TABLES)
    return t["ingredients_in_meals"], t["ingredients"], t["meals"]


def run_meal_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    return meal_ingredients(*_recipe(spark, source_dir))


def run_meal_ingredients_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    return meal_ingredients_scaled(*_recipe(spark, source_dir))


def run_meal_ingredients_nullable(spark: SparkSession, source_dir: str) -> DataFrame:
    return meal_ingredients_nullable(*_recipe(spark, source_dir))


def run_meal_nutrition(spark: SparkSession, source_dir: str) -> DataFrame:
    return meal_nutrition(*_recipe(spark, source_dir))


def run_macro_percentages(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro_percentages(*_recipe(spark, source_dir))


def run_macro_percentages_of_meal(spark: SparkSession, source_dir: str, mid: int = 1) -> DataFrame:
    """One meal's percentages; the id filter is pushed below the rollup to the recipe scan."""
    pct = run_macro_percentages(spark, source_dir)
    return pct.where(F.col("mid") == F.lit(mid)).select(*PERCENTAGES)


def run_average_calories(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["athletes", "selections"])
    return average_calories(t["athletes"], t["selections"], run_meal_nutrition(spark, source_dir))


def run_meals_for_ratio(spark: SparkSession, source_dir: str, position: str = "Prop",
                        sport: str = "Rugby", hours_before_game: int = 1,
                        threshold: float = 15, corrected_fat: bool = False) -> DataFrame:
    ratios = read_tables(spark, source_dir, ["ratios"])["ratios"]
    return meals_for_ratio(run_macro_percentages(spark, source_dir), ratios, position, sport,
                           hours_before_game, threshold, corrected_fat)


def run_named_meals_for_ratio(spark: SparkSession, source_dir: str, position: str = "Prop",
                              sport: str = "Rugby", hours_before_game: int = 1,
                              threshold: float = 15) -> DataFrame:
    meals = read_tables(spark, source_dir, ["meals"])["meals"]
    ids = run_meals_for_ratio(spark, source_dir, position, sport, hours_before_game, threshold)
    return named_meals(ids, meals)


def run_meal_target_matches(spark: SparkSession, source_dir: str, threshold: float = 5) -> DataFrame:
    ratios = read_tables(spark, source_dir, ["ratios"])["ratios"]
    return meal_target_matches(run_macro_percentages(spark, source_dir), ratios, threshold)


def run_athlete_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["people", "athletes"])
    return athlete_profiles(t["people"], t["athletes"])


def run_coach_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["people", "deliveries"])
    return coach_profiles(t["people"], t["deliveries"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent
# statement of what each query returns.

_LINES_SQL = """
WITH lines AS (SELECT DISTINCT iid, mid, number_of_servings FROM ingredients_in_meals),
joined AS (
  SELECT l.mid, m.name AS meal_name, l.iid, i.name AS ingredient_name, l.number_of_servings AS s,
         i.base_serving_size, i.base_serving_unit, i.calories, i.protein_grams, i.carb_grams, i.fat_grams
  FROM lines l JOIN ingredients i ON i.iid = l.iid JOIN meals m ON m.mid = l.mid)
"""

MEAL_INGREDIENTS_SQL = _LINES_SQL + """
SELECT mid, meal_name, iid, ingredient_name, base_serving_size, base_serving_unit,
       calories, protein_grams, carb_grams, fat_grams FROM joined
"""

_SCALED_SELECT = """
SELECT mid, meal_name, iid, ingredient_name,
  CAST({f}(s * base_serving_size{b}) AS DECIMAL(38,8)) AS number_of_servings, base_serving_unit,
  CAST({f}(s * calories{c}) AS DECIMAL(38,8)) AS calories,
  CAST({f}(s * protein_grams{p}) AS DECIMAL(38,8)) AS protein_grams,
  CAST({f}(s * carb_grams{cb}) AS DECIMAL(38,8)) AS carb_grams,
  CAST({f}(s * fat_grams{ft}) AS DECIMAL(38,8)) AS fat_grams
FROM joined
"""

MEAL_INGREDIENTS_SCALED_SQL = _LINES_SQL + _SCALED_SELECT.format(
    f="COALESCE", b=", base_serving_size", c=", calories", p=", protein_grams",
    cb=", carb_grams", ft=", fat_grams")

MEAL_INGREDIENTS_NULLABLE_SQL = _LINES_SQL + _SCALED_SELECT.format(
    f="", b="", c="", p="", cb="", ft="")

MEAL_NUTRITION_SQL = "WITH scaled AS (" + MEAL_INGREDIENTS_SCALED_SQL + """)
SELECT mid, meal_name, count(*) AS number_of_ingredients,
  CAST(sum(calories) AS DECIMAL(38,8)) AS total_calories,
  CAST(sum(protein_grams) AS DECIMAL(38,8)) AS total_protein_grams,
  CAST(sum(carb_grams) AS DECIMAL(38,8)) AS total_carb_grams,
  CAST(sum(fat_grams) AS DECIMAL(38,8)) AS total_fat_grams,
  CAST(sum(protein_grams + carb_grams + fat_grams) AS DECIMAL(38,8)) AS total_macros
FROM scaled GROUP BY mid, meal_name
"""

MACRO_PERCENTAGES_SQL = "WITH nutrition AS (" + MEAL_NUTRITION_SQL + """)
SELECT mid,
  CASE WHEN total_macros <> 0 THEN CAST(total_protein_grams AS DOUBLE) / CAST(total_macros AS DOUBLE) * 100 END AS protein_percentage,
  CASE WHEN total_macros <> 0 THEN CAST(total_fat_grams AS DOUBLE) / CAST(total_macros AS DOUBLE) * 100 END AS fat_percentage,
  CASE WHEN total_macros <> 0 THEN CAST(total_carb_grams AS DOUBLE) / CAST(total_macros AS DOUBLE) * 100 END AS carb_percentage
FROM nutrition
"""

MACRO_PERCENTAGES_OF_MEAL_SQL = "WITH pct AS (" + MACRO_PERCENTAGES_SQL + """)
SELECT protein_percentage, fat_percentage, carb_percentage FROM pct WHERE mid = 1
"""

AVERAGE_CALORIES_SQL = "WITH nutrition AS (" + MEAL_NUTRITION_SQL + """),
per AS (
  SELECT s.athlete_pid, sum(n.total_calories) AS total, count(*) AS cnt
  FROM selections s JOIN nutrition n ON n.mid = s.mid
  WHERE n.total_calories IS NOT NULL GROUP BY s.athlete_pid)
SELECT a.pid AS athlete_pid,
  CAST(CASE WHEN p.cnt IS NULL THEN NULL
       ELSE sign(p.total) * floor((2 * abs(p.total) + p.cnt) / (2 * p.cnt)) END AS BIGINT) AS average_calories
FROM (SELECT DISTINCT pid FROM athletes WHERE pid IS NOT NULL) a LEFT JOIN per p ON p.athlete_pid = a.pid
"""

_TARGETS_SQL = """
targets AS (
  SELECT DISTINCT position, sport, hours_before_game,
    CAST(carbs_multiplier AS DOUBLE) / CAST(carbs_multiplier + protein_multiplier + fat_multiplier AS DOUBLE) * 100 AS carb_target,
    CAST(protein_multiplier AS DOUBLE) / CAST(carbs_multiplier + protein_multiplier + fat_multiplier AS DOUBLE) * 100 AS protein_target,
    CAST(carbs_multiplier AS DOUBLE) / CAST(carbs_multiplier + protein_multiplier + fat_multiplier AS DOUBLE) * 100 AS fat_target
  FROM ratios WHERE carbs_multiplier + protein_multiplier + fat_multiplier > 0 {where})
"""

_MATCH_SQL = """
SELECT DISTINCT {cols} FROM pct p JOIN targets t
  ON abs(p.carb_percentage - t.carb_target) < {th}
 AND abs(p.protein_percentage - t.protein_target) < {th}
 AND abs(p.fat_percentage - t.fat_target) < {th}
"""

MEALS_FOR_RATIO_SQL = ("WITH pct AS (" + MACRO_PERCENTAGES_SQL + "), "
                       + _TARGETS_SQL.format(where="AND position = 'Prop' AND sport = 'Rugby' AND hours_before_game = 1")
                       + _MATCH_SQL.format(cols="p.mid", th=15))

NAMED_MEALS_FOR_RATIO_SQL = ("WITH ids AS (" + MEALS_FOR_RATIO_SQL + ")\n"
                             "SELECT ids.mid, m.name FROM ids JOIN meals m ON m.mid = ids.mid")

MEAL_TARGET_MATCHES_SQL = ("WITH pct AS (" + MACRO_PERCENTAGES_SQL + "), "
                           + _TARGETS_SQL.format(where="")
                           + _MATCH_SQL.format(cols="t.position, t.sport, t.hours_before_game, p.mid", th=5))

ATHLETE_PROFILES_SQL = """
SELECT p.pid, p.first_name, p.last_name, p.email, a.birthdate, a.gender, a.height_inches, a.weight_pounds
FROM (SELECT DISTINCT * FROM people) p JOIN athletes a ON a.pid = p.pid
"""

COACH_PROFILES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM people) p
WHERE p.pid IN (SELECT order_placed_by_pid FROM deliveries)
"""
