"""A stored nutrition catalogue that takes batches of recipe changes without being rebuilt.

The catalogue is a folder with two tables, ``lines`` and ``nutrition``. Each batch adds a part
to both, named by its number, with the state of what it changed; the newest state of a recipe
line or meal counts. Nothing stored earlier is rewritten. Applying a batch again replaces its
own part, so an interrupted one is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.plans.meals import meal_nutrition

LINES = "mid bigint, iid bigint, servings array<struct<number_of_servings:decimal(12,4)>>, batch int"
NUTRITION = ("mid bigint, meal_name string, number_of_ingredients bigint, total_calories decimal(38,8), total_protein_grams decimal(38,8), "
             "total_carb_grams decimal(38,8), total_fat_grams decimal(38,8), total_macros decimal(38,8), batch int")


def lines_by_ingredient(ingredients_in_meals: DataFrame) -> DataFrame:
    """One row per meal and ingredient with the ``servings`` of its distinct lines (repeated keys have several)."""
    return ingredients_in_meals.groupBy("mid", "iid").agg(F.collect_set(F.struct("number_of_servings")).alias("servings"))


def _write_nutrition(path: str, batch: int, lines: DataFrame, touched: DataFrame | None, ingredients: DataFrame, meals: DataFrame) -> None:
    recipe = lines.select("mid", "iid", F.explode("servings").alias("line")).select("iid", "mid", "line.number_of_servings")
    nutrition = meal_nutrition(recipe, ingredients, meals)
    if touched is not None:  # a meal left without lines keeps its id with nothing else
        nutrition = touched.join(nutrition, "mid", "left")
    nutrition.write.mode("overwrite").parquet(f"{path}/nutrition/batch={batch}")


def create_catalog(path: str, ingredients_in_meals: DataFrame, ingredients: DataFrame, meals: DataFrame) -> None:
    """Store recipe lines and nutrition of all meals as batch 0 of a new catalogue at ``path``."""
    spark = ingredients_in_meals.sparkSession
    lines_by_ingredient(ingredients_in_meals).write.mode("overwrite").parquet(f"{path}/lines/batch=0")
    _write_nutrition(path, 0, spark.read.schema(LINES).parquet(f"{path}/lines").where("batch = 0"), None, ingredients, meals)


def apply_recipe_changes(path: str, batch: int, changes: DataFrame, ingredients: DataFrame, meals: DataFrame) -> None:
    """Carry ``changes`` into the catalogue at ``path`` as batch number ``batch`` (1, 2, ...).

    ``changes`` has one row per meal and ingredient, with the ``servings`` that its lines have from
    now on; an empty array removes them. Only the meals concerned are summed again.
    """
    if batch < 1:
        raise ValueError("batches of changes are numbered from 1")
    spark = changes.sparkSession
    changes.select("mid", "iid", "servings").write.mode("overwrite").parquet(f"{path}/lines/batch={batch}")
    touched = spark.read.schema(LINES).parquet(f"{path}/lines").where(F.col("batch") == batch).select("mid").distinct()
    known = spark.read.schema(LINES).parquet(f"{path}/lines").join(touched, "mid", "left_semi").where(F.col("batch") <= batch)
    state = known.groupBy("mid", "iid").agg(F.max_by("servings", "batch").alias("servings"))
    _write_nutrition(path, batch, state, touched, ingredients, meals)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Nutrition of every meal that has recipe lines, with all batches applied."""
    parts = spark.read.schema(NUTRITION).parquet(f"{path}/nutrition")
    state = F.struct(*[c for c in parts.columns if c not in {"mid", "batch"}])
    newest = parts.groupBy("mid").agg(F.max_by(state, "batch").alias("state")).select("mid", "state.*")
    return newest.where(F.col("number_of_ingredients").isNotNull())
