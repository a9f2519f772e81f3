"""A catalogue that took changes equals one built afresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewise.plans import catalog_changes, meals
from platewise.sources.tables import read_tables
from tests.compare import rows_of


def test_batches_equal_a_rebuild(spark, odd_dir, tmp_path):
    """Made-up changes: meals lose all lines, gain their first ones, or get other servings, in two batches."""
    lines, ingredients, names = read_tables(spark, odd_dir, meals.RECIPE_TABLES).values()
    all_lines = catalog_changes.lines_by_ingredient(lines)
    path = str(tmp_path / "catalog")
    catalog_changes.create_catalog(path, lines.where("mid % 5 <> 1"), ingredients, names)
    none = F.filter("servings", lambda x: F.lit(False))
    three = F.array(F.struct(F.lit(3).cast("decimal(12,4)").alias("number_of_servings")))
    first = all_lines.where("mid % 5 in (0, 1)").withColumn("servings", F.when(F.col("mid") % 5 == 0, none).otherwise(F.col("servings")))
    second = all_lines.where("mid % 5 in (1, 2) and iid % 2 = 0").withColumn("servings", three)
    for batch, changes in ((1, first), (2, second), (1, first), (2, second)):  # the repeats change nothing
        catalog_changes.apply_recipe_changes(path, batch, changes, ingredients, names)
    servings = F.when(F.col("mid").isNotNull() & (F.col("mid") % 5).isin(1, 2) & (F.col("iid") % 2 == 0), F.lit(3).cast("decimal(12,4)"))
    now = lines.where("mid % 5 <> 0").withColumn("number_of_servings", F.coalesce(servings, "number_of_servings"))
    assert rows_of(catalog_changes.read_catalog(spark, path)) == rows_of(meals.meal_nutrition(now, ingredients, names))
    stored = spark.read.parquet(f"{path}/nutrition/batch=2")
    assert stored.where("mid % 5 in (0, 3, 4)").isEmpty() and not stored.isEmpty()
