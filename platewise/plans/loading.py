"""Loading jobs: validated appends, quarantining loads of the raw feed and tables, the
stored current-choice table, and publishing the nutrition catalogue.

Every job writes below a folder it is given or, by default, a folder below the cluster's
``spark.checkpoint.dir``; outputs are read back from storage so callers see what was
written, and the written tables cut the lineage of later steps.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas
from platewise.operators import load, quality
from platewise.operators.relational import hot_keys, join_on_hot_key
from platewise.plans import audits, choices, meals
from platewise.sources.tables import read_table, read_tables
from platewise.sources.workspace import checkpoint_root, new_work_dir

ROSTER_SCHEMA = schemas.MEAL_TABLES["roster"]
RECIPE_DEFAULTS = {"number_of_servings": 1}


# ---------------------------------------------------------------------------------------
# Roster: the rules a batch must pass before it is appended.

def roster_rules(teams: DataFrame, sport_positions: DataFrame, athletes: DataFrame) -> dict:
    """Rules for roster batches; each maps (batch, current target) to violating rows."""
    def invalid_position(batch: DataFrame, target: DataFrame) -> DataFrame:
        return audits.roster_position_violations(batch, teams, sport_positions)

    def unknown_athlete(batch: DataFrame, target: DataFrame) -> DataFrame:
        return batch.join(athletes.select(F.col("pid").alias("athlete_pid")), "athlete_pid", "left_anti")

    def unknown_team(batch: DataFrame, target: DataFrame) -> DataFrame:
        return batch.join(teams.select("tid"), "tid", "left_anti")

    def repeated_membership(batch: DataFrame, target: DataFrame) -> DataFrame:
        both = batch.select("athlete_pid", "tid").unionByName(target.select("athlete_pid", "tid"))
        return quality.primary_key_violations(both, ["athlete_pid", "tid"])

    def missing_value(batch: DataFrame, target: DataFrame) -> DataFrame:
        return batch.where(F.col("athlete_pid").isNull() | F.col("tid").isNull() | F.col("position").isNull())

    return {"invalid_position": invalid_position, "unknown_athlete": unknown_athlete,
            "unknown_team": unknown_team, "repeated_membership": repeated_membership,
            "missing_value": missing_value}


def append_roster(spark: SparkSession, target_path: str, batch: DataFrame, teams: DataFrame,
                  sport_positions: DataFrame, athletes: DataFrame) -> DataFrame:
    """Append roster rows only if the whole batch passes every roster rule.

    Raises :class:`platewise.operators.load.ValidationError` and writes nothing otherwise.
    Only one writer may append to a target at a time; Parquet has no transactions.
    """
    return load.validated_append(spark, target_path, batch, roster_rules(teams, sport_positions, athletes),
                                 ROSTER_SCHEMA)


# ---------------------------------------------------------------------------------------
# Recipe lines arriving without a servings column.

def recipe_lines_with_defaults(batch: DataFrame) -> DataFrame:
    """Recipe lines conformed to the table: an omitted servings column becomes 1.

    A servings column that is present keeps its NULLs ("variable quantity").
    """
    return load.conform(batch, schemas.MEAL_TABLES["ingredients_in_meals"], RECIPE_DEFAULTS)


# ---------------------------------------------------------------------------------------
# Selections: quarantine bad references, keep the current choice per key.

def selection_reference_flags(selections: DataFrame, athletes: DataFrame, deliveries: DataFrame,
                              meals_table: DataFrame) -> DataFrame:
    """The feed with a ``reason`` column: NULL for good rows, else the broken references.

    Bad values are found per referencing column first (counted per value, so the hot meal
    is one row), and rows are flagged by joining the small sets of bad values back.
    """
    def bad_values(column: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
        found = quality.orphans(selections, column, parent, parent_col)
        return found.select(F.col("value").alias(column), F.lit(True).alias(flag))

    flagged = (selections
               .join(bad_values("athlete_pid", athletes, "pid", "_bad_athlete"), "athlete_pid", "left")
               .join(bad_values("did", deliveries, "did", "_bad_delivery"), "did", "left"))
    flagged = join_on_hot_key(flagged, bad_values("mid", meals_table, "mid", "_bad_meal"), ["mid"], "left",
                              hot=choices.hot_meals(selections))
    reasons = F.array_compact(F.array(
        F.when(F.col("_bad_athlete"), F.lit("unknown athlete")),
        F.when(F.col("_bad_delivery"), F.lit("unknown delivery")),
        F.when(F.col("_bad_meal"), F.lit("unknown meal"))))
    return (flagged.withColumn("reason", F.when(F.size(reasons) > 0, F.concat_ws("; ", reasons)))
            .select(*choices.SELECTION_COLUMNS, "reason"))


def load_selections(spark: SparkSession, selections: DataFrame, athletes: DataFrame,
                    deliveries: DataFrame, meals_table: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean current-choice table and a quarantine of bad rows; return the clean table.

    The flagged feed is checkpointed once, so both outputs come from the same evaluation.
    Both tables are replaced on every run.
    """
    flagged = selection_reference_flags(selections, athletes, deliveries, meals_table).checkpoint(eager=True)
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    choices.current_selections(good).write.mode("overwrite").parquet(f"{out_dir}/selections")
    return spark.read.schema(schemas.MEAL_TABLES["selections"]).parquet(f"{out_dir}/selections")


def run_validated_selections_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    t = read_tables(spark, source_dir, ["selections", "athletes", "deliveries", "meals"])
    out = out_dir or new_work_dir(spark, "validated_selections_load")
    return load_selections(spark, t["selections"], t["athletes"], t["deliveries"], t["meals"], out)


def upsert_current_selections(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw choices into the stored current-choice table at ``table_dir``.

    Each merge writes a new folder from the newest complete version and the batch. A version
    counts only once Spark has marked it complete, and no folder name is used twice, so a
    merge that was interrupted at any point leaves the table as it was and can be repeated.
    Only one writer may merge at a time.
    """
    schema = schemas.MEAL_TABLES["selections"]
    version, newest = max(_complete_versions(spark, table_dir), default=(0, None))
    stored = spark.read.schema(schema).parquet(newest) if newest else None
    merged = choices.merge_current_selections(stored, batch.select(*choices.SELECTION_COLUMNS))
    path = f"{table_dir}/version={version + 1}-{uuid.uuid4().hex}"
    merged.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _complete_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Number and folder of every version with the mark that Spark writes after its last file."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/version=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [str(mark.getPath().getParent().toString()) for mark in found]
    return [(int(folder.rsplit("version=", 1)[1].split("-")[0]), folder) for folder in folders]


# ---------------------------------------------------------------------------------------
# All raw tables: typed scan, rules, quarantine, clean tables.

def _domain_rules() -> dict:
    """Value domains per table, as (reason, predicate); built per call, as columns need a session."""
    return {
        "athletes": ("gender outside allowed values", F.col("gender").isin(schemas.GENDERS)),
        "deliveries": ("eating time outside allowed hours", F.col("hours_before_game").isin(schemas.EAT_HOURS)),
        "addresses": ("zip code too long",
                      F.length(F.rtrim(F.col("zip_code"))) <= schemas.ZIP_CODE_MAX_LENGTH),
    }


def check_table(name: str, table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The table's distinct rows with a ``reason`` column naming every rule they break.

    Rules: key and required columns present, key not repeated with different values,
    references found in the table of ``parents`` they point to, values inside their domain. NULL references and
    unknown domain results pass, as they would in SQL.
    """
    key = schemas.PRIMARY_KEYS[name]
    rows = table.distinct()
    checks = []
    required = list(dict.fromkeys(key + schemas.REQUIRED_COLUMNS.get(name, [])))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    checks.append(F.when(F.size(missing) > 0, F.concat(F.lit("missing "), F.concat_ws(", ", missing))))
    if name != "selections":
        repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        rows = rows.join(repeated.withColumn("_repeated", F.lit(True)).drop("_n"), key, "left")
        checks.append(F.when(F.col("_repeated"), F.lit("repeated key")))
    for child, column, parent, parent_col in schemas.REFERENCES:
        if child != name:
            continue
        flag = f"_orphan_{column}"
        bad = quality.orphans(table, column, parents[parent], parent_col).select(
            F.col("value").alias(column), F.lit(True).alias(flag))
        hot = hot_keys(table.select(column).where(F.col(column).isNotNull()), [column])
        rows = join_on_hot_key(rows, bad, [column], "left", hot=hot)
        checks.append(F.when(F.col(flag), F.lit(f"unknown {column}")))
    rule = _domain_rules().get(name)
    if rule is not None:
        checks.append(F.when(~rule[1], F.lit(rule[0])))
    reasons = F.array_compact(F.array(*checks))
    out = rows.withColumn("reason", F.when(F.size(reasons) > 0, F.concat_ws("; ", reasons)))
    return out.select(*table.columns, "reason")


def load_raw_tables(spark: SparkSession, source_dir: str, out_dir: str, parallel_tables: int = 4) -> DataFrame:
    """Load all twelve meal-delivery tables, quarantine bad rows and write clean tables.

    For each table the checked rows are checkpointed, bad rows go to
    ``<out_dir>/quarantine/table_name=<t>`` with their reasons (as JSON text, so all tables
    share one quarantine schema), and good rows to ``<out_dir>/<t>``; selections keep one
    current choice per (athlete, delivery). Parents are loaded first and references are checked
    against their clean rows, so no clean row points to a quarantined one. Returns row counts per table and outcome, read
    back from what was written.
    """
    raw = read_tables(spark, source_dir, list(schemas.MEAL_TABLES))

    clean: dict[str, DataFrame] = {}

    def load_one(name: str) -> DataFrame:
        checked = check_table(name, raw[name], clean).checkpoint(eager=True)
        bad = checked.where(F.col("reason").isNotNull())
        (bad.select(F.to_json(F.struct(*raw[name].columns)).alias("row"), "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/table_name={name}"))
        good = checked.where(F.col("reason").isNull()).drop("reason")
        if name == "selections":
            good = choices.current_selections(good)
        good.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(schemas.MEAL_TABLES[name]).parquet(f"{out_dir}/{name}")

    # Tables whose parents are loaded do not depend on each other: submitting their jobs
    # concurrently lets small tables share the cluster instead of each leaving most cores idle.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        while waiting := [name for name in raw if name not in clean]:
            blocked = {child for child, _, parent, _ in schemas.REFERENCES if parent not in clean}
            ready = [name for name in waiting if name not in blocked]
            clean.update(zip(ready, list(pool.map(load_one, ready))))
    counts = [table.select(F.lit(name).alias("table_name"), F.lit("clean").alias("outcome"))
              for name, table in clean.items()]
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").select(
        "table_name", F.lit("quarantined").alias("outcome"))
    return (reduce(DataFrame.unionByName, counts).unionByName(quarantined)
            .groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("n_rows")))


def run_raw_tables_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_raw_tables(spark, source_dir, out_dir or new_work_dir(spark, "raw_tables_load"))


# ---------------------------------------------------------------------------------------
# Publishing the nutrition catalogue.

PUBLISHED_VIEWS = ("meal_ingredients_scaled", "meal_nutrition", "macro_percentages")


def publish_meal_catalog(spark: SparkSession, ingredients_in_meals: DataFrame, ingredients: DataFrame,
                         meals_table: DataFrame, out_dir: str) -> DataFrame:
    """Recompute and publish the scaled lines, nutrition and percentage tables.

    Each table is written with overwrite, read back, and registered as a temporary view of
    the same name; the next table is computed from the one read back, so every step starts
    from stored data. Rerunning replaces the tables, never appends to them. Returns the
    published nutrition report with its percentages.
    """
    def publish(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored = spark.read.parquet(f"{out_dir}/{name}")
        stored.createOrReplaceTempView(name)
        return stored

    scaled = publish("meal_ingredients_scaled",
                     meals.meal_ingredients_scaled(ingredients_in_meals, ingredients, meals_table))
    nutrition = publish("meal_nutrition", meals.meal_nutrition_from_lines(scaled))
    percentages = publish("macro_percentages", meals.macro_percentages_from_nutrition(nutrition))
    return nutrition.join(percentages, "mid", "left").select(*nutrition.columns, *meals.PERCENTAGES)


def published_catalog_dir(spark: SparkSession, source_dir: str) -> str:
    """A stable publishing folder per source, so reruns replace the same tables."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/platewise/published/meal_catalog-{tag}"


def run_meal_catalog_publish(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    t = read_tables(spark, source_dir, meals.RECIPE_TABLES)
    return publish_meal_catalog(spark, t["ingredients_in_meals"], t["ingredients"], t["meals"],
                                out_dir or published_catalog_dir(spark, source_dir))


def run_current_selections_table(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply the whole raw feed as one upsert into a new current-choice table."""
    feed = read_table(spark, source_dir, "selections")
    return upsert_current_selections(spark, table_dir or new_work_dir(spark, "current_selections"), feed)



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

VALIDATED_SELECTIONS_LOAD_SQL = """
WITH good AS (
  SELECT * FROM selections
  WHERE athlete_pid IN (SELECT pid FROM athletes) AND did IN (SELECT did FROM deliveries)
    AND (mid IS NULL OR mid IN (SELECT mid FROM meals)))
SELECT athlete_pid, did, mid, made_at FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_pid, did ORDER BY made_at DESC, mid DESC NULLS LAST) AS rn
  FROM good) WHERE rn = 1
"""

MEAL_CATALOG_PUBLISH_SQL = ("WITH nutrition AS (" + meals.MEAL_NUTRITION_SQL + "), pct AS ("
                            + meals.MACRO_PERCENTAGES_SQL + """)
SELECT n.*, p.protein_percentage, p.fat_percentage, p.carb_percentage
FROM nutrition n LEFT JOIN pct p ON p.mid = n.mid
""")
