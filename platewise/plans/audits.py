"""Audits of the raw meal-delivery tables: invalid positions, missing values, repeated
keys, dangling references and out-of-domain values.

Each audit reads whole tables and returns the offending rows or keys. Rules come from
:mod:`platewise.schemas`; reference tables (teams, sport positions) are small and bounded
and are broadcast into the checks of the large tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas
from platewise.operators import quality
from platewise.sources.tables import read_tables


def valid_team_positions(teams: DataFrame, sport_positions: DataFrame) -> DataFrame:
    """(tid, position) pairs allowed by the team's sport; teams without a sport allow none."""
    return (teams.select("tid", "sport").where(F.col("sport").isNotNull())
            .join(sport_positions, F.col("sport") == F.col("sport_name"))
            .select("tid", F.col("positions_name").alias("position")).distinct())


def roster_position_violations(roster: DataFrame, teams: DataFrame, sport_positions: DataFrame) -> DataFrame:
    """Distinct roster rows whose position is not valid for the team's sport.

    An unknown team or a team without a sport fails (unknown is a violation here).
    """
    allowed = valid_team_positions(teams, sport_positions)
    return (roster.select("athlete_pid", "tid", "position").distinct()
            .join(F.broadcast(allowed), ["tid", "position"], "left_anti")
            .select("athlete_pid", "tid", "position"))


def missing_required_values(people: DataFrame, athletes: DataFrame) -> DataFrame:
    """Each required person or athlete value that is NULL, once per (table, pid, column)."""
    return (quality.missing_values(people, "people", "pid", schemas.REQUIRED_COLUMNS["people"])
            .unionByName(quality.missing_values(athletes, "athletes", "pid",
                                                schemas.REQUIRED_COLUMNS["athletes"])))


def repeated_recipe_keys(ingredients_in_meals: DataFrame) -> DataFrame:
    return quality.repeated_keys(ingredients_in_meals, ["iid", "mid"], "number_of_servings",
                                 "n_rows", "n_values")


def repeated_selection_keys(selections: DataFrame) -> DataFrame:
    return quality.repeated_keys(selections, ["athlete_pid", "did"], "mid", "n_rows", "n_meals")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null integer reference value without a parent row, per referencing column."""
    parts = []
    for child, column, parent, parent_col in schemas.REFERENCES:
        found = quality.orphans(tables[child], column, tables[parent], parent_col)
        parts.append(found.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                  F.col("value").cast("bigint").alias("value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def ratio_target_orphans(ratios: DataFrame, sport_positions: DataFrame) -> DataFrame:
    """Target ratios whose (position, sport) is not a valid sport position; NULL parts pass."""
    found = quality.composite_orphans(ratios, {"position": "positions_name", "sport": "sport_name"},
                                      sport_positions)
    return found.select("position", "sport", "hours_before_game").distinct()


def invalid_genders(athletes: DataFrame, allowed=tuple(schemas.GENDERS)) -> DataFrame:
    """Athlete rows whose non-null gender is not exactly one of the allowed values."""
    return quality.domain_violations(athletes, F.col("gender").isin(list(allowed))).select("pid", "gender")


def invalid_eat_times(deliveries: DataFrame, allowed=tuple(schemas.EAT_HOURS)) -> DataFrame:
    """Deliveries whose non-null eating time is not an allowed number of hours before the game."""
    return quality.domain_violations(
        deliveries, F.col("hours_before_game").isin(list(allowed))).select("did", "hours_before_game")


def overlong_zip_codes(addresses: DataFrame, limit: int = schemas.ZIP_CODE_MAX_LENGTH) -> DataFrame:
    return quality.overlong(addresses, "zip_code", limit).select("aid", "zip_code")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.

def run_roster_position_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["roster", "teams", "sport_positions"])
    return roster_position_violations(t["roster"], t["teams"], t["sport_positions"])


def run_missing_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["people", "athletes"])
    return missing_required_values(t["people"], t["athletes"])


def run_repeated_recipe_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_recipe_keys(read_tables(spark, source_dir, ["ingredients_in_meals"])["ingredients_in_meals"])


def run_repeated_selection_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_selection_keys(read_tables(spark, source_dir, ["selections"])["selections"])


def run_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    names = sorted({r[0] for r in schemas.REFERENCES} | {r[2] for r in schemas.REFERENCES})
    return orphan_references(read_tables(spark, source_dir, names))


def run_ratio_target_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["ratios", "sport_positions"])
    return ratio_target_orphans(t["ratios"], t["sport_positions"])


def run_invalid_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_genders(read_tables(spark, source_dir, ["athletes"])["athletes"])


def run_invalid_eat_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_eat_times(read_tables(spark, source_dir, ["deliveries"])["deliveries"])


def run_overlong_zip_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return overlong_zip_codes(read_tables(spark, source_dir, ["addresses"])["addresses"])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

ROSTER_POSITION_VIOLATIONS_SQL = """
SELECT DISTINCT r.athlete_pid, r.tid, r.position FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM teams t JOIN sport_positions sp ON sp.sport_name = t.sport
                  WHERE t.tid = r.tid AND sp.positions_name = r.position)
"""

MISSING_REQUIRED_VALUES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'people' AS table_name, pid, 'first_name' AS column_name FROM people WHERE first_name IS NULL
  UNION ALL SELECT 'people', pid, 'last_name' FROM people WHERE last_name IS NULL
  UNION ALL SELECT 'people', pid, 'email' FROM people WHERE email IS NULL
  UNION ALL SELECT 'athletes', pid, 'birthdate' FROM athletes WHERE birthdate IS NULL
  UNION ALL SELECT 'athletes', pid, 'height_inches' FROM athletes WHERE height_inches IS NULL
  UNION ALL SELECT 'athletes', pid, 'weight_pounds' FROM athletes WHERE weight_pounds IS NULL
  UNION ALL SELECT 'athletes', pid, 'gender' FROM athletes WHERE gender IS NULL)
"""

REPEATED_RECIPE_KEYS_SQL = """
SELECT iid, mid, count(*) AS n_rows,
       count(DISTINCT number_of_servings) + max(CASE WHEN number_of_servings IS NULL THEN 1 ELSE 0 END) AS n_values
FROM ingredients_in_meals GROUP BY iid, mid HAVING count(*) > 1
"""

REPEATED_SELECTION_KEYS_SQL = """
SELECT athlete_pid, did, count(*) AS n_rows,
       count(DISTINCT mid) + max(CASE WHEN mid IS NULL THEN 1 ELSE 0 END) AS n_meals
FROM selections GROUP BY athlete_pid, did HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, CAST({col} AS BIGINT) AS value, count(*) AS n_rows "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY {col}"
    for child, col, parent, pcol in schemas.REFERENCES)

RATIO_TARGET_ORPHANS_SQL = """
SELECT DISTINCT position, sport, hours_before_game FROM ratios r
WHERE position IS NOT NULL AND sport IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sport_positions sp WHERE sp.positions_name = r.position AND sp.sport_name = r.sport)
"""

INVALID_GENDERS_SQL = "SELECT pid, gender FROM athletes WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female')"

INVALID_EAT_TIMES_SQL = """
SELECT did, hours_before_game FROM deliveries
WHERE hours_before_game IS NOT NULL AND hours_before_game NOT BETWEEN -2 AND 6
"""

OVERLONG_ZIP_CODES_SQL = "SELECT aid, zip_code FROM addresses WHERE length(rtrim(zip_code, ' ')) > 6"


def ambiguous_values(table: DataFrame, table_name: str, value: str, key: str) -> DataFrame:
    """Non-null values of ``value`` that more than one ``key`` carries."""
    return (table.where(F.col(value).isNotNull()).select(F.col(value).alias("value"), key).distinct()
            .groupBy("value").agg(F.count(key).alias("n_ids")).where("n_ids > 1")
            .select(F.lit(table_name).alias("table_name"), "value", "n_ids"))


def run_repeated_alternate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses and meal names by which a lookup would find several ids."""
    t = read_tables(spark, source_dir, ["people", "meals"])
    return ambiguous_values(t["people"], "people", "email", "pid").union(ambiguous_values(t["meals"], "meals", "name", "mid"))


REPEATED_ALTERNATE_KEYS_SQL = """
SELECT 'people' AS table_name, email AS value, count(DISTINCT pid) AS n_ids FROM people
WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT pid) > 1
UNION ALL
SELECT 'meals', name, count(DISTINCT mid) FROM meals WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT mid) > 1
"""
