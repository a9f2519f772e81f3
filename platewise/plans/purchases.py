"""What to buy for the coming delivery days: ingredients of the meals chosen so far, and an
estimate for meals nobody has chosen yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.expressions import EXACT, timestamp_literal
from platewise.operators.relational import partitions_for
from platewise.plans import choices, meals as meal_plans
from platewise.sources.tables import read_tables
from platewise.sources.workspace import stored

AS_OF = "2026-01-01 00:00:00"


def meals_asked_for(selections: DataFrame, deliveries: DataFrame, teams: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """``n`` meals of each delivery day, sport and ``mid``; a NULL ``mid`` counts the meals still open.

    Past deliveries (``coming`` is false) have no day. Teams that are unknown or have no sport form one sport.
    """
    now = timestamp_literal(as_of)
    coming = F.col("event_time") > now
    days = (deliveries.where(F.col("event_time").isNotNull())
            .join(F.broadcast(teams.select(F.col("tid").alias("order_tid"), "sport")), "order_tid", "left")
            .select("did", "sport", coming.alias("coming"), F.when(coming, F.to_date("event_time")).alias("event_date"), "num_generic_meals"))
    current = choices.current_selections(selections.where(F.col("made_at") < now), partitions_for(selections))
    key = ["coming", "event_date", "sport", "mid"]
    chosen = current.join(days, "did").groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    generic = (days.where(F.col("coming") & (F.col("num_generic_meals") > 0)).withColumn("mid", F.lit(None).cast("bigint"))
               .groupBy(*key).agg(F.sum("num_generic_meals").alias("n")))
    return chosen.unionByName(generic)


def purchase_plan(asked: DataFrame, scaled_lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Quantity of each ingredient per coming day: exact for chosen meals, estimated for open ones.

    An open meal takes what a past meal of the same sport took on average. ``asked`` comes from
    :func:`meals_asked_for`; it is read three times, so it should be a stored table.
    """
    per_meal = (scaled_lines.groupBy("mid", "iid").agg(F.sum("number_of_servings").alias("qty"))
                .withColumn("qty", F.col("qty").cast("decimal(27,8)")))
    quantity = F.sum(F.col("qty") * F.col("n").cast("decimal(10,0)")).cast(EXACT)
    named = asked.where(F.col("mid").isNotNull())
    chosen = named.where("coming").join(per_meal, "mid").groupBy("event_date", "iid").agg(quantity.alias("chosen_quantity"))
    past = named.where(~F.col("coming"))
    meals_of_sport = past.groupBy("sport").agg(F.sum("n").alias("n_meals"))
    used = past.groupBy("sport", "mid").agg(F.sum("n").alias("n")).join(per_meal, "mid").groupBy("sport", "iid").agg(quantity.alias("used"))
    still_open = (asked.where(F.col("coming") & F.col("mid").isNull()).groupBy("event_date", "sport").agg(F.sum("n").alias("n_open"))
                  .join(F.broadcast(meals_of_sport.withColumnRenamed("sport", "_sport")), F.col("sport").eqNullSafe(F.col("_sport"))).drop("_sport"))
    usual = used.withColumnRenamed("sport", "_sport")
    estimated = (still_open.join(usual, F.col("sport").eqNullSafe(F.col("_sport"))).groupBy("event_date", "iid")
                 .agg(F.sum(F.col("n_open") * F.col("used").cast("double") / F.col("n_meals")).alias("open_quantity")))
    return (chosen.join(estimated, ["event_date", "iid"], "full")
            .join(F.broadcast(ingredients.select("iid", "base_serving_unit")), "iid")
            .select("event_date", "iid", "base_serving_unit", F.coalesce("chosen_quantity", F.lit(0).cast(EXACT)).alias("chosen_quantity"),
                    F.coalesce("open_quantity", F.lit(0.0)).alias("open_quantity")))


def run_ingredient_purchase_plan(spark: SparkSession, source_dir: str, as_of: str | dt.datetime = AS_OF) -> DataFrame:
    t = read_tables(spark, source_dir, ["selections", "deliveries", "teams", "ingredients_in_meals", "ingredients", "meals"])
    asked = stored(meals_asked_for(t["selections"], t["deliveries"], t["teams"], as_of), "meals_asked_for")
    lines = meal_plans.meal_ingredients_scaled(t["ingredients_in_meals"], t["ingredients"], t["meals"])
    return purchase_plan(asked, lines, t["ingredients"])


INGREDIENT_PURCHASE_PLAN_SQL = """
WITH cur AS (SELECT athlete_pid, did, mid FROM selections WHERE made_at < TIMESTAMP '2026-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY athlete_pid, did ORDER BY made_at DESC, mid DESC NULLS LAST) = 1),
d AS (SELECT v.did, CAST(v.event_time AS DATE) AS event_date, v.event_time > TIMESTAMP '2026-01-01 00:00:00' AS coming,
    coalesce(t.sport, '(none)') AS sport, greatest(coalesce(v.num_generic_meals, 0), 0) AS generic
  FROM deliveries v LEFT JOIN teams t ON t.tid = v.order_tid),
lines AS (SELECT l.mid, l.iid, coalesce(l.number_of_servings, 1) * i.base_serving_size AS q
  FROM (SELECT DISTINCT * FROM ingredients_in_meals) l JOIN ingredients i USING (iid) JOIN meals m ON m.mid = l.mid),
c AS (SELECT d.*, cur.mid FROM cur JOIN d USING (did)),
usual AS (SELECT c.sport, l.iid, CAST(sum(l.q) AS DOUBLE) / any_value(n.n) AS q
  FROM c JOIN lines l USING (mid) JOIN (SELECT sport, count(mid) AS n FROM c WHERE NOT coming GROUP BY sport) n ON n.sport = c.sport
  WHERE NOT c.coming GROUP BY c.sport, l.iid),
o AS (SELECT event_date, sport, sum(n) AS n FROM (SELECT event_date, sport, generic AS n FROM d WHERE coming
    UNION ALL SELECT event_date, sport, 1 FROM c WHERE coming AND mid IS NULL) GROUP BY ALL HAVING sum(n) > 0),
parts AS (SELECT c.event_date, l.iid, l.q AS chosen, 0.0::DOUBLE AS opened FROM c JOIN lines l USING (mid) WHERE c.coming
  UNION ALL SELECT o.event_date, u.iid, 0, o.n * u.q FROM o JOIN usual u USING (sport))
SELECT p.event_date, p.iid, i.base_serving_unit, CAST(sum(p.chosen) AS DECIMAL(38,8)) AS chosen_quantity, sum(p.opened) AS open_quantity
FROM parts p JOIN ingredients i USING (iid) GROUP BY ALL
"""
