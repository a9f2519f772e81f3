"""Athletes' meal choices: the current-choice merge and the reports built on it.

``selections`` is the largest table and one meal (the house bowl) carries about a tenth of
its rows. Plans therefore (a) partition the feed by delivery once, which serves both the
latest-choice merge on (athlete, delivery) and the join to ``deliveries``; (b) aggregate
per (day or team, meal) before touching meal-keyed tables, so the hot meal collapses to a
few rows first; and (c) salt the remaining joins on ``mid`` that see raw choice rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.expressions import (
    EXACT,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
    full_name,
    micros_between,
    month_start,
    timestamp_literal,
)
from platewise.operators.relational import SALTS, dealt, hot_keys, join_on_hot_key, latest_per_key, partitions_for, top_k_with_ties
from platewise.plans import meals as meal_plans
from platewise.sources.tables import read_tables

CHOICE_KEY = ["athlete_pid", "did"]
SELECTION_COLUMNS = ["athlete_pid", "did", "mid", "made_at"]


def choice_order() -> list:
    """Later choices win; among equal times the larger meal id, a NULL meal ranking lowest."""
    return [F.col("made_at").desc(), F.col("mid").desc_nulls_last()]


def current_selections(selections: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (athlete_pid, did): the athlete's latest choice for that delivery.

    The feed is hash-partitioned on ``did`` only. That satisfies the window's clustering on
    (athlete_pid, did) and is also the partitioning every later join to ``deliveries``
    needs, so reports on current choices shuffle the feed exactly once. A long feed needs
    more ``partitions`` than the session's (see :func:`partitions_for`).
    """
    feed = _by_delivery(selections, partitions)
    return latest_per_key(feed, CHOICE_KEY, choice_order())


def _by_delivery(selections: DataFrame, partitions: int | None) -> DataFrame:
    rows = selections.select(*SELECTION_COLUMNS)
    return dealt(rows, partitions, "did") if partitions else rows.repartition("did")


def merge_current_selections(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw choices into a stored current-choice table.

    A later ``made_at`` replaces the stored row, an earlier one is ignored. Merging the feed
    batch by batch gives the same rows as one merge over all of it, because the winning row
    of a key is the maximum of a total order and maxima compose.
    """
    rows = batch.select(*SELECTION_COLUMNS)
    if stored is not None:
        rows = stored.select(*SELECTION_COLUMNS).unionByName(rows)
    return current_selections(rows)


def _choices_with_delivery(current: DataFrame, deliveries: DataFrame, *columns: str) -> DataFrame:
    return current.join(deliveries.select("did", *columns), "did")


def _chosen_per_delivery(current: DataFrame, deliveries: DataFrame, *columns: str) -> DataFrame:
    """How often (``n``) each meal is chosen for each delivery, counted where the choices lie."""
    counts = current.where(F.col("mid").isNotNull()).groupBy("did", "mid").agg(F.count(F.lit(1)).alias("n"))
    return _choices_with_delivery(counts, deliveries, *columns)


def _chosen_per_day(current: DataFrame, deliveries: DataFrame, partitions: int | None) -> DataFrame:
    """How often (``n``) each meal is chosen for each delivery day."""
    counts = _chosen_per_delivery(current, deliveries, "event_time").select(F.to_date("event_time").alias("event_date"), "mid", "n")
    return dealt(counts, partitions, "event_date", "mid").groupBy("event_date", "mid").agg(F.sum("n").alias("n"))


def kitchen_prep_list(current: DataFrame, deliveries: DataFrame, meals: DataFrame, partitions: int | None = None) -> DataFrame:
    """Meals to prepare per delivery day and meal from the current choices."""
    counts = dealt(_chosen_per_day(current, deliveries, partitions), partitions, "mid").withColumnRenamed("n", "n_selections")
    names = meals.select("mid", F.col("name").alias("meal_name"))
    return counts.join(names, "mid", "left").select("event_date", "mid", "meal_name", "n_selections")


def ingredient_demand_by_day(current: DataFrame, deliveries: DataFrame,
                             scaled_lines: DataFrame, partitions: int | None = None,
                             line_partitions: int | None = None) -> DataFrame:
    """Total quantity of each ingredient needed per delivery day.

    Choices are first counted per (day, meal); each meal's scaled lines are summed per
    ingredient; the two meet on ``mid`` with at most one row per (day, meal) on the left.
    That makes several rows of each choice. If they need more partitions than the session's
    (``line_partitions``), they are dealt out before they are summed, since a sum held for every
    day and ingredient on both sides of the shuffle would not fit a task's memory.
    """
    per_meal = dealt(_chosen_per_day(current, deliveries, partitions), partitions, "mid")
    per_line = (scaled_lines.groupBy("mid", "iid", "base_serving_unit")
                .agg(F.sum("number_of_servings").alias("qty")))
    quantity = F.col("qty").cast("decimal(27,8)") * F.col("n").cast("decimal(10,0)")
    return (dealt(per_meal.join(per_line, "mid"), line_partitions, "event_date", "iid")
            .groupBy("event_date", "iid", "base_serving_unit")
            .agg(F.sum(quantity).cast(EXACT).alias("total_quantity"),
                 F.sum("n").alias("n_selections")))


def hot_meals(selections: DataFrame) -> DataFrame:
    """Meals chosen in at least a thousandth of the raw feed (at most 1,000 ids), found with
    one scan of the ``mid`` column; used to salt joins on the meal."""
    return hot_keys(selections.select("mid").where(F.col("mid").isNotNull()), ["mid"])


def _meal_calories(nutrition: DataFrame) -> DataFrame:
    return nutrition.where(F.col("total_calories").isNotNull()).select("mid", "total_calories")


def team_calorie_report(current: DataFrame, deliveries: DataFrame, teams: DataFrame,
                        nutrition: DataFrame) -> DataFrame:
    """Average calories of chosen meals per ordering team and month of delivery."""
    counts = (_choices_with_delivery(current, deliveries, "event_time", "order_tid")
              .groupBy(F.col("order_tid").alias("tid"), month_start("event_time").alias("month"), "mid")
              .agg(F.count(F.lit(1)).alias("n")))
    weighted = counts.join(_meal_calories(nutrition), "mid")
    contribution = F.col("total_calories").cast("decimal(27,8)") * F.col("n").cast("decimal(10,0)")
    per_team = (weighted.groupBy("tid", "month")
                .agg(F.sum("n").alias("n_selections"), F.sum(contribution).alias("_total")))
    team_names = teams.select("tid", F.col("name").alias("team_name"))
    return (per_team.join(F.broadcast(team_names), "tid", "left")
            .select("tid", "month", "team_name", "n_selections",
                    (F.col("_total").cast("double") / F.col("n_selections")).alias("avg_calories")))


def athlete_calorie_history(current: DataFrame, deliveries: DataFrame, nutrition: DataFrame,
                            hot: DataFrame | None = None) -> DataFrame:
    """Monthly meal count and exact calorie total per athlete from the current choices.

    ``hot`` lists the meals to salt (see :func:`hot_meals`); by default they are found
    from ``current`` itself.
    """
    choices = _choices_with_delivery(current, deliveries, "event_time")
    with_calories = join_on_hot_key(choices, _meal_calories(nutrition), ["mid"], "inner", hot=hot)
    return (with_calories.groupBy("athlete_pid", month_start("event_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_meals"),
                 F.sum("total_calories").cast(EXACT).alias("total_calories"))
            .withColumn("avg_calories", F.col("total_calories").cast("double") / F.col("n_meals")))


def delivery_meal_counts(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Meals to send per delivery: chosen meals plus the order's generic meals."""
    per_delivery = current.groupBy("did").agg(
        F.count("mid").alias("n_chosen"),
        F.count(F.when(F.col("mid").isNull(), 1)).alias("n_unchosen"))
    return (deliveries.select("did", "event_time", "address_aid", "num_generic_meals")
            .join(per_delivery, "did", "left")
            .select("did", "event_time", "address_aid",
                    F.coalesce("n_chosen", F.lit(0)).alias("n_chosen"),
                    F.coalesce("n_unchosen", F.lit(0)).alias("n_unchosen"),
                    (F.coalesce("n_chosen", F.lit(0)) + F.col("num_generic_meals"))
                    .cast("bigint").alias("total_meals")))


def selection_lead_times(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How long before each delivery its current choices were made, in seconds."""
    lead = micros_between("made_at", "event_time")
    leads = _choices_with_delivery(current, deliveries, "event_time").withColumn("_lead", lead)
    return (leads.groupBy("did")
            .agg(F.count(F.lit(1)).alias("n_choices"),
                 F.min("_lead").alias("_min"), F.max("_lead").alias("_max"),
                 F.avg("_lead").alias("_avg"),
                 F.count(F.when(F.col("_lead") <= 0, 1)).alias("n_late"))
            .select("did", "n_choices",
                    floor_div(F.col("_min"), MICROS_PER_SECOND).alias("min_lead_s"),
                    floor_div(F.col("_max"), MICROS_PER_SECOND).alias("max_lead_s"),
                    (F.col("_avg") / MICROS_PER_SECOND).alias("avg_lead_s"),
                    "n_late"))


def missing_selections(deliveries: DataFrame, roster: DataFrame, athletes: DataFrame,
                       selections: DataFrame, start: str | dt.datetime,
                       end: str | dt.datetime) -> DataFrame:
    """Rostered athletes of the ordering team without a chosen meal, for deliveries in [start, end).

    The feed is cut down to the window's deliveries before the latest-choice merge, which
    is exact because the merge key contains the delivery.
    """
    window = deliveries.where((F.col("event_time") >= timestamp_literal(start))
                              & (F.col("event_time") < timestamp_literal(end))).select("did", "order_tid")
    members = (roster.select("athlete_pid", "tid")
               .join(athletes.select(F.col("pid").alias("athlete_pid")), "athlete_pid", "left_semi")
               .distinct())
    expected = (window.join(members, window["order_tid"] == members["tid"])
                .select("did", "athlete_pid").distinct())
    chosen = (current_selections(selections.join(window.select("did"), "did", "left_semi"))
              .where(F.col("mid").isNotNull()).select("did", "athlete_pid"))
    return expected.join(chosen, ["did", "athlete_pid"], "left_anti")


def late_selections(selections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct selection rows made at or after their delivery's event time."""
    rows = _by_delivery(selections, partitions_for(selections)).distinct()
    late = (rows.join(deliveries.select("did", "event_time"), "did")
            .where(F.col("made_at") >= F.col("event_time")))
    minutes = floor_div(micros_between("event_time", "made_at"), MICROS_PER_MINUTE)
    return late.select(*SELECTION_COLUMNS, "event_time", minutes.alias("minutes_late"))


def top_meals_per_sport(current: DataFrame, deliveries: DataFrame, teams: DataFrame,
                        k: int = 10, partitions: int | None = None) -> DataFrame:
    """The ``k`` most chosen meals per sport, ties kept (rank counts strictly larger counts).

    Teams are a bounded reference table and are broadcast; partial aggregation collapses
    the hot meal before the shuffle, and the partial group limit keeps each partition's
    contribution to a sport at ``k`` rows plus ties.
    """
    sports = teams.select(F.col("tid").alias("order_tid"), "sport").where(F.col("sport").isNotNull())
    chosen = _chosen_per_delivery(current, deliveries, "order_tid").join(F.broadcast(sports), "order_tid").select("sport", "mid", "n")
    counts = dealt(chosen, partitions, "sport", "mid").groupBy("sport", "mid").agg(F.sum("n").alias("n_selections"))
    return top_k_with_ties(counts, ["sport"], F.col("n_selections").desc(), k).select(
        "sport", "mid", "n_selections", "rank")


def approx_distinct_athletes_per_meal(selections: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct athletes per meal over all raw rows.

    Popular meals (see :func:`hot_meals`) get HyperLogLog++ sketches: each task builds one per
    meal and only sketches are shuffled, so the hot meal costs no more than any other. A sketch
    takes several kilobytes, far more than the athletes of an ordinary meal, who are counted.
    """
    rows = (selections.where(F.col("mid").isNotNull()).select("mid", "athlete_pid")
            .join(F.broadcast(hot_meals(selections)), "mid", "left"))
    popular = rows.where(F.col(SALTS).isNotNull()).groupBy("mid").agg(F.approx_count_distinct("athlete_pid", rsd).alias("n_athletes"))
    others = dealt(rows.where(F.col(SALTS).isNull()), partitions_for(selections), "mid")
    return popular.union(others.groupBy("mid").agg(F.countDistinct("athlete_pid").alias("n_athletes")))


def approx_calorie_quantiles(current: DataFrame, nutrition: DataFrame,
                             quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000,
                             hot: DataFrame | None = None) -> DataFrame:
    """Approximate quantiles of meal calories over all current choices (one row).

    ``percentile_approx`` keeps a bounded summary per task and merges them, so the single
    global group never gathers its rows; rank error is about 1/accuracy of the population.
    """
    values = join_on_hot_key(current.select("athlete_pid", "did", "mid"),
                             _meal_calories(nutrition), ["mid"], "inner", hot=hot)
    summary = values.agg(F.percentile_approx(F.col("total_calories").cast("double"),
                                             list(quantiles), accuracy).alias("_q"))
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return summary.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def undelivered_selections(selections: DataFrame, deliveries: DataFrame, people: DataFrame,
                           roster: DataFrame, addresses: DataFrame, meals: DataFrame,
                           as_of: str | dt.datetime) -> DataFrame:
    """Pending-delivery report: every chosen meal of a delivery after ``as_of``.

    Delivery-side dimensions (address, contact) are joined to the filtered deliveries first,
    so the large selection side meets them in one join on ``did``, on the same partitioning
    its de-duplication used; people and roster are then joined on the athlete, reusing one
    partitioning; the meal join is salted.
    """
    as_of_ts = timestamp_literal(as_of)
    persons = people.distinct()
    pending = deliveries.where(F.col("event_time") > as_of_ts).select(
        "did", "event_time", "hours_before_game", "contact_pid", "address_aid")
    contacts = persons.select(F.col("pid").alias("contact_pid"),
                              full_name("first_name", "last_name").alias("contact_name"))
    places = addresses.select(F.col("aid").alias("address_aid"), "address",
                              F.coalesce("address2", F.lit("")).alias("address2"),
                              "city", "state", "zip_code")
    delivery_info = pending.join(places, "address_aid").join(contacts, "contact_pid")
    chosen = _by_delivery(selections.where(F.col("mid").isNotNull()), partitions_for(selections)).distinct()
    athletes = persons.select(F.col("pid").alias("athlete_pid"),
                              full_name("first_name", "last_name").alias("athlete_name"))
    members = roster.distinct().select("athlete_pid", "position")
    joined = (chosen.join(delivery_info, "did")
              .join(athletes, "athlete_pid")
              .join(members, "athlete_pid"))
    named = join_on_hot_key(joined, meals.select("mid", "name"), ["mid"], "inner",
                            hot=hot_meals(selections))
    return named.select(
        "athlete_name", "position", "name", "hours_before_game", "contact_name", "address",
        "address2", "city", "state", "zip_code",
        micros_between(as_of_ts, F.col("event_time")).alias("count_down_us"))


def unchosen_selections(selections: DataFrame) -> DataFrame:
    """Selection rows (repeats kept) whose meal has not been chosen yet."""
    return selections.where(F.col("mid").isNull()).select("athlete_pid", "did", "made_at")


def roster_by_sport_position(roster: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct rostered athletes per (sport, position); a NULL sport is its own group."""
    return (roster.join(F.broadcast(teams.select("tid", "sport")), "tid")
            .groupBy("sport", "position")
            .agg(F.countDistinct("athlete_pid").alias("n_athletes")))


def people_named(people: DataFrame, first_name: str) -> DataFrame:
    """Distinct people whose first name equals ``first_name`` exactly (case, spaces, accents)."""
    return people.where(F.col("first_name") == F.lit(first_name)).distinct().select(
        "pid", "first_name", "last_name", "email")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.

def _current(spark: SparkSession, source_dir: str, partitions: int | None = None) -> DataFrame:
    feed = _table(spark, source_dir, "selections")
    return current_selections(feed, partitions or partitions_for(feed))


def _feed_partitions(spark: SparkSession, source_dir: str) -> int | None:
    return partitions_for(_table(spark, source_dir, "selections"))


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_tables(spark, source_dir, [name])[name]


def run_current_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current(spark, source_dir)


def run_kitchen_prep_list(spark: SparkSession, source_dir: str) -> DataFrame:
    partitions = _feed_partitions(spark, source_dir)
    return kitchen_prep_list(_current(spark, source_dir, partitions), _table(spark, source_dir, "deliveries"),
                             _table(spark, source_dir, "meals"), partitions)


def run_ingredient_demand_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    partitions = _feed_partitions(spark, source_dir)
    n_lines, n_meals = (_table(spark, source_dir, name).count() for name in ("ingredients_in_meals", "meals"))
    line_partitions = partitions_for(_table(spark, source_dir, "selections"), n_lines / max(n_meals, 1))
    return ingredient_demand_by_day(_current(spark, source_dir, partitions), _table(spark, source_dir, "deliveries"),
                                    meal_plans.run_meal_ingredients_scaled(spark, source_dir), partitions, line_partitions)


def run_team_calorie_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return team_calorie_report(_current(spark, source_dir), _table(spark, source_dir, "deliveries"),
                               _table(spark, source_dir, "teams"),
                               meal_plans.run_meal_nutrition(spark, source_dir))


def run_athlete_calorie_history(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = _table(spark, source_dir, "selections")
    return athlete_calorie_history(current_selections(feed, partitions_for(feed)), _table(spark, source_dir, "deliveries"),
                                   meal_plans.run_meal_nutrition(spark, source_dir), hot=hot_meals(feed))


def run_delivery_meal_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_meal_counts(_current(spark, source_dir), _table(spark, source_dir, "deliveries"))


def run_selection_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return selection_lead_times(_current(spark, source_dir), _table(spark, source_dir, "deliveries"))


def run_missing_selections(spark: SparkSession, source_dir: str,
                           start: str = "2025-03-01 00:00:00",
                           end: str = "2025-03-02 00:00:00") -> DataFrame:
    t = read_tables(spark, source_dir, ["deliveries", "roster", "athletes", "selections"])
    return missing_selections(t["deliveries"], t["roster"], t["athletes"], t["selections"], start, end)


def run_late_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_selections(_table(spark, source_dir, "selections"), _table(spark, source_dir, "deliveries"))


def run_top_meals_per_sport(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    partitions = _feed_partitions(spark, source_dir)
    return top_meals_per_sport(_current(spark, source_dir, partitions), _table(spark, source_dir, "deliveries"),
                               _table(spark, source_dir, "teams"), k, partitions)


def run_approx_distinct_athletes_per_meal(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_athletes_per_meal(_table(spark, source_dir, "selections"))


def run_approx_calorie_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = _table(spark, source_dir, "selections")
    return approx_calorie_quantiles(current_selections(feed, partitions_for(feed)), meal_plans.run_meal_nutrition(spark, source_dir),
                                    hot=hot_meals(feed))


def run_undelivered_selections(spark: SparkSession, source_dir: str,
                               as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    t = read_tables(spark, source_dir, ["selections", "deliveries", "people", "roster", "addresses", "meals"])
    return undelivered_selections(t["selections"], t["deliveries"], t["people"], t["roster"],
                                  t["addresses"], t["meals"], as_of)


def run_unchosen_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return unchosen_selections(_table(spark, source_dir, "selections"))


def run_roster_by_sport_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster_by_sport_position(_table(spark, source_dir, "roster"), _table(spark, source_dir, "teams"))


def run_people_named(spark: SparkSession, source_dir: str, first_name: str = "Kalo") -> DataFrame:
    return people_named(_table(spark, source_dir, "people"), first_name)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

CURRENT_SELECTIONS_SQL = """
SELECT athlete_pid, did, mid, made_at FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_pid, did ORDER BY made_at DESC, mid DESC NULLS LAST) AS rn
  FROM selections) WHERE rn = 1
"""

_CURRENT = "current AS (" + CURRENT_SELECTIONS_SQL + ")"
_NUTRITION = "nutrition AS (" + meal_plans.MEAL_NUTRITION_SQL + ")"

KITCHEN_PREP_LIST_SQL = "WITH " + _CURRENT + """,
counts AS (SELECT CAST(d.event_time AS DATE) AS event_date, c.mid, count(*) AS n_selections
           FROM current c JOIN deliveries d ON d.did = c.did WHERE c.mid IS NOT NULL GROUP BY 1, 2)
SELECT k.event_date, k.mid, m.name AS meal_name, k.n_selections FROM counts k LEFT JOIN meals m ON m.mid = k.mid
"""

INGREDIENT_DEMAND_BY_DAY_SQL = "WITH " + _CURRENT + ", scaled AS (" + meal_plans.MEAL_INGREDIENTS_SCALED_SQL + """)
SELECT CAST(d.event_time AS DATE) AS event_date, s.iid, s.base_serving_unit,
       CAST(sum(s.number_of_servings) AS DECIMAL(38,8)) AS total_quantity,
       count(DISTINCT (c.athlete_pid, c.did)) AS n_selections
FROM current c JOIN deliveries d ON d.did = c.did JOIN scaled s ON s.mid = c.mid
WHERE c.mid IS NOT NULL GROUP BY 1, 2, 3
"""

TEAM_CALORIE_REPORT_SQL = "WITH " + _CURRENT + ", " + _NUTRITION + """,
per AS (SELECT d.order_tid AS tid, CAST(date_trunc('month', d.event_time) AS DATE) AS month,
               count(*) AS n_selections, sum(n.total_calories) AS total
        FROM current c JOIN deliveries d ON d.did = c.did JOIN nutrition n ON n.mid = c.mid
        WHERE n.total_calories IS NOT NULL GROUP BY 1, 2)
SELECT p.tid, p.month, t.name AS team_name, p.n_selections, CAST(p.total AS DOUBLE) / p.n_selections AS avg_calories
FROM per p LEFT JOIN teams t ON t.tid = p.tid
"""

ATHLETE_CALORIE_HISTORY_SQL = "WITH " + _CURRENT + ", " + _NUTRITION + """
SELECT c.athlete_pid, CAST(date_trunc('month', d.event_time) AS DATE) AS month, count(*) AS n_meals,
       CAST(sum(n.total_calories) AS DECIMAL(38,8)) AS total_calories,
       CAST(sum(n.total_calories) AS DOUBLE) / count(*) AS avg_calories
FROM current c JOIN deliveries d ON d.did = c.did JOIN nutrition n ON n.mid = c.mid
WHERE n.total_calories IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_MEAL_COUNTS_SQL = "WITH " + _CURRENT + """
SELECT d.did, d.event_time, d.address_aid,
       count(c.mid) AS n_chosen, count(c.did) - count(c.mid) AS n_unchosen,
       CAST(count(c.mid) + d.num_generic_meals AS BIGINT) AS total_meals
FROM deliveries d LEFT JOIN current c ON c.did = d.did
GROUP BY d.did, d.event_time, d.address_aid, d.num_generic_meals
"""

SELECTION_LEAD_TIMES_SQL = "WITH " + _CURRENT + """,
leads AS (SELECT c.did, epoch_us(d.event_time) - epoch_us(c.made_at) AS us
          FROM current c JOIN deliveries d ON d.did = c.did)
SELECT did, count(*) AS n_choices, CAST(floor(min(us) / 1000000) AS BIGINT) AS min_lead_s,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_lead_s, avg(us) / 1000000 AS avg_lead_s,
       count(*) FILTER (WHERE us <= 0) AS n_late
FROM leads GROUP BY did
"""

MISSING_SELECTIONS_SQL = "WITH " + _CURRENT + """,
day AS (SELECT did, order_tid FROM deliveries
        WHERE event_time >= TIMESTAMP '2025-03-01 00:00:00' AND event_time < TIMESTAMP '2025-03-02 00:00:00'),
expected AS (SELECT DISTINCT day.did, r.athlete_pid FROM day JOIN roster r ON r.tid = day.order_tid
             WHERE r.athlete_pid IN (SELECT pid FROM athletes))
SELECT e.did, e.athlete_pid FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.did = e.did AND c.athlete_pid = e.athlete_pid AND c.mid IS NOT NULL)
"""

LATE_SELECTIONS_SQL = """
SELECT s.athlete_pid, s.did, s.mid, s.made_at, d.event_time,
       CAST(floor((epoch_us(s.made_at) - epoch_us(d.event_time)) / 60000000) AS BIGINT) AS minutes_late
FROM (SELECT DISTINCT * FROM selections) s JOIN deliveries d ON d.did = s.did
WHERE s.made_at >= d.event_time
"""

TOP_MEALS_PER_SPORT_SQL = "WITH " + _CURRENT + """,
counts AS (SELECT t.sport, c.mid, count(*) AS n_selections
           FROM current c JOIN deliveries d ON d.did = c.did JOIN teams t ON t.tid = d.order_tid
           WHERE c.mid IS NOT NULL AND t.sport IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY sport ORDER BY n_selections DESC) AS INTEGER) AS rank FROM counts)
SELECT sport, mid, n_selections, rank FROM ranked WHERE rank <= 10
"""

UNDELIVERED_SELECTIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM people), r AS (SELECT DISTINCT * FROM roster),
s AS (SELECT DISTINCT * FROM selections)
SELECT ap.first_name || ' ' || ap.last_name AS athlete_name, r.position, m.name, d.hours_before_game,
       cp.first_name || ' ' || cp.last_name AS contact_name, a.address, coalesce(a.address2, '') AS address2,
       a.city, a.state, a.zip_code,
       epoch_us(d.event_time) - epoch_us(TIMESTAMP '2026-01-01 00:00:00') AS count_down_us
FROM s JOIN deliveries d ON d.did = s.did
JOIN p ap ON ap.pid = s.athlete_pid
JOIN r ON r.athlete_pid = s.athlete_pid
JOIN addresses a ON a.aid = d.address_aid
JOIN meals m ON m.mid = s.mid
JOIN p cp ON cp.pid = d.contact_pid
WHERE d.event_time > TIMESTAMP '2026-01-01 00:00:00'
"""

UNCHOSEN_SELECTIONS_SQL = "SELECT athlete_pid, did, made_at FROM selections WHERE mid IS NULL"

ROSTER_BY_SPORT_POSITION_SQL = """
SELECT t.sport, r.position, count(DISTINCT r.athlete_pid) AS n_athletes
FROM roster r JOIN teams t ON t.tid = r.tid GROUP BY 1, 2
"""

PEOPLE_NAMED_SQL = "SELECT DISTINCT pid, first_name, last_name, email FROM people WHERE first_name = 'Kalo'"
