"""Servings that bring a chosen meal closest to the macronutrients its athlete should eat.

Lines of a recipe without servings of their own are variable. Whatever servings they get, the
meal's protein, fat and carbohydrate percentages fall into a convex polygon that depends only on
the meal. Each of its corners comes from smallest and largest servings, and is found by asking
for the furthest reachable point in some direction. The best point for a target is then known in
closed form: the free optimum if it lies inside, else the best point of an edge. Meals are solved
once for every target their eaters have, not once for every choice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.relational import partitions_for
from platewise.plans import choices, meals as meal_plans
from platewise.sources.tables import read_tables
from platewise.sources.workspace import new_work_dir

LEAST, MOST = 0.5, 4.0
TARGET_KEYS = ["position", "sport", "hours_before_game"]
MACROS = ["protein_grams", "fat_grams", "carb_grams"]
TARGETS = ["protein_target", "fat_target", "carb_target"]
NEARLY = 1e-9
LOT_ROWS = 20_000  # choices, and recipe lines, that share a lot of meals to solve
EDGES_AT_ONCE = 1 << 13
NUMBERS_AT_ONCE = 1 << 18


def reachable_corners(fixed: np.ndarray, lines: np.ndarray, least: float = LEAST, most: float = MOST) -> tuple[np.ndarray, np.ndarray]:
    """Corners of the percentages that each meal can reach: the meal, and the servings of its lines.

    ``fixed`` (a row for each meal) holds the grams of each macronutrient that don't change, ``lines``
    (meal, line, macronutrient) those of one serving of each variable line. The corners of a meal
    follow each other, in order around them.
    """
    def furthest(of: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gain, weight = np.einsum("nlm,nm->nl", lines[of], direction), lines[of].sum(2)
        servings, points = np.full(gain.shape, least), np.empty((len(of), 3))
        rate, left = np.full(len(of), -np.inf), np.arange(len(of))
        while len(left):  # raise what lies above the rate reached so far, until that no longer helps
            grams = fixed[of[left]] + np.einsum("nl,nlm->nm", servings[left], lines[of[left]])
            total = grams.sum(1)
            points[left] = 100 * grams / total[:, None]
            now = (grams * direction[left]).sum(1) / total
            better = now > rate[left] + 1e-13
            left, now = left[better], now[better]
            rate[left] = now
            servings[left] = np.where(gain[left] - now[:, None] * weight[left] > 0, most, least)
        return servings, points

    meal = np.repeat(np.arange(len(fixed)), 2)
    servings, points = np.empty((len(meal), lines.shape[1])), np.zeros((len(meal), 3))
    for axis in np.eye(3)[:2]:  # the left and the right end; the next axis, if they are the same
        flat = np.repeat(np.abs(points[::2] - points[1::2]).max(1) <= NEARLY, 2)
        ends = np.tile([-axis, axis], (len(fixed), 1))
        servings[flat], points[flat] = furthest(meal[flat], ends[flat])
    unsure = np.ones(len(meal), bool)  # whether a corner may lie between this one and the next
    while unsure.any():
        at = np.flatnonzero(unsure)
        along = points[_following(meal)[at]] - points[at]
        length = np.abs(along).max(1)
        unsure[at[length < NEARLY]] = False
        at, along, length = at[length >= NEARLY], along[length >= NEARLY], length[length >= NEARLY]
        outward = np.stack([along[:, 1], -along[:, 0], np.zeros(len(at))], 1)
        found, reached = furthest(meal[at], outward)
        beyond = ((reached - points[at]) * outward).sum(1) > NEARLY * length
        unsure[at[~beyond]] = False
        at = at[beyond]
        servings, points = np.insert(servings, at + 1, found[beyond], 0), np.insert(points, at + 1, reached[beyond], 0)
        meal, unsure = np.insert(meal, at + 1, meal[at]), np.insert(unsure, at + 1, True)
    return meal, servings


def _following(meal: np.ndarray) -> np.ndarray:
    """For every corner the next one around its meal. Corners of a meal stand together."""
    after = np.arange(1, len(meal) + 1)
    last = np.append(meal[1:] != meal[:-1], True)
    after[last] = np.concatenate([[0], after[last][:-1]])
    return after


def best_servings(fixed: np.ndarray, lines: np.ndarray, targets: np.ndarray, least: float = LEAST,
                  most: float = MOST) -> tuple[np.ndarray, np.ndarray]:
    """For every target (three percentages a row) the servings of all variable lines of one meal, and the gap left."""
    return best_servings_of_meals(fixed[None], lines[None], np.zeros(len(targets), np.int64), targets, least, most)


def best_servings_of_meals(fixed: np.ndarray, lines: np.ndarray, of: np.ndarray, targets: np.ndarray, least: float = LEAST,
                           most: float = MOST) -> tuple[np.ndarray, np.ndarray]:
    """For every target, which is for the meal ``of``, the servings of the meal's variable lines, and the gap left.

    The gap is the largest difference between a percentage of the meal and its target. Meals are
    given as in :func:`reachable_corners`, targets as three percentages a row.
    """
    meal, corners = reachable_corners(fixed, lines, least, most)
    grams = fixed[meal] + np.einsum("nl,nlm->nm", corners, lines[meal])
    weight = grams.sum(1)
    points = 100 * grams / weight[:, None]
    following = _following(meal)
    first = np.searchsorted(meal, np.arange(len(fixed) + 1))
    out = np.empty((len(targets), lines.shape[1]))
    # triangles from the first corner of a meal to each edge make up its polygon
    sides = np.stack([points[first[meal]], points, points[following]], 2)
    solid = np.abs(np.linalg.det(sides)) > NEARLY
    inverse = np.zeros_like(sides)
    inverse[solid] = np.linalg.inv(sides[solid])
    upto = np.cumsum(np.diff(first)[of])
    begin = 0
    while begin < len(targets):
        end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + EDGES_AT_ONCE, "right")))
        some = slice(begin, end)
        mine, target = of[some], targets[some]
        counts = np.diff(first)[mine]
        starts = np.cumsum(counts) - counts
        row = np.repeat(np.arange(len(mine)), counts)
        edge = np.arange(len(row)) - starts[row] + first[mine][row]
        # the free optimum, if one of the triangles holds it
        free = target + (100 - target.sum(1, keepdims=True)) / 3
        inside = np.einsum("nij,nj->ni", inverse[edge], free[row])
        held = np.flatnonzero(solid[edge] & (inside.min(1) >= 0))
        settled, one = np.unique(row[held], return_index=True)
        one = held[one]
        used, shares = np.zeros((len(mine), 3), np.int64), np.zeros((len(mine), 3))
        used[settled] = np.stack([first[meal[edge[one]]], edge[one], following[edge[one]]], 1)
        shares[settled] = inside[one]
        rest = np.ones(len(mine), bool)
        rest[settled] = False
        if rest.any():
            row, edge = row[rest[row]], edge[rest[row]]
            gap, along = _nearest_on_edge(points[edge], points[following[edge]] - points[edge], target[row])
            opens = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            least_gap = np.minimum.reduceat(gap, opens)
            hit = np.flatnonzero(gap == np.repeat(least_gap, np.diff(np.append(opens, len(row)))))
            hit = hit[np.unique(row[hit], return_index=True)[1]]
            used[rest] = np.stack([edge[hit], following[edge[hit]], edge[hit]], 1)
            shares[rest] = np.stack([1 - along[hit], along[hit], np.zeros(len(hit))], 1)
        mixed = shares / weight[used]
        out[some] = np.clip(np.einsum("nk,nkl->nl", mixed / mixed.sum(1, keepdims=True), corners[used]), least, most)
        begin = end
    reached = fixed[of] + np.einsum("nl,nlm->nm", out, lines[of])
    return out, np.abs(100 * reached / reached.sum(1, keepdims=True) - targets).max(1)


def _nearest_on_edge(start: np.ndarray, step: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gap between a target and a point of its edge, and how far along the edge that is.

    Every signed difference is a line along the edge; the largest of them is least at an end or where two meet.
    """
    base = np.concatenate([start - target, target - start], 1)
    slope = np.concatenate([step, -step], 1)
    one, two = np.triu_indices(6, 1)
    turn = slope[:, one] - slope[:, two]
    at = np.divide(base[:, two] - base[:, one], turn, out=np.zeros_like(turn), where=np.abs(turn) > 1e-12)
    at = np.concatenate([np.zeros((len(start), 1)), np.clip(at, 0, 1)], 1)
    gaps = base[:, :1] + at * slope[:, :1]
    for k in range(1, 6):
        np.maximum(gaps, base[:, k:k + 1] + at * slope[:, k:k + 1], out=gaps)
    k, rows = gaps.argmin(1), np.arange(len(start))
    return gaps[rows, k], at[rows, k]


def _solve(least: float, most: float):
    """Servings for every meal and target of a lot. Meals with equally many variable lines are solved together."""
    def run(lines: pa.Table, wanted: pa.Table) -> pa.Table:
        lines = lines.sort_by([("mid", "ascending"), ("iid", "ascending")])
        mids, meal = np.unique(lines["mid"].to_numpy(), return_inverse=True)
        grams = np.stack([lines[c].to_numpy() for c in MACROS], 1).reshape(-1, 3)
        servings, iid = lines["servings"].to_numpy(), lines["iid"].to_numpy()
        variable = np.isnan(servings)
        given = grams * np.where(variable, 0, servings)[:, None]
        fixed = np.stack([np.bincount(meal, given[:, k], len(mids)) for k in range(3)], 1)
        size = np.bincount(meal[variable], minlength=len(mids))
        some = np.bincount(meal[variable], grams[variable].sum(1), len(mids)) + fixed.sum(1) > 0
        wrong = np.bincount(meal[~(grams.min(1, initial=np.inf) >= 0) | (servings < 0)], minlength=len(mids)) > 0
        size[~some | wrong] = 0
        asked = wanted["mid"].to_numpy()
        at = np.searchsorted(mids, asked)
        known = at < len(mids)
        known[known] = mids[at[known]] == asked[known]
        at[~known] = 0
        lengths = np.where(known, size[at], 0) if len(mids) else np.zeros(len(asked), np.int64)
        begins = np.searchsorted(meal[variable], np.arange(len(mids)))
        targets = np.stack([wanted[c].to_numpy() for c in TARGETS], 1)
        rows, ids, found, gaps = [], [], [], []
        for count in np.unique(lengths[lengths > 0]).tolist():
            chosen = np.flatnonzero(lengths == count)
            chosen = chosen[np.argsort(at[chosen], kind="stable")]
            solved, of = np.unique(at[chosen], return_inverse=True)
            most_meals = max(1, NUMBERS_AT_ONCE // (count * count))
            for start in range(0, len(solved), most_meals):
                own = slice(*np.searchsorted(of, [start, start + most_meals]))
                places = begins[solved[start:start + most_meals], None] + np.arange(count)
                best, gap = best_servings_of_meals(fixed[solved[start:start + most_meals]], grams[variable][places], of[own] - start,
                                                   targets[chosen[own]], least, most)
                rows.append(chosen[own])
                ids.append(iid[variable][places][of[own] - start].ravel())
                found.append(best.ravel())
                gaps.append(gap)
        rows = np.concatenate([np.empty(0, np.int64), *rows])
        bounds = pa.array(np.concatenate([[0], np.cumsum(lengths[rows])]).astype(np.int32))
        listed = lambda parts, kind: pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.empty(0, kind), *parts])))
        return pa.table({"mid": wanted["mid"].take(rows), **{c: wanted[c].take(rows) for c in TARGET_KEYS},
                         "iids": listed(ids, np.int64), "servings": listed(found, float), "gap": np.concatenate([np.empty(0), *gaps])})
    return run


def eaters(selections: DataFrame, deliveries: DataFrame, roster: DataFrame, teams: DataFrame, ratios: DataFrame) -> DataFrame:
    """Every current choice with each position its athlete plays that has a target for the eating time."""
    positions = (roster.join(F.broadcast(teams.select("tid", "sport")), "tid")
                 .select("athlete_pid", "position", "sport").distinct())
    current = choices.current_selections(selections, partitions_for(selections)).where(F.col("mid").isNotNull()).select("athlete_pid", "did", "mid")
    return (current.join(deliveries.select("did", "hours_before_game"), "did").join(positions, "athlete_pid")
            .join(F.broadcast(meal_plans.ratio_targets(ratios)), TARGET_KEYS))


def fitted_servings(eaten: DataFrame, lines: DataFrame, least: float = LEAST, most: float = MOST, lots: int = 1) -> DataFrame:
    """Servings from ``least`` to ``most`` for every variable line of every choice in ``eaten``.

    ``gap``, the same for all lines of a choice and position, is the largest difference in
    percentage points that remains between the meal and the target; no other servings leave a
    smaller one. Meals without variable lines, without any macronutrients, or with negative grams
    or servings are left out. ``eaten`` comes from :func:`eaters` and is read twice. Meals are
    solved in ``lots``, each of which has to fit a task.
    """
    wanted = eaten.select("mid", *TARGET_KEYS, *TARGETS).distinct()
    amounts = lines.select("mid", "iid", F.coalesce(F.col("number_of_servings").cast("double"), F.lit(float("nan"))).alias("servings"),
                           *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MACROS])
    lot = F.pmod(F.xxhash64("mid"), F.lit(lots)).alias("lot")
    solved = amounts.withColumn("lot", lot).groupBy("lot").cogroup(wanted.withColumn("lot", lot).groupBy("lot")).applyInArrow(
        _solve(least, most), "mid long, position string, sport string, hours_before_game int, iids array<long>, servings array<double>, gap double")
    return (eaten.select("athlete_pid", "did", "mid", *TARGET_KEYS).join(solved, ["mid", *TARGET_KEYS])
            .select("athlete_pid", "did", "position", "sport", "mid", "gap", F.explode(F.arrays_zip("iids", "servings")).alias("line"))
            .select("athlete_pid", "did", "position", "sport", F.col("line.iids").alias("iid"), "mid",
                    F.col("line.servings").alias("number_of_servings"), "gap"))


def run_fitted_custom_servings(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every choice with its targets, and return the servings that fit them best."""
    t = read_tables(spark, source_dir, ["selections", "deliveries", "roster", "teams", "ratios", "ingredients_in_meals", "ingredients", "meals"])
    eaten = eaters(t["selections"], t["deliveries"], t["roster"], t["teams"], t["ratios"])
    path = f"{out_dir or new_work_dir(spark, 'fitted_custom_servings')}/eaters"
    eaten.write.mode("overwrite").parquet(path)
    eaten = spark.read.schema(eaten.schema).parquet(path)
    lines = meal_plans.lines_with_ingredients(t["ingredients_in_meals"], t["ingredients"], t["meals"])
    return fitted_servings(eaten, lines, lots=1 + max(eaten.count(), t["ingredients_in_meals"].count()) // LOT_ROWS)
