"""Fitted servings leave no larger gap than a search over a fine grid; recipes are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from platewise.plans import servings
from tests.compare import assert_columns


def gap_of(fixed, lines, target, given):
    grams = fixed + given @ lines
    return np.abs(100 * grams / grams.sum(-1, keepdims=True) - target).max(-1)


@pytest.mark.parametrize("count", [1, 2, 3])
def test_gap_is_the_smallest_of_a_fine_grid(count):
    draw = np.random.default_rng(count)
    steps = np.linspace(0.5, 4, {1: 2000, 2: 200, 3: 45}[count])
    grid = np.array(list(itertools.product(steps, repeat=count)))
    for case in range(40):
        lines, fixed = draw.uniform(0, 30, (count, 3)), draw.uniform(0, 40, 3) * (case % 3 > 0)
        lines[draw.random((count, 3)) < 0.3] = 0
        if lines.sum() + fixed.sum() == 0:
            continue
        target = draw.dirichlet([1, 1, 1]) * 100 + (case % 2) * draw.uniform(-10, 10, 3)
        found, gap = servings.best_servings(fixed, lines, target[None])
        assert found.min() >= 0.5 and found.max() <= 4
        assert gap[0] == pytest.approx(gap_of(fixed, lines, target, found[0]))
        with np.errstate(invalid="ignore"):
            assert gap[0] <= np.nanmin(gap_of(fixed, lines, target, grid)) + 1e-6


def test_many_lines_beat_random_and_local_search():
    draw = np.random.default_rng(9)
    for _ in range(40):
        lines, fixed, target = draw.uniform(0, 30, (12, 3)), draw.uniform(0, 90, 3), draw.dirichlet([1, 1, 1]) * 100
        _, gap = servings.best_servings(fixed, lines, target[None])
        tries = np.concatenate([draw.uniform(0.5, 4, (20_000, 12)), draw.choice([0.5, 4.0], (20_000, 12))])
        assert gap[0] <= gap_of(fixed, lines, target, tries).min() + 1e-6


def test_every_variable_line_of_a_choice_gets_servings(spark, odd_dir):
    out = servings.run_fitted_custom_servings(spark, odd_dir)
    assert_columns(out, "athlete_pid bigint, did bigint, position string, sport string, iid bigint, mid bigint, "
                        "number_of_servings double, gap double")
    rows = out.collect()
    assert rows and len({r[:5] for r in rows}) == len(rows)
    assert all(0.5 <= r.number_of_servings <= 4 and r.gap >= 0 for r in rows)


def test_meals_solved_together_equal_meals_solved_alone():
    draw = np.random.default_rng(4)
    lines, fixed = draw.uniform(0, 30, (50, 3, 3)).round(), draw.uniform(1, 40, (50, 3)).round()
    lines[draw.random((50, 3)) < 0.3] = 0
    of, targets = draw.integers(0, 50, 400), draw.dirichlet([1, 1, 1], 400) * 100
    given, gap = servings.best_servings_of_meals(fixed, lines, of, targets)
    for row, meal in enumerate(of):
        alone, alone_gap = servings.best_servings(fixed[meal], lines[meal], targets[row:row + 1])
        assert given[row] == pytest.approx(alone[0]) and gap[row] == pytest.approx(alone_gap[0])


def test_lots_of_meals_with_unlike_recipes(spark):
    """Meal 1 has two variable lines, 2 has one; 3 has none, 4 no macronutrients, 5 negative grams."""
    recipes = [(1, 1, None, 10, 0, 5), (1, 2, None, 0, 8, 1), (1, 3, 2.0, 3, 3, 3), (2, 1, None, 10, 0, 5), (2, 3, 1.0, 3, 3, 3),
               (3, 3, 1.0, 3, 3, 3), (4, 4, None, 0, 0, 0), (5, 1, None, 10, 0, 5), (5, 5, 1.0, -1, 3, 3)]
    lines = spark.createDataFrame(recipes, "mid long, iid long, number_of_servings double, protein_grams int, fat_grams int, carb_grams int")
    eaten = spark.createDataFrame([(who, 7, meal, ("guard", "center")[who - 1], "football", 2, 20.0 + 10 * who, 30.0, 50.0 - 10 * who)
                                   for who in (1, 2) for meal in range(1, 7)],
                                  "athlete_pid long, did long, mid long, position string, sport string, hours_before_game int, "
                                  "protein_target double, fat_target double, carb_target double").where("athlete_pid = 1 OR mid < 3")
    one, many = (sorted(map(tuple, servings.fitted_servings(eaten, lines, lots=lots).collect())) for lots in (1, 5))
    assert one == many
    assert sorted((r[0], r[5], r[4]) for r in one) == [(who, *line) for who in (1, 2) for line in ((1, 1), (1, 2), (2, 1))]
