"""Property tests: each operator against a brute-force Python statement of its rule, on
small random inputs with NULLs, ties and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.functions.expressions import round_half_away_ratio
from platewise.operators.relational import contains_all, not_in
from platewise.plans import choices, meals

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
small_ids = st.one_of(st.none(), st.integers(1, 4))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2), small_ids, st.integers(0, 3)), min_size=1, max_size=25))
def test_current_choice_is_brute_force_maximum(spark, rows):
    base = dt.datetime(2025, 1, 1)
    data = [(a, d, m, base + dt.timedelta(minutes=t)) for a, d, m, t in rows]
    df = spark.createDataFrame(data, "athlete_pid long, did long, mid long, made_at timestamp_ntz")
    got = {(r.athlete_pid, r.did): (r.mid, r.made_at) for r in choices.current_selections(df).collect()}
    want = {}
    for a, d, m, t in data:
        rank = (t, m is not None, m or 0)
        if (a, d) not in want or rank > want[(a, d)][0]:
            want[(a, d)] = (rank, (m, t))
    assert got == {k: v[1] for k, v in want.items()}


@SETTINGS
@given(st.lists(small_ids, max_size=8), st.lists(small_ids, max_size=8))
def test_not_in_follows_sql_rules(spark, probes, values):
    probe = spark.createDataFrame([(p,) for p in probes], "k long")
    subquery = spark.createDataFrame([(v,) for v in values], "v long")
    got = sorted((r.k for r in not_in(probe, "k", subquery, "v").collect()), key=lambda x: (x is None, x))
    if not values:
        want = list(probes)
    elif None in values:
        want = []
    else:
        want = [p for p in probes if p is not None and p not in values]
    assert got == sorted(want, key=lambda x: (x is None, x))


@SETTINGS
@given(st.lists(st.tuples(small_ids, st.integers(1, 5)), max_size=20), st.lists(st.integers(1, 5), min_size=1, max_size=3))
def test_contains_all_is_set_division(spark, rows, items):
    df = spark.createDataFrame(rows, "o_custkey long, l_partkey long")
    got = sorted(r.o_custkey for r in contains_all(df, "o_custkey", "l_partkey", items).collect())
    bought = {}
    for c, p in rows:
        if c is not None:
            bought.setdefault(c, set()).add(p)
    assert got == sorted(c for c, ps in bought.items() if set(items) <= ps)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(1, 400)), min_size=1, max_size=20))
def test_exact_rounding_half_away_from_zero(spark, pairs):
    data = [(Decimal(n) / Decimal(10 ** 8), c) for n, c in pairs]
    df = spark.createDataFrame(data, "s decimal(38,8), n long")
    got = [r.r for r in df.select(round_half_away_ratio(F.col("s"), F.col("n")).alias("r")).collect()]
    want = []
    for s, n in data:
        whole = int((abs(s) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        want.append(-whole if s < 0 else whole)
    assert got == want


percent = st.floats(0, 100, allow_nan=False)


@SETTINGS
@given(st.lists(st.tuples(percent, percent, percent), min_size=1, max_size=15),
       st.lists(st.tuples(percent, percent, percent), min_size=1, max_size=4),
       st.sampled_from([0.5, 5.0, 15.0, 40.0]))
def test_band_join_equals_nested_loop(spark, meal_pcts, target_pcts, threshold):
    pct = spark.createDataFrame([(i, p, f, c) for i, (p, f, c) in enumerate(meal_pcts)],
                                "mid long, protein_percentage double, fat_percentage double, carb_percentage double")
    targets = spark.createDataFrame([(j, c, p, f) for j, (c, p, f) in enumerate(target_pcts)],
                                    "target long, carb_target double, protein_target double, fat_target double")
    got = sorted((r.target, r.mid) for r in meals.match_targets(pct, targets, threshold).collect())
    want = sorted((j, i) for j, (c, p, f) in enumerate(target_pcts) for i, (mp, mf, mc) in enumerate(meal_pcts)
                  if abs(mc - c) < threshold and abs(mp - p) < threshold and abs(mf - f) < threshold)
    assert got == want
