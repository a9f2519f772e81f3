"""Customers for many shopping lists at once, on made-up baskets with one part in nearly all of them."""

from __future__ import annotations

import random

from platewise.plans import shopping_lists
from tests.compare import assert_same


def test_lists_equal_plain_containment(spark):
    draw = random.Random(3)
    part = lambda: draw.choice([0, 0, draw.randint(1, 12), None])
    bought = [(draw.choice([None, *range(15)]), part()) for _ in range(200)]
    lists = [(draw.randint(1, 40), part()) for _ in range(100)] + [(50, None), (51, 77), (51, 0), (52, 0), (52, 0)]
    got = shopping_lists.customers_for_lists(spark.createDataFrame(lists, "list long, part long"),
                                             spark.createDataFrame(bought, "customer long, part long")).collect()
    owned = {c: {p for who, p in bought if who == c} for c, _ in bought if c is not None}
    wanted = {k: {p for key, p in lists if key == k and p is not None} for k, _ in lists}
    assert sorted(tuple(r) for r in got) == sorted((k, c) for k, parts in wanted.items() if parts
                                                   for c, has in owned.items() if parts <= has)
    assert len({len(parts) for parts in wanted.values()}) > 3


def test_order_lists_agree_with_sql(spark, odd_dir, medium_dir):
    for source in (odd_dir, medium_dir):
        assert assert_same(shopping_lists.run_customers_for_shopping_lists(spark, source), source,
                           shopping_lists.CUSTOMERS_FOR_SHOPPING_LISTS_SQL) > 0


def test_customers_who_lack_a_part_are_dropped_at_once(spark, monkeypatch):
    """All 200 customers have parts 1 and 2; part 3 is bought by others and by customer 0."""
    kept, stored = {}, shopping_lists.stored

    def counting(df, job):
        out = stored(df, job)
        kept[job] = out.count()
        return out

    monkeypatch.setattr(shopping_lists, "stored", counting)
    bought = [(c, p) for c in range(200) for p in (1, 2, 1000 + c)] + [(c, 3) for c in (0, *range(500, 800))]
    got = shopping_lists.customers_for_lists(spark.createDataFrame([(9, 1), (9, 2), (9, 3)], "list long, part long"),
                                             spark.createDataFrame(bought, "customer long, part long")).collect()
    assert [tuple(r) for r in got] == [(9, 0)]
    assert kept["list-candidates"] < 20
