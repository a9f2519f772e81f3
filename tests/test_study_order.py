"""Terms and circles of small made-up course graphs against a plain search."""

from __future__ import annotations

import random

import pytest

from platewise.plans.study_order import study_order


def expected(nums, edges):
    needs = {n: {b for a, b in edges if a == n and b in nums} for n in nums}
    reach = {n: set(needs[n]) for n in nums}
    for _ in nums:
        reach = {n: seen.union(*(needs[m] for m in seen)) for n, seen in reach.items()}
    term = {}
    while ready := {n for n in nums if n not in term and needs[n] <= term.keys()}:
        term |= {n: 1 + max((term[m] for m in needs[n]), default=0) for n in ready}
    return {n: (term.get(n), n in reach[n]) for n in nums}


draw = random.Random(5)
GRAPHS = {
    # two circles joined by 6, a course below them, one above, itself as prerequisite, no course 99
    "joined circles": [(1, 2), (2, 3), (3, 1), (3, 6), (6, 4), (4, 5), (5, 4), (5, 7), (8, 1), (9, 9), (10, 7), (10, 7), (11, 99), (99, 1)],
    "random": [(draw.randint(1, 24), draw.randint(1, 24)) for _ in range(30)],
    "no prerequisites": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_study_order_equals_plain_search(spark, name):
    nums = range(1, 25)
    courses = spark.createDataFrame([(n, f"course {n}") for n in nums], "num long, name string")
    rows = study_order(courses, spark.createDataFrame(GRAPHS[name], "course_num long, pre_req_num long")).collect()
    assert len(rows) == len(nums) and all(r.name == f"course {r.num}" for r in rows)
    assert {r.num: (r.term, r.on_circle) for r in rows} == expected(set(nums), set(GRAPHS[name]))
