"""The conversation trie equals a brute-force trie; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from platewise.llm import prefix_trie
from platewise.llm.prefix_trie import prefix_trie as build, turns_in_order

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string, head string"


def brute_force(conversations) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns, *_ in conversations:
        if conv_id is None:
            continue
        path = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
        ends[path].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = []

    def visit(path):
        below = [visit(c) for c in children[path]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        joined = ",".join(map(str, sorted(ends[path])))
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                    len(children[path]), leaves, saved, hashlib.sha256(joined.encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return sorted(out, key=str)


def made_up(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    said = [("user", "hello"), ("user", "héllo ünd 漢字"), ("bot", "hello"), (None, "x"), ("user", None), ("", ""), ("user", "long " * 2000)]
    rows = []
    for k in range(count):
        turns = [said[min(int(draw.expovariate(0.9)), 6)] for _ in range(draw.randint(0, 7))]
        rows.append((k * 7 - 50, turns, "x", "y"))
    rows += [(10_000 + k, [("user", "the same"), ("bot", "answer")], "x", "y") for k in range(300)]
    rows += [(20_000, None, None, None), (None, [("user", "hello")], None, None), (5, [("user", "hello")], "a", "b"), (5, [("user", "hello")], "a", "b")]
    rows.append((30_000, [("user", str(k)) for k in range(400)], None, None))
    return rows


@pytest.mark.parametrize("burst", [1, 3, 256])
def test_equals_brute_force(spark, monkeypatch, burst):
    monkeypatch.setattr(prefix_trie, "BURST", burst)
    rows = made_up(200, burst)
    out = build(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted((tuple(r) for r in out.collect()), key=str) == brute_force(rows)


def test_empty_and_turnless_tables(spark):
    assert build(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(3, None, None, None), (2, [], None, None)]
    assert [tuple(r) for r in build(spark.createDataFrame(rows, SCHEMA)).collect()] == brute_force(rows)


def test_turns_are_ordered_with_null_first(spark):
    turns = [(1, 2, "b", "last"), (1, None, None, None), (1, 1, "a", "x"), (1, 1, "a", "x"), (None, 1, "a", "x"), (2, 1, "z", "")]
    out = turns_in_order(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in out.collect()} == {
        1: [("", ""), ("a", "x"), ("a", "x"), ("b", "last")], 2: [("z", "")]}
