"""Clustering of vectors equals exact k-means in plain Python, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

from platewise.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, id string, point string"
DIMS = 6


def made_up(count: int = 300) -> list[tuple]:
    draw = random.Random(3)
    rows = [(k, [draw.choice([-0.5, -0.251, 0.0, 0.3, 0.7, 1.0]) for _ in range(DIMS)], "c", "i", "p") for k in range(count)]
    rows += [(1000 + k, rows[0][1], None, None, None) for k in range(60)] + [rows[5]]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * (DIMS - 1), [1.0] * (DIMS + 1), [None] + [1.0] * (DIMS - 1), [nan] * DIMS, [inf] + [0.0] * (DIMS - 1), [3e38] * DIMS]
    return rows + [(2000 + k, vector, None, None, None) for k, vector in enumerate(odd)]


def brute_force(rows, clusters, rounds, seed):
    kept = [(r[0], [math.floor(256 * x) for x in r[1]]) for r in rows if r[0] < 2000]
    lot = lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [p for _, p in sorted(kept, key=lot)[:clusters]]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    assign = lambda: [min((away(p, c), k) for k, c in enumerate(centroids)) for _, p in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            mine = [p for (_, p), (_, own) in zip(kept, found) if own == k]
            if mine:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assign()
    own = {k: sum(d for d, c in found if c == k) for _, k in found}
    mark = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((i, k, d, own[k], sum(own.values()), mark(k)) for (i, _), (d, k) in zip(kept, found))


def test_equals_brute_force(spark):
    rows = made_up()
    out = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), clusters=12, rounds=4, dims=DIMS)
    assert sorted(tuple(r) for r in out.collect()) == brute_force(rows, 12, 4, 2)


def test_few_and_no_vectors(spark):
    rows = made_up()[:3]
    out = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dims=DIMS)
    assert sorted(tuple(r) for r in out.collect()) == brute_force(rows, 40, 5, 2)
    empty = cluster_vectors(spark.createDataFrame(made_up()[-8:], SCHEMA), dims=DIMS)
    assert (empty.columns, empty.count()) == (out.columns, 0)
