"""Equal texts share a shard unless they are too heavy; texts are made up for the test."""

from __future__ import annotations

from collections import defaultdict

from platewise.llm import kd_shards


def test_equal_texts_stay_together(spark):
    texts = [f"text {k} " + "ab " * (k % 40) for k in range(400)]
    rows = [(i, text) for i, text in enumerate(texts * 3 + ["heavy " * 20] * 600)]
    got = kd_shards.kd_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    where, sizes = defaultdict(set), defaultdict(int)
    for r in got:
        where[rows[r.doc_id][1]].add(r.shard)
        sizes[r.shard] += r["size"]
    assert len(where.pop("heavy " * 20)) > 1
    assert all(len(shards) == 1 for shards in where.values())
    assert len(sizes) == 4 and max(sizes.values()) < 1.1 * min(sizes.values())
