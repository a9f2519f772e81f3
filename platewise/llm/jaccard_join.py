"""Similarity join of documents by the Jaccard index of their word shingles.

Sets that agree in a band of their MinHash values hang together in families. Each family is then
joined exactly through lists of the sets that hold each shingle, ordered by size.
Blocks of a list whose sets are of unfit size are skipped, and the overlaps of one set with all
others are derived from those of a similar set by adding and taking away only the shingles in
which the two differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.minhash import candidates
from platewise.llm.tables import read_corpus, rows_with_ids, stored
from platewise.llm.text import shingle_bytes, unpack_sets
from platewise.operators.relational import join_on_hot_key

BLOCK_SHINGLES = 3 << 19
SKIP_FROM = 64


def linked_sets(tokens: np.ndarray, bounds: np.ndarray, percent: int, weights: np.ndarray,
                side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The smallest set that links lead to from every set (itself, if none), and the weight of all linked sets.

    Links count in chains too: two sets that are linked with a third lead to the same smallest
    set, wherever the third stands. Sets of one ``side`` are not compared with each other if ``side`` is given.
    """
    count, sizes = len(bounds) - 1, np.diff(bounds)
    by_size = np.argsort(sizes, kind="stable")
    place = np.empty(count, np.int64)
    place[by_size] = np.arange(count)
    _, ids = np.unique(tokens, return_inverse=True)
    holder = place[np.repeat(np.arange(count), sizes)]
    order = np.lexsort((holder, ids))
    postings = holder[order]
    cuts = np.searchsorted(ids[order], np.arange(ids.max() + 2 if len(ids) else 1))
    ordered = sizes[by_size]
    sets = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    low = np.searchsorted(ordered, np.ceil(ordered * percent / 100 - 1e-9), "left")
    high = np.searchsorted(ordered, np.floor(ordered * 100 / percent + 1e-9), "right")
    root, weight = np.arange(count), np.zeros(count, np.int64)
    overlap, last = np.zeros(count, np.int64), np.empty(0, np.int64)
    start = end = 0  # places whose overlaps are kept up to date; the rest of each list is skipped

    def add(which: np.ndarray, sign: int) -> None:
        for k in which.tolist():
            holders = postings[cuts[k]:cuts[k + 1]]
            if len(holders) > SKIP_FROM:
                holders = holders[slice(*np.searchsorted(holders, (start, end)))]
            overlap[holders] += sign

    # Sets whose smallest shingles agree are similar, so each follows one like it.
    for i in sorted(range(count), key=lambda k: tuple(np.sort(tokens[bounds[k]:bounds[k + 1]])[:3].tolist())):
        now = sets[i]
        more, less = np.setdiff1d(now, last, assume_unique=True), np.setdiff1d(last, now, assume_unique=True)
        a, b = low[place[i]], high[place[i]]
        if start <= a and b <= end and len(more) + len(less) < len(now):
            add(more, 1)
            add(less, -1)
        else:
            # room for similar sets that are a little smaller or larger
            start, end = low[a], high[b - 1]
            overlap[:] = 0
            add(now, 1)
        last = now
        shared = overlap[a:b]
        near = by_size[a:b][100 * shared >= percent * (ordered[a:b] + len(now) - shared)]
        near = near[near != i] if side is None else near[side[near] != side[i]]
        if len(near):
            weight[i] = weights[near].sum()
            met = root[near]
            if (met != root[i]).any():
                joined = np.zeros(count, bool)
                joined[met] = joined[root[i]] = True
                root[joined[root]] = min(root[i], met.min())
    return root, weight


def _join_family(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        tokens, bounds = unpack_sets(table["shingles"])
        side = None if table["first"][0].as_py() == table["second"][0].as_py() else table["block"].to_numpy()
        root, weight = linked_sets(tokens, bounds, percent, table["copies"].to_numpy(), side)
        doc = table["doc"].to_numpy()
        return pa.table({"doc": doc, "to": doc[root], "n_links": weight})
    return run


def jaccard_join(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Documents linked when their shingle sets have a Jaccard index of at least ``percent`` / 100.

    A document's set holds its distinct runs of ``shingle_words`` words, A-Z lower-cased; with
    fewer words, the whole sequence is the only one. Documents without words are linked with
    nothing. Returns one row per document: the id, ``n_shingles``, ``component_id`` (smallest
    id that links lead to, its own included) and ``n_links`` (documents it is linked with).
    Rows without an id are left out; rows that repeat an id should repeat the text as well.

    The search for candidates is made for links of 80 percent and more; below, it loses some.
    Equal sets are compared once. A family of more than BLOCK_SHINGLES shingles is joined in
    pairs of blocks of about that many, so no task holds more than two blocks.
    """
    texts = (docs.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")))
    prints, sets, ties = candidates(texts, shingle_words)
    families = connected_components(ties, "doc", "star")
    members = stored(sets.join(families, F.col("doc") == F.col("node")).select("doc", "copies", "n_shingles", F.col("root").alias("family")), "families")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (members.join(blocks, "family")
              .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")).withColumn("other", other)
              .select("doc", "copies", "family", "block", F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second")))
    shingles = rows_with_ids(texts, members, "doc").mapInArrow(shingle_bytes(shingle_words), "doc long, shingles binary")
    links = stored(shingles.join(placed, "doc").groupBy("family", "first", "second")
                   .applyInArrow(_join_family(percent), "doc long, to long, n_links long"), "links")
    roots = connected_components(links, "doc", "to").select(F.col("node").alias("doc"), "root")
    found = (sets.join(links.groupBy("doc").agg(F.sum("n_links").alias("n_links")), "doc", "left")
             .join(roots, "doc", "left")
             .select("mark", F.coalesce("root", "doc").alias("root"),
                     (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (join_on_hot_key(prints, found, ["mark"], "left")
            .select(F.col("doc").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc")).alias("component_id"),
                    F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links")))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without near copies: of linked documents the smallest id stays."""
    extra = jaccard_join(docs, id_column=id_column, **options).where(F.col(id_column) != F.col("component_id"))
    return docs.join(extra.select(id_column).distinct(), id_column, "left_anti")


def run_jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 percent or more."""
    return jaccard_join(read_corpus(spark, source_dir, "documents"), shingle_words=4, percent=85)
