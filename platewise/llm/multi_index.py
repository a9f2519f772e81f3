"""Nearest vectors by cosine through an inverted multi-index.

Unit vectors are cut into two halves and each half is quantised by its own codebook, so every
pair of centroids is a cell. A query walks through the cells in order of the summed distance
of both halves, with a heap, until it has met enough vectors; those are ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.tables import read_corpus, stored

SAMPLE = 20_000
BLOCK = 4096
CENTROIDS = 128


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres * centres).sum(axis=1) - 2 * points @ centres.T + (points * points).sum(axis=1, keepdims=True)


def train_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's method, started from evenly spaced points of the sample."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        count = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def nearest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells by growing sum of both distances, empty ones left out, until they hold ``wanted`` vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, held, out = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, 0, []
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if counts[cell]:
            out.append(cell)
            held += counts[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return out


def _rank(k: int):
    """The ``k`` best entries of one block, among the cells that each query has chosen."""
    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if queries.num_rows and entries.num_rows:
            asked, known = _matrix(queries["vector"]), _matrix(entries["vector"])
            ids, units, second = entries["id"].to_numpy(), _unit(known), entries["second"].to_numpy()
            norms = np.sqrt((known * known).sum(axis=1))
            for start in range(0, len(asked), 256):
                rough = _unit(asked[start:start + 256]) @ units.T
                for row, scores in enumerate(rough, start):
                    query = queries["query_id"][row].as_py()
                    chosen = np.zeros(CENTROIDS, bool)
                    chosen[queries["seconds"][row].values.to_numpy()] = True
                    open_ = np.flatnonzero(chosen[second] & (ids != query))
                    scores = scores[open_]
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -2.0
                    best = open_[scores >= least - 1e-9]
                    # summed the same way for every pair, so equal vectors tie
                    exact = (known[best] * asked[row]).sum(axis=1) / (norms[best] * np.sqrt((asked[row] ** 2).sum()))
                    top = np.lexsort((ids[best], -exact))[:k]
                    out[0] += [query] * len(top)
                    out[1] += ids[best[top]].tolist()
                    out[2] += exact[top].tolist()
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})
    return run


def multi_index_search(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = 0.33,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` by cosine found for each row of ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors that are null or zero, or hold null or non-finite components, take no part, nor
    do rows without an id or of another length than most. Each query ranks all vectors of the
    nearest cells that together hold at least ``share`` of them. Vectors spread evenly in all
    directions need a third for a recall above 0.9; clustered ones need far less.

    The codebooks are fitted on SAMPLE vectors at most; every vector is indexed. Of equal
    vectors only the ``k`` + 1 smallest ids can be among the nearest, so only those are kept.
    Cells with the same first half are ranked together, in blocks of about BLOCK vectors.
    """
    spark = vectors.sparkSession
    clean = lambda df, name: df.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias(name), F.col(vector_column).cast("array<double>").alias("vector"))
    known = clean(vectors, "id")
    lengths = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], empty)
    known = known.where(F.size("vector") == lengths.n)
    asked = clean(queries, "query_id").where(F.size("vector") == lengths.n).dropDuplicates(["query_id"])
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    known = known.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
    sample = _unit(_matrix(known.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]))
    size = max(1, min(CENTROIDS, len(sample) // 4))
    half = max(1, lengths.n // 2)
    books = train_codebook(sample[:, :half], size), train_codebook(sample[:, half:], size)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(_matrix(batch["vector"])) if batch.num_rows else np.zeros((0, lengths.n))
            first, second = _distances(units[:, :half], books[0]), _distances(units[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(first.argmin(axis=1)),
                                              pa.array(second.argmin(axis=1))], ["id", "vector", "first", "second"])

    index = stored(known.mapInArrow(cells, "id long, vector array<double>, first long, second long"), "multi-index")
    counts = np.zeros(size * size, np.int64)
    for row in index.groupBy("first", "second").count().collect():  # at most CENTROIDS ** 2 rows
        counts[row.first * size + row.second] = row["count"]
    blocks = -(-counts.reshape(size, size).sum(axis=1) // BLOCK)
    wanted = int(share * counts.sum()) + k + 1

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _unit(_matrix(batch["vector"]))
            first, second = _distances(units[:, :half], books[0]), _distances(units[:, half:], books[1])
            for start in range(0, len(units), 64):
                found = []
                for row in range(start, min(start + 64, len(units))):
                    chosen = np.sort(nearest_cells(first[row], second[row], counts, wanted))
                    groups, begins = np.unique(chosen // size, return_index=True)
                    found += [(group, block, row, seconds) for group, seconds in zip(groups.tolist(), np.split(chosen % size, begins[1:]))
                              for block in range(blocks[group])]
                group, block, rows, seconds = zip(*found)
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), pa.array(block, pa.int64()), batch["query_id"].take(rows), batch["vector"].take(rows),
                     pa.array(seconds, pa.list_(pa.int64()))], ["first", "block", "query_id", "vector", "seconds"])

    of_group = F.element_at(F.lit(blocks.astype(int).tolist()), (F.col("first") + 1).cast("int"))
    entries = index.withColumn("block", F.pmod(F.xxhash64("id"), of_group).cast("long"))
    found = (asked.mapInArrow(routes, "first long, block long, query_id long, vector array<double>, seconds array<long>")
             .groupBy("first", "block").cogroup(entries.groupBy("first", "block"))
             .applyInArrow(_rank(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_multi_index_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    vectors = read_corpus(spark, source_dir, "embeddings")
    return multi_index_search(vectors, vectors.where("vec_id % 50 = 0"))
