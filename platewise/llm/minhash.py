"""Near copies found through one-permutation MinHash, confirmed on full shingle sets.

Each set is hashed once: the range of hash values is cut into bins, and the smallest value in
each bin stands for it. An empty bin borrows from a filled one that a fixed sequence of draws
leads to, the same for all sets, so that two sets agree in each bin with the probability of
their Jaccard index. Bins are taken together in bands. Sets that agree in a band meet in a
bucket and are tied to its smallest id, a star instead of all pairs. What hangs together through
such ties forms a family, and only members of one family are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.tables import read_corpus, rows_with_ids, stored
from platewise.llm.text import chunks, mix, shingle_bytes, shingle_sets, unpack_sets, words
from platewise.operators.relational import SALTS, join_on_hot_key

BANDS, ROWS = 40, 4
BINS = BANDS * ROWS
FAMILY_SHINGLES = 1 << 18
SETS_AT_ONCE = 1024


def bin_minima(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest token of every bin, one set a row. Tokens ascend within a set, and no set is empty."""
    sets = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = sets * BINS + ((tokens >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(tokens), bool)
    first[1:] = place[1:] != place[:-1]
    found = np.zeros((len(bounds) - 1, BINS), np.uint64)
    full = np.zeros((len(bounds) - 1, BINS), bool)
    found.ravel()[place[first]] = tokens[first]
    full.ravel()[place[first]] = True
    rows, bins = np.nonzero(~full)
    draw = 0
    while len(rows):
        draw += 1
        source = (mix((bins + draw * BINS).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        hit = full[rows, source]
        found[rows[hit], bins[hit]] = found[rows[hit], source[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return found


def band_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash a band of every set: sets agree in it if they agree in all bins of the band.

    Works on SETS_AT_ONCE sets at a time, since the bins of short texts take far more room than the texts.
    """
    out = np.empty((len(bounds) - 1, BANDS), np.uint64)
    for start in range(0, len(out), SETS_AT_ONCE):
        some = bounds[start:start + SETS_AT_ONCE + 1]
        minima = bin_minima(tokens[some[0]:some[-1]], some - some[0]).reshape(-1, BANDS, ROWS)
        hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2])
        for k in range(ROWS):
            hashes = mix(hashes * np.uint64(37) + minima[:, :, k])
        out[start:start + SETS_AT_ONCE] = hashes
    return out


def _sketches(size: int):
    """Number of shingles, a 128-bit fingerprint and the band hashes of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                tokens, bounds = shingle_sets(words(part["text"]), size)
                counts, data = np.diff(bounds), memoryview(tokens.tobytes())
                marks = [hashlib.blake2b(data[8 * a:8 * b], digest_size=16).digest()
                         for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                filled = counts > 0
                bands = band_hashes(tokens, np.append(bounds[:-1][filled], len(tokens)))
                starts = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(counts), pa.array(marks, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(bands.view(np.int64).ravel()))],
                    ["doc", "n_shingles", "mark", "bands"])
    return run


def linked_groups(tokens: np.ndarray, bounds: np.ndarray, percent: int, order: np.ndarray) -> np.ndarray:
    """For every set the first one in ``order`` that links lead to.

    Sets are reached from each other: one is compared with all that none has reached yet, and
    those linked with it take their turn next. A set that has been reached is never compared
    with another reached one, so a group around one original costs little more than one pass.
    """
    sizes = np.diff(bounds)
    ids = np.unique(tokens, return_inverse=True)[1]
    group = np.full(len(sizes), -1)
    left = np.arange(len(sizes))
    flat, cuts = ids, bounds[:-1]
    held = np.zeros(len(tokens), bool)
    for start in order.tolist():
        if group[start] >= 0:
            continue
        group[start], queue = start, [start]
        while queue:
            one = queue.pop()
            open_ = group[left] < 0
            if 2 * open_.sum() < len(left):  # let go of what has been reached
                flat = flat[np.repeat(open_, sizes[left])]
                left = left[open_]
                cuts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]]).astype(np.int64) if len(left) else left
            if not len(left):
                break
            mine = ids[bounds[one]:bounds[one + 1]]
            held[mine] = True
            shared = np.add.reduceat(held[flat], cuts, dtype=np.int64)
            held[mine] = False
            near = left[(100 * shared >= percent * (sizes[left] + sizes[one] - shared)) & (group[left] < 0)]
            group[near] = start
            queue += near.tolist()
    return group


def _confirm(percent: int):
    """Ties from each member to one that links lead to."""
    def run(table: pa.Table) -> pa.Table:
        docs, agreed = table["doc"].to_numpy(), table["agreed"].to_numpy()
        tokens, bounds = unpack_sets(table["shingles"])
        group = linked_groups(tokens, bounds, percent, np.lexsort((docs, -agreed)))
        return pa.table({"doc": docs, "to": docs[group]})
    return run


def _linked_with_centre(percent: int):
    """Whether each member of a block is linked with the family's centre, which comes as the second table."""
    def run(block: pa.Table, centre: pa.Table) -> pa.Table:
        tokens, bounds = unpack_sets(block["shingles"])
        one, _ = unpack_sets(centre["shingles"])
        before = np.concatenate([[0], np.cumsum(np.isin(tokens, one))])
        shared = np.diff(before[bounds])
        close = 100 * shared >= percent * (np.diff(bounds) + len(one) - shared)
        return pa.table({"doc": block["doc"], "centre": np.full(len(close), centre["doc"][0].as_py()), "linked": close})
    return run


def _confirmed_links(members: DataFrame, percent: int, most: int) -> DataFrame:
    """``doc`` and ``to``: ties that join exactly the members of a family that links join.

    A family of up to ``most`` shingles is compared in one task. In a larger one all members are
    first compared with its centre, the one that agrees with most others. Those linked with it
    are settled among themselves; blocks of the others then meet blocks of all members.
    """
    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("weight"),
                                          F.max_by("doc", F.struct("agreed", -F.col("doc"))).alias("centre"))
    small = (members.join(sizes.where(F.col("weight") <= most).select("family"), "family")
             .groupBy("family").applyInArrow(_confirm(percent), "doc long, to long"))
    large = stored(sizes.where(F.col("weight") > most), "large-families")
    if large.isEmpty():
        return small
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    lot = lambda count: F.pmod(F.xxhash64("doc"), F.col(count)).cast("int")
    large = large.withColumn("blocks", F.ceil(F.col("weight") / most).cast("int"))
    inside = members.join(large.select("family", "blocks"), "family")
    centres = stored(large.join(members.select(F.col("doc").alias("centre"), "shingles"), "centre")
                     .select("family", F.col("centre").alias("doc"), "shingles", every("blocks").alias("b")), "centres")
    with_centre = stored(inside.select("family", "doc", "shingles", lot("blocks").alias("b")).groupBy("family", "b")
                         .cogroup(centres.groupBy("family", "b"))
                         .applyInArrow(_linked_with_centre(percent), "doc long, centre long, linked boolean"), "centre-links")
    inside = inside.join(with_centre.select("doc", "linked"), "doc")
    apart = inside.where(~F.col("linked")).groupBy("family").agg(F.ceil(F.sum("n_shingles") / most).cast("int").alias("others"))
    inside = inside.join(apart, "family")
    rows = ["family", "doc", "agreed", "shingles"]
    others = inside.where(~F.col("linked")).select(*rows, lot("others").alias("a"), every("blocks").alias("b"))
    anyone = inside.select(*rows, every("others").alias("a"), lot("blocks").alias("b"))
    rest = (others.union(anyone).dropDuplicates(["doc", "a", "b"]).groupBy("family", "a", "b")
            .applyInArrow(_confirm(percent), "doc long, to long"))
    return small.union(with_centre.where("linked").select("doc", "centre")).union(rest)


def candidates(texts: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of all ``texts`` (``doc``, ``text``), their distinct sets, and ties between sets that may be alike.

    ``sketches``: ``doc``, ``n_shingles``, ``mark`` (equal for equal sets). ``sets``: ``mark``,
    ``doc`` (the smallest that has the set), ``copies``, ``n_shingles``. ``ties``: ``doc``, ``star``
    (the smallest of a bucket) and ``agreed`` (how many sets agree with it in some band). Two sets
    at 80 percent have a chance of about one in a billion not to hang together through ties.
    """
    sketches = stored(texts.mapInArrow(_sketches(shingle_words), "doc long, n_shingles long, mark binary, bands array<long>"),
                      "minhash-sketches")
    sets = stored(sketches.where("n_shingles > 0").groupBy("mark")
                  .agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"), F.any_value("n_shingles").alias("n_shingles"),
                       F.any_value("bands").alias("bands")), "minhash-sets")
    entries = sets.select("doc", F.explode("bands").alias("band"))
    buckets = stored(entries.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("star")).where("n > 1"),
                     "minhash-buckets")
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = buckets.agg(F.sum("n")).scalar()
    hot = (buckets.where(F.col("n") * 1000 >= total)
           .select("band", F.ceil(F.col("n") * parts / total).cast("int").alias(SALTS)))
    met = join_on_hot_key(entries, buckets, ["band"], hot=hot)
    ties = stored(met.groupBy("doc", "star").agg(F.sum("n").alias("agreed")), "minhash-ties")
    return sketches.drop("bands"), sets.drop("bands"), ties


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                text_column: str = "text", family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """Documents in groups of near copies, of which one each is kept.

    Two documents are linked when the sets of their runs of ``shingle_words`` words, A-Z
    lower-cased, have a Jaccard index of at least ``percent`` / 100; fewer words make one run.
    Returns one row per document: the id, ``n_shingles``, ``component_id`` (smallest id that
    links lead to, its own included) and ``kept`` (whether it is that one). Null texts and texts
    without words are linked with nothing and kept. Rows without an id are left out; rows that
    repeat an id should repeat the text as well.

    Links are exact; only their search is left to chance. With 40 bands of 4 bins, two sets at
    80 percent miss each other once in a billion pairs, and less often when more alike. Equal
    sets are compared once. No task holds more than two blocks of about ``family_shingles``.
    """
    texts = (docs.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")))
    sketches, sets, ties = candidates(texts, shingle_words)
    families = stored(connected_components(ties, "doc", "star").select(F.col("node").alias("doc"), F.col("root").alias("family")),
                      "minhash-families")
    agreed = ties.groupBy("doc").agg(F.sum("agreed").alias("agreed"))
    members = families.join(agreed, "doc").join(sets.select("doc", "n_shingles"), "doc")
    shingles = rows_with_ids(texts, families, "doc").mapInArrow(shingle_bytes(shingle_words), "doc long, shingles binary")
    links = stored(_confirmed_links(stored(members.join(shingles, "doc"), "minhash-members"), percent, family_shingles),
                   "minhash-links")
    roots = connected_components(links, "doc", "to").select(F.col("node").alias("doc"), "root")
    found = sets.join(roots, "doc", "left").select("mark", F.coalesce("root", "doc").alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc"))
    return (join_on_hot_key(sketches.select("doc", "n_shingles", "mark"), found, ["mark"], "left")
            .select(F.col("doc").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("doc")).alias("kept")))


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 percent or more."""
    return near_copies(read_corpus(spark, source_dir, "documents"), shingle_words=4)
