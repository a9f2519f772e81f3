"""Removal of lines that repeat across documents, through sharded minimal perfect hashes.

Every line is known by a 128-bit hash of its normalised form. The hashes of repeated lines
are dealt to shards; each shard holds a minimal perfect hash that gives a line its own slot
in three arrays: a fingerprint, the number of documents, and the document that keeps the
line. Documents send only the hashes of their lines to the shards and get back those to drop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.tables import read_corpus, stored, with_results
from platewise.llm.text import WHITE_SPACE, mix

SHARD_LINES = 1 << 14
HOT_SHARE = 1000
_CONTINUATION = bytes(range(0x80, 0xC0))
_RESULTS = ["text", "n_lines", "n_dropped", "n_chars"]


def _key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Both halves of the line's hash, or None for a line too short to count."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < min_chars or len(line.translate(None, _CONTINUATION)) < min_chars:
        return None
    digest = hashlib.blake2b(line, digest_size=16).digest()
    return (int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True))


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, highs, lows = [], [], []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.large_binary())):
                found = {_key(line, min_chars) for line in set(text.as_py().split(b"\n"))} - {None}
                for high, low in found:
                    docs.append(doc)
                    highs.append(high)
                    lows.append(low)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(highs, pa.int64()),
                                              pa.array(lows, pa.int64())], ["doc", "high", "low"])
    return keys


def perfect_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays that send each key to a slot of its own, and the keys in slot order.

    At each level the keys that are alone in their position stay there; the others go to the
    next, smaller level. A key's slot is the number of set bits before its own. Equal keys
    never part, so what is left after 40 levels goes to the end, found by search.
    """
    levels, placed, left = [], [], keys
    while len(left) and len(levels) < 40:
        at = (mix(left + np.uint64(len(levels))) % np.uint64(2 * len(left))).astype(np.int64)
        alone = np.bincount(at, minlength=2 * len(left)) == 1
        levels.append(alone)
        stays = alone[at]
        placed.append(left[stays][np.argsort(at[stays])])
        left = left[~stays]
    return levels, np.concatenate([*placed, left]) if len(keys) else keys


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key; a key that was not indexed gets any slot, or -1."""
    out, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for depth, bits in enumerate(levels):
        at = (mix(keys[open_] + np.uint64(depth)) % np.uint64(len(bits))).astype(np.int64)
        rank = np.cumsum(bits)
        hit = bits[at]
        out[open_[hit]] = before + rank[at[hit]] - 1
        open_, before = open_[~hit], before + int(rank[-1])
    return out


def _index_shard(table: pa.Table) -> pa.Table:
    """One row that holds a shard's bit arrays and its fingerprint, count and keeper arrays."""
    high = table["high"].to_numpy().view(np.uint64)
    levels, _ = perfect_hash(high)
    at = slots(levels, high)
    rest = np.flatnonzero(at < 0)
    at[rest] = len(high) - len(rest) + np.arange(len(rest))
    order = np.argsort(at)
    column = lambda name: table[name].to_numpy()[order].tobytes()
    return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int64()),
                     "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
                     "bits": [b"".join(np.packbits(x).tobytes() for x in levels)],
                     "fingerprints": [column("low")], "counts": [column("n_docs")], "keepers": [column("keeper")],
                     "unplaced": [high[rest].tobytes()]})


def _probe(lines: pa.Table, index: pa.Table) -> pa.Table:
    """The (document, line) pairs of ``lines`` that another document keeps."""
    if not index.num_rows:
        return pa.table({"doc": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
    row = {name: index[name][0].as_py() for name in index.column_names}
    levels, start = [], 0
    for size in row["sizes"]:
        width = (size + 7) // 8
        levels.append(np.unpackbits(np.frombuffer(row["bits"], np.uint8, width, start))[:size].astype(bool))
        start += width
    fingerprints, counts, keepers = (np.frombuffer(row[k], np.int64) for k in ("fingerprints", "counts", "keepers"))
    unplaced = np.frombuffer(row["unplaced"], np.uint64)
    doc, high, low = (lines[k].to_numpy() for k in ("doc", "high", "low"))
    at = slots(levels, high.view(np.uint64))
    for k, key in enumerate(unplaced, len(fingerprints) - len(unplaced)):
        at[(high.view(np.uint64) == key) & (low == fingerprints[k])] = k
    found = (at >= 0) & (fingerprints[at] == low) & (counts[at] > 1) & (keepers[at] != doc)
    return pa.table({"doc": doc[found], "low": low[found]})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Keep each line that several documents share only in the document with the smallest id.

    Lines are compared without white space at both ends and with A-Z lower-cased; shorter
    ones than ``min_chars`` characters always stay. All places of a dropped line in a document
    go. The result has the input columns with the new text, its ``n_chars``, ``n_lines``
    (before dropping) and ``n_dropped``; columns of these names are replaced. A null text
    stays null and counts as one empty line. Rows without an id keep their text and do not
    count; rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    known = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    lines = stored(known.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
                   .mapInArrow(_line_keys(min_chars), "doc long, high long, low long"), "line-keys")
    total = lines.count()
    n_shards = max(1, -(-total // SHARD_LINES))
    shard = F.pmod(F.col("high"), F.lit(n_shards)).alias("shard")
    repeated = stored(lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc").alias("keeper"),
                                                       F.max("doc").alias("last"))
                      .where("keeper < last").drop("last"), "repeated-lines")
    index = repeated.select(shard, "high", "low", "n_docs", "keeper").groupBy("shard").applyInArrow(
        _index_shard, "shard long, sizes array<int>, bits binary, fingerprints binary, counts binary, "
                      "keepers binary, unplaced binary")
    # At most HOT_SHARE lines can each stand in 1/HOT_SHARE of all places; only their shards are copied.
    hot = (repeated.where(F.col("n_docs") * HOT_SHARE >= total).groupBy(shard)
           .agg(F.ceil(F.sum("n_docs") * F.lit(HOT_SHARE / max(total, 1))).cast("int").alias("copies")))
    copies = F.coalesce("copies", F.lit(1))
    probes = (lines.withColumn("shard", shard).join(F.broadcast(hot), "shard", "left")
              .select("shard", F.pmod(F.xxhash64("doc"), copies).cast("int").alias("copy"), "doc", "high", "low"))
    index = (index.join(F.broadcast(hot), "shard", "left")
             .withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1))).drop("copies"))
    dropped = (probes.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy"))
               .applyInArrow(_probe, "doc long, low long").groupBy("doc").agg(F.collect_set("low").alias("lows")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, lows: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, lows):
            if text is None:
                out.append((None, 1, 0))
                continue
            rows = text.split("\n")
            kept = rows
            if drop is not None and len(drop):
                gone = set(drop.tolist())
                kept = [x for x in rows if (k := _key(x.encode(), min_chars)) is None or k[1] not in gone]
            out.append(("\n".join(kept), len(rows), len(rows) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rest = with_results(docs, [*_RESULTS, text_column], docs.columns)
    row = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
                      F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    out = row.join(dropped, "doc", "left").select("row", cleaned("text", "lows").alias("new"))
    columns = {c: F.col(f"row.`{c}`") for c in rest}
    columns |= {text_column: F.col("new.text"), "n_lines": F.col("new.n_lines"), "n_dropped": F.col("new.n_dropped")}
    columns["n_chars"] = F.length("new.text").cast("long")
    order = [c for c in docs.columns if c in columns]
    return out.select(*[columns[c].alias(c) for c in [*order, *(c for c in columns if c not in order)]])


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of lines, dropped lines and a digest of the kept text of every document."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
