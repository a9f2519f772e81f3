"""Shards of near equal bytes, split like a k-d tree along the metadata of the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.cuts import DIGIT_BITS, POSITION_BITS, cut_points
from platewise.llm.tables import read_corpus, stored

CODES = 1 << DIGIT_BITS
SLOT_BINS = 4096


def text_dimensions(text: Column) -> dict[str, Column]:
    """Metadata to split along, each from 0 to 1: length and the share of characters beyond ASCII.

    Both depend on the text alone, so equal texts lie at the same place.
    """
    size = F.octet_length(text)
    return {"length": F.log2(size + 1.0) / 40,
            "beyond_ascii": (size - F.char_length(text)) / F.greatest(size, F.lit(1)) * 1.5}


def kd_shards(docs: DataFrame, shards: int = 16, slack: float = 0.005, group_slack: float = 0.1,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Size is the text's UTF-8 bytes plus 1. Starting with all documents, each node is split at the
    median of bytes along the dimension in which it is widest, until every leaf holds
    1 / ``shards`` of the bytes; a cut may miss by ``slack`` of a shard. Documents at the same place
    are parted by a hash of their text, and equal texts only if together they weigh more than
    ``group_slack`` of a shard. Slots count from 0 in each shard. Null texts count as empty; null and repeated ids are rows like others.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    places = text_dimensions(text)
    codes = {name: F.least(F.greatest(F.floor(x * CODES), F.lit(0)), F.lit(CODES - 1)).cast("long") for name, x in places.items()}
    text_bits = POSITION_BITS - 2 * DIGIT_BITS
    tie = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - text_bits), DIGIT_BITS) \
        + F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 64 - DIGIT_BITS)
    rows = stored(docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("weight"),
                              F.crc32(text.cast("binary")).alias("crc"), tie.alias("tie"), F.lit(0).alias("at"),
                              *[x.alias(name) for name, x in codes.items()]), "shard-places")
    # A node is known by its first shard; the driver holds one row for each node, at most ``shards``.
    node, nodes = F.col("at"), {0: shards}
    while any(count > 1 for count in nodes.values()):
        now = rows.withColumn("node", node)
        widths = [(F.max(name) - F.min(name)).alias(name) for name in codes]
        found = {r.node: r for r in now.groupBy("node").agg(F.sum("weight").alias("bytes"), *widths).collect()}
        split = [(n, max(codes, key=lambda name: found[n][name]), float(found[n].bytes)) for n, count in nodes.items()
                 if count > 1 and n in found]
        if not split:
            break
        axis = _choose("node", [(n, F.col(name)) for n, name, _ in split])
        placed = now.where(axis.isNotNull()).select(F.col("node").alias("group"), "weight",
                                                    (F.shiftleft(axis, POSITION_BITS - DIGIT_BITS) + F.col("tie")).alias("position"))
        budgets = rows.sparkSession.createDataFrame(
            [(n, size * (nodes[n] // 2) / nodes[n], size * slack / nodes[n]) for n, _, size in split],
            "group int, budget double, slack double")
        cuts = {r.group: r.cut for r in cut_points(placed, budgets, group_slack / slack).collect()}
        moved = [(n, F.when(F.shiftleft(F.col(name), POSITION_BITS - DIGIT_BITS) + F.col("tie") >= cuts[n],
                            n + nodes[n] // 2).otherwise(n)) for n, name, _ in split]
        rows = stored(now.select("id", "weight", "crc", "tie", *codes, F.coalesce(_choose("node", moved), "node").alias("at")),
                      "shard-nodes")
        nodes = {k: v for n, count in nodes.items()
                 for k, v in (((n, count // 2), (n + count // 2, count - count // 2)) if count > 1 else ((n, 1),))}
    placed = rows.withColumn("shard", node.cast("int")).withColumn("bin", F.pmod(F.xxhash64("id", "crc"), F.lit(SLOT_BINS)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
    nth = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("id", "crc", "weight")) - 1
    return (placed.withColumn("nth", nth).join(offsets, ["shard", "bin"])
            .select(F.col("id").alias(id_column), F.col("weight").alias("size"), F.col("crc").alias("text_crc32"),
                    "shard", (F.col("before") + F.col("nth")).alias("slot")))


def _choose(column: str, cases: list[tuple[int, Column]]) -> Column:
    """The expression that belongs to the value of ``column``, null if none does."""
    out = F.lit(None)
    for value, then in cases:
        out = F.when(F.col(column) == value, then).otherwise(out)
    return out


def run_kd_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    return kd_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                  F.lit(None).cast("int").alias("grown_shard"))
