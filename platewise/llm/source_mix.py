"""Mixing sources to target weights by hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.cuts import cut_points, hashed_position
from platewise.llm.tables import read_corpus, stored, with_results

WORD = r"[^\x20\x09-\x0D]+"
RESULTS = ["size", "source_size", "target", "times", "taken"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """A target for each source (``group``, ``source_size``): ``share`` times all sizes, dealt by weight.

    ``weights`` go to the sources in code-point order, null last, and repeat. No target exceeds
    ``most`` times its source's size; what is cut off goes to the others by weight. Sources are
    taken from the one that reaches its limit first, so one pass finds the common level.
    """
    order = Window.orderBy(F.col("group").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("group").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total, weighed = F.sum("source_size").over(whole), F.sum("weight").over(whole)
    level = ((share * total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (weighed - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level).withColumn("free", F.col("limit") > F.col("level") * F.col("weight"))
    common = F.max(F.when(F.col("free"), F.struct((-F.col("limit") / F.col("weight")).alias("first"), "level"))).over(whole)
    return rows.select("group", "source_size", F.when(common.isNull(), F.col("limit")).otherwise(
        F.least("limit", common["level"] * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words that the mix takes from the
    source, see :func:`source_targets`), ``times`` and ``taken`` (``times * size``); columns of
    these names are replaced. All documents of a source are taken as often as its target
    allows, and those whose hashed id lies below the source's threshold once more. So reruns
    agree, and a larger target takes all that a smaller one takes. Null is a source of its
    own; rows that repeat an id are taken alike; null texts have size 0.
    """
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    position = hashed_position(F.col(id_column)).alias("position")
    narrow = stored(docs.select(F.col(source_column).alias("group"), position,
                                word_count(F.col(text_column)).alias("weight")), "mix-sizes")
    sizes = narrow.groupBy("group").agg(F.sum("weight").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    size = F.greatest("source_size", F.lit(1))
    whole = F.floor(F.col("target") / size + 1e-12)
    budgets = targets.select("group", (F.col("target") - whole * F.col("source_size")).alias("budget"),
                             F.lit(0.0).alias("slack"))
    plan = stored(targets.alias("t").join(cut_points(narrow, budgets).alias("c"), F.expr("t.group <=> c.group"), "left")
                  .select("t.*", whole.cast("int").alias("whole"), "c.cut", (F.col("target") > whole * F.col("source_size"))
                          .alias("more")), "mix-thresholds")
    times = F.col("whole") + (F.col("more") & (F.col("position") < F.col("cut"))).cast("int")
    out = (docs.select(row, F.col(source_column).alias("group"), position, word_count(F.col(text_column)).alias("size"))
           .alias("d").join(plan.alias("p"), F.expr("d.group <=> p.group"))
           .withColumn("times", F.coalesce(times, F.lit(0))))
    return out.select(*[F.col(f"row.`{c}`") for c in with_results(docs, RESULTS, docs.columns)], "size", "source_size",
                      F.col("target").cast("double").alias("target"), "times",
                      (F.col("times") * F.col("size")).cast("long").alias("taken"))


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
