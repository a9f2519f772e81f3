"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few counts. Quantile sketches of the ratios between them, one for each
language and source, give the usual range of that group; documents far outside it are
rejected. A sketch counts documents in logarithmic bins, so sketches merge by adding counts,
quantiles are right to within two percent, and reruns agree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.tables import read_corpus, with_results
from platewise.llm.text import WHITE_SPACE, chunks, mix, windows, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_text_lines"]
SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = WHITE_SPACE + bytes(range(0x80, 0xC0))

#: Ratio, whether low values are odd too, and the least spread that a group is taken to have.
RATIOS = {"symbols_per_word": (False, 0.05), "chars_per_word": (True, 1.0),
          "repeated_lines": (False, 0.15), "repeated_words": (False, 0.15)}
#: Values above these are never usual, so a source that is mostly junk does not make junk usual.
HIGHEST = {"symbols_per_word": 1.0, "repeated_lines": 0.75}
BIN = math.log(1.02)
LEAST = 1e-3
MIN_GROUP = 200
FENCE = 3.0


def _repeated_words(column: pa.Array, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and words inside ``size``-word windows found more than once in it."""
    found = words(column, fold_case=False)
    owners = found.owners
    hashes, first = windows(found, size)
    keys = mix(hashes + owners[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else first
    covered = np.zeros(len(owners), bool)
    for k in range(size):
        covered[again + k] = True
    return found.counts, np.bincount(owners[covered], minlength=len(column))


def _text_counts(texts: pa.Array) -> pa.Array:
    out = []
    for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"])):
        n_words, repeated = _repeated_words(part["text"])
        rows = []
        for value in part["text"].cast(pa.large_binary()).to_pylist():
            text = value or b""
            lines = [x for x in text.split(b"\n") if x.strip(WHITE_SPACE)]
            rows.append((len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
                         len(lines) - len(set(lines)), len(lines)))
        chars, symbols, repeats, lines = np.array(rows, np.int64).T
        out.append(np.stack([n_words, chars, symbols, repeats, repeated, lines]))
    table = np.concatenate(out, axis=1) if out else np.zeros((6, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(x) for x in table], COUNTS)


def text_counts(text: Column) -> Column:
    """The counts of a text as a struct with the fields COUNTS."""
    # marked so that Spark does not count a text again, in a second Python worker, after filtering by its counts
    return F.arrow_udf(_text_counts, ", ".join(f"{name} long" for name in COUNTS)).asNondeterministic()(text)


def _ratios(counts: str) -> dict[str, Column]:
    part = lambda a, b: F.col(f"{counts}.{a}") / F.greatest(F.col(f"{counts}.{b}"), F.lit(1))
    return {"symbols_per_word": part("n_symbols", "n_words"), "chars_per_word": part("word_chars", "n_words"),
            "repeated_lines": part("n_dup_lines", "n_text_lines"), "repeated_words": part("n_repeat_words", "n_words")}


def quantile_sketches(rows: DataFrame, groups: list[str], ratios: dict[str, Column]) -> DataFrame:
    """Documents by group, ratio and logarithmic bin. Sketches of smaller groups add up to those of larger ones."""
    values = F.explode(F.create_map(*[x for name, value in ratios.items() for x in (F.lit(name), value)]))
    bin_ = F.when(F.col("value") > LEAST, F.ceil(F.log(F.col("value") / LEAST) / BIN)).otherwise(0)
    return (rows.select(*groups, values.alias("ratio", "value"))
            .groupBy(*groups, "ratio", bin_.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n")))


def fences(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """Lowest and highest usual value of each ratio in each group: quartiles, widened by FENCE times their distance."""
    merged = sketches.groupBy(*groups, "ratio", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*groups, "ratio")
    value = F.when(F.col("bin") > 0, LEAST * F.exp((F.col("bin") - 0.5) * BIN)).otherwise(0.0)
    ranked = (merged.withColumn("upto", F.sum("n").over(group.orderBy("bin")))
              .withColumn("total", F.sum("n").over(group)).withColumn("value", value))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("value")))
    least = F.create_map(*[F.lit(x) for name, (_, spread) in RATIOS.items() for x in (name, spread)])
    reach = FENCE * F.greatest(F.col("q3") - F.col("q1"), least[F.col("ratio")])
    return (ranked.groupBy(*groups, "ratio").agg(at(0.25).alias("q1"), at(0.75).alias("q3"), F.max("total").alias("n"))
            .select(*groups, "ratio", "n", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high")))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50, text_column: str = "text",
                  language: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``; columns of these names are replaced.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent``
    percent of them in repeated three-word windows. The others feed the sketches and are
    kept if every ratio lies in the usual range of their language and source. A group of
    fewer than MIN_GROUP documents may also use the range of its language. Ratios above
    HIGHEST are rejected in every group. Null languages and sources are groups too; null
    texts count as empty.
    """
    failed = ((F.col("_q.counts.n_words") < min_words)
              | (100 * F.col("_q.counts.n_repeat_words") > max_repeated_percent * F.col("_q.counts.n_words")))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("_row"),
                       F.struct(F.col(language).alias("lang"), F.col(source).alias("source"),
                                text_counts(F.col(text_column)).alias("counts")).alias("_q"))
    ratios = _ratios("_q.counts")
    sketches = quantile_sketches(rows.where(~failed).select("_q.lang", "_q.source", "_q"), ["lang", "source"], ratios)
    own, whole = fences(sketches, ["lang", "source"]), fences(sketches, ["lang"])
    highest = F.create_map(*[F.lit(x) for pair in HIGHEST.items() for x in pair])[F.col("o.ratio")]
    small = F.col("o.n") < MIN_GROUP
    limits = (own.alias("o").join(whole.alias("w"), F.expr("o.lang <=> w.lang AND o.ratio = w.ratio"))
              .select("o.lang", "o.source", "o.ratio",
                      F.least("o.low", F.when(small, F.col("w.low"))).alias("low"),
                      F.least(F.greatest("o.high", F.when(small, F.col("w.high"))), highest).alias("high"))
              .groupBy("lang", "source")
              .agg(F.map_from_entries(F.collect_list(F.struct("ratio", F.struct("low", "high")))).alias("range")))
    usual = F.lit(True)
    for name, value in ratios.items():
        limit = F.col("l.range")[name]
        usual &= value <= limit["high"]
        if RATIOS[name][0]:
            usual &= value >= limit["low"]
    results = [*COUNTS[:5], "base_failed", "kept"]
    judged = rows.join(limits.alias("l"), F.expr("_q.lang <=> l.lang AND _q.source <=> l.source"), "left")
    return judged.select(*[F.col(f"_row.`{c}`") for c in with_results(docs, results, docs.columns)],
                         *[F.col(f"_q.counts.{c}") for c in COUNTS[:5]], failed.alias("base_failed"),
                         (~failed & F.coalesce(usual, F.lit(False))).alias("kept"))


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", *COUNTS[:5], "base_failed", "kept")
