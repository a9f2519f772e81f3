"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. ``run`` applies them to the
documents of a folder and writes each result to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import jaccard_join, line_dedup, pieces, quality_rules, source_mix
from platewise.llm.tables import read_corpus, stored


def reject_poor_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.judge_quality(docs).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_of_each_group(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = source_mix.mix_sources(docs).where("times > 0")
    taken = taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "times")).alias("_copy"))
    return taken.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", pieces.encoded(F.col("text"), pieces.default_model()).alias("piece_ids"))


STAGES = [
    ("quality rules", reject_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_corpus(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus-pipeline")
    return docs
