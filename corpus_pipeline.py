"""The corpus pipeline: from raw documents to a cleaned, deduplicated, decontaminated and weighted training mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import decontaminate, lines, mixing, quality, simhash
from flowlens.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove noisy lines, and the documents that fail the quality rules."""
    return _with_text(docs, quality.assess(docs).where("kept"), F.col("cleaned"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share, and the documents of which nothing else is left."""
    cleaned = lines.drop_boilerplate(docs)
    return _with_text(docs, cleaned.where((F.col("n_removed") == 0) | (F.trim("text") != "")), F.col("text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_contamination(docs, benchmark).where("not contaminated").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies it takes of each."""
    return mixing.mix_sources(docs).where("copies > 0")


def _with_text(docs: DataFrame, changed: DataFrame, text) -> DataFrame:
    """``changed`` with the columns of ``docs``, its new text and the length of that."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return changed.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written to the shared folder and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
