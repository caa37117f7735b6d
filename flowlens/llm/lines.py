"""Removal of boilerplate lines, told by the number of distinct sites that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import BROADCAST_ROWS, WORD, cut_lineage, look_up, without_lines

#: Sketches of 2^8 registers: a relative standard error of 1.04 / 16.
SKETCH_LOG2 = 8
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_LOG2 / 2)


def _lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """One row per line that is not blank: __id, __text (hash), __site (hash), __at, __line (hash)."""
    trimmed = F.trim(F.col("__one"))
    return (docs.select(F.col(doc_id).alias("__id"), F.xxhash64(text).alias("__text"),
                        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("__site"),
                        F.posexplode(F.split(F.col(text), "\n")).alias("__at", "__one"))
            .where(F.col("__one").rlike(WORD))
            .select("__id", "__text", "__site", "__at", F.xxhash64(trimmed).alias("__line")))


def boilerplate_lines(lines: DataFrame, min_sites: int, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Lines found on ``min_sites`` distinct sites or more: line (hash) and home (smallest document id with it).

    A HyperLogLog sketch of the sites is built per line and merged by the aggregation. Lines whose estimate lies
    within three standard errors of the threshold get an exact distinct count; the estimate settles the others.
    """
    margin = 3 * SKETCH_ERROR * min_sites
    spread = (lines.groupBy("__line")
              .agg(F.hll_sketch_agg("__site", F.lit(SKETCH_LOG2)).alias("sketch"), F.min("__id").alias("home"))
              .select(F.col("__line").alias("line"), "home", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites - margin))
    spread = cut_lineage(spread)
    near = spread.where(F.col("sites") <= min_sites + margin).select("line")
    exact = (look_up(lines.select("__line", "__site").where("__site is not null"), near.withColumnRenamed("line", "l"),
                     {"__line": "l"}, "left_semi", broadcast_rows)
             .distinct().groupBy("__line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites))
    sure = spread.where(F.col("sites") > min_sites + margin)
    confirmed = spread.join(exact, F.col("line") == F.col("__line"), "left_semi")
    return cut_lineage(sure.unionByName(confirmed).select("line", "home"))


def drop_boilerplate(docs: DataFrame, min_sites: int = 10, doc_id: str = "doc_id", text: str = "text",
                     site: str = "source", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` distinct sites or more share.

    The document with the smallest id keeps its copy, so no line leaves the corpus. Lines are compared without
    surrounding blanks, whatever their length or script; blank lines are never removed. Adds n_removed, the lines
    removed (an existing column of that name is replaced).

    Null and empty texts stay as they are. Rows without a site do not add to a line's spread but lose the line too.
    If all documents with a line lack an id, they keep it. Rows equal in id and text are treated alike. An empty
    table gives an empty result.
    """
    docs = docs.drop("n_removed")
    lines = _lines(docs, doc_id, text, site)
    known = boilerplate_lines(lines, min_sites, broadcast_rows)
    found = (look_up(lines.select("__id", "__text", "__at", "__line"), known, {"__line": "line"},
                     broadcast_rows=broadcast_rows)
             .where(~F.col("__id").eqNullSafe(F.col("home")))
             .groupBy("__id", "__text").agg(F.collect_set("__at").alias("__remove")))
    found = cut_lineage(found.select(F.col("__id").alias("__of"), F.col("__text").alias("__as"), "__remove"))
    out = look_up(docs.withColumn("__text", F.xxhash64(text)), found, {doc_id: "__of", "__text": "__as"}, "left",
                  broadcast_rows)
    cleaned = {text: without_lines(F.col(text), F.col("__remove")),
               "n_removed": F.coalesce(F.size("__remove"), F.lit(0)).cast("long")}
    return out.select(*[cleaned.get(c, F.col(c)).alias(c) for c in [*docs.columns, "n_removed"]])


def cross_site_lines(spark, folder: str) -> DataFrame:
    """All documents of a folder without cross-site boilerplate."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(docs)
