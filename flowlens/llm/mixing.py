"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import WORD, cut_lineage, look_up

#: Each source's documents fall into this many ranges of their hash; only one range per source is ever sorted.
RANGES_LOG2 = 12


def cyclic_weights(totals: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the sources in code-point order, null last, take the values of ``cycle`` in turn.

    ``totals`` has one row per source, so the ordering handles as many rows as there are sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return totals.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(cycle)))))


def water_fill(weighted: DataFrame, max_epochs: float = 3.0, budget: float | None = None) -> DataFrame:
    """Add ``target`` to a table of source, source_size, weight (one row per source).

    The budget (by default the sum of all sizes) is poured in proportion to the weights; a source is full at
    ``max_epochs`` times its size and what it cannot hold goes to the others by weight. Sources sorted by the
    level at which they are full give every candidate level in one pass: the true one is the largest.
    A source without words or weight gets 0.
    """
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    full_at = F.coalesce(F.try_divide(cap, F.col("weight")), F.lit(float("inf")))
    everything = Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.partitionBy(F.lit(1)).orderBy("__full_at", F.col("source").asc_nulls_last())
    fuller = by_level.rowsBetween(Window.unboundedPreceding, -1)
    pour = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(everything)
    level = F.try_divide(pour - F.coalesce(F.sum("__cap").over(fuller), F.lit(0.0)),
                         F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    return (weighted.withColumn("__cap", cap).withColumn("__full_at", full_at)
            .withColumn("__level", level)
            .withColumn("target", F.coalesce(F.least("__cap", F.max("__level").over(everything) * F.col("weight")),
                                             F.lit(0.0)))
            .drop("__cap", "__full_at", "__level"))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 17,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every document with the share of the mix it supplies.

    Adds size (words of the text), source_size and target (words of its source in all and in the mix), copies
    (how often the mix repeats the document) and taken (copies * size). Each source is repeated whole as often as
    its target allows; the rest is filled with documents in the order of a seeded hash of id and text, up to the
    document that brings the sum nearest to the target. So the mix depends on neither partitioning nor row order.

    Null and empty texts have size 0. A null source is a source of its own. Rows equal in id and text share one
    hash and are taken together. Columns of ``docs`` with the name of an added column are replaced. An empty table
    gives an empty result.
    """
    docs = docs.drop(*[c for c in ("size", "source_size", "target", "copies", "taken") if c in docs.columns])
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    hashed = (docs.withColumn("__hash", F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)))
              .withColumn("__range", F.shiftrightunsigned("__hash", 64 - RANGES_LOG2)))

    ranges = cut_lineage(hashed.withColumn("size", size)
                         .groupBy(F.col(source).alias("source"), F.col("__range").alias("range"))
                         .agg(F.sum("size").alias("size")))
    totals = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(cyclic_weights(totals, cycle), max_epochs)
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    targets = targets.select(F.col("source").alias("to"), "source_size", "target", whole.alias("whole"),
                             (F.col("target") - whole * F.col("source_size")).alias("rest"))

    # The range of hashes in which the running sum of sizes passes the rest that whole repetitions leave.
    running = Window.partitionBy("source").orderBy("range")
    passing = (ranges.withColumn("before", F.sum("size").over(running) - F.col("size"))
               .join(targets, F.col("source").eqNullSafe(F.col("to")))
               .where("before <= rest")
               .groupBy("to", "source_size", "target", "whole", "rest")
               .agg(F.max("range").alias("last_range"), F.max("before").alias("before")))
    passing = cut_lineage(passing)

    # Within that range, the last hash that is still taken.
    near = look_up(hashed.select(F.col(source).alias("__source"), "__hash", "__range", F.col(text).alias("__text")),
                   passing.select("to", "last_range", "before", "rest"),
                   {"__source": "to", "__range": "last_range"})
    near = (near.groupBy("__source", "__hash", "before", "rest")
            .agg(F.sum(F.coalesce(F.regexp_count("__text", F.lit(WORD)), F.lit(0))).alias("size")))
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("__source").orderBy("__hash"))
    last = (near.withColumn("sum", so_far).where("sum - size / 2 <= rest")
            .groupBy(F.col("__source").alias("from")).agg(F.max("__hash").alias("last_hash")))
    plan = cut_lineage(passing.join(last, F.col("to").eqNullSafe(F.col("from")), "left")
                       .select(F.col("to").alias("__to"), "source_size", "target", F.col("whole").alias("__whole"),
                               F.col("last_range").alias("__last_range"), F.col("last_hash").alias("__last_hash")))

    drawn = ((F.col("__range") < F.col("__last_range"))
             | ((F.col("__range") == F.col("__last_range")) & (F.col("__hash") <= F.col("__last_hash"))))
    return (look_up(hashed, plan, {source: "__to"})
            .withColumn("size", size)
            .withColumn("copies", F.col("__whole") + F.when(F.coalesce(drawn, F.lit(False)) & (F.col("size") > 0), 1)
                        .otherwise(0))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*docs.columns, "size", "source_size", "target", "copies", "taken"))


def source_mix(spark, folder: str) -> DataFrame:
    """The mix of all documents of a folder: what each one supplies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
