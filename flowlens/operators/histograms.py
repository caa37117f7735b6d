"""Histogram and density data behind the traffic and score distribution charts.

Bins are counted with one grouped aggregate; the bin grid is generated from the
(tiny) per-group range row, so empty bins are present as 0 without any
driver-side loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.common import attach_group_stats


def _with_group(df: DataFrame, keys: list[str]):
    if keys:
        return df, keys
    return df.withColumn("__g", F.lit(0)), ["__g"]


def equal_width(df: DataFrame, value: str, keys: list[str], bins: int) -> DataFrame:
    """Equal-width bins between each group's min and max (lo-0.5..hi+0.5 when equal).

    A value falls in bin floor((x-lo)/width)+1; the maximum goes in the last bin.
    Returns keys, bin, lo, hi, n for every bin of every group that has values.
    """
    data, gkeys = _with_group(df.where(F.col(value).isNotNull()), keys)
    stats = data.groupBy(*gkeys).agg(F.min(value).alias("__min"), F.max(value).alias("__max"))
    same = F.col("__min") == F.col("__max")
    stats = stats.select(
        *gkeys,
        F.when(same, F.col("__min") - 0.5).otherwise(F.col("__min")).alias("__lo"),
        F.when(same, F.col("__max") + 0.5).otherwise(F.col("__max")).alias("__hi"))
    stats = stats.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    binned = attach_group_stats(data.select(*gkeys, value), stats, gkeys)
    idx = F.least(F.floor((F.col(value) - F.col("__lo")) / F.col("__w")) + 1, F.lit(bins)).cast("int")
    counts = binned.groupBy(*gkeys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*gkeys, "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = (grid.join(counts, on=gkeys + ["bin"], how="left")
           .select(*gkeys, "bin",
                   (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lo"),
                   (F.col("__lo") + F.col("bin") * F.col("__w")).alias("hi"),
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    return out if keys else out.drop("__g")


def edge_bins(df: DataFrame, value: str, keys: list[str], edges: DataFrame, edge_keys: list[str],
              groups: DataFrame) -> DataFrame:
    """Count values into explicit bins [e_i, e_(i+1)) (last closed); values outside are skipped.

    ``edges`` has one row per ``edge_keys`` value (e.g. per measure, a handful)
    with an ascending ``edges`` array; it is broadcast. The bin of x is the
    number of edges <= x, so membership follows the edge values exactly.
    ``groups`` lists every group (keys) that gets a row set, even if empty.
    """
    def with_edges(frame):
        if edge_keys:
            return frame.join(F.broadcast(edges), on=edge_keys, how="inner")
        return frame.crossJoin(F.broadcast(edges))

    data = with_edges(df.where(F.col(value).isNotNull()).select(*keys, value))
    last = F.element_at("edges", -1)
    inside = (F.col(value) >= F.element_at("edges", 1)) & (F.col(value) <= last)
    idx = F.when(F.col(value) == last, F.size("edges") - 1).otherwise(
        F.size(F.filter("edges", lambda e: e <= F.col(value))))
    counts = data.where(inside).groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = (with_edges(groups)
            .select(*keys, "edges", F.explode(F.sequence(F.lit(1), F.size("edges") - 1)).alias("bin")))
    return (grid.join(counts, on=keys + ["bin"], how="left")
            .select(*keys, "bin", F.element_at("edges", F.col("bin")).alias("lo"),
                    F.element_at("edges", F.col("bin") + 1).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def log_edges(lo, hi, n: int):
    """``n`` geometrically spaced edges from lo to hi (columns), the last exactly hi."""
    llo, lhi = F.log10(lo), F.log10(hi)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.when(i == n - 1, hi).otherwise(F.pow(F.lit(10.0), llo + i * (lhi - llo) / F.lit(float(n - 1)))))


def linear_edges(lo, hi, n: int):
    """``n`` equally spaced edges from lo to hi (columns), the last exactly hi."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.when(i == n - 1, hi).otherwise(lo + i * ((hi - lo) / F.lit(float(n - 1)))))


# Beyond this many bandwidths a Gaussian kernel adds less than 1e-8 of its peak.
KERNEL_REACH = 6.1


def gaussian_kde(df: DataFrame, value: str, keys: list[str], points: int = 200, bw_adjust: float = 0.5,
                 resolution: int = 64) -> DataFrame:
    """Gaussian kernel density per group on ``points`` grid points from min to max.

    Bandwidth = bw_adjust * sample std * n^(-1/5) (Scott). Values are collapsed
    into cells of width bandwidth/``resolution`` (count and mean per cell); each
    cell adds its kernel to the grid points within its reach, and the sums are an
    ordinary grouped aggregate. Groups with fewer than 2 distinct values are left
    out.
    """
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    stats = (data.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"),
                  F.max("v").alias("hi"))
             .where(F.col("hi") > F.col("lo")))
    stats = stats.select(*keys, "n", "lo", "hi",
                         (F.lit(bw_adjust) * F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bw"),
                         ((F.col("hi") - F.col("lo")) / (points - 1)).alias("step"))
    cells = (attach_group_stats(data, stats, keys)
             .groupBy(*keys, "lo", "bw", "step", F.floor((F.col("v") - F.col("lo")) / F.col("bw") * resolution).alias("c"))
             .agg(F.count(F.lit(1)).alias("w"), F.avg("v").alias("v")))
    at, reach = F.col("v") - F.col("lo"), KERNEL_REACH * F.col("bw")
    first = F.greatest(F.ceil((at - reach) / F.col("step")), F.lit(0))
    last = F.least(F.floor((at + reach) / F.col("step")), F.lit(points - 1))
    touched = cells.where(first <= last).select(
        *keys, "v", "w", "lo", "bw", "step", F.explode(F.sequence(first, last)).alias("i"))
    z = (F.col("lo") + F.col("i") * F.col("step") - F.col("v")) / F.col("bw")
    sums = touched.groupBy(*keys, "i").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("sum"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))).alias("i"))
    density = F.coalesce("sum", F.lit(0.0)) / (F.col("n") * F.col("bw") * math.sqrt(2 * math.pi))
    return grid.join(sums, on=[*keys, "i"], how="left").select(
        *keys, (F.col("i") + 1).cast("int").alias("point"), (F.col("lo") + F.col("i") * F.col("step")).alias("x"),
        density.alias("density"))
