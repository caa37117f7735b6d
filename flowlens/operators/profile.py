"""Counting and summary operators behind the overview pages and data checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.flows import present
from flowlens.operators.quantiles import percentiles


def counts_with_share(df: DataFrame, column: str, out: str) -> DataFrame:
    """Rows per distinct present value (not NULL, '' or 'N/A'), with its share of all counted rows.

    The share's denominator is a window over the aggregate, whose size is the
    number of distinct values, not the number of rows.
    """
    counts = df.where(present(column)).groupBy(F.col(column).alias(out)).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def ranked_counts(df: DataFrame, column: str, out: str, k: int) -> DataFrame:
    """The ``k`` values with most rows, rank 1-based by count desc then value asc."""
    counts = df.where(present(column)).groupBy(F.col(column).alias(out)).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(out).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_talkers(packets: DataFrame, k: int = 10) -> DataFrame:
    parts = []
    for role, column in (("source", "Source_IP"), ("destination", "Destination_IP")):
        parts.append(ranked_counts(packets, column, "ip", k).select(
            F.lit(role).alias("role"), "rank", "ip", "n"))
    return reduce(DataFrame.unionByName, parts)


def overview_kpis(packets: DataFrame) -> DataFrame:
    return packets.agg(
        F.count(F.lit(1)).alias("total_packets"),
        F.count_distinct(F.when(present("Protocol"), F.col("Protocol"))).alias("unique_protocols"),
        F.count_distinct("Source_File").alias("capture_files"),
        F.count_distinct(F.when(present("Source_IP"), F.col("Source_IP"))).alias("source_hosts"))


def protocol_flow_summary(flows: DataFrame) -> DataFrame:
    medians = percentiles(flows, {"duration": [0.5]}, ["protocol"], few_groups=False).select(
        F.col("protocol").alias("__protocol"), F.col("duration")[0].alias("median_duration"))
    sums = flows.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("packet_count").cast("bigint").alias("packets"),
        F.sum("byte_count").alias("bytes"),
        F.avg("mean_iat").alias("mean_iat"),
        F.count_distinct("src_ip").alias("sources"))
    return sums.join(medians, F.col("protocol").eqNullSafe(F.col("__protocol")), "left").select(
        "protocol", "flows", "packets", "bytes", "median_duration", "mean_iat", "sources")


def smallest_distinct(df: DataFrame, column: str, k: int, kind: str) -> DataFrame:
    """The ``k`` smallest distinct non-NULL texts of ``column`` in code point order."""
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value")).distinct()
    top = vals.orderBy("value").limit(k)
    return top.select(F.lit(kind).alias("kind"),
                      F.row_number().over(Window.orderBy("value")).cast("int").alias("rank"), "value")


def mean_median(df: DataFrame, measures: list[str]) -> DataFrame:
    """n, mean and (interpolated) median of each measure over its non-NULL values."""
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean")]
    wide = df.agg(*aggs).crossJoin(F.broadcast(percentiles(df, {m: [0.5] for m in measures})))
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("n"), F.col(f"{m}__mean").alias("mean"),
                     F.col(m)[0].alias("median")) for m in measures]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair (x, y), NULL when either column is constant.

    One aggregate computes all co-moments (sums of centred products would need
    two passes; the cross-product sums below are exact enough in double for
    flow measures and keep it to one scan). ``covar_samp``/``stddev_samp`` are
    used rather than ``corr`` so that constant columns give NULL instead of an
    ANSI division error.
    """
    aggs = [F.stddev_samp(c).alias(f"sd__{c}") for c in columns]
    for i, x in enumerate(columns):
        for y in columns[i:]:
            aggs.append(F.covar_samp(x, y).alias(f"cv__{x}__{y}"))
    wide = df.agg(*aggs)
    rows = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            a, b = (x, y) if i <= j else (y, x)
            denom = F.col(f"sd__{x}") * F.col(f"sd__{y}")
            r = F.when(denom > 0, F.col(f"cv__{a}__{b}") / denom)
            if x == y:
                r = F.when(denom > 0, F.lit(1.0))
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
