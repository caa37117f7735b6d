"""Exact quantiles of groups that may be too large for one task.

``percentile`` keeps every distinct value of a group in the memory of one task, which is
fastest for small tables. For others, a first pass finds, for each quantile, a narrow range of values that surely holds it.
A second pass counts the values below the range and sorts only those inside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The first pass errs by at most n / ACCURACY ranks, so a range of MARGIN * n ranks to each side holds the quantile.
ACCURACY = 10_000
MARGIN = 3 / ACCURACY
# Below this many values the margin is only a few ranks; all distinct values are sorted then.
MIN_VALUES = 50_000
# A whole table of at most this many rows is small enough for one task, whatever its groups.
SMALL_TABLE = 200_000


def percentiles(df: DataFrame, wanted: dict[str, list[float]], keys: list[str] | None = None,
                few_groups: bool = True) -> DataFrame:
    """One row per group; each column of ``wanted`` becomes the array of its quantiles.

    A quantile q lies at position q * (n - 1) of the sorted non-NULL values, interpolated
    linearly; NaN values must have been made NULL before. A column without values in a group
    gives an array of NULLs, a group without any value no row, but without ``keys`` there is
    always one row. ``few_groups`` says that the number of groups is bounded, so that their
    ranges may be broadcast; otherwise Spark picks the join by size at run time.
    """
    keys = list(keys or [])
    if df.limit(SMALL_TABLE + 1).count() <= SMALL_TABLE:
        return _of_small_table(df, wanted, keys)
    names = {k: f"__k{i}" for i, k in enumerate(keys)}
    group = [*names.values(), "__c"]
    cells = F.array(*[F.struct(F.lit(i).alias("__c"), F.col(c).cast("double").alias("__v"))
                      for i, c in enumerate(wanted)])
    values = (df.select(*[F.col(k).alias(n) for k, n in names.items()], F.explode(cells).alias("e"))
              .select(*names.values(), "e.*").where(F.col("__v").isNotNull()))

    ranges = _ranges(values, group, list(wanted.values()))
    match = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"__of{g}")) for g in group])
    placed = (values.join(F.broadcast(ranges) if few_groups else ranges, match)
              .select(*group, "__v", F.explode("__ranges").alias("r"))
              .where(F.col("r.hi").isNull() | (F.col("__v") <= F.col("r.hi"))))
    inside = F.when(F.col("r.lo").isNull() | (F.col("__v") >= F.col("r.lo")), F.col("__v"))
    counts = placed.groupBy(*group, F.col("r.q").alias("__q"), F.col("r.at").alias("__at"), inside.alias("__v")).agg(
        F.count(F.lit(1)).alias("__n"))

    upward = Window.partitionBy(*group, "__q").orderBy(F.col("__v").asc_nulls_first())
    ranked = counts.withColumn("__upto", F.sum("__n").over(upward))
    at, low, high = F.col("__at"), F.floor("__at"), F.ceil("__at")
    ends = ranked.groupBy(*group, "__q", "__at").agg(
        F.min(F.when(F.col("__upto") > low, F.col("__v"))).alias("__a"),
        F.min(F.when(F.col("__upto") > high, F.col("__v"))).alias("__b"))
    value = F.when(F.col("__a") == F.col("__b"), F.col("__a")).otherwise(
        (high - at) * F.col("__a") + (at - low) * F.col("__b"))
    found = ends.withColumn("__value", value)
    return found.groupBy(*[F.col(n).alias(k) for k, n in names.items()]).agg(*[
        F.array(*[F.max(F.when((F.col("__c") == i) & (F.col("__q") == q), F.col("__value"))) for q in qs]).alias(c)
        for i, (c, qs) in enumerate(wanted.items())])


def _of_small_table(df: DataFrame, wanted: dict[str, list[float]], keys: list[str]) -> DataFrame:
    arrays = [F.coalesce(F.percentile(F.col(c).cast("double"), qs), F.array(*[F.lit(None).cast("double")] * len(qs)))
              .alias(c) for c, qs in wanted.items()]
    if not keys:
        return df.agg(*arrays)
    known = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in wanted])
    return df.where(known).groupBy(*keys).agg(*arrays)


def _ranges(values: DataFrame, group: list[str], quantiles: list[list[float]]) -> DataFrame:
    """Per group and column an array of (q, position, lowest and highest value it can have; NULL is no limit).

    The group columns are called ``__of...`` here, to tell them from those of ``values`` in a join.
    """
    every = sorted({q for qs in quantiles for q in qs})
    near = [p for q in every for p in (max(q - MARGIN, 0.0), min(q + MARGIN, 1.0))]
    stats = values.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                       F.approx_percentile("__v", near, ACCURACY).alias("near"))
    large = F.col("n") >= MIN_VALUES

    def spans(qs: list[float]):
        return F.array(*[F.struct(
            F.lit(q).alias("q"), (F.lit(q) * (F.col("n") - 1)).alias("at"),
            F.when(large, F.col("near")[2 * every.index(q)]).alias("lo"),
            F.when(large, F.col("near")[2 * every.index(q) + 1]).alias("hi")) for q in qs])

    by_column = spans(quantiles[0])
    for qs in quantiles[1:]:
        if qs != quantiles[0]:
            by_column = F.when(F.col("__c").isin([i for i, other in enumerate(quantiles) if other == qs]),
                               spans(qs)).otherwise(by_column)
    return stats.select(*[F.col(g).alias(f"__of{g}") for g in group], by_column.alias("__ranges"))
