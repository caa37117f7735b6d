"""Deterministic sampling: exact-size uniform samples, stratified splits and with-replacement draws.

Every random choice is a hash of (row id, seed), so the same seed picks the
same rows whatever the partitioning or row order. None of the operators ranks
a whole group inside one task: thresholds come from per-group sketches or
from a Bernoulli pre-filter whose survivors are bounded by the sample size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.common import few_rows

_TWO53 = float(2 ** 53)


def uniform(id_col, seed: int, salt: int = 0) -> Column:
    """A uniform number in [0, 1) per row, fixed by (id, seed, salt)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.xxhash64(c, F.lit(seed), F.lit(salt)), F.lit(2 ** 53)).cast("double") / F.lit(_TWO53)


def sample_exact(df: DataFrame, n: int, id_col: str, seed: int = 42, group: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) distinct rows per group, each equally likely.

    Rows are ranked by their hash; only the rows whose hash falls below a
    per-group pre-filter level (n/N plus a 7-sigma margin) are ranked, so the
    ranking window holds about n rows per group, not N. A group whose
    pre-filter keeps fewer than n rows (probability below 1e-11) is ranked in
    full, which keeps the result exact. The counts per group are broadcast if
    there are few groups.
    """
    group = list(group or [])
    g = group or ["__all"]
    data = df if group else df.withColumn("__all", F.lit(0))
    data = data.withColumn("__u", uniform(id_col, seed))
    counts = data.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"))
    level = F.least(F.lit(1.0), (F.lit(float(n)) + 7.0 * F.sqrt(F.lit(float(n))) + 10.0) / F.col("__n"))
    counts = counts.withColumn("__level", level)

    few = not group or few_rows(df.select(*group).distinct())

    def small(frame):
        return F.broadcast(frame) if few else frame

    tagged = data.join(small(counts), on=g, how="inner")
    cand_n = tagged.where(F.col("__u") < F.col("__level")).groupBy(*g).agg(F.count(F.lit(1)).alias("__c"))
    enough = counts.join(cand_n, on=g, how="left").select(
        *g, (F.coalesce("__c", F.lit(0)) >= F.least(F.col("__n"), F.lit(n))).alias("__ok"))
    pool = tagged.join(small(enough), on=g, how="inner").where(
        (F.col("__ok") & (F.col("__u") < F.col("__level"))) | ~F.col("__ok"))
    rank = F.row_number().over(Window.partitionBy(*g).orderBy("__u", id_col))
    kept = pool.withColumn("__r", rank).where(F.col("__r") <= n)
    return kept.select(*df.columns)


def quantile_split(df: DataFrame, id_col: str, group: list[str], share: float, seed: int = 42,
                   ranges: int = 1 << 14) -> DataFrame:
    """DataFrame with ``__in`` = True for the first ``share`` of each group's rows in hash order, rounded up.

    Rows are counted per range of the hash; only the range that the share ends in is ranked. So the split is exact,
    depends on neither partitioning nor row order, and sorts about one row in ``ranges``. Groups so small that the
    share is less than half a row have none inside.
    """
    data = df.withColumn("__u", uniform(id_col, seed, 1)).withColumn("__b", F.floor(F.col("__u") * ranges))
    by_group = Window.partitionBy(*group)
    ends = (data.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__c"))
            .withColumn("__upto", F.sum("__c").over(by_group.orderBy("__b")))
            .withColumn("__n", F.sum("__c").over(by_group))
            .withColumn("__k", F.when(F.col("__n") * share < 0.5, 0).otherwise(F.ceil(F.col("__n") * share)))
            .where((F.col("__upto") >= F.col("__k")) & (F.col("__upto") - F.col("__c") < F.col("__k")))
            .withColumn("__left", F.col("__k") - F.col("__upto") + F.col("__c")).select(*group, "__b", "__left"))
    rank = F.row_number().over(by_group.orderBy("__u", id_col))
    cut = (data.select(*group, "__b", "__u", id_col).join(F.broadcast(ends), on=[*group, "__b"])
           .withColumn("__r", rank).where(F.col("__r") == F.col("__left")).select(*group, F.col("__u").alias("__t")))
    joined = data.join(F.broadcast(cut), on=group, how="left")
    return joined.withColumn("__in", F.coalesce(F.col("__u") <= F.col("__t"), F.lit(False))).drop("__u", "__b", "__t")


def stratified_split(df: DataFrame, id_col: str, label: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' for ``test_share`` of every class, else 'train'."""
    marked = quantile_split(df, id_col, [label], test_share, seed)
    return marked.withColumn("split", F.when(F.col("__in"), "test").otherwise("train")).drop("__in")


def resample_with_replacement(df: DataFrame, id_col: str, label: str, draws: int, seed: int = 42) -> DataFrame:
    """Per class exactly ``draws`` draws with replacement; one row (row_no, label_bin, copies) per row drawn.

    Which rows are drawn and how often are independent choices: the driver draws ``draws``
    positions to learn how many rows come once, twice and so on, and Spark then samples that
    many distinct rows and deals the copies out in hash order. No task and no list on the
    driver grows beyond ``draws``.
    """
    import numpy as np

    sizes = {r[label]: r["count"] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    rng = np.random.default_rng(seed)
    rank = F.row_number().over(Window.orderBy(uniform(id_col, seed, 2), id_col))
    parts = [df.where(F.lit(False)).withColumn("copies", F.lit(0))]
    for value, size in sorted(sizes.items()):
        copies = np.unique(rng.integers(size, size=draws), return_counts=True)[1]
        times, rows = np.unique(copies, return_counts=True)
        ends = F.array(*[F.lit(int(end)) for end in np.cumsum(rows)])
        chosen = sample_exact(df.where(F.col(label) == value), len(copies), id_col, seed).withColumn("__r", rank)
        place = F.size(F.filter(ends, lambda end: end < F.col("__r"))) + 1
        parts.append(chosen.withColumn("copies", F.element_at(F.array(*[F.lit(int(t)) for t in times]), place)).drop(
            "__r"))
    return reduce(DataFrame.unionByName, parts).select(
        F.col(id_col).cast("long").alias("row_no"), F.col(label).cast("int").alias("label_bin"),
        F.col("copies").cast("long").alias("copies"))
