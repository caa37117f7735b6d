"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-group statistics back onto the rows of their group.

    ``stats`` holds one row per group of a low-cardinality key (detector, class,
    protocol model); it is broadcast so that a hot group is never funnelled
    through one shuffle partition.
    """
    return df.join(F.broadcast(stats), on=keys, how="inner")


# Tables of at most this many rows are sent to every executor.
BROADCAST_ROWS = 200_000


def few_rows(table: DataFrame) -> bool:
    """Whether ``table`` is small enough to broadcast; computes it as far as needed to tell."""
    return table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def top_rows(df: DataFrame, n: int, score: str, tie: str) -> DataFrame:
    """The ``n`` rows with the highest ``score`` (NULL is lowest), ties by ascending ``tie``.

    A quantile of the scores first removes nearly all rows outside the result, so that the
    final sort gets little more than ``n`` rows in all instead of ``n`` of every partition.
    """
    known = F.coalesce(F.col(score), F.lit(float("-inf")))
    total = df.count()
    if total > n:
        share = max(0.0, 1 - n / total - 2e-4)
        df = df.crossJoin(F.broadcast(df.agg(F.approx_percentile(known, share, 10_000).alias("__least")))).where(
            known >= F.col("__least")).drop("__least")
    return df.orderBy(F.col(score).desc_nulls_last(), F.col(tie).asc()).limit(n)


def sorted_top_k_structs(arr: Column, value_field: str, k: int, name_field: str = "feature") -> Column:
    """The ``k`` entries of an array of structs with the largest |value|, ties by name ascending."""
    def cmp(l, r):
        la, ra = F.abs(l[value_field]), F.abs(r[value_field])
        return (F.when(la > ra, -1).when(la < ra, 1)
                .when(l[name_field] < r[name_field], -1).when(l[name_field] > r[name_field], 1)
                .otherwise(0))
    return F.slice(F.array_sort(arr, cmp), 1, k)
