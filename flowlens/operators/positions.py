"""Join files line by line where neither carries an id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a Parquet file or folder with their 0-based ``position``, its pieces taken in name order.

    Parquet knows a line's number in its file. Only the number of lines per file is summed up, so lines are neither
    sorted nor shuffled.
    """
    lines = spark.read.parquet(path)
    placed = lines.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = placed.groupBy("__file").agg(F.count(F.lit(1)).alias("__n")).select(
        "__file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return placed.join(F.broadcast(starts), on="__file").select(
        (F.col("__start") + F.col("__row")).alias("position"), *lines.columns)


def merge_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """The i-th line of ``left`` beside the i-th of ``right``, both from :func:`read_numbered`.

    Raises ValueError with both counts if the files differ in length.
    """
    counts = left.count(), right.count()
    if counts[0] != counts[1]:
        raise ValueError(f"files of unequal length: {counts[0]} and {counts[1]} lines")
    return left.join(right, on="position")
