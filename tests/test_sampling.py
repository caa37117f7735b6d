"""Sampling operators: exact counts, tolerance of splits, determinism under repartitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowlens.operators import sampling
from flowlens.plans import triage, uploads


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up ids: one group holds most rows, one is tiny, one is empty of label 1.
    rows = [(i, "hot" if i % 10 < 8 else ("mid" if i % 10 < 9 else "tiny"), int(i % 7 == 0)) for i in range(20000)]
    rows += [(100000 + i, "tiny", 0) for i in range(3)]
    return spark.createDataFrame(rows, "id bigint, grp string, y int")


def test_sample_exact_counts_and_distinct(spark, skewed):
    got = sampling.sample_exact(skewed, 500, "id", seed=7, group=["grp"])
    per = {r["grp"]: r["n"] for r in got.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r["grp"]: r["n"] for r in skewed.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {g: min(500, n) for g, n in sizes.items()}
    assert got.select("id").distinct().count() == got.count()
    assert got.select(*skewed.columns).exceptAll(skewed).count() == 0


def test_sample_exact_independent_of_partitioning(spark, skewed):
    a = sampling.sample_exact(skewed, 300, "id", seed=3, group=["grp"]).select("id")
    b = sampling.sample_exact(skewed.repartition(13).orderBy(F.rand(5)), 300, "id", seed=3, group=["grp"]).select("id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upload_row_cap_keeps_small_uploads_whole(spark, small):
    raw = uploads.uploads(spark, small)
    sizes = {r["upload_name"]: r["n"] for r in raw.groupBy("upload_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    cap = max(1, min(sizes.values()) + 1)
    capped = uploads.upload_row_cap(spark, small, cap=cap)
    per = {r["upload_name"]: r["n"] for r in capped.groupBy("upload_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {u: min(cap, n) for u, n in sizes.items()}
    assert capped.exceptAll(raw.select(*capped.columns)).count() == 0


def test_stratified_split_share_within_tolerance(spark, skewed):
    split = sampling.stratified_split(skewed, "id", "y", 0.3, seed=42)
    for r in split.groupBy("y").agg(F.count(F.lit(1)).alias("n"),
                                    F.sum((F.col("split") == "test").cast("int")).alias("t")).collect():
        assert abs(r["t"] - 0.3 * r["n"]) <= max(1, 0.005 * r["n"])


def test_stratified_split_is_exact_under_any_partitioning(spark):
    rows = spark.range(1_200_000).select("id", (F.col("id") % 50 == 0).cast("int").alias("y"))
    splits = [sampling.stratified_split(rows.repartition(n), "id", "y", 0.3).where(F.col("split") == "test")
              for n in (3, 17)]
    sums = [s.agg(F.count("*"), F.sum(F.col("y")), F.bit_xor(F.xxhash64("id"))).first() for s in splits]
    assert sums[0] == sums[1] and sums[0][:2] == (360_000, 7_200)


def test_resample_exact_draws_per_class(spark, skewed):
    got = sampling.resample_with_replacement(skewed.withColumnRenamed("id", "row_no").withColumnRenamed("y", "label_bin"),
                                             "row_no", "label_bin", 5000, seed=11)
    totals = {r["label_bin"]: r["c"] for r in got.groupBy("label_bin").agg(F.sum("copies").alias("c")).collect()}
    assert totals == {0: 5000, 1: 5000}
    assert got.where(F.col("copies") < 1).count() == 0


def test_explanations_are_measured_against_a_large_background(spark):
    flows = spark.range(30_000).withColumnRenamed("id", "row_no")
    background, explained = triage._background(flows), triage._background(flows, triage.SUMMARY_ROWS)
    assert (background.count(), explained.count()) == (20_000, 5000)
    assert explained.join(background, "row_no", "left_anti").count() == 0
