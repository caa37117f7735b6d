"""Quantiles, densities and top rows agree with NumPy on values that the tests build."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators.common import top_rows
from flowlens.operators.histograms import gaussian_kde
from flowlens.operators import quantiles
from flowlens.operators.quantiles import percentiles


@pytest.mark.parametrize("small_table", [200_000, 1_000_000])
def test_percentiles_of_large_small_tied_and_empty_groups(spark, monkeypatch, small_table):
    monkeypatch.setattr(quantiles, "SMALL_TABLE", small_table)
    # Group 0 is large enough for the range search, 1 is tiny, 2 repeats few values, 3 has no value, null is a group.
    rows = spark.range(300_000).select(
        F.when(F.col("id") < 200_000, 0).when(F.col("id") < 200_007, 1).when(F.col("id") < 299_000, 2)
        .when(F.col("id") < 299_900, 3).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(1 << 40)).cast("double").alias("h"))
    rows = rows.select("g", F.when(F.col("g") == 2, F.col("h") % 3).when(F.col("g").isNull() | (F.col("g") != 3),
                                                                        F.exp(F.col("h") / 2**36)).alias("v"))
    qs = [0.0, 0.05, 0.5, 0.95, 1.0]
    local = rows.toPandas()
    found = {r["g"]: r["v"] for r in percentiles(rows, {"v": qs}, ["g"]).collect()}
    expected = {None if pd.isna(g) else int(g): np.quantile(part["v"], qs)
                for g, part in local.dropna(subset="v").groupby("g", dropna=False)}
    assert found.keys() == expected.keys() == {0, 1, 2, None}
    for g, values in expected.items():
        assert found[g] == pytest.approx(values, rel=1e-12)
    assert percentiles(rows.where("g = 3"), {"v": [0.5]}).collect()[0]["v"] == [None]


def test_density_of_a_wide_range(spark):
    values = np.concatenate([np.random.default_rng(1).normal(size=3000), [1e6]])
    df = spark.createDataFrame(pd.DataFrame({"g": 1, "v": values}))
    found = gaussian_kde(df, "v", ["g"]).orderBy("point").toPandas()
    bw = 0.5 * values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    exact = np.exp(-0.5 * ((grid[:, None] - values) / bw) ** 2).sum(axis=1) / (len(values) * bw * np.sqrt(2 * np.pi))
    assert np.abs(found["density"] - exact).max() < 1e-3 * exact.max()


def test_top_rows_break_ties_by_id(spark):
    df = spark.range(50_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 100).cast("double").alias("s"))
    local = df.toPandas().sort_values(["s", "id"], ascending=[False, True], na_position="last")
    for n in (10, 1234, 49_000, 60_000):
        assert sorted(r["id"] for r in top_rows(df, n, "s", "id").collect()) == sorted(local["id"][:n])
