"""Fitted models: what they must find in planted rows, and that later sessions find the models."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.models import iforest, store
from flowlens.plans import forests
from flowlens.plans.uploads import uploads


def test_complete_models_are_found_until_tables_or_settings_change(spark, tmp_path):
    root, runs = str(tmp_path), []
    for name in ("cic_flows", "ctu_flows"):
        spark.range(3).write.parquet(f"{root}/{name}.parquet")

    def number(settings: str = "", fails: bool = False) -> int:
        def make(path: str) -> None:
            runs.append(path)
            spark.range(len(runs)).write.parquet(path)
            if fails:
                raise OSError("no space left")  # made up: the folder is written, but not published

        store._LOADED.clear()  # as a new session begins
        return store.kept(spark, root, "numbers", settings, make, lambda path: spark.read.parquet(path).count())

    with pytest.raises(OSError):
        number(fails=True)
    assert [number(), number(), number("other"), number()] == [2, 2, 3, 2]
    spark.range(3).write.mode("append").parquet(f"{root}/ctu_flows.parquet")
    assert [number(), number()] == [4, 4]
    assert len(runs) == 4


def test_outliers_score_higher_and_each_protocol_has_its_own(spark, tmp_path):
    rng = np.random.default_rng(11)
    rows = pd.DataFrame(rng.normal(size=(2000, 2)), columns=["a", "b"])
    rows["model_key"] = np.where(np.arange(2000) % 2 == 0, "6", "17")
    rows.loc[rows["model_key"] == "17", "a"] += 100
    rows["row_no"] = np.arange(2000)
    fitted = forests.fit_forest(spark.createDataFrame(rows), ["a", "b"], 60, 256, 0.01, key="model_key")
    forests.save_forest(fitted, str(tmp_path / "forest"))
    forest = forests.load_forest(spark, str(tmp_path / "forest"))
    assert sorted(n for n in os.listdir(tmp_path / "forest" / "trees") if "=" in n) == ["model_key=17", "model_key=6"]
    planted = [(0, "6", 0.0, 0.0), (1, "6", 100.0, 0.0), (2, "17", 100.0, 0.0), (3, "17", 0.0, 0.0), (4, "6", 9.0, 9.0)]
    scores = dict(forest.score(spark.createDataFrame(planted, "row_no long, model_key string, a double, b double"))
                  .select("row_no", "if_score").collect())
    assert max(scores[0], scores[2]) < 0 < min(scores[1], scores[3], scores[4])
    share = forest.score(spark.createDataFrame(rows)).agg(F.avg((F.col("if_score") > 0).cast("int"))).first()[0]
    assert share == pytest.approx(0.01, abs=0.003)


def test_trees_do_not_depend_on_how_they_are_dealt(spark, monkeypatch):
    rng = np.random.default_rng(13)
    rows = pd.DataFrame(rng.normal(size=(500, 2)), columns=["a", "b"]).assign(row_no=np.arange(500))
    found = []
    for groups in (2, 7):
        monkeypatch.setattr(iforest, "TREE_GROUPS", groups)
        found.append(sorted(iforest.fit(spark.createDataFrame(rows), ["a", "b"], n_trees=7, psi=64).collect()))
    assert found[0] == found[1]
    assert [r["tree_id"] for r in found[0]] == list(range(7)) and len({tuple(r["threshold"]) for r in found[0]}) == 7


def test_rows_out_of_one_task_are_spread_before_a_forest_is_fitted(spark, monkeypatch):
    grow, found = iforest.fit, []

    def fit(train, *settings):
        found.append(train.rdd.getNumPartitions())
        return grow(train, *settings)

    monkeypatch.setattr(iforest, "fit", fit)
    rows = spark.range(100).select(F.col("id").alias("row_no"), F.col("id").cast("double").alias("a"))
    forests.fit_forest(rows.coalesce(1), ["a"], 4, 16, 0.1)
    assert found == [iforest.TREE_GROUPS]


def test_rows_are_computed_once_for_a_forest(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for rows in batches:
            computed.add(len(rows))
            yield rows

    rows = spark.range(400).selectExpr("id as row_no", "cast(id % 37 as double) as a").mapInPandas(
        seen, "row_no long, a double")
    forest = forests.fit_on_sample(rows, ["a"], 100, n_trees=4, psi=16, contamination=0.1)
    assert computed.value == 400
    assert forest.trees.count() == 4
