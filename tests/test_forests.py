"""Forest scores, the reranker on top of them, and the explanation of its alerts."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from flowlens.models import shapley
from flowlens.operators.features import TWO_STAGE_FEATURES
from flowlens.plans import forests, triage
from flowlens.plans.labelled import labelled_flow_unify, two_stage_features
from flowlens.plans.packets import packet_conversation_build
from flowlens.plans.uploads import uploads
from flowlens.streaming import jobs

from conftest import assert_same_rows


def test_reranked_flows_and_their_explanations(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scored = forests.two_stage_rerank(spark, folder).persist()
    assert scored.count() == labelled_flow_unify(spark, folder).count()
    assert scored.where("rerank_score < 0 or rerank_score > 1 or rerank_score is null or if_score is null").count() == 0
    assert scored.where((F.col("if_score") > 0) != (F.col("if_flag") == 1)).count() == 0
    order = [F.col("rerank_score").desc(), F.col("row_no").asc()]
    expected = [(r["row_no"], r["if_score"]) for r in scored.orderBy(*order).limit(20).collect()]
    explained = forests.if_ablation_explain(spark, folder, n=20, k=3).orderBy("top_index").collect()
    assert [(r["row_no"], round(r["base_score"], 9)) for r in explained] == [(n, round(s, 9)) for n, s in expected]
    assert all(len(r["deltas"]) == 3 for r in explained)
    scored.unpersist()


def test_saved_forest_gives_the_same_scores(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    forest = forests.two_stage_forest(spark, folder)
    forests.save_forest(forest, str(tmp_path / "forest"))
    rows = two_stage_features(spark, folder).limit(500).select("row_no", *TWO_STAGE_FEATURES).toPandas()
    rows = spark.createDataFrame(rows)
    loaded = forests.load_forest(spark, str(tmp_path / "forest"))
    assert loaded.cutoffs == forest.cutoffs
    assert sorted(loaded.score(rows).collect()) == sorted(forest.score(rows).collect())


def test_top_alerts_are_explained(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    explained = triage.gbm_shap_explain(spark, folder).orderBy("top_index").toPandas()
    assert list(explained["top_index"]) == list(range(len(explained)))
    assert explained["rerank_score"].is_monotonic_decreasing
    assert all(len(c) == 10 for c in explained["top_contributors"])
    summary = triage.global_shap_summary(spark, folder).toPandas()
    assert set(summary["feature"]) == set(TWO_STAGE_FEATURES) and summary["mean_abs_shap"].is_monotonic_decreasing


def test_stream_scores_uploads_like_the_batch_across_a_restart(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    raw = uploads(spark, folder)
    preview = triage.upload_score_preview(spark, folder).toPandas()
    assert len(preview) == raw.where("line_no <= 200").count()
    assert set(preview["verdict"]) <= {"Benign", "Suspicious (IF anomaly)", "Suspicious (reranker)"}
    inbox, table, checkpoint = (str(tmp_path / name) for name in ("inbox", "table", "checkpoint"))
    score = triage.upload_scorer(spark, folder)
    for part in (0, 1, None):  # the third start finds no new file
        if part is not None:
            raw.where(F.col("upload_row") % 2 == part).coalesce(1).write.mode("append").parquet(inbox)
        jobs.start_upload_scoring(spark, inbox, table, checkpoint, score, 0.0).awaitTermination()
    columns = ["upload_row", "upload_name", "if_score", "rerank_score"]
    found = jobs.read_upload_scores(spark, table).toPandas()[columns].sort_values("upload_row", ignore_index=True)
    expected = score(raw).toPandas()[columns].sort_values("upload_row", ignore_index=True)
    pd.testing.assert_frame_equal(found, expected)


def test_score_table_and_holdout_precision(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    unified, table = labelled_flow_unify(spark, folder), forests.forest_score_table(spark, folder)
    assert_same_rows(table.toPandas()[unified.columns], unified.toPandas())
    rows = forests.holdout_precision_at_k(spark, folder).orderBy("k").collect()
    assert [r["k"] for r in rows] == [100, 500, 1000, 5000]
    for r in rows:
        assert r["n"] == min(r["k"], r["n_validation"]) and abs(r["precision"] * r["n"] - round(r["precision"] * r["n"])) < 1e-9
        if r["k"] >= r["n_validation"]:
            assert r["precision"] == r["n_malicious"] / r["n_validation"]


def test_upload_report_keeps_original_cells(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{folder}/flow_uploads.parquet")
    report = triage.upload_triage_report(spark, folder).persist()
    assert report.select(*lines.columns).exceptAll(lines).count() == 0
    assert report.select("upload_row").distinct().count() == report.count() > 0
    assert report.where("size(reasons) = 0 or not verdict like 'Suspicious%'").count() == 0
    assert report.groupBy("upload_name").agg(F.count_distinct("upload_verdict").alias("n")).where("n > 1").count() == 0


def test_captured_conversations_get_a_verdict(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scan = triage.capture_threat_scan(spark, folder).toPandas()
    assert len(scan) == packet_conversation_build(spark, folder).count()
    cutoff = np.quantile(scan["if_score"], 0.85)
    expected = np.where(scan["rerank_score"] >= 0.3, "Suspicious (reranker)",
                        np.where(scan["if_score"] >= cutoff, "Suspicious (IF anomaly)", "Benign"))
    assert (scan["verdict"] == expected).all()


def test_every_value_lies_in_one_leaf_of_a_tree():
    """As in the trees, minus infinity lies below every border, and what isn't a number above."""
    leaves = shapley.Intervals(np.array([[0], [0]]), np.array([[-np.inf], [1.0]]), np.array([[1.0], [np.inf]]))
    cells = leaves.cells_of(np.array([[-np.inf], [1.0], [2.0], [np.nan]]))
    assert (cells - [0, 2]).tolist() == [[1, 0], [1, 0], [0, 1], [0, 1]]
