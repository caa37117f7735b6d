"""Deliveries are read back and compared with the tables they come from."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowlens.plans import deliveries, detectors, labelled, packets


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_captures(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "captures")  # the smaller table has no damaged line
    deliveries.deliver_captures(spark, folder, out)
    flows, lines = spark.read.parquet(f"{out}/flows"), packets.packets(spark, folder)
    assert flows.count() == spark.read.parquet(f"{out}/features").count() == packets.packet_flow_build(spark, folder).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    damaged = lines.where("Length in ('6d', '', 'N/A') or Time in ('', 'not-a-time', 'N/A')")
    assert not damaged.isEmpty() and damaged.exceptAll(quarantine.select(*lines.columns)).isEmpty()
    assert quarantine.select(*lines.columns).exceptAll(lines).isEmpty()
    with pytest.raises(AnalysisException):  # an earlier delivery is never overwritten
        deliveries.deliver_captures(spark, folder, out)


def test_labelled_flows_and_scaler(spark, folder, tmp_path):
    deliveries.deliver_labelled(spark, folder, str(tmp_path), "v1")
    unified = labelled.labelled_flow_unify(spark, folder)
    assert spark.read.parquet(f"{tmp_path}/unified").exceptAll(unified).isEmpty()
    scaler = spark.read.parquet(f"{tmp_path}/scaler").where("feature_set = 'two_stage' and version = 'v1'")
    assert scaler.count() == labelled.robust_scaler_fit(spark, folder).count() > 0


def test_scores(spark, folder, tmp_path):
    deliveries.deliver_scores(spark, folder, str(tmp_path))
    merged = spark.read.parquet(f"{tmp_path}/merged")
    known = labelled.labelled_flow_unify(spark, folder).select("row_no")
    exports = detectors.score_exports(spark, folder).distinct()
    assert merged.count() == exports.join(known, "row_no", "left_semi").count()
    suspicious = spark.read.option("header", True).csv(f"{tmp_path}/suspicious")
    expected = detectors.suspicious_flow_lookup(spark, folder)
    assert suspicious.columns == expected.columns and suspicious.count() == expected.count() > 0
    board = detectors.cached_alert_board(spark, folder, f"{tmp_path}/cache", 20)
    again = detectors.cached_alert_board(spark, folder, f"{tmp_path}/cache", 20)
    assert board.inputFiles() == again.inputFiles() and again.count() == 20
    assert detectors.cached_alert_board(spark, folder, f"{tmp_path}/cache", 30).count() == 30
    assert detectors.convert_scores_to_parquet(spark, f"{folder}/score_exports.parquet", f"{tmp_path}/typed") == \
        detectors.score_exports(spark, folder).count()


def test_every_upload_gets_a_verdict(spark, folder, tmp_path):
    deliveries.deliver_upload_reports(spark, folder, str(tmp_path / "uploads"))
    read = spark.read.options(header=True, multiLine=True, escape='"')
    summary = read.csv(f"{tmp_path}/uploads/uploads")
    names = spark.read.parquet(f"{folder}/flow_uploads.parquet").select("upload_name").distinct()
    assert summary.count() == names.count() and summary.where("upload_verdict is null").isEmpty()
    suspicious = summary.agg(F.sum(F.col("n_suspicious").cast("long"))).first()[0]
    lines, sentences = read.csv(f"{tmp_path}/uploads/lines"), read.csv(f"{tmp_path}/uploads/sentences")
    assert lines.count() == sentences.count() == suspicious > 0
    assert sentences.where("report_line like '%: Suspicious%'").count() == suspicious
