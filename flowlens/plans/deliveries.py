"""Jobs that write what analysts and other tools pick up: a new folder of tables, CSV downloads and JSON documents each.

``out`` must not hold an earlier delivery: nothing is overwritten, and a delivery that exists ends the job with an error.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from flowlens.operators import features
from flowlens.operators.docs import write_bundle_documents
from flowlens.plans import alerts, detectors, forests, labelled, packets, triage, uploads


def deliver_captures(spark: SparkSession, root: str, out: str) -> None:
    """Flows of the captured packets, their features, and the packet lines that were dropped or damaged."""
    packets.write_flow_table(packets.packet_flow_build(spark, root), f"{out}/flows")
    packets.write_feature_table(features.flow_basic_features(spark.read.parquet(f"{out}/flows")), f"{out}/features")
    packets.write_line_quarantine(packets.packets(spark, root), f"{out}/quarantine")


def deliver_labelled(spark: SparkSession, root: str, out: str, version: str) -> None:
    """The unified labelled flows, and the scaler fitted on the benign ones under its ``version``."""
    labelled.write_unified_table(labelled.labelled_flow_unify(spark, root), f"{out}/unified")
    labelled.write_scaler_table(labelled.robust_scaler_fit(spark, root), f"{out}/scaler", "two_stage", version)


def deliver_scores(spark: SparkSession, root: str, out: str) -> None:
    """Detector scores beside their flows, how many match none, and the suspicious flows as CSV."""
    detectors.write_merged_scores(detectors.score_merge_onto_flows(spark, root), f"{out}/merged")
    detectors.unmatched_score_rows(spark, root).write.parquet(f"{out}/unmatched")
    detectors.write_suspicious_rows(detectors.suspicious_flow_lookup(spark, root), f"{out}/suspicious")


def deliver_alert_documents(spark: SparkSession, root: str, out: str) -> None:
    """One JSON document per alert of each run, and the explanation documents that could not be read."""
    write_bundle_documents(alerts.alert_bundle_build(spark, root), f"{out}/alerts")
    alerts.quarantined_documents(spark, root).write.parquet(f"{out}/quarantine")


def deliver_upload_reports(spark: SparkSession, root: str, out: str) -> None:
    """Suspicious uploaded lines, a verdict on every upload, and a sentence for each suspicious line."""
    verdicts = triage.upload_verdicts(spark, root)
    triage.write_triage_report(triage.upload_triage_report(spark, root, verdicts), triage.upload_summary(verdicts), out)
    uploads.write_analyst_report(uploads.analyst_report(uploads.upload_flow_reasons(spark, root), verdicts),
                                 f"{out}/sentences")


def deliver_explanations(spark: SparkSession, root: str, out: str, history: str) -> None:
    """Why the reranker raised its top alerts; its precision is added to that of earlier runs in ``history``."""
    triage.write_alert_explanations(triage.gbm_shap_explain(spark, root), f"{out}/explanations")
    forests.append_precision_history(forests.holdout_precision_at_k(spark, root), history)
