"""Every query with an exact SQL statement of its result agrees with DuckDB running that SQL.

Both the clean small tables and the odd copy (nulls, repeated rows, repeated
keys) are used, so de-duplication, null handling and tie rules are covered.
"""

from __future__ import annotations

import os

import pytest

from flowlens.plans import (detectors, detectors_sql, labelled, labelled_sql, packets, streams, uploads,
                            uploads_sql)

from conftest import assert_same_rows, duck_views

CASES = [
    (packets.packet_flow_build, packets.PACKET_FLOWS_SQL),
    (packets.packet_conversation_build, packets.CONVERSATIONS_SQL),
    (packets.capture_quality_report, packets.CAPTURE_QUALITY_SQL),
    (packets.flow_basic_features, packets.FLOW_BASIC_FEATURES_SQL),
    (packets.transport_packet_view, packets.TRANSPORT_VIEW_SQL),
    (packets.packet_protocol_distribution, packets.PROTOCOL_DISTRIBUTION_SQL),
    (packets.top_talkers, packets.TOP_TALKERS_SQL),
    (packets.packet_length_histogram, packets.PACKET_LENGTH_HISTOGRAM_SQL),
    (packets.overview_kpis, packets.OVERVIEW_KPIS_SQL),
    (packets.protocol_flow_summary, packets.PROTOCOL_FLOW_SUMMARY_SQL),
    (labelled.labelled_flow_unify, labelled_sql.UNIFIED_SQL),
    (streams.labelled_flow_upsert, labelled_sql.UNIFIED_SQL),
    (labelled.canonical_role_projection, labelled_sql.CANONICAL_SQL),
    (labelled.label_value_counts, labelled_sql.LABEL_VALUE_COUNTS_SQL),
    (labelled.traffic_timeline, labelled_sql.TRAFFIC_TIMELINE_SQL),
    (labelled.dataset_profile, labelled_sql.DATASET_PROFILE_SQL),
    (labelled.distinct_value_preview, labelled_sql.DISTINCT_VALUE_PREVIEW_SQL),
    (labelled.label_rule_table, labelled_sql.LABEL_RULE_TABLE_SQL),
    (labelled.protocol_code_table, labelled_sql.PROTOCOL_CODE_TABLE_SQL),
    (labelled.clean_flow_features, labelled_sql.CLEAN_FLOW_FEATURES_SQL),
    (labelled.two_stage_features, labelled_sql.TWO_STAGE_FEATURES_SQL),
    (labelled.per_protocol_features, labelled_sql.PER_PROTOCOL_FEATURES_SQL),
    (labelled.protocol_label_counts, labelled_sql.PROTOCOL_LABEL_COUNTS_SQL),
    (labelled.feature_correlation, labelled_sql.FEATURE_CORRELATION_SQL),
    (labelled.summary_mean_median, labelled_sql.SUMMARY_MEAN_MEDIAN_SQL),
    (labelled.feature_variance_screen, labelled_sql.FEATURE_VARIANCE_SCREEN_SQL),
    (labelled.robust_scaler_fit, labelled_sql.ROBUST_SCALER_FIT_SQL),
    (labelled.robust_scaled_features, labelled_sql.ROBUST_SCALED_FEATURES_SQL),
    (labelled.benign_profile, labelled_sql.BENIGN_PROFILE_SQL),
    (detectors.score_merge_onto_flows, detectors_sql.MERGED_SQL),
    (detectors.detector_confusion, detectors_sql.CONFUSION_SQL),
    (detectors.detector_classification_report, detectors_sql.REPORT_SQL),
    (detectors.detector_roc_auc, detectors_sql.ROC_AUC_SQL),
    (detectors.detector_pr_auc_best_f1, detectors_sql.PR_AUC_SQL),
    (detectors.rerank_precision_at_k, detectors_sql.PRECISION_AT_K_SQL),
    (detectors.protocol_detector_evaluation, detectors_sql.PROTOCOL_EVALUATION_SQL),
    (detectors.score_cutoff_percentile, detectors_sql.CUTOFF_SQL),
    (detectors.row_verdicts, detectors_sql.ROW_VERDICTS_SQL),
    (detectors.dataset_verdict, detectors_sql.DATASET_VERDICT_SQL),
    (detectors.suspicious_flow_lookup, detectors_sql.SUSPICIOUS_SQL),
    (detectors.host_threat_board, detectors_sql.HOSTS_SQL),
    (detectors.alert_board, detectors_sql.ALERT_BOARD_SQL),
    (detectors.score_histograms, detectors_sql.SCORE_HISTOGRAMS_SQL),
    (detectors.score_export_to_parquet, detectors_sql.SCORE_EXPORT_SQL),
    (detectors.top_alert_set, detectors_sql.TOP_ALERT_SET_SQL),
    (detectors.alert_zscores, detectors_sql.ALERT_ZSCORES_SQL),
    (detectors.alert_lof, detectors_sql.ALERT_LOF_SQL),
    (detectors.alert_summary, detectors_sql.ALERT_SUMMARY_SQL),
    (uploads.upload_feature_matrix, uploads_sql.UPLOAD_FEATURE_MATRIX_SQL),
    (uploads.upload_batch_quantiles, uploads_sql.UPLOAD_BATCH_QUANTILES_SQL),
    (uploads.upload_flow_reasons, uploads_sql.UPLOAD_FLOW_REASONS_SQL),
]

FOLDERS = ["sf0.001", "odd"]

# Feature tables carry one indicator column per protocol present in the data;
# the SQL states the fixed columns only.
DYNAMIC_PREFIX = {"flow_basic_features": "proto_"}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, duck, query, sql):
    actual = query(spark, folder).toPandas()
    expected = duck.execute(sql).df()
    prefix = DYNAMIC_PREFIX.get(query.__name__)
    if prefix:
        dynamic = [c for c in actual.columns if c.startswith(prefix)]
        assert all(set(actual[c].dropna().unique()) <= {0, 1} for c in dynamic)
        actual = actual.drop(columns=dynamic)
    assert_same_rows(actual, expected)
