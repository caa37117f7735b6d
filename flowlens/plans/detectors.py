"""Jobs over detector score exports: merge, evaluation, cutoffs, verdicts, alerts and their explanations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import labels
from flowlens.functions.protocols import static_code
from flowlens.operators import evaluate, explain, features, histograms, scaling, scores
from flowlens.plans.labelled import labelled_flow_unify, two_stage_features
from flowlens.sources.tables import folder_names, modified, read_table, table_path


def score_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "score_exports"))


def score_merge_onto_flows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct score rows next to the unified measures and labels of their flow."""
    return scores.merge_onto_flows(score_exports(spark, root), labelled_flow_unify(spark, root))


def unmatched_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct score rows match no unified flow (reported beside the merge)."""
    return scores.unmatched_scores(score_exports(spark, root), labelled_flow_unify(spark, root))


def write_merged_scores(merged: DataFrame, path: str) -> None:
    merged.write.partitionBy("detector").parquet(path)


def _with_y(merged: DataFrame) -> DataFrame:
    return merged.withColumn("y", labels.strict_benign("label"))


def detector_confusion(spark: SparkSession, root: str) -> DataFrame:
    rows = _with_y(score_merge_onto_flows(spark, root)).where(F.col("if_flag").isNotNull())
    return evaluate.confusion_cells(rows, ["detector"], "y", "if_flag")


def detector_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.classification_report(detector_confusion(spark, root), ["detector"])


def _long_scores(merged: DataFrame) -> DataFrame:
    """(detector, score_name, y, score) rows for both score columns."""
    m = _with_y(merged)
    return m.select("detector", "y", F.explode(F.array(
        F.struct(F.lit("anomaly_score").alias("score_name"), F.col("anomaly_score").alias("score")),
        F.struct(F.lit("rerank_score").alias("score_name"),
                 F.when(~F.isnan("rerank_score"), F.col("rerank_score")).alias("score")))).alias("s")).select(
        "detector", "s.score_name", "y", "s.score")


def detector_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.roc_auc(_long_scores(score_merge_onto_flows(spark, root)), ["detector", "score_name"], "y",
                            "score")


def detector_pr_auc_best_f1(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.pr_auc_best_f1(_long_scores(score_merge_onto_flows(spark, root)), ["detector", "score_name"],
                                   "y", "score")


def rerank_precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    m = _with_y(score_merge_onto_flows(spark, root))
    rows = m.where((F.col("detector") == "two_stage") & F.col("rerank_score").isNotNull())
    order = [F.col("rerank_score").desc(), F.col("row_no").asc(), F.col("scored_at").asc()]
    return evaluate.precision_at_k(rows, "y", order, [100, 500, 1000, 5000])


def protocol_detector_evaluation(spark: SparkSession, root: str) -> DataFrame:
    m = _with_y(score_merge_onto_flows(spark, root)).withColumn(
        "protocol_num", static_code("protocol", trim=True))
    g = ["detector", "protocol_num"]
    counts = m.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.sum("y").cast("bigint").alias("n_pos"))
    auc = evaluate.roc_auc(m, g, "y", "anomaly_score").select(*g, F.col("auc").alias("roc_auc"))
    pr = evaluate.pr_auc_best_f1(m, g, "y", "anomaly_score").select(*g, "pr_auc")
    flags = evaluate.flag_scores(m, g, "y", "if_flag")
    return (counts.join(auc, on=g, how="left").join(pr, on=g, how="left").join(flags, on=g, how="left")
            .withColumn("pr_auc", F.when(F.col("roc_auc").isNotNull(), F.col("pr_auc")))  # null if a class is absent
            .select(*g, "n", "n_pos", "roc_auc", "pr_auc", "precision", "recall", "f1"))


def score_cutoff_percentile(spark: SparkSession, root: str) -> DataFrame:
    return scores.cutoffs(score_exports(spark, root))


def row_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return scores.row_verdicts(score_exports(spark, root))


def dataset_verdict(spark: SparkSession, root: str) -> DataFrame:
    return scores.dataset_verdict(score_exports(spark, root))


def suspicious_flow_lookup(spark: SparkSession, root: str) -> DataFrame:
    return scores.suspicious_flows(row_verdicts(spark, root), labelled_flow_unify(spark, root))


def host_threat_board(spark: SparkSession, root: str) -> DataFrame:
    """Which hosts take part in suspicious flows, how often, with how many peers and since when."""
    columns = {"cic_flows": ("Source_IP", "Destination_IP", "Timestamp"), "ctu_flows": ("SrcAddr", "DstAddr", "StartTime")}
    ends = [read_table(spark, table_path(root, table)).select(
        "row_no", F.col(source).alias("source"), F.col(destination).alias("destination"),
        F.col(start).cast("timestamp").alias("start")) for table, (source, destination, start) in columns.items()]
    return scores.host_board(ends[0].unionByName(ends[1]).dropDuplicates(["row_no"]), row_verdicts(spark, root))


def write_suspicious_rows(rows: DataFrame, path: str) -> None:
    """The rows for investigation as a CSV download (one folder, header line)."""
    rows.write.option("header", True).csv(path)


def alert_board(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    return scores.alert_board(score_merge_onto_flows(spark, root), n)


def cached_alert_board(spark: SparkSession, root: str, cache_dir: str, n: int = 200) -> DataFrame:
    """The alert board, reused from ``cache_dir`` until the scores change.

    Every board has a folder of its own, named by its size and the time of the scores, so a larger request never
    reads a smaller board and nothing is overwritten.
    """
    name = f"alert_board_n{n}-{modified(spark, table_path(root, 'score_exports'))}-"
    for found in folder_names(spark, cache_dir):
        if found.startswith(name) and modified(spark, f"{cache_dir}/{found}/_SUCCESS") is not None:
            return spark.read.parquet(f"{cache_dir}/{found}")
    path = f"{cache_dir}/{name}{uuid.uuid4().hex[:12]}"
    alert_board(spark, root, n).write.parquet(path)
    return spark.read.parquet(path)


def score_histograms(spark: SparkSession, root: str) -> DataFrame:
    m = score_merge_onto_flows(spark, root).withColumn("label_bin", labels.contains_benign_or_normal("label"))
    return histograms.equal_width(m.where(F.col("anomaly_score").isNotNull()), "anomaly_score",
                                  ["detector", "label_bin"], 100)


def score_kde(spark: SparkSession, root: str) -> DataFrame:
    m = score_merge_onto_flows(spark, root).withColumn("label_bin", labels.contains_benign_or_normal("label"))
    return histograms.gaussian_kde(m, "anomaly_score", ["detector", "label_bin"])


def score_export_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The score export as a typed columnar table, every row kept."""
    return score_exports(spark, root).select(
        F.col("row_no").cast("bigint"), F.col("detector").cast("string"), F.col("if_score").cast("double"),
        F.col("if_flag").cast("int"), F.col("rerank_score").cast("double"), F.col("scored_at").cast("timestamp"))


def convert_scores_to_parquet(spark: SparkSession, src: str, dst: str) -> int:
    """Write the whole export as one Parquet table and verify the row count; returns it."""
    table = read_table(spark, src).select(
        F.col("row_no").cast("bigint"), F.col("detector").cast("string"), F.col("if_score").cast("double"),
        F.col("if_flag").cast("int"), F.col("rerank_score").cast("double"), F.col("scored_at").cast("timestamp"))
    table.write.parquet(dst)
    n_in, n_out = read_table(spark, src).count(), spark.read.parquet(dst).count()
    if n_in != n_out:
        raise RuntimeError(f"converted {n_out} rows, expected {n_in}")
    return n_out


def top_alert_set(spark: SparkSession, root: str, n: int = 2000) -> DataFrame:
    return scores.top_alert_set(score_exports(spark, root), labelled_flow_unify(spark, root), n)


def alert_zscores(spark: SparkSession, root: str) -> DataFrame:
    feats = two_stage_features(spark, root)
    profile = scaling.benign_profile(feats.where(F.col("label_bin") == 0), features.TWO_STAGE_FEATURES)
    return explain.zscores(top_alert_set(spark, root), feats, profile, features.TWO_STAGE_FEATURES)


def scaled_alert_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Top alerts as vectors of benign-scaled two-stage features (feature order fixed)."""
    feats = two_stage_features(spark, root)
    params = scaling.fit_robust_scaler(feats.where(F.col("label_bin") == 0), features.TWO_STAGE_FEATURES)
    p = {r["feature"]: (r["median"], r["scale"]) for r in params.collect()}
    alerts = top_alert_set(spark, root).join(feats, on=["row_no", "label_bin"], how="inner")
    vec = F.array(*[((F.col(f) - F.lit(p[f][0])) / F.lit(p[f][1])) for f in features.TWO_STAGE_FEATURES])
    return alerts.select("top_index", "row_no", vec.alias("v"))


def alert_lof(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    pts = scaled_alert_vectors(spark, root)
    lof = explain.local_outlier_factor(pts, "top_index", "v", k)
    return pts.select("top_index", "row_no").join(lof.withColumnRenamed("a", "top_index"), on="top_index",
                                                   how="left").select("top_index", "row_no",
                                                                      F.col("lof").alias("lof_score"))


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    top = top_alert_set(spark, root)
    lof = alert_lof(spark, root).select("top_index", "lof_score")
    return top.join(lof, on="top_index", how="left").select("top_index", "row_no", "rerank_score", "if_score",
                                                            "lof_score", "label_bin")
