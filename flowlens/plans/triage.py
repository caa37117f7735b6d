"""Model-based triage: scores of uploaded lines, batch or stream, and Shapley explanations of the top alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import labels
from flowlens.functions.numeric import text_to_double_with_inf
from flowlens.models import gbt, shapley
from flowlens.operators import features, sampling
from flowlens.operators.common import sorted_top_k_structs, top_rows
from flowlens.operators.quantiles import percentiles
from flowlens.operators.scores import CUTOFF_PERCENTILE, RERANK_THRESHOLD, VERDICT_RERANK, verdict_expr
from flowlens.plans import classifiers, forests
from flowlens.plans.labelled import two_stage_features
from flowlens.plans.packets import packet_conversation_build
from flowlens.plans.uploads import few_uploads, upload_flow_reasons, uploads
from flowlens.session import scratch_path
from flowlens.sources.tables import read_table, table_path
from flowlens.streaming import jobs

UPLOAD_BY_RERANKER = "MALWARE SUSPECTED (by reranker)"
UPLOAD_BY_FOREST = "MALWARE SUSPECTED (by IF top anomalies)"
UPLOAD_CLEAN = "No strong malware signals detected"

PREVIEW_LINES = 200
TOP_ALERTS = 1000
BACKGROUND_ROWS = 20_000
SUMMARY_ROWS = 5000


def flow_scorer(spark: SparkSession, root: str):
    """A function that appends the two-stage features, if_score and rerank_score to flows of any origin.

    It takes the flows, with the unified measures and protocol, and the columns to keep, and works on streams too.
    """
    forest, reranker = forests.two_stage_forest(spark, root), forests.reranker(spark, root)

    def score(flows: DataFrame, keep: list) -> DataFrame:
        rows = features.two_stage_features(flows.withColumn("label", F.lit(None).cast("string")), keep).drop("label_bin")
        return gbt.predict(reranker, forest.score(rows), features.TWO_STAGE_FEATURES, "rerank_score").drop("prediction")

    return score


def upload_scorer(spark: SparkSession, root: str):
    """A function that scores uploaded lines; a cell that is absent or no number counts as 0.

    Lines get the very features that the two-stage models were trained on, computed from the same measures.
    """
    score = flow_scorer(spark, root)

    def score_lines(raw: DataFrame) -> DataFrame:
        def cell(name: str, value):
            return (value if name in raw.columns else F.lit(None).cast("string")).alias(name)

        flows = raw.select("upload_row", "upload_name", F.col("line_no").cast("bigint").alias("line_no"),
                           labels.tristate(cell("label", F.col("label"))).alias("malicious"),
                           *[cell(m, text_to_double_with_inf(m)) for m in features.MEASURES],
                           cell("protocol", F.col("protocol")))
        return score(flows, ["upload_row", "upload_name", "line_no", "malicious"])

    return score_lines


def _written(spark: SparkSession, scored: DataFrame, name: str) -> DataFrame:
    """``scored`` as a table, so that several steps can use the scores without computing them again."""
    path = scratch_path(spark, name)
    scored.write.parquet(path)
    return spark.read.parquet(path)


def upload_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded line with rounded scores, totals and verdict.

    A line is suspicious by the reranker's probability, or else by a forest score among the highest of its upload.
    """
    raw = uploads(spark, root)
    scored = _written(spark, upload_scorer(spark, root)(raw), "upload-scores")
    few = few_uploads(raw)
    cutoffs = percentiles(scored, {"if_score": [CUTOFF_PERCENTILE]}, ["upload_name"], few_groups=few).select(
        F.col("upload_name").alias("__upload"), F.col("if_score")[0].alias("__cutoff"))
    rows = scored.join(F.broadcast(cutoffs) if few else cutoffs, F.col("upload_name").eqNullSafe(F.col("__upload")))
    rerank = F.bround("rerank_score", 6)
    return rows.select(
        "upload_row", "upload_name", "line_no", F.bround("if_score", 6).alias("anomaly_score"),
        rerank.alias("rerank_score"), F.col("tot_pkts").try_cast("bigint").alias("tot_pkts"),
        F.col("tot_bytes").try_cast("bigint").alias("tot_bytes"),
        verdict_expr(rerank, F.col("if_score"), F.col("__cutoff")).alias("verdict"))


def upload_score_preview(spark: SparkSession, root: str) -> DataFrame:
    """Scores, totals and verdict of the first lines of each upload, in the order of the file."""
    return upload_verdicts(spark, root).where(F.col("line_no") <= PREVIEW_LINES).select(
        "upload_row", "upload_name", (F.col("line_no") - 1).alias("index"), "anomaly_score", "rerank_score",
        "tot_pkts", "tot_bytes", "verdict")


def upload_summary(verdicts: DataFrame) -> DataFrame:
    """One line per upload: lines analysed, suspicious lines and the verdict on the whole upload."""
    counts = verdicts.groupBy("upload_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("verdict").startswith("Suspicious")).alias("n_suspicious"),
        F.count_if(F.col("verdict") == VERDICT_RERANK).alias("__r"))
    return counts.select("upload_name", "n_lines", "n_suspicious", F.when(F.col("__r") > 0, UPLOAD_BY_RERANKER)
                         .when(F.col("n_suspicious") > 0, UPLOAD_BY_FOREST).otherwise(UPLOAD_CLEAN).alias("upload_verdict"))


def upload_triage_report(spark: SparkSession, root: str, verdicts: DataFrame | None = None) -> DataFrame:
    """The suspicious lines of all uploads with their original cells, scores, verdict and reasons.

    ``verdicts`` are those of :func:`upload_verdicts`, if they are at hand.
    """
    verdicts = verdicts or upload_verdicts(spark, root)
    lines = read_table(spark, table_path(root, "flow_uploads"))
    summary = upload_summary(verdicts).select("upload_name", "upload_verdict")
    if few_uploads(lines):
        summary = F.broadcast(summary)
    suspicious = verdicts.where(F.col("verdict").startswith("Suspicious")).select(
        "upload_row", "anomaly_score", "rerank_score", "verdict")
    reasons = upload_flow_reasons(spark, root).select("upload_row", "reasons")
    return (lines.join(suspicious, on="upload_row").join(reasons, on="upload_row").join(summary, on="upload_name")
            .select(*lines.columns, "anomaly_score", "rerank_score", "verdict", "reasons", "upload_verdict"))


def write_triage_report(report: DataFrame, summary: DataFrame, path: str) -> None:
    """The suspicious lines as CSV to download, and one report line per upload."""
    report.withColumn("reasons", F.concat_ws("; ", "reasons")).write.option("header", True).csv(f"{path}/lines")
    summary.write.option("header", True).csv(f"{path}/uploads")


def upload_detection_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well the balanced classifier and the reranker recognise the malicious lines of labelled uploads."""
    raw = uploads(spark, root)
    balanced = gbt.predict(classifiers.balanced_model(spark, root),
                           classifiers.upload_inputs(raw, labels.tristate("label").alias("malicious")),
                           classifiers.CLASSIFIER_FEATURES)
    reranked = upload_scorer(spark, root)(raw)
    flags = balanced.select("upload_name", F.lit("balanced").alias("detector"), "malicious",
                            (F.col("prediction") == 1).alias("flag")).unionByName(
        reranked.select("upload_name", F.lit("reranker").alias("detector"), "malicious",
                        (F.bround("rerank_score", 6) >= RERANK_THRESHOLD).alias("flag")))
    bad, flag = F.col("malicious") == 1, F.col("flag")
    good = F.col("malicious") == 0
    counts = flags.groupBy("upload_name", "detector").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("malicious").alias("n_judged"), F.count_if(bad).alias("n_malicious"),
        F.count_if(bad & flag).alias("tp"), F.count_if(good & flag).alias("fp"), F.count_if(bad & ~flag).alias("fn"),
        F.count_if(good & ~flag).alias("tn"))

    def share(part, whole):
        return F.when(F.col("n_judged") > 0, F.when(whole > 0, part / whole).otherwise(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select("*", share(tp, tp + fp).alias("precision"), share(tp, tp + fn).alias("recall"),
                         share(2 * tp, 2 * tp + fp + fn).alias("f1"))


def capture_threat_scan(spark: SparkSession, root: str) -> DataFrame:
    """Two-way conversations of captured packets with two-stage scores and verdict.

    The models are trained on the labelled flows; the forest's cutoff is that of the conversations.
    """
    conversations = packet_conversation_build(spark, root)
    carried = ["src_ip", "src_port", "dst_ip", "dst_port", F.col("protocol").alias("protocol_text"), "start_time",
               "end_time"]
    scored = _written(spark, flow_scorer(spark, root)(conversations, carried), "conversation-scores")
    cutoff = percentiles(scored, {"if_score": [CUTOFF_PERCENTILE]}).select(F.col("if_score")[0].alias("__cutoff"))
    return scored.crossJoin(F.broadcast(cutoff)).select(
        "src_ip", "src_port", "dst_ip", "dst_port", F.col("protocol_text").alias("protocol"), "start_time", "end_time",
        "if_score", "rerank_score",
        verdict_expr(F.col("rerank_score"), F.col("if_score"), F.col("__cutoff"), round_if=False).alias("verdict"))


def stream_upload_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded line with scores and verdict, scored by a stream that appends to a table."""
    base = scratch_path(spark, "upload-scoring")
    cutoff = forests.two_stage_forest(spark, root).cutoffs["global"]
    jobs.start_upload_scoring(spark, table_path(root, "flow_uploads"), f"{base}/table", f"{base}/checkpoint",
                              upload_scorer(spark, root), cutoff).awaitTermination()
    return jobs.read_upload_scores(spark, f"{base}/table")


def _top_alerts(spark: SparkSession, root: str, feats: DataFrame) -> DataFrame:
    ranked = gbt.predict(forests.reranker(spark, root), feats, features.TWO_STAGE_FEATURES, "rerank_score")
    order = Window.orderBy(F.col("rerank_score").desc(), F.col("row_no").asc())
    return top_rows(ranked, TOP_ALERTS, "rerank_score", "row_no").withColumn(
        "top_index", (F.row_number().over(order) - 1).cast("bigint")).repartition(shapley.TASKS)


def _background(feats: DataFrame, rows: int = BACKGROUND_ROWS) -> DataFrame:
    return sampling.sample_exact(feats, rows, "row_no", forests.SEED)


def gbm_shap_explain(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` features that moved the reranker most on each top alert, against a sample of all flows."""
    feats = two_stage_features(spark, root)
    explained = shapley.explain(_top_alerts(spark, root, feats), _background(feats), forests.reranker(spark, root),
                                features.TWO_STAGE_FEATURES)
    contributors = F.array(*[F.struct(F.lit(f).alias("feature"), F.col("shap")[i].alias("shap_value"),
                                      F.col(f).alias("value")) for i, f in enumerate(features.TWO_STAGE_FEATURES)])
    return explained.select("top_index", "row_no", "rerank_score", "label_bin",
                            sorted_top_k_structs(contributors, "shap_value", k).alias("top_contributors"))


def write_alert_explanations(explained: DataFrame, path: str) -> None:
    """One JSON document per alert, a line each, in the order of the alerts."""
    explained.orderBy("top_index").write.mode("errorifexists").json(path)


def global_shap_summary(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature moves the reranker over a part of the background sample and the top alerts."""
    feats = two_stage_features(spark, root)
    names = features.TWO_STAGE_FEATURES
    rows = _background(feats, SUMMARY_ROWS).select(*names).repartition(shapley.TASKS).unionByName(_top_alerts(spark, root, feats).select(*names))
    explained = shapley.explain(rows, _background(feats), forests.reranker(spark, root), names)
    values = explained.select(F.posexplode("shap").alias("i", "v"))
    name = F.element_at(F.array(*[F.lit(f) for f in names]), F.col("i") + 1)
    return (values.groupBy(name.alias("feature"))
            .agg(F.avg(F.abs("v")).alias("mean_abs_shap"), F.median("v").alias("median_shap"),
                 F.percentile(F.abs("v"), 0.95).alias("p95_abs_shap"), F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("mean_abs_shap").desc(), "feature"))
