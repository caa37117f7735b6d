"""Detector score exports: merge onto flows, cutoffs, verdicts and the alert board."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import labels
from flowlens.functions.numeric import nan_to_null
from flowlens.operators.quantiles import percentiles
from flowlens.operators.unify import UNIFIED_COLUMNS

SCORE_COLUMNS = ["row_no", "detector", "if_score", "if_flag", "rerank_score", "scored_at"]

# Fixed triage thresholds: reranker probability, and the forest-score percentile of the batch.
RERANK_THRESHOLD = 0.3
CUTOFF_PERCENTILE = 0.85

VERDICT_RERANK = "Suspicious (reranker)"
VERDICT_IF = "Suspicious (IF anomaly)"
VERDICT_BENIGN = "Benign"


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Score rows with exact repeats counted once (NaN equals NaN here, as in grouping)."""
    return scores.select(*SCORE_COLUMNS).dropDuplicates()


def merge_onto_flows(scores: DataFrame, unified: DataFrame) -> DataFrame:
    """Inner-join distinct score rows to unified flows on row_no; NaN scores become NULL."""
    s = distinct_scores(scores)
    merged = s.join(unified, on="row_no", how="inner")
    return merged.select(*UNIFIED_COLUMNS, "detector", nan_to_null("if_score").alias("anomaly_score"),
                         F.col("if_flag").cast("int").alias("if_flag"), "rerank_score", "scored_at")


def unmatched_scores(scores: DataFrame, unified: DataFrame) -> DataFrame:
    """Number of distinct score rows whose row_no matches no unified flow (one row)."""
    s = distinct_scores(scores)
    return s.join(unified.select("row_no"), on="row_no", how="left_anti").agg(
        F.count(F.lit(1)).alias("unmatched_rows"))


def cutoffs(scores: DataFrame, p: float = CUTOFF_PERCENTILE) -> DataFrame:
    """Per detector: n scores, the p-th percentile (linear interpolation) and how many reach it."""
    s = distinct_scores(scores).select("detector", nan_to_null("if_score").alias("v")).where(F.col("v").isNotNull())
    cut = percentiles(s, {"v": [p]}, ["detector"]).select("detector", F.col("v")[0].alias("cutoff"))
    return s.join(F.broadcast(cut), on="detector").groupBy("detector").agg(
        F.count(F.lit(1)).alias("n"), F.max("cutoff").alias("cutoff"),
        F.count(F.when(F.col("v") >= F.col("cutoff"), 1)).alias("n_at_or_above"))


def _two_stage_with_cutoff(scores: DataFrame) -> DataFrame:
    """Distinct two-stage rows with the batch cutoff attached (a one-row global aggregate)."""
    rows = distinct_scores(scores).where(F.col("detector") == "two_stage")
    cut = percentiles(rows.select(nan_to_null("if_score").alias("v")), {"v": [CUTOFF_PERCENTILE]}).select(
        F.col("v")[0].alias("cutoff"))
    return rows.crossJoin(F.broadcast(cut))


def verdict_expr(rerank, if_score, cutoff, round_if: bool = True):
    s = F.bround(if_score, 6) if round_if else if_score
    return (F.when(rerank >= RERANK_THRESHOLD, F.lit(VERDICT_RERANK))
            .when(s >= cutoff, F.lit(VERDICT_IF))
            .otherwise(F.lit(VERDICT_BENIGN)))


def row_verdicts(scores: DataFrame) -> DataFrame:
    """Verdict per distinct two-stage score row, with the batch's 85th-percentile cutoff."""
    rows = _two_stage_with_cutoff(scores)
    ifs, rr = nan_to_null("if_score"), nan_to_null("rerank_score")
    return rows.select("row_no", "scored_at", F.bround(ifs, 6).alias("anomaly_score"),
                       F.bround(rr, 6).alias("rerank_score"),
                       verdict_expr(rr, ifs, F.col("cutoff")).alias("verdict"))


def dataset_verdict(scores: DataFrame) -> DataFrame:
    """One verdict for the whole two-stage batch, with the counts behind it."""
    rows = _two_stage_with_cutoff(scores)
    ifs, rr = nan_to_null("if_score"), nan_to_null("rerank_score")
    agg = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.max("cutoff").alias("cutoff"),
                   F.count(F.when(rr >= RERANK_THRESHOLD, 1)).alias("n_rerank"),
                   F.count(F.when(ifs >= F.col("cutoff"), 1)).alias("n_if"))
    verdict = (F.when(F.col("n_rerank") > 0, F.lit("MALWARE SUSPECTED (by reranker)"))
               .when(F.col("n_if") > 0, F.lit("MALWARE SUSPECTED (by IF top anomalies)"))
               .otherwise(F.lit("No strong malware signals detected")))
    return agg.select("n_rows", "cutoff", "n_rerank", "n_if", verdict.alias("verdict"))


def suspicious_flows(verdicts: DataFrame, unified: DataFrame) -> DataFrame:
    """Unified rows behind suspicious verdicts, one per row_no (reranker verdict wins)."""
    sus = (verdicts.where(F.col("verdict").startswith("Suspicious"))
           .groupBy("row_no").agg(F.max((F.col("verdict") == VERDICT_RERANK).cast("int")).alias("__r")))
    v = F.when(F.col("__r") == 1, F.lit(VERDICT_RERANK)).otherwise(F.lit(VERDICT_IF))
    return unified.join(sus, on="row_no", how="inner").select(*UNIFIED_COLUMNS, v.alias("verdict"))


def host_board(ends: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Hosts at either end of suspicious flows, with their flows, peers and the time they were seen.

    ``ends`` has a row per flow: row_no, source, destination and start.
    """
    by_flow = verdicts.groupBy("row_no").agg(F.bool_or(F.col("verdict").startswith("Suspicious")).alias("suspicious"),
                                             F.max(nan_to_null("rerank_score")).alias("rerank_score"))
    src, dst = F.col("source"), F.col("destination")

    def end(host, peer, is_source, is_destination):
        return F.struct(host.alias("host"), peer.alias("peer"), F.lit(is_source).alias("as_source"),
                        F.lit(is_destination).alias("as_destination"))

    both = F.when(src == dst, F.array(end(src, F.lit(None).cast("string"), 1, 1))).otherwise(
        F.array(end(src, dst, 1, 0), end(dst, src, 0, 1)))
    rows = ends.join(by_flow, on="row_no", how="left").select(
        "start", "rerank_score", F.coalesce("suspicious", F.lit(False)).alias("suspicious"),
        F.explode(both).alias("e")).select("start", "rerank_score", "suspicious", "e.*").where(
        F.col("host").isNotNull())

    def suspicious(column):
        return F.when(F.col("suspicious"), F.col(column))

    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_flows"), F.count_if("suspicious").alias("n_suspicious"),
        F.sum(suspicious("as_source")).cast("bigint").alias("n_as_source"),
        F.sum(suspicious("as_destination")).cast("bigint").alias("n_as_destination"),
        F.count_distinct(suspicious("peer")).alias("n_peers"),
        F.max(suspicious("rerank_score")).alias("max_rerank_score"),
        F.min(suspicious("start")).alias("first_seen"), F.max(suspicious("start")).alias("last_seen")).where(
        F.col("n_suspicious") > 0)


def alert_board(merged: DataFrame, n: int = 200) -> DataFrame:
    """Top ``n`` two-stage rows by reranker probability, with measures for review."""
    rows = merged.where((F.col("detector") == "two_stage") & F.col("rerank_score").isNotNull())
    order = [F.col("rerank_score").desc(), F.col("anomaly_score").desc_nulls_last(), F.col("row_no").asc(),
             F.col("scored_at").desc()]
    top = rows.orderBy(*order).limit(n)
    z = F.lit(0.0)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias("top_index"),
        "row_no", "rerank_score", "anomaly_score", "label", "protocol", "duration",
        (F.coalesce("fwd_pkts", z) + F.coalesce("bwd_pkts", z)).alias("tot_pkts"),
        (F.coalesce("fwd_bytes", z) + F.coalesce("bwd_bytes", z)).alias("tot_bytes"), "scored_at")


def top_alert_set(scores: DataFrame, unified: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` highest reranker alerts (one row per flow), the input of every explanation."""
    rows = (scores.where((F.col("detector") == "two_stage") & F.col("rerank_score").isNotNull())
            .select("row_no", "rerank_score", nan_to_null("if_score").alias("if_score"), "scored_at"))
    best = rows.groupBy("row_no").agg(F.max_by(F.struct("rerank_score", "if_score"),
                                               F.struct("rerank_score", "scored_at", "if_score")).alias("b"))
    best = best.join(unified.select("row_no", "label"), on="row_no", how="inner")
    order = [F.col("b.rerank_score").desc(), F.col("row_no").asc()]
    top = best.orderBy(*order).limit(n)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias("top_index"),
                      "row_no", F.col("b.rerank_score").alias("rerank_score"), F.col("b.if_score").alias("if_score"),
                      labels.strict_benign("label").alias("label_bin"))
