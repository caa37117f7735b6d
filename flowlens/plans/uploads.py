"""Triage of analyst-uploaded flow files: features, batch quantiles, reasons, caps and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import normalise_headers
from flowlens.operators import features, sampling
from flowlens.operators.common import few_rows
from flowlens.operators.quantiles import percentiles
from flowlens.sources.tables import read_table, table_path

# Per feature, the batch quantiles that the reason rules compare against.
REASON_QUANTILES = {
    "pkt_rate": [0.5, 0.95],
    "byte_rate": [0.5, 0.95],
    "tot_bytes": [0.5, 0.95],
    "duration": [0.5, 0.95],
    "iat_cv": [0.1, 0.5],
    "fwd_bwd_byte_ratio": [0.05, 0.95],
}

UPLOAD_ROW_CAP = 300_000


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return normalise_headers(read_table(spark, table_path(root, "flow_uploads")))


def upload_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return features.upload_feature_matrix(uploads(spark, root))


def few_uploads(raw: DataFrame) -> bool:
    """Whether a table of one row per upload can be broadcast."""
    return few_rows(raw.select("upload_name").distinct())


def batch_quantiles(matrix: DataFrame, few: bool = False) -> DataFrame:
    """(upload_name, feature, q, value): exact interpolated quantiles of each upload."""
    wide = percentiles(matrix, REASON_QUANTILES, ["upload_name"], few_groups=few)
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f)[i].alias("value"))
            for f, qs in REASON_QUANTILES.items() for i, q in enumerate(qs)]
    return wide.select("upload_name", F.explode(F.array(*rows)).alias("r")).select("upload_name", "r.*")


def upload_batch_quantiles(spark: SparkSession, root: str) -> DataFrame:
    raw = uploads(spark, root)
    return batch_quantiles(features.upload_feature_matrix(raw), few_uploads(raw))


def _qname(feature: str, q: float) -> str:
    return f"__{feature}_q{int(round(q * 100))}"


def flow_reasons(matrix: DataFrame, quantiles: DataFrame, few: bool = False) -> DataFrame:
    """Rule-based reasons per line against its own upload's quantiles ('unusual_combination' if none)."""
    wide = quantiles.groupBy("upload_name").agg(*[
        F.max(F.when((F.col("feature") == f) & (F.col("q") == q), F.col("value"))).alias(_qname(f, q))
        for f, qs in REASON_QUANTILES.items() for q in qs])
    j = matrix.join(F.broadcast(wide) if few else wide, on="upload_name", how="inner")

    def q(f, v):
        return F.col(_qname(f, v))

    ratio = F.col("fwd_bwd_byte_ratio")
    rules = F.array(
        F.when(F.col("pkt_rate") >= q("pkt_rate", 0.95), F.lit("high_pkt_rate")),
        F.when(F.col("byte_rate") >= q("byte_rate", 0.95), F.lit("high_byte_rate")),
        F.when(F.col("tot_bytes") >= q("tot_bytes", 0.95), F.lit("large_total_bytes")),
        F.when(F.col("duration") >= q("duration", 0.95), F.lit("long_duration")),
        F.when(ratio >= q("fwd_bwd_byte_ratio", 0.95), F.lit("forward_heavy_bytes"))
        .when(ratio <= q("fwd_bwd_byte_ratio", 0.05), F.lit("backward_heavy_bytes")),
        F.when(F.col("iat_cv") <= q("iat_cv", 0.1), F.lit("beacon_like_timing")))
    found = F.array_compact(rules)
    reasons = F.when(F.size(found) == 0, F.array(F.lit("unusual_combination"))).otherwise(found)
    return j.select("upload_row", "upload_name", "line_no", reasons.alias("reasons"))


def upload_flow_reasons(spark: SparkSession, root: str) -> DataFrame:
    raw = uploads(spark, root)
    m, few = features.upload_feature_matrix(raw), few_uploads(raw)
    return flow_reasons(m, batch_quantiles(m, few), few)


def analyst_report(reasons: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One report line per suspicious flow: 'upload line N: verdict — reason, reason'."""
    sus = verdicts.where(F.col("verdict").startswith("Suspicious"))
    j = sus.join(reasons.select("upload_row", "reasons"), on="upload_row")
    line = F.concat_ws("", F.col("upload_name"), F.lit(" line "), F.col("line_no").cast("string"), F.lit(": "),
                       F.col("verdict"), F.lit(" - "), F.concat_ws(", ", "reasons"))
    return j.select("upload_row", "upload_name", "line_no", "verdict", line.alias("report_line"))


def write_analyst_report(report: DataFrame, path: str) -> None:
    report.write.partitionBy("upload_name").option("header", True).csv(path)


def upload_row_cap(spark: SparkSession, root: str, cap: int = UPLOAD_ROW_CAP, seed: int = 42) -> DataFrame:
    """Each upload capped at ``cap`` lines, drawn uniformly without replacement."""
    rows = uploads(spark, root).select("upload_row", "upload_name", "line_no")
    return sampling.sample_exact(rows, cap, "upload_row", seed, group=["upload_name"])
