"""Harmonise the two labelled flow exports (flow-meter and NetFlow style) into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import first_existing, role_columns

UNIFIED_COLUMNS = ["row_no", "source", "duration", "fwd_pkts", "bwd_pkts", "fwd_bytes", "bwd_bytes",
                   "flow_iat_mean", "flow_iat_std", "protocol", "label"]

# Flow-meter export header (normalised) -> unified measure.
CIC_RENAMES = {
    "flow_duration": "duration",
    "total_fwd_packets": "fwd_pkts",
    "total_backward_packets": "bwd_pkts",
    "total_length_of_fwd_packets": "fwd_bytes",
    "total_length_of_bwd_packets": "bwd_bytes",
}


def _measure(df: DataFrame, name: str, fill=None):
    if name in df.columns:
        return F.col(name).cast("double")
    return F.lit(fill).cast("double")


def labelled_files(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Export files in which at least one line carries a label (one row per file)."""
    return df.groupBy(file_col).agg(F.count("label").alias("__labelled")).where(F.col("__labelled") > 0).select(
        file_col)


def map_cic(cic: DataFrame, duration_scale: float = 1.0) -> DataFrame:
    """Flow-meter rows in the unified schema; files whose every label is NULL are left out.

    The duration is kept in the export's unit unless ``duration_scale`` says otherwise.
    """
    if "label" not in cic.columns:
        return None
    rows = cic
    if "source_file" in cic.columns:
        rows = cic.join(labelled_files(cic), on="source_file", how="left_semi")
    r = {v: k for k, v in CIC_RENAMES.items()}
    duration = _measure(rows, r["duration"])
    if duration_scale != 1.0:
        duration = duration * F.lit(duration_scale)
    proto_col = first_existing(rows, ["protocol", "proto"])
    protocol = F.col(proto_col).cast("bigint").cast("string") if proto_col else F.lit(0).cast("string")
    return rows.select(
        F.col("row_no").cast("bigint").alias("row_no"), F.lit("cic").alias("source"),
        duration.alias("duration"), _measure(rows, r["fwd_pkts"]).alias("fwd_pkts"),
        _measure(rows, r["bwd_pkts"]).alias("bwd_pkts"), _measure(rows, r["fwd_bytes"]).alias("fwd_bytes"),
        _measure(rows, r["bwd_bytes"]).alias("bwd_bytes"), _measure(rows, "flow_iat_mean").alias("flow_iat_mean"),
        _measure(rows, "flow_iat_std").alias("flow_iat_std"), protocol.alias("protocol"),
        F.col("label").cast("string").alias("label"))


def map_ctu(ctu: DataFrame) -> DataFrame:
    """NetFlow-style rows in the unified schema (no backward packets, no inter-arrival times)."""
    if "label" not in ctu.columns:
        return None
    return ctu.select(
        F.col("row_no").cast("bigint").alias("row_no"), F.lit("ctu").alias("source"),
        _measure(ctu, "dur").alias("duration"), _measure(ctu, "totpkts").alias("fwd_pkts"),
        F.lit(0.0).alias("bwd_pkts"), _measure(ctu, "totbytes").alias("fwd_bytes"),
        _measure(ctu, "srcbytes").alias("bwd_bytes"), F.lit(0.0).alias("flow_iat_mean"),
        F.lit(0.0).alias("flow_iat_std"),
        (F.col("proto").cast("string") if "proto" in ctu.columns else F.lit(None).cast("string")).alias("protocol"),
        F.col("label").cast("string").alias("label"))


def unify(cic: DataFrame | None, ctu: DataFrame | None, duration_scale: float = 1.0) -> DataFrame:
    """One row per distinct row_no of either export (normalised headers in, unified schema out).

    Repeated export lines are copies, so one per row_no is kept; the dedup is a
    shuffle on row_no, whose groups hold a handful of copies at most.
    """
    parts = []
    if cic is not None:
        m = map_cic(cic, duration_scale)
        if m is not None:
            parts.append(m)
    if ctu is not None:
        m = map_ctu(ctu)
        if m is not None:
            parts.append(m)
    if not parts:
        raise ValueError("no labelled export to unify")
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["row_no"])


def canonical_roles(exports: list[tuple[str, DataFrame]]) -> DataFrame:
    """Project each (source, export) to the canonical analysis roles; every line kept."""
    roles = ["duration", "packets", "bytes", "iat", "protocol", "time", "label"]
    parts = []
    for source, df in exports:
        row_no = F.col("row_no").cast("bigint") if "row_no" in df.columns else F.lit(None).cast("bigint")
        exprs = role_columns(df, roles)
        if first_existing(df, ["protocol", "proto"]) == "protocol" and dict(df.dtypes).get("protocol") != "string":
            exprs[roles.index("protocol")] = F.col("protocol").cast("bigint").cast("string").alias("protocol")
        parts.append(df.select(F.lit(source).alias("source"), row_no.alias("row_no"), *exprs))
    return reduce(DataFrame.unionByName, parts)


def dataset_profile(source: str, df: DataFrame) -> DataFrame:
    """Health profile of one export over all lines, repeats included."""
    proto = first_existing(df, ["protocol", "proto"])
    return df.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("row_no")).alias("n_repeated"),
        F.count(F.when(F.col("label") == "BENIGN", 1)).alias("n_strict_benign"),
        (F.count(F.when(F.col("label") == "BENIGN", 1)) / F.count(F.lit(1))).alias("benign_share"),
        F.count_distinct("label").alias("n_labels"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("n_null_labels"),
        (F.count_distinct(proto) if proto else F.lit(0)).cast("bigint").alias("n_protocols"))
