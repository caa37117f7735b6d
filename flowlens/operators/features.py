"""Feature engineering for the flow table, the unified labelled flows and uploads.

Four feature sets exist because four detectors were trained on them; each is a
projection of native column expressions (no UDFs), finished by a scrub that
turns NULL/NaN/infinite results into 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions import labels
from flowlens.functions.numeric import div, finite_or, ln1p, text_to_double_with_inf, zero_to
from flowlens.functions.protocols import category_codes, numeric_code, static_code
from flowlens.operators.flows import FLOW_KEY

MEASURES = ["duration", "fwd_pkts", "bwd_pkts", "fwd_bytes", "bwd_bytes", "flow_iat_mean", "flow_iat_std"]

CLEAN_FEATURES = ["duration", "fwd_pkts", "bwd_pkts", "tot_pkts", "fwd_bytes", "bwd_bytes", "tot_bytes",
                  "pkt_rate", "byte_rate", "avg_pkt_size", "fwd_bwd_ratio", "protocol", "flow_iat_mean",
                  "flow_iat_std"]

TWO_STAGE_FEATURES = ["duration", "flow_iat_mean", "flow_iat_std", "tot_pkts", "tot_bytes", "pkt_rate",
                      "byte_rate", "avg_pkt_size", "fwd_bwd_ratio", "protocol", "log_pkt_rate", "log_byte_rate",
                      "log_avg_pkt_size"]

PER_PROTOCOL_FEATURES = ["duration", "flow_iat_mean", "flow_iat_std", "tot_pkts", "tot_bytes", "pkt_rate",
                         "byte_rate", "fwd_bwd_ratio", "avg_pkt_size", "log_pkt_rate", "log_byte_rate",
                         "log_avg_pkt_size", "protocol"]

UPLOAD_FEATURES = ["duration", "log_duration", "fwd_pkts", "bwd_pkts", "tot_pkts", "fwd_bytes", "bwd_bytes",
                   "avg_pkt_size", "pkt_rate", "byte_rate", "fwd_bwd_pkt_ratio", "fwd_bwd_byte_ratio",
                   "size_iat_ratio", "iat_cv", "bytes_per_pkt_rate", "log_pkt_rate", "log_byte_rate",
                   "log_avg_pkt_size", "log_size_iat_ratio", "log_bytes_per_pkt_rate", "protocol"]

# A protocol gets its own per-protocol forest with at least this many rows / benign rows.
OWN_MODEL_MIN_ROWS = 5000
OWN_MODEL_MIN_BENIGN = 2000


def flow_basic_features(flow_df: DataFrame, protocols: list[str] | None = None) -> DataFrame:
    """Rates and size/timing ratio per flow plus 0/1 ``proto_<P>`` indicators.

    The indicator columns depend on the data: the distinct protocol texts are a
    small aggregate fetched once (or passed in as ``protocols``).
    """
    d = F.when(F.col("duration").isNull() | (F.col("duration") == 0), F.lit(0.001)).otherwise(F.col("duration"))
    base = flow_df.select(
        *FLOW_KEY,
        F.col("packet_count").cast("double").alias("packet_count"),
        F.col("byte_count").cast("double").alias("byte_count"),
        d.alias("duration"), "avg_packet_size", "std_packet_size", "mean_iat", "std_iat",
        div("packet_count", d).alias("pkt_rate"),
        div("byte_count", d).alias("byte_rate"),
        div("avg_packet_size", F.col("mean_iat") + 1e-6).alias("size_iat_ratio"))
    numeric = ["packet_count", "byte_count", "duration", "avg_packet_size", "std_packet_size", "mean_iat",
               "std_iat", "pkt_rate", "byte_rate", "size_iat_ratio"]
    out = base.select(*FLOW_KEY, *[finite_or(c).alias(c) for c in numeric])
    if protocols is None:
        protocols = sorted(r[0] for r in flow_df.select("protocol").distinct().collect() if r[0] is not None)
    indicators = [F.when(F.col("protocol") == p, 1).otherwise(0).cast("int").alias(f"proto_{p}") for p in protocols]
    return out.select("*", *indicators)


def _filled(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(f"__{m}") for m in MEASURES])


def _steps(df: DataFrame, *steps: dict) -> DataFrame:
    """Add columns step by step, so that each is computed once, however often later ones use it.

    Written as one expression, a rate inside a logarithm inside a scrub would be repeated for every case that each of
    them tells apart, and the expression would be too large to compile.
    """
    for columns in steps:
        df = df.withColumns(columns)
    return df


def _finite(df: DataFrame, keep: list, raw: dict, *more) -> DataFrame:
    """The columns ``keep``, the features ``raw`` with 0 for what is no finite number, and ``more`` columns."""
    made = df.select(*keep, *[value.alias(name) for name, value in raw.items()], *more)
    return made.select(*[finite_or(c).alias(c) if c in raw else c for c in made.columns])


def clean_flow_features(unified: DataFrame) -> DataFrame:
    """The fourteen clean-forest features (epsilon 1e-6, ratio on bytes) and benign-or-zero label."""
    u = _steps(_filled(unified), {"__tot_pkts": F.col("__fwd_pkts") + F.col("__bwd_pkts"),
                                  "__tot_bytes": F.col("__fwd_bytes") + F.col("__bwd_bytes")})
    tot_pkts, tot_bytes = F.col("__tot_pkts"), F.col("__tot_bytes")
    raw = {
        "duration": F.col("__duration"), "fwd_pkts": F.col("__fwd_pkts"), "bwd_pkts": F.col("__bwd_pkts"),
        "tot_pkts": tot_pkts, "fwd_bytes": F.col("__fwd_bytes"), "bwd_bytes": F.col("__bwd_bytes"),
        "tot_bytes": tot_bytes,
        "pkt_rate": div(tot_pkts, F.col("__duration") + 1e-6),
        "byte_rate": div(tot_bytes, F.col("__duration") + 1e-6),
        "avg_pkt_size": div(tot_bytes, tot_pkts + 1e-6),
        "fwd_bwd_ratio": div(F.col("__fwd_bytes") + 1, F.col("__bwd_bytes") + 1),
        "protocol": numeric_code("protocol"),
        "flow_iat_mean": F.col("__flow_iat_mean"), "flow_iat_std": F.col("__flow_iat_std"),
    }
    out = _finite(u, ["row_no"], {c: raw[c] for c in CLEAN_FEATURES}, labels.benign_or_zero("label").alias("label_bin"))
    clean = ((F.col("label_bin") == 0) & (F.col("duration") > 0) & (F.col("tot_pkts") > 0)
             & (F.col("tot_bytes") > 0))
    return out.withColumn("clean_train", F.when(clean, 1).otherwise(0).cast("int"))


def _two_stage(unified: DataFrame, keep: list, names: list[str], log_of_abs: bool) -> DataFrame:
    eps = 1e-9
    tot_pkts, tot_bytes = F.col("__tot_pkts"), F.col("__tot_bytes")
    u = _steps(_filled(unified), {"__tot_pkts": F.col("__fwd_pkts") + F.col("__bwd_pkts"),
                                  "__tot_bytes": F.col("__fwd_bytes") + F.col("__bwd_bytes")},
               {"__pkt_rate": div(tot_pkts, F.col("__duration") + eps),
                "__byte_rate": div(tot_bytes, F.col("__duration") + eps),
                "__avg_pkt_size": div(tot_bytes, tot_pkts + eps)})
    lg = (lambda c: ln1p(F.abs(c))) if log_of_abs else ln1p
    raw = {
        "duration": F.col("__duration"), "flow_iat_mean": F.col("__flow_iat_mean"),
        "flow_iat_std": F.col("__flow_iat_std"), "tot_pkts": tot_pkts, "tot_bytes": tot_bytes,
        "pkt_rate": F.col("__pkt_rate"), "byte_rate": F.col("__byte_rate"), "avg_pkt_size": F.col("__avg_pkt_size"),
        "fwd_bwd_ratio": div(F.col("__fwd_pkts") + 1, F.col("__bwd_pkts") + 1),
        "protocol": static_code("protocol").cast("double"),
        "log_pkt_rate": lg(F.col("__pkt_rate")), "log_byte_rate": lg(F.col("__byte_rate")),
        "log_avg_pkt_size": lg(F.col("__avg_pkt_size")),
    }
    return _finite(u, keep, {c: raw[c] for c in names}, labels.strict_benign("label").alias("label_bin"))


def two_stage_features(unified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The thirteen two-stage features (epsilon 1e-9, ratio on packets, ln(1+x)) and strict label.

    ``keep`` names the columns that identify a row, by default row_no.
    """
    return _two_stage(unified, keep or ["row_no"], TWO_STAGE_FEATURES, log_of_abs=False)


def per_protocol_features(unified: DataFrame) -> DataFrame:
    """Two-stage features with ln(1+|x|) logs, plus the per-protocol model key."""
    return with_model_key(_two_stage(unified, ["row_no"], PER_PROTOCOL_FEATURES, log_of_abs=True))


def protocol_model_counts(feats: DataFrame) -> DataFrame:
    """Rows and benign rows per protocol code, and whether the code earns its own model."""
    counts = feats.groupBy(F.col("protocol").cast("bigint").alias("protocol_num")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("label_bin") == 0, 1)).alias("n_benign"))
    own = (F.col("n") >= OWN_MODEL_MIN_ROWS) & (F.col("n_benign") >= OWN_MODEL_MIN_BENIGN)
    return counts.select("protocol_num", "n", "n_benign", (F.col("n_benign") / F.col("n")).alias("benign_share"),
                         F.when(own, 1).otherwise(0).cast("int").alias("own_model"))


def with_model_key(feats: DataFrame) -> DataFrame:
    """``model_key`` = protocol code text for codes with their own model, else 'fallback'.

    The per-code counts have one row per protocol code (a small vocabulary) and
    are broadcast back.
    """
    keys = (protocol_model_counts(feats).where(F.col("own_model") == 1)
            .select("protocol_num", F.col("protocol_num").cast("string").alias("__key")))
    joined = feats.join(F.broadcast(keys), feats["protocol"].cast("bigint") == keys["protocol_num"], "left")
    return joined.select(*[feats[c] for c in feats.columns],
                         F.coalesce(F.col("__key"), F.lit("fallback")).alias("model_key"))


def upload_feature_matrix(uploads: DataFrame) -> DataFrame:
    """The 21 triage features per uploaded line (plus tot_bytes), from all-text cells.

    ``uploads`` has normalised headers. Protocol codes are positions in the
    sorted distinct protocol texts of the same upload.
    """
    cols = set(uploads.columns)
    num = {}
    for m in MEASURES:
        num[m] = F.coalesce(text_to_double_with_inf(m), F.lit(0.0)) if m in cols else F.lit(0.0)
    base = uploads.select("upload_row", "upload_name", "line_no",
                          *[v.alias(f"__{k}") for k, v in num.items()],
                          (F.col("protocol") if "protocol" in cols else F.lit(None).cast("string")).alias("protocol"))
    coded = category_codes(base, "protocol", "__proto", partition_by=["upload_name"], null_text="0")
    eps = 1e-9
    fwd_p, bwd_p, fwd_b, bwd_b = (F.col("__fwd_pkts"), F.col("__bwd_pkts"), F.col("__fwd_bytes"),
                                  F.col("__bwd_bytes"))
    dur, iat_m, iat_s = F.col("__duration"), F.col("__flow_iat_mean"), F.col("__flow_iat_std")
    tot_pkts, tot_bytes, d, m = F.col("__tot_pkts"), F.col("__tot_bytes"), F.col("__d"), F.col("__m")
    avg, pkt_rate, byte_rate = F.col("__avg"), F.col("__pkt_rate"), F.col("__byte_rate")
    size_iat, bpr = F.col("__size_iat"), F.col("__bpr")
    coded = _steps(coded, {"__tot_pkts": zero_to(fwd_p + bwd_p, eps), "__tot_bytes": zero_to(fwd_b + bwd_b, eps),
                           "__d": zero_to(dur, eps), "__m": zero_to(iat_m, 1.0)},
                   {"__avg": div(tot_bytes, tot_pkts), "__pkt_rate": div(tot_pkts, d), "__byte_rate": div(tot_bytes, d)},
                   {"__size_iat": div(avg, m), "__bpr": div(byte_rate, zero_to(pkt_rate, 1.0))})

    def lclip(c):
        return ln1p(F.greatest(c, F.lit(0.0)))

    raw = {
        "duration": dur, "log_duration": lclip(dur), "fwd_pkts": fwd_p, "bwd_pkts": bwd_p, "tot_pkts": tot_pkts,
        "fwd_bytes": fwd_b, "bwd_bytes": bwd_b, "avg_pkt_size": avg, "pkt_rate": pkt_rate, "byte_rate": byte_rate,
        "fwd_bwd_pkt_ratio": div(fwd_p + 1.0, bwd_p + 1.0), "fwd_bwd_byte_ratio": div(fwd_b + 1.0, bwd_b + 1.0),
        "size_iat_ratio": size_iat, "iat_cv": div(iat_s, m), "bytes_per_pkt_rate": bpr,
        "log_pkt_rate": lclip(pkt_rate), "log_byte_rate": lclip(byte_rate), "log_avg_pkt_size": lclip(avg),
        "log_size_iat_ratio": lclip(size_iat), "log_bytes_per_pkt_rate": lclip(bpr),
        "protocol": F.col("__proto").cast("double"),
    }
    return _finite(coded, ["upload_row", "upload_name", "line_no"],
                   {c: raw[c] for c in UPLOAD_FEATURES} | {"tot_bytes": tot_bytes})
