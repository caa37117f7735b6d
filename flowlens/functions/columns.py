"""Schema-level helpers: header normalisation, role discovery and name-based alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalise_name(name: str, spaces: bool = True) -> str:
    """Trim, lower-case and (optionally) turn spaces into underscores."""
    out = name.strip().lower()
    return out.replace(" ", "_") if spaces else out


def normalise_headers(df: DataFrame, spaces: bool = True) -> DataFrame:
    """Rename every column with :func:`normalise_name`.

    Two headers that collide after normalisation would be ambiguous later (Spark
    resolves names case-insensitively), so a collision raises.
    """
    names = [normalise_name(c, spaces) for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {orig!r} both normalise to {new!r}")
        seen[new] = orig
    return df.toDF(*names)


def first_existing(df: DataFrame, candidates: list[str]) -> str | None:
    """The first candidate that is a column of ``df``."""
    cols = set(df.columns)
    for c in candidates:
        if c in cols:
            return c
    return None


# Preferred column names for each analysis role, most preferred first.
ROLE_PREFERENCES = {
    "duration": ["duration", "dur", "flow_duration"],
    "packets": ["tot_pkts", "totpkts", "total_packets", "total_fwd_packets"],
    "bytes": ["tot_bytes", "totbytes", "total_bytes", "fwd_bytes", "total_length_of_fwd_packets"],
    "iat": ["flow_iat_mean", "iat_mean", "mean_iat"],
    "protocol": ["protocol", "proto"],
    "time": ["start_time", "ts", "time", "timestamp", "starttime"],
    "label": ["label"],
}

# Preferred score columns when several detectors' outputs are mixed.
SCORE_PREFERENCES = ["anomaly_score", "if_score", "rerank_score", "score"]

ROLE_TYPES = {"duration": "double", "packets": "double", "bytes": "double", "iat": "double",
              "protocol": "string", "time": "timestamp", "label": "string", "score": "double"}


def role_columns(df: DataFrame, roles: list[str], preferences: dict[str, list[str]] | None = None):
    """Column expressions, one per role, from the first existing preferred column (NULL if none)."""
    prefs = dict(ROLE_PREFERENCES, score=SCORE_PREFERENCES)
    prefs.update(preferences or {})
    exprs = []
    for role in roles:
        src = first_existing(df, prefs[role])
        typ = ROLE_TYPES.get(role, "string")
        if src is None:
            exprs.append(F.lit(None).cast(typ).alias(role))
        elif typ == "double":
            exprs.append(F.col(src).try_cast("double").alias(role))
        else:
            exprs.append(F.col(src).cast(typ).alias(role))
    return exprs


def align_features(df: DataFrame, features: list[str], fill: float = 0.0, keep: list[str] | None = None) -> DataFrame:
    """Select ``features`` by name, in that order; absent ones become ``fill``.

    Alignment is by name only: a frame never feeds a model by column position.
    """
    cols = set(df.columns)
    exprs = [F.col(c) for c in (keep or [])]
    for f in features:
        if f in cols:
            exprs.append(F.coalesce(F.col(f).cast("double"), F.lit(float(fill))).alias(f))
        else:
            exprs.append(F.lit(float(fill)).alias(f))
    return df.select(*exprs)
