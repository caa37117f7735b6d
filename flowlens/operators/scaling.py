"""Median/IQR scaling, benign profiles and the zero-variance screen.

Parameters are exact quantiles (linear interpolation at position q*(n-1)), kept
as a long table with one row per feature, which scoring jobs broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.quantiles import percentiles


def fit_robust_scaler(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: q25, median, q75 and scale = IQR (1 when the IQR is 0)."""
    wide = percentiles(df, {f: [0.25, 0.5, 0.75] for f in features})
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f)[0].alias("q25"), F.col(f)[1].alias("median"),
                     F.col(f)[2].alias("q75")) for f in features]
    params = wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    iqr = F.col("q75") - F.col("q25")
    return params.withColumn("scale", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))


def scale_long(features_df: DataFrame, params: DataFrame, features: list[str], id_cols: list[str]) -> DataFrame:
    """(id, feature, raw, scaled) rows; the per-feature parameter table is broadcast."""
    long = features_df.unpivot(id_cols, features, "feature", "raw")
    joined = long.join(F.broadcast(params.select("feature", "median", "scale")), on="feature", how="left")
    return joined.select(*id_cols, "feature", "raw", ((F.col("raw") - F.col("median")) / F.col("scale")).alias("scaled"))


def benign_profile(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: n, median, mean and sample std (0 or NULL -> 1e-9)."""
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__std")]
    wide = df.agg(*aggs).crossJoin(F.broadcast(percentiles(df, {f: [0.5] for f in features})))
    rows = []
    for f in features:
        sd = F.col(f"{f}__std")
        rows.append(F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"),
                             F.col(f)[0].alias("median"), F.col(f"{f}__mean").alias("mean"),
                             F.when(sd.isNull() | (sd == 0), F.lit(1e-9)).otherwise(sd).alias("std")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def variance_screen(benign: DataFrame, features: list[str], key: str = "model_key",
                    fallback: str = "fallback", threshold: float = 1e-8) -> DataFrame:
    """Per model key and feature: variance among its benign rows and whether it is dropped.

    Protocol keys use population variance; the fallback model (all benign rows)
    uses sample variance, as the two trainers did.
    """
    per_key = (benign.where(F.col(key) != fallback).groupBy(key)
               .agg(*[F.var_pop(f).alias(f) for f in features]))
    overall = benign.agg(*[F.var_samp(f).alias(f) for f in features]).select(F.lit(fallback).alias(key), *features)
    wide = reduce(DataFrame.unionByName, [per_key, overall])
    long = wide.unpivot([key], features, "feature", "variance")
    dropped = F.when(F.col("variance").isNull() | (F.col("variance") <= threshold), 1).otherwise(0).cast("int")
    return long.select(key, "feature", "variance", dropped.alias("dropped"))


def fit_robust_scaler_by(df: DataFrame, features: list[str], key: str | None = None) -> DataFrame:
    """Wide scaler parameters, one row per model key: ``<f>__median`` and ``<f>__scale``.

    ``df`` is a training sample of bounded size, so the values of a model fit in one task.
    """
    g = [key] if key else []
    aggs = [F.percentile(F.col(f), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f) for f in features]
    wide = df.groupBy(*g).agg(*aggs)
    cols = []
    for f in features:
        iqr = F.col(f)[2] - F.col(f)[0]
        cols += [F.col(f)[1].alias(f"{f}__median"), F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias(f"{f}__scale")]
    return wide.select(*g, *cols)


def apply_robust_scaler(df: DataFrame, params: DataFrame, features: list[str], key: str | None = None,
                        zeroed: dict | None = None, prefix: str | None = None) -> DataFrame:
    """(x - median) / scale of each feature under its model (params are broadcast, a row per model).

    Features are replaced, or with ``prefix`` added as new columns next to the
    raw ones. ``zeroed`` maps model key -> features left out of that model;
    they become 0.
    """
    joined = df.join(F.broadcast(params), on=key, how="left") if key else df.crossJoin(F.broadcast(params))
    out = []
    for f in features:
        v = (F.col(f) - F.col(f"{f}__median")) / F.col(f"{f}__scale")
        if zeroed:
            dropped = [k for k, fs in zeroed.items() if f in fs]
            if dropped:
                v = F.when(F.col(key).isin(dropped), F.lit(0.0)).otherwise(v)
        out.append(v.alias(f"{prefix}{f}" if prefix else f))
    keep = list(df.columns) if prefix else [c for c in df.columns if c not in features]
    return joined.select(*keep, *out)
