"""Jobs over the labelled flow exports: the unified table, its features and its profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import labels
from flowlens.functions.protocols import numeric_code, static_code
from flowlens.operators import features, histograms, profile, scaling, unify
from flowlens.operators.quantiles import percentiles
from flowlens.sources.tables import read_export, read_table, table_path


def exports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both labelled exports with normalised headers."""
    return (read_export(spark, table_path(root, "cic_flows")), read_export(spark, table_path(root, "ctu_flows")))


def labelled_flow_unify(spark: SparkSession, root: str) -> DataFrame:
    """Nine-measure labelled flow table from both exports, one row per export line id."""
    cic, ctu = exports(spark, root)
    return unify.unify(cic, ctu)


def write_unified_table(unified: DataFrame, path: str) -> None:
    unified.write.parquet(path)


def canonical_role_projection(spark: SparkSession, root: str) -> DataFrame:
    cic, ctu = exports(spark, root)
    return unify.canonical_roles([("cic", cic), ("ctu", ctu)])


def label_value_counts(spark: SparkSession, root: str) -> DataFrame:
    u = labelled_flow_unify(spark, root)
    counts = u.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("label").asc())).cast("int")
    return counts.select(rank.alias("rank"), "label", labels.contains_benign_or_normal("label").alias("label_bin"), "n")


def traffic_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute flows, summed duration and malicious count, every minute of the span present."""
    rows = canonical_role_projection(spark, root).where(F.col("time").isNotNull())
    per_minute = rows.groupBy(F.date_trunc("minute", "time").alias("minute")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.coalesce("duration", F.lit(0.0))).alias("volume"),
        F.sum(labels.contains_benign_or_normal("label")).cast("bigint").alias("malicious"))
    span = per_minute.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return (grid.join(per_minute, on="minute", how="left")
            .select("minute", F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows"),
                    F.coalesce("volume", F.lit(0.0)).alias("volume"),
                    F.coalesce("malicious", F.lit(0)).cast("bigint").alias("malicious")))


def _classes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(0,), (1,)], "label_bin int")


def log_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Log-spaced per-class histograms of duration (60 edges) and packets/bytes (40 edges)."""
    rows = canonical_role_projection(spark, root).withColumn("label_bin", labels.contains_benign_or_normal("label"))
    long = rows.select("label_bin", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("duration", "packets", "bytes")
    ])).alias("m")).select("label_bin", "m.measure", "m.value")
    maxes = rows.agg(F.max("duration").alias("duration"), F.max("packets").alias("packets"),
                     F.max("bytes").alias("bytes"))
    edge_rows = []
    for m, floor_, lo, n in (("duration", 1.0, 0.001, 60), ("packets", 10.0, 1.0, 40), ("bytes", 10.0, 1.0, 40)):
        a = F.greatest(F.coalesce(F.col(m), F.lit(floor_)), F.lit(floor_))
        edge_rows.append(F.struct(F.lit(m).alias("measure"),
                                  histograms.log_edges(F.lit(lo), a + 1, n).alias("edges")))
    edges = maxes.select(F.explode(F.array(*edge_rows)).alias("e")).select("e.*")
    groups = edges.select("measure").crossJoin(_classes(spark))
    out = histograms.edge_bins(long, "value", ["measure", "label_bin"], edges, ["measure"], groups)
    return out.select("measure", "label_bin", "bin", "lo", "hi", "n")


def iat_linear_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per-class histogram of mean inter-arrival time, clipped to [0, larger class p99], 79 bins."""
    rows = (canonical_role_projection(spark, root).where(F.col("iat").isNotNull())
            .withColumn("label_bin", labels.contains_benign_or_normal("label")))
    by_class = rows.select(*[F.when(F.col("label_bin") == k, F.col("iat")).alias(f"p{k}") for k in (0, 1)])
    p99 = percentiles(by_class, {"p0": [0.99], "p1": [0.99]}).select(F.col("p0")[0].alias("p0"),
                                                                     F.col("p1")[0].alias("p1"))
    hi = F.greatest(F.coalesce("p0", F.lit(1.0)), F.coalesce("p1", F.lit(1.0)))
    edges = p99.select(hi.alias("hi")).select(histograms.linear_edges(F.lit(0.0), F.col("hi"), 80).alias("edges"))
    clipped = rows.crossJoin(F.broadcast(edges.select(F.element_at("edges", -1).alias("__hi")))).select(
        "label_bin", F.least(F.greatest(F.col("iat"), F.lit(0.0)), F.col("__hi")).alias("value"))
    return histograms.edge_bins(clipped, "value", ["label_bin"], edges, [], _classes(spark))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    cic, ctu = exports(spark, root)
    return unify.dataset_profile("cic", cic).unionByName(unify.dataset_profile("ctu", ctu))


def distinct_value_preview(spark: SparkSession, root: str) -> DataFrame:
    u = labelled_flow_unify(spark, root)
    return (profile.smallest_distinct(u, "label", 30, "label")
            .unionByName(profile.smallest_distinct(u, "protocol", 20, "protocol")))


def _raw_column(spark: SparkSession, root: str, table: str, column: str, as_text_of_number: bool = False):
    df = read_table(spark, table_path(root, table))
    c = F.col(column)
    if as_text_of_number:
        c = c.cast("bigint").cast("string")
    return df.select(c.cast("string").alias("value"))


def label_rule_table(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct label text of the flow tables under each of the six label rules."""
    texts = reduce(DataFrame.unionByName, [_raw_column(spark, root, t, "Label")
                                           for t in ("flow_uploads", "cic_flows", "ctu_flows")])
    counts = texts.groupBy(F.col("value").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("label", "n", *[rule("label").alias(name) for name, rule in labels.RULES.items()])


def protocol_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct protocol text with its static, numeric and category codes."""
    texts = reduce(DataFrame.unionByName, [
        _raw_column(spark, root, "flow_uploads", "Protocol"),
        _raw_column(spark, root, "ctu_flows", "Proto"),
        _raw_column(spark, root, "cic_flows", "Protocol", as_text_of_number=True)])
    counts = texts.groupBy(F.col("value").alias("protocol")).agg(F.count(F.lit(1)).alias("n"))
    cat = F.when(F.col("protocol").isNull(), F.lit(-1)).otherwise(
        F.row_number().over(Window.orderBy(F.col("protocol").asc_nulls_first()))
        - 1 - F.max(F.col("protocol").isNull().cast("int")).over(Window.partitionBy()))
    return counts.select("protocol", "n", static_code("protocol").alias("p_static"),
                         numeric_code("protocol").alias("p_numeric"), cat.cast("int").alias("p_category"))


def clean_flow_features(spark: SparkSession, root: str) -> DataFrame:
    return features.clean_flow_features(labelled_flow_unify(spark, root))


def two_stage_features(spark: SparkSession, root: str) -> DataFrame:
    return features.two_stage_features(labelled_flow_unify(spark, root))


def per_protocol_features(spark: SparkSession, root: str) -> DataFrame:
    return features.per_protocol_features(labelled_flow_unify(spark, root))


def protocol_label_counts(spark: SparkSession, root: str) -> DataFrame:
    return features.protocol_model_counts(two_stage_features(spark, root))


MEASURE_COLUMNS = ["duration", "fwd_pkts", "bwd_pkts", "tot_pkts", "fwd_bytes", "bwd_bytes", "tot_bytes",
                   "flow_iat_mean", "flow_iat_std"]


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    u = labelled_flow_unify(spark, root)
    filled = u.select(*[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in features.MEASURES])
    filled = filled.withColumn("tot_pkts", F.col("fwd_pkts") + F.col("bwd_pkts")).withColumn(
        "tot_bytes", F.col("fwd_bytes") + F.col("bwd_bytes"))
    return profile.pearson_matrix(filled, MEASURE_COLUMNS)


def summary_mean_median(spark: SparkSession, root: str) -> DataFrame:
    return profile.mean_median(canonical_role_projection(spark, root), ["duration", "packets", "bytes"])


def feature_variance_screen(spark: SparkSession, root: str) -> DataFrame:
    benign = per_protocol_features(spark, root).where(F.col("label_bin") == 0)
    return scaling.variance_screen(benign, features.PER_PROTOCOL_FEATURES)


def robust_scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    benign = two_stage_features(spark, root).where(F.col("label_bin") == 0)
    return scaling.fit_robust_scaler(benign, features.TWO_STAGE_FEATURES)


def write_scaler_table(params: DataFrame, path: str, feature_set: str, version: str) -> None:
    """Store scaler parameters keyed by feature-set name and version (partitioned folders)."""
    (params.withColumn("feature_set", F.lit(feature_set)).withColumn("version", F.lit(version))
     .write.partitionBy("feature_set", "version").parquet(path))


def robust_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    feats = two_stage_features(spark, root)
    params = scaling.fit_robust_scaler(feats.where(F.col("label_bin") == 0), features.TWO_STAGE_FEATURES)
    return scaling.scale_long(feats, params, features.TWO_STAGE_FEATURES, ["row_no"])


def benign_profile(spark: SparkSession, root: str) -> DataFrame:
    benign = two_stage_features(spark, root).where(F.col("label_bin") == 0)
    return scaling.benign_profile(benign, features.TWO_STAGE_FEATURES)

