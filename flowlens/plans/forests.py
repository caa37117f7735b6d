"""Isolation-forest detectors (clean, per protocol, two-stage with reranker) and their explanations.

Fitted models are kept in the shared folder under the version of their tables
and settings, because every explanation and triage job, in this session or a
later one, scores with the same models.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions import labels
from flowlens.models import gbt, iforest, store
from flowlens.operators import evaluate, features, sampling, scaling
from flowlens.operators.common import sorted_top_k_structs, top_rows
from flowlens.operators.scores import CUTOFF_PERCENTILE
from flowlens.plans.labelled import labelled_flow_unify
from flowlens.session import scratch_path
from flowlens.sources.tables import read_table, table_path

SEED = 42

CLEAN = dict(n_trees=400, psi=100_000, contamination=0.005, max_train=200_000)
PER_PROTOCOL = dict(n_trees=300, psi=50_000, contamination=0.005, max_train=200_000, min_fallback=1000)
TWO_STAGE = dict(n_trees=300, psi=50_000, contamination=0.015, max_train=300_000)
RERANKER = dict(max_iter=700, step=0.03, depth=6, subsample=0.8, feature_subset="0.8")
TOP_CANDIDATES = 350_000
NEGATIVES = 350_000
VALIDATION_SHARE = 0.25
HOLDOUT_SHARE = 0.3
RERANKER_ROWS = TWO_STAGE, TOP_CANDIDATES, NEGATIVES, VALIDATION_SHARE


@dataclass
class Forest:
    """A fitted scaler + forest: wide scaler parameters, tree table, and per model an offset and an alert cutoff."""
    features: list
    params: DataFrame
    trees: DataFrame
    offsets: dict
    key: str | None = None
    zeroed: dict = field(default_factory=dict)
    cutoffs: dict = field(default_factory=dict)

    def score(self, df: DataFrame, out: str = "if_score") -> DataFrame:
        """Append ``out`` = offset - score_samples (higher = more anomalous); raw features are kept."""
        scaled_names = [f"__s_{f}" for f in self.features]
        scaled = scaling.apply_robust_scaler(df, self.params, self.features, self.key, self.zeroed, prefix="__s_")
        ss = iforest.score(scaled, self.trees, scaled_names, self.key)
        if self.key:
            pairs = [x for k, v in self.offsets.items() for x in (F.lit(k), F.lit(v))]
            off = F.element_at(F.create_map(*pairs), F.col(self.key)) if pairs else F.lit(None).cast("double")
        else:
            off = F.lit(self.offsets["global"])
        return ss.select(*df.columns, (off - F.col("score_samples")).alias(out))


def fit_forest(train: DataFrame, feats: list[str], n_trees: int, psi: int, contamination: float,
               key: str | None = None, zeroed: dict | None = None, seed: int = SEED) -> Forest:
    """Fit median/IQR scaling and an isolation forest per model on ``train`` (already sampled)."""
    # A sample comes out of one task; spread over many, its rows are dealt to the trees and scored side by side.
    train = train.repartition(iforest.TREE_GROUPS, "row_no").persist(StorageLevel.MEMORY_AND_DISK)
    params = scaling.fit_robust_scaler_by(train, feats, key)
    params = train.sparkSession.createDataFrame(params.toPandas())
    scaled = scaling.apply_robust_scaler(train, params, feats, key, zeroed)
    path = scratch_path(train.sparkSession, "forest-trees")
    iforest.fit(scaled, feats, "row_no", key, n_trees, psi, seed).write.parquet(path)
    trees = train.sparkSession.read.parquet(path)
    ss = iforest.score(scaled, trees, feats, key)
    levels = {(r[key] if key else "global"): r
              for r in iforest.offsets(ss, contamination, 1 - CUTOFF_PERCENTILE, key).collect()}
    train.unpersist()
    return Forest(feats, params, trees, {k: r["offset"] for k, r in levels.items()}, key, zeroed or {},
                  {k: r["cutoff"] for k, r in levels.items()})


def fit_on_sample(rows: DataFrame, feats: list[str], max_train: int, **settings) -> Forest:
    """A single forest fitted on up to ``max_train`` of ``rows``, which are computed once for all steps of the sampling."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    forest = fit_forest(sampling.sample_exact(rows, max_train, "row_no", SEED), feats, **settings)
    rows.unpersist()
    return forest


def _kept_forest(spark: SparkSession, root: str, name: str, settings, fit) -> Forest:
    return store.kept(spark, root, name, settings, lambda path: save_forest(fit(), path),
                      lambda path: load_forest(spark, path))


# ---------- clean forest ----------

def benign_training_sample(spark: SparkSession, root: str, n: int = CLEAN["max_train"]) -> DataFrame:
    """Up to ``n`` clean benign flows, uniform over the whole table, fixed by the seed."""
    feats = features.clean_flow_features(labelled_flow_unify(spark, root))
    return sampling.sample_exact(feats.where(F.col("clean_train") == 1), n, "row_no", SEED).select(
        "row_no", "label_bin")


def clean_forest(spark: SparkSession, root: str) -> Forest:
    def fit():
        feats = features.clean_flow_features(labelled_flow_unify(spark, root))
        return fit_on_sample(feats.where(F.col("clean_train") == 1), features.CLEAN_FEATURES, **CLEAN)
    return _kept_forest(spark, root, "clean-forest", CLEAN, fit)


def isoforest_clean_train(spark: SparkSession, root: str) -> DataFrame:
    """Clean-forest anomaly score, contamination flag and F1-best flag for every unified flow."""
    forest = clean_forest(spark, root)
    feats = features.clean_flow_features(labelled_flow_unify(spark, root))
    scored = forest.score(feats.select("row_no", "label_bin", *features.CLEAN_FEATURES), "anomaly_score")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    best = evaluate.pr_auc_best_f1(scored.withColumn("__g", F.lit(1)), ["__g"], "label_bin", "anomaly_score")
    thr = best.agg(F.max("best_threshold").alias("best_threshold"))  # one row, null if no row is malicious
    out = scored.crossJoin(F.broadcast(thr))
    return out.select("row_no", "label_bin", "anomaly_score",
                      (F.col("anomaly_score") > 0).cast("int").alias("if_flag"),
                      F.coalesce((F.col("anomaly_score") >= F.col("best_threshold")).cast("int"), F.lit(0))
                      .alias("best_f1_flag"))


# ---------- per-protocol forests ----------

def protocol_training_rows(benign: DataFrame) -> DataFrame:
    """Benign rows to fit on: a bounded sample per protocol model, and one of all protocols for 'fallback'."""
    own = sampling.sample_exact(benign.where(F.col("model_key") != "fallback"), PER_PROTOCOL["max_train"], "row_no",
                                SEED, group=["model_key"])
    if benign.count() < PER_PROTOCOL["min_fallback"]:
        return own
    return own.unionByName(sampling.sample_exact(benign, PER_PROTOCOL["max_train"], "row_no", SEED).withColumn(
        "model_key", F.lit("fallback")))


def fit_protocol_forests(train: DataFrame) -> Forest:
    """A forest per model_key of ``train``, without the features that don't vary among the model's rows."""
    every = train.where(F.col("model_key") == "fallback")
    screened = scaling.variance_screen(train.where(F.col("model_key") != "fallback"), features.PER_PROTOCOL_FEATURES
                                       ).where(F.col("model_key") != "fallback")
    if not every.isEmpty():
        screened = screened.unionByName(scaling.variance_screen(every, features.PER_PROTOCOL_FEATURES))
    zeroed: dict = {}
    for r in screened.where(F.col("dropped") == 1).collect():
        zeroed.setdefault(r["model_key"], []).append(r["feature"])
    return fit_forest(train, features.PER_PROTOCOL_FEATURES, PER_PROTOCOL["n_trees"], PER_PROTOCOL["psi"],
                      PER_PROTOCOL["contamination"], key="model_key", zeroed=zeroed)


def per_protocol_forest(spark: SparkSession, root: str) -> Forest:
    def fit():
        feats = features.per_protocol_features(labelled_flow_unify(spark, root))
        return fit_protocol_forests(protocol_training_rows(feats.where(F.col("label_bin") == 0)))
    return _kept_forest(spark, root, "protocol-forests", PER_PROTOCOL, fit)


def isoforest_per_protocol(spark: SparkSession, root: str) -> DataFrame:
    """Score of every unified flow under its own protocol's forest (or the fallback)."""
    forest = per_protocol_forest(spark, root)
    feats = features.per_protocol_features(labelled_flow_unify(spark, root))
    scored = forest.score(feats.select("row_no", "label_bin", "model_key", *features.PER_PROTOCOL_FEATURES))
    return scored.select("row_no", F.col("protocol").cast("bigint").alias("protocol_num"), "label_bin", "model_key",
                         "if_score", (F.col("if_score") > 0).cast("int").alias("if_pred"))


def per_protocol_reports(scored: DataFrame) -> DataFrame:
    """Classification reports per model key and over all covered rows ('global')."""
    rows = scored.where(F.col("if_score").isNotNull())
    per = evaluate.classification_report(evaluate.confusion_cells(rows, ["model_key"], "label_bin", "if_pred"),
                                         ["model_key"])
    glob = evaluate.classification_report(
        evaluate.confusion_cells(rows.withColumn("model_key", F.lit("global")), ["model_key"], "label_bin", "if_pred"),
        ["model_key"])
    return per.unionByName(glob)


def judge_protocol_forests(rows: DataFrame, train: DataFrame, forest: Forest) -> DataFrame:
    """Per model that scores any of ``rows``: its training rows, dropped features, threshold and hold-out figures.

    ``rows`` have model_key, label_bin, if_score and held_out. The threshold is picked on the rows not held out, where
    it gives the highest F1; without malicious ones there, a score above 0 counts, the forest's own limit.
    """
    known = evaluate.best_cutoff(rows.where(~F.col("held_out")), ["model_key"], "label_bin", "if_score")
    limit = F.coalesce("threshold", F.lit(sys.float_info.min))  # the least score above 0
    judged = rows.join(F.broadcast(known), on="model_key", how="left").withColumn(
        "flag", F.when(F.col("held_out"), (F.col("if_score") >= limit).cast("int")))
    figures = evaluate.flag_scores(judged, ["model_key"], "label_bin", "flag")
    counts = judged.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label_bin") == 1).alias("n_malicious"),
        F.max(F.coalesce("threshold", F.lit(0.0))).alias("threshold"), F.count_if("held_out").alias("holdout_rows"))
    dropped = rows.sparkSession.createDataFrame(
        [(key, sorted(forest.zeroed.get(key, []))) for key in forest.offsets], "model_key string, dropped_features array<string>")
    fitted = train.groupBy("model_key").agg(F.count(F.lit(1)).alias("train_rows"))
    zero = F.lit(0.0)
    return (counts.join(F.broadcast(fitted), on="model_key").join(F.broadcast(dropped), on="model_key")
            .join(F.broadcast(figures), on="model_key").select(
        "model_key", "n_rows", "n_malicious", "train_rows", "dropped_features", "threshold", "holdout_rows",
        *[F.coalesce(c, zero).alias(c) for c in ("precision", "recall", "f1")]))


def per_protocol_forest_report(spark: SparkSession, root: str) -> DataFrame:
    """How well each protocol's forest finds malicious flows that neither it nor its threshold has seen.

    30 % of the rows of each model and class are held out. The models, their thresholds and the report are kept
    in the shared folder until the tables change.
    """
    def make(base: str) -> None:
        feats = features.per_protocol_features(labelled_flow_unify(spark, root))
        sampling.quantile_split(feats, "row_no", ["model_key", "label_bin"], HOLDOUT_SHARE, SEED).withColumnRenamed(
            "__in", "held_out").write.parquet(f"{base}/rows")
        rows = spark.read.parquet(f"{base}/rows")
        protocol_training_rows(rows.where(~F.col("held_out") & (F.col("label_bin") == 0))).write.parquet(
            f"{base}/train")
        train = spark.read.parquet(f"{base}/train")
        forest = fit_protocol_forests(train)
        forest.score(rows).where(F.col("if_score").isNotNull()).select(
            "model_key", "label_bin", "held_out", "if_score").write.parquet(f"{base}/scored")
        judge_protocol_forests(spark.read.parquet(f"{base}/scored"), train, forest).write.parquet(f"{base}/report")
        report = spark.read.parquet(f"{base}/report")
        forest.cutoffs = dict.fromkeys(forest.offsets, 0.0) | {r["model_key"]: r["threshold"] for r in report.collect()}
        save_forest(forest, f"{base}/models")

    return store.kept(spark, root, "protocol-report", (PER_PROTOCOL, HOLDOUT_SHARE), make,
                      lambda base: spark.read.parquet(f"{base}/report"))


# ---------- two-stage forest + reranker ----------

def two_stage_forest(spark: SparkSession, root: str) -> Forest:
    def fit():
        feats = features.two_stage_features(labelled_flow_unify(spark, root))
        return fit_on_sample(feats.where(F.col("label_bin") == 0), features.TWO_STAGE_FEATURES, **TWO_STAGE)
    return _kept_forest(spark, root, "two-stage-forest", TWO_STAGE, fit)


def forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Two-stage features of every flow with its forest score and flag, scored once and kept as a table."""
    def make(path: str) -> None:
        feats = features.two_stage_features(labelled_flow_unify(spark, root))
        two_stage_forest(spark, root).score(feats).withColumn(
            "if_flag", (F.col("if_score") > 0).cast("int")).write.parquet(path)

    return store.kept(spark, root, "forest-scores", TWO_STAGE, make, spark.read.parquet)


def reranker_training_rows(scored: DataFrame, score_col: str = "if_score", seed: int = SEED,
                           top: int = TOP_CANDIDATES, negatives: int = NEGATIVES) -> DataFrame:
    """Positives among the ``top`` highest forest scores plus uniform benign negatives, 25 % validation each."""
    cand = top_rows(scored, top, score_col, "row_no")
    pos = cand.where(F.col("label_bin") == 1).select("row_no", "label_bin", F.lit("positive").alias("role"))
    neg = sampling.sample_exact(scored.where(F.col("label_bin") == 0).select("row_no", "label_bin"), negatives,
                                "row_no", seed).withColumn("role", F.lit("negative"))
    rows = pos.unionByName(neg)
    marked = sampling.quantile_split(rows, "row_no", ["role"], VALIDATION_SHARE, seed)
    return marked.withColumn("split", F.when(F.col("__in"), "validation").otherwise("train")).drop("__in")


def reranker_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Reranker training rows built from the exported two-stage scores (one per flow, highest score)."""
    u = labelled_flow_unify(spark, root)
    exp = read_table(spark, table_path(root, "score_exports")).where(F.col("detector") == "two_stage")
    exp = exp.select("row_no", F.when(F.isnan("if_score"), F.lit(None)).otherwise(F.col("if_score")).alias("s"))
    best = exp.groupBy("row_no").agg(F.max("s").alias("if_score"))
    rows = best.join(u.select("row_no", "label"), on="row_no", how="inner").select(
        "row_no", "if_score", labels.strict_benign("label").alias("label_bin"))
    return reranker_training_rows(rows).select("row_no", "label_bin", "role", "split")


def reranker_rows(spark: SparkSession, root: str) -> DataFrame:
    """The training and validation rows of the reranker with their features, kept as a table."""
    def make(path: str) -> None:
        scored = forest_scores(spark, root)
        scored.join(reranker_training_rows(scored).select("row_no", "split"), on="row_no").withColumn(
            "validation", F.col("split") == "validation").write.parquet(path)

    return store.kept(spark, root, "reranker-rows", RERANKER_ROWS, make, spark.read.parquet)


def classes(rows: DataFrame) -> set:
    return {r["label_bin"] for r in rows.select("label_bin").distinct().collect()}


def reranker(spark: SparkSession, root: str):
    def make(path: str) -> None:
        gbt.fit_to(path, reranker_rows(spark, root), features.TWO_STAGE_FEATURES, "label_bin", seed=SEED,
                   validation="validation", **RERANKER)

    return store.kept(spark, root, "reranker", (RERANKER_ROWS, RERANKER), make, gbt.load)


def two_stage_rerank(spark: SparkSession, root: str) -> DataFrame:
    """Forest score, flag, reranker probability and prediction for every unified flow."""
    model = reranker(spark, root)
    scored = gbt.predict(model, forest_scores(spark, root), features.TWO_STAGE_FEATURES, "rerank_score",
                         "rerank_pred")
    return scored.select("row_no", "label_bin", "if_score", "if_flag", "rerank_score", "rerank_pred")


def forest_score_table(spark: SparkSession, root: str) -> DataFrame:
    """Every unified flow with its measures and two-stage scores.

    Without benign flows there is no forest, and without both classes no reranker; their columns are NULL then.
    """
    unified = labelled_flow_unify(spark, root)
    found = classes(unified.select(labels.strict_benign("label").alias("label_bin")))
    missing = {"if_score": "double", "if_flag": "int", "rerank_score": "double", "rerank_pred": "int"}
    if 0 not in found:
        scored = unified.select("row_no", labels.strict_benign("label").alias("label_bin"))
    elif classes(reranker_rows(spark, root)) != {0, 1}:
        scored = forest_scores(spark, root).select("row_no", "label_bin", "if_score", "if_flag")
    else:
        scored = two_stage_rerank(spark, root)
    for name, kind in missing.items():
        if name not in scored.columns:
            scored = scored.withColumn(name, F.lit(None).cast(kind))
    return unified.join(scored, on="row_no").select(*unified.columns, "label_bin", *missing)


def holdout_precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Precision at K of the reranker on the validation rows that no tree was fitted on.

    Without flows of both classes there is no reranker: counts are 0 and the precision is NULL.
    """
    unified = labelled_flow_unify(spark, root).select(labels.strict_benign("label").alias("label_bin"))
    if classes(unified) == {0, 1} and classes(reranker_rows(spark, root)) == {0, 1}:
        rows = gbt.predict(reranker(spark, root), reranker_rows(spark, root).where("validation"),
                           features.TWO_STAGE_FEATURES, "rerank_score")
    else:
        rows = unified.where(F.lit(False)).select("label_bin", F.lit(0).alias("row_no"), F.lit(0.0).alias("rerank_score"))
    place = F.row_number().over(Window.orderBy(F.col("rerank_score").desc(), F.col("row_no").asc()))
    malicious = F.col("label_bin") == 1
    sums = rows.withColumn("__r", place).agg(
        F.count(F.lit(1)).alias("n_validation"), F.count_if(malicious).alias("n_malicious"),
        F.array(*[F.struct(F.lit(k).alias("k"), F.count_if(malicious & (F.col("__r") <= k)).alias("hits"))
                  for k in (100, 500, 1000, 5000)]).alias("at"))
    n = F.least(F.col("k").cast("bigint"), F.col("n_validation"))
    return sums.select("n_validation", "n_malicious", F.inline("at")).select(
        "k", "n_validation", "n_malicious", n.alias("n"), F.when(n > 0, F.col("hits") / n).alias("precision"))


def append_precision_history(figures: DataFrame, path: str) -> None:
    """Add the figures of a training run, with the time, to those of earlier runs."""
    figures.withColumn("trained_at", F.current_timestamp()).write.mode("append").parquet(path)


def save_forest(forest: Forest, path: str) -> None:
    """Everything that scoring needs, in a new folder: scaler parameters, settings, and the trees in a folder a model."""
    spark = forest.params.sparkSession
    forest.params.write.parquet(f"{path}/scaler")
    forest.trees.repartition("model_key").write.partitionBy("model_key").parquet(f"{path}/trees")
    spark.createDataFrame([(forest.features, forest.key)], "features array<string>, key string").write.parquet(
        f"{path}/inputs")
    models = [(k, float(offset), float(forest.cutoffs[k]), forest.zeroed.get(k, []))
              for k, offset in forest.offsets.items()]
    spark.createDataFrame(models, "model string, offset double, cutoff double, zeroed array<string>").write.parquet(
        f"{path}/models")


def load_forest(spark: SparkSession, path: str) -> Forest:
    """The forest that :func:`save_forest` wrote; it gives the same scores."""
    inputs, models = spark.read.parquet(f"{path}/inputs").first(), spark.read.parquet(f"{path}/models").collect()
    trees = spark.read.schema(iforest.TREE_SCHEMA).parquet(f"{path}/trees").select(*iforest.TREE_SCHEMA.names)
    return Forest(inputs["features"], spark.read.parquet(f"{path}/scaler"), trees,
                  {m["model"]: m["offset"] for m in models}, inputs["key"],
                  {m["model"]: m["zeroed"] for m in models if m["zeroed"]}, {m["model"]: m["cutoff"] for m in models})


# ---------- explanations of the two-stage alerts ----------

def top_reranked(spark: SparkSession, root: str, n: int) -> DataFrame:
    ranked = two_stage_rerank(spark, root)
    order = [F.col("rerank_score").desc(), F.col("row_no").asc()]
    top = ranked.orderBy(*order).limit(n)
    return top.withColumn("top_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))


def if_ablation_explain(spark: SparkSession, root: str, n: int = 2000, k: int = 10) -> DataFrame:
    """Forest-score change when each feature of a top alert is reset to its benign median."""
    forest = two_stage_forest(spark, root)
    feats = features.two_stage_features(labelled_flow_unify(spark, root))
    med = scaling.benign_profile(feats.where(F.col("label_bin") == 0), features.TWO_STAGE_FEATURES)
    medians = {r["feature"]: r["median"] for r in med.collect()}
    top = top_reranked(spark, root, n).select("top_index", "row_no").join(feats, on="row_no")
    base = top.withColumn("__f", F.lit(None).cast("string"))
    variants = top.select("*", F.explode(F.array(*[F.lit(f) for f in features.TWO_STAGE_FEATURES])).alias("__f"))
    for f in features.TWO_STAGE_FEATURES:
        variants = variants.withColumn(f, F.when(F.col("__f") == f, F.lit(medians[f])).otherwise(F.col(f)))
    allrows = base.unionByName(variants)
    s = forest.score(allrows, "s").select("top_index", "row_no", "__f", "s")
    base_s = s.where(F.col("__f").isNull()).select("top_index", "row_no", F.col("s").alias("base_score"))
    deltas = s.where(F.col("__f").isNotNull()).join(base_s, on=["top_index", "row_no"]).select(
        "top_index", F.struct(F.col("__f").alias("feature"), (F.col("s") - F.col("base_score")).alias("delta")).alias(
            "e"))
    grouped = deltas.groupBy("top_index").agg(F.collect_list("e").alias("all"))
    return base_s.join(grouped, on="top_index").select(
        "top_index", "row_no", "base_score", sorted_top_k_structs(F.col("all"), "delta", k).alias("deltas"))
