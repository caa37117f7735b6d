"""Alert explanations that need no model: z-scores against the benign profile and LOF."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.common import sorted_top_k_structs
from flowlens.session import ship_library


def zscores(alerts: DataFrame, feats: DataFrame, profile: DataFrame, features: list[str], k: int = 10) -> DataFrame:
    """Per alert the ``k`` features with largest |x - mean| / std (missing profile: mean 0, std 1)."""
    rows = alerts.select("top_index", "row_no").join(feats.select("row_no", *features), on="row_no", how="inner")
    long = rows.unpivot(["top_index", "row_no"], features, "feature", "x")
    prof = F.broadcast(profile.select("feature", "mean", "std"))
    z = long.join(prof, on="feature", how="left").select(
        "top_index", "row_no", F.struct(
            F.col("feature"),
            (F.abs(F.col("x") - F.coalesce("mean", F.lit(0.0))) / F.coalesce("std", F.lit(1.0))).alias("z")).alias("e"))
    grouped = z.groupBy("top_index", "row_no").agg(F.collect_list("e").alias("all"))
    return grouped.select("top_index", "row_no", sorted_top_k_structs(F.col("all"), "z", k).alias("top_z"))


NEIGHBOUR_SCHEMA = T.StructType([
    T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), T.StructField("dist", T.DoubleType()),
    T.StructField("r", T.IntegerType())])


# Largest point set whose coordinates are shipped to every task for exact neighbour search.
MAX_BROADCAST_POINTS = 100_000


def nearest_neighbours(points_pdf, id_col: str, vec_col: str, k: int, spark) -> DataFrame:
    """Exact k nearest other points (Euclidean; ties by lower id) for every point.

    The point set is a bounded top-N alert list (checked against
    ``MAX_BROADCAST_POINTS``): its matrix is broadcast once and every task ranks
    its share of query points against it with NumPy; only the k neighbours per
    point leave the task.
    """
    import numpy as np
    import pandas as pd

    if len(points_pdf) > MAX_BROADCAST_POINTS:
        raise ValueError(f"{len(points_pdf)} points exceed the broadcast bound {MAX_BROADCAST_POINTS}")
    ids = points_pdf[id_col].to_numpy(dtype=np.int64)
    mat = np.array([np.asarray(v, dtype=float) for v in points_pdf[vec_col]])
    shared = spark.sparkContext.broadcast((ids, mat))
    n_parts = max(1, min(64, len(ids) // 256))
    queries = spark.createDataFrame(pd.DataFrame({"a": ids}), "a long").repartition(n_parts)

    def rank(batches):
        all_ids, all_mat = shared.value
        pos = {int(x): i for i, x in enumerate(all_ids)}
        for batch in batches:
            q_ids = batch["a"].to_numpy(dtype=np.int64)
            out = []
            for i in range(0, len(q_ids), 256):
                chunk = q_ids[i:i + 256]
                block = all_mat[[pos[int(x)] for x in chunk]]
                d = np.sqrt(((block[:, None, :] - all_mat[None, :, :]) ** 2).sum(axis=2))
                for j, qid in enumerate(chunk):
                    mask = all_ids != qid
                    cand_ids, cand_d = all_ids[mask], d[j][mask]
                    order = np.lexsort((cand_ids, cand_d))[:k]
                    out.append(pd.DataFrame({"a": qid, "b": cand_ids[order], "dist": cand_d[order],
                                             "r": np.arange(1, len(order) + 1, dtype=np.int32)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    ship_library(spark)
    return queries.mapInPandas(rank, NEIGHBOUR_SCHEMA)


def local_outlier_factor(points: DataFrame, id_col: str, vec_col: str, k: int = 20) -> DataFrame:
    """LOF per point with k = min(k, N-1): mean neighbour lrd over own lrd (NULL when N < 2).

    ``points`` is a bounded alert set; it is fetched once, so the neighbour
    search does not recompute its lineage.
    """
    spark = points.sparkSession
    pdf = points.select(id_col, vec_col).toPandas()
    n = len(pdf)
    kk = min(k, n - 1)
    if kk < 1:
        return spark.createDataFrame([(int(x), None) for x in pdf[id_col]], "a long, lof double")
    nb = nearest_neighbours(pdf, id_col, vec_col, kk, spark)
    kdist = nb.groupBy("a").agg(F.max("dist").alias("kdist"))
    reach = nb.join(kdist.withColumnRenamed("a", "b").withColumnRenamed("kdist", "kd_b"), on="b").select(
        "a", "b", F.greatest("kd_b", "dist").alias("reach"))
    lrd = reach.groupBy("a").agg((1.0 / (F.avg("reach") + 1e-10)).alias("lrd"))
    nb_lrd = nb.join(lrd.withColumnRenamed("a", "b").withColumnRenamed("lrd", "lrd_b"), on="b")
    mean_nb = nb_lrd.groupBy("a").agg(F.avg("lrd_b").alias("m"))
    return mean_nb.join(lrd, on="a").select("a", (F.col("m") / F.col("lrd")).alias("lof"))
