"""Isolation forest (Liu, Ting and Zhou, 2008) trained and applied as Spark jobs.

Fit: every tree gets its own uniform subsample of psi rows. The training rows of
a model, a sample of bounded size, are dealt to TREE_GROUPS groups of trees, so
the shuffle carries them once per group, not once per tree. Each group builds
its trees with NumPy, level by level, in ``applyInPandas``; all models (e.g. one
per protocol) are built in the same job. A tree is returned as one row of flat
arrays.

Score: the model table (T rows of arrays) is broadcast and every partition
walks all trees for a batch of rows at once in ``mapInPandas``.
``score_samples`` = -2^(-E[h(x)]/c(psi)); ``offset`` is the contamination
percentile of the training scores, and the anomaly score is
``offset - score_samples`` (higher = more anomalous, > 0 = flagged), the
convention of scikit-learn's ``-decision_function``.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import ship_library

EULER_GAMMA = 0.5772156649015329

#: Groups of trees that are grown side by side.
TREE_GROUPS = 32

TREE_SCHEMA = T.StructType([
    T.StructField("model_key", T.StringType()), T.StructField("tree_id", T.IntegerType()),
    T.StructField("psi", T.LongType()), T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())), T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())), T.StructField("leaf_value", T.ArrayType(T.DoubleType()))])


def average_path_length(n):
    """c(n): mean path length of an unsuccessful BST search; c(1) = 0, c(2) = 1."""
    import numpy as np

    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    m = n[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


def build_tree(x, rng, height_limit: int):
    """One isolation tree over matrix ``x`` (rows x features), built breadth first.

    Returns flat arrays (feature, threshold, left, right, leaf_value); leaves have
    feature -1 and leaf_value = depth + c(leaf size).
    """
    import numpy as np

    n, d = x.shape
    levels, n_nodes, depth = [], 1, 0
    rows, counts = np.arange(n), np.array([n])  # the rows of the open nodes, node by node
    while len(counts):
        starts = np.cumsum(counts) - counts
        xs = x[rows]
        mins = np.minimum.reduceat(xs, starts, axis=0)
        maxs = np.maximum.reduceat(xs, starts, axis=0)
        splittable = maxs > mins
        can = (counts > 1) & splittable.any(axis=1) & (depth < height_limit)
        keys = rng.random((len(counts), d)) * splittable
        at, f = np.arange(len(counts)), np.argmax(keys, axis=1)
        lo, hi = mins[at, f], maxs[at, f]
        thr = lo + rng.random(len(counts)) * (hi - lo)
        thr = np.where(thr >= hi, lo, thr)
        left = np.where(can, n_nodes + 2 * (np.cumsum(can) - 1), -1)
        levels.append((np.where(can, f, -1), np.where(can, thr, 0.0), left, np.where(can, left + 1, -1),
                       np.where(can, 0.0, depth + average_path_length(counts))))
        n_nodes += 2 * int(can.sum())
        seg = np.repeat(at, counts)
        child = 2 * (np.cumsum(can) - 1)[seg] + ~(xs[np.arange(len(rows)), f[seg]] <= thr[seg])
        rows, child = rows[can[seg]], child[can[seg]]
        rows = rows[np.argsort(child, kind="stable")]
        counts = np.bincount(child, minlength=2 * int(can.sum()))
        depth += 1
    return tuple(np.concatenate(column).astype(kind) for column, kind in zip(
        zip(*levels), (np.int32, float, np.int32, np.int32, float)))


def fit(train: DataFrame, features: list[str], id_col: str = "row_no", key: str | None = None, n_trees: int = 100,
        psi: int = 256, seed: int = 42) -> DataFrame:
    """Fit one forest per value of ``key`` (or a single forest); returns the tree table.

    ``train`` holds the (already scaled) feature columns. Features that are
    constant within a model are never split on, so callers exclude a feature
    from a model by setting it to a constant.
    """
    import numpy as np
    import pandas as pd

    data = train if key else train.withColumn("__model", F.lit("global"))
    k = key or "__model"
    data = data.select(F.col(k).cast("string").alias("model_key"), id_col, *features)
    groups = min(n_trees, TREE_GROUPS)
    dealt = data.withColumn("__group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # A column per tree of the group, as arrays would be taken apart row by row.
    orders = {f"__order{i}": F.pmod(F.xxhash64(F.col(id_col), F.col("__group") + i * groups, F.lit(seed)), F.lit(2 ** 53))
              for i in range(math.ceil(n_trees / groups))}
    dealt = dealt.repartition(2 * groups, "model_key", "__group").withColumns(orders)

    def grow(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        mk, first = str(key[0]), int(key[1])
        pdf = pdf.sort_values(id_col if pdf[id_col].is_unique else [id_col, *features])
        x = pdf[features].to_numpy(dtype=float)
        p = min(len(x), psi)
        height = int(math.ceil(math.log2(max(p, 2))))
        trees = []
        for i, t in enumerate(range(first, n_trees, groups)):
            own = x if p == len(x) else x[np.argsort(pdf[f"__order{i}"].to_numpy(), kind="stable")[:p]]
            rng = np.random.default_rng([seed, t, zlib.crc32(mk.encode())])
            trees.append((mk, t, p, *build_tree(own, rng, height)))
        return pd.DataFrame(trees, columns=TREE_SCHEMA.names)

    ship_library(train.sparkSession)
    return dealt.groupBy("model_key", "__group").applyInPandas(grow, TREE_SCHEMA)


def _pack(trees_pdf):
    """Trees of one model as arrays for vectorised traversal. A leaf leads to itself, whatever the row holds."""
    import numpy as np

    trees = []
    for row in trees_pdf.itertuples():
        feature, left = np.asarray(row.feature), np.asarray(row.left)
        leaf = feature < 0
        trees.append((np.where(leaf, 0, feature).astype(np.int16), np.where(leaf, np.inf, row.threshold),
                      np.where(leaf, np.arange(len(leaf)), left).astype(np.int32), np.asarray(row.leaf_value)))
    return trees, int(trees_pdf["psi"].iloc[0])


def path_lengths(x, packed):
    """Mean path length over all trees for every row of ``x``."""
    import numpy as np

    trees, psi = packed
    n, d = x.shape
    cells = np.where(np.isnan(x), np.inf, x).ravel()
    first = np.arange(n) * d
    total = np.zeros(n)
    for feature, threshold, left, value in trees:
        node = np.zeros(n, dtype=np.int32)
        for _ in range(math.ceil(math.log2(max(psi, 2)))):
            node = left[node] + ~(cells[first + feature[node]] <= threshold[node])  # right children follow left ones
        total += value[node]
    return total / len(trees)


# Largest tree table (in nodes) broadcast to scoring tasks.
MAX_BROADCAST_NODES = 50_000_000


def score(df: DataFrame, trees: DataFrame, features: list[str], key: str | None = None,
          out: str = "score_samples") -> DataFrame:
    """Append ``out`` = score_samples of each row under its own model (``key``) or the single model.

    The tree table is bounded by trees x nodes (checked against
    ``MAX_BROADCAST_NODES``) and broadcast; rows of a model without trees get NULL.
    """
    import numpy as np
    import pandas as pd

    spark = df.sparkSession
    tpdf = trees.toPandas()
    nodes = int(sum(len(f) for f in tpdf["feature"])) if len(tpdf) else 0
    if nodes > MAX_BROADCAST_NODES:
        raise ValueError(f"forest of {nodes} nodes exceeds the broadcast bound {MAX_BROADCAST_NODES}")
    models = {mk: _pack(g.sort_values("tree_id")) for mk, g in tpdf.groupby("model_key")}
    shared = spark.sparkContext.broadcast(models)
    k = key or "__model"
    data = df if key else df.withColumn("__model", F.lit("global"))
    schema = T.StructType(data.schema.fields + [T.StructField(out, T.DoubleType())])

    def run(batches):
        forests = shared.value
        for pdf in batches:
            res = np.full(len(pdf), np.nan)
            keys = pdf[k].astype(str).to_numpy()
            for mk, packed in forests.items():
                sel = keys == mk
                if sel.any():
                    x = pdf.loc[sel, features].to_numpy(dtype=float)
                    h = path_lengths(x, packed)
                    c = max(float(average_path_length([packed[1]])[0]), 1e-12)
                    res[sel] = -np.power(2.0, -h / c)
            pdf[out] = res
            yield pdf

    ship_library(spark)
    scored = data.mapInPandas(run, schema)
    scored = scored.withColumn(out, F.when(~F.isnan(out), F.col(out)))
    return scored if key else scored.drop("__model")


def offsets(train_scored: DataFrame, contamination: float, alert_share: float, key: str | None = None,
            col: str = "score_samples") -> DataFrame:
    """Per model ``offset``, the contamination percentile of the training score_samples, and ``cutoff``.

    The cutoff is the anomaly score that the share ``alert_share`` of the training rows reaches.
    """
    g = [key] if key else []
    return train_scored.groupBy(*g).agg(F.percentile(col, contamination).alias("offset"),
                                        F.percentile(col, alert_share).alias("__level")).select(
        *g, "offset", (F.col("offset") - F.col("__level")).alias("cutoff"))
