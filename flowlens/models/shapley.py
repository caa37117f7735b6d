"""Interventional Shapley values of boosted trees, exact for a given background sample.

A leaf covers a box: one interval per feature on its path. Between an explained row x and a
background row z, only two facts per path feature matter: whether x lies in the interval and
whether z does. The Shapley value of such a game has a closed form, so for each leaf it is
enough to count how many background rows lie in which of its intervals. The work per
explained row then doesn't depend on the size of the background.
"""

from __future__ import annotations

from math import factorial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flowlens.session import scratch_path, ship_library

# Leaves and rows handled at once; they bound the memory of a task.
LEAVES = 512
ROWS = 1024
# Tasks that share the background's rows.
TASKS = 16


def leaf_boxes(model: GBTClassificationModel, spark):
    """(feature, low, high) of every leaf's intervals, padded with feature -1, and the margin each leaf adds."""
    import numpy as np

    path = scratch_path(spark, "boosted-trees")
    model.write().save(path)  # the public way to read a model's nodes
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    by_tree: dict = {}
    for node in nodes:
        by_tree.setdefault(node["treeID"], {})[node["id"]] = node
    leaves = []
    for tree, weight in enumerate(model.treeWeights):
        open_nodes = [(0, {})]
        while open_nodes:
            number, box = open_nodes.pop()
            node = by_tree[tree][number]
            if node["leftChild"] < 0:
                leaves.append((box, 2 * weight * node["prediction"]))  # the log-odds are twice the weighted sum
                continue
            feature, cut = node["featureIndex"], node["leftCategoriesOrThreshold"][0]
            low, high = box.get(feature, (-np.inf, np.inf))
            open_nodes += [(node["leftChild"], box | {feature: (low, min(high, cut))}),
                           (node["rightChild"], box | {feature: (max(low, cut), high)})]
    width = max(1, max(len(box) for box, _ in leaves))
    feature = np.full((len(leaves), width), -1)
    low, high = np.full(feature.shape, -np.inf), np.full(feature.shape, np.inf)
    for i, (box, _) in enumerate(leaves):
        for k, (f, (a, b)) in enumerate(box.items()):
            feature[i, k], low[i, k], high[i, k] = f, a, b
    return feature, low, high, np.array([value for _, value in leaves])


class Intervals:
    """The intervals of some leaves, by the bins that their borders part each feature into.

    A row's bin per feature tells at once in which intervals of all leaves it lies. A value that isn't a number lies above
    every border, as in the trees.
    """

    def __init__(self, feature, low, high):
        import numpy as np

        self.leaves, self.cells = len(feature), 1 << feature.shape[1]
        kind = np.min_scalar_type(self.cells - 1)
        powers = 1 << np.arange(feature.shape[1])
        self.always = ((feature < 0) * powers).sum(axis=1).astype(kind)
        self.tables = []
        for f in np.unique(feature[feature >= 0]).tolist():
            borders = np.unique(np.concatenate([low[feature == f], high[feature == f]]))
            borders = borders[np.isfinite(borders)]
            table = np.zeros((len(borders) + 1, self.leaves), kind)
            place = np.arange(len(borders) + 1)[:, None]
            for k in range(feature.shape[1]):
                own = np.flatnonzero(feature[:, k] == f)
                above = np.searchsorted(borders, low[own, k], side="right")
                table[:, own] |= ((place >= above) & (place <= np.searchsorted(borders, high[own, k]))).astype(kind) << kind.type(k)
            self.tables.append((f, borders, table))

    def cells_of(self, x):
        """Per row and leaf the place of its cell; bit k of a cell says that the row lies in the leaf's interval k."""
        import numpy as np

        bits = np.tile(self.always, (len(x), 1))
        for f, borders, table in self.tables:
            bits |= table[np.searchsorted(borders, x[:, f])]
        return bits + np.arange(self.leaves) * self.cells


def _parts(feature, low, high):
    return [(part, Intervals(feature[part], low[part], high[part]))
            for part in (slice(i, i + LEAVES) for i in range(0, len(feature), LEAVES))]


def _seen(background: DataFrame, boxes, features: list[str]):
    """[leaf, cell]: how many background rows lie there. Tasks count their own rows, and Spark adds the counts up."""
    import numpy as np
    import pandas as pd

    shared = background.sparkSession.sparkContext.broadcast(boxes)
    cells = 1 << boxes[0].shape[1]

    def count(batches):
        parts, found = _parts(*shared.value), None
        for batch in batches:
            x = batch[features].to_numpy(dtype=float)
            found = found or [np.zeros(own.leaves * cells, np.int64) for _, own in parts]
            for start in range(0, len(x), ROWS):
                for total, (_, own) in zip(found, parts):
                    total += np.bincount(own.cells_of(x[start:start + ROWS]).ravel(), minlength=len(total))
        if found:
            yield pd.DataFrame({"part": range(len(found)), "seen": [total.tobytes() for total in found]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(own, np.int64) for own in rows["seen"])
        return pd.DataFrame({"part": rows["part"][:1], "seen": [total.tobytes()]})

    spread = background.select(*features).repartition(TASKS)
    counts = spread.mapInPandas(count, "part int, seen binary").groupBy("part").applyInPandas(add, "part int, seen binary")
    return np.concatenate([np.frombuffer(r["seen"], np.int64) for r in sorted(counts.collect())]).reshape(-1, cells)


def _shares(width: int):
    """[bits of x, bits of z, k]: the share of a leaf's value that interval k's feature gets."""
    import numpy as np

    out = np.zeros((1 << width, 1 << width, width))
    for a in range(1 << width):
        for b in range(1 << width):
            if a | b != (1 << width) - 1:
                continue  # some interval holds neither row, so no mix of the two reaches the leaf
            p, q = (a & ~b).bit_count(), (b & ~a).bit_count()
            for k in range(width):
                if a >> k & 1 and not b >> k & 1:
                    out[a, b, k] = factorial(p - 1) * factorial(q) / factorial(p + q)
                elif b >> k & 1 and not a >> k & 1:
                    out[a, b, k] = -factorial(p) * factorial(q - 1) / factorial(p + q)
    return out


def explain(rows: DataFrame, background: DataFrame, model: GBTClassificationModel, features: list[str],
            out: str = "shap") -> DataFrame:
    """Append ``out``: per feature its Shapley value for the log-odds of class 1, in the order of ``features``.

    They sum to the row's log-odds minus the mean log-odds of ``background``, a sample of bounded size that must not
    be empty. The trees and, per leaf, the counts of background rows are broadcast; both are bounded by the model.
    """
    import numpy as np
    import pandas as pd

    spark = rows.sparkSession
    ship_library(spark)
    *boxes, value = leaf_boxes(model, spark)
    shared = spark.sparkContext.broadcast((boxes, value, _seen(background, boxes, features)))

    def run(batches):
        boxes, value, seen = shared.value
        feature, n = boxes[0], seen[0].sum()
        parts, shares = _parts(*boxes), _shares(feature.shape[1])
        for batch in batches:
            x = batch[features].to_numpy(dtype=float)
            phi = np.zeros((len(x), len(features)))
            for part, own in parts:
                gains = [((seen[part] @ shares[:, :, k].T) * value[part, None] / n).ravel() for k in range(feature.shape[1])]
                for start in range(0, len(x), ROWS):
                    cells = own.cells_of(x[start:start + ROWS])
                    for k, gain in enumerate(gains):
                        phi[start:start + ROWS] += gain[cells] @ (feature[part, k, None] == np.arange(len(features))).astype(float)
            yield batch.assign(**{out: pd.Series(list(phi), index=batch.index)})

    schema = T.StructType(rows.schema.fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    return rows.mapInPandas(run, schema)
