"""URL filter: rules by domain and path, and a classifier of character n-grams for what no rule covers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict (allow or block) for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Lengths of the n-grams, and the columns they are hashed to.
GRAMS, FEATURES = (3, 4), 1 << 16


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null. Rules are a short, hand-kept list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from."""

    def grams(mark: str, side: Column, n: int) -> Column:
        side = F.concat(F.lit("^"), side, F.lit("$"))
        starts = F.when(F.char_length(side) >= n, F.sequence(F.lit(1), F.char_length(side) - n + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.concat(F.lit(mark), F.substring(side, i, F.lit(n))))

    return F.array_distinct(F.concat(*[grams(mark, side, n) for mark, side in (("h", host_of(url)), ("p", path_of(url)))
                                       for n in GRAMS]))


def train(labelled: DataFrame, regularisation: float = 0.01) -> PipelineModel:
    """Fit the classifier on a small table of url and bad (0 or 1). Rows with a null label are left out."""
    features = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=FEATURES, binary=True)
    rows = (labelled.where("bad is not null").select(_grams(F.col("url")).alias("__grams"),
                                                     F.col("bad").cast("double").alias("__bad")).coalesce(1))
    model = LogisticRegression(featuresCol="__features", labelCol="__bad", predictionCol="__verdict",
                               rawPredictionCol="__raw", probabilityCol="__odds", regParam=regularisation)
    return PipelineModel([features, model.fit(features.transform(rows))])


def judge(pages: DataFrame, model: PipelineModel, rules: list[Rule], threshold: float = 0.5,
          url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (null if none fits), score (the classifier's) and verdict, allow or block.

    A url that is null or has no ``://`` has an empty host and path; no rule fits it and the classifier judges it
    as it would any other. Columns with the names of added ones are replaced. An empty table gives an empty result.
    """
    added = ["host", "path", "rule", "verdict", "score"]
    pages = pages.drop(*[c for c in added if c in pages.columns and c != url])
    scored = model.transform(pages.withColumn("__grams", _grams(F.col(url))))
    return (scored.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
            .withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("rule", F.col("__rule.rule"))
            .withColumn("score", vector_to_array("__odds")[1])
            .withColumn("verdict", F.coalesce("__rule.verdict", F.when(F.col("score") > threshold, "block")
                                              .otherwise("allow")))
            .select(*pages.columns, *[c for c in added if c not in pages.columns]))
