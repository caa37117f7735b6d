"""Case conversion agrees with Spark's own for every kind of text, and plain text doesn't need Spark's."""

from pyspark.sql import functions as F

from flowlens.functions import text
from flowlens.operators import features


def test_case_is_that_of_spark(spark):
    texts = ["Benign", " normal ", "Web Attack – XSS", "Web Attack � XSS", "straße", "benıgn", "ǆ", "ⅰ", "",
             "a\nbé", " \u0085x", "ⓐ", "ͅ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    t = F.col("t")
    for row in rows.select(text.upper(t).alias("a"), F.upper(t).alias("b"), text.lower(t).alias("c"), F.lower(t).alias("d")).collect():
        assert (row.a, row.c) == (row.b, row.d)


def test_labels_of_common_exports_are_plain(spark):
    """Only texts with letters beyond ASCII wait for Spark's tables."""
    rows = spark.createDataFrame([("Web Attack – XSS", True), ("Web Attack � XSS", True), ("", True), ("café", False)],
                                 "t string, plain boolean")
    assert rows.where(F.col("t").rlike(text.PLAIN) != F.col("plain")).count() == 0


def test_feature_plans_stay_small(spark):
    """Nested expressions once repeated a rate for every case of the steps around it."""
    row = {m: 1.0 for m in features.MEASURES} | {"row_no": 1, "protocol": "tcp", "label": "BENIGN"}
    table = spark.createDataFrame([row]).repartition(1)
    for make in (features.two_stage_features, features.clean_flow_features):
        plan = make(table)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("/") < 40
