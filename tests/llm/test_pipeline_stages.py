"""The corpus pipeline on small documents: every stage takes effect, and odd rows pass through."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def folder(spark, data_root, tmp_path):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(300)
    text = " ".join(f"word{i}" for i in range(80))
    item = " ".join(f"question{i}" for i in range(20))
    # made-up documents: a copy, one that is mostly a benchmark item, an empty one, a null, a very short one
    made = [(-1, text), (-2, text), (-3, item + " " + " ".join(f"other{i}" for i in range(60))), (-4, ""), (-5, None),
            (-6, "too short")]
    made = spark.createDataFrame(made, "doc_id bigint, text string")
    rows.unionByName(made, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    benchmark.limit(1).select(*[F.lit(item).alias(c) if c == "text" else c for c in benchmark.columns]).write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(found.columns) and found.count() > 0
    ids = {r["doc_id"] for r in found.where("doc_id < 0").collect()}
    assert len(ids & {-1, -2}) <= 1 and not ids & {-3, -4, -5, -6}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    assert {r["doc_id"] for r in kept.where("doc_id < 0").collect()} == {-2}


def test_empty_tables_pass_through(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
