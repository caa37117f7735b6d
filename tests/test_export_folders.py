"""Folders of exports with unlike files, files joined line by line, and the report on protocol forests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlens.operators.positions import merge_by_position, read_numbered
from flowlens.plans import forests


def test_lines_are_joined_by_position_or_refused(spark, tmp_path):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.floor(F.col("id") / 10)).alias("v"), "id")
    for name, pieces in (("left", 7), ("right", 3)):
        rows.repartitionByRange(pieces, "id").sortWithinPartitions("id").select(
            *(["v"] if name == "left" else [F.col("id").alias("w")])).write.parquet(str(tmp_path / name))
    left, right = (read_numbered(spark, str(tmp_path / name)) for name in ("left", "right"))
    found = merge_by_position(left, right).orderBy("position").collect()
    assert list(map(tuple, found)) == [(i, i // 10 if i % 3 else None, i) for i in range(1000)]
    with pytest.raises(ValueError, match="1000 and 999"):
        merge_by_position(left, right.where("position < 999"))


def test_protocol_forests_are_judged_on_rows_they_have_not_seen(spark):
    # threshold 3: two hits and one false alarm (F1 0.8) beat threshold 4 (one hit, F1 0.67)
    seen = [("6", 1, False, 4.0), ("6", 0, False, 3.5), ("6", 1, False, 3.0), ("6", 0, False, 1.0),
            ("fallback", 0, False, 0.2)]
    held = [("6", 1, True, 3.0), ("6", 1, True, 2.9), ("6", 0, True, 9.0), ("6", 0, True, 0.0),
            ("fallback", 1, True, 0.1), ("fallback", 0, True, 0.0)]
    rows = spark.createDataFrame(seen + held, "model_key string, label_bin int, held_out boolean, if_score double")
    train = rows.where("label_bin = 0 and not held_out")
    forest = forests.Forest([], None, None, {"6": 0.0, "17": 0.0, "fallback": 0.0}, "model_key", {"6": ["protocol", "a"]})
    found = forests.judge_protocol_forests(rows, train, forest).orderBy("model_key").collect()
    assert list(map(tuple, found)) == [("6", 8, 4, 2, ["a", "protocol"], 3.0, 4, 0.5, 0.5, 0.5),
                                       ("fallback", 3, 1, 1, [], 0.0, 2, 1.0, 1.0, 1.0)]
