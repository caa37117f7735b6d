"""Streaming jobs: same result as the batch jobs, and exactly once across a stop and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens.operators import scores
from flowlens.plans import detectors, labelled, streams
from flowlens.streaming import jobs, merging


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="flowlens-stream-")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_equals_export(spark, small):
    _same(streams.stream_score_compaction(spark, small), detectors.score_export_to_parquet(spark, small))


def test_timeline_equals_batch_minutes_with_flows(spark, small):
    expected = labelled.traffic_timeline(spark, small).where(F.col("flows") > 0)
    _same(streams.stream_traffic_timeline(spark, small), expected)


def test_compaction_restart_exactly_once(spark, small, run_dir):
    inbox = os.path.join(run_dir, "inbox")
    os.makedirs(inbox)
    rows = spark.read.parquet(os.path.join(small, "score_exports.parquet"))
    first, second = rows.where(F.col("row_no") % 2 == 0), rows.where(F.col("row_no") % 2 == 1)
    first.coalesce(1).write.parquet(os.path.join(run_dir, "part1"))
    second.coalesce(1).write.parquet(os.path.join(run_dir, "part2"))
    table, checkpoint = os.path.join(run_dir, "table"), os.path.join(run_dir, "checkpoint")

    def drop(part, name):
        src = [f for f in os.listdir(os.path.join(run_dir, part)) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(run_dir, part, src), os.path.join(inbox, name))

    drop("part1", "a.parquet")
    jobs.start_score_compaction(spark, inbox, table, checkpoint).awaitTermination()
    # A restart with no new input writes nothing more.
    jobs.start_score_compaction(spark, inbox, table, checkpoint).awaitTermination()
    _same(jobs.read_compacted_scores(spark, table), jobs.typed_scores(first))
    drop("part2", "b.parquet")
    jobs.start_score_compaction(spark, inbox, table, checkpoint).awaitTermination()
    _same(jobs.read_compacted_scores(spark, table), jobs.typed_scores(rows))


def test_timeline_late_lines_counted_after_restart(spark, run_dir):
    schema = "row_no bigint, Timestamp timestamp, Flow_Duration bigint, Label string"
    cic_dir, ctu_dir = os.path.join(run_dir, "cic"), os.path.join(run_dir, "ctu")
    ctu = spark.createDataFrame([(1, "2026-03-02 10:00:05", 1.0, "flow=Normal-V42")],
                                "row_no bigint, StartTime string, Dur double, Label string")
    ctu.withColumn("StartTime", F.to_timestamp("StartTime")).coalesce(1).write.parquet(os.path.join(ctu_dir, "b0"))
    early = spark.createDataFrame([(1, "2026-03-02 12:00:10", 5, "BENIGN"), (2, "2026-03-02 12:00:40", 7, "DDoS")],
                                  "row_no bigint, Timestamp string, Flow_Duration bigint, Label string")
    # Made-up lines: one two hours behind the newest time, inside the allowed lateness.
    late = spark.createDataFrame([(3, "2026-03-02 10:00:30", 2, "PortScan")],
                                 "row_no bigint, Timestamp string, Flow_Duration bigint, Label string")
    for name, df in (("b0", early), ("b1", late)):
        df.withColumn("Timestamp", F.to_timestamp("Timestamp")).selectExpr(
            *[c.split()[0] for c in schema.split(", ")]).coalesce(1).write.parquet(
            os.path.join(cic_dir, name))
    updates, checkpoint = os.path.join(run_dir, "updates"), os.path.join(run_dir, "checkpoint")
    cic_stream_root = os.path.join(run_dir, "cic_in")
    os.makedirs(cic_stream_root)

    def drop(batch):
        folder = os.path.join(cic_dir, batch)
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, src), os.path.join(cic_stream_root, f"{batch}.parquet"))

    drop("b0")
    jobs.start_traffic_timeline(spark, cic_stream_root, os.path.join(ctu_dir, "b0"), updates,
                                checkpoint).awaitTermination()
    drop("b1")
    jobs.start_traffic_timeline(spark, cic_stream_root, os.path.join(ctu_dir, "b0"), updates,
                                checkpoint).awaitTermination()
    got = {str(r["minute"]): (r["flows"], r["malicious"]) for r in jobs.read_timeline(spark, updates).collect()}
    assert got == {"2026-03-02 10:00:00": (2, 1), "2026-03-02 12:00:00": (2, 1)}


def test_minutes_leave_the_state_once_both_exports_have_gone_on(spark, run_dir):
    folders = {name: os.path.join(run_dir, name) for name in ("cic", "ctu")}

    def arrive(day):
        line = spark.createDataFrame([(day, f"2026-03-{day:02d} 10:00:05", "BENIGN")], "row_no long, t string, Label string")
        for name, time in (("cic", "Timestamp"), ("ctu", "StartTime")):
            line.select("row_no", F.to_timestamp("t").alias(time), "Label").coalesce(1).write.mode("append").parquet(
                folders[name])
        query = jobs.start_traffic_timeline(spark, folders["cic"], folders["ctu"], os.path.join(run_dir, "updates"),
                                            os.path.join(run_dir, "checkpoint"))
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert [arrive(day) for day in (1, 9, 17, 25)][-1] <= 1
    assert jobs.read_timeline(spark, os.path.join(run_dir, "updates")).count() == 4


def test_merged_lines_replace_known_ones_and_leave_other_buckets_alone(spark, run_dir):
    inbox, table, checkpoint = (os.path.join(run_dir, name) for name in ("exports", "table", "checkpoint"))

    def arrive(rows, at):
        before = set(os.listdir(inbox)) if os.path.isdir(inbox) else set()
        spark.createDataFrame(rows, "row_no long, Label string").coalesce(1).write.mode("append").parquet(inbox)
        for name in set(os.listdir(inbox)) - before:
            os.utime(os.path.join(inbox, name), (at, at))
        for _ in range(2):  # the second start finds nothing new
            merging.start_line_merge(spark, inbox, table, checkpoint).awaitTermination()
        return sorted(map(tuple, merging.read_merged_lines(spark, table).collect()))

    first = [(i, "BENIGN") for i in range(100)]
    assert arrive(first, 1_700_000_000) == first
    # the later file carries an older time
    changed = {**dict(first), 2: None, 100: "Bot"}
    assert arrive([(2, None), (100, "Bot")], 1_600_000_000) == sorted(changed.items())
    data = os.path.join(table, "data")
    assert len(os.listdir(data)) == 2
    assert len([f for f in os.listdir(os.path.join(data, max(os.listdir(data)))) if f.startswith("folder=")]) <= 2
    assert arrive([(2, None), (100, "Bot")], 1_700_000_200) == sorted(changed.items())


def test_alert_board_after_each_arrival_equals_the_board_of_all_scores_so_far(spark, small, run_dir):
    inbox, board, checkpoint = (os.path.join(run_dir, name) for name in ("scores", "board", "checkpoint"))
    rows = spark.read.parquet(os.path.join(small, "score_exports.parquet"))
    flows = labelled.labelled_flow_unify(spark, small).persist()
    for part in (2, 0, 1, 0):  # the last file repeats an earlier one
        rows.where(F.col("row_no") % 3 == part).coalesce(1).write.mode("append").parquet(inbox)
        merging.start_alert_board(spark, inbox, flows, board, checkpoint, n=50).awaitTermination()
        expected = scores.alert_board(scores.merge_onto_flows(spark.read.parquet(inbox), flows), 50)
        assert merging.read_alert_board(spark, board).orderBy("top_index").collect() == expected.orderBy(
            "top_index").collect()
        assert spark.read.parquet(merging.latest_version(spark, board)).count() <= 50
    flows.unpersist()


def test_live_alert_board_equals_the_batch_board(spark, small):
    found, expected = streams.live_alert_board(spark, small), detectors.alert_board(spark, small)
    assert found.columns == expected.columns
    assert found.orderBy("top_index").collect() == expected.orderBy("top_index").collect()
