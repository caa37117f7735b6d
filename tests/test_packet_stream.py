"""Flows built by the packet stream: equal to a plain loop over all lines, in any cut, with late lines and restarts."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators.flows import FLOW_KEY, build_flows, parse_packets
from flowlens.plans import streams
from flowlens.sources.tables import PACKET_SCHEMA
from flowlens.streaming import jobs, packet_flows

from conftest import assert_same_rows


def expected_flows(spark, packets):
    """Each key's lines cut at silences by a plain loop, then aggregated as a table of their own."""
    lines = parse_packets(packets).where("ts is not null").select(*FLOW_KEY, F.unix_micros("ts").alias("us")).distinct()
    times = defaultdict(list)
    for row in lines.collect():
        times[tuple(row)[:5]].append(row["us"])
    rows = []
    for key, own in times.items():
        part, last = 0, None
        for us in sorted(own):
            part += last is not None and us - last > 30 * 60 * 10 ** 6
            rows.append((*key, us, part))
            last = us
    parts = spark.createDataFrame(rows, f"{packet_flows.KEY_DDL}, us bigint, part int")
    keyed = parse_packets(packets).where("ts is not null").withColumn("us", F.unix_micros("ts")).join(
        parts, [*FLOW_KEY, "us"])
    # The part becomes a piece of the protocol's name, so that the batch job keeps the flows apart.
    again = keyed.select("No", "ts", F.lit("").alias("mac"), "src_ip", "dst_ip",
                         F.col("src_port").cast("string").alias("sp"), F.col("dst_port").cast("string").alias("dp"),
                         F.concat_ws("#", "protocol", "part").alias("p"),
                         F.coalesce(F.col("length").cast("string"), F.lit("x")).alias("l"), "Source_File")
    again = again.select("No", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("Time"),
                         F.col("mac").alias("Source_MAC"), F.col("mac").alias("Destination_MAC"),
                         F.col("src_ip").alias("Source_IP"), F.col("dst_ip").alias("Destination_IP"),
                         F.col("sp").alias("Source_Port"), F.col("dp").alias("Destination_Port"),
                         F.col("p").alias("Protocol"), F.col("l").alias("Length"), F.lit("").alias("Info"), "Source_File")
    return build_flows(again).withColumn("protocol", F.substring_index("protocol", "#", 1))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stream_equals_a_loop_over_all_lines(spark, data_root, table):
    folder = os.path.join(data_root, table)
    found = streams.stream_packet_flows(spark, folder)
    expected = expected_flows(spark, spark.read.parquet(f"{folder}/packets.parquet")).select(*found.columns)
    assert_same_rows(found.toPandas(), expected.toPandas())


def test_late_lines_and_restarts(spark, tmp_path):
    inbox, table, checkpoint = (str(tmp_path / name) for name in ("inbox", "table", "checkpoint"))
    every = []

    def arrive(*lines):
        """Made-up lines (number, time, length) of one pair of hosts, as a file of their own."""
        rows = [(no, f"2026-03-02 {time}.000000", "", "", "10.0.0.1", "10.0.0.2", "1", "2", "TCP", str(size), "", "a")
                for no, time, size in lines]
        every.extend(rows)
        spark.createDataFrame(rows, PACKET_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        for _ in range(2):  # the second start finds nothing new
            packet_flows.start_packet_flows(jobs.file_stream(spark, inbox), table, checkpoint).awaitTermination()

    arrive((1, "10:00:00", 100), (2, "10:10:00", 50))
    arrive((3, "10:45:00", 70))                       # 35 minutes later: a flow of its own, so far
    arrive((4, "10:26:00", 10))                       # 19 minutes late: it joins both
    assert spark.read.parquet(inbox).count() == 4
    found = packet_flows.read_packet_flows(spark, table, checkpoint).collect()
    assert [(r["packet_count"], r["byte_count"]) for r in found] == [(4, 230.0)]
    arrive((5, "12:00:00", 1), (6, "12:30:00", 2), (7, "13:00:01", 4))
    arrive((8, "15:00:00", 8))
    closed = spark.read.parquet(table)
    assert sorted(r["packet_count"] for r in closed.collect()) == [1, 2, 4]
    assert [r["packet_count"] for r in packet_flows.open_flows(spark, checkpoint).collect()] == [1]
    found = packet_flows.read_packet_flows(spark, table, checkpoint)
    expected = expected_flows(spark, spark.createDataFrame(every, PACKET_SCHEMA)).select(*found.columns)
    assert_same_rows(found.toPandas(), expected.toPandas())


def test_old_seconds_leave_the_state():
    flow = {"settled": 0, "seconds": [10, 12, 20, 21], "end": 0}
    packet_flows.settle(flow, 20_500_000)
    assert flow["seconds"] == [12, 20, 21] and flow["settled"] == 4 and flow["squares"] == 69


def test_lines_of_many_keys_are_summed_up_at_once():
    minute = 60_000_000
    rows = [("a", 40 * minute, 5.0, 3), ("b", 0, 1.0, 2), ("a", 0, None, 1), ("a", minute, 2.0, 4), ("a", minute, 3.0, 2)]
    lines = pd.DataFrame([(ip, "z", 1.0, 2.0, "TCP", us, length, no, "f") for ip, us, length, no in rows],
                         columns=[*FLOW_KEY, "us", "length", "No", "Source_File"])
    found = sorted((key[0], flow["start"], flow["lines"], flow["sized"], flow["bytes"], flow["seconds"])
                   for key, flow in packet_flows.flows_of(lines))
    assert found == [("a", 0, 3, 2, 5.0, [0, 60]), ("a", 40 * minute, 1, 1, 5.0, [2400]), ("b", 0, 1, 1, 1.0, [0])]
