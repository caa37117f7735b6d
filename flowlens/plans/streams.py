"""Streaming jobs run to completion over the tables as they are now, returning what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import unify
from flowlens.plans.labelled import labelled_flow_unify
from flowlens.session import scratch_path
from flowlens.sources.tables import table_path
from flowlens.streaming import jobs, merging, packet_flows


def stream_score_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the score export through the exactly-once stream into a fresh table and read it back."""
    base = scratch_path(spark, "score-compaction")
    query = jobs.start_score_compaction(spark, table_path(root, "score_exports"), f"{base}/table",
                                        f"{base}/checkpoint")
    query.awaitTermination()
    return jobs.read_compacted_scores(spark, f"{base}/table")


def stream_traffic_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute activity of both labelled exports maintained by the stateful stream."""
    base = scratch_path(spark, "traffic-timeline")
    query = jobs.start_traffic_timeline(spark, table_path(root, "cic_flows"), table_path(root, "ctu_flows"),
                                        f"{base}/updates", f"{base}/checkpoint")
    query.awaitTermination()
    return jobs.read_timeline(spark, f"{base}/updates")


def labelled_flow_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The unified labelled table kept current by streams over both exports; lines are merged by their id."""
    base = scratch_path(spark, "flow-upsert")
    current = []
    for table in ("cic_flows", "ctu_flows"):
        merging.start_line_merge(spark, table_path(root, table), f"{base}/{table}", f"{base}/{table}-checkpoint"
                                 ).awaitTermination()
        current.append(merging.read_merged_lines(spark, f"{base}/{table}"))
    return unify.unify(*current)


def live_alert_board(spark: SparkSession, root: str) -> DataFrame:
    """The 200 highest two-stage alerts, kept current by a stream over the score export."""
    base = scratch_path(spark, "alert-board")
    labelled_flow_unify(spark, root).write.parquet(f"{base}/flows")
    merging.start_alert_board(spark, table_path(root, "score_exports"), spark.read.parquet(f"{base}/flows"),
                              f"{base}/board", f"{base}/checkpoint").awaitTermination()
    return merging.read_alert_board(spark, f"{base}/board")


def stream_packet_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows of the packet exports, parted by half an hour of silence, built by the keyed stream."""
    base = scratch_path(spark, "packet-flows")
    packets = jobs.file_stream(spark, table_path(root, "packets"))
    packet_flows.start_packet_flows(packets, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return packet_flows.read_packet_flows(spark, f"{base}/table", f"{base}/checkpoint")
