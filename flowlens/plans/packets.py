"""Jobs over packet exports: the flow table, the feature table and the packet overview.

Every job takes the folder holding the tables (``root``) and returns a lazy
DataFrame; ``write_*`` functions materialise the tables that later jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import features, flows, histograms, profile
from flowlens.functions.numeric import text_to_double
from flowlens.sources.tables import read_packets, table_path


def packets(spark: SparkSession, root: str) -> DataFrame:
    return read_packets(spark, table_path(root, "packets"))


def packet_flow_build(spark: SparkSession, root: str) -> DataFrame:
    """Directed 5-tuple flows with size and timing statistics."""
    return flows.build_flows(packets(spark, root))


def packet_conversation_build(spark: SparkSession, root: str) -> DataFrame:
    """Two-way conversations with the forward and backward measures that the detectors need."""
    return flows.build_conversations(packets(spark, root))


def capture_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Dropped, damaged and repeated lines per capture file."""
    return flows.capture_quality(packets(spark, root))


def write_line_quarantine(packet_lines: DataFrame, path: str) -> None:
    """The dropped and damaged lines, unchanged and with their faults."""
    flows.line_faults(packet_lines).where("dropped or bad_time or bad_length or bad_port").write.parquet(path)


def write_flow_table(flow_df: DataFrame, path: str) -> None:
    flow_df.write.parquet(path)


def flow_basic_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-flow rates plus one 0/1 ``proto_<P>`` column per protocol present."""
    return features.flow_basic_features(packet_flow_build(spark, root))


def write_feature_table(feature_df: DataFrame, path: str) -> None:
    feature_df.write.parquet(path)


def transport_packet_view(spark: SparkSession, root: str) -> DataFrame:
    return flows.transport_view(packets(spark, root))


def packet_protocol_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.counts_with_share(packets(spark, root), "Protocol", "protocol")


def top_talkers(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_talkers(packets(spark, root), 10)


def packet_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    lengths = packets(spark, root).select(text_to_double("Length").alias("length"))
    return histograms.equal_width(lengths, "length", [], 40)


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return profile.overview_kpis(packets(spark, root))


def protocol_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.protocol_flow_summary(packet_flow_build(spark, root))


# Reference SQL (DuckDB) over a view named ``packets``, used by the tests.
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PACKET_FLOWS_SQL = f"""
WITH kept AS (
  SELECT * FROM packets
  WHERE Source_IP IS NOT NULL AND Source_IP NOT IN ('', 'N/A')
    AND Destination_IP IS NOT NULL AND Destination_IP NOT IN ('', 'N/A')
    AND Protocol IS NOT NULL AND Protocol NOT IN ('', 'N/A')
    AND Length IS NOT NULL AND Length NOT IN ('', 'N/A')
    AND Time IS NOT NULL AND Time NOT IN ('', 'N/A')),
p AS (
  SELECT Source_IP AS src_ip, Destination_IP AS dst_ip,
    coalesce(CASE WHEN regexp_matches(trim(Source_Port), {_NUM}) THEN TRY_CAST(trim(Source_Port) AS DOUBLE) END, 0) AS src_port,
    coalesce(CASE WHEN regexp_matches(trim(Destination_Port), {_NUM}) THEN TRY_CAST(trim(Destination_Port) AS DOUBLE) END, 0) AS dst_port,
    Protocol AS protocol,
    try_strptime(Time, '%Y-%m-%d %H:%M:%S.%f') AS ts,
    CASE WHEN regexp_matches(trim(Length), {_NUM}) THEN TRY_CAST(trim(Length) AS DOUBLE) END AS length,
    No, Source_File
  FROM kept),
g AS (
  SELECT *, CASE WHEN ts IS NOT NULL THEN
      (epoch_us(ts) // 1000000) - lag(epoch_us(ts) // 1000000) OVER (
        PARTITION BY src_ip, dst_ip, src_port, dst_port, protocol, ts IS NULL ORDER BY ts, No) END AS iat
  FROM p)
SELECT src_ip, dst_ip, src_port, dst_port, protocol,
  count(*) AS packet_count, coalesce(sum(length), 0) AS byte_count,
  min(ts)::TIMESTAMP AS start_time, max(ts)::TIMESTAMP AS end_time,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration,
  avg(length) AS avg_packet_size, stddev_samp(length) AS std_packet_size,
  coalesce(avg(iat), 0) AS mean_iat, coalesce(stddev_pop(iat), 0) AS std_iat,
  arg_min(Source_File, (ts IS NULL, ts, No, Source_File)) AS Source_File
FROM g GROUP BY ALL
"""

_CONVERSATION_LINES = PACKET_FLOWS_SQL.split("g AS (")[0] + """
q AS (SELECT *, (src_ip, src_port) > (dst_ip, dst_port) AS swapped,
        least((src_ip, src_port), (dst_ip, dst_port)) AS one, greatest((src_ip, src_port), (dst_ip, dst_port)) AS other
      FROM p),
g AS (
  SELECT *, CASE WHEN ts IS NOT NULL THEN
      (epoch_us(ts) // 1000000) - lag(epoch_us(ts) // 1000000) OVER (
        PARTITION BY one, other, protocol, ts IS NULL ORDER BY ts, No) END AS iat,
    first_value(src_ip) OVER w AS a_ip, first_value(src_port) OVER w AS a_port,
    first_value(dst_ip) OVER w AS b_ip, first_value(dst_port) OVER w AS b_port
  FROM q
  WINDOW w AS (PARTITION BY one, other, protocol ORDER BY ts NULLS LAST, No, Source_File, src_ip, src_port))
"""

CONVERSATIONS_SQL = _CONVERSATION_LINES + """
SELECT a_ip AS src_ip, a_port AS src_port, b_ip AS dst_ip, b_port AS dst_port, protocol,
  min(ts)::TIMESTAMP AS start_time, max(ts)::TIMESTAMP AS end_time,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration,
  count(*) FILTER (WHERE src_ip = a_ip AND src_port = a_port) AS fwd_pkts,
  count(*) FILTER (WHERE NOT (src_ip = a_ip AND src_port = a_port)) AS bwd_pkts,
  coalesce(sum(length) FILTER (WHERE src_ip = a_ip AND src_port = a_port), 0) AS fwd_bytes,
  coalesce(sum(length) FILTER (WHERE NOT (src_ip = a_ip AND src_port = a_port)), 0) AS bwd_bytes,
  coalesce(avg(iat), 0) AS flow_iat_mean, coalesce(stddev_pop(iat), 0) AS flow_iat_std
FROM g GROUP BY a_ip, a_port, b_ip, b_port, protocol
"""

CAPTURE_QUALITY_SQL = f"""
WITH l AS (
  SELECT Source_File, No, coalesce(Source_IP IN ('', 'N/A'), true) OR coalesce(Destination_IP IN ('', 'N/A'), true)
      OR coalesce(Protocol IN ('', 'N/A'), true) OR coalesce(Length IN ('', 'N/A'), true)
      OR coalesce(Time IN ('', 'N/A'), true) AS dropped,
    Time NOT IN ('', 'N/A') AND try_strptime(Time, '%Y-%m-%d %H:%M:%S.%f') IS NULL AS bad_time,
    Length NOT IN ('', 'N/A') AND NOT regexp_matches(trim(Length), {_NUM}) AS bad_length,
    coalesce(Source_Port NOT IN ('', 'N/A') AND NOT regexp_matches(trim(Source_Port), {_NUM}), false)
      OR coalesce(Destination_Port NOT IN ('', 'N/A') AND NOT regexp_matches(trim(Destination_Port), {_NUM}), false)
      AS bad_port
  FROM packets)
SELECT Source_File, count(*) AS n_lines, count(*) - count(DISTINCT No) AS n_repeated,
  count(*) FILTER (WHERE dropped) AS n_dropped, count(*) FILTER (WHERE bad_time) AS n_bad_time,
  count(*) FILTER (WHERE bad_length) AS n_bad_length, count(*) FILTER (WHERE bad_port) AS n_bad_port
FROM l GROUP BY Source_File
"""

PROTOCOL_DISTRIBUTION_SQL = """
SELECT Protocol AS protocol, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM packets WHERE Protocol IS NOT NULL AND Protocol NOT IN ('', 'N/A') GROUP BY 1
"""

TOP_TALKERS_SQL = """
WITH c AS (
  SELECT 'source' AS role, Source_IP AS ip, count(*) AS n FROM packets
  WHERE Source_IP IS NOT NULL AND Source_IP NOT IN ('', 'N/A') GROUP BY 2
  UNION ALL
  SELECT 'destination', Destination_IP, count(*) FROM packets
  WHERE Destination_IP IS NOT NULL AND Destination_IP NOT IN ('', 'N/A') GROUP BY 2)
SELECT role, rank, ip, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY role ORDER BY n DESC, ip) AS INTEGER) AS rank FROM c)
WHERE rank <= 10
"""

PACKET_LENGTH_HISTOGRAM_SQL = f"""
WITH v AS (SELECT TRY_CAST(trim(Length) AS DOUBLE) AS x FROM packets WHERE regexp_matches(trim(Length), {_NUM})),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / 40.0 AS w FROM s),
c AS (SELECT least(floor((x - lo) / w) + 1, 40)::INTEGER AS bin, count(*) AS n FROM v, w GROUP BY 1),
b AS (SELECT range::INTEGER AS bin FROM range(1, 41))
SELECT b.bin, lo + (b.bin - 1) * w AS lo, lo + b.bin * w AS hi, coalesce(c.n, 0) AS n
FROM b CROSS JOIN w LEFT JOIN c ON c.bin = b.bin
"""

OVERVIEW_KPIS_SQL = """
SELECT count(*) AS total_packets,
  count(DISTINCT CASE WHEN Protocol NOT IN ('', 'N/A') THEN Protocol END) AS unique_protocols,
  count(DISTINCT Source_File) AS capture_files,
  count(DISTINCT CASE WHEN Source_IP NOT IN ('', 'N/A') THEN Source_IP END) AS source_hosts
FROM packets
"""

PROTOCOL_FLOW_SUMMARY_SQL = f"""
WITH f AS ({PACKET_FLOWS_SQL})
SELECT protocol, count(*) AS flows, sum(packet_count)::BIGINT AS packets, sum(byte_count) AS bytes,
  quantile_cont(duration, 0.5) AS median_duration, avg(mean_iat) AS mean_iat, count(DISTINCT src_ip) AS sources
FROM f GROUP BY 1
"""

TRANSPORT_VIEW_SQL = """
SELECT Source_File, No, epoch_us(try_strptime(Time, '%Y-%m-%d %H:%M:%S.%f')) / 1e6 AS timestamp,
  Source_IP AS src_ip, Destination_IP AS dst_ip, Protocol AS protocol,
  CASE WHEN regexp_matches(trim(Length), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(Length) AS BIGINT) END AS length,
  TRY_CAST(trim(Source_Port) AS BIGINT) AS src_port, TRY_CAST(trim(Destination_Port) AS BIGINT) AS dst_port
FROM packets
WHERE Source_IP IS NOT NULL AND Source_IP NOT IN ('', 'N/A')
  AND Destination_IP IS NOT NULL AND Destination_IP NOT IN ('', 'N/A')
  AND regexp_matches(trim(Source_Port), '^[+-]?[0-9]+$') AND regexp_matches(trim(Destination_Port), '^[+-]?[0-9]+$')
"""

FLOW_BASIC_FEATURES_SQL = f"""
WITH f AS ({PACKET_FLOWS_SQL}),
d AS (SELECT *, CASE WHEN duration = 0 OR duration IS NULL THEN 0.001 ELSE duration END AS d FROM f)
SELECT src_ip, dst_ip, src_port, dst_port, protocol,
  packet_count::DOUBLE AS packet_count, byte_count, d AS duration,
  coalesce(CASE WHEN isfinite(avg_packet_size) THEN avg_packet_size END, 0) AS avg_packet_size,
  coalesce(CASE WHEN isfinite(std_packet_size) THEN std_packet_size END, 0) AS std_packet_size,
  mean_iat, std_iat,
  coalesce(CASE WHEN isfinite(packet_count / d) THEN packet_count / d END, 0) AS pkt_rate,
  coalesce(CASE WHEN isfinite(byte_count / d) THEN byte_count / d END, 0) AS byte_rate,
  coalesce(CASE WHEN isfinite(avg_packet_size / (mean_iat + 1e-6)) THEN avg_packet_size / (mean_iat + 1e-6) END, 0)
    AS size_iat_ratio
FROM d
"""
