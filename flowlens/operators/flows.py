"""Packet lines -> directed 5-tuple flows.

The aggregation is written so that no single task ever holds all lines of a
flow: sizes and times are plain partial aggregates (map-side combined), and the
inter-arrival statistics are computed from one row per (flow, whole second)
rather than one row per packet. Only consecutive distinct seconds matter for
floored inter-arrival times, so the per-flow window runs over at most one row
per second of the flow's lifetime, however many packets the flow has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numeric import text_to_double

FLOW_KEY = ["src_ip", "dst_ip", "src_port", "dst_port", "protocol"]

FLOW_COLUMNS = FLOW_KEY + ["packet_count", "byte_count", "start_time", "end_time", "duration",
                           "avg_packet_size", "std_packet_size", "mean_iat", "std_iat", "Source_File"]

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def present(c) -> Column:
    """A packet cell that is neither NULL, '' nor the dissector's 'N/A'."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.isin("", "N/A")


def parse_time(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c, F.lit(TIME_FORMAT))


def parse_packets(packets: DataFrame) -> DataFrame:
    """Keep lines with addresses, protocol, length and time present; parse them.

    Missing cells are dropped *before* parsing, so a damaged Time or Length
    survives as NULL: the line is counted, but ignored by the statistics.
    """
    kept = packets.where(present("Source_IP") & present("Destination_IP") & present("Protocol")
                         & present("Length") & present("Time"))
    return kept.select(
        F.col("Source_IP").alias("src_ip"),
        F.col("Destination_IP").alias("dst_ip"),
        F.coalesce(text_to_double("Source_Port"), F.lit(0.0)).alias("src_port"),
        F.coalesce(text_to_double("Destination_Port"), F.lit(0.0)).alias("dst_port"),
        F.col("Protocol").alias("protocol"),
        parse_time("Time").alias("ts"),
        text_to_double("Length").alias("length"),
        F.col("No"),
        F.col("Source_File"))


def size_and_time_stats(parsed: DataFrame, key: list[str]) -> DataFrame:
    earliest = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("No"), F.col("Source_File"))
    return parsed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("packet_count"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("byte_count"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.avg("length").alias("avg_packet_size"),
        F.stddev_samp("length").alias("std_packet_size"),
        F.min_by("Source_File", earliest).alias("Source_File"))


def iat_columns(lines: str, span: str, squares: str) -> list[Column]:
    """mean_iat and std_iat from the timed lines, the seconds they span and the sum of the squared gaps between them."""
    m, s, q = F.col(lines) - 1, F.col(span).cast("decimal(38,0)"), F.col(squares).cast("decimal(38,0)")
    mean = s.cast("double") / m.cast("double")
    var = (m.cast("decimal(38,0)") * q - s * s).cast("double") / (m.cast("double") ** 2)
    timed = F.col(lines) >= 2
    return [F.when(timed, mean).otherwise(0.0).alias("mean_iat"),
            F.when(timed, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(0.0).alias("std_iat")]


def inter_arrival_stats(parsed: DataFrame, key: list[str]) -> DataFrame:
    """Mean and population std of whole-second inter-arrival times per key.

    With n timed lines, m = n-1 gaps, S = last-first second and Q = sum of squared
    gaps: mean = S/m and var = (m*Q - S^2)/m^2, evaluated in exact integer
    (decimal) arithmetic so equal gaps give exactly 0.
    """
    per_second = (parsed.where(F.col("ts").isNotNull())
                  .withColumn("sec", F.unix_seconds("ts"))
                  .groupBy(*key, "sec").agg(F.count(F.lit(1)).alias("c")))
    gap = F.col("sec") - F.lag("sec").over(Window.partitionBy(*key).orderBy("sec"))
    dec = "decimal(38,0)"
    stats = (per_second.withColumn("gap", gap.cast(dec))
             .groupBy(*key).agg(
                 F.sum("c").alias("n_timed"),
                 (F.max("sec") - F.min("sec")).cast(dec).alias("span"),
                 F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0).cast(dec)).alias("sq")))
    return stats.select(*key, *iat_columns("n_timed", "span", "sq"))


def build_flows(packets: DataFrame) -> DataFrame:
    """Aggregate packet lines (``PACKET_SCHEMA``) into the flow table.

    One row per directed (src_ip, dst_ip, src_port, dst_port, protocol); repeated
    lines count every time. Durations are fractional seconds; inter-arrival
    times are taken between whole seconds over lines ordered by (Time, No).
    """
    parsed = parse_packets(packets)
    sizes = size_and_time_stats(parsed, FLOW_KEY)
    iats = inter_arrival_stats(parsed, FLOW_KEY)
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    return (sizes.join(iats, on=FLOW_KEY, how="left")
            .select(*FLOW_KEY, "packet_count", "byte_count", "start_time", "end_time",
                    duration.alias("duration"), "avg_packet_size", "std_packet_size",
                    F.coalesce("mean_iat", F.lit(0.0)).alias("mean_iat"),
                    F.coalesce("std_iat", F.lit(0.0)).alias("std_iat"), "Source_File"))


def build_conversations(packets: DataFrame) -> DataFrame:
    """Both directions of a pair of endpoints (IP, port) and protocol as one row with forward and backward measures.

    The sender of the first line, by time, number, file and address, is the source. Times and inter-arrival
    statistics are those of :func:`build_flows`, taken over both directions.
    """
    sender, receiver = [F.struct(F.col(f"{end}_ip").alias("ip"), F.col(f"{end}_port").alias("port"))
                        for end in ("src", "dst")]
    lines = parse_packets(packets).withColumn("swapped", sender > receiver).select(
        "*", F.least(sender, receiver).alias("one"), F.greatest(sender, receiver).alias("other"))
    key = ["one", "other", "protocol"]
    first = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("No"), F.col("Source_File"), F.col("src_ip"),
                     F.col("src_port"))

    def sent(swapped: bool) -> list[Column]:
        mine = F.col("swapped") == swapped
        return [F.count(F.when(mine, 1)).alias(f"pkts_{swapped}"),
                F.coalesce(F.sum(F.when(mine, F.col("length"))), F.lit(0.0)).alias(f"bytes_{swapped}")]

    sums = lines.groupBy(*key).agg(*sent(False), *sent(True), F.min("ts").alias("start_time"),
                                   F.max("ts").alias("end_time"), F.min_by("swapped", first).alias("back"))
    iats = inter_arrival_stats(lines, key)

    def of(source: str, other: str) -> Column:
        return F.when(F.col("back"), F.col(other)).otherwise(F.col(source))

    zero = F.lit(0.0)
    return sums.join(iats, on=key, how="left").select(
        of("one.ip", "other.ip").alias("src_ip"), of("one.port", "other.port").alias("src_port"),
        of("other.ip", "one.ip").alias("dst_ip"), of("other.port", "one.port").alias("dst_port"),
        "protocol", "start_time", "end_time",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6).alias("duration"),
        of("pkts_False", "pkts_True").alias("fwd_pkts"), of("pkts_True", "pkts_False").alias("bwd_pkts"),
        of("bytes_False", "bytes_True").alias("fwd_bytes"), of("bytes_True", "bytes_False").alias("bwd_bytes"),
        F.coalesce("mean_iat", zero).alias("flow_iat_mean"), F.coalesce("std_iat", zero).alias("flow_iat_std"))


def line_faults(packets: DataFrame) -> DataFrame:
    """Packet lines with what is wrong with them: ``dropped``, ``bad_time``, ``bad_length`` and ``bad_port``."""
    def bad_number(column: str) -> Column:
        return present(column) & text_to_double(column).isNull()

    needed = [present(c) for c in ("Source_IP", "Destination_IP", "Protocol", "Length", "Time")]
    return packets.select(
        "*", (~reduce(lambda a, b: a & b, needed)).alias("dropped"),
        (present("Time") & parse_time("Time").isNull()).alias("bad_time"), bad_number("Length").alias("bad_length"),
        (bad_number("Source_Port") | bad_number("Destination_Port")).alias("bad_port"))


def capture_quality(packets: DataFrame) -> DataFrame:
    """Per capture file its lines, and how many of them are repeated, left out of the flows or damaged."""
    return line_faults(packets).groupBy("Source_File").agg(
        F.count(F.lit(1)).alias("n_lines"), (F.count(F.lit(1)) - F.count_distinct("No")).alias("n_repeated"),
        *[F.count_if(fault).alias(f"n_{fault}") for fault in ("dropped", "bad_time", "bad_length", "bad_port")])


def transport_view(packets: DataFrame) -> DataFrame:
    """Compact transport projection: lines with both addresses and whole-number ports.

    ``timestamp`` is seconds since the epoch with fraction; ``length`` is the
    frame length when it is a whole number.
    """
    from flowlens.functions.numeric import text_to_long

    ports_ok = text_to_long("Source_Port").isNotNull() & text_to_long("Destination_Port").isNotNull()
    return (packets.where(present("Source_IP") & present("Destination_IP") & ports_ok)
            .select("Source_File", "No",
                    (F.unix_micros(parse_time("Time")) / 1e6).alias("timestamp"),
                    F.col("Source_IP").alias("src_ip"), F.col("Destination_IP").alias("dst_ip"),
                    F.col("Protocol").alias("protocol"),
                    text_to_long("Length").alias("length"),
                    text_to_long("Source_Port").alias("src_port"),
                    text_to_long("Destination_Port").alias("dst_port")))
