"""5-tuple flows built while packet lines arrive; a flow is closed once its endpoints were silent for half an hour.

Keys are dealt to buckets, so that lines of many keys are summed up at once. Each bucket keeps its open flows in the query's
state: sums, and the distinct seconds of the last minutes, which late lines may still fall between. A timer closes a flow
when the watermark has passed its end by the silence. Flows that are still
open are read from the state, so the result is whole at any time and the next run goes on where this one stopped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowlens.operators.flows import FLOW_KEY, iat_columns, parse_packets
from flowlens.session import ship_library

#: Silence, in microseconds, that ends a flow, and how late a line may arrive.
SILENCE = 30 * 60 * 1_000_000
LATENESS = "20 minutes"
#: Buckets of keys; a checkpoint goes on only with the number that it was begun with.
BUCKETS = 1024

KEY_DDL = "src_ip string, dst_ip string, src_port double, dst_port double, protocol string"
#: Sums of a flow. Times are microseconds; squares is the sum of the squared gaps between its seconds.
SUMS = {"start": "bigint", "end": "bigint", "lines": "bigint", "sized": "bigint", "bytes": "double", "bytes2": "double",
        "squares": "bigint", "file": "string"}
SUMS_DDL = ", ".join(f"{name} {kind}" for name, kind in SUMS.items())


def flows_of(lines: pd.DataFrame) -> Iterator[tuple[tuple, dict]]:
    """(key, open flow) of lines in any order; equal times are ordered by number and file, unknown ones last."""
    last = np.iinfo(np.int64).max
    file = pd.factorize(lines["Source_File"], sort=True)[0]
    number = lines["No"].astype("Int64").fillna(last).to_numpy(np.int64)
    key = lines.groupby(FLOW_KEY, sort=False, dropna=False).ngroup().to_numpy()
    order = np.lexsort((np.where(file < 0, last, file), number, lines["us"], key))
    key, us, length = key[order], lines["us"].to_numpy()[order], lines["length"].to_numpy(float)[order]
    begins = np.append(True, (np.diff(key) != 0) | (np.diff(us) > SILENCE))
    first = np.flatnonzero(begins)
    ends = np.append(first[1:], len(us))
    second, sized = us // 1_000_000, ~np.isnan(length)
    distinct = np.flatnonzero(begins | np.append(True, np.diff(second) != 0))
    seconds, upto = second[distinct].tolist(), np.searchsorted(distinct, np.append(first, len(us))).tolist()
    length = np.where(sized, length, 0.0)
    sums = {"start": us[first], "end": us[ends - 1], "lines": ends - first, "sized": np.add.reduceat(sized.astype(int), first),
            "bytes": np.add.reduceat(length, first), "bytes2": np.add.reduceat(length ** 2, first),
            "file": lines["Source_File"].to_numpy()[order[first]], "no": number[order[first]]}
    keys = zip(*[lines[name].to_numpy()[order[first]].tolist() for name in FLOW_KEY])
    rows = zip(*[column.tolist() for column in sums.values()])
    for i, (own, row) in enumerate(zip(keys, rows)):
        yield own, {**dict(zip(sums, row)), "settled": 0, "seconds": seconds[upto[i]:upto[i + 1]]}


def joined(a: dict, b: dict) -> dict:
    """Two flows of a key as one."""
    first = min(a, b, key=lambda f: (f["start"], f["no"], f["file"] is None, f["file"]))
    return {**{n: a[n] + b[n] for n in ("lines", "sized", "bytes", "bytes2", "settled")}, "start": first["start"],
            "end": max(a["end"], b["end"]), "file": first["file"], "no": first["no"],
            "seconds": sorted({*a["seconds"], *b["seconds"]})}


def merged(flows: list[dict]) -> list[dict]:
    """Flows of a key with those joined that no silence parts."""
    out: list[dict] = []
    for flow in sorted(flows, key=lambda f: f["start"]):
        if out and flow["start"] - out[-1]["end"] <= SILENCE:
            out[-1] = joined(out[-1], flow)
        else:
            out.append(flow)
    return out


def settle(flow: dict, watermark: int) -> dict:
    """``flow`` with the gaps before the watermark summed up: no line can fall between those seconds any more."""
    seconds, done = flow["seconds"], 0
    while done + 1 < len(seconds) and seconds[done + 1] < watermark // 1_000_000:
        flow["settled"] += (seconds[done + 1] - seconds[done]) ** 2
        done += 1
    flow["seconds"] = seconds = seconds[done:]
    flow["squares"] = flow["settled"] + sum((b - a) ** 2 for a, b in zip(seconds, seconds[1:]))
    return flow


def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add arriving lines to the open flows of a bucket and return those that the watermark closes."""
    flows: dict[tuple, list[dict]] = {}
    for flow in json.loads(state.get[0]) if state.exists else []:
        flows.setdefault(tuple(flow[name] for name in FLOW_KEY), []).append(flow)
    for lines in [] if state.hasTimedOut else batches:
        arrived: dict[tuple, list[dict]] = {}
        for key, flow in flows_of(lines) if len(lines) else []:
            arrived.setdefault(key, []).append(flow)
        for key, new in arrived.items():
            flows[key] = merged(flows.get(key, []) + new)
    watermark = state.getCurrentWatermarkMs() * 1000
    open_, closed = [], []
    for key, own in flows.items():
        for flow in own:
            settle(flow, watermark)
            if flow["end"] + SILENCE >= watermark:
                open_.append({**flow, **dict(zip(FLOW_KEY, key))})
            else:
                closed.append((*key, *[flow[name] for name in SUMS]))
    if open_:
        state.update((json.dumps(open_),))
        state.setTimeoutTimestamp(max(watermark, min(flow["end"] for flow in open_) + SILENCE) // 1000 + 1)
    elif state.exists:
        state.remove()
    if closed:
        yield pd.DataFrame(closed, columns=[*FLOW_KEY, *SUMS])


def with_statistics(flows: DataFrame) -> DataFrame:
    """The flow table's columns from keys and :data:`SUMS`."""
    sized = F.col("sized")
    spread = (F.col("bytes2") - F.col("bytes") * F.col("bytes") / sized) / (sized - 1)
    seconds = [F.floor(F.col(c) / 1_000_000) for c in ("start", "end")]
    return flows.withColumn("span", seconds[1] - seconds[0]).select(
        *FLOW_KEY, F.timestamp_micros("start").alias("start_time"), F.timestamp_micros("end").alias("end_time"),
        F.col("lines").alias("packet_count"), F.col("bytes").alias("byte_count"),
        ((F.col("end") - F.col("start")) / 1e6).alias("duration"),
        F.when(sized > 0, F.col("bytes") / sized).alias("avg_packet_size"),
        F.when(sized > 1, F.sqrt(F.greatest(spread, F.lit(0.0)))).alias("std_packet_size"),
        *iat_columns("lines", "span", "squares"), F.col("file").alias("Source_File"))


def start_packet_flows(packets: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append closed flows of a stream of packet lines to a Parquet table.

    Lines without a readable time are left out. ``once`` stops after the lines that are there now.
    """
    ship_library(packets.sparkSession)
    lines = (parse_packets(packets).where(F.col("ts").isNotNull()).withWatermark("ts", LATENESS)
             .select(F.pmod(F.xxhash64(*FLOW_KEY), F.lit(BUCKETS)).alias("bucket"), *FLOW_KEY, "ts",
                     F.unix_micros("ts").alias("us"), "length", "No", "Source_File"))
    closed = lines.groupBy("bucket").applyInPandasWithState(
        update, f"{KEY_DDL}, {SUMS_DDL}", "flows string", "append", GroupStateTimeout.EventTimeTimeout)
    writer = (with_statistics(closed).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_flows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The flows that the stopped query of ``checkpoint`` keeps open, with their statistics so far."""
    state = spark.read.format("statestore").load(checkpoint)
    fields = f"{KEY_DDL}, {SUMS_DDL}".replace(" ", ":").replace(",:", ",")
    flows = F.from_json("value.groupState.flows", f"array<struct<{fields}>>")
    return with_statistics(state.select(F.inline(flows)))


def read_packet_flows(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """All flows so far: the closed ones of the table and the open ones."""
    still_open = open_flows(spark, checkpoint)
    return spark.read.schema(still_open.schema).parquet(table).unionByName(still_open)
