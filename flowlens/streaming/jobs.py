"""Structured Streaming jobs: exactly-once score compaction and the per-minute traffic timeline.

Both read their inputs with the file stream source, keep progress (and, for the
timeline, aggregation state) in a checkpoint folder, and can be stopped and
restarted at any batch boundary without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions import labels
from flowlens.functions.columns import normalise_headers
from flowlens.operators import unify
from flowlens.operators.scores import verdict_expr
from flowlens.sources.tables import is_folder

SCORE_COLUMNS = [("row_no", "bigint"), ("detector", "string"), ("if_score", "double"), ("if_flag", "int"),
                 ("rerank_score", "double"), ("scored_at", "timestamp")]

SCORE_SCHEMA = ", ".join(f"{n} {t}" for n, t in SCORE_COLUMNS)

# Lines may arrive this much later than the newest event time seen and still count in their own minute.
TIMELINE_LATENESS = "3 hours"


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path`` with the schema of what is there now.

    A folder is streamed as it is. A single ``NAME.parquet`` file is streamed as
    every ``NAME*.parquet`` file of its folder, so later exports dropped beside
    it (``NAME-0002.parquet`` ...) are picked up as new batches. A file counts
    whenever it arrives, also with a modification time long before the newest one's.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
    return reader.option("pathGlobFilter", f"{stem}*.parquet").parquet(folder or ".")


def typed_scores(scores: DataFrame) -> DataFrame:
    return scores.select(*[F.col(n).cast(t).alias(n) for n, t in SCORE_COLUMNS])


def start_score_compaction(spark: SparkSession, source: str, table: str, checkpoint: str,
                           once: bool = True) -> StreamingQuery:
    """Copy arriving score rows to a Parquet table partitioned by detector.

    The file sink commits each batch in its own metadata log, and the checkpoint
    records which input files were consumed, so a restarted query neither skips
    nor re-writes a batch. Repeated input rows are kept as repeats.
    """
    writer = (typed_scores(file_stream(spark, source)).writeStream.format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint)
              .partitionBy("detector").outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_compacted_scores(spark: SparkSession, table: str) -> DataFrame:
    """The compacted table in export column order (the sink's log decides which files count)."""
    return spark.read.schema(SCORE_SCHEMA).parquet(table).select(*[n for n, _ in SCORE_COLUMNS])


def start_upload_scoring(spark: SparkSession, source: str, table: str, checkpoint: str,
                         score: Callable[[DataFrame], DataFrame], cutoff: float, once: bool = True) -> StreamingQuery:
    """Append arriving upload lines with their scores and verdict to a Parquet table, each line exactly once.

    ``score`` adds if_score and rerank_score; forest scores from ``cutoff`` on are suspicious.
    """
    scored = score(normalise_headers(file_stream(spark, source))).select(
        "upload_row", "upload_name", "if_score", "rerank_score",
        verdict_expr(F.col("rerank_score"), F.col("if_score"), F.lit(cutoff)).alias("verdict"))
    writer = (scored.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upload_scores(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("upload_row bigint, upload_name string, if_score double, rerank_score double, "
                             "verdict string").parquet(table)


def timeline_rows(exports: list[tuple[str, DataFrame]]) -> DataFrame:
    """Canonical (time, duration, label) of labelled exports, stream or batch alike."""
    roles = unify.canonical_roles([(source, normalise_headers(lines)) for source, lines in exports])
    return roles.where(F.col("time").isNotNull()).select(
        F.col("time").cast("timestamp").alias("time"), "duration", "label")


def start_traffic_timeline(spark: SparkSession, cic_source: str, ctu_source: str, updates: str, checkpoint: str,
                           once: bool = True) -> StreamingQuery:
    """Keep per-minute flows, summed duration and malicious count as lines arrive.

    Minutes are event-time windows. They leave the state once both exports have
    gone on by more than :data:`TIMELINE_LATENESS`; lines for them that come later
    still are not counted. Each batch appends the minutes it changed, tagged with
    the batch id, to ``updates``; the newest version of a minute is its current
    value (see :func:`read_timeline`).
    """
    cic, ctu = (timeline_rows([(name, file_stream(spark, source))]).withWatermark("time", TIMELINE_LATENESS)
                for name, source in (("cic", cic_source), ("ctu", ctu_source)))
    per_minute = (cic.unionByName(ctu).groupBy(F.window("time", "1 minute").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("flows"),
                       F.sum(F.coalesce("duration", F.lit(0.0))).alias("volume"),
                       F.sum(labels.contains_benign_or_normal("label")).cast("bigint").alias("malicious")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("minute", F.col("minute.start")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(updates))

    writer = (per_minute.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_timeline(spark: SparkSession, updates: str) -> DataFrame:
    """Current value of every minute: the row of its newest batch.

    A batch replayed after a failure appends under the same batch id with the
    same values, so taking the newest batch's row stays exact.
    """
    log = spark.read.parquet(updates)
    newest = log.groupBy("minute").agg(F.max("batch_id").alias("batch_id"))
    return (log.join(newest, on=["minute", "batch_id"]).dropDuplicates(["minute"])
            .select("minute", F.col("flows").cast("bigint"), F.col("volume").cast("double"),
                    F.col("malicious").cast("bigint")))
