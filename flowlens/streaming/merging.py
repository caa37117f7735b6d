"""Tables kept current by streams: export lines merged by their id, and the board of the highest alerts.

Each arriving batch leaves a new version in a folder named after it. A version counts once its
``_SUCCESS`` file is there, and a batch that runs again after a failure starts from the version
before it, so it comes to the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.columns import normalise_headers
from flowlens.functions.numeric import nan_to_null
from flowlens.operators import scores
from flowlens.operators.common import few_rows
from flowlens.sources.tables import file_system, folder_names, modified
from flowlens.streaming.jobs import file_stream, typed_scores


def new_version(folder: str, batch_id: int) -> str:
    return f"{folder}/{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest finished version in ``folder``, of batches before ``before`` only if that is given."""
    for name in reversed(folder_names(spark, folder)):
        if (before is None or int(name.split("-")[0]) < before) and modified(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def started(writer, once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


# ---------- export lines merged by id ----------

def start_line_merge(spark: SparkSession, source: str, table: str, checkpoint: str, buckets: int = 64,
                     max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Merge the lines of arriving export files into ``table`` by row_no: new ids are added, known ones replaced.

    The table is cut into ``buckets`` by row_no. A batch writes the buckets it touches anew and leaves the others as
    they are; ``table/commits`` lists for each version where every bucket lies, so a reader sees all of a batch or
    nothing. Of lines with one id in a batch, that of the file modified last counts. Replaced buckets stay on disk.
    """
    arrived = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("arrived")
    lines = normalise_headers(file_stream(spark, source, max_files).select("*", arrived))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("row_no"), F.lit(buckets)).cast("int")).persist()
        touched = {r["bucket"] for r in batch.select("bucket").distinct().collect()}
        commit = latest_version(session, f"{table}/commits", batch_id)
        places = {r["bucket"]: r["path"] for r in session.read.parquet(commit).collect()} if commit else {}
        rows = batch.withColumn("fresh", F.lit(True))
        known = [places[b] for b in sorted(touched) if b in places]
        if known:
            rows = rows.unionByName(session.read.parquet(*known).withColumn("fresh", F.lit(False)))
        kept = [c for c in batch.columns if c != "row_no"]
        merged = rows.groupBy("row_no").agg(
            F.max_by(F.struct(*kept), F.struct("fresh", "arrived", F.xxhash64(*kept))).alias("line"))
        data = new_version(f"{table}/data", batch_id)
        (merged.select("row_no", "line.*").withColumn("folder", F.col("bucket")).repartition("folder")
         .write.partitionBy("folder").parquet(data))
        batch.unpersist()
        places |= {b: f"{data}/folder={b}" for b in touched}
        session.createDataFrame(sorted(places.items()), "bucket int, path string").coalesce(1).write.parquet(
            new_version(f"{table}/commits", batch_id))

    return started(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), once)


def read_merged_lines(spark: SparkSession, table: str) -> DataFrame:
    """The current line of every id; only current buckets are read, not the history."""
    commit = latest_version(spark, f"{table}/commits")
    if commit is None:
        raise FileNotFoundError(f"no batch has been merged into {table}")
    paths = [r["path"] for r in spark.read.parquet(commit).collect()]
    return spark.read.parquet(*paths).drop("arrived", "bucket")


# ---------- board of the highest alerts ----------

def alert_order() -> list:
    return [F.col("rerank_score").desc(), nan_to_null("if_score").desc_nulls_last(), F.col("row_no").asc(),
            F.col("scored_at").desc()]


def start_alert_board(spark: SparkSession, source: str, flows: DataFrame, board: str, checkpoint: str, n: int = 200,
                      max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep the ``n`` highest two-stage alerts as score files arrive; read them with :func:`read_alert_board`.

    ``flows`` are the unified flows. Between batches only the rows on the board are kept. A score row that has left
    the board can't come back, as the board only rises, so repeats of it in later files change nothing either.
    """
    replaced = []

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = scores.distinct_scores(batch).where(
            (F.col("detector") == "two_stage") & F.col("rerank_score").isNotNull())
        before = latest_version(session, board, batch_id)
        if before:
            known = session.read.parquet(before)
            lowest = known.agg(F.min("rerank_score").alias("score"), F.count(F.lit(1)).alias("n")).first()
            if lowest["n"] >= n:
                rows = rows.where(F.col("rerank_score") >= lowest["score"])
        rows = rows.persist()
        found = flows.join(F.broadcast(rows) if few_rows(rows) else rows, on="row_no")
        if before:
            found = found.unionByName(known).dropDuplicates(scores.SCORE_COLUMNS)
        version = new_version(board, batch_id)
        found.orderBy(*alert_order()).limit(n).write.parquet(version)
        rows.unpersist()
        for path in replaced:  # versions that this run wrote itself
            where, files = file_system(session, path)
            files.delete(where, True)
        replaced[:] = [version]

    stream = typed_scores(file_stream(spark, source, max_files))
    return started(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update), once)


def read_alert_board(spark: SparkSession, board: str) -> DataFrame:
    """The board after the last batch, as :func:`flowlens.operators.scores.alert_board` lists it."""
    version = latest_version(spark, board)
    if version is None:
        raise FileNotFoundError(f"no scores have arrived at {board}")
    return scores.alert_board(spark.read.parquet(version).withColumn("anomaly_score", nan_to_null("if_score")))
