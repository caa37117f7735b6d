"""Table sources: Parquet/CSV/JSON by suffix, packet exports and labelled flow exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.columns import normalise_headers

# Columns of a packet export line, as a dissector writes them; everything is text but the ordinal.
PACKET_TEXT_COLUMNS = ["Time", "Source_MAC", "Destination_MAC", "Source_IP", "Destination_IP",
                       "Source_Port", "Destination_Port", "Protocol", "Length", "Info"]

PACKET_SCHEMA = T.StructType(
    [T.StructField("No", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PACKET_TEXT_COLUMNS]
    + [T.StructField("Source_File", T.StringType())])

PACKET_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["No"] + PACKET_TEXT_COLUMNS])


# Holds the text of a CSV line whose cells don't match the header.
BAD_LINE = "_bad_line"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-file-per-table Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def input_version(spark: SparkSession, root: str, tables: tuple[str, ...] = ("cic_flows", "ctu_flows")) -> tuple:
    """What tells the tables in a folder apart from other ones and from themselves after a change."""
    found = [root]
    for name in tables:
        files = spark.read.parquet(table_path(root, name)).select("_metadata.file_modification_time")
        found += files.agg(F.count("*"), F.unix_micros(F.max("file_modification_time"))).first()
    return tuple(found)


def format_of(path: str) -> str:
    """The format that the suffix of a path names; a path without a known suffix holds Parquet."""
    p = path.lower().rstrip("/")
    for suffix, fmt in ((".json", "json"), (".jsonl", "json"), (".csv", "csv"), (".txt", "csv")):
        if p.endswith(suffix):
            return fmt
    return "parquet"


def read_table(spark: SparkSession, path: str | list[str], fmt: str | None = None,
               schema: T.StructType | None = None, quarantine: str | None = None,
               multi_line: bool = False) -> DataFrame:
    """Read a table, choosing the format from the path suffix.

    CSV has a header line, and ``N/A`` stays text (callers decide what is missing). No line
    is dropped: absent cells are NULL and surplus cells are cut. With ``quarantine``, lines
    with too few or too many cells are written to that folder instead, with their text in the
    column :data:`BAD_LINE`, and left out of the result. ``multi_line`` allows line breaks in
    quoted cells; each file is then read by one task.
    """
    paths = [path] if isinstance(path, str) else list(path)
    fmt = fmt or format_of(paths[0])
    reader = spark.read.format(fmt)
    if fmt != "csv":
        return (reader.schema(schema) if schema is not None else reader).load(paths)
    reader = reader.options(header=True, escape='"', multiLine=multi_line, columnNameOfCorruptRecord=BAD_LINE)
    if schema is None:
        schema = reader.load(paths).schema
    if quarantine is None:
        return reader.schema(schema).load(paths)
    lines = reader.schema(T.StructType(schema.fields + [T.StructField(BAD_LINE, T.StringType())])).load(paths)
    lines.where(F.col(BAD_LINE).isNotNull()).write.mode("append").parquet(quarantine)
    # Lines are checked only when all their cells are parsed.
    return reader.options(mode="DROPMALFORMED", columnPruning=False).schema(schema).load(paths)


def file_system(spark: SparkSession, path: str) -> tuple:
    """``path`` as the file system it lies on names it, and that file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def modified(spark: SparkSession, path: str) -> int | None:
    """When a file or folder on any file system that Spark reads was last changed, in ms; None if it doesn't exist."""
    where, files = file_system(spark, path)
    return files.getFileStatus(where).getModificationTime() if files.exists(where) else None


def is_folder(spark: SparkSession, path: str) -> bool:
    where, files = file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    where, files = file_system(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(where)) if files.exists(where) else []


def load_first_available(spark: SparkSession, candidates: list[str], **kwargs) -> DataFrame:
    """Load the first candidate path that exists; raise if none does."""
    for path in candidates:
        if modified(spark, path) is not None:
            return read_table(spark, path, **kwargs)
    raise FileNotFoundError(f"none of {candidates} exists")


def read_packets(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read packet exports with an explicit text schema and tag every line with its file.

    Parquet exports already carry ``Source_File``; CSV exports get it from the
    scan's file metadata. Either way the result has :data:`PACKET_SCHEMA`.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if format_of(paths[0]) == "parquet":
        return spark.read.schema(PACKET_SCHEMA).parquet(*paths)
    raw = read_table(spark, paths, fmt="csv", schema=PACKET_CSV_SCHEMA)
    return raw.select(
        F.col("No").try_cast("bigint").alias("No"), *PACKET_TEXT_COLUMNS,
        F.col("_metadata.file_name").alias("Source_File"))


def read_export(spark: SparkSession, path: str | list[str], spaces: bool = True) -> DataFrame:
    """Read a labelled flow export with its original headers, then normalise them."""
    return normalise_headers(read_table(spark, path), spaces=spaces)
