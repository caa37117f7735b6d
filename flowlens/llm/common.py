"""Helpers that the corpus operators share: lookups that scale with the looked-up side, and line removal."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import ensure_checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Most rows of a side that is sent whole to every executor; their columns are a few numbers or a short name.
BROADCAST_ROWS = 200_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def look_up(df: DataFrame, table: DataFrame, on: dict[str, str], how: str = "inner",
            broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` to ``table``, which :func:`cut_lineage` has computed; nulls match nulls.

    ``on`` maps columns of ``df`` to columns of ``table``, which are dropped from the result.
    A table of at most ``broadcast_rows`` rows is broadcast. A larger one is shuffled with
    ``df``; as neither side arrives partitioned by the null-safe keys, Spark can split a
    partition that a frequent key makes large.
    """
    if table.limit(broadcast_rows + 1).count() <= broadcast_rows:
        table = F.broadcast(table)
    match = None
    for left, right in on.items():
        same = df[left].eqNullSafe(table[right])
        match = same if match is None else match & same
    joined = df.join(table, match, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[table[c] for c in on.values()])


#: Rows, of 64 bits each, of the filter that :func:`likely_in` sends to every executor.
FILTER_ROWS = 1 << 20


def likely_in(df: DataFrame, key: str, table: DataFrame, hashes: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be among ``hashes`` of ``table``, so that a join after it shuffles fewer rows.

    Both columns hold 64-bit hashes. Each sets or tests one of 64 * FILTER_ROWS bits; no match is lost, and few other
    rows remain as long as ``table`` has fewer rows than bits. The filter has at most FILTER_ROWS rows at any size.
    """
    def row(hash_: Column) -> Column:
        return hash_.bitwiseAND(F.lit(FILTER_ROWS - 1))

    def bit(hash_: Column) -> Column:
        return F.shiftrightunsigned(hash_, 58).cast("int")

    bits = table.groupBy(row(F.col(hashes)).alias("__row")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col(hashes)))).alias("__bits"))
    tested = F.call_function("shiftright", F.col("__bits"), bit(F.col(key))).bitwiseAND(F.lit(1)) == 1
    return df.join(F.broadcast(bits), row(F.col(key)) == F.col("__row")).where(tested).drop("__row", "__bits")


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines whose 0-based numbers the array ``lines`` holds; null or empty removes nothing."""
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), lines)
    return (F.when(F.coalesce(F.size(lines), F.lit(0)) <= 0, text)
            .otherwise(F.array_join(F.transform(kept, lambda i: parts[i]), "\n")))


def open_store(path: str, write: bool = False):
    """A file as a binary stream, by its path or URI; folders above a written one are made.

    PyArrow knows the object store that Spark names s3a as s3.
    """
    scheme, found, rest = path.partition("://")
    store, name = fs.FileSystem.from_uri(f"s3://{rest}" if found and scheme in ("s3a", "s3n") else path)
    if not write:
        return store.open_input_stream(name, compression=None)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)
