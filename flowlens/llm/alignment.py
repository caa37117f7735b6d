"""Cross-tokenizer alignment: the smallest groups of tokens of two tokenizers that cover the same bytes of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import cut_lineage
from flowlens.llm.encoders import Encoder, byte_level, pieces, slices, tokenizer_file
from flowlens.session import scratch_path, ship_library

#: Words that a Python worker remembers for each tokenizer, and bytes of texts that it aligns at once.
REMEMBERED, AT_ONCE = 200_000, 500_000
GROUP = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])


def terminals(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two tokenizers the last token, a number in ``b_ends``, of those it is connected with.

    ``a_ends`` and ``b_ends`` are the ascending byte offsets at which the tokens end; both begin at 0 and end alike.
    Every token points to the overlapping one that reaches farthest to the right. The pointers are doubled, all at
    once, until each leads to the end of its group.
    """
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    last = a_ends[over_b] == b_ends if n else np.zeros(0, bool)
    to = np.concatenate((n + over_a, np.where(last, n + np.arange(len(b_ends)), over_b)))
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to[:n] - n, to[n:] - n
        to = further


def _bytes_match(ids: pa.ListArray, table: list[bytes], texts: list[bytes]) -> np.ndarray:
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return np.array([b"".join(map(table.__getitem__, values[a:b].tolist())) == t
                     for a, b, t in zip(ends, ends[1:], texts)], bool)


def groups_of(texts: pa.Array, a: Encoder, b: Encoder) -> pa.ListArray:
    """The groups of tokens of each text with a space before it; none for null, empty and unfaithfully coded texts."""
    full = np.array(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False), bool)
    spaced = pc.binary_join_element_wise(" ", texts.fill_null(""), "")
    coded = []
    for x in (a, b):
        coded.append(x.encode(spaced))
        if not x.faithful:
            full &= _bytes_match(coded[-1], x.bytes_of_ids, spaced.cast(pa.binary()).to_pylist())
    coded = [ids.filter(pa.array(full)) for ids in coded]
    (a_ids, a_sizes), (b_ids, b_sizes) = [(c.flatten().to_numpy(), c.value_lengths().to_numpy()) for c in coded]
    a_ends, b_ends = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    a_last, b_last = terminals(a_ends, b_ends)
    ends = np.flatnonzero(b_last == np.arange(len(b_last)))
    both = [pa.ListArray.from_arrays(pa.array(np.append(0, np.searchsorted(last, ends, "right")), pa.int32()),
                                     pa.array(ids)) for last, ids in ((a_last, a_ids), (b_last, b_ids))]
    per_text = np.zeros(len(texts), np.int64)
    per_text[full] = np.diff(np.searchsorted(ends, np.append(0, np.cumsum(b_sizes))))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()),
                                    pa.StructArray.from_arrays(both, fields=list(GROUP)))


def align(docs: DataFrame, a: bytes, b: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """row (a number of its own), doc_id and groups for every document, kept as a table in the shared folder.

    A text with a space before it is coded by the byte-level tokenizer file ``a`` and the SentencePiece model ``b``.
    Where tokens of both end, a group ends: ``groups`` holds the ids of both sides.

    Null and empty texts have no groups, nor have those that either tokenizer does not code faithfully. Special
    tokens inside a text are plain text. Repeated rows are repeated in the result. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    models = spark.sparkContext.broadcast((a, b))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_level(models.value[0], True, REMEMBERED), pieces(models.value[1], REMEMBERED)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1), AT_ONCE):
                yield pa.RecordBatch.from_arrays([batch.column(0)[done:done + len(texts)], groups_of(texts, *encoders)],
                                                 names=["doc_id", "groups"])
                done += len(texts)

    path = scratch_path(spark, "alignment")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.mapInArrow(grouped, f"doc_id {kind}, groups array<struct<a:array<int>,b:array<int>>>")
     .select(F.monotonically_increasing_id().alias("row"), "*").write.parquet(path))
    return spark.read.parquet(path)


def links(aligned: DataFrame) -> DataFrame:
    """row, a and b: the two tokens that end each group of :func:`align`."""
    return (aligned.select("row", F.explode("groups").alias("g"))
            .select("row", *[F.element_at(f"g.{side}", -1).alias(side) for side in ("a", "b")]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often, in all documents, two ids are linked: a, b, n and best, whether no id is linked with b more often.

    Of two linked tokens one ends with the bytes of the other, so the rows are bounded by the bytes of both
    vocabularies, whatever the size of the corpus; the table can be sent to every executor.
    """
    most = F.max("n").over(Window.partitionBy("b"))
    counts = links(aligned).groupBy("a", "b").agg(F.count("*").alias("n"))
    return cut_lineage(counts.select("a", "b", "n", (F.col("n") == most).alias("best")))


def document_alignment(spark: SparkSession, folder: str, a: str = "byte_bpe_50k.json",
                       b: str = "piece_bpe_32k.model") -> DataFrame:
    """Sizes and digest of the alignment of every document of a folder, and how common its links are.

    ``a`` and ``b`` lie in the folder that TOKENIZER_DIR names, or are paths.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    aligned = align(docs, tokenizer_file(a), tokenizer_file(b))
    zero = F.lit(0).cast("bigint")

    def total(side: str):
        return F.aggregate("groups", zero, lambda n, g: n + F.size(g[side]))

    shown = F.array_join(F.transform("groups", lambda g: F.concat(
        F.array_join(g["a"].cast("array<string>"), ","), F.lit("|"), F.array_join(g["b"].cast("array<string>"), ","))), ";")
    size = F.size("groups").cast("bigint")
    digests = aligned.select("row", "doc_id", total("a").alias("n_a"), total("b").alias("n_b"), size.alias("n_groups"),
                             size.alias("n_links"), F.when(size > 0, F.sha2(shown, 256)).otherwise("").alias("groups_sha256"))
    sums = (links(aligned).join(F.broadcast(link_counts(aligned)), ["a", "b"])
            .groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))
    return digests.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, zero).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")
