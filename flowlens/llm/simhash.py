"""SimHash near-duplicates: exact comparison of all fingerprints, tile by tile."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlens.llm.common import cut_lineage, look_up
from flowlens.llm.components import connected_components
from flowlens.session import ship_library

HASH_SEED = 42
#: Fingerprints that share a part of their bits and are compared by one call; where more share it, they are tiled.
BUCKET = 2048
#: Fingerprints of one tile, and of one step of a comparison.
TILE, STEP = 512, 64
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text: bits set in over half of the hashes of its shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`simhash` of a text column as the BIGINT with the same bits; a null text is like an empty one."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or b"", shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def links_between(left: np.ndarray, right: np.ndarray, radius: int) -> list[dict]:
    """Links that connect all fingerprints of two tiles within ``radius`` bits, without closing circles.

    Both sides are put in the order of their population counts. Steps of the left side meet only that part of the right
    one whose counts differ by ``radius`` at most.
    """
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    left, right = [side[np.argsort(np.bitwise_count(side.view(np.uint64)))] for side in (left, right)]
    ones, others = [np.bitwise_count(side.view(np.uint64)).astype(np.int64) for side in (left, right)]
    links = []
    for start in range(0, len(left), STEP):
        stop = min(start + STEP, len(left))
        first = np.searchsorted(others, ones[start] - radius)
        near = right[first:np.searchsorted(others, ones[stop - 1] + radius, "right")]
        differ = left[start:stop, None].view(np.uint64) ^ near[None, :].view(np.uint64)
        rows, cols = np.nonzero(np.bitwise_count(differ) <= radius)
        for a, b in zip(left[start + rows].tolist(), near[cols].tolist()):
            if top(a) != top(b):
                parent[top(a)] = top(b)
                links.append({"a": a, "b": b})
    return links


def shared_parts(prints: DataFrame, radius: int) -> DataFrame:
    """fingerprint and bucket: each distinct fingerprint once for each of ``radius`` + 1 equal parts of its bits.

    Two fingerprints that differ in ``radius`` bits agree in one part at least, so they have a bucket in common.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parts = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)]
    return prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*parts)).alias("bucket"))


def near_fingerprints(prints: DataFrame, radius: int = 2, bucket: int = BUCKET) -> DataFrame:
    """Links a, b that connect all values of the BIGINT column fingerprint within ``radius`` bits of each other.

    Only fingerprints that share a part of their bits are compared, in full by exclusive-or: of unlike ones about one
    pair in 840,000 for two bits. Parts that more than ``bucket`` fingerprints share are split into tiles.
    """
    parts = shared_parts(prints, radius)
    crowded = cut_lineage(parts.groupBy(F.col("bucket").alias("of")).count().where(F.col("count") > bucket).select("of"))
    groups = (look_up(parts, crowded, {"bucket": "of"}, "left_anti")
              .groupBy("bucket").agg(F.collect_list("fingerprint").alias("left")).where(F.size("left") > 1))
    pairs = groups.select("left", F.col("left").alias("right"))
    if not crowded.isEmpty():
        pairs = pairs.union(_tile_pairs(look_up(parts, crowded, {"bucket": "of"}, "left_semi"), radius))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [links_between(a.values.to_numpy(), b.values.to_numpy(), radius) for a, b in zip(left, right)]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return pairs.select(F.explode(linked("left", "right")).alias("l")).select("l.a", "l.b")


def _tile_pairs(prints: DataFrame, radius: int, parts: int = 4) -> DataFrame:
    """left and right: pairs of tiles of a bucket that may hold fingerprints within ``radius`` bits of each other.

    Fingerprints are tiled by the population counts of their ``parts`` equal parts. Two tiles are paired only if
    these counts differ by ``radius`` in sum at most: each differing bit changes one of them by one. Twice the parts
    skip more pairs of tiles and send each tile to more others.
    """
    width = 64 // parts
    base = width + 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << width) - 1)))
              for i in range(parts)]
    tile = sum((c.cast("long") * base ** i for i, c in enumerate(counts)), F.lit(0).cast("long"))
    prints = prints.withColumn("tile", tile)
    sizes = cut_lineage(prints.groupBy(F.col("bucket").alias("in"), F.col("tile").alias("of"))
                        .agg(F.ceil(F.count("*") / TILE).cast("long").alias("blocks")))
    tiles = cut_lineage(look_up(prints, sizes, {"bucket": "in", "tile": "of"})
                        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
                        .groupBy("bucket", "tile", "block").agg(F.collect_list("fingerprint").alias("prints")))

    steps = [s for s in product(range(-radius, radius + 1), repeat=parts)
             if sum(map(abs, s)) <= radius and s >= (0,) * parts]
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))
    digit = [F.floor(F.col("tile") / base ** i) % base for i in range(parts)]
    left = tiles.withColumn("step", step)
    for i in range(parts):
        left = left.where((digit[i] + F.col("step")[i]).between(0, width))
    left = left.select(F.col("bucket").alias("in"),
                       sum((F.col("step")[i] * base ** i for i in range(parts)), F.col("tile")).alias("other"),
                       F.col("tile").alias("from"), F.col("block").alias("from_block"), F.col("prints").alias("left"))
    same = F.col("in").eqNullSafe(F.col("bucket")) & F.col("other").eqNullSafe(F.col("tile"))
    return left.join(tiles, same).where("other <> from or from_block <= block").select("left", F.col("prints").alias("right"))


def _classes(prints: DataFrame, radius: int) -> DataFrame:
    """For each distinct fingerprint (column print) the class: the smallest fingerprint it is connected with."""
    stars = connected_components(near_fingerprints(prints, radius))
    every = prints.select(F.col("fingerprint").alias("print")).distinct()
    return (every.join(stars, F.col("print") == F.col("node"), "left")
            .select("print", F.coalesce("root", "print").alias("class")))


def near_duplicates(docs: DataFrame, radius: int = 2, shingle: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every document.

    Documents whose fingerprints differ in ``radius`` bits at most are linked; component_id is the smallest id that
    links lead to, the document's own included. Texts without words, null ones too, share the fingerprint zero.
    Documents without an id link others but name no component; a component without any id has a null component_id.
    Repeated rows are repeated in the result. An empty table gives an empty result.
    """
    ship_library(docs.sparkSession)
    prints = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"),
                                     fingerprint(F.col(text), shingle).alias("fingerprint")))
    named = prints.groupBy(F.col("fingerprint").alias("of")).agg(F.min("doc_id").alias("least"))
    classes = _classes(prints, radius).join(named, F.col("print") == F.col("of"))
    ids = classes.groupBy(F.col("class").alias("c")).agg(F.min("least").alias("component_id"))
    classes = cut_lineage(classes.join(ids, F.col("class").eqNullSafe(F.col("c"))).select("print", "component_id"))
    return (look_up(prints, classes, {"fingerprint": "print"})
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, radius: int = 2, shingle: int = 3, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each component of :func:`near_duplicates`: that with the smallest id.

    Documents without an id stay only where no other one of the component has an id. Of rows equal in id and text
    one stays. Columns are those of ``docs``.
    """
    ship_library(docs.sparkSession)
    key = F.xxhash64(F.col(doc_id), F.col(text))
    prints = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), key.alias("key"),
                                     fingerprint(F.col(text), shingle).alias("fingerprint")))
    # Nulls come last: the order is by (has no id, id, key).
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = prints.groupBy(F.col("fingerprint").alias("of")).agg(F.min(rank).alias("first"))
    kept = (_classes(prints, radius).join(first, F.col("print") == F.col("of"))
            .groupBy("class").agg(F.min("first").alias("first")).select(F.col("first.key").alias("kept")))
    repeated = prints.groupBy(F.col("key").alias("of")).count().where("count > 1")
    kept = cut_lineage(kept.join(repeated, F.col("kept") == F.col("of"), "left")
                       .select("kept", F.col("of").isNotNull().alias("repeated")))

    def rows(which: Column) -> DataFrame:
        return docs.withColumn("__key", key).join(kept.where(which), F.col("__key") == F.col("kept"), "left_semi")

    once = rows(~F.col("repeated")).drop("__key")
    if kept.where("repeated").isEmpty():
        return once
    return once.union(rows(F.col("repeated")).dropDuplicates(["__key"]).drop("__key"))


def simhash_components(spark, folder: str) -> DataFrame:
    """Fingerprint and component of every document of a folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
