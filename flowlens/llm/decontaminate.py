"""Benchmark decontamination: passages of test items are searched in an FM-index of each shard of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.fmindex import FMIndex
from flowlens.session import ship_library

#: Letters and digits in lower case, and all characters beyond ASCII; anything else separates words.
TO_WORDS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                 for b in range(256))
#: What separates words, as a class of characters in regular expressions.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Words of a shard, but for longer documents; its index takes about 100 bytes a word.
SHARD_WORDS = 1_000_000
#: Words of test items that are searched for in one pass over the corpus.
BLOCK_WORDS = 5_000_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


class Phrases:
    """The windows of a block of test items as numbered words, and the items that each one belongs to."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int, shard_words: int):
        self.shard_words = shard_words
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for name, words in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for i in range(max(1, len(ids) - window + 1)):
                owners.setdefault(ids[i:i + window], set()).add(name)
        self.by_length = {}
        for n in sorted({len(p) for p in owners}):
            own = [p for p in owners if len(p) == n]
            self.by_length[n] = np.array(own, np.int64), [owners[p] for p in own]
        self.shortest = min(self.by_length, default=0)

    def search(self, texts: pa.Array) -> list[dict]:
        """For each text its number of words, the words inside occurrences, and the items that occur."""
        number, found, shard, held = self.numbers.get, [], [], 0
        for text in texts:
            words = words_of(text.as_py())
            shard.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
            held += len(words)
            if held >= self.shard_words:
                found += self._search_shard(shard)
                shard, held = [], 0
        return found + self._search_shard(shard)

    def _search_shard(self, texts: list[np.ndarray]) -> list[dict]:
        """As :meth:`search`, for texts of numbered words that share an index.

        Words that no test item has cannot be part of an occurrence. They only separate stretches, and stretches
        shorter than the shortest phrase are left out of the index.
        """
        ids, starts = [], [0]
        for own in texts:
            ids += [own, np.zeros(1, np.int64)]
            starts.append(starts[-1] + len(own) + 1)
        found = [{"n_words": b - a - 1, "words": [], "items": []} for a, b in zip(starts, starts[1:])]
        ids, starts = np.concatenate([np.zeros(1, np.int64), *ids]), np.array(starts) + 1
        edges = np.flatnonzero(np.diff((ids > 0).astype(np.int8)))
        begins, ends = edges[::2] + 1, edges[1::2] + 1
        long = ends - begins >= max(1, self.shortest)
        if not self.by_length or not long.any():
            return found
        lengths = ends[long] - begins[long] + 1
        places = np.repeat(begins[long] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        index = FMIndex(ids[places])
        hit, pairs = np.zeros(len(ids) + 1, np.int64), set()
        for n, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            times = high - low
            which = np.repeat(np.arange(len(phrases)), times)
            rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = places[index.locate(rows)]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + n, -1)
            texts_hit = np.searchsorted(starts, at, "right") - 1
            pairs |= {(t, owner) for t, p in set(zip(texts_hit.tolist(), which.tolist())) for owner in owners[p]}
        covered = np.flatnonzero(np.cumsum(hit) > 0)
        inside = np.searchsorted(starts, covered, "right") - 1
        hit_texts, first = np.unique(inside, return_index=True)
        for t, own in zip(hit_texts.tolist(), np.split(covered, first[1:])):
            found[t]["words"] = (own - starts[t]).tolist()
        for t, owner in pairs:
            if owner is not None:
                found[t]["items"].append(owner)
        return found


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int, block_words: int,
            shard_words: int) -> Iterator[Phrases]:
    block, held = [], 0
    for name, words in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        if words := words_of(bytes(words or b"")):
            block.append((name, words))
            held += len(words)
            if held >= block_words:
                yield Phrases(block, window, shard_words)
                block, held = [], 0
    yield Phrases(block, window, shard_words)


def _searcher(block: Broadcast):
    """A function of a text column that searches each of its batches for the phrases of ``block``."""

    @F.arrow_udf("struct<n_words:bigint,words:array<int>,items:array<string>>")
    def searched(texts: pa.Array) -> pa.Array:
        return pa.array(block.value.search(texts), pa.struct([
            ("n_words", pa.int64()), ("words", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return searched


def merged_spans(words: Column) -> Column:
    """The sorted numbers ``words`` as spans from_word to to_word (exclusive) that neither overlap nor touch."""
    starts = F.filter(words, lambda w, i: (i == 0) | (F.get(words, i - 1) < w - 1))
    lasts = F.filter(words, lambda w, i: (i == F.size(words) - 1) | (F.get(words, i + 1) > w + 1))
    return F.zip_with(starts, lasts, lambda a, b: F.struct(a.alias("from_word"), (b + 1).alias("to_word")))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what separates each from the next word."""
    words = F.regexp_extract_all(text, F.lit(f"[^{BETWEEN}]++[{BETWEEN}]*+"), F.lit(0))
    kept = F.filter(words, lambda _, i: ~F.exists(spans, lambda s: (s["from_word"] <= i) & (i < s["to_word"])))
    return F.concat(F.regexp_extract(text, f"^[{BETWEEN}]*+", 0), F.array_join(kept, ""))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with n_words, hit_words, hit_spans, n_hit, items, n_items and contaminated.

    An item is searched for by its windows of ``window`` consecutive words, or whole if it is shorter. hit_words are
    the 0-based numbers of the document's words inside any occurrence, n_hit their count, items the sorted ids, as
    strings, of the items found. contaminated: at least one word ``one_in`` is a hit. hit_spans are the hit words as
    merged spans, which :func:`without_spans` cuts out of documents that are to be kept.

    Documents are indexed in shards of ``shard_words`` words. The test items are the query set: they pass through the
    driver in blocks of ``block_words`` words, each sent to every executor.

    Null texts and items have no words. Items without an id cause hits but are not named. Columns with the names of
    added ones are replaced. An empty table, or no items, gives no hits.
    """
    ship_library(docs.sparkSession)
    added = ["n_words", "hit_words", "hit_spans", "n_hit", "items", "n_items", "contaminated"]
    out = docs.drop(*[c for c in added if c in docs.columns])
    columns, found = out.columns, []
    for i, block in enumerate(_blocks(benchmark, item_id, item_text, window, block_words, shard_words)):
        searched = _searcher(docs.sparkSession.sparkContext.broadcast(block))
        out = out.withColumn(f"__found{i}", searched(F.col(text).cast("binary")))
        found.append(F.col(f"__found{i}"))

    def united(field: str):
        return F.array_sort(F.array_distinct(F.flatten(F.array(*[f[field] for f in found]))))

    return (out.select(*columns, found[0]["n_words"].alias("n_words"), united("words").alias("hit_words"),
                       united("items").alias("items"))
            .withColumn("hit_spans", merged_spans(F.col("hit_words")))
            .withColumn("n_hit", F.size("hit_words").cast("long")).withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
            .select(*columns, *added))


def benchmark_hits(spark, folder: str) -> DataFrame:
    """Occurrences of the benchmark's items in every document of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
