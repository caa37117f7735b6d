"""Ranked lexical search: the best documents for each query, by the Best Position Algorithm over impact lists."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import cut_lineage
from flowlens.llm.decontaminate import words_of
from flowlens.session import ship_library

#: Query terms that are searched for in one pass over the postings.
BLOCK_TERMS = 1_000_000
#: Postings of one index; a task builds as many as it needs, one after the other.
INDEX_POSTINGS = 4_000_000
#: Entries of each list that are read before the stopping rule is tried; the step doubles from read to read.
FIRST_READ = 32

RESULT = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def weight(documents: int, with_term: int) -> int:
    """A term's weight, higher the fewer of all documents hold it."""
    return floor(1000 * log((2 * documents + 2) / (2 * with_term + 1)))


def impact(times: np.ndarray, words: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What ``times`` occurrences of a term are worth in documents of ``words`` terms, by their length to the mean."""
    length = 100 - 25 + 25 * words * documents // max(1, total)
    return 1_000_000_000 * times // (1000 * times + 12 * length)


class ImpactLists:
    """For each term the documents that hold it, by falling impact, with direct access to a document's entry."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        self.n_docs = n_docs
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        keys = terms[order].astype(np.int64) * n_docs + self.docs
        by_key = np.argsort(keys)
        self.keys, self.entries = keys[by_key], by_key

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best with scores from ``least`` on.

        Lists are read side by side. Each document met gets its whole score at once, by direct access to its entries
        in the other lists, which count as seen as well. In each list, best is the last position up to which all were
        seen; no other document can score more than the weighted impacts there. Reading stops once this bound is
        strictly below the k-th score: at equal scores another document might come first.
        """
        starts, ends = self.starts[terms], self.starts[terms + 1]
        some = ends > starts
        terms, weights, starts, ends = terms[some], weights[some], starts[some], ends[some]
        seen = [np.zeros(n, bool) for n in ends - starts]
        best = np.zeros(len(terms), np.int64)
        known, docs, scores = np.zeros(self.n_docs, bool), [], []
        at, step, kth = 0, FIRST_READ, max(1, least)
        while len(terms):
            met = np.unique(np.concatenate([self.docs[a + at:min(a + at + step, b)] for a, b in zip(starts, ends)]))
            met = met[~known[met]]
            known[met] = True
            keys = terms[:, None] * self.n_docs + met
            places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            held = self.keys[places] == keys
            entries = self.entries[places]
            scores.append((np.where(held, self.impacts[entries], 0) * weights[:, None]).sum(axis=0))
            docs.append(met)
            at += step
            step *= 2
            bound = 0
            for i, marks in enumerate(seen):
                marks[entries[i, held[i]] - starts[i]] = True
                rest = marks[best[i]:]
                gap = int(rest.argmin()) if len(rest) else 0
                best[i] += gap if gap or not len(rest) or not rest[0] else len(rest)
                if best[i] < len(marks):
                    # All before best were seen; the last of them, or the head of the list, bounds the rest.
                    bound += int(weights[i] * self.impacts[starts[i] + max(0, best[i] - 1)])
            found = np.concatenate(scores)
            if len(found) >= k:
                kth = max(kth, int(np.partition(found, -k)[-k]))
            if bound < kth or at >= (ends - starts).max():
                break
        if not docs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        good = scores >= kth
        return docs[good], scores[good]


def _indexes(batches: Iterator[pa.RecordBatch], documents: int, total: int, n_terms: int,
             index_postings: int) -> Iterator[tuple]:
    """Impact lists over a bounded number of postings each, with the ids of their documents."""
    parts, held = [], 0

    def index() -> tuple[ImpactLists, np.ndarray]:
        ids = np.concatenate([p[0] for p in parts])
        lengths, sizes = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        terms, times = (np.concatenate([p[i] for p in parts]) for i in (3, 4))
        docs = np.repeat(np.arange(len(ids)), sizes)
        impacts = impact(times.astype(np.int64), lengths[docs], documents, total)
        return ImpactLists(terms, docs, impacts, len(ids), n_terms), ids

    for batch in batches:
        terms, times = batch.column("terms"), batch.column("times")
        ids = batch.column("doc_id")
        ids = np.array([(2 ** 63 - 1) if i is None else i for i in ids.to_pylist()], np.int64)
        parts.append((ids, batch.column("n").to_numpy(), terms.value_lengths().to_numpy(),
                      terms.flatten().to_numpy(), times.flatten().to_numpy()))
        held += len(parts[-1][3])
        if held >= index_postings:
            yield index()
            parts, held = [], 0
    if parts:
        yield index()


def _blocks(queries: DataFrame, block_terms: int) -> Iterator[list[tuple]]:
    block, held = [], 0
    for name, text in queries.toLocalIterator():
        terms = Counter(words_of(bytes(text or b"")))
        block.append((name, terms))
        held += len(terms)
        if held >= block_terms:
            yield block
            block, held = [], 0
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", block_terms: int = BLOCK_TERMS,
           index_postings: int = INDEX_POSTINGS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: item_id, rank, doc_id and score.

    A document scores, for each term of the query, repeats included, the term's weight times its impact in the document.
    Terms are runs of letters and digits and of all characters beyond ASCII; only A-Z are lower-cased. Equal
    scores rank by ascending doc_id, those without an id last.

    Texts are read once: only the query terms that each holds are kept. A task then searches its documents through
    indexes of ``index_postings`` postings, carrying each query's k-th score from one to the next, and returns ``k`` rows a query.
    The queries pass through the driver in blocks of ``block_terms`` distinct terms.

    Null texts have no terms; queries without terms find nothing. Repeated rows are ranked each. Empty tables give an
    empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    queries = queries.select(item_id, F.col(item_text).cast("binary"))
    out = None
    for block in _blocks(queries, block_terms):
        found = _search_block(docs, block, k, index_postings)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)],
                                      f"query int, item_id {queries.schema[0].dataType.simpleString()}")
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.union(found)
    if out is None:
        return spark.createDataFrame([], f"item_id {queries.schema[0].dataType.simpleString()}, rank int, "
                                         "doc_id bigint, score bigint")
    return out


def _search_block(docs: DataFrame, block: list[tuple], k: int, index_postings: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    for _, terms in block:
        for term in terms:
            vocabulary.setdefault(term, len(vocabulary))
    numbers = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n:bigint,terms:array<int>,times:array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        get, n, sizes, terms, times = numbers.value.get, [], [0], [], []
        for text in texts:
            words = words_of(text.as_py())
            own = np.fromiter((get(w, -1) for w in words), np.int32, len(words))
            which, often = np.unique(own[own >= 0], return_counts=True)
            n.append(len(words))
            sizes.append(sizes[-1] + len(which))
            terms.append(which)
            times.append(often.astype(np.int32))
        offsets = pa.array(sizes, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), *[pa.ListArray.from_arrays(offsets, pa.array(
                np.concatenate(x) if x else [], pa.int32())) for x in (terms, times)]], names=["n", "terms", "times"])

    held = cut_lineage(docs.select("doc_id", counted("text").alias("p")).select("doc_id", "p.*").where("n > 0"))
    documents, total = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = dict(map(tuple, held.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weighted = spark.sparkContext.broadcast([
        (np.array([vocabulary[t] for t in terms], np.int64),
         np.array([n * weight(documents, frequency.get(vocabulary[t], 0)) for t, n in terms.items()], np.int64))
        for _, terms in block])
    n_terms = len(vocabulary)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = weighted.value
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for lists, ids in _indexes(batches, documents, total, n_terms, index_postings):
            for i, (terms, weights) in enumerate(queries):
                doc_ids, scores = top[i]
                found, worth = lists.best(terms, weights, k, int(scores[-1]) if len(scores) == k else 1)
                doc_ids, scores = np.concatenate((doc_ids, ids[found])), np.concatenate((scores, worth))
                order = np.lexsort((doc_ids, -scores))[:k]
                top[i] = doc_ids[order], scores[order]
        for i, (doc_ids, scores) in enumerate(top):
            if len(doc_ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc_ids), i, np.int32)), pa.array(
                    doc_ids, mask=doc_ids == 2 ** 63 - 1), pa.array(scores)], schema=RESULT)

    found = held.mapInArrow(ranked, "query int, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents of a folder closest to each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
