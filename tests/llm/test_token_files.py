"""Tokens of two libraries aligned, written to files and read back, against whole-text coding and plain loops."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pytest

from flowlens.llm import alignment, encoders, ids, search

# Made up: special tokens' strings, runs of spaces, characters that tokenizers change, and odd white space.
TEXTS = ["a<|endoftext|>b  <|endoftext|> c", "  two  spaces ", " ", "\n", "a \nb", "don't 'tis é.'s", "x　 y \x1c z", None, "",
         "日本語 \U0001F9FF x", "▁ ▁a", "<s> <0x41> </s>", "nul\0 byte", "word " * 3000, "xyz" * 500, "a1b2 c3.d", "same", "same"]


@pytest.fixture(scope="module")
def files():
    return [encoders.tokenizer_file(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module", params=["sf0.001", "odd", "empty"])
def docs(request, spark, data_root):
    rows = [(i if i % 5 else None if i == 5 else -i, t, 1) for i, t in enumerate(TEXTS)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    if request.param == "odd":
        return made
    return made.limit(0) if request.param == "empty" else spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def test_ids_are_those_of_the_library(spark, files, docs, tmp_path):
    tokenizer = encoders.ByteLevel(files[0], False).tokenizer
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    expected, start = {}, 0
    for doc, text in rows:
        own = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected[doc] = start, len(own), crc32(np.array(own, "<u4").tobytes()), own
        start += len(own)
    written = ids.write_ids(docs, f"file://{tmp_path}/ids", files[0])
    got = {r["doc_id"]: tuple(r)[1:] for r in ids.read_ids(written).collect()}
    assert got == expected
    assert sum(os.path.getsize(p) for p in tmp_path.glob("ids/*.ids")) == sum(r["bytes"] for r in written.collect())


def test_reading_begins_at_checkpoints_and_damage_is_found():
    rng = np.random.default_rng(2)
    docs = [(i, np.minimum(rng.zipf(1.3, n), 50_256).astype(np.int32)) for i, n in enumerate([700_000, 0, 1, 500_000])]
    data = b"".join(ids.encode_file(docs))
    block, = ids.read_file(io.BytesIO(data))
    assert block.docs == [0, 1, 2, 3] and len(block.saved) > 3
    for i, (_, own) in enumerate(docs):
        assert (block.document(i) == own).all()
    assert (block.ids(650_000, 650_003) == docs[0][1][650_000:650_003]).all()
    for at in (40, len(data) // 2, len(data) - 1):
        with pytest.raises(ValueError):
            list(ids.read_file(io.BytesIO(data[:at] + bytes([data[at] ^ 1]) + data[at + 1:])))


def test_alignment_against_offsets(spark, files, docs, tmp_path):
    a, b = encoders.ByteLevel(files[0], True), encoders.Pieces(files[1])
    rows, expected, links = docs.collect(), {}, Counter()
    for r in rows:
        text, groups = " " + (r["text"] or ""), []
        own = a.tokenizer.encode(text, add_special_tokens=False).ids, b.model.encode(text[1:])
        if len(text) > 1 and all(b"".join(x.bytes_of_ids[i] for i in o) == text.encode() for x, o in zip((a, b), own)):
            ends = [np.cumsum([x.lengths[i] for i in o]).tolist() for x, o in zip((a, b), own)]
            start = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                stop = [e.index(end) + 1 for e in ends]
                groups.append(tuple(tuple(o[s:t]) for o, s, t in zip(own, start, stop)))
                start = stop
        expected.setdefault(r["doc_id"], groups)
        links.update((x[-1], y[-1]) for x, y in groups)
    most = Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    aligned = alignment.align(docs, *files)
    got = aligned.collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(tuple(g["a"]), tuple(g["b"])) for g in r["groups"]] == expected[r["doc_id"]]
    assert {(r["a"], r["b"]): (r["n"], r["best"]) for r in alignment.link_counts(aligned).collect()} == {
        (x, y): (n, n == most[y]) for (x, y), n in links.items()}

    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    for r in alignment.document_alignment(spark, str(tmp_path)).collect():
        groups = expected[r["doc_id"]]
        own = [(links[x[-1], y[-1]], most[y[-1]]) for x, y in groups]
        digest = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(r)[1:] == (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(groups),
            sum(n == best for n, best in own), sum(n for n, _ in own),
            hashlib.sha256(digest.encode()).hexdigest() if groups else "")


def _ranked(rows, items, k):
    """All documents scored for each item, in plain integers."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    docs = [(d, Counter(t)) for d, t in ((d, terms(t)) for d, t in rows) if t]
    n_docs, total = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    for item, text in items:
        scored = []
        for doc, counts in docs:
            m = 75 + 25 * counts.total() * n_docs // total
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (
                1000 * counts[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("postings, block_terms", [(4_000_000, 1_000_000), (50, 40)])
def test_search_against_scoring_all(spark, docs, data_root, postings, block_terms):
    rng = random.Random(4)
    # Made up: few words, so that scores tie and lists are long.
    more = [(1000 + i, " ".join(rng.choices("same word two spaces x y c".split(), k=rng.randrange(1, 30))), 1)
            for i in range(400)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "a bigint, b string, c int").drop("c"))
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").collect()[:25]]
    items += [(900, "Same same WORD two"), (901, None), (902, "?!"), (903, "x y"), (904, "unheard")]
    found = search.search(docs, spark.createDataFrame(items, "item_id bigint, text string"), 20, block_terms=block_terms,
                          index_postings=postings)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_ranked(rows, items, 20), key=str)
    assert search.search(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_search_stops_before_the_ends_of_long_lists():
    n = 100_000
    rng = np.random.default_rng(0)
    docs = np.tile(np.arange(n), 3)
    impacts = rng.integers(1, 1000, 3 * n)
    impacts[:5] = impacts[n:n + 5] = impacts[2 * n:2 * n + 5] = 5000
    lists = search.ImpactLists(np.repeat(np.arange(3), n), docs, impacts, n, 3)
    found, scores = lists.best(np.arange(3), np.array([3, 2, 1]), 5, 1)
    assert sorted(found.tolist()) == [0, 1, 2, 3, 4] and set(scores.tolist()) == {30_000}
