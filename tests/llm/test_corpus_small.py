"""Operators on documents against brute-force versions, on the small tables and on rows with odd values."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlens.llm import components, decontaminate, fmindex, lines, mixing, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, source string, size string, words int, `key` string"

# Made-up rows: nulls, white space only, repeats, a text without spaces, and columns named like internal ones.
ODD = [(1, None, "a", "x", 1, None), (2, "", None, None, None, "k"), (None, "one two three", "a", "x", 1, "k"),
       (3, " \t\n ", "b", "x", 1, "k"), (4, "one two three four " * 30, "b", "x", 1, "k"),
       (4, "one two three four " * 30, "b", "x", 1, "k"), (5, "ü" * 70_000, "c", "x", 1, "k"),
       (6, "a\n\na\nb c d", "c", "x", 1, "k"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module", params=["sf0.001", "odd", "empty"])
def docs(request, spark, data_root, odd):
    if request.param == "odd":
        return odd
    if request.param == "empty":
        return odd.limit(0)
    return spark.read.parquet(f"{data_root}/{request.param}/documents.parquet")


def test_mix_reaches_targets_and_repeats(docs):
    mix = mixing.mix_sources(docs)
    rows = [r.asDict() for r in mix.collect()]
    assert Counter((r["doc_id"], r["text"], r["copies"]) for r in rows) == Counter(
        (r["doc_id"], r["text"], r["copies"]) for r in mixing.mix_sources(docs.repartition(5)).collect())
    assert len(rows) == docs.count()
    sizes, by_source = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r["size"] == len(WORD.findall(r["text"] or ""))
        assert 0 <= r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        by_source[r["source"]].append(r)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > 3 * sizes[s]} or open_
        for s in full:
            target[s] = min(share * weights[s], 3 * sizes[s])
            left -= target[s]
        open_ -= full
    for s, own in by_source.items():
        assert own[0]["source_size"] == sizes[s]
        assert own[0]["target"] == pytest.approx(target[s])
        most = max(Counter((r["doc_id"], r["text"]) for r in own).values()) * max(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= most / 2 + 1e-6


def test_quality_measures(docs):
    for r in quality.assess(docs).collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if counts[g] > 1 for j in range(i, i + 3)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)),
            len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_quality_removes_lines_then_documents(spark):
    good = "\n".join(f"This is sentence number {i} of an ordinary text about things." for i in range(12))
    bad = "Home | News | Sport | Contact"
    rows = {r["doc_id"]: r for r in quality.assess(spark.createDataFrame(
        [(1, good + "\n" + bad), (2, "BUY!! NOW!! " * 40), (3, good.replace("\n", "\n" + bad * 20 + "\n"))],
        "doc_id bigint, text string"), max_repeats=1).collect()}
    assert rows[1]["kept"] and rows[1]["cleaned"] == good
    assert not rows[2]["kept"] and not rows[3]["kept"]


@pytest.mark.parametrize("line, noise", [
    ("## Getting started", False), ("**Note**", False), ("if a == b", False), ("i++;", False), ("> I agree", False),
    ("C++ guide", False), ("What?? No.", False), ("### 1. What is it?", False), ("> > quoted twice by someone", False),
    ("| name | size | date |", False), ("- one of the two", False), ("x = cost$$ ?? {", False), ("either / or", False),
    ("Are you sure?! It was the day before.", False), ("!!! $$$ !!!", True), ("Home > Shop > Shoes", True),
    ("BUY!!! NOW!!! IT IS CHEAP!!!", True), ("Home | News | Sport | Contact", True),
    ("Read our privacy policy", True)])
def test_lines_that_are_noise(line, noise):
    assert quality.line_fails(line.encode(), line.encode().split()) is noise


def _simhash(text: str) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_against_all_pairs(docs):
    rows = [(r["doc_id"], _simhash(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a ^ rows[j][1]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in set(group)}
    expected = Counter((d, f"{p:016x}", least[g]) for (d, p), g in zip(rows, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_fingerprints_at_the_radius_are_linked(spark):
    base = 0x0F0F_3355_00FF_1234
    prints = [base, base ^ 1, base ^ (1 << 63) ^ (1 << 20), base ^ 0b111000, 0, (1 << 64) - 1, 3]
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint bigint")
    found = components.connected_components(simhash.near_fingerprints(df)).collect()
    assert len(found) == 3


@pytest.mark.parametrize("radius, bucket", [(2, simhash.BUCKET), (2, 20), (0, 20), (3, 20)])
def test_crowded_and_sparse_parts_give_the_links_of_all_pairs(spark, radius, bucket):
    random = Random(7)
    prints = {random.getrandbits(64) for _ in range(200)}
    for p in list(prints)[:40]:  # neighbours of up to 5 bits, most of which share their lower parts
        prints |= {p ^ sum({1 << random.randrange(40, 64) for _ in range(random.randint(1, 5))}) for _ in range(10)}
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint bigint")
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= radius]
    expected = components.connected_components(spark.createDataFrame(
        [tuple(p - (1 << 64) if p >> 63 else p for p in pair) for pair in pairs], "a bigint, b bigint"))
    found = components.connected_components(simhash.near_fingerprints(df, radius, bucket))
    assert set(found.collect()) == set(expected.collect())


def test_few_unlike_fingerprints_are_compared(spark):
    n = 200_000
    prints = spark.range(n).select(F.xxhash64("id").alias("fingerprint"))
    sizes = simhash.shared_parts(prints, 2).groupBy("bucket").count()
    assert sizes.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] < n * n / 1_000_000


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(6, 60)}}


def test_fm_index_finds_every_occurrence():
    import numpy as np
    rng = np.random.default_rng(3)
    text = np.concatenate([np.append(rng.integers(1, 4, rng.integers(1, 90)), 0) for _ in range(60)])
    index = fmindex.FMIndex(text)
    for n in (1, 2, 5, 9):
        phrases = rng.integers(1, 6, (50, n))
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            expected = [i for i in range(len(text) - n + 1) if (text[i:i + n] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


@pytest.mark.parametrize("block_words, shard_words", [(5_000_000, 1_000_000), (200, 1_000_000), (5_000_000, 300)])
def test_contamination_against_brute_force(spark, docs, data_root, block_words, shard_words):
    bench = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").union(
        spark.createDataFrame([(900, "two Three"), (901, None), (None, "four one"), (902, "a"), (900, "zzz")],
                              "item_id bigint, text string"))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = [(r["item_id"], w[i:i + 13]) for r in bench.collect() if (w := words(r["text"]))
               for i in range(max(1, len(w) - 12))]
    by_first = defaultdict(list)
    for item, window in windows:
        by_first[window[0]].append((item, window))
    for r in decontaminate.find_contamination(docs, bench, block_words=block_words,
                                              shard_words=shard_words).collect():
        own, hit, items = words(r["text"]), set(), set()
        for i, w in enumerate(own):
            for item, window in by_first.get(w, ()):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    items.add(item)
        assert r["n_words"] == len(own) and r["hit_words"] == sorted(hit)
        assert r["items"] == sorted(str(i) for i in items if i is not None) and r["n_items"] == len(r["items"])
        assert r["contaminated"] == bool(hit and 20 * len(hit) >= len(own))


def test_benchmark_passages_can_be_cut_out(spark):
    item = " ".join(f"q{i}" for i in range(20))
    text = f"\n«Été» {item.upper()}, then {item}; {item}. " + "more words " * 600
    docs = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None)], "doc_id bigint, text string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    rows = {r["doc_id"]: r for r in found.withColumn(
        "rest", decontaminate.without_spans(found["text"], found["hit_spans"])).collect()}
    assert [tuple(s) for s in rows[1]["hit_spans"]] == [(1, 21), (22, 62)] and not rows[1]["contaminated"]
    assert rows[1]["rest"] == "\n«Été» then " + "more words " * 600
    assert rows[2]["hit_spans"] == rows[3]["hit_spans"] == [] and rows[2]["rest"] == "nothing here"


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_boilerplate_lines(spark, docs, broadcast_rows):
    rows = docs.collect()
    sites, home = defaultdict(set), {}
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            line = line.strip(" ")
            if WORD.search(line):
                sites[line].add(r["source"])
                if r["doc_id"] is not None:
                    home[line] = min(home.get(line, r["doc_id"]), r["doc_id"])
    gone = {line for line, s in sites.items() if len(s - {None}) >= 4}
    expected = Counter()
    for r in rows:
        kept = None if r["text"] is None else "\n".join(
            x for x in r["text"].split("\n") if x.strip(" ") not in gone or home.get(x.strip(" ")) == r["doc_id"])
        expected[r["doc_id"], kept] += 1
    out = lines.drop_boilerplate(docs, min_sites=4, broadcast_rows=broadcast_rows)
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == expected


def test_boilerplate_near_the_threshold_is_counted_exactly(spark):
    rows = [(100 * n + i, f"line number {n} here\nown text {n} {i}", f"s{i}") for n in range(30, 50) for i in range(n)]
    out = lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), min_sites=40)
    assert {r["doc_id"] // 100 for r in out.where("n_removed > 0").collect()} == set(range(40, 50))


def test_short_lines_and_lines_without_spaces_are_boilerplate_too(spark):
    shared = ["Read more", "Home\tNews\tSport", "続きを読む"]
    rows = [(i, "\n".join([f"own {i}", *shared, "", " \t", f"end {i}"]), f"s{i}") for i in range(12)]
    out = lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {
        0: rows[0][1], **{i: f"own {i}\n\n \t\nend {i}" for i in range(1, 12)}}
