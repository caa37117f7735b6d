"""Quality rules: clean documents line by line, then reject those that lose too much text."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import without_lines
from flowlens.session import ship_library

WHITE = b" \t\n\r\x0b\x0c"
#: Bytes that continue a character in UTF-8.
CONTINUES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"

#: Marks repeated within a sentence, as in shouted or symbol-ridden text. Those that code and markup double are not here.
MARK_RUNS = re.compile(rb"[!?#$%~^]{2,}")
#: Separators of menus and breadcrumbs.
SEPARATORS = {b"|", b">", b"/", "»".encode(), "·".encode(), "•".encode()}
#: Marks that begin a heading, quotation or list entry.
MARKUP = re.compile(rb"(?:(?:#{1,6}|>+|[-*+]|\d+[.)])\s+)+")
#: What statements and blocks of code end with.
CODE_ENDS = (b";", b"{", b"}")
#: Shorter lines are not judged by their marks, unless they have nothing else.
LEAST_WORDS = 5
#: Phrases of page furniture; they count in lines of at most BOILERPLATE_WORDS words.
BOILERPLATE = re.compile(rb"cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|"
                         rb"enable javascript|subscribe to our newsletter|click here|sign in to continue|"
                         rb"share on (?:facebook|twitter)")
BOILERPLATE_WORDS = 15

MEASURES = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("kept_chars", pa.int64()),
                      ("failed_lines", pa.list_(pa.int32()))])


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether a line is noise by its punctuation, a navigation bar or page boilerplate.

    Repeated marks may make up less than a quarter of its characters. A navigation bar has two separators or more,
    and they are a quarter of its words. Headings, quotations, list entries, tables and code are not noise for their
    marks.
    """
    n = len(words)
    if n <= BOILERPLATE_WORDS and BOILERPLATE.search(line.lower()):
        return True
    marks = sum(map(len, MARK_RUNS.findall(line)))
    separators = sum(map(SEPARATORS.__contains__, words))
    if not marks and separators < 2 or words[0].startswith(b"|") or words[-1].endswith(CODE_ENDS):
        return False
    opening = MARKUP.match(line.lstrip())
    if opening:
        marks -= sum(map(len, MARK_RUNS.findall(opening[0])))
        separators -= sum(map(SEPARATORS.__contains__, opening[0].split()))
    size = sum(map(len, words))
    return marks == size or n >= LEAST_WORDS and 4 * marks >= size or separators >= 2 and 4 * separators >= n


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def measure(text: bytes) -> tuple:
    """The values of :data:`MEASURES` for a UTF-8 text."""
    words, seen, duplicates, failed, kept = [], set(), 0, [], 0
    for number, line in enumerate(text.split(b"\n")):
        own = line.split()
        if not own:
            continue
        words += own
        duplicates += line in seen
        seen.add(line)
        if line_fails(line, own):
            failed.append(number)
        else:
            kept += sum(map(len, own))
    chars = len(text.translate(None, WHITE + CONTINUES))
    # kept is in bytes; as a share of all bytes of words it is the share of text that stays
    total = sum(map(len, words))
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), duplicates, repeated_words(words),
            round(chars * kept / total) if total else 0, failed)


def assess(docs: DataFrame, min_words: int = 50, max_repeats: float = 0.5, max_loss: float = 0.5,
           text: str = "text") -> DataFrame:
    """``docs`` with their measures, base_failed, kept and cleaned.

    base_failed: fewer than ``min_words`` words, or more than the share ``max_repeats`` of them in repeated
    three-word windows. Lines are then judged one by one: too many repeated punctuation marks, a navigation bar, or
    boilerplate phrases. cleaned is the text without the failing lines, and kept is false if base_failed or if
    these lines hold more than the share ``max_loss`` of the text.

    A null or empty text has no words and is not kept. Columns with the names of added ones are replaced. An empty
    table gives an empty result.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
                 "kept_chars:bigint,failed_lines:array<int>>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_py() or b"") for t in texts]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), MEASURES)]
                                          if rows else [pa.array([], f.type) for f in MEASURES], fields=list(MEASURES))

    added = [f.name for f in MEASURES][:5]
    docs = docs.drop(*[c for c in [*added, "base_failed", "kept", "cleaned"] if c in docs.columns])
    m = F.col("__m")
    return (docs.withColumn("__m", measured(F.col(text).cast("binary")))
            .select(*docs.columns, *[m[c].alias(c) for c in added], "__m")
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (F.col("n_repeat_words") > max_repeats * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (m["kept_chars"] >= (1 - max_loss) * F.col("word_chars")))
            .withColumn("cleaned", without_lines(F.col(text), m["failed_lines"]))
            .drop("__m"))


def document_quality(spark, folder: str) -> DataFrame:
    """Measures and verdict for every document of a folder."""
    return assess(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text", "cleaned")
