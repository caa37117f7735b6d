"""Token counts of a unigram tokenizer: the best segmentation is scored and counted but never written down."""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowlens.session import ship_library

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Counts of distinct words that a task remembers; past it, it begins anew.
REMEMBERED = 1_000_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model that can match text, with their scores."""
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter(dict):
    """Pieces of the best segmentation of a word, computed on first use.

    An Aho-Corasick automaton lists the vocabulary's matches by their end. Per position the best score and its
    number of pieces are carried on. At equal scores the longest last piece wins, as it is reached first. A
    character that is no piece itself may stand as unknown: it counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        #: Whether words can be counted one by one: no piece has a space or line feed after another character.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece, _ in vocabulary)

    def __missing__(self, word: str) -> int:
        scores, counts = [0.0] + [-inf] * len(word), [0] * (len(word) + 1)

        def unknown(end: int) -> None:
            char = word[end - 1]
            if char not in self.single and scores[end - 1] + self.unknown > scores[end]:
                scores[end] = scores[end - 1] + self.unknown
                counts[end] = counts[end - 1] + len(char.encode(errors="replace"))

        done = 0
        for last, (length, score) in self.matches.iter(word):
            while done < last:
                done += 1
                unknown(done)
            total = scores[last + 1 - length] + score
            if total > scores[last + 1]:
                scores[last + 1], counts[last + 1] = total, counts[last + 1 - length] + 1
        while done < len(word):
            done += 1
            unknown(done)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = counts[-1]
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a text; a space is put before it, as the tokenizer does."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self[text]
        total = 0
        for i, line in enumerate(text.split("\n")):
            total += self["\n"] if i else 0
            first, *words = line.split(SPACE)
            total += self[first] if first else 0
            if "" in words:
                total += self._spaced(words)
            else:
                total += sum(map(self.__getitem__, map(SPACE.__add__, words)))
        return total

    def _spaced(self, words: list[str]) -> int:
        """Tokens of words of which some are preceded by several spaces."""
        total, spaces = 0, ""
        for word in words:
            spaces += SPACE
            if word:
                total += self[spaces + word]
                spaces = ""
        return total + (self[spaces] if spaces else 0)


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, the tokens of each whole text under the unigram ``vocabulary`` of (piece, score).

    Null and empty texts have none. An existing column n_tokens is replaced. An empty table gives an empty result.
    The vocabulary, tens of thousands of short pieces, is broadcast.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(shared.value)
        for texts in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return docs.drop("n_tokens").withColumn("n_tokens", counted(F.col(text)))


def document_tokens(spark, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Tokens of every document of a folder; ``model`` lies in the folder that TOKENIZER_DIR names, or is a path."""
    vocabulary = read_vocabulary(os.path.join(os.environ.get("TOKENIZER_DIR", ""), model))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")
