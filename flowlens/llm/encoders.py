"""Token ids of whole texts by the libraries ``tokenizers`` and ``sentencepiece``, which code each distinct word once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SPACE = "▁"
#: Words that a Python worker remembers; past it, it begins anew. Longer ones are coded each time.
REMEMBERED, LONGEST = 1_000_000, 60
#: Bytes of texts that are coded at once, but for longer texts.
AT_ONCE = 2_000_000
#: Where an English letter meets an ASCII mark, digit or line end, the split pattern of byte-level tokenizers cuts.
AFTER_LETTER = re.compile(r"(?<=[A-Za-z])(?=[\n!-@\[-`{-~])")
#: A word after one space.
PLAIN_WORD = re.compile(r" [^\s]{1,%d}\Z" % (LONGEST - 1))
#: White space before a space, where tokens may hold several, and the end of a word there; in the syntax of Arrow.
SPACE_RUN, WORD_END = (rf"([{but}\pZ\s\x0b\x1c-\x1f\x{{85}}]) " for but in ("", "^"))


def slices(texts: pa.Array, size: int = AT_ONCE) -> Iterator[pa.Array]:
    """``texts`` in parts of about ``size`` bytes."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]))


class Encoder(dict):
    """Ids of words as 32-bit integers, computed on first use.

    Texts are cut into words before each space that does not follow white space; tokens of either library end there.
    """

    #: Texts that hold one of these are coded as a whole.
    whole: tuple[str, ...] = ()
    #: Whether words can be coded one by one.
    by_word = True

    def __init__(self, remembered: int):
        super().__init__()
        self.remembered = remembered
        #: Words whose tokens do not join to the same text, and whether the last texts that were coded have none.
        self.unfaithful, self.faithful = set(), True

    def ids_of(self, word: str) -> bytes:
        raise NotImplementedError

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id."""
        raise NotImplementedError

    def measure(self) -> None:
        self.bytes_of_ids = self.token_bytes()
        self.lengths = np.fromiter(map(len, self.bytes_of_ids), np.int64, len(self.bytes_of_ids))

    def learn(self, words: list[str]) -> None:
        """Code ``words`` ahead if that is faster than one by one."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
            self.unfaithful.clear()
        ids = self.ids_of(word)
        if b"".join(map(self.bytes_of_ids.__getitem__, array("i", ids))) != word.encode():
            self.unfaithful.add(word)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def words_of(self, texts: pa.Array) -> pa.ListArray:
        if self.by_word and not any(pc.any(pc.match_substring(texts, t)).as_py() for t in ("\0", *self.whole)):
            if pc.any(pc.match_substring_regex(texts, SPACE_RUN)).as_py():
                return pc.split_pattern(pc.replace_substring_regex(texts, WORD_END, "\\1\0 "), "\0")
            return pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        return pa.array([[t] if not self.by_word or any(w in t for w in self.whole) else
                         re.split(r"(?<!\s)(?= )", t) for t in texts.to_pylist()], pa.list_(pa.string()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text as a list of 32-bit integers; none for null."""
        self.faithful = True
        return pa.concat_arrays([self._encode(part.fill_null("")) for part in slices(texts)])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words = self.words_of(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([w for w in distinct if w not in self])
        table = list(map(self.__getitem__, distinct))
        self.faithful &= self.unfaithful.isdisjoint(distinct)
        ids, sizes = np.frombuffer(b"".join(table), np.int32), np.fromiter(map(len, table), np.int64, len(table)) // 4
        which = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        places = np.repeat(shift, sizes[which]) + np.arange(ends[-1])
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[places], pa.int32()))


class ByteLevel(Encoder):
    """A byte-level BPE tokenizer file of ``tokenizers``, without special tokens around the text.

    Their strings inside a text are ordinary text if ``plain``, else they become the special token. Texts that hold
    one, and all texts under a tokenizer that does more than split and merge, are coded as a whole.
    """

    def __init__(self, model: bytes, plain: bool, remembered: int = REMEMBERED):
        super().__init__(remembered)
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = plain
        parts = json.loads(model)
        split = parts["pre_tokenizer"] or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not parts["normalizer"])
        self.added = {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        self.whole = tuple(t["content"] for t in parts["added_tokens"] if not (plain and t["special"]))
        self.measure()

    def _coded(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids_of(self, word: str) -> bytes:
        if self.by_word and not any(t in word for t in self.whole):
            pieces = AFTER_LETTER.split(word)
            if len(pieces) > 1:
                return b"".join(map(self.__getitem__, pieces))
        return self._coded(word)

    def learn(self, words: list[str]) -> None:
        """Code words that begin with a space in one call, which is faster, and cut the ids where the words end."""
        words = [w for w in words if PLAIN_WORD.match(w)] if self.by_word else []
        if len(words) < 8 or len(self) + len(words) > self.remembered:
            return
        ids = self._coded("".join(words))
        ends = np.cumsum(self.lengths[np.frombuffer(ids, np.int32)])
        cuts = 4 * np.searchsorted(ends, np.cumsum([len(w.encode()) for w in words])) + 4
        start = 0
        for word, cut in zip(words, cuts.tolist()):
            self[word] = ids[start:cut]
            start = cut

    def token_bytes(self) -> list[bytes]:
        # Printable characters stand for the bytes in the vocabulary.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {
            chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        return [self.added[i] if i in self.added else bytes(map(byte.__getitem__, self.tokenizer.id_to_token(i) or ""))
                for i in range(self.tokenizer.get_vocab_size())]


class Pieces(Encoder):
    """A BPE model of ``sentencepiece``; it puts a space before each text, so ``encode`` expects one there."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        super().__init__(remembered)
        self.model = SentencePieceProcessor(model_proto=model)
        self.names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        #: No piece has a space after another character.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.names)
        self.measure()

    def ids_of(self, word: str) -> bytes:
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id(SPACE)] if word else []
        return array("i", ids).tobytes()

    def token_bytes(self) -> list[bytes]:
        return [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                for i, p in enumerate(self.names)]


def tokenizer_file(name: str) -> bytes:
    """Contents of a tokenizer file in the folder that TOKENIZER_DIR names, or of a path."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), "rb") as file:
        return file.read()


@lru_cache(4)
def byte_level(model: bytes, plain: bool, remembered: int = REMEMBERED) -> ByteLevel:
    """The tokenizer of a file's contents; a Python worker keeps it, and the words it knows, for its next tasks."""
    return ByteLevel(model, plain, remembered)


@lru_cache(4)
def pieces(model: bytes, remembered: int = REMEMBERED) -> Pieces:
    """As :func:`byte_level`, for a SentencePiece model."""
    return Pieces(model, remembered)
