"""Token-id files: documents as ids, entropy-coded in blocks that are read apart from each other.

A file is a frequency table followed by blocks. Ids are coded by a range asymmetric numeral system whose static table
all blocks of the file share. Each block interleaves LANES coders, so that a step codes as many ids at once. Their
states are saved at every CHECKPOINT-th step: reading can begin there. Checksums cover table, blocks and documents.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import cut_lineage, open_store
from flowlens.llm.encoders import byte_level, tokenizer_file
from flowlens.session import scratch_path, ship_library

LANES, CHECKPOINT = 1024, 256
#: Frequencies of a table add up to 2 ** SCALE; states lie in [LOW, 2 ** 32 * LOW).
SCALE, LOW = 20, 1 << 31
#: Ids of a block and of a file; a longer document makes a longer one.
BLOCK_IDS, FILE_IDS = 1 << 20, 1 << 23

TABLE = struct.Struct("<8sIII")
BLOCK = struct.Struct("<8sIIQQQ")
MAGIC = b"TOKENS01"

FILES = "path string, part int, seq int, n_ids bigint, n_docs bigint, bytes bigint"


class Table:
    """Frequencies of ids, scaled to add up to 2 ** SCALE; every id that occurs keeps a share."""

    def __init__(self, shares: np.ndarray):
        self.shares = shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.limits = self.shares * np.uint64((LOW >> SCALE) << 32)

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        counts = np.bincount(ids, minlength=1)
        if np.count_nonzero(counts) > 1 << SCALE:
            raise ValueError(f"more than {1 << SCALE} distinct ids")
        shares = np.where(counts, np.maximum(1, counts * (1 << SCALE) // max(1, counts.sum())), 0)
        while over := int(shares.sum()) - (1 << SCALE):  # what rounding left goes to, or comes from, the most frequent
            most = int(shares.argmax())
            shares[most] -= min(over, int(shares[most]) // 2)
        return cls(shares)

    def pack(self) -> bytes:
        data = zlib.compress(self.shares.astype("<u4").tobytes())
        return TABLE.pack(MAGIC, len(self.shares), len(data), zlib.crc32(data)) + data

    @classmethod
    def unpack(cls, data: bytes) -> Table:
        magic, size, length, crc = TABLE.unpack_from(data)
        packed = data[TABLE.size:TABLE.size + length]
        if magic != MAGIC or zlib.crc32(packed) != crc:
            raise ValueError("damaged frequency table")
        table = cls(np.frombuffer(zlib.decompress(packed), "<u4", size))
        table.id_at = np.repeat(np.arange(size, dtype=np.int32), table.shares.astype(np.int64))
        return table


def encode_block(table: Table, docs: list[tuple[int | None, np.ndarray]]) -> bytes:
    """A block of the documents (id, token ids)."""
    ids = np.concatenate([own for _, own in docs])
    steps = -(-len(ids) // LANES)
    rows = np.full(steps * LANES, ids[-1] if len(ids) else 0, np.int64)
    rows[:len(ids)] = ids
    state = np.full(LANES, LOW, np.uint64)
    words, saved, sizes = [], [], []
    for step in range(steps - 1, -1, -1):  # the last id is coded first, so that reading goes forwards
        own = rows[step * LANES:(step + 1) * LANES]
        full = state >= table.limits[own]
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> np.uint64(32), state)
        share = table.shares[own]
        times = state // share
        state = (times << np.uint64(SCALE)) + (state - times * share) + table.starts[own]
        sizes.append(len(words[-1]))
        if step % CHECKPOINT == 0:
            saved.append(state)
    before = np.concatenate(([0], np.cumsum(sizes[::-1])))[:-1][::CHECKPOINT]
    keys = np.array([doc or 0 for doc, _ in docs], "<i8")
    body = b"".join([keys.tobytes(), np.array([doc is None for doc, _ in docs], np.uint8).tobytes(),
                     np.array([len(own) for _, own in docs], "<i8").tobytes(),
                     np.array([zlib.crc32(own.astype("<u4").tobytes()) for _, own in docs], "<u4").tobytes(),
                     before.astype("<i8").tobytes(), *[s.astype("<u8").tobytes() for s in saved[::-1]],
                     *[w.tobytes() for w in words[::-1]]])
    return BLOCK.pack(MAGIC, LANES, zlib.crc32(body), len(docs), len(ids), len(body)) + body


class Block:
    """A block as it is stored; ids are decoded from the last checkpoint before the first one asked for."""

    def __init__(self, table: Table, data: bytes):
        magic, self.lanes, crc, n_docs, self.n_ids, size = BLOCK.unpack_from(data)
        body = memoryview(data)[BLOCK.size:]
        if magic != MAGIC or len(body) != size or zlib.crc32(body) != crc:
            raise ValueError("damaged block")
        self.table, self.at, self.body = table, 0, body
        keys, null = self._take("<i8", n_docs), self._take(np.uint8, n_docs)
        self.docs = [None if n else k for k, n in zip(keys.tolist(), null)]
        self.ends = np.cumsum(self._take("<i8", n_docs))
        self.crcs = self._take("<u4", n_docs)
        steps = -(-self.n_ids // self.lanes)
        checkpoints = -(-steps // CHECKPOINT)
        self.before = self._take("<i8", checkpoints)
        self.saved = self._take("<u8", checkpoints * self.lanes).reshape(-1, self.lanes)
        self.words = self._take("<u4", (size - self.at) // 4)

    def _take(self, kind, n: int) -> np.ndarray:
        out = np.frombuffer(self.body, kind, n, self.at)
        self.at += out.nbytes
        return out

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop`` (exclusive), counted from the block's first."""
        first, last = start // self.lanes // CHECKPOINT, -(-stop // self.lanes)
        if start >= stop:
            return np.empty(0, np.int32)
        state, at = self.saved[first], int(self.before[first])
        out = np.empty((last - first * CHECKPOINT, self.lanes), np.int32)
        for row in out:
            slot = state & np.uint64((1 << SCALE) - 1)
            row[:] = own = self.table.id_at[slot]
            state = self.table.shares[own] * (state >> np.uint64(SCALE)) + slot - self.table.starts[own]
            low = np.flatnonzero(state < LOW)
            state[low] = (state[low] << np.uint64(32)) | self.words[at:at + len(low)]
            at += len(low)
        skipped = first * CHECKPOINT * self.lanes
        return out.reshape(-1)[start - skipped:stop - skipped]

    def document(self, i: int) -> np.ndarray:
        """The ids of the block's ``i``-th document; raises ValueError if they are not those that were written."""
        own = self.ids(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))
        return self.checked(i, own)

    def checked(self, i: int, own: np.ndarray) -> np.ndarray:
        if zlib.crc32(own.astype("<u4").tobytes()) != self.crcs[i]:
            raise ValueError(f"document {self.docs[i]}: wrong ids")
        return own


def encode_file(docs: list[tuple[int | None, np.ndarray]]) -> Iterator[bytes]:
    """The pieces of a file: the table of all its ids, then blocks of whole documents."""
    table = Table.of(np.concatenate([own for _, own in docs]))
    yield table.pack()
    block, held = [], 0
    for doc in docs:
        block.append(doc)
        held += len(doc[1])
        if held >= BLOCK_IDS:
            yield encode_block(table, block)
            block, held = [], 0
    if block:
        yield encode_block(table, block)


def read_file(stream) -> Iterator[Block]:
    """The blocks of a file, one at a time."""
    head = stream.read(TABLE.size)
    table = Table.unpack(head + stream.read(TABLE.unpack(head)[2]))
    while head := stream.read(BLOCK.size):
        yield Block(table, head + stream.read(BLOCK.unpack(head)[-1]))


def write_ids(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int | None = 0, doc_id: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Encode all documents in ascending order of id and return the files written: path, part, seq and their sizes.

    ``tokenizer`` is the contents of a tokenizer file; ``end_id`` follows the ids of each document. part and seq give
    the order of the files. Null and empty texts have no ids but the end. Documents without an id come first. An
    empty table gives no files.

    Documents are spread by ranges of their id; a task holds the ids of one file at most. It writes files of its own
    names and only those of tasks that succeeded are returned, so a repeated task does no harm. ``folder`` must be
    one that all executors reach.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    docs = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .repartitionByRange(*order).sortWithinPartitions(*order))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, n, files = byte_level(shared.value, False), [], 0, []
        end = np.array([] if end_id is None else [end_id], np.int32)

        def flush() -> None:
            nonlocal held, n
            path, size = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.ids", 0
            with open_store(path, write=True) as out:
                for piece in encode_file(held):
                    size += len(piece)
                    out.write(piece)
            files.append({"path": path, "part": TaskContext.get().partitionId(), "seq": len(files), "n_ids": n,
                          "n_docs": len(held), "bytes": size})
            held, n = [], 0

        for batch in batches:
            coded = encoder.encode(batch.column("text"))
            ids, offsets = coded.values.to_numpy(), coded.offsets.to_numpy()
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
                held.append((doc, np.concatenate((ids[a:b], end))))
                n += len(held[-1][1])
                if n >= FILE_IDS:
                    flush()
        if held:
            flush()
        yield pa.RecordBatch.from_pylist(files, pa.schema([
            ("path", pa.string()), ("part", pa.int32()), ("seq", pa.int32()), ("n_ids", pa.int64()),
            ("n_docs", pa.int64()), ("bytes", pa.int64())]))

    return cut_lineage(docs.mapInArrow(write, FILES))


def read_ids(files: DataFrame, ids: bool = True) -> DataFrame:
    """The documents in the files that :func:`write_ids` returned: doc_id, start, n_tokens, crc32 and ids.

    start is the number of ids in all documents before, crc32 the checksum of the ids as little-endian 32-bit
    integers. All ids are decoded and checked; the column is null unless ``ids`` is set.
    """
    ship_library(files.sparkSession)
    # One row per file of millions of ids, so a single window holds them.
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = row["start"]
                with open_store(row["path"]) as stream:
                    for block in read_file(stream):
                        every = block.ids(0, block.n_ids)
                        own = [block.checked(i, x) for i, x in enumerate(np.split(every, block.ends[:-1]))]
                        sizes = np.array(list(map(len, own)), np.int64)
                        lists = pa.ListArray.from_arrays(pa.array(np.append(0, block.ends), pa.int32()), pa.array(every))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(block.docs, pa.int64()), pa.array(at + block.ends - sizes), pa.array(sizes),
                             pa.array(block.crcs.astype(np.int64)), lists if ids else pa.nulls(len(own), lists.type)],
                            names=["doc_id", "start", "n_tokens", "crc32", "ids"])
                        at += block.n_ids

    return (files.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, crc32 bigint, ids array<int>"))


def document_ids(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Write all documents of a folder as ids below the shared checkpoint folder and list what the files hold.

    ``tokenizer`` lies in the folder that TOKENIZER_DIR names, or is a path.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    files = write_ids(docs, scratch_path(spark, "ids"), tokenizer_file(tokenizer))
    return (read_ids(files, ids=False)
            .select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32")))
