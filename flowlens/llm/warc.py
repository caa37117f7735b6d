"""WARC archives: written by the executors, one gzip member per record, and read back as a stream of records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.common import cut_lineage, look_up, open_store
from flowlens.session import scratch_path, ship_library

#: A new archive is begun once one has this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Bytes read and unpacked at a time.
STEP = 1 << 18
#: Rows, and bytes of payload, that the reader hands to Spark at once.
ROWS, ROW_BYTES = 2000, 32 << 20
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100

RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary()), ("record_id", pa.string())])
RECORD_DDL = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary, record_id string")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One WARC record as a gzip member. A revisit has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = "" if page_id is None else page_id
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{name}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as its unpacked pieces. A member must be used up before the next."""
    rest = stream.read(STEP)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            rest = rest or stream.read(STEP)
            piece = unpacker.decompress(rest, STEP)
            if not (rest or piece or unpacker.eof):
                raise ValueError("the archive ends within a record")
            rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            yield piece

    while rest or (rest := stream.read(STEP)):
        yield pieces()


def headers(block: bytes) -> tuple[str, dict[str, str]]:
    """The first line of a header, and its fields by lower-case name."""
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def differs(data: bytes, digest: str) -> bool:
    """Whether ``data`` has another digest than ``digest``, such as sha1:BASE32 or sha256:hex; unknown ones pass."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return False
    found = hashlib.new(kind, data)
    coded = base64.b32encode(found.digest()).decode().rstrip("=")
    return value.lower() != found.hexdigest() and value.upper().rstrip("=") != coded


def page_of(urn: str) -> int | None:
    """The page that a record id written by :func:`record` names."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn)
    return int(found[1]) if found else None


def parse(pieces: Iterator[bytes]) -> dict:
    """One record from its unpacked pieces; raises ValueError if its length or a digest is not as it says.

    The payload is the HTTP body of responses, requests and revisits, and the whole block of other records. Its digest
    is not verified where the body is truncated or stored in chunks, as archives differ in what it covers then.
    """
    data = bytearray()
    while (end := data.find(b"\r\n\r\n")) < 0:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record ends within its header")
        data.extend(piece)
    version, fields = headers(bytes(data[:end]))
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    del data[:end + 4]
    for piece in pieces:
        data.extend(piece)
    name, kind = fields.get("warc-record-id", ""), fields.get("warc-type", "").lower()
    if len(data) != int(fields["content-length"]) + 4 or not data.endswith(b"\r\n\r\n"):
        raise ValueError(f"{name}: wrong length")
    del data[-4:]
    if differs(data, fields.get("warc-block-digest", "")):
        raise ValueError(f"{name}: wrong block digest")
    http: dict[str, str] = {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        end = data.find(b"\r\n\r\n")
        http = headers(bytes(data[:end] if end >= 0 else data))[1]
        del data[:end + 4 if end >= 0 else len(data)]
    digest, revisit = fields.get("warc-payload-digest", ""), kind == "revisit"
    whole = "warc-truncated" not in fields and "transfer-encoding" not in http
    if not revisit and whole and differs(data, digest):
        raise ValueError(f"{name}: wrong payload digest")
    size = http.get("content-length", "")
    known = digest[7:].lower() if digest.lower().startswith("sha256:") else None
    return {"page_id": page_of(name), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": page_of(fields.get("warc-refers-to", "")),
            "payload_bytes": (int(size) if size.isdigit() else None) if revisit else len(data),
            "payload_digest": known if revisit else hashlib.sha256(data).hexdigest(),
            "payload": None if revisit else bytes(data), "record_id": name}


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write page_id, url, html of ``pages`` as archives below ``folder`` and return their paths and record counts.

    Of pages with equal payloads of at least 100 bytes the one with the smallest page_id is a response and the
    others are revisits of it; shorter ones are responses. A null html is an empty payload. Rows that repeat the
    smallest page_id are responses too; pages without an id are revisits if an equal page has one, else responses.
    Each task writes archives of its own names and only those of tasks that succeeded are returned, so a repeated
    task does no harm. ``folder`` must be one that all executors reach, as a URI that PyArrow knows or a path.
    """
    ship_library(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = cut_lineage(pages.where(F.octet_length("payload") >= LEAST_REVISIT)
                         .groupBy(F.col("digest").alias("of"))
                         .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                         .where("n > 1 and first is not null").select("of", "first"))
    pages = look_up(pages, shared, {"digest": "of"}, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "first"))):
                page_id, url, body, digest, first = (x.as_py() for x in row)
                if out is None or done[-1]["bytes"] >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    done.append({"path": f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz", "records": 0, "bytes": 0})
                    out = open_store(done[-1]["path"], write=True)
                member = record(page_id, url, body, digest, first, first is not None and first != page_id, date)
                out.write(member)
                done[-1]["records"] += 1
                done[-1]["bytes"] += len(member)
        if out:
            out.close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("path", pa.string()), ("records", pa.int64()),
                                                          ("bytes", pa.int64())]))

    return cut_lineage(pages.mapInArrow(write, "path string, records bigint, bytes bigint"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that the column path names; each archive is read in sequence by one task.

    Archives of other crawlers are read too, with all their record types: record_id and url tell their records apart,
    as page_id and refers_to are null there. payload_digest is the SHA-256 of the payload, null for revisits that
    name another digest. Lengths and digests are verified, and a wrong one fails the job. payload is null for
    revisits, and for all records unless ``payloads``.
    """
    ship_library(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with open_store(path) as stream:
                    for member in members(stream):
                        row = parse(member)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"")
                        if len(rows) >= ROWS or held >= ROW_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    count = max(1, archives.count())
    return archives.select("path").repartition(count, "path").mapInArrow(read, RECORD_DDL)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder below the shared checkpoint folder and list what the archives hold."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return read_archives(write_archives(pages, scratch_path(spark, "warc")), payloads=False).drop("payload", "url", "record_id")
