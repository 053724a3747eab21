"""WARC archives: one gzip member per record, written in parallel and read back as streams.

Archives are ordinary `.warc.gz` files in shared storage, one per written partition. A page whose payload equals that of
an earlier page becomes a revisit record, which names the page it repeats and holds no payload of its own.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import shared_folder, stored

BLOCK = 1 << 20
SALTS = 32
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the length of the full payload in its HTTP header."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        *([("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{refers_to}>")] if revisit else []),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return zlib.compress(head.encode() + block + b"\r\n\r\n", wbits=31)


def html_digest() -> Column:
    return F.sha1(F.coalesce("html", F.lit(""))).alias("digest")


def first_copies(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload equals that of a page with a smaller id.

    Only ids and digests are shuffled. Copies of one payload are reduced before the shuffle and joined in salted parts,
    so a payload that a large share of the pages has in common is spread over many tasks.
    """
    digests = pages.where("page_id is not null").select("page_id", html_digest())
    firsts = (
        digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where("last > refers_to").drop("last")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salted = digests.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return salted.join(firsts, ["digest", "salt"]).where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page (page_id, url, html) as a record; returns the list of archives: archive, records.

    Of pages with equal payloads the one with the smallest id is a response and the others revisit it. A null html is an
    empty payload; a page without an id is always a response. Pages that share an id but not their html get a record each. Each attempt of a task writes a file of its own, and only
    those of successful attempts are listed, so a lost executor leaves no gap and no record twice.
    """
    rows = pages.select("page_id", "url", "html", html_digest()).join(first_copies(pages), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, records, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or system.open_output_stream(f"{root}/{name}", compression=None)
            for page, url, html, refers in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                out.write(record_bytes(page.as_py(), url.as_py(), (html.as_py() or "").encode(), refers.as_py()))
            records += len(batch)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})

    return stored(rows.mapInArrow(write, MANIFEST), "archive-list")


def members(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Contents of each gzip member of a stream, decompressed as its blocks arrive."""
    inflate, parts = None, []
    for block in blocks:
        while block:
            inflate = inflate or zlib.decompressobj(wbits=31)
            parts.append(inflate.decompress(block))
            block = inflate.unused_data
            if inflate.eof:
                yield b"".join(parts)
                inflate, parts = None, []
    if inflate:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> dict:
    """Fields of one record; raises ValueError if its length or a digest does not fit."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
    length = int(fields["Content-Length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length does not fit")
    if f"sha1:{payload_digest(block)}" != fields["WARC-Block-Digest"]:
        raise ValueError("a record's digest does not fit")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    if not revisit and (payload_digest(payload) != digest or len(payload) != size):
        raise ValueError("a record's payload does not fit its digest or length")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the listed archives, each read as one stream with one record in memory at a time.

    Lengths and digests are checked, and so is the number of records where the list states it; what does not fit fails the job. `payload` is null for revisits, and for
    all records if `payloads` is off (they are checked all the same).
    """
    schema = archives.sparkSession.createDataFrame([], RECORDS).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, expected in zip(batch["archive"].to_pylist(), batch["records"].to_pylist(), strict=True):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows, held, found = [], 0, 0
                    for member in members(iter(lambda: stream.read(BLOCK), b"")):
                        rows.append(parse_record(member) | ({} if payloads else {"payload": None}))
                        held += len(member) if payloads else 500
                        found += 1
                        if held > 8 * BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, schema=record_schema())
                            rows, held = [], 0
                    if expected not in (None, found):
                        raise ValueError(f"{path} holds {found} records instead of {expected}")
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=record_schema())

    records = F.col("records") if "records" in archives.columns else F.lit(None).cast("long")
    spread = archives.select("archive", records.alias("records")).repartition(max(1, archives.count()))  # a task for each archive
    return spread.mapInArrow(read, schema)


def record_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in RECORDS.split(", "))])


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the shared folder and read back what they hold, without the payloads."""
    return read_archives(write_archives(pages, shared_folder(pages.sparkSession, "warc")), payloads=False).drop("payload", "url")
