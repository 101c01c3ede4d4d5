"""Writes web pages as WARC archives and reads archives back, damaged ones included.

Spark's text source writes the records, so archives can go to any file system that it knows, and its
commit protocol leaves no partial archive behind. The reader checks each record: its version line,
header, length, end and SHA-1 digests. After a failed check it looks for the next gzip member or
version line from which a whole record can be read, goes on there, and reports the bytes between as a
gap. Where only the digest is wrong, it goes on behind the record, whose payload may quote others. Of a
damaged gzip member, the records before the damage are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.sources.store import run_store

#: Smallest payload in bytes that is replaced by a reference to an equal one.
LEAST_REVISIT = 1_000
#: Records per archive file; a file is read whole by one task, so large pages share one with fewer others.
RECORDS_PER_FILE = 2_000
LARGE_PAGE_BYTES = 400_000
LARGE_PAGES_PER_FILE = 10

#: Bytes of a gzip member that are decompressed at once.
STEP = 1 << 16

_END = b"\r\n\r\n"
_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")
_SCHEMA = (
    "file string, offset long, length long, problem string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
)


@dataclass(frozen=True)
class Record:
    """A record, or a gap: then `problem` says why its bytes could not be read."""

    offset: int
    length: int
    problem: str | None = None
    fields: dict[str, str] | None = None
    payload: bytes | None = None


def _differs(digest: str, payload: bytes) -> bool:
    """Whether a SHA-1 digest, in hex or base32, is that of other bytes; other methods aren't checked."""
    method, _, value = digest.partition(":")
    if method.strip().lower() != "sha1" or len(value) not in (32, 40):
        return False
    found = hashlib.sha1(payload).digest()
    return value.upper() != (found.hex().upper() if len(value) == 40 else base64.b32encode(found).decode())


def _record(data: bytes, at: int) -> Record | str:
    """The record that starts at a version line, or what is wrong with it; a gap if just the digest is."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    head = data.find(_END, version.end() - 2)
    if head < 0:
        return "unfinished header"
    lines = data[version.end() : head].decode("utf-8", "replace").split("\r\n")
    names = [x.partition(":")[0].strip().lower() for x in lines if x[:1] not in (" ", "\t")]
    once = [x for x in names if x != "warc-concurrent-to"]
    if not all(":" in x or x[:1] in (" ", "\t") for x in lines) or len(once) != len(set(once)):
        return "broken header"  # one that was cut short runs on into the next record's
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdecimal():
        return "no length"
    start = head + len(_END)
    stop = start + int(fields["content-length"])
    if data[stop : stop + len(_END)] != _END:
        return "wrong length"
    payload = data[start:stop]
    plain = fields.get("warc-type") != "revisit" and not fields.get("content-type", "").startswith("application/http")
    if _differs(fields.get("warc-block-digest", ""), payload) or plain and _differs(fields.get("warc-payload-digest", ""), payload):
        return Record(at, stop + len(_END) - at, "wrong digest")
    return Record(at, stop + len(_END) - at, None, fields, payload)


def _plain_records(data: bytes) -> Iterator[Record]:
    at = 0
    while at < len(data):
        found = _record(data, at)
        if isinstance(found, Record):
            yield found
            at += found.length
            continue
        start, problem = at, found
        while isinstance(found, str):
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            found = _record(data, at) if following else None
        yield Record(start, at - start, problem)


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """A gzip member's content, where reading it ended, and what is wrong with it.

    Of a damaged member, the content is what came out before the damage.
    """
    view, unzip, parts = memoryview(data), zlib.decompressobj(31), []
    while at < len(data) and not unzip.eof:
        before, step = unzip.copy(), view[at : at + STEP]
        try:
            parts.append(unzip.decompress(step))
        except zlib.error:
            # The failed call gave nothing; byte by byte, all up to the damage comes out.
            try:
                for i in range(len(step)):
                    parts.append(before.decompress(step[i : i + 1]))
                    at += 1
            except zlib.error:
                pass
            return b"".join(parts), at, "broken member"
        at += len(step) - len(unzip.unused_data)
    return b"".join(parts), at, None if unzip.eof else "unfinished member"


def salvage(data: bytes) -> Iterator[Record]:
    """All records that can be read from an archive, plain or gzipped, and the gaps between them.

    Offsets in a gzipped archive are those of the record's member. A damaged member yields the whole
    records before the damage, then a gap with the member's offset.
    """
    if not data.startswith(_MAGIC) and (_MAGIC not in data or _VERSION.search(data)):
        yield from _plain_records(data)
        return
    at, gap = 0, None
    while at < len(data):
        content, end, problem = _member(data, at)
        records = _plain_records(content)
        if problem:
            records = (r for r in records if not r.problem)
        for record in records:
            if gap:
                yield Record(gap[0], at - gap[0], gap[1])
                gap = None
            yield Record(at, end - at, record.problem, record.fields, record.payload)
        if problem:
            gap = gap or (at, problem)
            end = data.find(_MAGIC, at + 1)
            end = len(data) if end < 0 else end
        elif gap:  # an empty member
            yield Record(gap[0], at - gap[0], gap[1])
            gap = None
        at = end
    if gap:
        yield Record(gap[0], len(data) - gap[0], gap[1])


def _row(file: str, r: Record) -> dict:
    f = r.fields or {}
    size = f.get("warc-payload-length") if f.get("warc-type") == "revisit" else f.get("content-length")
    return {
        "file": file, "offset": r.offset, "length": r.length, "problem": r.problem,
        "record_type": f.get("warc-type"), "record_id": f.get("warc-record-id"), "refers_to": f.get("warc-refers-to"),
        "target_uri": f.get("warc-target-uri"), "payload_digest": f.get("warc-payload-digest"),
        "payload_bytes": int(size) if size else None, "payload": r.payload,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record and per unreadable gap of all archives in a folder.

    A gap has a `problem` and no record fields. Empty files have no row. Each file is held in memory by
    one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows, size = [], 0
                for record in salvage(content.as_py()):
                    rows.append(_row(file.as_py(), record))
                    size += len(record.payload or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(read, _SCHEMA)


_ARROW = pa.schema([
    (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
    for name, kind in (x.split() for x in _SCHEMA.split(", "))
])


def write_archives(pages: DataFrame, path: str, work) -> None:
    """Writes a record per page (page_id, url, html) to new archives in a folder.

    Of pages with an equal payload of at least LEAST_REVISIT bytes, the one with the largest id is
    written whole; the others become revisit records that refer to it. Null html is an empty payload.
    `work` is the store for the table of revisits.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    large = rows.where(F.col("size") >= LEAST_REVISIT).select("page_id", "digest")
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = work.write(
        large.join(repeated, "digest").where("not (page_id <=> first)").select(F.col("page_id").alias("again"), F.col("digest").alias("same"), "first").distinct(),
        "warc", "revisits",
    )
    marked = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("same")), "left")
    again = F.col("same").isNotNull()

    def name(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name("first"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " "),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.when(again, "0").otherwise(F.col("size").cast("string")),
        F.lit("\r\n\r\n"), F.when(again, "").otherwise(F.col("html")),
    )
    large_page = F.col("size") >= LARGE_PAGE_BYTES
    for part, most in ((marked.where(~large_page), RECORDS_PER_FILE), (marked.where(large_page), LARGE_PAGES_PER_FILE)):
        lines = part.select(record.alias("value")).write.mode("append")
        lines.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", most).text(path)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives the `pages` table of a folder and lists what the archives hold; a gap in them is an error."""
    store = run_store(spark)
    path = store.path("warc", "archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path, store)
    gap = F.raise_error(F.concat_ws(" ", "problem", F.lit("in"), "file", F.lit("at"), "offset")).cast("boolean")
    records = read_archives(spark, path).where(F.when(F.col("problem").isNull(), True).otherwise(gap))

    def page(column: str) -> F.Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    whole = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(whole, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
