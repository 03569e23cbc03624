"""Writes web pages as WARC archives and reads archives in parallel byte ranges.

Every record is a gzip member of its own, so reading can begin at any member.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from uuid import UUID

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import stored
from .words import slices

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
BLOCK_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
# More ranges than this share tasks.
MOST_TASKS = 20_000
_LINE = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
RECORDS = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"


def record_id(page_id: int | None) -> str:
    """A record id that holds the page's id in its last 64 bits; a bit before them marks a null."""
    return f"<urn:uuid:{UUID(int=1 << 64 if page_id is None else page_id & (1 << 64) - 1)}>"


def page_id(record: str) -> Column:
    """The page's id in a column of such record ids."""
    digits = F.regexp_replace(F.regexp_extract(record, "<urn:uuid:([0-9a-f-]+)>", 1), "-", "")
    return F.when(F.substring(digits, 1, 16) == "0" * 16, F.conv(F.substring(digits, 17, 16), 16, -10).cast("long"))


def format_record(page: int | None, url: str, payload: bytes, digest: str, first: int | None) -> bytes:
    """A gzip member with a response record, or with a revisit of page `first` that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {record_id(page)}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if first is not None:
        lines += [f"WARC-Refers-To: {record_id(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + body + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Writes pages (page_id long, url, html) to WARC files in `folder`, one for each partition.

    `folder` is a new folder that all executors reach (any address that pyarrow
    knows). Of pages with equal payloads of at least `least` bytes, that with the
    smallest page_id is written in full; the others become revisits of it. A null
    html is an empty payload, a null url an empty address. Rows with equal page_ids
    are records with equal ids; rows with equal page_id and html are all written in full.

    Returns the files written, (path, bytes). A repeated task replaces its file
    by an equal one, and a file has its name only once it is whole.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    shared = rows.where(F.length("payload") >= least).groupBy(F.col("sha1").alias("of")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = rows.join(stored(shared, "payloads"), F.col("sha1") == F.col("of"), "left").drop("of")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():06d}.warc.gz"
        draft = f"{root}/.{task.partitionId():06d}-{task.taskAttemptId()}"
        size = 0
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for part in slices(batch, BATCH_BYTES, "payload"):
                    for page, url, payload, sha1, first in zip(*(c.to_pylist() for c in part.columns), strict=True):
                        size += out.write(format_record(page, url, payload, base64.b32encode(sha1).decode(), None if first in (None, page) else first))
        store.move(draft, f"{root}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], ["path", "bytes"])
    return stored(linked.mapInArrow(write, "path string, bytes long"), "archives")


def parse_record(head: bytes) -> tuple[dict[str, str], int] | None:
    """The headers of a decoded record and where its body begins; None if this is no record."""
    end = head.find(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or end < 0:
        return None
    return {k.decode("utf-8", "replace").lower(): v.decode("utf-8", "replace") for k, v in _LINE.findall(head[:end + 2], head.index(b"\r\n") + 2)}, end + 4


def records(file, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records (headers, body) whose gzip members begin at start <= position < end.

    Looks for gzip's first bytes. They also occur by chance inside compressed
    data, so a member counts only if it decodes to record headers. A record is
    then read to its end, past the range if need be, and the next one looked for
    behind it. `file` has seek() and read().
    """
    at, held = start, b""
    while at < end:
        if len(held) < len(MAGIC):
            file.seek(at)
            held = file.read(BLOCK_BYTES)
        found = held.find(MAGIC)
        if found < 0:
            if len(held) < BLOCK_BYTES // 2 and not _more(file, at + len(held)):
                return
            step = max(1, len(held) - len(MAGIC) + 1)
            at, held = at + step, b""
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        record, used = _member(file, at, held)
        if record:
            yield record
            at, held = at + used, held[used:]
        else:
            at, held = at + 1, held[1:]


def _more(file, at: int) -> bool:
    file.seek(at)
    return bool(file.read(1))


def _member(file, at: int, held: bytes) -> tuple[tuple[dict[str, str], bytes] | None, int]:
    """Decodes the member at a position: its record and length in the file, or None."""
    unpack, parts, parsed, given = zlib.decompressobj(31), [], None, 0
    block = held
    while True:
        if not block:
            file.seek(at + given)
            block = file.read(BLOCK_BYTES)
            if not block:
                return None, 0
        given += len(block)
        try:
            parts.append(unpack.decompress(block))
        except zlib.error:
            return None, 0
        block = b""
        if parsed is None:
            head = b"".join(parts)
            parsed = parse_record(head)
            if parsed is None and (unpack.eof or not head.startswith(b"WARC/"[:len(head)])):
                return None, 0
        if unpack.eof:
            break
    headers, begin = parsed
    body = b"".join(parts)[begin:]
    return (headers, body[:int(headers.get("content-length") or len(body))]), given - len(unpack.unused_data)


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of gzipped WARC files (path, bytes), read in ranges of `split_bytes`.

    A range's task returns the records that begin in it, so each record comes
    once, wherever the cuts fall, and one large file keeps many tasks busy.

    Returns (record_id, record_type, target_uri, payload_digest, refers_to,
    payload_bytes, payload): the HTTP body of response and revisit records, the
    whole body of others. A revisit has no payload; payload_bytes then is the
    length that its HTTP headers give. Damaged members are passed over.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for headers, body in records(file, start, min(size, start + split_bytes)):
                        size_given = None
                        if headers.get("warc-type") in ("response", "revisit"):
                            http, _, body = body.partition(b"\r\n\r\n")
                            size_given = next((int(v) for k, v in _LINE.findall(http + b"\r\n") if k.lower() == b"content-length" and v.isdigit()), None)
                        length = size_given if headers.get("warc-type") == "revisit" else len(body)
                        rows.append([headers.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to")] + [length, body])
                        held += len(body)
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
    # With a number of its own, Spark doesn't merge these small rows into one task.
    tasks = min(ranges.count(), MOST_TASKS) or 1
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)
