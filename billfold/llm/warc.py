"""Web archives: one gzip member per record, written and read back in parallel.

The reader needs no index.  Each task takes a range of bytes, looks for the gzip magic
number, and accepts a place as a record if it decodes to a record header.  A record
belongs to the task in whose range it starts, wherever it ends.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import run_dir
from billfold.llm.arrays import bound_batches
from billfold.llm.components import saved

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
# Tasks to read in; beyond this number of ranges each task takes several.
MOST_TASKS = 100_000


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response, or a revisit that leaves out the payload of another."""
    http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    body = "\r\n".join(http).encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = fs.FileSystem.from_uri(folder)
        path, out, size = f"{place}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or files.open_output_stream(path, compression=None)
                size += out.write(record(page_id, url, (html or "").encode(), refers_to))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "size": [size]})

    return write


def write_archives(pages: DataFrame, folder: str, *, least_revisit: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns their path and size.

    Of pages with equal html of at least ``least_revisit`` bytes, that with the least id is
    a response and the others refer to it.  A null html is empty, a null url is left out,
    and pages without an id are not written.  ``folder`` must be a URI that every executor
    can write.  Only archives that are returned are complete: a task that ran twice may
    have left another file.
    """
    bound_batches(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    named = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.encode(html, "utf-8")).alias("sha1"),
        F.octet_length(html).alias("size"),
    )
    first = named.where(F.col("size") >= least_revisit).groupBy("sha1").agg(F.min("page_id").alias("first"))
    told = named.join(first, "sha1", "left").select(
        "page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to")
    )
    files, place = fs.FileSystem.from_uri(folder)
    files.create_dir(place)
    return saved(told.mapInArrow(_write(folder), "path string, size long"))


def _headers(block: bytes) -> dict[str, str]:
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    }


def _length(headers: dict[str, str], otherwise: int) -> int:
    """The stated content length; ``otherwise`` where there is none or it is no number."""
    stated = headers.get("content-length", "")
    return int(stated) if stated.isascii() and stated.isdigit() else otherwise


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of every record that starts in bytes ``start`` to ``end`` of a file."""
    size, at, held, base = file.size(), start, b"", start
    while at < end:
        if at + len(MAGIC) > base + len(held):
            file.seek(at)
            base, held = at, file.read(READ_BYTES + len(MAGIC))
        found = held.find(MAGIC, at - base)
        if found < 0:
            at = max(at + 1, base + len(held) - len(MAGIC) + 1)
            if base + len(held) >= size:
                return
            continue
        at = base + found
        if at >= end:
            return
        unpacker, parts, read, valid = zlib.decompressobj(31), [], at - base, True
        piece = held[read:]
        place = base + len(held)
        try:
            while piece and valid:
                parts.append(unpacker.decompress(piece))
                valid = sum(map(len, parts[:2])) < 5 or b"".join(parts[:2]).startswith(b"WARC/")
                if unpacker.eof:
                    break
                file.seek(place)
                piece = file.read(READ_BYTES)
                place += len(piece)
        except zlib.error:
            valid = False
        content = b"".join(parts)
        if valid and unpacker.eof and content.startswith(b"WARC/") and b"\r\n\r\n" in content:
            yield at, content
            at = place - len(unpacker.unused_data)
            base, held = at, unpacker.unused_data
        else:
            at += 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            files, place = fs.FileSystem.from_uri(path)
            rows: list[tuple] = []
            held = 0
            with files.open_input_file(place) as file:
                for offset, content in records_in(file, start, end):
                    head, _, body = content.partition(b"\r\n\r\n")
                    warc = _headers(head)
                    http, _, payload = body[: _length(warc, len(body))].partition(b"\r\n\r\n")
                    rows.append(
                        (path, offset, warc.get("warc-type"), warc.get("warc-record-id"), warc.get("warc-target-uri"),
                         warc.get("warc-refers-to"), warc.get("warc-payload-digest"),
                         _length(_headers(http), len(payload)), payload)
                    )
                    held += len(payload)
                    if held > 4 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
            yield _batch(rows)


RECORDS = (
    "path string, offset long, record_type string, record_id string, url string, refers_to string, "
    "digest string, payload_bytes long, payload binary"
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [c.split() for c in RECORDS.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields]
    )


def read_archives(archives: DataFrame, *, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ``archives`` (path, size), read in ranges of ``range_bytes``.

    A revisit has its own payload length and digest but an empty payload.  Bytes that are
    no record are passed over; empty archives give no rows.
    """
    bound_batches(archives.sparkSession)
    archives = archives.where("size > 0")
    count = archives.agg(F.sum(F.ceil(F.col("size") / range_bytes))).first()[0] or 1
    ranges = archives.select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes))).alias("start")
    )
    # The rows are tiny, so their number of tasks is given; by size they would all be merged into one.
    ranges = ranges.select("path", "start", (F.col("start") + range_bytes).alias("end"))
    return ranges.repartition(min(int(count), MOST_TASKS)).mapInArrow(_read, RECORDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the shared checkpoint directory, as a URI."""
    folder = run_dir(spark, "archives")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
