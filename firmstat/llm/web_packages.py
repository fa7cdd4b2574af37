"""Web archives packed in ZIP files: written by many tasks, read by byte range.

A package holds two members, stored without further compression:
``archive/data.warc.gz`` with one gzip member per WARC record, and
``indexes/index.cdxj.gz`` with the place of each record.  A reader finds both
through the ZIP's central directory (ZIP64 fields included), reads the index,
and fetches just the byte ranges of the records it wants; nothing is unpacked
to disk.

Pages whose payloads are equal and of ``REVISIT_BYTES`` at least are stored
once: the one with the largest id as a response, the others as revisit records
that refer to it.  A null html counts as empty, and so does a null url; pages
of any size are written whole; rows that repeat an id are each written, and a
row without an id reads back without one.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmstat.session import new_warehouse, stored
from firmstat.sources.files import filesystem, new_file

REVISIT_BYTES = 1000
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj.gz"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A package is closed after this many bytes of records; a reader fetches about RANGE_BYTES at once.
PACKAGE_BYTES = 1 << 28
RANGE_BYTES = 1 << 23
_URI = ":/?#[]@!$&'()*+,;=%"


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def warc_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, is_revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit leaves its payload out but keeps its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'urn:unknown', safe=_URI)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1(payload).digest()).decode()}",
        *([f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"] if is_revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id, payload size and digest, record type and reference of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line[15:] for line in http.split(b"\r\n") if line.startswith(b"Content-Length:")))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and (len(payload) != size or sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: unquote(fields[name][len("<urn:page:") : -1]) or None if name in fields else None
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def stored_members(source) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP file, from its central directory."""
    size = source.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory")
    entries, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        entries, length, at = struct.unpack_from("<QQQ", source.read_at(56, end64), 32)
    directory, members, pos = source.read_at(length, at), {}, 0
    for _ in range(entries):
        method, packed, full, name_size, extra_size, note_size = struct.unpack_from("<10xH8xIIHHH", directory, pos)
        (header_at,) = struct.unpack_from("<I", directory, pos + 42)
        name = directory[pos + 46 : pos + 46 + name_size].decode()
        extra = directory[pos + 46 + name_size : pos + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, field_size = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values, each only if its 32-bit field is full
                wide = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, 4))
                full, packed, header_at = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header_at))
            extra = extra[4 + field_size :]
        if method == zipfile.ZIP_STORED:
            names = struct.unpack_from("<HH", source.read_at(4, header_at + 26))
            members[name] = (header_at + 30 + sum(names), packed)
        pos += 46 + name_size + extra_size + note_size
    return members


def _mark_revisits(pages: DataFrame) -> DataFrame:
    """Columns id, url, payload, refers_to and is_revisit of every page."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").alias("id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    groups = rows.where(large).groupBy("same").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    joined = rows.join(groups.where("n > 1").drop("n"), "same", "left")
    is_revisit = F.coalesce(F.col("id") != F.col("last"), F.col("id").isNull() & F.col("last").isNotNull())
    return joined.select(
        F.col("id").cast("string"), "url", "payload", F.col("last").cast("string").alias("refers_to"), is_revisit.alias("is_revisit")
    )


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record into ZIP packages in ``folder``; returns their paths.

    ``pages`` has page_id, url and html; ``date`` is the capture date to record.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column for column in batch.columns)))
        row = next(rows, None)
        while row is not None:
            with new_file(folder, "pages-{}.wacz") as (path, stream), zipfile.ZipFile(stream, "w") as package:
                at, index = 0, []
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        page_id, url, payload, refers_to, is_revisit = (value.as_py() for value in row)
                        data = gzip.compress(warc_record(page_id, url, payload, refers_to, is_revisit, date), 1, mtime=0)
                        archive.write(data)
                        place = {"url": url, "offset": at, "length": len(data)}
                        index.append(f"{quote(url or '-', safe=_URI)} {date} {json.dumps(place)}\n")
                        at += len(data)
                        row = next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as out:
                    out.write(gzip.compress("".join(index).encode(), 6, mtime=0))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(_mark_revisits(pages).mapInArrow(write, "path string"), "packages")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records, about RANGE_BYTES each, from the packages' indexes."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            store, local = filesystem(path)
            with store.open_input_file(local) as source:
                members = stored_members(source)
                index_at, index_size = members[INDEX]
                index = gzip.decompress(source.read_at(index_size, index_at)).decode().splitlines()
            places = [json.loads(line.split(" ", 2)[2]) for line in index]
            starts, lengths = [], []
            for place in places:
                at = members[ARCHIVE][0] + place["offset"]
                if not starts or at - starts[-1] >= RANGE_BYTES:
                    starts.append(at)
                    lengths.append([])
                lengths[-1].append(place["length"])
            yield pa.RecordBatch.from_pydict({"path": [path] * len(starts), "start": starts, "lengths": lengths})


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())]
    )
    for batch in batches:
        for path, start, lengths in zip(*(column.to_pylist() for column in batch.columns)):
            store, local = filesystem(path)
            with store.open_input_file(local) as source:
                data = io.BytesIO(source.read_at(sum(lengths), start))
            found = [parse_record(gzip.decompress(data.read(length))) for length in lengths]
            yield pa.RecordBatch.from_pylist(found, schema)


def read_packages(packages: DataFrame, id_type: str = "long") -> DataFrame:
    """Per record of the packages: page_id, payload_bytes, payload_digest, record_type and refers_to."""
    ranges = packages.repartition(max(1, packages.count())).mapInArrow(_ranges, "path string, start long, lengths array<long>")
    ranges = stored(ranges, "ranges")
    records = ranges.repartition(max(1, ranges.count())).mapInArrow(
        _records, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    )
    return records.withColumns({name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")})


def page_archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    packages = write_packages(pages, new_warehouse(spark, "web-packages"))
    return read_packages(packages, pages.schema["page_id"].dataType.simpleString())
