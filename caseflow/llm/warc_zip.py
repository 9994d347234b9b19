"""WARC records in ZIP archives, read by ranges and never unpacked.

An archive stores two members without compression: the records, each compressed by itself,
and an index of their places. A reader finds the members through the ZIP directory at the
end of the file, reads the index, and then only the byte ranges of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import saved

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes of records in an archive, and bytes that a reading task asks for at a time.
ARCHIVE_BYTES, RANGE_BYTES = 1 << 30, 8 << 20

READ_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI names, and the path in it."""
    path = re.sub("^s3[an]://", "s3://", path)
    return (fs.LocalFileSystem(), re.sub("^file:/*", "/", path)) if re.match("file:|/", path) else fs.FileSystem.from_uri(path)


# --- ZIP directory


@dataclass
class Member:
    """A stored member of an archive: where its header starts and how long it is."""

    header: int
    size: int
    stored: bool


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file by name, from its central directory, in ZIP64 form too."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, start = struct.unpack_from("<H2I", tail, end + 10)
    if (entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF) and end + tail_at >= 20:
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] == b"PK\x06\x07":
            (end64,) = struct.unpack_from("<Q", locator, 8)
            entries, length, start = struct.unpack_from("<3Q", file.read_at(56, end64), 32)
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(entries):
        method, packed, full, names, extras, notes = struct.unpack_from("<10xH8x2I3H", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode()
        extra, i = directory[at + 46 + names : at + 46 + names + extras], 0
        while i + 4 <= len(extra):  # sizes and offsets that need 64 bits follow in this order
            kind, width = struct.unpack_from("<2H", extra, i)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, i + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            i += 4 + width
        members[name] = Member(header, packed, method == 0)
        at += 46 + names + extras + notes
    return members


def member_start(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin, behind its own header."""
    if not member.stored:
        raise ValueError("the member is compressed as a whole, so its records have no ranges")
    names, extras = struct.unpack_from("<2H", file.read_at(30, member.header), 26)
    return member.header + 30 + names + extras


# --- WARC records


def build_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit (``refers_to`` a page) holds the HTTP headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record's fields under the names of ``READ_SCHEMA``; a payload must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    response = headers["WARC-Type"] == "response"
    if response and digest_of(payload) != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} differs from its digest")

    def page(name: str) -> int | None:
        found = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(found) if found else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": len(payload) if response else int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "payload": payload if response else None,
    }


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- archives


class ArchiveWriter:
    """Writes records to one archive, and their index behind them."""

    def __init__(self, path: str):
        store, inner = file_system(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.path, self.size, self.index = path, 0, []
        self.file = store.open_output_stream(inner)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, page_id: int | None, record: bytes) -> None:
        packed = gzip.compress(record, 3, mtime=0)
        self.index.append({"page": page_id, "offset": self.size, "length": len(packed)})
        self.records.write(packed)
        self.size += len(packed)

    def close(self) -> None:
        self.records.close()
        self.zip.writestr(INDEX, "".join(json.dumps(line) + "\n" for line in self.index))
        self.zip.close()
        self.file.close()


def read_index(file: pa.NativeFile) -> tuple[int, list[dict]]:
    """Where the records start in an archive, and the index of their places from there."""
    members = read_directory(file)
    lines = file.read_at(members[INDEX].size, member_start(file, members[INDEX]))
    return member_start(file, members[RECORDS]), [json.loads(line) for line in lines.splitlines()]


def read_record(path: str, offset: int, length: int) -> dict:
    """One record by its byte range in the archive."""
    store, inner = file_system(path)
    with store.open_input_file(inner) as file:
        return parse_record(gzip.decompress(file.read_at(length, offset)))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html", least_shared_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page below ``path``; returns the archives' paths.

    The payload is the page in UTF-8, null counting as empty. Of pages with equal payloads
    of at least ``least_shared_bytes`` bytes, those with the smallest id are responses and
    all others revisit it; pages with a null id revisit too, unless the whole group has none.

    ``path`` must be a store that all executors reach. Every attempt of a task writes files
    of its own, and only those of successful attempts are in the returned table.
    """
    payload = F.coalesce(html, F.lit("")).cast("binary")
    sized = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Written first, so that a payload which very many pages share can be split in the join.
    firsts = saved(sized.groupBy("sha1").agg(F.min("id").alias("first")), "first_payloads")
    revisits = F.when((F.length("payload") >= least_shared_bytes) & ~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    typed = sized.join(firsts, "sha1").select("id", "url", "sha1", F.length("payload").alias("size"), revisits.alias("refers_to"), "payload")
    rows = typed.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for id_, url_, sha1, size, refers_to, body in zip(*(column.to_pylist() for column in batch.columns)):
                archive = archive or ArchiveWriter(f"{path}/{uuid.uuid4().hex}.zip")
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                archive.add(id_, build_record(id_, url_, body, size, digest, refers_to, date))
                if archive.size >= ARCHIVE_BYTES:
                    archive.close()
                    done.append(archive.path)
                    archive = None
        if archive:
            archive.close()
            done.append(archive.path)
        yield pa.RecordBatch.from_pydict({"archive": pa.array(done, pa.string())})

    return saved(rows.mapInArrow(write, "archive string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives in column ``archive``, see ``READ_SCHEMA``; revisits have no payload."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["archive"].to_pylist()):
            store, inner = file_system(path)
            with store.open_input_file(inner) as file:
                start, lines = read_index(file)
            found: list[dict] = []
            size = RANGE_BYTES
            for line in lines:
                if size >= RANGE_BYTES:
                    size = 0
                    found.append({"archive": path, "offset": start + line["offset"], "lengths": []})
                found[-1]["lengths"].append(line["length"])
                size += line["length"]
            if found:
                yield pa.RecordBatch.from_pylist(found)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wanted in (row for batch in batches for row in batch.to_pylist()):
            store, inner = file_system(wanted["archive"])
            with store.open_input_file(inner) as file:
                packed = file.read_at(sum(wanted["lengths"]), wanted["offset"])
            ends = list(accumulate(wanted["lengths"], initial=0))
            records = [parse_record(gzip.decompress(packed[a:b])) for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_pylist(records, _READ_TYPES)

    parts = archives.mapInArrow(ranges, "archive string, offset long, lengths array<long>")
    return parts.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(read, READ_SCHEMA)


_READ_TYPES = pa.schema(
    [(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in READ_SCHEMA.split(", "))]
)
