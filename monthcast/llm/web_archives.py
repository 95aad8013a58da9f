"""Writes web pages to ZIP-packaged web archives, and reads records from them in place.

An archive is a ZIP file with two members, both stored without compression:
``archive/data.warc.gz`` (one gzip member per WARC record) and
``indexes/index.cdxj`` (a line per record with its offset and length). A reader
finds the members through the ZIP file's central directory, ZIP64 included,
takes the records' places from the index and reads just those bytes; nothing
is unpacked to disk.

Archives are opened with ``pyarrow.fs``, so their folder may be any URI that it
knows and that all executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from gzip import compress
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.tables import stored
from monthcast.llm.words import pieces

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads shorter than this are always written in full.
LEAST_REVISIT = 1000
#: Records are read in ranges of about this many bytes.
RANGE_BYTES = 4 << 20
UNPACK_BYTES = 8 << 10

_NO_ID = -(1 << 63)
_RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
    "refers_to string, intact boolean"
)


class Member(NamedTuple):
    """A stored member of a ZIP file: where its bytes lie."""

    name: str
    start: int
    size: int


def page_record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _headers(fields: dict[str, str]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _record(page: dict, date: str) -> tuple[str, bytes]:
    """The page's address and its WARC record; a page with ``original`` becomes a revisit of that page."""
    payload, revisit = page["payload"], page["original"] is not None
    # Signs that would break a header line are percent-encoded.
    uri = quote(page["url"], safe="%/:?#[]@!$&'()*+,;=~") if page["url"] else page_record_id(page["rid"]).strip("<>")
    http = b"HTTP/1.1 200 OK\r\n" + _headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}
    )
    block = http + b"\r\n" + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": page_record_id(page["rid"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
    }
    if revisit:
        fields |= {"WARC-Refers-To": page_record_id(page["original"]), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return uri, b"WARC/1.1\r\n" + _headers(fields) + b"\r\n" + block + b"\r\n\r\n"


def _index_key(uri: str) -> str:
    """The address with its host reversed, so that pages of a site lie together in the index; as it is if it has no valid host."""
    try:
        parts = urlsplit(uri)
    except ValueError:
        return uri
    return ",".join(reversed((parts.hostname or "").split("."))) + ")" + (parts.path or "/")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date: datetime | None = None,
) -> DataFrame:
    """Writes a record for each page into archives in ``folder``, one archive per task.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest id holds the payload (``response``); the others refer to it
    (``revisit``). Shorter payloads are always written. Returns the archives'
    ``path`` and number of ``records``. Only these count: a task that is run
    again writes a new file and leaves the old one unlisted.

    A null page is an empty payload; a null address is replaced by the
    record's id; a null id counts as the smallest number. Other columns are
    ignored. No pages give no archives.
    """
    payload = F.coalesce(pages[html_column], F.lit("")).cast("binary")
    held = pages.select(
        F.coalesce(pages[id_column].cast("long"), F.lit(_NO_ID)).alias("rid"),
        pages[url_column].alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    copies = (
        held.where(F.octet_length("payload") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.max("rid").alias("largest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    marked = held.join(copies, "digest", "left").withColumn(
        "original", F.when(F.col("largest") != F.col("rid"), F.col("largest"))
    )
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for piece in pieces(batches, "payload") for row in piece.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        task = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.wacz"
        index = []
        with system.open_output_stream(posixpath.join(root, name)) as out, zipfile.ZipFile(out, "w") as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                at, page, digits = 0, first, "".join(filter(str.isdigit, stamp))
                while page is not None:
                    uri, record = _record(page, stamp)
                    packed = compress(record, 6, mtime=0)
                    place = {"url": uri, "offset": str(at), "length": str(len(packed)), "filename": "data.warc.gz"}
                    index.append(f"{_index_key(uri)} {digits} {json.dumps(place)}\n")
                    data.write(packed)
                    at, page = at + len(packed), next(rows, None)
            package.writestr(INDEX, "".join(sorted(index)))
        yield pa.record_batch({"path": [posixpath.join(folder, name)], "records": pa.array([len(index)], pa.int64())})

    return stored(
        marked.select("rid", "url", "payload", "digest", "original").mapInArrow(run, "path string, records long"),
        "archive-list",
    )


def stored_members(file: pa.NativeFile) -> list[Member]:
    """The members of a ZIP file that are stored as they are, from its central directory."""
    size = file.size()
    tail_size = min(size, 65_557)
    tail = file.read_at(tail_size, size - tail_size)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<LL", tail, at + 12)
    if tail[max(at - 20, 0) : at][:4] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<Q", tail, at - 12)
        length, start = struct.unpack_from("<QQ", file.read_at(56, end64), 40)
    directory, at, out = file.read_at(length, start), 0, []
    while at < len(directory):
        method, packed, plain, n_name, n_extra, n_note, place = struct.unpack_from("<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name :][:n_extra], at + 46 + n_name + n_extra + n_note
        wide = _zip64_values(extra)
        plain, packed, place = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, place))
        if method == zipfile.ZIP_STORED:
            local_name, local_extra = struct.unpack_from("<HH", file.read_at(30, place), 26)
            out.append(Member(name, place + 30 + local_name + local_extra, packed))
    return out


def _zip64_values(extra: bytes) -> Iterator[int]:
    """The 64-bit numbers that stand in for those too large for a directory entry."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Start and length of runs of adjacent records, from the indexes of an archive."""
    members = stored_members(file)
    data = {posixpath.basename(m.name): m.start for m in members if m.name.startswith("archive/")}
    places = set()
    for member in members:
        if member.name.startswith("indexes/") and member.name.endswith((".cdx", ".cdxj")):
            for line in file.read_at(member.size, member.start).splitlines():
                entry = json.loads(line[line.index(b"{") :])
                places.add((data[posixpath.basename(entry["filename"])] + int(entry["offset"]), int(entry["length"])))
    start = end = None
    for at, length in sorted(places):
        if at != end or end - start >= RANGE_BYTES:
            if start is not None:
                yield start, end - start
            start = at
        end = at + length
    if start is not None:
        yield start, end - start


def _records(packed: bytes) -> Iterator[bytes]:
    """The records of adjacent gzip members, unpacked in small steps so that no member copies all that follow it."""
    left, at = memoryview(packed), 0
    while at < len(left):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof and at < len(left):
            parts.append(member.decompress(left[at : at + UNPACK_BYTES]))
            at += UNPACK_BYTES
        at = min(at, len(left)) - len(member.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in lines}


def _parse(record: bytes, with_payload: bool) -> dict:
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["content-length"])].split(b"\r\n\r\n", 1)
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = fields["warc-type"] == "revisit"
    found = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "target_uri": fields["warc-target-uri"],
        "payload_digest": digest,
        "payload_bytes": int(_fields(http)["content-length"]),
        "refers_to": fields.get("warc-refers-to"),
        "intact": None if revisit else hashlib.sha1(payload).hexdigest() == digest,
    }
    return found | ({"payload": None if revisit else payload} if with_payload else {})


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Reads all records of the archives whose ``path`` is given.

    Returns a row per record: ``record_id``, ``record_type``, ``target_uri``,
    ``payload_digest`` (hexadecimal SHA-1), ``payload_bytes`` (of the full
    payload, for revisits too), ``refers_to``, ``intact`` (whether the payload
    has its digest; null for revisits) and ``payload`` (null for revisits).

    The indexes are read first; their ranges are then dealt out evenly, so one
    large archive is read by many tasks. A path given twice is read once.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    found = list(record_ranges(file))
                starts, lengths = (pa.array([r[i] for r in found], pa.int64()) for i in (0, 1))
                yield pa.record_batch({"path": [path] * len(found), "start": starts, "length": lengths})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                system, name = fs.FileSystem.from_uri(place["path"])
                with system.open_input_file(name) as file:
                    packed = file.read_at(place["length"], place["start"])
                rows = [_parse(record, with_payload) for record in _records(packed)]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string())]
    kinds += [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string())]
    kinds += [("intact", pa.bool_())] + ([("payload", pa.binary())] if with_payload else [])
    schema = pa.schema(kinds)
    ranges = archives.select("path").distinct().mapInArrow(locate, "path string, start long, length long")
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, _RECORD_FIELDS + ", payload binary" * with_payload)
