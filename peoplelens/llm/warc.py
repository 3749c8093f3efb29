"""Web archives in ZIP packages: written by many tasks, read back by byte ranges.

A package holds one archive of gzipped WARC records, stored as it is, and an
index of the places of its records.  Reading takes two steps.  The first parses
every package's directory and index and cuts the archive into ranges of whole
records.  The second reads each range where it lies, so one large package keeps
many tasks busy and nothing is extracted.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplelens.llm.zip_packages import STORED, Package, Section, file_system

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Archive bytes read by a task at a time.
RANGE_BYTES = 8 << 20
#: Text shares of rows in this many parts: digests more frequent than one part are known to every task.
COMMON = 1000

RECORD = "package string, offset bigint, record_id string, record_type string, url string, date string, refers_to string, payload binary, payload_bytes bigint, payload_digest string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing ------------------------------------------------------------------------------


def record(record_id: str, url: str, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """A gzipped WARC record of a page: a response with its payload, or a revisit that refers to one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def first_with_payload(pages: DataFrame, least: int = 0) -> DataFrame:
    """``pages`` (key, url, payload) with ``first``: the smallest key whose payload of ``least`` bytes or more is the same."""
    marked = pages.withColumn("digest", F.when(F.octet_length("payload") >= least, F.sha1("payload")))
    sizes = marked.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1")
    total = pages.count()
    common = sizes.filter(F.col("n") * COMMON > total).select("digest", F.col("first").alias("common"))  # fewer than COMMON rows
    rest = sizes.filter(F.col("n") * COMMON <= total).select(F.col("digest").alias("shared"), "first")
    known = marked.join(F.broadcast(common), "digest", "left")
    # rows that need no partner are dealt out by their key
    known = known.withColumn("shared", F.when(F.col("common").isNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("key", "url"))))
    return known.join(rest, "shared", "left").select("key", "url", "payload", F.coalesce("common", "first", "key").alias("first"))


def write_packages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0, date: str | None = None) -> DataFrame:
    """Write every page as a WARC record into packages in ``folder``; return them as (path, records, bytes).

    Of pages whose payloads of ``least`` bytes or more are equal, those with the
    smallest key become responses and the others revisits of it.  The payload is
    the text in UTF-8, empty for null.  A page without a key is a response unless
    another one has its payload.  Every task writes a package of its own under a
    new name, and only those of tasks that ended well are returned, so a lost
    executor leaves no half-written or doubled records among them.
    """
    spark = pages.sparkSession
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    stamp = re.sub(r"\D", "", date)
    payload = F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b""))
    rows = first_with_payload(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload")), least)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda value: f"urn:page:{'' if value is None else value}"
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, inner = file_system(path)
        lines, at = [], 0
        batch = next(batches, None)
        while batch is not None and not batch.num_rows:
            batch = next(batches, None)
        if batch is None:
            return
        with system.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while batch is not None:
                    for own, where, body, first in zip(*(batch.column(c) for c in ("key", "url", "payload", "first"))):
                        own, first, body = own.as_py(), first.as_py(), body.as_py()
                        uri = quote(where.as_py() or name(own), safe=":/?#[]@!$&'()*+,;=%~")
                        data = record(name(own), uri, date, body, None if own == first else name(first))
                        archive.write(data)
                        place = {"url": uri, "offset": at, "length": len(data), "filename": ARCHIVE.rpartition("/")[2]}
                        lines.append(f"{uri} {stamp} {json.dumps(place)}\n")
                        at += len(data)
                    batch = next(batches, None)
            package.writestr(INDEX, "".join(sorted(lines)), zipfile.ZIP_DEFLATED)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(lines)]), pa.array([at])], names=["path", "records", "bytes"])

    system, inner = file_system(folder)
    system.create_dir(inner)
    written = rows.mapInArrow(write, "path string, records bigint, bytes bigint").collect()  # one row per task
    return spark.createDataFrame(written, "path string, records bigint, bytes bigint")


# --- reading ------------------------------------------------------------------------------


def packages_in(spark: SparkSession, folder: str, pattern: str = "*.wacz") -> DataFrame:
    """(path, bytes) of the packages in ``folder``; their content is not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", F.col("length").alias("bytes"))


def record_ranges(path: str, size: int = RANGE_BYTES) -> list[tuple[int, int]]:
    """Ranges (begin, end) of the package that hold whole archive records, about ``size`` bytes each.

    An archive member that no index describes is one range.
    """
    with Package(path) as package:
        places: dict[str, list[int]] = {}
        for member in package.members.values():
            if member.name.startswith("indexes/") and re.search(r"\.cdxj?(\.gz)?$", member.name):
                data = package.read(member)
                for line in (gzip.decompress(data) if member.name.endswith(".gz") else data).splitlines():
                    if b"{" in line:
                        place = json.loads(line[line.index(b"{") :])
                        places.setdefault(str(place["filename"]).rpartition("/")[2], []).append(int(place["offset"]))
        out = []
        for member in package.members.values():
            if not re.search(r"\.warc(\.gz)?$", member.name) or not member.size:
                continue
            if member.method != STORED:
                raise ValueError(f"{path} compresses {member.name}; archive members must be stored")
            begin, cuts = package.begin(member), [0]
            for offset in sorted(places.get(member.name.rpartition("/")[2], [])):
                if offset - cuts[-1] >= size:
                    cuts.append(offset)
            out += [(begin + a, begin + b) for a, b in zip(cuts, [*cuts[1:], member.size])]
        return out


class _Unzipped(io.RawIOBase):
    """The content of gzip members that follow each other, one at a time; the present one begins at ``begin``."""

    def __init__(self, packed: io.BufferedReader) -> None:
        self.packed, self.rest, self.begin, self.done, self.member = packed, b"", 0, 0, None

    def readable(self) -> bool:
        return True

    def next_member(self) -> bool:
        self.rest = self.rest or self.packed.read1(1 << 16)
        self.member, self.begin = zlib.decompressobj(31) if self.rest else None, self.done
        return self.member is not None

    def readinto(self, buffer) -> int:
        while self.member is not None and not self.member.eof:
            data = self.rest or self.packed.read1(1 << 16)
            if not data:
                raise EOFError("an archive record is cut off")
            out = self.member.decompress(data, len(buffer))
            self.rest = self.member.unconsumed_tail or self.member.unused_data
            self.done += len(data) - len(self.rest)
            if out:
                buffer[: len(out)] = out
                return len(out)
        return 0


@dataclass
class Record:
    """A WARC record: its place in the range, its header fields in lower case, and its block."""

    offset: int
    head: dict[str, str]
    block: bytes


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line; a line that begins with a blank continues the one before it."""
    out, name = {}, ""
    while (line := lines.readline().decode("utf-8", "replace").rstrip("\r\n")) != "":
        if line[0] in " \t":
            out[name] = f"{out.get(name, '')} {line.strip()}".strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            out[name] = value.strip()
    return out


def _record(source: io.BufferedIOBase, offset: int) -> Record | None:
    """The next record, after any empty lines; ``offset`` is where ``source`` stands."""
    while (line := source.readline()) in (b"\r\n", b"\n"):
        offset += len(line)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("no archive record where one should begin")
    head = _fields(source)
    return Record(offset, head, source.read(int(head.get("content-length", 0))))


def records(file, begin: int, end: int) -> Iterator[Record]:
    """The WARC records in a range of an open file, gzipped one by one or not at all."""
    section = Section(file, begin, end)
    plain = io.BufferedReader(section, 1 << 16)
    if plain.peek(2)[:2] != b"\x1f\x8b":
        ahead = len(plain.peek(1))
        while found := _record(plain, section.at - ahead):
            yield found
            ahead = len(plain.peek(1))
        return
    unzipped = _Unzipped(plain)
    while unzipped.next_member():
        source = io.BufferedReader(unzipped)
        found = _record(source, 0)
        if found:
            found.offset = begin + unzipped.begin
            yield found
        source.read()  # to the end of this gzip member
        source.detach()


def page_of(found: Record, package: str) -> dict[str, object]:
    """A record as a row: the payload is the HTTP body, or the whole block where there is no HTTP header."""
    bare = lambda name: found.head.get(name, "").strip("<>") or None
    kind, payload, size = found.head.get("warc-type"), found.block, None
    if found.head.get("content-type", "").startswith("application/http"):
        body = io.BytesIO(found.block)
        body.readline()
        size = _fields(body).get("content-length")
        payload = body.read()
    digest = (found.head.get("warc-payload-digest") or "").rpartition(":")[2] or None
    if kind == "revisit":
        payload = None
    else:
        size, digest = len(payload), base32_sha1(payload)
    return {
        "package": package,
        "offset": found.offset,
        "record_id": bare("warc-record-id"),
        "record_type": kind,
        "url": bare("warc-target-uri"),
        "date": found.head.get("warc-date"),
        "refers_to": bare("warc-refers-to"),
        "payload": payload,
        "payload_bytes": None if size is None else int(size),
        "payload_digest": digest,
    }


_ROW = pa.schema(
    [(c, pa.string()) if kind == "string" else (c, pa.binary() if kind == "binary" else pa.int64()) for c, kind in (x.split() for x in RECORD.split(", "))]
)


def read_packages(packages: DataFrame) -> DataFrame:
    """The WARC records of all ``packages`` (path, bytes), one row each.

    ``payload`` is the HTTP body, with its size and upper-case base32 SHA-1; a
    revisit has none, and its size and digest are those of the page it refers
    to.  Records of other kinds have their whole block as payload.  A package
    without an archive has no rows; one that is damaged raises an error.
    """
    spark = packages.sparkSession
    total = packages.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (8 * RANGE_BYTES))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                cuts = record_ranges(path)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(cuts), pa.string()), pa.array([a for a, _ in cuts], pa.int64()), pa.array([b for _, b in cuts], pa.int64())], names=["path", "begin", "end"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin, end in zip(*(batch.column(c).to_pylist() for c in ("path", "begin", "end"))):
                system, inner = file_system(path)
                with system.open_input_file(inner) as file:
                    rows, size = [], 0
                    for found in records(file, begin, end):
                        rows.append(page_of(found, path))
                        size += len(found.block)
                        if size > RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _ROW)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _ROW)

    spread = packages.select("path").repartition(int(tasks), "path").mapInArrow(plan, "path string, begin bigint, end bigint")
    return spread.repartition(int(tasks), "path", "begin").mapInArrow(read, RECORD)
