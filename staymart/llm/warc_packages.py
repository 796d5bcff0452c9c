"""WARC archives packed in ZIP files, read by range without unpacking them.

A package is a ZIP file with stored members: archives, and indexes with a line per record. Tasks
write packages of bounded size to the shared folder, with one archive whose records are compressed
one by one, each under a name of its own, and report those they finished; what a lost task
left behind is in no report and is never read.

To read, a task finds a package's members from the directory at its end. The indexes say where
records begin, so every archive is cut there into spans, which are dealt out to all tasks. Each
reads only its own bytes, so one large package is read by many executors. Packages may come from
elsewhere: all their archives are read in full, compressed or plain, and whatever their records'
types. One without an index is a single span, of which one block is in memory at a time.

Paths may be of any store that Arrow knows, such as ``s3://``, ``gs://``, ``hdfs://``,
``file://`` or an absolute path.
"""

from __future__ import annotations

import base64
import json
import math
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.tables import read, small_side
from staymart.sources.storage import shared_root

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
# What record ids of pages begin with.
PAGE = "urn:page:"
MIN_SHARED_BYTES = 1000
RECORDS_PER_PACKAGE = 20_000
# Bytes of an archive that a task reads at once, and that are unpacked at once. A longer record is
# a span of its own.
SPAN_BYTES = 4 << 20
PIECE_BYTES = 1 << 16
# Uncompressed bytes of records that leave a task together.
BATCH_BYTES = 32 << 20
# Spans that one reading task takes, and packages whose indexes one task turns into spans.
SPANS_PER_TASK = 16
PACKAGES_PER_TASK = 16
GZIP = 31
LEVEL = 3

RECORD_SCHEMA = ("record_id string, record_type string, uri string, refers_to string, "
                 "payload_bytes long, payload_sha1 string, payload binary")


# Writing

def _one_line(value: str | None) -> str:
    """A header value: no control characters, which would end the header line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", value or "")


def _record(row) -> bytes:
    """One WARC record, compressed as a gzip member of its own.

    A revisit has the headers of the answer it stands for, but not its payload.
    """
    revisit = row.refers_to is not None
    answer = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
              f"Content-Length: {row.payload_bytes}\r\n\r\n").encode()
    body = answer if revisit else answer + bytes(row.payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{_one_line(row.record_id)}>",
            f"WARC-Target-URI: {_one_line(row.uri)}", "WARC-Date: 1970-01-01T00:00:00Z",
            "WARC-Payload-Digest: sha1:"
            + base64.b32encode(bytes.fromhex(row.payload_sha1)).decode(),
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if revisit:
        head += [f"WARC-Refers-To: <{_one_line(row.refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    record = "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"
    return packer.compress(record) + packer.flush()


def _index_line(uri: str | None, offset: int, length: int) -> str:
    """A CDXJ line: the address with its host's labels reversed, the date, and where to read."""
    host, slash, path = (uri or "").split("://")[-1].partition("/")
    key = re.sub(r"[\s{]", "_", ",".join(reversed(host.lower().split("."))) + ")" + slash + path)
    place = {"url": uri, "filename": ARCHIVE.split("/")[-1], "offset": str(offset),
             "length": str(length)}
    return f"{key} 19700101000000 {json.dumps(place)}\n"


def _write_package(folder: str, rows: Iterator) -> dict:
    """Write one package of at most ``RECORDS_PER_PACKAGE`` rows; its path and size."""
    store, base = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.wacz"
    store.create_dir(base, recursive=True)
    index, offset = [], 0
    with store.open_output_stream(f"{base}/{name}") as out:
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for row in rows:
                    record = _record(row)
                    archive.write(record)
                    index.append(_index_line(row.uri, offset, len(record)))
                    offset += len(record)
            package.writestr(INDEX, "".join(sorted(index)).encode("utf-8", "surrogatepass"))
    return {"path": f"{folder}/{name}", "records": len(index)}


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` to packages in ``folder``; returns ``path, records`` per package.

    ``records`` has ``record_id`` (a URI), ``uri``, ``payload``, ``payload_bytes``, ``payload_sha1``
    and ``refers_to``, which is NULL for responses. A NULL payload is empty.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches
                for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False))
        for first in rows:
            def some(first=first):
                yield first
                for _, row in zip(range(RECORDS_PER_PACKAGE - 1), rows):
                    yield row
            yield pd.DataFrame([_write_package(folder, some())])

    columns = records.select("record_id", "uri", "payload", "payload_bytes", "payload_sha1",
                             "refers_to")
    return columns.mapInPandas(write, "path string, records long").checkpoint()


# Reading

def _at(source, offset: int, length: int) -> bytes:
    source.seek(offset)
    return source.read(length)


def members(source) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of an open ZIP file.

    Follows the ZIP64 records where a number does not fit the older ones. Members that are
    compressed as a whole cannot be read by range and are left out.
    """
    size = source.size()
    tail = _at(source, max(0, size - 65_557), min(size, 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        wide_end, = struct.unpack_from("<Q", tail, locator + 8)
        length, start = struct.unpack_from("<QQ", _at(source, wide_end, 56), 40)
    directory, at, found = _at(source, start, length), 0, {}
    while at < len(directory):
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # the numbers that are full above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            n_local = struct.unpack("<HH", _at(source, header + 26, 4))
            found[name] = (header + 30 + sum(n_local), packed)
        at += 46 + n_name + n_extra + n_note
    return found


def _open(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _unpacked(source, offset: int, length: int) -> Iterator[bytes]:
    """What the gzip members in a stretch of an open file hold, one after another."""
    unpacker, parts = zlib.decompressobj(GZIP), []
    for start in range(offset, offset + length, SPAN_BYTES):
        block, at = _at(source, start, min(SPAN_BYTES, offset + length - start)), 0
        while at < len(block):
            piece = block[at:at + PIECE_BYTES]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(GZIP), []
    if parts:
        raise ValueError("an archive ends within a record")


def _plain(source, offset: int, length: int) -> Iterator[bytes]:
    """The records in a stretch of an uncompressed archive."""
    end = offset + length
    while offset < end:
        start = _at(source, offset, min(PIECE_BYTES, end - offset))
        head = start[:start.index(b"\r\n\r\n") + 4]
        size = len(head) + int(_fields(head)["content-length"])
        yield start[:size] if size <= len(start) else _at(source, offset, size)
        offset += size + 4


def _record_places(source, found: dict[str, tuple[int, int]]) -> dict[str, list[int]]:
    """Where records begin in each archive, as far as the package's CDXJ indexes tell."""
    places = {name: [] for name in found if re.search(r"\.warc(\.gz)?$", name)}
    by_file = {name.split("/")[-1]: name for name in places}
    for name, place in found.items():
        if re.search(r"\.cdxj?(\.gz)?$", name):
            text = (b"".join(_unpacked(source, *place)) if name.endswith(".gz")
                    else _at(source, *place))
            for line in text.splitlines():
                # Anything before the braces is the sort key; lines without them are a heading.
                if b"{" in line and not line.startswith(b"!"):
                    entry = json.loads(line[line.index(b"{"):])
                    file = str(entry.get("filename", "")).split("/")[-1]
                    archive = by_file.get(file) or (min(places) if len(places) == 1 else None)
                    if archive and "offset" in entry:
                        places[archive].append(int(entry["offset"]))
    return places


def _spans(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of whole records that together make up all archives of each package."""
    for path in (p for batch in paths for p in batch["path"]):
        with _open(path) as source:
            found = members(source)
            places = _record_places(source, found)
        spans = []
        for name, offsets in places.items():
            base, length = found[name]
            start = last = 0
            for at in [*sorted(offsets), length]:
                if at - start > SPAN_BYTES and last > start:
                    spans.append((path, name.endswith(".gz"), base + start, last - start))
                    start = last
                last = at
            if length > start:
                spans.append((path, name.endswith(".gz"), base + start, length - start))
        yield pd.DataFrame(spans, columns=["path", "packed", "offset", "length"])


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line has none, and lines may be folded."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "surrogateescape")).split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _stated_sha1(digest: str) -> str | None:
    """A stated SHA-1 in hex digits, from hex or base 32; None for other digests."""
    kind, _, value = digest.partition(":")
    if kind.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _parsed(record: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA`` from one uncompressed record of any type."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, size = body[:int(fields["content-length"])], None
    if fields.get("content-type", "").lower().startswith("application/http"):
        answer, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(answer).get("content-length")
    revisit = fields["warc-type"] == "revisit"
    size = (int(size) if size and size.isdecimal() else None) if revisit else len(payload)
    refers = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"],
            fields.get("warc-target-uri", "").strip("<>"), refers and refers.strip("<>"), size,
            _stated_sha1(fields.get("warc-payload-digest", "")), None if revisit else payload)


def _records(spans: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def table(rows):
        return pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    for span in (s for batch in spans for s in batch.itertuples(index=False)):
        rows, held = [], 0
        with _open(span.path) as source:
            for record in (_unpacked if span.packed else _plain)(source, span.offset, span.length):
                rows.append(_parsed(record))
                held += len(record)
                if held > BATCH_BYTES:
                    yield table(rows)
                    rows, held = [], 0
        yield table(rows)


def _dealt(work: DataFrame, per_task: int, *columns: str) -> DataFrame:
    """Rows of ``work`` dealt out to tasks by their number.

    Each row is a few bytes that stand for megabytes to read. Without a number of partitions
    adaptive execution would judge them by those few bytes and give them all to one task.
    """
    tasks = max(work.sparkSession.sparkContext.defaultParallelism,
                math.ceil(work.count() / per_task))
    return work.repartition(tasks, *columns)


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages in the column ``path``, with the columns of
    ``RECORD_SCHEMA``.

    Revisits have no payload, but its size and digest where the record states them. Digests are
    the stated ones, and NULL if they are no SHA-1. Repeated paths give repeated records, and no
    paths give none."""
    spans = (_dealt(packages.select("path"), PACKAGES_PER_TASK, "path")
             .mapInPandas(_spans, "path string, packed boolean, offset long, length long").checkpoint())
    return _dealt(spans, SPANS_PER_TASK, "path", "offset").mapInPandas(_records, RECORD_SCHEMA)


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """Records for :func:`write_packages`, with revisits for payloads that occur repeatedly.

    Of equal payloads of at least ``MIN_SHARED_BYTES`` bytes the page with the greatest id
    holds the payload. NULL html is an empty payload, and other columns of ``pages`` are ignored.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("uri"),
                        payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload).alias("payload_sha1"))
    shared = small_side(rows.where(F.col("payload_bytes") >= MIN_SHARED_BYTES)
                        .groupBy("payload_sha1").agg(F.max("id").alias("holder"),
                                                     F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") > 1).select("payload_sha1", "holder"))
    joined = rows.join(shared, "payload_sha1", "left")
    refers = F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder"))
    return joined.select(F.concat(F.lit(PAGE), F.coalesce(F.col("id").cast("string"), F.lit("")))
                         .alias("record_id"),
                         "uri", F.when(refers.isNull(), F.col("payload")).alias("payload"),
                         "payload_bytes", "payload_sha1",
                         F.concat(F.lit(PAGE), refers.cast("string")).alias("refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pack every page into archives under the shared folder and describe what they hold."""
    folder = f"{shared_root(spark)}/staymart/packages-{uuid.uuid4().hex}"
    found = read_packages(write_packages(page_records(read(spark, root, "pages")), folder))
    digest = F.when(F.col("payload").isNull(), F.col("payload_sha1")).otherwise(F.sha1("payload"))
    size = F.coalesce(F.octet_length("payload"), F.col("payload_bytes"))

    def page(name: str) -> Column:
        return F.replace(F.col(name), F.lit(PAGE), F.lit("")).try_cast("bigint")

    return found.select(page("record_id").alias("page_id"),
                        size.cast("long").alias("payload_bytes"), digest.alias("payload_digest"),
                        "record_type", page("refers_to").alias("refers_to"), "uri")
