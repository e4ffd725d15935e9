"""Web pages in WARC archives, and a two-level index that finds them again.

Archives hold one gzip member per capture.  The index sorts captures by URL with
the host reversed, so that a site's pages lie together, and packs them into
compressed blocks.  A sparse directory names the first key of every block.  A
lookup searches the directory, reads one block, and reads the captures' bytes
alone from the archives.

Tasks write and read the files themselves, with pyarrow's file systems (local or
mounted folders, HDFS, S3, GCS).  A task that is run again writes new files; only
those of the run that counts are listed in the index.
"""

from __future__ import annotations

import base64
import datetime as dt
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.session import checkpoint_root

ARCHIVE_BYTES = 1 << 30
#: The directory, which every lookup sends to all executors, has about this many rows at most.
MOST_BLOCKS = 100_000
BLOCK_ROWS = 3000

ENTRIES = "key string, page_id long, file string, offset long, length long"
CAPTURES = "page_id long, url string, record_type string, refers_to long, payload binary, stated_bytes long, stated_digest string"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's parts from last to first, then the rest without the fragment.

    ``https://m.example.org/a?b#c`` gives ``org,example,m)/a?b``.  Case counts in
    the rest alone, and white space is escaped.  A null URL has the key ``-``.
    """
    form = r"^(?:[^:/?#]*:)?//([^/?#]*)([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, form, 1)), r"\.")), ",")
    key = F.when(url.rlike(form), F.concat(host, F.lit(")"), F.regexp_extract(url, form, 2))).otherwise(url)
    return F.coalesce(F.regexp_replace(key, r"[\x00-\x20\x7f]", "%20"), F.lit("-"))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000, most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Record batches of some rows each; byte strings count towards ``most_bytes``."""
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += sum(len(x) for x in row if isinstance(x, bytes))
        if len(held) >= size or held_bytes >= most_bytes:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


ENTRY_SCHEMA = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _uri(url: str) -> bytes:
    """A URL that can't break out of its header line."""
    return re.sub(rb"[\x00-\x20\x7f]", lambda c: b"%%%02X" % c[0][0], url.encode())


def _record(page: dict, date: bytes) -> bytes:
    """One capture as a gzip member of its own."""
    revisit = page["refers_to"] is not None
    block = HTTP % page["bytes"] + (b"" if revisit else page["payload"])
    fields = [(b"WARC-Type", b"revisit" if revisit else b"response"), (b"WARC-Date", date)]
    if page["page_id"] is not None:
        fields.append((b"WARC-Record-ID", b"<urn:page:%d>" % page["page_id"]))
    if page["url"] is not None:
        fields.append((b"WARC-Target-URI", _uri(page["url"])))
    if revisit:
        fields += [(b"WARC-Refers-To", b"<urn:page:%d>" % page["refers_to"]), (b"WARC-Truncated", b"length"),
                   (b"WARC-Profile", b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [(b"WARC-Payload-Digest", b"sha1:" + base64.b32encode(bytes.fromhex(page["digest"]))),
               (b"Content-Type", b"application/http; msgtype=response"), (b"Content-Length", b"%d" % len(block))]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = b"WARC/1.1\r\n" + b"".join(b"%s: %s\r\n" % field for field in fields) + b"\r\n"
    return packer.compress(head) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _fields(lines: bytes) -> dict[bytes, bytes]:
    return dict(line.split(b": ", 1) for line in lines.split(b"\r\n")[1:] if b": " in line)


def parse_record(member: bytes) -> tuple:
    """The columns of CAPTURES for one gzip member."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if name in fields else None
    kind = fields[b"WARC-Type"].decode()
    url = fields.get(b"WARC-Target-URI")
    return (number(b"WARC-Record-ID"), url and url.decode(), kind, number(b"WARC-Refers-To"), payload if kind == "response" else None,
            int(_fields(http)[b"Content-Length"]), base64.b32decode(fields[b"WARC-Payload-Digest"][5:]).hex())


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, url, key, payload, bytes and digest of every page, and the page that its payload refers_to."""
    payload = F.coalesce(pages["html"].cast("string"), F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"key": url_key(F.col("url")), "bytes": F.octet_length("payload").cast("long"),
                             "digest": F.sha1("payload"), "same": F.sha2("payload", 256)})
    originals = (rows.filter(F.col("bytes") >= least_bytes).groupBy("same").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                 .filter("n > 1").drop("n"))
    other = ~F.col("original").eqNullSafe(F.col("page_id"))
    return rows.join(originals, "same", "left").withColumn("refers_to", F.when(other, F.col("original"))).drop("same", "original")


def write_archives(pages: DataFrame, folder: str, date: dt.datetime, least_bytes: int = 1000) -> None:
    """Writes archives of all ``pages`` (page_id, url, html) and their index to the new, shared ``folder``.

    Of pages with an equal payload (the html in UTF-8) of ``least_bytes`` or more,
    the one with the largest page_id is stored as a response and the others as
    revisits, which only refer to it; smaller payloads are always stored.  A null
    html counts as empty.  Rows that repeat a page_id and its payload are all
    responses.  Pages without an id are found by their URL, but none can refer
    to them.  ``date`` is the capture time of all records.
    """
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ").encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def entries() -> Iterator[tuple]:
            out, name, offset = None, "", 0
            try:
                for batch in batches:
                    for k in range(batch.num_rows):
                        page = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                        if out is None or offset >= ARCHIVE_BYTES:
                            if out:
                                out.close()
                            name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                            out = store.open_output_stream(f"{path}/archives/{name}", compression=None)
                        member = _record(page, stamp)
                        out.write(member)
                        yield page["key"], page["page_id"], name, offset, len(member)
                        offset += len(member)
            finally:
                if out:
                    out.close()

        yield from _batches(entries(), ENTRY_SCHEMA)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/archives", recursive=True)
    store.create_dir(f"{path}/index", recursive=True)
    _with_originals(pages, least_bytes).mapInArrow(write, ENTRIES).write.parquet(f"{folder}/written")
    _write_index(pages.sparkSession.read.parquet(f"{folder}/written"), folder)


def _write_index(entries: DataFrame, folder: str) -> None:
    """Packs sorted entries into compressed blocks, and writes the directory of the blocks' first keys."""
    block_rows = max(BLOCK_ROWS, entries.count() // MOST_BLOCKS)
    schema = pa.schema([("first", pa.binary()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def blocks() -> Iterator[tuple]:
            rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
            first = next(rows, None)
            if first is None:
                return
            name, offset, held = f"index-{uuid.uuid4().hex}.gz", 0, [first]
            with store.open_output_stream(f"{path}/index/{name}", compression=None) as out:
                while held:
                    held += [row for _, row in zip(range(block_rows - len(held)), rows)]
                    lines = "".join("\t".join("" if x is None else str(x) for x in row) + "\n" for row in held)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    block = packer.compress(lines.encode()) + packer.flush()
                    out.write(block)
                    yield held[0][0].encode(), name, offset, len(block)
                    offset += len(block)
                    held = [row for _, row in zip(range(1), rows)]

        yield from _batches(blocks(), schema)

    (entries.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(pack, "first binary, file string, offset long, length long").write.parquet(f"{folder}/directory"))


def find_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """Places (ENTRIES) in the archives of all captures of the URLs in the column ``url``.

    URLs that differ in the fragment, in the scheme or in the case of their host
    name the same page.  Repeated URLs count once, and unknown ones find nothing.
    """
    directory = spark.read.parquet(f"{folder}/directory").orderBy("first", "file", "offset").toArrow()
    sent = spark.sparkContext.broadcast([directory.column(c).to_pylist() for c in directory.schema.names])
    targets = pa.schema([("key", pa.string()), ("block", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = sent.value[0]

        def blocks() -> Iterator[tuple]:
            for batch in batches:
                for key in batch.column(0).to_pylist():
                    wanted = key.encode()
                    for k in range(max(0, bisect_left(firsts, wanted) - 1), bisect_right(firsts, wanted)):
                        yield key, k

        yield from _batches(blocks(), targets)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        _, files, offsets, lengths = sent.value

        def entries() -> Iterator[tuple]:
            at, keys, rows = None, [], []
            for batch in batches:
                for key, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if block != at:
                        with store.open_input_file(f"{path}/index/{files[block]}") as file:
                            lines = zlib.decompress(file.read_at(lengths[block], offsets[block]), 31).decode().split("\n")
                        at, rows = block, [line.split("\t") for line in lines[:-1]]
                        keys = [row[0].encode() for row in rows]
                    wanted = key.encode()
                    for row in rows[bisect_left(keys, wanted):bisect_right(keys, wanted)]:
                        yield row[0], int(row[1]) if row[1] else None, row[2], int(row[3]), int(row[4])

        yield from _batches(entries(), ENTRY_SCHEMA)

    keys = urls.select(url_key(F.col("url").cast("string")).alias("key")).distinct()
    found = keys.mapInArrow(search, "key string, block long").checkpoint()
    return found.repartitionByRange("block", "key").sortWithinPartitions("block", "key").mapInArrow(read, ENTRIES)


def read_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """All captures of ``urls`` (see find_captures), with the columns of CAPTURES.

    A revisit has no payload, but states the size and digest (SHA-1) of the one
    that it refers_to.  Captures that lie close together are read at once.
    """
    checkpoint_root(spark)
    most, gap = 1 << 23, 1 << 16
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("stated_bytes", pa.int64()), ("stated_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def near(places: Iterator[tuple]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
            name, held = "", []
            for file, offset, length in places:
                if held and (file != name or offset + length - held[0][0] > most or offset - sum(held[-1]) > gap):
                    yield name, held
                    held = []
                name = file
                held.append((offset, length))
            if held:
                yield name, held

        def captures() -> Iterator[tuple]:
            opened, archive = "", None
            places = (place for batch in batches for place in zip(*[c.to_pylist() for c in batch.columns]))
            for name, held in near(places):
                if name != opened:
                    if archive:
                        archive.close()
                    opened, archive = name, store.open_input_file(f"{path}/archives/{name}")
                start = held[0][0]
                part = memoryview(archive.read_at(sum(held[-1]) - start, start))
                for offset, length in held:
                    yield parse_record(part[offset - start:offset - start + length])
            if archive:
                archive.close()

        yield from _batches(captures(), schema)

    places = find_captures(spark, folder, urls).select("file", "offset", "length").checkpoint()
    return (places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, CAPTURES))
