"""Web pages in WARC archives with a two-level index of captures.

Archives hold one compressed member a record, so any record can be read by its place alone.  A payload
that several pages share is stored once; the other pages get revisit records that name it.

The index has two levels.  Its lines, one a capture, are sorted by a key that begins with the reversed
host (``com,example,www)/path``), so that a site's pages are neighbours, and are compressed in blocks.
A sparse directory holds the first key of each block.  A search finds the blocks of a key by
binary search in the directory, reads these, and then only the records that they name.

Tasks write and read files of the shared folder through Arrow's file systems (local or mounted folders,
HDFS, S3, GCS).  A task that runs again writes new files; the index names only those of finished tasks.
"""

from __future__ import annotations

import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.session import pickle_package_by_value, run_dir

#: Shorter payloads are stored with each page: a revisit record would save nothing.
SHARED_BYTES = 100
ARCHIVE_BYTES = 1_000_000_000
BLOCK_LINES = 3_000
#: Blocks grow with the index, so that the directory never holds more entries than this.
DIRECTORY_ENTRIES = 100_000
#: Compressed bytes of records that one task reads.
TASK_BYTES = 64_000_000
#: Payload bytes that a task hands over at once.
BATCH_BYTES = 8_000_000

CAPTURE = "key string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"


@dataclass
class WebArchive:
    """The directory of an archive: each index block's first key, and where it lies."""

    first_keys: list[str]
    places: list[tuple[str, int, int]]


def url_key(url: str | None) -> str:
    """The sort key of a url: reversed host in lower case, ``)``, then the rest up to ``#``."""
    scheme, found, rest = (url or "").partition("://")
    if not found:
        return scheme
    rest = rest.split("#")[0]
    end = min((rest.find(c) for c in "/?" if c in rest), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def _open(path: str, write: bool = False):
    files, place = FileSystem.from_uri(path)
    if not write:
        return files.open_input_file(place)
    files.create_dir(place.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(place, compression=None)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the page's response, or a revisit of the page ``refers_to`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # JSON text escapes line breaks, which would end the header field.
        head.append(f"WARC-Target-URI: {json.dumps(url, ensure_ascii=False)[1:-1]}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written by :func:`record_bytes`; a revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))

    def page(field: str) -> int | None:
        number = fields.get(field, "")[10:-1]
        return int(number) if number else None

    url = fields.get("WARC-Target-URI")
    return {"page_id": page("WARC-Record-ID"), "url": None if url is None else json.loads(f'"{url}"'),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload_bytes": length,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _write_records(folder: str):
    """Writes the pages of a task to archives of its own and tells where each record lies."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, name, at = None, "", 0
        try:
            for frame in frames:
                rows = []
                for page, url, html, digest, first in frame.itertuples(index=False, name=None):
                    if out is None or at > ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, at = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                        out = _open(f"{folder}/{name}", write=True)
                    member = gzip.compress(record_bytes(None if pd.isna(page) else int(page), url, (html or "").encode(), digest,
                                                        None if pd.isna(first) else int(first)), 6)
                    out.write(member)
                    rows.append((url_key(url), name, at, len(member)))
                    at += len(member)
                yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"])
        finally:
            if out:
                out.close()
    return write


def _write_index(folder: str, block_lines: int):
    """Writes the sorted captures of a task in compressed blocks and yields the directory entries."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        part, at, entries = TaskContext.get().partitionId(), 0, []
        name = f"index-{part:05d}-{uuid.uuid4().hex}.gz"
        block = list(islice(lines, block_lines))
        if not block:
            return
        with _open(f"{folder}/{name}", write=True) as out:
            while block:
                member = gzip.compress("\n".join(json.dumps(line) for line in block).encode(), 6)
                out.write(member)
                entries.append((part, block[0][0], name, at, len(member)))
                at += len(member)
                block = list(islice(lines, block_lines))
        yield pd.DataFrame(entries, columns=["part", "first_key", "file", "offset", "length"])
    return write


def write_archive(pages: DataFrame, folder: str | None = None, block_lines: int = BLOCK_LINES) -> tuple[WebArchive, str]:
    """Archive ``pages`` (page_id, url, html) in ``folder`` (by default a new shared one) and index them.

    Of the pages with one payload of at least 100 bytes, that with the least id holds it and the others
    revisit it.  A NULL html is an empty payload; NULL and odd urls have a key too; every row gets a record.
    """
    pickle_package_by_value()
    folder = folder or run_dir(pages.sparkSession, "web_archive")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(html, 256).alias("digest"))
    shared = (pages.select(F.sha2(html, 256).alias("digest"), F.col("page_id").cast("long").alias("page_id"))
              .where(F.octet_length(html) >= SHARED_BYTES)
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(shared.select("digest", "first"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))
    captures = stored(rows.mapInPandas(_write_records(folder), CAPTURE))
    block_lines = max(block_lines, captures.count() // DIRECTORY_ENTRIES + 1)
    order = ["key", "file", "offset"]
    directory = (captures.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInPandas(_write_index(folder, block_lines), "part int, first_key string, file string, offset long, length long"))
    entries = sorted(map(tuple, directory.collect()), key=lambda e: (e[0], e[3]))
    return WebArchive([e[1] for e in entries], [e[2:] for e in entries]), folder


def find_captures(archive: WebArchive, folder: str, urls: DataFrame) -> DataFrame:
    """Captures (key, file, offset, length) of all pages under ``urls`` (url), compared by their keys."""
    pickle_package_by_value()
    first_keys, places = archive.first_keys, archive.places

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(key, block) for key in {url_key(u) for u in frame["url"]}
                     for block in range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key))]
            yield pd.DataFrame(found, columns=["key", "block"])

    def read_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame["block"]:
                file, offset, length = places[block]
                with _open(f"{folder}/{file}") as index:
                    lines = gzip.decompress(index.read_at(length, offset)).decode().split("\n")
                yield pd.DataFrame([json.loads(line) for line in lines], columns=["key", "file", "offset", "length"])

    wanted = stored(urls.select("url").mapInPandas(search, "key string, block int").distinct())
    captures = wanted.select("block").distinct().mapInPandas(read_blocks, CAPTURE)
    return captures.join(wanted.select("key").distinct(), "key", "left_semi")


def read_records(folder: str, captures: DataFrame) -> DataFrame:
    """The records at ``captures``; a revisit has the digest and size of its payload but not the bytes."""
    pickle_package_by_value()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, archive, rows, size = None, None, [], 0
        for frame in frames:
            for file, offset, length in frame.itertuples(index=False, name=None):
                if file != name:
                    name, archive = file, _open(f"{folder}/{file}")
                rows.append(parse_record(gzip.decompress(archive.read_at(length, offset))))
                size += len(rows[-1]["payload"] or b"")
                if size > BATCH_BYTES:
                    yield _records(rows)
                    rows, size = [], 0
        if rows:
            yield _records(rows)

    places = stored(captures.select("file", "offset", "length"))
    size = places.agg(F.sum("length")).first()[0] or 0
    # A place is a few bytes but leads to many: the tasks follow from what they will read.
    tasks = max(places.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)


def _records(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})
