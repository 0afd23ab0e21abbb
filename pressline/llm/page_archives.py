"""Page archives: WARC files packed with their index into ZIP files.

Every task writes one ZIP file. It holds WARC files with a record per page, stored
without compression, and an index of the records' files and byte ranges. Pages with equal
content are stored once: the page with the smallest id is the response, and the
others are revisits that refer to it. A reader takes all indexes that the ZIP file's
directory lists and then fetches just the byte ranges of the records it wants.

Every row becomes a record. Rows that share an id are told apart by their content.
A row without an id is always a response, and no revisit refers to it.

The files go to a folder that all executors share, through whatever file system its
address names. A file counts once its task has returned its name, so a task that is
run again leaves no half-written or double pages.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.arrow import small_batches
from pressline.llm.zip_format import STORED, members, stored_range
from pressline.operators.joins import broadcast_checked

WARC_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"
#: A WARC file ends with the record that brings it to so many bytes.
WARC_BYTES = 1 << 30
#: Equal payloads of at least so many bytes are stored once.
REVISIT_FROM = 0
RECORDS_PER_RANGE = 256
BROADCAST_IDS = 1_000_000
_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    found = name.removeprefix("<urn:page:").removesuffix(">")
    return int(found) if found else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record. A revisit has the response's headers but not its content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {_DATE}",
        # Escaped, so that no address can end the line it stands on.
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.insert(3, f"WARC-Refers-To: {_name(refers_to)}")
        head.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record; checks a response's content against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("no WARC record begins here")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the content of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _page_id(fields["WARC-Refers-To"]) if kind == "revisit" else None,
        "url": unquote(fields["WARC-Target-URI"]),
        "payload": payload if kind == "response" else None,
    }


def with_repeats(pages: DataFrame, revisit_from: int = REVISIT_FROM) -> DataFrame:
    """``pages`` with ``refers_to``: the first page of equal content, null on that page itself.

    Only digests are grouped. The pages that repeat others are few as a rule, and are
    broadcast if they are.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digest = F.unhex(F.sha1(F.encode(html, "UTF-8")))
    digests = pages.select("page_id", digest.alias("d"), F.octet_length(html).alias("n"))
    digests = digests.where(F.col("n") >= revisit_from).select("page_id", "d").checkpoint()
    first = digests.groupBy("d").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    repeats = digests.join(first, "d").where("page_id != refers_to").select("page_id", "d", "refers_to").distinct()
    rows = pages.select("page_id", "url", "html", digest.alias("d"))
    return rows.join(broadcast_checked(repeats, BROADCAST_IDS), ["page_id", "d"], "left").drop("d")


def write_archives(pages: DataFrame, folder: str, warc_bytes: int = WARC_BYTES) -> DataFrame:
    """Write the pages as archives under ``folder``; return their ``path`` and number of ``records``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to``. A null text is empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.zip"
        index = []
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            rows = (row for part in small_batches(chain([first], batches)) for row in part.to_pylist())
            row = next(rows, None)
            for number in count():
                if row is None:
                    break
                name, at = f"{WARC_FOLDER}{number:05}.warc", 0
                with archive.open(name, "w", force_zip64=True) as warc:
                    while row is not None and at < warc_bytes:
                        record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"])
                        warc.write(record)
                        index.append({"id": row["page_id"], "filename": name, "offset": at, "length": len(record)})
                        at += len(record)
                        row = next(rows, None)
            with archive.open(f"{INDEX_FOLDER}index.jsonl", "w") as file:
                for entry in index:
                    file.write(json.dumps(entry).encode() + b"\n")
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    return pages.mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives whose ``path`` and number of ``records`` are given.

    A file is read in ranges of ``RECORDS_PER_RANGE`` records, each by its own row, so
    that a large file spreads over many tasks.
    """
    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
        " url string, payload binary"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    found = {m.name: stored_range(file, m) for m in members(file, file.size()) if m.method == STORED}
                    index = []
                    for name in sorted(n for n in found if n.startswith(INDEX_FOLDER)):
                        file.seek(found[name][0])
                        index += file.read(found[name][1]).splitlines()
                    records = []
                    for entry in map(json.loads, index[row["first"] : row["first"] + RECORDS_PER_RANGE]):
                        file.seek(found[entry["filename"]][0] + entry["offset"])
                        records.append(parse_record(file.read(entry["length"])))
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    ranges = archives.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("records") - 1, F.lit(RECORDS_PER_RANGE).cast("long"))).alias("first"))
    return ranges.repartition("path", "first").mapInArrow(read, schema)


RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive the pages under ``folder`` and read every record back."""
    written = write_archives(with_repeats(pages), folder).checkpoint()
    return read_archives(written, folder)
