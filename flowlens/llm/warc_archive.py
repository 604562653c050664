"""Write pages to WARC archives with an index, and read chosen records back by byte range.

Each task writes archives of its own, one gzip member per record, and hands back an index row
per record: archive, offset, length, address and digest. Only archives that the index names count,
so a task that is run again leaves no repeated record. Readers sort the index rows by archive and
offset, join neighbouring ranges and fetch each with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tables import read_table, saved
from flowlens.session import run_folder

#: A payload this long or longer that another page has too is stored once.
MIN_REVISIT_BYTES = 0
ARCHIVE_BYTES = 1 << 28
#: Ranges up to this many bytes apart are fetched in one read of up to READ_BYTES.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
INDEX = "page_id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def _record(page: int | None, url: str | None, html: str | None, first: int | None, date: str) -> tuple[bytes, str, str]:
    """One gzip member, with its digest and type."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if first is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n", 4, mtime=0), digest, kind


def _parse(member: bytes) -> tuple:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, payload of one record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda name: int(n) if (n := fields.get(name, "")[10:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return (number("WARC-Record-ID"), size, fields["WARC-Payload-Digest"][5:], fields["WARC-Type"],
            number("WARC-Refers-To"), None if revisit else payload)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (page_id, url, html) below ``folder`` and return the index.

    Of pages with equal payloads, the one with the smallest id is a response and the others revisit
    it. NULL html is an empty payload. Pages without an id are responses; repeated rows of one page
    have a record each.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keys = saved(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")), "digests")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = saved(keys.where(F.col("bytes") >= MIN_REVISIT_BYTES).join(firsts, "digest").where("page_id <> first")
                     .select("page_id", "first").distinct(), "revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        name, out = None, None
        for batch in batches:
            rows = []
            for page, url, html, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member, digest, kind = _record(page, url, html, first, date)
                rows.append((page, url, digest, kind, name, out.tell(), len(member)))
                out.write(member)
            yield from _batch(rows, INDEX)
        if out is not None:
            out.close()

    return saved(pages.select("page_id", "url", "html").join(revisits, "page_id", "left").mapInArrow(run, INDEX), "warc_index")


def _batch(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)],
                                         [name for name, _ in fields])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of ``index`` name, parsed; the payload of a revisit is NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for batch in batches:
            ranges: list[list] = []
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last = ranges[-1] if ranges else None
                if last and last[0] == name and offset <= last[2] + GAP_BYTES and offset + length - last[1] <= READ_BYTES:
                    last[2] = max(last[2], offset + length)
                    last[3].append((offset, length))
                else:
                    ranges.append([name, offset, offset + length, [(offset, length)]])
            for name, begin, end, members in ranges:
                with store.open_input_file(f"{path}/{name}") as file:
                    file.seek(begin)
                    data = file.read(end - begin)
                yield from _batch([_parse(data[at - begin:at - begin + size]) for at, size in members], RECORDS)

    near = index.select("archive", "offset", "length").repartition("archive", F.floor(F.col("offset") / READ_BYTES))
    return near.sortWithinPartitions("archive", "offset").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read every record back."""
    folder = run_folder(spark, "archives")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).drop("payload")
