"""Web archives: write pages as WARC files, give every record a gzip member of its own, read by index.

A writer that compresses a whole file as one gzip stream leaves an archive that can only be read
from its start.  The normaliser inflates such a file once, writes each record as its own member
and puts an index of offsets beside it, so that readers can go straight to any record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.staging import staged
from tabflow.session import fresh_dir

ARCHIVE_BYTES = 64 << 20
COPY_BYTES = 1 << 20
PAGE = "urn:page:"
DATE = "1970-01-01T00:00:00Z"


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(text: str) -> str:
    """A header value on one line: control characters and spaces as percent codes."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which states the full length, but no payload."""
    digest = sha1_base32(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_line(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The raw header block of the next record and its fields in lower case; None at the end."""
    raw = line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
    fields = {}
    while (line := stream.readline()).strip():
        raw += line
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return raw + line, fields


def normalise(source: BinaryIO, target: BinaryIO) -> list[dict]:
    """Copy an archive so that each record is a gzip member of its own; return the members' index entries.

    The source is inflated once, from start to end, whether it has one member or several.  Records
    are copied in blocks, so that memory does not grow with their length.
    """
    index, written = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        while found := read_headers(stream):
            raw, fields = found
            member = gzip.GzipFile(filename="", mode="wb", fileobj=target, compresslevel=6, mtime=0)
            member.write(raw)
            left = int(fields["content-length"]) + 4
            while left:
                if not (block := stream.read(min(left, COPY_BYTES))):
                    raise EOFError("the archive ends inside a record")
                member.write(block)
                left -= len(block)
            member.close()
            end = target.tell()
            index.append({"offset": written, "length": end - written, "type": fields["warc-type"], "id": fields["warc-record-id"]})
            written = end
    return index


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload`` and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest id is
    kept in full and the others refer to it; so do rows without an id, unless no row has one.
    Repeated rows with the largest id are all kept in full.  A null ``html`` is an empty payload.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    largest = pages.select("page_id", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    largest = largest.filter(F.octet_length("payload") >= least_bytes).groupBy(F.sha1("payload").alias("digest")).agg(F.max("page_id").alias("first"))
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return rows.join(largest, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records as archives of one gzip stream each and return their ``path``.

    Every attempt of a task writes files of its own; only those of finished tasks are in the table.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = store(folder)
        files.create_dir(path, recursive=True)
        out = packed = None
        size, done = 0, []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                if packed is None:
                    done.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = files.open_output_stream(f"{path}/{done[-1]}", compression=None), 0
                    packed = gzip.GzipFile(filename="", mode="wb", fileobj=out, compresslevel=6, mtime=0)
                packed.write(data := record_bytes(*row))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    packed.close()
                    out.close()
                    packed = None
        if packed is not None:
            packed.close()
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(done, pa.string())})

    return staged(records.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string"), "warc-written")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Normalise every archive of ``source`` into ``target``, with an index beside it; return the new ``path``."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, old), (_, new) = store(source), store(target)
        files.create_dir(new, recursive=True)
        for batch in batches:
            made = []
            for name in batch["path"].to_pylist():
                made.append(f"{uuid.uuid4().hex}.warc.gz")
                with files.open_input_stream(f"{old}/{name}", compression=None) as read, files.open_output_stream(f"{new}/{made[-1]}", compression=None) as out:
                    index = normalise(read, out)
                with files.open_output_stream(f"{new}/{made[-1]}.index") as out:
                    out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
            yield pa.RecordBatch.from_pydict({"path": pa.array(made, pa.string())})

    return staged(spread_rows(archives).mapInArrow(rewrite, "path string"), "warc-normalised")


def spread_rows(archives: DataFrame) -> DataFrame:
    """Deal archives to tasks evenly; each row stands for a file of up to ``ARCHIVE_BYTES``."""
    spark = archives.sparkSession
    return archives.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _page(value: str | None) -> int | None:
    digits = (value or "").strip("<>").removeprefix(PAGE)
    return int(digits) if digits else None


def read_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, full payload length, digest, type and target of one member."""
    stream = io.BytesIO(gzip.decompress(data))
    _, fields = read_headers(stream)
    http, _, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload), sha1_base32(payload)) != (size, digest):
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    return _page(fields["warc-record-id"]), size, digest, fields["warc-type"], _page(fields.get("warc-refers-to"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read normalised archives record by record at the offsets of their indexes, checking every payload's digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = store(folder)
        for batch in batches:
            for name in batch["path"].to_pylist():
                with files.open_input_stream(f"{path}/{name}.index") as stream:
                    index = [json.loads(line) for line in stream.read().splitlines()]
                with files.open_input_file(f"{path}/{name}") as archive:
                    rows = [read_record(archive.read_at(x["length"], x["offset"])) for x in index]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    return spread_rows(archives).mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``page_id``, ``url``, ``html`` below ``folder`` and return what the archives hold, one row per page.

    ``folder`` must be shared by all executors; ``folder/normalised`` holds the archives to keep.
    """
    written = write_archives(page_records(pages, least_bytes), f"{folder}/written")
    return read_archives(normalise_archives(written, f"{folder}/written", f"{folder}/normalised"), f"{folder}/normalised")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared scratch folder and read it back."""
    return archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), fresh_dir(spark, "warc"))
