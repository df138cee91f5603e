"""Read and write WARC 1.1 web archives, with each record compressed as a separate gzip member.

Executors stream the files through Arrow file systems, so the folder must be accessible to all executors and
use a URI scheme that Arrow supports. Unsupported schemes are rejected before a job starts.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2, struct, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawlhouse.errors import TrawlhouseError
from trawlhouse.llm.batches import slice_batches, text_or_empty
from trawlhouse.operators.partitioning import spread
from trawlhouse.store.files import Location
from trawlhouse.store.scratch import keeps_only_its_result, materialize

REVISIT_BYTES = 1000

RECORD_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string, offset long, length long"
)

_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_RECORDS_PER_BATCH = 256
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that both support.
_ARROW_SCHEMES = {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}


@keeps_only_its_result
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    revisit_bytes: int = REVISIT_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the ``records`` count per ``file``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest id is stored
    as a response, and the others as revisits that refer to it. Rows that tie for that id, and rows with a null
    id, are also stored as responses. Null HTML becomes an empty payload, and a null timestamp becomes the Unix
    epoch. Whitespace and control characters in URLs are percent-encoded. The folder must not already contain
    archives.

    Each task writes one hidden temporary file and then renames it, so a retried task overwrites its own
    output and readers never see a partial file.
    """
    spark = pages.sparkSession
    target_uri = _resolve_arrow_uri(spark, folder)
    if (
        Location(spark, folder).exists()
        and not list_archive_files(spark, folder).isEmpty()
    ):
        raise FileExistsError(f"{folder} holds archives already.")
    rows = pages.select(
        struct(
            "page_id", "url", coalesce(unix_micros(captured_at), lit(0)).alias("time")
        ).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    rows = spread(rows, "page").withColumn("content", sha2("payload", 256))
    by_content_hash = rows.where(F.length("payload") >= revisit_bytes).groupBy(
        "content"
    )
    originals = by_content_hash.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    records = rows.join(materialize(originals, "originals"), "content", "left")
    records = records.selectExpr(
        "page",
        "payload",
        "if(page.page_id < original.page_id, original, null) AS original",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, "payload")
        if (chunk := next(chunks, None)) is None:
            return
        fs, root = FileSystem.from_uri(target_uri)
        fs.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with fs.open_output_stream(
            temp_path := f"{root}/.{name}.{uuid.uuid4().hex}", compression=None
        ) as file:
            while chunk is not None:
                file.write(
                    b"".join(
                        zlib.compress(_serialize_record(**row), level, _GZIP)
                        for row in chunk.to_pylist()
                    )
                )
                count, chunk = count + len(chunk), next(chunks, None)
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"file": [name], "records": [count]})

    return records.mapInArrow(write_partition, "file string, records long")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from a folder's ``*.warc.gz`` files, using ``RECORD_SCHEMA``.

    A revisit has the size and digest of the payload it refers to, and a null ``payload``. ``offset`` and
    ``length`` locate a record's gzip member in its ``file``. A truncated file or a payload digest mismatch
    fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(iter_records(batches, payloads), _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(records), schema)

    return list_archive_files(spark, folder).mapInArrow(read_partition, RECORD_SCHEMA)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` without reading its content. Partitions are balanced by file size."""
    _resolve_arrow_uri(spark, folder)
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )


def iter_records(
    file_batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[dict]:
    """Stream the records from the files in one partition of ``list_archive_files``."""
    for path in (path for batch in file_batches for path in batch["path"].to_pylist()):
        fs, fs_path = FileSystem.from_uri(to_arrow_uri(quote(path, safe=":/@")))
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=64 * _READ_BYTES
        ) as stream:
            for offset, length, content in _iter_gzip_members(stream, path):
                if record := _parse_record(content, f"{path} at byte {offset}"):
                    location = {
                        "file": fs_path.rpartition("/")[2],
                        "offset": offset,
                        "length": length,
                    }
                    yield record | location | ({} if payloads else {"payload": None})


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark (Hadoop) URI to its Arrow equivalent."""
    scheme = urlsplit(uri).scheme
    if scheme not in _ARROW_SCHEMES:
        raise TrawlhouseError(
            f"Archives cannot be streamed at {uri}; use a folder on {', '.join(_ARROW_SCHEMES)}."
        )
    return _ARROW_SCHEMES[scheme] + uri[len(scheme) :]


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    if urlsplit(folder).scheme:
        to_arrow_uri(folder)
    return to_arrow_uri(Location(spark, folder).uri())


def _serialize_record(page: dict, payload: bytes, original: dict | None) -> bytes:
    digest = f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE if original else _BLANK_LINE + payload
    fields = {"WARC-Type": "revisit" if original else "response"}
    fields |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Page-ID"),
        _capture_identity(page, digest),
    )
    if original:
        names = [
            f"WARC-Refers-To{suffix}"
            for suffix in ("", "-Target-URI", "-Date", "-Page-ID")
        ]
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(names, _capture_identity(original, digest))),
        }
    fields |= {
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _capture_identity(page: dict, digest: str) -> tuple:
    """Return a capture's record id, URL, date and page id. The record id is derived from its content."""
    url = (
        _NO_URL
        if page["url"] is None
        else re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"])
    )
    seconds, microseconds = divmod(page["time"], 1_000_000)
    date = (
        datetime.fromtimestamp(seconds, UTC)
        .replace(microsecond=microseconds, tzinfo=None)
        .isoformat()
        + "Z"
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {page['page_id']} {digest}"
    )
    return f"<{record_id.urn}>", url, date, page["page_id"]


def _iter_gzip_members(
    stream: pa.NativeFile, path: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, data = 0, b""
    while data := data or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = [decompressor.decompress(data)]
        input_bytes = len(data)
        while not decompressor.eof:
            if not (data := stream.read(_READ_BYTES)):
                raise ValueError(f"{path} ends inside the record at byte {offset}.")
            chunks.append(decompressor.decompress(data))
            input_bytes += len(data)
        data = decompressor.unused_data
        yield offset, input_bytes - len(data), b"".join(chunks)
        offset += input_bytes - len(data)


def _parse_record(record: bytes, location: str) -> dict | None:
    fields, block = _split_headers(record)
    if (
        not record.startswith(b"WARC/")
        or block[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError(f"{location} is not one whole record.")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    block = block.removesuffix(_BLANK_LINE)
    http_headers, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    size = len(payload)
    digest = _hex_sha1(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        size = _parse_int(http_headers.get("content-length"))
        payload = None
    elif digest not in (None, digest := hashlib.sha1(payload).hexdigest()):
        raise ValueError(f"The payload of {location} does not match its digest.")
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": (
            None if fields["warc-target-uri"] == _NO_URL else fields["warc-target-uri"]
        ),
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers, keyed by lowercase name, and body. The start line is skipped."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _hex_sha1(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else b32decode(value.upper()).hex()


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
