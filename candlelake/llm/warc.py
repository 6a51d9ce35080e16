"""Web archives in the ``.warc.zst`` format: WARC 1.1 records in Zstandard frames.

An archive begins with a skippable frame containing a dictionary trained on its own records. Each
record is compressed as a separate frame, allowing random access by offset with that dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlelake.functions.barriers import allow_skew_join
from candlelake.sources.folders import escape_glob
from candlelake.sources.storage import Storage

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 32 * 2**20
DICTIONARY_BYTES = 110 * 2**10
TRAINING_BYTES = 2 * 2**20
READ_BYTES = 2**14

# Values fixed by the Zstandard and WARC specifications.
SKIPPABLE_HEADER = "<II"
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary, archive string, offset long"
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. Output rolls over to a new archive
    after ``archive_bytes`` of uncompressed records.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank`` and null ids
    sort first. Characters that are invalid in a URI are percent-encoded. Exact duplicate rows
    produce duplicate records. An empty DataFrame produces an archive with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        F.struct("page_id", "url").alias("page"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    by_hash = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    payload_counts = by_hash.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    originals = allow_skew_join(payload_counts.where(col("copies") > 1).drop("copies"))
    revisited = when(col("original") != col("page"), col("original")).alias("revisited")
    captures = hashed_pages.join(originals, "content", "left").select(
        "page", "payload", revisited
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        for archive_records in _batch_by_size(records, archive_bytes):
            yield pa.record_batch(
                [pa.array([_compress_archive(archive_records)], pa.binary())],
                ["archive"],
            )

    # The text writer stores bytes unchanged and commits a task's files once, on any file system.
    # Its line separator is set to an empty skippable frame, which every reader ignores.
    line_separator = _build_skippable_frame(SKIPPABLE_MAGIC, b"").decode("ascii")
    archives = captures.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep=line_separator
    )
    storage = Storage(pages.sparkSession, path)
    part_files = storage.glob(f"{escape_glob(path)}/part-*.txt")
    storage.move_all({file: file.removesuffix(".txt") + SUFFIX for file in part_files})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records of all archives in a directory as ``RECORD_SCHEMA``.

    A revisit has no ``payload``; its size and digest are those of the page that it ``refers_to``.
    A corrupt frame or a payload digest mismatch fails the read.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch.column("path").to_pylist(), batch.column("content")
            ):
                rows = [
                    fields | {"archive": archive_path, "offset": offset}
                    for offset, record in _iter_frames(content.as_py())
                    if (fields := _parse_record(record))
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        escape_glob(path), "binaryFile", pathGlobFilter=f"*{SUFFIX}"
    )
    return files.select("path", "content").mapInArrow(parse_archives, RECORD_SCHEMA)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_record(
    date: str, page: dict, payload: bytes, revisited: dict | None
) -> bytes:
    digest = _payload_digest(payload)

    def encode_uri(target_page: dict) -> str:
        return quote(target_page["url"] or "about:blank", safe=string.punctuation)

    def build_record_id(target_page: dict) -> str:
        name = f"{date} {digest} {target_page['page_id']} {target_page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if revisited else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if revisited else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisited:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": build_record_id(revisited),
            "WARC-Refers-To-Target-URI": encode_uri(revisited),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": revisited["page_id"],
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + BLANK_LINE


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _batch_by_size(
    records: Iterable[bytes], target_bytes: int
) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _compress_archive(records: list[bytes]) -> bytes:
    total_bytes = sum(map(len, records))
    samples = records[:: 1 + total_bytes // TRAINING_BYTES]
    # Dictionary training fails with too few samples but accepts duplicates, so repeat them.
    samples *= 1 + 16 // len(samples)
    dict_size = min(DICTIONARY_BYTES, 1024 + total_bytes // 40)
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, f=17, split_point=1.0
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join(
        [
            _build_skippable_frame(DICTIONARY_MAGIC, compressed_dict),
            *map(compressor.compress, records),
        ]
    )


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


def _iter_frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        frame_start = offset
        magic, size = struct.unpack_from(SKIPPABLE_HEADER, archive, frame_start)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            offset += struct.calcsize(SKIPPABLE_HEADER) + size
            if magic == DICTIONARY_MAGIC:
                dict_data = archive[offset - size : offset]
                if dict_data.startswith(zstandard.FRAME_HEADER):
                    dict_data = zstandard.decompress(dict_data)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dict_data)
                )
            continue
        stream, parts = decompressor.decompressobj(), []
        while not stream.eof:
            chunk = archive[offset : offset + READ_BYTES]
            if not chunk:
                raise ValueError(f"The frame at offset {frame_start} is cut off")
            parts.append(stream.decompress(chunk))
            offset += len(chunk)
        offset -= len(stream.unused_data)
        yield frame_start, b"".join(parts)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    warc_headers, body = _split_headers(record)
    if warc_headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(warc_headers["content-length"])])
    is_response = warc_headers["warc-type"] == "response"
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    if is_response and digest != _payload_digest(payload):
        raise ValueError(
            f"The payload of {warc_headers['warc-record-id']} does not match its digest"
        )

    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    return {
        "page_id": parse_int(warc_headers.get("page-id")),
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "refers_to": parse_int(warc_headers.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
