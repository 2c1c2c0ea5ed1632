"""Read and write WARC 1.1 archives in the ``.warc.zst`` format, with a shared compression dictionary.

An archive begins with a skippable frame containing the Zstandard dictionary. Each record is a separate frame, so it
can be fetched by offset while still benefiting from redundancy across records. I/O goes through Spark's built-in
writer and reader, so archives can be stored on any file system and task retries do not produce duplicates.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    min_by,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.batches import sliced
from farehouse.llm.rows import join_summary, named, text_or_empty
from farehouse.llm.samples import bounded_sample
from farehouse.sources.folders import Folder

# A skippable frame header consists of a magic number and a length. The two magic numbers below identify the
# dictionary frame and a padding frame.
SKIPPABLE_HEADER_FORMAT = "<II"
DICTIONARY_MAGIC = 0x184D2A5D
FILLER_MAGIC = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

BYTES_PER_BATCH = 4 << 20
INPUT_CHUNK_BYTES = 16 << 10
# Spark's text writer uses the first file extension; the archives are then renamed to the second.
WRITTEN_SUFFIX, SUFFIX = ".txt", ".warc.zst"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    sample_records: int = 2000,
    sample_payload_bytes: int = 16 << 10,
    dictionary_bytes: int = 112 << 10,
    archive_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write one record per row to a new folder, in archives capped at roughly ``archive_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a ``response``
    and the others become ``revisit`` records that refer to it. The dictionary is trained on at most ``sample_records``
    records sampled from the whole input, using the first ``sample_payload_bytes`` of each, where pages are most
    similar. The sample only affects the compression ratio.

    Null HTML is written as an empty payload. A null or empty URL is written as ``about:blank``, and characters not
    allowed in a header are percent-encoded. Null ids sort last, and rows that tie for the smallest id are all
    written as responses. Other columns are ignored, and empty input produces a folder with no records.
    """
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        named(id_col).cast("long").alias("page_id"),
        text_or_empty(url_col).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    sample = df.select(
        "page_id", "url", substring("payload", 1, sample_payload_bytes).alias("payload")
    )
    sample = bounded_sample(sample, sample_records, sample.columns).collect()
    dictionary = _train_dictionary(
        [_build_record(warc_date, *row) for row in sample or [(None, "", b"")]],
        dictionary_bytes,
        level,
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        dictionary_frame = (
            struct.pack(SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary))
            + dictionary
        )
        content = bytearray(dictionary_frame)
        for batch in sliced(batches, "payload", BYTES_PER_BATCH):
            for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                content += compressor.compress(_build_record(warc_date, *row))
                if len(content) >= archive_bytes:
                    yield pa.record_batch({"content": pa.array([content], pa.binary())})
                    content = bytearray(dictionary_frame)
        if len(content) > len(dictionary_frame):
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    archives = _with_revisit_targets(df, min_revisit_bytes).mapInArrow(
        build_archives, "content binary"
    )
    # The text writer copies bytes verbatim but always appends a line separator, so use an empty skippable frame.
    writer = archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        folder,
        compression="none",
        lineSep=struct.pack(SKIPPABLE_HEADER_FORMAT, FILLER_MAGIC, 0).decode(),
    )
    Folder(pages.sparkSession, folder).change_suffix(WRITTEN_SUFFIX, SUFFIX)


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from a folder's archives, with the columns of ``RECORD_SCHEMA``.

    For a revisit, ``payload`` is null, but ``payload_bytes`` and ``payload_digest`` still describe the page's payload.
    With ``payloads=False``, ``payload`` is always null. A corrupt frame or a digest mismatch raises an error.
    Archives that an interrupted writer completed but did not rename are also read.
    """
    glob_pattern = f"{{*{SUFFIX},part-*{WRITTEN_SUFFIX}}}"
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        partial(_read_records, payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def _with_revisit_targets(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the id and URL of each duplicate's original page. Matches on SHA-256, as SHA-1 collisions can be forged."""
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    eligible = df.where(length("payload") >= min_bytes)
    originals = eligible.groupBy("content").agg(
        F.min("page_id").alias("original"),
        min_by("url", "page_id").alias("original_url"),
        count("*").alias("rows"),
    )
    joined = join_summary(df, originals.where("rows > 1"), ["content"], "left")
    original_id = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    return joined.select(
        "page_id", "url", "payload", original_id.alias("original"), "original_url"
    )


def _train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, repeating small inputs so that the trainer has enough samples."""
    samples = records * (1 + 32 // len(records))
    return zstandard.train_dictionary(size, samples, k=512, d=8, level=level).as_bytes()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(url: str) -> str:
    return quote(url, safe=punctuation) or "about:blank"


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>"


def _build_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None = None,
    original_url: str = "",
) -> bytes:
    digest = _digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = (
        http_header.encode() + BLANK_LINE + (payload if original_id is None else b"")
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, original_url, digest),
            "WARC-Refers-To-Target-URI": _uri(original_url),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original_id,
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def _read_records(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            rows, batch_bytes = [], 0
            for offset, end, record in _iter_frames(memoryview(content.as_buffer())):
                if row := _parse_record(record, payloads):
                    rows.append(
                        row
                        | {
                            "archive": path,
                            "offset": offset,
                            "frame_bytes": end - offset,
                        }
                    )
                if (batch_bytes := batch_bytes + len(record)) >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_frames(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and decompressed bytes of each non-skippable frame in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    end = 0
    while (start := end) < len(content):
        magic, size = struct.unpack_from(SKIPPABLE_HEADER_FORMAT, content, start)
        if magic >> 4 == FILLER_MAGIC >> 4:
            end += struct.calcsize(SKIPPABLE_HEADER_FORMAT) + size
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(content[end - size : end])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := content[end : end + INPUT_CHUNK_BYTES]):
                raise ValueError(f"The archive ends inside the record at byte {start}")
            parts.append(frame_decoder.decompress(chunk))
            end += len(chunk) - len(frame_decoder.unused_data)
        yield start, end, b"".join(parts)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes, with_payload: bool) -> dict | None:
    fields, body = _split_headers(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _split_headers(body[: int(fields["content-length"])])
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    is_response = fields["warc-type"] == "response"
    if is_response:
        expected_digest, digest = digest, _digest(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )

    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    return {
        "page_id": parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": (
            len(payload)
            if is_response
            else parse_int(http_fields.get("content-length"))
        ),
        "payload_digest": digest,
        "payload": payload if is_response and with_payload else None,
    }
