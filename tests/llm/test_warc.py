"""WARC round-trip and format compliance tests. All pages and URLs are synthetic."""

import base64
import hashlib
import io
import struct
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from farehouse.llm.warc import read_archives, write_archives
from farehouse.sources.folders import Folder
from tests.llm.corpora import (
    create_df,
    random_text,
    normalize_row_order,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SITE_PAGES = [
    (
        page_id,
        f"https://example.org/{page_id}",
        f"<html>{random_text(0, 80)}<p>{random_text(page_id, 20)}</html>",
    )
    for page_id in range(1, 301)
]


def round_trip(spark, output_dir, rows, **write_options):
    write_archives(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)),
        str(output_dir),
        **write_options,
    )
    return read_archives(spark, str(output_dir)).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    embedded_warc = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    cases = [
        ((7, "https://example.org/a b\r\nPage-ID: 1", embedded_warc), None),
        ((9, "https://example.org/copy", embedded_warc), 7),
        ((None, "https://example.org/unnamed", embedded_warc), 7),
        ((2, None, None), None),
        ((3, "", ""), 2),
        ((4, "https://example.org/twice", "same row"), None),
        ((4, "https://example.org/twice", "same row"), None),
        ((None, None, "alone"), None),
        ((-5, "https://example.org/long", random_text(5, 700_000)), None),
    ]
    records = round_trip(spark, tmp_path / "odd", [page for page, _ in cases])

    expected = []
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        expected.append((page_id, len(payload), digest, original_id, *type_and_payload))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    ]
    assert normalize_row_order(
        [record[name] for name in columns] for record in records
    ) == normalize_row_order(expected)

    by_id = {record.page_id: record for record in records}
    assert by_id[9].refers_to_record == by_id[7].record_id
    assert (by_id[7].url, by_id[2].url) == (
        "https://example.org/a%20b%0D%0APage-ID:%201",
        "about:blank",
    )


def test_each_record_is_one_zstd_frame_using_header_dictionary(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    records = round_trip(
        spark,
        tmp_path / "site",
        SITE_PAGES,
        dictionary_bytes=4096,
        archive_bytes=12_000,
        captured_at=captured_at,
    )
    assert (
        sorted(
            (record.page_id, record.url, record.payload.decode()) for record in records
        )
        == SITE_PAGES
    )
    assert len({record.archive for record in records}) > 3

    record = records[-1]
    content = Path(record.archive.removeprefix("file:")).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    )
    raw_record = decompressor.decompress(
        content[record.offset : record.offset + record.frame_bytes]
    )
    assert magic == 0x184D2A5D
    assert raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(
        record.payload + b"\r\n\r\n"
    )
    assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in raw_record
    assert record.frame_bytes < 0.6 * len(zstandard.compress(raw_record))

    decompressed = decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read()
    assert decompressed.count(b"WARC/1.1\r\n") == sum(
        other.archive == record.archive for other in records
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, None, "ab"), (2, None, "ab"), (3, None, "aé"), (4, None, "aé")]
    records = round_trip(spark, tmp_path / "small", pages, min_revisit_bytes=3)
    assert {record.page_id: record.refers_to for record in records} == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_rejects_truncated_archive(spark, tmp_path):
    (record,) = round_trip(spark, tmp_path / "whole", [(1, None, None)])
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc.zst").write_bytes(
        Path(record.archive.removeprefix("file:")).read_bytes()[:-12]
    )
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(spark, str(tmp_path / "cut")).collect()


def test_no_records_are_lost_if_writer_stops_before_renaming_archives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "change_suffix", lambda *_: None)
    assert len(round_trip(spark, tmp_path / "stopped", SITE_PAGES)) == len(SITE_PAGES)


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, tmp_path / "empty", []) == []
