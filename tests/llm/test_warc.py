"""Tests for WARC round trips and file compatibility with a plain zstandard reader."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import desc, lit

from candlelake.llm import warc
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, make_random_text

PAGE_SCHEMA = "page_id long, url string, html string"


def make_pages(count: int) -> list[tuple]:
    rng = random.Random(5)
    template = f"<html><nav>{make_random_text(rng, 150)}</nav><p>%s</p></html>"
    return [
        (n, f"https://example.org/{n}", template % make_random_text(rng, 20))
        for n in range(count)
    ]


def round_trip(spark, base_dir: Path, rows: list[tuple], **options):
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {"payload": lit(1), "page": lit(2)}
    )
    warc.write_archives(pages_df, str(base_dir / "warc"), **options)
    return warc.read_archives(spark, str(base_dir / "warc"))


@pytest.mark.parametrize("least", [0, 4])
def test_round_trip_stores_duplicates_as_revisits_of_last_page(spark, tmp_path, least):
    bodies = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        make_random_text(random.Random(6), 30_000),
    ]
    rows = make_pages(300) + [
        (1000 + n, f"http://a.test/{n}", html) for n, html in enumerate(bodies * 3)
    ]
    records = index_by_id(
        round_trip(spark, tmp_path, rows, min_revisit_bytes=least, archive_bytes=40_000)
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    last_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    assert (
        records.keys() == payloads.keys()
        and len({row.archive for row in records.values()}) > 8
    )
    for page_id, url, _ in rows:
        payload = payloads[page_id]
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if last_page_ids[payload] == page_id or len(payload) < least:
            assert records[page_id][1:7] == (
                url,
                "response",
                None,
                *size_and_digest,
                payload,
            )
        else:
            assert records[page_id][1:7] == (
                url,
                "revisit",
                last_page_ids[payload],
                *size_and_digest,
                None,
            )


def test_record_decompresses_independently_with_embedded_dictionary(spark, tmp_path):
    records_df = round_trip(
        spark, tmp_path, make_pages(800), captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    row = records_df.orderBy(desc("offset")).first()
    content = (tmp_path / "warc" / Path(row.archive).name).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert row.archive.endswith(".warc.zst") and magic == 0x184D2A5D

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    record = decompressor.decompress(content[row.offset :])
    assert (
        zstandard.get_frame_parameters(content[row.offset :]).dict_id
        == dictionary.dict_id()
        > 0
    )
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        row.payload + b"\r\n\r\n"
    )
    assert b"WARC-Date: 2025-01-02T00:00:00Z\r\n" in record
    assert len(content) - row.offset < len(zstandard.compress(record)) / 2
    archive_reader = decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    assert archive_reader.read().endswith(record)


def test_edge_case_ids_and_urls_do_not_corrupt_headers(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (1, "http://é.test/\r\nPage-ID: 9", "a"),
        *[(2, "u", "b")] * 2,
    ]
    records = round_trip(spark, tmp_path, rows).orderBy("page_id").collect()
    assert [row[:4] for row in records] == [
        (None, "about:blank", "revisit", 1),
        (1, "http://%C3%A9.test/%0D%0APage-ID:%209", "response", None),
        (2, "u", "response", None),
        (2, "u", "response", None),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "u", "ab" * 3_000_000)]], ids=len
)
def test_archives_empty_and_single_row_tables(spark, tmp_path, rows):
    assert round_trip(spark, tmp_path, rows).count() == len(rows)


def test_reads_many_archives_from_path_with_glob_characters(spark, tmp_path):
    base_dir = tmp_path / "crawl[1]{a,b}"
    assert index_by_id(
        round_trip(spark, base_dir, make_pages(80), archive_bytes=1)
    ).keys() == set(range(80))
    assert len(list((base_dir / "warc").glob(f"*{warc.SUFFIX}"))) == 80


def test_reading_truncated_archive_raises(spark, tmp_path):
    name = Path(round_trip(spark, tmp_path, make_pages(5)).first().archive).name
    (tmp_path / name).write_bytes((tmp_path / "warc" / name).read_bytes()[:-20])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, str(tmp_path / name)).collect()
