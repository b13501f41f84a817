"""Tests for reading and writing WARC archives. The pages and archive corruption are synthetic."""

import hashlib
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from martspark.llm.queries import archived_pages
from martspark.llm.warc import read_archives, write_archives
from tests.helpers import collect_sorted_rows
from tests.llm.samples import generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
TEMPLATED_PAGES = [
    (
        seed,
        f"http://a.test/{seed}",
        f"<nav>{generate_text(0, 150)}</nav>{generate_text(seed, 20)}",
    )
    for seed in range(300)
]
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (None, "http://a.test/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (-3, "http://a.test/é", generate_text(1, 300_000)),
    (-4, "http://a.test/", "twice"),
    (-4, "http://a.test/", "twice"),
]


@pytest.mark.parametrize(
    "pages",
    [[], EDGE_CASE_PAGES, TEMPLATED_PAGES + EDGE_CASE_PAGES, [(None, None, None)] * 20],
    ids=len,
)
def test_payloads_round_trip(spark, table, tmp_path, pages):
    archive_dir = f"{tmp_path}/two words"
    write_archives(table(pages, PAGE_SCHEMA), archive_dir)
    records = read_archives(spark, archive_dir).collect()
    expected = [
        (page_id, "response", (html or "").encode()) for page_id, _, html in pages
    ]
    actual = [
        (record.page_id, record.record_type, bytes(record.payload))
        for record in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_records_support_random_access_with_embedded_dictionary(table, tmp_path):
    pages = table(TEMPLATED_PAGES, PAGE_SCHEMA).coalesce(1)
    index = write_archives(
        pages, f"{tmp_path}/with", captured_at=datetime(2026, 1, 2, tzinfo=UTC)
    ).collect()
    data = Path(index[0].path).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", data)
    assert (magic, index[0].offset, index[-1].offset + index[-1].length) == (
        0x184D2A5D,
        8 + dictionary_size,
        len(data),
    )

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + dictionary_size])
    )
    frame = data[index[7].offset :][: index[7].length]
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert (
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2026-01-02T00:00:00Z" in record
    )
    assert record.endswith(f"{TEMPLATED_PAGES[7][2]}\r\n\r\n".encode())

    index_without_dictionary = write_archives(
        pages, f"{tmp_path}/without", sample_records=0
    ).collect()
    assert len(data) < sum(entry.length for entry in index_without_dictionary) / 2


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, table, tmp_path
):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [
        (1, large_payload),
        (9, large_payload),
        (9, large_payload),
        (None, large_payload),
        (3, small_payload),
        (4, small_payload),
        (5, None),
        (6, large_payload + "!"),
    ]
    pages = table(
        [(page_id, "http://a.test/", html) for page_id, html in rows], PAGE_SCHEMA
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = archived_pages(spark, str(tmp_path))
    assert collect_sorted_rows(archived_df.drop("payload_digest")) == [
        (None, 1000, "revisit", 9),
        (1, 1000, "revisit", 9),
        (3, 999, "response", None),
        (4, 999, "response", None),
        (5, 0, "response", None),
        (6, 1001, "response", None),
        (9, 1000, "response", None),
        (9, 1000, "response", None),
    ]
    digests = {
        page_id: hashlib.sha1((html or "").encode()).hexdigest()
        for page_id, html in rows
    }
    assert (
        dict(collect_sorted_rows(archived_df, "page_id", "payload_digest")) == digests
    )


def test_rejects_non_empty_output_directory_and_truncated_archive(
    spark, table, tmp_path
):
    pages = table(TEMPLATED_PAGES[:3], PAGE_SCHEMA).coalesce(1)
    archive_path = Path(write_archives(pages, str(tmp_path)).first().path)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))
    archive_path.write_bytes(archive_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(spark, str(tmp_path)).collect()
