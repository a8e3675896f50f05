import base64
import hashlib
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import zstandard

from stockflow.llm import warc, warc_files
from stockflow.llm.queries import archive_report
from tests.llm.support import to_multiset, pages, prose

EDGE_CASE_PAGES = [
    (9001, None, None),
    (9002, "http://a.example/é x\r\nWARC-Type: revisit", ""),
    (9004, "http://a.example/1", "WARC/1.1\r\nContent-Length: 3\r\n\r\n😀\x00\r\n\r\n"),
    (9003, "http://a.example/2", "WARC/1.1\r\nContent-Length: 3\r\n\r\n😀\x00\r\n\r\n"),
    *[(9005, "http://a.example/3", "repeated")] * 3,
    (None, "http://a.example/4", "repeated"),
    (None, None, "no id"),
    (9005, "http://a.example/3", prose(1, 200_000)),
]


def expected_records(rows):
    first_id_by_payload, records = {}, Counter()
    for page_id, _, page in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (page or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        records[page_id, len(payload), digest, *type_and_ref] += 1
    return records


def make_warc_record(text):
    return f"WARC/1.1\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()


def test_archive_report_links_duplicate_payloads_to_first_page(
    spark, sample, folder_with, as_on_a_cluster
):
    sample_pages = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/pages.parquet").to_pylist()
    ]
    rows = [
        *sample_pages,
        *EDGE_CASE_PAGES,
        *[(7, "http://b.example", "flood")] * 10_050,
    ]
    report_df = archive_report(spark, folder_with(pages=pages(spark, rows)))
    assert to_multiset(report_df) == expected_records(rows)


def test_pages_round_trip_across_multiple_archive_files(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        *((n, f"http://b.example/{n}", prose(n, 300)) for n in range(40)),
    ]
    archive_dir = str(tmp_path / "an archive #1, 100%")
    manifest = warc.write_archives(
        pages(spark, rows), archive_dir, file_bytes=8000
    ).collect()
    assert len(manifest) > 3 and sum(file.records for file in manifest) == len(rows)
    records = {
        row.record_id: row for row in warc.read_archives(spark, archive_dir).collect()
    }
    restored = Counter(
        (row.page_id, records[row.refers_to or row.record_id].payload.decode())
        for row in records.values()
    )
    assert restored == Counter((page_id, page or "") for page_id, _, page in rows)
    urls = {row.page_id: row.url for row in records.values()}
    assert urls[9001] == "about:blank" and urls[9002].endswith(
        "é%20x%0D%0AWARC-Type:%20revisit"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows), archive_dir)


def test_read_archives_rejects_incomplete_directory(spark, tmp_path):
    warc_files.write_archive(
        (tmp_path / "a.warc.zst").as_uri(), iter([make_warc_record("a")]), 1000, 3
    )
    with pytest.raises(FileNotFoundError):
        warc.read_archives(spark, str(tmp_path))


def test_archive_has_dictionary_header_and_one_compressed_frame_per_record(tmp_path):
    records = [make_warc_record(prose(0, 100) + prose(n, 50)) for n in range(300)]
    path = tmp_path / "a.zst"
    assert warc_files.write_archive(path.as_uri(), iter(records), 1 << 30, 3)[0] == 300
    data = path.read_bytes()
    magic, dict_size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + dict_size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()
    remaining = data[8 + dict_size :]
    for expected in records:
        assert zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        assert decompressor.decompress(remaining) == expected
        remaining = decompressor.unused_data
    assert not remaining and len(data) < 0.7 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_write_is_atomic_and_read_detects_truncation(tmp_path):
    def failing_records():
        yield from (make_warc_record("a" * 500) for _ in range(3))
        raise OSError("executor lost")

    path = tmp_path / "a.warc.zst"
    with pytest.raises(OSError):
        warc_files.write_archive(path.as_uri(), failing_records(), 1000, 3)
    assert not path.exists()
    warc_files.write_archive(
        path.as_uri(), iter([make_warc_record("a"), make_warc_record("b")]), 1000, 3
    )
    assert [block for _, block in warc_files.read_archive(path.as_uri())] == [
        b"a",
        b"b",
    ]
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(ValueError, match="ends within"):
        list(warc_files.read_archive(path.as_uri()))
