"""The corrupt records in this module are synthetic test data."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException

from syncframe.llm.warc import (
    extract_captures,
    list_archives,
    read_archives,
    write_archives,
    read_archive_manifest,
)
from syncframe.llm.warc_records import (
    compute_labelled_digest,
    build_gzip_member,
    read_records,
)
from tests.llm.texts import TextGenerator, to_sorted_tuples, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_valid_record(payload=b"hello"):
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": compute_labelled_digest(payload),
    }
    return build_gzip_member(headers, payload, level=6)


def make_altered_record(old, new):
    return gzip.compress(gzip.decompress(make_valid_record()).replace(old, new))


def test_pages_round_trip_through_archives(shuffled, tmp_path):
    edge_case_html = "é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    large_html = TextGenerator(1).text(300_000)
    rows = [
        (5, "http://a/5", "same", 2),
        (2, "http://a/2", "same", None),
        (2, "http://a/2", "same", None),
        (None, None, "same", 2),
        (None, "http://a/none", "alone", None),
        (7, "http://a/7", None, 6),
        (6, "http://a/6", "", None),
        (8, "http://a/ é\r\nWARC-Type: x", edge_case_html, None),
        (9, "http://a/9", large_html, None),
        *((n, f"http://a/{n}", "same", 2) for n in range(100, 150)),
    ]
    pages_df = with_conflicting_columns(
        shuffled.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    )
    output_dir = tmp_path / "new archives"
    archives_df = write_archives(pages_df, f"file:{output_dir}", archive_bytes=5000)

    def build_expected_capture(page_id, _, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if refers_to:
            return page_id, len(payload), digest, "revisit", refers_to, None
        return page_id, len(payload), digest, "response", None, payload

    captures_df = extract_captures(read_archives(archives_df))
    assert to_sorted_tuples(captures_df.drop("url").collect()) == to_sorted_tuples(
        build_expected_capture(*row) for row in rows
    )
    assert (
        captures_df.filter("page_id = 8").first().url
        == "http://a/%20%C3%A9%0D%0AWARC-Type:%20x"
    )

    records = read_archives(list_archives(shuffled, str(output_dir))).collect()
    assert len(records) == len(rows) and len({record.path for record in records}) > 3
    for path, offset, length, *_ in records:
        gzip_member = (output_dir / path.rpartition("/")[2]).read_bytes()[
            offset : offset + length
        ]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1\r\n")
    known_ids = {None, *(record.headers["warc-record-id"] for record in records)}
    assert {record.headers.get("warc-refers-to") for record in records} <= known_ids


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (make_altered_record(b"hello", b"hullo"), "bad_block_digest"),
        (
            make_altered_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "bad_payload_digest",
        ),
        (make_altered_record(b"Length: 5", b"Length: 4"), "bad_length"),
        (make_altered_record(b"Length: 5", b"Length: 50"), "bad_length"),
        (make_altered_record(b"Length: 5", b"Length: x"), "bad_header"),
        (gzip.compress(b"no record"), "bad_header"),
        (make_valid_record()[:40], "bad_gzip"),
        (make_valid_record()[:-8] + bytes(8), "bad_gzip"),
        (b"\x1f\x8b\x08 junk" * 9000, "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_without_losing_valid_records(damaged, fault):
    large_payload = TextGenerator(2).randbytes(200_000)
    records = list(
        read_records(
            io.BytesIO(
                make_valid_record()
                + damaged
                + make_valid_record(large_payload)
                + damaged
            )
        )
    )
    assert [record.fault for record in records] == [None, fault, None, fault]
    assert (records[1].offset, records[1].length) == (
        len(make_valid_record()),
        len(damaged),
    )
    assert records[2].payload == large_payload


def test_manifest_excludes_orphan_file_and_corruption_fails_job(spark, tmp_path):
    write_archives(
        spark.createDataFrame([(1, "http://a", "x")], PAGES_SCHEMA), str(tmp_path)
    )
    (tmp_path / "lost.warc.gz").write_bytes(make_valid_record()[:30])
    assert (
        extract_captures(
            read_archives(read_archive_manifest(spark, str(tmp_path)))
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad_gzip at byte 0"):
        extract_captures(read_archives(list_archives(spark, str(tmp_path)))).collect()


def test_empty_table(spark, tmp_path):
    archives_df = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert extract_captures(read_archives(archives_df)).collect() == []
