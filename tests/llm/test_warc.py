"""Archives round-trip, and damage is reported. The damaged archives are made up for the tests."""

import base64
import io
from hashlib import sha1
from pathlib import Path
from unittest import mock

import pytest
import zstandard
from pyspark import TaskContext

from quotemill.llm import plans, warc
from quotemill.llm.tables import read_text_table
from quotemill.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    read_records,
)
from tests.llm.support import generate_prose, make_text_table
from tests.support import collect_tuples, collect_sorted

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00Z",
}
RECORD = format_record(HEADERS, b"payload")
FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(sha1(payload).digest()).decode()


def outcomes(archive):
    return [
        error or payload
        for *_, payload, error in read_records(io.BytesIO(archive), 10_000)
    ]


def test_round_trip_handles_edge_cases(spark, tmp_path):
    adversarial_text = "é\r\n\r\nWARC/1.1\r\n\0"
    long_text = generate_prose(200_000)
    cases = [
        ((None, None, adversarial_text), 2),
        ((1, "http://a/\r\nWARC-Type: forged", None), None),
        *[((2, "http://a/é", adversarial_text), None)] * 2,
        ((3, "", ""), 1),
        ((4, "http://b", long_text), None),
        *(((page_id, "http://c", adversarial_text), 2) for page_id in range(5, 900)),
    ]
    pages_df = make_text_table(spark, "pages", [page for page, _ in cases])
    output_dir = str(tmp_path / "with space")
    archives_df = warc.write_archives(pages_df, output_dir, archive_bytes=20_000)
    assert archives_df.count() > 2
    for (path,) in collect_tuples(archives_df, "path"):
        assert (
            Path(path.removeprefix("file:"))
            .read_bytes()
            .startswith(b"\x5d\x2a\x4d\x18")
        )

    records_df = warc.read_archives(warc.list_archives(spark, output_dir))
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted(records_df, *columns) == [
        (
            (page_id, "revisit", original_id, *get_payload_length_and_digest(html), b"")
            if original_id
            else (
                page_id,
                "response",
                None,
                *get_payload_length_and_digest(html),
                (html or "").encode(),
            )
        )
        for (page_id, _, html), original_id in cases
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_text_table(
        spark, "pages", [(n, "u", "x" * (n // 2 + 1)) for n in range(4)]
    )
    records_df = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    )
    assert collect_sorted(records_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    rows = [(page_id, "u", generate_prose(2_000, page_id)) for page_id in range(100)]
    pages_df = (
        make_text_table(spark, "pages", rows)
        .select("page_id", "url", "html")
        .coalesce(1)
    )
    original_write = warc._write_task
    with mock.patch.object(
        warc, "_write_task", lambda *args: fail_first_attempt(original_write(*args))
    ):
        warc.write_archives(pages_df, str(tmp_path), archive_bytes=50_000)
    manifest_df = spark.read.parquet(f"{tmp_path}/{warc.MANIFEST}")
    assert warc.list_archives(spark, str(tmp_path)).count() > manifest_df.count()
    assert collect_sorted(warc.read_archives(manifest_df), "page_id") == [
        row[:1] for row in rows
    ]


def test_job_round_trips_sample_pages(spark, sample_dir):
    pages = collect_sorted(
        read_text_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, *get_payload_length_and_digest(html), "response", None, None)
        for page_id, html in pages
    ]
    assert collect_sorted(plans.archive_pages(spark, sample_dir)) == expected


def test_handles_empty_input(spark, tmp_path):
    archives_df = warc.write_archives(make_text_table(spark, "pages"), str(tmp_path))
    assert archives_df.count() == warc.read_archives(archives_df).count() == 0


def test_reads_raw_and_compressed_dictionaries_and_ignores_other_skippable_frames():
    dictionary = zstandard.ZstdCompressionDict(RECORD)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    records = compressor.compress(RECORD) + b"\x50\x2a\x4d\x18\x01\0\0\0x" + FRAME
    raw_dictionary_frame = (
        b"\x5d\x2a\x4d\x18" + len(RECORD).to_bytes(4, "little") + RECORD
    )
    assert outcomes(raw_dictionary_frame + records) == [b"payload"] * 2
    assert outcomes(build_dictionary_frame(RECORD) + records) == [b"payload"] * 2
    assert outcomes(records)[0] != b"payload" and outcomes(b"") == []


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"WARC-Type:", b"WARC-Type"), "no name"),
        (RECORD.replace(b"Length: 7", b"Length: 6"), "stated length"),
        (RECORD[:-4], "stated length"),
        (RECORD * 2, "stated length"),
        (
            format_record(HEADERS | {"WARC-Payload-Digest": "sha1:AAAA"}, b"payload"),
            "digest",
        ),
        (format_record(HEADERS, b"x" * 20_000), "more than 10000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_reads_adjacent_records(record, complaint):
    before, error, after = outcomes(FRAME + zstandard.compress(record) + FRAME)
    assert before == after == b"payload" and complaint in error


def test_reader_recovers_after_corrupt_frames():
    bad_checksum_frame = FRAME[:-1] + bytes([FRAME[-1] ^ 1])
    results = outcomes(
        b"junk!" + FRAME + bad_checksum_frame + FRAME[:30] + FRAME + FRAME[:-9]
    )
    assert [result == b"payload" for result in results] == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]
