"""Tests for lossless WARC round trips and compatibility with other writers. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest

from stageloom.llm import warc
from tests.llm.corpus import collect_by_key, make_df, with_conflicting_columns

PAGE_SCHEMA = "rank int, record_id string, url string, captured_at timestamp, content_type string, payload binary"


def make_warc_record(record_number, block, record_type="resource", more=""):
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nwarc-record-id: <urn:n:{record_number}>\r\n{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_and_normalise(spark, tmp_path, files, **options):
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        **options,
    )


def test_writes_each_record_as_one_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [
        b"",
        make_warc_record(99, b"a record within a record"),
        random.Random(0).randbytes(3_000_000),
        b"\r\n\r\n",
    ]
    records = [
        make_warc_record(i, block, more="X-Note: folded\r\n  line\r\n")
        for i, block in enumerate(blocks)
    ]
    files = {
        "whole file.warc.gz": gzip.compress(b"".join(records)),
        "other/whole file.warc.gz": b"".join(map(gzip.compress, records)),
        "plain.warc": b"".join(records),
        "nothing.warc.gz": gzip.compress(b""),
    }
    reports = write_and_normalise(spark, tmp_path, files).collect()
    assert sorted(row.n_records for row in reports) == [0, 4, 4, 4]
    rerun_paths_df = with_conflicting_columns(
        make_df(spark, [(None,), *[(row.path,) for row in reports] * 2], "path string"),
        "archive",
    )
    assert sorted(
        warc.normalise_archives(rerun_paths_df, str(tmp_path / "out")).collect()
    ) == sorted(reports)
    index = warc.read_index(spark, str(tmp_path / "out")).orderBy("offset").collect()
    for report in reports:
        content = (tmp_path / "out" / report.archive).read_bytes()
        members = [
            content[row.offset :][: row.length]
            for row in index
            if row.archive == report.archive
        ]
        assert b"".join(members) == content
        assert list(map(gzip.decompress, members)) == records[: report.n_records]


def test_reads_only_selected_records(spark, tmp_path):
    digest = hashlib.sha1(b"body")
    content_type_header = "Content-Type: application/http; msgtype=response\r\n"
    revisit_headers = f"{content_type_header}WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}\r\n"
    response = make_warc_record(
        1, b"HTTP/1.0 200 OK\n\nbody", "response", content_type_header
    )
    records = [
        make_warc_record(0, b"skipped"),
        response,
        make_warc_record(2, b"", "revisit", revisit_headers),
    ]
    (report,) = write_and_normalise(
        spark, tmp_path, {"a.warc.gz": gzip.compress(b"".join(records))}
    ).collect()
    with open(tmp_path / "out" / report.archive, "r+b") as file:
        file.write(b"spoiled")
    selected_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "record_type <> 'resource'"
    )
    actual = collect_by_key(
        warc.read_records(selected_df, str(tmp_path / "out")), "record_id"
    )
    assert {key: row[-3:] for key, row in actual.items()} == {
        "urn:n:1": (4, digest.hexdigest(), b"body"),
        "urn:n:2": (None, digest.hexdigest(), None),
    }


def test_corrupt_archives_raise_or_are_reported_in_salvage_mode(spark, tmp_path):
    valid_record = make_warc_record(0, b"good")
    large_record = make_warc_record(1, random.Random(0).randbytes(400_000))
    files = {
        "cut stream.warc.gz": gzip.compress(valid_record + large_record)[:-1000],
        "cut block.warc": valid_record + large_record[:-1000],
        "cut head.warc": valid_record + large_record[:30],
        "no record.warc": valid_record + b"something else",
    }
    with pytest.raises(Exception, match="is damaged after 1 records"):
        write_and_normalise(spark, tmp_path, files)
    reports = write_and_normalise(spark, tmp_path, files, salvage=True).collect()
    assert [(row.n_records, bool(row.error)) for row in reports] == [(1, True)] * 4
    salvaged_df = warc.read_records(
        warc.read_index(spark, str(tmp_path / "out")), str(tmp_path / "out")
    )
    assert [row.payload for row in salvaged_df.collect()] == [b"good"] * 4


def round_trip(spark, tmp_path, pages):
    pages_df = warc.with_revisits(
        with_conflicting_columns(
            make_df(spark, pages, PAGE_SCHEMA), "content", "page", "refers_to"
        ),
        "rank",
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "streams"), file_bytes=2000
    )
    warc.normalise_archives(archives_df, str(tmp_path / "members"))
    return warc.read_records(
        warc.read_index(spark, str(tmp_path / "members")), str(tmp_path / "members")
    ).collect()


def test_pages_round_trip_with_large_duplicates_as_revisits(spark, tmp_path):
    large = "é".encode() * 500
    small = b"x" * 999
    captured_at = datetime(2025, 3, 9, 10, 30, tzinfo=UTC)
    payloads = [
        large,
        large,
        large,
        small,
        small,
        None,
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        b"y" * 6_000_000,
    ]
    pages = [
        (min(n, 1), f"urn:n:{n}", "http://a.test/é \r\n", captured_at, "text/html", x)
        for n, x in enumerate(payloads)
    ]
    actual = round_trip(spark, tmp_path, [*pages, pages[2], (None,) * 6])
    assert len(actual) == len(pages) + 2
    for row in actual:
        if row.record_id.startswith("urn:uuid:"):
            assert (row.url, row.date, row.payload) == (
                "about:blank",
                "1970-01-01T00:00:00Z",
                b"",
            )
            continue
        record_number = int(row.record_id.removeprefix("urn:n:"))
        payload = payloads[record_number] or b""
        assert (row.url, row.date) == (
            "http://a.test/%C3%A9%20%0D%0A",
            "2025-03-09T10:30:00Z",
        )
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        expected = (
            ("revisit", "urn:n:2", None)
            if record_number < 2
            else ("response", None, payload)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []
