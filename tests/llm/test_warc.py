"""Tests for WARC parsing and revisit resolution. The records are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.errors import PythonException

from musterbook.llm.warc import parse_records, resolve_revisits
from musterbook.llm.warc_files import read_records
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

REVISIT_PROFILE_BASE_URI = "http://netpreserve.org/warc/1.1/revisit"


def make_record(
    record_id, record_type, url, day, status, headers=(), payload=b"", fields=()
) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode("latin-1")
        + payload
        if status
        else b""
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    warc_headers += [
        f"WARC-Date: 2024-01-{day:02d}T00:00:00Z",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(warc_headers).encode() + block + b"\r\n\r\n"


def make_response(
    record_id, url, day, *headers, status=200, payload=None, fields=()
) -> bytes:
    return make_record(
        record_id,
        "response",
        url,
        day,
        status,
        headers,
        record_id.encode() if payload is None else payload,
        fields,
    )


def make_revisit(
    record_id, url, day, *headers, status=304, profile="server-not-modified", fields=()
) -> bytes:
    return make_record(
        record_id,
        "revisit",
        url,
        day,
        status,
        headers,
        fields=[f"WARC-Profile: {REVISIT_PROFILE_BASE_URI}/{profile}", *fields],
    )


def parse_test_records(spark, records):
    return parse_records(
        add_conflicting_columns(
            create_df(spark, [(record,) for record in records], "record binary"),
            "URL",
            "role",
        )
    )


def test_parses_records_using_byte_offsets(spark):
    payload = bytes(range(256)) * 20_000 + b"\r\n\r\nend"
    record = make_response(
        "one", "<http://a.example/é😀>", 1, "X-Name: caf\xe9", payload=payload
    )
    parsed_df = parse_test_records(
        spark, [record, record[:-20], b"", b"\xff\xfe no record\r\n\r\n", None]
    )
    assert_conflicting_columns_preserved(parsed_df)
    complete_row, truncated_row, *malformed_rows = parsed_df.collect()
    assert (complete_row.url, complete_row.status, complete_row.http_headers) == (
        "http://a.example/é😀",
        200,
        "X-Name: caf\xe9",
    )
    assert (
        complete_row.payload == payload,
        complete_row.is_complete,
        truncated_row.is_complete,
    ) == (True, True, False)
    assert all(
        (row.record_type, row.fetched_at, row.payload) == (None, None, None)
        for row in malformed_rows
    )


def test_reads_records_from_plain_and_gzipped_files(spark, tmp_path):
    inner_record = make_response("inner", "a.example", 1)
    records = [
        make_response("outer", "a.example", 1, payload=inner_record * 20_000),
        make_revisit("again", "a.example", 2),
    ]
    (tmp_path / "a crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc").write_bytes(inner_record[:-6])
    (tmp_path / "notes.txt").write_bytes(b"not an archive\n")
    records_df = read_records(spark, f"{tmp_path}/*.warc*").select("record")
    assert_rows_equal(
        records_df, [(record[:-4],) for record in records] + [(inner_record[:-6],)]
    )
    with pytest.raises(PythonException, match="no WARC record"):
        read_records(spark, f"{tmp_path}/notes.txt").collect()


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(spark):
    url = "http://a.example/p"
    etag = 'ETag: "2"'
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    records = [
        make_response("old", url, 2, 'ETag: W/"1"', payload=b""),
        *[
            make_response(
                "new",
                url,
                5,
                etag,
                last_modified,
                fields=["WARC-Payload-Digest: sha1:AB"],
            )
        ]
        * 2,
        make_response("at the same instant", url, 5, etag),
        make_response("partial", url, 6, etag, status=206),
        make_response("truncated", url, 6, etag, fields=["WARC-Truncated: length"]),
        make_response("elsewhere", "http://a.example/q", 7, etag),
        make_revisit("same payload", url, 9, etag, profile="identical-payload-digest"),
        None,
    ]
    cases = {
        make_revisit("before", url, 1, etag): ("no_earlier_response", None, None),
        make_revisit("simultaneous", url, 5, 'etag: W/"1"'): ("resolved", "old", b""),
        make_revisit("strong for weak", url, 3, 'ETag: "1"'): (
            "validator_mismatch",
            "old",
            None,
        ),
        make_revisit("weak for strong", url, 8, 'ETag: W/"2"'): (
            "resolved",
            "new",
            b"new",
        ),
        make_revisit(
            "respelt", "HTTPS://www.a.example:443/p?utm_source=x#y", 8, last_modified
        ): ("resolved", "new", b"new"),
        make_revisit("stale", url, 8, 'ETag: W/"1"', last_modified): (
            "validator_mismatch",
            "new",
            None,
        ),
        make_revisit("digest", url, 8, etag, fields=["WARC-Payload-Digest: sha1:CD"]): (
            "validator_mismatch",
            "new",
            None,
        ),
        make_revisit("no block", url, 8, status=None, fields=["WARC-Refers-To: new"]): (
            "resolved",
            "new",
            b"new",
        ),
        make_revisit("bare", url, 8): ("no_validator", "new", None),
        make_revisit("no url", "", 8, etag): ("no_earlier_response", None, None),
        make_revisit("no date", url, 99, etag): ("no_earlier_response", None, None),
    }
    rows = resolve_revisits(
        parse_test_records(spark, [*records, *cases, *cases])
    ).collect()
    actual = {
        row.record_id: (row.resolution, row.original_id, row.payload) for row in rows
    }
    assert len(rows) == len(cases)
    assert actual == {
        record.split(b"id: ")[1].split(b"\r")[0].decode(): expected
        for record, expected in cases.items()
    }


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        'ETag: "1"',
        "Content-Type: text/html",
        "Content-Length: 3",
        "Link: <a>",
        "link: <b>",
    ]
    stored_headers += ["X-Long: one\r\n two", "Keep-Alive: 5"]
    revisit_headers = [
        'ETag: "1"',
        "LINK: <c>",
        "Content-Length: 0",
        "Content-Encoding: br",
    ]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: 1", "Age: 7"]
    records = [
        make_response("one", "a.example", 1, *stored_headers),
        make_revisit("two", "a.example", 2, *revisit_headers),
    ]
    merged_headers = (
        resolve_revisits(parse_test_records(spark, records)).first().http_headers
    )
    assert merged_headers == "\r\n".join(
        [
            stored_headers[1],
            stored_headers[2],
            stored_headers[5],
            'ETag: "1"',
            "LINK: <c>",
            "Age: 7",
        ]
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_url_resolution_matches_brute_force_search(spark):
    rng = random.Random(6)
    urls = ["hot.example"] * 5 + ["a.example", "z.example"]
    visits = [(f"r{n:03d}", rng.choice(urls), rng.randint(1, 28)) for n in range(300)]
    responses, revisits = visits[:25], visits[25:]

    def find_original_id(url, day):
        return max(
            ((d, record_id) for record_id, u, d in responses if u == url and d < day),
            default=(0, None),
        )[1]

    records = [make_response(*visit, "ETag: 1") for visit in responses] + [
        make_revisit(*visit, "ETag: 1") for visit in revisits
    ]
    resolved_df = resolve_revisits(parse_test_records(spark, records))
    expected = [
        (record_id, find_original_id(url, day)) for record_id, url, day in revisits
    ]
    assert_rows_equal(
        resolved_df.select("record_id", resolved_df.payload.cast("string")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_test_records(spark, [])).collect() == []
