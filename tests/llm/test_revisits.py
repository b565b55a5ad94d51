"""Tests for WARC revisit resolution. All records and URLs are synthetic test data."""

import random

import pytest

from tallystar.llm.revisits import resolve_revisits
from tallystar.llm.warc import parse_records, with_canonical_url
from tests.comparing import assert_rows

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
URL = "http://example.org/a"


def record(
    warc_type: str,
    record_id: str,
    url,
    offset_seconds,
    http_lines: list[str],
    body=b"",
    fields=(),
) -> bytes:
    block = (
        "".join(f"{line}\r\n" for line in [*http_lines, ""]).encode() + body
        if http_lines
        else body
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        *fields,
    ]
    if url:
        header_lines.append(f"WARC-Target-URI: {url}")
    if offset_seconds is not None:
        header_lines.append(
            f"WARC-Date: 2025-01-01T00:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z"
        )
    header = "\r\n".join([*header_lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def response(
    record_id: str,
    offset_seconds,
    *headers: str,
    url=URL,
    body=b"page",
    status=200,
    fields=(),
):
    return record(
        "response",
        record_id,
        url,
        offset_seconds,
        [f"HTTP/1.1 {status} X", *headers],
        body,
        fields,
    )


def revisit(
    record_id: str,
    offset_seconds,
    *headers: str,
    url=URL,
    fields=(NOT_MODIFIED_HEADER,),
):
    return record(
        "revisit",
        record_id,
        url,
        offset_seconds,
        ["HTTP/1.1 304 X", *headers],
        fields=fields,
    )


@pytest.fixture
def resolve(table):
    def parse_and_resolve(*records: bytes | None):
        parsed_df = parse_records(
            table("record binary, warc int", *((raw, 1) for raw in records))
        )
        return resolve_revisits(
            parsed_df.selectExpr("*", "1 original", "1 stored", "1 _slice")
        )

    return parse_and_resolve


def test_canonicalizes_urls(table):
    cases = [
        (
            "HTTPS://ann@WWW.Example.org:443/a/?b=2&utm_source=x&a=1#top",
            "example.org/a?a=1&b=2",
        ),
        ("http://example.org", "example.org"),
        ("http://example.org/?utm_medium=x", "example.org"),
        ("http://example.org:8080/A", "example.org:8080/A"),
        ("http://example.org/a b?c=d e", "example.org/a%20b?c=d%20e"),
        ("", None),
        (None, None),
    ]
    urls_df = table("url string", *([url] for url, _ in cases))
    assert_rows(with_canonical_url(urls_df, "url", "canonical"), cases)


def test_validates_against_latest_prior_complete_response(resolve):
    old_etag, new_etag = 'ETag: "1"', 'ETag: "2"'
    resolved_df = resolve(
        revisit("too early", 10, old_etag),
        *[response("first", 10, old_etag, "Last-Modified: then", body=b"one")] * 2,
        response("failed", 11, old_etag, status=500),
        response("cut", 12, new_etag, fields=["WARC-Truncated: length"]),
        response("undated", None, new_etag),
        response("elsewhere", 12, new_etag, url=f"{URL}b"),
        *[revisit("same tag", 13, old_etag, url="https://www.example.org/a/#x")] * 2,
        revisit("weak tag", 13, 'etag: W/"1"'),
        revisit("same date", 13, "Last-Modified: then"),
        revisit("tag outranks date", 13, new_etag, "Last-Modified: then"),
        record("revisit", "empty", URL, 13, [], fields=[NOT_MODIFIED_HEADER]),
        response("tie a", 20, 'ETag: W/"2"', body=b"a"),
        response("tie b", 20, 'ETag: W/"2"', body=b""),
        revisit("outdated", 21, old_etag),
        revisit("strong on weak", 21, new_etag),
        revisit("weak on weak", 21, 'ETag: W/"2"', fields=()),
        revisit(
            "other profile", 21, fields=["WARC-Profile: x/identical-payload-digest"]
        ),
        response("no url", 1, url=None),
        revisit("no url", 30, url=None),
        revisit("no date", None, old_etag),
        None,
        b"",
        b"\xff\xfe not a record",
    )
    expected = [
        ("too early", None, "no_original", None),
        *[("same tag", "first", "validated", b"one")] * 2,
        ("weak tag", "first", "validated", b"one"),
        ("same date", "first", "validated", b"one"),
        ("tag outranks date", "first", "mismatch", None),
        ("empty", "first", "unvalidated", b"one"),
        ("outdated", "tie b", "mismatch", None),
        ("strong on weak", "tie b", "mismatch", None),
        ("weak on weak", "tie b", "validated", b""),
        ("no url", None, "no_original", None),
        ("no date", None, "no_original", None),
    ]
    assert_rows(
        resolved_df.select("record_id", "original_id", "outcome", "payload"), expected
    )


def test_merges_allowed_headers_and_preserves_payload(resolve):
    body = b"\x1f\x8b\xff\r\n\r\n" * 200_000
    original_headers = [
        "Content-Length: 9",
        "Link: a",
        "LINK: b",
        "X-Name: é:\r\n  folded",
        "X-Hop: old",
    ]
    revisit_headers = [
        "link: c",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    (row,) = resolve(
        response("r", 1, *original_headers, body=body),
        revisit("v", 2, *revisit_headers),
    ).collect()
    assert row.payload == body
    assert [": ".join(header) for header in row.headers] == [
        "Content-Length: 9",
        "X-Name: é: folded",
        "X-Hop: old",
        "link: c",
        "Age: 5",
    ]


def test_handles_skewed_url_distribution(resolve, many_partitions):
    rng = random.Random(11)
    urls = [URL] * 10 + [f"{URL}/{n}" for n in range(5)]
    responses, revisits = (
        [
            (rng.randrange(3000), f"{id_prefix}{n}", rng.choice(urls))
            for n in range(count)
        ]
        for id_prefix, count in (("r", 12), ("v", 1500))
    )
    resolved_df = resolve(
        *(
            response(record_id, offset_seconds, url=url)
            for offset_seconds, record_id, url in responses
        ),
        *(
            revisit(record_id, offset_seconds, url=url)
            for offset_seconds, record_id, url in revisits
        ),
    )
    expected = [
        (
            record_id,
            max(
                (r for r in responses if r[2] == url and r[0] < offset_seconds),
                default=[0, None],
            )[1],
        )
        for offset_seconds, record_id, url in revisits
    ]
    assert_rows(resolved_df.select("record_id", "original_id"), expected)


def test_empty_table(resolve):
    assert resolve().isEmpty()
