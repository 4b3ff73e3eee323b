"""Tests for reading and writing WARC archives. The fake records and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest

from ledger_audit import PublishedTable
from ledger_audit.llm.warc import list_archives, read_warc, write_warc
from tests.comparing import collect_rows
from tests.llm.corpora import documents, sort_rows, prose
from tests.samples import values

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, kind: bytes = b"resource") -> bytes:
    return b"WARC/1.0\r\nWARC-Type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        kind,
        len(block),
        block,
    )


# Consecutive records embedded in a payload. The last ends where its enclosing record does, so a real record follows it.
FAKE_RECORD_PAYLOAD = (record(b"forged " * 20, b"forged") * 12).removesuffix(
    b"\r\n\r\n"
)
PAGES = [
    *((page_id, f"https://example.com/{page_id}", "é" * 500) for page_id in range(10)),
    (9, "https://example.com/9", "é" * 500),
    (None, "https://example.com/unnamed", "é" * 500),
    *((page_id, "https://example.com/small", "x" * 999) for page_id in (20, 21)),
    (30, None, None),
    (31, "", ""),
    (
        32,
        "https://example.com/a b\r\nContent-Length: 1" + "/long" * 2000,
        FAKE_RECORD_PAYLOAD.decode(),
    ),
    (33, "https://example.com/long", prose("page", 2000)),
    (
        34,
        "https://example.com/far",
        "WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n" + "WARC/1.0\r\n" * 50,
    ),
    (35, "https://example.com/magic", "WARC/1." * 500),
]


def _expected_record(page_id, html):
    payload = (html or "").encode()
    is_revisit = html == "é" * 500 and page_id != 9
    metadata = (page_id, len(payload), hashlib.sha1(payload).hexdigest())
    return (
        (*metadata, "revisit", 9, None)
        if is_revisit
        else (*metadata, "response", None, payload)
    )


def _read_records_sequentially(content: bytes) -> list[dict]:
    headers = []
    while content:
        header_bytes, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        size = int(headers[-1]["Content-Length"])
        assert (version, content[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        content = content[size + 4 :]
    return headers


@pytest.mark.parametrize(("compress", "split_bytes"), [(False, 700), (True, 1 << 20)])
def test_warc_round_trip_preserves_pages(
    spark, tmp_path, as_if_large, compress, split_bytes
):
    files = write_warc(
        documents(spark, PAGES, PAGE_SCHEMA),
        f"{tmp_path}/my archive",
        compress=compress,
    )
    rows = collect_rows(read_warc(files, split_bytes))
    actual = values(
        rows,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sort_rows(actual) == sort_rows(
        _expected_record(page_id, html) for page_id, _, html in PAGES
    )
    urls = dict(values(rows, "page_id", "url"))
    assert urls[30] == urls[31] == "about:blank"
    assert urls[32].startswith(
        "https://example.com/a%20b%0D%0AContent-Length:%201/long"
    )

    contents = map(Path.read_bytes, tmp_path.glob("my archive/files/*/*"))
    headers = _read_records_sequentially(
        b"".join(map(gzip.decompress, contents) if compress else contents)
    )
    (original_id,) = {
        fields["WARC-Record-ID"] for fields in headers if fields.get("Page-ID") == "9"
    }
    assert re.fullmatch(r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", original_id)
    assert [
        fields["WARC-Refers-To"]
        for fields in headers
        if fields["WARC-Type"] == "revisit"
    ] == [original_id] * 10


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    blocks = [
        b"first",
        FAKE_RECORD_PAYLOAD,
        gzip.compress(record(b"inner", b"forged")) * 9,
        b"",
        b"last",
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    rows = collect_rows(read_warc(list_archives(spark, str(tmp_path)), split_bytes))
    assert [
        payload for *_, payload in sorted(values(rows, "uri", "offset", "payload"))
    ] == blocks * 2


def test_corrupt_archive_raises_unless_allow_damage_is_set(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        record(b"whole") + b"junk" + record(b"unreachable")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record(b"whole")) + gzip.compress(record(b"cut off"))[:-3]
    )
    files = list_archives(spark, str(tmp_path))
    with pytest.raises(Exception, match="no whole WARC record"):
        read_warc(files).count()
    assert (
        values(read_warc(files, len(record(b"whole")), allow_damage=True), "payload")
        == [b"whole"] * 2
    )


def test_empty_input_overwrites_existing_archives(spark, tmp_path):
    for pages in (PAGES, []):
        write_warc(documents(spark, pages, PAGE_SCHEMA), str(tmp_path))
    assert collect_rows(read_warc(PublishedTable(spark, str(tmp_path)).read())) == []


def test_third_party_revisit_sha1_digests_are_normalized_to_hex(spark, tmp_path):
    """Uses a synthetic archive rather than real crawler output."""
    digests = [hashlib.sha1(b"a page").digest(), bytes(20), b"\xff" * 20]
    encoded = [
        b"sha1:" + encode(digest)
        for digest in digests
        for encode in (base64.b32encode, base64.b16encode)
    ]
    template = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: %s\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(
        b"".join(template % value for value in [*encoded, b"md5:AB"])
    )
    actual = values(
        read_warc(list_archives(spark, str(tmp_path))).orderBy("offset"),
        "payload_digest",
    )
    assert actual == [*(digest.hex() for digest in digests for _ in range(2)), "md5:AB"]
