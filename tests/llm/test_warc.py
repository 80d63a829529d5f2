"""Archives give every page back, whatever its payload holds."""

import base64
import hashlib

import pytest

from sigtally.llm import warc
from sigtally.session import new_work_path

# Payloads made up for the test; some look like parts of an archive.
FAKE = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/"
PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (2, "http://b.example/\r\nX: y", "<p>é</p>"),
    (3, None, FAKE),
    (4, "http://c.example/", FAKE),
    (5, "http://d.example/", None),
    (6, "http://d.example/", ""),
    (7, "http://e.example/", "ends with line ends\r\n\r\n"),
    (8, "http://f.example/", "x" * 300_000),
    (8, "http://f.example/", "x" * 300_000),
    (None, "http://g.example/", "no id"),
    (9, "http://h.example/", "\r\n\r\n"),
]


def captures(spark, pages, **options):
    path = new_work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2025-01-01T00:00:00Z", **options)
    return warc.transactions(warc.read_records(spark, path)).collect()


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, least, broadcast_rows):
    found = captures(spark, PAGES, min_revisit_bytes=least, broadcast_rows=broadcast_rows)
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = min((i for i, _, h in PAGES if i and (h or "").encode() == data), default=None)
        revisit = len(data) >= least and first is not None and first != page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((str(page), "revisit" if revisit else "response", len(data), digest, b"" if revisit else data, str(first) if revisit else "None"))
    rows = [(str(r.metadata.fields.get("page-id")), r.response.type, r.response.payload_bytes, r.response.digest, bytes(r.response.payload), str(r.metadata.fields.get("first-page-id"))) for r in found]
    assert sorted(rows) == sorted(expected)
    assert all(bytes(r.request.payload) == b"" and r.request.target_uri == r.response.target_uri for r in found)


def test_pages_are_whole_wherever_the_read_buffer_ends(spark):
    """Small buffers end at every place around a record's border."""
    pages = [(i, f"http://a.example/{i}", "x" * (i % 97) + "\r\n" * (i % 3)) for i in range(3000)]
    spark.conf.set("io.file.buffer.size", "512")
    try:
        found = captures(spark, pages, min_revisit_bytes=1000)
    finally:
        spark.conf.unset("io.file.buffer.size")
    whole = {int(r.metadata.fields["page-id"]): bytes(r.response.payload).decode() for r in found if r.metadata and r.response and r.request}
    assert len(found) == len(pages) and whole == {i: html for i, _, html in pages}


def test_no_pages(spark):
    assert captures(spark, []) == []


def test_records_without_partners_keep_their_row(spark):
    record = ("<b>", "request", "<a>", "u", "d", None, None, None, {}, bytearray(b"GET"))
    found = warc.transactions(spark.createDataFrame([record], warc.RECORD)).collect()
    assert [(r.capture_id, r.response, r.request.record_id, r.metadata) for r in found] == [("<a>", None, "<b>", None)]


def test_a_record_cut_short_is_an_error(spark):
    path = new_work_path(spark, "cut")
    spark.createDataFrame([("WARC/1.1\r\nContent-Length: 99\r\n\r\nshort",)], "value string").write.text(path)
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_records(spark, path).collect()


def test_a_record_longer_than_its_head_says_is_an_error(spark):
    path = new_work_path(spark, "long")
    spark.createDataFrame([("WARC/1.1\r\nContent-Length: 2\r\n\r\nlonger",)], "value string").write.text(path)
    with pytest.raises(Exception, match="longer than its head says"):
        warc.read_records(spark, path).collect()
