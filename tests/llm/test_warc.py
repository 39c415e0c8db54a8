"""Web archives: exact round trips, reading in small ranges, and damaged or misleading bytes."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from clickpulse.llm import warc

SAME = "é" * 600
PAGES = [(1, "http://a b\n", SAME), (2, None, SAME), (3, "u", None), (4, "u", ""), (5, "u", "é" * 499), (6, "u", "é" * 499), (7, "u", "x" * 999),
         (8, "u", "x" * 1000), (9, "u", "x" * 1000), (None, "u", SAME), (2, "u", SAME), (10, "u", "\r\n\r\nWARC/1.1 \x1f\x8b\x08"), (11, "u", "y" * 17_000_000)]


@pytest.mark.parametrize("range_bytes", [97, 1_000_000])
def test_pages_come_back(spark, scratch, range_bytes):
    pages = spark.createDataFrame([(*row, "", 0) for row in PAGES], "page_id long, url string, html string, digest string, n int").repartition(3)
    folder = f"{scratch}/archives-{range_bytes}"
    warc.write_archives(pages, folder)
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload) for r in warc.read_archives(spark, folder, range_bytes).collect()]
    originals, expected = {SAME: 2, "x" * 1000: 9}, []
    for page_id, _, html in PAGES:
        payload, original = (html or "").encode(), originals.get(html, page_id)
        kind, refers_to, kept = ("response", None, payload) if original == page_id else ("revisit", warc.page_urn(original), None)
        expected.append((warc.page_urn(page_id), kind, refers_to, hashlib.sha1(payload).hexdigest(), len(payload), kept))
    assert sorted(got, key=str) == sorted(expected, key=str)
    # Any reader of gzip can open the archives.
    records = b"".join(gzip.decompress(path.read_bytes()) for path in Path(folder).glob("part-*"))
    assert records.count(b"WARC-Record-ID") == len(PAGES)


def test_empty_folder(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/no-pages")
    assert warc.read_archives(spark, f"{scratch}/no-pages").count() == 0


def test_every_record_belongs_to_one_range():
    # Made-up records; between them lie damaged ones, other gzip members and bare first bytes of members.
    whole = [f"WARC/1.1\r\n\r\n{i}".encode() * (i + 1) for i in range(40)]
    noise = [warc.MAGIC, gzip.compress(b"something else"), gzip.compress(whole[0])[:-9], b"\0\0"]
    data = b"".join(noise[i % 4] + gzip.compress(content) for i, content in enumerate(whole))
    for step in (1, 7, 64, 1000, len(data)):
        ranges = [(begin, min(begin + step, len(data))) for begin in range(0, len(data), step)]
        assert [content for begin, end in ranges for content in warc.members(io.BufferedReader(io.BytesIO(data)), begin, end)] == whole


def test_foreign_records():
    head = "WARC/1.0\r\nwarc-type: {}\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: {}\r\n{}\r\n{}\r\n\r\n"
    info = warc.parsed(head.format("warcinfo", 3, "", "a:b").encode())
    assert info == ("urn:x", "warcinfo", None, None, hashlib.sha1(b"a:b").hexdigest(), 3, b"a:b")
    revisit = warc.parsed(head.format("revisit", 0, "WARC-Payload-Digest: md5:00\r\n", "").encode())
    assert revisit == ("urn:x", "revisit", None, None, None, None, None)
