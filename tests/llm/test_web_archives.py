"""Pages survive a round trip through WARC files."""

from __future__ import annotations

import base64
import hashlib
import random

from orderlake.llm import web_archives as wa


def test_round_trip(spark, tmp_path):
    rng = random.Random(6)
    long_text = "".join(rng.choices("ab é漢\r\n<>", k=150_000))
    html = [None, "", "<p>x</p>", "<p>x</p>", long_text, long_text, long_text[:65_000],
            "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "0\r\n\r\n"]
    rows = [(i * 5, f"http://a.example/{i}\n x", h, "response") for i, h in enumerate(html)]
    rows += [(None, None, "<p>x</p>", "z"), (None, None, "alone", "z"), rows[5], rows[5]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").repartition(3)
    wa.write_archives(pages, str(tmp_path / "w"))
    latest = {}
    for i, _, h, _ in rows:
        latest[h or ""] = max(latest.get(h or "", -1), -1 if i is None else i)
    expected = []
    for i, _, h, _ in rows:
        h = h or ""
        first = latest[h] if latest[h] != i and latest[h] >= 0 else None
        data = h.encode()
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if first is None else "revisit", first, None if first is not None else data))
    got = wa.read_archives(spark, str(tmp_path / "w")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    assert sorted(map(str, (tuple(r[:5]) + (None if r[5] is None else bytes(r[5]),) for r in got))) == sorted(map(str, expected))


def test_broken_segments_have_no_payload(spark, tmp_path):
    # Made-up archive: one record lost its second segment, one has a cut-off chunk.
    parts = wa.page_records("urn:a", 1, "http://a.example", b"x" * 200_000, None)
    cut = wa.record({"WARC-Type": "response", "WARC-Record-ID": "<urn:b>", "X-Page-ID": 2},
                    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nab")
    (tmp_path / "one.warc").write_bytes(parts[0] + b"".join(parts[2:]) + cut)
    got = {r.page_id: r.payload for r in wa.read_archives(spark, str(tmp_path)).collect()}
    assert got == {1: None, 2: None}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    wa.write_archives(pages, str(tmp_path / "w"))
    assert wa.read_archives(spark, str(tmp_path / "w")).count() == 0
