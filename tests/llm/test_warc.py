"""Archives read back against the pages that were written, and their index against a plain sort."""

import datetime as dt
import gzip
import hashlib
import random

from pulseboard.llm import warc

SCHEMA = "page_id long, url string, html string, seen timestamp, place string, archive int"


def pages():
    """Made-up pages for the test: missing and empty parts, copies, separators within texts, one common address."""
    same, odd = "<p>" + "copy " * 30, "<p>\r\n\r\nWARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" + "é漢" * 60
    own = [
        (7, "https://www.Example.org/b?x=1#top", same), (3, "http://example.org/a", same), (9, None, same), (3, "http://example.org/a", same),
        (1, "http://a.example.org:80/", "short"), (2, "http://a.example.org", "short"), (4, "bad\r\nWARC-Type: x", odd), (5, "", odd),
        (6, "http://b.example/", None), (8, "http://b.example/", ""), (None, "http://b.example/", same), (-2, "http://b.example/", "x" * 200_000),
    ]
    times = [None, *(dt.datetime(2026, 1, 1 + k % 3, tzinfo=dt.timezone.utc) for k in range(1, len(own) + 40))]
    own += [(100 + k, "http://example.org/common", f"{k}" * 70) for k in range(40)]
    return [(*page, times[k], "clash", 1) for k, page in enumerate(own)]


def test_archives_hold_every_page(spark, tmp_path):
    table = spark.createDataFrame(pages(), SCHEMA).repartition(4)
    warc.write(table, str(tmp_path / "warc"), "seen")
    rows = warc.index(spark, str(tmp_path / "warc")).collect()
    assert [bytes(r.place) for r in rows] == sorted(bytes(r.place) for r in rows) and all(r.intact for r in rows)
    first = {}
    for page_id, _, html, *_ in pages():
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    want = []
    for page_id, _, html, *_ in pages():
        data, refers_to = (html or "").encode(), first.get(html)
        refers_to = None if refers_to == page_id else refers_to
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers_to is not None else "response", refers_to))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    whole = {(r.page_id, bytes(r.payload).decode()) for r in warc.payloads(spark, str(tmp_path / "warc")).collect()}
    assert whole == {(p, h or "") for p, _, h, *_ in pages() if first.get(h) in (None, p)}


def test_offsets_point_to_records(spark, tmp_path):
    warc.write(spark.createDataFrame(pages(), SCHEMA), str(tmp_path / "warc"))
    for r in warc.index(spark, str(tmp_path / "warc")).collect():
        with gzip.open(r.archive.removeprefix("file:")) as file:
            record = file.read()[r.offset : r.offset + r.length + 4]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
    warc.write(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.index(spark, str(tmp_path / "none")).count() == 0


def test_runs_merge_in_order():
    rng = random.Random(6)
    for count in (1, 2, 3, 7, 16):
        runs = [sorted(b"%d" % rng.randrange(50) for _ in range(rng.randrange(1, 9))) for _ in range(count)]
        keys, starts = [k for run in runs for k in run], [sum(map(len, runs[:i])) for i in range(count)]
        order = list(warc.merged(keys, starts))
        assert sorted(order) == list(range(len(keys))) and [keys[i] for i in order] == sorted(keys)


def test_pages_of_a_domain_lie_together():
    assert warc.address_key("HTTPS://me@www.News.Example.org:80/A?b=1#c") == "org:80,example,news)/A?b=1"
    assert warc.address_key("http://example.org") == "org,example)/" and warc.address_key("") == ")/"
