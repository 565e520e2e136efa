"""Web archives: what is written is read back, and damage stays where it is."""

import base64
import gzip
import hashlib
import io

from tripcast.llm import warc

TEXTS = ["<p>one</p>", None, "<p>one</p>", "", "é" * 70_000 + "\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "two"]
SCHEMA = "page_id long, url string, html string, id string, key string, payload string, last string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, t, "x", "y", None, "z") for i, u, t in rows], SCHEMA)


def test_round_trip_with_revisits(spark):
    rows = [(k, f"http://a.b/{k}", t) for k, t in enumerate(TEXTS)] + [(None, None, "two"), (None, "http://a.b/\r\nX: y", "alone"), (-7, None, "two")]
    archives = warc.write_archives(pages(spark, rows), archive_bytes=1000)
    read = warc.read_archives(archives, payloads=True).collect()
    assert len(read) == len(rows) and all(r.intact for r in read) and archives.count() > 1
    last = {}
    for i, _, t in rows:
        if i is not None:
            last[t or ""] = max(i, last.get(t or "", i))
    want = []
    for i, _, t in rows:
        data, first = (t or "").encode(), last.get(t or "")
        name = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, len(data), name, *(("response", None, data) if first == i else ("revisit", first, None))))
    got = [(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in read]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.uri for r in read} >= {"http://a.b/1", "http://a.b/%0D%0AX:%20y"}


def test_short_payloads_and_shared_ids_are_responses(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long text"), (4, "u", "long text"), (4, "u", "long text")]
    read = warc.read_archives(warc.write_archives(pages(spark, rows), least_bytes=5)).collect()
    assert sorted((r.id, r.refers_to) for r in read if r.id != 3) == [(1, None), (2, None), (4, None), (4, None)]
    assert [r.refers_to for r in read if r.id == 3] == [4]


def test_no_pages(spark):
    assert warc.read_archives(warc.write_archives(pages(spark, []))).count() == 0


def test_records_are_gzip_members():
    plain = [warc.record(k, "http://a.b", b"text %d" % k, None, "2020-01-01T00:00:00Z") for k in range(3)]
    assert gzip.decompress(b"".join(map(warc.compressed, plain))) == b"".join(plain)


def test_damage_costs_only_its_record():
    parts = [warc.compressed(warc.record(k, "http://a.b", bytes(range(256)) * 2000, None, "2020-01-01T00:00:00Z")) for k in range(4)]
    bad = bytearray(parts[1])
    bad[len(bad) // 2] ^= 255
    whole = b"".join([parts[0], bytes(bad), b"made-up junk", parts[2], parts[3][:-20]])
    read = list(warc.records_of(io.BytesIO(whole)))
    assert [r["id"] for r in read if r["intact"]] == [0, 2]
    assert sum(not r["intact"] for r in read) >= 2


def test_wrong_digest_and_wrong_length():
    text = warc.record(1, None, b"some text", None, "2020-01-01T00:00:00Z")
    changed, short = text.replace(b"some text", b"same text"), text.replace(b"some text", b"some")
    read = list(warc.records_of(io.BytesIO(b"".join(map(warc.compressed, [changed, short, text])))))
    assert [r["intact"] for r in read] == [False, False, True]


def test_records_of_other_writers():
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (read,) = warc.records_of(io.BytesIO(warc.compressed(info)), payloads=True)
    assert read["intact"] and read["payload"] == b"hello" and read["record_id"] == "<urn:uuid:1>" and read["id"] is None
