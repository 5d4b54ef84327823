import gzip
import hashlib
import json
import random

import pytest

from reelgrid.llm.warc import archived, normalise, normalised_archives, read_archives, read_record, write_archives

SCHEMA = "page_id long, url string, html string, archive string"


def made_up_pages(spark):
    """Made-up pages: copies, short copies, null and empty fields, breaks in urls, records inside a page, and a long one."""
    long = "".join(chr(random.Random(1).randrange(32, 900)) for _ in range(400_000))
    html = ["a" * 100, "a" * 99, "é" * 50, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9, "", None, "\r\n\r\n" * 40, long]
    rows = [(i, f"http://x.example/{i}?q=é a\r\nWARC-Type: none" if i % 4 else None, html[i % 8], "x") for i in range(80, 0, -1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_pages_come_back_whole(spark):
    pages = made_up_pages(spark)
    rows = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    found = {r.page_id: r for r in archived(pages).collect()}
    assert found.keys() == rows.keys()
    for i, payload in rows.items():
        first = min(j for j, other in rows.items() if other == payload)
        again = len(payload) >= 100 and first != i
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))
        assert bytes(r.payload) == (b"" if again else payload)
        assert (r.url is None) == (i % 4 == 0)


def test_a_stream_becomes_members_that_stand_alone(spark, scratch):
    archives = write_archives(made_up_pages(spark), f"{scratch}/streams", archive_bytes=50_000)
    before = archives.collect()
    assert len(before) > 6 and sum(r.n_records for r in before) == 80
    indexed = normalised_archives(archives, f"{scratch}/records").collect()
    for row in indexed:
        data = open(row.archive, "rb").read()
        places = [json.loads(line) for line in open(row.index_path)]
        assert len(places) == row.n_records
        assert [p["offset"] for p in places] == [sum(q["length"] for q in places[:i]) for i in range(len(places))]
        assert sum(p["length"] for p in places) == len(data)
        for p in places:
            assert gzip.decompress(data[p["offset"] : p["offset"] + p["length"]]).startswith(b"WARC/1.1\r\n")
            assert read_record(row.archive, p["offset"], p["length"])[0]["warc-record-id"] == p["id"]
    plain = sorted(gzip.open(r.archive).read() for r in indexed)
    assert plain == sorted(gzip.open(r.archive).read() for r in before)


def test_foreign_and_damaged_archives(scratch):
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nX-Long: a\r\n b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    for name, data, count in (
        ("one", gzip.compress(record * 3), 3), ("many", gzip.compress(record) * 2 + gzip.compress(b"") + gzip.compress(record * 2), 4), ("none", gzip.compress(b""), 0),
    ):
        open(f"{scratch}/{name}", "wb").write(data)
        assert normalise(f"{scratch}/{name}", f"{scratch}/{name}.warc.gz") == (f"{scratch}/{name}.warc.gz.idx", count)
        assert gzip.open(f"{scratch}/{name}.warc.gz").read() == record * count
    for name, data in (("cut", gzip.compress(record * 99)[:-30]), ("short", gzip.compress(record[:-6])), ("other", gzip.compress(b"<html>\r\n\r\n"))):
        open(f"{scratch}/{name}", "wb").write(data)
        with pytest.raises((EOFError, ValueError)):
            normalise(f"{scratch}/{name}", f"{scratch}/{name}.warc.gz")


def test_odd_page_tables(spark, scratch):
    page = "p" * 200
    pages = spark.createDataFrame([(None, None, page), (None, None, page), (7, None, page), (7, None, page), (9, "", page)], "page_id long, url string, html string")
    got = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in archived(pages).collect()), key=str)
    assert got == [(0, "revisit", 7), (0, "revisit", 7), (7, "response", None), (7, "response", None), (9, "revisit", 7)]
    assert {r.record_type for r in archived(pages.where("page_id is null")).collect()} == {"response"}
    named = pages.selectExpr("concat('a/ ', page_id) as page_id", "url", "html").where("page_id is not null")
    assert {(r.page_id, r.refers_to) for r in archived(named).collect()} == {("a/ 7", None), ("a/ 9", "a/ 7")}
    assert archived(pages.where("false")).count() == 0
    assert read_archives(normalised_archives(write_archives(pages, f"{scratch}/a"), f"{scratch}/b")).count() == 5
