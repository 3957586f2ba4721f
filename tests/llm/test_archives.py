"""ARC archives made up for the tests, converted to WARC and read back."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from vendalake.llm.archives import arc_records, convert_arc, iso_date, parse_warc, read_arc, read_warc, split_http

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
BIG = b"\x00\xff\xfe caf\xc3\xa9\r\n\r\nWARC/1.0\r\n" * 20


def arc_file(version, records):
    about = f"{version} 0 made-up\n{V1 if version == 1 else V2}\n".encode()
    data = b"filedesc://made-up.arc 0.0.0.0 20010203 text/plain %d\n" % len(about) + about + b"\n"
    for url, kind, block in records:
        more = "" if version == 1 else "200 - - 0 made-up.arc "
        data += f"{url} 192.0.2.7 20010203040506 {kind} {more}{len(block)}\n".encode() + block + b"\n"
    return data


def page(body, n):
    return b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n" % n + body


def test_both_versions_give_the_same_records():
    records = [("http://a.org/with space", "text/html", page(b"\n\nx\n", 1)), ("dns:a.org", "text/dns", b"a.org 1\n"), ("http://e.org/", "text/html", b"")]
    for version in (1, 2):
        found = list(arc_records(arc_file(version, records)))[1:]
        assert [(r.fields["URL"], r.fields["Content-type"], r.block) for r in found] == records
    with pytest.raises(ValueError, match="declares"):
        list(arc_records(arc_file(1, records[:1])[:-9]))


def test_dates_and_headers():
    assert iso_date("20010203") == "2001-02-03T00:00:00Z" and iso_date("19991231235958") == "1999-12-31T23:59:58Z" and iso_date("2005")[:10] == "2005-01-01"
    assert split_http(b"HTTP/1.0 200 OK\nA: b\n\nbody\r\n\r\n") == (b"HTTP/1.0 200 OK\nA: b\n\n", b"body\r\n\r\n")
    assert split_http(b"HTTP/1.0 204 None") == (b"HTTP/1.0 204 None", b"") and split_http(b"plain") == (b"", b"plain")


def test_conversion_keeps_each_payload_once(spark, tmp_path):
    bodies = [b"", b"small", b"small", BIG, b"other" * 50, *[BIG] * 40, b"x" * 300_000]
    records = [(f"http://a.org/{n}", "text/html", page(body, n)) for n, body in enumerate(bodies)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(arc_file(1, records[::-2]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(arc_file(2, [*records[-2::-2], ("dns:a.org", "text/dns", BIG)])))
    number = F.regexp_extract(F.col("http_headers").cast("string"), r"X-Number: (\d+)", 1).try_cast("int")
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), order=F.coalesce(number, F.lit(999)), file_bytes=100_000)
    got = read_warc(spark, str(tmp_path / "warc")).withColumn("number", number).collect()
    assert len(got) == len(records) + 3 and len({r.record_id for r in got}) == len(got)
    first = next(r.record_id for r in got if r.number == 3)
    for r in got:
        if r.type == "warcinfo":
            continue
        body = BIG if r.number is None else bodies[r.number]
        revisit = body == BIG and r.number != 3
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.type == ("revisit" if revisit else "response") and r.refers_to == (first if revisit else None)
        assert bytes(r.payload) == (b"" if revisit else body)
        assert r.date == "2001-02-03T04:05:06Z"
    files = [gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz")]
    assert sum(len(list(parse_warc(data))) for data in files) == len(got)


def test_archive_without_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "none.arc").write_bytes(b"")
    assert read_arc(spark, str(tmp_path / "arc")).count() == 0
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
