import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from corescope.llm import warc


def archived(spark, tmp_path, rows, least=0):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type int")
    path = f"file://{tmp_path}/archive"
    warc.register(spark)
    warc.page_records(pages, least).write.format("warc").mode("append").save(path)
    return path, sorted(warc.archived_pages(spark, path).collect(), key=str)


def expected(rows, least=0):
    found = []
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        equal = [p for p, _, h, _ in rows if (h or "").encode() == payload and p is not None]
        newest = max(equal, default=None)
        again = page is not None and page != newest and len(payload) >= least
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        found.append((page, len(payload), digest, "revisit" if again else "response", newest if again else None))
    return found


ROWS = [
    (1, "http://a/?x=1", "<p>é</p>", 1), (2, None, "<p>é</p>", None), (3, "http://b/\r\nwarc-type: x", None, 1), (4, "", "", 1),
    (5, "http://c/", "WARC/1.1\r\n\r\n" * 50_000, 1), (7, "http://d/", "<p>é</p>", 1), (None, "http://e/", "<p>é</p>", 1), (9, "http://d/", "alone", 1),
]


@pytest.mark.parametrize("least", [0, 5, 100])
def test_round_trip(spark, tmp_path, least):
    _, got = archived(spark, tmp_path, ROWS, least)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(ROWS, least)))


def test_repeated_rows_and_no_rows(spark, tmp_path):
    _, got = archived(spark, tmp_path / "a", ROWS[:2] + ROWS[:2])
    assert [r.refers_to for r in got] == [2, 2, None, None]
    assert archived(spark, tmp_path / "b", [])[1] == []


def test_filters_reach_the_reader(spark, tmp_path):
    path, _ = archived(spark, tmp_path, ROWS)
    records = spark.read.format("warc").load(path)
    some = records.where("record_type = 'response' and target_uri like 'http://d%'")
    assert {r.record_id: bytes(r.payload) for r in some.collect()} == {"urn:page:7": "<p>é</p>".encode(), "urn:page:9": b"alone"}
    reader = warc.WarcReader(path, records.schema, False)
    left = list(reader.pushFilters([warc.EqualTo(("record_type",), "response"), warc.EqualTo(("payload_length",), 3)]))
    assert len(left) == 1 and len(reader.tests) == 1
    assert records.where(F.col("record_type") == "warcinfo").count() >= 1


def test_other_archives(spark, tmp_path):
    """Made up for the test: a plain archive, a packed one without noted lengths, and a damaged payload."""
    one = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n%s\r\nab\r\nc\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(one % (1, b"") + one % (2, b""))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(one % (3, b"")) + gzip.compress(one % (4, b"")))
    warc.register(spark)
    records = spark.read.format("warc").load(f"file://{tmp_path}")
    assert sorted((r.record_id, bytes(r.payload)) for r in records.collect()) == [(f"<urn:x:{i}>", b"ab\r\nc") for i in range(1, 5)]
    (tmp_path / "damaged.warc").write_bytes(one % (5, b"WARC-Payload-Digest: sha1:AAAA\r\n"))
    with pytest.raises(Exception, match="does not match its digest"):
        spark.read.format("warc").option("verify", "true").load(f"file://{tmp_path}").collect()
