import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from laketrail.llm import warc
from laketrail.staging import Staging

ROWS = [
    (5, "http://a.example/x", "<p>same</p>"),
    (3, "http://a.example/y z\r\nX: 1", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (1, "http://b.example/é", "größe – 日本"),
    (2, "u", None),
    (4, "u", ""),
    (7, "long", "x" * 300_000),
    (8, "lines", "a\r\n\r\nb\r\n\r\n"),
]


def _archive(spark, rows, **options):
    df = spark.createDataFrame(rows, "record_id long, url string, html string").withColumn("digest", F.lit("clash"))
    staging = Staging(spark, "warc-test")
    records = df.withColumn("payload", F.encode("html", "UTF-8"))
    index = warc.write_archives(records, staging.path("w"), "2024-01-01T00:00:00Z", staging, **options)
    return index, staging.path("w")


def test_records_come_back_as_written(spark):
    index, folder = _archive(spark, ROWS)
    got = {r.record_id: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(ROWS)
    for i, url, html in ROWS:
        payload = (html or "").encode()
        first = min(j for j, _, other in ROWS if (other or "") == (html or ""))
        r = got[i]
        assert r.payload_bytes == len(payload) and r.url == url
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if i == first else ("revisit", first))
        assert r.payload == (bytearray(payload) if i == first else None)


def test_a_selection_reads_only_its_records(spark):
    index, folder = _archive(spark, ROWS)
    got = warc.read_records(index.where("record_id in (1, 8)"), folder).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == [(1, "größe – 日本".encode()), (8, b"a\r\n\r\nb\r\n\r\n")]


def test_small_payloads_can_be_kept_as_responses(spark):
    index, folder = _archive(spark, ROWS, min_revisit_bytes=5)
    types = {r.record_id: r.record_type for r in warc.read_records(index, folder).collect()}
    assert types[2] == types[4] == "response" and types[5] == "revisit"


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "a", "p"), (1, "a", "p"), (None, "b", "p"), (-4, "c", "q"), (6, "d", "q")]
    index, folder = _archive(spark, rows)
    got = sorted(((r.record_id is None, r.record_id, r.record_type, r.refers_to) for r in warc.read_records(index, folder).collect()), key=str)
    assert got == sorted(
        [(False, -4, "response", None), (False, 1, "response", None), (False, 1, "response", None), (False, 6, "revisit", -4), (True, None, "response", None)], key=str
    )
    index, folder = _archive(spark, [])
    assert warc.read_records(index, folder).count() == 0


def test_archives_are_valid_members_of_a_warc_file(spark, tmp_path):
    index, folder = _archive(spark, ROWS)
    store, path = warc.open_store(folder)
    for name in {r.archive for r in index.collect()}:
        with store.open_input_file(f"{path}/{name}") as f:
            text = gzip.decompress(f.read())
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_neighbouring_records_share_a_read():
    rows = [(i, "", "", "a", i * 100, 100) for i in range(50)] + [(50, "", "", "a", 10**9, 5), (51, "", "", "b", 0, 5)]
    assert [len(g) for g in warc._merged(iter(rows))] == [50, 1, 1]
