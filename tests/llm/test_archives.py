"""Archives: exact round trip, revisits, reading single records, plain decompression."""

from __future__ import annotations

import base64
import hashlib

import zstandard
from pyspark.sql import functions as F

from starwright.llm import archives as module
from starwright.llm.archives import read_records, write_archives

from .odd_texts import made_up_texts


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "FRAME_BYTES", 3000)
    monkeypatch.setattr(module, "FILE_BYTES", 9000)
    rows = [(i, f"http://a.example/{i}", t) for i, t in made_up_texts(seed=9)]
    # Made up: a break and a blank that must not end the header line, and no address at all.
    rows += [(7001, "http://b.example/x y\r\nWARC-Type: z", "WARC/1.1\r\n\r\n"), (7002, None, "\r\n\r\n"), (7003, "", "é")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, path string, first int")
    for least in (0, 40):
        index = write_archives(pages.repartition(3), str(tmp_path / str(least)), least)
        got = {r.page_id: r for r in read_records(index).collect()}
        assert len(got) == index.count() == len(rows)
        for i, url, html in rows:
            payload = (html or "").encode()
            equal = [j for j, _, t in rows if (t or "") == (html or "")]
            first = min(equal) if len(payload) >= least else i
            r = got[i]
            assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
            assert r.payload_bytes == len(payload) and r.payload == ((html or "") if first == i else None)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[7001].url == "http://b.example/x%20y%0D%0AWARC-Type:%20z" and got[7002].url is None
    one = read_records(index.filter("page_id = 7003")).collect()
    assert [r.payload for r in one] == ["é"]
    with open(index.first().path, "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\nWARC-Type: ") > 2


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(none, str(tmp_path))).count() == 0


def test_tasks_follow_the_size_of_the_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(module, "READ_BYTES", 1 << 20)
    pages = spark.range(0, 4000, numPartitions=2).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 40).alias("html"))
    read = read_records(write_archives(pages, str(tmp_path)))
    sizes = [r[0] for r in read.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 4000 and len(sizes) > 2 and max(sizes) < 2000
