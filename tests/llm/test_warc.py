"""Archives give back every page, and the merged index is in order."""

import hashlib
import random

from pyspark.sql import functions as F

from ecospark.llm.warc import LoserTree, archive_pages, merge_index, read_archives, url_key, write_archives
from texts import odd_texts, prose


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))


def test_round_trip_and_revisits(spark, tmp_path):
    long = prose(1, 400)
    htmls = odd_texts() + [long, "WARC/1.1\r\n\r\n" + long, long, long, "short", "short"]
    rows = [(i, f"http://www.site{i % 3}.example/a?b={i}\r\nX: y", h) for i, h in enumerate(htmls)]
    n = len(odd_texts())
    got = {r.page_id: r for r in archive_pages(pages_frame(spark, rows)).collect()}
    for i, h in enumerate(htmls):
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].intact) == (len(payload), hashlib.sha1(payload).hexdigest(), True)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {n: n + 3, n + 2: n + 3}


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, None, prose(1, 400)), (5, "http://a.example/", prose(1, 400)), (5, "http://a.example/", prose(1, 400))]
    got = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in archive_pages(pages_frame(spark, rows)).collect())
    assert got == [(0, "revisit", 5), (5, "response", None), (5, "response", None)]
    assert archive_pages(pages_frame(spark, rows).limit(0)).count() == 0


def test_other_columns_may_have_any_name(spark):
    rows = [(i, f"http://a.example/{i}", prose(1, 400)) for i in range(2)]
    names = ("kept_id", "copies", "payload_digest", "refers_to", "value", "offset")
    clashing = pages_frame(spark, rows).withColumns({n: F.lit("x") for n in names})
    assert {r.page_id: r.refers_to for r in archive_pages(clashing).collect()} == {0: 1, 1: None}


def test_index_is_globally_ordered(spark, tmp_path):
    rows = [(i, f"http://h{i % 7}.example/{i % 5}", f"page {i}") for i in range(900)]
    path = str(tmp_path / "archives")
    write_archives(pages_frame(spark, rows).repartition(4), path, records_per_file=100)
    index = merge_index(read_archives(spark, path), range_rows=150)
    keys = [(r.url_key, r.captured_at) for r in index.orderBy("key_range", "position").collect()]
    assert keys == sorted(keys) and len(keys) == 900
    assert index.select("key_range").distinct().count() > 3


def test_loser_tree():
    r = random.Random(1)
    for k in range(9):
        runs = [sorted((r.randrange(20),) for _ in range(r.randrange(12))) for _ in range(k)]
        assert list(LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("HTTPS://www.Example.com:443/A/b?z=1&a=2#x") == "com,example)/a/b?a=2&z=1"
    assert url_key("http://h.example:8080") == "example,h:8080)/"
    assert url_key("http://[bad") == "http://[bad" and url_key("") == ""
