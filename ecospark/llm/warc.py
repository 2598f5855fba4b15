"""Web archives: WARC records with revisits, and one merged capture index."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from io import BytesIO
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import broadcast_if_small, table
from ecospark.session import checkpoint_folder, cut_lineage

CRLF = "\r\n"
CAPTURES = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, intact boolean, archive string, offset long")
CAPTURE_NAMES = [c.split()[0] for c in CAPTURES.split(", ")]
MERGED = f"key_range int, position long, {CAPTURES}"


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, html, captured_at) with payload_bytes,
    payload_digest (SHA-1) and refers_to.

    Of equal payloads of ``min_bytes`` or more, the page with the largest id
    keeps the payload and the others refer to it. Only digests and ids are
    grouped, so thousands of copies cost no more than as many numbers. Other
    columns are left out, whatever their names."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", "captured_at").withColumns({"payload_bytes": F.length(payload).cast("long"), "payload_digest": F.sha1(payload)})
    kept = cut_lineage(rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                       .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return (rows.join(broadcast_if_small(kept), "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id").eqNullSafe(F.col("kept_id")), None).otherwise(F.col("kept_id")))
            .drop("kept_id"))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def warc_records() -> Column:
    """A WARC 1.1 record per row of ``mark_revisits``, without its closing line ends.
    A revisit keeps the HTTP header of the page and leaves the payload out."""
    revisit = F.col("refers_to").isNotNull()
    header = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                      F.col("payload_bytes"), F.lit(CRLF * 2))
    block = F.concat(header, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _urn(F.col("page_id"))),
        line("WARC-Date", F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(""))),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _urn(F.col("refers_to"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit(CRLF), block)


def write_archives(pages: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write ``pages`` as gzip-compressed WARC files into the new folder ``path``."""
    (mark_revisits(pages).select(warc_records().alias("value")).write
     .option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """Sort-friendly form of a URL: host parts reversed, no scheme, ``www`` or
    default port, then path and sorted query. What can't be parsed stays as it is."""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url
    if not host:
        return url
    port = f":{port}" if port and (parts.scheme, port) not in (("http", 80), ("https", 443)) else ""
    query = "&".join(sorted(parts.query.split("&")))
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path.lower() or '/'}{'?' + query if query else ''}"


def read_records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, named fields, block) of each record of an uncompressed WARC stream."""
    at = 0
    while line := stream.readline():
        start, fields = at, {}
        at += len(line)
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {start}")
        while (line := stream.readline()).strip():
            at += len(line)
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        at += len(line) + len(block)
        yield start, fields, block


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row of CAPTURES per record of the WARC files in ``path``. ``intact``
    says whether a response's payload still has its digest and length."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                with gzip.open(BytesIO(content)) as stream:
                    for offset, fields, block in read_records(stream):
                        header, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        whole = fields["warc-type"] == "revisit" or (len(payload), hashlib.sha1(payload).hexdigest()) == (size, digest)
                        rows.append((url_key(fields["warc-target-uri"]), fields["warc-date"], _page(fields["warc-record-id"]), size, digest,
                                     fields["warc-type"], _page(fields.get("warc-refers-to")), whole, name.rpartition("/")[2], offset))
                yield pd.DataFrame(rows, columns=CAPTURE_NAMES).astype({"page_id": "Int64", "refers_to": "Int64"})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("path", "content").mapInPandas(parse, CAPTURES))


class LoserTree:
    """Merge sorted lists: each inner node keeps the loser of its match, so the
    next smallest entry costs one comparison per level."""

    def __init__(self, runs: list[list[tuple]]) -> None:
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._replay(leaf)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller head; ended runs come last, ties go to the earlier run."""
        if self.at[a] == len(self.runs[a]) or self.at[b] == len(self.runs[b]):
            return self.at[a] < len(self.runs[a])
        x, y = self.runs[a][self.at[a]], self.runs[b][self.at[b]]
        return x < y or x == y and a < b

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # the first to arrive waits for its opponent
                self.losers[node] = winner
                return
            if self._before(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        for _ in range(sum(map(len, self.runs))):
            winner = self.losers[0]
            yield self.runs[winner][self.at[winner]]
            self.at[winner] += 1
            self._replay(winner)


def _range_bounds(captures: DataFrame, range_rows: int, per_range: int = 30) -> list[tuple[str, str]]:
    """Keys that cut the captures into ranges of about ``range_rows``, from a
    sample of some keys per range. Bounds shape the work, never the result."""
    ranges = captures.count() // range_rows + 1
    if ranges == 1:
        return []
    key = F.struct("url_key", "captured_at")
    keys = sorted(tuple(r[0]) for r in captures.select(key.alias("k")).orderBy(F.xxhash64("archive", "offset")).limit(ranges * per_range).collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)})


def merge_index(captures: DataFrame, range_rows: int = 20_000) -> DataFrame:
    """Capture histories in the global order of URL key and time.

    Each archive is a run that is sorted on its own and cut at common bounds;
    a loser tree merges the runs' pieces of one range. A URL captured very
    often is cut by time, so no range outgrows a task. Ordered by key_range
    and position, the result is the whole index."""
    bounds = _range_bounds(captures, range_rows)

    @F.pandas_udf("int")
    def key_range(keys: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, k) for k in zip(keys, times)], dtype="int32")

    runs = (captures.withColumn("key_range", key_range("url_key", "captured_at")).groupBy("key_range", "archive")
            .agg(F.array_sort(F.collect_list(F.struct(*CAPTURE_NAMES))).alias("run")))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        order = lambda c: (c["url_key"], c["captured_at"], c["page_id"] is not None, c["page_id"] or 0, c["archive"], c["offset"])
        merged = LoserTree([[(order(c), c) for c in run] for run in group["run"]])
        rows = [c for _, c in merged]
        frame = pd.DataFrame({n: pd.array([c[n] for c in rows], dtype="Int64") if n in ("page_id", "refers_to") else [c[n] for c in rows]
                              for n in CAPTURE_NAMES})
        frame.insert(0, "position", range(len(rows)))
        frame.insert(0, "key_range", group["key_range"].iloc[0])
        return frame

    return runs.groupBy("key_range").applyInPandas(merge, MERGED)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html, captured_at) as WARC files in a new
    folder under the checkpoint folder, read them back and merge their index.

    Null pages have an empty payload, rows without an id can't be referred to,
    and repeated rows of the kept page are responses alike. The archives are
    removed once the index is written."""
    spark = pages.sparkSession
    path = f"{checkpoint_folder(spark)}/warc-{uuid.uuid4()}"
    write_archives(pages, path)
    index = cut_lineage(merge_index(cut_lineage(read_archives(spark, path))))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return index


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture index of all pages. They carry no time of capture, so their
    ids, which grow with each capture, stand in for seconds."""
    pages = table(spark, data_dir, "pages").withColumn("captured_at", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    return archive_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                       "url_key", "captured_at", "key_range", "position", "intact")
