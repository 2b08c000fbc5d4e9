"""Web pages as WARC archives, and a globally ordered index of their captures.

Pages are written as gzipped WARC files through Spark, so any file system that Spark writes to
will do.  Pages with equal payloads are stored once; the others refer to that record.

Reading an archive gives its captures sorted by URL key and time: a run.  The runs' entries
are dealt out by ranges of these keys, and each range merges its parts of all runs with a loser
tree.  The ranges follow each other, so a URL's captures stand together in order of time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans.workspace import job_dir

#: Payloads of fewer bytes are stored every time.
SHARED_BYTES = 1000
RECORDS_PER_FILE = 4000
#: Index entries that a range is meant for.
RANGE_ROWS = 200_000
#: Entries of a run that a merge unpacks at a time.
HEAD_ROWS = 64
NEWLINE = "\r\n"
#: What the WARC standard calls a revisit whose payload has the digest of an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = NEWLINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])


def with_shared_payloads(pages: DataFrame) -> DataFrame:
    """Add each page's payload digest and size, and the page whose record it refers to: the
    largest id among those of equal payload.  That page, small payloads, and unique ones refer
    to none."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "captured", F.coalesce("html", F.lit("")).alias("html"),
                        F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("bytes"))
    shared = (rows.filter(F.col("bytes") >= SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def _record_id(page_id):
    """A record id that holds the page's; null has one of its own."""
    digits = F.lower(F.lpad(F.hex(page_id), 16, "0"))
    return F.coalesce(F.concat(F.lit("<urn:uuid:70616765-0000-5000-"), F.substring(digits, 1, 4), F.lit("-"),
                               F.substring(digits, 5, 12), F.lit(">")), F.lit("<urn:uuid:00000000-0000-5000-0000-000000000000>"))


def _page_id(record_id: str) -> int | None:
    digits = record_id.strip("<>").removeprefix("urn:uuid:").replace("-", "")
    value = int(digits[16:], 16)
    return (value - (1 << 64) if value >> 63 else value) if digits.startswith("70616765") else None


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``page_id``, ``url``, ``html`` and ``captured`` (a
    timestamp) to WARC files in a new folder.  Null html is an empty payload; a record
    without URL has none; line breaks in URLs are escaped."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(NEWLINE)), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1" + NEWLINE), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Target-URI", url),
        line("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        line("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(NEWLINE), block)
    (with_shared_payloads(pages).select(record.alias("value")).write.option("lineSep", NEWLINE * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an unpacked archive."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := archive.readline().decode().rstrip(NEWLINE)):
            name, _, value = line.partition(": ")
            head[name] = value
        yield head, archive.read(int(head["Content-Length"]))
        archive.read(4)


def url_key(url: str) -> str:
    """The URL with its host's parts turned round, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


ENTRY = pa.schema([("run", pa.string()), ("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64())])
ENTRY_COLUMNS = ("run string, url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def entry_order(entry: tuple) -> tuple:
    """URL key, then time, then page; null first."""
    return entry[1], entry[2] or "", entry[3] is not None, entry[3] or 0


def _rows(entries: Iterable[tuple]) -> pa.RecordBatch:
    entries = list(entries)
    columns = zip(*entries) if entries else [()] * len(ENTRY)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ENTRY.types)], schema=ENTRY)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            entries = []
            for head, block in records(io.BufferedReader(gzip.open(io.BytesIO(content.as_py())))):
                digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["X-Payload-Length"])
                if head["WARC-Type"] == "response":
                    payload = block[block.index(b"\r\n\r\n") + 4:]
                    if (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                refers = head.get("WARC-Refers-To")
                entries.append((path, url_key(head.get("WARC-Target-URI", "")), head.get("WARC-Date"),
                                _page_id(head["WARC-Record-ID"]), size, digest, head["WARC-Type"],
                                refers and _page_id(refers)))
            yield _rows(sorted(entries, key=entry_order))


def merge_runs(runs: list[Iterable[tuple]], key: Callable[[tuple], tuple]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node remembers who lost there, so the
    next entry of the winning run plays only the losers on its way up."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    keys = [h and key(h) for h in heads]
    losers = [0] * len(runs)

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or (keys[a], a) < (keys[b], b))

    def play(node: int) -> int:
        if node >= len(runs):
            return node - len(runs)
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1) if runs else 0
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = heads[winner] and key(heads[winner])
        node = (winner + len(runs)) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a range, which come one after another, each in order.  Only the entries at the
    heads of the runs are Python objects; the rest stays in Arrow columns."""
    entries = pa.Table.from_batches(list(batches), ENTRY).combine_chunks()
    name = entries.column(0).dictionary_encode().combine_chunks().indices.to_numpy() if len(entries) else np.zeros(0, int)
    cuts = np.flatnonzero(np.diff(name, prepend=-1, append=-1)).tolist() if len(name) else [0]

    def run(start: int, end: int) -> Iterator[tuple]:
        for i in range(start, end, HEAD_ROWS):
            yield from zip(*(c.to_pylist() for c in entries.slice(i, min(HEAD_ROWS, end - i)).columns))

    merged = merge_runs([run(i, j) for i, j in zip(cuts[:-1], cuts[1:])], entry_order)
    part = []
    for entry in merged:
        part.append(entry)
        if len(part) == 10_000:
            yield _rows(part)
            part = []
    yield _rows(part)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives of a folder and return their captures, checked against their digests,
    in order of URL key, time and page over all partitions."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = files.mapInArrow(_read, ENTRY_COLUMNS).checkpoint()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_ROWS))
    return runs.repartitionByRange(ranges, "url_key", "captured", "page_id").sortWithinPartitions(
        "run", "url_key", "captured", "page_id").mapInArrow(_merge, ENTRY_COLUMNS)


def archive_report(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back, and return for each
    page its payload's size and digest and whether it is stored or refers to another's.  Pages
    count as captured a second apart, in order of their ids."""
    spark = pages.sparkSession
    folder = job_dir(spark, "web-archive")
    captured = F.timestamp_seconds(F.lit(1_700_000_000) + F.coalesce(F.pmod("page_id", F.lit(1 << 30)), F.lit(0)))
    write_archives(pages.select("page_id", "url", "html", captured.alias("captured")), folder)
    return capture_index(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
