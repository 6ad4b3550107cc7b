"""Web pages as WARC archives, and the index that orders their captures by address and time.

``write`` stores each page as a record; a payload that the archives hold already is a short ``revisit`` of that record.
Spark's text writer puts the records into gzip files, so its committers make them safe against lost executors and any
file system that Spark reads can hold them.

``index`` reads archives back. Each archive gives a run of captures, sorted in its task. Runs are then merged: the captures
of all runs are dealt over ranges of (address, time), and each range merges its pieces of the runs with a tree of losers. An
address with very many captures is cut by time, then by place, so that it fills several ranges.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseboard.llm.texts import record_batches, small_batches, stored
from pulseboard.session import output_root
from pulseboard.sources.readers import table_path

VERSION = "WARC/1.1"
#: Smaller payloads are always stored whole.
LEAST_REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")

CAPTURES = (
    "place binary, url string, captured string, page_id long, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, intact boolean, archive string, offset long, length long"
)


def page_urn(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def records(pages: DataFrame, captured: dt.datetime | str) -> DataFrame:
    """One WARC record per page as text, without the blank lines that end it.

    ``captured`` is the time of all captures or the name of a timestamp column.
    """
    time = F.col(captured) if isinstance(captured, str) else F.lit(captured)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        # A line break in an address would start another header.
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z")).alias("time"),
        html.alias("payload"),
        F.sha2(html, 256).alias("digest"),
        F.octet_length(html).alias("bytes"),
    )
    large = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    known = rows.join(first.select("digest", "first"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    header = F.concat(
        F.lit(f"{VERSION}\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page_urn("page_id"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url")), F.lit("")),
        F.lit("\r\nWARC-Date: "), F.col("time"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), page_urn("first"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"),
        F.lit("\r\n\r\n"),
    )
    return known.withColumn("block", block).select(F.concat(header, F.col("block")).alias("value"))


def write(pages: DataFrame, path: str, captured: dt.datetime | str | None = None) -> None:
    """Write one record per page (page_id, url, html) to a new folder of archives.

    Of pages with equal payloads of at least LEAST_REVISIT_BYTES, the one with the smallest page_id is stored whole and the
    others refer to it; rows that repeat that page_id are stored whole too. A missing html is an empty payload, a missing url
    leaves out that header, a missing time is 1970. Without ``captured``, all pages are captured now.
    """
    rows = records(pages, captured or dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parsed(file: io.BufferedIOBase) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, headers, block) of each record of an uncompressed WARC stream; names of headers in lower case."""
    at = 0
    while line := file.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            at += len(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        at += len(line)
        block = file.read(int(headers.get("content-length", 0)))
        at += len(block)
        yield start, at - start, headers, block


def address_key(url: str) -> str:
    """An address with its host reversed, so that the pages of a domain lie side by side: ``org,example)/page?x=1``."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.strip(), flags=re.I).partition("#")[0]
    host, slash, path = re.match(r"([^/?]*)(/?)(.*)", rest, re.S).groups()
    name = host.rpartition("@")[2].lower()
    return ",".join(reversed(re.sub(r"^www\d*\.", "", name).split("."))) + ")" + (slash or "/") + path


def captures(archive: str, content: bytes) -> Iterator[tuple[dict, bytes]]:
    """An entry of CAPTURES and the payload for each record of an archive that has an HTTP response."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    for offset, length, headers, block in parsed(io.BufferedReader(file)):
        kind = headers.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        own, named = hashlib.sha256(payload).hexdigest(), headers.get("warc-payload-digest", "").rpartition("sha256:")[2]
        size = re.search(rb"(?im)^content-length:\s*(\d+)", http) if kind == "revisit" else None
        ids = [PAGE_ID.fullmatch(headers.get(name, "")) for name in ("warc-record-id", "warc-refers-to")]
        url, time = headers.get("warc-target-uri"), headers.get("warc-date", "")
        yield {
            "place": b"\0".join([address_key(url or "").encode(), time.encode(), archive.encode(), b"%020d" % offset]),
            "url": url,
            "captured": time,
            "page_id": int(ids[0][1]) if ids[0] else None,
            "record_type": kind,
            "refers_to": int(ids[1][1]) if ids[1] else None,
            "payload_bytes": int(size[1]) if size else len(payload),
            "payload_digest": named if kind == "revisit" else own,
            "intact": kind == "revisit" or named in ("", own),
            "archive": archive,
            "offset": offset,
            "length": length,
        }, payload


def archives(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of each archive of a folder."""
    return small_batches(spark.read.format("binaryFile").load(path)).select("path", "content")


def runs(spark: SparkSession, path: str) -> DataFrame:
    """CAPTURES of a folder; those of one archive follow one another in order of their place."""
    arrow = to_arrow_schema(StructType.fromDDL(CAPTURES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):  # one archive at a time
                found = (entry for entry, _ in captures(batch.column("path")[i].as_py(), batch.column("content")[i].as_py()))
                yield from record_batches(sorted(found, key=lambda entry: entry["place"]), arrow)

    return archives(spark, path).mapInArrow(run, CAPTURES)


def payloads(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, captured, payload) of every record of a folder that is stored whole."""
    schema = "page_id long, url string, captured string, payload binary"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names = arrow.names[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = captures(batch.column("path")[i].as_py(), batch.column("content")[i].as_py())
                whole = ({n: entry[n] for n in names} | {"payload": data} for entry, data in found if entry["record_type"] == "response")
                yield from record_batches(whole, arrow, 100)

    return archives(spark, path).mapInArrow(run, schema)


def merged(keys: list[bytes], starts: list[int]) -> Iterator[int]:
    """Indexes of ``keys`` in ascending order, where a sorted run begins at each of ``starts``.

    A tree of losers: each inner node remembers the run that lost there, so that a new key meets only the nodes above it.
    """
    ends = [*starts[1:], len(keys)]
    heads, count = list(starts), len(starts)
    last = (1, b"")

    def key(run: int) -> tuple[int, bytes]:
        return (0, keys[heads[run]]) if heads[run] < ends[run] else last

    losers = [-1] * count
    for run in reversed(range(count)):
        node, winner = (run + count) // 2, run
        while node and losers[node] >= 0:
            if key(losers[node]) < key(winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    for _ in keys:
        winner = losers[0]
        yield heads[winner]
        heads[winner] += 1
        own, node = key(winner), (winner + count) // 2
        while node:
            other = key(losers[node])
            if other < own:
                losers[node], winner, own = winner, losers[node], other
            node //= 2
        losers[0] = winner


def ordered(found: DataFrame) -> DataFrame:
    """Rows with a binary ``place`` in its order over all partitions, merged from the runs in which they come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            keys = table.column("place").to_pylist()
            starts = [i for i in range(len(keys)) if not i or keys[i] < keys[i - 1]]
            yield from table.take(pa.array(merged(keys, starts), pa.int64())).to_batches(4000)

    return found.repartitionByRange("place").mapInArrow(run, found.schema)


def index(spark: SparkSession, path: str) -> DataFrame:
    """CAPTURES of all archives of a folder, ordered by address, then time.

    ``intact`` tells whether a payload still has the digest that its record names. Bytes and digest are those of the full
    payload, for a revisit too. Records without an address come first. Offsets count uncompressed bytes.
    """
    return ordered(stored(runs(spark, path)))


def archives_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new archives and return what the archives hold, in order of address and time."""
    folder = f"{output_root(spark)}/warc/{dt.datetime.now():%Y%m%d%H%M%S%f}"
    write(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return index(spark, folder).drop("place")
