"""Writes web pages as WARC archives and reads archives back as a chunked record table.

Writing: every page is a response record, unless a later page has the same payload of
at least 1,000 bytes; then it is a revisit record that names that page and carries no
payload. Payloads over the chunk size are written as a response segment and continuation
segments, so no row holds more than a chunk. Spark's own text writer stores the
records, so archives can lie in any file system and a lost executor leaves no partial files.

Reading: archives are streamed line by line. Each record becomes rows of record id
and chunk number with the payload's length and SHA-1 so far; the digest is carried from
chunk to chunk and no payload is put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
LEAST_REVISITED = 1000
CHUNK_FIELDS = {
    "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
    "chunk": pa.int32(), "last": pa.bool_(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "data": pa.binary(),
}
CHUNK_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk int, last boolean, "
    "payload_bytes long, payload_digest string, data binary"
)


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", chunk: int = CHUNK) -> DataFrame:
    """One row per WARC record or segment, in a column ``value``, without its final line feed.

    Of pages with equal payloads of at least 1,000 bytes, the one with the largest id is
    the response (all of its rows, should they repeat); a null id counts as the smallest.
    A null payload is empty; a null address is left out.
    """
    page = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"),
    )
    page = page.withColumns({"bytes": F.octet_length("payload"), "digest": F.sha1("payload")})
    long = page.filter(F.col("bytes") >= LEAST_REVISITED)
    kept = long.groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    page = page.join(kept, "digest", "left")
    revisit = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("id"))
    stored = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    last = F.greatest(F.ceil(F.octet_length(stored) / chunk).cast("int") - 1, F.lit(0))
    parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(stored, i * chunk + 1, F.lit(chunk)))
    cut = page.select("id", "url", "bytes", "digest", "kept", revisit.alias("revisit"), last.alias("last"), F.posexplode(parts).alias("segment", "part"))

    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    field = lambda key, value, when=F.lit(True): F.when(when, F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")
    first, segmented = F.col("segment") == 0, F.col("last") > 0
    segment_name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit("#"), F.col("segment"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.when(first, name(F.col("id"))).otherwise(segment_name)),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url"), F.col("url") != ""),
        field("WARC-Refers-To", name(F.col("kept")), F.col("revisit")),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), F.col("revisit")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        field("X-Payload-Length", F.col("bytes"), first),
        field("WARC-Segment-Number", F.col("segment") + 1, segmented),
        field("WARC-Segment-Origin-ID", name(F.col("id")), ~first),
        field("WARC-Segment-Total-Length", F.col("bytes"), segmented & (F.col("segment") == F.col("last"))),
        field("Content-Length", F.octet_length("part")),
        F.lit("\r\n"),
    )
    return cut.select(F.concat(F.encode(header, "UTF-8"), F.col("part"), F.lit(b"\r\n\r")).cast("string").alias("value"))


def write_archives(pages: DataFrame, folder: str, **columns) -> None:
    """Write ``pages`` as gzipped WARC archives into a new folder."""
    warc_records(pages, **columns).write.option("compression", "gzip").option("lineSep", "\n").text(folder)


class _Record:
    """What is known of the record being read; segments of a payload share one."""

    def __init__(self, fields: dict[str, str]):
        self.fields, self.chunk, self.size, self.digest = fields, 0, 0, hashlib.sha1()

    def row(self, data: bytes, last: bool) -> tuple:
        f, revisit = self.fields, self.fields["warc-type"] == "revisit"
        self.size += len(data)
        self.digest.update(data)
        size = int(f.get("x-payload-length", 0)) if revisit else self.size
        digest = f.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else self.digest.hexdigest()
        self.chunk += 1
        return (f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f.get("warc-refers-to"), self.chunk - 1, last, size, digest, data)


def _chunks(lines: Iterator[tuple[str, bytes]], chunk: int) -> Iterator[tuple]:
    """Parse the lines of archives into chunk rows. A line comes with the name of its file."""
    file, fields, record, left, waiting, held = None, None, None, 0, [], 0
    for name, line in lines:
        if name != file:
            file, fields, record, left = name, None, None, 0
        if left:
            part = (line + b"\n")[:left]
            left -= len(part)
            waiting.append(part)
            held += len(part)
            if left and held < chunk:
                continue
            yield record.row(b"".join(waiting), not left and record.ends)
            waiting, held = [], 0
        elif fields is None:
            if line.startswith(b"WARC/"):
                fields = {}
        elif line.strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        else:
            if fields["warc-type"] != "continuation":
                record = _Record(fields)
            record.ends = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
            left, fields = int(fields["content-length"]), None
            if not left:
                yield record.row(b"", record.ends)


def read_archives(spark: SparkSession, folder: str, with_data: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The records of WARC archives as chunk rows, in order within a record.

    ``last`` marks the row that carries the length and digest of the whole payload; of a
    revisit, they are those that its header gives for the payload it refers to.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    lines = lines.select("_metadata.file_path", F.col("value").cast("binary").alias("line"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), CHUNK_FIELDS.values())]
            return pa.RecordBatch.from_arrays(columns, list(CHUNK_FIELDS))

        pairs = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        rows, size = [], 0
        for row in _chunks(pairs, chunk):
            rows.append(row if with_data else (*row[:-1], None))
            size += len(row[-1]) if with_data else 100
            if size > 8 * CHUNK:
                yield flush()
                rows, size = [], 0
        if rows:
            yield flush()

    return lines.mapInArrow(parse, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page: its id, payload length and digest, record type and the page it refers to."""
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(.*)>', 1) as long)")
    return read_archives(spark, folder, with_data=False).filter("last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
