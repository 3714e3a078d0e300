"""An archive of web pages as WARC records that stores equal payloads once.

The archive is two tables. ``payloads`` has the bytes of each distinct payload
under their SHA-256. ``headers`` has what stands before the payload in each
record, byte for byte, with the address of its payload. A join gives the records
back. Reading checks every payload against its address.

Of the records with an equal payload of MIN_REVISIT bytes or more, the one with the
largest page_id is a response and the others are revisits of it, which WARC files
hold without a payload. Smaller payloads are always written out.

A null page is an empty payload. Rows that repeat a page_id with the same payload
are the same kind of record. A row without a page_id revisits one that has an id,
and else is a response. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT = 1000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line; no line for a null. Line ends in a value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _header(date: str) -> Column:
    revisit = F.col("refers_to").isNotNull()
    length = F.lit(len(HTTP)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    lines = [
        F.lit("WARC/1.0\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _name(F.col("page_id"))),
        _field("WARC-Refers-To", F.when(revisit, _name(F.col("refers_to")))),
        _field("WARC-Profile", F.when(revisit, PROFILE)),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", length.cast("string")),
        F.lit("\r\n" + HTTP),
    ]
    return F.encode(F.concat(*lines), "utf-8")


def store(pages: DataFrame, path: str, date: str) -> None:
    """Writes pages (page_id, url, html) to a new archive at path. date: of the records, as in 2024-05-01T00:00:00Z.

    The pages themselves are shuffled once, after copies within a task are gone.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.unhex(F.sha2("payload", 256)))
    rows.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{path}/payloads")

    facts = rows.select("page_id", "url", "address", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    latest = facts.where(F.col("payload_bytes") >= MIN_REVISIT).groupBy("address").agg(F.max("page_id").alias("latest"))
    other = ~F.col("page_id").eqNullSafe(F.col("latest"))
    typed = facts.join(latest, "address", "left").withColumn("refers_to", F.when(other, F.col("latest")))
    typed.select("address", _header(date).alias("header")).write.parquet(f"{path}/headers")


def _value(name: str, pattern: str) -> Column:
    found = F.regexp_extract(F.decode("header", "utf-8"), rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: page_id, url, record_type, refers_to, header, payload, payload_bytes and payload_digest.

    payload is the whole page, also for revisits. The last two columns are of the
    bytes as read. Fails if a payload doesn't match its address.
    """
    payload = F.when(F.unhex(F.sha2("payload", 256)) == F.col("address"), F.col("payload"))
    sound = F.coalesce(payload, F.raise_error(F.concat(F.lit("damaged payload "), F.hex("address"))))
    # Each payload is checked and measured once, however many records share it.
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload", sound)
    payloads = payloads.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    return spark.read.parquet(f"{path}/headers").join(payloads, "address").select(
        _value("WARC-Record-ID", "<urn:page:([0-9-]+)>").cast("long").alias("page_id"),
        _value("WARC-Target-URI", "([^\r\n]*)").alias("url"),
        _value("WARC-Type", "(\\w+)").alias("record_type"),
        _value("WARC-Refers-To", "<urn:page:([0-9-]+)>").cast("long").alias("refers_to"),
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
    )


def write_files(archive: DataFrame, path: str) -> None:
    """Writes records as WARC files, the payload of a revisit left out."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat("header", body).cast("string")
    archive.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def split_records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The header, up to the end of the HTTP header, and the payload of each record of a WARC file."""
    at = 0
    while at < len(data):
        block = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.lower().split(b": ", 1) for line in data[at : block - 4].split(b"\r\n")[1:])
        end = block + int(fields[b"content-length"])
        body = data.find(b"\r\n\r\n", block, end) + 4 if fields[b"content-type"].startswith(b"application/http") else block
        yield data[at:body], data[body:end]
        at = end + 4


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, as header and payload. Each file is read whole, in one task."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                header, payload = zip(*split_records(content.as_py()), strict=True) if len(content.as_py()) else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(header, pa.binary()), pa.array(payload, pa.binary())], ["header", "payload"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, "header binary, payload binary")
