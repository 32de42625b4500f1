"""Content-addressed web archive: payload bytes once, exact record headers apart.

``write_archive`` stores two Parquet tables under a folder: ``payloads`` (each
distinct payload once, under its SHA-256) and ``records`` (one exact WARC header
per page, and the SHA-256 its payload is stored under). ``read_archive`` joins
them back into the original records, recomputes the digest of every stored
payload and fails on a mismatch.

Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with
the largest page_id is the response and the others are revisits of it; smaller
payloads are all responses. Null html is an empty payload. Rows repeated in full
all keep their own record; if the largest page_id itself is repeated, all its
rows are responses. A null page_id is a revisit whenever another page has the
payload. Control characters in a url are percent-encoded in the header.
An empty table writes an archive without records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _records(pages: DataFrame, captured_at: str) -> DataFrame:
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captures = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", F.sha2("payload", 256).alias("address"), F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("size"))
    newest = captures.where(F.col("size") >= REVISIT_BYTES).groupBy("address").agg(F.max("page_id").alias("newest"))
    captures = captures.join(newest, "address", "left")
    revisit = F.col("newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("newest"))
    url = F.coalesce("url", F.lit(""))
    for code in (13, 10, 0):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda page: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Target-URI", url),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("newest"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"))
    return captures.select("address", header.alias("header"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as an archive into the new folder ``folder``."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    (pages.select(payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
     .groupBy("address").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    _records(pages, captured_at).write.option("compression", "zstd").parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, header, payload, payload_bytes,
    payload_digest and ``record``, the original bytes. Columns not selected cost nothing."""
    sound = F.col("address") == F.sha2("payload", 256)
    stored = (spark.read.parquet(f"{folder}/payloads")
              .withColumn("payload_digest", F.when(sound, F.sha1("payload")).otherwise(
                  F.raise_error(F.concat(F.lit("damaged payload "), "address"))))
              .withColumn("payload_bytes", F.octet_length("payload").cast("bigint")))
    field = lambda name, value="(.*?)": F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    page = lambda name: field(name, rf"<{ID_PREFIX}(-?\d*)>").try_cast("bigint")
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{folder}/records")
            .select("address", "header", field("WARC-Type").alias("record_type"), field("WARC-Target-URI").alias("url"),
                    page("WARC-Record-ID").alias("page_id"), page("WARC-Refers-To").alias("refers_to"))
            .join(stored, "address")
            .select("page_id", "url", "record_type", "refers_to", "header", "payload", "payload_bytes", "payload_digest",
                    F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record")))
