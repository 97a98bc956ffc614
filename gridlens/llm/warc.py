"""Web archives that store each payload once.

An archive is a folder with two tables. ``payloads`` holds every distinct
payload under its SHA-256 digest. ``headers`` holds one row per record with the
exact bytes that come before the payload: WARC fields, an empty line, and the
HTTP header. Records are rebuilt by joining the two. A payload seen before is a
``revisit`` record that refers to the ``response`` with the smallest page_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import pages
from gridlens.session import job_folder
from gridlens.sources.tables import read_table

END = "\r\n"
RECORD_URI = "urn:x-page:"
HTTP_HEADER = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32. Five hexadecimal digits make four base32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_header(captured_at: str) -> Column:
    """What a record holds before its payload, from page_id, url, digest and first_id."""
    revisit = F.col("first_id") != F.col("page_id")
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")),
                    F.lit("\n"), F.lit("%0A"))
    length = F.when(revisit, 0).otherwise(F.col("payload_bytes")) + len(HTTP_HEADER)
    return F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: <{RECORD_URI}"), F.col("page_id").cast("string"),
        F.lit(f">{END}WARC-Date: {captured_at}{END}WARC-Target-URI: "), uri,
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), F.col("payload_sha1"),
        F.when(revisit, F.concat(
            F.lit(f"{END}WARC-Refers-To: <{RECORD_URI}"), F.col("first_id").cast("string"),
            F.lit(f">{END}WARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "),
        length.cast("string"), F.lit(f"{END}{END}{HTTP_HEADER}"))


def write_archive(captured: DataFrame, path: str, min_bytes: int = 0,
                  captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Archive ``captured`` (page_id, url, html) under ``path``, which must not exist.

    Null html is an empty payload. Payloads under ``min_bytes`` are responses
    each, though still stored once. Equal digests of unequal payloads stop the job.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = captured.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), sha1_base32(F.col("payload"))
        .alias("payload_sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    clash = (F.min("payload_sha1") != F.max("payload_sha1")) \
        | (F.min("payload_bytes") != F.max("payload_bytes"))
    (records.groupBy("digest")
     .agg(F.first("payload").alias("payload"), clash.alias("clash"))
     .select("digest", F.when(F.col("clash"), F.raise_error(F.lit("one digest, two payloads")))
             .otherwise(F.col("payload")).alias("payload"))
     .write.parquet(f"{path}/payloads.parquet"))
    narrow = records.drop("payload")
    firsts = narrow.groupBy("digest").agg(F.min("page_id").alias("smallest"))
    own = F.col("payload_bytes") < min_bytes
    (narrow.join(firsts, "digest")
     .withColumn("first_id", F.when(own, F.col("page_id")).otherwise(F.col("smallest")))
     .select("page_id", "digest", record_header(captured_at).alias("header"))
     .write.parquet(f"{path}/headers.parquet"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, header and full payload, revisits included."""
    return read_table(spark, path, "headers").join(read_table(spark, path, "payloads"), "digest")


def export_warc_files(records: DataFrame, path: str) -> None:
    """Write records from :func:`read_records` as plain WARC files, one per task.

    The text writer puts out the bytes as they are, and its line separator is the
    two line ends that close a record. Revisits have no payload of their own.
    """
    block = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    (records.select(F.concat(F.col("header").cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", END + END).text(path))


def header_field(name: str) -> Column:
    """A WARC field of the ``header`` column, '' where it is missing."""
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record's payload and kind."""
    path = job_folder(spark, "warc")
    write_archive(pages(spark, base_dir), path)
    refers_to = F.regexp_extract(header_field("WARC-Refers-To"), r"(-?\d+)>$", 1)
    return read_records(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"))
