"""Content-addressed web archive: every payload is stored once, every record header exactly.

``write_archive`` takes WARC records as header and payload and writes two tables. ``payloads`` holds each distinct
payload under its SHA-256 digest; ``headers`` holds one row per record with the header bytes and the digest.
``read_archive`` hashes the stored payloads again and joins both tables, which gives back the records byte by byte.

Edge cases: a NULL payload is an empty one; a NULL url leaves out the target line; records without an id
count as older than all others; when the newest record of a payload is repeated, each repetition is a response. An
empty table gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import read_table, written
from ledgerwatch.session import job_dir

_LINE = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC payload digests are written."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))


def web_records(pages: DataFrame, record_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """WARC records of web pages: ``record_id``, ``header``, ``payload``, its ``digest`` and ``stores_payload``.

    Of records with equal payloads the one with the largest id is the response and the others revisit it.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(record_id).cast("string").alias("record_id"), F.col(record_id).alias("_order"), F.col(url).cast("string").alias("_url"), body.alias("payload")) \
        .withColumns({"_sha1": base32_sha1(F.col("payload")), "_length": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    newest = rows.groupBy("_sha1").agg(F.max("_order").alias("_newest"))
    # A left join, so that Spark can leave it out where only payloads are read.
    rows = rows.join(newest, "_sha1", "left")
    revisit = ~F.col("_order").eqNullSafe(F.col("_newest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), F.col("_length").cast("string"), F.lit(_LINE * 2))
    block_length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("_length"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{_LINE}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), _field("WARC-Record-ID", urn(F.col("record_id"))),
        _field("WARC-Target-URI", F.col("_url")), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_sha1"))),
        _field("WARC-Refers-To", F.when(revisit, urn(F.col("_newest").cast("string")))), _field("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{_LINE}"), _field("Content-Length", block_length.cast("string")), F.lit(_LINE), http)
    return rows.select("record_id", header.cast("binary").alias("header"), "payload", "digest", (~revisit).alias("stores_payload"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``records`` (columns as in ``web_records``) as the two tables below ``path``.

    Each task drops its own repetitions before the shuffle, so a payload that millions of pages share
    costs no more than any other. ``stores_payload`` says which records carry their payload in a WARC file.
    """
    records.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    records.select("record_id", "header", "digest", "stores_payload").write.parquet(f"{path}/headers")


def _verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads; a payload that no longer has its digest stops the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    return stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                             .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records again: ``record_id``, ``header``, full ``payload`` and the exact ``record`` bytes of a WARC file.

    A revisit record ends after its header; its ``payload`` comes from the response it refers to.
    """
    joined = spark.read.parquet(f"{path}/headers").join(_verified_payloads(spark, path), "digest")
    end = F.lit(b"\r\n\r\n")
    record = F.when(F.col("stores_payload"), F.concat("header", "payload", end)).otherwise(F.concat(F.col("header"), end))
    return joined.select("record_id", "header", "payload", record.alias("record"))


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Per record its type, target and the length and digest of its full payload, without moving payload bytes.

    Type and reference are parsed from the stored header; length and digest are taken from the stored payload.
    """
    facts = _verified_payloads(spark, path).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    text = F.col("header").cast("string")
    value = lambda name: F.nullif(F.regexp_extract(text, rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    page = lambda name: F.nullif(F.regexp_extract(text, rf"\r\n{name}: <urn:page:([^>]*)>", 1), F.lit(""))
    return spark.read.parquet(f"{path}/headers").join(facts, "digest").select(
        page("WARC-Record-ID").alias("record_id"), "payload_bytes", "payload_digest", value("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), value("WARC-Target-URI").alias("target"))


def run_warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and report what the archive holds for it."""
    path = job_dir(spark, "warc-archive", fresh=True)
    pages = read_table(spark, data_dir, "pages")
    write_archive(web_records(pages), path)
    index = archive_index(spark, path)
    kind = dict(pages.dtypes)["page_id"]
    return index.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
