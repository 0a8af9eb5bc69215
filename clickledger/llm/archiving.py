"""Archive web pages as WARC records with deduplicated payloads, and list archive contents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.tables import LOOKUP_BYTES
from clickledger.llm.warc_source import read_warc, write_warc
from clickledger.operators.skew import join_lookup
from clickledger.sources.workspace import broadcast_if_small, checkpoint_to_parquet

PAGE_ID_HEADER = "Page-ID"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The Base32 alphabets used by Spark's conv and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1_hex: Column) -> Column:
    """Convert a SHA-1 hex digest to the uppercase Base32 encoding used in WARC headers."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (page_id, url, html) row to the folder ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a
    response and the others as revisits of it. Only digests are shuffled, unless the lookup of duplicate digests
    is too large to broadcast.

    A null html gives an empty payload, and a null url omits the target URI header. Duplicate rows are all
    written, with the same record type. Revisits never refer to a page with a null id, payloads are never split
    across records, other columns are ignored, and empty input writes no file. ``captured_at`` defaults to the
    current time.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    originals = (
        hashed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter((F.col("copies") > 1) & F.col("original").isNotNull())
        .drop("copies")
    )
    is_revisit = F.col("original").isNotNull() & ~F.equal_null("original", "page_id")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_record_id(id_column: str) -> Column:
        digest = F.md5(F.concat_ws(" ", F.lit(warc_date), id_column, "sha1"))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    records = join_lookup(
        hashed, broadcast_if_small(originals, LOOKUP_BYTES), ["sha1"], "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")).alias(
            "other_headers"
        ),
        F.lit(_HTTP_HEAD).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to for each response and revisit.

    A response's size and digest are recomputed from its payload. For a revisit only the headers are read: its
    size, digest and ``refers_to`` come from the referenced response, and are null if that response is missing.
    """
    page_id = (
        F.col("other_headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
    )
    responses = checkpoint_to_parquet(
        read_warc(spark, path, ["record_type", "record_id", "other_headers", "payload"])
        .filter(F.col("record_type") == "response")
        .withColumn("sha1", F.sha1("payload"))
        .select(
            "record_id",
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            base32(F.col("sha1")).alias("payload_digest"),
            "record_type",
        )
    )
    revisits = (
        read_warc(spark, path, ["record_type", "refers_to", "other_headers"])
        .filter(F.col("record_type") == "revisit")
        .select(F.col("refers_to").alias("record_id"), page_id, "record_type")
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = join_lookup(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )
