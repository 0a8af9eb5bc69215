"""Tests for the WARC data source and page archive round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from clickledger.llm import jobs, warc_format
from clickledger.llm.archiving import archive_pages, list_archived_pages
from clickledger.llm.warc_source import WarcReader, WarcWriter, read_warc
from clickledger.session import set_active_session
from tests.llm.corpus import (
    get_executed_plan,
    make_df,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import collect_sorted_tuples

# Synthetic records that mimic another crawler: an older WARC version, a folded header and mixed-case header names.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://example.org/\r\ncontent-length: 29\r\n"
    b"Content-Type: application/http\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n!!\r\n\r\n",
]


def read_directly(path, schema_ddl, *filters):
    reader = WarcReader(str(path), StructType.fromDDL(schema_ddl), 1 << 20, 1)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_archive_round_trip_deduplicates_payloads(spark, tmp_path):
    nested_warc = THIRD_PARTY_RECORDS[0].decode()
    large_html = "<p>é😀</p>" * 700_000
    pages = [
        (3, "http://example.org/3", "same"),
        (2, None, "same"),
        (2, None, "same"),
        (None, "", "same"),
    ]
    pages += [
        (4, "a\r\nWARC-Type: forged", None),
        (5, "u", ""),
        (6, "u", nested_warc),
        (7, "u", large_html),
        (8, "u", "\r\n\r\n"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, "page_id long, url string, html string"),
        "payload",
        "sha1",
        "original",
    )
    archive_pages(pages_df, str(tmp_path))

    def expected_row(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    assert collect_sorted_tuples(list_archived_pages(spark, str(tmp_path))) == [
        *(
            expected_row(None, "same", 2),
            expected_row(2, "same"),
            expected_row(2, "same"),
            expected_row(3, "same", 2),
        ),
        *(
            expected_row(4, ""),
            expected_row(5, "", 4),
            expected_row(6, nested_warc),
            expected_row(7, large_html),
            expected_row(8, "\r\n\r\n"),
        ),
    ]
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        archive_bytes.count(b"same") == 2
        and b"\nWARC-Type: forged" not in archive_bytes
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive_pages(
        make_df(spark, pages, "page_id long, url string, html string"),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    records = sorted(read_directly(tmp_path, "record_type string, payload binary"))
    assert records == [
        ("response", b"ab"),
        ("response", b"ab"),
        ("response", b"abc"),
        ("revisit", b""),
    ]


def test_archives_empty_table_when_another_session_is_active(spark, tmp_path):
    set_active_session(spark.newSession())
    assert jobs.page_archive(spark, write_tables(tmp_path)).collect() == []


def test_reads_third_party_files_with_predicate_pushdown(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    records_df = read_warc(spark, str(tmp_path))
    filtered_df = records_df.filter(
        "record_type IN ('response', 'resource') AND target_uri LIKE 'http://%'"
    )
    filtered_df = filtered_df.filter("content_length > 4")
    assert (
        collect_sorted_tuples(filtered_df, "http_head", "payload")
        == [(b"HTTP/1.0 200 OK", b"body\r\n\r\n!!")] * 3
    )
    assert "Filter " not in get_executed_plan(filtered_df)
    assert records_df.filter("target_uri != 'http://example.org/'").count() == 0
    assert (
        collect_sorted_tuples(
            records_df.filter("other_headers['x-note'] = 'one two'"), "payload"
        )
        == [(b"info",)] * 3
    )
    assert records_df.count() == 6


@pytest.mark.parametrize(
    ("sent", "payload"),
    [
        (
            b"3\r\n<p>\r\nA;name=value\r\n0\r\n\r\nwords\r\n0\r\nExpires: never\r\n\r\n",
            b"<p>0\r\n\r\nwords",
        ),
        (b"3\n<p>\n0\n\n", b"<p>"),
        (b"0\r\n\r\n", b""),
        (b"", b""),
        (b"3\r\n<p>\r\nff\r\ncut short", b"<p>cut short"),
        (b"3\r\n<p>\r\nf", b"<p>"),
        (b"<p>joined by the crawler</p>", b"<p>joined by the crawler</p>"),
        (b"2\r\nlines of plain text", b"2\r\nlines of plain text"),
    ],
)
def test_decodes_chunked_http_body(spark, tmp_path, sent, payload):
    # Synthetic responses; only the first declares chunked transfer encoding.
    http_heads = [
        b"HTTP/1.1 200 OK\r\ntransfer-Encoding: Chunked",
        b"HTTP/1.1 200 OK\r\nX-Transfer-Encoding: chunked",
    ]
    blocks = [head + b"\r\n\r\n" + sent for head in http_heads]
    records = [
        warc_format.format_record({"Content-Type": "application/http"}, block)
        for block in blocks
    ]
    (tmp_path / "file.warc").write_bytes(b"".join(records))
    assert read_directly(tmp_path, "http_head binary, payload binary") == list(
        zip(http_heads, [payload, sent])
    )


def test_pruned_or_filtered_payloads_are_not_decompressed(spark, tmp_path):
    random_bytes = hashlib.shake_128(b"seed").digest(2_000_000)
    records = [
        warc_format.format_record({"WARC-Type": record_type}, block)
        for record_type, block in (("a", random_bytes), ("b", b"small"))
    ]
    first_member, second_member = (
        warc_format.gzip_member(record, 1) for record in records
    )
    # The end of the first payload is deliberately corrupted, so any attempt to decode it fails.
    (tmp_path / "file.warc.gz").write_bytes(
        first_member[:-100_000] + b"\xff" * 100_000 + second_member
    )
    payload_schema = "record_type string, payload binary"
    assert read_directly(tmp_path, "record_type string") == [("a",), ("b",)]
    assert read_directly(
        tmp_path, payload_schema, datasource.EqualTo(("record_type",), "b")
    ) == [("b", b"small")]
    with pytest.raises(ValueError, match="file.warc.gz"):
        read_directly(tmp_path, payload_schema)


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda record: warc_format.gzip_member(record, 1)]
)
def test_read_raises_on_truncated_file(spark, tmp_path, pack):
    (tmp_path / "cut.warc").write_bytes(pack(THIRD_PARTY_RECORDS[1])[:-12])
    with pytest.raises(ValueError, match="cut.warc"):
        read_directly(tmp_path, "record_type string")


def test_files_are_packed_into_balanced_partitions(spark, tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 50,
        "c.warc.gz": 40,
        "_draft.warc": 999,
        "notes.txt": 999,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        str(tmp_path), StructType.fromDDL("file string"), 100, 1
    ).partitions()
    file_names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    ]
    assert sorted(file_names) == [["a.warc"], ["b.warc", "c.warc.gz"]]


def test_task_retry_does_not_duplicate_output(spark, tmp_path):
    batches = (
        make_df(spark, [("a",), ("b",)], "record_type string").toArrow().to_batches()
    )
    writer = WarcWriter(str(tmp_path), file_bytes=1, level=0)
    writer.write(iter(batches))
    writer.commit([writer.write(iter(batches))])
    assert sorted(read_directly(tmp_path, "record_type string")) == [("a",), ("b",)]
    assert len(list(tmp_path.glob("part-*.warc"))) == 2
