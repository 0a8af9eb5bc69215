"""Tests for reading and restoring source files. All test data is synthetic, including the malformed records."""

from __future__ import annotations

import gzip
import logging
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from clickledger.plans import inspection, loading
from clickledger.sources.delimited import normalize_columns, read_delimited
from clickledger.sources.delivery import DeliveredFiles, find_files, read_clickstream
from clickledger.sources.filesystem import list_matches
from clickledger.sources.schemas import AD_EVENTS, CLOSED_LEADS, SHOP_SELLERS
from clickledger.sources.tables import create_inline_table, read_raw
from clickledger.sources.text_files import TextFiles, restore_files
from tests.tables import (
    make_archive_rows,
    make_raw_table,
    collect_sorted_tuples,
    write_files,
)

LONG_FILE = [f"línea {line_no} 🙂" if line_no % 7 else "" for line_no in range(1, 400)]


def expected_numbered_lines(files):
    return sorted(tuple(row.values()) for row in make_archive_rows(files))


def read_numbered_lines(spark, directory, **options):
    files = list_matches(spark, f"{directory}/*/*")
    return collect_sorted_tuples(TextFiles(spark, files, **options).lines(files))


@pytest.mark.parametrize("split_bytes", [300, 1 << 20])
def test_line_numbers_are_correct_for_any_split_size(spark, tmp_path, split_bytes):
    files = {
        "a/long.csv": ["x" * 1_000, *LONG_FILE],
        "a/long.csv.gz": LONG_FILE,
        "b/50% of [x]+y.csv": ["", "z"],
    }
    assert read_numbered_lines(
        spark, write_files(tmp_path, files), split_bytes=split_bytes
    ) == expected_numbered_lines(files)


def test_restored_files_match_originals_byte_for_byte(spark):
    files = {
        "a/one.tsv.gz": LONG_FILE,
        "a/two.csv": [' "x" ', "", "back\\slash"],
        "b/three.txt": ["note"],
    }
    restored_dir = Path(
        restore_files(
            make_raw_table(
                spark, "landing_lines", make_archive_rows(files)[::-1]
            ).repartition(5)
        )
    )
    for name, lines in files.items():
        content = (restored_dir / name).read_bytes()
        assert (
            gzip.decompress(content) if name.endswith(".gz") else content
        ).decode() == "\n".join(lines) + "\n"


def test_large_file_is_restored_in_parts_and_read_as_single_file(spark):
    files = {"a/long.tsv.gz": LONG_FILE, "a/long.csv": LONG_FILE, "a/short.csv": ["x"]}
    restored_dir = restore_files(
        make_raw_table(spark, "landing_lines", make_archive_rows(files)),
        lines_per_part=30,
    )
    assert len(list(Path(restored_dir, "a/long.tsv.gz").rglob("part-*.gz"))) == 14
    assert read_numbered_lines(spark, restored_dir) == expected_numbered_lines(files)


def test_restore_escapes_unsafe_names_to_prevent_path_traversal(spark):
    names = [
        "../../escape.csv",
        "a/../b.csv",
        "a/_hidden.csv",
        "a/.csv",
        "a/ação: 100% *.csv",
    ]
    restored_dir = Path(
        restore_files(
            make_raw_table(
                spark,
                "landing_lines",
                make_archive_rows({name: [name] for name in names}),
            )
        )
    )
    restored = [
        (unquote(path.replace("+", "")), line)
        for path, _, line in read_numbered_lines(spark, restored_dir)
    ]
    assert sorted(restored) == sorted(zip(names, names))


def test_read_maps_columns_by_file_header_and_infers_types(spark, tmp_path):
    files = {
        "s/1.csv": [
            "\ufeffID, Unit Price ,Note.Text\r",
            '1,2,"a, ""b"""\r',
            "",
            "2,NA",
        ],
        "s/2.tsv.gz": ["unit_price\tid", "1e-2\t003"],
    }
    df = read_delimited(spark, f"{write_files(tmp_path, files)}/s")
    assert df.dtypes == [
        ("id", "bigint"),
        ("unit_price", "double"),
        ("note.text", "string"),
    ]
    assert collect_sorted_tuples(df) == [
        (1, 2.0, 'a, "b"'),
        (2, None, None),
        (3, 0.01, None),
    ]


def test_strict_read_reports_bad_record_location(spark, tmp_path):
    path = f"{write_files(tmp_path, {'s/1.txt': ['id;name', '1;a', 'two;b']})}/s/1.txt"
    assert collect_sorted_tuples(
        read_delimited(spark, path, ";", StructType.fromDDL("name string"))
    ) == [("a",), ("b",)]
    with pytest.raises(
        SparkRuntimeException,
        match='"line_no":3,"reason":"bad_value","column_name":"id"',
    ):
        read_delimited(spark, path, ";", StructType.fromDDL("id int")).collect()
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, f"{tmp_path}/nothing")


def test_normalize_columns(spark):
    assert normalize_columns(
        create_inline_table(spark, [], "` Click Nb ` int, UID int")
    ).columns == ["click_nb", "uid"]


def test_reads_only_preferred_format(spark, tmp_path):
    names = ["x.csv", "x.csv.gz", "x.tsv", "x.tsv.gz"]
    for uid, name in enumerate(names):
        input_dir = write_files(tmp_path, {f"ad_events/{name}": ["uid", str(uid)]})
        assert [file.name for file in find_files(spark, input_dir, AD_EVENTS)] == [name]
    assert collect_sorted_tuples(read_clickstream(spark, input_dir), "uid", "cost") == [
        (3, None)
    ]


def test_load_overwrites_table_rejects_bad_records_and_logs_warnings(
    spark, tmp_path, caplog
):
    header = "Won Date,mql_id,declared_monthly_revenue,extra"
    valid_lines = ['2018-01-02 03:04:05," m1 ",1e3,x', "null,m2"]
    lines = [
        header,
        *valid_lines,
        "2018-02-30 00:00:00,m3,junk",
        ",m4,1,x,",
        " ",
        header,
    ]
    input_dir = write_files(tmp_path / "in", {"closed_leads/deals.csv": lines})
    output_dir = str(tmp_path / "out")
    sources = [CLOSED_LEADS, SHOP_SELLERS]
    with caplog.at_level(logging.WARNING):
        reports = [
            collect_sorted_tuples(
                loading.ingest_sources(spark, input_dir, output_dir, sources)
            )
            for _ in range(2)
        ]

    assert (
        "shop_sellers: no file" in caplog.text
        and "closed_leads: stored 2 rows, rejected 4" in caplog.text
    )
    assert (
        reports
        == [
            [
                ("closed_leads", "loaded", 1, 2, 4, 14),
                ("shop_sellers", "skipped", 0, 0, 0, 0),
            ]
        ]
        * 2
    )
    loaded_df = read_raw(spark, f"{output_dir}/raw", "closed_leads")
    assert collect_sorted_tuples(
        loaded_df, "mql_id", "won_date", "declared_monthly_revenue"
    ) == [
        (" m1 ", datetime(2018, 1, 2, 3, 4, 5), Decimal(1000)),
        ("m2", None, None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/rejected/closed_leads").drop("file_path")
    ) == [
        (4, "bad_value", "won_date", lines[3]),
        (5, "surplus_fields", None, lines[4]),
        (6, "bad_value", "won_date", " "),
        (7, "bad_value", "won_date", header),
    ]


def test_load_rescans_only_split_files_with_bad_records(spark, tmp_path, monkeypatch):
    lines = ["uid", *(["1", ""] * 100), "junk", *(["2"] * 100), "more junk"]
    files = {
        "in/zipped.csv.gz": lines,
        "in/long.csv": lines,
        "in/clean.csv": ["uid", *["3"] * 200],
    }
    entries = list_matches(spark, f"{write_files(tmp_path, files)}/in/*")
    scanned, original_scan = [], TextFiles._scan
    monkeypatch.setattr(
        TextFiles,
        "_scan",
        lambda self, scan_files: scanned.extend(scan_files)
        or original_scan(self, scan_files),
    )

    source_files = DeliveredFiles(spark, {AD_EVENTS: entries}, split_bytes=200)
    assert loading.load_source(
        source_files, AD_EVENTS, f"{tmp_path}/out", load_day=4
    ) == (AD_EVENTS, 3, 600, 4)
    assert Counter(entry.name for entry in scanned) == {
        "zipped.csv.gz": 1,
        "clean.csv": 1,
        "long.csv": 2,
    }
    assert collect_sorted_tuples(
        read_raw(spark, f"{tmp_path}/out/raw", "ad_events")
        .select("load_day")
        .distinct()
    ) == [(4,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/rejected/ad_events"), "file_path", "line_no"
    ) == [
        (name, line_no)
        for name in ("in/long.csv", "in/zipped.csv.gz")
        for line_no in (202, 303)
    ]


def test_multiline_quoted_fields_are_rejected(spark, tmp_path):
    def load_record(*record_lines):
        input_dir = write_files(
            tmp_path / "in",
            {"shop_sellers/a.csv": ["seller_id,seller_city", *record_lines, "s2,b"]},
        )
        return collect_sorted_tuples(
            loading.ingest_sources(spark, input_dir, f"{tmp_path}/out", [SHOP_SELLERS])
        )

    assert load_record('s1,"two', 'lines"')[0][3:5] == (1, 2)
    with pytest.raises(SparkRuntimeException, match="open_quote"):
        read_delimited(spark, f"{tmp_path}/in/shop_sellers").collect()
    with pytest.raises(ValueError, match="a.csv, line 2"):
        load_record('s1,"three', "whole", 'lines"')
    assert collect_sorted_tuples(
        read_raw(spark, f"{tmp_path}/out/raw", "shop_sellers"), "seller_id"
    ) == [("s2",)]


def test_quarantined_records_match_records_rejected_on_load(
    spark, awkward_dir, tmp_path
):
    quarantined_df = inspection.quarantine_bad_lines(spark, awkward_dir, str(tmp_path))
    loading.load_raw_sources(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected", recursiveFileLookup=True)
    assert (
        collect_sorted_tuples(rejected_df)
        == collect_sorted_tuples(quarantined_df, *rejected_df.columns)
        != []
    )
    assert (tmp_path / "quarantine/bad_lines/table_name=ad_events").is_dir()
