"""Recurring loads from a flat folder, and the inspection of a real one. Every file here is made up for the test."""

from __future__ import annotations

import json
import logging
from pathlib import Path

import pytest

from clickledger import cli
from clickledger.plans import ingestion, inspection, sql
from clickledger.sources import filesystem
from clickledger.sources.intake import ChangedInputError
from clickledger.sources.tables import read_raw
from tests.tables import (
    assert_matches_definition,
    query,
    collect_sorted_tuples,
    write_files,
)

EVENTS_HEADER = "uid,timestamp,campaign,click,conversion,click_pos,click_nb,cost"
FIRST_DELIVERY = {
    "ads-1.csv": [EVENTS_HEADER, "1,5,9,1,1,1,1,2", "junk,5"],
    "deals.csv": [
        "mql_id,won_date,declared_monthly_revenue",
        "m1,2018-01-05 00:00:00,70",
    ],
    "paid.csv": ["order_id,payment_value", "o1,30"],
    "unlisted.csv": [EVENTS_HEADER, "7,7,7,1,1,1,1,7"],
}
SECOND_DELIVERY = {
    "ads-2.csv.gz": [EVENTS_HEADER, "1,5,9,1,1,1,1,1"],
    "leads.csv": ["mql_id,first_contact_date", "m1,2018-01-01"],
    "orders.csv": ["order_id", "o1"],
}
MANIFEST = {
    **dict.fromkeys(["ads-1.csv", "ads-2.csv.gz", "ads-3.csv"], "ad_events"),
    **{"deals.csv": "closed_leads", "leads.csv": "qualified_leads"},
    **{"paid.csv": "order_payments", "orders.csv": "shop_orders"},
}


def test_each_export_counts_once_through_stops_and_reruns(
    spark, tmp_path, monkeypatch, caplog
):
    folder = write_files(tmp_path / "in", FIRST_DELIVERY)
    target = str(tmp_path / "out")

    def run():
        return {
            name: figures
            for name, *figures in collect_sorted_tuples(
                ingestion.ingest(spark, folder, MANIFEST, target)
            )
        }

    with caplog.at_level(logging.WARNING):
        first = run()
    assert "orders.csv is listed but hasn't arrived" in caplog.text
    assert (first["ad_events"], first["upsert_touchpoints"]) == (
        [1, 2, None],
        [1, None, 2],
    )
    assert (
        first["upsert_order_facts"] == first["stream_lead_closures"] == [0, None, None]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{target}/rejected/ad_events"), "line_no", "line"
    ) == [(3, "junk,5")]

    def stop_at_the_orders(spark, source, destination, move=filesystem.move):
        if "shop_orders.parquet" in destination:
            raise InterruptedError(destination)
        move(spark, source, destination)

    write_files(tmp_path / "in", SECOND_DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", stop_at_the_orders)
        run()
    second = run()
    assert [second[job.__name__] for job in ingestion.LIVE_JOBS] == [
        [count, None, amount]
        for count, amount in [(1, 1), (1, 3), (5, 15), (1, 30), (1, 70)]
    ]
    assert collect_sorted_tuples(
        read_raw(spark, f"{target}/raw", "ad_events"), "load_day", "cost"
    ) == [(0, 2), (1, 1)]
    assert run() == second and second["ad_events"] == [2, 1, None]

    write_files(tmp_path / "in", {"paid.csv": ["order_id,payment_value", "o1,31"]})
    with pytest.raises(ChangedInputError, match="paid.csv"):
        run()
    (tmp_path / "manifest.json").write_text(json.dumps(MANIFEST))
    assert (
        cli.main(["ingest", folder, f"{tmp_path}/manifest.json", target], spark)
        == cli.COULD_NOT_RUN
    )


def test_replayed_runs_end_with_what_the_definitions_give(spark, awkward_dir, tmp_path):
    report = ingestion.ingest_manifest_deliveries(spark, awkward_dir, str(tmp_path))
    assert report.count() == 3 * 14
    assert collect_sorted_tuples(
        report.filter("table_name = 'ad_events'"), "run_no", "files_missing"
    ) == [(0, 1), (1, 0), (2, 0)]

    def live(job):
        rows = query(f"{tmp_path}/raw", sql.build_query(job.__name__))
        amounts = [
            row[name]
            for row in rows
            for name in ingestion._AMOUNT_COLUMNS
            if name in row
        ]
        return 2, job.__name__, len(rows), None, sum(amounts) if rows else None

    loads = query(awkward_dir, sql.build_query("load_raw_sources"))
    sources = [(2, row["table_name"], row["row_count"], 0, None) for row in loads]
    assert collect_sorted_tuples(report.filter("run_no = 2")) == sorted(
        [*sources, *map(live, ingestion.LIVE_JOBS)]
    )


def test_every_file_of_a_real_folder_is_described(spark, tmp_path):
    files = {
        "qualified_leads/a.csv": [
            "Mql Id,z,first_contact_date,B",
            "m1",
            "",
            "m2,x,soon",
            "m3,x,,y,surplus",
        ],
        "qualified_leads/notes.txt": ["hello"],
        "ad_events/new.tsv.gz": ["uid"],
        "ad_events/old.csv": ["uid", "junk"],
        "README": ["hello"],
    }
    folder = write_files(tmp_path / "in", files)
    before = {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}
    report = inspection.inspect_folder(spark, folder, str(tmp_path / "out"))
    assert collect_sorted_tuples(report.drop("missing_columns")) == [
        ("README", "ignored", None, None, None, None, None),
        ("ad_events/new.tsv.gz", "selected", "ad_events", 0, 0, 0, ""),
        ("ad_events/old.csv", "superseded", "ad_events", 1, 1, 0, ""),
        ("qualified_leads/a.csv", "selected", "qualified_leads", 3, 2, 2, "b,z"),
        ("qualified_leads/notes.txt", "ignored", None, None, None, None, None),
    ]
    assert ("landing_page_id,origin",) in collect_sorted_tuples(
        report, "missing_columns"
    )
    assert {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")} == before


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_stored_reports_on_a_folder_equal_those_on_its_archive(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    report = inspection.inspect_delivery_folder(spark, data_dir, str(tmp_path))
    archived = query(
        data_dir, "SELECT DISTINCT file_path FROM landing_lines ORDER BY 1"
    )
    assert collect_sorted_tuples(report, "file_path") == [
        tuple(row.values()) for row in archived
    ]
    names = {path.name for path in (tmp_path / "inspection").iterdir()} - {"files"}
    assert len(names) == 7
    for name in names:
        assert_matches_definition(
            spark.read.parquet(f"{tmp_path}/inspection/{name}"), name, data_dir
        )
