"""Tests for building, resuming and validating the warehouse through the Python API and the CLI."""

from __future__ import annotations

import os
from inspect import cleandoc
from pathlib import Path

import pyarrow.parquet
import pytest

from clickledger import cli
from clickledger.plans import sql, warehouse
from clickledger.plans.warehouse import (
    LAYER_BY_TABLE,
    MissingSourceError,
    UnfinishedTableError,
    Warehouse,
)
from clickledger.sources import filesystem, metastore
from clickledger.sources.schemas import AD_EVENTS
from clickledger.sources.tables import replace_table
from tests import examples
from tests.tables import query, collect_sorted_tuples, write_files, write_raw_tables

MATERIALIZED_TABLES = {
    name for name, layer in LAYER_BY_TABLE.items() if layer != "staging"
}


def make_failure_hook(failing_table):
    def fail_on_table(name):
        if name == failing_table:
            raise InterruptedError(name)

    return fail_on_table


def write_example_delivery(delivery_dir, replace=("", "")):
    tables = {"ad_events": examples.AD_EVENTS, **examples.COMMERCE}
    lines_by_table = {
        name: cleandoc(text.replace(*replace)).strip().splitlines()
        for name, text in tables.items()
    }
    header = lines_by_table["ad_events"][0].split(",")
    lines_by_table["ad_events"][0] = ",".join(
        dict.fromkeys([*header, *AD_EVENTS.schema.names])
    )
    return write_files(
        delivery_dir,
        {f"{name}/export.csv": lines for name, lines in lines_by_table.items()},
    )


def test_resume_invalidates_checkpoints_when_raw_tables_change(spark, tmp_path):
    data_dir = write_raw_tables(tmp_path / "raw")
    target = str(tmp_path / "warehouse")
    with pytest.raises(InterruptedError):
        Warehouse(spark, target).build(
            data_dir, on_written=make_failure_hook("fact_leads")
        )
    assert Warehouse(spark, target).latest_refresh().has_note("fact_touchpoints")

    write_raw_tables(tmp_path / "raw", ad_events=examples.AD_EVENTS)
    with pytest.raises(InterruptedError):
        Warehouse(spark, target).build(
            data_dir, resume=True, on_written=make_failure_hook("fact_touchpoints")
        )
    assert not Warehouse(spark, target).latest_refresh().has_note("fact_touchpoints")


def test_list_files_detects_modified_file_with_same_size(spark, tmp_path):
    part_file = tmp_path / "table" / "part-0"
    write_files(tmp_path, {"table/part-0": ["one"]})
    files_before = filesystem.list_files(spark, [str(tmp_path)])
    part_file.write_text("two\n")
    os.utime(part_file, (0, part_file.stat().st_mtime + 5))
    assert (
        len(files_before) == 1
        and filesystem.list_files(spark, [str(tmp_path)]) != files_before
    )


def test_register_table_does_not_drop_managed_table_on_name_conflict(spark, tmp_path):
    spark.range(3).write.saveAsTable("somebody_elses")
    with pytest.raises(FileExistsError, match="managed"):
        metastore.register_table(
            spark, "somebody_elses", str(tmp_path), AD_EVENTS.schema
        )
    assert spark.table("somebody_elses").count() == 3


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    replace_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(Exception, match="stopped for the test"):
        replace_table(
            spark.range(9).filter("raise_error('stopped for the test') IS NULL"),
            f"{tmp_path}/table",
        )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3


def test_delivery_missing_required_source_is_rejected_before_writing(spark, tmp_path):
    delivery_dir = write_files(tmp_path / "in", {"ad_events/a.csv": ["uid"]})
    target = str(tmp_path / "out")
    missing_sources = (
        "qualified_leads, closed_leads, shop_orders, order_items, order_payments"
    )
    with pytest.raises(MissingSourceError, match=missing_sources):
        warehouse.refresh(spark, delivery_dir, target)
    assert not Path(target).exists()
    assert (
        cli.main(["refresh", delivery_dir, target], spark)
        == cli.main(["check", target], spark)
        == cli.COULD_NOT_RUN
    )
    assert cli.main(["ready", delivery_dir], spark) == cli.CHECK_FAILED


def test_cli_runs_steps_individually_and_reports_failed_checks_in_exit_code(
    spark, tmp_path
):
    delivery_dir = write_example_delivery(tmp_path / "in")
    target = str(tmp_path / "out")
    commands = [
        ["ready", delivery_dir],
        ["load", delivery_dir, target],
        ["build", target],
        ["check", target],
    ]
    assert [cli.main(command, spark) for command in commands] == [
        0,
        0,
        0,
        cli.CHECK_FAILED,
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, target).check().filter("NOT passed")
    ) == [
        (mart, "acquisition_channel", "not_null", 1, False)
        for mart in ("channel_funnel", "channel_value")
    ]


def test_cli_refresh_exits_zero_for_valid_delivery(spark, tmp_path):
    delivery_dir = write_example_delivery(
        tmp_path / "in", replace=("m6,2018-03-01,", "m6,2018-03-01,email")
    )
    assert (
        cli.main(["refresh", delivery_dir, str(tmp_path / "out")], spark) == cli.SUCCESS
    )


def test_cli_runs_jobs_by_name(spark, example, tmp_path, capsys):
    assert (
        cli.main(
            ["run", "channel_funnel", example.data_dir, "--target", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert (
        "Paid Search" in capsys.readouterr().out
        and (tmp_path / "marts/channel_funnel").is_dir()
    )
    assert (
        cli.main(
            ["run", "flag_rates", example.data_dir, "--output", f"{tmp_path}/rates"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/rates").count() == 4
