"""The command line: load, build and check the warehouse, singly or in one go, and run any other job.

The exit status is 0 on success, 1 if a data check failed, and 2 if the command couldn't run.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from inspect import getdoc, signature

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.inspection import source_readiness
from clickledger.plans import incremental, ingestion, inspection, loading, warehouse
from clickledger.plans.catalog import discover_jobs
from clickledger.session import create_session
from clickledger.sources.delivery import open_delivery
from clickledger.sources.filesystem import read_text
from clickledger.sources.intake import ChangedInputError
from clickledger.sources.schemas import MODELLED_SOURCES
from clickledger.sources.tables import write_table
from clickledger.sources.workspace import checkpoint
from clickledger.streaming.feeds import read_inbox

log = logging.getLogger(__name__)

SUCCESS, CHECK_FAILED, COULD_NOT_RUN = 0, 1, 2

_FOLDERS = {
    "delivery": "folder with one subfolder of exported files per source",
    "exports": "flat folder in which exported files keep arriving",
    "manifest": "JSON file that maps the name of each expected export to its source",
    "data_dir": "folder of raw Parquet tables",
    "inbox": "folder in which Parquet files of raw ad events keep arriving",
    "target": "folder of the warehouse",
}
_REPORT_ROWS = 100


def _get_exit_code(report: DataFrame, has_failed: Column) -> int:
    report = checkpoint(report)
    report.orderBy(*report.columns).show(_REPORT_ROWS, truncate=False)
    return SUCCESS if report.filter(has_failed).isEmpty() else CHECK_FAILED


def ready(spark: SparkSession, options: argparse.Namespace) -> int:
    """Tell whether a delivery has the files and columns that the warehouse needs."""
    files = open_delivery(spark, options.delivery, MODELLED_SOURCES).files(
        *MODELLED_SOURCES, provisional=True
    )
    return _get_exit_code(source_readiness(files.headers), ~F.col("passed"))


def inspect(spark: SparkSession, options: argparse.Namespace) -> int:
    """Store every report on a delivery, and describe each of its files, without loading it."""
    return _get_exit_code(
        inspection.inspect_folder(spark, options.delivery, options.target), F.lit(False)
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the listed exports that have newly arrived, and bring the live tables up to date."""
    manifest = json.loads(read_text(spark, options.manifest))
    return _get_exit_code(
        ingestion.ingest(spark, options.exports, manifest, options.target), F.lit(False)
    )


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a delivery into the warehouse's raw layer."""
    return _get_exit_code(
        loading.ingest_sources(spark, options.delivery, options.target), F.lit(False)
    )


def build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the dimensions, facts and marts from raw tables, and publish them together."""
    built = warehouse.Warehouse(spark, options.target)
    built.build(
        options.raw or loading.get_raw_folder(options.target), resume=options.resume
    )
    if options.register is not None:
        built.register(options.register)
    return _get_exit_code(built.summary(), F.lit(False))


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the uniqueness and not-null checks on a built warehouse."""
    return _get_exit_code(
        warehouse.Warehouse(spark, options.target).check(), ~F.col("passed")
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load, build and check."""
    return _get_exit_code(
        warehouse.refresh(spark, options.delivery, options.target),
        F.col("checks_failed") > 0,
    )


def follow(spark: SparkSession, options: argparse.Namespace) -> int:
    """Bring a live table up to date with the ad events in an inbox."""
    events = read_inbox(spark, options.inbox, "ad_events")
    incremental.start_event_stream(
        events, options.target, options.table, options.every
    ).awaitTermination()
    return SUCCESS


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one job on a folder of raw tables."""
    job = discover_jobs()[options.job]
    stores = "target" in signature(job).parameters
    result = (
        job(spark, options.data_dir, target=options.target)
        if stores
        else job(spark, options.data_dir)
    )
    if options.output:
        log.info(
            "wrote %d rows to %s", write_table(result, options.output), options.output
        )
    else:
        result.show(options.rows, truncate=False)
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *folders: str, **settings) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            **settings,
        )
        added.set_defaults(command=command)
        for name in folders:
            added.add_argument(name, help=_FOLDERS[name])
        return added

    add(ready, "delivery")
    add(inspect, "delivery", "target")
    add(ingest, "exports", "manifest", "target")
    add(load, "delivery", "target")
    building = add(build, "target")
    building.add_argument(
        "--raw", help="folder of raw Parquet tables (default: the warehouse's own)"
    )
    building.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped build finished",
    )
    building.add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="enter the tables in the catalog as PREFIXlayer.name",
    )
    add(check, "target")
    add(refresh, "delivery", "target")

    following = add(follow, "inbox", "target")
    following.add_argument("table", choices=incremental.CLICKSTREAM_TABLES)
    following.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )

    jobs = discover_jobs()
    purposes = "\n".join(
        f"  {name}\n      {getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    running = add(
        run,
        epilog=f"jobs:\n{purposes}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    running.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    running.add_argument("data_dir", help=_FOLDERS["data_dir"])
    running.add_argument("--target", help="folder for what the job itself stores")
    running.add_argument(
        "--output",
        help="Parquet table to replace with the result, instead of printing it",
    )
    running.add_argument("--rows", type=int, default=20, help="rows to print")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    try:
        return options.command(spark or create_session(), options)
    except (
        ChangedInputError,
        warehouse.MissingSourceError,
        warehouse.UnfinishedTableError,
    ) as error:
        log.error("%s", error)
    except Exception:
        log.exception("%s failed", options.command.__name__)
    return COULD_NOT_RUN
