"""The recurring run: append newly arrived exports to the raw layer, and bring the live tables up to date.

Exports land in one flat folder. A *manifest* maps the name of each expected file to its source; all other
files are ignored. Each run's rows go to ``target/raw/SOURCE.parquet/load_day=N``, where N counts the runs that
found anything new.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators.frames import union_by_name
from clickledger.plans import incremental
from clickledger.plans.loading import append_source, get_raw_folder, restore_delivery
from clickledger.session import run_concurrently
from clickledger.sources import filesystem
from clickledger.sources.delivery import DeliveredFiles, find_files
from clickledger.sources.intake import Arrival, ChangedInputError, IngestionLog
from clickledger.sources.schemas import SOURCES
from clickledger.sources.tables import create_inline_table, get_raw_path, read_raw
from clickledger.sources.text_files import get_original_name
from clickledger.sources.workspace import resolve_output_folder, create_scratch_folder

log = logging.getLogger(__name__)

LIVE_JOBS = (
    incremental.upsert_touchpoints,
    incremental.incremental_campaign_cpa,
    incremental.stream_attribution,
    incremental.upsert_order_facts,
    incremental.stream_lead_closures,
)
REPLAYED_RUNS = 3

_AMOUNT_COLUMNS = (
    "click_cost",
    "total_spend",
    "total_revenue_brl",
    "declared_monthly_revenue_brl",
)
_REPORT_SCHEMA = "table_name string, row_count long, files_missing long, amount_total decimal(38, 18)"


def ingest(
    spark: SparkSession, folder: str, manifest: Mapping[str, str], target: str
) -> DataFrame:
    """Load each listed file that is new in ``folder``, update the live tables, and report on every table.

    A listed file that is absent is warned about; one that was loaded may be taken away, but raises an error if
    it changes. A run that stopped is finished first, and without new files nothing changes.
    """
    if unknown := set(manifest.values()) - {source.name for source in SOURCES}:
        raise ValueError(f"the manifest names unknown sources: {sorted(unknown)}")
    folder, raw = filesystem.qualify_path(spark, folder), get_raw_folder(target)
    present = {
        entry.name: entry
        for entry in filesystem.list_folder(spark, folder)
        if entry.name in manifest
    }
    stamps = filesystem.list_files(spark, [entry.path for entry in present.values()])
    intake = IngestionLog(spark, f"{target}/intake")
    new = intake.unseen(
        {path.removeprefix(f"{folder}/"): stamp for path, stamp in stamps.items()},
        may_vanish=True,
    )
    for source in SOURCES:
        filesystem.make_folder(spark, get_raw_path(raw, source.name))
    if not intake.arrivals and filesystem.list_files(spark, [raw]):
        raise FileExistsError(
            f"{raw} holds tables that no manifest run loaded; use a new target"
        )

    def names_in(arrival: Arrival) -> set[str]:
        return {path.partition("/")[0] for path in arrival.files}

    def load(arrival: Arrival) -> None:
        done = f"{target}/loaded/{arrival.number:010d}"
        if filesystem.exists(spark, done):
            return
        if gone := names_in(arrival) - present.keys():
            raise ChangedInputError(f"a stopped run still needs {sorted(gone)}")
        entries = [present[name] for name in sorted(names_in(arrival))]
        found = {
            source: [entry for entry in entries if manifest[entry.name] == source.name]
            for source in SOURCES
        }
        delivery = DeliveredFiles(spark, found)
        run_concurrently(
            spark,
            lambda source: append_source(delivery, source, target, arrival.number),
            delivery.found,
        )
        filesystem.publish_note(spark, done, "")

    if intake.arrivals:
        load(intake.arrivals[-1])
    if new:
        load(intake.record(new))
    absent = sorted(set(manifest).difference(*map(names_in, intake.arrivals)))
    for name in absent:
        log.warning("%s: %s is listed but hasn't arrived", manifest[name], name)

    missing = Counter(manifest[name] for name in absent)
    live_tables = run_concurrently(
        spark, lambda job: job(spark, raw, target, batches=1), LIVE_JOBS
    )
    return union_by_name(
        [
            _summarize_table(
                read_raw(spark, raw, source.name), source.name, missing[source.name]
            )
            for source in SOURCES
        ]
        + [
            _summarize_table(table, job.__name__, None)
            for job, table in zip(LIVE_JOBS, live_tables)
        ]
    )


def _summarize_table(
    table: DataFrame, name: str, files_missing: int | None
) -> DataFrame:
    amounts = [F.sum(column) for column in _AMOUNT_COLUMNS if column in table.columns]
    return table.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(files_missing).cast("long").alias("files_missing"),
        (amounts[0] if amounts else F.lit(None))
        .cast("decimal(38, 18)")
        .alias("amount_total"),
    )


def ingest_manifest_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the archived delivery as three runs over a flat folder, and report on every table after each.

    Each source's files arrive in the order of their names, a third before each run.
    """
    target, restored = resolve_output_folder(spark, target), restore_delivery(
        spark, data_dir
    )
    folder = create_scratch_folder(spark, "exports")
    manifest = {}
    due = []
    for source in SOURCES:
        listed = sorted(
            find_files(spark, restored, source),
            key=lambda entry: get_original_name(entry.name),
        )
        for entry in filesystem.list_folder(spark, f"{restored}/{source.name}"):
            name, is_listed = f"{source.name}-{entry.name}", entry in listed
            due.append(
                (
                    (
                        REPLAYED_RUNS * listed.index(entry) // len(listed)
                        if is_listed
                        else 0
                    ),
                    entry.path,
                    name,
                )
            )
            if is_listed:
                manifest[name] = source.name

    report = []
    for run_no in range(REPLAYED_RUNS):
        for path, name in [(path, name) for run, path, name in due if run == run_no]:
            filesystem.move(spark, path, f"{folder}/{name}")
        report += [
            (run_no, *row) for row in ingest(spark, folder, manifest, target).collect()
        ]
    return create_inline_table(spark, report, f"run_no int, {_REPORT_SCHEMA}")
