"""Jobs that load delivered files into the raw layer.

A delivery has one folder of files per source. Valid records overwrite ``target/raw/SOURCE.parquet``, in the
raw table folder that every other job can read, and rejected records overwrite ``target/rejected/SOURCE``. Each
raw table is partitioned by ``load_day=N``, which identifies the delivery. Its files also contain a ``_fault``
column, which is always null for valid records.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.operators.frames import union_by_name
from clickledger.session import run_concurrently
from clickledger.sources import filesystem
from clickledger.sources.delimited import OPEN_QUOTE
from clickledger.sources.delivery import (
    DeliveredFiles,
    get_archived_lines,
    open_delivery,
)
from clickledger.sources.schemas import AD_EVENTS, CLOSED_LEADS, SOURCES, Source
from clickledger.sources.tables import (
    make_staging_path,
    create_inline_table,
    promote_staged_table,
    get_raw_path,
    read_raw,
    replace_table,
)
from clickledger.sources.text_files import restore_files, get_short_path
from clickledger.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """File, row and rejected record counts from loading one source."""

    source: Source
    file_count: int
    row_count: int
    rejected_count: int


def get_raw_folder(target: str) -> str:
    """Return the path of a warehouse's raw layer."""
    return f"{target}/raw"


def load_source(
    delivery: DeliveredFiles, source: Source, target: str, load_day: int = 0
) -> LoadResult:
    """Overwrite one source's raw table and its rejected records."""
    table_path = get_raw_path(get_raw_folder(target), source.name)
    staging_path = make_staging_path(table_path)
    result = _parse_and_write(
        delivery,
        source,
        f"{staging_path}/load_day={load_day}",
        f"{target}/rejected/{source.name}",
        table_path,
    )
    promote_staged_table(delivery.spark, staging_path, table_path)
    return result


def append_source(
    delivery: DeliveredFiles, source: Source, target: str, load_day: int
) -> None:
    """Append one day's delivery to a source's raw table and rejected records, unless its partition already exists."""
    table_path = get_raw_path(get_raw_folder(target), source.name)
    partition = f"load_day={load_day}"
    if not filesystem.exists(delivery.spark, f"{table_path}/{partition}"):
        _parse_and_write(
            delivery,
            source,
            f"{table_path}/{partition}",
            f"{target}/rejected/{source.name}/{partition}",
            table_path,
        )


def _parse_and_write(
    delivery: DeliveredFiles,
    source: Source,
    valid_path: str,
    rejected_path: str,
    table_path: str,
) -> LoadResult:
    """Parse the files into valid and rejected records in one pass. The valid records are committed last, in one move."""
    spark = delivery.spark
    files = delivery.found.get(source, ())
    staging_path = make_staging_path(table_path)
    observation = Observation()
    records_df = delivery.files(source, provisional=True).typed_records(source.schema)
    conditions = {
        "good": "_fault IS NULL",
        "bad": "_fault IS NOT NULL",
        "open": f"_fault.reason = '{OPEN_QUOTE}'",
    }
    observed_df = records_df.observe(
        observation,
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
    )
    observed_df.withColumn("good", F.isnull("_fault")).write.partitionBy(
        "good"
    ).parquet(staging_path)
    valid_count, rejected_count, open_quote_count = (
        observation.get.get(name, 0) for name in conditions
    )

    rejected_df = spark.read.schema(records_df.schema).parquet(
        filesystem.literal_path(staging_path)
    )
    rejected_df = rejected_df.filter(
        "good = 'false'" if rejected_count else "false"
    ).select("_fault.*")
    if rejected_count and any(map(delivery.text.has_several_pieces, files)):
        paths_with_rejects = {
            row.file_path
            for row in rejected_df.select("file_path").distinct().collect()
        }
        rejected_df = delivery.text.with_exact_numbers(
            rejected_df,
            [file for file in files if get_short_path(file) in paths_with_rejects],
        )
    if open_quote_count:
        _check_no_multiline_records(rejected_df)
    replace_table(rejected_df, rejected_path)
    if not valid_count:
        create_inline_table(spark, [], source.schema).write.parquet(
            f"{staging_path}/good=true"
        )
    filesystem.move(spark, f"{staging_path}/good=true", valid_path)
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "%s: stored %d rows, rejected %d",
        source.name,
        valid_count,
        rejected_count,
    )
    return LoadResult(source, len(files), valid_count, rejected_count)


def _check_no_multiline_records(rejected_df: DataFrame) -> None:
    """Raise if a quoted field spans over two lines: both ends are rejected, but inner lines would parse as records."""
    line_window = Window.partitionBy("file_path").orderBy("line_no")
    is_opening_quote = F.row_number().over(line_window) % 2 == 1
    line_gap = F.lead("line_no").over(line_window) - F.col("line_no")
    quote_lines_df = rejected_df.filter(F.col("reason") == OPEN_QUOTE).withColumn(
        "far", is_opening_quote & (line_gap > 1)
    )
    if violation := quote_lines_df.filter("far").first():
        raise ValueError(
            f"{violation.file_path}, line {violation.line_no}: a quote stays open for several lines"
        )


def load_delivery(
    spark: SparkSession, folder: str, target: str, sources: Sequence[Source] = SOURCES
) -> list[LoadResult]:
    """Load every source that has files. Other sources are skipped with a warning and keep their existing tables."""
    delivery = open_delivery(spark, folder, sources)
    for source in sources:
        if source not in delivery.found:
            log.warning("%s: no file in %s, skipped", source.name, folder)
    return run_concurrently(
        spark, lambda source: load_source(delivery, source, target), delivery.found
    )


def ingest_sources(
    spark: SparkSession, folder: str, target: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Load a delivery and return a summary per source, with row and null counts taken from the stored tables."""
    results = {
        result.source: result
        for result in load_delivery(spark, folder, target, sources)
    }
    skipped_df = create_inline_table(
        spark,
        [
            (source.name, "skipped", 0, 0, 0, 0)
            for source in sources
            if source not in results
        ],
        "table_name string, status string, file_count long, row_count long, rejected_count long, null_cells long",
    )

    def summarize_load(result: LoadResult) -> DataFrame:
        null_count_expr = " + ".join(
            f"count_if(`{name}` IS NULL)" for name in result.source.schema.names
        )
        return _read_loaded_source(spark, target, result.source).selectExpr(
            f"'{result.source.name}' AS table_name",
            "'loaded' AS status",
            f"{result.file_count} AS file_count",
            "count(*) AS row_count",
            f"{result.rejected_count} AS rejected_count",
            f"{null_count_expr} AS null_cells",
        )

    return union_by_name(
        [*run_concurrently(spark, summarize_load, results.values()), skipped_df]
    )


def _read_loaded_source(spark: SparkSession, target: str, source: Source) -> DataFrame:
    return read_raw(spark, get_raw_folder(target), source.name).drop("load_day")


def restore_delivery(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SOURCES
) -> str:
    """Restore the delivery archived in ``landing_lines`` to files and return their folder."""
    return restore_files(
        get_archived_lines(read_raw(spark, data_dir, "landing_lines"), sources)
    )


def _load_archived(
    spark: SparkSession, data_dir: str, source: Source, target: str | None
) -> DataFrame:
    target = resolve_output_folder(spark, target)
    load_source(
        open_delivery(spark, restore_delivery(spark, data_dir, [source]), [source]),
        source,
        target,
    )
    return _read_loaded_source(spark, target, source)


def load_raw_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the whole archived delivery into the raw layer, and report what was loaded or skipped."""
    return ingest_sources(
        spark, restore_delivery(spark, data_dir), resolve_output_folder(spark, target)
    )


def load_clickstream_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the archived clickstream files, in any supported format, and return the stored events."""
    return _load_archived(spark, data_dir, AD_EVENTS, target)


def load_deal_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the archived exports of closed deals and return the stored deals."""
    return _load_archived(spark, data_dir, CLOSED_LEADS, target)
