"""Pre-load validation and profiling of delivered files, read from a folder or the ``landing_lines`` archive table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numbers import HOUR
from clickledger.operators import inspection, profiling
from clickledger.operators.frames import with_label_columns, union_by_name
from clickledger.session import run_concurrently
from clickledger.sources.delimited import DelimitedFiles
from clickledger.sources.delivery import DeliveredFiles, open_archived_files, find_files
from clickledger.sources.filesystem import list_folder
from clickledger.sources.schemas import (
    AD_EVENTS,
    CLOSED_LEADS,
    MODELLED_SOURCES,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    SOURCES,
    Source,
)
from clickledger.sources.tables import create_inline_table, read_raw, store
from clickledger.sources.text_files import restore_files, get_short_path
from clickledger.sources.workspace import (
    broadcast_if_small,
    resolve_output_folder,
    checkpoint_to_parquet,
)

# A callable that returns the delivered files for the given sources.
DeliveryReader = Callable[..., DelimitedFiles]


def _make_archive_reader(spark: SparkSession, data_dir: str) -> DeliveryReader:
    return lambda *sources: open_archived_files(
        read_raw(spark, data_dir, "landing_lines"), sources
    )


def _report_readiness(delivery: DeliveryReader) -> DataFrame:
    return inspection.source_readiness(delivery(*MODELLED_SOURCES).headers)


def _report_columns(delivery: DeliveryReader) -> DataFrame:
    return inspection.check_columns(delivery(AD_EVENTS).headers, AD_EVENTS.schema.names)


def _report_inventory(delivery: DeliveryReader) -> DataFrame:
    expected_sources = [
        source for source in SOURCES if source not in (AD_EVENTS, SHOP_PRODUCTS)
    ]
    return inspection.table_inventory(delivery(*expected_sources), expected_sources)


def _report_schemas(delivery: DeliveryReader) -> DataFrame:
    return delivery(*SOURCES).inferred_types("table_name")


def _report_numeric_ranges(delivery: DeliveryReader) -> DataFrame:
    def get_column_range(source: Source, column: str) -> DataFrame:
        text_df = delivery(source).text_table([column])
        return with_label_columns(
            profiling.get_numeric_range(text_df, column),
            table_name=source.name,
            column_name=column,
        )

    time_range_df = get_column_range(AD_EVENTS, "timestamp").withColumn(
        "span_hours", F.round(F.col("value_span") / HOUR, 1)
    )
    return union_by_name(
        [time_range_df, get_column_range(CLOSED_LEADS, "declared_monthly_revenue")]
    ).select(
        "table_name",
        "column_name",
        "min_value",
        "max_value",
        "value_span",
        "span_hours",
        "null_count",
    )


def _report_date_ranges(delivery: DeliveryReader) -> DataFrame:
    files = delivery(SHOP_ORDERS)
    return profiling.date_ranges(files.text_table(files.column_names()))


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the delivery has the files and columns that the warehouse requires."""
    return _report_readiness(_make_archive_reader(spark, data_dir))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each clickstream file's header against the columns that staging expects."""
    return _report_columns(_make_archive_reader(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lead, order, buyer and seller sources arrived, with their record and column counts."""
    return _report_inventory(_make_archive_reader(spark, data_dir))


def infer_source_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type that each source column would have if loaded without an explicit schema."""
    return _report_schemas(_make_archive_reader(spark, data_dir))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine records that a load would reject, partitioned by source, with their location and reason for repair."""
    bad_records_df = inspection.bad_records(
        _make_archive_reader(spark, data_dir)(*SOURCES), SOURCES
    )
    return store(
        bad_records_df, target, "quarantine", "bad_lines", partition_by=["table_name"]
    )


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of the source event times and declared revenues; unparseable values count as null."""
    return _report_numeric_ranges(_make_archive_reader(spark, data_dir))


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the min and max of each date column in the order files; unparseable values count as null."""
    return _report_date_ranges(_make_archive_reader(spark, data_dir))


def inspect_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write all seven reports on the delivery in ``folder`` to ``target/inspection``, and return a per-file summary.

    A file is ``selected`` if a load would read it, ``superseded`` if a load prefers another format of its source,
    and otherwise ``ignored``. Ignored files aren't read; the rest are decompressed once. ``folder`` is not modified.
    """
    entries_by_dir = {
        entry.name: list_folder(spark, entry.path)
        for entry in list_folder(spark, folder)
        if entry.is_folder
    }
    readable_files = {
        source: [
            entry
            for entry in entries_by_dir.get(source.name, ())
            if entry.name.endswith(source.endings)
        ]
        for source in SOURCES
    }
    selected_paths = [
        get_short_path(entry)
        for source in SOURCES
        for entry in find_files(spark, folder, source)
    ]
    status_by_path = {
        **{
            entry.name: "ignored"
            for entry in list_folder(spark, folder)
            if not entry.is_folder
        },
        **{
            get_short_path(entry): "ignored"
            for entries in entries_by_dir.values()
            for entry in entries
        },
        **{
            get_short_path(entry): "superseded"
            for entries in readable_files.values()
            for entry in entries
        },
        **dict.fromkeys(selected_paths, "selected"),
    }
    status_df = create_inline_table(
        spark, status_by_path.items(), "file_path string, status string"
    )
    source_files = DeliveredFiles(spark, readable_files).files(*SOURCES)
    # Materialize headers too. Otherwise the optimizer would parse them itself, and threads sharing a plan would race.
    files = DelimitedFiles(
        broadcast_if_small(source_files.headers),
        checkpoint_to_parquet(source_files.lines),
    )
    bad_records_df = checkpoint_to_parquet(inspection.bad_records(files, SOURCES))

    def filter_selected(df: DataFrame) -> DataFrame:
        return df.join(
            status_df.filter(F.col("status") == "selected"), "file_path", "left_semi"
        )

    def read_sources(*sources: Source) -> DelimitedFiles:
        source_filter = F.substring_index("file_path", "/", 1).isin(
            [source.name for source in sources]
        )
        return DelimitedFiles(
            filter_selected(files.headers).filter(source_filter),
            files.lines.filter(source_filter),
        )

    report_fns = {
        "check_columns": _report_columns,
        "table_inventory": _report_inventory,
        "source_readiness": _report_readiness,
        "infer_source_schemas": _report_schemas,
        "numeric_ranges": _report_numeric_ranges,
        "date_ranges": _report_date_ranges,
        "quarantine_bad_lines": lambda _: filter_selected(bad_records_df),
    }
    run_concurrently(
        spark,
        lambda name: store(report_fns[name](read_sources), target, "inspection", name),
        report_fns,
    )
    summary_df = status_df.join(
        inspection.summarise_file_issues(files, bad_records_df, SOURCES),
        "file_path",
        "left",
    )
    return store(summary_df, target, "inspection", "files")


def inspect_delivery_folder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived delivery to a folder, inspect it, and return a per-file summary."""
    folder = restore_files(read_raw(spark, data_dir, "landing_lines"))
    archived_path = F.url_decode(F.replace("file_path", F.lit("+")))
    return inspect_folder(
        spark, folder, resolve_output_folder(spark, target)
    ).withColumn("file_path", archived_path)
