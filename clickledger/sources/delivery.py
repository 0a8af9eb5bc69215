"""Read a delivery (one folder of exported files per source) from storage or from a table of archived lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.sources.delimited import DelimitedFiles, read_headers
from clickledger.sources.filesystem import FileEntry, list_folder
from clickledger.sources.schemas import AD_EVENTS, RAW_SCHEMAS, Source
from clickledger.sources.tables import create_inline_table
from clickledger.sources.text_files import SPLIT_BYTES, TextFiles, folder_name
from clickledger.sources.workspace import broadcast_if_small


def find_files(
    spark: SparkSession, delivery_dir: str, source: Source
) -> list[FileEntry]:
    """List a source's files that have the highest-priority extension present in the delivery."""
    entries = [
        entry
        for entry in list_folder(spark, f"{delivery_dir}/{source.name}")
        if entry.is_folder or entry.size
    ]
    for extension in source.endings:
        if matches := [entry for entry in entries if entry.name.endswith(extension)]:
            return matches
    return []


class DeliveredFiles:
    """The input files of a delivery. ``found`` maps each source to its files, omitting sources with none."""

    def __init__(
        self,
        spark: SparkSession,
        source_files: Mapping[Source, Sequence[FileEntry]],
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        self.spark = spark
        self.found = {
            source: entries for source, entries in source_files.items() if entries
        }
        self.text = TextFiles(
            spark,
            [entry for entries in source_files.values() for entry in entries],
            split_bytes,
        )

    def files(self, *sources: Source, provisional: bool = False) -> DelimitedFiles:
        """Open the files of ``sources``; the ``table_name`` column of the headers identifies the source.

        With ``provisional`` line numbers, no file is scanned until the result is read.
        """
        table_names = {
            entry: source.name
            for source in sources
            for entry in self.found.get(source, ())
        }
        read = self.text.provisional_lines if provisional else self.text.lines
        lines_df = (
            read(list(table_names))
            if table_names
            else create_inline_table(self.spark, [], RAW_SCHEMAS["landing_lines"])
        )
        return DelimitedFiles(
            read_headers(self.text.first_lines(table_names)), lines_df
        )


def open_delivery(
    spark: SparkSession, delivery_dir: str, sources: Sequence[Source]
) -> DeliveredFiles:
    """Discover the files to load from a folder with one subfolder per source."""
    return DeliveredFiles(
        spark, {source: find_files(spark, delivery_dir, source) for source in sources}
    )


def read_clickstream(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read ad events directly from a delivery, in any supported format. Fails on a bad record."""
    return (
        open_delivery(spark, delivery_dir, [AD_EVENTS])
        .files(AD_EVENTS)
        .table(AD_EVENTS.schema)
    )


def get_archived_lines(archive_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Return the lines of every file in the folders of ``sources``, including stale copies and non-data files."""
    return archive_df.filter(_belongs_to_sources(sources))


def open_archived_files(
    archive_df: DataFrame, sources: Sequence[Source]
) -> DelimitedFiles:
    """Open the files that :func:`open_delivery` would select, directly from their archived lines."""
    lines_df = get_archived_lines(archive_df, sources)
    extension_rank = F.coalesce(
        *[
            F.when(
                _belongs_to_sources([source]) & F.col("file_path").endswith(extension),
                rank,
            )
            for source in sources
            for rank, extension in enumerate(source.endings)
        ]
    )
    first_lines_df = (
        lines_df.groupBy("file_path")
        .agg(
            F.min("line_no").alias("line_no"), F.min_by("line", "line_no").alias("line")
        )
        .withColumn("table_name", folder_name())
        .withColumn("preference", extension_rank)
        .withColumn("best", F.min("preference").over(Window.partitionBy("table_name")))
    )
    selected_df = first_lines_df.filter(F.col("preference") == F.col("best")).drop(
        "preference", "best"
    )
    return DelimitedFiles(broadcast_if_small(read_headers(selected_df)), lines_df)


def _belongs_to_sources(sources: Sequence[Source]) -> Column:
    return reduce(
        or_, [F.col("file_path").startswith(f"{source.name}/") for source in sources]
    )
