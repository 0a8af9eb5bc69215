"""Convert between text files and DataFrames of numbered lines.

Lines have the columns ``file_path`` (FOLDER/NAME), ``line_no`` (1-based) and ``line``. A file whose name ends
in ``.gz`` is gzipped. A large file may be stored as a folder of part files, concatenated in name order.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import accumulate
from urllib.parse import quote, unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.numbers import floor_div, zero_if_null
from clickledger.session import run_concurrently, clone_session
from clickledger.sources import filesystem
from clickledger.sources.filesystem import FileEntry
from clickledger.sources.tables import create_inline_table
from clickledger.sources.workspace import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    create_scratch_folder,
)

SPLIT_BYTES = 128 << 20
LINES_PER_PART = 250_000

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_LINES_PER_CHUNK = 1_000
_LONG_DIGITS = 19


def folder_name() -> Column:
    """Extract the FOLDER component of ``file_path``."""
    return F.substring_index("file_path", "/", 1)


def file_name() -> Column:
    """Extract the NAME component of ``file_path``."""
    return F.substr("file_path", F.instr("file_path", "/") + 1)


class TextFiles:
    """A text file reader that assigns line numbers without sorting or shuffling the lines.

    Spark's readers don't number lines. Files are therefore read in fixed splits (*pieces*), one per task, so a
    line's index in its task equals its index in its split, on any number of executors. This gives exact line
    numbers for single-split files, such as gzipped files. In later splits the numbers are provisional: correctly
    ordered, but far too large until :meth:`with_exact_numbers` has counted the lines in the preceding splits.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[FileEntry],
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        spark_conf = {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": str(split_bytes),
            "spark.sql.files.maxPartitionNum": str(2**31 - 1),
            # Lets a task write valid and bad records concurrently without sorting them.
            "spark.sql.maxConcurrentOutputFileWriters": "4",
        }
        self._spark = spark
        self._session = clone_session(spark, spark_conf)
        self._split_bytes = split_bytes
        self._parts = {file: _get_part_sizes(spark, file) for file in files}

    def first_lines(self, files: Mapping[FileEntry, str | None]) -> DataFrame:
        """Read only the first line of each file, tagged with the ``table_name`` that ``files`` maps it to."""

        def read_header_row(file: FileEntry) -> tuple:
            line = (
                filesystem.read_first_line(self._session, min(self._parts[file]))
                if self._parts[file]
                else ""
            )
            return get_short_path(file), 1, line, files[file]

        rows = run_concurrently(self._session, read_header_row, files)
        return _create_file_metadata_table(
            self._spark,
            rows,
            "file_path string, line_no long, line string, table_name string",
        )

    def lines(self, files: Sequence[FileEntry]) -> DataFrame:
        """Read all lines of ``files`` with exact line numbers."""
        return self.with_exact_numbers(self.provisional_lines(files), files)

    def provisional_lines(self, files: Sequence[FileEntry]) -> DataFrame:
        """Read all lines of ``files`` in a single pass, with provisional line numbers.

        Gzip isn't splittable, so one task has to decompress the whole file. If the file is larger than a split,
        its lines are then repartitioned to parallelize the much more expensive parsing.
        """
        large_gzip_files = {
            file
            for file in files
            if file.name.endswith(".gz") and file.size > self._split_bytes
        }
        other_files = set(files) - large_gzip_files
        if not large_gzip_files:
            return self._scan(other_files)
        repartitioned_df = self._scan(large_gzip_files).repartition(
            "file_path", floor_div("line_no", _LINES_PER_CHUNK)
        )
        return (
            repartitioned_df.union(self._scan(other_files))
            if other_files
            else repartitioned_df
        )

    def has_several_pieces(self, file: FileEntry) -> bool:
        """Return whether the file spans multiple splits, in which case its provisional line numbers may be wrong."""
        return sum(self._piece_counts(file)) > 1

    def with_exact_numbers(
        self, df: DataFrame, files: Iterable[FileEntry]
    ) -> DataFrame:
        """Correct the provisional ``line_no`` of rows from ``files``. Only files with multiple splits are scanned."""
        multi_split_files = list(filter(self.has_several_pieces, files))
        if not multi_split_files:
            return df
        split_index = F.shiftright("line_no", _ROW_BITS)
        line_count = F.col("count")
        line_offset = (
            F.sum(line_count).over(Window.partitionBy("file_path").orderBy("piece"))
            - line_count
        )
        corrections_df = broadcast_if_small(
            self._scan(multi_split_files)
            .groupBy("file_path", split_index.alias("piece"))
            .count()
            .select(
                "file_path",
                "piece",
                (line_offset - F.shiftleft("piece", _ROW_BITS)).alias("correction"),
            )
        )
        joined_df = df.withColumn("piece", split_index).join(
            corrections_df, ["file_path", "piece"], "left"
        )
        return joined_df.withColumn(
            "line_no", F.col("line_no") + zero_if_null("correction")
        ).select(*df.columns)

    def _piece_counts(self, file: FileEntry) -> list[int]:
        parts = self._parts[file].items()
        return [
            1 if path.endswith(".gz") else -(-size // self._split_bytes)
            for path, size in parts
        ]

    def _scan(self, files: Collection[FileEntry]) -> DataFrame:
        split_offsets = [
            (filesystem.to_uri(self._session, path), get_short_path(file), first_split)
            for file in files
            for path, first_split in zip(
                self._parts[file], accumulate(self._piece_counts(file), initial=0)
            )
        ]
        paths = sorted(filesystem.literal_path(file.path) for file in files)
        lines_df = self._session.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS uri",
            f"_metadata.file_block_start div {self._split_bytes} AS split",
            f"monotonically_increasing_id() % {1 << _ROW_BITS} AS row",
            "if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        split_offsets = _create_file_metadata_table(
            self._spark, split_offsets, "uri string, file_path string, first_piece long"
        )
        return lines_df.join(split_offsets, "uri", "left").selectExpr(
            "coalesce(file_path, raise_error(concat('a file appeared while reading: ', uri))) AS file_path",
            f"shiftleft(first_piece + split, {_ROW_BITS}) + row + 1 AS line_no",
            "line",
        )


def get_short_path(file: FileEntry) -> str:
    """Return the FOLDER/NAME path that identifies a file in the ``file_path`` column."""
    return "/".join(file.path.split("/")[-2:])


def _create_file_metadata_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of file metadata, with a broadcast hint if its estimated size is small."""
    df = create_inline_table(spark, rows, schema)
    return F.broadcast(df) if len(repr(rows)) <= MAX_BROADCAST_BYTES // 8 else df


def _get_part_sizes(spark: SparkSession, file: FileEntry) -> dict[str, int]:
    if not file.is_folder:
        return {file.path: file.size}
    return {
        path: signature.size
        for path, signature in filesystem.list_files(spark, [file.path]).items()
    }


def restore_files(lines_df: DataFrame, lines_per_part: int = LINES_PER_PART) -> str:
    """Rebuild the original files from archived lines in a new scratch folder and return its path.

    A gzipped file can only be written and read by one task, so a file of more than ``lines_per_part``
    lines becomes a folder of part files. Characters that aren't safe in a file name are percent-encoded,
    and names that Spark would treat as hidden are prefixed with ``+``.
    """
    spark = lines_df.sparkSession
    root = create_scratch_folder(spark, "delivery")
    part_index = floor_div(F.greatest(F.col("line_no") - 1, F.lit(0)), lines_per_part)
    keyed_df = lines_df.withColumns(
        {
            "file": F.url_encode("file_path"),
            "part": F.lpad(part_index, _LONG_DIGITS, "0"),
        }
    )

    def write_parts(codec: str) -> None:
        sorted_df = (
            keyed_df.filter(F.col("file_path").endswith(".gz") == (codec == "gzip"))
            .repartition("file", "part")
            .sortWithinPartitions("file", "part", "line_no")
            .select("file", "part", "line")
        )
        sorted_df.write.partitionBy("file", "part").text(
            f"{root}/parts/{codec}", compression=codec
        )

    def promote_staged_file(staged_dir: FileEntry) -> None:
        folder, _, name = unquote_plus(
            unquote(staged_dir.name.removeprefix("file="))
        ).partition("/")
        parts = filesystem.list_folder(spark, staged_dir.path)
        file = (
            filesystem.list_folder(spark, parts[0].path)[0]
            if len(parts) == 1
            else staged_dir
        )
        filesystem.move(
            spark,
            file.path,
            f"{root}/files/{_sanitize_name(folder)}/{_sanitize_name(name)}",
        )

    run_concurrently(spark, write_parts, ("gzip", "none"))
    staged_dirs = filesystem.list_matches(
        spark, f"{filesystem.literal_path(root)}/parts/*/file=*"
    )
    run_concurrently(spark, promote_staged_file, staged_dirs)
    return f"{root}/files"


def get_original_name(name: str) -> str:
    """Decode the original name of a file or folder written by :func:`restore_files`."""
    return unquote(name.removeprefix("+"))


def _sanitize_name(name: str) -> str:
    """Encode an untrusted archived name to prevent path traversal and keep it from being treated as hidden."""
    encoded = quote(name, safe=" ")
    return f"+{encoded}" if not name or name.startswith((".", "_")) else encoded
