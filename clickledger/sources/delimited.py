"""Read delimited files, mapping fields to columns by each file's own header.

Spark's CSV reader uses one header for all files and maps fields by position, so exports whose columns
differ in order, case or number would be silently misaligned. This module instead joins every line to the
header of its own file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from clickledger.functions.fields import (
    with_pushdown_barrier,
    narrowest_type,
    null_if_missing,
    parse_as,
    split_fields,
)
from clickledger.functions.numbers import zero_if_null, sum_if
from clickledger.functions.text import normalize_name, text_array
from clickledger.sources import filesystem
from clickledger.sources.text_files import TextFiles, file_name

OPEN_QUOTE = "open_quote"
SURPLUS_FIELDS = "surplus_fields"
BAD_VALUE = "bad_value"

_HAS_SURPLUS_FIELDS = "size(fields) > size(names)"
_HAS_OPEN_QUOTE = """contains(line, '"') AND regexp_count(line, '"') % 2 = 1"""
_MALFORMED_REASON_EXPR = f"CASE WHEN {_HAS_OPEN_QUOTE} THEN '{OPEN_QUOTE}' WHEN {_HAS_SURPLUS_FIELDS} THEN '{SURPLUS_FIELDS}' END"
_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


@cache
def _fields(separator: str | None) -> Column:
    """Split a line into fields. The separator defaults to tab if the file name contains ``tsv``, otherwise comma."""
    line = F.col("line")
    if separator is not None:
        return split_fields(line, separator)
    return F.when(F.col("has_tabs"), split_fields(line, "\t")).otherwise(
        split_fields(line, ",")
    )


@cache
def _normalised_names() -> Column:
    return F.transform("header", normalize_name)


@cache
def _get_fields_by_position() -> Column:
    """Select the ``fields`` at ``places``, null where missing. Cached across sources, like the expressions above."""
    return with_pushdown_barrier(
        F.transform("places", lambda index: null_if_missing(F.get("fields", index)))
    )


def read_headers(first_lines_df: DataFrame, separator: str | None = None) -> DataFrame:
    """Return one row per file with its raw ``header`` and normalized column ``names``."""
    return (
        first_lines_df.withColumn("has_tabs", file_name().contains("tsv"))
        .withColumn("header", _fields(separator))
        .withColumn("names", _normalised_names())
        .withColumnRenamed("line_no", "header_line_no")
        .drop("line")
    )


@dataclass(frozen=True)
class DelimitedFiles:
    """The ``lines`` of a set of delimited files and their ``headers``, as returned by :func:`read_headers`."""

    headers: DataFrame
    lines: DataFrame
    separator: str | None = None

    def record_lines(self, **per_file_columns: Column) -> DataFrame:
        """Join each non-empty data line to its file's header.

        ``per_file_columns`` adds columns that are computed once per header instead of once per line.
        """
        return (
            self.lines.filter(F.col("line") != "")
            .join(self.headers.withColumns(per_file_columns), "file_path")
            .filter(F.col("line_no") > F.col("header_line_no"))
        )

    def records(self, **per_file_columns: Column) -> DataFrame:
        """Parse :meth:`record_lines` into ``fields``, adding ``has_surplus`` and any format error in ``misshape``.

        A line with unbalanced quotes is malformed: it is either truncated or part of a multiline record.
        """
        return (
            self.record_lines(**per_file_columns)
            .withColumn("fields", with_pushdown_barrier(_fields(self.separator)))
            .selectExpr(
                "*",
                f"{_HAS_SURPLUS_FIELDS} AS has_surplus",
                f"{_MALFORMED_REASON_EXPR} AS misshape",
            )
        )

    def column_names(self) -> list[str]:
        """Return the normalized column names across all headers, ordered by their lowest position."""
        positions_df = (
            self.headers.select(F.posexplode("names")).groupBy("col").agg(F.min("pos"))
        )
        return [
            name
            for _, name in sorted(
                (index, name) for name, index in positions_df.collect()
            )
        ]

    def text_table(self, column_names: Sequence[str]) -> DataFrame:
        """Return the given columns as strings, null where missing, skipping records with surplus fields."""
        records_df = self._bind(column_names).filter(~F.col("has_surplus"))
        return records_df.select(
            *[
                F.get("texts", index).alias(name)
                for index, name in enumerate(column_names)
            ]
        )

    def typed_records(self, schema: StructType) -> DataFrame:
        """Parse every record with ``schema``, adding error details in ``_fault`` (null for valid records)."""
        raw_values = F.col("texts")
        values = {
            f"value_{index}": parse_as(raw_values[index], field.dataType)
            for index, field in enumerate(schema)
        }
        parse_failures = [
            F.when(
                F.expr(f"value_{index} IS NULL AND texts[{index}] IS NOT NULL"),
                field.name,
            )
            for index, field in enumerate(schema)
            if field.dataType != StringType()
        ]
        error = F.when(
            F.isnotnull("misshape") | F.isnotnull("unfit_column"),
            F.struct(*get_error_columns()),
        )
        return (
            self._bind(schema.names)
            .withColumns(values)
            .withColumn(
                "unfit_column", F.coalesce(*parse_failures, F.lit(None).cast("string"))
            )
            .select(*values, error)
            .toDF(*schema.names, "_fault")
        )

    def table(self, schema: StructType) -> DataFrame:
        """Parse every record with ``schema``. Reading fails on a bad record and reports its location."""
        is_valid = F.assert_true(
            F.isnull("_fault"), F.concat(F.lit("bad record: "), F.to_json("_fault"))
        ).isNull()
        return self.typed_records(schema).filter(is_valid).drop("_fault")

    def inferred_types(self, *group_keys: str) -> DataFrame:
        """Infer each column's type: the narrowest of bigint, double and string that fits all of its values.

        ``group_keys`` are the columns of ``headers`` that identify which table a file belongs to.
        """
        cells_df = (
            self.records()
            .filter(~F.col("has_surplus"))
            .select(*group_keys, "names", "fields")
            .unionByName(
                self.headers.select(*group_keys, "names"), allowMissingColumns=True
            )
            .select(
                *group_keys,
                "fields",
                F.posexplode("names").alias("place", "column_name"),
            )
            .withColumn("text", null_if_missing(F.get("fields", "place")))
            .withColumn("kind", narrowest_type(F.col("text")))
        )
        value_type = F.col("kind")
        # The three type names happen to sort from narrowest to widest, so max() picks the widest.
        return (
            cells_df.groupBy(*group_keys, "column_name", value_type)
            .count()
            .groupBy(*group_keys, "column_name")
            .agg(
                F.coalesce(F.max(value_type), F.lit("string")).alias("inferred_type"),
                zero_if_null(sum_if(value_type.isNotNull(), "count")).alias(
                    "value_count"
                ),
                zero_if_null(sum_if(value_type == "string", "count")).alias(
                    "non_numeric_count"
                ),
            )
        )

    def _bind(self, column_names: Sequence[str]) -> DataFrame:
        """Return the records with a ``texts`` array of raw values in ``column_names`` order, null where missing."""
        indices = F.transform(
            text_array(column_names),
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        )
        return self.records(places=indices).withColumn(
            "texts", _get_fields_by_position()
        )


def get_error_columns() -> list[Column]:
    """Return the columns describing a bad record's location and error, using ``misshape`` and ``unfit_column``."""
    return [
        F.col("file_path"),
        F.col("line_no"),
        F.expr(f"coalesce(misshape, '{BAD_VALUE}') AS reason"),
        F.expr("if(misshape IS NULL, unfit_column, NULL) AS column_name"),
        F.col("line"),
    ]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize a DataFrame's column names in the same way as the headers of delivered files."""
    return df.toDF(*[name.strip().lower().replace(" ", "_") for name in df.columns])


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a delimited file, or all files in a folder, into one DataFrame with normalized column names.

    Without a ``schema``, each column's type is inferred from all its values. Reading fails on the first
    bad record and reports its location; the loader in ``plans.loading`` quarantines such records instead.
    """
    entries = filesystem.list_folder(spark, path)
    if not entries:
        raise FileNotFoundError(f"no file at {path}")
    reader = TextFiles(spark, entries)
    files = DelimitedFiles(
        read_headers(reader.first_lines(dict.fromkeys(entries)), sep),
        reader.lines(entries),
        sep,
    )
    if schema is None:
        types = dict(
            files.inferred_types().select("column_name", "inferred_type").collect()
        )
        schema = StructType(
            [
                StructField(name, _INFERRED_TYPES[types[name]])
                for name in files.column_names()
            ]
        )
    return files.table(schema)
