"""Validate source files before loading: file presence, header columns and malformed records.

These operators read files from several sources at once, identified by ``table_name`` in their headers.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickledger.functions.fields import (
    with_pushdown_barrier,
    null_if_missing,
    parse_as,
)
from clickledger.functions.numbers import zero_if_null
from clickledger.functions.text import text_array
from clickledger.operators.frames import union_by_name
from clickledger.sources.delimited import DelimitedFiles, get_error_columns
from clickledger.sources.schemas import (
    AD_EVENTS,
    CLOSED_LEADS,
    MODELLED_SOURCES,
    QUALIFIED_LEADS,
    Source,
)
from clickledger.sources.tables import create_inline_table

# Columns required to build the warehouse, as check name -> (sources, required columns).
REQUIRED_COLUMNS = {
    "ad_events_columns": ([AD_EVENTS], AD_EVENTS.schema.names),
    "origin_column": ([QUALIFIED_LEADS], ["origin"]),
    "mql_id_columns": ([QUALIFIED_LEADS, CLOSED_LEADS], ["mql_id"]),
}

_RULES_BY_SOURCE = "map<string, array<struct<column: string, type_no: int>>>"


def _lowercase_header_names() -> Column:
    """Lowercase header names without trimming, so checks report stray whitespace that the loader tolerates."""
    return F.transform("header", lambda name: F.lower(name))


def _has_all(column_names: Sequence[str]) -> Column:
    return (
        F.size(F.array_except(text_array(column_names), _lowercase_header_names())) == 0
    )


def check_columns(headers: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Mark each file's columns ``OK``, ``MISSING`` or ``EXTRA``. Only missing columns fail the file."""
    column_name = F.col("column_name")
    status = (
        F.when(~column_name.isin(*expected_columns), "EXTRA")
        .when(F.array_contains("delivered", column_name), "OK")
        .otherwise("MISSING")
    )
    return (
        headers.select(
            "file_path",
            _lowercase_header_names().alias("delivered"),
            _has_all(expected_columns).alias("file_ok"),
        )
        .withColumn(
            "column_name",
            F.explode(F.array_union(text_array(expected_columns), "delivered")),
        )
        .select("file_path", "column_name", status.alias("status"), "file_ok")
    )


def source_readiness(headers: DataFrame) -> DataFrame:
    """Check that every modelled source has a file and that all files have their required columns.

    A column check is skipped if any of its sources has no file.
    """

    def is_present(source: Source) -> Column:
        return F.count_if(F.col("table_name") == source.name) > 0

    checks = {
        f"{source.name}_present": is_present(source) for source in MODELLED_SOURCES
    }
    for name, (sources, columns) in REQUIRED_COLUMNS.items():
        all_sources_present = F.least(F.lit(True), *map(is_present, sources))
        has_missing_columns = F.col("table_name").isin(
            [source.name for source in sources]
        ) & ~_has_all(columns)
        checks[name] = F.when(all_sources_present, F.count_if(has_missing_columns) == 0)
    return (
        headers.agg(*[check.alias(name) for name, check in checks.items()])
        .withColumn("all_passed", F.least(*checks))
        .unpivot("all_passed", list(checks), "check_name", "passed")
        .filter(F.col("passed").isNotNull())
        .select("check_name", "passed", "all_passed")
    )


def table_inventory(
    files: DelimitedFiles, expected_sources: Sequence[Source]
) -> DataFrame:
    """Report each expected source as ``OK`` or ``MISSING``, with its record and distinct column counts."""
    table_names = create_inline_table(
        files.lines.sparkSession,
        [(source.name,) for source in expected_sources],
        "table_name string",
    )
    record_counts = (
        files.record_lines().groupBy("table_name").agg(F.count("*").alias("records"))
    )
    columns = files.headers.select(
        "table_name", F.explode("names").alias("column_name")
    ).distinct()
    has_file = F.count("column_name") > 0
    return (
        union_by_name([table_names, record_counts, columns])
        .groupBy("table_name")
        .agg(
            F.when(has_file, "OK").otherwise("MISSING").alias("status"),
            F.when(has_file, zero_if_null(F.sum("records"))).alias("row_count"),
            F.when(has_file, F.count("column_name")).cast("int").alias("column_count"),
        )
    )


def summarise_file_issues(
    files: DelimitedFiles, rejected_records: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Count each file's records, :func:`bad_records` and short records, and list its missing and extra columns."""
    columns_by_source_json = json.dumps(
        {source.name: source.schema.names for source in sources}
    )
    expected_columns = F.from_json(
        F.lit(columns_by_source_json), "map<string, array<string>>"
    )[F.col("table_name")]
    column_diffs = {
        "missing_columns": (expected_columns, "names"),
        "extra_columns": ("names", expected_columns),
    }
    headers = files.headers.select(
        "file_path",
        "table_name",
        *(
            F.array_join(F.sort_array(F.array_except(*pair)), ",").alias(name)
            for name, pair in column_diffs.items()
        ),
    )
    records = files.records().select(
        "file_path", (F.size("fields") < F.size("names")).alias("is_short")
    )
    return (
        union_by_name(
            [headers, records, rejected_records.select("file_path", "reason")]
        )
        .groupBy("file_path")
        .agg(
            F.max("table_name").alias("table_name"),
            F.count("is_short").alias("record_count"),
            F.count("reason").alias("bad_records"),
            F.count_if("is_short").alias("short_records"),
            *(F.max(name).alias(name) for name in column_diffs),
        )
    )


def bad_records(files: DelimitedFiles, sources: Sequence[Source]) -> DataFrame:
    """Return the records that a load would reject, with their location and reason, in one pass over all sources."""
    non_string_fields = {
        source.name: [
            field for field in source.schema if field.dataType != StringType()
        ]
        for source in sources
    }
    data_types = list(
        dict.fromkeys(
            field.dataType for fields in non_string_fields.values() for field in fields
        )
    )
    rules_by_source = {
        name: [
            {"column": field.name, "type_no": data_types.index(field.dataType)}
            for field in fields
        ]
        for name, fields in non_string_fields.items()
    }
    rules = F.transform(
        F.from_json(F.lit(json.dumps(rules_by_source)), _RULES_BY_SOURCE)[
            F.col("table_name")
        ],
        lambda rule: rule.withField(
            "place", (F.array_position("names", rule["column"]) - 1).cast("int")
        ),
    )
    raw_value = F.col("text")
    is_unparseable = F.coalesce(
        *[
            F.when(
                F.col("rule.type_no") == index, parse_as(raw_value, data_type).isNull()
            )
            for index, data_type in enumerate(data_types)
        ],
        F.lit(False),
    )
    record_columns = ("file_path", "line_no", "table_name", "line", "misshape")
    return (
        files.records(rules=rules)
        .select(
            *record_columns,
            "fields",
            F.posexplode_outer("rules").alias("rule_no", "rule"),
        )
        .withColumn(
            "text",
            with_pushdown_barrier(null_if_missing(F.get("fields", "rule.place"))),
        )
        .filter(F.isnotnull("misshape") | (raw_value.isNotNull() & is_unparseable))
        .groupBy(*record_columns)
        .agg(F.min_by("rule.column", "rule_no").alias("unfit_column"))
        .select("table_name", *get_error_columns())
        .select("file_path", "line_no", "table_name", "reason", "column_name", "line")
    )
