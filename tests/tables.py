"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import csv, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger.operators.facts import fact_touchpoints
from clickledger.operators.staging import stage_ad_events
from clickledger.plans import sql
from clickledger.sources.schemas import RAW_SCHEMAS
from clickledger.sources.tables import get_raw_path


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _make_arrow_table(table_name: str, rows: Sequence[dict] | str) -> pa.Table:
    schema = to_arrow_schema(RAW_SCHEMAS[table_name])
    if isinstance(rows, str):
        csv_text = "\n".join(line.strip() for line in rows.strip().splitlines())
        options = csv.ConvertOptions(
            column_types=schema, null_values=[""], strings_can_be_null=True
        )
        rows = csv.read_csv(
            pa.py_buffer(csv_text.encode()), convert_options=options
        ).to_pylist()
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_table(
    spark: SparkSession, table_name: str, rows: Sequence[dict] | str
) -> DataFrame:
    """Build a raw table from dicts or CSV text with a header. Omitted columns are null."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), RAW_SCHEMAS[table_name]
    )


def make_click_fact(spark: SparkSession, rows: Sequence[dict] | str) -> DataFrame:
    """Build the click fact table from raw ad events."""
    return fact_touchpoints(stage_ad_events(make_raw_table(spark, "ad_events", rows)))


def write_raw_tables(directory: Path, **tables: Sequence[dict] | str) -> str:
    """Write all raw tables to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for table_name in RAW_SCHEMAS:
        parquet.write_table(
            _make_arrow_table(table_name, tables.get(table_name, [])),
            get_raw_path(str(directory), table_name),
        )
    return str(directory)


def write_files(directory: Path, files: dict[str, Sequence[str]]) -> str:
    """Write text files from a mapping of path to lines, compressing those that end in ``.gz``."""
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(directory)


def make_archive_rows(files: dict[str, Sequence[str]]) -> list[dict]:
    """Build ``landing_lines`` rows from a mapping of file path to lines."""
    return [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def query(data_dir: str, statement: str) -> list[dict]:
    """Run SQL in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in RAW_SCHEMAS:
            path = Path(get_raw_path(data_dir, table_name))
            files = [
                str(file)
                for file in ([path] if path.is_file() else path.rglob("*.parquet"))
            ]
            empty_relation = connection.from_arrow(_make_arrow_table(table_name, []))
            relation = (
                connection.read_parquet(
                    files, hive_partitioning=True, union_by_name=True
                )
                if files
                else empty_relation
            )
            relation.select(*RAW_SCHEMAS[table_name].names).create_view(table_name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(values: Iterable) -> list:
    return [(value is not None, value) for value in values]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so floating-point error doesn't change which rows are compared."""

    def sort_key(row: tuple) -> list:
        return [
            *_nulls_first_key(
                None if isinstance(value, float) else value for value in row
            ),
            *_nulls_first_key(row),
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows are equal as multisets, comparing floats with a relative tolerance and other values exactly."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` matches the output of the SQL definition ``query_name`` on the same tables."""
    expected = query(data_dir, sql.build_query(query_name))
    assert not expected or set(expected[0]) == set(result_df.columns)
    try:
        assert_same_rows(
            result_df.collect(),
            [tuple(row[column] for column in result_df.columns) for row in expected],
        )
    except AssertionError as error:
        error.add_note(f"{query_name} over {data_dir}")
        raise
