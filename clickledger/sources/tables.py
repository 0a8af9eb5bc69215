"""Read raw-layer Parquet tables and write job output tables."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.sources import filesystem
from clickledger.sources.schemas import RAW_SCHEMAS
from clickledger.sources.workspace import resolve_output_folder

_SMALL_INPUT_MAX_FILES = 64


def get_raw_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name``, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, name: str, among: Iterable[str] | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job.

    If ``among`` is given, read only the table's files that appear in that list of absolute paths.
    """
    path = get_raw_path(data_dir, name)
    schema = RAW_SCHEMAS[name]
    if among is None:
        df = spark.read.schema(schema).parquet(path)
    else:
        root = filesystem.qualify_path(spark, path)
        files = [
            filesystem.literal_path(file)
            for file in among
            if f"{file}/".startswith(f"{root}/")
        ]
        options = {} if filesystem.is_file(spark, root) else {"basePath": root}
        df = (
            spark.read.schema(schema).options(**options).parquet(*files)
            if files
            else create_inline_table(spark, [], schema)
        )
    # Loaded tables are partitioned by load_day, which only the clickstream declares as a column.
    return df if "load_day" in schema.names else df.drop("load_day")


def is_input_smaller_than(rows: DataFrame, threshold_bytes: int) -> bool:
    """Return whether ``rows`` is known to come from a few files with a total size below ``threshold_bytes``."""
    files = rows.inputFiles()
    sizes = (
        filesystem.get_size_bytes(rows.sparkSession, unquote(file)) for file in files
    )
    return 0 < len(files) <= _SMALL_INPUT_MAX_FILES and sum(sizes) < threshold_bytes


def make_staging_path(path: str) -> str:
    """Return a unique staging path next to ``path`` that is hidden from readers."""
    return f"{posixpath.dirname(path) or '.'}/_drafts/{uuid.uuid4().hex}"


def promote_staged_table(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a fully staged table to ``path``, archiving any existing table in the sibling ``_replaced`` folder."""
    if filesystem.exists(spark, path):
        _require_table(spark, path)
        parent, name = posixpath.split(path)
        filesystem.move(
            spark, path, f"{parent or '.'}/_replaced/{name}-{uuid.uuid4().hex}"
        )
    filesystem.move(spark, staging_path, path)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` and read it back. Raise if the path contains anything other than a table.

    The existing table stays readable until the new one is complete, and remains in place if the write fails.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    if filesystem.exists(spark, path):
        _require_table(spark, path)
        rows.write.parquet(
            staging_path := make_staging_path(path),
            partitionBy=list(partition_by) or None,
        )
        promote_staged_table(spark, staging_path, path)
    else:
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(filesystem.literal_path(path))


def _require_table(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, f"{path}/_SUCCESS"):
        for entry in filesystem.list_folder(spark, path):
            if not (
                entry.name.startswith("part-")
                or (entry.is_folder and "=" in entry.name)
            ):
                raise FileExistsError(
                    f"not replacing {path}: {entry.name} isn't part of a table that Spark wrote"
                )


def write_table(rows: DataFrame, path: str) -> int:
    """Replace the table at ``path`` and return its new row count."""
    return replace_table(rows, path).count()


def store(
    rows: DataFrame,
    target: str | None,
    layer: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the table ``target/layer/name`` and read it back."""
    path = f"{resolve_output_folder(rows.sparkSession, target)}/{layer}/{name}"
    return replace_table(rows, path, partition_by).select(*rows.columns)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small config or metadata DataFrame that is embedded in the query plan and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
