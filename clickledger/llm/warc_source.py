"""Spark data source for WARC archives, registered as ``warc``.

Each row is one WARC record. The reader bin-packs files into partitions, pushes down predicates on header columns,
and decodes a content block only if the record passes the filters and the schema includes ``http_head`` or
``payload``. Paths can be local or any URI supported by pyarrow, and must be accessible from every executor.
"""

from __future__ import annotations

import heapq
import io
import operator
import os
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger.llm import warc_format
from clickledger.session import set_active_session

# Maps column names to their WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "file": "string",
    "other_headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
}
PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20
COMPRESSION_LEVEL = 1

_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(COLUMN_TYPES)
) -> DataFrame:
    """Read records from a ``.warc`` or ``.warc.gz`` file, or recursively from a directory of them.

    Spark does not prune columns for Python data sources, so pass ``columns`` to avoid reading payloads. Missing
    headers are null, a directory without archives yields no rows, and a corrupt file fails the read. Enables
    ``spark.sql.python.filterPushdown.enabled`` on the session, because Spark rejects the source otherwise.
    """
    _register(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format(WarcSource.name()).option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    return reader.schema(_ddl(columns)).load(path)


def write_warc(
    df: DataFrame,
    path: str,
    file_bytes: int = FILE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Append records to the directory ``path`` as gzip files of about ``file_bytes`` (uncompressed at ``level`` 0).

    Only columns in ``COLUMN_TYPES`` are written; missing or null ones are omitted from the record. Files are
    committed only after every task succeeds, so retries after executor loss do not produce duplicates.
    """
    _register(df.sparkSession)
    output_df = df.select(*(name for name in COLUMN_TYPES if name in df.columns))
    output_df.write.format(WarcSource.name()).options(
        fileBytes=file_bytes, level=level
    ).mode("append").save(path)


class WarcSource(api.DataSource):
    """WARC data source.

    Requires ``path``. Read options: ``partitionBytes``, ``minPartitions``. Write options: ``fileBytes``, ``level``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _ddl(COLUMN_TYPES)

    def reader(self, schema: StructType) -> WarcReader:
        read_options = int(self.options.get("partitionBytes", PARTITION_BYTES)), int(
            self.options.get("minPartitions", 1)
        )
        return WarcReader(self.options["path"], schema, *read_options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or choose a new folder"
            )
        write_options = int(self.options.get("fileBytes", FILE_BYTES)), int(
            self.options.get("level", COMPRESSION_LEVEL)
        )
        return WarcWriter(self.options["path"], *write_options)


class WarcReader(api.DataSourceReader):
    """Assigns whole files to partitions. Files are not splittable because a payload can look like a record."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, min_partitions: int
    ) -> None:
        self.store, self.path = _locate(path)
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.filters += [
            predicate for predicate in filters if _reads_only_headers(predicate)
        ]
        return [
            predicate for predicate in filters if not _reads_only_headers(predicate)
        ]

    def partitions(self) -> list[api.InputPartition]:
        files = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        target_partitions = max(
            self.min_partitions,
            -(-sum(file.size for file in files) // self.partition_bytes),
        )
        partition_heap = [
            (0, index, [])
            for index in range(max(1, min(target_partitions, len(files))))
        ]
        for file in files:
            size, index, paths = partition_heap[0]
            paths.append(file.path)
            heapq.heapreplace(partition_heap, (size + file.size, index, paths))
        return [api.InputPartition(paths) for _, _, paths in partition_heap]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._wanted_records, partition.value)):
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _archives(self) -> list[fs.FileInfo]:
        root = self.store.get_file_info(self.path)
        if root.is_file:
            return [root]
        return [
            file
            for file in self.store.get_file_info(
                fs.FileSelector(self.path, recursive=True)
            )
            if file.is_file
            and file.path.endswith((".warc", ".warc.gz"))
            and not file.base_name.startswith((".", "_"))
        ]

    def _wanted_records(self, path: str) -> Iterator[dict]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        with self.store.open_input_file(path) as file:
            try:
                for headers, read_block in warc_format.read_records(
                    io.BufferedReader(file, _BATCH_BYTES)
                ):
                    row = {
                        column: headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(
                        content_length=int(headers.pop("content-length")),
                        file=path,
                        other_headers=headers,
                    )
                    if not all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self.filters
                    ):
                        continue
                    if needs_block and (row["content_type"] or "").startswith(
                        "application/http"
                    ):
                        row["http_head"], row["payload"] = warc_format.split_http(
                            read_block()
                        )
                    elif needs_block:
                        row["payload"] = read_block()
                    yield row
            except warc_format.CORRUPTION_ERRORS as error:
                raise ValueError(f"{path}: {error}") from error


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden, uniquely named staging files per task attempt. Commit renames those of successful attempts."""

    def __init__(self, path: str, file_bytes: int, level: int) -> None:
        self.store, self.folder = _locate(path)
        self.file_bytes, self.level = file_bytes, level
        self.store.create_dir(self.folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        staged = _StagedFiles([])
        for first_record in records:
            staged.names.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}"
            )
            with self.store.open_output_stream(
                f"{self.folder}/_{staged.names[-1]}", None, _BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return staged

    def commit(self, messages: list[_StagedFiles]) -> None:
        names = [name for staged in messages for name in staged.names]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: self.store.move(
                        f"{self.folder}/_{name}", f"{self.folder}/{name}"
                    ),
                    names,
                )
            )

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        for staged in filter(None, messages):
            for name in staged.names:
                self.store.delete_file(f"{self.folder}/_{name}")

    def _encode(self, row: dict) -> bytes:
        known_headers = [
            (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
        ]
        headers = {
            name: value
            for name, value in [*known_headers, *(row.get("other_headers") or [])]
            if value is not None
        }
        head = b"" if row.get("http_head") is None else row["http_head"] + b"\r\n\r\n"
        record = warc_format.format_record(headers, head + (row.get("payload") or b""))
        return warc_format.gzip_member(record, self.level) if self.level else record


def _register(spark: SparkSession) -> None:
    set_active_session(spark)
    spark.dataSource.register(WarcSource)


def _ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)


def _reads_only_headers(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _reads_only_headers(predicate.child)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    )
    return is_supported and ".".join(predicate.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
        "file",
    )


def _evaluate_predicate(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
