"""List folders and read and write small metadata files on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession

_FIRST_READ_BYTES = 1_024


class FileEntry(NamedTuple):
    """A file or folder found by :func:`list_folder`."""

    path: str
    name: str
    is_folder: bool
    size: int


class FileSignature(NamedTuple):
    """A file's size and modification time in milliseconds, used for change detection."""

    size: int
    modified: int


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _locate(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a listed path to the encoded URI that Spark's readers report for it."""
    return _locate(spark, path)[1].toUri().toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a folder. The path must exist."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(spark: SparkSession, paths: Iterable[str]) -> dict[str, FileSignature]:
    """Recursively list the visible, non-empty files in ``paths``. Spark parallelizes large listings."""
    patterns = [literal_path(path) for path in paths]
    if not patterns:
        return {}
    files_df = spark.read.format("binaryFile").load(patterns, recursiveFileLookup=True)
    rows = files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime)"
    ).collect()
    return {
        path: FileSignature(size, modified) for path, size, modified in sorted(rows)
    }


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file (gzipped if it ends in ``.gz``) without reading the whole file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        if path.endswith(".gz"):
            stream = getattr(spark._jvm, "java.util.zip.GZIPInputStream")(stream)
        buffer = b""
        while b"\n" not in buffer and (
            chunk := bytes(stream.readNBytes(_FIRST_READ_BYTES + len(buffer)))
        ):
            buffer += chunk
    finally:
        stream.close()
    return buffer.partition(b"\n")[0].removesuffix(b"\r").decode("utf-8-sig", "replace")


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's visible entries, sorted by name. A missing path gives no entries; a file gives its own."""
    fs, hadoop_path = _locate(spark, path)
    return (
        _get_visible_entries(fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_matches(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the visible files and folders that match a glob pattern, sorted by path."""
    fs, hadoop_path = _locate(spark, pattern)
    return _get_visible_entries(fs.globStatus(hadoop_path) or [])


def _get_visible_entries(statuses) -> list[FileEntry]:
    entries = []
    for index in range(len(statuses)):
        status = statuses[index]
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if not name.startswith((".", "_")):
            entries.append(FileEntry(path, name, status.isDirectory(), status.getLen()))
    return sorted(entries)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_scratch_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    fs, hadoop_path = _locate(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to ``destination``, which must not exist."""
    fs, hadoop_path = _locate(spark, destination)
    if fs.exists(hadoop_path):
        raise FileExistsError(destination)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_locate(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, path)
