"""Utilities for processing text columns with NumPy in size-bounded slices, including word tokenization."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from pyspark.sql.udf import UserDefinedFunction

from clickledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    ranges,
    to_lists,
)

# A task's working memory is a small multiple of this size or of its longest text, whichever is larger.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_WHITE_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """A batch of texts stored as concatenated UTF-8 bytes with offsets."""

    data: bytes
    offsets: np.ndarray

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted, non-empty byte ranges to per-text lists of (start, end) code point offsets."""
        continuation_positions = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )

        def to_char_offsets(positions: np.ndarray) -> np.ndarray:
            return positions - np.searchsorted(continuation_positions, positions)

        span_offsets = np.searchsorted(starts, self.offsets)
        base = np.repeat(to_char_offsets(self.offsets[:-1]), np.diff(span_offsets))
        return to_lists(
            to_struct_array(
                start=to_char_offsets(starts) - base, end=to_char_offsets(ends) - base
            ),
            span_offsets,
        )


class Words(NamedTuple):
    """Tokenized texts, with each word stored as a byte range of the ASCII-lowercased ``data``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def prefixes(self, length: int) -> np.ndarray:
        """Pack the first ``length`` bytes (at most eight) of each word into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across machines."""
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8) + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_word_ids = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_chunk_counts)
        chunk_offsets = 8 * ranges(1, extra_chunk_counts)
        chunks = self._load(
            self.starts[word_ids] + chunk_offsets,
            np.minimum(lengths[word_ids] - chunk_offsets, 8),
        )
        hashes[long_word_ids] += np.add.reduceat(
            mix64(chunks ^ mix64(chunk_offsets)),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
        return hashes

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=1
        )
        return sliding_windows[positions] & _LOW_BYTES[lengths]


def split_words(texts: Texts, byte_mask: bytes) -> Words:
    """Tokenize each text into maximal runs of the bytes in ``byte_mask`` (see :func:`build_byte_mask`)."""
    in_word = np.frombuffer(b"\0" + texts.data.translate(byte_mask) + b"\0", bool)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    return Words(
        texts.data.lower(), starts, ends, np.searchsorted(starts, texts.offsets)
    )


def slice_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of sequences totalling at most ``max_size`` elements. An oversized sequence gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[Texts]:
    """Yield consecutive slices of about ``slice_bytes`` without splitting any text. Nulls become empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    for start, end in slice_bounds(offsets, slice_bytes):
        yield Texts(
            data[offsets[start] : offsets[end]].to_pybytes(),
            offsets[start : end + 1] - offsets[start],
        )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_texts(
    text: Column | str,
    func: Callable[[Texts], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column, producing one value per text."""
    return text_udf(func, result_type, slice_bytes)(text)


def text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, slice_bytes: int
) -> UserDefinedFunction:
    """Build an Arrow UDF that applies ``func`` to each slice of a batch (see :func:`iter_text_slices`).

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless it is already configured. A task holds
    several copies of a batch, so batches of 10,000 long texts would use too much memory.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        results = [
            func(texts).cast(arrow_type)
            for texts in iter_text_slices(batch, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)
