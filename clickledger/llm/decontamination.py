"""Detect benchmark contamination in training documents using a per-shard FM-index.

Each task indexes the words of a few megabytes of documents at a time, runs a backward search for every
benchmark window (word n-gram), locates the matches and merges them into removal spans. Documents are never
shuffled, so neither duplicates nor widely quoted passages can create a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_reduce,
    to_lists,
)
from clickledger.llm.fm_index import FMIndex
from clickledger.llm.spans import SPANS_TYPE, bind, replace_spans, prefix_scan
from clickledger.llm.texts import (
    ALPHANUMERIC,
    Texts,
    map_texts,
    iter_text_slices,
    split_words,
    to_struct_array,
)
from clickledger.sources.workspace import checkpoint_to_parquet

WINDOW_WORDS = 13
# A document is contaminated if matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_DOCUMENT_SEPARATOR = 1
_HITS_TYPE = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {SPANS_TYPE}, word_spans: {SPANS_TYPE}>"


class _WindowIndex(NamedTuple):
    """The distinct windows ``words[end - length : end]`` in a benchmark block, and the items containing each."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: pa.ListArray
    item_ids: pa.Array


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    output: str = "contamination",
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add a struct column ``output`` describing the overlap of ``text`` with the benchmark's (item_id, text) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The fields are ``n_words``;
    ``n_hit``, the number of words covered by a matching window; ``item_ids``, distinct and sorted as strings;
    ``spans``, the merged matches as code point offsets; and ``contaminated``, whose threshold is inclusive.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Duplicate items
    count once; an item with a null id still matches but isn't listed. Each row is evaluated independently and in
    full. An existing ``output`` column is replaced and others are preserved. Empty input produces empty output.

    The benchmark is sent to tasks in blocks of about ``block_bytes``. Each block costs one pass over ``docs``.
    """
    result = F.col(output)
    for block_idx, windows in enumerate(
        _iter_window_indexes(benchmark, window_words, block_bytes)
    ):
        hits = map_texts(
            "text",
            lambda texts, windows=windows: _search_shard(texts, windows),
            _HITS_TYPE,
            shard_bytes,
        )
        if block_idx:
            docs = checkpoint_to_parquet(docs)
            hits = _merge_hits(result, hits)
        docs = docs.withColumn(output, hits)
    contaminated = (result["n_hit"] > 0) & (
        words_per_hit * result["n_hit"] >= result["n_words"]
    )
    return docs.withColumn(
        output, result.dropFields("word_spans").withField("contaminated", contaminated)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False, **options: int
) -> DataFrame:
    """Drop contaminated documents, preserving the input columns. ``options`` go to :func:`with_contamination`.

    If ``cut_spans`` is set, also remove any matched spans from the ``text`` of the remaining documents.
    """
    temp_col = "_" + max(docs.columns, key=len)
    clean_docs = with_contamination(docs, benchmark, temp_col, **options).filter(
        ~F.col(f"`{temp_col}`.contaminated")
    )
    if cut_spans:
        clean_docs = clean_docs.withColumn(
            "text", replace_spans(F.col("text"), F.col(f"`{temp_col}`.spans"))
        )
    return clean_docs.drop(temp_col)


def _iter_window_indexes(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_WindowIndex]:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    n_blocks = (
        items.agg(F.sum(F.octet_length(F.concat_ws(",", "*")))).first()[0] or 0
    ) // block_bytes + 1
    for block in range(n_blocks):
        yield _build_window_index(
            items.filter(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block)
            .distinct()
            .toArrow(),
            window_words,
        )


def _build_window_index(items: pa.Table, window_words: int) -> _WindowIndex:
    parts = [
        split_words(texts, ALPHANUMERIC)
        for texts in iter_text_slices(items["text"].combine_chunks())
    ]
    n_words = np.concatenate(
        [np.zeros(0, np.int64), *(np.diff(part.offsets) for part in parts)]
    )
    hashes = np.concatenate(
        [np.zeros(0, np.uint64), *(part.hashes() for part in parts)]
    )
    encoded = pa.array(hashes).dictionary_encode()
    words = encoded.indices.to_numpy()

    width = np.minimum(n_words, window_words)
    n_windows = (n_words - width + 1) * (n_words > 0)
    ends = ranges(lengths_to_offsets(n_words)[:-1] + width, n_windows)
    lengths = np.repeat(width, n_windows)
    ngrams = np.stack(
        [
            np.where(lag < lengths, words[(ends - 1 - lag).clip(0)], -1)
            for lag in range(window_words)
        ]
    )
    _, unique_idx, window_idx = np.unique(
        ngrams, axis=1, return_index=True, return_inverse=True
    )

    item_ids = items["item_id"].drop_null().unique().sort()
    item = np.repeat(
        compute.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy(), n_windows
    )
    window_idx, item = np.divmod(
        np.unique((window_idx * len(item_ids) + item)[item >= 0]), max(len(item_ids), 1)
    )
    items_by_window = to_lists(
        item, np.searchsorted(window_idx, np.arange(len(unique_idx) + 1))
    )
    return _WindowIndex(
        encoded.dictionary,
        words,
        ends[unique_idx],
        lengths[unique_idx],
        items_by_window,
        item_ids,
    )


def _search_shard(texts: Texts, windows: _WindowIndex) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC)
    encoded = pa.array(words.hashes()).dictionary_encode()
    first_symbol = _DOCUMENT_SEPARATOR + 1
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + first_symbol,
            words.offsets[1:],
            _DOCUMENT_SEPARATOR,
        )
    )
    shard_word_ids = (
        compute.index_in(windows.vocabulary, encoded.dictionary)
        .fill_null(-first_symbol)
        .to_numpy()
    )
    window_idx, positions = index.search(
        shard_word_ids[windows.words] + first_symbol, windows.ends, windows.lengths
    )

    order = np.argsort(positions)
    window_idx = window_idx[order]
    positions = positions[order]
    text_range = np.arange(len(words.offsets))
    text_idx = np.searchsorted(words.offsets + text_range, positions, "right") - 1
    max_end = np.maximum.accumulate(positions + windows.lengths[window_idx])
    is_span_start = positions > np.append(-1, max_end[:-1])
    start_word = (positions - text_idx)[is_span_start]
    end_word = (max_end - text_idx)[np.roll(is_span_start, -1)]
    span_offsets = np.searchsorted(text_idx[is_span_start], text_range)
    text_start = words.offsets[text_idx[is_span_start]]
    return to_struct_array(
        n_words=np.diff(words.offsets),
        n_hit=segment_reduce(np.add, end_word - start_word, span_offsets),
        item_ids=_items_per_text(text_idx, window_idx, windows, text_range),
        spans=texts.spans(words.starts[start_word], words.ends[end_word - 1]),
        word_spans=to_lists(
            to_struct_array(start=start_word - text_start, end=end_word - text_start),
            span_offsets,
        ),
    )


def _items_per_text(
    text_idx: np.ndarray,
    window_idx: np.ndarray,
    windows: _WindowIndex,
    text_range: np.ndarray,
) -> pa.ListArray:
    text_idx, window_idx = np.divmod(np.unique(text_idx << 32 | window_idx), 1 << 32)
    item_idx, offsets = from_lists(windows.items.take(window_idx))
    text_idx, item_idx = np.divmod(
        np.unique(text_idx[segment_ids(offsets)] << 32 | item_idx), 1 << 32
    )
    return to_lists(
        windows.item_ids.take(item_idx), np.searchsorted(text_idx, text_range)
    )


def _merge_hits(left: Column, right: Column) -> Column:
    """Combine the hits from two benchmark blocks, merging spans whose words overlap or are adjacent."""

    def concat_field(field: str) -> Column:
        return F.concat(left[field], right[field]).alias(field)

    def merge(inputs: Column) -> Column:
        def is_span_start(i: Column) -> Column:
            gap = (
                F.get(inputs["ordered"], i)["word_spans"]["start"]
                - F.get(inputs["reach"], i - 1)["word_spans"]
            )
            return gap.isNull() | (gap > 0)

        def merge_spans(field: str) -> Column:
            return F.zip_with(
                F.filter(inputs["ordered"], lambda _, i: is_span_start(i)),
                F.filter(inputs["reach"], lambda _, i: is_span_start(i + 1)),
                lambda first, last: F.struct(
                    first[field]["start"].alias("start"), last[field].alias("end")
                ),
            ).alias(field)

        n_hit = F.aggregate(
            merge_spans("word_spans"),
            F.lit(0),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return F.struct(
            inputs["n_words"],
            n_hit,
            inputs["item_ids"],
            merge_spans("spans"),
            merge_spans("word_spans"),
        )

    span_fields = ("word_spans", "spans")
    sorted_hits = F.sort_array(F.arrays_zip(*map(concat_field, span_fields)))
    ends = F.transform(
        sorted_hits,
        lambda hit: F.struct(
            *(hit[field]["end"].alias(field) for field in span_fields)
        ),
    )
    merge_inputs = F.struct(
        left["n_words"].alias("n_words"),
        F.sort_array(F.array_distinct(concat_field("item_ids"))).alias("item_ids"),
        sorted_hits.alias("ordered"),
        prefix_scan(ends, F.greatest).alias("reach"),
    )
    return bind(merge_inputs, merge).cast(_HITS_TYPE)
