"""Tests for the shared tokenization and span helpers."""

from __future__ import annotations

import itertools
import operator
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickledger.llm.spans import SPANS_TYPE, replace_spans, prefix_scan
from clickledger.llm.texts import NOT_WHITE_SPACE, iter_text_slices, split_words
from tests.llm.corpus import make_text_batch, make_df


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aA\0é \n", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = split_words(make_text_batch(texts), NOT_WHITE_SPACE)
    expected = [
        re.findall(r"[^ \n]+", (text or "").replace("A", "a")) for text in texts
    ]
    assert tokenized.offsets.tolist() == [0, *itertools.accumulate(map(len, expected))]
    flat_words = list(itertools.chain(*expected))
    hashes = tokenized.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_slices_respect_size_limit_without_splitting_texts():
    column = pa.array(["skipped", "ab", None, "cd", "a long text", "e"])[1:]
    slices = [
        text_slice.to_arrow().to_pylist() for text_slice in iter_text_slices(column, 4)
    ]
    assert slices == [[b"ab", b"", b"cd"], [b"a long text"], [b"e"]]


def test_prefix_scan_computes_running_totals(spark):
    arrays = [list(range(1, size)) for size in (1, 2, 3, 5, 9, 10, 300)]
    df = make_df(spark, [(array,) for array in arrays], "values array<int>")
    totals = [
        row[0]
        for row in df.select(prefix_scan(F.col("values"), operator.add)).collect()
    ]
    assert totals == [list(itertools.accumulate(array)) for array in arrays]


def test_overlapping_and_adjacent_spans_are_replaced_once(spark):
    rng = random.Random(0)
    text = "a😀\ufeffbé cdefgh"
    cases = [
        [tuple(sorted(rng.sample(range(len(text) + 1), 2))) for _ in range(i % 4)]
        for i in range(60)
    ]
    rows = [(text, spans) for spans in cases] + [(None, [(0, 1)]), ("kept", None)]
    result = make_df(spark, rows, f"text string, spans {SPANS_TYPE}")
    result = result.select(replace_spans(F.col("text"), F.col("spans"), "#"))

    def mask_spans(spans):
        return "".join(
            "#" if any(start <= pos < end for start, end in spans) else char
            for pos, char in enumerate(text)
        )

    expected = [re.sub("#+", "#", mask_spans(spans)) for spans in cases]
    assert [row[0] for row in result.collect()] == [*expected, None, "kept"]
