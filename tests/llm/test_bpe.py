"""Tests for BPE encoding and decoding, using the tokenizers library as a reference."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import parquet
from tokenizers import Tokenizer

from clickledger.llm import bpe, jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_text_batch,
    generate_text,
    make_df,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import collect_sorted_tuples

TEXT_FRAGMENTS = [*"'stS  \n\u00a0\x1caé7½!😀", "re", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_handles_word_boundaries_and_added_tokens(
    vocabulary, library_ids, texts
):
    assert bpe.encode_texts(make_text_batch(texts), vocabulary).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_encode_matches_reference_across_unicode_ranges(vocabulary, library_ids):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x40000, 7),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert bpe.encode_texts(make_text_batch([text]), vocabulary).to_pylist() == [
        library_ids(text)
    ]


def test_tied_pairs_merge_left_to_right_within_each_text(vocabulary, library_ids):
    texts = [
        unit * count for unit in ("a", "0", "ab", "=", " ") for count in range(40)
    ] + ["<|endof", "text|>"]
    assert bpe.encode_texts(make_text_batch(texts), vocabulary).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_token_digests_match_reference_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path, library_ids
):
    sample = parquet.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[
        :150
    ]
    texts = [
        *sample,
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(random.Random(0), 60_000),
    ]

    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = (text or "").encode()
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )

    result = jobs.token_digests(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_tuples(result) == [
        build_expected_row(*row) for row in enumerate(texts)
    ]


def test_decode_handles_edge_case_ids(spark, vocabulary, library_ids):
    hello_ids = library_ids("hello")
    truncated_ids = library_ids("😀")[:1]
    rows = [
        (None,),
        ([],),
        ([-1, *hello_ids, None, 10**6],),
        (truncated_ids,),
        ([50256, *hello_ids],),
    ]
    decoded_cols = [
        bpe.decode("ids", vocabulary, skip_special_tokens)
        for skip_special_tokens in (False, True)
    ]
    result = make_df(spark, rows, "ids array<int>").select(*decoded_cols)
    assert list(map(tuple, result.collect())) == [
        ("", ""),
        ("", ""),
        ("hello", "hello"),
        ("\ufffd", "\ufffd"),
        ("<|endoftext|>hello", "hello"),
    ]


def test_encode_handles_empty_input_and_preserves_other_columns(spark, vocabulary):
    assert documents(spark, []).select(bpe.encode("text", vocabulary)).collect() == []
    docs = with_conflicting_columns(documents(spark, ["a"]), "ids").withColumn(
        "tokens", bpe.encode("text", vocabulary)
    )
    assert collect_sorted_tuples(docs) == [(0, "a", "mine", [64])]


def test_load_vocabulary_rejects_non_byte_level_models():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
