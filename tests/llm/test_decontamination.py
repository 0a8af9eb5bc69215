"""Tests for FM-index search and contamination detection against a brute-force scan."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import jobs
from clickledger.llm.decontamination import decontaminate, with_contamination
from clickledger.llm.fm_index import FMIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    make_df,
    with_conflicting_columns,
    words,
    write_tables,
)
from tests.tables import collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items):
    def tokenize(text):
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        item_words = [match[0] for match in tokenize(item_text)]
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + 13]), set()
            ).add(item_id)
    matches = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    doc_words = [match[0] for match in matches]
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(doc_words) - length + 1):
            if item_ids := item_ids_by_ngram.get(
                tuple(doc_words[start : start + length])
            ):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    starts = [
        matches[pos].start()
        for pos in sorted(hit_positions)
        if pos - 1 not in hit_positions
    ]
    ends = [
        matches[pos].end()
        for pos in sorted(hit_positions)
        if pos + 1 not in hit_positions
    ]
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids)),
        list(zip(starts, ends)),
        0 < 20 * len(hit_positions) >= len(doc_words),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 5]), max_size=150),
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 2, 2, 3, 5, 9]), min_size=1, max_size=4),
        min_size=1,
        max_size=8,
    ),
)
def test_fm_index_finds_all_occurrences(text, patterns):
    lengths = np.array([len(pattern) for pattern in patterns])
    matches = FMIndex(np.array(text, int)).search(
        np.concatenate(patterns), np.cumsum(lengths), lengths
    )
    assert sorted(zip(*matches)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@pytest.fixture(scope="module")
def case():
    rng = random.Random(3)
    words_a, words_b = words(rng, 30), words(rng, 14)
    items = [
        (10, " ".join(words_a)),
        (9, " ".join(words_a[10:] + words_b)),
        (2, "Short, ítem!"),
        (2, "Short, ítem!"),
    ]
    items += [(None, "nameless"), (4, None), (5, "?!"), (6, "la " * 20)]
    texts = [
        f"😀 {generate_text(rng, 40)} {', '.join(words_a[3:20]).title()} {generate_text(rng, 40)}",
        " ".join(words_a + words_b),
        " ".join(words_a[:12]),
        " ".join(words_a[12:20]),
        "short ítem" + " x" * 38,
        "short ítem" + " x" * 39,
        "short ÍTEM nameless short-ítem nameless",
        "la " * 5_000,
        f"{generate_text(rng, 50_000)} {' '.join(words_b)}",
        *EDGE_CASE_TEXTS,
    ]
    return texts + texts[:2], items


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_contamination_matches_brute_force_for_any_shard_and_block_size(
    spark, case, options
):
    texts, items = case
    docs = with_conflicting_columns(documents(spark, texts), "contamination", "n_words")
    result = (
        with_contamination(docs, make_df(spark, items, ITEMS_SCHEMA), **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.contamination) for row in result] == [
        brute_force_contamination(text, items) for text in texts
    ]
    assert {row.n_words for row in result} == {"mine"}


def test_drops_contaminated_documents_and_optionally_removes_spans(spark):
    docs = with_conflicting_columns(
        documents(spark, ["the leak", "x " * 40 + "The Leak.", None]), "contamination"
    )
    items = make_df(spark, [(1, "the leak")], ITEMS_SCHEMA)
    assert collect_sorted_tuples(decontaminate(docs, items)) == [
        (1, "x " * 40 + "The Leak.", "mine"),
        (2, None, "mine"),
    ]
    assert collect_sorted_tuples(
        decontaminate(docs, items, cut_spans=True), "text"
    ) == [(None,), ("x " * 40 + ".",)]
    assert "Exchange" not in get_executed_plan(decontaminate(docs, items))


def test_empty_tables(spark):
    assert collect_sorted_tuples(
        decontaminate(documents(spark, ["kept"]), make_df(spark, [], ITEMS_SCHEMA))
    ) == [(0, "kept")]
    assert (
        decontaminate(
            documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_job_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, "a b c"), (2, None)], benchmark=[(9, "a"), (10, "b")]
    )
    assert collect_sorted_tuples(jobs.benchmark_contamination(spark, data_dir)) == [
        (1, 3, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), False),
    ]
