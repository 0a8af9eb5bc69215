"""Tests for each corpus pipeline stage on documents with known outcomes. Spam and credentials are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clickledger.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_text,
    make_df,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import collect_sorted_tuples

RNG = random.Random(13)
CLEAN_TEXTS = [generate_text(RNG, RNG.randint(60, 300)) for _ in range(60)]
SPAM_TEXTS = ["!! ".join(generate_text(RNG, 80).upper().split()) for _ in range(30)]
ITEM = generate_text(RNG, 30)
AROUND_SECRET = generate_text(RNG, 200)
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1] + " bada",
    f"{generate_text(RNG, 80)} {ITEM}",
    f"{AROUND_SECRET} password=hunter22",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    docs = [
        (doc_id, text, "en", "made up", len(text))
        for doc_id, text in enumerate(CLEAN_TEXTS + SPAM_TEXTS + INJECTED_TEXTS)
    ]
    labels = [
        (doc_id, int(doc_id < len(CLEAN_TEXTS)), 0)
        for doc_id in range(len(CLEAN_TEXTS + SPAM_TEXTS))
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        labels=labels,
        benchmark=[(1, ITEM)],
    )


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, data_dir, tmp_path
):
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    injected_ids_by_stage = {
        "quality": [90, 91, 92, 93],
        "near_duplicates": [92, 93],
        "decontamination": [93],
        "secrets": [93],
    }
    for stage, remaining_ids in injected_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{tmp_path}/{stage}")
        assert (
            stage_df.columns == list(SCHEMAS["documents"])
            and stage_df.filter("n_chars != length(text)").isEmpty()
        )
        assert collect_sorted_tuples(stage_df, "doc_id") == [
            (doc_id,) for doc_id in [*range(len(CLEAN_TEXTS)), *remaining_ids]
        ]
    decoded_df = tokens_df.select(
        "doc_id", bpe.decode("token_ids", bpe.load_vocabulary())
    )
    assert collect_sorted_tuples(decoded_df) == [
        *enumerate(CLEAN_TEXTS),
        (93, f"{AROUND_SECRET} password=[SECRET]"),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, data_dir, name, stage
):
    long_text = generate_text(random.Random(14), 250_000)
    rows = [
        (None, CLEAN_TEXTS[0], None),
        (-1, long_text, 1),
        (-2, CLEAN_TEXTS[1], 1),
        (-2, CLEAN_TEXTS[1], 1),
    ]
    rows += [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs = make_df(spark, rows, "doc_id long, text string, n_chars long")
    docs = with_conflicting_columns(
        docs, "score", "kept", "contamination", "secrets", "token_ids", "_lookup_doc_id"
    )
    result = stage(spark, docs, data_dir)
    doc_ids = [row.doc_id for row in result.collect()]
    assert {None, -1} <= set(doc_ids) and doc_ids.count(-2) == (
        1 if name == "near_duplicates" else 2
    )
    assert name == "quality" or set(range(len(EDGE_CASE_TEXTS))) <= set(doc_ids)
    assert name == "tokens" or (
        result.dtypes == docs.dtypes
        and set(collect_sorted_tuples(result)) <= set(collect_sorted_tuples(docs))
    )
    assert stage(spark, docs.limit(0), data_dir).collect() == []
