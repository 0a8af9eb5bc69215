"""Tests for conditional random field (CRF) marginals against brute force, and for toxicity spans and scores."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from clickledger.llm import crf, jobs, toxicity
from clickledger.llm.spans import SPANS_TYPE
from clickledger.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import collect_sorted_tuples

# Synthetic insults for the tests.
INSULTS = ["grubnix", "vrashlet", "vrashlor", "vrashlum", "zorp"]


def assess_texts(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts)
        .select(toxicity.assess_toxicity("text", model))
        .collect()
    ]


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    offsets = np.array([0, 0, 1, 3, 3, 10, 21, 21])
    emissions = np.random.default_rng(1).normal(0, 2, offsets[-1])
    unary_marginals, pairwise_marginals = crf.marginals(emissions, coupling, offsets)
    for start, end in itertools.pairwise(np.unique(offsets)):
        tags = np.array(list(itertools.product([0, 1], repeat=end - start)))
        pairs = tags * np.pad(tags[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(tags @ emissions[start:end] + coupling * pairs.sum(axis=1))
        assert unary_marginals[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pairwise_marginals[start:end] == pytest.approx(
            weights @ pairs / weights.sum()
        )


def test_marginals_are_numerically_stable_on_long_sequence_with_extreme_scores():
    emissions = np.tile([900.0, 900.0, -900.0], 100_000)
    assert np.allclose(
        crf.marginals(emissions, 5.0, np.array([0, len(emissions)]))[0], emissions > 0
    )


def test_model_learns_toxic_spans_from_document_labels(spark):
    rng = random.Random(7)
    texts = [
        f"{generate_text(rng, 40)} {rng.choice(INSULTS) * (doc_id % 4 == 0)} {generate_text(rng, 40)}"
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (400, 0),
        (401, None),
        (0, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None, "zorp"]), "label", "spans", "cue"
    )
    model = toxicity.fit_toxicity_model(
        toxicity.project_labels(docs, make_df(spark, labels, "doc_id long, label int"))
    )

    long_text = generate_text(rng, 250_000)
    test_texts = [
        "😀 ré Grubnix, zorp! bada zorp",
        "bako vrashlik dila",
        long_text,
        f"{long_text} zorp",
        *EDGE_CASE_TEXTS,
    ]
    toxic, unseen_variant, long_clean, long_toxic, *edge_cases = assess_texts(
        spark, model, test_texts
    )
    assert toxic.score > 0.9 and [
        test_texts[0][start:end] for start, end in toxic.spans
    ] == ["Grubnix, zorp", "zorp"]
    assert unseen_variant.spans == [(5, 13)]
    assert (
        long_toxic.spans == [(len(long_text) + 1, len(long_text) + 5)]
        and long_toxic.score > long_clean.score
    )
    assert all(
        prediction.score < 0.5 and not prediction.spans
        for prediction in (long_clean, *edge_cases)
    )


def test_model_learns_context_from_span_labels(spark):
    rng, rows = random.Random(8), []
    for i in range(300):
        prefix = generate_text(rng, 10) + " "
        phrase = "you toad" if i % 2 else "pond toad"
        spans = [(len(prefix) + 4, len(prefix) + 8)] if i % 2 else None
        rows.append((f"{prefix}{phrase} {generate_text(rng, 10)}", spans))
    model = toxicity.fit_toxicity_model(
        make_df(spark, [*rows, (None, None)], f"text string, spans {SPANS_TYPE}")
    )
    assert [
        prediction.spans
        for prediction in assess_texts(spark, model, ["ba you toad", "ba pond toad"])
    ] == [[(7, 11)], []]


def test_held_out_precision_and_recall(spark, large_sample_dir):
    scored_df = jobs.toxicity_scores(spark, large_sample_dir).join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_tuples(scored_df.filter("held_out"), "toxic", "predicted")
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fp) >= 0.95 and tp / (tp + fn) >= 0.9


def test_job_handles_empty_labels_and_documents(spark, tmp_path):
    assert jobs.toxicity_scores(spark, write_tables(tmp_path)).collect() == []
    result = jobs.toxicity_scores(
        spark, write_tables(tmp_path, documents=[(1, "zorp " * 500), (2, None)])
    )
    assert collect_sorted_tuples(result, "doc_id", "predicted", "spans") == [
        (1, 0, []),
        (2, 0, []),
    ]
