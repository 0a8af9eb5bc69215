"""Tests for the attention-based quality model: gradients, predictions and training data sampling."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import jobs, quality
from clickledger.llm.tables import read_table
from clickledger.llm.training import labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic spam for the tests.
SPAM_TEXT = " BUY!!! $$$ NOW!!!" * 20


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in quality._initial_weights(0).items()
    }
    features = rng.normal(0, 0.3, (7, len(weights["encoder"])))
    bag_offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides):
        scores = quality._ForwardPass(
            {**weights, **overrides}, features, bag_offsets
        ).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in (
        quality._ForwardPass(weights, features, bag_offsets).gradient(labels).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_attention_focuses_on_spam_passage(spark):
    rng = random.Random(6)
    texts = [
        generate_text(rng, rng.randint(20, 900))
        + SPAM_TEXT * (doc_id % 2)
        + generate_text(rng, 100)
        for doc_id in range(300)
    ]
    labels = make_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    model = quality.fit_quality_model(
        with_conflicting_columns(documents(spark, texts), "label", "draw", "score"),
        labels,
    )

    clean_text = generate_text(rng, 1_500)
    test_docs = documents(
        spark,
        [
            clean_text,
            clean_text,
            clean_text + SPAM_TEXT,
            generate_text(rng, 300_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    clean, duplicate, spam, long_clean, *edge_cases = (
        row[0]
        for row in test_docs.select(quality.assess_quality("text", model)).collect()
    )
    assert (
        clean == duplicate
        and min(clean.score, long_clean.score) > 0.9
        and spam.score < 0.3
    )
    assert sum(spam.attention) == pytest.approx(1) and sum(spam.attention[-2:]) > 0.5
    assert all(0 <= prediction.score <= 1 for prediction in edge_cases) and edge_cases[
        0
    ] == edge_cases[1] == (0, [1])


def test_held_out_accuracy(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("held_out")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .first()[0]
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    docs = [(doc_id, SPAM_TEXT) for doc_id in range(40)]
    labels = [(doc_id, 0, 1) for doc_id in held_out_ids]
    result = jobs.quality_scores(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    )
    assert collect_sorted_tuples(result) == [
        (doc_id, doc_id in held_out_ids, 0.5, 1) for doc_id in range(40)
    ]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, [f"{doc_id:010d}" for doc_id in range(100)] + ["x" * 500])
    labels = make_df(
        spark,
        [(doc_id, 1) for doc_id in range(200)] + [(None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    assert labelled_sample(docs, labels, 30, 10_000).count() == 30
    byte_limited_rows = collect_sorted_tuples(labelled_sample(docs, labels, 200, 205))
    assert len(byte_limited_rows) == 20 and byte_limited_rows == collect_sorted_tuples(
        labelled_sample(docs.repartition(5), labels, 200, 205)
    )


def test_empty_tables(spark, tmp_path):
    assert jobs.quality_scores(spark, write_tables(tmp_path)).collect() == []
