"""Tests for scorecard models, evaluated on holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickledger.operators.scorecards import INTERCEPT, apply_scorecard, fit_scorecard
from clickledger.plans import scoring
from clickledger.sources.tables import create_inline_table
from tests import awkward_data
from tests.tables import (
    assert_same_rows,
    query,
    collect_sorted_tuples,
    write_raw_tables,
)

JOBS = [
    (scoring.conversion_propensity, "converted"),
    (scoring.lead_close_scoring, "is_closed"),
]


def roc_auc(labels, scores):
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def log_loss(labels, scores):
    return -np.mean(np.log(np.where(labels, scores, 1 - scores)))


@pytest.mark.parametrize(("job", "label"), JOBS)
def test_holdout_scores_meet_auc_threshold_and_beat_base_rate(
    spark, large_sample_dir, tmp_path, job, label
):
    scored_pdf = (
        job(spark, large_sample_dir, str(tmp_path))
        .select(label, "probability")
        .toPandas()
    )
    labels = scored_pdf[label].to_numpy()
    scores = scored_pdf["probability"].to_numpy()
    training_counts = (
        spark.read.parquet(f"{tmp_path}/models/{job.__name__}")
        .where(F.col("term") == INTERCEPT)
        .first()
    )
    assert roc_auc(labels, scores) > 0.72
    assert log_loss(labels, scores) < 0.95 * log_loss(
        labels, training_counts["positives"] / training_counts["examples"]
    )


@pytest.mark.parametrize(("job", "label"), JOBS)
def test_holdout_labels_do_not_leak_into_probabilities(spark, tmp_path, job, label):
    tables = awkward_data.tables()
    for i, lead in enumerate(tables["qualified_leads"]):
        if str(lead["first_contact_date"]) >= "2018-07-01":
            tables["qualified_leads"][i] = {**lead, "mql_id": f"new{i}"}
    before_df = job(spark, write_raw_tables(tmp_path / "before", **tables))

    tables["closed_leads"] += [{"mql_id": f"new{i}"} for i in range(200)]
    tables["ad_events"] = [
        (
            {**event, "conversion": 1}
            if (event["timestamp"] or 0) >= 24 * awkward_data.SECONDS_PER_DAY
            else event
        )
        for event in tables["ad_events"]
    ]
    after_df = job(spark, write_raw_tables(tmp_path / "after", **tables))
    assert collect_sorted_tuples(before_df, label) != collect_sorted_tuples(
        after_df, label
    )
    assert_same_rows(before_df.drop(label).collect(), after_df.drop(label).collect())


def test_every_holdout_row_is_scored_once(spark, awkward_dir, empty_dir):
    statement = """
        SELECT (SELECT count(*) FROM ad_events WHERE click = 1 AND uid NOT NULL AND "timestamp" >= 2073600) AS clicks,
               (SELECT count(mql_id) FROM qualified_leads WHERE first_contact_date >= '2018-07-01') AS leads"""
    for data_dir in (awkward_dir, empty_dir):
        assert [job(spark, data_dir).count() for job, _ in JOBS] == list(
            query(data_dir, statement)[0].values()
        )


@pytest.mark.parametrize("labels", [[], [True] * 50, [False] * 50, [True, False] * 25])
def test_probabilities_stay_strictly_between_zero_and_one(spark, labels):
    train_df = create_inline_table(
        spark, [(str(label), label) for label in labels], "kind string, label boolean"
    )
    test_df = create_inline_table(
        spark, [("True",), ("False",), ("unseen",), (None,)], "kind string"
    )
    scored_rows = apply_scorecard(
        test_df, fit_scorecard(train_df, ["kind"], "label"), ["kind"]
    ).collect()
    assert [0 < row["probability"] < 1 for row in scored_rows] == [True] * 4


def test_uninformative_feature_has_zero_weight_and_null_is_a_category(spark):
    rows = [
        (None if label else "", noise, label)
        for label in (True, False)
        for noise in range(20)
    ]
    train_df = create_inline_table(
        spark, rows, "signal string, noise int, label boolean"
    )
    weights = dict(
        fit_scorecard(train_df, ["signal", "noise"], "label")
        .select("term", "weight")
        .collect()
    )
    assert weights["signal"] > 2 and weights["signal="] < -2
    assert {weights[f"noise={noise}"] for noise in range(20)} == {0.0}
