"""Scorecards: binary classifiers over categorical features, stored as plain tables.

Each feature value gets a weight of evidence, the log odds ratio of its positive rate to the base rate,
and a row's score is the sum of its weights. Each rate is shrunk towards the base rate, more strongly when
the sample is small or the feature's rates vary little beyond chance (empirical Bayes for the
beta-binomial model; Kleinman, 1973). As a result, pure noise features get no weight, no tuning is needed, and
training is a single aggregation. Features are assumed to be independent, so drop redundant ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import zero_if_null, ratio
from clickledger.functions.text import text_array
from clickledger.operators.skew import join_lookup

INTERCEPT = "(intercept)"

# Cap the intraclass correlation so that a single row never outweighs the base rate.
_MAX_CORRELATION = 0.5
# Clip the log odds so that probabilities do not round to exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _format_term(feature: Column, value: Column) -> Column:
    """Return ``feature=value``, or just the feature name for null, which is treated as its own category."""
    return F.concat_ws("=", feature, value.cast("string"))


def fit_scorecard(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a scorecard to the boolean ``label``. Return one row per ``term`` with its ``weight`` and training counts."""
    same_type = len({examples.schema[name].dataType for name in features}) == 1
    values = F.array(
        *[F.col(name) if same_type else F.col(name).cast("string") for name in features]
    )
    n_rows = F.col("examples").cast("double")
    positives = F.col("positives").cast("double")
    counts = (
        examples.select(label, F.posexplode(values))
        .groupBy("pos", "col")
        .agg(F.count("*").alias("examples"), F.count_if(label).alias("positives"))
    )

    base_rate = (F.sum(positives) + 0.5) / (F.sum(n_rows) + 1)
    chi_square = (
        F.sum(positives**2 / n_rows) - F.sum(positives) ** 2 / F.sum(n_rows)
    ) / (base_rate * (1 - base_rate))
    dof = F.count("*") - 1
    correlation = ratio(
        chi_square - dof, F.sum(n_rows) - F.sum(n_rows**2) / F.sum(n_rows) - dof
    )
    feature_stats = counts.groupBy("pos").agg(
        F.sum("examples").alias("all_examples"),
        F.sum("positives").alias("all_positives"),
        base_rate.alias("base_rate"),
        F.least(F.greatest(correlation, F.lit(0.0)), F.lit(_MAX_CORRELATION)).alias(
            "correlation"
        ),
    )

    prior = F.col("base_rate")
    credibility = (
        n_rows * F.col("correlation") / (1 + (n_rows - 1) * F.col("correlation"))
    )
    weights = join_lookup(counts, feature_stats, ["pos"]).select(
        _format_term(text_array(features)[F.col("pos")], F.col("col")).alias("term"),
        (
            _log_odds(prior + credibility * (positives / n_rows - prior))
            - _log_odds(prior)
        ).alias("weight"),
        "examples",
        "positives",
    )
    intercept = feature_stats.select(
        F.lit(INTERCEPT), _log_odds(prior), "all_examples", "all_positives"
    ).distinct()
    return weights.union(intercept)


def apply_scorecard(
    df: DataFrame, scorecard: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a ``probability`` column, strictly between 0 and 1. Values unseen in training get zero weight."""
    weights = scorecard.select("term", "weight")
    scored = df.withColumns(
        {
            f"_term_{feature}": _format_term(F.lit(feature), F.col(feature))
            for feature in features
        }
    )
    for feature in features:
        feature_weights = weights.toDF(f"_term_{feature}", f"_weight_{feature}")
        scored = join_lookup(scored, feature_weights, [f"_term_{feature}"], "left")
    intercept = zero_if_null(
        weights.filter(F.col("term") == INTERCEPT).select("weight").scalar()
    )
    log_odds = sum(
        (zero_if_null(f"_weight_{feature}") for feature in features), intercept
    )
    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    return scored.select(
        *df.columns, (1 / (1 + F.exp(-clipped_log_odds))).alias("probability")
    )
