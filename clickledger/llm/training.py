"""Shared training utilities for model-based filters: holdout split, size-bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.sources.workspace import checkpoint_to_parquet

FOLDS = 5
MAX_SAMPLE_DOCUMENTS = 8_000
MAX_SAMPLE_BYTES = 16 << 20

Weights = dict[str, np.ndarray]


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout fold reserved for model evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_documents`` full texts totalling at most ``max_bytes``, as (draw, text, label).

    ``labels`` has columns (doc_id, label). Documents are selected in order of their ID hash, so the sample is
    independent of partitioning. Rows with a null ID or label are dropped, as are texts larger than a tenth of
    ``max_bytes``. Identical texts are deduplicated and labelled positive if any duplicate is positive.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", F.desc("label"))
        .limit(max_documents)
    )
    sample = checkpoint_to_parquet(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes // 10)
        .groupBy("text")
        .agg(F.min("draw").alias("draw"), F.max("label").alias("label"))
    )
    sizes = (
        sample.select("draw", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    return (
        sample.filter(F.col("draw") < int(over_limit_hashes[0]))
        if len(over_limit_hashes)
        else sample
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise_with_adam(
    initial_weights: Weights,
    gradient_fn: Callable[[Weights, int], Weights],
    steps: int,
    learning_rate: float,
) -> Weights:
    """Minimise a loss with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    ``gradient_fn`` receives the current weights and the step index, which it can use to select a mini-batch.
    """
    weights = {
        name: np.array(values, float) for name, values in initial_weights.items()
    }
    moments = {name: np.zeros((2, *values.shape)) for name, values in weights.items()}
    for step in range(steps):
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999 ** (step + 1))
            / (1 - 0.9 ** (step + 1))
        )
        for name, grad in gradient_fn(weights, step).items():
            moment = moments[name]
            moment[0] += 0.1 * (grad - moment[0])
            moment[1] += 0.001 * (grad**2 - moment[1])
            weights[name] -= step_size * moment[0] / (np.sqrt(moment[1]) + 1e-8)
    return weights
