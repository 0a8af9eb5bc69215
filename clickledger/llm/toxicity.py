"""Toxic span tagging with a linear-chain conditional random field (CRF), and document scoring from its marginals.

The tagger is trained on texts annotated with toxic spans. If only document-level labels are available,
:func:`project_labels` derives the spans first. Each word's features are the word itself, its prefixes (to match
other forms of a known stem) and the previous word.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm import crf
from clickledger.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_reduce,
    to_lists,
)
from clickledger.llm.spans import SPANS_TYPE
from clickledger.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    map_texts,
    iter_text_slices,
    split_words,
    to_struct_array,
)
from clickledger.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_DOCUMENTS,
    Weights,
    minimise_with_adam,
    labelled_sample,
    sigmoid,
)

FEATURE_BITS = 23
PREFIX_BYTES = (4, 5, 6, 7)

# A feature must occur in _MIN_SUPPORT toxic words to get a weight. Keep the most frequent that fit a 16-bit index.
_MIN_SUPPORT, _MAX_WEIGHTS = 3, 65_535
_STEPS = 400
_STEP_SIZE = 0.25
_BATCH_BYTES = 64 << 10
_PRIOR_PRECISION = 0.5
# Prior mean of the document classifier: the intercept, then weights for the count, density and max of the marginals.
_CLASSIFIER_PRIOR = (-3.0, 3.0, 0.0, 1.0)


class ToxicityModel(NamedTuple):
    """The CRF's hashed ``features`` and ``weights``, and the document classifier's coefficients (``verdict``)."""

    features: np.ndarray
    weights: Weights
    verdict: np.ndarray


def project_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Derive (text, spans) training examples from (doc_id, text) and (doc_id, label), where label 1 means toxic.

    A *cue* is a word or prefix that occurs mostly in toxic documents, and significantly more often than chance.
    Words are deduplicated within each document before counting. Only words that match a cue in a toxic document
    are tagged. The output is a sample capped at ``max_documents`` texts and ``max_bytes``; see
    :func:`labelled_sample` for null and duplicate handling.
    """

    def extract_candidate_cues(texts: Texts) -> pa.ListArray:
        words = split_words(texts, ALPHANUMERIC)
        distinct_indices = np.sort(
            np.unique(
                words.hashes() + mix64(segment_ids(words.offsets)), return_index=True
            )[1]
        )
        word_features = _extract_features(words)[:-1, distinct_indices]
        return to_lists(
            word_features.T.ravel(),
            np.searchsorted(distinct_indices, words.offsets) * len(word_features),
        )

    sample = labelled_sample(docs, labels, max_documents, max_bytes)
    n_docs, n_toxic_docs = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_toxic_docs + 1) / (n_docs + 2)
    toxic, clean = F.col("toxic"), F.col("clean")
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (toxic + clean) / rate)).otherwise(0)
        for count, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    cues = (
        sample.select(
            "label",
            F.explode(map_texts("text", extract_candidate_cues, "array<int>")).alias(
                "cue"
            ),
        )
        .groupBy("cue")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(
            (toxic >= max(0.5, base_rate) * (toxic + clean))
            & (log_likelihood_ratio >= math.log(10 * n_docs + 1))
        )
        .select("cue")
        .toArrow()["cue"]
        .to_numpy()
    )

    def find_cue_spans(texts: Texts) -> pa.ListArray:
        words = split_words(texts, ALPHANUMERIC)
        return _extract_spans(
            texts,
            words,
            _build_feature_index(cues).take(_extract_features(words)[:-1]).any(axis=0),
        )

    spans = F.when(
        F.col("label") == 1, map_texts("text", find_cue_spans, SPANS_TYPE)
    ).otherwise(F.array())
    return sample.select("text", spans.alias("spans"))


def fit_toxicity_model(
    examples: DataFrame, max_bytes: int = MAX_SAMPLE_BYTES
) -> ToxicityModel:
    """Train a model on (text, spans) examples, treating only words that overlap a span as toxic.

    Null texts and spans are treated as empty. Input larger than ``max_bytes`` is downsampled to about that size
    by text hash. If the examples contain no toxic words, the model flags nothing as toxic.
    """
    examples = examples.select(
        "text", F.col("spans").cast(SPANS_TYPE), F.xxhash64("text").alias("draw")
    )
    downsample_factor = -(
        -(examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // max_bytes
    )
    table = (
        examples.filter(F.col("draw") % downsample_factor == 0)
        .toArrow()
        .sort_by("draw")
    )
    texts = table["text"].combine_chunks()
    spans = table["spans"].combine_chunks()

    tags = []
    toxic_features = [np.zeros(0, np.int64)]
    row_offset = 0
    for text_slice in iter_text_slices(texts, _BATCH_BYTES):
        words = split_words(text_slice, ALPHANUMERIC)
        n_texts = len(text_slice.offsets) - 1
        tags.append(
            _overlaps(
                text_slice.spans(words.starts, words.ends),
                spans[row_offset : row_offset + n_texts],
            )
        )
        toxic_features.append(_extract_features(words)[:, tags[-1]].ravel())
        row_offset += n_texts
    features, support = np.unique(np.concatenate(toxic_features), return_counts=True)
    features = features[
        np.argsort(-support, kind="stable")[
            : min((support >= _MIN_SUPPORT).sum(), _MAX_WEIGHTS)
        ]
    ]

    feature_index = _build_feature_index(features)
    batches = []
    for text_slice, is_toxic in zip(iter_text_slices(texts, _BATCH_BYTES), tags):
        words = split_words(text_slice, ALPHANUMERIC)
        batches.append(
            _Batch(
                feature_index.take(_extract_features(words)), words.offsets, is_toxic
            )
        )
    weights = _fit_tagger(batches, len(features))
    return ToxicityModel(features, weights, _fit_document_classifier(batches, weights))


def assess_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct column with the document's toxicity probability (``score``) and its toxic ``spans``.

    Each span covers consecutive words with a toxicity probability above 0.5, as code point offsets. Each text is
    tagged as a single sequence regardless of length. Null or empty texts get no spans and the baseline score, and
    duplicate rows get identical results. Only ``text`` is read, so other column names cannot conflict. Empty input
    produces empty output.
    """

    def predict(texts: Texts) -> pa.StructArray:
        words = split_words(texts, ALPHANUMERIC)
        feature_ids = _build_feature_index(model.features).take(
            _extract_features(words)
        )
        word_probs, _ = _marginals(feature_ids, words.offsets, model.weights)
        score = sigmoid(_summarise_marginals(word_probs, words.offsets) @ model.verdict)
        # Round the score because floating-point error depends on the text's position in its slice.
        return to_struct_array(
            score=score.round(9), spans=_extract_spans(texts, words, word_probs > 0.5)
        )

    return map_texts(text, predict, f"struct<score: double, spans: {SPANS_TYPE}>")


class _Batch(NamedTuple):
    slots: np.ndarray
    offsets: np.ndarray
    is_toxic: np.ndarray


def _extract_features(words: Words) -> np.ndarray:
    """Return one row of hashed features per feature template. The last row is the previous-word feature."""
    hashes = words.hashes()
    prefixes = words.prefixes(max(PREFIX_BYTES))
    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[words.offsets] = 0
    keys = np.stack(
        [
            hashes,
            *(prefixes & (1 << 8 * length) - 1 for length in PREFIX_BYTES),
            prev_hashes[:-1],
        ]
    )
    keys *= mix64(np.arange(1, len(keys) + 1))[:, None] | 1
    keys >>= 64 - FEATURE_BITS
    return keys.view(np.int64)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup table from feature hash to 1-based position in ``features``, or 0 if absent."""
    table = np.zeros(1 << FEATURE_BITS, np.min_scalar_type(len(features)))
    table[features] = np.arange(1, len(features) + 1)
    return table


def _overlaps(words: pa.ListArray, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap any span in the same text."""

    def to_global_bounds(span_lists: pa.ListArray) -> list[np.ndarray]:
        text_ids = segment_ids(
            lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
        )
        return [
            np.sort((text_ids << 32) + bound.to_numpy())
            for bound in span_lists.flatten().flatten()
        ]

    (word_starts, word_ends), (span_starts, span_ends) = to_global_bounds(
        words
    ), to_global_bounds(spans)
    return np.searchsorted(span_starts, word_ends) > np.searchsorted(
        span_ends, word_starts, "right"
    )


def _span_continues(is_toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether a span crosses each word boundary, including before the first word and after the last."""
    continues_span = np.append(False, is_toxic) & np.append(is_toxic, False)
    continues_span[offsets] = False
    return continues_span


def _extract_spans(texts: Texts, words: Words, is_toxic: np.ndarray) -> pa.ListArray:
    continues_span = _span_continues(is_toxic, words.offsets)
    return texts.spans(
        words.starts[is_toxic & ~continues_span[:-1]],
        words.ends[is_toxic & ~continues_span[1:]],
    )


def _marginals(
    feature_ids: np.ndarray, offsets: np.ndarray, weights: Weights
) -> tuple[np.ndarray, np.ndarray]:
    emission = (
        np.append(0, weights["features"]).take(feature_ids).sum(axis=0)
        + weights["bias"]
    )
    return crf.marginals(emission, weights["coupling"][0], offsets)


def _summarise_marginals(word_probs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute per-text count, density and max features. Squaring keeps low marginals from adding up in long texts."""
    soft_count = segment_reduce(np.add, word_probs**2, offsets)
    per_hundred_words = 100 * soft_count / (np.diff(offsets) + 100)
    max_prob = segment_reduce(np.maximum, word_probs, offsets)
    return np.column_stack(
        [
            np.ones_like(max_prob),
            np.log1p(soft_count),
            np.log1p(per_hundred_words),
            max_prob,
        ]
    )


def _fit_tagger(batches: list[_Batch], n_features: int) -> Weights:
    """Maximise the conditional likelihood of the tags, under a Gaussian prior on the feature weights."""

    def compute_gradient(weights: Weights, step: int) -> Weights:
        feature_ids, offsets, is_toxic = batches[step % len(batches)]
        word_probs, pair_probs = _marginals(feature_ids, offsets, weights)
        error = word_probs - is_toxic
        feature_grad = sum(
            np.bincount(row, error, n_features + 1)[1:] for row in feature_ids
        )
        l2_penalty = _PRIOR_PRECISION / len(batches)
        return {
            "features": feature_grad + l2_penalty * weights["features"],
            "bias": error.sum(keepdims=True),
            "coupling": pair_probs.sum()
            - _span_continues(is_toxic, offsets).sum()
            + l2_penalty * weights["coupling"],
        }

    n_toxic = sum(batch.is_toxic.sum() for batch in batches)
    n_words = sum(len(batch.is_toxic) for batch in batches)
    bias = math.log(n_toxic / n_words) if n_toxic else -math.inf
    initial_weights = {
        "features": np.zeros(n_features),
        "bias": np.array([bias]),
        "coupling": np.zeros(1),
    }
    return minimise_with_adam(
        initial_weights,
        compute_gradient,
        max(_STEPS, 2 * len(batches)) if n_toxic else 0,
        _STEP_SIZE,
    )


def _fit_document_classifier(batches: list[_Batch], weights: Weights) -> np.ndarray:
    """Fit a logistic regression on the summarised marginals to predict whether a document contains a toxic word."""
    prior = np.array(_CLASSIFIER_PRIOR)
    if not batches:
        return prior
    doc_features = np.vstack(
        [
            _summarise_marginals(_marginals(feature_ids, offsets, weights)[0], offsets)
            for feature_ids, offsets, _ in batches
        ]
    )
    labels = np.concatenate(
        [segment_reduce(np.maximum, batch.is_toxic, batch.offsets) for batch in batches]
    )

    def compute_gradient(params: Weights, _step: int) -> Weights:
        error = sigmoid(doc_features @ params["verdict"]) - labels
        return {
            "verdict": error @ doc_features
            + _PRIOR_PRECISION * (params["verdict"] - prior)
        }

    return minimise_with_adam({"verdict": prior}, compute_gradient, _STEPS, _STEP_SIZE)[
        "verdict"
    ]
