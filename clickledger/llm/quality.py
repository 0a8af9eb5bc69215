"""Scoring document quality by attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. Every passage is described by what kinds of
characters and words it has and how much it repeats itself, and a learned layer encodes that. Gated attention
decides how much each passage counts; the weighted mean of their encodings is scored. So the labels themselves
teach whether one bad passage spoils a document or a good opening saves it.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clickledger.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    lengths_to_offsets,
    segment_ids,
    ranges,
    to_lists,
)
from clickledger.llm.texts import (
    NOT_WHITE_SPACE,
    Texts,
    map_texts,
    slice_bounds,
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

PASSAGE_BYTES = 320
ENCODING_SIZE = 16
ATTENTION_SIZE = 8

# Small letters and non-ASCII characters are the unmarked rest, so a script that the labels lack isn't suspect.
_CONTROLS = "".join(map(chr, range(9)))
_CHARACTER_KINDS = [
    string.ascii_uppercase,
    string.digits,
    "\t",
    "\r\n",
    _CONTROLS,
    *string.punctuation,
]
_WORD_LENGTH_LIMITS = [1, 2, 3, 4, 6, 9, 14, 24]
_REPEATED_RUN_WORDS = 3
# The two further features are longer words, and words that repeat the one before.
_FEATURES = len(_CHARACTER_KINDS) + len(_WORD_LENGTH_LIMITS) + _REPEATED_RUN_WORDS + 2

_STEPS = 400
_STEP_SIZE = 0.02
_BATCH_PASSAGES = 1_000
_WEIGHT_DECAY = 1e-3


class QualityModel(NamedTuple):
    """The network's weights, and what standardises its inputs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Learn from (doc_id, text) and (doc_id, label), where 1 marks a good document.

    The fit uses a sample of at most ``max_documents`` labelled texts and ``max_bytes``; see
    :func:`labelled_sample` for nulls and repeats. Without any label the model says 0.5.
    """

    def flat_features(texts: Texts) -> pa.ListArray:
        features, bags = passage_features(texts)
        return to_lists(features.astype(np.float32).ravel(), bags * _FEATURES)

    sample = labelled_sample(docs, labels, max_documents, max_bytes)
    table = sample.select(
        "draw",
        "label",
        map_texts("text", flat_features, "array<float>").alias("features"),
    )
    table = table.toArrow().sort_by("draw")
    features, offsets = from_lists(table["features"].combine_chunks())
    return _fit(
        features.reshape(-1, _FEATURES),
        offsets // _FEATURES,
        table["label"].to_numpy(),
        seed,
    )


def assess_quality(text: Column | str, model: QualityModel) -> Column:
    """A struct of ``score``, the chance that the whole text is good, and each passage's ``attention``.

    A text is cut into equal passages of at most ``PASSAGE_BYTES``, however many that takes. A null or empty
    text is one empty passage and scores 0. Repeated rows get equal scores. No other column is read, so
    none can clash, and an empty table stays empty.
    """

    def assess(texts: Texts) -> pa.StructArray:
        features, bags = passage_features(texts)
        network = _ForwardPass(
            model.weights, (features - model.centre) / model.scale, bags
        )
        # The last bits of a matrix product depend on the other rows in it.
        scores = network.scores.round(9) * (np.diff(texts.offsets) > 0)
        return to_struct_array(
            score=scores, attention=to_lists(network.attention.round(9), bags)
        )

    return map_texts(text, assess, "struct<score: double, attention: array<double>>")


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of square-rooted shares for every passage, and the offsets of each text's bag of rows."""
    lengths = np.diff(texts.offsets)
    per_text = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    bags = lengths_to_offsets(per_text)
    text = segment_ids(bags)
    cuts = np.append(
        texts.offsets[text] + ranges(0, per_text) * lengths[text] // per_text[text],
        len(texts.data),
    )

    def shares(
        passage: np.ndarray, kind: np.ndarray | int, kinds: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            passage * kinds + kind, minlength=len(text) * kinds
        ).reshape(-1, kinds)
        return counts / np.maximum(totals, 1)[:, None]

    byte_kinds = np.frombuffer(texts.data.translate(_byte_kinds()), np.uint8)
    words = split_words(texts, NOT_WHITE_SPACE)
    word_cuts = np.searchsorted(words.starts, cuts)
    passage = segment_ids(word_cuts)
    n_words = np.diff(word_cuts)
    hashes = words.hashes()
    length_kinds = np.searchsorted(
        _WORD_LENGTH_LIMITS, np.arange(_WORD_LENGTH_LIMITS[-1] + 2)
    )
    stutters = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    columns = [
        shares(segment_ids(cuts), byte_kinds, len(_CHARACTER_KINDS) + 1, np.diff(cuts))[
            :, :-1
        ],
        shares(
            passage,
            length_kinds.take(words.ends - words.starts, mode="clip"),
            length_kinds[-1] + 1,
            n_words,
        ),
        shares(passage[1:][stutters], 0, 1, n_words),
    ]
    runs = hashes
    for extra in range(_REPEATED_RUN_WORDS):
        whole = passage[extra:] == passage[: len(runs)]
        keys = np.sort((passage[extra:] << 32 | (runs >> 32).view(np.int64))[whole])
        columns.append(shares(keys[1:][keys[1:] == keys[:-1]] >> 32, 0, 1, n_words))
        runs = runs[:-1] * GOLDEN_RATIO_64 + hashes[extra + 1 :]
    return np.sqrt(np.hstack(columns)), bags


def _byte_kinds() -> bytes:
    listed = {
        ord(character): kind
        for kind, characters in enumerate(_CHARACTER_KINDS)
        for character in characters
    }
    return bytes(listed.get(byte, len(_CHARACTER_KINDS)) for byte in range(256))


class _ForwardPass:
    """One forward pass over some bags, which keeps what the backward pass needs."""

    def __init__(
        self, weights: Weights, features: np.ndarray, bags: np.ndarray
    ) -> None:
        self.weights = weights
        self.features = features
        self.bag = segment_ids(bags)
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        relevance = (self.content * self.gate) @ weights["relevance"]
        unscaled = np.exp(
            relevance - np.maximum.reduceat(relevance, bags[:-1])[self.bag]
        )
        self.attention = unscaled / np.add.reduceat(unscaled, bags[:-1])[self.bag]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, bags[:-1])
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """The gradient of the bags' mean log loss."""
        weights = self.weights
        error = (self.scores - labels) / len(labels)
        blame = error[self.bag] * self.attention
        by_relevance = blame * (
            (self.encoded - self.pooled[self.bag]) @ weights["output"]
        )
        by_product = np.outer(by_relevance, weights["relevance"])
        by_content = by_product * self.gate * (1 - self.content**2)
        by_gate = by_product * self.content * self.gate * (1 - self.gate)
        through_attention = (
            by_content @ weights["content"].T + by_gate @ weights["gate"].T
        )
        by_input = (np.outer(blame, weights["output"]) + through_attention) * (
            1 - self.encoded**2
        )
        return {
            "encoder": self.features.T @ by_input,
            "encoder_bias": by_input.sum(axis=0),
            "content": self.encoded.T @ by_content,
            "gate": self.encoded.T @ by_gate,
            "relevance": by_relevance @ (self.content * self.gate),
            "output": error @ self.pooled,
            "output_bias": error.sum(keepdims=True),
        }


def _initial_weights(seed: int) -> Weights:
    random = np.random.default_rng(seed)
    return {
        "encoder": random.normal(0, 0.05, (_FEATURES, ENCODING_SIZE)),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": random.normal(0, 0.25, (ENCODING_SIZE, ATTENTION_SIZE)),
        "gate": random.normal(0, 0.25, (ENCODING_SIZE, ATTENTION_SIZE)),
        "relevance": random.normal(0, 0.25, ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


def _fit(
    features: np.ndarray, bags: np.ndarray, labels: np.ndarray, seed: int
) -> QualityModel:
    if not len(labels):
        return QualityModel(
            np.zeros(_FEATURES), np.ones(_FEATURES), _initial_weights(seed)
        )
    # The floor keeps a character that the sample hardly has from swamping the rest when it does turn up.
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    batches = list(slice_bounds(bags, _BATCH_PASSAGES))

    def gradient(weights: Weights, step: int) -> Weights:
        first, last = batches[step % len(batches)]
        inputs = (features[bags[first] : bags[last]] - centre) / scale
        slopes = _ForwardPass(
            weights, inputs, bags[first : last + 1] - bags[first]
        ).gradient(labels[first:last])
        return {
            name: slope + _WEIGHT_DECAY * weights[name]
            for name, slope in slopes.items()
        }

    return QualityModel(
        centre,
        scale,
        minimise_with_adam(_initial_weights(seed), gradient, _STEPS, _STEP_SIZE),
    )
