"""Tests for secret patterns against Python regexes, and for randomness statistics against their definitions.

All credentials in this module are fake.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import jobs, randomness
from clickledger.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
    write_tables,
)
from tests.tables import collect_sorted_tuples

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NAME_PARTS = "get set user account request handler factory manager default service config index value parser".split()


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def brute_force_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(3)
    ]
    serialized_spans = ",".join(span for _, _, span in spans)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        *"=: \"'",
        "abcde",
        "0123456789ab",
        "AKIA",
        "Z" * 8,
    ]
    texts = [
        "".join(rng.choices([*fragments, "😀", "\n", "token="], k=rng.randint(1, 40)))
        for _ in range(1_500)
    ]
    texts += [
        "token:token:abcdefg",
        "a" * 23,
        "a" * 24,
        "AKIA" + "7" * 15,
        "AKIA" + "7" * 16,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["é token=hunter2 " * 20_000] * 2
    result = jobs.secret_spans(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    actual = [
        (*row[:-1], ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row[-1])))
        for row in collect_sorted_tuples(result)
    ]
    assert actual == [brute_force_secret_scan(*row) for row in enumerate(texts)]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_random_token_scores_have_zero_mean_and_unit_variance(spark):
    rng = random.Random(10)
    tokens = [
        random_token(rng, encoding, 200)
        for encoding in randomness.ENCODINGS
        for _ in range(250)
    ]
    scores_df = (
        documents(spark, tokens)
        .select(randomness.randomness_scores(F.col("text")).alias("scores"))
        .select("scores.*")
    )
    by_encoding = scores_df.toArrow().to_pandas().groupby("encoding")
    assert by_encoding.size().between(245, 255).all() and len(by_encoding) == len(
        randomness.ENCODINGS
    )
    assert np.allclose(by_encoding.mean(), 0, atol=0.2) and np.allclose(
        by_encoding.std(), 1, atol=0.2
    )


def test_randomness_scores_detect_skewed_clustered_and_sequential_tokens(spark):
    tokens = [
        "1a11a1aa" * 4,
        "0918273645" * 3 + "afbecd" * 3,
        "0123456789abcdef" * 3,
        None,
        "",
        "a b",
    ]
    rows = (
        documents(spark, tokens)
        .select(randomness.randomness_scores(F.col("text")))
        .collect()
    )
    skewed, clustered, sequential, *unscored = (row[0] for row in rows)
    assert skewed.uniformity == pytest.approx(
        (16 * 512 / 32 - 32 - 15) / (30 * 31 / 32) ** 0.5
    )
    assert clustered.runs < -5 and sequential.serial > 4 and unscored == [None] * 3


def test_detects_random_keys_among_identifiers(spark):
    rng = random.Random(11)
    keys = [
        random_token(rng, encoding, rng.randint(32, 64))
        for encoding in ("base32", "base62", "base64url") * 60
    ]
    identifiers = [
        "".join(map(str.title, rng.sample(NAME_PARTS, rng.randint(3, 7)))) + str(i % 99)
        for i in range(3_000)
    ]
    identifiers += [
        "/".join(rng.sample(NAME_PARTS, 4)) + "/2024/v2" for _ in range(500)
    ]
    docs = with_conflicting_columns(
        documents(spark, [f"é {token}." for token in keys + identifiers]),
        "token",
        "margin",
        "count",
    )
    rows = docs.select(
        "text", find_secrets("text", randomness.fit_margins(docs))
    ).collect()
    flagged = [
        text[span.start : span.end]
        for text, spans in rows
        for span in spans
        if span.kind == "random"
    ]
    true_positives = len(set(flagged) & set(keys))
    assert true_positives >= 0.95 * len(keys) and len(
        flagged
    ) - true_positives <= 0.02 * len(flagged)


def test_benjamini_hochberg_threshold_tightens_with_more_non_random_tokens():
    assert randomness._benjamini_hochberg_threshold([(250, 1)], 0.01) == 250
    assert randomness._benjamini_hochberg_threshold([(250, 1), (0, 99)], 0.01) is None
    assert (
        randomness._benjamini_hochberg_threshold([(250, 70), (200, 1), (0, 29)], 0.01)
        == 250
    )


def test_redacts_secret_values_and_preserves_other_text(spark):
    texts = [
        f'é token = "{"ab12" * 8}" and AKIA{"Z" * 16}',
        "password: short",
        None,
        "",
    ]
    redacted_df = documents(spark, texts).select(
        redact_secrets("text", randomness.fit_margins(documents(spark, [])))
    )
    assert [row[0] for row in redacted_df.collect()] == [
        'é token = "[SECRET]" and [SECRET]',
        *texts[1:],
    ]
