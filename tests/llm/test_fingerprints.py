"""Tests for I-Match lexicons and fingerprints against directly computed term sets."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm.fingerprints import build_lexicon, fingerprint, estimate_similarity
from clickledger.llm.texts import ALPHANUMERIC, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_text_batch,
    make_df,
    with_conflicting_columns,
    words,
)


def lexicon_of(terms):
    return np.unique(
        split_words(make_text_batch([" ".join(terms)]), ALPHANUMERIC).hashes()
    )


def compute_similarities(spark, pairs, lexicon):
    pairs_df = make_df(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        fingerprint("one", lexicon).alias("one"),
        fingerprint("other", lexicon).alias("other"),
    )
    return [
        row[0]
        for row in fingerprints_df.select(estimate_similarity("one", "other")).collect()
    ]


def test_lexicon_matches_terms_within_idf_range(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, 30)) for _ in range(97)]
    texts += [texts[0], None, ""]
    doc_frequency = Counter(
        term for text in texts for term in set((text or "").split())
    )
    assert {2, 4} <= set(doc_frequency.values())
    docs = with_conflicting_columns(documents(spark, texts), "term", "documents")
    idf_range = (math.log(25), math.log(50))
    expected = lexicon_of(
        term for term, count in doc_frequency.items() if 2 <= count <= 4
    )
    assert np.array_equal(build_lexicon(docs, idf_range), expected)
    with pytest.raises(ValueError, match="narrow it"):
        build_lexicon(docs, idf_range, max_terms=3)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark):
    lexicon = lexicon_of("abcdefghijklmnop")
    pairs = [
        ("a b c d e f", "F, e d typo c b a a!"),
        ("a b c d e f", "g h i j k l"),
        ("a b c d e f", "a b c d e g"),
    ]
    identical, disjoint, overlapping = compute_similarities(spark, pairs, lexicon)
    assert (identical, disjoint) == (1, 0) and 0 < overlapping < 1


@pytest.mark.parametrize("union", [20, 200, 2_000])
def test_estimated_similarity_approximates_jaccard(spark, union):
    rng = random.Random(5)
    terms = [f"t{i}" for i in range(20_000)]
    for similarity in (0.2, 0.5, 0.9):
        n_exclusive = round(union * (1 - similarity) / 2)
        samples = [rng.sample(terms, union) for _ in range(60)]
        pairs = [
            (" ".join(sample[n_exclusive:]), " ".join(sample[:-n_exclusive]))
            for sample in samples
        ]
        assert np.mean(
            compute_similarities(spark, pairs, lexicon_of(terms))
        ) == pytest.approx(similarity, abs=0.07)


def test_edge_case_texts_with_empty_lexicon(spark):
    lexicon = build_lexicon(documents(spark, []))
    assert compute_similarities(
        spark, [(text, text) for text in EDGE_CASE_TEXTS], lexicon
    ) == [1] * len(EDGE_CASE_TEXTS)
    assert compute_similarities(
        spark, [(None, "!!!"), ("", "word"), ("rare", "terms")], lexicon
    ) == [1, 0, 0]
    null_text_df = documents(spark, [None]).select(
        fingerprint("text", lexicon).alias("print")
    )
    assert tuple(
        null_text_df.select("print", estimate_similarity("print", F.lit(None))).first()
    ) == ("0" * 512, None)
