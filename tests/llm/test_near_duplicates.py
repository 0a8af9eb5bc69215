"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from clickledger.llm import hyperminhash
from clickledger.llm.arrays import mix64, lengths_to_offsets
from clickledger.llm.near_duplicates import (
    Settings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df,
    with_conflicting_columns,
    words,
)
from tests.tables import collect_sorted_tuples


def brute_force_duplicate_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in itertools.combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            min_label, max_label = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id in shingles
    )


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"edit{rng.random()}"
    return edited


@pytest.fixture(scope="module")
def hard_rows():
    """Return near-threshold clusters, chained edits, boilerplate, exact duplicates and edge cases with random IDs."""
    rng = random.Random(1)
    base = words(rng, 130)
    boilerplate = words(rng, 60)
    long_text = words(rng, 30_000)
    texts = [apply_random_edits(rng, base, rng.randint(2, 3)) for _ in range(120)]
    texts += itertools.accumulate(
        range(25),
        lambda previous, _: apply_random_edits(rng, previous, 2),
        initial=words(rng, 100),
    )
    texts += [boilerplate + words(rng, rng.randint(6, 40)) for _ in range(120)]
    texts += [long_text, apply_random_edits(rng, long_text, 50), long_text[:15_000]]
    texts += [words(rng, 20)] * 40
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS * 2
    # The first pair has a Jaccard similarity of exactly 0.75; the other pairs are below the threshold.
    texts += [
        "a b c d e f g",
        "A  b\tc d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "a b",
        "a b c",
    ]
    return list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


@pytest.mark.parametrize("block_shingles", [Settings().block_shingles, 8_000])
def test_groups_match_brute_force_for_any_block_size(spark, hard_rows, block_shingles):
    docs = with_conflicting_columns(
        make_df(spark, hard_rows), "kept", "node", "digest", "component_id"
    )
    assert collect_sorted_tuples(
        near_duplicate_groups(docs, Settings(block_shingles=block_shingles))
    ) == brute_force_duplicate_groups(hard_rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 50)
    rows = [(5, text), (5, text), (7, text + " more"), (None, text)]
    rows += [(8, None), (9, None), (9, None), (3, "b"), (3, "a")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows), "kept", "count", "row")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "count", "row"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (3, "a"),
        (5, text),
        (8, None),
        (9, None),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def build_sketches(hash_sets):
    flat_hashes = np.concatenate([np.sort(hashes) for hashes in hash_sets])
    return hyperminhash.sketch(
        flat_hashes, lengths_to_offsets(np.array([len(hashes) for hashes in hash_sets]))
    )


@pytest.mark.parametrize("union", [8, 80, 8_000])
def test_jaccard_estimates_and_band_collision_rates_match_theory(union):
    estimates, collision_rates = [], []
    for hashes in mix64(np.arange(200 * union)).reshape(200, union):
        sketches = build_sketches([hashes[: union * 7 // 8], hashes[union // 8 :]])
        masked_sketches = hyperminhash.mask_densified_registers(sketches)
        sizes = np.array([union * 7 // 8])
        estimates.append(
            hyperminhash.estimate_jaccard(
                masked_sketches[0], sizes[0], masked_sketches[1:], sizes
            )[0]
        )
        collision_rates.append(
            (sketches[0] == sketches[1])[:255].reshape(-1, 5).all(axis=1).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert (
        np.mean(collision_rates) == pytest.approx(0.75**5, abs=0.02)
        and min(collision_rates) > 0
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(mix64(np.arange(300 * 4_000)).reshape(300, -1))
    observed = np.concatenate(
        [(registers[row] == registers[:row]).sum(axis=1) for row in range(1, 300)]
    ).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(4_000, np.array([4_000]))[0], rel=0.1
    )
