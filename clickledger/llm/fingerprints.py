"""I-Match document fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon holds the terms whose inverse document frequency (IDF) lies in a band that excludes uninformative
common terms and rare typos. A document's distinct lexicon terms are sorted and hashed into one signature,
plus one more for each of 63 random subsets of the lexicon. An edit changes only the signatures of the subsets
that contain an edited term. Subset sampling rates decay from all terms to a few in ten thousand, so the
number of changed signatures measures how many terms changed, for both short and long documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_reduce,
    segment_unique,
)
from clickledger.llm.spans import bind
from clickledger.llm.texts import (
    ALPHANUMERIC,
    SLICE_BYTES,
    Texts,
    map_texts,
    iter_text_slices,
    split_words,
)

# Natural-log IDF bounds: keep terms that appear in between 1 in 5 and 1 in 2,000 documents.
IDF_BAND = (math.log(5), math.log(2_000))
MAX_LEXICON_TERMS = 4_000_000
# A document with fewer lexicon terms than this is fingerprinted using all its terms.
MIN_TERMS = 5
# The fraction of the lexicon sampled into each subset.
SUBSET_SHARES = tuple(0.5 ** (i / 5) for i in range(64))

_SIGNATURE_DIGITS = 8
_TERM_BUFFER_SIZE = 4 * SLICE_BYTES


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    max_terms: int = MAX_LEXICON_TERMS,
) -> np.ndarray:
    """Return the sorted hashes of the terms in ``text`` whose IDF, ``ln(n_docs / doc_freq)``, is in ``idf_band``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every row counts,
    including duplicate, null and empty ones. The band is inclusive, and empty input produces an empty lexicon.

    The lexicon size is bounded by the mean number of distinct terms per document times ``exp(idf_band[1])``,
    regardless of corpus size. Raises a ValueError if the band contains more than ``max_terms`` terms.
    """
    n_docs = docs.count()
    max_freq, min_freq = (round(n_docs * math.exp(-idf), 6) for idf in idf_band)
    doc_freqs = (
        docs.select("text")
        .mapInArrow(_count_terms, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
    )
    terms = (
        doc_freqs.filter(F.col("documents").between(min_freq, max_freq))
        .select("term")
        .limit(max_terms + 1)
        .toArrow()
    )
    if len(terms) > max_terms:
        raise ValueError(
            f"more than {max_terms} terms lie in the band {idf_band}; narrow it or raise max_terms"
        )
    return np.sort(terms["term"].to_numpy().view(np.uint64))


def fingerprint(text: Column | str, lexicon: np.ndarray) -> Column:
    """Fingerprint each full text as eight hex digits per subset, with zeros where it has no term in the subset.

    Term order and frequency don't affect the fingerprint. Null, empty or wordless text yields all zeros.
    No other column is read, so column names cannot conflict. Empty input produces empty output.
    """
    return map_texts(
        text, lambda texts: _compute_fingerprints(texts, lexicon), "string"
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, of two term sets from their fingerprints.

    The union size is estimated from the number of subsets in which either text has a term, and the symmetric
    difference from the number of differing signatures. Returns 1 for equal fingerprints and null if either is null.
    """
    term_counts = F.expr(
        f"array({', '.join(f'{count:.9e}' for count in _expected_term_counts())})"
    )

    def compare(pairs: Column) -> Column:
        empty = "0" * _SIGNATURE_DIGITS
        n_diff = F.size(F.filter(pairs, lambda pair: pair["one"] != pair["other"]))
        n_nonempty = F.size(
            F.filter(
                pairs, lambda pair: (pair["one"] != empty) | (pair["other"] != empty)
            )
        )
        return F.when(n_diff == 0, 1.0).otherwise(
            1 - F.get(term_counts, n_diff) / F.get(term_counts, n_nonempty)
        )

    pattern = F.lit(f".{{{_SIGNATURE_DIGITS}}}")
    signatures = [
        F.regexp_extract_all(col, pattern, 0).alias(name)
        for name, col in (("one", left), ("other", right))
    ]
    return bind(F.arrays_zip(*signatures), compare)


def _expected_term_counts() -> np.ndarray:
    """Return a lookup table from the expected number of non-empty subsets to the term count."""
    counts = np.append(0, np.geomspace(1, 4 / SUBSET_SHARES[-1], 2_000))
    expected_nonempty = (1 - (1 - np.array(SUBSET_SHARES)) ** counts[:, None]).sum(
        axis=1
    )
    return np.interp(np.arange(len(SUBSET_SHARES) + 1), expected_nonempty, counts)


def _distinct_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC)
    return segment_unique(words.hashes(), words.offsets)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies within a partition, so a common term is shuffled once per buffer flush."""

    def aggregate_terms(term_arrays: list[np.ndarray]) -> pa.RecordBatch:
        terms, doc_freqs = np.unique(np.concatenate(term_arrays), return_counts=True)
        return pa.record_batch({"term": terms.view(np.int64), "documents": doc_freqs})

    buffer = []
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            buffer.append(_distinct_terms(texts)[0])
            if sum(map(len, buffer)) >= _TERM_BUFFER_SIZE:
                yield aggregate_terms(buffer)
                buffer = []
    if buffer:
        yield aggregate_terms(buffer)


def _compute_fingerprints(texts: Texts, lexicon: np.ndarray) -> pa.Array:
    terms, offsets = _distinct_terms(texts)
    in_lexicon = (
        np.append(lexicon, np.uint64(0))[np.searchsorted(lexicon, terms)] == terms
    )
    use_all_terms = np.diff(lengths_to_offsets(in_lexicon)[offsets]) < MIN_TERMS
    selected_idx = np.flatnonzero(
        in_lexicon | np.repeat(use_all_terms, np.diff(offsets))
    )
    terms = terms[selected_idx]
    offsets = np.searchsorted(selected_idx, offsets)

    signatures = np.empty((len(offsets) - 1, len(SUBSET_SHARES)), ">u4")
    multipliers = mix64(np.arange(1, len(SUBSET_SHARES) + 1)) | 1
    for subset, fraction in enumerate(SUBSET_SHARES):
        members = np.flatnonzero(
            terms * multipliers[subset] <= int(fraction * 2**64) - 1
        )
        bounds = np.searchsorted(members, offsets)
        ranks = ranges(1, np.diff(bounds)).view(np.uint64)
        signatures[:, subset] = (
            segment_reduce(
                np.add, mix64(terms[members] + ranks * GOLDEN_RATIO_64), bounds
            )
            >> 32
        )
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())
