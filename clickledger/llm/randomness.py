"""Token randomness tests in pure Spark SQL, with false discovery rate control per length class.

A token's encoding is the smallest alphabet that contains all its characters. Three tests check whether the
characters are uniform and independent in that alphabet: a chi-squared test on their counts, a runs test on digits,
uppercase and lowercase letters, and a serial correlation test on their values. The token's *distance* from
randomness is the Euclidean norm of the three z-scores.

These tests have little power on short tokens, so the hypotheses are reversed. The null hypothesis is ordinary
text, whose distance grows with the square root of its length. A token is classified as random (a discovery) if its
distance is below that baseline by a large enough *margin*. The Benjamini-Hochberg procedure selects the margin
threshold over the whole corpus, separately per length class, since long words are common and long random tokens
are not words.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.spans import bind

# Inclusive lower bound of each length class.
LENGTH_CLASSES = (20, 24, 32, 48, 64)
FALSE_DISCOVERY_RATE = 0.01
# Approximate lower bound on distance / sqrt(length) for words, identifiers and paths.
BASELINE_DISTANCE = 1.0
# Tokens above this distance fail the randomness tests regardless of length.
MAX_DISTANCE = 5.0
TOKEN_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LENGTH_CLASSES[0]},}}+={{0,2}}"

# Character classes of each encoding, ordered by increasing alphabet size.
_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper_hex": (_DIGITS, "ABCDEF"),
    "base32": (_UPPER, "234567"),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_UPPER, _LOWER, _DIGITS, "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS, "-_"),
}

# Margins are quantised and capped to bound the size of the histogram collected to the driver.
_STEPS_PER_UNIT, _MAX_MARGIN = 100, 10


def randomness_scores(token: Column) -> Column:
    """Return a struct of the token's ``encoding`` and its ``uniformity``, ``runs`` and ``serial`` z-scores.

    The result is null if the token is null, shorter than three characters, or matches none of the ``ENCODINGS``.
    """

    def compute_scores(inputs: Column) -> Column:
        symbols = inputs["symbols"]
        encoding = inputs["encoding"]
        n = F.length(symbols).cast("double")
        alphabet_size = F.length(encoding["alphabet"])
        values = F.transform(
            F.split(symbols, ""),
            lambda char: F.instr(encoding["alphabet"], char) - (alphabet_size + 1) / 2,
        )
        sum_squared_counts = F.aggregate(
            F.split(encoding["alphabet"], ""),
            F.lit(0.0),
            lambda acc, char: acc + (n - F.length(F.replace(symbols, char))) ** 2,
        )
        sum_lag_products = bind(
            values,
            lambda centred: F.aggregate(
                F.sequence(F.lit(1), F.size(centred) - 1),
                F.lit(0.0),
                lambda acc, i: acc + F.get(centred, i - 1) * F.get(centred, i),
            ),
        )
        chi_squared = alphabet_size * sum_squared_counts / n - n
        n_transitions = (
            F.regexp_count(symbols, F.lit("[0-9]+|[A-Z]+|[a-z]+|[+/_-]+")) - 1
        )
        transition_prob = encoding["change"]
        transition_variance = (n - 1) * transition_prob * (1 - transition_prob) + 2 * (
            n - 2
        ) * encoding["covariance"]
        result = F.struct(
            encoding["name"].alias("encoding"),
            (
                (chi_squared - (alphabet_size - 1))
                / F.sqrt(2 * (alphabet_size - 1) * (1 - 1 / n))
            ).alias("uniformity"),
            (
                (n_transitions - (n - 1) * transition_prob)
                / F.sqrt(transition_variance)
            ).alias("runs"),
            (
                12
                * sum_lag_products
                / (alphabet_size * alphabet_size - 1)
                / F.sqrt(n - 1)
            ).alias("serial"),
        )
        return F.when(encoding.isNotNull() & (n > 2), result)

    symbols = F.rtrim(token, F.lit("="))
    matching_encodings = F.filter(
        _encodings(), lambda encoding: F.ltrim(symbols, encoding["alphabet"]) == ""
    )
    return bind(
        F.struct(
            symbols.alias("symbols"), F.get(matching_encodings, 0).alias("encoding")
        ),
        compute_scores,
    )


def fit_margins(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> dict[int, int]:
    """Compute the minimum significant margin per length class from all tokens in the ``text`` column.

    Classes with no discoveries are omitted. Every occurrence of a token is counted, and tied tokens are
    always classified the same way.
    """
    token = F.col("token")
    histogram = (
        docs.select(
            F.explode(F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)).alias(
                "token"
            )
        )
        .filter(_is_candidate(token))
        .groupBy(
            _length_class(token).alias("length_class"), _margin(token).alias("margin")
        )
        .count()
        .collect()
    )
    thresholds = {
        length: _benjamini_hochberg_threshold(
            [
                (margin, count)
                for length_class, margin, count in histogram
                if length_class == length
            ],
            false_discovery_rate,
        )
        for length in LENGTH_CLASSES
    }
    return {
        length: margin for length, margin in thresholds.items() if margin is not None
    }


def is_random(token: Column, margins: Mapping[int, int]) -> Column:
    """Return whether a token is classified as random under the thresholds from :func:`fit_margins`."""
    thresholds = F.create_map(
        *(F.lit(value) for entry in margins.items() for value in entry)
    ).cast("map<int, int>")
    return _is_candidate(token) & F.coalesce(
        _margin(token) >= thresholds[_length_class(token)], F.lit(False)
    )


def _encodings() -> Column:
    """Return each encoding's alphabet, class transition probability and covariance of consecutive transitions."""
    entries = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        pair_prob, triple_prob = (
            sum((len(char_class) / len(alphabet)) ** power for char_class in classes)
            for power in (2, 3)
        )
        stats_sql = f"{1 - pair_prob:.12e} AS change, {triple_prob - pair_prob**2:.12e} AS covariance"
        entries.append(
            f"struct('{name}' AS name, '{alphabet}' AS alphabet, {stats_sql})"
        )
    return F.expr(f"array({', '.join(entries)})")


def _is_candidate(token: Column) -> Column:
    """Exclude numbers and plain words (capitalised or not), which don't resemble encoded random bytes."""
    return token.rlike("[a-z][A-Z]") | (token.rlike("[0-9]") & token.rlike("[A-Za-z]"))


def _length_class(token: Column) -> Column:
    return F.greatest(
        *(F.when(F.length(token) >= length, length) for length in LENGTH_CLASSES)
    )


def _margin(token: Column) -> Column:
    """Return the token's quantised margin below the baseline distance; 0 if negative or past ``MAX_DISTANCE``."""

    def compute_margin(scores: Column) -> Column:
        # Overly uniform counts are not significant at these lengths; the serial test catches ascending sequences.
        distance = F.hypot(
            F.greatest(scores["uniformity"], F.lit(0.0)),
            F.hypot(scores["runs"], scores["serial"]),
        )
        margin = F.least(
            BASELINE_DISTANCE * F.sqrt(F.length(token)) - distance, F.lit(_MAX_MARGIN)
        )
        return F.greatest(
            F.when(distance <= MAX_DISTANCE, F.floor(margin * _STEPS_PER_UNIT)),
            F.lit(0),
        )

    return bind(randomness_scores(token), compute_margin)


def _benjamini_hochberg_threshold(
    histogram: Iterable[tuple[int, int]], fdr: float
) -> int | None:
    """Return the minimum margin whose p-value is at most ``fdr`` times the fraction of tokens at or above it."""
    histogram = sorted(histogram, reverse=True)
    total = sum(count for _, count in histogram)
    cumulative_count = 0
    threshold = None
    for margin, count in histogram:
        cumulative_count += count
        if (
            margin > 0
            and NormalDist().cdf(-margin / _STEPS_PER_UNIT)
            <= fdr * cumulative_count / total
        ):
            threshold = margin
    return threshold
