"""Detect and redact secrets in pure Spark SQL, using regex patterns and token randomness tests.

Scanning is a column expression, so texts are never shuffled. Only :func:`randomness.fit_margins` aggregates across
documents, and it collects just a small histogram.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.llm import randomness
from clickledger.llm.spans import bind, replace_spans, prefix_scan

# Secret kind -> (regex, capture group of the secret value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

_KINDS = (*PATTERNS, RANDOM_KIND)


def find_secrets(text: Column | str, margins: Mapping[int, int]) -> Column:
    """Return all secrets in a text as (start, kind, end, value_start), sorted by start, then ``_KINDS`` order.

    Offsets are in code points, and ``end`` is exclusive. Matches of the same kind are leftmost and non-overlapping;
    different kinds may overlap. ``value_start`` skips the key in an assignment. The last kind, ``random``,
    marks tokens classified as random under ``margins``. Null and empty texts have no secrets, and duplicate
    rows get identical results. No other columns are read, so column names cannot conflict. Empty input produces
    empty output.
    """
    text = F.coalesce(text, F.lit(""))
    span_arrays = [
        _find_match_spans(
            text,
            kind,
            pattern,
            group,
            lambda value, min_length=min_length: F.length(value) >= min_length,
        )
        for kind, (pattern, group, min_length) in PATTERNS.items()
    ]
    span_arrays.append(
        _find_match_spans(
            text,
            RANDOM_KIND,
            randomness.TOKEN_PATTERN,
            0,
            lambda token: randomness.is_random(token, margins),
        )
    )
    kind_names = F.array(*map(F.lit, _KINDS))
    return F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: span.withField("kind", F.get(kind_names, span["kind"])),
    )


def redact_secrets(
    text: Column | str, margins: Mapping[int, int], placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret value with ``placeholder``. Nulls and texts without secrets are returned unchanged."""
    text = F.col(text) if isinstance(text, str) else text
    value_spans = F.transform(
        find_secrets(text, margins),
        lambda span: span.withField("start", span["value_start"]),
    )
    return replace_spans(text, value_spans, placeholder)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of regex matches whose captured value satisfies ``predicate``.

    Spark doesn't return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    This needs two extra scans, which run only on texts with at least one accepted value.
    """

    def locate_matches(value_lengths: Column) -> Column:
        match_lengths = F.transform(
            F.regexp_extract_all(text, F.lit(pattern), 0), lambda match: F.length(match)
        )
        return bind(
            match_lengths,
            lambda match_lengths: F.array_compact(
                build_spans(value_lengths, match_lengths)
            ),
        )

    def build_spans(value_lengths: Column, match_lengths: Column) -> Column:
        offset_deltas = F.zip_with(
            F.split(text, pattern),
            match_lengths,
            lambda gap, length: F.length(gap) + length,
        )
        return F.transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, i: F.when(
                F.get(value_lengths, i).isNotNull(),
                F.struct(
                    (end - F.get(match_lengths, i)).alias("start"),
                    F.lit(_KINDS.index(kind)).alias("kind"),
                    end.alias("end"),
                    (end - F.get(value_lengths, i)).alias("value_start"),
                ),
            ),
        )

    accepted_lengths = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), group),
        lambda value: F.when(predicate(value), F.length(value)),
    )
    return bind(
        accepted_lengths,
        lambda lengths: F.when(
            F.array_max(lengths) > 0, locate_matches(lengths)
        ).otherwise(F.array()),
    )
