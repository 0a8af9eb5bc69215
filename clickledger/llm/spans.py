"""Column expressions for spans: structs of zero-based code point offsets, ``start`` and ``end`` (exclusive)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if referenced repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using the associative function ``combine``.

    Appending to an array in a fold copies it at every step. Doubling the stride at each step instead
    (Hillis and Steele, 1986) takes O(n log n), which matters for a text with a hundred thousand spans.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            apply_scan_step,
        )

    return bind(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Merge overlapping or adjacent spans and replace each merged span in the text with ``replacement``.

    Spans need not be sorted. The text is returned unchanged if it is null or if ``spans`` is null or empty.
    """

    def rewrite(inputs: Column) -> Column:
        # UTF-32 is fixed width, so each substring can be sliced without scanning from the start of the text.
        def slice_text(start: Column, end: Column) -> Column:
            utf32_bytes = F.substring(inputs["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), utf32_bytes), "UTF-32"
            )

        gap_starts = F.array_prepend(prefix_scan(inputs["spans"]["end"], F.greatest), 0)
        gap_ends = F.concat(inputs["spans"]["start"], F.array(F.lit(None)))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(
                end.isNull(), slice_text(start, F.length(text))
            ).when((start == 0) | (start < end), slice_text(start, end)),
        )
        return F.array_join(gaps, replacement)

    def rewrite_if_needed(bound_spans: Column) -> Column:
        sorted_spans = F.array_sort(
            bound_spans, lambda left, right: left["start"] - right["start"]
        )
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"), sorted_spans.alias("spans")
        )
        return F.when(
            text.isNotNull() & (F.size(bound_spans) > 0), bind(inputs, rewrite)
        ).otherwise(text)

    return bind(spans, rewrite_if_needed)
