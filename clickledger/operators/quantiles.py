"""Exact quantiles from a distributed histogram.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. Here the values are
counted and ranked in blocks, and a quantile is then an ordinary aggregate over the ranked histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.skew import with_running_count
from clickledger.sources.workspace import checkpoint

BLOCK_WIDTH = 65_536


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: float = BLOCK_WIDTH
) -> DataFrame:
    """Return one row per group and distinct value, with its ``frequency``, ``rows_before`` and ``group_rows``.

    Nulls keep their row and frequency but are excluded from ranking. A task ranks at most ``block_width``
    distinct integers; use a smaller width for closely spaced fractional values.
    """
    histogram = checkpoint(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    )
    non_null_frequency = F.when(
        F.col(value_col).isNotNull(), F.col("frequency")
    ).otherwise(0)
    block = F.rint(F.col(value_col).cast("double") / block_width)
    return with_running_count(histogram, keys, [value_col], block, non_null_frequency)


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a group from :func:`build_ranked_histogram` into a quantile, using linear interpolation."""
    position = fraction * (F.col("group_rows") - 1)
    lower = F.max(
        F.when(F.col("rows_before") <= F.floor(position), F.col(value_col))
    ).cast("double")
    upper = F.max(
        F.when(F.col("rows_before") <= F.ceil(position), F.col(value_col))
    ).cast("double")
    return lower + (upper - lower) * F.max(position - F.floor(position))
