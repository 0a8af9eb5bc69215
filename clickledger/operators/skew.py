"""Skew-resistant joins and window operations.

A shared device, a marketplace's largest seller or a heavily duplicated row can each account for a third
of a table. Aggregations tolerate this because Spark partially aggregates before the shuffle. Joins and windows
don't, so the operators use these helpers wherever the number of rows per key is unbounded.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup if it is small at runtime, and otherwise splits skewed
    partitions. Splitting requires both join sides to come directly from a shuffle, which a lookup
    grouped by the join key does not. Null-safe equality hashes differently, forcing that shuffle.
    """
    aliases = {key: f"{key}_{uuid.uuid4().hex[:8]}" for key in keys}
    join_condition = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value_col: str,
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` within each group, without shuffling a group to one partition.

    ``order_by`` must be unique within a group, and ``block`` must split that ordering into contiguous ranges of
    bounded size. Each block is windowed separately; only its first and last rows enter the cross-block window.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    is_first, is_last = (
        offset_fn(F.lit(True)).over(block_window).isNull()
        for offset_fn in (F.lag, F.lead)
    )
    # Interior rows stay partitioned by block. The struct keeps their key non-null even if the block is null.
    interior_key = F.when(~is_first & ~is_last, F.struct("_block"))
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy(*order_by)
    return (
        rows.withColumn("_block", block)
        .withColumns(
            {
                "previous": F.lag(value_col).over(block_window),
                "_opens": is_first,
                "_inside": interior_key,
            }
        )
        .withColumn(
            "previous",
            F.when(F.col("_opens"), F.lag(value_col).over(boundary_window)).otherwise(
                F.col("previous")
            ),
        )
        .drop("_block", "_opens", "_inside")
    )


def with_running_count(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows``: the counts of preceding rows and of all rows in the group.

    Each row counts ``weight`` times. ``block`` must split the ordering into contiguous ranges of bounded size.
    Counts are computed per block, then offset by the total of the preceding blocks. This scans ``rows``
    twice, so materialize it first if it is expensive to compute.
    """
    blocked_df = rows.withColumns(
        {"_block": block, "_weight": F.lit(1) if weight is None else weight}
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            "_block",
            (
                F.sum("_weight").over(group_window.orderBy("_block")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_rows"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted_df = blocked_df.withColumn(
        "rows_before", F.sum("_weight").over(running_window) - F.col("_weight")
    )
    return (
        join_lookup(counted_df, offsets_df, [*keys, "_block"])
        .withColumn("rows_before", F.col("rows_before") + F.col("_offset"))
        .drop("_block", "_weight", "_offset")
    )
