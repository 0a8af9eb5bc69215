"""Small DataFrame transformations shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_label_columns(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend a literal column for each label."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )


def sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).sum(*value_columns).toDF(*keys, *value_columns)


def position_range(spark: SparkSession, count: int) -> DataFrame:
    """Return ``pos`` values from 0 to ``count - 1``. Union them in before grouping to retain empty positions."""
    return spark.range(count, numPartitions=1).select(
        F.col("id").cast("int").alias("pos")
    )


def top_ranked(
    rows: DataFrame, order_by: Sequence[Column], k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, ranked from 1. Each task applies the limit before ranking."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
    )
