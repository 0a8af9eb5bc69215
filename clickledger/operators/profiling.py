"""Exact data profiling for any table. These scan every row; see ``sketches`` for cheaper approximations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from clickledger.functions.fields import parse_as
from clickledger.functions.numbers import zero_if_null, percentage, ratio, sum_if
from clickledger.functions.text import quoted_column, strip_white_space, text_array
from clickledger.operators.frames import position_range, union_by_name, top_ranked
from clickledger.operators.quantiles import (
    BLOCK_WIDTH,
    quantile,
    build_ranked_histogram,
)
from clickledger.operators.skew import join_lookup
from clickledger.sources.tables import create_inline_table
from clickledger.sources.workspace import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null statistics and exact distinct count.

    Multiple distinct counts in one aggregation would expand each full-width row once per column. Instead,
    columns of the same type are unpivoted into narrow rows that partial aggregation deduplicates early.
    """
    names_by_type: dict[str, list[str]] = {}
    for name, data_type in table.dtypes:
        names_by_type.setdefault(data_type, []).append(name)

    counts = []
    for data_type, names in names_by_type.items():
        value_counts = (
            table.select(F.posexplode(F.array(*names))).groupBy("pos", "col").count()
        )
        counts.append(
            union_by_name(
                [value_counts, position_range(table.sparkSession, len(names))]
            )
            .groupBy("pos")
            .agg(
                zero_if_null(sum_if(F.col("col").isNull(), "count")).alias(
                    "null_count"
                ),
                F.sum("count").alias("rows"),
                F.count("col").alias("n_unique"),
            )
            .withColumns(
                {
                    "column_name": text_array(names)[F.col("pos")],
                    "data_type": F.lit(data_type),
                }
            )
        )
    null_pct = percentage("null_count", "rows", 2).alias("null_pct")
    return union_by_name(counts).select(
        "column_name", "data_type", "null_count", null_pct, "n_unique"
    )


def flag_rates(table: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Return the row count per value of each 0/1 flag, and the percentage of all rows where it is set.

    ``decimals`` maps each flag column to the number of decimal places for its rate.
    """
    flags = list(decimals)
    counts = (
        table.groupBy(*flags)
        .count()
        .unpivot("count", flags, "flag_name", "flag_value")
        .groupBy("flag_name", "flag_value")
        .agg(F.sum("count").alias("row_count"))
    )
    n_set = zero_if_null(sum_if(F.col("flag_value") == 1, "row_count"))
    rates = [
        F.when(
            F.col("flag_name") == flag,
            percentage(n_set, F.sum("row_count"), decimals[flag]),
        )
        for flag in flags
    ]
    totals = counts.groupBy("flag_name").agg(F.coalesce(*rates).alias("rate_pct"))
    return join_lookup(counts, totals, ["flag_name"]).filter(
        F.col("flag_value").isNotNull()
    )


def describe_numeric(
    table: DataFrame,
    column: str,
    scopes: Mapping[str, Column] | None = None,
    block_width: float = BLOCK_WIDTH,
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of non-null values.

    ``scopes`` maps names to row filters and defaults to ``all``. A single scan yields one result row per scope.
    """
    scopes = scopes or {"all": F.lit(True)}
    scoped_values = F.array(
        *[F.when(condition, F.col(column)) for condition in scopes.values()]
    )
    values = union_by_name(
        [
            table.select(F.posexplode(scoped_values)),
            position_range(table.sparkSession, len(scopes)),
        ]
    )
    histogram = checkpoint(build_ranked_histogram(values, ["pos"], "col", block_width))

    value = F.col("col").cast("double")
    count = zero_if_null(sum_if(value.isNotNull(), "frequency"))
    means = histogram.groupBy("pos").agg(
        ratio(F.sum(value * F.col("frequency")), count).alias("mean")
    )
    squared_deviations = F.sum((value - F.col("mean")) ** 2 * F.col("frequency"))
    return (
        join_lookup(histogram, means, ["pos"])
        .groupBy(text_array(scopes)[F.col("pos")].alias("scope"))
        .agg(
            count.alias("value_count"),
            F.max("mean").alias("mean_value"),
            F.sqrt(ratio(squared_deviations, count - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                quantile("col", fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def _value_counts(table: DataFrame, column: str) -> DataFrame:
    return (
        table.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def get_top_values(table: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null values, breaking ties by ascending value."""
    return top_ranked(
        _value_counts(table, column),
        [F.desc("row_count"), F.asc(column)],
        k,
        "frequency_rank",
    )


def value_distribution(
    table: DataFrame, column: str, normalize: bool = False
) -> DataFrame:
    """Return the row count and percentage of each non-null value; ``normalize`` trims and lowercases first."""
    value = F.col(column).cast("string")
    cleaned = table.select(
        (F.lower(strip_white_space(value)) if normalize else value).alias(
            "column_value"
        )
    )
    counts = _value_counts(cleaned, "column_value")
    return counts.withColumn(
        "share_pct", percentage("row_count", counts.agg(F.sum("row_count")).scalar(), 1)
    )


def preview_rows(
    table: DataFrame,
    n: int,
    where: Column | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order_by`` (default: all columns) for a deterministic preview.

    If the leading sort column is an integer or string, a scan of that column alone finds an upper bound.
    Predicate pushdown then skips the Parquet row groups above it.
    """
    df = table if where is None else table.filter(where)
    leading_col, *other_cols = order_by or table.columns
    if isinstance(df.schema[leading_col].dataType, (IntegralType, StringType)):
        smallest_values = df.select(leading_col).dropna().orderBy(leading_col).take(n)
        if smallest_values and len(smallest_values) == n:
            df = df.filter(F.col(leading_col) <= smallest_values[-1][0])
    return df.orderBy(*map(F.asc_nulls_last, [leading_col, *other_cols])).limit(n)


def get_key_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return each distinct ``key`` in ``left`` with its ``left_rows`` and whether it ``is_matched`` in ``right``.

    Both sides are counted in one aggregation, so duplicate keys cannot cause skew. Null keys never match.
    """
    tagged = union_by_name(
        [
            left.select(key, F.lit(True).alias("is_left")),
            right.select(key, F.lit(False).alias("is_left")),
        ]
    )
    return (
        tagged.groupBy(key)
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.bool_or(~F.col("is_left") & F.col(key).isNotNull()).alias("is_matched"),
        )
        .filter(F.col("left_rows") > 0)
    )


def compute_key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the distinct keys in both tables, also as a percentage of the left table's rows and distinct keys."""
    return (
        get_key_matches(left, right, key)
        .agg(
            zero_if_null(F.sum("left_rows")).alias("left_rows"),
            F.count(key).alias("left_keys"),
            F.count_if("is_matched").alias("shared_keys"),
        )
        .withColumn("pct_of_rows", percentage("shared_keys", "left_rows", 1))
        .withColumn("pct_of_keys", percentage("shared_keys", "left_keys", 0))
    )


def get_numeric_range(table: DataFrame, column: str) -> DataFrame:
    """Return one row with the numeric min and max of a column of any type; unparseable values count as null."""
    numbers = table.select(
        parse_as(F.col(column).cast("string"), DoubleType()).alias("number")
    )
    return numbers.agg(
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.max("number") - F.min("number")).alias("value_span"),
        F.count_if(F.col("number").isNull()).alias("null_count"),
    )


def date_ranges(table: DataFrame) -> DataFrame:
    """Return the earliest and latest date in each column with ``date`` or ``timestamp`` in its name.

    Columns may be of any type. Values that are not valid dates or timestamps count as null.
    """
    fields = [
        field
        for field in table.schema
        if "date" in field.name or "timestamp" in field.name
    ]
    if not fields:
        schema = (
            "column_name string, earliest_date date, latest_date date, null_count long"
        )
        return create_inline_table(table.sparkSession, [], schema)
    dates = table.select(
        *[
            _try_parse_date(field).alias(f"day_{index}")
            for index, field in enumerate(fields)
        ]
    )
    ranges = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.min(date_col).alias("earliest_date"),
            F.max(date_col).alias("latest_date"),
            F.count_if(F.col(date_col).isNull()).alias("null_count"),
        )
        for field, date_col in zip(fields, dates.columns)
    ]
    return dates.agg(F.array(*ranges).alias("ranges")).select(F.inline("ranges"))


def _try_parse_date(field: StructField) -> Column:
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return quoted_column(field.name).cast("date")
    return parse_as(quoted_column(field.name).cast("string"), DateType())
