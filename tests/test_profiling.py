"""Tests for profiling and data quality checks on non-warehouse tables."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.operators import profiling, quality
from clickledger.operators.quality import Check
from clickledger.sources.tables import create_inline_table
from tests.tables import collect_sorted_tuples


@pytest.mark.parametrize("size", [2, 5, 1_000])
def test_describe_numeric_is_numerically_stable_for_large_floats(spark, size):
    values = 1e9 + np.random.default_rng(size).normal(0, 3, size).round(1)
    df = create_inline_table(spark, [(value,) for value in [None, *values]], "v double")
    (row,) = profiling.describe_numeric(df, "v", block_width=0.5).collect()
    assert row[:2] == ("all", size)
    assert row["std_value"] == pytest.approx(values.std(ddof=1))
    assert row["mean_value"] == pytest.approx(values.mean(), abs=1e-5)
    assert row[4:] == pytest.approx(np.percentile(values, range(0, 101, 25)), abs=1e-5)


def test_stddev_of_single_value_is_null(spark):
    summary_df = profiling.describe_numeric(spark.range(7, 8), "id")
    assert collect_sorted_tuples(summary_df) == [
        ("all", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    ]


def test_top_values_breaks_ties_at_cutoff_by_value(spark):
    df = create_inline_table(
        spark, [(value,) for value in (9, 3, 3, 1, None, None, None)], "v int"
    )
    assert collect_sorted_tuples(profiling.get_top_values(df, "v", k=2)) == [
        (1, 1, 2),
        (3, 2, 1),
    ]


def test_preview_sorts_nulls_last_and_keeps_duplicates(spark):
    df = create_inline_table(
        spark, [(None, 1), (2, None), (2, 5), (2, 5), (1, 9)], "a int, b int"
    )

    def collect_preview(n, **kwargs):
        return [tuple(row) for row in profiling.preview_rows(df, n, **kwargs).collect()]

    assert collect_preview(3) == [(1, 9), (2, 5), (2, 5)]
    assert collect_preview(9)[3:] == [(2, None), (None, 1)]
    assert collect_preview(1, where=F.col("b") < 9, order_by=["b"]) == [(None, 1)]


def test_ranges_treat_malformed_values_as_null(spark):
    # Synthetic rows with deliberately malformed values.
    rows = [
        ("2018-02-30", date(2020, 1, 1), "1e3"),
        ("2018-02-03 10:00:00", None, "12x"),
        ("1970-01-01", None, "-2"),
    ]
    df = create_inline_table(
        spark, rows, "won_date string, timestamp date, amount string"
    )
    assert collect_sorted_tuples(profiling.get_numeric_range(df, "amount")) == [
        (-2.0, 1000.0, 1002.0, 1)
    ]
    assert collect_sorted_tuples(profiling.date_ranges(df)) == [
        ("timestamp", date(2020, 1, 1), date(2020, 1, 1), 2),
        ("won_date", date(1970, 1, 1), date(2018, 2, 3), 1),
    ]


def test_key_overlap(example):
    overlap_df = profiling.compute_key_overlap(
        example.raw("qualified_leads"), example.raw("closed_leads"), "mql_id"
    )
    assert collect_sorted_tuples(overlap_df) == [(7, 6, 4, 57.1, 67.0)]


def test_checks_count_null_rows_and_duplicate_values(spark):
    df = create_inline_table(
        spark,
        [("a", 1), ("a", 1), ("a", 2), ("A", None), (None, 3), (None, 4)],
        "k string, v int",
    )
    checks = [
        Check("t", "k", "unique"),
        Check("t", "k", "not_null"),
        Check("t", "v", "not_null"),
    ]
    checks.append(Check("u", "k", "unique"))
    assert collect_sorted_tuples(
        quality.run_checks({"t": df, "u": df.limit(0)}, checks)
    ) == [
        ("t", "k", "not_null", 2, False),
        ("t", "k", "unique", 1, False),
        ("t", "v", "not_null", 1, False),
        ("u", "k", "unique", 0, True),
    ]
    assert collect_sorted_tuples(quality.check_unique(df, "k")) == [("a", 3)]
    assert collect_sorted_tuples(quality.check_not_null(df, "v")) == [("v", "A", None)]
    with pytest.raises(ValueError, match="positive"):
        quality.run_checks({"t": df}, [Check("t", "v", "positive")])
