"""Data quality checks and audits. Violations are reported in the results rather than raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.keys import numeric_id, id_text
from clickledger.functions.numbers import DAY, floor_div, zero_if_null, sum_if
from clickledger.operators.facts import JOURNEY_KEY, in_journey
from clickledger.operators.frames import with_label_columns, union_by_name
from clickledger.operators.profiling import get_key_matches
from clickledger.operators.skew import join_lookup
from clickledger.sources.tables import create_inline_table


class Check(NamedTuple):
    """A data quality rule for a single column."""

    table_name: str
    column_name: str
    check_name: Literal["unique", "not_null"]


class ForeignKey(NamedTuple):
    """A child table column that references the column of the same name in a parent table."""

    child_table: str
    key_column: str
    parent_table: str


def check_not_null(table: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of ``columns``, once per null column, identified by ``column_name``."""
    null_columns = [F.when(F.col(name).isNull(), name) for name in columns]
    return (
        table.filter(reduce(or_, map(F.isnull, columns)))
        .select(F.explode(F.array(*null_columns)).alias("column_name"), "*")
        .filter(F.col("column_name").isNotNull())
    )


def check_unique(table: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value in ``column`` with its number of ``occurrences``."""
    return (
        table.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures``: the number of null rows or duplicated values.

    All checks share one aggregation. Each column is scanned once, and columns without a uniqueness check
    are filtered to their nulls.
    """
    unknown_checks = {check.check_name for check in checks} - {"unique", "not_null"}
    if unknown_checks:
        raise ValueError(f"unknown checks: {sorted(unknown_checks)}")
    columns = list(
        dict.fromkeys((check.table_name, check.column_name) for check in checks)
    )
    value = F.col("value")

    def select_values(index: int, table: str, column: str) -> DataFrame:
        values = tables[table].select(
            F.lit(index).alias("column_no"), F.col(column).cast("string").alias("value")
        )
        return (
            values
            if Check(table, column, "unique") in checks
            else values.filter(value.isNull())
        )

    violations = (
        union_by_name(
            select_values(index, *column) for index, column in enumerate(columns)
        )
        .groupBy("column_no", value)
        .count()
        .groupBy("column_no")
        .agg(
            sum_if(value.isNull(), "count").alias("null_rows"),
            F.count_if(value.isNotNull() & (F.col("count") > 1)).alias(
                "repeated_values"
            ),
        )
    )
    rules = create_inline_table(
        violations.sparkSession,
        [
            (columns.index((check.table_name, check.column_name)), *check)
            for check in checks
        ],
        "column_no int, table_name string, column_name string, check_name string",
    )
    failures = zero_if_null(
        F.when(F.col("check_name") == "unique", F.col("repeated_values")).otherwise(
            F.col("null_rows")
        )
    )
    return rules.join(violations, "column_no", "left").select(
        *Check._fields, failures.alias("failures"), (failures == 0).alias("passed")
    )


def orphan_key_audit(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """For each foreign key, count the child rows with null or orphaned keys, which an inner join would drop."""

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        is_null = F.col(fk.key_column).isNull()
        is_orphan = ~is_null & ~F.col("is_matched")
        counts = get_key_matches(
            tables[fk.child_table], tables[fk.parent_table], fk.key_column
        ).agg(
            zero_if_null(F.sum("left_rows")).alias("child_rows"),
            zero_if_null(sum_if(is_null, "left_rows")).alias("null_rows"),
            zero_if_null(sum_if(is_orphan, "left_rows")).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
        return with_label_columns(counts, **fk._asdict())

    return union_by_name(map(audit_foreign_key, foreign_keys))


def journey_integrity_audit(touchpoints: DataFrame) -> DataFrame:
    """Return journeys whose source positions, lengths, timestamps or IDs would drop or double-count credit."""
    clicks = F.count("*")
    position = F.col("click_position")
    length = F.col("total_clicks_in_journey")
    has_valid_length = (
        (F.count(length) == clicks)
        & (F.min(length) == clicks)
        & (F.max(length) == clicks)
    )
    has_valid_positions = (
        (F.count_distinct(position) == clicks)
        & (F.min(position) == 1)
        & (F.max(position) == clicks)
    )
    click_after_conversion = F.max("click_timestamp_rel") > F.max(
        "conversion_timestamp_rel"
    )
    journey_clicks = touchpoints.filter(in_journey())
    journeys = journey_clicks.groupBy(*JOURNEY_KEY).agg(
        clicks.alias("observed_clicks"),
        F.max(length).alias("declared_clicks"),
        (~has_valid_length).alias("wrong_length"),
        (~has_valid_positions).alias("wrong_positions"),
        click_after_conversion.eqNullSafe(True).alias("click_after_conversion"),
    )
    shared_ids = (
        journey_clicks.groupBy("conversion_id")
        .agg(
            (F.min(numeric_id("user_id")) != F.max(numeric_id("user_id"))).alias(
                "shared_id"
            )
        )
        .filter("shared_id")
    )
    return (
        join_lookup(journeys, shared_ids, ["conversion_id"], "left")
        .fillna({"shared_id": False})
        .filter(
            F.greatest(
                "wrong_length", "wrong_positions", "click_after_conversion", "shared_id"
            )
        )
        .withColumns({name: id_text(name) for name in JOURNEY_KEY})
    )


def delivery_lateness(raw_events: DataFrame) -> DataFrame:
    """Summarise the late-arriving events in each daily load, which revise figures reported for earlier days."""
    days_late = F.col("load_day") - floor_div("timestamp", DAY)
    return raw_events.groupBy("load_day").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.isnull("timestamp")).alias("undated_events"),
        F.count_if(days_late > 0).alias("late_events"),
        F.max(days_late).alias("max_days_late"),
        zero_if_null(sum_if(days_late > 0, "cost")).alias("late_cost"),
    )
