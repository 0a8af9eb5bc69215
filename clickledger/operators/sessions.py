"""Sessionization of ad events by user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.credit import is_converting_event
from clickledger.functions.numbers import floor_div

SESSION_TIMEOUT_SECONDS = 1_800


def sessionize_events(
    events: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Return one row per session. Only an inactivity gap longer than ``timeout_seconds`` ends a session."""
    return merge_partial_sessions(to_partial_sessions(events), timeout_seconds)


def to_partial_sessions(events: DataFrame) -> DataFrame:
    """Convert each staged event to a single-event session for :func:`merge_partial_sessions`."""
    is_click = F.col("is_click").eqNullSafe(1)
    return events.select(
        "user_id",
        F.col("click_timestamp_rel").alias("session_start"),
        F.col("click_timestamp_rel").alias("session_end"),
        F.lit(1).alias("event_count"),
        is_click.cast("int").alias("click_count"),
        F.col("click_cost").alias("total_cost"),
        (is_click & is_converting_event()).alias("has_converting_click"),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Merge partial sessions that overlap or are within ``timeout_seconds``. The result can be merged again.

    Partial sessions that start in the same time bucket of that length always belong together, so they are
    pre-aggregated. The window then processes one row per bucket, regardless of how many events a user has.
    """
    buckets = _merge_by_group(
        partial_sessions, floor_div("session_start", timeout_seconds)
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    last_activity = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "follows_pause", F.col("session_start") - last_activity > timeout_seconds
    )
    return _merge_by_group(flagged, F.count_if("follows_pause").over(user_window))


def _merge_by_group(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("group", group_key)
        .groupBy("user_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[
                F.sum(name).alias(name)
                for name in ("event_count", "click_count", "total_cost")
            ],
            F.bool_or("has_converting_click").alias("has_converting_click"),
        )
        .drop("group")
    )
