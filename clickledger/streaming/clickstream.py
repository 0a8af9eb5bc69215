"""Live click, hourly traffic, journey and session tables. Each accepts raw ad events in any order and batching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.credit import is_converting_event
from clickledger.functions.keys import id_text, surrogate_key
from clickledger.functions.numbers import DAY, HOUR, floor_div
from clickledger.operators import facts, sessions
from clickledger.operators.facts import CLICK_KEY
from clickledger.operators.frames import sum_by
from clickledger.operators.staging import stage_ad_events
from clickledger.streaming.merging import (
    AppendOnlySummaryTable,
    LiveTable,
    MergedTable,
    get_distinct_periods,
)

EVENT_COLUMNS = ("uid", "timestamp", "campaign", "click", "conversion", "cost")


def stage_events(batch: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage raw events with numeric ids. Live tables store ids as numbers and return them as strings."""
    return stage_ad_events(batch, text_ids=False, keep=extra_columns)


def stage_clicks(batch: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage raw events with :func:`stage_events` and keep only the clicks."""
    return stage_events(batch, *extra_columns).filter(F.col("is_click") == 1)


class LatestClicks(MergedTable):
    """Clicks upserted by user, second and campaign, so a resent or corrected click replaces the earlier one.

    The latest ``load_day`` takes precedence. Ties go to the highest cost, then to the converting version.
    """

    reads = (*EVENT_COLUMNS, "load_day")

    def parts(self, batch: DataFrame) -> DataFrame:
        load_day = F.coalesce(
            "load_day",
            F.raise_error(
                "a click has no load_day, so its order of arrival is unknown"
            ),
        )
        return stage_clicks(batch, "load_day").select(
            *CLICK_KEY,
            "click_cost",
            "is_conversion_journey",
            load_day.alias("first_load_day"),
            load_day.alias("last_load_day"),
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        version = F.struct("last_load_day", "click_cost", "is_conversion_journey")
        return (
            partials_df.groupBy(*CLICK_KEY)
            .agg(
                F.max(version).alias("winner"),
                F.min("first_load_day").alias("first_load_day"),
            )
            .select(*CLICK_KEY, "winner.*", "first_load_day")
        )

    def period(self) -> Column:
        return floor_div("click_timestamp_rel", DAY)

    def read(self) -> DataFrame:
        return self.table.read().select(
            surrogate_key(*CLICK_KEY).alias("touchpoint_id"),
            id_text("user_id"),
            "click_timestamp_rel",
            id_text("campaign_id"),
            "click_cost",
            "is_conversion_journey",
            "first_load_day",
            "last_load_day",
        )


class DistinctClicks(LiveTable):
    """An append-only table of cleaned clicks that drops duplicates, however late they arrive.

    Duplicates share an event day, so a batch is deduplicated against only the day partitions it covers.
    """

    reads = (
        *EVENT_COLUMNS,
        "click_pos",
        "click_nb",
        "conversion_id",
        "conversion_timestamp",
    )
    _DETAILS = (
        "click_position",
        "total_clicks_in_journey",
        "click_cost",
        "is_conversion_journey",
    )

    def parts(self, batch: DataFrame) -> DataFrame:
        return stage_clicks(batch).select(
            *CLICK_KEY, *self._DETAILS, "conversion_id", "conversion_timestamp_rel"
        )

    def absorb(self, batch_id: str, updates_df: DataFrame) -> None:
        if self.table.has_applied(batch_id):
            return
        day = floor_div("click_timestamp_rel", DAY)
        clicks_df = updates_df.withColumn("is_stored", F.lit(False))
        if self.table.periods():
            clicks_df = (
                self.table.read(get_distinct_periods(updates_df, day))
                .withColumn("is_stored", F.lit(True))
                .unionByName(clicks_df)
            )
        deduplicated_df = clicks_df.groupBy(*updates_df.columns).agg(
            F.bool_or("is_stored").alias("is_stored")
        )
        self.table.commit(
            batch_id, deduplicated_df.filter(~F.col("is_stored")).drop("is_stored"), day
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            surrogate_key(*CLICK_KEY).alias("touchpoint_id"),
            id_text("user_id"),
            id_text("campaign_id"),
            "click_timestamp_rel",
            *self._DETAILS,
            id_text("conversion_id"),
            "conversion_timestamp_rel",
        )


class HourlyTraffic(MergedTable):
    """Events, clicks and spend by campaign and hour. A late event updates the hour of its event time."""

    reads = EVENT_COLUMNS

    def parts(self, batch: DataFrame) -> DataFrame:
        is_click = F.col("is_click").eqNullSafe(1)
        return stage_events(batch).select(
            "campaign_id",
            (floor_div("click_timestamp_rel", HOUR) * HOUR).alias("hour_start"),
            F.lit(1).alias("event_count"),
            is_click.cast("int").alias("click_count"),
            (is_click & is_converting_event()).cast("int").alias("converting_clicks"),
            F.col("click_cost").alias("total_cost"),
            F.when(is_click, F.col("click_cost")).otherwise(0).alias("click_spend"),
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return sum_by(partials_df, "campaign_id", "hour_start")

    def period(self) -> Column:
        return floor_div("hour_start", DAY)

    def read(self) -> DataFrame:
        return self.table.read().withColumn("campaign_id", id_text("campaign_id"))


class ConversionJourneys(AppendOnlySummaryTable):
    """The conversion fact table, in which each new click updates its journey."""

    reads = (*EVENT_COLUMNS, "click_nb", "conversion_id", "conversion_timestamp", "cpo")

    def parts(self, batch: DataFrame) -> DataFrame:
        return facts.partial_journey_summaries(stage_clicks(batch))

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return facts.merge_journey_summaries(partials_df)

    def read(self) -> DataFrame:
        return facts.to_conversion_fact(super().read())


class UserSessions(AppendOnlySummaryTable):
    """Sessions per user. A late event can extend or merge existing sessions."""

    reads = EVENT_COLUMNS

    def parts(self, batch: DataFrame) -> DataFrame:
        return sessions.to_partial_sessions(stage_events(batch))

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return sessions.merge_partial_sessions(partials_df)

    def read(self) -> DataFrame:
        return super().read().withColumn("user_id", id_text("user_id"))
