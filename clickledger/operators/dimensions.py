"""The calendar and channel dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.keys import surrogate_key
from clickledger.functions.text import title_case

CALENDAR_START = "2016-01-01"
CALENDAR_END = "2019-12-31"

# The channel taxonomy. Unlisted channels default to a label derived from their key and the type "Other".
CHANNEL_LABELS = {"direct_traffic": "Direct"}
CHANNEL_TYPES = {
    "organic_search": "Owned / Earned",
    "referral": "Owned / Earned",
    "direct_traffic": "Owned / Earned",
    "paid_search": "Paid",
    "social_media": "Social",
    "email": "CRM",
}

_NAME_WIDTH = len("Wednesday")
_SATURDAY = 6


def dim_date(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Build the date dimension with one row per day from ``start`` to ``end``, inclusive.

    Weeks follow ISO 8601 and start on Monday. Month and day names are right-padded with spaces to a fixed width.
    """
    start_date = date.fromisoformat(start)
    end_date = date.fromisoformat(end)
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    day_of_week = F.weekday(day) + 1
    return days.select(
        day.alias("date_id"),
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month_num"),
        F.rpad(F.date_format(day, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        F.monthname(day).alias("month_abbr"),
        F.weekofyear(day).alias("week_of_year"),
        day_of_week.alias("day_of_week"),
        F.rpad(F.date_format(day, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        (day_of_week >= _SATURDAY).alias("is_weekend"),
        year_month(day).alias("year_month"),
        F.date_format(day, "yyyy-'Q'Q").alias("year_quarter"),
    )


def year_month(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2018-03``."""
    return F.date_format(date_col, "yyyy-MM")


def channel_attributes(key_col: str) -> dict[str, Column]:
    """Return ID, label and type expressions for the channel in ``key_col``; all are null for a null channel.

    They depend only on the key, so facts and marts compute them instead of joining the dimension.
    """
    channel = F.col(key_col)
    attributes = {
        "channel_id": surrogate_key(key_col),
        "channel_label": F.coalesce(
            _map_lookup(CHANNEL_LABELS, channel),
            title_case(F.translate(channel, "_", " ")),
        ),
        "channel_type": F.coalesce(_map_lookup(CHANNEL_TYPES, channel), F.lit("Other")),
    }
    return {
        name: F.when(channel.isNotNull(), expr) for name, expr in attributes.items()
    }


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(text) for pair in mapping.items() for text in pair])[
        key
    ]


def dim_channel(qualified_leads: DataFrame) -> DataFrame:
    """Build one row per acquisition channel in the staged leads, with a stable surrogate key, label and type."""
    return (
        qualified_leads.select(F.col("acquisition_channel").alias("channel_key"))
        .filter(F.col("channel_key").isNotNull())
        .distinct()
        .withColumns(
            {"channel_name": F.col("channel_key"), **channel_attributes("channel_key")}
        )
        .select(
            "channel_id", "channel_key", "channel_name", "channel_label", "channel_type"
        )
    )
