"""Jobs that profile the raw tables before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import profiling, sketches
from clickledger.operators.frames import with_label_columns, union_by_name
from clickledger.sources.schemas import AD_EVENTS, MODELLED_SOURCES
from clickledger.sources.tables import read_raw


def _read_raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "ad_events").filter(F.col("click") == 1)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of every clickstream column."""
    return profiling.profile_columns(read_raw(spark, data_dir, "ad_events"))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts for all modelled tables, scanning each once."""
    return union_by_name(
        with_label_columns(
            sketches.approx_profile_columns(read_raw(spark, data_dir, source.name)),
            table_name=source.name,
        )
        for source in MODELLED_SOURCES
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as shared devices: users, campaigns and context codes with at least 0.1% of events."""
    return sketches.approx_heavy_keys(
        read_raw(spark, data_dir, "ad_events"), ["uid", "campaign", "cat7"]
    )


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of the click and conversion flags, with the click rate and the conversion rate."""
    return profiling.flag_rates(
        read_raw(spark, data_dir, "ad_events"), {"click": 2, "conversion": 3}
    )


def describe_journey_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journey length statistics for all raw clicks (including the -1 sentinel) and for clicks in a journey."""
    scopes = {"all_clicks": F.lit(True), "in_journey": F.col("click_nb") > 0}
    return profiling.describe_numeric(
        _read_raw_clicks(spark, data_dir), "click_nb", scopes
    )


def top_journey_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent journey lengths among raw clicks."""
    return profiling.get_top_values(
        _read_raw_clicks(spark, data_dir), "click_nb"
    ).withColumnRenamed("row_count", "click_count")


def preview_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the three earliest raw clicks."""
    return profiling.preview_rows(
        _read_raw_clicks(spark, data_dir).select(*AD_EVENTS.schema.names), 3
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of leads by normalized origin and of orders by raw status."""
    origins_df = profiling.value_distribution(
        read_raw(spark, data_dir, "qualified_leads"), "origin", normalize=True
    )
    statuses_df = profiling.value_distribution(
        read_raw(spark, data_dir, "shop_orders"), "order_status"
    )
    combined_df = union_by_name(
        [
            with_label_columns(origins_df, column_name="origin"),
            with_label_columns(statuses_df, column_name="order_status"),
        ]
    )
    return combined_df.orderBy("column_name", F.desc("row_count"))


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join key overlap between leads and deals, and between deals and sellers."""
    relationships = (
        ("mql_id", "qualified_leads", "closed_leads"),
        ("seller_id", "closed_leads", "shop_sellers"),
    )
    return union_by_name(
        with_label_columns(
            profiling.compute_key_overlap(
                read_raw(spark, data_dir, left_table),
                read_raw(spark, data_dir, right_table),
                join_key,
            ),
            key_column=join_key,
            left_table=left_table,
            right_table=right_table,
        )
        for join_key, left_table, right_table in relationships
    )
