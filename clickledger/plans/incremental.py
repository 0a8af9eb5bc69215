"""Incremental batch and streaming jobs that update the live tables from raw tables.

When rerun on the same ``target``, a job resumes where it stopped and processes only new raw files, in
``batches`` batches, without double-counting. It raises ``ChangedInputError`` if a previously processed file
has been rewritten or deleted, for example by a load that overwrites the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators import staging
from clickledger.sources.tables import read_raw
from clickledger.sources.workspace import resolve_output_folder
from clickledger.streaming import clickstream, feeds, leads, orders, reports
from clickledger.streaming.merging import LiveTable

# Live tables that consume raw ad events, keyed by folder name.
CLICKSTREAM_TABLES: dict[str, type[LiveTable]] = {
    "latest_clicks": clickstream.LatestClicks,
    "distinct_clicks": clickstream.DistinctClicks,
    "hourly_traffic": clickstream.HourlyTraffic,
    "conversions": clickstream.ConversionJourneys,
    "sessions": clickstream.UserSessions,
    "campaign_costs": reports.CampaignCosts,
    "attribution": reports.AttributionComparison,
}


def get_live_table_folder(target: str, table_name: str) -> str:
    """Return the warehouse folder that holds a live table and its streaming checkpoint."""
    return f"{target}/live/{table_name}"


def start_event_stream(
    events: DataFrame, target: str, table_name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates one of the warehouse's clickstream tables from raw ad events."""
    folder = get_live_table_folder(target, table_name)
    table = CLICKSTREAM_TABLES[table_name](events.sparkSession, folder)
    return feeds.start_live_table_stream(
        events, table, f"{folder}/checkpoint", interval
    )


def _apply_deliveries(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    batches: int,
    table_name: str,
) -> DataFrame:
    def read_batches(files: Iterable[str], num_batches: int) -> list[DataFrame]:
        return feeds.split_by_load_day(
            read_raw(spark, data_dir, "ad_events", files), num_batches
        )

    table = CLICKSTREAM_TABLES[table_name](
        spark, get_live_table_folder(resolve_output_folder(spark, target), table_name)
    )
    feeds.apply_new_files(table, data_dir, ["ad_events"], read_batches, batches)
    return table.read()


def _stream_deliveries(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    batches: int,
    table_name: str,
) -> DataFrame:
    table = CLICKSTREAM_TABLES[table_name](
        spark, get_live_table_folder(resolve_output_folder(spark, target), table_name)
    )
    feeds.stream_new_files(table, data_dir, {"ad_events": table.reads}, batches=batches)
    return table.read()


def upsert_touchpoints(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert new batches into a click table with a unique key, so corrections replace the original rows."""
    return _apply_deliveries(spark, data_dir, target, batches, "latest_clicks")


def incremental_campaign_cpa(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update the campaign cost report with exact results after each batch, without rereading earlier batches."""
    return _apply_deliveries(spark, data_dir, target, batches, "campaign_costs")


def upsert_order_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert one current row per order, handling out-of-order status updates, payments and items."""
    staging_fns = {
        "shop_orders": staging.stage_orders,
        "order_payments": staging.stage_order_payments,
        "order_items": staging.stage_order_items,
    }

    def read_batches(files: Iterable[str], num_batches: int) -> list[DataFrame]:
        staged_dfs = [
            stage_fn(read_raw(spark, data_dir, name, files))
            for name, stage_fn in staging_fns.items()
        ]
        return feeds.split_evenly(orders.build_order_changes(*staged_dfs), num_batches)

    table = orders.CurrentOrders(
        spark,
        get_live_table_folder(resolve_output_folder(spark, target), "current_orders"),
    )
    feeds.apply_new_files(table, data_dir, staging_fns, read_batches, batches)
    return table.read()


def stream_touchpoints(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ad events into a table of cleaned, deduplicated clicks."""
    return _stream_deliveries(spark, data_dir, target, batches, "distinct_clicks")


def stream_campaign_hourly(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ad events into hourly traffic and spend aggregates per campaign."""
    return _stream_deliveries(spark, data_dir, target, batches, "hourly_traffic")


def stream_conversion_journeys(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ad events into the conversion fact table, updating each journey as new clicks arrive."""
    return _stream_deliveries(spark, data_dir, target, batches, "conversions")


def stream_attribution(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ad events into the comparison of all five attribution models."""
    return _stream_deliveries(spark, data_dir, target, batches, "attribution")


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ad events into user sessions with a 30-minute inactivity timeout."""
    return _stream_deliveries(spark, data_dir, target, batches, "sessions")


def stream_lead_closures(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = feeds.DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Join the lead and deal streams, and append each deal won within 90 days with its lead's channel."""
    table = leads.LeadClosures(
        spark,
        get_live_table_folder(resolve_output_folder(spark, target), "lead_closures"),
    )
    columns_by_source = {"qualified_leads": ["*"], "closed_leads": ["*"]}
    feeds.stream_new_files(
        table, data_dir, columns_by_source, leads.leads_and_deals, batches
    )
    return table.read()
