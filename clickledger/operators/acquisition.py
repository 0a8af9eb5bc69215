"""Customer acquisition cost (CAC) and return on ad spend by acquisition channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.keys import id_text
from clickledger.functions.numbers import (
    DAY,
    brl_total,
    floor_div,
    zero_if_null,
    ratio,
    sum_if,
)
from clickledger.functions.text import clean_label
from clickledger.operators.channels import CHANNEL
from clickledger.operators.dimensions import channel_attributes
from clickledger.operators.frames import union_by_name
from clickledger.operators.skew import join_lookup
from clickledger.sources.workspace import checkpoint

# Paid media channels, which share unmapped spend. Other channels only incur spend mapped directly to them.
PAID_CHANNELS = ("paid_search", "display", "display_ads", "social", "social_media")


def get_latest_campaign_channels(entries: DataFrame) -> DataFrame:
    """Return the latest channel for each ``campaign_id`` from (campaign, channel, entered_on) rows.

    Entries without a channel are ignored. Ties on the same day go to the alphabetically first channel.
    """
    return (
        entries.withColumn(CHANNEL, clean_label("channel"))
        .filter(F.col("campaign").isNotNull() & (F.col(CHANNEL) != ""))
        .groupBy(F.col("campaign").alias("campaign_id"))
        .agg(
            F.min_by(CHANNEL, F.struct(-F.unix_date("entered_on"), CHANNEL)).alias(
                CHANNEL
            )
        )
    )


def channel_acquisition_cost(
    events: DataFrame,
    qualified_leads: DataFrame,
    sellers: DataFrame,
    sales: DataFrame,
    campaign_channels: DataFrame | None = None,
    brl_rate: DataFrame | float | None = None,
    paid_channels: tuple[str, ...] = PAID_CHANNELS,
) -> DataFrame:
    """Compute ad spend, cost per lead, CAC and the GMV of acquired sellers for each channel.

    ``campaign_channels`` maps ``campaign_id`` to ``acquisition_channel``; a mapped campaign's cost is that
    channel's ``mapped_spend``. The cost of unmapped campaigns is ``shared_spend``: an estimate, allocated in
    proportion to the distinct leads of ``paid_channels``, or of all channels if no paid channel has a lead.
    ``spend_basis`` lists the spend types in a row, and ``ad_spend`` sums to the cost of all staged events.

    ``brl_rate`` converts ad cost to BRL. It is either a constant or a (day_index, brl_rate) table whose mean is
    used for missing days. Without a rate, ``spend_currency`` is "unconverted" and ``return_on_spend`` mixes
    currencies.

    A seller is attributed to the channel of its earliest dated deal, and its delivered sales count from that day.
    ``cac`` is spend per new seller and ``return_on_spend`` is GMV per unit of spend, null for a channel with
    no spend.
    """
    attributed_sales = join_lookup(sales, sellers, ["seller_id"]).filter(
        F.col("sale_date") >= F.col("won_date")
    )
    spend, is_converted = _campaign_spend(events, brl_rate)
    if campaign_channels is not None:
        channel_lookup = campaign_channels.groupBy(id_text("campaign_id")).agg(
            F.min(CHANNEL).alias(CHANNEL)
        )
        spend = spend.join(channel_lookup, "campaign_id", "left")
    leads = qualified_leads.select(CHANNEL, "mql_id").distinct()
    channels = checkpoint(
        union_by_name(
            [
                leads,
                sellers.select(CHANNEL, "seller_id"),
                attributed_sales.select(CHANNEL, "item_total_brl"),
                spend,
            ]
        )
        .groupBy(CHANNEL)
        .agg(
            F.count("mql_id").alias("total_leads"),
            F.count("seller_id").alias("new_sellers"),
            brl_total(F.sum("item_total_brl")).alias("gmv_brl"),
            sum_if(F.col(CHANNEL).isNotNull(), "spend").alias("mapped"),
            sum_if(F.col(CHANNEL).isNull(), "spend").alias("unmapped"),
        )
    )

    is_paid = F.col(CHANNEL).isin(*paid_channels)
    unmapped_spend, paid_leads, total_leads = channels.agg(
        F.sum("unmapped"), sum_if(is_paid, "total_leads"), F.sum("total_leads")
    ).first()
    is_eligible = (F.col("total_leads") > 0) & (is_paid if paid_leads else F.lit(True))
    shared_spend = F.when(
        is_eligible,
        ratio("total_leads", F.lit(paid_leads or total_leads)) * unmapped_spend,
    )
    spend_basis = F.concat_ws(
        " and ", *(F.when(F.isnotnull(basis), basis) for basis in ("mapped", "shared"))
    )
    return (
        channels.withColumn(
            "shared", shared_spend if total_leads else F.col("unmapped")
        )
        .filter((F.col("total_leads") > 0) | (spend_basis != ""))
        .withColumn("ad_spend", zero_if_null("mapped") + zero_if_null("shared"))
        .select(
            CHANNEL,
            channel_attributes(CHANNEL)["channel_type"].alias("channel_type"),
            "total_leads",
            "new_sellers",
            F.when(spend_basis != "", spend_basis)
            .otherwise("none")
            .alias("spend_basis"),
            F.lit("BRL" if is_converted else "unconverted").alias("spend_currency"),
            *(
                zero_if_null(basis).alias(f"{basis}_spend")
                for basis in ("mapped", "shared")
            ),
            "ad_spend",
            ratio("ad_spend", "total_leads").alias("cost_per_lead"),
            ratio("ad_spend", "new_sellers").alias("cac"),
            "gmv_brl",
            ratio("gmv_brl", "ad_spend").alias("return_on_spend"),
        )
    )


def _campaign_spend(
    events: DataFrame, brl_rate: DataFrame | float | None
) -> tuple[DataFrame, bool]:
    """Return daily ``spend`` per campaign and whether it was converted to BRL."""
    day = floor_div("click_timestamp_rel", DAY).alias("day_index")
    costs = events.groupBy("campaign_id", day).agg(F.sum("click_cost").alias("cost"))
    daily_rate = F.lit(None)
    if isinstance(brl_rate, DataFrame):
        rate_lookup = brl_rate.groupBy("day_index").agg(
            F.max("brl_rate").cast("double").alias("rate")
        )
        costs = costs.join(rate_lookup, "day_index", "left")
        daily_rate = F.col("rate")
        brl_rate = rate_lookup.agg(F.avg("rate")).first()[0]
    spend = F.col("cost").cast("double") * F.coalesce(
        daily_rate, F.lit(brl_rate), F.lit(1.0)
    )
    return (
        costs.select(id_text("campaign_id"), spend.alias("spend")),
        brl_rate is not None,
    )
