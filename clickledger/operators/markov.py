"""Attribution by removal effect in a first-order Markov chain (Anderl et al., 2016)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.kernels import (
    TILE_ROLES,
    TILE_SCHEMA,
    make_tile_updater,
    expected_visits,
)
from clickledger.functions.keys import numeric_id
from clickledger.functions.numbers import HOUR, floor_div, zero_if_null, ratio, sum_if
from clickledger.operators.facts import JOURNEY_KEY, in_journey
from clickledger.operators.frames import with_label_columns, union_by_name
from clickledger.operators.skew import with_previous_value
from clickledger.sources.workspace import checkpoint

# Special states of the chain. All other states are numeric campaign ids, so the names cannot collide.
START, WON, LOST = "start", "won", "lost"

TILE_STATES = 512
NEGLIGIBLE_EFFECT = 1e-9


def attribution_markov_removal(
    touchpoints: DataFrame, tile_states: int = TILE_STATES
) -> DataFrame:
    """Credit each campaign by its removal effect: the share of conversions lost if it always led to ``LOST``.

    Removing a campaign loses the paths that reach it and then convert. The probability of reaching it is its
    expected visits from ``START`` divided by those from itself, so one expected-visits matrix gives all effects.
    The matrix is split into ``tile_states`` by ``tile_states`` tiles, which bounds task size but changes no result.
    """
    transitions = checkpoint(campaign_transitions(touchpoints))
    num_states, num_conversions = transitions.agg(
        F.count_distinct("source"),
        zero_if_null(sum_if(F.col("target") == WON, "steps")),
    ).first()
    # START has no incoming transitions and WON has no outgoing ones, so they only need row 0 and column 1.
    campaign_indices = (
        transitions.filter(F.col("source") != START)
        .select(F.col("source").alias("campaign_id"))
        .distinct()
        .withColumn("number", F.row_number().over(Window.orderBy("campaign_id")) + 1)
    )
    transition_matrix = (
        transitions.filter(F.col("target") != LOST)
        .join(campaign_indices.toDF("source", "row"), "source", "left")
        .join(campaign_indices.toDF("target", "column"), "target", "left")
        .fillna({"row": 0, "column": 1})
    )
    row, column = F.col("row"), F.col("column")
    visit_stats = (
        _compute_expected_visits(
            transition_matrix, num_states + 2, min(tile_states, num_states + 2)
        )
        .filter((row == 0) | (column == 1) | (row == column))
        .groupBy(F.greatest(row, column).alias("number"))
        .agg(
            sum_if(row == 0, "visits").alias("from_start"),
            zero_if_null(sum_if(row == column, "visits")).alias("returns"),
            sum_if(column == 1, "visits").alias("wins"),
        )
    )
    global_window = Window.partitionBy()
    visit_stats = visit_stats.withColumn(
        "overall", sum_if(F.col("number") == 1, "wins").over(global_window)
    )
    raw_effect = zero_if_null(
        ratio(F.col("from_start") / (1 + F.col("returns")) * F.col("wins"), "overall")
    )
    removal_effect = F.when(raw_effect < NEGLIGIBLE_EFFECT, 0.0).otherwise(
        F.least(raw_effect, F.lit(1.0))
    )
    credit_share = zero_if_null(
        ratio("removal_effect", F.sum("removal_effect").over(global_window))
    )
    effects = campaign_indices.join(visit_stats, "number", "left").select(
        "campaign_id", removal_effect.alias("removal_effect")
    )
    return effects.withColumn("attributed_conversions", credit_share * num_conversions)


def count_transitions(touchpoints: DataFrame) -> DataFrame:
    """Count the click path transitions from each ``source`` state to each ``target`` state.

    Each journey is a path ending in ``WON``, and a user's remaining clicks form one path ending in ``LOST``.
    Self-transitions do not affect absorption probabilities, so they are excluded.
    """
    clicks = (
        touchpoints.filter(F.col("campaign_id").isNotNull())
        .select(
            "user_id",
            F.when(in_journey(), F.col("conversion_id")).alias("conversion_id"),
            F.col("click_timestamp_rel").alias("time"),
            numeric_id("campaign_id").alias("campaign"),
        )
        .distinct()
    )
    incoming_counts = (
        with_previous_value(
            clicks,
            JOURNEY_KEY,
            ["time", "campaign"],
            floor_div("time", HOUR),
            "campaign",
        )
        .groupBy(
            "previous", "campaign", F.col("conversion_id").isNotNull().alias("won")
        )
        .count()
    )
    previous_state = F.coalesce(F.col("previous").cast("string"), F.lit(START))
    current_state = F.col("campaign").cast("string")
    outcome = F.when(F.col("won"), WON).otherwise(LOST)
    count = F.col("count")
    # The number of paths ending at a campaign is its incoming transitions minus its outgoing transitions.
    count_deltas = F.stack(
        F.lit(3),
        previous_state,
        current_state,
        count,
        current_state,
        outcome,
        count,
        previous_state,
        outcome,
        -count,
    )
    return (
        incoming_counts.select(count_deltas.alias("source", "target", "steps"))
        .groupBy("source", "target")
        .agg(F.sum("steps").alias("steps"))
        .filter((F.col("steps") > 0) & (F.col("source") != F.col("target")))
    )


def campaign_transitions(touchpoints: DataFrame) -> DataFrame:
    """Return the Markov chain: :func:`count_transitions` with each transition's probability in ``chance``."""
    return _with_transition_probability(count_transitions(touchpoints))


def _with_transition_probability(transitions: DataFrame) -> DataFrame:
    return transitions.withColumn(
        "chance", ratio("steps", F.sum("steps").over(Window.partitionBy("source")))
    )


def _compute_expected_visits(
    transition_matrix: DataFrame, num_states: int, tile_size: int
) -> DataFrame:
    """Compute the non-zero (row, column, visits) entries of Q + Q^2 + Q^3 + ..., given Q as (row, column, chance).

    Each iteration adds one block of intermediate states (blocked Kleene closure). Visits within the pivot
    block come from squaring its diagonal tile, and every tile then needs only its pivot-row and pivot-column tiles.
    """

    def get_tile_index(axis: str) -> Column:
        return floor_div(axis, tile_size).cast("int").alias(f"tile_{axis}")

    cell_offset = (
        F.col("row") % tile_size * tile_size + F.col("column") % tile_size
    ).alias("place")
    tiles = (
        transition_matrix.groupBy(get_tile_index("row"), get_tile_index("column"))
        .agg(F.collect_list(F.struct(cell_offset, "chance")).alias("cells"))
        .selectExpr(
            "tile_row", "tile_column", "cells.place AS places", "cells.chance AS visits"
        )
    )
    num_blocks = -(-num_states // tile_size)
    tile_key = (F.col("tile_row"), F.col("tile_column"))
    block_indices = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    for pivot in range(num_blocks):
        tiles = checkpoint(tiles)
        pivot_visits = expected_visits(
            tiles.filter((tile_key[0] == pivot) & (tile_key[1] == pivot)).toArrow(),
            tile_size,
        )
        incoming_tiles = tiles.filter(tile_key[1] == pivot).withColumn(
            "tile_column", block_indices
        )
        outgoing_tiles = tiles.filter(tile_key[0] == pivot).withColumn(
            "tile_row", block_indices
        )
        labelled_tiles = union_by_name(
            with_label_columns(df, role=role)
            for role, df in zip(TILE_ROLES, (tiles, incoming_tiles, outgoing_tiles))
        )
        tiles = labelled_tiles.groupBy(*tile_key).applyInArrow(
            make_tile_updater(pivot_visits), TILE_SCHEMA
        )
    return tiles.select(*tile_key, F.inline(F.arrays_zip("places", "visits"))).select(
        (tile_key[0] * tile_size + floor_div("places", tile_size)).alias("row"),
        (tile_key[1] * tile_size + F.col("places") % tile_size).alias("column"),
        "visits",
    )
