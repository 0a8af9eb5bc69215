"""Per-click conversion credit under each attribution model.

The expressions read columns of the click fact table. Positions and journey lengths are not validated, and
a click whose journey length isn't positive gets null credit under the three multi-touch models.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model defaults: time-decay credit halves every seven positions; position-based gives first and last clicks 40% each.
HALF_LIFE_POSITIONS = 7
FIRST_CLICK_SHARE = 0.4
LAST_CLICK_SHARE = 0.4

# The weight of a position thousands past its journey's end would overflow a double. Weights are therefore split
# into an integer exponent (the *era*, in units of this many doublings) and a scaled weight. Normal clicks have era 0.
_DOUBLINGS_PER_ERA = 512


def is_converting_event() -> Column:
    """Return whether the event belongs to a converting journey."""
    return F.col("is_conversion_journey") == 1


def is_first_click() -> Column:
    """Return whether the click is the first in its journey; null if the position is null."""
    return F.col("click_position") == 1


def is_last_click() -> Column:
    """Return whether the click is the last in its journey; null if the position or journey length is null."""
    return F.col("click_position") == F.col("total_clicks_in_journey")


def has_journey_length() -> Column:
    """Return whether the journey length is positive, as the multi-touch models require."""
    return F.col("total_clicks_in_journey") > 0


def linear_credit() -> Column:
    """Split credit equally across the clicks in the journey."""
    return F.when(has_journey_length(), 1.0 / F.col("total_clicks_in_journey"))


def position_credit(
    first: float = FIRST_CLICK_SHARE, last: float = LAST_CLICK_SHARE
) -> Column:
    """Assign fixed shares to the first and last clicks and split the rest across the middle clicks.

    Journeys of one or two clicks have no middle and are split evenly. A click with a null or
    out-of-range position is treated as a middle click.
    """
    middle = round(1 - first - last, 12)
    if min(first, last, middle) < 0:
        raise ValueError(
            f"shares must be non-negative and sum to at most 1, got {first} and {last}"
        )
    length = F.col("total_clicks_in_journey")
    u_shaped_credit = (
        F.when(is_first_click(), first)
        .when(is_last_click(), last)
        .otherwise(middle / (length - 2))
    )
    return F.when(length > 2, u_shaped_credit).otherwise(linear_credit())


def decay_weight(half_life: float = HALF_LIFE_POSITIONS) -> Column:
    """Return a weight that is 1 at the journey's end and halves every ``half_life`` positions before it.

    The weight is scaled by the click's :func:`decay_era`, so it can only be summed with weights of the same era.
    """
    return F.pow(
        2.0, _decay_exponent(half_life) - decay_era(half_life) * _DOUBLINGS_PER_ERA
    )


def decay_era(half_life: float = HALF_LIFE_POSITIONS) -> Column:
    """Return the era (scaling exponent) of the click's :func:`decay_weight`; 0 if the weight is null."""
    return F.greatest(
        F.floor(_decay_exponent(half_life) / _DOUBLINGS_PER_ERA), F.lit(0)
    )


def rescale_to_era(weight: Column, era_offset: Column) -> Column:
    """Rescale a weight to the era ``era_offset`` above its own."""
    return weight * F.pow(0.5, era_offset * _DOUBLINGS_PER_ERA)


def _decay_exponent(half_life: float) -> Column:
    if half_life <= 0:
        raise ValueError(f"half_life must be positive, got {half_life}")
    offset_from_end = F.col("click_position").cast("double") - F.col(
        "total_clicks_in_journey"
    )
    return F.when(has_journey_length(), offset_from_end / half_life)
