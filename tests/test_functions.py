"""Edge case tests for column expressions."""

from __future__ import annotations

import csv
import hashlib
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)

from clickledger.functions import credit, fields, numbers, text
from clickledger.functions.keys import NULL_KEY_PART, surrogate_key
from clickledger.sources.tables import create_inline_table


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_inline_table(spark, rows, schema).select(expression).collect()
    ]


def test_surrogate_key_preserves_null_positions(spark):
    keys = evaluate(
        spark,
        surrogate_key("a", "b"),
        "a long, b long",
        [(1, 100), (1, None), (None, 1)],
    )
    hash_inputs = ["1-100", f"1-{NULL_KEY_PART}", f"{NULL_KEY_PART}-1"]
    assert keys == [hashlib.md5(value.encode()).hexdigest() for value in hash_inputs]


def test_floor_div_is_exact_at_int64_bounds(spark):
    values = [-(2**63), -3_601, -3_600, -1, 0, 3_599, 3_600, 2**63 - 1]
    assert evaluate(spark, numbers.floor_div("v", 3_600), "v long", values) == [
        value // 3_600 for value in values
    ]


def test_rounded_ratio_rounds_half_away_from_zero_and_returns_null_for_zero_divisor(
    spark,
):
    rows = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("100499.99"), 100_000),
        (Decimal(1), 0),
    ]
    quotients = evaluate(
        spark, numbers.rounded_ratio("a", "n", 2), "a decimal(38,2), n long", rows
    )
    assert quotients == [1.01, -1.01, 1.0, None]


def test_round_float_sum_ignores_floating_point_error_at_ties(spark):
    sums = [0.125 - 1e-15, 0.1249999, 1e40, None]
    assert evaluate(spark, numbers.round_float_sum("v"), "v double", sums) == [
        0.13,
        0.12,
        1e40,
        None,
    ]


def test_label_and_name_normalization(spark):
    assert evaluate(
        spark, text.clean_label("v"), "v string", [" MÍDIA ", "a\t", "  "]
    ) == ["mídia", "a\t", ""]
    assert evaluate(
        spark, text.normalize_name(F.col("v")), "v string", ["\u00a0Click  Nb\t"]
    ) == ["click__nb"]
    titles = evaluate(
        spark,
        text.title_case(F.col("v")),
        "v string",
        ["e-mail blast", "b2b ótica\t", "", "-x"],
    )
    assert titles == ["E-Mail Blast", "B2b Ótica\t", "", "-X"]


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_split_fields_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(1)
    field_values = [
        "".join(rng.choices('a "\\,\t|é', k=rng.randrange(5))) for _ in range(1_000)
    ]
    records = [rng.choices(field_values, k=rng.randint(1, 5)) for _ in range(400)]
    records.append(['long "field", ' * 20_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    assert (
        evaluate(spark, fields.split_fields(F.col("v"), separator), "v string", lines)
        == records
    )


@pytest.mark.parametrize(
    ("data_type", "parsed", "unfit"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7},
            ["12x", "1.0", "1e3", "-", "3000000000"],
        ),
        (
            DoubleType(),
            {"1e-05": 1e-5, "-2.5": -2.5},
            ["1d", "inf", "Infinity", "0x10", "1e999"],
        ),
        (
            DecimalType(28, 18),
            {"1e-18": Decimal("1e-18")},
            ["10000000000", "1e999999999", "1,5"],
        ),
        (DecimalType(18, 2), {"0e10000": 0, "1e-999999999": 0}, ["1e10000"]),
        (
            DateType(),
            {"2016-02-29": date(2016, 2, 29)},
            ["2018-02-29", "2018", "0000-01-01", "today"],
        ),
        (
            TimestampNTZType(),
            {"2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30)},
            ["2018-01-01 24:00:00"],
        ),
    ],
)
def test_parse_as(spark, data_type, parsed, unfit):
    # The strings in ``unfit`` are synthetic and deliberately invalid.
    values = evaluate(
        spark, fields.parse_as(F.col("v"), data_type), "v string", [*parsed, *unfit]
    )
    assert values == [*parsed.values(), *[None] * len(unfit)]


def test_narrowest_type(spark):
    expected = {
        "007": "bigint",
        str(2**63 - 1): "bigint",
        str(2**63): "double",
        "1e3": "double",
        "1x": "string",
    }
    assert evaluate(
        spark, fields.narrowest_type(F.col("v")), "v string", [*expected, None]
    ) == [*expected.values(), None]


@pytest.mark.parametrize(
    "share",
    [
        credit.linear_credit,
        credit.position_credit,
        lambda: credit.position_credit(0.1, 0.6),
    ],
)
def test_credits_sum_to_one_for_complete_journey(spark, share):
    for journey_length in (1, 2, 3, 50):
        clicks = [
            (position, journey_length) for position in range(1, journey_length + 1)
        ]
        credits = evaluate(
            spark, share(), "click_position int, total_clicks_in_journey int", clicks
        )
        assert sum(credits) == pytest.approx(1)


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="sum to at most 1"):
        credit.position_credit(0.6, 0.6)
    with pytest.raises(ValueError, match="positive"):
        credit.decay_weight(0)
    with pytest.raises(ValueError, match="separator"):
        fields.split_fields(F.col("line"), "ab")
