"""Random low-cardinality raw tables in which ties, duplicates, nulls and orphaned foreign keys are common.

All data is synthetic, including the malformed file lines.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from clickledger.sources.schemas import RAW_SCHEMAS, SOURCES
from tests.tables import make_archive_rows

SECONDS_PER_DAY = 86_400

# Timestamps on both sides of zero and of session timeout, hour, day and week boundaries.
_TIMESTAMPS = [
    -SECONDS_PER_DAY - 1,
    -1,
    0,
    1,
    1_799,
    1_800,
    3_600,
    3_601,
    5_402,
    SECONDS_PER_DAY - 1,
    SECONDS_PER_DAY,
    7 * SECONDS_PER_DAY,
    8 * SECONDS_PER_DAY,
    24 * SECONDS_PER_DAY,
    31 * SECONDS_PER_DAY,
]
_COSTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "1.005",
            "2.01",
            "-0.335",
            "0.000000000000000001",
            "0.123456789012345678",
            "9999",
        ],
    ),
]
_AMOUNTS = [None, *map(Decimal, ["0", "0.01", "10", "10.01", "-5.55", "99999999.99"])]
_ORIGINS = [
    None,
    " ",
    "paid_search",
    " Paid_Search ",
    "social",
    "email\t",
    "direct_traffic",
    "E-mail_b2b",
    "MÍDIA_ótica",
    "\u00a0social\u2003",
]
_STATUSES = [
    None,
    "",
    "delivered",
    "delivered",
    " Delivered ",
    "delivered\t",
    "shipped",
]
_MALFORMED_VALUES = [
    "12x",
    "1d",
    "inf",
    "1.5",
    "99999999999999999999",
    "3000000000",
    "1e999",
    "2018-02-30",
    "NA",
    "",
    '"null"',
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all ten raw tables."""
    rng = random.Random(seed)
    rows_by_table = {
        "ad_events": _generate_ad_events(rng),
        **_generate_commerce_tables(rng),
    }
    for rows in rows_by_table.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return {
        **rows_by_table,
        "landing_lines": make_archive_rows(_generate_files(rng, rows_by_table)),
    }


def _generate_ad_events(rng: random.Random) -> list[dict]:
    def generate_event() -> dict:
        uid = rng.choice([None, 1, 1, 1, 1, 9, 10, *rng.choices(range(11, 90), k=5)])
        base_id = uid or 0
        return {
            "timestamp": rng.choice(
                [
                    None,
                    *_TIMESTAMPS,
                    *(rng.randrange(30 * SECONDS_PER_DAY) for _ in range(6)),
                ]
            ),
            "uid": uid,
            "campaign": rng.choice([None, -3, 9, 9, 10, 10, 100, 21, 22]),
            "click": rng.choice([None, 0, 2, 1, 1, 1, 1, 1]),
            "conversion": rng.choice([None, 0, 0, 2, 1, 1, 1, 1]),
            "attribution": rng.choice([None, 0, 0, 0, 1]),
            "conversion_id": rng.choice(
                [None, -1, base_id // 3, 100 + base_id, 100 + base_id, 99 + base_id]
            ),
            "conversion_timestamp": rng.choice([None, -1, *_TIMESTAMPS]),
            "click_pos": rng.choice([None, -2, -1, 0, 1, 1, 1, 2, 2, 3, 9]),
            "click_nb": rng.choice([None, -2, -1, 0, 1, 1, 2, 2, 3, 5, 9_000]),
            "cost": rng.choice(_COSTS),
            "cpo": rng.choice([None, Decimal(-1), Decimal("7.5")]),
            "time_since_last_click": rng.choice([None, -2, -1, 60]),
            **{f"cat{i}": rng.choice([None, -1, *range(i)]) for i in range(1, 10)},
            "load_day": rng.randrange(-1, 9),
        }

    return [generate_event() for _ in range(900)]


def _generate_commerce_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_id(prefix: str, cardinality: int) -> str | None:
        typical_ids = [f"{prefix}{rng.randrange(cardinality)}" for _ in range(12)]
        return rng.choice([None, f"{prefix}0", f"{prefix.upper()}1 ", *typical_ids])

    def generate_timestamp() -> datetime | None:
        # This local time falls in a daylight saving gap in the test session's time zone.
        dst_gap_timestamp = datetime(2017, 10, 15, 0, 30)
        typical_timestamps = [
            datetime(2018, 4, 1, 23, 59) + timedelta(days=15 * rng.randrange(14))
            for _ in range(9)
        ]
        return rng.choice(
            [None, datetime(1970, 1, 1), dst_gap_timestamp, *typical_timestamps]
        )

    def generate_date() -> date | None:
        return (timestamp := generate_timestamp()) and timestamp.date()

    generators = {
        "mql_id": lambda: generate_id("m", 80),
        "seller_id": lambda: generate_id("s", 30),
        "order_id": lambda: generate_id("o", 90),
        "product_id": lambda: generate_id("p", 12),
        "customer_id": lambda: generate_id(rng.choice("cs"), 20),
        "first_contact_date": generate_date,
        "origin": lambda: rng.choice(_ORIGINS),
        "order_status": lambda: rng.choice(_STATUSES),
        "string": lambda: rng.choice(
            [None, " ", "sp", " SP", "Rj\t", "Ação", 'a "b", c\\']
        ),
        "timestamp_ntz": generate_timestamp,
        "decimal(18,2)": lambda: rng.choice(_AMOUNTS),
        "double": lambda: rng.choice(
            [None, 2.5, 3.5, -0.5, 12.0, 3e9, float("inf"), float("nan")]
        ),
        "int": lambda: rng.choice([None, 1, 2]),
    }
    row_counts = {
        "qualified_leads": 120,
        "closed_leads": 60,
        "shop_orders": 100,
        "order_items": 200,
        "order_payments": 120,
    }
    return {
        source.name: [
            {
                field.name: generators.get(
                    field.name, generators.get(field.dataType.simpleString())
                )()
                for field in source.schema
            }
            for _ in range(row_counts.get(source.name, 25))
        ]
        for source in SOURCES[1:]
    }


def _generate_files(
    rng: random.Random, rows_by_table: dict[str, list[dict]]
) -> dict[str, list[str]]:
    files = {
        "ad_events/stale.csv": ["uid,timestamp", "1,junk"],
        "ad_events/notes.txt": ["not an export"],
        "order_items/old.csv.gz": ["order_id", "ignored"],
        "shop_orders/header only [1].csv": ["order_id,Refund.Date"],
        "shop_orders/_blank.csv": [
            "order_status,order_id",
            " ",
            ",",
            "order_status,order_id",
        ],
        "elsewhere/other.csv": ["a,b", "1,2,3"],
    }
    for source in SOURCES:
        if source.name != "shop_sellers":
            file_names = (
                ("a.tsv.gz", "b.tsv.gz")
                if source.name == "ad_events"
                else ("a.csv", "from_tsv.csv")
            )
            for file_name in file_names:
                files[f"{source.name}/{file_name}"] = _generate_export_lines(
                    rng,
                    source.name,
                    rng.choices(rows_by_table[source.name], k=60),
                    file_name,
                )
    return files


def _generate_export_lines(
    rng: random.Random, source_name: str, rows: list[dict], file_name: str
) -> list[str]:
    separator = "\t" if "tsv" in file_name else ","
    columns = [
        column for column in RAW_SCHEMAS[source_name].names if column != "load_day"
    ]
    if not file_name.startswith("a."):
        columns = rng.sample(columns[:-1], len(columns) - 1) + ["export_tag"]

    def format_field(value: object) -> str:
        if rng.random() < 0.015:
            return rng.choice(_MALFORMED_VALUES)
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if separator in text or '"' in text or rng.random() < 0.1
            else text
        )

    header = [
        rng.choice(
            [column, column, column.upper(), f" {column.replace('_', ' ').title()} "]
        )
        for column in columns
    ]
    lines = [separator.join(header)]
    for row in rows:
        fields = [format_field(row.get(column)) for column in columns]
        lines.append(
            separator.join(rng.choice([fields] * 12 + [fields[:2], [*fields, ""], []]))
        )
    return lines
