"""A small synthetic test dataset with deliberately dirty data.

It covers edge cases that are rare in the sample data: orphaned foreign keys, zero and negative IDs, ties of every
kind, values at rounding and range boundaries, timestamps at midnight and across a daylight saving time transition,
and skewed keys that account for a third of all rows.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from orderloom import schema
from orderloom.schema import Table
from orderloom.sources.tables import Site, get_ledger_snapshot, get_warehouse_snapshot
from tests.support import parse_timestamp, land_file

NAN, INFINITY = float("nan"), float("inf")

FILES = {
    "a.parquet": "2025-03-01 06:00",
    "b (1)+%20.parquet": "2025-03-02 06:00",
    "c[0].parquet": "2025-03-02 06:00",
    "я.parquet": "2025-02-27 06:00",
    "d.parquet": "2025-03-09 02:30",
    "loaded.parquet": "2025-03-03 06:00",
    "E.PARQUET": "2025-03-05 06:00",
    "f.parquet.tmp": "2025-03-09 04:00",
}
LISTED = FILES | {"empty.parquet": "2025-02-20 06:00", "_SUCCESS": "2025-03-01 06:00"}
CITIES = ["Зареченск", " зареченск ", "ЗАРЕЧЕНСК", "Подгорье", ""]
NAMES = ["card", "Card", "card ", "", "ёж", "ёж", "Ａ", "🍋"]
REASONS = [
    None,
    None,
    "Ошибка приложения",
    "Проблемы с оплатой",
    "ошибка приложения",
    "",
    "Передумал",
]
PHONES = ["+0 (100) 1", "01001", "0000", "none", "", *(f"+0{n}" for n in range(20, 90))]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    return {**_generate_warehouse_tables(rng), **_generate_landing_tables(rng)}


def create_edge_case_site(spark: SparkSession, data_dir: str, root: Path) -> Site:
    """Create a deployment seeded with the edge-case dataset's warehouse and ledger."""
    site = Site.under(str(root))
    get_warehouse_snapshot(spark, data_dir).branch(site.warehouse)
    get_ledger_snapshot(spark, data_dir).branch(site.ledger)
    return site


def land_edge_case_files(data_dir: str, landing: str, file_names: list[str]) -> None:
    for file_name in file_names:
        rows = pq.read_table(
            f"{data_dir}/order_feed.parquet", filters=[("file_name", "=", file_name)]
        )
        land_file(
            landing,
            file_name,
            LISTED[file_name],
            rows.select(list(schema.FEED.columns)),
        )


def _random_id(rng: random.Random, max_id: int) -> int:
    """Return a skewed ID: 1 a third of the time, otherwise a uniform value from -1 to `max_id`."""
    return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_id)


def _random_timestamp(rng: random.Random):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    return (
        parse_timestamp("2025-03-08 18:00")
        + timedelta(minutes=30 * rng.randint(0, 70))
        + jitter
    )


def _random_day(rng: random.Random):
    return parse_timestamp("2024-12-28") + timedelta(
        days=rng.choice([40, rng.randint(0, 73), rng.randint(68, 73)])
    )


def _value_or_none(rng: random.Random, value, keep_probability: float = 0.7):
    return value if rng.random() < keep_probability else None


def _generate_warehouse_tables(rng: random.Random) -> dict[Table, list[dict]]:
    choice = rng.choice
    orders = [
        {
            "order_id": order_id,
            "created_at": _random_day(rng),
            "paid_at": _value_or_none(rng, _random_day(rng)),
            "canceled_at": _value_or_none(rng, _random_day(rng), 0.3),
            "order_discount": choice([0, 0, 7.5, 33.33, 100, 150, -10]),
            "order_cancellation_reason": choice(REASONS),
            "delivery_city": choice(CITIES),
            "address_text": choice(
                [
                    "",
                    "  ",
                    f"Дом {order_id}",
                    f"дом {rng.randint(0, 999)}",
                    f" ДОМ {order_id - 1} ",
                ]
            ),
            "delivery_cost": choice([0, 99.99, 150, -5]),
            "user_id": _random_id(rng, 42),
            "store_id": _random_id(rng, 6),
            "payment_type_id": _random_id(rng, 5),
        }
        for order_id in range(-1, 200)
    ]
    lines = {
        (order_id, item_id): {
            "order_id": order_id,
            "item_id": item_id,
            "item_quantity": choice([1, 1, 2, 3, 0.33, 0, -1]),
            "item_canceled_quantity": choice([0, 0, 0, 0, 0.5, 5, -1]),
            "item_discount": choice([0, 0, 10, 12.5, 33.33, 100, 999.99, -20]),
            "item_replaced_id": _value_or_none(
                rng, choice([0, item_id, rng.randint(-1, 70)]), 0.12
            ),
        }
        for order_id, item_id in (
            (_random_id(rng, 210), _random_id(rng, choice([8, 70]))) for _ in range(900)
        )
    }
    for duplicate_id, original in enumerate(
        [*orders[5:25], *orders[5:10]], start=2**40
    ):
        orders.append(original | {"order_id": duplicate_id})
        original_lines = [
            line for line in lines.values() if line["order_id"] == original["order_id"]
        ]
        for line in original_lines:
            overrides = (
                {"item_quantity": 7} if rng.random() < 0.1 else {"item_discount": 5}
            )
            lines[duplicate_id, line["item_id"]] = (
                line | {"order_id": duplicate_id} | overrides
            )

    deliveries = {}
    for _ in range(400):
        driver_id, order_id, start = (
            _random_id(rng, 14),
            _random_id(rng, 210),
            _random_timestamp(rng),
        )
        end = start + timedelta(
            minutes=choice([-30, 0, 30, 30, 60, 60, 61, 90, 90, rng.randint(1, 3000)])
        )
        timestamps = {
            "delivery_started_at": _value_or_none(rng, start, 0.85),
            "delivered_at": _value_or_none(rng, end, 0.8),
        }
        deliveries[driver_id, order_id] = {
            "driver_id": driver_id,
            "order_id": order_id,
        } | timestamps

    return {
        schema.USERS: [
            {"user_id": user_id, "user_phone": choice(PHONES)}
            for user_id in range(-1, 40)
        ],
        schema.COURIERS: [{"driver_id": driver_id} for driver_id in range(12)],
        schema.STORES: [
            {"store_id": store_id, "store_city": choice(CITIES[:2] + CITIES[-1:])}
            for store_id in range(5)
        ],
        schema.PAYMENT_TYPES: [
            {"payment_type_id": n, "payment_type": NAMES[n % 3]} for n in (0, 1, 2, 3)
        ],
        schema.CATEGORIES: [
            {"item_category_id": n, "item_category": NAMES[-1 - n % 3]}
            for n in (1, 2, 4, 9)
        ],
        schema.ITEMS: [
            {
                "item_id": item_id,
                "item_title": choice(NAMES),
                "item_price": choice([0, 0.01, 1.01, 80, 129.9, 99999.99]),
                "item_category_id": _random_id(rng, 4),
            }
            for item_id in range(-1, 55)
        ],
        schema.ORDERS: orders,
        schema.LINES: list(lines.values()),
        schema.DELIVERIES: list(deliveries.values()),
    }


def _generate_landing_tables(rng: random.Random) -> dict[Table, list[dict]]:
    feed = []
    while len(feed) < 900:
        file_name = rng.choice(list(FILES))
        row = _generate_feed_row(rng)
        if feed and rng.random() < 0.4:
            # Duplicate an earlier row, either exactly or with one column changed, often within the same file.
            column = rng.choice([*row, "payment_type", "item_category"])
            original = rng.choice(feed)
            row, file_name = original | {column: row[column]}, rng.choice(
                [file_name, original["file_name"]]
            )
        feed.append(row | {"file_name": file_name, "landed_at": FILES[file_name]})
    return {
        schema.FEED: feed,
        schema.LISTING: [
            {"file_name": file_name, "landed_at": landed_at}
            for file_name, landed_at in LISTED.items()
        ],
        schema.LEDGER: [
            {"file_name": "loaded.parquet", "processed_at": "2025-03-01"},
            {"file_name": "gone.parquet"},
        ],
    }


def _generate_feed_row(rng: random.Random) -> dict:
    choice = rng.choice
    row = {
        "order_id": choice(
            [_random_id(rng, 260), _random_id(rng, 260), 2**33 + rng.randint(0, 20)]
        ),
        "user_id": _random_id(rng, 50),
        "user_phone": choice(PHONES),
        "driver_id": _random_id(rng, 16),
        "driver_phone": choice(PHONES),
        "store_id": choice([1, 1, 2, 5, 7]),
        "store_address": choice(
            [", ", "Лавка, ", "Лавка,  Город, ул., 1", "А, Б, В", "Лавка,, , x"]
        ),
        "address_text": choice(["", ", ", "без запятой", 'Город, "дом"\n1 🔔']),
        "payment_type": choice(NAMES),
        "item_id": choice([1, rng.randint(30, 62)]),
        "item_title": choice([*NAMES, "  "]),
        "item_category": choice(NAMES),
        "item_price": choice(
            [1.005, 2.675, 129.89999389648438, 100, 100.005, 0.0, -0.0, -3.555, 1e-9]
        ),
        "item_quantity": choice([1, 2, 0.335, -1]),
        "item_canceled_quantity": choice([0.0, -0.0, 0.5, 5]),
        "item_replaced_id": _value_or_none(rng, choice([0, rng.randint(50, 70)]), 0.3),
        "item_discount": choice([0, 12.5, 999.994]),
        "order_discount": choice([0, 7.505, -999.994]),
        "delivery_cost": choice([0, 149.995, 9999999.994]),
        "created_at": _random_timestamp(rng),
        "paid_at": _value_or_none(rng, _random_timestamp(rng)),
        "canceled_at": _value_or_none(rng, _random_timestamp(rng), 0.2),
        "order_cancellation_reason": choice(REASONS),
        "delivery_started_at": _value_or_none(rng, _random_timestamp(rng)),
        "delivered_at": _value_or_none(rng, _random_timestamp(rng), 0.4),
    }
    while rng.random() < 0.2:
        column = choice(list(row))
        invalid_values = (
            [NAN, INFINITY, -INFINITY, 1e300, 9999999.995]
            if schema.FEED.columns[column] == "double"
            else []
        )
        row[column] = choice(
            [
                None,
                *invalid_values,
                *(["Лавка,Город"] if column == "store_address" else []),
            ]
        )
    return row
