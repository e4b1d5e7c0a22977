"""Tests for mart metrics on hand-written data and for the mart write paths."""

from decimal import Decimal

import pytest

from orderloom import schema
from orderloom.marts.items import ITEMS_MART, compute_items_mart
from orderloom.marts.orders import METRIC_COLUMNS, ORDERS_MART, compute_orders_mart
from orderloom.plans import marts
from orderloom.plans.load import load_new_files
from orderloom.plans.refresh import refresh
from orderloom.sources.lock import AlreadyRunningError, run_lock
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import open_warehouse
from tests.support import (
    parse_timestamp,
    day,
    land_file,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def one_day(tmp_path_factory):
    """Write one day of data: seven orders with lines from two buyers, and one order without lines."""
    paid = {"paid_at": "2025-03-03"}
    rows = {
        schema.STORES: [{}],
        schema.CATEGORIES: [{}],
        schema.ITEMS: [
            {"item_id": 1, "item_price": 100},
            {"item_id": 2, "item_price": 30},
        ],
        schema.ORDERS: [
            {"order_id": 1, "order_discount": 10, "delivery_cost": 50} | paid,
            {"order_id": 2, "user_id": 2} | paid,
            {
                "order_id": 3,
                "canceled_at": "2025-03-03",
                "order_cancellation_reason": "Ошибка приложения",
            },
            {
                "order_id": 4,
                "canceled_at": "2025-03-04",
                "order_cancellation_reason": "Проблемы с оплатой",
            },
            {
                "order_id": 5,
                "canceled_at": "2025-03-04",
                "order_cancellation_reason": "Передумал",
            },
            {
                "order_id": 6,
                "order_cancellation_reason": "Ошибка приложения",
                "delivery_cost": 20,
            },
            {"order_id": 7},
            {"order_id": 8, "delivery_cost": 999},
        ],
        schema.LINES: [
            {
                "order_id": 1,
                "item_quantity": 3,
                "item_canceled_quantity": 1,
                "item_discount": 50,
            },
            {"order_id": 2, "item_replaced_id": 2},
            {"order_id": 2, "item_id": 2},
            {"order_id": 2, "item_id": 98, "item_canceled_quantity": 1},
            {"order_id": 2, "item_id": 99, "item_canceled_quantity": 1},
            {"order_id": 3, "item_replaced_id": 0},
            *(
                {"order_id": order_id, "item_quantity": 2, "item_canceled_quantity": 5}
                for order_id in (4, 5, 6, 7)
            ),
        ],
        schema.DELIVERIES: [
            {"order_id": 1, "driver_id": 9},
            *(
                {"order_id": order_id, "delivered_at": "2025-03-03 11:00"}
                for order_id in (1, 3, 4)
            ),
            {"order_id": 8, "driver_id": 2, "delivered_at": "2025-03-03 11:00"},
        ],
    }
    return write_tables(tmp_path_factory.mktemp("one-day"), rows)


def test_orders_mart_metrics(spark, one_day):
    [row] = marts.orders_mart(spark, one_day).collect()
    assert row.asDict() == {
        "dt": day("2025-03-03"),
        "year": 2025,
        "month": 3,
        "day": 3,
        "city": "Зареченск",
        "store_id": 1,
        "store_name": "Лавка",
        "turnover": 90 + 60 + 100,
        "revenue": 150,
        "profit": 80,
        "delivery_cost": 70,
        "orders_created": 7,
        "orders_delivered": 3,
        "orders_canceled": 3,
        "cancels_after_delivery": 1,
        "cancels_service_side": 2,
        "buyers": 2,
        "avg_check": 75,
        "orders_per_buyer": 3,
        "revenue_per_buyer": 75,
        "orders_with_driver_change": 1,
        "active_couriers": 2,
    }


def test_items_mart_metrics(spark, one_day):
    assert collect_sorted_rows(
        marts.items_mart(spark, one_day),
        "city",
        "item_id",
        *list(ITEMS_MART.columns)[-8:],
    ) == [
        ("Подгорье", None, 2, 2, 0, 1, 1, 0, 0, 0),
        ("Подгорье", 1, 13, 21, 4, 7, 5, 400, 300, 290),
        ("Подгорье", 2, 0, 0, 1, 1, 0, 30, 30, 30),
    ]


@pytest.mark.parametrize(
    ("rebuild", "table"),
    [(marts.rebuild_orders_mart, ORDERS_MART), (marts.rebuild_items_mart, ITEMS_MART)],
)
def test_rebuild_adds_no_duplicates_on_rerun_and_preserves_mart_on_failure(
    spark, one_day, tmp_path, rebuild, table
):
    mart_path = str(tmp_path / "mart")
    first_run, second_run = (
        collect_sorted_rows(rebuild(spark, one_day, mart_path)) for _ in range(2)
    )
    assert len(first_run) == len(second_run)
    overflow_tables = {
        schema.ORDERS: [{}],
        schema.LINES: [{"item_quantity": 9_999_999}],
        schema.ITEMS: [{"item_price": 9_999_999}],
    }
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        rebuild(spark, write_tables(tmp_path / "too-much", overflow_tables), mart_path)
    assert collect_sorted_rows(Snapshot(spark, mart_path).read(table)) == second_run


def order_on_day(number, **columns):
    """Build an order whose date, store and item are unique to `number`."""
    ids = dict.fromkeys(["order_id", "store_id", "item_id"], number)
    return ids | {"created_at": f"2025-0{1 + number % 2}-{number:02}"} | columns


def test_update_merges_only_changed_rows_and_backfill_rewrites_only_its_date_range(
    spark, site
):
    def land_and_load(file_name, landed_at, rows):
        land_file(site.landing, file_name, landed_at, rows)
        load_new_files(spark, site.landing, site.warehouse, site.ledger)

    land_and_load(
        "1.parquet",
        "2025-03-01",
        [*map(order_on_day, range(1, 8)), order_on_day(8, item_replaced_id=2)],
    )
    marts.rebuild_orders_mart(
        spark, site.warehouse, site.orders_mart, at=parse_timestamp("2025-03-01 06:00")
    )
    old_items = collect_sorted_rows(
        marts.rebuild_items_mart(spark, site.warehouse, site.items_mart)
    )
    corrections = [
        order_on_day(1, created_at="2025-02-21"),
        order_on_day(
            9, item_id=2, item_price=5, store_id=3, store_address="Киоск, Заречье"
        ),
        order_on_day(4, item_quantity=2),
        order_on_day(5, delivered_at="2025-02-05 12:00"),
        order_on_day(6, address_text="Заречье, д. 1"),
    ]
    land_and_load("2.parquet", "2025-03-02", corrections)
    warehouse = open_warehouse(spark, site.warehouse)

    changes_df = marts.update_orders_mart(
        spark, site.warehouse, site.orders_mart, at=parse_timestamp("2025-03-02 06:00")
    )
    assert {dt.day: change for dt, _, change in changes_df.collect()} == {
        1: "deleted",
        **dict.fromkeys([9, 21], "inserted"),
        **dict.fromkeys([2, 3, 4, 5, 8], "updated"),
    }
    merged_df = Snapshot(spark, site.orders_mart).read(ORDERS_MART)
    assert collect_sorted_rows(merged_df, *METRIC_COLUMNS) == collect_sorted_rows(
        compute_orders_mart(warehouse)
    )
    assert [
        day_of_month
        for day_of_month, created_at in collect_sorted_rows(
            merged_df, "day", "created_at"
        )
        if created_at.day == 1
    ] == [6, 7]
    assert marts.update_orders_mart(spark, site.warehouse, site.orders_mart).isEmpty()
    assert collect_sorted_rows(
        Snapshot(spark, site.orders_mart).read(ORDERS_MART)
    ) == collect_sorted_rows(merged_df)

    previous_snapshot = Snapshot(spark, site.items_mart)
    for _ in range(2):
        backfilled_df = marts.backfill_items_mart(
            spark, site.warehouse, site.items_mart, day("2025-02-01"), day("2025-02-09")
        )
        recomputed_rows = [
            row
            for row in collect_sorted_rows(compute_items_mart(warehouse))
            if row[1] == 2 and row[3] <= 9
        ]
        assert (
            collect_sorted_rows(backfilled_df)
            == [row for row in old_items if row[1] == 1] + recomputed_rows
        )
    rewritten_partitions = Snapshot(spark, site.items_mart).parts_changed_since(
        ITEMS_MART, previous_snapshot
    )
    assert rewritten_partitions == {
        f"2025-02-0{day_of_month}" for day_of_month in (1, 3, 5, 7, 9)
    }


def test_backfill_rejects_reversed_date_range(spark, site):
    with pytest.raises(ValueError):
        marts.backfill_items_mart(
            spark, site.warehouse, site.items_mart, day("2025-02-02"), day("2025-02-01")
        )


def test_end_to_end_refresh_is_idempotent_and_rejects_concurrent_runs(spark, site):
    land_file(
        site.landing,
        "1.parquet",
        "2025-03-04",
        [{"item_price": 1.005, "item_quantity": 2, "delivery_cost": 1}],
    )
    expected = [
        (day("2025-03-03"), 1, 1, Decimal("2.02"), 0, -1, 1, 2, Decimal("2.02"))
    ]
    assert collect_sorted_rows(refresh(spark, site)) == expected
    assert collect_sorted_rows(refresh(spark, site)) == expected
    with run_lock(spark, site.warehouse, "refresh"), pytest.raises(AlreadyRunningError):
        refresh(spark, site)


def test_refresh_builds_marts_before_raising_on_unreadable_file(spark, site, tmp_path):
    land_file(site.landing, "1.parquet", "2025-03-04", [{}])
    # Synthetic, deliberately corrupt Parquet file.
    (tmp_path / "landing" / "2.parquet").write_text("PAR1")
    with pytest.raises(OSError, match="2.parquet"):
        refresh(spark, site)
    assert collect_sorted_rows(
        Snapshot(spark, site.orders_mart).read(ORDERS_MART), "turnover"
    ) == [(100,)]


@pytest.mark.parametrize(
    "write",
    [marts.rebuild_orders_mart, marts.rebuild_items_mart, marts.update_orders_mart],
)
def test_concurrent_mart_writes_are_rejected(spark, empty_dir, tmp_path, write):
    with run_lock(spark, str(tmp_path), "write"), pytest.raises(AlreadyRunningError):
        write(spark, empty_dir, str(tmp_path))
