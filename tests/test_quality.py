"""Tests for the warehouse audit and landing file quality checks, using hand-written data."""

import json

import pytest
from pyspark.sql.functions import lit

from orderloom import schema
from orderloom.plans.load import load_new_files
from orderloom.quality.audit import audit_warehouse
from orderloom.quality.constraints import (
    ConstraintViolationError,
    validate_written_partitions,
)
from orderloom.quality.feed import file_row_counts
from orderloom.quality.loaded import MISSING_KEYS, verify_loaded_files
from orderloom.quality.losses import dropped_order_lines, quarantine_impact
from orderloom.quality.orders import confirm_duplicate_orders
from orderloom.quality.repeats import resent_files, spelling_variants
from orderloom.reports.history import attribute_history
from orderloom.sources.frames import create_small_df
from orderloom.sources.store import Snapshot, Transaction
from orderloom.sources.tables import open_warehouse
from tests.support import parse_timestamp, land_file, collect_sorted_rows, write_tables

VALID_TABLES = {table: [{}] for table in schema.WAREHOUSE_TABLES}
LATER_VERSION = {"file_name": "b.parquet", "landed_at": "2025-03-05"}


def test_valid_warehouse_passes_audit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", VALID_TABLES | {schema.LINES: [{"item_replaced_id": 0}]}
    )
    assert audit_warehouse(spark, data_dir, str(tmp_path / "findings")).passed


def test_audit_detects_each_violation_type(spark, tmp_path):
    invalid_tables = {
        schema.USERS: [{}, {"user_phone": "+0 101"}],
        schema.STORES: [{"store_city": None}],
        schema.LINES: [{"item_replaced_id": 77}],
    }
    audit = audit_warehouse(
        spark,
        write_tables(tmp_path / "tables", VALID_TABLES | invalid_tables),
        str(tmp_path / "findings"),
    )
    assert audit.violations == {
        "wh_users primary key": 2,
        "wh_store not null": 1,
        "wh_order_to_item.item_replaced_id foreign key": 1,
    }
    assert (
        json.loads(collect_sorted_rows(audit.offending_rows)[0][1])["item_replaced_id"]
        == 77
    )
    assert Snapshot(spark, str(tmp_path / "findings")).marks == {"passed": False}


@pytest.mark.parametrize(
    ("copies", "problem"), [(1, "unknown driver_id"), (2, "repeated key")]
)
def test_constraint_violations_are_rejected_before_commit(
    spark, tmp_path, copies, problem
):
    timestamp = parse_timestamp("2025-03-01")
    table = schema.DELIVERIES
    transaction = Transaction(spark, str(tmp_path))
    rows = [(1, 1, timestamp, timestamp, timestamp, "a.parquet")] * copies
    transaction.replace(table, create_small_df(spark, table.stored_columns, rows))
    with pytest.raises(ConstraintViolationError, match=problem):
        validate_written_partitions(transaction, table, None)


def test_duplicate_order_detection_handles_fingerprint_collisions(spark, tmp_path):
    item_by_order = {1: 10, 2: 20, 3: 10, 4: 20, 5: 30, 6: 20}
    rows = {
        schema.ORDERS: [{"order_id": order_id} for order_id in item_by_order],
        schema.LINES: [
            {"order_id": order_id, "item_id": item_id}
            for order_id, item_id in item_by_order.items()
        ],
    }
    warehouse = open_warehouse(spark, write_tables(tmp_path, rows))
    orders_df = warehouse.orders.withColumns(
        {"line_count": lit(1), "fingerprint": lit(0)}
    )
    duplicates_df = confirm_duplicate_orders(
        orders_df, warehouse.lines.select("order_id", "item_id", "item_quantity")
    )
    assert collect_sorted_rows(duplicates_df, "order_id", "original_order_id") == [
        (3, 1),
        (4, 2),
        (6, 2),
    ]


def test_reports_missing_stale_and_dropped_order_lines(spark, tmp_path):
    invalid_row = LATER_VERSION | {"item_price": None}
    first_batch = [{"item_id": item_id} for item_id in (1, 2, 4)]
    second_batch = [
        LATER_VERSION,
        *(invalid_row | {"item_id": item_id} for item_id in (1, 2, 3)),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            schema.FEED: first_batch + second_batch,
            schema.LINES: [{"item_id": 5}, {"order_id": 2}],
        },
    )
    outcomes = collect_sorted_rows(
        quarantine_impact(spark, data_dir), "item_id", "outcome"
    )
    assert outcomes == [(1, "covered"), (2, "stale"), (3, "missing")]
    assert collect_sorted_rows(
        dropped_order_lines(spark, data_dir), "item_id", "last_file"
    ) == [(4, "a.parquet"), (5, None)]


def test_quality_checks_are_consistent_with_loaded_data(spark, site, tmp_path):
    pending_row = {"item_replaced_id": 99}
    invalid_row = {"store_address": "no city", "user_phone": "+0 999"}
    first_batch = [{"user_phone": "+0 9"}, {"item_id": 2}, {"item_id": 3} | pending_row]
    second_batch = [
        {"user_phone": "+0 1"},
        invalid_row,
        {"item_id": 4} | pending_row,
        {"item_id": 4} | invalid_row,
    ]
    land_file(site.landing, "a.parquet", "2025-03-04", first_batch)
    land_file(site.landing, "b.parquet", "2025-03-04", second_batch)
    root = str(tmp_path)
    assert collect_sorted_rows(
        quarantine_impact(spark, root), "item_id", "outcome"
    ) == [(1, "covered"), (4, "missing")]
    dropped_lines = collect_sorted_rows(dropped_order_lines(spark, root))

    load_new_files(spark, *site[:3])
    warehouse = open_warehouse(spark, root)
    assert collect_sorted_rows(warehouse.lines, "item_id") == [(1,), (2,)]
    assert (
        collect_sorted_rows(dropped_order_lines(spark, root))
        == dropped_lines
        == [(1, 2, "a.parquet", "b.parquet")]
    )
    history = dict(
        collect_sorted_rows(attribute_history(spark, root), "attribute", "value")
    )
    assert [(history["user_phone"],)] == collect_sorted_rows(
        warehouse.users, "user_phone"
    )
    assert [(history["store_address"],)] == collect_sorted_rows(
        warehouse.stores, "store_address"
    )


def test_ignored_files_are_counted_but_excluded_from_duplicate_detection(
    spark, site, tmp_path
):
    for file_name, landed_at in [
        ("a.parquet.tmp", "2025-03-01"),
        ("C.PARQUET", "2025-03-01"),
        ("a.parquet", "2025-03-02"),
    ]:
        land_file(site.landing, file_name, landed_at, [{}])
    (tmp_path / "landing" / "_SUCCESS").touch()
    counts = dict(
        collect_sorted_rows(
            file_row_counts(spark, str(tmp_path)), "file_name", "row_count"
        )
    )
    assert counts == {"a.parquet.tmp": 1, "C.PARQUET": 1, "a.parquet": 1, "_SUCCESS": 0}
    assert collect_sorted_rows(resent_files(spark, str(tmp_path))) == [
        ("a.parquet", 1, 1, False)
    ]


def test_verify_loaded_files_records_keys_missing_from_warehouse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        VALID_TABLES | {schema.FEED: [{}, {"driver_id": 2}], schema.LEDGER: [{}]},
    )
    verify_loaded_files(spark, data_dir, str(tmp_path / "findings"))
    missing_keys = collect_sorted_rows(
        Snapshot(spark, str(tmp_path / "findings")).read(MISSING_KEYS)
    )
    assert missing_keys == [
        ("a.parquet", "wh_delivery", "2:1"),
        ("a.parquet", "wh_driver", "2"),
    ]


def test_detects_resent_files_and_spelling_variants(spark, tmp_path):
    composed = "на сч\u0451т"
    decomposed = "на сче\u0308т"
    rows = [
        {"payment_type": name}
        for name in (composed, composed, decomposed, " НА  СЧЁТ", "на счет")
    ]
    data_dir = write_tables(
        tmp_path, {schema.FEED: [*rows, *(row | LATER_VERSION for row in rows)]}
    )
    assert collect_sorted_rows(resent_files(spark, data_dir)) == [
        ("a.parquet", 5, 4, False),
        ("b.parquet", 5, 0, True),
    ]
    variants = collect_sorted_rows(
        spelling_variants(spark, data_dir), "spelling", "usual_spelling"
    )
    assert variants == [(" НА  СЧЁТ", composed), (decomposed, composed)]
