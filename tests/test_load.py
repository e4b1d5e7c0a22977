"""Integration tests for the batch and streaming loaders using files on disk."""

import pyarrow as pa
import pytest

from orderloom import schema
from orderloom.ingest.change_log import log_order_changes
from orderloom.ingest.merge import PENDING_LINES
from orderloom.ingest.quarantine import QUARANTINE
from orderloom.ingest.report import FileReport, TableReport
from orderloom.ingest.steps import upsert_stores
from orderloom.plans.load import load_new_files, set_partition_size
from orderloom.plans.repair import reload_changed_files, retract_files
from orderloom.plans.wide_files import WideFile, write_wide_file
from orderloom.sources.lock import AlreadyRunningError, run_lock
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import (
    Site,
    get_ledger_snapshot,
    open_warehouse,
    get_warehouse_snapshot,
)
from orderloom.sqlspec import read_sql
from orderloom.streaming.load import stream_new_files
from tests.awkward import FILES, create_edge_case_site, land_edge_case_files
from tests.support import (
    LOAD_STATEMENTS,
    assert_matches_sql,
    day,
    land_file,
    collect_sorted_rows,
    to_arrow,
    write_tables,
)


class SimulatedFailure(Exception):
    pass


def stop_after_orders(committed):
    if schema.ORDERS.name in committed:
        raise SimulatedFailure("power cut")


def load(spark, site, **options):
    return load_new_files(spark, site.landing, site.warehouse, site.ledger, **options)


def stream(spark, site, **options):
    return stream_new_files(spark, site.landing, site.warehouse, site.ledger, **options)


def read_stored_rows(spark, site, table, *columns):
    return collect_sorted_rows(
        Snapshot(spark, site.ledger if table is schema.LEDGER else site.warehouse).read(
            table
        ),
        *columns,
    )


def test_resumed_load_matches_uninterrupted_load(spark, awkward_dir, tmp_path):
    site = create_edge_case_site(spark, awkward_dir, tmp_path)
    land_edge_case_files(awkward_dir, site.landing, [*FILES, "empty.parquet"])
    lines_before = read_stored_rows(spark, site, schema.LINES)
    ledger_before = read_stored_rows(spark, site, schema.LEDGER)

    with pytest.raises(SimulatedFailure):
        load(spark, site, progress=stop_after_orders)
    assert_matches_sql(
        open_warehouse(spark, site.warehouse).orders,
        awkward_dir,
        read_sql("upsert_orders"),
    )
    assert read_stored_rows(spark, site, schema.LINES) == lines_before
    assert read_stored_rows(spark, site, schema.LEDGER) == ledger_before

    report = load(spark, site)
    warehouse = open_warehouse(spark, site.warehouse)
    for table, statement in LOAD_STATEMENTS.items():
        assert_matches_sql(warehouse[table], awkward_dir, read_sql(statement))
    quarantine_df = Snapshot(spark, site.warehouse).read(QUARANTINE)
    quarantine_df = quarantine_df.select(
        "file_name", "order_id", "item_id", "driver_id", "reasons"
    )
    assert_matches_sql(quarantine_df, awkward_dir, read_sql("quarantine_feed_rows"))

    landing_order = ["empty", "я", "a", "b (1)+%20", "c[0]", "d"]
    assert [file.file_name for file in report.files] == [
        f"{name}.parquet" for name in landing_order
    ]
    ledger = read_stored_rows(spark, site, schema.LEDGER)
    assert set(ledger_before) < set(ledger) and len(ledger) == len(ledger_before) + len(
        landing_order
    )


def test_incremental_load_upserts_rows_and_rewrites_only_affected_partitions(
    spark, site, tmp_path
):
    other_partition_order_id = 5 * schema.PartitionSize().ids_per_range
    initial_rows = [
        {"paid_at": "2025-03-03"},
        {"order_id": other_partition_order_id, "item_replaced_id": 2},
        {"order_id": 2 * other_partition_order_id},
    ]
    land_file(site.landing, "1.parquet", "2025-03-04", initial_rows)
    report = load(spark, site)
    assert report.tables[7] == TableReport("wh_order_to_item", 0, 2, 2, 2)
    assert read_stored_rows(spark, site, PENDING_LINES, "order_id", "reasons") == [
        (other_partition_order_id, "item_replaced_id:unknown")
    ]
    before = Snapshot(spark, site.warehouse)

    land_file(
        site.landing,
        "2.parquet",
        "2025-03-05",
        [{"item_id": 2, "payment_type": "bonus"}],
    )
    report = load(spark, site)
    assert report.tables[7] == TableReport("wh_order_to_item", 2, 2, 2, 4)
    assert read_stored_rows(spark, site, PENDING_LINES) == []
    assert read_stored_rows(spark, site, schema.PAYMENT_TYPES) == [
        (1, "card"),
        (2, "bonus"),
    ]
    assert read_stored_rows(
        spark, site, schema.ORDERS, "order_id", "paid_at", "payment_type_id"
    )[0] == (1, None, 2)
    after = Snapshot(spark, site.warehouse)
    assert after.parts_changed_since(schema.ORDERS, before) == {"0"}
    assert after.parts_changed_since(schema.LINES, before) == {"0", "5"}

    noop_report = load(spark, site)
    assert (noop_report.files, noop_report.warehouse_version) == ([], after.version)
    assert noop_report.tables[7] == TableReport("wh_order_to_item", 4, 0, 0, 4)

    for _ in range(2):
        change_log_df = log_order_changes(
            spark, site.warehouse, str(tmp_path / "log")
        ).filter("order_id = 1")
        assert collect_sorted_rows(
            change_log_df,
            "change_type",
            "changed_columns",
            "file_name",
            "old_row.paid_at",
        ) == [
            ("insert", None, "1.parquet", None),
            ("update", "paid_at,payment_type_id", "2.parquet", day("2025-03-03")),
        ]


def test_strict_load_stops_at_first_invalid_file_and_retries_from_it(spark, site):
    land_file(site.landing, "z.parquet", "2025-03-01", [{"order_id": 1}])
    land_file(
        site.landing,
        "b.parquet",
        "2025-03-02",
        [{"order_id": 2}, {"order_id": 3, "user_id": None}],
    )
    land_file(site.landing, "c.parquet", "2025-03-02", [{"order_id": 4}])
    report = load(spark, site, strict=True)
    assert report.files == [
        FileReport("z.parquet", 1, 1, 0, "loaded"),
        FileReport("b.parquet", 2, 2, 1, "failed"),
        FileReport("c.parquet", 3, 1, 0, "waiting"),
    ]
    assert report.faults == {"user_id:null": 1}
    assert read_stored_rows(spark, site, schema.ORDERS, "order_id") == [(1,)]
    assert read_stored_rows(spark, site, schema.LEDGER, "file_name") == [("z.parquet",)]

    retry_report = load(spark, site, strict=True)
    assert [file.status for file in retry_report.files] == ["failed", "waiting"]
    assert retry_report.warehouse_version == report.warehouse_version


def test_batch_and_stream_load_all_readable_files_and_omit_corrupt_files_from_ledger(
    spark, site, tmp_path
):
    names = [
        "a.parquet",
        "big.parquet/000000_0",
        "_a.parquet",
        ".a.parquet",
        "_parts.parquet/one",
    ]
    for order_id, name in enumerate(names):
        land_file(site.landing, name, "2025-03-01", [{"order_id": order_id}])
    string_schema = pa.schema(dict.fromkeys(schema.FEED.columns, pa.string()))
    land_file(
        site.landing,
        "text.parquet",
        "2025-03-02",
        to_arrow(schema.FEED.columns, [{"order_id": 5}]).cast(string_schema),
    )
    land_file(site.landing, "no rows.parquet", "2025-03-01", [])
    # Deliberately corrupt files: one truncated, one zero-byte.
    (tmp_path / "landing" / "cut off.parquet").write_text("PAR1")
    (tmp_path / "landing" / "zero.parquet").touch()

    stream_site = Site.under(str(tmp_path / "streamed"))._replace(landing=site.landing)
    corrupt_names = ["cut off", "zero"]
    assert (
        sorted(load(spark, site).failed_files)
        == stream(spark, stream_site)
        == [f"{name}.parquet" for name in corrupt_names]
    )
    loaded_files = [*(name.partition("/")[0] for name in names), "text.parquet"]
    assert read_stored_rows(
        spark, site, schema.ORDERS, "order_id", "file_name"
    ) == list(enumerate(loaded_files))
    for target_site in (site, stream_site):
        assert read_stored_rows(
            spark, target_site, schema.LEDGER, "file_name"
        ) == sorted(zip([*loaded_files, "no rows.parquet"]))
    for table in schema.WAREHOUSE_TABLES:
        assert read_stored_rows(spark, stream_site, table) == read_stored_rows(
            spark, site, table
        )

    land_file(site.landing, "zero.parquet", "2025-03-03", [{"order_id": 6}])
    assert stream(spark, stream_site) == ["cut off.parquet"]
    assert len(read_stored_rows(spark, stream_site, schema.ORDERS)) == 7


def test_single_row_load_rewrites_one_partition_per_table_and_no_lookup_tables(
    spark, site
):
    set_partition_size(spark, site.warehouse, schema.PartitionSize(ids_per_range=10))
    land_file(
        site.landing,
        "1.parquet",
        "2025-03-04",
        [{"order_id": n, "user_id": n % 20} for n in range(200)],
    )
    load(spark, site)

    def load_and_get_changed_partitions(name, landed_at):
        before = Snapshot(spark, site.warehouse)
        land_file(
            site.landing,
            name,
            landed_at,
            [{"order_id": 55, "user_id": 7, "item_quantity": 2}],
        )
        after = Snapshot(spark, site.warehouse, load(spark, site).warehouse_version)
        changed = {
            table.name: after.parts_changed_since(table, before)
            for table in schema.WAREHOUSE_TABLES
        }
        return {
            table: partitions
            for table, partitions in changed.items()
            if partitions != set()
        }

    fact_partitions = dict.fromkeys(
        ["wh_orders", "wh_order_to_item", "wh_delivery"], {"5"}
    )
    dimension_partitions = {
        "wh_users": {"7"},
        **dict.fromkeys(["wh_driver", "wh_store", "wh_items"], {"0"}),
    }
    assert (
        load_and_get_changed_partitions("2.parquet", "2025-03-05")
        == fact_partitions | dimension_partitions
    )
    assert load_and_get_changed_partitions("older.parquet", "2025-03-01") == {}


def test_failure_in_last_file_group_preserves_committed_groups(spark, site):
    rows = [
        {"payment_type": "z", "item_replaced_id": 3},
        {"user_id": None},
        {"payment_type": "a", "item_id": 3},
    ]
    for index, row in enumerate(rows):
        land_file(
            site.landing, f"{index}.parquet", "2025-03-01", [row | {"order_id": index}]
        )

    def fail_after_first_group(committed):
        if read_stored_rows(spark, site, schema.LEDGER):
            stop_after_orders(committed)

    with pytest.raises(SimulatedFailure):
        load(spark, site, files_per_group=2, progress=fail_after_first_group)
    assert read_stored_rows(spark, site, schema.LEDGER, "file_name") == [
        ("0.parquet",),
        ("1.parquet",),
    ]
    assert [file.file_name for file in load(spark, site, files_per_group=2).files] == [
        "2.parquet"
    ]
    assert read_stored_rows(spark, site, schema.PAYMENT_TYPES) == [(1, "a"), (2, "z")]
    assert read_stored_rows(spark, site, schema.LINES, "order_id") == [(0,), (2,)]
    assert len(read_stored_rows(spark, site, QUARANTINE)) == 1


def test_modified_file_is_reloaded_without_overwriting_newer_data(
    spark, site, tmp_path
):
    ledger_rows = [
        {"file_name": f"{name}.parquet", "processed_at": f"2025-03-0{n}"}
        for name, n in (("a", 2), ("b", 9))
    ]
    source_dir = write_tables(
        tmp_path / "tables",
        {schema.USERS: [{}, {"user_id": 2}], schema.LEDGER: ledger_rows},
    )
    get_warehouse_snapshot(spark, source_dir).branch(site.warehouse)
    get_ledger_snapshot(spark, source_dir).branch(site.ledger)
    modified_rows = [
        {"user_phone": "+0 111"},
        {"user_id": 2, "user_phone": "+0 222"},
        {"user_id": None},
    ]
    land_file(site.landing, "b.parquet", "2025-03-06", [{"user_id": 2}])
    land_file(site.landing, "new.parquet", "2025-03-07", [{"user_id": 3}])

    def reload(landed_at):
        land_file(site.landing, "a.parquet", landed_at, modified_rows)
        return collect_sorted_rows(
            reload_changed_files(spark, *site[:3]).filter("table_name = 'wh_users'")
        )

    assert reload("2025-03-05") == [("wh_users", "1", "update", "user_phone")]
    version = Snapshot(spark, site.warehouse).version
    assert (
        reload("2025-03-05") == []
        and Snapshot(spark, site.warehouse).version == version
    )
    assert reload("2099-01-01") == [("wh_users", "2", "update", "user_phone")]
    assert (
        len(read_stored_rows(spark, site, QUARANTINE)) == 1
        and len(read_stored_rows(spark, site, schema.LEDGER)) == 2
    )


def test_retraction_restores_overwritten_rows_and_preserves_later_data(spark, site):
    files = {
        "1.parquet": [{"user_phone": "+0 111"}],
        "wrong.parquet": [
            {"user_phone": "+0 999"},
            {"order_id": 2, "item_id": 7, "payment_type": "bonus"},
        ],
        "3.parquet": [
            {"order_id": 3, "user_id": 3},
            {"order_id": 4, "user_id": 3, "item_replaced_id": 7},
        ],
    }
    for day_of_month, (name, rows) in enumerate(files.items(), 1):
        land_file(site.landing, name, f"2025-03-0{day_of_month}", rows)
        load(spark, site)
    assert collect_sorted_rows(retract_files(spark, *site[:3], ["wrong.parquet"])) == [
        ("wh_delivery", "1:2", "delete", None),
        ("wh_items", "7", "delete", None),
        ("wh_order_to_item", "2:7", "delete", None),
        ("wh_order_to_item", "4:1", "delete", None),
        ("wh_orders", "2", "delete", None),
        ("wh_users", "1", "update", "user_phone"),
    ]
    assert read_stored_rows(spark, site, schema.USERS, "user_id", "user_phone") == [
        (1, "+0 111"),
        (3, "+0 100"),
    ]
    assert read_stored_rows(spark, site, schema.PAYMENT_TYPES) == [
        (1, "card"),
        (2, "bonus"),
    ]
    assert (
        collect_sorted_rows(retract_files(spark, *site[:3], ["wrong.parquet"]))
        == load(spark, site).files
        == []
    )


def test_wide_file_round_trips_and_write_is_idempotent(spark, site, tmp_path):
    rows_by_table = {table: [{}] for table in schema.WAREHOUSE_TABLES}
    source_dir = write_tables(
        tmp_path / "tables", rows_by_table | {schema.LINES: [{}, {"order_id": 9}]}
    )
    write_results = [write_wide_file(spark, source_dir, site.landing) for _ in range(2)]
    assert (
        write_results
        == [
            WideFile(
                "orders-version-0.parquet", lines_left_out=1, deliveries_left_out=0
            )
        ]
        * 2
    )
    assert load(spark, site).files == [
        FileReport("orders-version-0.parquet", 1, 1, 0, "loaded")
    ]
    original = open_warehouse(spark, source_dir)
    reloaded = open_warehouse(spark, site.warehouse)
    assert all(
        collect_sorted_rows(reloaded[table]) == collect_sorted_rows(original[table])[:1]
        for table in rows_by_table
    )


def test_load_step_previews_initial_load_without_side_effects(spark, site, tmp_path):
    land_file(site.landing, "1.parquet", "2025-03-01", [{}])
    assert collect_sorted_rows(
        upsert_stores(spark, str(tmp_path)), "store_id", "store_city"
    ) == [(1, "Зареченск")]
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing"]


def test_lock_prevents_concurrent_loads(spark, site):
    with run_lock(spark, site.warehouse, "load"):
        for loader in (load, stream):
            with pytest.raises(AlreadyRunningError):
                loader(spark, site)


def test_stream_matches_batch_load_with_late_arriving_files(
    spark, awkward_dir, tmp_path
):
    site = create_edge_case_site(spark, awkward_dir, tmp_path)
    land_edge_case_files(
        awkward_dir,
        site.landing,
        ["d.parquet", "c[0].parquet", "loaded.parquet", "E.PARQUET"],
    )
    with pytest.raises(Exception, match="power cut"):
        stream(spark, site, progress=stop_after_orders)
    land_edge_case_files(
        awkward_dir,
        site.landing,
        ["a.parquet", "b (1)+%20.parquet", "я.parquet", "empty.parquet"],
    )
    stream(spark, site)

    warehouse = open_warehouse(spark, site.warehouse)
    for table in (
        schema.USERS,
        schema.COURIERS,
        schema.STORES,
        schema.LINES,
        schema.DELIVERIES,
    ):
        assert_matches_sql(
            warehouse[table], awkward_dir, read_sql(LOAD_STATEMENTS[table])
        )
    for table, lookup_table in (
        (schema.ORDERS, schema.PAYMENT_TYPES),
        (schema.ITEMS, schema.CATEGORIES),
    ):
        [join_key], table_sql, lookup_sql = lookup_table.key, *(
            read_sql(LOAD_STATEMENTS[t]) for t in (table, lookup_table)
        )
        assert_matches_sql(
            warehouse[table]
            .join(warehouse[lookup_table], join_key, "left")
            .drop(join_key),
            awkward_dir,
            f"SELECT * EXCLUDE ({join_key}) FROM ({table_sql}) LEFT JOIN ({lookup_sql}) USING ({join_key})",
        )
    assert len(read_stored_rows(spark, site, schema.LEDGER)) == 8

    versions = [
        Snapshot(spark, location).version for location in (site.warehouse, site.ledger)
    ]
    stream(spark, site)
    assert [
        Snapshot(spark, location).version for location in (site.warehouse, site.ledger)
    ] == versions


def test_stream_breaks_ties_by_payment_type_name_regardless_of_arrival_order(
    spark, site
):
    land_file(
        site.landing, "1.parquet", "2025-03-01", [{"order_id": 9, "payment_type": "z"}]
    )
    land_file(
        site.landing,
        "2.parquet",
        "2025-03-02",
        [{"payment_type": "a"}, {"payment_type": "z"}],
    )
    stream(spark, site, files_per_batch=1)
    assert read_stored_rows(spark, site, schema.PAYMENT_TYPES) == [(1, "z"), (2, "a")]
    assert read_stored_rows(
        spark, site, schema.ORDERS, "order_id", "payment_type_id"
    ) == [(1, 1), (9, 1)]


def test_stream_loads_all_parts_of_file_spanning_micro_batches(spark, site):
    for part in (1, 2):
        land_file(
            site.landing,
            f"big.parquet/part-{part}.parquet",
            "2025-03-01",
            [{"order_id": part}, {"user_id": None}],
        )
    stream(spark, site, files_per_batch=1)
    assert read_stored_rows(spark, site, schema.ORDERS, "order_id") == [(1,), (2,)]
    assert (
        read_stored_rows(spark, site, QUARANTINE, "reasons") == [("user_id:null",)] * 2
    )
    assert read_stored_rows(spark, site, schema.LEDGER, "file_name") == [
        ("big.parquet",)
    ]


def test_multipart_files_do_not_increase_micro_batch_count(spark, site):
    for index in range(4):
        for part in range(3):
            land_file(
                site.landing,
                f"{index}.parquet/{part}",
                f"2025-03-0{index + 1}",
                [{"order_id": 3 * index + part}],
            )
    committed = []
    stream(spark, site, files_per_batch=2, progress=committed.extend)
    assert committed.count(schema.LEDGER.name) == 2
    assert read_stored_rows(spark, site, schema.ORDERS, "order_id") == list(
        zip(range(12))
    )


def test_growing_warehouse_widens_id_ranges_to_limit_partition_count(spark, site):
    order_ids = [index * schema.PartitionSize().ids_per_range for index in range(100)]
    for name, file_order_ids, expected_partitions in (
        ("1.parquet", order_ids[:10], 10),
        ("2.parquet", order_ids[5:], 25),
    ):
        land_file(
            site.landing,
            name,
            "2025-03-01",
            [{"order_id": order_id} for order_id in file_order_ids],
        )
        report = load(spark, site)
        assert (
            len(Snapshot(spark, site.warehouse).folders(schema.LINES))
            == expected_partitions
        )
    assert report.tables[7] == TableReport("wh_order_to_item", 10, 95, 90, 100)
    assert read_stored_rows(spark, site, schema.LINES, "order_id") == list(
        zip(order_ids)
    )


def test_retraction_rewrites_only_affected_partitions(spark, site):
    other_partition_order_id = 5 * schema.PartitionSize().ids_per_range
    land_file(
        site.landing,
        "1.parquet",
        "2025-03-01",
        [{}, {"item_id": 2}, {"order_id": other_partition_order_id}],
    )
    land_file(site.landing, "wrong.parquet", "2025-03-02", [{"item_quantity": 9}])
    before = Snapshot(spark, site.warehouse, load(spark, site).warehouse_version)
    changes_df = retract_files(spark, *site[:3], ["wrong.parquet"])
    assert collect_sorted_rows(changes_df) == [
        ("wh_order_to_item", "1:1", "update", "item_quantity")
    ]
    assert read_stored_rows(spark, site, schema.LINES, "order_id", "item_quantity") == [
        (1, 1),
        (1, 1),
        (other_partition_order_id, 1),
    ]
    assert Snapshot(spark, site.warehouse).parts_changed_since(
        schema.LINES, before
    ) == {"0"}


def test_retraction_leaves_no_orphan_rows_from_file_modified_after_load(spark, site):
    land_file(site.landing, "1.parquet", "2025-03-01", [{}])
    land_file(site.landing, "wrong.parquet", "2025-03-02", [{"item_id": 2}])
    load(spark, site)
    land_file(site.landing, "1.parquet", "2025-03-03", [{"order_id": 2}])
    retract_files(spark, *site[:3], ["wrong.parquet"])
    assert (
        read_stored_rows(spark, site, schema.LINES, "order_id")
        == read_stored_rows(spark, site, schema.ORDERS, "order_id")
        == [(2,)]
    )
