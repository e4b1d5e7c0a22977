"""Tests that the loader limits its input scans while still handling edge-case rows correctly."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from orderloom import schema
from orderloom.ingest.merge import PENDING_LINES
from orderloom.ingest.quarantine import QUARANTINE
from orderloom.plans import load, repair
from orderloom.sources.landing import read_all, read_files
from orderloom.sources.store import Snapshot
from orderloom.streaming import load as stream
from tests.support import land_file, collect_sorted_rows, to_arrow

DISTANT_PARTITION_ID = 5 * schema.PartitionSize().ids_per_range


class RowCounter:
    """Counts row reads across all Spark jobs, including repeated reads of the same row."""

    def __init__(self, spark):
        self._seen = spark.sparkContext.accumulator(0)

    def watch(self, df):
        accumulator = self._seen

        def count_row():
            accumulator.add(1)
            return True

        return df.filter(udf(count_row, "boolean").asNondeterministic()())

    @property
    def rows_read(self):
        return self._seen.value


@pytest.fixture
def counter(spark):
    return RowCounter(spark)


def read_stored_rows(spark, site, table, *columns):
    return collect_sorted_rows(Snapshot(spark, site.warehouse).read(table), *columns)


def test_micro_batch_scans_are_limited_to_one_per_keyed_table_plus_three(
    spark, site, counter, monkeypatch
):
    land_file(site.landing, "1.parquet", "2025-03-01", [{}, {"user_id": None}])
    stream.stream_new_files(spark, *site[:3])
    duplicate_rows = [{"order_id": DISTANT_PARTITION_ID, "payment_type": ""}] * 2
    invalid_rows = [
        {"order_id": None, "payment_type": "refused"},
        dict.fromkeys(schema.FEED.columns),
    ]
    rows = [
        *duplicate_rows,
        *invalid_rows,
        {"order_id": -DISTANT_PARTITION_ID, "item_replaced_id": 0},
        {"item_replaced_id": 9},
    ]
    land_file(site.landing, "2.parquet", "2025-04-02", rows)
    monkeypatch.setattr(
        stream, "checked_copy", lambda df: counter.watch(load.checked_copy(df))
    )

    stream.stream_new_files(spark, *site[:3])
    assert read_stored_rows(spark, site, schema.LINES, "order_id") == [
        (-DISTANT_PARTITION_ID,),
        (1,),
        (DISTANT_PARTITION_ID,),
    ]
    assert read_stored_rows(spark, site, schema.PAYMENT_TYPES) == [(1, "card"), (2, "")]
    assert read_stored_rows(spark, site, PENDING_LINES, "item_replaced_id") == [(9,)]
    assert read_stored_rows(spark, site, QUARANTINE, "order_id") == [
        (None,),
        (None,),
        (1,),
    ]
    assert 0 < counter.rows_read <= 10 * len(rows)


def test_released_pending_line_does_not_overwrite_newer_line_in_partition_outside_batch(
    spark, site
):
    pending_rows = [
        {"order_id": order_id, "item_replaced_id": 9}
        for order_id in (DISTANT_PARTITION_ID, DISTANT_PARTITION_ID + 1)
    ]
    land_file(site.landing, "1.parquet", "2025-03-01", pending_rows)
    land_file(
        site.landing, "2.parquet", "2025-03-02", [{"order_id": DISTANT_PARTITION_ID}]
    )
    stream.stream_new_files(spark, *site[:3])
    land_file(site.landing, "3.parquet", "2025-03-03", [{"item_id": 9}])

    stream.stream_new_files(spark, *site[:3])
    lines = read_stored_rows(spark, site, schema.LINES, "order_id", "item_replaced_id")
    assert lines == [
        (1, None),
        (DISTANT_PARTITION_ID, None),
        (DISTANT_PARTITION_ID + 1, 9),
    ]
    assert read_stored_rows(spark, site, PENDING_LINES) == []


def test_backlog_is_scanned_once_before_loading_first_file_group(
    spark, site, counter, monkeypatch, caplog
):
    string_schema = pa.schema(dict.fromkeys(schema.FEED.columns, pa.string()))
    string_table = to_arrow(schema.FEED.columns, [{"payment_type": "z"}] * 2).cast(
        string_schema
    )
    # Synthetic, deliberately malformed timestamps.
    land_file(
        site.landing,
        "1.parquet",
        "2025-03-01",
        string_table.drop("paid_at").append_column("paid_at", [["soon"] * 2]),
    )
    land_file(site.landing, "2.parquet", "2025-03-02", [])
    land_file(site.landing, "3.parquet", "2025-03-03", [{"payment_type": ""}])
    land_file(
        site.landing,
        "4.parquet",
        "2025-03-04",
        [{"payment_type": "left"}, *[{"payment_type": None}] * 2],
    )

    def read_and_count(*args):
        df, unreadable_files = read_files(*args)
        return counter.watch(df), unreadable_files

    monkeypatch.setattr(load, "read_files", read_and_count)
    report = load.load_new_files(spark, *site[:3], strict=True, files_per_group=2)
    assert [(file.row_count, file.bad_rows) for file in report.files] == [
        (2, 0),
        (0, 0),
        (1, 0),
        (3, 2),
    ]
    assert (report.failed_files, report.faults) == (
        ["4.parquet"],
        {"payment_type:null": 2},
    )
    assert "2 values of paid_at didn't convert" in caplog.text
    assert read_stored_rows(spark, site, schema.PAYMENT_TYPES) == [(1, ""), (2, "z")]
    # Reporting the failed file's validation errors requires a second scan.
    assert counter.rows_read == 2 * sum(file.row_count for file in report.files)


def test_retraction_scans_remaining_files_twice_and_copies_only_affected_rows(
    spark, site, counter, monkeypatch
):
    def make_row(entity_id, **overrides):
        return (
            dict.fromkeys(
                ["order_id", "user_id", "driver_id", "store_id", "item_id"], entity_id
            )
            | overrides
        )

    overwritten_rows = [
        make_row(-1),
        make_row(-1),
        make_row(2),
        make_row(3),
        make_row(4),
    ]
    replaced_item_rows = [
        make_row(5, item_replaced_id=4),
        make_row(6, item_replaced_id=99),
        make_row(7, item_replaced_id=77),
    ]
    retained_rows = [
        *overwritten_rows,
        *replaced_item_rows,
        make_row(7),
        make_row(None),
        make_row(8),
    ]
    retracted_row = {
        "order_id": 9,
        "user_id": -1,
        "user_phone": "+0 999",
        "driver_id": 2,
        "store_id": 3,
        "item_id": 4,
    }
    land_file(site.landing, "kept.parquet", "2025-03-01", retained_rows)
    land_file(
        site.landing,
        "wrong.parquet",
        "2025-03-02",
        [retracted_row, retracted_row | {"item_id": 77}, make_row(None)],
    )
    load.load_new_files(spark, *site[:3])
    copied_row_counts = []

    def copy_and_count(df):
        copied_row_counts.append((copied_df := load.checked_copy(df)).count())
        return copied_df

    monkeypatch.setattr(
        repair, "read_all", lambda *args: counter.watch(read_all(*args))
    )
    monkeypatch.setattr(repair, "checked_copy", copy_and_count)
    changes_df = repair.retract_files(spark, *site[:3], ["wrong.parquet"])
    assert collect_sorted_rows(changes_df.filter("change_type = 'update'")) == [
        ("wh_order_to_item", "7:7", "update", "item_replaced_id"),
        ("wh_users", "-1", "update", "user_phone"),
    ]
    for table in (table for table in schema.WAREHOUSE_TABLES if table.versioned):
        expected_ids = (
            [-1, 2, 3, 4, 5, 7, 8]
            if table is schema.LINES
            else [-1, 2, 3, 4, 5, 6, 7, 8]
        )
        assert read_stored_rows(
            spark, site, table, table.range_column, "file_name"
        ) == [(n, "kept.parquet") for n in expected_ids]
    assert read_stored_rows(spark, site, PENDING_LINES, "item_replaced_id") == [
        (77,),
        (99,),
    ]
    assert read_stored_rows(spark, site, QUARANTINE, "file_name") == [("kept.parquet",)]
    assert (counter.rows_read, copied_row_counts) == (
        2 * len(retained_rows),
        [len(retained_rows) - 1],
    )
