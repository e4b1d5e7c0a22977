"""Tests for the shuffle and write volumes of loads and mart builds."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from orderloom import schema
from orderloom.ingest.steps import upsert_orders
from orderloom.operators.upsert import greatest_per_key
from orderloom.plans import marts, repair
from orderloom.plans.load import checked_copy, load_new_files
from orderloom.quality import losses
from orderloom.session import session_settings, get_task_sizing_settings
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import (
    get_ledger_snapshot,
    read_feed,
    get_warehouse_snapshot,
)
from tests.awkward import create_edge_case_site
from tests.support import day, land_file, collect_sorted_rows, write_tables

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def shuffles_for(monkeypatch, capsys):
    """Return a function that lists the input columns of each shuffle planned for writes to a folder."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain("formatted")
        plans[path] = capsys.readouterr().out
        original_parquet(writer, path, **options)

    def get_shuffle_columns(folder):
        plan_text = "".join(
            plan for path, plan in plans.items() if path.startswith(folder)
        )
        return re.findall(r"\) Exchange\nInput (.*)", plan_text)

    monkeypatch.setattr("orderloom.session.MAX_CONCURRENT_JOBS", 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_shuffle_columns


def test_backfill_shuffles_labels_only_above_broadcast_threshold(
    spark, site, awkward_dir, shuffles_for, monkeypatch
):
    def run_backfill():
        date_range = day("2025-01-01"), day("2025-12-31")
        rows = collect_sorted_rows(
            marts.backfill_items_mart(spark, awkward_dir, site.items_mart, *date_range)
        )
        return rows, any(
            "store_address" in columns for columns in shuffles_for(site.items_mart)
        )

    rows, labels_shuffled = run_backfill()
    assert rows and not labels_shuffled
    monkeypatch.setattr("orderloom.marts.items.MAX_BROADCAST_LABELS", 0)
    assert run_backfill() == (rows, True)


def test_validated_rows_and_loaded_tables_use_zstd_compression(spark, awkward_dir):
    for df in (
        checked_copy(read_feed(spark, awkward_dir)),
        upsert_orders(spark, awkward_dir),
    ):
        footers = [
            pq.read_metadata(path.removeprefix("file:")) for path in df.inputFiles()
        ]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


def test_items_mart_rebuild_does_not_shuffle_addresses(
    spark, site, awkward_dir, shuffles_for
):
    marts.rebuild_items_mart(spark, awkward_dir, site.items_mart)
    shuffles = shuffles_for(site.items_mart)
    assert shuffles and not any("store_address" in columns for columns in shuffles)


def test_load_shuffles_once_to_deduplicate_and_once_to_merge(
    spark, awkward_dir, tmp_path, shuffles_for
):
    site = create_edge_case_site(spark, awkward_dir, tmp_path)
    land_file(site.landing, "new.parquet", "2025-03-04", [{}])
    load_new_files(spark, *site[:3])
    assert len(shuffles_for(f"{site.warehouse}/wh_delivery")) == 2


def test_load_sort_scales_task_count_instead_of_task_size(spark, site, monkeypatch):
    land_file(
        site.landing,
        "new.parquet",
        "2025-03-04",
        [{"order_id": n} for n in range(2000)],
    )
    rows_per_task, shuffle_partitions = [], []

    def spy_greatest_per_key(df, key, precedence):
        if key == schema.DELIVERIES.key:
            task_counts_df = (
                df.select(spark_partition_id().alias("task")).groupBy("task").count()
            )
            rows_per_task.extend(count for _, count in task_counts_df.collect())
            shuffle_partitions.append(
                int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
        return greatest_per_key(df, key, precedence)

    monkeypatch.setattr("orderloom.session.SMALL_TASK_BYTES", 8000)
    monkeypatch.setattr("orderloom.session.NARROW_ROWS_PER_TASK", 250)
    monkeypatch.setattr("orderloom.plans.load.CHECKED_ROWS_PER_FILE", 500)
    monkeypatch.setattr("orderloom.ingest.merge.greatest_per_key", spy_greatest_per_key)
    original_settings = spark.conf.getAll
    load_new_files(spark, *site[:3])
    assert rows_per_task == [500] * 4 and shuffle_partitions == [8]
    assert Snapshot(spark, site.warehouse).read(schema.DELIVERIES).count() == 2000
    assert spark.conf.getAll == original_settings


@pytest.mark.parametrize(
    ("chosen", "used"), [("1g", 16 << 20), ("2MB", 2 << 20), ("4096", 4096)]
)
def test_task_sizing_respects_lower_session_max_partition_bytes(spark, chosen, used):
    config_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {config_key: chosen}):
        assert get_task_sizing_settings(spark)[config_key] == str(used)


def test_strict_load_rejects_invalid_files_without_shuffling_by_file(
    spark, site, shuffles_for
):
    land_file(site.landing, "good.parquet", "2025-03-04", [{}])
    land_file(
        site.landing,
        "bad.parquet",
        "2025-03-05",
        [{"order_id": 2}, {"order_id": 3, "user_id": None}],
    )
    assert load_new_files(spark, *site[:3], strict=True).failed_files == ["bad.parquet"]
    assert collect_sorted_rows(
        Snapshot(spark, site.warehouse).read(schema.DELIVERIES), "order_id"
    ) == [(1,)]
    assert len(shuffles_for(f"{site.warehouse}/wh_delivery")) == 2


def test_dropped_order_lines_scales_task_count_instead_of_task_size(
    spark, tmp_path, monkeypatch
):
    later_row = {"file_name": "b.parquet", "landed_at": "2025-03-05", "item_id": 2}
    data_dir = write_tables(
        tmp_path, {schema.FEED: [*({"order_id": n} for n in range(2000)), later_row]}
    )
    rows_per_task = []

    def spy_materialize(df):
        if "last_seen" in df.columns:
            task_counts_df = (
                df.select(spark_partition_id().alias("task")).groupBy("task").count()
            )
            rows_per_task.extend(count for _, count in task_counts_df.collect())
        return materialize(df)

    monkeypatch.setattr("orderloom.session.NARROW_ROWS_PER_TASK", 100)
    monkeypatch.setattr(losses, "materialize", spy_materialize)
    assert collect_sorted_rows(losses.dropped_order_lines(spark, data_dir)) == [
        (1, 1, "a.parquet", "b.parquet")
    ]
    assert sum(rows_per_task) == 2001 and max(rows_per_task) < 200


def test_mart_update_materializes_one_row_per_changed_order_not_per_line(
    spark, site, tmp_path, monkeypatch
):
    rows_by_table = {
        schema.ORDERS: [{}],
        schema.LINES: [{"item_id": item_id} for item_id in range(50)],
    }
    materialized_dfs = []

    def spy_materialize(changes_df):
        materialized_dfs.append(materialized_df := materialize(changes_df))
        return materialized_df

    monkeypatch.setattr(marts, "materialize", spy_materialize)
    before = Snapshot(spark, site.warehouse)
    after = get_warehouse_snapshot(
        spark, write_tables(tmp_path / "tables", rows_by_table)
    )
    assert collect_sorted_rows(marts.find_affected_store_days(before, after)) == [
        (day("2025-03-03"), 1)
    ]
    assert max(changes_df.count() for changes_df in materialized_dfs) == 1


def test_reload_does_not_copy_string_columns_from_unchanged_files(
    spark, site, tmp_path, monkeypatch
):
    ledger_rows = [
        {"file_name": f"{name}.parquet", "processed_at": f"2025-03-0{n}"}
        for name, n in (("a", 2), ("b", 9))
    ]
    get_ledger_snapshot(
        spark, write_tables(tmp_path / "tables", {schema.LEDGER: ledger_rows})
    ).branch(site.ledger)
    land_file(site.landing, "a.parquet", "2025-03-05", [{}])
    land_file(site.landing, "b.parquet", "2025-03-06", [{"order_id": 2}])
    merge_kwargs = {}
    monkeypatch.setattr(
        repair, "merge_all_tables", lambda *_, **kwargs: merge_kwargs.update(kwargs)
    )
    repair.reload_changed_files(spark, *site[:3])
    assert [
        name for name, dtype in merge_kwargs["loaded_rows"].dtypes if dtype == "string"
    ] == ["file_name"]
