"""Tests for table storage, the run lock and scratch space."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from orderloom.plans.retention import superseded_folders
from orderloom.schema import PartitionSize, Table, partition_by_id_range
from orderloom.sources.frames import create_small_df
from orderloom.sources.lock import AlreadyRunningError, run_lock
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.store import CommitConflictError, Snapshot, Transaction
from orderloom.streaming.runner import append_with_compaction
from tests.support import collect_sorted_rows

SAMPLE_TABLE = Table(
    "things",
    {"id": "bigint", "label": "string"},
    key=("id",),
    division=partition_by_id_range("id"),
)


def create_sample_df(spark, *rows):
    return create_small_df(spark, SAMPLE_TABLE.columns, rows)


@pytest.fixture
def location(spark, tmp_path):
    location = str(tmp_path / "odd [name] 100%")
    transaction = Transaction(spark, location)
    transaction.marks["part_size"] = PartitionSize(ids_per_range=10, max_parts=4)
    transaction.replace(SAMPLE_TABLE, create_sample_df(spark, (1, "a"), (11, "b")))
    transaction.commit()
    return location


def test_unwritten_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    df = Snapshot(spark, str(tmp_path)).read(SAMPLE_TABLE)
    assert (dict(df.dtypes), df.count()) == (SAMPLE_TABLE.columns, 0)


def test_snapshot_reads_are_isolated_from_later_commits(spark, location):
    transaction = Transaction(spark, location)
    transaction.replace(SAMPLE_TABLE, create_sample_df(spark, (2, "new")))
    pre_commit_df = Snapshot(spark, location).read(SAMPLE_TABLE)
    transaction.commit(note=7)
    assert collect_sorted_rows(pre_commit_df) == [(1, "a"), (11, "b")]
    latest = Snapshot(spark, location)
    assert (collect_sorted_rows(latest.read(SAMPLE_TABLE)), latest.marks) == (
        [(2, "new")],
        {"note": 7, "part_size": [10, 4]},
    )


def test_failed_write_leaves_table_unchanged(spark, location):
    failing_df = spark.range(3).withColumn(
        "label", raise_error(lit("disk full")).cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        Transaction(spark, location).replace(SAMPLE_TABLE, failing_df)
    assert collect_sorted_rows(Snapshot(spark, location).read(SAMPLE_TABLE)) == [
        (1, "a"),
        (11, "b"),
    ]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, location):
    before = Snapshot(spark, location)
    transaction = Transaction(spark, location)
    df = create_sample_df(spark, (12, "c"))
    transaction.replace(SAMPLE_TABLE, df, transaction.parts_holding(SAMPLE_TABLE, df))
    after = transaction.commit()
    assert collect_sorted_rows(after.read(SAMPLE_TABLE)) == [(1, "a"), (12, "c")]
    assert after.parts_changed_since(SAMPLE_TABLE, before) == {"1"}
    assert after.superseded_folders(keep_from=2) == [
        f"{location}/{folder}" for folder in before.folders(SAMPLE_TABLE)["1"]
    ]
    assert after.superseded_folders(keep_from=1) == []


def test_partition_size_change_disables_pruning_until_table_is_repartitioned(
    spark, location
):
    transaction = Transaction(spark, location)
    transaction.commit(part_size=PartitionSize(ids_per_range=2, max_parts=100))
    assert (
        transaction.parts_holding(SAMPLE_TABLE, create_sample_df(spark, (11, "c")))
        is None
    )
    transaction.replace(SAMPLE_TABLE, transaction.read(SAMPLE_TABLE, {"5"}))
    assert transaction.folders(SAMPLE_TABLE).keys() == {"0", "5"}


def test_append_compacts_partition_with_too_many_folders(spark, location, monkeypatch):
    monkeypatch.setattr("orderloom.sources.store.MAX_FOLDERS_PER_PART", 3)
    transaction = Transaction(spark, location)
    for row_id in (2, 3, 4):
        transaction.append(SAMPLE_TABLE, create_sample_df(spark, (row_id, "c")))
    after = transaction.commit()
    assert collect_sorted_rows(after.read(SAMPLE_TABLE), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (11,),
    ]
    assert {
        partition: len(folders)
        for partition, folders in after.folders(SAMPLE_TABLE).items()
    } == {"0": 2, "1": 1}


def test_streaming_append_compacts_changes_only_in_fragmented_partitions(
    spark, location, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.store.MAX_FOLDERS_PER_PART", 3)

    def get_latest_records(changes_df):
        return changes_df.groupBy("id").agg(F.max("label").alias("label"))

    transaction = Transaction(spark, location)
    for rows in ([(1, "b"), (11, "c")], [(1, "c")], [(1, "d")]):
        append_with_compaction(
            transaction,
            SAMPLE_TABLE,
            create_sample_df(spark, *rows),
            get_latest_records,
        )
    assert collect_sorted_rows(transaction.commit().read(SAMPLE_TABLE)) == [
        (1, "c"),
        (1, "d"),
        (11, "b"),
        (11, "c"),
    ]


def test_retention_keeps_warehouse_version_last_read_by_mart(spark, site):
    warehouse = Transaction(spark, site.warehouse)
    mart = Transaction(spark, site.orders_mart)
    for label in "abc":
        warehouse.replace(SAMPLE_TABLE, create_sample_df(spark, (1, label)))
        warehouse.commit()
    assert len(superseded_folders(spark, site, keep_versions=1)) == 2
    mart.commit(warehouse_version=2)
    [v1_folder] = Snapshot(spark, site.warehouse, 1).folders(SAMPLE_TABLE)["0"]
    assert superseded_folders(spark, site, keep_versions=1) == [
        f"{site.warehouse}/{v1_folder}"
    ]


def test_second_concurrent_commit_raises_conflict(spark, location):
    first = Transaction(spark, location)
    second = Transaction(spark, location)
    first.commit(winner=1)
    with pytest.raises(CommitConflictError):
        second.commit(winner=2)
    assert Snapshot(spark, location).marks == {"winner": 1, "part_size": [10, 4]}


def test_branch_writes_do_not_affect_source(spark, location, tmp_path):
    branch = Snapshot(spark, location).branch(str(tmp_path / "branch"))
    branch.replace(SAMPLE_TABLE, create_sample_df(spark, (2, "c")), {"0"})
    committed = branch.commit()
    assert collect_sorted_rows(committed.read(SAMPLE_TABLE)) == [(2, "c"), (11, "b")]
    assert collect_sorted_rows(Snapshot(spark, location).read(SAMPLE_TABLE)) == [
        (1, "a"),
        (11, "b"),
    ]
    assert committed.superseded_folders(keep_from=2) == []
    with pytest.raises(FileExistsError):
        committed.branch(location)


def test_run_lock_rejects_second_run_until_released(spark, tmp_path):
    lease = timedelta(seconds=1.5)
    with run_lock(spark, str(tmp_path), "load", lease):
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), run_lock(
            spark, str(tmp_path), "load", lease
        ):
            pass
    with run_lock(spark, str(tmp_path), "load", lease):
        pass


def test_expired_lock_file_is_ignored_but_not_deleted(spark, tmp_path):
    lock_file = tmp_path / "_locks" / "load" / "killed"
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - 3600))
    with run_lock(spark, str(tmp_path), "load"):
        pass
    assert lock_file.exists()


def test_scratch_tables_use_checkpoint_dir_and_scoped_tables_are_deleted_on_exit(spark):
    [unscoped_file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in unscoped_file
    with scratch_scope(spark):
        df = materialize(spark.range(3, numPartitions=1))
        [scoped_file] = (Path(path.removeprefix("file:")) for path in df.inputFiles())
        assert scoped_file.exists()
    assert not scoped_file.exists()
