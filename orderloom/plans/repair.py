"""Repair previous loads by reloading modified files and retracting incorrect ones."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from orderloom.ingest.ledger import get_file_statuses, record_files, get_run_timestamp
from orderloom.ingest.merge import PENDING_LINES, Merge, Retraction, RetractionScope
from orderloom.ingest.quarantine import QUARANTINE
from orderloom.ingest.validation import validate_rows, drop_invalid_rows
from orderloom.operators.counts import count_rows_by_name
from orderloom.operators.upsert import upsert
from orderloom.plans.load import (
    Progress,
    checked_copy,
    create_file_names_df,
    merge_all_tables,
    open_for_load,
)
from orderloom.schema import FEED, LEDGER, VERSION_COLUMNS, WAREHOUSE_TABLES, Table
from orderloom.session import session_settings, get_task_sizing_settings
from orderloom.sources.landing import (
    Landing,
    is_data_file,
    list_landing,
    get_ordered_file_names,
    read_all,
)
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.store import Snapshot, Transaction
from orderloom.sources.tables import get_warehouse_changes

# Stored alongside the ledger. Retracted files also stay in the ledger so that later loads skip them.
RETRACTED = Table(
    "retracted_files",
    {"file_name": "string", "retracted_at": "timestamp_ntz"},
    key=("file_name",),
)

# Tables that track the source file of each row.
_VERSIONED_TABLES = [
    table for table in (*WAREHOUSE_TABLES, QUARANTINE, PENDING_LINES) if table.versioned
]

# Columns that identify the keys a feed row can upsert.
_ID_COLUMNS = [name for name in FEED.columns if name.endswith("_id")]


def reload_changed_files(
    spark: SparkSession,
    landing: str | Landing,
    warehouse: str,
    ledger: str,
    progress: Progress | None = None,
) -> DataFrame:
    """Reload files that were modified after being loaded, and return the inserted or updated rows.

    Rows from files that landed later take precedence, and nothing is deleted. The files' quarantined and pending
    rows replace those of their previous versions. Ledger entries are updated last, so an interrupted run can be
    retried and rerunning a completed one is a no-op. New files are left to the loader.
    """
    with open_for_load(spark, warehouse, ledger) as (
        warehouse_txn,
        ledger_txn,
    ), scratch_scope(spark):
        before = Snapshot(spark, warehouse, warehouse_txn.version)
        listing = list_landing(spark, landing)
        listed_entries = ledger_txn.read(LEDGER).join(listing, "file_name", "left_semi")
        loaded_files = get_file_statuses(listing, listed_entries).filter(
            is_data_file() & (col("status") != "new")
        )
        loaded_files = materialize(
            loaded_files.join(ledger_txn.read(RETRACTED), "file_name", "left_anti")
        )
        changed_files = loaded_files.filter("changed_after_load")
        if names := get_ordered_file_names(changed_files):
            validated_df = checked_copy(read_all(spark, landing, names))
            [min_landed_at] = validated_df.agg(
                F.min("landed_at").cast("string")
            ).first()
            unchanged_df = read_all(
                spark,
                landing,
                get_ordered_file_names(loaded_files.filter("NOT changed_after_load")),
            )
            newer_df = unchanged_df.filter(
                col("landed_at") > lit(min_landed_at).cast("timestamp_ntz")
            )
            for table in (QUARANTINE, PENDING_LINES):
                _delete_rows_from_files(warehouse_txn, table, changed_files)
            loaded_rows = materialize(
                drop_invalid_rows(newer_df).select(*_ID_COLUMNS, *VERSION_COLUMNS)
            )
            merge_all_tables(
                warehouse_txn, validated_df, progress=progress, loaded_rows=loaded_rows
            )

            updates = changed_files.select(
                "file_name",
                greatest("landed_at", get_run_timestamp()).alias("processed_at"),
            )
            ledger_txn.replace(
                LEDGER, upsert(ledger_txn.read(LEDGER), updates, LEDGER.key)
            )
            ledger_txn.commit(warehouse_version=warehouse_txn.version)
        return get_warehouse_changes(before, warehouse_txn)


def retract_files(
    spark: SparkSession,
    landing: str | Landing,
    warehouse: str,
    ledger: str,
    names: Collection[str],
) -> DataFrame:
    """Roll back the given files as if they had never been loaded, and return the changed rows.

    Affected rows are restored to the last version without these files, and the other files loaded since are replayed
    for those keys, all in one commit. That version and those files must still exist; if one of them was modified
    after being loaded, all rows are rolled back. Payment types and categories keep their ids.
    Retracting a file that isn't loaded yet excludes it from future loads; retracting one again is a no-op.
    The result reads the affected keys from the caller's scratch space.
    """
    with open_for_load(spark, warehouse, ledger) as (warehouse_txn, ledger_txn):
        before = Snapshot(spark, warehouse, warehouse_txn.version)
        retracted = ledger_txn.read(RETRACTED).select("file_name")
        to_retract = materialize(
            create_file_names_df(spark, sorted(set(names))).join(
                retracted, "file_name", "left_anti"
            )
        )
        affected_keys = {}
        if not to_retract.isEmpty():
            excluded = to_retract.union(retracted)
            base_warehouse, base_ledger = _find_snapshots_without_files(
                warehouse_txn, ledger_txn, to_retract, excluded
            )
            to_replay = (
                ledger_txn.read(LEDGER)
                .subtract(base_ledger.read(LEDGER))
                .join(excluded, "file_name", "left_anti")
            )
            replay_names = [entry.file_name for entry in to_replay.collect()]
            validated_df = validate_rows(read_all(spark, landing, replay_names))
            if _has_stale_versions(
                warehouse_txn, create_file_names_df(spark, replay_names), validated_df
            ):
                merge_factory = Merge
            else:
                with session_settings(spark, get_task_sizing_settings(spark)):
                    scope = RetractionScope(
                        warehouse_txn,
                        materialize(_get_ledger_files_except(ledger_txn, excluded)),
                    )
                validated_df, affected_keys = scope.narrow(validated_df), scope.keys
                merge_factory = partial(Retraction, base_warehouse, scope)
            for table in _VERSIONED_TABLES:
                if table not in affected_keys:
                    warehouse_txn.restore(table, base_warehouse)
            with scratch_scope(spark):
                settled_ids = warehouse_txn.marks.get("settled_ids")
                merge_all_tables(
                    warehouse_txn,
                    checked_copy(validated_df),
                    settled_ids,
                    commit_tiers=False,
                    new_merge=merge_factory,
                )
            warehouse_txn.commit()

            record_files(ledger_txn, to_retract)
            ledger_txn.append(
                RETRACTED, to_retract.withColumn("retracted_at", get_run_timestamp())
            )
            ledger_txn.commit(warehouse_version=warehouse_txn.version)
        return get_warehouse_changes(before, warehouse_txn, affected_keys)


def _get_ledger_files_except(
    ledger_snapshot: Snapshot, excluded_files: DataFrame
) -> DataFrame:
    return (
        ledger_snapshot.read(LEDGER)
        .join(excluded_files, "file_name", "left_anti")
        .select("file_name")
    )


def _has_stale_versions(
    tables: Snapshot, files: DataFrame, source_df: DataFrame
) -> bool:
    """Return whether any stored row from `files` has a landing time that `source_df` no longer has for its file."""
    stored_versions = reduce(
        DataFrame.union,
        (tables.read(table).select(*VERSION_COLUMNS) for table in _VERSIONED_TABLES),
    )
    file_versions = (
        stored_versions.join(files, "file_name", "left_semi")
        .select(*VERSION_COLUMNS)
        .distinct()
    )
    return not file_versions.exceptAll(
        source_df.select(*VERSION_COLUMNS).distinct()
    ).isEmpty()


def _delete_rows_from_files(
    tables: Transaction, table: Table, files: DataFrame
) -> None:
    partitions = tables.parts_holding(
        table, tables.read(table).join(files, "file_name", "left_semi")
    )
    if tables.folders(table) and partitions != set():
        tables.replace(
            table,
            tables.read(table, partitions).join(files, "file_name", "left_anti"),
            partitions,
        )


def _find_snapshots_without_files(
    tables: Snapshot,
    current_ledger: Snapshot,
    to_retract: DataFrame,
    excluded: DataFrame,
) -> tuple[Snapshot, Snapshot]:
    """Return the latest (warehouse, ledger) snapshots with no rows from `excluded` and no entries for `to_retract`.

    Both are checked because an interrupted load can leave the warehouse ahead of its ledger.
    """
    for version in range(current_ledger.version, 0, -1):
        ledger = Snapshot(current_ledger.spark, current_ledger.location, version)
        # The initial commit creates or adopts the tables.
        warehouse_version = ledger.marks.get(
            "warehouse_version", 1 if version == 1 else None
        )
        if (
            warehouse_version
            and ledger.read(LEDGER).join(to_retract, "file_name", "left_semi").isEmpty()
        ):
            snapshot = Snapshot(tables.spark, tables.location, warehouse_version)
            matches = {
                table.name: snapshot.read(table).join(
                    excluded, "file_name", "left_semi"
                )
                for table in _VERSIONED_TABLES
            }
            if not any(count_rows_by_name(matches).values()):
                return snapshot, ledger
    raise ValueError(
        "some of these files were loaded before the warehouse's history begins"
    )
