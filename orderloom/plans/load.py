"""Incremental load of new landing files into the nine warehouse tables and the ledger."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.ingest.ledger import filter_new_files, record_files
from orderloom.ingest.merge import LOOKUP_TABLES, Merge, MergeResult
from orderloom.ingest.outline import NAME_COLUMNS, summarize_batch
from orderloom.ingest.quarantine import QUARANTINE, quarantine_invalid_rows
from orderloom.ingest.ranges import resize_range_partitions
from orderloom.ingest.report import (
    LoadReport,
    report_errors,
    report_tables,
    validate_files,
    count_validated_rows,
)
from orderloom.ingest.validation import (
    get_accepted_rows,
    validate_rows,
    to_warehouse_schema,
)
from orderloom.quality.constraints import validate_written_partitions
from orderloom.schema import (
    LEDGER,
    ORDERS,
    DEPENDENCY_TIERS,
    USERS,
    WAREHOUSE_TABLES,
    PartitionSize,
    Table,
)
from orderloom.session import (
    map_concurrently,
    session_settings,
    get_task_sizing_settings,
)
from orderloom.sources.frames import create_small_df
from orderloom.sources.landing import (
    Landing,
    list_landing,
    get_ordered_file_names,
    read_all,
    read_files,
)
from orderloom.sources.lock import run_lock
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.store import Snapshot, Transaction

log = logging.getLogger(__name__)

# A Parquet row group can't be split across tasks, and at the default size it holds millions of feed rows.
CHECKED_ROWS_PER_FILE = 200_000

# Callback that receives the names of the tables that have just been committed.
type Progress = Callable[[Sequence[str]], None]


def load_new_files(
    spark: SparkSession,
    landing: str | Landing,
    warehouse: str,
    ledger: str,
    strict: bool = False,
    files_per_group: int = 200,
    progress: Progress | None = None,
) -> LoadReport:
    """Load every order file in the landing folder that isn't in the ledger yet, creating any missing tables.

    Invalid rows are quarantined and the rest are loaded; unreadable files are retried on the next run.
    A `strict` load instead stops at the first invalid or unreadable file and skips it and all later files.

    Files are loaded in batches, in arrival order, and a batch is recorded in the ledger once it is committed to
    all nine tables. An interrupted run can simply be restarted: it picks up the unfinished batch, and the merge
    is idempotent. Batch size doesn't affect the resulting tables.
    """
    with (
        open_for_load(spark, warehouse, ledger) as (tables, ledger_transaction),
        scratch_scope(spark),
    ):
        initial_snapshot = Snapshot(spark, warehouse, tables.version)
        names = list_new_files(spark, landing, ledger_transaction)
        if not names:
            return LoadReport(
                [],
                report_tables(initial_snapshot, initial_snapshot, []),
                {},
                initial_snapshot.version,
            )

        # Decode and validate a batch's raw files once; each table then reads only the columns it needs.
        raw_df, unreadable_files = read_files(spark, landing, names)
        is_multi_batch = len(names) > files_per_group
        validated_df = validate_rows(raw_df) if is_multi_batch else checked_copy(raw_df)
        with session_settings(spark, get_task_sizing_settings(spark)):
            counts_df = count_validated_rows(
                validated_df, NAME_COLUMNS if is_multi_batch else ()
            )
            file_reports = validate_files(counts_df, names, unreadable_files, strict)
            errors = report_errors(validated_df, file_reports)
        accepted_files = [
            file.file_name for file in file_reports if file.status == "loaded"
        ]
        if accepted_files != names:
            # Unlike a join, a filter is pushed down, so later scans skip the row groups of excluded files.
            is_accepted_file = col("file_name").isin(accepted_files)
            validated_df, counts_df = validated_df.filter(
                is_accepted_file
            ), counts_df.filter(is_accepted_file)
        if len(accepted_files) > files_per_group:
            # Assign lookup ids over all new names up front, so their order doesn't depend on batching.
            map_concurrently(
                spark,
                Merge(tables, get_accepted_rows(counts_df)).write,
                LOOKUP_TABLES.values(),
            )

        merge_results = []
        for batch in batched(accepted_files, files_per_group):
            if is_multi_batch:
                validated_df = checked_copy(read_all(spark, landing, batch))
            merge_results.append(
                merge_all_tables(tables, validated_df, progress=progress)
            )
            mark_files_processed(tables, ledger_transaction, batch, progress)
        row_count = sum(
            file.row_count for file in file_reports if file.status == "loaded"
        )
        with session_settings(spark, get_task_sizing_settings(spark, row_count)):
            return LoadReport(
                file_reports,
                report_tables(initial_snapshot, tables, merge_results),
                errors,
                tables.version,
            )


def checked_copy(raw_df: DataFrame) -> DataFrame:
    """Validate feed rows and materialize them in scratch space. Uses zstd because this is a run's largest write."""
    spark = raw_df.sparkSession
    file_size_settings = {
        "spark.sql.files.maxRecordsPerFile": str(CHECKED_ROWS_PER_FILE)
    }
    with session_settings(spark, get_task_sizing_settings(spark) | file_size_settings):
        return materialize(validate_rows(raw_df), compression="zstd")


def mark_files_processed(
    tables: Snapshot,
    ledger_transaction: Transaction,
    names: Sequence[str],
    progress: Progress | None,
) -> None:
    """Record merged files in the ledger, along with the warehouse version that contains them."""
    record_files(
        ledger_transaction,
        create_file_names_df(ledger_transaction.spark, names),
        warehouse_version=tables.version,
    )
    log.info(
        "%d more files are loaded, and the warehouse is at version %d",
        len(names),
        tables.version,
    )
    if progress:
        progress([LEDGER.name])


def set_partition_size(
    spark: SparkSession, warehouse: str, size: PartitionSize
) -> None:
    """Set the size of the warehouse's id range partitions. The next load repartitions existing tables."""
    with run_lock(spark, warehouse, "load"):
        Transaction(spark, warehouse).commit(part_size=size)


@contextmanager
def open_for_load(
    spark: SparkSession, warehouse: str, ledger: str
) -> Iterator[tuple[Transaction, Transaction]]:
    """Acquire the load lock and yield warehouse and ledger transactions, creating any missing tables."""
    with run_lock(spark, warehouse, "load"):
        tables = Transaction(spark, warehouse)
        ledger_transaction = Transaction(spark, ledger)
        tables.create_missing(*WAREHOUSE_TABLES)
        ledger_transaction.create_missing(LEDGER)
        yield tables, ledger_transaction


def list_new_files(
    spark: SparkSession, landing: str | Landing, ledger: Snapshot
) -> list[str]:
    """List the unprocessed order files in the landing folder, in arrival order."""
    names = get_ordered_file_names(
        filter_new_files(list_landing(spark, landing), ledger.read(LEDGER))
    )
    log.info("%d new files in %s", len(names), Landing.of(landing).folder)
    return names


def create_file_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return create_small_df(spark, {"file_name": "string"}, [(name,) for name in names])


def merge_all_tables(
    transaction: Transaction,
    validated_df: DataFrame,
    settled_ids: Mapping[str, int] | None = None,
    progress: Progress | None = None,
    loaded_rows: DataFrame | None = None,
    commit_tiers: bool = True,
    new_merge: Callable[..., Merge] = Merge,
) -> dict[Table, MergeResult]:
    """Quarantine invalid rows and merge the rest into the nine tables; see `Merge` for the rules.

    Tables in a dependency tier are written concurrently, validated and then committed, parents before children.
    If the run is interrupted, every table stays readable and no row is orphaned. If `commit_tiers` is false,
    the caller is responsible for committing.
    """
    merge = new_merge(
        transaction,
        to_warehouse_schema(get_accepted_rows(validated_df)),
        settled_ids,
        loaded_rows,
    )
    with session_settings(
        transaction.spark, get_task_sizing_settings(transaction.spark)
    ):
        batch_summary = summarize_batch(transaction, validated_df)

    def write_table(table: Table) -> None:
        if table is QUARANTINE:
            quarantine_invalid_rows(
                transaction, validated_df, batch_summary.parts[QUARANTINE]
            )
        else:
            merge_result = merge.write(table)
            validate_written_partitions(
                transaction, table, merge_result.parts, merge_result.changes
            )

    row_count = batch_summary.row_count + batch_summary.stored_lines
    with session_settings(
        transaction.spark, get_task_sizing_settings(transaction.spark, row_count)
    ):
        resize_range_partitions(
            transaction,
            (ORDERS, USERS),
            get_accepted_rows(validated_df),
            batch_summary.parts,
        )
        merge.locate(batch_summary)
        for tier in ((QUARANTINE, *DEPENDENCY_TIERS[0]), *DEPENDENCY_TIERS[1:]):
            map_concurrently(transaction.spark, write_table, tier)
            if commit_tiers:
                transaction.commit()
            if progress:
                progress([table.name for table in tier])
    return merge.written
