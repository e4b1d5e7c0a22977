"""Streaming ingestion of order files into the warehouse."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from orderloom.ingest.ledger import filter_new_files
from orderloom.ingest.merge import LOOKUP_TABLES
from orderloom.operators.dictionary import get_max_id
from orderloom.plans.load import (
    Progress,
    checked_copy,
    mark_files_processed,
    merge_all_tables,
    list_new_files,
    open_for_load,
)
from orderloom.schema import LEDGER
from orderloom.sources.landing import Landing, read_files, stream_file_arrivals
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.store import Snapshot
from orderloom.streaming.runner import drain_stream


def stream_new_files(
    spark: SparkSession,
    landing: str | Landing,
    warehouse: str,
    ledger: str,
    files_per_batch: int | None = None,
    progress: Progress | None = None,
) -> list[str]:
    """Load all new order files in micro-batches. Return the names of unreadable files, which remain unprocessed.

    The stream contains the names of arriving files, and each batch reads its files in full with their own data types.
    The resulting tables match a single batch load of the same files, regardless of arrival order; only the ids of new
    payment types and categories may differ. A file is recorded in the ledger only after it has been read and merged
    into all tables, so replaying a batch is idempotent: it is either skipped or merged again as a no-op.
    """
    failed_files = set()
    with open_for_load(spark, warehouse, ledger) as (tables, ledger_snapshot):
        if "settled_ids" not in tables.marks:
            tables.commit(settled_ids=_get_max_dictionary_ids(tables))

        def load_files(file_names: Sequence[str]) -> None:
            orders_df, unreadable_files = read_files(spark, landing, file_names)
            failed_files.update(unreadable_files)
            if readable_files := [
                name for name in file_names if name not in unreadable_files
            ]:
                with scratch_scope(spark):
                    merge_all_tables(
                        tables,
                        checked_copy(orders_df),
                        tables.marks["settled_ids"],
                        progress,
                    )
                mark_files_processed(tables, ledger_snapshot, readable_files, progress)

        def load_batch(arrivals_df: DataFrame, _: int) -> None:
            load_files(
                [
                    name
                    for [name] in filter_new_files(
                        arrivals_df.distinct(), ledger_snapshot.read(LEDGER)
                    ).collect()
                ]
            )

        drain_stream(
            spark,
            stream_file_arrivals(
                spark, landing, files_per_batch
            ).writeStream.foreachBatch(load_batch),
            warehouse,
        )
        # Pick up files that the stream doesn't report, or reported in an earlier run when they were unreadable.
        remaining_files = [
            name
            for name in list_new_files(spark, landing, ledger_snapshot)
            if name not in failed_files
        ]
        for file_names in batched(
            remaining_files, files_per_batch or len(remaining_files) or 1
        ):
            load_files(file_names)
    return sorted(failed_files)


def _get_max_dictionary_ids(tables: Snapshot) -> dict[str, int]:
    return {
        table.name: get_max_id(tables.read(table), *table.key).first()[0]
        for table in LOOKUP_TABLES.values()
    }
