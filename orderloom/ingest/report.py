"""Per-file and per-table load reports."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.ingest.merge import MergeResult
from orderloom.ingest.quarantine import count_rows_per_error, count_rows_per_file
from orderloom.operators.counts import count_rows_by_name
from orderloom.schema import WAREHOUSE_TABLES, Table
from orderloom.session import run_parallel_jobs
from orderloom.sources.landing import count_cast_failures
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Snapshot

log = logging.getLogger(__name__)


class FileReport(NamedTuple):
    """Load result for a new file, numbered in landing order. `status` is 'loaded', 'failed' or 'waiting'."""

    file_name: str
    file_no: int
    row_count: int
    bad_rows: int
    status: str


class TableReport(NamedTuple):
    """Load metrics for a table. `keys_loaded` counts the distinct keys, or lookup names, in the loaded data."""

    table_name: str
    rows_before: int
    keys_loaded: int
    rows_inserted: int
    rows_after: int


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. `faults` counts rows per 'column:error' in the file that stopped a strict load."""

    files: list[FileReport]
    tables: list[TableReport]
    faults: dict[str, int]
    warehouse_version: int

    @property
    def failed_files(self) -> list[str]:
        return [file.file_name for file in self.files if file.status == "failed"]


def count_validated_rows(
    validated_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` by file, validity, cast failures and any `extra_columns` in a single pass."""
    grouped = validated_df.groupBy("file_name", "faulty", "unconverted", *extra_columns)
    return materialize(grouped.agg(F.count("*").alias("row_count")))


def validate_files(
    counts_df: DataFrame,
    file_names: Sequence[str],
    unreadable: Collection[str],
    strict: bool,
) -> list[FileReport]:
    """Determine each file's load status from its validation counts. `file_names` must be in landing order.

    Unreadable files always fail. In `strict` mode, a file with an invalid row fails too, and files after a failure wait.
    """
    file_counts, cast_failures = run_parallel_jobs(
        counts_df.sparkSession,
        count_rows_per_file(counts_df).collect,
        count_cast_failures(counts_df, "row_count").collect,
    )
    for column, count in sorted(cast_failures):
        log.warning(
            "%d values of %s didn't convert and were read as null", count, column
        )

    counts_by_file = {
        name: (row_count, bad_rows) for name, row_count, bad_rows in file_counts
    }
    reports, stopped = [], False
    for file_no, name in enumerate(file_names, start=1):
        row_count, bad_rows = counts_by_file.get(name, (0, 0))
        if stopped:
            status = "waiting"
        elif name in unreadable or (strict and bad_rows):
            status, stopped = "failed", strict
        else:
            status = "loaded"
        reports.append(FileReport(name, file_no, row_count, bad_rows, status))
        log.info("%s", reports[-1])
    return reports


def report_errors(
    validated_df: DataFrame, files: Sequence[FileReport]
) -> dict[str, int]:
    """Log and return row counts per 'column:error' for the file that failed row validation, if any."""
    for file in files:
        if file.status == "failed" and file.bad_rows:
            error_counts = count_rows_per_error(
                validated_df.filter(col("file_name") == file.file_name)
            )
            log.error(
                "stopping at %s, whose rows have these faults: %s",
                file.file_name,
                error_counts,
            )
            return error_counts
    return {}


def report_tables(
    before: Snapshot, after: Snapshot, merges: Sequence[Mapping[Table, MergeResult]]
) -> list[TableReport]:
    """Report row counts and distinct source keys for each table. Row counts only need to read file footers.

    In the `before` snapshot, only partitions that have since changed are counted.
    """
    dfs_by_name, reports = {}, []
    for table in WAREHOUSE_TABLES:
        changed = after.parts_changed_since(table, before)
        table_dfs = {
            "all": after.read(table),
            "old": before.read(table, changed),
            "new": after.read(table, changed),
        }
        if merges:
            table_dfs["keys"] = reduce(
                DataFrame.union, (results[table].offered_keys for results in merges)
            ).distinct()
        dfs_by_name |= {f"{table.name} {label}": df for label, df in table_dfs.items()}
    counts = count_rows_by_name(dfs_by_name)
    for table in WAREHOUSE_TABLES:
        total, old, new, keys = (
            counts.get(f"{table.name} {label}", 0)
            for label in ("all", "old", "new", "keys")
        )
        reports.append(
            TableReport(table.name, total - new + old, keys, new - old, total)
        )
    for report in reports:
        log.info("%s", report)
    return reports
