"""Ledger of loaded files. New files are detected by file name only."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from orderloom.schema import LEDGER
from orderloom.sources.landing import is_data_file
from orderloom.sources.store import Transaction
from orderloom.sources.tables import read_feed, read_ledger


def get_run_timestamp(run_time: datetime | None = None) -> Column:
    """Return `run_time` or the current UTC time as a literal. Unlike current_timestamp, it is evaluated only once."""
    return lit((run_time or datetime.now(UTC)).strftime("%Y-%m-%d %H:%M:%S.%f")).cast(
        "timestamp_ntz"
    )


def filter_new_files(df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Filter a file listing or feed rows to the order files that are not in the ledger."""
    return df.filter(is_data_file()).join(ledger_df, "file_name", "left_anti")


def read_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed rows in `data_dir` that the next load will process."""
    return filter_new_files(read_feed(spark, data_dir), read_ledger(spark, data_dir))


def get_file_statuses(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Classify each file in the listing or the ledger as 'processed', 'archived', 'new' or 'ignored'."""
    in_ledger = col("recorded").isNotNull()
    in_listing = col("landed_at").isNotNull()
    status = (
        when(in_ledger & in_listing, "processed")
        .when(in_ledger, "archived")
        .when(is_data_file(), "new")
    )
    return listing_df.join(
        ledger_df.withColumn("recorded", lit(True)), "file_name", "full_outer"
    ).select(
        "file_name",
        status.otherwise("ignored").alias("status"),
        "landed_at",
        "processed_at",
        coalesce(col("landed_at") > col("processed_at"), lit(False)).alias(
            "changed_after_load"
        ),
    )


def record_files(
    ledger: Transaction,
    files_df: DataFrame,
    run_time: datetime | None = None,
    **commit_metadata
) -> None:
    """Append the new order files in `files_df` to the ledger. Existing entries are never modified."""
    new_files_df = filter_new_files(
        files_df.select("file_name").distinct(), ledger.read(LEDGER)
    )
    if not new_files_df.isEmpty():
        ledger.append(
            LEDGER, new_files_df.withColumn("processed_at", get_run_timestamp(run_time))
        )
        ledger.commit(**commit_metadata)
