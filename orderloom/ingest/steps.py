"""Dry runs of individual load steps against a scratch copy of a data directory's tables.

Each step writes its table the same way as a full load and returns the result, previewing the next load without
modifying the original table.
"""

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from orderloom import schema
from orderloom.ingest.change_log import log_order_changes
from orderloom.ingest.ledger import get_file_statuses, read_new_rows, record_files
from orderloom.ingest.merge import Merge
from orderloom.ingest.quarantine import QUARANTINE, quarantine_invalid_rows
from orderloom.ingest.ranges import resize_range_partitions
from orderloom.ingest.validation import (
    validate_rows,
    to_warehouse_schema,
    drop_invalid_rows,
)
from orderloom.session import run_parallel_jobs
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Snapshot, Transaction
from orderloom.sources.tables import (
    get_ledger_snapshot,
    read_ledger,
    read_listing,
    get_warehouse_snapshot,
    create_working_copy,
)

log = logging.getLogger(__name__)

# Unlike real loads, previews use a fixed timestamp so that their results are comparable across runs.
PREVIEW_TIME = datetime(2025, 3, 31, 6)


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landing directory with the ledger. The next load ingests the files with status 'new'."""
    statuses_df = get_file_statuses(
        read_listing(spark, data_dir), read_ledger(spark, data_dir)
    )
    status = col("status")
    counts_df = statuses_df.agg(
        count("landed_at"), count_if(status == "processed"), count_if(status == "new")
    )
    log.info("%d files listed, %d of them processed, %d new", *counts_df.first())
    return statuses_df


def append_ledger(
    spark: SparkSession, data_dir: str, run_at: datetime = PREVIEW_TIME
) -> DataFrame:
    """Record each listed order file in the ledger once, marked as processed at `run_at`."""
    ledger = create_working_copy(get_ledger_snapshot(spark, data_dir))
    record_files(ledger, read_listing(spark, data_dir), run_at)
    return ledger.read(schema.LEDGER)


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows from new files that violate a column constraint, recording every rejection reason."""
    feed_df = read_new_rows(spark, data_dir).withColumn("file_part", lit(""))
    transaction = Transaction(spark, new_scratch_path(spark, "quarantine"))
    _, row_counts = run_parallel_jobs(
        spark,
        lambda: quarantine_invalid_rows(transaction, validate_rows(feed_df)),
        feed_df.groupBy("file_name").count().collect,
    )
    quarantined_df = transaction.commit().read(QUARANTINE)
    bad_rows = Counter(dict(quarantined_df.groupBy("file_name").count().collect()))
    for name, row_count in sorted(row_counts):
        log.info(
            "%s: %d rows accepted, %d quarantined",
            name,
            row_count - bad_rows[name],
            bad_rows[name],
        )
    return quarantined_df.select(
        "file_name", "order_id", "item_id", "driver_id", "reasons"
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert buyers from new files into the users table, keeping the latest phone number."""
    return _merge_and_read_table(spark, data_dir, schema.USERS)


def upsert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert couriers from new files, keeping the latest phone number."""
    return _merge_and_read_table(spark, data_dir, schema.COURIERS)


def upsert_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stores from new files, parsing the name and city from the first two address components."""
    return _merge_and_read_table(spark, data_dir, schema.STORES)


def extend_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to new payment types, leaving existing ids unchanged."""
    return _merge_and_read_table(spark, data_dir, schema.PAYMENT_TYPES)


def extend_item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to new item categories, leaving existing ids unchanged."""
    return _merge_and_read_table(spark, data_dir, schema.CATEGORIES)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order headers from new files after assigning ids to their payment types."""
    return _merge_and_read_table(spark, data_dir, schema.PAYMENT_TYPES, schema.ORDERS)


def upsert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert titles, prices and categories into the item catalog after assigning ids to the categories."""
    return _merge_and_read_table(spark, data_dir, schema.CATEGORIES, schema.ITEMS)


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines by order and item, holding back lines that reference an unknown replacement."""
    return _merge_and_read_table(spark, data_dir, schema.LINES)


def upsert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert start and drop-off times by courier and order. Rows for an order's previous couriers are retained."""
    return _merge_and_read_table(spark, data_dir, schema.DELIVERIES)


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted or updated by new files, along with the columns that changed."""
    snapshot = _run_merge(spark, data_dir, schema.PAYMENT_TYPES, schema.ORDERS)
    changes_df = log_order_changes(
        spark, snapshot.location, new_scratch_path(spark, "order-changes")
    )
    return changes_df.select(
        "order_id",
        "change_type",
        "changed_columns",
        "file_name",
        "new_row.created_at",
        "new_row.store_id",
    )


def _run_merge(spark: SparkSession, data_dir: str, *tables: schema.Table) -> Snapshot:
    valid_df = to_warehouse_schema(drop_invalid_rows(read_new_rows(spark, data_dir)))
    if tables == (schema.LINES,):
        # Checking replacements scans the lines several times, so materialize them to avoid revalidating the feed.
        valid_df = materialize(valid_df.select(*schema.LINES.stored_columns))
    transaction = create_working_copy(get_warehouse_snapshot(spark, data_dir))
    resize_range_partitions(transaction, tables, valid_df)
    merge = Merge(transaction, valid_df)
    for table in tables:
        merge.write(table)
    return transaction.commit()


def _merge_and_read_table(
    spark: SparkSession, data_dir: str, *tables: schema.Table
) -> DataFrame:
    """Merge new rows into each table in order and return the contents of the last table."""
    return (
        _run_merge(spark, data_dir, *tables)
        .read(tables[-1])
        .select(*tables[-1].columns)
    )
