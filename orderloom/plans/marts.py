"""Mart writers: full rebuilds, incremental updates of the orders mart and backfills of the items mart.

Each write is a single atomic commit, so readers see either the old mart or the new one, and a failed run leaves
the old one intact. A concurrent writer to the same mart raises AlreadyRunning.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    when,
)

from orderloom.functions.orders import is_replaced
from orderloom.ingest.ledger import get_run_timestamp
from orderloom.marts.items import ITEMS_MART, compute_items_mart, can_broadcast_labels
from orderloom.marts.orders import METRIC_COLUMNS, ORDERS_MART, compute_orders_mart
from orderloom.operators.upsert import diff_rows
from orderloom.schema import DELIVERIES, ITEMS, LINES, ORDERS, STORES, Table
from orderloom.session import map_concurrently
from orderloom.sources.lock import run_lock
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Parts, Snapshot, Transaction
from orderloom.sources.tables import (
    Warehouse,
    get_changed_rows,
    read_warehouse_for_orders,
    get_warehouse_snapshot,
)

# Non-key columns that the orders mart depends on.
_ORDERS_MART_INPUTS = {
    ORDERS: [
        name
        for name in ORDERS.values
        if name not in ("address_text", "delivery_city", "payment_type_id")
    ],
    LINES: LINES.values,
    DELIVERIES: ["delivered_at"],
    ITEMS: ["item_price"],
    STORES: ["store_name", "store_city"],
}


@contextmanager
def _open_locked_transaction(spark: SparkSession, mart: str) -> Iterator[Transaction]:
    with run_lock(spark, mart, "write"):
        yield Transaction(spark, mart)


def rebuild_orders_mart(
    spark: SparkSession,
    warehouse: str,
    mart: str,
    version: int | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Rebuild the orders mart from a warehouse version (the latest by default) and return it."""
    with _open_locked_transaction(spark, mart) as transaction:
        source = get_warehouse_snapshot(spark, warehouse, version)
        transaction.create_missing(ORDERS_MART)
        metrics = compute_orders_mart(Warehouse(source.read))
        transaction.replace(
            ORDERS_MART, metrics.withColumn("created_at", get_run_timestamp(at))
        )
        return transaction.commit(warehouse_version=source.version).read(ORDERS_MART)


def rebuild_items_mart(
    spark: SparkSession, warehouse: str, mart: str, version: int | None = None
) -> DataFrame:
    """Rebuild the items mart from a warehouse version (the latest by default) and return it."""
    with _open_locked_transaction(spark, mart) as transaction:
        source = get_warehouse_snapshot(spark, warehouse, version)
        transaction.create_missing(ITEMS_MART)
        _write_items_mart(transaction, Warehouse(source.read))
        return transaction.commit().read(ITEMS_MART)


def backfill_items_mart(
    spark: SparkSession, warehouse: str, mart: str, first: date, last: date
) -> DataFrame:
    """Rebuild the items mart from `first` to `last`, inclusive. Other date partitions are not rewritten."""
    if last < first:
        raise ValueError(f"the last date, {last}, lies before the first, {first}")
    with _open_locked_transaction(spark, mart) as transaction:
        source = get_warehouse_snapshot(spark, warehouse)
        filtered_warehouse = read_warehouse_for_orders(
            source, source.read(ORDERS).filter(col("created_at").between(first, last))
        )
        existing_dates = [
            partition
            for partition in transaction.folders(ITEMS_MART)
            if first <= date.fromisoformat(partition) <= last
        ]
        _write_items_mart(transaction, filtered_warehouse, existing_dates)
        return transaction.commit().read(ITEMS_MART)


def _write_items_mart(
    transaction: Transaction, warehouse: Warehouse, dates: Parts = None
) -> None:
    """Write the items mart. Titles and addresses dominate row size, so they skip the final shuffle when possible."""
    partition_by_date = can_broadcast_labels(warehouse)
    transaction.replace(
        ITEMS_MART,
        compute_items_mart(warehouse, partition_by_date),
        dates,
        gathered=partition_by_date,
    )


def update_orders_mart(
    spark: SparkSession, warehouse: str, mart: str, at: datetime | None = None
) -> DataFrame:
    """Incrementally update the orders mart, recomputing only the store days affected by loads since its last write.

    Rows with unchanged metrics keep their load timestamp. Returns the keys of the changed rows, with `row_change`
    set to 'inserted', 'updated' or 'deleted'.
    """
    key = list(ORDERS_MART.key)
    with _open_locked_transaction(spark, mart) as transaction:
        source = get_warehouse_snapshot(spark, warehouse)
        previous_snapshot = Snapshot(
            spark, source.location, transaction.marks.get("warehouse_version", 0)
        )
        days = materialize(find_affected_store_days(previous_snapshot, source))
        existing_df = transaction.read(
            ORDERS_MART, transaction.parts_holding(ORDERS_MART, days)
        )
        old_metrics = existing_df.join(days, key, "left_semi").select(*METRIC_COLUMNS)
        new_metrics = compute_orders_mart(
            read_warehouse_for_orders(source, filter_orders_by_store_days(source, days))
        )
        changes = materialize(diff_rows(old_metrics, new_metrics, key))

        changed_partitions = transaction.parts_holding(ORDERS_MART, changes)
        unchanged_df = transaction.read(ORDERS_MART, changed_partitions).join(
            changes, key, "left_anti"
        )
        upserts_df = changes.filter(col("new").isNotNull()).select(
            "new.*", get_run_timestamp(at).alias("created_at")
        )
        transaction.replace(
            ORDERS_MART, unchanged_df.unionByName(upserts_df), changed_partitions
        )
        transaction.commit(warehouse_version=source.version)

    row_change = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    return changes.select(*key, row_change.alias("row_change"))


def filter_orders_by_store_days(source: Snapshot, days: DataFrame) -> DataFrame:
    """Return the orders for the given (dt, store_id) pairs. The date range is pushed down to skip files outside it."""
    first, last = days.agg(F.min("dt"), F.max("dt")).first()
    orders_in_range = source.read(ORDERS).filter(col("created_at").between(first, last))
    return orders_in_range.join(
        days.toDF("created_at", "store_id"), ["created_at", "store_id"], "left_semi"
    )


def read_updated_orders_mart(
    spark: SparkSession, mart: str, changes: DataFrame
) -> DataFrame:
    """Read the orders mart with each row's `row_change` from an update's `changes`, defaulting to 'unchanged'."""
    joined_df = (
        Snapshot(spark, mart)
        .read(ORDERS_MART)
        .join(changes, list(ORDERS_MART.key), "left")
    )
    return joined_df.select(
        *METRIC_COLUMNS, coalesce("row_change", lit("unchanged")).alias("row_change")
    )


def find_affected_store_days(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the `dt` and `store_id` of every orders mart row that may differ between two warehouse snapshots."""

    def get_changed_keys(table: Table) -> DataFrame:
        """Return store days for changed orders, order ids for changed lines or deliveries, or else the changed ids."""
        changed_rows = get_changed_rows(
            before, after, table, _ORDERS_MART_INPUTS[table]
        )
        if table is not ORDERS:
            return materialize(changed_rows.select(table.range_column).distinct())
        # A correction can move an order to another store or date, so include both versions.
        versions = changed_rows.select(inline(array_compact(array("old", "new"))))
        return materialize(versions.select("created_at", "store_id").distinct())

    # Materializing the changes gives Spark size statistics, so it can broadcast them instead of shuffling whole tables.
    changes = dict(
        zip(
            _ORDERS_MART_INPUTS,
            map_concurrently(after.spark, get_changed_keys, _ORDERS_MART_INPUTS),
        )
    )
    order_id_dfs = [changes[LINES], changes[DELIVERIES]]
    if not changes[ITEMS].isEmpty():
        # The catalog keeps no history, so a price change restates every line that has the item, even as a replacement.
        pricing_item_ids = when(
            is_replaced(), array("item_id", "item_replaced_id")
        ).otherwise(array("item_id"))
        order_items = after.read(LINES).select(
            "order_id", explode(pricing_item_ids).alias("item_id")
        )
        order_id_dfs.append(order_items.join(changes[ITEMS], "item_id", "left_semi"))
    affected_order_ids = materialize(
        reduce(
            DataFrame.union, (df.select("order_id") for df in order_id_dfs)
        ).distinct()
    )

    affected_dfs = [
        changes[ORDERS],
        after.read(ORDERS, after.parts_holding(ORDERS, affected_order_ids)).join(
            affected_order_ids, "order_id", "left_semi"
        ),
    ]
    if not changes[STORES].isEmpty():
        affected_dfs.append(
            after.read(ORDERS).join(changes[STORES], "store_id", "left_semi")
        )
    days = [df.select(col("created_at").alias("dt"), "store_id") for df in affected_dfs]
    return reduce(DataFrame.union, days).distinct()


def orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the orders mart for `data_dir` in scratch space and return its metrics."""
    return rebuild_orders_mart(
        spark, data_dir, new_scratch_path(spark, "orders-mart")
    ).select(*METRIC_COLUMNS)


def items_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the items mart for `data_dir` in scratch space and return it."""
    return rebuild_items_mart(spark, data_dir, new_scratch_path(spark, "items-mart"))
