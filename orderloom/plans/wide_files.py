"""Denormalize the warehouse into wide order files, for consumers of that format once the originals are gone."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.counts import count_rows_by_name
from orderloom.schema import FEED
from orderloom.session import run_parallel_jobs
from orderloom.sources.filesystem import Folder
from orderloom.sources.frames import as_declared
from orderloom.sources.landing import DATA_SUFFIX, read_all
from orderloom.sources.lock import run_lock
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import Warehouse, get_warehouse_snapshot

log = logging.getLogger(__name__)


class WideFile(NamedTuple):
    """A rebuilt order file, with counts of the orphan rows omitted because they have no matching order."""

    file_name: str
    lines_left_out: int
    deliveries_left_out: int


def build_wide_rows(warehouse: Warehouse) -> DataFrame:
    """Build one feed row per order, line and delivery, with nulls where an order has no lines or deliveries.

    Phones, addresses, titles and prices are the latest values, or null for an unknown id. Order times are at midnight.
    """
    orders = (
        warehouse.orders.join(warehouse.users, "user_id", "left")
        .join(warehouse.stores, "store_id", "left")
        .join(warehouse.payment_types, "payment_type_id", "left")
    )
    catalog = warehouse.items.join(warehouse.categories, "item_category_id", "left")
    lines = warehouse.lines.join(catalog, "item_id", "left")
    deliveries = warehouse.deliveries.join(warehouse.couriers, "driver_id", "left")
    return as_declared(
        orders.join(deliveries, "order_id", "left").join(lines, "order_id", "left"),
        FEED.columns,
    )


def write_wide_file(spark: SparkSession, warehouse: str, target: str) -> WideFile:
    """Export a warehouse snapshot to `target` as a multi-part order file that the loader can ingest.

    The file is named after the warehouse version and published only when complete, so reruns are idempotent.
    """
    snapshot = get_warehouse_snapshot(spark, warehouse)
    folder = Folder(spark, target)
    source = Warehouse(snapshot.read)
    file_name = f"orders-version-{snapshot.version}{DATA_SUFFIX}"
    child_dfs = {
        "lines_left_out": source.lines,
        "deliveries_left_out": source.deliveries,
    }
    orphans = {
        label: df.join(source.orders, "order_id", "left_anti")
        for label, df in child_dfs.items()
    }
    with run_lock(spark, target, "rebuild"):
        if not folder.holds(file_name):
            with folder.temporary_name() as temp_name:
                _, orphan_counts = run_parallel_jobs(
                    spark,
                    lambda: build_wide_rows(source).write.parquet(
                        f"{target}/{temp_name}"
                    ),
                    lambda: count_rows_by_name(orphans),
                )
                folder.write_text(
                    f"{temp_name}/_left_out.json", json.dumps(orphan_counts)
                )
                folder.publish(temp_name, file_name)
    wide_file = WideFile(
        file_name, **json.loads(folder.read_text(f"{file_name}/_left_out.json"))
    )
    log.info("%s", wide_file)
    return wide_file


def rebuild_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the nine tables into a wide order file in scratch space, and return its rows as the loader reads them."""
    target = new_scratch_path(spark, "wide-files")
    return read_all(
        spark, target, [write_wide_file(spark, data_dir, target).file_name]
    ).select(*FEED.columns)
