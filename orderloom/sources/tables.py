"""Readers for the warehouse tables and the order feed in a data directory.

A data directory is either a set of plain `<table>.parquet` files or a live deployment with the layout defined by
`Site.under`. Every query supports both.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from orderloom import schema
from orderloom.operators.joins import split_by_bitmap_filter
from orderloom.operators.upsert import changed_columns, diff_rows
from orderloom.schema import Table
from orderloom.sources.filesystem import Folder
from orderloom.sources.landing import (
    DATA_SUFFIX,
    Landing,
    list_landing,
    get_ordered_file_names,
    read_all,
    read_files,
)
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Snapshot, Transaction


class Site(NamedTuple):
    """Storage locations for one deployment."""

    landing: str | Landing
    warehouse: str
    ledger: str
    orders_mart: str
    items_mart: str
    order_changes: str
    audit: str
    streams: str
    archive: str

    @classmethod
    def under(cls, root: str) -> "Site":
        """Build the default layout, with one subdirectory of `root` named after each field."""
        return cls(*(f"{root.rstrip('/')}/{name}" for name in cls._fields))


class Warehouse:
    """The nine warehouse tables as DataFrames, each opened lazily on first access."""

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._read = read_table
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table).select(*table.columns)
        return self._opened[table]

    def with_tables(self, overrides: Mapping[Table, DataFrame]) -> "Warehouse":
        """Return a view of this warehouse with the given tables overridden."""
        return Warehouse(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    users = property(lambda self: self[schema.USERS])
    couriers = property(lambda self: self[schema.COURIERS])
    stores = property(lambda self: self[schema.STORES])
    payment_types = property(lambda self: self[schema.PAYMENT_TYPES])
    categories = property(lambda self: self[schema.CATEGORIES])
    orders = property(lambda self: self[schema.ORDERS])
    items = property(lambda self: self[schema.ITEMS])
    lines = property(lambda self: self[schema.LINES])
    deliveries = property(lambda self: self[schema.DELIVERIES])


def get_warehouse_snapshot(
    spark: SparkSession, location: str, version: int | None = None
) -> Snapshot:
    """Return a warehouse snapshot. `location` is either the warehouse path or a data directory."""
    if Snapshot.exists(spark, location):
        return Snapshot(spark, location, version)
    if _is_live(spark, location):
        return Snapshot(spark, Site.under(location).warehouse, version)
    return Snapshot.of_plain_files(spark, location, *schema.WAREHOUSE_TABLES)


def get_ledger_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    if _is_live(spark, data_dir):
        return Snapshot(spark, Site.under(data_dir).ledger)
    return Snapshot.of_plain_files(spark, data_dir, schema.LEDGER)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the tables from `get_warehouse_snapshot`. Reads are isolated from concurrent loads."""
    return Warehouse(get_warehouse_snapshot(spark, location).read)


def read_warehouse_for_orders(snapshot: Snapshot, orders: DataFrame) -> Warehouse:
    """Return the warehouse filtered to the given orders, pruning partitions that contain none of them."""
    orders = materialize(orders)
    partitions = snapshot.parts_holding(schema.LINES, orders)
    child_tables = {
        table: snapshot.read(table, partitions).join(orders, "order_id", "left_semi")
        for table in (schema.LINES, schema.DELIVERIES)
    }
    return Warehouse(snapshot.read).with_tables({schema.ORDERS: orders, **child_tables})


def get_changed_rows(
    before: Snapshot,
    after: Snapshot,
    table: Table,
    columns: Sequence[str],
    affected_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the keys whose `columns` differ between two snapshots, with their `old` and `new` rows.

    Only rewritten partitions are read. If changes are limited to `affected_keys`, pass them to filter out most other
    rows before the comparison.
    """
    partitions = after.parts_changed_since(table, before)
    old_df, new_df = (
        snapshot.read(table, partitions).select(*table.key, *columns)
        for snapshot in (before, after)
    )
    if affected_keys is not None:
        old_df, new_df = (
            split_by_bitmap_filter(df, affected_keys, table.range_column)[0]
            for df in (old_df, new_df)
        )
    return diff_rows(old_df, new_df, table.key)


def get_warehouse_changes(
    before: Snapshot,
    after: Snapshot,
    affected_keys: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Return the row-level changes between two snapshots across all nine tables.

    Each change has a `table_name`, its key as `key_text`, a `change_type` ('insert', 'update' or 'delete') and, for
    updates, the `changed_columns`. See `get_changed_rows`.
    """
    old, new = col("old"), col("new")
    changes = [
        get_changed_rows(
            before, after, table, table.values, (affected_keys or {}).get(table)
        ).select(
            lit(table.name).alias("table_name"),
            concat_ws(":", *table.key).alias("key_text"),
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            when(
                old.isNotNull() & new.isNotNull(), changed_columns(table.values)
            ).alias("changed_columns"),
        )
        for table in schema.WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.union, changes)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed Parquet files, regardless of extension, with `file_name` and `landed_at` on each row.

    An unreadable order file raises OSError. Other unreadable files are ignored.
    """
    if not _is_live(spark, data_dir):
        return Snapshot.of_plain_files(spark, data_dir, schema.FEED).read(schema.FEED)
    landing = Site.under(data_dir).landing
    file_names = get_ordered_file_names(list_landing(spark, landing))
    order_files_df = read_all(
        spark, landing, [name for name in file_names if name.endswith(DATA_SUFFIX)]
    )
    other_files_df = read_files(
        spark, landing, [name for name in file_names if not name.endswith(DATA_SUFFIX)]
    ).rows
    return order_files_df.union(other_files_df).select(*schema.FEED.stored_columns)


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    if _is_live(spark, data_dir):
        return list_landing(spark, Site.under(data_dir).landing)
    return Snapshot.of_plain_files(spark, data_dir, schema.LISTING).read(schema.LISTING)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_ledger_snapshot(spark, data_dir).read(schema.LEDGER)


def create_working_copy(snapshot: Snapshot) -> Transaction:
    """Create a writable branch of a snapshot in scratch storage, so a step can run without modifying the original."""
    return snapshot.branch(new_scratch_path(snapshot.spark, "copy"))


def _is_live(spark: SparkSession, data_dir: str) -> bool:
    site = Site.under(data_dir)
    return Folder(spark, site.landing).exists() or Snapshot.exists(
        spark, site.warehouse
    )
