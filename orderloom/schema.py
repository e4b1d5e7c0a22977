"""Schema definitions for the denormalized order files, the processed-files ledger and the nine warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class PartitionSpec(NamedTuple):
    """A table's partition column name and the SQL expression that computes its value."""

    name: str
    expression: str


class PartitionSize(NamedTuple):
    """Sizing for id-range partitioning: ranges of `ids_per_range` ids go round-robin into `max_parts` partitions.

    A load rewrites each partition it changes, while every commit lists all partitions. Use wider ranges for sparse ids.
    """

    ids_per_range: int = 8192
    max_parts: int = 4096


ID_RANGE = "id_range"


def partition_by_id_range(column: str, narrower: int = 1) -> PartitionSpec:
    """Partition by id range, so that loading recent orders touches few partitions. See `PartitionSize`.

    `narrower` divides the range width. Increase it for ids with scattered updates, such as user ids.
    """
    return PartitionSpec(
        ID_RANGE,
        f"pmod({column} div greatest({{ids_per_range}} div {narrower}, 1), {{max_parts}})",
    )


def partition_by_day(column: str) -> PartitionSpec:
    return PartitionSpec("day_of", f"cast({column} as date)")


def partition_by_period(column: str, unit: str) -> PartitionSpec:
    """Partition by a date or timestamp column, truncated to the first day of its 'week' or 'month'."""
    return PartitionSpec(f"{unit}_of", f"trunc(cast({column} as date), '{unit}')")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# A row's version identifies its source file. Compared in this column order, the greater version is newer.
VERSION_COLUMNS = {"landed_at": "timestamp_ntz", "file_name": "string"}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and the constraints that Parquet itself doesn't enforce.

    `parents` maps each foreign-key column to the table it references. A `versioned` table also stores the
    version of each row, so that an older file never overwrites data from a newer one.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    division: PartitionSpec | None = None
    versioned: bool = False

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def range_column(self) -> str:
        """The id column used to range-partition a warehouse table."""
        return "order_id" if "order_id" in self.key else self.key[0]

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **(VERSION_COLUMNS if self.versioned else {})}


# One row per order, item and courier, reflecting the order's state when the file was exported.
FEED = Table(
    "order_feed",
    {
        "order_id": "bigint",
        "user_id": "bigint",
        "user_phone": "string",
        "driver_id": "bigint",
        "driver_phone": "string",
        "store_id": "bigint",
        "store_address": "string",
        "address_text": "string",
        "payment_type": "string",
        "item_id": "bigint",
        "item_title": "string",
        "item_category": "string",
        "item_price": "double",
        "item_quantity": "double",
        "item_canceled_quantity": "double",
        "item_replaced_id": "bigint",
        "item_discount": "double",
        "order_discount": "double",
        "delivery_cost": "double",
        "created_at": "timestamp_ntz",
        "paid_at": "timestamp_ntz",
        "canceled_at": "timestamp_ntz",
        "order_cancellation_reason": "string",
        "delivery_started_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
    },
    optional=(
        "item_replaced_id",
        "paid_at",
        "canceled_at",
        "order_cancellation_reason",
        "delivery_started_at",
        "delivered_at",
    ),
    versioned=True,
)

LISTING = Table(
    "landing_files",
    {"file_name": "string", "landed_at": "timestamp_ntz"},
    key=("file_name",),
)

LEDGER = Table(
    "processed_files",
    {"file_name": "string", "processed_at": "timestamp_ntz"},
    key=("file_name",),
    optional=("processed_at",),
)

USERS = Table(
    "wh_users",
    {"user_id": "bigint", "user_phone": "string"},
    key=("user_id",),
    division=partition_by_id_range("user_id", narrower=16),
    versioned=True,
)

COURIERS = Table(
    "wh_driver",
    {"driver_id": "bigint", "driver_phone": "string"},
    key=("driver_id",),
    division=partition_by_id_range("driver_id"),
    versioned=True,
)

STORES = Table(
    "wh_store",
    {
        "store_id": "bigint",
        "store_address": "string",
        "store_name": "string",
        "store_city": "string",
    },
    key=("store_id",),
    division=partition_by_id_range("store_id"),
    versioned=True,
)

PAYMENT_TYPES = Table(
    "wh_payment_type",
    {"payment_type_id": "bigint", "payment_type": "string"},
    key=("payment_type_id",),
)

CATEGORIES = Table(
    "wh_item_category",
    {"item_category_id": "bigint", "item_category": "string"},
    key=("item_category_id",),
)

ORDERS = Table(
    "wh_orders",
    {
        "order_id": "bigint",
        "created_at": "date",
        "paid_at": "date",
        "canceled_at": "date",
        "order_discount": "decimal(5,2)",
        "order_cancellation_reason": "string",
        "delivery_city": "string",
        "address_text": "string",
        "delivery_cost": "decimal(9,2)",
        "user_id": "bigint",
        "store_id": "bigint",
        "payment_type_id": "bigint",
    },
    key=("order_id",),
    optional=("paid_at", "canceled_at", "order_cancellation_reason"),
    parents={"user_id": USERS, "store_id": STORES, "payment_type_id": PAYMENT_TYPES},
    division=partition_by_id_range("order_id"),
    versioned=True,
)

ITEMS = Table(
    "wh_items",
    {
        "item_id": "bigint",
        "item_title": "string",
        "item_price": "decimal(9,2)",
        "item_category_id": "bigint",
    },
    key=("item_id",),
    parents={"item_category_id": CATEGORIES},
    division=partition_by_id_range("item_id"),
    versioned=True,
)

LINES = Table(
    "wh_order_to_item",
    {
        "order_id": "bigint",
        "item_id": "bigint",
        "item_quantity": "decimal(9,2)",
        "item_canceled_quantity": "decimal(9,2)",
        "item_discount": "decimal(5,2)",
        "item_replaced_id": "bigint",
    },
    key=("order_id", "item_id"),
    optional=("item_replaced_id",),
    parents={"order_id": ORDERS, "item_id": ITEMS, "item_replaced_id": ITEMS},
    division=partition_by_id_range("order_id"),
    versioned=True,
)

DELIVERIES = Table(
    "wh_delivery",
    {
        "driver_id": "bigint",
        "order_id": "bigint",
        "delivery_started_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
    },
    key=("driver_id", "order_id"),
    optional=("delivery_started_at", "delivered_at"),
    parents={"driver_id": COURIERS, "order_id": ORDERS},
    division=partition_by_id_range("order_id"),
    versioned=True,
)

# Foreign-key dependency order: a table references only tables in earlier tiers.
DEPENDENCY_TIERS = (
    (USERS, COURIERS, STORES, PAYMENT_TYPES, CATEGORIES),
    (ORDERS, ITEMS),
    (LINES, DELIVERIES),
)

WAREHOUSE_TABLES = tuple(table for tier in DEPENDENCY_TIERS for table in tier)
