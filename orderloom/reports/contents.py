"""Warehouse summaries for inspecting a load or comparing two installations.

Lookup values are reported by name because their surrogate keys depend on each installation's load order.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from orderloom.functions.money import sum_to_cents
from orderloom.functions.orders import is_replaced
from orderloom.schema import WAREHOUSE_TABLES
from orderloom.sources.tables import Warehouse


def compute_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and the min and max of its first key column (null for an empty table)."""
    sizes = [
        warehouse[table].agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(table.key[0]).alias("min_id"),
            F.max(table.key[0]).alias("max_id"),
        )
        for table in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.union, sizes)


def order_overview(warehouse: Warehouse) -> DataFrame:
    """Return each order's payment type, cancellation date, delivery cost, line count and delivery count."""
    orders = _join_payment_types(warehouse).select(
        "order_id", "payment_type", "canceled_at", "delivery_cost"
    )
    for name, child_df in {
        "line_count": warehouse.lines,
        "delivery_count": warehouse.deliveries,
    }.items():
        counts = child_df.groupBy("order_id").agg(count("*").alias(name))
        orders = orders.join(counts, "order_id", "left").fillna({name: 0})
    return orders


def basket_overview(warehouse: Warehouse) -> DataFrame:
    """Return each order with its line and replacement counts, quantity and list price sums, and last delivery time."""
    aggregates = [
        count("*").alias("line_count"),
        count_if(is_replaced()).alias("replaced_lines"),
        sum_to_cents("item_quantity").alias("quantity_sum"),
        sum_to_cents("item_price").alias("price_sum"),
    ]
    baskets = (
        warehouse.lines.join(warehouse.items, "item_id", "left")
        .groupBy("order_id")
        .agg(*aggregates)
    )
    last_deliveries = warehouse.deliveries.groupBy("order_id").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    header = [
        "order_id",
        "created_at",
        "paid_at",
        "delivery_cost",
        "user_id",
        "payment_type",
    ]
    orders = (
        _join_payment_types(warehouse)
        .select(*header)
        .join(baskets, "order_id", "left")
        .fillna(0, baskets.columns)
    )
    return orders.join(last_deliveries, "order_id", "left")


def line_overview(warehouse: Warehouse) -> DataFrame:
    """Return each order line with its item price, category and payment details, which are null when unknown."""
    catalog = warehouse.items.join(warehouse.categories, "item_category_id", "left")
    return (
        warehouse.lines.join(catalog, "item_id", "left")
        .join(_join_payment_types(warehouse), "order_id", "left")
        .select(
            "order_id",
            "item_id",
            "item_quantity",
            "item_canceled_quantity",
            "item_replaced_id",
            "item_price",
            "item_category",
            "paid_at",
            "payment_type",
        )
    )


def _join_payment_types(warehouse: Warehouse) -> DataFrame:
    return warehouse.orders.join(warehouse.payment_types, "payment_type_id", "left")
