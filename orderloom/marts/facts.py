"""Line-level and order-level facts used by the marts and most reports.

The joins have no broadcast hints. Spark broadcasts the catalog and stores when their measured size allows;
otherwise it shuffles them and splits partitions skewed by a dominant item or store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderloom.functions.money import discount_factor, round_to_cents
from orderloom.functions.orders import (
    charged_item_id,
    is_paid,
    is_replaced,
    net_quantity,
)
from orderloom.sources.tables import Warehouse, open_warehouse


def get_known_lines(warehouse: Warehouse) -> DataFrame:
    """Return order lines whose item is in the catalog, with the item columns and `net_quantity`."""
    return warehouse.lines.join(warehouse.items, "item_id").withColumn(
        "net_quantity", net_quantity()
    )


def get_sold_lines(warehouse: Warehouse) -> DataFrame:
    """Return lines with a matching item and order, with the order columns and a `weight` price multiplier.

    The weight is the net quantity multiplied by the item and order discount factors.
    """
    weight = (
        col("net_quantity")
        * discount_factor("item_discount")
        * discount_factor("order_discount")
    )
    return (
        get_known_lines(warehouse)
        .join(warehouse.orders, "order_id")
        .withColumn("weight", weight)
    )


def with_unit_price(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the `unit_price` charged. Replaced lines use the replacement's price, or null if that item is unknown."""
    prices = warehouse.items.select(
        col("item_id").alias("charged_id"), col("item_price").alias("unit_price")
    )
    return (
        lines.withColumn("charged_id", charged_item_id())
        .join(prices, "charged_id", "left")
        .drop("charged_id")
    )


def get_orders_with_revenue(
    warehouse: Warehouse, with_lineless: bool = True
) -> DataFrame:
    """Return orders with unrounded `turnover` (null if no line has a price) and `revenue` (0 if unpaid).

    Lines are aggregated before the join to orders, so one row per order is shuffled instead of one per line.
    """
    amount = col("net_quantity") * col("unit_price") * discount_factor("item_discount")
    lines = with_unit_price(get_known_lines(warehouse), warehouse)
    subtotals = lines.groupBy("order_id").agg(
        F.sum(amount).cast("decimal(27,8)").alias("basket")
    )
    turnover = col("basket") * discount_factor("order_discount")
    return (
        warehouse.orders.join(
            subtotals, "order_id", "left" if with_lineless else "inner"
        )
        .withColumns(
            {"turnover": turnover, "revenue": when(is_paid(), turnover).otherwise(0)}
        )
        .drop("basket")
    )


def aggregate_deliveries_by_order(deliveries: DataFrame) -> DataFrame:
    """Return the earliest start time, latest delivery time and courier count for each order."""
    return deliveries.groupBy("order_id").agg(
        F.min("delivery_started_at").alias("delivery_started_at"),
        F.max("delivered_at").alias("delivered_at"),
        count("*").alias("drivers_cnt"),
    )


def get_completed_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return completed deliveries joined to their orders."""
    return warehouse.deliveries.filter(col("delivered_at").isNotNull()).join(
        warehouse.orders, "order_id"
    )


def get_store_labels(warehouse: Warehouse) -> DataFrame:
    return warehouse.stores.select(
        "store_id", "store_name", col("store_city").alias("city")
    )


def with_store_city(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the store's `city`, defaulting to an empty string for unknown stores."""
    return df.join(
        get_store_labels(warehouse).drop("store_name"), "store_id", "left"
    ).fillna({"city": ""})


def flag_replacements(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `is_replacement`: whether any line in the same order lists the row's item as its replacement."""
    replacements = (
        lines.filter(is_replaced())
        .select("order_id", col("item_replaced_id").alias("item_id"))
        .distinct()
    )
    flagged = df.join(
        replacements.withColumn("is_replacement", lit(True)),
        ["order_id", "item_id"],
        "left",
    )
    return flagged.fillna({"is_replacement": False})


def get_mart_orders(warehouse: Warehouse) -> DataFrame:
    """Return the orders mart's input: orders with at least one known item, with financial and delivery metrics."""
    return (
        get_orders_with_revenue(warehouse, with_lineless=False)
        .join(aggregate_deliveries_by_order(warehouse.deliveries), "order_id", "left")
        .fillna({"drivers_cnt": 0})
        .withColumn("profit", col("revenue") - col("delivery_cost"))
    )


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with a matching order and item, priced as in the orders mart, for drill-down."""
    warehouse = open_warehouse(spark, data_dir)
    lines = flag_replacements(get_sold_lines(warehouse), warehouse.lines)
    return with_unit_price(lines, warehouse).select(
        "order_id",
        "item_id",
        col("created_at").alias("dt"),
        "store_id",
        round_to_cents(col("net_quantity"), 15).alias("net_quantity"),
        "unit_price",
        "is_replacement",
        round_to_cents(col("weight") * col("unit_price"), 15).alias("amount"),
    )


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-level facts behind the orders mart: financial metrics, final delivery time and courier count."""
    warehouse = open_warehouse(spark, data_dir)
    return (
        get_mart_orders(warehouse)
        .join(get_store_labels(warehouse), "store_id", "left")
        .select(
            "order_id",
            col("created_at").alias("dt"),
            "user_id",
            "store_id",
            "store_name",
            "city",
            "delivered_at",
            "drivers_cnt",
            *(
                round_to_cents(col(name), 15).alias(name)
                for name in ("turnover", "revenue", "delivery_cost", "profit")
            ),
        )
    )
