"""The items mart: quantities and revenue per day, delivery city, store and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_if,
    dayofmonth,
    explode,
    lit,
    month,
    posexplode,
    when,
    year,
)

from orderloom.functions.dates import week_in_month
from orderloom.functions.money import discount_factor, sum_to_cents
from orderloom.functions.orders import is_replaced, net_quantity, replacement_id
from orderloom.schema import PartitionSpec, Table
from orderloom.sources.frames import as_declared
from orderloom.sources.tables import Warehouse

ITEMS_MART = Table(
    "items_mart",
    {
        "year": "int",
        "month": "int",
        "week_in_month": "int",
        "day": "int",
        "created_date": "date",
        "city": "string",
        "store_id": "bigint",
        "store_name": "string",
        "store_address": "string",
        "item_category": "string",
        "item_id": "bigint",
        "item_title": "string",
        "items_qty_gross": "decimal(15,2)",
        "items_qty_canceled": "decimal(15,2)",
        "items_qty_net": "decimal(15,2)",
        "orders_with_item": "bigint",
        "orders_with_item_cancellation": "bigint",
        "revenue_before_discounts": "decimal(15,2)",
        "revenue_after_item_discount": "decimal(15,2)",
        "revenue_after_order_discount": "decimal(15,2)",
    },
    key=("created_date", "city", "store_id", "item_id"),
    division=PartitionSpec("date", "created_date"),
)

MAX_BROADCAST_LABELS = 100_000


def compute_items_mart(warehouse: Warehouse, by_date: bool = False) -> DataFrame:
    """Aggregate the lines of all known orders, paid or not. Unknown items are grouped under a null id, at price 0.

    `city` is the delivery city. Replacement items were not ordered, so they count toward net quantity but not gross
    quantity. Unlike in the orders mart, a replaced line keeps the original item's price.

    `by_date` rebalances by date before the dimension joins widen the rows. Use it only if `can_broadcast_labels`
    returns true for the warehouse.
    """
    totals = _aggregate_by_item_day(warehouse)
    stores = warehouse.stores
    catalog = warehouse.items.join(warehouse.categories, "item_category_id", "left")
    if by_date:
        totals = totals.hint("rebalance", "created_date")
        catalog = broadcast(catalog)
        stores = broadcast(stores)
    date_columns = {
        "year": year("created_date"),
        "month": month("created_date"),
        "week_in_month": week_in_month("created_date"),
        "day": dayofmonth("created_date"),
    }
    # Join titles and addresses after the aggregation so that it shuffles only ids and numbers.
    return (
        totals.join(catalog, "item_id", "left")
        .join(stores, "store_id", "left")
        .withColumns(date_columns)
        .transform(as_declared, ITEMS_MART.columns)
    )


def can_broadcast_labels(warehouse: Warehouse) -> bool:
    """Return whether the item and store dimensions are small enough to broadcast."""
    return (
        warehouse.items.select("item_id")
        .union(warehouse.stores.select("store_id"))
        .count()
        <= MAX_BROADCAST_LABELS
    )


def _get_replacement_roles(warehouse: Warehouse) -> DataFrame:
    """Flag the few (order_id, item_id) pairs that are a 'replacement', 'stand_in' or 'struck_off_stand_in'.

    A known item has one line per order, so its line count equals its order count. An order's unknown items share a
    mart row, so one is chosen to represent them all ('stand_in') and one to represent those with cancellations
    ('struck_off_stand_in'). This avoids a distinct count over every line. Each line is exploded into a row keyed by
    its replacement and, if its item is unknown, a row with a null key, so a single scan covers both cases.
    """
    item_id = col("item_id")
    is_unknown = col("item_price").isNull()
    replacement = col("replacement")
    lines = warehouse.lines.join(warehouse.items, "item_id", "left").filter(
        is_replaced() | is_unknown
    )
    exploded = lines.withColumn(
        "replacement", explode(array(replacement_id(), lit(None)))
    )
    representatives = (
        exploded.filter(replacement.isNotNull() | is_unknown)
        .groupBy("order_id", replacement)
        .agg(
            F.min(when(replacement.isNull(), item_id)).alias("stand_in"),
            F.min(
                when(
                    replacement.isNull() & (col("item_canceled_quantity") > 0), item_id
                )
            ).alias("struck_off_stand_in"),
        )
    )
    roles = representatives.columns[1:]
    item_roles = representatives.select(
        "order_id", posexplode(array(*roles)).alias("role", "item_id")
    ).dropna()
    flags = (
        bool_or(col("role") == index).alias(f"is_{role}")
        for index, role in enumerate(roles)
    )
    return item_roles.groupBy("order_id", "item_id").agg(*flags)


def _aggregate_by_item_day(warehouse: Warehouse) -> DataFrame:
    item_id = col("item_id")
    is_known = col("item_price").isNotNull()
    has_cancellation = col("item_canceled_quantity") > 0
    lines = (
        warehouse.lines.join(warehouse.orders, "order_id")
        .join(_get_replacement_roles(warehouse), ["order_id", "item_id"], "left")
        .fillna({"is_replacement": False})
        .join(warehouse.items, "item_id", "left")
    )
    list_amount = net_quantity() * col("item_price")
    after_item_discount = list_amount * discount_factor("item_discount")
    return lines.groupBy(
        col("created_at").alias("created_date"),
        col("delivery_city").alias("city"),
        "store_id",
        when(is_known, item_id).alias("item_id"),
    ).agg(
        sum_to_cents(when(~col("is_replacement"), col("item_quantity"))).alias(
            "items_qty_gross"
        ),
        sum_to_cents("item_canceled_quantity").alias("items_qty_canceled"),
        sum_to_cents(net_quantity()).alias("items_qty_net"),
        count_if(is_known | col("is_stand_in")).alias("orders_with_item"),
        count_if(is_known & has_cancellation | col("is_struck_off_stand_in")).alias(
            "orders_with_item_cancellation"
        ),
        sum_to_cents(list_amount).alias("revenue_before_discounts"),
        sum_to_cents(after_item_discount).alias("revenue_after_item_discount"),
        sum_to_cents(after_item_discount * discount_factor("order_discount")).alias(
            "revenue_after_order_discount"
        ),
    )
