"""Orders mart: daily financial, order status, buyer and courier metrics per store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    month,
    when,
    year,
    zeroifnull,
)

from orderloom.functions.dates import day_start
from orderloom.functions.money import divide_to_cents, exact_sum
from orderloom.functions.orders import is_canceled, is_paid, is_service_cancel
from orderloom.marts.facts import (
    get_completed_deliveries,
    get_mart_orders,
    get_store_labels,
)
from orderloom.schema import Table, partition_by_period
from orderloom.sources.frames import as_declared
from orderloom.sources.tables import Warehouse

METRIC_COLUMNS = {
    "dt": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "city": "string",
    "store_id": "bigint",
    "store_name": "string",
    "turnover": "decimal(15,2)",
    "revenue": "decimal(15,2)",
    "profit": "decimal(15,2)",
    "delivery_cost": "decimal(15,2)",
    "orders_created": "bigint",
    "orders_delivered": "bigint",
    "orders_canceled": "bigint",
    "cancels_after_delivery": "bigint",
    "cancels_service_side": "bigint",
    "buyers": "bigint",
    "avg_check": "decimal(15,2)",
    "orders_per_buyer": "decimal(10,2)",
    "revenue_per_buyer": "decimal(15,2)",
    "orders_with_driver_change": "bigint",
    "active_couriers": "bigint",
}

# Stored rows also include `created_at`, the UTC timestamp at which their metrics were written.
ORDERS_MART = Table(
    "orders_mart",
    {**METRIC_COLUMNS, "created_at": "timestamp_ntz"},
    key=("dt", "store_id"),
    division=partition_by_period("dt", "month"),
)


def compute_orders_mart(warehouse: Warehouse) -> DataFrame:
    """Return one row per store and day with at least one order containing a known item.

    `city` is the store's city. The warehouse stores only the cancellation date, so a cancellation on the delivery
    date doesn't count toward `cancels_after_delivery`. `orders_per_buyer` is rounded down to a whole number.
    """
    revenue = col("revenue")
    buyers = col("buyers")
    derived_columns = {
        "year": year("dt"),
        "month": month("dt"),
        "day": dayofmonth("dt"),
        "avg_check": divide_to_cents(revenue, col("orders_paid")),
        "orders_per_buyer": call_function("div", col("orders_created"), buyers),
        "revenue_per_buyer": divide_to_cents(revenue, buyers),
        "active_couriers": zeroifnull(
            when(col("city").isNotNull(), col("active_couriers"))
        ),
    }
    return (
        _aggregate_by_store_day(warehouse)
        .join(_count_couriers_by_store_day(warehouse), ["dt", "store_id"], "left")
        .join(get_store_labels(warehouse), "store_id", "left")
        .withColumns(derived_columns)
        .transform(as_declared, METRIC_COLUMNS)
    )


def _aggregate_by_store_day(warehouse: Warehouse) -> DataFrame:
    # There is one row per order, so only buyers need a distinct count.
    return (
        get_mart_orders(warehouse)
        .groupBy(col("created_at").alias("dt"), "store_id")
        .agg(
            *(
                exact_sum(name).alias(name)
                for name in ("turnover", "revenue", "profit", "delivery_cost")
            ),
            count("*").alias("orders_created"),
            count_if(is_paid()).alias("orders_paid"),
            count("delivered_at").alias("orders_delivered"),
            count_if(is_canceled()).alias("orders_canceled"),
            count_if(day_start(col("canceled_at")) > col("delivered_at")).alias(
                "cancels_after_delivery"
            ),
            count_if(is_service_cancel()).alias("cancels_service_side"),
            count_if(col("drivers_cnt") > 1).alias("orders_with_driver_change"),
            count_distinct("user_id").alias("buyers"),
        )
    )


def _count_couriers_by_store_day(warehouse: Warehouse) -> DataFrame:
    return (
        get_completed_deliveries(warehouse)
        .groupBy(col("created_at").alias("dt"), "store_id")
        .agg(count_distinct("driver_id").alias("active_couriers"))
    )
