"""Streaming counts of orders, buyers and couriers per time window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    window,
)

from orderloom.functions.orders import is_canceled
from orderloom.reports.sketches import SKETCH_BITS
from orderloom.schema import Table, partition_by_period
from orderloom.streaming.distinct import distinct_counts
from orderloom.streaming.runner import maintain_aggregate

HOURLY_STORE_ORDERS = Table(
    "hourly_store_orders",
    {
        "store_id": "bigint",
        "window_start": "timestamp_ntz",
        "order_count": "bigint",
        "buyers": "bigint",
        "canceled_orders": "bigint",
    },
    key=("store_id", "window_start"),
    division=partition_by_period("window_start", "month"),
)

ACTIVE_COURIERS = Table(
    "active_couriers",
    {
        "city": "string",
        "window_start": "timestamp_ntz",
        "active_couriers": "bigint",
        "delivered_orders": "bigint",
    },
    key=("city", "window_start"),
    division=partition_by_period("window_start", "month"),
)

_APPROX_DISTINCT_COLUMNS = {
    "approx_orders": "order_id",
    "approx_buyers": "user_id",
    "approx_couriers": "driver_id",
    "approx_items": "item_id",
}

DAILY_REACH = Table(
    "daily_reach",
    {
        "dt": "date",
        "row_count": "bigint",
        **dict.fromkeys(_APPROX_DISTINCT_COLUMNS, "bigint"),
    },
    key=("dt",),
)


def count_hourly_orders(feed: DataFrame, location: str) -> DataFrame:
    """Count distinct orders, buyers and canceled orders per store in hourly tumbling windows on `created_at`."""
    valid_df = feed.dropna(subset=["order_id", "store_id", "created_at"])
    windowed_df = valid_df.withColumn(
        "window_start", window("created_at", "1 hour")["start"]
    )
    count_exprs = {
        "order_count": col("order_id"),
        "buyers": col("user_id"),
        "canceled_orders": when(is_canceled(), col("order_id")),
    }
    return maintain_aggregate(
        distinct_counts(windowed_df, HOURLY_STORE_ORDERS.key, count_exprs),
        location,
        HOURLY_STORE_ORDERS,
    )


def count_active_couriers(
    feed: DataFrame, stores: DataFrame, location: str
) -> DataFrame:
    """Count distinct couriers and orders with a delivery per store city, in 1-hour windows sliding every 15 minutes."""
    deliveries = (
        feed.dropna(subset=["driver_id", "order_id", "delivered_at"])
        .join(
            stores.select("store_id", col("store_city").alias("city")),
            "store_id",
            "left",
        )
        .fillna({"city": ""})
        .withColumn(
            "window_start", window("delivered_at", "60 minutes", "15 minutes")["start"]
        )
    )
    count_exprs = {
        "active_couriers": col("driver_id"),
        "delivered_orders": col("order_id"),
    }
    return maintain_aggregate(
        distinct_counts(deliveries, ACTIVE_COURIERS.key, count_exprs),
        location,
        ACTIVE_COURIERS,
    )


def estimate_daily_reach(feed: DataFrame, location: str) -> DataFrame:
    """Estimate daily distinct orders, buyers, couriers and items. The state is four small HLL sketches per day."""
    grouped_by_day = feed.dropna(subset="created_at").groupBy(
        col("created_at").cast("date").alias("dt")
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS)).alias(name)
        for name, column in _APPROX_DISTINCT_COLUMNS.items()
    ]
    return maintain_aggregate(
        grouped_by_day.agg(count("*").alias("row_count"), *estimates),
        location,
        DAILY_REACH,
    )
