"""Detect stored orders that satisfy every constraint but still distort the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, xxhash64

from orderloom.functions.orders import is_canceled, is_paid
from orderloom.operators.shares import add_group_totals
from orderloom.sources.frames import create_empty_df
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse

# Columns that must match, in addition to the lines, for orders to be duplicates.
_HEADER_COLUMNS = ["user_id", "store_id", "created_at", "address_text"]


def implausible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and anomaly, such as having no lines or a delivery that ends before it starts."""
    warehouse = open_warehouse(spark, data_dir)
    quantity = col("item_quantity")
    canceled_quantity = col("item_canceled_quantity")
    line_stats = warehouse.lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        count_if(quantity < 0).alias("negative_quantity"),
        count_if((canceled_quantity > 0) & (canceled_quantity > quantity)).alias(
            "over_canceled"
        ),
    )
    delivery_stats = warehouse.deliveries.groupBy("order_id").agg(
        count("delivered_at").alias("drop_offs"),
        count_if(col("delivered_at") < col("delivery_started_at")).alias(
            "delivered_before_start"
        ),
    )
    checks = {
        "no_lines": col("lines").isNull(),
        "no_delivery": col("drop_offs").isNull(),
        "paid_before_created": col("paid_at") < col("created_at"),
        "reason_without_cancel": col("order_cancellation_reason").isNotNull()
        & ~is_canceled(),
        "delivered_unpaid": (col("drop_offs") > 0) & ~is_paid() & ~is_canceled(),
        **{
            name: col(name)
            for name in ("negative_quantity", "over_canceled", "delivered_before_start")
        },
    }
    return (
        warehouse.orders.join(line_stats, "order_id", "left")
        .join(delivery_stats, "order_id", "left")
        .withColumns({name: expr.cast("bigint") for name, expr in checks.items()})
        .unpivot(["order_id", "store_id"], list(checks), "finding", "occurrences")
        .filter(col("occurrences") > 0)
        .select("order_id", "finding", "store_id", "occurrences")
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with the same user, store, day, address, items and quantities as an order with a lower id."""
    warehouse = open_warehouse(spark, data_dir)
    lines = warehouse.lines.select("order_id", "item_id", "item_quantity")
    fingerprints = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        bit_xor(xxhash64("item_id", "item_quantity")).alias("fingerprint"),
    )
    duplicates = confirm_duplicate_orders(
        warehouse.orders.select("order_id", *_HEADER_COLUMNS).join(
            fingerprints, "order_id"
        ),
        lines,
    )
    return add_group_totals(
        duplicates, ["original_order_id"], (count("*") + 1).alias("group_size")
    ).select("order_id", "original_order_id", "user_id", "group_size", "line_count")


def confirm_duplicate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders with identical lines among those with the same header, `line_count` and `fingerprint`.

    Each order is compared line by line only with the lowest-id order in its group, not pairwise. Mismatches are
    regrouped in another pass, so a hash collision affects run time but not correctness.
    """
    group_keys = [*_HEADER_COLUMNS, "line_count", "fingerprint"]
    output_schema = dict.fromkeys(
        ["order_id", "original_order_id", "user_id", "line_count"], "bigint"
    )
    original_lines = lines.withColumnRenamed("order_id", "original_order_id")
    duplicates = create_empty_df(orders.sparkSession, output_schema)
    pending = materialize(orders)
    while not pending.isEmpty():
        groups = pending.groupBy(*group_keys).agg(
            F.min("order_id").alias("original_order_id"), count("*").alias("size")
        )
        originals = materialize(groups.filter(col("size") > 1).drop("size"))
        candidates = pending.join(originals, group_keys).filter(
            col("order_id") != col("original_order_id")
        )
        matching_line_counts = (
            lines.join(candidates.select("order_id", "original_order_id"), "order_id")
            .join(original_lines, original_lines.columns, "left_semi")
            .groupBy("order_id")
            .count()
        )
        comparison_df = materialize(
            candidates.join(matching_line_counts, "order_id", "left")
        )
        is_duplicate = col("count").eqNullSafe(col("line_count"))
        duplicates = duplicates.union(
            comparison_df.filter(is_duplicate).select(*output_schema)
        )
        pending = comparison_df.filter(~is_duplicate).select(*orders.columns)
    return duplicates
