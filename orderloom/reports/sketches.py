"""Approximate reports that use mergeable, bounded-size sketches to avoid shuffling every order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    zeroifnull,
)

from orderloom.functions.dates import month_start, week_start
from orderloom.functions.money import round_to_cents
from orderloom.functions.orders import is_paid
from orderloom.marts.facts import get_store_labels, get_orders_with_revenue
from orderloom.schema import Table, partition_by_period
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Transaction
from orderloom.sources.tables import open_warehouse

# Sketches of 2^14 entries have a relative standard error of about 0.8%.
SKETCH_BITS = 14

BUYER_SKETCHES = Table(
    "buyer_sketches",
    {"dt": "date", "store_id": "bigint", "order_count": "bigint", "buyers": "binary"},
    key=("dt", "store_id"),
    division=partition_by_period("dt", "month"),
)


def write_buyer_sketches(orders: DataFrame, location: str) -> DataFrame:
    """Write one HyperLogLog buyer sketch (at most 16 KiB) per store and day, and return the written rows."""
    sketches = orders.groupBy(col("created_at").alias("dt"), "store_id").agg(
        count("*").alias("order_count"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"),
    )
    transaction = Transaction(orders.sparkSession, location)
    transaction.replace(BUYER_SKETCHES, sketches)
    return transaction.commit().read(BUYER_SKETCHES)


def roll_up_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into order counts and buyer estimates by store and week, by store, by week and overall."""
    level_names = lit(["store_week", "store", "week", "total"])
    return (
        sketches.withColumn("week_start", week_start("dt"))
        .cube("store_id", "week_start")
        .agg(
            get(level_names, grouping_id().cast("int")).alias("level"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("level", "store_id", "week_start", "order_count", "approx_buyers")
    )


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily buyer sketches for `data_dir` to scratch space and roll them up."""
    orders = open_warehouse(spark, data_dir).orders
    return roll_up_buyer_sketches(
        write_buyer_sketches(orders, new_scratch_path(spark, "buyer-sketches"))
    )


def approx_store_buyer_overlap(
    spark: SparkSession, data_dir: str, lanes: int = 16
) -> DataFrame:
    """Estimate the size of the buyer union and intersection for each pair of stores in the same city.

    The self-join uses one theta sketch per store instead of individual buyers. The city join key is salted into
    `lanes` buckets to spread each city's pairs across partitions.
    """
    warehouse = open_warehouse(spark, data_dir)
    sketches = warehouse.orders.groupBy("store_id").agg(
        theta_sketch_agg("user_id", SKETCH_BITS).alias("buyers")
    )
    stores = materialize(
        sketches.join(get_store_labels(warehouse), "store_id").select(
            "city", "store_id", "buyers"
        )
    )
    left = stores.toDF("city", "store_a", "a").withColumn(
        "lane", pmod(F.hash("store_a"), lit(lanes))
    )
    right = stores.toDF("city", "store_b", "b").withColumn(
        "lane", explode(sequence(lit(0), lit(lanes - 1)))
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    overlap_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return (
        left.repartition("city", "lane")
        .join(right, ["city", "lane"])
        .filter(col("store_a") < col("store_b"))
        .select(
            "store_a",
            "store_b",
            "city",
            union_size.alias("approx_union"),
            overlap_size.alias("approx_shared"),
        )
    )


def approx_check_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 of paid order value per store and month, with a rank error of at most 1/`accuracy`."""
    percentiles = (50, 90, 99)
    order_value = round_to_cents(zeroifnull("turnover"))
    quantiles = percentile_approx(
        order_value, [percent / 100 for percent in percentiles], accuracy
    )
    return (
        get_orders_with_revenue(open_warehouse(spark, data_dir))
        .filter(is_paid())
        .groupBy("store_id", month_start("created_at").alias("month"))
        .agg(
            count("*").alias("paid_orders"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percentiles)
            ),
        )
    )
