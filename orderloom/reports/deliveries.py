"""Delivery reports: delivery times, courier workload and order flows between cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from orderloom.functions.cleaning import normalize_text
from orderloom.functions.dates import (
    MICROS_PER_MINUTE,
    micros_between,
    day_start,
    minutes_interval,
    minutes_between,
    month_start,
    week_start,
)
from orderloom.functions.money import sum_to_cents
from orderloom.marts.facts import aggregate_deliveries_by_order
from orderloom.operators.ordered import sessionize_spans, prepare_ordered_rows
from orderloom.operators.quantiles import percentile_of_ranks, compute_value_ranks
from orderloom.operators.shares import add_group_share
from orderloom.sources.tables import open_warehouse, read_feed


def delivery_time_percentiles(
    spark: SparkSession, data_dir: str, slow_minutes: int = 60
) -> DataFrame:
    """Compute exact delivery time percentiles per store and week.

    Delivery time is measured in minutes from an order's first delivery start to its last completed delivery.
    """
    warehouse = open_warehouse(spark, data_dir)
    group_keys = ["store_id", "week_start"]
    duration = col("minutes")
    order_count = col("count")
    durations = (
        aggregate_deliveries_by_order(warehouse.deliveries)
        .withColumn(
            "minutes", minutes_between(col("delivery_started_at"), col("delivered_at"))
        )
        .filter(duration >= 0)
        .join(warehouse.orders, "order_id")
        .withColumn("week_start", week_start("created_at"))
    )
    return (
        compute_value_ranks(durations, group_keys, "minutes")
        .groupBy(*group_keys)
        .agg(
            F.sum(order_count).alias("order_count"),
            (F.sum(duration * order_count) / F.sum(order_count)).alias("mean_minutes"),
            *(
                percentile_of_ranks("minutes", percent).alias(f"p{percent}_minutes")
                for percent in (50, 90, 99)
            ),
            F.sum(when(duration > slow_minutes, order_count).otherwise(0)).alias(
                "slow_orders"
            ),
        )
    )


def courier_shifts(
    spark: SparkSession, data_dir: str, max_break_minutes: int = 120
) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, split at long breaks. Overlapping busy time counts once."""
    start = col("delivery_started_at")
    end = col("delivered_at")
    trips = open_warehouse(spark, data_dir).deliveries.filter(end > start)
    sessionized = sessionize_spans(
        trips,
        ["driver_id"],
        "delivery_started_at",
        "delivered_at",
        minutes_interval(max_break_minutes),
        tie_breaker="order_id",
    )
    non_overlapping_micros = greatest(
        micros_between(greatest(start, "reached"), end), lit(0)
    )
    return sessionized.groupBy(
        "driver_id", col("chain_start").alias("shift_start")
    ).agg(
        F.max(end).alias("shift_end"),
        count("*").alias("delivery_count"),
        (F.sum(non_overlapping_micros) / MICROS_PER_MINUTE).alias("busy_minutes"),
    )


def courier_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders assigned, delivered, handed over and taken over per courier and month."""
    warehouse = open_warehouse(spark, data_dir)
    start = col("delivery_started_at")
    previous_leg = col("previous")
    order_months = warehouse.orders.select(
        "order_id", month_start("created_at").alias("month")
    )
    sort_keys = ["never_started", "delivery_started_at", "driver_id"]
    legs = warehouse.deliveries.join(order_months, "order_id").withColumn(
        "never_started", start.isNull()
    )
    legs = (
        prepare_ordered_rows(legs, ["order_id"], sort_keys)
        .running(maxima={"previous": struct(*sort_keys)}, inclusive=False)
        .rows
    )

    # Unpivot so each leg counts as an assignment for its courier and as a handover for the previous leg's courier.
    courier_roles = legs.select(
        "month",
        "delivered_at",
        previous_leg.isNotNull().alias("follows"),
        minutes_between(previous_leg["delivery_started_at"], start).alias(
            "handover_minutes"
        ),
        col("driver_id").alias("taker"),
        previous_leg["driver_id"].alias("giver"),
    ).unpivot(
        ["month", "delivered_at", "follows", "handover_minutes"],
        ["taker", "giver"],
        "role",
        "driver_id",
    )
    is_assignee = col("role") == "taker"
    return (
        courier_roles.dropna(subset="driver_id")
        .groupBy("driver_id", "month")
        .agg(
            count_if(is_assignee).alias("assigned"),
            count_if(is_assignee & col("delivered_at").isNotNull()).alias("delivered"),
            count_if(~is_assignee).alias("handed_over"),
            count_if(is_assignee & col("follows")).alias("taken_over"),
            avg(when(~is_assignee, col("handover_minutes"))).alias(
                "mean_handover_minutes"
            ),
        )
    )


def peak_concurrent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent deliveries per store and day, and when that peak was first reached."""
    warehouse = open_warehouse(spark, data_dir)
    start = col("delivery_started_at")
    end = col("delivered_at")
    day = col("dt")
    trips = warehouse.deliveries.filter(end > start).join(warehouse.orders, "order_id")
    daily_intervals = (
        trips.withColumn("dt", explode(sequence(start.cast("date"), end.cast("date"))))
        .filter(end > day_start(day))
        .withColumns(
            {
                "begins": greatest(start, day_start(day)),
                "ends": least(end, day_start(date_add(day, 1))),
            }
        )
    )
    is_start = col("event") == "begins"
    event_counts = (
        daily_intervals.unpivot(["store_id", "dt"], ["begins", "ends"], "event", "at")
        .groupBy("store_id", "dt", "at")
        .agg(count_if(is_start).alias("begun"), count_if(~is_start).alias("ended"))
    )
    concurrency = prepare_ordered_rows(
        event_counts, ["store_id", "dt"], ["at"]
    ).running(sums={"under_way": col("begun") - col("ended")})
    return concurrency.rows.groupBy("store_id", "dt").agg(
        F.sum("begun").alias("delivery_count"),
        F.max("under_way").alias("peak"),
        min_by("at", struct(-col("under_way"), "at")).alias("peak_at"),
    )


def city_delivery_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and delivery cost by store city and delivery city, ignoring case and surrounding spaces."""
    warehouse = open_warehouse(spark, data_dir)
    origins = warehouse.stores.select(
        "store_id", normalize_text("store_city").alias("from_city")
    )
    flows = (
        warehouse.orders.join(origins, "store_id")
        .withColumn("to_city", normalize_text("delivery_city"))
        .groupBy("from_city", "to_city")
        .agg(
            (col("from_city") == col("to_city")).alias("same_city"),
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            sum_to_cents("delivery_cost").alias("delivery_cost"),
        )
    )
    return add_group_share(flows, ["from_city"], "order_count", "order_share")


def cancels_after_delivery_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders canceled after delivery, using the exact timestamps in each order's latest file.

    The orders mart uses only the cancellation date, so it misses orders where `seen_by_date_rule` is false.
    """
    delivered = col("delivered_at")
    canceled = col("canceled_at")
    # The struct sorts by file version first and nulls sort lowest, so this is the max timestamp in the latest file.
    latest = [
        F.max(struct("landed_at", "file_name", ts))[ts].alias(ts)
        for ts in ("delivered_at", "canceled_at")
    ]
    orders = (
        read_feed(spark, data_dir)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(*latest)
    )
    return orders.filter(canceled > delivered).withColumns(
        {
            "minutes_after": minutes_between(delivered, canceled),
            "seen_by_date_rule": day_start(canceled) > delivered,
        }
    )
