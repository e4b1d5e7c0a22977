"""Revenue and orders by store, city, period, payment type and cancellation reason."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lag,
    lit,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from orderloom.functions.dates import month_start, week_start
from orderloom.functions.money import (
    divide_to_cents,
    exact_sum,
    sum_to_cents,
    round_to_cents,
)
from orderloom.functions.orders import (
    SERVICE_SIDE_REASONS,
    is_canceled,
    is_paid,
    is_replaced,
    is_service_cancel,
)
from orderloom.marts.facts import (
    get_completed_deliveries,
    get_sold_lines,
    get_orders_with_revenue,
    with_store_city,
    with_unit_price,
)
from orderloom.operators.series import fill_missing_dates
from orderloom.operators.shares import add_group_share
from orderloom.sources.tables import open_warehouse, read_feed


def orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order metrics by store and month, by city and month, by month, and overall.

    Buyers and couriers are distinct counts at every level, so they can't be derived by summing daily mart rows.
    """
    warehouse = open_warehouse(spark, data_dir)
    month = month_start("created_at").alias("month")
    measures = ["orders", "paid_orders", "turnover", "revenue", "delivery_cost"]

    # Pre-aggregate to one row per store, month and person so the grouping sets don't replicate every order.
    orders = get_orders_with_revenue(warehouse).withColumns(
        {"orders": lit(1), "paid_orders": is_paid().cast("int")}
    )
    buyers = orders.groupBy(month, "store_id", "user_id").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    couriers = (
        get_completed_deliveries(warehouse)
        .select(month, "store_id", "driver_id")
        .distinct()
    )
    people = with_store_city(
        buyers.unionByName(couriers, allowMissingColumns=True), warehouse
    )

    person_keys = ["user_id", "driver_id"]
    dimensions = ["month", "city", "store_id"]
    levels = [
        [*person_keys, *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    per_level = people.groupingSets(levels, *person_keys, *dimensions).agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    revenue = zeroifnull(exact_sum("revenue"))
    level = (
        when(col("store_id").isNotNull(), "store")
        .when(col("city").isNotNull(), "city")
        .when(col("month").isNotNull(), "month")
        .otherwise("total")
    )
    return per_level.groupBy(level.alias("level"), *dimensions).agg(
        F.sum("orders").alias("order_count"),
        count("user_id").alias("buyers"),
        count("driver_id").alias("active_couriers"),
        sum_to_cents("turnover").alias("turnover"),
        round_to_cents(revenue).alias("revenue"),
        round_to_cents(revenue - exact_sum("delivery_cost")).alias("profit"),
        divide_to_cents(revenue, F.sum("paid_orders")).alias("avg_check"),
    )


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the marts per store and day. Only one of them values replaced lines at the replacement's price."""
    warehouse = open_warehouse(spark, data_dir)
    turnover = zeroifnull(exact_sum(col("weight") * col("unit_price")))
    original_item_revenue = exact_sum(col("weight") * col("item_price"))
    return (
        with_unit_price(get_sold_lines(warehouse), warehouse)
        .groupBy(col("created_at").alias("dt"), "store_id")
        .agg(
            round_to_cents(turnover).alias("turnover"),
            round_to_cents(original_item_revenue).alias("own_price_revenue"),
            round_to_cents(turnover - original_item_revenue).alias("difference"),
            count_if(is_replaced()).alias("replaced_lines"),
        )
    )


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store revenue per calendar day, with rolling 7-day and month-to-date sums and a week-over-week ratio."""
    orders = get_orders_with_revenue(open_warehouse(spark, data_dir))
    daily = orders.groupBy("store_id", col("created_at").alias("dt")).agg(
        sum_to_cents("revenue").alias("revenue")
    )
    store_window = Window.partitionBy("store_id").orderBy("dt")
    month_window = Window.partitionBy("store_id", month_start("dt")).orderBy("dt")
    revenue_week_ago = lag("revenue", 7).over(store_window)
    return fill_missing_dates(daily, ["store_id"], "dt").withColumns(
        {
            "revenue_7d": round_to_cents(
                F.sum("revenue").over(store_window.rowsBetween(-6, 0))
            ),
            "revenue_mtd": round_to_cents(F.sum("revenue").over(month_window)),
            "week_ratio": try_divide(
                col("revenue").cast("double"), revenue_week_ago.cast("double")
            ),
        }
    )


def store_day_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 28, max_score: float = 3.0
) -> DataFrame:
    """Detect anomalies in each store's daily counts of orders and service-side cancellations.

    The score is a z-score against the preceding `baseline_days` days. The standard deviation has a floor of 1, so
    a single order at a low-volume store isn't flagged.
    """
    orders = open_warehouse(spark, data_dir).orders
    daily = orders.groupBy("store_id", col("created_at").alias("dt")).agg(
        count("*").alias("orders"),
        count_if(is_service_cancel()).alias("service_cancels"),
    )
    daily_filled = fill_missing_dates(
        daily, ["store_id"], "dt", until=orders.agg(F.max("created_at")).scalar()
    )
    baseline_window = (
        Window.partitionBy("store_id", "metric")
        .orderBy("dt")
        .rowsBetween(-baseline_days, -1)
    )
    baseline = avg("observed").over(baseline_window)
    z_score = (col("observed") - baseline) / greatest(
        stddev_pop("observed").over(baseline_window), lit(1.0)
    )
    return (
        daily_filled.unpivot(
            ["store_id", "dt"], ["orders", "service_cancels"], "metric", "observed"
        )
        .withColumns(
            {
                "baseline": baseline,
                "score": z_score,
                "days_before": count("*").over(baseline_window),
            }
        )
        .filter(
            (col("days_before") == baseline_days)
            & (F.round(F.abs("score"), 6) > max_score)
        )
        .drop("days_before")
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down orders, cancellations and revenue by payment type for each month and store city."""
    warehouse = open_warehouse(spark, data_dir)
    payment_totals = (
        with_store_city(get_orders_with_revenue(warehouse), warehouse)
        .join(warehouse.payment_types, "payment_type_id", "left")
        .fillna({"payment_type": ""})
        .groupBy(month_start("created_at").alias("month"), "city", "payment_type")
        .agg(
            count("*").alias("order_count"),
            count_if(is_paid()).alias("paid_orders"),
            count_if(is_canceled()).alias("canceled_orders"),
            sum_to_cents("revenue").alias("revenue"),
        )
    )
    return add_group_share(
        payment_totals, ["month", "city"], "order_count", "order_share"
    ).select(
        "month",
        "city",
        "payment_type",
        "order_count",
        "paid_orders",
        "canceled_orders",
        "order_share",
        "revenue",
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate canceled orders by week, store and raw reason text, with their total and paid turnover."""
    return (
        get_orders_with_revenue(open_warehouse(spark, data_dir))
        .filter(is_canceled())
        .withColumn("reason", coalesce("order_cancellation_reason", lit("")))
        .groupBy(week_start("created_at").alias("week_start"), "store_id", "reason")
        .agg(
            col("reason").isin(*SERVICE_SIDE_REASONS).alias("service_side"),
            count("*").alias("canceled_orders"),
            sum_to_cents("turnover").alias("canceled_turnover"),
            sum_to_cents("revenue").alias("paid_turnover"),
        )
    )


def order_funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, started, delivered and canceled orders by store and by weekday and hour of creation.

    Reads the feed because the warehouse truncates order timestamps to dates.
    """
    stages = {
        "orders_paid": "paid_at",
        "orders_started": "delivery_started_at",
        "orders_delivered": "delivered_at",
        "orders_canceled": "canceled_at",
    }
    orders = (
        read_feed(spark, data_dir)
        .dropna(subset=["order_id", "store_id", "created_at"])
        .groupBy("order_id")
        .agg(
            F.min(struct("created_at", "store_id")).alias("first"),
            *(F.max(ts).alias(ts) for ts in stages.values())
        )
    )
    return orders.groupBy(
        col("first.store_id").alias("store_id"),
        (weekday(col("first.created_at").cast("date")) + 1).alias("weekday"),
        hour("first.created_at").alias("hour"),
    ).agg(
        count("*").alias("orders_created"),
        *(count(ts).alias(name) for name, ts in stages.items())
    )
