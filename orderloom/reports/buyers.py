"""Buyer reports: cohort retention, RFM scores and rolling active buyers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    lead,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from orderloom.functions.dates import week_start
from orderloom.functions.money import sum_to_cents
from orderloom.functions.orders import is_canceled, is_paid
from orderloom.marts.facts import get_orders_with_revenue, with_store_city
from orderloom.operators.quantiles import compute_value_ranks
from orderloom.operators.series import fill_missing_dates
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for buyer cohorts defined by first order week, excluding canceled orders."""
    orders = (
        open_warehouse(spark, data_dir)
        .orders.filter(~is_canceled())
        .withColumn("week", week_start("created_at"))
    )
    # Aggregate to one row per buyer and week, so counting rows gives distinct buyers.
    buyer_weeks = orders.groupBy("user_id", "week").count()
    activity = (
        buyer_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_buyers"), F.sum("count").alias("order_count"))
    )
    weeks = fill_missing_dates(
        activity,
        ["cohort_week"],
        "week",
        until=orders.agg(F.max("week")).scalar(),
        step_days=7,
    )
    cohort_size = first("active_buyers").over(
        Window.partitionBy("cohort_week").orderBy("week")
    )
    return weeks.select(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        "active_buyers",
        "order_count",
        (col("active_buyers") / cohort_size).alias("retention"),
    )


def buyer_rfm_scores(spark: SparkSession, data_dir: str, grades: int = 5) -> DataFrame:
    """Score each paying buyer from 1 to `grades` on recency, frequency and monetary value, by percentile rank."""
    buyers = materialize(
        get_orders_with_revenue(open_warehouse(spark, data_dir))
        .filter(is_paid() & ~is_canceled())
        .groupBy("user_id")
        .agg(
            unix_date(F.max("created_at")).alias("last_day"),
            count("*").alias("frequency"),
            sum_to_cents("turnover").alias("monetary"),
        )
    )
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    ranks = compute_value_ranks(
        buyers.unpivot([], list(measures.values()), "measure", "value"),
        ["measure"],
        "value",
    )

    # Collect each grade's minimum value as a cutoff to avoid sorting or joining the buyers.
    grade = 1 + call_function("div", col("below") * grades, col("total"))
    cutoffs = ranks.groupBy("measure", grade).agg(F.min("value")).collect()

    def compute_score(measure: str) -> Column:
        grades_met = [
            when(col(measure) >= cutoff, grade)
            for name, grade, cutoff in cutoffs
            if name == measure
        ]
        return array_max(array(lit(1), *grades_met))

    return buyers.select(
        "user_id",
        (buyers.agg(F.max("last_day")).scalar() - col("last_day")).alias(
            "recency_days"
        ),
        "frequency",
        "monetary",
        *(compute_score(measure).alias(name) for name, measure in measures.items()),
    )


def rolling_active_buyers(
    spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count new buyers and exact rolling distinct buyers per store city and day.

    `spans` gives the window lengths in days. Each order starts an activity interval that ends when the window expires
    or the buyer orders again. A running sum of starts minus ends avoids exploding each buyer into one row per day.
    """
    warehouse = open_warehouse(spark, data_dir)
    buyer_days = (
        with_store_city(warehouse.orders, warehouse)
        .select("city", "user_id", "created_at")
        .distinct()
    )
    buyer_window = Window.partitionBy("city", "user_id").orderBy("created_at")
    buyer_days = buyer_days.withColumns(
        {
            "is_first": row_number().over(buyer_window) == 1,
            "next_visit": lead("created_at").over(buyer_window),
        }
    )
    end_dates = {
        f"buyers_{days}d": least(date_add("created_at", days), "next_visit")
        for days in spans
    }
    is_start = col("event") == "created_at"
    deltas = (
        buyer_days.withColumns(end_dates)
        .unpivot(["city", "is_first"], ["created_at", *end_dates], "event", "dt")
        .groupBy("city", "dt")
        .agg(
            *(
                (count_if(is_start) - count_if(col("event") == name)).alias(name)
                for name in end_dates
            ),
            count_if(is_start & col("is_first")).alias("new_buyers"),
        )
    )
    daily = fill_missing_dates(
        deltas, ["city"], "dt", until=warehouse.orders.agg(F.max("created_at")).scalar()
    )
    return daily.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("city").orderBy("dt"))
            for name in end_dates
        }
    )
