"""Daily order forecasts per store for staffing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    get,
    greatest,
    lit,
    regr_slope,
    sequence,
    weekday,
    zeroifnull,
)

from orderloom.models import DEFAULT_CUTOFF
from orderloom.operators.series import fill_missing_dates
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse

# Half-life of the exponential decay weights used to estimate a store's level.
HALF_LIFE_DAYS = 28

# Length of history at which the trend slope is shrunk by half.
TREND_SHRINKAGE_DAYS = 21


def forecast_store_orders(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 14,
) -> DataFrame:
    """Return daily forecast and actual orders for `horizon_days` days from `cutoff`, for each store with history.

    Most stores have too little data to estimate their own weekly seasonality or trend, so both are pooled across
    stores. Only the level is estimated per store: its recent orders relative to the pooled seasonality and trend.
    """
    orders = open_warehouse(spark, data_dir).orders
    daily = materialize(
        orders.groupBy("store_id", col("created_at").alias("dt")).agg(
            count("*").alias("orders")
        )
    )
    history = materialize(
        fill_missing_dates(
            daily.filter(col("dt") < cutoff),
            ["store_id"],
            "dt",
            until=lit(cutoff - timedelta(days=1)),
        )
    )
    days_ahead = datediff("dt", lit(cutoff))
    demand_factor = _seasonal_trend_factor(history, days_ahead)

    weight = F.pow(lit(2.0), days_ahead / HALF_LIFE_DAYS)
    level = F.sum(weight * col("orders")) / F.sum(weight * demand_factor)
    horizon = sequence(lit(cutoff), lit(cutoff + timedelta(days=horizon_days - 1)))
    return (
        history.groupBy("store_id")
        .agg(level.alias("level"))
        .withColumn("dt", explode(horizon))
        .join(daily, ["store_id", "dt"], "left")
        .select(
            "store_id",
            "dt",
            zeroifnull("orders").alias("actual_orders"),
            (col("level") * demand_factor).alias("forecast_orders"),
        )
    )


def _seasonal_trend_factor(history: DataFrame, days_ahead: Column) -> Column:
    """Return the relative demand on day `dt`: a weekday factor times a linear trend. The result is always positive."""
    daily_avg = materialize(history.groupBy("dt").agg(avg("orders").alias("orders")))
    [mean] = daily_avg.agg(avg("orders")).first()
    if mean is None:
        return lit(1.0)

    relative_demand = col("orders") / mean
    # Smooth each weekday with a prior of half an average day to keep the factors near 1 when history is short.
    weekday_factors = dict(
        daily_avg.groupBy(weekday("dt"))
        .agg((F.sum(relative_demand) + 0.5) / (count("*") + 0.5))
        .collect()
    )
    seasonality = get(
        lit([weekday_factors.get(day, 1.0) for day in range(7)]), weekday("dt")
    )

    trend = daily_avg.agg(
        regr_slope(relative_demand / seasonality, days_ahead),
        avg(days_ahead),
        count("*"),
    )
    slope, midpoint, num_days = trend.first()
    shrunk_slope = (
        (slope or 0.0) * num_days**3 / (num_days**3 + TREND_SHRINKAGE_DAYS**3)
    )
    return seasonality * greatest(1 + shrunk_slope * (days_ahead - midpoint), lit(0.05))
