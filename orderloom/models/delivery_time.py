"""Delivery duration prediction at dispatch time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from orderloom.functions.cleaning import normalize_text
from orderloom.functions.dates import minutes_between
from orderloom.marts.facts import with_store_city
from orderloom.models import DEFAULT_CUTOFF
from orderloom.models.effects import with_features
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse

# Fallback prediction when there are no past deliveries to train on.
DEFAULT_MINUTES = 30.0

_ID_COLUMNS = ["hour", "store_id", "driver_id", "user_id"]


def predict_delivery_minutes(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual minutes from first dispatch to last drop-off for orders created on or after `cutoff`.

    Fits a linear regression on log duration, which targets the median and is robust to the few deliveries that
    take hours. Features include the start hour, first courier, store, buyer and delivery cost.
    """
    warehouse = open_warehouse(spark, data_dir)
    started_at = col("delivery_started_at")
    trips = warehouse.deliveries.groupBy("order_id").agg(
        F.min(when(started_at.isNotNull(), struct(started_at, "driver_id")))[
            "driver_id"
        ].alias("driver_id"),
        hour(F.min(started_at)).alias("hour"),
        minutes_between(F.min(started_at), F.max("delivered_at")).alias(
            "actual_minutes"
        ),
    )
    numeric_features = {
        "cost": log1p(greatest("delivery_cost", lit(0))),
        "free_delivery": (col("delivery_cost") <= 0).cast("double"),
        "out_of_town": (normalize_text("city") != normalize_text("delivery_city")).cast(
            "double"
        ),
    }
    orders = materialize(
        with_store_city(warehouse.orders, warehouse)
        .join(trips.filter(col("actual_minutes") > 0), "order_id")
        .select(
            "order_id",
            "actual_minutes",
            when(col("created_at") < cutoff, log("actual_minutes")).alias("label"),
            *_ID_COLUMNS,
            *(expr.alias(name) for name, expr in numeric_features.items()),
        )
    )
    is_unlabeled = col("label").isNull()

    mean_label, min_label, max_label = orders.agg(
        avg("label"), F.min("label"), F.max("label")
    ).first()
    if mean_label is None:
        scored, minutes = orders, lit(DEFAULT_MINUTES)
    else:
        features_df = with_features(
            orders, numeric_features, _ID_COLUMNS, mean_label, prior_rows=5
        )
        scored = (
            LinearRegression(regParam=1e-3)
            .fit(features_df.filter(~is_unlabeled))
            .transform(features_df)
        )
        minutes = exp(least(greatest("prediction", lit(min_label)), lit(max_label)))
    return scored.filter(is_unlabeled).select(
        "order_id", "actual_minutes", minutes.alias("predicted_minutes")
    )
