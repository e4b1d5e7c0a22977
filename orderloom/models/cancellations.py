"""Cancellation prediction for new orders."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from orderloom.functions.orders import is_canceled
from orderloom.models import DEFAULT_CUTOFF
from orderloom.models.effects import with_features
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse

_ID_COLUMNS = ["payment_type_id", "user_id", "store_id"]


def predict_cancellations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each order created on or after `cutoff`.

    Fits a logistic regression on features available at order time: buyer, store, payment type, discount,
    delivery cost and basket size.
    """
    warehouse = open_warehouse(spark, data_dir)
    basket_sizes = warehouse.lines.groupBy("order_id").agg(count("*").alias("lines"))
    numeric_features = {
        "discount": sqrt(greatest("order_discount", lit(0))),
        "cost": sqrt(greatest("delivery_cost", lit(0))),
        "free_delivery": (col("delivery_cost") <= 0).cast("double"),
        "basket_size": log1p(zeroifnull("lines")),
    }
    orders = materialize(
        warehouse.orders.join(basket_sizes, "order_id", "left").select(
            "order_id",
            is_canceled().alias("canceled"),
            when(col("created_at") < cutoff, is_canceled().cast("double")).alias(
                "label"
            ),
            *_ID_COLUMNS,
            *(expr.alias(name) for name, expr in numeric_features.items()),
        )
    )
    is_unlabeled = col("label").isNull()

    [base_rate] = orders.agg(avg("label")).first()
    if base_rate in (None, 0.0, 1.0):
        return orders.filter(is_unlabeled).select(
            "order_id", "canceled", lit(base_rate or 0.0).alias("probability")
        )

    features_df = with_features(
        orders, numeric_features, _ID_COLUMNS, base_rate, prior_rows=20
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        features_df.filter(~is_unlabeled)
    )
    return model.transform(features_df.filter(is_unlabeled)).select(
        "order_id", "canceled", vector_to_array("probability")[1].alias("probability")
    )
