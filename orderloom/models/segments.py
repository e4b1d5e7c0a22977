"""Buyer segmentation by ordering behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from orderloom.session import map_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Warehouse, open_warehouse


def segment_buyers(
    spark: SparkSession, data_dir: str, segments: int = 6, restarts: int = 4
) -> DataFrame:
    """Cluster buyers by order frequency, recency, average basket size and average discount.

    Runs k-means on standardized features with multiple seeds, since one run can converge to a poor local optimum.
    """
    buyers = materialize(_build_buyer_features(open_warehouse(spark, data_dir)))
    features = [
        log1p("order_count"),
        log1p("recency_days"),
        log1p("mean_lines"),
        col("mean_discount"),
    ]
    stats = buyers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = {
        f"axis_{i}": (feature - mean) / std
        for i, (feature, (mean, std)) in enumerate(zip(features, stats))
        if std
    }
    if not scaled:
        return buyers.withColumn("segment", lit(0))

    features_df = VectorAssembler(
        inputCols=list(scaled), outputCol="features"
    ).transform(buyers.withColumns(scaled))
    models = map_concurrently(
        spark,
        lambda seed: KMeans(k=segments, seed=seed, maxIter=50, tol=5e-3).fit(
            features_df
        ),
        range(restarts),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        *buyers.columns, col("prediction").alias("segment")
    )


def _build_buyer_features(warehouse: Warehouse) -> DataFrame:
    orders = warehouse.orders.join(
        warehouse.lines.groupBy("order_id").count(), "order_id", "left"
    )
    buyers = orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        F.max("created_at").alias("last_order"),
        (zeroifnull(F.sum("count")) / count("*")).alias("mean_lines"),
        (F.sum("order_discount").cast("double") / count("*")).alias("mean_discount"),
    )
    recency = datediff(warehouse.orders.agg(F.max("created_at")).scalar(), "last_order")
    return buyers.select(
        "user_id",
        "order_count",
        recency.alias("recency_days"),
        "mean_lines",
        "mean_discount",
    )
