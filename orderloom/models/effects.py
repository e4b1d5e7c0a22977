"""Target encoding for ID columns, without a vocabulary that has to fit in a single process's memory."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, get, lit, pmod, when, zeroifnull

from orderloom.session import map_concurrently
from orderloom.sources.scratch import materialize


def with_features(
    orders: DataFrame,
    numeric_cols: Iterable[str],
    id_cols: Sequence[str],
    global_mean: float,
    prior_rows: int,
) -> DataFrame:
    """Add a `features` vector assembled from `numeric_cols` and the target encodings of `id_cols`."""
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *(f"{name}_effect" for name in id_cols)],
        outputCol="features",
    )
    return assembler.transform(
        materialize(add_target_encodings(orders, id_cols, global_mean, prior_rows))
    )


def add_target_encodings(
    orders: DataFrame,
    columns: Sequence[str],
    global_mean: float,
    prior_rows: int,
    num_folds: int = 5,
) -> DataFrame:
    """Add `<column>_effect` for each column: the mean `label` of orders with the same value minus the global mean.

    Orders to score have a null label. Training orders are encoded out of fold to prevent target leakage. Rare
    values are smoothed toward 0 with a prior of `prior_rows` observations at the global mean, and unseen values
    are encoded as 0.
    """
    residual = F.col("label") - global_mean
    fold = when(F.col("label").isNull(), num_folds).otherwise(
        pmod(F.hash("order_id"), lit(num_folds))
    )
    out_of_fold_residuals = [
        when(fold != fold_id, residual) for fold_id in range(num_folds + 1)
    ]
    fold_encodings = array(
        *(F.sum(col) / (count(col) + prior_rows) for col in out_of_fold_residuals)
    )

    def fit_encoding(column: str) -> DataFrame:
        return materialize(
            orders.dropna(subset="label")
            .groupBy(column)
            .agg(fold_encodings.alias("per_fold"))
        )

    for column, encodings in zip(
        columns, map_concurrently(orders.sparkSession, fit_encoding, columns)
    ):
        encoded_value = zeroifnull(get("per_fold", fold))
        orders = (
            orders.join(encodings, column, "left")
            .withColumn(f"{column}_effect", encoded_value)
            .drop("per_fold")
        )
    return orders
