"""Helpers for building DataFrames with a declared schema. Small ones are built without starting Python workers."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import to_ddl


def as_declared(rows: DataFrame, columns: Mapping[str, str], *more: str) -> DataFrame:
    """Select and cast the declared columns in schema order, followed by any SQL expressions in `more`."""
    return rows.selectExpr(
        *(f"cast({name} as {dtype}) as {name}" for name, dtype in columns.items()),
        *more,
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(
            *(f"cast(null as {dtype}) as {name}" for name, dtype in columns.items())
        )
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows already on the driver, such as a folder listing or a run report."""
    values = [list(column) for column in zip(*rows)]
    if not values:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(pa.table(values, names=list(columns)), to_ddl(columns))
