"""Group totals and shares computed with joins, since a window would process each group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from orderloom.sources.scratch import materialize


def add_group_totals(
    df: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each row with named aggregates of its group. `df` is read twice, and grouping columns must be non-null.

    Spark can't split a skewed join fed directly by an aggregation, so the totals are materialized first.
    """
    return df.join(materialize(df.groupBy(*group_by).agg(*aggregates)), list(group_by))


def add_group_share(
    df: DataFrame, group_by: Sequence[str], measure: str, output_column: str
) -> DataFrame:
    """Add each row's share of the group total of `measure`, or null if the total is 0."""
    with_totals = add_group_totals(
        materialize(df), group_by, F.sum(measure).cast("double").alias("_total")
    )
    return with_totals.select(
        *df.columns,
        try_divide(col(measure).cast("double"), "_total").alias(output_column)
    )
