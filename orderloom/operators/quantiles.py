"""Exact value ranks within groups of any size, used to compute percentiles and quantile scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderloom.operators.ordered import prepare_ordered_rows
from orderloom.operators.shares import add_group_totals


def compute_value_ranks(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Per group and distinct value, count rows with that value (`count`), a lower one (`below`) and any (`total`)."""
    value_counts = prepare_ordered_rows(
        df.groupBy(*group_by, value_column).count(), group_by, [value_column]
    )
    ranked_df = value_counts.running(sums={"below": col("count")}, inclusive=False).rows
    return add_group_totals(ranked_df, group_by, F.sum("count").alias("total"))


def percentile_of_ranks(value_column: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile over `compute_value_ranks` output.

    This is the smallest value with at least `percent` percent of the rows at or below it.
    """
    return F.min(
        when(
            (col("below") + col("count")) * 100 >= col("total") * percent,
            col(value_column),
        )
    )
