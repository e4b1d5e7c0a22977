"""Operators for time series with at most one row per group and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)


def fill_missing_dates(
    df: DataFrame,
    group_by: Sequence[str],
    date_column: str,
    until: Column | None = None,
    step_days: int = 1,
) -> DataFrame:
    """Zero-fill missing dates from each group's first date through its last, or through `until` if given.

    `df` has one row per group and date, so group size is bounded by the date range. Dates after `until` are dropped.
    """
    measures = [name for name in df.columns if name not in (*group_by, date_column)]
    gap_end = date_sub(
        lead(date_column).over(Window.partitionBy(*group_by).orderBy(date_column)),
        step_days,
    )
    fill_end = (
        coalesce(gap_end, col(date_column)) if until is None else least(gap_end, until)
    )
    spans = df.withColumn("_last", fill_end).filter(col(date_column) <= col("_last"))
    offsets = sequence(lit(0), datediff("_last", date_column), lit(step_days))
    return spans.withColumn("_offset", explode(offsets)).select(
        *group_by,
        date_add(date_column, col("_offset")).alias(date_column),
        *(
            when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def build_validity_periods(
    df: DataFrame, group_by: Sequence[str], date_column: str, value_column: str
) -> DataFrame:
    """Collapse each group's consecutive rows with the same value into validity periods (SCD Type 2).

    Each period has `valid_from`, `valid_to` (the next period's start, or null), the value, the `previous` value
    and `observed_days`. `value_column` must be non-null. With one row per group and date, the size of a window
    partition is bounded by the date range.
    """
    window = Window.partitionBy(*group_by).orderBy(date_column)
    numbered_df = df.withColumns(
        {
            "previous": lag(value_column).over(window),
            "_day_no": row_number().over(window),
            "_day_count": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    next_start = coalesce(lead("_day_no").over(window), col("_day_count") + 1)
    return numbered_df.filter(~col(value_column).eqNullSafe(col("previous"))).select(
        *group_by,
        col(date_column).alias("valid_from"),
        lead(date_column).over(window).alias("valid_to"),
        value_column,
        "previous",
        (next_start - col("_day_no")).alias("observed_days"),
    )
