"""Running sums and maxima over groups of any size, and the operators built on them.

A window function processes each group in a single task. Here rows are range-partitioned by group and sort key, so a
large group spans many partitions (slices). Each slice is windowed separately, then combined with the aggregates
carried over from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into consecutive slices. Created by `prepare_ordered_rows`."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    slices: int
    one_slice_per_task: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        inclusive: bool = True,
    ) -> "OrderedRows":
        """Add named running sums and maxima per group, including the current row if `inclusive` is true.

        For an empty window frame, the sum is 0 and the maximum is null.
        """
        measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
        measures += [(name, F.max, value) for name, value in (maxima or {}).items()]
        window = Window.partitionBy(_SLICE, *self.group).orderBy(*self.order)
        window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        # Repartition explicitly: the window's own shuffle could hash several slices to one task and leave others idle.
        df = (
            self.sliced
            if self.one_slice_per_task
            else self.sliced.repartitionById(self.slices, _SLICE)
        )
        df = df.withColumns(
            {name: agg_func(value).over(window) for name, agg_func, value in measures}
        )
        df = df.withColumns({name: zeroifnull(name) for name in sums or {}})
        if self.slices > 1:
            df = self._with_earlier_slices(df, measures)
        return replace(self, sliced=df, one_slice_per_task=True)

    def _with_earlier_slices(self, df: DataFrame, measures: list) -> DataFrame:
        join_key = struct(_SLICE, *self.group)
        preceding_window = (
            Window.partitionBy(*self.group)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = self.sliced.groupBy(_SLICE, *self.group).agg(
            *(agg_func(value).alias(name) for name, agg_func, value in measures)
        )
        carry_df = slice_totals.select(
            join_key.alias("_place"),
            struct(
                *(
                    agg_func(name).over(preceding_window).alias(name)
                    for name, agg_func, _ in measures
                )
            ).alias("_carry"),
            count("*").over(preceding_window).alias("_earlier_slices"),
        ).filter(col("_earlier_slices") > 0)
        # Only a slice's first group can continue from a preceding slice, so at most one row per slice is broadcast.
        df = df.join(broadcast(carry_df), join_key == col("_place"), "left")
        for name, agg_func, _ in measures:
            local_value = col(name)
            carry = col("_carry")[name]
            df = df.withColumn(
                name,
                (
                    local_value + zeroifnull(carry)
                    if agg_func is F.sum
                    else greatest(local_value, carry)
                ),
            )
        return df.drop(*carry_df.columns)


def prepare_ordered_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedRows:
    """Range-partition rows for running aggregates per group. Ties in `order_by` are ordered arbitrarily."""
    # Range boundaries are sampled and may change on recomputation, so materialize the slices before using them.
    sliced_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    return OrderedRows(
        sliced_df, group_by, order_by, slices=max(len(sliced_df.inputFiles()), 1)
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Assign consecutive row numbers within each group, starting at 1."""
    return (
        prepare_ordered_rows(df, group_by, order_by)
        .running(sums={output_column: lit(1)})
        .rows
    )


def sessionize_spans(
    spans: DataFrame,
    group_by: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap: Column,
    tie_breaker: str,
) -> DataFrame:
    """Sessionize each group's time spans, starting a new session after an inactivity gap longer than `max_gap`.

    Adds `chain_start`, the start of the row's session, and `reached`, the latest end among the group's preceding rows.
    """
    ordered = prepare_ordered_rows(
        spans, group_by, [start_column, tie_breaker]
    ).running(maxima={"reached": col(end_column)}, inclusive=False)
    is_session_start = col("reached").isNull() | (
        col(start_column) > col("reached") + max_gap
    )
    return ordered.running(
        maxima={"chain_start": when(is_session_start, col(start_column))}
    ).rows


def as_of_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time. Unmatched rows get nulls."""
    value_columns = [name for name in right.columns if name not in (*key, time_column)]
    packed_right = right.select(
        *key, time_column, struct(time_column, *value_columns).alias("_known")
    )
    # For the same key and time, left rows sort after the right row, and the hash lets them spread across slices.
    salted_left = left.withColumn("_asks", xxhash64(*left.columns))
    ordered = prepare_ordered_rows(
        salted_left.unionByName(packed_right, allowMissingColumns=True),
        key,
        [time_column, "_asks"],
    )
    joined_df = ordered.running(maxima={"_latest": col("_known")}).rows.filter(
        col("_asks").isNotNull()
    )
    return joined_df.select(
        *left.columns, *(col("_latest")[name].alias(name) for name in value_columns)
    )
