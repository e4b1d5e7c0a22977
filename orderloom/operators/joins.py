"""Joins against aggregated data that stay parallel when the other side has a skewed join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, shiftright

# Number of 64-bit words in the bitmap that `split_by_bitmap_filter` broadcasts, regardless of the number of ids.
BITMAP_WORDS = 2**18


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregation result before joining on its grouping key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Without the hint it reuses the
    aggregation's partitioning and sends all rows of a hot key to one task.
    """
    return aggregated_df.hint("rebalance")


def matching(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `others` (semi join). Both sides may contain duplicate keys."""
    return rows.join(
        prepare_for_skew_join(others.select(*key).distinct()), list(key), "left_semi"
    )


def not_matching(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key has no match in `others` (anti join), the complement of `matching`."""
    return rows.join(
        prepare_for_skew_join(others.select(*key).distinct()), list(key), "left_anti"
    )


def split_by_bitmap_filter(
    rows: DataFrame, others: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the ids in `others`, without shuffling `rows`.

    When `others` is small but too large to broadcast, this prefilter reduces the shuffle of a subsequent exact join.
    """
    bitmap, is_bit_set = _build_bitmap_filter(others, id_column)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def flag_bitmap_matches(
    rows: DataFrame, others: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """OR `flag_column` with whether the id may exist in `others`, so one scan can apply several bitmap filters."""
    bitmap, is_bit_set = _build_bitmap_filter(others, id_column)
    flagged_df = rows.join(bitmap, is_bit_set, "left").withColumn(
        flag_column, col(flag_column) | col("_bits").isNotNull()
    )
    return flagged_df.drop(*bitmap.columns)


def _build_bitmap_filter(others: DataFrame, id_column: str) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of the ids and a join condition that is true when the bit for a row's id is set."""
    word_index = pmod(shiftright(id_column, 6), lit(BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, cast({id_column} & 63 as int))")
    bitmap = broadcast(
        others.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return bitmap, (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
