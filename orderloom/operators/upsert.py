"""Key-based deduplication, upserts and table diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lead, lit, struct, when


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest tuple of the `order_by` columns. Nulls sort lowest.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    return (
        df.groupBy(*key)
        .agg(F.max(struct(*order_by)).alias("winner"))
        .select(*key, "winner.*")
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two tables with unique keys, returning the key and `old` and `new` row structs (null if absent)."""
    row_struct = struct(*old_df.columns)
    return old_df.select(*key, row_struct.alias("old")).join(
        new_df.select(*key, row_struct.alias("new")), list(key), "full_outer"
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the inserted, updated and deleted rows from `join_old_and_new`, using null-safe comparison."""
    return join_old_and_new(old_df, new_df, key).filter(
        ~col("old").eqNullSafe(col("new"))
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the `columns` that differ in a `join_old_and_new` row."""
    return concat_ws(
        ",",
        *(
            when(~col("old")[name].eqNullSafe(col("new")[name]), name)
            for name in columns
        ),
    )


def get_new_or_newer_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Return source rows with a new key or a higher version than the target's. Both sides must have unique keys."""
    target_versions = target_df.select(*key, struct(*version).alias("_stored"))
    joined_df = source_df.join(target_versions, list(key), "left")
    return joined_df.filter(
        col("_stored").isNull() | (struct(*version) > col("_stored"))
    ).drop("_stored")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    gather_by: Sequence[Column] = (),
) -> DataFrame:
    """Upsert source rows into the target, replacing matched rows in full. Both sides must have unique keys.

    With `version` columns, a target row with a higher version is kept, so merge order doesn't matter.

    `gather_by` takes expressions derived from the key. Rows with equal values for them are colocated in one
    partition without an extra shuffle. Source keys must be non-null in that case.
    """
    if gather_by:
        return _upsert_with_window(target_df, source_df, key, version, gather_by)
    use_source = col("new").isNotNull()
    if version:
        old_version, new_version = (
            struct(*(col(side)[name].alias(name) for name in version))
            for side in ("old", "new")
        )
        use_source &= new_version >= old_version
    joined_df = join_old_and_new(target_df, source_df, key)
    return joined_df.select(
        when(use_source, col("new")).otherwise(col("old")).alias("row")
    ).select("row.*")


def _upsert_with_window(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    gather_by: Sequence[Column],
) -> DataFrame:
    """Upsert with a window over each key's two rows. Unlike a join, it can reuse a shuffle on a subset of its keys."""
    partition_columns = {f"_group{index}": expr for index, expr in enumerate(gather_by)}
    is_new = col("_new")
    df = target_df.withColumn("_new", lit(False)).union(
        source_df.select(*target_df.columns, lit(True))
    )
    next_is_new = lead(is_new).over(
        Window.partitionBy(*key, *partition_columns).orderBy(*version, is_new)
    )
    df = (
        df.withColumns(partition_columns)
        .repartition(*partition_columns)
        .withColumn("_beaten", next_is_new.eqNullSafe(~is_new))
    )
    return df.filter("NOT _beaten").select(*target_df.columns)
