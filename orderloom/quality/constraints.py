"""Queries that find primary key, foreign key and not-null constraint violations."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.orders import is_replaced
from orderloom.operators.counts import count_rows_by_name
from orderloom.schema import Table
from orderloom.sources.store import Parts, Snapshot


class ConstraintViolationError(RuntimeError):
    """Raised when written rows violate a primary or foreign key constraint."""


def find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    return df.groupBy(*table.key).count().filter(col("count") > 1).drop("count")


def find_not_null_violations(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(
        reduce(operator.or_, (col(name).isNull() for name in table.required))
    )


def filter_rows_with_foreign_key(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the foreign key `column` is set."""
    return df.filter(
        is_replaced() if column == "item_replaced_id" else col(column).isNotNull()
    )


def orphan_rows(
    df: DataFrame, column: str, parent: Table, parent_df: DataFrame
) -> DataFrame:
    return filter_rows_with_foreign_key(df, column).join(
        parent_df.select(*parent.key).toDF(column), column, "left_anti"
    )


def validate_written_partitions(
    snapshot: Snapshot,
    table: Table,
    partitions: Parts,
    changes: DataFrame | None = None,
) -> None:
    """Raise ConstraintViolationError if the partitions contain duplicate keys or loaded rows without a parent.

    If `changes` is given, foreign keys are checked only for those rows, reading only the relevant parent
    partitions. Orphans among adopted rows, which no load wrote, are left to the audit.
    """
    if partitions == set():
        return
    df = snapshot.read(table, partitions)
    checks = {"repeated key": find_duplicate_keys(table, df)}
    child_df = df if changes is None else changes
    foreign_keys = {
        column: child_df.dropna(subset="file_name").select(column)
        for column in table.parents
    }
    lookups = {
        column: (parent, foreign_keys[column].toDF(*parent.key))
        for column, parent in table.parents.items()
    }
    parent_partitions = {} if changes is None else snapshot.parts_of_each(lookups)
    for column, parent in table.parents.items():
        parent_df = snapshot.read(parent, parent_partitions.get(column))
        checks[f"unknown {column}"] = orphan_rows(
            foreign_keys[column].distinct(), column, parent, parent_df
        )
    if violations := {
        check: count for check, count in count_rows_by_name(checks).items() if count
    }:
        raise ConstraintViolationError(f"{table.name}: {violations}")
