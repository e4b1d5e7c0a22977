"""Batch statistics needed by the merge steps, computed in a single pass over the feed rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from orderloom.ingest.quarantine import QUARANTINE
from orderloom.ingest.validation import get_accepted_rows
from orderloom.schema import LINES, WAREHOUSE_TABLES, Table
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Snapshot

# Feed columns whose values are mapped to ids through a lookup table.
NAME_COLUMNS = ["payment_type", "item_category"]

_PARTITIONED_TABLES = [
    table for table in (*WAREHOUSE_TABLES, QUARANTINE) if table.division
]


class BatchSummary(NamedTuple):
    """Summary statistics for a batch of feed rows.

    `parts` maps each table to its target partitions, based on invalid rows for the quarantine and valid rows otherwise.
    `names` holds the `NAME_COLUMNS` of the valid rows, and `first_landed` is their earliest landing time.
    `later_lines` is the number of `stored_lines` that landed at or after that time.
    """

    row_count: int
    parts: dict[Table, set[str]]
    names: DataFrame
    first_landed: Column
    stored_lines: int
    later_lines: int


def summarize_batch(snapshot: Snapshot, validated_df: DataFrame) -> BatchSummary:
    """Summarize validated rows for a merge into the snapshot. Collects only a bounded set of partition statistics."""
    # Tables with the same partitioning share a partition column.
    table_by_partitioning = {table.division: table for table in _PARTITIONED_TABLES}
    partition_columns = {
        table.name: snapshot.part_of(table) for table in table_by_partitioning.values()
    }
    grouping_sets = [
        ["faulty", *NAME_COLUMNS],
        *(["faulty", column] for column in partition_columns),
    ]
    grouped = validated_df.withColumns(partition_columns).groupingSets(
        grouping_sets, "faulty", *NAME_COLUMNS, *partition_columns
    )
    summary_df = materialize(
        grouped.agg(
            count("*").alias("row_count"), F.min("landed_at").alias("landed_at")
        )
    )
    stats = summary_df.dropna(how="all", subset=list(partition_columns)).collect()

    def get_partitions(table: Table) -> set[str]:
        partitions = (
            row[table_by_partitioning[table.division].name]
            for row in stats
            if row.faulty == (table is QUARANTINE)
        )
        return {str(partition) for partition in partitions if partition is not None}

    min_landed_at = min(
        (row.landed_at for row in stats if not row.faulty), default=None
    )
    first_landed = lit(min_landed_at and min_landed_at.isoformat()).cast(
        "timestamp_ntz"
    )
    line_counts_df = snapshot.read(LINES).agg(
        count("*"), count_if(col("landed_at") >= first_landed)
    )
    return BatchSummary(
        sum(row.row_count for row in stats if row[QUARANTINE.name]),
        {table: get_partitions(table) for table in _PARTITIONED_TABLES},
        get_accepted_rows(summary_df).select(*NAME_COLUMNS).dropna(),
        first_landed,
        *line_counts_df.first(),
    )
