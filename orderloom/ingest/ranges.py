"""Widen id range partitions as the warehouse grows to avoid creating thousands of tiny directories."""

from collections.abc import Iterable, Mapping
from math import ceil, log2

from pyspark.sql import DataFrame

from orderloom.schema import Table
from orderloom.session import map_concurrently
from orderloom.sources.store import UNPARTITIONED, Transaction

# Spark can list this many directories without launching a listing job.
TARGET_PARTITION_COUNT = 32

# Past this limit, tables get more partitions instead of larger ones, which bounds how much a small load rewrites.
MAX_IDS_PER_RANGE = 2**20


def resize_range_partitions(
    transaction: Transaction,
    tables: Iterable[Table],
    batch_df: DataFrame,
    batch_partitions: Mapping[Table, set[str]] | None = None,
) -> None:
    """Widen the id ranges if adding `batch_df` would push any table past twice `TARGET_PARTITION_COUNT`.

    Each table is then repartitioned on its next write. An explicitly configured partition size is never changed.
    If `batch_partitions` is given for the current ranges, `batch_df` is scanned only to evaluate wider ones.
    """
    partitioned_tables = [table for table in tables if table.division]

    def count_partitions(table: Table) -> int:
        partitions = transaction.folders(table).keys() - {UNPARTITIONED}
        keys_df = transaction.read(table, {UNPARTITIONED}).select(*table.key)
        if batch_partitions:
            partitions |= batch_partitions[table]
        else:
            keys_df = keys_df.union(batch_df.select(*table.key))
        return len(
            partitions
            | {
                str(value)
                for [value] in keys_df.select(transaction.part_of(table))
                .distinct()
                .collect()
            }
        )

    while (
        "part_size" not in transaction.marks
        and (size := transaction.part_size()).ids_per_range < MAX_IDS_PER_RANGE
    ):
        partition_count = max(
            map_concurrently(transaction.spark, count_partitions, partitioned_tables),
            default=0,
        )
        if partition_count <= 2 * TARGET_PARTITION_COUNT:
            return
        new_width = min(
            size.ids_per_range
            * 2 ** ceil(log2(partition_count / TARGET_PARTITION_COUNT)),
            MAX_IDS_PER_RANGE,
        )
        transaction.marks["fitted_part_size"] = size._replace(ids_per_range=new_width)
        batch_partitions = None
