"""Helpers for writing streams to tables with exactly-once semantics."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.operators.upsert import upsert
from orderloom.schema import Table
from orderloom.session import session_settings, filter_unset_settings
from orderloom.sources.lock import run_lock
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.store import Snapshot, Transaction

# State never expires, so it must be stored on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # All partitions on an executor share one memory limit, regardless of the partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# A streaming query copies the session config when it starts, so startup is serialized across threads.
_stream_start_lock = threading.Lock()


def drain_stream(spark: SparkSession, writer: DataStreamWriter, location: str) -> None:
    """Run a stream until all available files are processed.

    The checkpoint is stored alongside the output tables so that the two stay in sync.
    """
    writer = writer.option("checkpointLocation", f"{location}/_checkpoint").trigger(
        availableNow=True
    )
    with run_lock(spark, location, "stream"):
        with _stream_start_lock, session_settings(
            spark, filter_unset_settings(spark, STATE_STORE_SETTINGS)
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def maintain_tables(
    stream_df: DataFrame,
    location: str,
    apply: Callable[[Transaction, DataFrame], None],
    summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Snapshot:
    """Summarize each micro-batch, write it to the tables at `location` with `apply`, and return the final snapshot.

    A micro-batch contains the stream's new rows or, for an aggregation, its updated rows. The batch ID is committed
    atomically with the tables, so a batch replayed after a restart isn't applied twice.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialize replayed batches too, because Spark only commits the state store when the batch is evaluated.
            summary_df = materialize(summarize(batch_df), spark)
            transaction = Transaction(spark, location)
            if batch_id > transaction.marks.get("batch_id", -1):
                apply(transaction, summary_df)
                transaction.commit(batch_id=batch_id)

    drain_stream(
        spark,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        location,
    )
    return Snapshot(spark, location)


def maintain_aggregate(
    aggregate_df: DataFrame, location: str, table: Table
) -> DataFrame:
    """Keep `table` in sync with a streaming aggregation by upserting its updated rows, and return the final table."""

    def upsert_batch(transaction: Transaction, updates: DataFrame) -> None:
        partitions = transaction.parts_holding(table, updates)
        transaction.replace(
            table,
            upsert(transaction.read(table, partitions), updates, table.key),
            partitions,
        )

    return maintain_tables(aggregate_df, location, upsert_batch).read(table)


def append_with_compaction(
    transaction: Transaction,
    table: Table,
    changes: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append to a changelog table, first reducing its fragmented partitions to their net changes with `compact`."""
    if fragmented_partitions := transaction.crowded_parts(table):
        transaction.replace(
            table,
            compact(transaction.read(table, fragmented_partitions)).hint("rebalance"),
            fragmented_partitions,
        )
    transaction.append(table, changes)
