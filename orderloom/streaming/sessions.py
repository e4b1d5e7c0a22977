"""Sessionization of each buyer's orders, to identify orders that could be delivered together.

Both tables are append-only, and a micro-batch reads only the daily partitions covering its orders and their sessions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, sequence

from orderloom.functions.dates import time_bucket_index, minutes_interval
from orderloom.operators.joins import matching
from orderloom.operators.ordered import sessionize_spans
from orderloom.schema import Table, partition_by_day
from orderloom.session import run_parallel_jobs
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Snapshot, Transaction
from orderloom.streaming.runner import append_with_compaction, maintain_tables

_ORDER_COLUMNS = {
    "user_id": "bigint",
    "order_id": "bigint",
    "created_at": "timestamp_ntz",
}
_SESSION_COLUMNS = {
    "user_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "order_count": "bigint",
}

SESSION_ORDERS = Table(
    "session_orders",
    _ORDER_COLUMNS,
    key=tuple(_ORDER_COLUMNS),
    division=partition_by_day("created_at"),
)

# Changelog with one row for each `day` a session spans. `change` is 1 for an insert and -1 for a retraction.
SESSION_CHANGES = Table(
    "session_changes",
    {**_SESSION_COLUMNS, "day": "date", "change": "bigint"},
    key=(*_SESSION_COLUMNS, "day"),
    division=partition_by_day("day"),
)


def track_buyer_sessions(
    feed: DataFrame, location: str, max_gap_minutes: int = 30
) -> DataFrame:
    """Group each buyer's orders into sessions separated by gaps longer than `max_gap_minutes`.

    A late-arriving order can extend a session or merge two. Spark's built-in session windows would have to drop such
    orders and would process each buyer in a single task, so each micro-batch instead recomputes only the sessions
    near its orders.
    """
    apply_batch = partial(_apply_batch, max_gap_minutes=max_gap_minutes)
    return read_current_sessions(
        maintain_tables(
            feed.select(*_ORDER_COLUMNS).dropna(),
            location,
            apply_batch,
            DataFrame.distinct,
        )
    )


def read_current_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the sessions as of the snapshot's last committed micro-batch."""
    first_day_changes = snapshot.read(SESSION_CHANGES).filter(
        col("day") == col("session_start").cast("date")
    )
    return _compute_net_changes(first_day_changes).select(*_SESSION_COLUMNS)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*SESSION_CHANGES.key)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )


def _apply_batch(
    transaction: Transaction, arrived: DataFrame, max_gap_minutes: int
) -> None:
    gap = minutes_interval(max_gap_minutes)
    created_at = col("created_at")
    start = col("session_start")
    end = col("session_end")

    def explode_days(from_ts: Column, to_ts: Column) -> Column:
        return explode(sequence(from_ts.cast("date"), to_ts.cast("date")))

    # Time buckets are as wide as the session gap, so a buyer's orders in one bucket belong to the same session.
    def explode_buckets(from_ts: Column, to_ts: Column) -> Column:
        return explode(
            sequence(
                time_bucket_index(from_ts, max_gap_minutes),
                time_bucket_index(to_ts, max_gap_minutes),
            )
        )

    def read_day_partitions(
        table: Table, column: str, df: DataFrame, from_ts: Column, to_ts: Column
    ) -> DataFrame:
        return transaction.read(
            table,
            transaction.parts_holding(
                table, df.select(explode_days(from_ts, to_ts).alias(column))
            ),
        )

    candidate_sessions = _compute_net_changes(
        read_day_partitions(
            SESSION_CHANGES, "day", arrived, created_at - gap, created_at + gap
        )
    ).select(*_SESSION_COLUMNS)
    affected_buckets = arrived.withColumn(
        "cell", explode_buckets(created_at - gap, created_at + gap)
    )
    affected_sessions = matching(
        candidate_sessions.distinct().withColumn("cell", explode_buckets(start, end)),
        affected_buckets,
        ["user_id", "cell"],
    )
    affected_sessions = materialize(
        affected_sessions.select(*_SESSION_COLUMNS).distinct()
    )

    candidate_orders = read_day_partitions(
        SESSION_ORDERS, "created_at", affected_sessions, start, end
    ).withColumn("cell", explode_buckets(created_at, created_at))
    existing_orders = matching(
        candidate_orders,
        affected_sessions.withColumn("cell", explode_buckets(start, end)),
        ["user_id", "cell"],
    ).select(*_ORDER_COLUMNS)
    existing_orders = materialize(existing_orders)
    sessionized_orders = sessionize_spans(
        existing_orders.union(arrived).distinct(),
        ["user_id"],
        "created_at",
        "created_at",
        gap,
        "order_id",
    )
    sessions = sessionized_orders.groupBy("user_id", "chain_start").agg(
        F.max(created_at), count_distinct("order_id")
    )
    changes = affected_sessions.withColumn("change", lit(-1)).union(
        sessions.withColumn("change", lit(1))
    )
    changes = _compute_net_changes(changes.withColumn("day", explode_days(start, end)))
    run_parallel_jobs(
        transaction.spark,
        lambda: transaction.append(SESSION_ORDERS, arrived.subtract(existing_orders)),
        lambda: append_with_compaction(
            transaction, SESSION_CHANGES, changes, _compute_net_changes
        ),
    )
