"""Streaming job that tracks the current status of each order.

Spark's state store holds aggregates per order and file, and each micro-batch appends only the ones it updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when

from orderloom.schema import VERSION_COLUMNS, Table, partition_by_id_range
from orderloom.sources.store import Snapshot, Transaction
from orderloom.streaming.distinct import distinct_counts
from orderloom.streaming.runner import append_with_compaction, maintain_tables

# Timestamp column for each stage after 'created'. The status is the last stage with a non-null timestamp in any row.
STAGE_TIMESTAMP_COLUMNS = {
    "paid": "paid_at",
    "on_the_way": "delivery_started_at",
    "delivered": "delivered_at",
    "canceled": "canceled_at",
}

# A file's rows may span several micro-batches. Its counts only increase, so the maximum per key is the current value.
ORDER_VERSIONS = Table(
    "order_versions",
    {
        "order_id": "bigint",
        **VERSION_COLUMNS,
        **dict.fromkeys(
            ("item_count", "driver_count", "created", *STAGE_TIMESTAMP_COLUMNS),
            "bigint",
        ),
    },
    key=("order_id", *VERSION_COLUMNS),
    division=partition_by_id_range("order_id"),
)


def track_order_status(feed: DataFrame, location: str) -> DataFrame:
    """Track each order's status, item count and courier count from its latest file, and count its source files."""
    stage_flags = {
        stage: when(col(column).isNotNull(), 1)
        for stage, column in STAGE_TIMESTAMP_COLUMNS.items()
    }
    count_exprs = {
        "item_count": col("item_id"),
        "driver_count": col("driver_id"),
        "created": lit(1),
        **stage_flags,
    }
    versions = distinct_counts(
        feed.dropna(subset="order_id"), ORDER_VERSIONS.key, count_exprs
    )

    def append_changes(transaction: Transaction, updates: DataFrame) -> None:
        append_with_compaction(
            transaction, ORDER_VERSIONS, updates, _compact_order_versions
        )

    return read_current_statuses(maintain_tables(versions, location, append_changes))


def read_current_statuses(snapshot: Snapshot) -> DataFrame:
    """Return each order's status as of the snapshot's last committed micro-batch."""
    status = coalesce(
        *(when(col(stage) > 0, stage) for stage in reversed(STAGE_TIMESTAMP_COLUMNS)),
        lit("created")
    )
    latest_version = F.max(
        struct(*VERSION_COLUMNS, status.alias("status"), "item_count", "driver_count")
    )
    grouped_by_order = _compact_order_versions(snapshot.read(ORDER_VERSIONS)).groupBy(
        "order_id"
    )
    statuses = grouped_by_order.agg(
        latest_version.alias("latest"), count_distinct("file_name").alias("file_count")
    )
    return statuses.select("order_id", "latest.*", "file_count").drop("landed_at")


def _compact_order_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*ORDER_VERSIONS.key).agg(
        *(F.max(name).alias(name) for name in ORDER_VERSIONS.values)
    )
