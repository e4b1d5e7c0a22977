"""Streaming alerts for overdue deliveries and price anomalies."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from orderloom.functions.dates import minutes_interval
from orderloom.functions.money import round_to_cents
from orderloom.operators.upsert import upsert
from orderloom.schema import Table, partition_by_id_range
from orderloom.session import run_parallel_jobs
from orderloom.sources.store import Transaction
from orderloom.streaming.runner import maintain_tables

_TRIP_COLUMNS = {
    "order_id": "bigint",
    "started_at": "timestamp_ntz",
    "closed_at": "timestamp_ntz",
}

# Open orders that are not yet overdue. Every micro-batch re-evaluates them, even if it has no rows for them.
IN_TRANSIT = Table("under_way", _TRIP_COLUMNS, key=("order_id",))

OVERDUE = Table(
    "overdue",
    {**_TRIP_COLUMNS, "state": "string"},
    key=("order_id",),
    division=partition_by_id_range("order_id"),
)

# Append-only, so a file split across micro-batches can produce multiple rows per key.
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "file_name": "string",
        "item_id": "bigint",
        "feed_price": "decimal(18,2)",
        "catalog_price": "decimal(9,2)",
        "row_count": "bigint",
    },
    key=("file_name", "item_id", "feed_price"),
)

MAX_COMPARABLE_PRICE = 1e15


def alert_overdue_deliveries(
    feed: DataFrame, location: str, allowed_minutes: int = 90
) -> DataFrame:
    """Alert on orders that left the store and weren't delivered or canceled within `allowed_minutes`.

    `state` is 'closed_late' for orders closed after the deadline, or 'open' for orders still open once the watermark
    passes it. The watermark is the latest `landed_at` seen, so replaying old files reproduces the alerts as of that
    time. An alert is retracted if later rows invalidate it.
    """
    # Rows with a null order_id form their own group, which only advances the watermark.
    trips = feed.groupBy("order_id").agg(
        F.min("delivery_started_at").alias("started_at"),
        F.min(least("delivered_at", "canceled_at")).alias("closed_at"),
        F.max("landed_at").alias("landed_at"),
    )
    deadline = col("started_at") + minutes_interval(allowed_minutes)
    closed_at = col("closed_at")

    def apply_batch(transaction: Transaction, updates: DataFrame) -> None:
        watermark = _advance_watermark(transaction, updates)
        candidates = upsert(
            transaction.read(IN_TRANSIT),
            updates.dropna(subset=["order_id", "started_at"]),
            IN_TRANSIT.key,
        )
        state = when(closed_at > deadline, "closed_late").when(
            closed_at.isNull() & (watermark > deadline), "open"
        )
        partitions = transaction.parts_holding(OVERDUE, candidates)
        unchanged_alerts = transaction.read(OVERDUE, partitions).join(
            candidates, "order_id", "left_anti"
        )
        new_alerts = candidates.withColumn("state", state).dropna(subset="state")
        run_parallel_jobs(
            transaction.spark,
            lambda: transaction.replace(
                OVERDUE, unchanged_alerts.unionByName(new_alerts), partitions
            ),
            lambda: transaction.replace(
                IN_TRANSIT,
                candidates.filter(closed_at.isNull() & (watermark <= deadline)),
            ),
        )

    return maintain_tables(trips, location, apply_batch).read(OVERDUE)


def _advance_watermark(transaction: Transaction, batch_df: DataFrame) -> Column:
    """Advance the watermark to the latest `landed_at` seen and return it. It commits atomically with the tables."""
    previous_watermark = lit(transaction.marks.get("clock")).cast("timestamp_ntz")
    [watermark] = batch_df.agg(
        greatest(F.max("landed_at"), previous_watermark).cast("string")
    ).first()
    transaction.marks["clock"] = watermark
    return lit(watermark).cast("timestamp_ntz")


def alert_price_changes(
    feed: DataFrame, items: DataFrame, location: str, tolerance_percent: int = 25
) -> DataFrame:
    """Alert on prices that deviate from the catalog by more than `tolerance_percent`, per file, item and price.

    The catalog keeps no history, so loading such a price would restate every historical order for the item.
    """
    feed_price = col("feed_price")
    catalog_price = col("catalog_price")
    anomalies = (
        feed.filter(F.abs("item_price") <= MAX_COMPARABLE_PRICE)
        .select(
            "file_name",
            "item_id",
            round_to_cents(col("item_price")).alias("feed_price"),
        )
        .join(
            items.select("item_id", col("item_price").alias("catalog_price")), "item_id"
        )
        .filter(
            F.abs(feed_price - catalog_price)
            > F.abs(catalog_price) * (Decimal(tolerance_percent) / 100)
        )
    )
    snapshot = maintain_tables(
        anomalies,
        location,
        apply=lambda transaction, alerts: transaction.append(PRICE_ALERTS, alerts),
        summarize=lambda df: df.groupBy(*df.columns).agg(count("*").alias("row_count")),
    )
    return (
        snapshot.read(PRICE_ALERTS)
        .groupBy(*PRICE_ALERTS.key, catalog_price)
        .agg(F.sum("row_count").alias("row_count"))
    )
