"""Turnover and revenue per store and day, updated incrementally as new files and corrections arrive.

Both tables are append-only, so each micro-batch writes only its own changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from orderloom.functions.money import (
    EXACT_DECIMAL_TYPE,
    exact_sum,
    discount_factor,
    round_to_cents,
)
from orderloom.functions.orders import is_paid, net_quantity
from orderloom.ingest.validation import drop_invalid_rows, cast_to_decimals
from orderloom.operators.joins import matching
from orderloom.operators.upsert import greatest_per_key
from orderloom.schema import (
    VERSION_COLUMNS,
    Table,
    partition_by_id_range,
    partition_by_period,
)
from orderloom.session import run_parallel_jobs
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Snapshot, Transaction
from orderloom.streaming.runner import append_with_compaction, maintain_tables

# The order line versions applied to the totals so far. The current one is the greatest, ordered by the value columns.
COUNTED_LINES = Table(
    "counted_lines",
    {
        "order_id": "bigint",
        "item_id": "bigint",
        **VERSION_COLUMNS,
        "created_at": "timestamp_ntz",
        "store_id": "bigint",
        "paid_at": "timestamp_ntz",
        "amount": EXACT_DECIMAL_TYPE,
    },
    key=("order_id", "item_id"),
    division=partition_by_id_range("order_id"),
)

# Per-batch deltas for each store and day. Amounts are stored unrounded so that retractions cancel out exactly.
STORE_DAY_REVENUE = Table(
    "store_day_revenue",
    {
        "dt": "date",
        "store_id": "bigint",
        "order_count": "bigint",
        "turnover": EXACT_DECIMAL_TYPE,
        "revenue": EXACT_DECIMAL_TYPE,
    },
    key=("dt", "store_id"),
    division=partition_by_period("dt", "month"),
)


def track_store_revenue(feed: DataFrame, location: str) -> DataFrame:
    """Sum valid order lines at their feed prices. A newer version of a line retracts the previous version's amount."""
    amount = (
        net_quantity()
        * col("item_price")
        * discount_factor("item_discount")
        * discount_factor("order_discount")
    )
    lines = cast_to_decimals(drop_invalid_rows(feed)).withColumn("amount", amount)
    snapshot = maintain_tables(
        lines.select(*COUNTED_LINES.columns),
        location,
        _apply_batch,
        summarize=_deduplicate_lines,
    )
    return read_current_revenue(snapshot)


def read_current_revenue(snapshot: Snapshot) -> DataFrame:
    """Return the totals per store and day as of the snapshot's last committed micro-batch."""
    totals = _compute_net_changes(snapshot.read(STORE_DAY_REVENUE)).filter(
        col("order_count") > 0
    )
    return totals.withColumns(
        {name: round_to_cents(col(name)) for name in ("turnover", "revenue")}
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return greatest_per_key(lines, COUNTED_LINES.key, COUNTED_LINES.values)


def _apply_batch(transaction: Transaction, arrived: DataFrame) -> None:
    """Append the micro-batch's line versions and revenue deltas.

    All lines of the affected orders are reprocessed, because order counts are only additive over complete orders.
    """
    partitions = transaction.parts_holding(COUNTED_LINES, arrived)
    existing_lines = materialize(
        _deduplicate_lines(
            matching(transaction.read(COUNTED_LINES, partitions), arrived, ["order_id"])
        )
    )
    merged_lines = materialize(_deduplicate_lines(existing_lines.unionByName(arrived)))
    retractions = _compute_store_day_totals(existing_lines).withColumns(
        {name: 0 - col(name) for name in STORE_DAY_REVENUE.values}
    )
    changes = _compute_net_changes(
        _compute_store_day_totals(merged_lines).union(retractions)
    )
    run_parallel_jobs(
        transaction.spark,
        lambda: append_with_compaction(
            transaction,
            COUNTED_LINES,
            merged_lines.exceptAll(existing_lines),
            _deduplicate_lines,
        ),
        lambda: append_with_compaction(
            transaction, STORE_DAY_REVENUE, changes, _compute_net_changes
        ),
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    net_changes = changes.groupBy(*STORE_DAY_REVENUE.key).agg(
        *(F.sum(name).alias(name) for name in STORE_DAY_REVENUE.values)
    )
    return net_changes.filter(
        " OR ".join(f"{name} != 0" for name in STORE_DAY_REVENUE.values)
    )


def _compute_store_day_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(col("created_at").cast("date").alias("dt"), "store_id").agg(
        count_distinct("order_id").alias("order_count"),
        exact_sum("amount").alias("turnover"),
        exact_sum(when(is_paid(), col("amount")).otherwise(0)).alias("revenue"),
    )
