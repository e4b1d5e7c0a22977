"""Quarantine for feed rows that fail validation, stored in full so that the source data can be fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, when

from orderloom.ingest.validation import get_rejected_rows
from orderloom.operators.joins import not_matching
from orderloom.schema import FEED, VERSION_COLUMNS, Table, partition_by_period
from orderloom.sources.store import Parts, Transaction

QUARANTINE = Table(
    "quarantine",
    {**FEED.columns, "reasons": "string", "file_part": "string"},
    division=partition_by_period("landed_at", "month"),
    versioned=True,
)

_LINEAGE_COLUMNS = [*VERSION_COLUMNS, "file_part"]


def quarantine_invalid_rows(
    transaction: Transaction, validated_df: DataFrame, months: Parts = None
) -> None:
    """Append invalid rows, including duplicates, from files and file parts that are not already quarantined.

    If `months` is omitted, the partitions are derived from the landing times of the invalid rows.
    """
    invalid_df = get_rejected_rows(validated_df)
    if months is None:
        months = (
            transaction.parts_holding(QUARANTINE, invalid_df)
            if invalid_df.count()
            else set()
        )
    if months != set():
        transaction.append(
            QUARANTINE,
            not_matching(
                invalid_df, transaction.read(QUARANTINE, months), _LINEAGE_COLUMNS
            ),
        )


def count_rows_per_file(counts_df: DataFrame) -> DataFrame:
    """Aggregate validation counts into total (`row_count`) and invalid (`bad_rows`) rows per file."""
    bad_rows = when(col("faulty"), col("row_count")).otherwise(0)
    return counts_df.groupBy("file_name").agg(
        F.sum("row_count").alias("row_count"), F.sum(bad_rows).alias("bad_rows")
    )


def count_rows_per_error(validated_df: DataFrame) -> dict[str, int]:
    """Count rows per 'column:error' label. The schema bounds the size of the collected result."""
    errors_df = get_rejected_rows(validated_df).select(
        explode(split("reasons", ",")).alias("fault")
    )
    return dict(sorted(errors_df.groupBy("fault").count().collect()))
