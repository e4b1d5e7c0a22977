"""Duplicate checks on the feed: files resent under a new name and inconsistently spelled categorical values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from orderloom.functions.cleaning import extract_address_part, hash_columns, nan_to_null
from orderloom.operators.shares import add_group_totals
from orderloom.schema import FEED, VERSION_COLUMNS
from orderloom.sources.landing import is_data_file
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import read_feed

# String columns that are matched exactly when assigning ids, grouping mart rows or flagging service-side cancellations.
CATEGORICAL_COLUMNS = [
    "payment_type",
    "item_category",
    "order_cancellation_reason",
    "delivery_city",
]


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order file's total rows and its distinct new rows, which appear in no earlier file.

    A file with no new rows is flagged as `resent`. Loading it would revert corrections received since the original.
    Files that the loader ignores are excluded, so the only loadable copy is never flagged.
    """
    feed = nan_to_null(read_feed(spark, data_dir).filter(is_data_file()))
    first_file = F.min(struct(*VERSION_COLUMNS))["file_name"].alias("file_name")
    first_occurrences = feed.groupBy(hash_columns(*FEED.columns)).agg(first_file)
    return (
        feed.groupBy("file_name")
        .agg(count("*").alias("row_count"))
        .join(
            first_occurrences.groupBy("file_name").agg(count("*").alias("new_rows")),
            "file_name",
            "left",
        )
        .fillna({"new_rows": 0})
        .withColumn("resent", col("new_rows") == 0)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ from their most frequent spelling only in case, whitespace or Unicode form.

    These variants split one value's aggregates across several groups.
    """
    row_count = col("row_count")
    spelling = col("spelling")
    spellings = (
        read_feed(spark, data_dir)
        .withColumn("delivery_city", extract_address_part("address_text", 1))
        .unpivot([], CATEGORICAL_COLUMNS, "column_name", "spelling")
        .dropna()
        .groupBy("column_name", spelling)
        .agg(count("*").alias("row_count"))
        .withColumn(
            "name",
            collate(trim(regexp_replace(spelling, r"[\s\p{Z}]+", " ")), "UNICODE_CI"),
        )
    )
    mode = min_by(spelling, struct(-row_count, spelling)).alias("usual_spelling")
    return (
        add_group_totals(
            materialize(spellings),
            ["column_name", "name"],
            mode,
            F.max(row_count).alias("usual_rows"),
        )
        .filter(spelling != col("usual_spelling"))
        .select("column_name", spelling, row_count, "usual_spelling", "usual_rows")
    )
