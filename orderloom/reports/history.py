"""Change history of the dimension attributes that each load overwrites: phones, addresses, titles and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from orderloom.ingest.validation import drop_invalid_rows
from orderloom.operators.series import build_validity_periods
from orderloom.operators.upsert import greatest_per_key
from orderloom.schema import VERSION_COLUMNS
from orderloom.sources.landing import is_data_file
from orderloom.sources.tables import read_feed

# Maps each tracked attribute to its entity's key column.
ATTRIBUTE_KEY_COLUMNS = {
    "user_phone": "user_id",
    "driver_phone": "driver_id",
    "store_address": "store_id",
    "item_title": "item_id",
    "item_category": "item_id",
}


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity periods for buyer, courier, store and item attributes.

    Only rows that the loader accepts are used. Each day takes the value from its last order, with ties broken by the
    latest file. Each period ends when the next starts, and the last is open-ended. This supports point-in-time
    lookups, such as the city a store was in when an order was placed.
    """
    attributes = [
        struct(
            lit(name).alias("attribute"),
            col(key_column).alias("owner_id"),
            col(name).alias("value"),
        )
        for name, key_column in ATTRIBUTE_KEY_COLUMNS.items()
    ]
    sort_keys = ["created_at", *VERSION_COLUMNS]
    valid_df = drop_invalid_rows(read_feed(spark, data_dir).filter(is_data_file()))
    values = valid_df.select(
        inline(array(*attributes)),
        col("created_at").cast("date").alias("day"),
        *sort_keys
    )
    daily = greatest_per_key(
        values, ["owner_id", "attribute", "day"], [*sort_keys, "value"]
    )
    periods = build_validity_periods(daily, ["owner_id", "attribute"], "day", "value")
    return periods.withColumnRenamed("previous", "previous_value")
