"""Reconcile the warehouse against the files marked as loaded in the ledger, which later loads never recheck."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from orderloom.ingest.merge import LOOKUP_TABLES, split_by_replacement
from orderloom.ingest.validation import to_warehouse_schema, drop_invalid_rows
from orderloom.schema import LINES, WAREHOUSE_TABLES, Table
from orderloom.sources.landing import is_data_file
from orderloom.sources.scratch import materialize, new_scratch_path
from orderloom.sources.store import Transaction
from orderloom.sources.tables import Warehouse, open_warehouse, read_feed, read_ledger

MISSING_KEYS = Table(
    "missing_keys",
    {"file_name": "string", "table_name": "string", "key_text": "string"},
)


def verify_loaded_files(
    spark: SparkSession, data_dir: str, findings: str | None = None
) -> DataFrame:
    """Count the keys that are missing, match or have different values in the warehouse, per loaded file and table.

    A later file may explain a mismatch, but a missing key is always an error. Missing keys are written to the
    `missing_keys` table at `findings`, which defaults to scratch space.
    """
    # Read the ledger first so that a concurrent load can't add files that the warehouse snapshot lacks.
    ledger = read_ledger(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir)
    loaded_df = (
        read_feed(spark, data_dir)
        .filter(is_data_file())
        .join(ledger, "file_name", "left_semi")
    )
    valid_df = materialize(to_warehouse_schema(drop_invalid_rows(loaded_df)))
    table_outcomes = (
        _get_load_outcomes(valid_df, warehouse, table)
        for table in WAREHOUSE_TABLES
        if table.versioned
    )
    outcomes_df = materialize(reduce(DataFrame.union, table_outcomes))

    transaction = Transaction(spark, findings or new_scratch_path(spark, "findings"))
    transaction.replace(MISSING_KEYS, outcomes_df.filter(col("outcome") == "missing"))
    transaction.commit()
    counts = (
        count_if(col("outcome") == name).alias(f"{name}_keys")
        for name in ("missing", "equal", "differing")
    )
    return outcomes_df.groupBy("file_name", "table_name").agg(
        count("*").alias("key_count"), *counts
    )


def _get_load_outcomes(df: DataFrame, warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the load outcome for each file and table key. Payment types and categories are compared by name."""
    target_df, value_columns, key = warehouse[table], table.values, list(table.key)
    if table in LOOKUP_TABLES:
        id_column, name_column = LOOKUP_TABLES[table].columns
        target_df = target_df.join(warehouse[LOOKUP_TABLES[table]], id_column, "left")
        value_columns = [
            name_column if column == id_column else column for column in value_columns
        ]
    if table is LINES:
        df, _ = split_by_replacement(df, warehouse.items.select("item_id"))

    source_df = df.select("file_name", *key, *value_columns).distinct()
    joined_df = source_df.join(
        target_df.select(*key, struct(*value_columns).alias("stored")), key, "left"
    )
    per_key = joined_df.groupBy("file_name", *key).agg(
        F.max(struct(*value_columns) == col("stored")).alias("equal")
    )
    is_missing = col("equal").isNull()
    return per_key.select(
        "file_name",
        lit(table.name).alias("table_name"),
        when(is_missing, concat_ws(":", *key)).alias("key_text"),
        when(is_missing, "missing")
        .when(col("equal"), "equal")
        .otherwise("differing")
        .alias("outcome"),
    )
