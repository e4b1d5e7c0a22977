"""Change data capture (CDC) log of each load's order changes, for audits and downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from orderloom.operators.upsert import changed_columns, join_old_and_new
from orderloom.schema import ORDERS, VERSION_COLUMNS, Table, to_ddl
from orderloom.sources.store import Snapshot, Transaction

ORDER_CHANGES = Table(
    "order_changes",
    {
        "warehouse_version": "bigint",
        "order_id": "bigint",
        "change_type": "string",
        "changed_columns": "string",
        "file_name": "string",
        "old_row": f"struct<{to_ddl(ORDERS.columns)}>",
        "new_row": f"struct<{to_ddl(ORDERS.columns)}>",
    },
    key=("warehouse_version", "order_id"),
)


def log_order_changes(
    spark: SparkSession, warehouse_path: str, log_path: str
) -> DataFrame:
    """Append the order changes from all warehouse commits not yet logged, and return the full log.

    The last logged version is committed atomically with the rows, so no change is logged twice. Logging starts
    after the warehouse's first commit, which created or imported the tables.
    """
    transaction = Transaction(spark, log_path)
    latest_version = Snapshot(spark, warehouse_path).version
    for version in range(
        transaction.marks.get("warehouse_version", 1) + 1, latest_version + 1
    ):
        before = Snapshot(spark, warehouse_path, version - 1)
        after = Snapshot(spark, warehouse_path, version)
        partitions = after.parts_changed_since(ORDERS, before)
        if partitions != set():
            changes_df = _diff_orders(
                before.read(ORDERS, partitions), after.read(ORDERS, partitions)
            )
            transaction.append(
                ORDER_CHANGES, changes_df.withColumn("warehouse_version", lit(version))
            )
            transaction.commit(warehouse_version=version)
    return transaction.read(ORDER_CHANGES)


def _diff_orders(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    changed_column_names = changed_columns(ORDERS.values)
    return (
        join_old_and_new(before_df, after_df, ORDERS.key)
        .filter(changed_column_names != "")
        .select(
            "order_id",
            when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            when(old.isNotNull(), changed_column_names).alias("changed_columns"),
            new["file_name"].alias("file_name"),
            old.dropFields(*VERSION_COLUMNS).alias("old_row"),
            new.dropFields(*VERSION_COLUMNS).alias("new_row"),
        )
    )
