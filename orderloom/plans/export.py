"""Warehouse export for downstream consumers: key-sorted Parquet files, with order data partitioned by month."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, input_file_name, lit, regexp_extract

from orderloom.operators.counts import count_rows_by_name
from orderloom.schema import ORDERS, WAREHOUSE_TABLES, PartitionSpec, Table
from orderloom.session import map_concurrently
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import Snapshot, Transaction
from orderloom.sources.tables import Warehouse, open_warehouse

MANIFEST = Table(
    "manifest",
    {
        "table_name": "string",
        "period": "string",
        "row_count": "bigint",
        "min_id": "bigint",
        "max_id": "bigint",
    },
    key=("table_name", "period"),
)


class IncompleteExportError(RuntimeError):
    """Raised when the row counts of the exported files don't match the warehouse."""


def get_export_table(table: Table) -> Table:
    """Return the export definition of a warehouse table: unversioned and partitioned by period."""
    return replace(table, division=PartitionSpec("period", "period"), versioned=False)


def export_warehouse(
    spark: SparkSession, warehouse_path: str, target_path: str
) -> DataFrame:
    """Export all nine tables and return the manifest: row count and id range per table and period.

    The manifest is built from the written files and reconciled with the warehouse. The previous export at
    `target_path` is replaced only if the row counts match.
    """
    source = open_warehouse(spark, warehouse_path)
    transaction = Transaction(spark, target_path)
    map_concurrently(
        spark,
        lambda table: transaction.replace(
            get_export_table(table), _add_period(source, table)
        ),
        WAREHOUSE_TABLES,
    )
    transaction.replace(MANIFEST, _build_manifest(transaction))

    expected_counts = count_rows_by_name(
        {table.name: source[table] for table in WAREHOUSE_TABLES}
    )
    written_counts = dict(
        transaction.read(MANIFEST).groupBy("table_name").sum("row_count").collect()
    )
    if mismatched_tables := [
        name
        for name, count in expected_counts.items()
        if written_counts.get(name, 0) != count
    ]:
        raise IncompleteExportError(
            f"row counts differ for {', '.join(mismatched_tables)}"
        )
    return transaction.commit().read(MANIFEST)


def export_warehouse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse in `data_dir` to scratch space and return the manifest."""
    return export_warehouse(spark, data_dir, new_scratch_path(spark, "export"))


def _add_period(source: Warehouse, table: Table) -> DataFrame:
    month = date_format("created_at", "yyyy-MM").alias("period")
    if table is ORDERS:
        return source.orders.select("*", month)
    if "order_id" in table.parents:
        with_period = source[table].join(
            source.orders.select("order_id", month), "order_id", "left"
        )
        return with_period.fillna({"period": "unknown"})
    return source[table].withColumn("period", lit("all"))


def _build_manifest(export: Snapshot) -> DataFrame:
    id_dfs = [
        export.read(get_export_table(table)).select(
            lit(table.name).alias("table_name"),
            input_file_name().alias("path"),
            col(table.key[0]).alias("id"),
        )
        for table in WAREHOUSE_TABLES
    ]
    return (
        reduce(DataFrame.union, id_dfs)
        .groupBy("table_name", "path")
        .agg(
            F.count("*").alias("rows"),
            F.min("id").alias("least"),
            F.max("id").alias("greatest"),
        )
        .groupBy(
            "table_name",
            regexp_extract("path", "/period=([^/]+)/[^/]+$", 1).alias("period"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("least").alias("min_id"),
            F.max("greatest").alias("max_id"),
        )
    )
