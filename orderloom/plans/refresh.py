"""End-to-end refresh from landing files to both marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from orderloom.functions.money import sum_to_cents
from orderloom.plans.load import load_new_files
from orderloom.plans.marts import rebuild_items_mart, rebuild_orders_mart
from orderloom.session import run_parallel_jobs
from orderloom.sources.lock import run_lock
from orderloom.sources.tables import Site


def refresh(spark: SparkSession, site: Site) -> DataFrame:
    """Load new files, rebuild both marts from the resulting warehouse version and return their daily totals.

    A concurrent refresh of the same site raises AlreadyRunning. Unreadable files don't block the rebuild, but
    cause an OSError once the marts are built.
    """
    with run_lock(spark, site.warehouse, "refresh"):
        report = load_new_files(spark, site.landing, site.warehouse, site.ledger)
        orders_mart, items_mart = run_parallel_jobs(
            spark,
            lambda: rebuild_orders_mart(
                spark, site.warehouse, site.orders_mart, report.warehouse_version
            ),
            lambda: rebuild_items_mart(
                spark, site.warehouse, site.items_mart, report.warehouse_version
            ),
        )
    if report.failed_files:
        raise OSError(
            f"the marts lack these files, which can't be read: {', '.join(report.failed_files)}"
        )
    return compute_daily_totals(orders_mart, items_mart)


def compute_daily_totals(orders_mart: DataFrame, items_mart: DataFrame) -> DataFrame:
    """Compute each mart's row count and main metric sums per date, as control totals for a run."""
    store_metrics = orders_mart.select(
        "dt",
        lit(1).alias("store_row"),
        "orders_created",
        "turnover",
        "revenue",
        "profit",
    )
    item_metrics = items_mart.select(
        col("created_date").alias("dt"),
        lit(1).alias("item_row"),
        "items_qty_net",
        "revenue_after_order_discount",
    )
    return (
        store_metrics.unionByName(item_metrics, allowMissingColumns=True)
        .groupBy("dt")
        .agg(
            count("store_row").alias("store_rows"),
            zeroifnull(F.sum("orders_created")).alias("orders_created"),
            *(
                sum_to_cents(name).alias(name)
                for name in ("turnover", "revenue", "profit")
            ),
            count("item_row").alias("item_rows"),
            *(
                sum_to_cents(name).alias(name)
                for name in ("items_qty_net", "revenue_after_order_discount")
            ),
        )
    )
