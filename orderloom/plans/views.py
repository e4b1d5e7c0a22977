"""Expose an installation's tables as Spark SQL views for ad hoc queries."""

from pyspark.sql import SparkSession

from orderloom.ingest.merge import PENDING_LINES
from orderloom.ingest.quarantine import QUARANTINE
from orderloom.marts.items import ITEMS_MART
from orderloom.marts.orders import ORDERS_MART
from orderloom.plans.repair import RETRACTED
from orderloom.reports.contents import basket_overview, line_overview, order_overview
from orderloom.schema import LEDGER, WAREHOUSE_TABLES
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import Site, Warehouse


def register_views(spark: SparkSession, site: Site) -> None:
    """Register a temporary view named after each table, plus the order, basket and line overviews.

    The views are pinned to the current snapshots and don't reflect later loads.
    """
    warehouse_snapshot = Snapshot(spark, site.warehouse)
    sources = [
        (warehouse_snapshot, [*WAREHOUSE_TABLES, QUARANTINE, PENDING_LINES]),
        (Snapshot(spark, site.ledger), [LEDGER, RETRACTED]),
        (Snapshot(spark, site.orders_mart), [ORDERS_MART]),
        (Snapshot(spark, site.items_mart), [ITEMS_MART]),
    ]
    views = {
        table.name: snapshot.read(table)
        for snapshot, tables in sources
        for table in tables
    }
    warehouse = Warehouse(lambda table: views[table.name])
    views |= {
        overview.__name__: overview(warehouse)
        for overview in (order_overview, basket_overview, line_overview)
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
