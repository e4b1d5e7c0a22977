"""Command-line interface with one subcommand per job, for use with cron or any other scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import get_queries_by_name, parse_parameters
from orderloom.ingest.change_log import log_order_changes
from orderloom.plans import marts
from orderloom.plans.export import export_warehouse
from orderloom.plans.load import load_new_files, list_new_files, set_partition_size
from orderloom.plans.publish import (
    configured_database,
    publish_marts,
    publish_to_database,
)
from orderloom.plans.refresh import refresh
from orderloom.plans.repair import reload_changed_files, retract_files
from orderloom.plans.retention import superseded_folders
from orderloom.plans.views import register_views
from orderloom.plans.wide_files import write_wide_file
from orderloom.quality.audit import audit_warehouse
from orderloom.quality.loaded import verify_loaded_files
from orderloom.reports.contents import compute_table_sizes
from orderloom.schema import ITEMS, STORES, PartitionSize
from orderloom.session import build_session
from orderloom.sources.archive import archive_new_files, stream_archive
from orderloom.sources.landing import Landing
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import (
    Site,
    Warehouse,
    get_ledger_snapshot,
    open_warehouse,
    get_warehouse_snapshot,
)
from orderloom.streaming import activity, alerts, distinct, revenue, sessions, status
from orderloom.streaming.load import stream_new_files

# Maps each stream name to its job, followed by the warehouse tables it uses for lookups.
STREAMS = {
    "active-couriers": (activity.count_active_couriers, STORES),
    "buyer-sessions": (sessions.track_buyer_sessions,),
    "daily-reach": (activity.estimate_daily_reach,),
    "hourly-orders": (activity.count_hourly_orders,),
    "order-status": (status.track_order_status,),
    "overdue-deliveries": (alerts.alert_overdue_deliveries,),
    "price-alerts": (alerts.alert_price_changes, ITEMS),
    "store-revenue": (revenue.track_store_revenue,),
    "unique-rows": (distinct.pass_unique_rows,),
}

OUTPUT_HELP = (
    "new folder to write the result to as Parquet; without it, the first rows are shown"
)


def adopt(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """Initialize the warehouse and the ledger from a directory of plain Parquet tables."""
    get_warehouse_snapshot(spark, args.tables).branch(site.warehouse)
    get_ledger_snapshot(spark, args.tables).branch(site.ledger)


def load(spark: SparkSession, site: Site, args: argparse.Namespace) -> str | None:
    """Load new order files into the nine tables."""
    locations = (
        Landing(site.landing, stated_times=args.restored),
        site.warehouse,
        site.ledger,
    )
    if args.files_per_batch:
        failed_files = stream_new_files(spark, *locations, args.files_per_batch)
    else:
        failed_files = load_new_files(
            spark, *locations, args.strict, args.files_per_group
        ).failed_files
    return (
        f"{'stopped at' if args.strict else 'could not read'} {', '.join(failed_files)}"
        if failed_files
        else None
    )


def part_size(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """Set the id range size for partitioning and the maximum number of partitions per table."""
    set_partition_size(
        spark, site.warehouse, PartitionSize(args.ids_per_range, args.max_parts)
    )


def reload(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """Reload files that were modified after loading, and show the resulting changes."""
    _write_or_show(
        reload_changed_files(spark, site.landing, site.warehouse, site.ledger),
        args.output,
    )


def retract(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """Roll back files that were loaded by mistake, and show the resulting changes."""
    _write_or_show(
        retract_files(spark, site.landing, site.warehouse, site.ledger, args.files),
        args.output,
    )


def verify(spark: SparkSession, site: Site, args: argparse.Namespace) -> str | None:
    """Check that the warehouse contains the keys of all loaded files, and write missing keys to <root>/audit."""
    missing_df = verify_loaded_files(spark, args.root, site.audit).filter(
        "missing_keys > 0"
    )
    file_names = sorted({name for [name] in missing_df.select("file_name").collect()})
    return (
        f"the warehouse lacks keys of {', '.join(file_names)}" if file_names else None
    )


def wide_file(spark: SparkSession, _: Site, args: argparse.Namespace) -> None:
    """Join the nine tables back into a wide order file."""
    print(write_wide_file(spark, args.root, args.target))


def orders_mart(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """Rebuild the orders mart, or incrementally merge the store-days that changed."""
    job = marts.update_orders_mart if args.incremental else marts.rebuild_orders_mart
    job(spark, site.warehouse, site.orders_mart)


def items_mart(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """Rebuild the items mart, or backfill a date range."""
    if args.dates:
        marts.backfill_items_mart(spark, site.warehouse, site.items_mart, *args.dates)
    else:
        marts.rebuild_items_mart(spark, site.warehouse, site.items_mart)


def refresh_all(spark: SparkSession, site: Site, _: argparse.Namespace) -> None:
    """Load new files, then rebuild both marts."""
    refresh(spark, site)


def show_status(spark: SparkSession, site: Site, _: argparse.Namespace) -> None:
    """Show the warehouse version, the number of pending files, and the size of each table."""
    warehouse = Snapshot(spark, site.warehouse)
    pending_files = list_new_files(spark, site.landing, Snapshot(spark, site.ledger))
    print(f"version {warehouse.version}, {len(pending_files)} files waiting")
    compute_table_sizes(Warehouse(warehouse.read)).show(truncate=False)


def log_changes(spark: SparkSession, site: Site, _: argparse.Namespace) -> None:
    """Append the order changes loaded since the last run to <root>/order_changes."""
    log_order_changes(spark, site.warehouse, site.order_changes)


def audit(spark: SparkSession, site: Site, args: argparse.Namespace) -> str | None:
    """Check all key and not-null constraints, and write the results to <root>/audit."""
    result = audit_warehouse(spark, args.root, site.audit)
    return None if result.passed else f"the audit failed: {result.violations}"


def export(spark: SparkSession, _: Site, args: argparse.Namespace) -> None:
    """Export the warehouse as key-sorted Parquet files, with order data partitioned by month."""
    export_warehouse(spark, args.root, args.target)


def publish(spark: SparkSession, site: Site, args: argparse.Namespace) -> str | None:
    """Publish the nine tables, or the marts, to the database at ORDERLOOM_JDBC_URL."""
    if not (database := configured_database()):
        return "ORDERLOOM_JDBC_URL is not set"
    if args.marts:
        print(publish_marts(spark, site, database))
    else:
        database = replace(database, foreign_keys=args.foreign_keys)
        publish_to_database(spark, args.root, database, args.since).show(truncate=False)
    return None


def stream(spark: SparkSession, site: Site, args: argparse.Namespace) -> str | None:
    """Update a stream's tables in <root>/streams/<name> with new files from the landing directory."""
    unreadable_files = archive_new_files(spark, site.landing, site.archive)
    feed_df = stream_archive(spark, site.archive, args.files_per_batch)
    job, *lookups = STREAMS[args.name]
    warehouse = open_warehouse(spark, args.root)
    _write_or_show(
        job(
            feed_df,
            *(warehouse[table] for table in lookups),
            f"{site.streams}/{args.name}",
        ),
        args.output,
    )
    return f"could not read {', '.join(unreadable_files)}" if unreadable_files else None


def query(spark: SparkSession, _: Site, args: argparse.Namespace) -> None:
    """Run a check, report or model by name."""
    job = get_queries_by_name()[args.name]
    _write_or_show(
        job(spark, args.root, **parse_parameters(job, args.parameters)), args.output
    )


def sql(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the warehouse, the quarantine, the ledger and the marts."""
    register_views(spark, site)
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def superseded(spark: SparkSession, site: Site, args: argparse.Namespace) -> None:
    """List the directories referenced only by old versions of the installation's tables."""
    for folder in superseded_folders(spark, site, args.keep):
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="A Spark warehouse for retail delivery orders."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, choices: Mapping[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"{choice}: {inspect.getdoc(fn).splitlines()[0]}"
            for choice, fn in (choices or {}).items()
        )
        help_kwargs = {
            "help": job.__doc__,
            "description": job.__doc__,
            "epilog": epilog,
        }
        sub = subparsers.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_kwargs
        )
        sub.add_argument("root", help="the installation's folder")
        sub.set_defaults(job=job)
        return sub

    add_command("adopt", adopt).add_argument(
        "tables", help="folder of <table>.parquet files"
    )
    sub = add_command("part-size", part_size)
    sub.add_argument("ids_per_range", type=int)
    sub.add_argument(
        "max_parts", type=int, nargs="?", default=PartitionSize().max_parts
    )

    sub = add_command("load", load)
    sub.add_argument(
        "--files-per-group",
        type=int,
        default=200,
        metavar="N",
        help="record progress every N files",
    )
    sub.add_argument(
        "--restored",
        action="store_true",
        help="date rows by the files' own column landed_at",
    )
    mode = sub.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="stop at the first file with a faulty row"
    )
    mode.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="run as a stream, N files at a time",
    )

    add_command("reload", reload).add_argument("--output", help=OUTPUT_HELP)
    sub = add_command("retract", retract)
    sub.add_argument("files", nargs="+", help="names within the landing folder")
    sub.add_argument("--output", help=OUTPUT_HELP)

    add_command("orders-mart", orders_mart).add_argument(
        "--incremental", action="store_true"
    )
    add_command("items-mart", items_mart).add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    add_command("refresh", refresh_all)
    add_command("status", show_status)
    add_command("log-changes", log_changes)
    add_command("audit", audit)
    add_command("verify", verify)
    add_command("export", export).add_argument("target")
    add_command("wide-file", wide_file).add_argument("target")

    sub = add_command("publish", publish)
    sub.add_argument(
        "--foreign-keys",
        action="store_true",
        help="create missing tables with their foreign keys",
    )
    scope = sub.add_mutually_exclusive_group()
    scope.add_argument(
        "--marts", action="store_true", help="replace both marts instead"
    )
    scope.add_argument(
        "--since",
        type=int,
        default=0,
        metavar="VERSION",
        help="send only rows changed since then",
    )

    sub = add_command(
        "stream", stream, choices={name: job for name, (job, *_) in STREAMS.items()}
    )
    sub.add_argument("name", choices=STREAMS, metavar="name")
    sub.add_argument("--files-per-batch", type=int, metavar="N")
    sub.add_argument("--output", help=OUTPUT_HELP)

    sub = add_command("query", query, choices=get_queries_by_name())
    sub.add_argument("name", choices=get_queries_by_name(), metavar="name")
    sub.add_argument(
        "parameters",
        nargs="*",
        metavar="parameter=value",
        help="such as cutoff=2025-03-01",
    )
    sub.add_argument("--output", help=OUTPUT_HELP)

    sub = add_command("sql", sql)
    sub.add_argument("statement")
    sub.add_argument("--output", help=OUTPUT_HELP)

    add_command("superseded", superseded).add_argument(
        "--keep", type=int, default=30, help="versions to keep readable"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> str | None:
    """Run one command. Return an error message for `sys.exit`, or None on success."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        return args.job(spark, Site.under(args.root), args)
