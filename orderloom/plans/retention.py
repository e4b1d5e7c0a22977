"""Find an installation's obsolete folders. Deleting them is left to its retention policy."""

from pyspark.sql import SparkSession

from orderloom.sources.filesystem import Folder
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import Site


def superseded_folders(
    spark: SparkSession, site: Site, keep_versions: int
) -> list[str]:
    """Return the folders not referenced by the last `keep_versions` versions of their location.

    The orders mart update and the change log diff the warehouse against the version they last processed, so
    that version and all later ones are also retained.
    """
    stream_locations = [
        f"{site.streams}/{name}" for name in Folder(spark, site.streams).names()
    ]
    last_processed = [
        Snapshot(spark, path).marks.get("warehouse_version")
        for path in (site.orders_mart, site.order_changes)
    ]
    locations = [
        site.warehouse,
        site.ledger,
        site.orders_mart,
        site.items_mart,
        site.order_changes,
        site.audit,
    ]

    folders = []
    for location in locations + stream_locations:
        snapshot = Snapshot(spark, location)
        required_versions = [snapshot.version - keep_versions + 1]
        if location == site.warehouse:
            required_versions += [version for version in last_processed if version]
        folders += snapshot.superseded_folders(keep_from=min(required_versions))
    return folders
