"""Find order lines that will differ between the warehouse and the latest files once all files are loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from orderloom.ingest.ledger import filter_new_files
from orderloom.ingest.merge import PENDING_LINES, split_by_replacement
from orderloom.ingest.validation import validate_rows
from orderloom.operators.joins import matching, prepare_for_skew_join
from orderloom.operators.shares import add_group_totals
from orderloom.schema import ITEMS, LINES, VERSION_COLUMNS
from orderloom.session import narrow_row_tasks
from orderloom.sources.landing import is_data_file
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import read_feed, read_ledger, get_warehouse_snapshot


def quarantine_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each order line with an invalid row in a new file, to show which corrections to request.

    `outcome` is 'covered' if, after the load, the line comes from that file or a later one, 'stale' if it comes from
    an earlier one, and 'missing' if it isn't stored. Pending rows don't count as coverage. `file_name` is the
    latest file with an invalid row for the line.
    """
    stored_version = col("stored")
    invalid_version = col("last_faulty")
    outcome = (
        when(stored_version.isNull(), "missing")
        .when(stored_version < invalid_version, "stale")
        .otherwise("covered")
    )
    new_references = _extract_line_references(
        filter_new_files(read_feed(spark, data_dir), read_ledger(spark, data_dir))
    )
    affected = (
        new_references.filter("faulty").dropna(subset="item_id").groupBy(*LINES.key)
    )
    affected = materialize(
        affected.agg(
            F.max(_version_struct()).alias("last_faulty"),
            count("*").alias("faulty_rows"),
        )
    )
    return affected.join(
        _get_lines_after_load(spark, data_dir, new_references, affected),
        list(LINES.key),
        "left",
    ).select(
        *LINES.key,
        invalid_version["file_name"].alias("file_name"),
        "faulty_rows",
        outcome.alias("outcome")
    )


def dropped_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines missing from their order's latest file. Loads never delete, so the marts still count them.

    All orders are checked, using every order file in the landing folder and the source file of each stored line,
    so the result is the same before and after a load. Lines that no load stores are excluded. `last_file` is null
    for an adopted line that appears in no file. An order is skipped if its latest file has a row without an item.
    """
    feed = read_feed(spark, data_dir)
    with narrow_row_tasks(
        spark,
        feed.count() + get_warehouse_snapshot(spark, data_dir).read(LINES).count(),
    ):
        return materialize(
            _find_dropped_lines(
                spark, data_dir, _extract_line_references(feed.filter(is_data_file()))
            )
        )


def _find_dropped_lines(
    spark: SparkSession, data_dir: str, mentions: DataFrame
) -> DataFrame:
    stored_lines = _get_lines_after_load(
        spark, data_dir, filter_new_files(mentions, read_ledger(spark, data_dir))
    )
    versions = stored_lines.withColumn("seen", col("stored")).unionByName(
        mentions.select(*LINES.key, _version_struct().alias("seen")),
        allowMissingColumns=True,
    )
    last_seen = col("last_seen")
    order_version = col("latest")
    lines = add_group_totals(
        materialize(
            versions.groupBy(*LINES.key).agg(
                F.max("seen").alias("last_seen"), count("stored").alias("stored")
            )
        ),
        ["order_id"],
        F.max(last_seen).alias("latest"),
        F.max(when(col("item_id").isNull(), last_seen)).alias("last_without_item"),
    )
    is_dropped = (
        (col("stored") > 0)
        & (last_seen < order_version)
        & ~order_version.eqNullSafe(col("last_without_item"))
    )
    return lines.filter(is_dropped).select(
        *LINES.key,
        last_seen["file_name"].alias("last_file"),
        order_version["file_name"].alias("dropped_by")
    )


def _version_struct() -> Column:
    return struct(*VERSION_COLUMNS)


def _extract_line_references(df: DataFrame) -> DataFrame:
    """Select the line key, replacement id, version columns and `faulty` flag from feed rows that have an order id."""
    validated_df = validate_rows(df).dropna(subset="order_id")
    return materialize(
        validated_df.select(*LINES.key, "item_replaced_id", *VERSION_COLUMNS, "faulty")
    )


def _get_lines_after_load(
    spark: SparkSession, data_dir: str, new: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Return the lines that would be stored after loading the `new` line references, optionally limited to `orders`.

    `stored` is a struct identifying each line's source file. Its fields are null for an adopted line.
    """
    warehouse = get_warehouse_snapshot(spark, data_dir)
    valid_df = new.filter("NOT faulty").drop("faulty")
    item_ids = prepare_for_skew_join(
        warehouse.read(ITEMS)
        .select("item_id")
        .union(valid_df.select("item_id"))
        .distinct()
    )
    incoming_lines, _ = split_by_replacement(
        valid_df.union(warehouse.read(PENDING_LINES).select(*valid_df.columns)),
        item_ids,
    )
    existing_lines = warehouse.read(
        LINES, None if orders is None else warehouse.parts_holding(LINES, orders)
    )
    lines = incoming_lines.unionByName(existing_lines.select(*incoming_lines.columns))
    lines = lines if orders is None else matching(lines, orders, ["order_id"])
    return lines.groupBy(*LINES.key).agg(F.max(_version_struct()).alias("stored"))
