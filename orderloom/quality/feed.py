"""Data quality reports for profiling landed rows before they are loaded."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    datediff,
    inline,
    isnan,
    lit,
    trim,
    when,
)

from orderloom.functions.cleaning import (
    hash_columns,
    nan_to_null,
    normalize_negative_zero,
)
from orderloom.functions.orders import replacement_id
from orderloom.ingest.ledger import read_new_rows
from orderloom.ingest.validation import validate_rows
from orderloom.operators.dictionary import get_min_id_per_name
from orderloom.operators.ordered import number_rows
from orderloom.schema import (
    COURIERS,
    DELIVERIES,
    FEED,
    ITEMS,
    LINES,
    ORDERS,
    STORES,
    USERS,
    Table,
)
from orderloom.session import run_parallel_jobs
from orderloom.sources.frames import create_small_df
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse, read_feed, read_listing

# The non-key feed columns loaded into each keyed table.
FEED_VALUE_COLUMNS = {
    USERS: ["user_phone"],
    COURIERS: ["driver_phone"],
    STORES: ["store_address"],
    ITEMS: ["item_title", "item_category", "item_price"],
    LINES: LINES.values,
    DELIVERIES: DELIVERIES.values,
    ORDERS: [*(name for name in ORDERS.values if name in FEED.columns), "payment_type"],
}

# The parent table referenced by each id column in the feed.
ID_PARENT_TABLES = {
    "order_id": ORDERS,
    "user_id": USERS,
    "driver_id": COURIERS,
    "store_id": STORES,
    "item_id": ITEMS,
    "item_replaced_id": ITEMS,
}


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs, blank strings, exact distinct values and not-null violations for each feed column."""
    feed = read_feed(spark, data_dir)
    profiles = [
        _profile_columns(feed, data_type)
        for data_type in dict.fromkeys(FEED.columns.values())
    ]
    required_flags = [(name, name in FEED.required) for name in FEED.columns]
    columns_df = create_small_df(
        spark, {"column_name": "string", "required": "boolean"}, required_flags
    )
    violations = when(col("required"), col("null_rows") + col("nan_rows")).otherwise(0)
    profile = columns_df.join(reduce(DataFrame.union, profiles), "column_name", "left")
    return profile.fillna(0).withColumn("violations", violations)


def _profile_columns(feed: DataFrame, data_type: str) -> DataFrame:
    """Profile all columns of one data type in a single pass by unpivoting them to (column, value) pairs."""
    column_names = [name for name in FEED.columns if FEED.columns[name] == data_type]
    value, row_count = col("value"), col("count")
    is_nan = isnan(value) if data_type == "double" else lit(False)
    is_blank = trim(value) == "" if data_type == "string" else lit(False)
    value_counts = (
        feed.unpivot([], column_names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count)).alias("null_rows"),
        F.sum(when(is_nan, row_count)).alias("nan_rows"),
        F.sum(when(is_blank, row_count)).alias("blank_rows"),
        count_if(value.isNotNull() & ~is_nan).alias("distinct_values"),
    )


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys with conflicting values, and flag conflicts within a single file."""
    feed = nan_to_null(read_feed(spark, data_dir))
    key = ["table_name", "key_text"]
    key_versions = materialize(
        reduce(
            DataFrame.union,
            (_get_key_versions(feed, *entry) for entry in FEED_VALUE_COLUMNS.items()),
        )
    )
    version_counts = (
        key_versions.select(*key, "version")
        .distinct()
        .groupBy(*key)
        .agg(count("*").alias("versions"))
    )
    per_file = key_versions.join(
        materialize(version_counts.filter("versions > 1")), key
    ).groupBy(*key, "versions", "file_name")
    return (
        per_file.count()
        .groupBy(*key, "versions")
        .agg(count("*").alias("file_count"), (F.max("count") > 1).alias("within_file"))
    )


def _get_key_versions(
    feed: DataFrame, table: Table, value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per table key, file and `version`, which is a hash of the value columns."""
    distinct_df = (
        feed.dropna(subset=list(table.key))
        .select(*table.key, "file_name", *value_columns)
        .distinct()
    )
    key_exprs = [
        lit(table.name).alias("table_name"),
        concat_ws(":", *table.key).alias("key_text"),
    ]
    return distinct_df.select(
        *key_exprs, "file_name", hash_columns(*value_columns).alias("version")
    )


def feed_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that are already stored, supplied by the load or unresolved, per id column of the new files."""
    warehouse = open_warehouse(spark, data_dir)
    df = validate_rows(read_new_rows(spark, data_dir))
    df = df.withColumns(
        {"item_replaced_id": replacement_id(), "accepted": ~col("faulty")}
    )
    column = col("column_name")

    # Items and their replacements share a parent table, so group by parent first and split by role afterwards.
    parent_map = create_map(
        *(
            lit(text)
            for name, table in ID_PARENT_TABLES.items()
            for text in (name, table.name)
        )
    )
    references = df.unpivot(
        "accepted", list(ID_PARENT_TABLES), "column_name", "id"
    ).dropna(subset="id")
    stored_ids = [
        warehouse[table].select(
            lit(table.name).alias("parent"), col(table.key[0]).alias("id")
        )
        for table in dict.fromkeys(ID_PARENT_TABLES.values())
    ]
    is_replacement = column == "item_replaced_id"
    id_stats = (
        references.withColumn("parent", parent_map[column])
        .unionByName(reduce(DataFrame.union, stored_ids), allowMissingColumns=True)
        .groupBy("parent", "id")
        .agg(
            bool_or(column.isNull()).alias("stored"),
            (count_if(col("accepted") & ~is_replacement) > 0).alias("supplied"),
            count_if(~is_replacement).alias("own"),
            count_if(is_replacement).alias("replacement"),
        )
    )
    is_unresolved = ~col("stored") & ~col("supplied")
    counts = (
        id_stats.unpivot(
            ["parent", "stored", "supplied"], ["own", "replacement"], "role", "rows"
        )
        .filter(col("rows") > 0)
        .groupBy("parent", "role")
        .agg(
            count("*").alias("id_count"),
            count_if("stored").alias("stored"),
            count_if(~col("stored") & col("supplied")).alias("supplied"),
            count_if(is_unresolved).alias("unresolved"),
            F.sum(when(is_unresolved, col("rows"))).alias("unresolved_rows"),
        )
    )
    columns_df = create_small_df(
        spark,
        {"column_name": "string", "parent": "string", "role": "string"},
        [
            (name, table.name, "own" if name in table.key else "replacement")
            for name, table in ID_PARENT_TABLES.items()
        ],
    )
    return (
        columns_df.join(counts, ["parent", "role"], "left")
        .drop("parent", "role")
        .fillna(0)
    )


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed file's rows, distinct rows, and distinct keys per warehouse table."""
    feed = normalize_negative_zero(read_feed(spark, data_dir))

    def select_distinct(*columns: str) -> DataFrame:
        return materialize(feed.select("file_name", *columns).distinct())

    # All keys can be counted from two deduplicated projections, each much smaller than the feed.
    lines, deliveries = run_parallel_jobs(
        spark,
        lambda: select_distinct(*LINES.key, "item_category"),
        lambda: select_distinct(*DELIVERIES.key, "user_id", "store_id", "payment_type"),
    )
    key_sources = {
        "user_count": (deliveries, ["user_id"]),
        "driver_count": (deliveries, ["driver_id"]),
        "store_count": (deliveries, ["store_id"]),
        "order_count": (deliveries, ["order_id"]),
        "item_count": (lines, ["item_id"]),
        "payment_type_count": (deliveries, ["payment_type"]),
        "category_count": (lines, ["item_category"]),
        "line_count": (lines, LINES.key),
        "delivery_count": (deliveries, DELIVERIES.key),
    }
    metric_dfs = {
        "row_count": feed,
        "distinct_rows": feed.select(
            "file_name", hash_columns(*FEED.columns).alias("digest")
        ).distinct(),
        **{
            name: df.select("file_name", *key).dropna().distinct()
            for name, (df, key) in key_sources.items()
        },
    }
    tagged_dfs = (
        df.select("file_name", lit(name).alias("of")) for name, df in metric_dfs.items()
    )
    per_file = reduce(DataFrame.union, tagged_dfs).groupBy("file_name")
    counts = per_file.agg(
        *(count_if(col("of") == name).alias(name) for name in metric_dfs)
    )
    return counts.join(
        read_listing(spark, data_dir).select("file_name"), "file_name", "full_outer"
    ).fillna(0)


def category_ids_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate assigning category ids separately for each file, and flag stored ids that would be relabeled.

    This shows the corruption caused by loading without a persistent lookup table.
    """
    stored_categories = open_warehouse(spark, data_dir).categories
    file_categories = (
        read_feed(spark, data_dir)
        .select("file_name", "item_category")
        .dropna()
        .distinct()
    )
    return (
        number_rows(
            file_categories, ["file_name"], ["item_category"], "file_category_id"
        )
        .join(
            get_min_id_per_name(stored_categories, "item_category_id", "item_category"),
            "item_category",
            "left",
        )
        .join(
            stored_categories.toDF("file_category_id", "stored_name"),
            "file_category_id",
            "left",
        )
        .select(
            "file_name",
            "item_category",
            "file_category_id",
            col("item_category_id").alias("stored_id"),
            coalesce(col("stored_name") != col("item_category"), lit(False)).alias(
                "relabels"
            ),
        )
    )


def late_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from order creation to first and last arrival, to size the lookback window for mart rebuilds."""
    created_date = F.min("created_at").cast("date")
    orders = (
        read_feed(spark, data_dir)
        .dropna(subset=["order_id", "created_at"])
        .groupBy("order_id")
        .agg(
            created_date.alias("created_date"),
            datediff(F.min("landed_at").cast("date"), created_date).alias("lag_days"),
            datediff(F.max("landed_at").cast("date"), created_date).alias(
                "settle_days"
            ),
            (F.min("file_name") != F.max("file_name")).alias("resent"),
        )
    )
    return orders.groupBy("created_date", "lag_days").agg(
        count("*").alias("order_count"),
        count_if("resent").alias("resent_orders"),
        F.max("settle_days").alias("max_settle_days"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the stores, items, users and couriers that account for at least `min_share` of the landed rows.

    Each task keeps a frequent-items sketch per column, which avoids shuffling rows by the skewed keys.
    The count error is below a tenth of `min_share` of the rows, and no id below 0.8 times that share is reported.
    """
    ids = read_feed(spark, data_dir).unpivot(
        [], ["store_id", "item_id", "user_id", "driver_id"], "column_name", "id"
    )
    # A sketch that tracks n ids has an error bound of 2.7 / n of the rows.
    top_k = int(1 / (0.8 * min_share)) + 1
    max_items_tracked = int(50 / min_share)
    sketch = call_function(
        "approx_top_k", col("id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        ids.dropna()
        .groupBy("column_name")
        .agg(sketch.alias("top"), count("*").alias("total_rows"))
        .select(
            "column_name", inline("top").alias("id_value", "approx_rows"), "total_rows"
        )
        .filter(col("approx_rows") >= 0.9 * min_share * col("total_rows"))
    )
