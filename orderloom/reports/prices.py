"""Item price history and the revenue restatement caused by keeping only the latest price in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, zeroifnull

from orderloom.functions.dates import month_start
from orderloom.functions.money import sum_to_cents, round_to_cents
from orderloom.functions.orders import charged_item_id
from orderloom.ingest.steps import upsert_items
from orderloom.marts.facts import get_sold_lines
from orderloom.operators.ordered import as_of_join
from orderloom.operators.series import build_validity_periods
from orderloom.operators.upsert import greatest_per_key
from orderloom.sources.tables import open_warehouse, read_feed

MAX_PRICE = 9_999_999


def get_daily_prices(feed: DataFrame) -> DataFrame:
    """Return the `price` from each item's last order on every `day` it was ordered."""
    valid_df = feed.dropna(subset=["item_id", "created_at"]).filter(
        col("item_price").between(0, MAX_PRICE)
    )
    valid_df = valid_df.withColumn("day", col("created_at").cast("date"))
    latest_df = greatest_per_key(
        valid_df, ["item_id", "day"], ["created_at", "item_price"]
    )
    return latest_df.select(
        "item_id", "day", round_to_cents(col("item_price"), 9).alias("price")
    )


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods for item prices. Each period ends when the next starts, and the last is open-ended."""
    periods = build_validity_periods(
        get_daily_prices(read_feed(spark, data_dir)), ["item_id"], "day", "price"
    )
    return periods.withColumnsRenamed(
        {"price": "item_price", "previous": "previous_price"}
    )


def revenue_at_order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per month and store at current prices and at prices as of the order date.

    The marts use current prices, so the difference shows how much they restate historical revenue.
    """
    sales = (
        get_sold_lines(open_warehouse(spark, data_dir))
        .groupBy("item_id", col("created_at").alias("day"), "store_id", "item_price")
        .agg(
            count("*").alias("lines"),
            F.sum("weight").cast("decimal(28,10)").alias("weight"),
        )
    )
    return (
        as_of_join(
            sales, get_daily_prices(read_feed(spark, data_dir)), ["item_id"], "day"
        )
        .groupBy(month_start("day").alias("month"), "store_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(col("price").isNotNull(), col("lines")).otherwise(0)).alias(
                "observed_lines"
            ),
            sum_to_cents(col("weight") * col("item_price")).alias("revenue_current"),
            sum_to_cents(col("weight") * coalesce("price", "item_price")).alias(
                "revenue_then"
            ),
        )
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each item price change in the next load would restate the turnover of existing orders.

    Lines are attributed to the charged item, which is the replacement if there is one. The marts are affected
    from `first_day` onward.
    """
    warehouse = open_warehouse(spark, data_dir)
    sales = (
        get_sold_lines(warehouse)
        .groupBy(charged_item_id().alias("item_id"))
        .agg(
            count("*").alias("lines"),
            F.min("created_at").alias("first_day"),
            F.sum("weight").cast("decimal(27,10)").alias("weight"),
        )
    )
    old_price = col("old_price")
    new_price = col("new_price")
    weight = zeroifnull("weight")
    return (
        warehouse.items.select("item_id", col("item_price").alias("old_price"))
        .join(
            upsert_items(spark, data_dir).select(
                "item_id", col("item_price").alias("new_price")
            ),
            "item_id",
        )
        .filter(old_price != new_price)
        .join(sales, "item_id", "left")
        .select(
            "item_id",
            old_price,
            new_price,
            zeroifnull("lines").alias("line_count"),
            "first_day",
            round_to_cents(weight * old_price).alias("turnover_before"),
            round_to_cents(weight * (new_price - old_price)).alias("restated_by"),
        )
    )
