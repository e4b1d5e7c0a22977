"""Item and category reports: sales, rankings, fill rates and discount costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    month,
    row_number,
    when,
    year,
)

from orderloom.functions.dates import month_start, week_in_month, week_start
from orderloom.functions.money import (
    exact_sum,
    discount_factor,
    sum_to_cents,
    round_to_cents,
)
from orderloom.functions.orders import is_replaced, net_quantity
from orderloom.marts.facts import flag_replacements, get_sold_lines
from orderloom.operators.ordered import prepare_ordered_rows
from orderloom.operators.shares import add_group_totals, add_group_share
from orderloom.sources.tables import open_warehouse


def category_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by week of the month, delivery city and category, counting each order once per category."""
    warehouse = open_warehouse(spark, data_dir)
    week_and_city = {
        "year": year("created_at"),
        "month": month("created_at"),
        "week_in_month": week_in_month("created_at"),
        "city": col("delivery_city"),
    }
    sales = (
        get_sold_lines(warehouse)
        .join(warehouse.categories, "item_category_id")
        .withColumns(week_and_city)
        .groupBy(*week_and_city, "item_category")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("item_id").alias("item_count"),
            sum_to_cents("net_quantity").alias("items_qty_net"),
            sum_to_cents(col("weight") * col("item_price")).alias("revenue"),
        )
    )
    return add_group_share(sales, list(week_and_city), "revenue", "revenue_share")


def top_and_bottom_items(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return each store's top and bottom `places` items by net quantity for every day, week and month."""
    warehouse = open_warehouse(spark, data_dir)
    daily = (
        warehouse.lines.join(warehouse.orders, "order_id")
        .groupBy(col("created_at").alias("day"), "store_id", "item_id")
        .agg(sum_to_cents(net_quantity()).alias("net_quantity"))
    )
    group_keys = ["grain", "period_start", "store_id"]
    period_totals = (
        daily.withColumns({"week": week_start("day"), "month": month_start("day")})
        .unpivot(
            ["store_id", "item_id", "net_quantity"],
            ["day", "week", "month"],
            "grain",
            "period_start",
        )
        .groupBy(*group_keys, "item_id")
        .agg(sum_to_cents("net_quantity").alias("net_quantity"))
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only its top-ranked rows.
    sort_key = when(col("side") == "top", -col("net_quantity")).otherwise(
        col("net_quantity")
    )
    rank_window = Window.partitionBy(
        "store_id", "period_start", "grain", "side"
    ).orderBy(sort_key, "item_id")
    rank = row_number().over(rank_window)
    return (
        period_totals.withColumn("side", explode(lit(["top", "bottom"])))
        .select(*group_keys, "side", rank.alias("place"), "item_id", "net_quantity")
        .filter(col("place") <= places)
    )


def item_abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each store's items by cumulative revenue share: A until `a_percent`, B until `b_percent`, then C."""
    revenue = col("revenue")
    cumulative_revenue = col("reached")
    total = col("total")
    item_revenue = (
        get_sold_lines(open_warehouse(spark, data_dir))
        .groupBy("store_id", "item_id")
        .agg(sum_to_cents(col("weight") * col("item_price")).alias("revenue"))
        .filter(revenue > 0)
    )
    ordered = prepare_ordered_rows(
        item_revenue, ["store_id"], [revenue.desc(), "item_id"]
    )
    ranked = ordered.running(sums={"place": lit(1), "reached": revenue}).rows
    percent_before = (cumulative_revenue - revenue) * 100
    abc_class = when(percent_before < total * a_percent, "A").when(
        percent_before < total * b_percent, "B"
    )
    return add_group_totals(ranked, ["store_id"], F.sum(revenue).alias("total")).select(
        "store_id",
        "item_id",
        "revenue",
        "place",
        (cumulative_revenue.cast("double") / total.cast("double")).alias(
            "running_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def store_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ordered quantity that was neither canceled nor replaced, per week, store and category."""
    warehouse = open_warehouse(spark, data_dir)
    lines = flag_replacements(get_sold_lines(warehouse), warehouse.lines)
    supplied_quantity = when(~is_replaced(), least("net_quantity", "item_quantity"))
    return (
        lines.filter((col("item_quantity") > 0) & ~col("is_replacement"))
        .groupBy(
            week_start("created_at").alias("week_start"), "store_id", "item_category_id"
        )
        .agg(
            count("*").alias("line_count"),
            count_if(is_replaced()).alias("replaced_lines"),
            count_if(~is_replaced() & (col("item_canceled_quantity") > 0)).alias(
                "short_lines"
            ),
            sum_to_cents("item_quantity").alias("ordered_quantity"),
            sum_to_cents(supplied_quantity).alias("supplied_quantity"),
        )
        .withColumn(
            "fill_rate",
            col("supplied_quantity").cast("double")
            / col("ordered_quantity").cast("double"),
        )
    )


def discount_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item and order discount costs by month, category and combined discount rate in 10% buckets."""
    list_amount = col("net_quantity") * col("item_price")
    list_total = exact_sum(list_amount)
    after_item_discount = exact_sum(list_amount * discount_factor("item_discount"))
    after_all_discounts = exact_sum(col("weight") * col("item_price"))
    depth_band = (
        floor(
            (1 - discount_factor("item_discount") * discount_factor("order_discount"))
            * 10
        ).cast("int")
        * 10
    )
    return (
        get_sold_lines(open_warehouse(spark, data_dir))
        .groupBy(
            month_start("created_at").alias("month"),
            "item_category_id",
            depth_band.alias("depth_band"),
        )
        .agg(
            count("*").alias("line_count"),
            round_to_cents(list_total).alias("list_amount"),
            round_to_cents(list_total - after_item_discount).alias(
                "item_discount_cost"
            ),
            round_to_cents(after_item_discount - after_all_discounts).alias(
                "order_discount_cost"
            ),
            round_to_cents(after_all_discounts).alias("revenue"),
        )
    )
