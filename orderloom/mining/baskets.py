"""Market basket analysis. An order's basket contains the items whose ordered quantity exceeds the canceled quantity."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, count, lit, size

from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.shares import add_group_totals
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse


def get_basket_items(lines: DataFrame) -> DataFrame:
    return lines.filter(col("item_quantity") > col("item_canceled_quantity")).select(
        "order_id", "item_id"
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Return item pairs that co-occur in at least `min_orders` baskets, with lift and confidence in each direction."""
    basket_items = get_basket_items(open_warehouse(spark, data_dir).lines)
    items = _find_frequent_items(basket_items, min_orders)
    pair_orders = col("shared")
    a_orders = col("a_orders")
    b_orders = col("b_orders")
    return (
        find_frequent_pairs(
            basket_items.join(items, "item_id", "left_semi").select(
                "order_id", "item_id"
            ),
            min_orders,
        )
        .join(items.toDF("a", "a_orders"), "a")
        .join(items.toDF("b", "b_orders"), "b")
        .select(
            col("a").alias("item_a"),
            col("b").alias("item_b"),
            pair_orders.alias("pair_orders"),
            (pair_orders / a_orders).alias("confidence_ab"),
            (pair_orders / b_orders).alias("confidence_ba"),
            (pair_orders / a_orders / b_orders * _count_baskets(basket_items)).alias(
                "lift"
            ),
        )
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, one_in: int = 1000
) -> DataFrame:
    """Return itemsets of any size that occur in at least `min_orders` baskets with support of at least 1 / `one_in`."""
    basket_items = get_basket_items(open_warehouse(spark, data_dir).lines)
    basket_count = _count_baskets(basket_items)
    return find_frequent_itemsets(
        basket_items, max(min_orders, ceil(basket_count / one_in))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("item_ids"),
        size("items").alias("set_size"),
        col("shared").alias("order_count"),
        (col("shared") / basket_count).alias("support"),
    )


def anchor_item_rank(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    damping: float = 0.85,
    max_whole_basket: int = 10_000,
) -> DataFrame:
    """Score item centrality with PageRank on the bipartite item-basket graph.

    The random walk goes from item to basket to item, so no item pairs are generated. Baskets are partitioned once
    and cached, so each iteration shuffles only per-item sums. To avoid skew, baskets with more than
    `max_whole_basket` items are spread across partitions instead.
    """
    basket_items = get_basket_items(open_warehouse(spark, data_dir).lines)
    small_baskets, large_baskets = _split_off_large_baskets(
        basket_items, max_whole_basket
    )
    small_baskets = small_baskets.repartition("order_id").sortWithinPartitions(
        "order_id"
    )

    scores = _find_frequent_items(basket_items, 1)
    uniform_score = 1 / max(scores.count(), 1)
    scores = scores.withColumn("score", lit(uniform_score))
    small_baskets.persist()
    try:
        for _ in range(iterations):
            contribs = scores.select(
                "item_id", (col("score") / col("order_count")).alias("gift")
            )
            avg_contrib = avg("gift")
            incoming = [
                small_baskets.join(contribs, "item_id").withColumn(
                    "got", avg_contrib.over(Window.partitionBy("order_id"))
                )
            ]
            if large_baskets is not None:
                incoming.append(
                    add_group_totals(
                        large_baskets.join(contribs, "item_id"),
                        ["order_id"],
                        avg_contrib.alias("got"),
                    )
                )
            score = (1 - damping) * uniform_score + damping * F.sum("got")
            per_item = reduce(DataFrame.unionByName, incoming).groupBy("item_id")
            scores = materialize(
                per_item.agg(count("*").alias("order_count"), score.alias("score"))
            )
    finally:
        small_baskets.unpersist()
    return scores


def _split_off_large_baskets(
    basket_items: DataFrame, max_items: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into baskets of up to `max_items` items and larger baskets (None if there are none)."""
    large_baskets = materialize(
        basket_items.groupBy("order_id").count().filter(col("count") > max_items)
    )
    if large_baskets.isEmpty():
        return basket_items, None
    small_df, large_df = (
        materialize(basket_items.join(large_baskets, "order_id", how))
        for how in ("left_anti", "left_semi")
    )
    return small_df, large_df


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("order_id").distinct().count()


def _find_frequent_items(basket_items: DataFrame, min_orders: int) -> DataFrame:
    counts = basket_items.groupBy("item_id").agg(count("*").alias("order_count"))
    return materialize(counts.filter(col("order_count") >= min_orders))
