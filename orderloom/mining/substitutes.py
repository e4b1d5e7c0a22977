"""Item substitution analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit

from orderloom.functions.orders import is_replaced
from orderloom.operators.components import connected_components
from orderloom.operators.ordered import number_rows
from orderloom.operators.shares import add_group_totals
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_warehouse


def replacement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (item, replacement) pair with its frequency, rank per item, price difference and category match."""
    warehouse = open_warehouse(spark, data_dir)
    pair_keys = ["item_id", "item_replaced_id"]
    ordered_items = warehouse.lines.select(
        "order_id", col("item_id").alias("item_replaced_id"), lit(1).alias("own")
    )
    counts = (
        warehouse.lines.filter(is_replaced())
        .join(ordered_items, ["order_id", "item_replaced_id"], "left")
        .groupBy(*pair_keys)
        .agg(count("*").alias("line_count"), count("own").alias("with_own_line"))
    )
    ranked = number_rows(
        counts, ["item_id"], [desc("line_count"), "item_replaced_id"], "place"
    )
    catalog = warehouse.items.select("item_id", "item_price", "item_category_id")
    return (
        add_group_totals(
            ranked, ["item_id"], F.sum("line_count").alias("replaced_lines")
        )
        .join(catalog, "item_id", "left")
        .join(
            catalog.toDF("item_replaced_id", "given_price", "given_category_id"),
            "item_replaced_id",
            "left",
        )
        .select(
            *pair_keys,
            "line_count",
            "with_own_line",
            (col("line_count") / col("replaced_lines")).alias("share"),
            col("place").cast("int"),
            (col("given_price") - col("item_price")).alias("price_difference"),
            (col("given_category_id") == col("item_category_id")).alias(
                "same_category"
            ),
        )
    )


def substitute_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items linked by direct or transitive substitutions for joint demand planning."""
    edges = _build_substitution_edges(open_warehouse(spark, data_dir).lines)
    components = connected_components(
        edges.select("item_id", "substitute_id")
    ).withColumnRenamed("node", "item_id")
    counts = components.join(
        edges.groupBy("item_id").agg(F.sum("strength").alias("lines")),
        "item_id",
        "left",
    )
    return add_group_totals(
        counts, ["group_id"], F.sum("lines").alias("group_replacements")
    ).select("item_id", "group_id", "group_size", "group_replacements")


def substitute_chains(
    spark: SparkSession, data_dir: str, max_hops: int = 5
) -> DataFrame:
    """Find fallback substitutes reachable from each item within `max_hops` hops in the substitution graph.

    `hops` is the shortest path length. `strength` is the highest bottleneck (minimum edge weight) among paths of
    that length.
    """
    edges = _build_substitution_edges(open_warehouse(spark, data_dir).lines)
    pair_keys = ["item_id", "substitute_id"]
    visited = frontier = edges.select(*pair_keys, lit(1).alias("hops"), "strength")
    # Breadth-first search: expand only the pairs discovered in the previous hop, once each regardless of path count.
    for hops in range(2, max_hops + 1):
        frontier = materialize(
            frontier.withColumnRenamed("substitute_id", "via")
            .join(edges.toDF("via", "substitute_id", "step_strength"), "via")
            .filter(col("item_id") != col("substitute_id"))
            .groupBy(*pair_keys)
            .agg(
                lit(hops).alias("hops"),
                F.max(least("strength", "step_strength")).alias("strength"),
            )
            .join(visited, pair_keys, "left_anti")
        )
        visited = visited.unionByName(frontier)
    return visited


def _build_substitution_edges(lines: DataFrame) -> DataFrame:
    """Build directed item-to-substitute edges, excluding self-loops, with the order line count as `strength`."""
    replaced_lines = lines.filter(
        is_replaced() & (col("item_replaced_id") != col("item_id"))
    )
    per_pair = replaced_lines.groupBy(
        "item_id", col("item_replaced_id").alias("substitute_id")
    )
    return materialize(per_pair.agg(count("*").alias("strength")))
