"""Level-wise mining of frequent itemsets of any size, using aggregations that can spill to disk."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from orderloom.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, tile_size: int = 256
) -> DataFrame:
    """Return itemsets found in at least `min_baskets` baskets, as sorted `items` and their support count `shared`.

    `basket_items` must contain distinct (basket, item) rows. An itemset is a prefix (`stem`) plus one greater item,
    and a basket generates a larger candidate only from two of its frequent itemsets with the same prefix. Only
    those items are collected into a row, so at a minimum support fraction s a row has at most (mean basket size) / s.

    By contrast, Spark's FPGrowth builds a tree of all baskets containing an item in a single task's memory.
    """
    candidates = basket_items.toDF("basket", "item").withColumn(
        "stem", array().cast("array<bigint>")
    )
    levels = []
    while True:
        support_counts = candidates.groupBy("stem", "item").agg(
            count("*").alias("shared")
        )
        levels.append(materialize(support_counts.filter(col("shared") >= min_baskets)))
        # An itemset of size k + 1 can only be frequent if all k + 1 of its subsets of size k are.
        if levels[-1].count() <= len(levels):
            break
        candidates = _extend_itemsets(
            candidates.join(levels[-1], ["stem", "item"], "left_semi"), tile_size
        )
    return reduce(DataFrame.union, levels).select(
        array_append("stem", col("item")).alias("items"), "shared"
    )


def _extend_itemsets(frequent_itemsets: DataFrame, tile_size: int) -> DataFrame:
    """Extend each prefix with every pair of a basket's suffix items, in tiles of at most `tile_size` first items."""
    suffixes = frequent_itemsets.groupBy("basket", "stem").agg(
        sort_array(collect_list("item")).alias("endings")
    )
    suffix_count = size("endings")
    tile_start = col("tile")
    tile_offsets = explode(sequence(lit(1), suffix_count, lit(tile_size)))
    tiles = materialize(suffixes.filter(suffix_count > 1)).withColumn(
        "tile", tile_offsets
    )
    num_partitions = frequent_itemsets.sparkSession.sparkContext.defaultParallelism
    large_rows = tiles.filter(suffix_count > tile_size).repartition(
        num_partitions, "basket", "stem", tile_start
    )
    tails = (
        tiles.filter(suffix_count <= tile_size)
        .union(large_rows)
        .withColumn("endings", F.slice("endings", tile_start, suffix_count))
    )
    first_items = tails.select(
        "*", posexplode(F.slice("endings", 1, tile_size)).alias("at", "first")
    )
    return first_items.select(
        "basket",
        array_append("stem", col("first")).alias("stem"),
        explode(F.slice("endings", col("at") + 2, size("endings"))).alias("item"),
    )
