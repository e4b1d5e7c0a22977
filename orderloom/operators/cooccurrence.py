"""Exact co-occurrence counts of frequent item pairs, for baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from orderloom.sources.scratch import materialize


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = 256
) -> DataFrame:
    """Return item pairs `a` < `b` that co-occur in at least `min_baskets` baskets, with the count as `shared`.

    `basket_items` must contain distinct (basket, item) rows. Pairs are generated from tiles of about `tile_size` items.

    Larger baskets are first pruned by prefix filtering: a pair that co-occurs in n baskets remains a candidate if
    each item skips its n - 1 largest baskets. A few very large baskets therefore generate no pairs at all. Skipped
    baskets are counted afterwards by lookup, for candidate pairs only.
    """
    basket_items = basket_items.toDF("basket", "item")
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
    if large_baskets.isEmpty():
        return _count_pairs(_generate_small_basket_pairs(basket_items)).filter(
            col("shared") >= min_baskets
        )

    large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    skipped = materialize(
        large_basket_items.select("basket", "item", size_rank.alias("place")).filter(
            col("place") < min_baskets
        )
    )
    pairs = _generate_small_basket_pairs(
        basket_items.join(large_baskets, "basket", "left_anti")
    ).union(
        _generate_tiled_pairs(
            large_basket_items.join(skipped, ["basket", "item"], "left_anti"), tile_size
        )
    )
    return _add_skipped_basket_counts(
        _count_pairs(pairs), skipped, large_basket_items, min_baskets
    ).filter(col("shared") >= min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("index", "a"))
    return exploded.select(
        "a", explode(F.slice("items", col("index") + 2, size("items"))).alias("b")
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs by hashing each basket's items into tiles and distributing the tile pairs across tasks."""
    tile = pmod(xxhash64("item"), ceil(col("size") / tile_size))
    tiles = materialize(
        basket_items.groupBy("basket", tile.alias("tile")).agg(
            collect_list("item").alias("items")
        )
    )
    tile_pairs = (
        tiles.withColumn("other_tile", explode(sequence(lit(0), "tile")))
        .join(
            tiles.toDF("basket", "other_tile", "other_items"), ["basket", "other_tile"]
        )
        .repartition("basket", "tile", "other_tile")
    )
    return (
        tile_pairs.withColumn("x", explode("items"))
        .withColumn("y", explode("other_items"))
        .filter((col("tile") != col("other_tile")) | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )


def _add_skipped_basket_counts(
    counts: DataFrame, skipped: DataFrame, basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were skipped for at least one of them."""
    skipped_by_item = materialize(
        skipped.groupBy("item").agg(collect_list("basket").alias("baskets"))
    )
    baskets_to_check = array_distinct(
        flatten(array_compact(array("skipped_by_a", "skipped_by_b")))
    )
    candidates = materialize(
        counts.join(skipped_by_item.toDF("a", "skipped_by_a"), "a", "left")
        .join(skipped_by_item.toDF("b", "skipped_by_b"), "b", "left")
        .select("a", "b", "shared", baskets_to_check.alias("to_check"))
        .filter(col("shared") + size("to_check") >= min_baskets)
    )
    matches = candidates.select("a", "b", explode("to_check").alias("basket"))
    for side in "ab":
        matches = matches.join(
            basket_items.select("basket", col("item").alias(side)),
            ["basket", side],
            "left_semi",
        )
    partial_counts = candidates.select("a", "b", "shared").union(_count_pairs(matches))
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
