"""Tests for the generic operators against brute-force results, using skewed keys and large-input query plans."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit

from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.dictionary import extend_dictionary
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.ordered import (
    as_of_join,
    sessionize_spans,
    prepare_ordered_rows,
)
from orderloom.operators.series import build_validity_periods, fill_missing_dates
from orderloom.operators.upsert import diff_rows, greatest_per_key, upsert
from orderloom.sources.frames import create_small_df
from tests.support import day, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_bigint_df(spark, column_names, rows):
    return create_small_df(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


def test_greatest_per_key_keeps_max_row_and_ranks_nulls_lowest(spark):
    df = create_bigint_df(
        spark,
        "key a b",
        [(1, 1, 9), (1, 2, None), (1, 2, -5), (2, None, None), (2, None, None)],
    )
    assert collect_sorted_rows(greatest_per_key(df, ["key"], ["a", "b"])) == [
        (1, 2, -5),
        (2, None, None),
    ]


def test_upsert_replaces_whole_row_unless_existing_row_is_newer(spark):
    existing_df = create_bigint_df(
        spark, "key value version", [(1, 10, None), (2, 20, 5), (3, 30, 5), (4, 40, 5)]
    )
    incoming_df = create_bigint_df(
        spark, "key value version", [(1, None, 1), (2, 21, 4), (3, 29, 5), (5, 50, 1)]
    )
    merged_df = upsert(existing_df, incoming_df, ["key"], version=["version"])
    assert collect_sorted_rows(merged_df) == [
        (1, None, 1),
        (2, 20, 5),
        (3, 29, 5),
        (4, 40, 5),
        (5, 50, 1),
    ]


def test_diff_rows_uses_null_safe_equality(spark):
    old_df = create_bigint_df(spark, "key value", [(1, None), (2, None), (3, 3)])
    new_df = create_bigint_df(spark, "key value", [(1, None), (2, 2), (4, None)])
    assert collect_sorted_rows(diff_rows(old_df, new_df, ["key"]), "key") == [
        (2,),
        (3,),
        (4,),
    ]


def test_extend_dictionary_assigns_ids_after_max_id_in_code_point_order(spark):
    existing_rows = [(2, "m"), (7, "m")]
    names_df = create_small_df(
        spark,
        {"name": "string"},
        [(name,) for name in ["🍋", "Ａ", "m", "", "a", "a", "Z"]],
    )
    extended_df = extend_dictionary(
        create_small_df(spark, {"id": "bigint", "name": "string"}, existing_rows),
        names_df,
        "id",
        "name",
    )
    assert collect_sorted_rows(extended_df) == [
        *existing_rows,
        (8, ""),
        (9, "Z"),
        (10, "a"),
        (11, "Ａ"),
        (12, "🍋"),
    ]


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_continue_across_slices(spark, inclusive):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 1, 2]),
            position,
            rng.choice([None, rng.randint(-9, 99)]),
        )
        for position in range(300)
    ]
    ordered = prepare_ordered_rows(
        create_bigint_df(spark, "key place value", rows), ["key"], ["place"]
    )
    assert (
        ordered.sliced.filter(col("key") == 1).select("_slice").distinct().count() > 2
    )

    expected = []
    for key, position, _ in rows:
        window_values = [
            v
            for k, p, v in rows
            if k == key and p < position + inclusive and v is not None
        ]
        expected.append(
            (position, sum(window_values), max(window_values, default=None))
        )
    result_df = ordered.running(
        {"total": col("value")}, {"greatest": col("value")}, inclusive
    ).rows
    assert collect_sorted_rows(result_df, "place", "total", "greatest") == expected


def test_long_span_extends_session_across_slices(spark):
    spans = [(1, 0, 0, 500), *((1, n, n * 10, n * 10 + 1) for n in range(1, 60))]
    sessions_df = sessionize_spans(
        create_bigint_df(spark, "key id start end", spans),
        ["key"],
        "start",
        "end",
        lit(5),
        "id",
    )
    assert collect_sorted_rows(sessions_df, "id", "chain_start") == [
        (n, 0 if n <= 50 else n * 10) for n in range(60)
    ]


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(2)
    left = [
        (n, rng.choice([1, 1, 2, 3]), rng.choice([7, rng.randint(0, 20)]))
        for n in range(200)
    ]
    right = [(1, 3, 90), (1, 7, None), (1, 12, 10), (2, 20, 5), (9, 0, 0)]
    joined_df = as_of_join(
        create_bigint_df(spark, "id key time", left),
        create_bigint_df(spark, "key time price", right),
        ["key"],
        "time",
    )
    expected = [
        (n, [None, *(p for k, t, p in right if k == key and t <= time)][-1])
        for n, key, time in left
    ]
    assert collect_sorted_rows(joined_df, "id", "price") == expected


def test_missing_dates_are_zero_filled_through_end_date(spark):
    rows = [
        (1, day("2025-02-27"), 4),
        (1, day("2025-03-01"), 5),
        (1, day("2025-03-09"), 6),
    ]
    series_df = create_small_df(
        spark, {"key": "bigint", "dt": "date", "n": "bigint"}, rows
    )
    filled_df = fill_missing_dates(
        series_df, ["key"], "dt", until=lit(day("2025-03-02"))
    )
    assert [n for _, n in collect_sorted_rows(filled_df, "dt", "n")] == [4, 0, 5, 0]


def test_reverted_value_starts_new_validity_period(spark):
    series_df = create_bigint_df(
        spark, "key day value", [(1, 1, 7), (1, 5, 7), (1, 6, 8), (1, 9, 7), (2, 3, 7)]
    )
    assert collect_sorted_rows(
        build_validity_periods(series_df, ["key"], "day", "value")
    ) == [
        (1, 1, 6, 7, None, 2),
        (1, 6, 9, 8, 7, 1),
        (1, 9, None, 7, 8, 1),
        (2, 3, None, 7, None, 1),
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(1000, 5000), 400)
    components = [
        path_nodes,
        list(range(-1, 200)),
        [2**62, 2**62 + 1, 2**62 + 2],
        [777],
    ]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, node) for node in components[1]),
        *combinations(components[2], 2),
        (777, 777),
    ]
    result_df = connected_components(
        create_bigint_df(spark, "a b", edges * 2), edges_per_piece=50
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 6), (3, 6), (5, 2), (3, 100)]
)
def test_pair_counts_are_exact_for_any_tile_size(spark, min_baskets, tile_size):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 4, 6, 7, 20])) for _ in range(30)
    ]
    basket_items_df = create_bigint_df(
        spark,
        "basket item",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted_rows(
            find_frequent_pairs(basket_items_df, min_baskets, tile_size)
        )
        == expected
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    large_baskets_df = spark.range(200_000).select(
        (-1 - col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    small_baskets_df = create_bigint_df(
        spark,
        "basket item",
        [(basket, item) for basket in range(3) for item in (5, 99_999)],
    )
    assert collect_sorted_rows(
        find_frequent_pairs(large_baskets_df.union(small_baskets_df), min_baskets=5)
    ) == [(5, 99_999, 5)]


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(4, 2), (12, 256), (99, 256)])
def test_frequent_itemsets_are_exact_at_every_size(spark, min_baskets, tile_size):
    rng = random.Random(6)
    baskets = [
        sorted({-1, *rng.sample(range(8), rng.choice([0, 2, 3, 4]))}) for _ in range(40)
    ] + [list(range(12))]
    basket_items_df = create_bigint_df(
        spark,
        "basket item",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 13)
        for itemset in combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in counts.items()
        if count >= min_baskets
    )
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(basket_items_df, min_baskets, tile_size)
        )
        == expected
    )
