"""Tests for the physical plans used when inputs are too large to broadcast."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from orderloom.marts.items import compute_items_mart
from orderloom.marts.orders import compute_orders_mart
from orderloom.operators.joins import (
    BITMAP_WORDS,
    matching,
    not_matching,
    split_by_bitmap_filter,
)
from orderloom.operators.ordered import sessionize_spans
from orderloom.operators.upsert import greatest_per_key, upsert
from orderloom.plans.marts import filter_orders_by_store_days
from orderloom.quality.feed import feed_key_conflicts, file_row_counts
from orderloom.quality.repeats import resent_files
from orderloom.session import session_settings
from orderloom.sources.frames import create_small_df
from orderloom.sources.tables import open_warehouse, read_feed, get_warehouse_snapshot
from tests.support import day, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("compute", [compute_orders_mart, compute_items_mart])
def test_mart_plan_avoids_python_udfs_single_partitions_and_forced_broadcasts(
    spark, awkward_dir, plan_of, compute
):
    plan = plan_of(compute(open_warehouse(spark, awkward_dir)))
    assert (
        re.findall("Python|Broadcast|Cartesian|SinglePartition|Expand|Window", plan)
        == []
    )
    assert not any(
        "address_text" in columns for columns in re.findall("ReadSchema: (.*)", plan)
    )


def test_items_mart_scans_order_lines_only_twice(spark, awkward_dir, plan_of):
    assert (
        plan_of(compute_items_mart(open_warehouse(spark, awkward_dir))).count(
            "wh_order_to_item.parquet"
        )
        == 2
    )


def test_completed_delivery_filter_is_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(compute_orders_mart(open_warehouse(spark, awkward_dir)))
    assert any(
        "IsNotNull(delivered_at)" in filters
        for filters in re.findall("PushedFilters: (.*)", plan)
    )


def test_greatest_per_key_partially_aggregates_before_single_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        greatest_per_key(
            read_feed(spark, awkward_dir), ["store_id"], ["landed_at", "store_address"]
        )
    )
    [before_shuffle, _] = plan.split("hashpartitioning")
    assert "partial_max" in before_shuffle


def test_upsert_merges_and_repartitions_in_single_shuffle(spark, plan_of):
    columns = {"id": "bigint", "version": "bigint"}
    existing_df = create_small_df(spark, columns, [(1, 5), (2, None), (3, 1), (11, 1)])
    incoming_df = create_small_df(spark, columns, [(1, 4), (2, 1), (3, 1), (12, 1)])
    merged_df = upsert(
        existing_df, incoming_df, ["id"], ["version"], gather_by=[expr("id div 10")]
    )
    assert plan_of(merged_df).count("hashpartitioning") == 1
    assert collect_sorted_rows(merged_df) == [(1, 5), (2, 1), (3, 1), (11, 1), (12, 1)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    merged_df.select(expr("id div 10"), spark_partition_id())
                )
            )
        )
        == 2
    )


def test_mart_update_pushes_date_range_down_to_orders_scan(spark, awkward_dir, plan_of):
    store_days_df = create_small_df(
        spark,
        {"dt": "date", "store_id": "bigint"},
        [(day("2025-02-01"), 1), (day("2025-02-03"), 2)],
    )
    orders_df = filter_orders_by_store_days(
        get_warehouse_snapshot(spark, awkward_dir), store_days_df
    )
    [filters] = re.findall("PushedFilters: (.*)", plan_of(orders_df))
    assert (
        "GreaterThanOrEqual(created_at,2025-02-01), LessThanOrEqual(created_at,2025-02-03)"
        in filters
    )


@pytest.mark.parametrize("check", [file_row_counts, feed_key_conflicts, resent_files])
def test_feed_check_avoids_expand_and_does_not_shuffle_or_sort_wide_rows(
    spark, awkward_dir, plan_of, check
):
    plan = plan_of(check(spark, awkward_dir))
    shuffle_and_sort_inputs = re.findall(r"\) (?:Exchange|Sort)\nInput (.*)", plan)
    assert (
        "Expand" not in plan
        and shuffle_and_sort_inputs
        and not any("address_text" in columns for columns in shuffle_and_sort_inputs)
    )


def count_rows_per_partition(df):
    return Counter(
        df.select(spark_partition_id(), "id").toArrow()[0].to_pylist()
    ).values()


@pytest.fixture
def half_with_one_key(spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(100_000, numPartitions=10).withColumn("key", skewed_key)


@pytest.mark.parametrize(
    ("join", "first_key", "expected"),
    [(matching, 0, 50_005), (not_matching, 1, 99_995)],
)
def test_join_splits_skewed_key_across_tasks(
    spark, half_with_one_key, join, first_key, expected
):
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    keys_df = spark.range(first_key, 10).toDF("key")
    with session_settings(spark, skew_join_settings):
        counts = count_rows_per_partition(
            join(half_with_one_key, keys_df.union(keys_df), ["key"])
        )
    assert sum(counts) == expected and max(counts) < 25_000


def test_running_aggregate_splits_skewed_group_across_tasks(half_with_one_key):
    spans_df = half_with_one_key.withColumns({"start": col("id"), "end": col("id")})
    counts = count_rows_per_partition(
        sessionize_spans(spans_df, ["key"], "start", "end", lit(2), "id").dropna(
            subset="chain_start"
        )
    )
    assert sum(counts) == 100_000 and max(counts) < 35_000


def test_bitmap_filter_split_preserves_all_rows_without_false_negatives(spark):
    matching_ids = [-(2**63), -1, 63, 2**40]
    colliding_id = 63 + 64 * BITMAP_WORDS
    unmatched_ids = [None, -2, 62, 64]
    df, keys_df = (
        create_small_df(spark, {"id": "bigint"}, zip(ids))
        for ids in ([*matching_ids, colliding_id, *unmatched_ids], matching_ids)
    )
    candidates_df, unmatched_df = split_by_bitmap_filter(df, keys_df, "id")
    assert (collect_sorted_rows(candidates_df), collect_sorted_rows(unmatched_df)) == (
        sorted(zip([*matching_ids, colliding_id])),
        list(zip(unmatched_ids)),
    )
