"""Compare sketch-based estimates with exact results."""

import pytest

from orderloom.quality.feed import approx_hot_keys
from orderloom.reports import sketches
from orderloom.sqlspec import read_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, samples, awkward_dir, empty_dir):
    return {
        "sample": str(samples / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_buyer_counts_are_within_five_percent_at_every_level(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT store_id, week, count(*), count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('week', created_at)::DATE AS week FROM wh_orders)
        GROUP BY CUBE (store_id, week) HAVING count(*) > 0""",
    )
    levels = {
        (True, True): "store_week",
        (True, False): "store",
        (False, True): "week",
        (False, False): "total",
    }
    estimates = collect_sorted_rows(sketches.approx_buyers_rollup(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    assert {
        (store, week): (level, orders, buyers)
        for level, store, week, orders, buyers in estimates
    } == {
        (store, week): (
            levels[store is not None, week is not None],
            orders,
            pytest.approx(buyers, rel=0.05),
        )
        for store, week, orders, buyers in exact_counts
    }


def test_store_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    stores = run_sql(
        data_dir,
        "SELECT store_id, store_city, list(user_id) FROM wh_orders JOIN wh_store USING (store_id) GROUP BY ALL",
    )
    expected = []
    for store_a, city_a, buyers_a in sorted(stores):
        for store_b, city_b, buyers_b in sorted(stores):
            if store_a < store_b and city_a == city_b:
                union_size, intersection_size = len({*buyers_a, *buyers_b}), len(
                    {*buyers_a} & {*buyers_b}
                )
                expected.append(
                    (
                        store_a,
                        store_b,
                        city_a,
                        *(
                            pytest.approx(count, abs=0.05 * union_size)
                            for count in (union_size, intersection_size)
                        ),
                    )
                )
    assert (
        collect_sorted_rows(sketches.approx_store_buyer_overlap(spark, data_dir))
        == expected
    )


def test_order_total_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = run_sql(
        data_dir,
        f"""SELECT store_id, date_trunc('month', created_at)::DATE, list(coalesce(turnover, 0)::DECIMAL(18, 2))
        FROM ({read_sql("order_details")}) WHERE paid_at IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = collect_sorted_rows(sketches.approx_check_quantiles(spark, data_dir))
    for (store, month, order_totals), row in zip(groups, estimates, strict=True):
        assert row[:3] == (store, month, len(order_totals))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in order_totals
            assert (
                sum(total < estimate for total in order_totals) / len(order_totals)
                <= quantile + 0.005
            )
            assert (
                sum(total <= estimate for total in order_totals) / len(order_totals)
                >= quantile - 0.005
            )


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT name, id, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM order_feed UNPIVOT (id FOR name IN (store_id, item_id, user_id, driver_id)) GROUP BY 1, 2""",
    )
    hot_keys = {
        (column, key): (row_count, total)
        for column, key, row_count, total in approx_hot_keys(spark, data_dir).collect()
    }
    for column, key, row_count, total in exact_counts:
        if (column, key) in hot_keys:
            assert row_count >= 0.004 * total
            assert hot_keys.pop((column, key)) == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.005 * total
    assert not hot_keys
