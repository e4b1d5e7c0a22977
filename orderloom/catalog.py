"""Registry of queries that can be run by name. Each takes a session and a data directory, which it never modifies."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.ingest import steps
from orderloom.marts import facts
from orderloom.mining import baskets, households, substitutes
from orderloom.models import (
    cancellations,
    categories,
    delivery_time,
    demand,
    recommendations,
    segments,
    uplift,
)
from orderloom.plans import export, marts, publish, wide_files
from orderloom.quality import audit, feed, loaded, losses, orders, repeats
from orderloom.reports import (
    buyers,
    deliveries,
    history,
    items,
    prices,
    sales,
    sketches,
)

type Query = Callable[[SparkSession, str], DataFrame]

_QUERIES = (
    steps.discover_new_files,
    steps.append_ledger,
    steps.quarantine_feed_rows,
    steps.upsert_users,
    steps.upsert_drivers,
    steps.upsert_stores,
    steps.extend_payment_types,
    steps.extend_item_categories,
    steps.upsert_orders,
    steps.upsert_items,
    steps.upsert_order_lines,
    steps.upsert_deliveries,
    steps.order_change_log,
    export.export_warehouse_snapshot,
    wide_files.rebuild_wide_files,
    marts.orders_mart,
    marts.items_mart,
    publish.publish_to_database,
    facts.order_line_facts,
    facts.order_facts,
    audit.warehouse_integrity_audit,
    feed.feed_column_profile,
    feed.feed_key_conflicts,
    feed.feed_reference_check,
    feed.file_row_counts,
    feed.category_ids_per_file,
    feed.late_orders_report,
    feed.approx_hot_keys,
    loaded.verify_loaded_files,
    losses.quarantine_impact,
    losses.dropped_order_lines,
    orders.implausible_orders,
    orders.duplicate_orders,
    repeats.resent_files,
    repeats.spelling_variants,
    buyers.buyer_cohort_retention,
    buyers.buyer_rfm_scores,
    buyers.rolling_active_buyers,
    deliveries.delivery_time_percentiles,
    deliveries.courier_shifts,
    deliveries.courier_handovers,
    deliveries.peak_concurrent_deliveries,
    deliveries.city_delivery_flows,
    deliveries.cancels_after_delivery_by_time,
    history.attribute_history,
    items.category_weekly_sales,
    items.top_and_bottom_items,
    items.item_abc_classes,
    items.store_fill_rate,
    items.discount_costs,
    prices.item_price_history,
    prices.revenue_at_order_prices,
    prices.price_change_impact,
    sales.orders_rollup,
    sales.reconcile_marts,
    sales.store_revenue_trend,
    sales.store_day_anomalies,
    sales.payment_mix,
    sales.cancellation_reasons,
    sales.order_funnel_by_hour,
    sketches.approx_buyers_rollup,
    sketches.approx_store_buyer_overlap,
    sketches.approx_check_quantiles,
    baskets.basket_pairs,
    baskets.frequent_itemsets,
    baskets.anchor_item_rank,
    households.linked_buyer_accounts,
    substitutes.replacement_pairs,
    substitutes.substitute_groups,
    substitutes.substitute_chains,
    cancellations.predict_cancellations,
    categories.classify_item_category,
    delivery_time.predict_delivery_minutes,
    demand.forecast_store_orders,
    recommendations.recommend_items,
    segments.segment_buyers,
    uplift.estimate_discount_uplift,
)

_PARAMETER_PARSERS = {int: int, float: float, date: date.fromisoformat}


def get_queries_by_name() -> dict[str, Query]:
    return {query.__name__: query for query in _QUERIES}


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings such as 'places=3' into keyword arguments, using the query's type annotations."""
    params = inspect.signature(query).parameters.values()
    parsers = {
        p.name: _PARAMETER_PARSERS[p.annotation]
        for p in params
        if p.annotation in _PARAMETER_PARSERS
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes {', '.join(parsers) or 'none'}"
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs
