"""Row-level business rules for orders and order lines."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, nullif

# Cancellation reasons attributed to the service: application error and payment problem.
SERVICE_SIDE_REASONS = ("Ошибка приложения", "Проблемы с оплатой")


def is_paid() -> Column:
    return col("paid_at").isNotNull()


def is_canceled() -> Column:
    return col("canceled_at").isNotNull()


def is_service_cancel() -> Column:
    return is_canceled() & col("order_cancellation_reason").isin(*SERVICE_SIDE_REASONS)


def replacement_id() -> Column:
    """Return a line's replacement item id, or null if it has none. Source files encode 'none' as null or 0."""
    return nullif("item_replaced_id", lit(0))


def charged_item_id() -> Column:
    """Return the id of the item the buyer is charged for: the replacement if present, otherwise the ordered item."""
    return coalesce(replacement_id(), "item_id")


def is_replaced() -> Column:
    return col("item_replaced_id").isNotNull() & (col("item_replaced_id") != 0)


def net_quantity() -> Column:
    """Return the ordered quantity minus the canceled quantity, floored at 0."""
    return greatest(
        col("item_quantity") - col("item_canceled_quantity"), lit(Decimal(0))
    )
