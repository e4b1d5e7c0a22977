"""Exact money arithmetic.

Amounts stay decimal from storage to output so that sums don't depend on row order. The casts keep every
intermediate type within 38 digits of precision, beyond which Spark would silently reduce the scale.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

# Holds quantity x price x two discount factors without rounding.
EXACT_DECIMAL_TYPE = "decimal(34,12)"


def discount_factor(percent_column: str) -> Column:
    """Convert a percentage discount to a price multiplier, e.g. 15 to 0.85."""
    return (1 - col(percent_column) * Decimal("0.01")).cast("decimal(6,4)")


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts into a decimal type that allows further addition and subtraction without precision loss."""
    return F.sum(amount).cast(EXACT_DECIMAL_TYPE)


def round_to_cents(amount: Column, precision: int = 18) -> Column:
    """Round to two decimal places, half away from zero."""
    return amount.cast(f"decimal({precision},2)")


def sum_to_cents(amount: Column | str, precision: int = 18) -> Column:
    """Sum exactly, then round once to cents. Return 0 for empty or all-null input."""
    return coalesce(
        round_to_cents(F.sum(amount), precision), round_to_cents(lit(0), precision)
    )


def divide_to_cents(amount: Column, count: Column, precision: int = 18) -> Column:
    """Divide an exact amount by a count and round once to cents. Return 0 when the count is 0.

    Decimal division would cause double rounding, so the quotient is first truncated to three decimal places.
    """
    thousandths = call_function("div", amount * 1000, count)
    return round_to_cents(
        when(count == 0, 0).otherwise(thousandths) * Decimal("0.001"), precision
    )
