"""Validate feed rows against the warehouse constraints and label invalid rows with rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orderloom.functions.cleaning import ADDRESS_SEPARATOR, extract_address_part
from orderloom.schema import FEED, WAREHOUSE_TABLES

_WAREHOUSE_TYPES = {
    name: dtype for table in WAREHOUSE_TABLES for name, dtype in table.columns.items()
}

# The smallest absolute value that overflows each type when rounded to two decimal places.
_OVERFLOW_THRESHOLDS = {"decimal(5,2)": 999.995, "decimal(9,2)": 9_999_999.995}


def _build_error_conditions(name: str) -> dict[str, str]:
    """Map each validation error for a required column to its SQL condition. Only the first match is reported."""
    conditions = {"null": f"{name} IS NULL"}
    if FEED.columns[name] == "double":
        conditions["nan"] = f"isnan({name})"
        conditions["range"] = (
            f"abs({name}) >= {_OVERFLOW_THRESHOLDS[_WAREHOUSE_TYPES[name]]}D"
        )
    if name == "store_address":
        conditions["no_city"] = f"NOT contains({name}, '{ADDRESS_SEPARATOR}')"
    return conditions


_ERROR_CONDITIONS = {
    name: _build_error_conditions(name) for name in sorted(FEED.required)
}
_IS_INVALID_SQL = " OR ".join(
    condition
    for conditions in _ERROR_CONDITIONS.values()
    for condition in conditions.values()
)


def validate_rows(feed_df: DataFrame) -> DataFrame:
    """Add a boolean `faulty` column that flags rows failing any validation check."""
    return feed_df.withColumn("faulty", expr(_IS_INVALID_SQL))


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `validate_rows`."""
    return validated_df.filter(~col("faulty")).drop("faulty")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """The other rows, each with all its faults as `reasons`, such as 'item_price:nan,user_id:null'."""
    reason_exprs = []
    for name, conditions in _ERROR_CONDITIONS.items():
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{name}:{error}'"
            for error, condition in conditions.items()
        )
        reason_exprs.append(f"CASE {when_clauses} END")
    return (
        validated_df.filter("faulty")
        .drop("faulty")
        .withColumn("reasons", expr(f"concat_ws(',', {', '.join(reason_exprs)})"))
    )


def drop_invalid_rows(feed_df: DataFrame) -> DataFrame:
    """Validate feed rows and return only the valid ones, for jobs that don't need the rejected rows."""
    return get_accepted_rows(validate_rows(feed_df))


def cast_to_decimals(valid_df: DataFrame) -> DataFrame:
    """Cast the double columns of valid rows to their warehouse decimal types, rounding half away from zero."""
    double_columns = [name for name, dtype in FEED.columns.items() if dtype == "double"]
    return valid_df.withColumns(
        {name: col(name).cast(_WAREHOUSE_TYPES[name]) for name in double_columns}
    )


def to_warehouse_schema(valid_df: DataFrame) -> DataFrame:
    """Conform valid rows to the warehouse: cast doubles to decimals and order times to dates, and parse addresses."""
    return cast_to_decimals(valid_df).withColumns(
        {
            **{
                name: col(name).cast("date")
                for name in ("created_at", "paid_at", "canceled_at")
            },
            "store_name": extract_address_part("store_address", 1),
            "store_city": extract_address_part("store_address", 2),
            "delivery_city": extract_address_part("address_text", 1),
        }
    )
