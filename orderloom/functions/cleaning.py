"""Expressions for parsing addresses and normalizing values for comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnan,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    trim,
    unhex,
    when,
)

ADDRESS_SEPARATOR = ", "


def extract_address_part(address_column: str, position: int) -> Column:
    """Return the untrimmed address component at a 1-based position, or the last component if there are fewer."""
    return substring_index(
        substring_index(address_column, ADDRESS_SEPARATOR, position),
        ADDRESS_SEPARATOR,
        -1,
    )


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def to_lossless_json(*columns: str) -> Column:
    """Serialize columns to JSON at full precision; by default Spark truncates timestamps to milliseconds."""
    return to_json(
        struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )


def hash_columns(*columns: str) -> Column:
    """Return the 32-byte SHA-256 hash of the columns, for use in equality comparisons."""
    return unhex(sha2(to_lossless_json(*columns), 256))


def normalize_negative_zero(df: DataFrame) -> DataFrame:
    """Replace -0.0 with 0.0 in every double column, since the two compare equal but serialize differently."""
    return df.withColumns(
        {name: col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null and -0.0 with 0.0 in every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: when(~isnan(name), col(name) + 0.0) for name in double_columns}
    )
