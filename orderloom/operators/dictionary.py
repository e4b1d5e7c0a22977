"""Stable surrogate keys for names in lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from orderloom.operators.joins import prepare_for_skew_join
from orderloom.operators.ordered import number_rows


def extend_dictionary(
    dictionary: DataFrame, df: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Append new names from `df` to the dictionary, assigning ids after the current maximum in code point order.

    Existing entries are never modified, so ids are stable across loads.
    """
    new_names = (
        df.select(name_column).distinct().join(dictionary, name_column, "left_anti")
    )
    new_id = get_max_id(dictionary, id_column).scalar() + col("place")
    return dictionary.unionByName(
        number_rows(new_names, [], [name_column], "place").select(
            new_id.alias(id_column), name_column
        )
    )


def get_max_id(dictionary: DataFrame, id_column: str) -> DataFrame:
    """Return a single-value DataFrame with the maximum id, or 0 if the dictionary is empty."""
    return dictionary.agg(zeroifnull(F.max(id_column)))


def get_min_id_per_name(
    dictionary: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Deduplicate the dictionary by name, keeping the lowest id."""
    return prepare_for_skew_join(
        dictionary.groupBy(name_column).agg(F.min(id_column).alias(id_column))
    )
