"""Deterministic fold assignment and bounded sampling of labelled rows, independent of partitioning and row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, shiftrightunsigned, xxhash64


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Return the CRC-32 of the id's decimal string modulo `num_folds`, or null for a null id."""
    return crc32(col(id_column).cast("string")) % num_folds


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, key: str) -> DataFrame:
    """Return up to `limit` rows with the lowest hashes of `key`."""
    # Pre-filter so that the total task output stays near the limit, regardless of the number of tasks.
    fraction = 2 * (limit + 50) / max(df.count(), 1)
    return (
        df.filter(uniform_hash(key) < fraction).orderBy(uniform_hash(key)).limit(limit)
    )
