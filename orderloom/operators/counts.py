"""Row counts for multiple DataFrames in a single query."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def count_rows_by_name(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each named DataFrame in a single query, so that Spark runs the branches in parallel."""
    tagged_dfs = [df.select(lit(name).alias("name")) for name, df in dfs.items()]
    counts = dict(reduce(DataFrame.union, tagged_dfs).groupBy("name").count().collect())
    return {name: counts.get(name, 0) for name in dfs}
