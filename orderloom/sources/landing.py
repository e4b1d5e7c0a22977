"""List the landing folder, read its denormalized order files and detect new arrivals.

An order file is a single Parquet file or, if too large for one writer, a folder of arbitrarily named part files.
In both cases it must be given its '.parquet' suffix only once it is fully written.

Every row is tagged with `file_name`, `file_part` (empty for a single file) and `landed_at` (the file's
modification time).
"""

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnan,
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from orderloom.functions.dates import to_utc_ntz
from orderloom.schema import FEED, LISTING
from orderloom.session import map_concurrently
from orderloom.sources.filesystem import Folder, escape_glob
from orderloom.sources.frames import create_empty_df, create_small_df

log = logging.getLogger(__name__)

DATA_SUFFIX = ".parquet"

_READ_COLUMNS = {
    **FEED.stored_columns,
    "file_part": "string",
    "unconverted": "array<string>",
}
_FILE_DETAILS = "path string, modificationTime timestamp, length bigint, content binary"
_READ_ERRORS = (Py4JJavaError, PySparkException)


class Landing(NamedTuple):
    """A landing folder whose modification times are unreliable because copying has reset or rounded them.

    `listing` (file_name, landed_at) defines the file order instead; unlisted files sort last. With `stated_times`,
    a file's own `landed_at` column timestamps its rows. This lets the file's producer override all later corrections,
    so use it only for files restored from your own archive.
    """

    folder: str
    listing: DataFrame | None = None
    stated_times: bool = False

    @staticmethod
    def of(landing: "str | Landing") -> "Landing":
        return Landing(landing) if isinstance(landing, str) else landing


class OrderFiles(NamedTuple):
    """The rows of the readable files and the names of the unreadable ones."""

    rows: DataFrame
    unreadable: list[str]


def is_data_file() -> Column:
    """Return a case-sensitive predicate that `file_name` has the suffix of a fully written order file."""
    return col("file_name").endswith(DATA_SUFFIX)


def list_landing(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Return the name and landing time of each entry in the landing folder."""
    folder, listing_df, _ = Landing.of(landing)
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"no landing folder at {folder}")
    entries_df = create_small_df(
        spark, LISTING.columns, Folder(spark, folder).entries()
    )
    return (
        entries_df
        if listing_df is None
        else entries_df.select("file_name").join(listing_df, "file_name", "left")
    )


def get_ordered_file_names(listing_df: DataFrame) -> list[str]:
    """Return the file names sorted by landing time (nulls last), then by code point."""
    entries = listing_df.select(
        col("landed_at").isNull(), "landed_at", "file_name"
    ).collect()
    return [name for *_, name in sorted(entries)]


def read_files(
    spark: SparkSession, landing: str | Landing, file_names: Sequence[str]
) -> OrderFiles:
    """Read order files into the declared schema, regardless of their source types and column order.

    Columns are matched by name; unknown ones are dropped and missing ones are null. A value that fails to cast
    becomes null, and its column is listed in the row's `unconverted` array. Files with the same schema share a scan.
    """
    folder, _, use_embedded_times = Landing.of(landing)
    hidden_names = [name for name in file_names if name.startswith(("_", "."))]
    views = [
        (folder, "", {}, [name for name in file_names if name not in hidden_names])
    ]
    if hidden_names:
        views.append(_mount_hidden_files(Folder(spark, folder), hidden_names))

    dfs, unreadable = [], []
    for root, prefix, options, visible_names in views:
        paths = {name: escape_glob(f"{root}/{prefix}{name}") for name in visible_names}
        raw_dfs, failed = _scan_by_schema(spark, paths, options)
        source_file_cols = _source_file_columns(
            root if prefix else Folder(spark, root).uri(), prefix
        )
        dfs += [
            _cast_to_declared_schema(raw_df, source_file_cols, use_embedded_times)
            for raw_df in raw_dfs
        ]
        unreadable += failed
    return OrderFiles(
        reduce(DataFrame.union, dfs or [create_empty_df(spark, _READ_COLUMNS)]),
        unreadable,
    )


def read_all(
    spark: SparkSession, landing: str | Landing, file_names: Sequence[str]
) -> DataFrame:
    """Return the rows from `read_files`. Raises OSError if any file is unreadable."""
    df, unreadable = read_files(spark, landing, file_names)
    if unreadable:
        raise OSError(
            f"can't read these files in {Landing.of(landing).folder}: {', '.join(unreadable)}"
        )
    return df


def _mount_hidden_files(
    folder: Folder, file_names: Sequence[str]
) -> tuple[str, str, dict[str, str], Sequence[str]]:
    """Mount files under prefixed names in a Hadoop ViewFs, because Spark skips names starting with '_' or '.'.

    The mount table exists only in the read options, and no data is copied.
    """
    view = f"landing{uuid.uuid4().hex}"
    prefix = "file"
    links = {
        f"fs.viewfs.mounttable.{view}.link./{prefix}{name}": folder.address_of(name)
        for name in file_names
    }
    return (
        f"viewfs://{view}",
        prefix,
        links | {"fs.viewfs.impl.disable.cache": "true"},
        file_names,
    )


def count_cast_failures(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Count the values that `read_files` failed to cast, for each column with failures.

    For pre-aggregated input, `weight` names the column holding the number of source rows per row.
    """
    failed_df = df.withColumn("column_name", explode("unconverted"))
    return failed_df.groupBy("column_name").agg(
        (F.sum(weight) if weight else count("*")).alias("unconverted_values")
    )


def stream_file_arrivals(
    spark: SparkSession, landing: str | Landing, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_name` of each arriving order file, once per part file. File contents aren't read.

    Spark's file source skips empty files and names starting with '_' or '.'. Its batch limit counts part files, so
    `files_per_batch` is scaled by the average number of part files per order file.
    """
    folder = Landing.of(landing).folder
    parts_per_batch = files_per_batch and ceil(
        files_per_batch * _mean_parts_per_file(spark, folder)
    )
    reader = spark.readStream.format("binaryFile").options(
        **get_stream_options(parts_per_batch)
    )
    files_df = reader.schema(_FILE_DETAILS).load(escape_glob(folder))
    return (
        files_df.select(*_source_file_columns(Folder(spark, folder).uri()))
        .filter(is_data_file())
        .select("file_name")
    )


def _mean_parts_per_file(spark: SparkSession, folder: str) -> float:
    listing_df = spark.read.load(
        escape_glob(folder), "binaryFile", _FILE_DETAILS, recursiveFileLookup=True
    )
    source_files_df = listing_df.select(
        *_source_file_columns(Folder(spark, folder).uri())
    )
    part_count, file_count = source_files_df.agg(
        count("*"), count_distinct("file_name")
    ).first()
    return part_count / file_count if file_count else 1


def get_stream_options(files_per_batch: int | None) -> dict[str, object]:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    return options | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def _scan_by_schema(
    spark: SparkSession, paths: Mapping[str, str], options: Mapping[str, str]
) -> tuple[list[DataFrame], list[str]]:
    """Return one DataFrame per schema, and the names of the unreadable files.

    Schema merging on the executors usually succeeds. Footers are read file by file only if it fails.
    """
    if not paths:
        return [], []
    try:
        return [
            spark.read.options(**options, mergeSchema=True).parquet(*paths.values())
        ], []
    except _READ_ERRORS:
        log.info(
            "the files have no common layout, so their footers are read one by one"
        )

    def read_schema(name: str) -> StructType | None:
        try:
            return spark.read.options(**options).parquet(paths[name]).schema
        except _READ_ERRORS:
            log.warning(
                "can't read %s as Parquet",
                name,
                exc_info=log.isEnabledFor(logging.DEBUG),
            )
            return None

    by_schema = defaultdict(list)
    for name, schema in zip(paths, map_concurrently(spark, read_schema, paths)):
        by_schema[schema].append(name)
    unreadable = by_schema.pop(None, [])
    reader = spark.read.options(**options)
    return [
        reader.schema(schema).parquet(*map(paths.get, names))
        for schema, names in by_schema.items()
    ], unreadable


def _cast_to_declared_schema(
    df: DataFrame, source_file_cols: Sequence[Column], use_embedded_times: bool
) -> DataFrame:
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    cast_columns, failures = {}, []
    for name, target_type in (
        FEED.columns | ({"landed_at": "timestamp_ntz"} if use_embedded_times else {})
    ).items():
        if name not in source_types:
            cast_columns[name] = lit(None).cast(target_type).alias(name)
        elif source_types[name] == target_type:
            cast_columns[name] = col(name)
        else:
            # DataFrame libraries write missing values as NaN, so it doesn't count as a cast failure.
            nan_means_null = (
                source_types[name] in ("float", "double") and target_type != "double"
            )
            source_value = (
                when(~isnan(name), col(name)) if nan_means_null else col(name)
            )
            cast_value = _cast_via_string(source_value, source_types[name], target_type)
            cast_columns[name] = cast_value.alias(name)
            failures.append(when(source_value.isNotNull() & cast_value.isNull(), name))
    modified_at = to_utc_ntz(col("_metadata.file_modification_time"))
    landed_at = coalesce(cast_columns.pop("landed_at", lit(None)), modified_at).alias(
        "landed_at"
    )
    unconverted = (
        array_compact(array(*failures)) if failures else array().cast("array<string>")
    )
    return df.select(
        *cast_columns.values(),
        landed_at,
        *source_file_cols,
        unconverted.alias("unconverted"),
    )


def _cast_via_string(value: Column, source_type: str, target_type: str) -> Column:
    """Cast via string, which works for any source type and keeps a 32-bit 0.1 from becoming 0.100000001."""
    if target_type == "bigint" and source_type.startswith(
        ("int", "float", "double", "decimal")
    ):
        return value.try_cast(target_type)
    text = (to_utc_ntz(value) if source_type == "timestamp" else value).cast("string")
    if target_type == "string":
        return text
    # Each failed cast throws internally, which is slow for columns full of placeholders such as 'n/a'.
    return when(text.rlike(r"(?i)\d|nan|inf"), text.try_cast(target_type))


def _source_file_columns(folder_uri: str, prefix: str = "") -> list[Column]:
    """Extract `file_name` (with `prefix` stripped) and `file_part` from each row's source file URI."""
    # Spark formats a URI without a host as 'file:/a', with a single slash.
    depth = re.sub(":///", ":/", folder_uri).rstrip("/").count("/") + 1
    path = col("_metadata.file_path")
    entry = substring_index(path, "/", depth + 1)
    # '+' is literal in a URI path, but url_decode would turn it into a space.
    encoded = substring_index(entry, "/", -1)
    name = when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)
    part = when(entry == path, "").otherwise(substr(path, length(entry) + 2))
    return [
        substr(name, lit(len(prefix) + 1)).alias("file_name"),
        part.alias("file_part"),
    ]
