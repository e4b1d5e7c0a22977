"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table cuts lineage, outlives any executor and tells the planner its true size, so that Spark broadcasts
it only when it is small and can otherwise split a skewed join on it.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.filesystem import Folder, escape_glob

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, which is cleaned up when the enclosing scope or the process exits."""
    folder = _scope_folder.get() or _get_process_folder(
        spark, _get_shared_folder(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    target_session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `df` to a scratch table and read it back, in `target_session` if given or else in its own session."""
    spark = target_session or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Like `materialize`, but bucket by `key` so that later joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this works best with a few high-volume keys per task.
    """
    spark = df.sparkSession
    table_name = f"orderloom_tmp_{uuid.uuid4().hex}"
    limits = ("spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets")
    writer = df.write.bucketBy(min(int(spark.conf.get(limit)) for limit in limits), key)
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_scratch_path(spark, "buckets"),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog entry. After the drop, the DataFrame keeps the bucket spec and the files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block and delete it on exit.

    Results computed within the block must be written or collected before it exits.
    """
    root = Folder(spark, _get_shared_folder(spark))
    with root.temporary_name() as name:
        token = _scope_folder.set(f"{root.path}/{name}")
        try:
            yield
        finally:
            _scope_folder.reset(token)


@cache
def _get_process_folder(spark: SparkSession, shared_folder: str) -> str:
    root = Folder(spark, shared_folder)
    exit_stack = ExitStack()
    atexit.register(exit_stack.close)
    # Cleanup is best effort: the folder can't be deleted if the JVM has already shut down.
    exit_stack.enter_context(suppress(Py4JError, OSError))
    return f"{root.path}/{exit_stack.enter_context(root.temporary_name())}"


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
