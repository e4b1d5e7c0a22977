"""Parquet tables with atomic commits.

Spark's overwrite deletes before it writes, so readers can see a partial table and a failed job loses the old data.
Here every write goes to a new folder, and a small numbered commit file lists the folders that make up each table:

    <location>/_commits/0000000007.json
    <location>/<table>/<write_id>/[<partition_column>=<value>/]*.parquet

One commit can span several tables. Partitions that a write doesn't touch keep their files, and nothing is deleted.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from orderloom.schema import ID_RANGE, PartitionSize, Table, to_ddl
from orderloom.sources.filesystem import Folder, escape_glob
from orderloom.sources.frames import as_declared, create_empty_df

# Placeholder partition value for unpartitioned rows. It matches every partition filter.
UNPARTITIONED = "*"

# A partition filter: the partition values to select, or None for all.
type Parts = Collection[str] | None

# Once a partition spans this many folders, the next append compacts it into one.
MAX_FOLDERS_PER_PART = 64


class CommitConflictError(RuntimeError):
    """Another writer committed to the location first."""


class Snapshot:
    """The tables at a location as of one commit, by default the latest. Version 0 is the empty location.

    `marks` holds small metadata values committed with the tables, such as the last processed micro-batch.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._commits = Folder(spark, f"{self.location}/_commits")
        if version is None:
            version = int(
                (self._commits.last_name(".json") or "0").removesuffix(".json")
            )
        self.version = version
        commit = (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )
        self._tables: dict[str, dict] = commit.get("tables", {})
        self.marks: dict = commit.get("marks", {})

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        """Return whether the location has a commit log."""
        return Folder(spark, location).holds("_commits")

    @staticmethod
    def of_plain_files(spark: SparkSession, folder: str, *tables: Table) -> "Snapshot":
        """Create a snapshot over the `<table>.parquet` files of an ordinary folder."""
        snapshot = Snapshot(spark, folder, 0)
        for table in tables:
            snapshot._set(table, {UNPARTITIONED: [f"{table.name}.parquet"]})
        return snapshot

    def branch(self, location: str) -> "Transaction":
        """Shallow-clone this snapshot to a new location. Its data files are never copied or modified."""
        transaction = Transaction(self.spark, location)
        if transaction.version:
            raise FileExistsError(f"{location} already holds tables")
        root = Folder(self.spark, self.location).uri()
        transaction.marks = {
            name: value
            for name, value in self.marks.items()
            if name.endswith("part_size")
        }
        for name, table in self._tables.items():
            partitions = {
                key: [_resolve_path(root, path) for path in paths]
                for key, paths in table["parts"].items()
            }
            transaction._tables[name] = {**table, "parts": partitions}
        transaction.commit()
        return transaction

    def _set(self, table: Table, folders: dict[str, list[str]]) -> None:
        self._tables[table.name] = {
            "schema": to_ddl(table.stored_columns),
            "cut": self._cut(table),
            "parts": folders,
        }

    def _cut(self, table: Table) -> str | None:
        """Return the table's SQL partition expression at this location, or None if it is unpartitioned."""
        return table.division and table.division.expression.format(
            **self.part_size()._asdict()
        )

    def part_size(self) -> PartitionSize:
        """Return this location's configured partition size, or else the one that loads derived from its ids."""
        return PartitionSize(
            *self.marks.get("part_size", self.marks.get("fitted_part_size", ()))
        )

    def part_of(self, table: Table) -> Column:
        """Return a column with the partition value for each row of a partitioned table."""
        return expr(self._cut(table))

    def holds(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return each partition's folders: relative to the location, or absolute if inherited through `branch`.

        A table written with a different id range size is treated as unpartitioned, so its next write repartitions it.
        """
        entry = self._tables.get(table.name, {"parts": {}})
        partitions = {
            partition: list(folders) for partition, folders in entry["parts"].items()
        }
        if (
            partitions
            and table.division
            and table.division.name == ID_RANGE
            and entry.get("cut") != self._cut(table)
        ):
            return {
                UNPARTITIONED: [
                    folder for folders in partitions.values() for folder in folders
                ]
            }
        return partitions

    def read(self, table: Table, partitions: Parts = None) -> DataFrame:
        """Read the selected partitions. A table that was never written is empty."""
        paths = [
            escape_glob(_resolve_path(self.location, folder))
            for partition, folders in self.folders(table).items()
            if _is_partition_selected(partitions, partition)
            for folder in folders
        ]
        if not paths:
            return create_empty_df(self.spark, table.stored_columns)
        return self.spark.read.schema(to_ddl(table.stored_columns)).parquet(*paths)

    def parts_holding(self, table: Table, df: DataFrame) -> Parts:
        """Return the partitions that `df` maps to. Their number is bounded by `max_parts` or by the date range."""
        return self.parts_of_each({table: (table, df)})[table]

    def parts_of_each[K](
        self, requests: Mapping[K, tuple[Table, DataFrame]]
    ) -> dict[K, Parts]:
        """Compute `parts_holding` for several (table, DataFrame) pairs in a single query."""
        partitioned_keys = [
            key
            for key, (table, _) in requests.items()
            if self.folders(table).keys() - {UNPARTITIONED}
        ]
        partitions_by_key = dict.fromkeys(requests) | {
            key: set() for key in partitioned_keys
        }
        partition_dfs = [
            df.select(lit(index), expr(self._cut(table)).cast("string"))
            for index, (table, df) in enumerate(map(requests.get, partitioned_keys))
        ]
        for index, partition in (
            reduce(DataFrame.union, partition_dfs).distinct().collect()
            if partition_dfs
            else ()
        ):
            partitions_by_key[partitioned_keys[index]].add(partition)
        return partitions_by_key

    def crowded_parts(self, table: Table) -> list[str]:
        """The parts that have spread over `MAX_FOLDERS_PER_PART` folders."""
        return [
            partition
            for partition, folders in self.folders(table).items()
            if len(folders) >= MAX_FOLDERS_PER_PART
        ]

    def parts_changed_since(self, table: Table, previous: "Snapshot") -> Parts:
        """Return the partitions that changed between a previous snapshot and this one."""
        old = previous.folders(table)
        new = self.folders(table)
        changed = {
            partition
            for partition in old.keys() | new.keys()
            if old.get(partition) != new.get(partition)
        }
        return None if UNPARTITIONED in changed else changed

    def superseded_folders(self, keep_from: int) -> list[str]:
        """Return the folders referenced only by versions before `keep_from`, for a retention policy to delete."""
        referenced = {False: set(), True: set()}
        for version in range(1, self.version + 1):
            for table in Snapshot(self.spark, self.location, version)._tables.values():
                referenced[version >= min(keep_from, self.version)].update(
                    *table["parts"].values()
                )
        return sorted(
            f"{self.location}/{path}"
            for path in referenced[False] - referenced[True]
            if ":/" not in path
        )


class Transaction(Snapshot):
    """The latest snapshot plus staged writes, which are visible only to this transaction until `commit`.

    Different tables may be written from different threads.
    """

    def create_missing(self, *tables: Table) -> None:
        """Create and commit any missing tables, empty and with their declared schemas."""
        missing = [table for table in tables if not self.holds(table)]
        for table in missing:
            self._set(table, {})
        if missing:
            self.commit()

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table, compacting any fragmented partitions first."""
        if fragmented_partitions := self.crowded_parts(table):
            self.replace(
                table,
                self.read(table, fragmented_partitions).hint("rebalance"),
                fragmented_partitions,
            )
        self._write(table, self._gathered_by_part(table, df), self.folders(table))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Parts = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the rows that `read(table, partitions)` returns with `df`.

        Set `gathered` to skip the shuffle when `df` is already clustered by partition.
        """
        retained = {
            p: paths
            for p, paths in self.folders(table).items()
            if not _is_partition_selected(partitions, p)
        }
        self._write(
            table, df if gathered else self._gathered_by_part(table, df), retained
        )

    def restore(self, table: Table, previous: Snapshot) -> None:
        """Roll a table back to a previous snapshot of this location."""
        self._set(table, {})
        if previous.holds(table):
            self._tables[table.name] = previous._tables[table.name]

    def _gathered_by_part(self, table: Table, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition becomes one file, while a large one is split across many tasks."""
        return (
            df.withColumn("_part", expr(self._cut(table))).hint("rebalance", "_part")
            if table.division
            else df
        )

    def _write(
        self, table: Table, df: DataFrame, partition_folders: dict[str, list[str]]
    ) -> None:
        """Write `df` to a new folder, sorted by key, and stage it together with the existing `partition_folders`."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        path = f"{self.location}/{folder}"
        if table.division is None:
            df = as_declared(df, table.stored_columns)
            (df.sortWithinPartitions(*table.key) if table.key else df).write.parquet(
                path
            )
            partition_folders.setdefault(UNPARTITIONED, []).append(folder)
        else:
            column = table.division.name
            df = as_declared(
                df, table.stored_columns, f"{self._cut(table)} as {column}"
            )
            df.sortWithinPartitions(column, *table.key).write.partitionBy(
                column
            ).parquet(path, compression="zstd")
            for child in Folder(self.spark, path).names():
                if child.startswith(f"{column}="):
                    partition_folders.setdefault(
                        child.removeprefix(f"{column}="), []
                    ).append(f"{folder}/{child}")
        self._set(table, partition_folders)

    def commit(self, **marks) -> Snapshot:
        """Commit all staged writes as the next version. The transaction remains usable afterwards."""
        self.marks.update(marks)
        commit = json.dumps(
            {"tables": self._tables, "marks": self.marks}, indent=1, sort_keys=True
        )
        try:
            self._commits.publish_text(_commit_file_name(self.version + 1), commit)
        except FileExistsError as error:
            raise CommitConflictError(
                f"{self.location} has changed since version {self.version}"
            ) from error
        self.version += 1
        return Snapshot(self.spark, self.location, self.version)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _resolve_path(location: str, folder: str) -> str:
    return folder if ":/" in folder else f"{location}/{folder}"


def _is_partition_selected(partitions: Parts, partition: str) -> bool:
    return partitions is None or partition == UNPARTITIONED or partition in partitions
