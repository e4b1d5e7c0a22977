"""Normalize wide feed rows and upsert them into the nine warehouse tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct

from orderloom.functions.orders import is_replaced
from orderloom.ingest.outline import BatchSummary
from orderloom.operators.dictionary import extend_dictionary, get_min_id_per_name
from orderloom.operators.joins import (
    flag_bitmap_matches,
    matching,
    not_matching,
    split_by_bitmap_filter,
    prepare_for_skew_join,
)
from orderloom.operators.upsert import greatest_per_key, get_new_or_newer_rows, upsert
from orderloom.schema import (
    CATEGORIES,
    ITEMS,
    LINES,
    ORDERS,
    PAYMENT_TYPES,
    VERSION_COLUMNS,
    WAREHOUSE_TABLES,
    Table,
)
from orderloom.session import map_concurrently, run_parallel_jobs
from orderloom.sources.scratch import materialize
from orderloom.sources.store import UNPARTITIONED, Parts, Snapshot, Transaction

# Maps each table that stores a name from the feed as an id to the lookup table defining those ids.
LOOKUP_TABLES = {ORDERS: PAYMENT_TYPES, ITEMS: CATEGORIES}

# Order lines whose replacement item is unknown. They are retried on every subsequent load.
PENDING_LINES = Table(
    "held_lines", {**LINES.columns, "reasons": "string"}, versioned=True
)

# Maximum number of consecutive ids that must be colocated in one task, regardless of the partition's range size.
IDS_PER_FILE = 2**16


class MergeResult(NamedTuple):
    """Result of merging one table: the incoming keys or names (not deduplicated) and the replaced partitions.

    `changes` holds the inserted or updated rows, unless the whole table was rewritten.
    """

    offered_keys: DataFrame
    parts: Parts
    changes: DataFrame | None = None


class Merge:
    """Merges validated feed rows, already conformed to the warehouse schema, into a transaction's tables.

    For each key, the row from the latest file is kept; ties within a file go to the greatest values in column order.
    Existing rows are ranked the same way, so the merge is idempotent and independent of row order and batching.

    A stream assigns lookup ids in arrival order. `settled_ids` holds each lookup table's maximum id when the stream
    started; ties between later ids are broken by name, as if all rows had arrived in a single load.

    Rows imported with `adopt` have no source file metadata. On a reload, `loaded_rows` from the other files are used
    instead: an existing row is kept if one of them has the same key and landed after the latest incoming row.
    """

    def __init__(
        self,
        transaction: Transaction,
        feed_df: DataFrame,
        settled_ids: Mapping[str, int] | None = None,
        loaded_rows: DataFrame | None = None,
    ):
        self._transaction = transaction
        self._rows = feed_df
        self._settled_ids = settled_ids
        self._loaded_rows = loaded_rows
        self._names = feed_df
        self._offered_parts: dict[Table, set[str]] = {}
        self._is_rival: dict[Table, Column] = {}
        self.written: dict[Table, MergeResult] = {}

    def locate(self, summary: BatchSummary) -> None:
        """Take lookup names and target partitions from the batch summary to avoid rescanning the rows per table.

        Unpartitioned tables are skipped because they are rewritten in full. This applies to every table after its
        id ranges have been widened.
        """
        self._names = summary.names
        for table in WAREHOUSE_TABLES:
            if self._transaction.folders(table).keys() - {UNPARTITIONED}:
                self._offered_parts[table] = set(summary.parts[table])
                self._is_rival[table] = col("landed_at") >= summary.first_landed
        if not summary.later_lines:
            self._is_rival[LINES] = lit(False)

    def write(self, table: Table) -> MergeResult:
        """Merge into one table, rewriting only the changed partitions. Its lookup table must be written first."""
        if table in LOOKUP_TABLES.values():
            self.written[table] = self._extend(table)
        elif table in LOOKUP_TABLES:
            self.written[table] = self._upsert(
                table, self._with_ids(LOOKUP_TABLES[table])
            )
        elif table is LINES:
            self.written[table] = self._upsert_or_hold_lines()
        else:
            self.written[table] = self._upsert(table, self._rows)
        return self.written[table]

    def _extend(self, lookup: Table) -> MergeResult:
        id_col, name_col = lookup.columns
        target_df = self._transaction.read(lookup)
        names_df = self._names.select(name_col)
        if (
            self._transaction.folders(lookup)
            and not names_df.distinct().join(target_df, name_col, "left_anti").count()
        ):
            return MergeResult(names_df, set())
        self._transaction.replace(
            lookup, extend_dictionary(target_df, names_df, id_col, name_col)
        )
        return MergeResult(names_df, None)

    def _with_ids(self, lookup: Table) -> DataFrame:
        id_col, name_col = lookup.columns
        return self._rows.join(
            get_min_id_per_name(self._transaction.read(lookup), id_col, name_col),
            name_col,
        )

    def _upsert(self, table: Table, source_df: DataFrame) -> MergeResult:
        partitions = self._offered_parts.get(table) or self._transaction.parts_holding(
            table, source_df
        )
        target_df, latest_df, precedence = self._contest(
            table, self._transaction.read(table, partitions), source_df
        )
        if self._loaded_rows is not None:
            latest_df = self._not_outdated(table, latest_df, target_df)
        if partitions is None:
            self._rewrite(table, None, target_df, latest_df, precedence)
            return MergeResult(source_df.select(*table.key), None)

        # A target row that landed before all source rows never takes precedence, so in-order files need no comparison.
        recent_df = target_df.filter(
            self._is_rival.get(table, _landed_since_earliest(source_df))
        )
        changes_df = materialize(
            get_new_or_newer_rows(recent_df, latest_df, table.key, precedence).select(
                *table.stored_columns
            )
        )
        if len(partitions) > 1:
            partitions = self._transaction.parts_holding(table, changes_df)
        elif changes_df.isEmpty():
            partitions = set()
        if partitions:
            self._rewrite(
                table, partitions, self._transaction.read(table, partitions), changes_df
            )
        return MergeResult(source_df.select(*table.key), partitions, changes_df)

    def _contest(
        self, table: Table, target_df: DataFrame, source_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the target rows, the top-ranked source row per key, and the columns that determine precedence."""
        precedence = [*VERSION_COLUMNS, *table.values]
        if self._settled_ids and table in LOOKUP_TABLES:
            lookup = LOOKUP_TABLES[table]
            target_df = self._with_id_order(target_df, lookup)
            source_df = self._with_id_order(source_df, lookup)
            precedence.insert(precedence.index(lookup.key[0]), "id_order")
        # Ranking requires a sort. Stores and items repeat heavily within a file, so deduplicate them by hash first.
        candidates_df = (
            source_df
            if "order_id" in table.key
            else source_df.select(*table.key, *precedence).distinct()
        )
        return (
            target_df,
            greatest_per_key(candidates_df, table.key, precedence),
            precedence,
        )

    def _rewrite(
        self,
        table: Table,
        partitions: Parts,
        target_df: DataFrame,
        source_df: DataFrame,
        precedence: Sequence[str] = (),
    ) -> None:
        """Upsert using a single shuffle that also clusters the rows by output file."""
        file_keys = [
            self._transaction.part_of(table),
            expr(f"{table.range_column} div {IDS_PER_FILE}"),
        ]
        self._transaction.replace(
            table,
            upsert(target_df, source_df, table.key, precedence, file_keys),
            partitions,
            gathered=True,
        )

    def _not_outdated(
        self, table: Table, latest_df: DataFrame, target_df: DataFrame
    ) -> DataFrame:
        key = list(table.key)
        loaded_df = self._loaded_rows
        if table is LINES:
            loaded_df, _ = split_by_replacement(loaded_df, self._known_items())
        last_landed_df = (
            loaded_df.groupBy(*key)
            .agg(F.max("landed_at").alias("last_offer"))
            .join(target_df, key, "left_semi")
        )
        is_stale = coalesce(col("last_offer") > col("landed_at"), lit(False))
        return (
            latest_df.join(last_landed_df, key, "left")
            .filter(~is_stale)
            .drop("last_offer")
        )

    def _with_id_order(self, df: DataFrame, lookup: Table) -> DataFrame:
        """Add the sort key `id_order`: ids that predate the stream sort numerically, followed by newer ids by name."""
        id_col, name_col = lookup.columns
        rank = least(id_col, lit(self._settled_ids[lookup.name] + 1)).alias("rank")
        id_order_df = self._transaction.read(lookup).select(
            id_col, struct(rank, name_col).alias("id_order")
        )
        return df.join(id_order_df, id_col, "left")

    def _upsert_or_hold_lines(self) -> MergeResult:
        """Upsert new and pending order lines, deferring those whose replacement item is still unknown."""
        pending_df = self._transaction.read(PENDING_LINES).drop("reasons")
        item_ids_df = self._known_items()
        lines_df = self._rows.select(*LINES.stored_columns)
        # Only lines with a replacement are read more than once, so only they are materialized.
        replaced_df = materialize(
            lines_df.filter(is_replaced()).unionByName(pending_df)
        )
        valid_df, unmatched_df = split_by_replacement(replaced_df, item_ids_df)
        source_df = lines_df.filter(~is_replaced()).unionByName(valid_df)
        if LINES in self._offered_parts:
            # The batch summary doesn't cover pending lines that this load resolves.
            resolved_df, _ = split_by_replacement(pending_df, item_ids_df)
            if partitions := self._transaction.parts_holding(LINES, resolved_df):
                self._offered_parts[LINES] |= partitions
                self._is_rival[LINES] |= _landed_since_earliest(resolved_df)

        def write_pending_lines() -> None:
            combined_df = unmatched_df.withColumn("held", lit(True)).unionByName(
                pending_df.withColumn("held", lit(False))
            )
            diff_df = combined_df.groupBy(*lines_df.columns).agg(
                (F.min("held") == F.max("held")).alias("differs")
            )
            if (
                not self._transaction.holds(PENDING_LINES)
                or diff_df.filter("differs").count()
            ):
                reasons = lit("item_replaced_id:unknown")
                self._transaction.replace(
                    PENDING_LINES,
                    unmatched_df.distinct().withColumn("reasons", reasons),
                )

        result, _ = run_parallel_jobs(
            self._transaction.spark,
            lambda: self._upsert(LINES, source_df),
            write_pending_lines,
        )
        return result

    def _known_items(self) -> DataFrame:
        item_ids_df = self._transaction.read(ITEMS).select("item_id")
        return (
            item_ids_df
            if ITEMS in self.written
            else prepare_for_skew_join(
                item_ids_df.union(self._rows.select("item_id")).distinct()
            )
        )


class RetractionScope:
    """The `keys` of each table that may change when only the files in `valid_files_df` are retained.

    They are computed by `find_invalidated_keys` in one scan per table. The order line keys assume that none of the
    invalidated items are restored.
    """

    def __init__(self, snapshot: Snapshot, valid_files_df: DataFrame):
        item_ids_df = snapshot.read(ITEMS).select("item_id")

        def find_table_keys(table: Table) -> DataFrame:
            return materialize(
                find_invalidated_keys(
                    table, snapshot.read(table), valid_files_df, item_ids_df
                )
            )

        tables = [
            table
            for table in WAREHOUSE_TABLES
            if table.versioned and table is not LINES
        ]
        self.keys = dict(
            zip(tables, map_concurrently(snapshot.spark, find_table_keys, tables))
        )

        lines_df = (
            snapshot.read(LINES)
            .select(*LINES.key, "item_replaced_id", "file_name")
            .dropna(subset="file_name")
        )
        lines_df = lines_df.join(
            valid_files_df.withColumn("valid", lit(True)), "file_name", "left"
        )
        self._doubtful_lines = materialize(
            lines_df.filter(col("valid").isNull() | is_replaced()).drop("valid")
        )
        self._valid_files = valid_files_df
        self.keys[LINES] = self.void_lines(
            item_ids_df.join(self.keys[ITEMS], "item_id", "left_anti")
        )

    def void_lines(self, item_ids_df: DataFrame) -> DataFrame:
        """Return the keys of the order lines that are invalidated if only the given items remain."""
        return materialize(
            find_invalidated_keys(
                LINES, self._doubtful_lines, self._valid_files, item_ids_df
            )
        )

    def narrow(self, checked_df: DataFrame) -> DataFrame:
        """Prune feed rows that cannot match an invalidated key and cannot be quarantined or deferred."""
        flagged_df = checked_df.withColumn("needed", col("faulty") | is_replaced())
        for column in sorted({table.range_column for table in self.keys}):
            id_dfs = (
                keys_df.select(column)
                for table, keys_df in self.keys.items()
                if table.range_column == column
            )
            flagged_df = flag_bitmap_matches(
                flagged_df, reduce(DataFrame.union, id_dfs), column, "needed"
            )
        return flagged_df.filter("needed").drop("needed")


class Retraction(Merge):
    """A merge that recomputes only the invalidated keys, since the current row for every other key is still valid.

    Candidates are the rows in `base_snapshot` and the feed rows from valid files loaded after it.
    Keys with no candidate are deleted.
    """

    def __init__(self, base_snapshot: Snapshot, scope: RetractionScope, *merge_args):
        super().__init__(*merge_args)
        self._earlier = base_snapshot
        self._stakes = scope

    def locate(self, summary: BatchSummary) -> None:
        """Take only the lookup names from the summary; partitions come from the invalidated keys, not the feed rows."""
        self._names = summary.names

    def _upsert(self, table: Table, source_df: DataFrame) -> MergeResult:
        keys_df = (
            self._stakes.void_lines(self._known_items())
            if table is LINES
            else self._stakes.keys[table]
        )
        partitions = self._transaction.parts_holding(table, keys_df)
        if not partitions and keys_df.isEmpty():
            return MergeResult(keys_df, set())

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return matching(
                split_by_bitmap_filter(df, keys_df, table.range_column)[0],
                keys_df,
                table.key,
            )

        base_df = filter_by_keys(
            self._earlier.read(table, self._earlier.parts_holding(table, keys_df))
        )
        base_df, latest_df, precedence = self._contest(
            table,
            base_df,
            split_by_bitmap_filter(source_df, keys_df, table.range_column)[0],
        )
        restored_df = materialize(
            upsert(base_df, filter_by_keys(latest_df), table.key, precedence).select(
                *table.stored_columns
            )
        )
        possible_matches_df, unmatched_df = split_by_bitmap_filter(
            self._transaction.read(table, partitions), keys_df, table.range_column
        )
        unchanged_df = unmatched_df.unionByName(
            not_matching(possible_matches_df, keys_df, table.key)
        )
        self._transaction.replace(
            table, unchanged_df.unionByName(restored_df), partitions
        )
        return MergeResult(keys_df, partitions, restored_df)


def _landed_since_earliest(source_df: DataFrame) -> Column:
    return col("landed_at") >= source_df.agg(F.min("landed_at")).scalar()


def find_invalidated_keys(
    table: Table,
    target_df: DataFrame,
    valid_files_df: DataFrame,
    item_ids_df: DataFrame,
) -> DataFrame:
    """Return the keys of loaded rows whose file isn't in `valid_files_df` or replacement isn't in `item_ids_df`."""
    loaded_df = target_df.dropna(subset="file_name")
    invalidated_df = loaded_df.join(valid_files_df, "file_name", "left_anti")
    if table is LINES:
        invalidated_df = invalidated_df.unionByName(
            split_by_replacement(loaded_df, item_ids_df)[1]
        )
    return invalidated_df.select(*table.key)


def split_by_replacement(
    lines_df: DataFrame, item_ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split order lines into valid lines and lines to defer because their replacement is not in `item_ids_df`."""
    replaced_df = lines_df.filter(is_replaced())
    known_ids_df = item_ids_df.toDF("item_replaced_id")
    valid_df = lines_df.filter(~is_replaced()).unionByName(
        replaced_df.join(known_ids_df, "item_replaced_id", "left_semi")
    )
    return valid_df, replaced_df.join(known_ids_df, "item_replaced_id", "left_anti")
