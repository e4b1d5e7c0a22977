"""Audit the integrity constraints that a database would enforce but file storage doesn't."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when, zeroifnull

from orderloom.functions.cleaning import to_lossless_json
from orderloom.operators.counts import count_rows_by_name
from orderloom.operators.joins import matching
from orderloom.quality.constraints import (
    find_not_null_violations,
    orphan_rows,
    find_duplicate_keys,
    filter_rows_with_foreign_key,
)
from orderloom.schema import WAREHOUSE_TABLES, Table
from orderloom.session import run_parallel_jobs
from orderloom.sources.frames import create_empty_df
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import Transaction
from orderloom.sources.tables import Warehouse, open_warehouse

log = logging.getLogger(__name__)

FOREIGN_KEYS = Table(
    "foreign_keys",
    {
        "child_column": "string",
        "parent_table": "string",
        "child_rows": "bigint",
        "orphan_rows": "bigint",
        "unused_parents": "bigint",
    },
    key=("child_column",),
)

# `rule` is '<table> primary key', '<table> not null' or '<table>.<column> foreign key'.
OFFENDING_ROWS = Table("offending_rows", {"rule": "string", "row_json": "string"})


@dataclass(frozen=True)
class AuditResult:
    """Foreign key statistics, the offending rows, and the row count for each violated rule."""

    foreign_keys: DataFrame
    offending_rows: DataFrame
    violations: dict[str, int]

    @property
    def passed(self) -> bool:
        return not self.violations


def audit_warehouse(
    spark: SparkSession, warehouse: str, output_path: str
) -> AuditResult:
    """Check all primary key, foreign key and not-null constraints, and write the results to `output_path`."""
    tables = open_warehouse(spark, warehouse)
    transaction = Transaction(spark, output_path)
    _, counts = run_parallel_jobs(
        spark,
        lambda: transaction.replace(FOREIGN_KEYS, _compute_foreign_key_stats(tables)),
        lambda: count_rows_by_name(_find_key_and_null_violations(tables)),
    )
    counts |= {
        f"{row.child_column} foreign key": row.orphan_rows
        for row in transaction.read(FOREIGN_KEYS).collect()
    }
    # Only keys have been shuffled so far. Fetch full rows just for the violated rules.
    transaction.replace(
        OFFENDING_ROWS,
        _find_offending_rows(tables, {rule for rule, count in counts.items() if count}),
    )

    violations = dict(
        transaction.read(OFFENDING_ROWS).groupBy("rule").count().collect()
    )
    snapshot = transaction.commit(passed=not violations)
    if violations:
        log.error("audit of %s: FAIL %s", warehouse, violations)
    else:
        log.info("audit of %s: PASS", warehouse)
    return AuditResult(
        snapshot.read(FOREIGN_KEYS), snapshot.read(OFFENDING_ROWS), violations
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the warehouse in `data_dir` and return the orphan and unreferenced parent counts per foreign key."""
    return audit_warehouse(
        spark, data_dir, new_scratch_path(spark, "audit")
    ).foreign_keys


def _compute_foreign_key_stats(tables: Warehouse) -> DataFrame:
    def compute_stats(child: Table, column: str, parent: Table) -> DataFrame:
        references = filter_rows_with_foreign_key(tables[child], column).select(
            col(column).alias("id"), lit(False).alias("known")
        )
        by_id = references.union(tables[parent].select(*parent.key, lit(True))).groupBy(
            "id"
        )
        return by_id.agg(
            count_if(~col("known")).alias("uses"), bool_or("known").alias("known")
        ).agg(
            lit(f"{child.name}.{column}").alias("child_column"),
            lit(parent.name).alias("parent_table"),
            zeroifnull(F.sum("uses")).alias("child_rows"),
            zeroifnull(F.sum(when(~col("known"), col("uses")))).alias("orphan_rows"),
            count_if(col("uses") == 0).alias("unused_parents"),
        )

    stats = [
        compute_stats(table, column, parent)
        for table in WAREHOUSE_TABLES
        for column, parent in table.parents.items()
    ]
    return reduce(DataFrame.union, stats)


def _find_key_and_null_violations(tables: Warehouse) -> dict[str, DataFrame]:
    violations = {}
    for table in WAREHOUSE_TABLES:
        violations[f"{table.name} primary key"] = find_duplicate_keys(
            table, tables[table]
        )
        violations[f"{table.name} not null"] = find_not_null_violations(
            table, tables[table]
        )
    return violations


def _find_offending_rows(
    tables: Warehouse, violated_rules: Collection[str]
) -> DataFrame:
    offending_df = create_empty_df(tables.orders.sparkSession, OFFENDING_ROWS.columns)
    for table in WAREHOUSE_TABLES:
        df = tables[table]
        rules = {
            f"{table.name} primary key": matching(
                df, find_duplicate_keys(table, df), table.key
            ),
            f"{table.name} not null": find_not_null_violations(table, df),
        }
        for column, parent in table.parents.items():
            rules[f"{table.name}.{column} foreign key"] = orphan_rows(
                df, column, parent, tables[parent]
            )
        for rule in rules.keys() & violated_rules:
            offending_df = offending_df.union(
                rules[rule].select(lit(rule), to_lossless_json(*table.columns))
            )
    return offending_df
