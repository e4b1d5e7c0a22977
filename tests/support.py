"""Test data builders and result assertions. All names, phone numbers and addresses are synthetic."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from orderloom import schema
from orderloom.schema import Table

ALL_TABLES = (schema.FEED, schema.LISTING, schema.LEDGER, *schema.WAREHOUSE_TABLES)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(9,2)": pa.decimal128(9, 2),
}

# Default values for required columns that a test doesn't specify.
DEFAULTS = {
    **dict.fromkeys(["order_id", "user_id", "driver_id", "store_id", "item_id"], 1),
    **dict.fromkeys(["payment_type_id", "item_category_id", "item_quantity"], 1),
    **dict.fromkeys(
        ["item_canceled_quantity", "item_discount", "order_discount", "delivery_cost"],
        0,
    ),
    "user_phone": "+0 100",
    "driver_phone": "+0 200",
    "store_address": "Лавка, Зареченск, ул. Первая, д. 1",
    "store_name": "Лавка",
    "store_city": "Зареченск",
    "address_text": "Подгорье, ул. Вторая, д. 2",
    "delivery_city": "Подгорье",
    "payment_type": "card",
    "item_title": "Хлеб",
    "item_category": "bakery",
    "item_price": 100,
    "created_at": "2025-03-03 10:00",
    "file_name": "a.parquet",
    "landed_at": "2025-03-04 00:00",
}

# Maps each table to the SQL statement that returns its expected contents after a load.
LOAD_STATEMENTS = {
    schema.USERS: "upsert_users",
    schema.COURIERS: "upsert_drivers",
    schema.STORES: "upsert_stores",
    schema.PAYMENT_TYPES: "extend_payment_types",
    schema.CATEGORIES: "extend_item_categories",
    schema.ORDERS: "upsert_orders",
    schema.ITEMS: "upsert_items",
    schema.LINES: "upsert_order_lines",
    schema.DELIVERIES: "upsert_deliveries",
}

# Each query's output schema, which downstream consumers rely on.
RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def _coerce_value(value, data_type: str):
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    if data_type in ("date", "timestamp_ntz"):
        timestamp = parse_timestamp(str(value))
        return timestamp.date() if data_type == "date" else timestamp
    return float(value) if data_type == "double" else value


def to_arrow(columns: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    return pa.table(
        {
            name: pa.array(
                [
                    _coerce_value(row.get(name, DEFAULTS.get(name)), data_type)
                    for row in rows
                ],
                ARROW_TYPES[data_type],
            )
            for name, data_type in columns.items()
        }
    )


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Sequence[Mapping]]
) -> str:
    """Write each table as one Parquet file in `data_dir`. Tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        columns = table.stored_columns if table is schema.FEED else table.columns
        pq.write_table(
            to_arrow(columns, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def land_file(
    landing_dir: str,
    file_name: str,
    landed_at: str | datetime,
    rows: Sequence[Mapping] | pa.Table,
) -> None:
    """Write an order file to the landing directory and set its modification time to `landed_at` (UTC)."""
    path = Path(landing_dir, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(
            rows if isinstance(rows, pa.Table) else to_arrow(schema.FEED.columns, rows),
            file,
        )
    epoch_seconds = parse_timestamp(str(landed_at)).replace(tzinfo=UTC).timestamp()
    os.utime(path, (epoch_seconds, epoch_seconds))


def run_sql(
    data_dir: str | Path, statement: str, **dataframes: DataFrame
) -> list[tuple]:
    """Run DuckDB SQL against the tables in `data_dir` and any DataFrames passed as keyword arguments."""
    return _build_duckdb_relation(data_dir, statement, dataframes).fetchall()


def _build_duckdb_relation(
    data_dir: str | Path, statement: str, dataframes: Mapping[str, DataFrame]
):
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection.sql(statement)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, selecting only `columns` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_declared_types(query_name: str, df: DataFrame) -> None:
    assert ", ".join(map(" ".join, df.dtypes)) == RESULT_TYPES[query_name]


def assert_matches_sql(df: DataFrame, data_dir: str | Path, statement: str) -> None:
    """Assert that column names and rows match the SQL result: doubles to nine significant digits, the rest exactly."""
    relation = _build_duckdb_relation(data_dir, statement, {})
    assert df.columns == list(relation.columns)
    actual = collect_sorted_rows(df)
    expected = _sort_rows(relation.fetchall())
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not all(map(_values_match, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(expected)
