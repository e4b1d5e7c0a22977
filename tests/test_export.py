"""Tests for exporting the warehouse."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from orderloom import schema
from orderloom.plans.export import export_warehouse, get_export_table
from orderloom.plans.marts import rebuild_items_mart, rebuild_orders_mart
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import open_warehouse
from tests.support import parse_timestamp, collect_sorted_rows, write_tables


def test_export_writes_sorted_copy_and_keeps_it_if_next_export_fails(
    spark, awkward_dir, tmp_path
):
    export_dir = tmp_path / "export"
    export_warehouse(spark, awkward_dir, str(export_dir))
    for table in schema.WAREHOUSE_TABLES:
        files = list(export_dir.glob(f"{table.name}/*/period=*/*.parquet"))
        assert files
        for file in files:
            keys = [
                tuple(row[name] for name in table.key)
                for row in pq.ParquetFile(file).read().to_pylist()
            ]
            assert keys == sorted(keys)

    corrupt_dir = write_tables(tmp_path / "damaged", {})
    # Deliberately corrupt one file so that the next export fails.
    (tmp_path / "damaged" / "wh_delivery.parquet").write_text("not Parquet at all")
    with pytest.raises(Exception, match="wh_delivery"):
        export_warehouse(spark, corrupt_dir, str(export_dir))

    source = open_warehouse(spark, awkward_dir)
    exported = Snapshot(spark, str(export_dir))
    for table in schema.WAREHOUSE_TABLES:
        assert collect_sorted_rows(
            exported.read(get_export_table(table))
        ) == collect_sorted_rows(source[table])
