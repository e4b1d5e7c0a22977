"""Tests for listing and reading order files, including files with inconsistent schemas."""

from decimal import Decimal

import pyarrow as pa
import pytest

from orderloom.schema import FEED, LISTING
from orderloom.sources.frames import create_small_df
from orderloom.sources.landing import (
    Landing,
    list_landing,
    get_ordered_file_names,
    read_files,
    count_cast_failures,
)
from tests.support import parse_timestamp, day, land_file, collect_sorted_rows


def test_listing_returns_files_with_utc_timestamps(spark, tmp_path, as_on_a_cluster):
    land_file(str(tmp_path), "a.parquet", "2025-03-09 02:30", [{}])
    expected = [("a.parquet", parse_timestamp("2025-03-09 02:30"))]
    assert collect_sorted_rows(list_landing(spark, str(tmp_path))) == expected
    assert (
        collect_sorted_rows(
            read_files(spark, str(tmp_path), ["a.parquet"]).rows,
            "file_name",
            "landed_at",
        )
        == expected
    )


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_landing(spark, str(tmp_path / "typo"))


def test_special_characters_in_file_names_are_treated_literally(spark, tmp_path):
    names = ["a (1)+%20.parquet", "b[0]*.parquet", "заказы {1,2}.parquet"]
    names = [".h i+%20.parquet", "_h[0].parquet", *names]
    for name in [*names, "b0x.parquet"]:
        land_file(str(tmp_path), name, "2025-03-01", [{}])
    assert collect_sorted_rows(
        read_files(spark, str(tmp_path), names).rows, "file_name"
    ) == [(name,) for name in names]


def test_explicit_listing_orders_files_with_microsecond_precision(spark, tmp_path):
    for name in "abc":
        land_file(str(tmp_path), name, "2025-03-01", [{}])
    listing_rows = [
        ("b", parse_timestamp("2025-03-01 00:00:00.000900")),
        ("c", parse_timestamp("2025-03-01 00:00:00.000100")),
    ]
    landing = Landing(
        str(tmp_path), create_small_df(spark, LISTING.columns, listing_rows)
    )
    assert get_ordered_file_names(list_landing(spark, landing)) == ["c", "b", "a"]


def test_directory_of_part_files_is_read_as_one_file(spark, tmp_path):
    for part in (1, 2):
        land_file(
            str(tmp_path),
            f"big drop.parquet/part-{part}.parquet",
            "2025-03-01",
            [{"order_id": part}],
        )
    df = read_files(spark, str(tmp_path), ["big drop.parquet"]).rows
    assert collect_sorted_rows(df, "file_name", "order_id") == [
        ("big drop.parquet", 1),
        ("big drop.parquet", 2),
    ]


def test_landed_at_column_is_used_only_when_stated_times_is_enabled(spark, tmp_path):
    land_file(
        str(tmp_path),
        "a.parquet",
        "2025-03-01",
        pa.table({"order_id": [1], "landed_at": [parse_timestamp("2024-01-01")]}),
    )
    for landing, expected_time in [
        (str(tmp_path), "2025-03-01"),
        (Landing(str(tmp_path), stated_times=True), "2024-01-01"),
    ]:
        assert collect_sorted_rows(
            read_files(spark, landing, ["a.parquet"]).rows, "landed_at"
        ) == [(parse_timestamp(expected_time),)]


def test_timezone_aware_timestamps_are_read_as_utc_regardless_of_session_timezone(
    spark, tmp_path, as_on_a_cluster
):
    land_file(
        str(tmp_path),
        "a.parquet",
        "2025-03-01",
        pa.table({"paid_at": [parse_timestamp("2025-03-01 01:00+03:00")]}),
    )
    assert collect_sorted_rows(
        read_files(spark, str(tmp_path), ["a.parquet"]).rows, "paid_at"
    ) == [(parse_timestamp("2025-02-28 22:00"),)]


def test_files_with_different_schemas_are_cast_to_feed_schema(spark, tmp_path):
    # text.parquet deliberately contains values that cannot be cast.
    files = {
        "text.parquet": {
            "order_id": ["1", "9007199254740993", "two"],
            "item_price": ["0.1", "-Infinity", "free"],
            "paid_at": ["2025-03-01 10:00:00.000001", None, "n/a"],
        },
        "narrow.parquet": {
            "PAID_AT": [day("2025-03-02")],
            "note": ["extra"],
            "item_price": pa.array([0.1], pa.float32()),
            "Order_Id": pa.array([3], pa.int32()),
        },
        "decimal.parquet": {
            "order_id": [Decimal(4), Decimal(10**19)],
            "item_price": [5, 6],
        },
        "floating.parquet": {"order_id": [5.0, float("nan")], "item_price": [7.0, 8.0]},
    }
    for name, columns in files.items():
        land_file(str(tmp_path), name, "2025-03-03", pa.table(columns))
    df = read_files(spark, str(tmp_path), list(files)).rows
    assert dict(df.drop("file_part", "unconverted").dtypes) == FEED.stored_columns
    assert collect_sorted_rows(
        df, "order_id", "item_price", "paid_at", "unconverted"
    ) == [
        (None, None, None, ["order_id", "item_price", "paid_at"]),
        (None, 6.0, None, ["order_id"]),
        (None, 8.0, None, []),
        (1, 0.1, parse_timestamp("2025-03-01 10:00:00.000001"), []),
        (3, 0.1, parse_timestamp("2025-03-02"), []),
        (4, 5.0, None, []),
        (5, 7.0, None, []),
        (9007199254740993, float("-inf"), None, []),
    ]
    assert collect_sorted_rows(count_cast_failures(df)) == [
        ("item_price", 1),
        ("order_id", 2),
        ("paid_at", 1),
    ]
