"""Boundary value tests for column expressions and row validation."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col, lit

from orderloom.functions import cleaning, dates, money
from orderloom.ingest.validation import (
    get_accepted_rows,
    validate_rows,
    to_warehouse_schema,
    get_rejected_rows,
)
from orderloom.schema import FEED, to_ddl
from orderloom.sources.frames import create_small_df
from tests.support import parse_timestamp, day, to_arrow


def evaluate(spark, data_type, values, expression):
    df = create_small_df(spark, {"x": data_type}, [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def create_feed_df(spark, *rows):
    return spark.createDataFrame(to_arrow(FEED.columns, rows), to_ddl(FEED.columns))


def test_discount_factor_is_exact(spark):
    percents = [
        Decimal(text) for text in ("0.00", "33.33", "100.00", "999.99", "-999.99")
    ]
    assert evaluate(spark, "decimal(5,2)", percents, money.discount_factor("x")) == [
        1 - value / 100 for value in percents
    ]


def test_divide_to_cents_avoids_double_rounding(spark):
    amounts = [
        Decimal(text)
        for text in (
            "0.014999999999",
            "0.015",
            "-0.015",
            "-0.014999999999",
            "999999999999.995",
        )
    ]
    with localcontext(prec=60):
        expected = [
            (amount / 3).quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts
        ]
    assert (
        evaluate(
            spark,
            money.EXACT_DECIMAL_TYPE,
            amounts,
            money.divide_to_cents(col("x"), lit(3)),
        )
        == expected
    )
    assert evaluate(
        spark,
        money.EXACT_DECIMAL_TYPE,
        amounts[:1],
        money.divide_to_cents(col("x"), lit(0)),
    ) == [0]


def test_week_in_month_uses_seven_day_buckets(spark):
    days = [day(f"2025-01-{day_of_month:02}") for day_of_month in (1, 7, 8, 28, 29, 31)]
    assert evaluate(spark, "date", days, dates.week_in_month("x")) == [1, 1, 2, 4, 5, 5]


def test_durations_ignore_daylight_saving_time(spark, as_on_a_cluster):
    minutes_since_midnight = dates.minutes_between(dates.day_start(col("x")), col("x"))
    timestamps = [
        parse_timestamp("2025-03-09 02:30:30"),
        parse_timestamp("2025-03-09 04:00"),
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, minutes_since_midnight) == [
        150.5,
        240,
    ]


def test_time_bucket_index_floors_pre_epoch_timestamps(spark):
    timestamps = [
        parse_timestamp("1969-12-31 23:59:59.999999"),
        parse_timestamp("1970-01-01 00:00"),
        parse_timestamp("1970-01-01 00:30"),
    ]
    assert evaluate(
        spark, "timestamp_ntz", timestamps, dates.time_bucket_index(col("x"), 30)
    ) == [-1, 0, 1]


def test_nan_becomes_null_and_negative_zero_is_normalized(spark):
    df = create_small_df(
        spark, {"x": "double"}, [(float("nan"),), (-0.0,), (float("inf"),), (None,)]
    )
    assert [str(row.x) for row in cleaning.nan_to_null(df).collect()] == [
        "None",
        "0.0",
        "inf",
        "None",
    ]


def test_rejected_rows_list_all_validation_errors_in_sorted_order(spark):
    feed_df = create_feed_df(
        spark,
        {"user_id": None, "item_price": float("nan"), "store_address": "Лавка,Город"},
        {"item_discount": 999.995, "delivery_cost": float("-inf")},
        {
            "item_discount": 999.9949,
            "item_price": -9999999.994,
            "user_phone": "",
            "item_quantity": -1,
        },
    )
    assert [
        row.reasons for row in get_rejected_rows(validate_rows(feed_df)).collect()
    ] == [
        "item_price:nan,store_address:no_city,user_id:null",
        "delivery_cost:range,item_discount:range",
    ]
    assert [
        row.item_discount for row in get_accepted_rows(validate_rows(feed_df)).collect()
    ] == [999.9949]


def test_accepted_rows_are_converted_to_warehouse_schema(spark):
    overrides = {
        "item_price": 1.005,
        "store_address": "Лавка ,  Город, улица",
        "address_text": "Село,дом",
    }
    row = to_warehouse_schema(
        create_feed_df(spark, overrides | {"created_at": "2025-03-03 23:59:59.999999"})
    ).first()
    assert (row.item_price, row.created_at) == (Decimal("1.01"), day("2025-03-03"))
    assert (row.store_name, row.store_city, row.delivery_city) == (
        "Лавка ",
        " Город",
        "Село,дом",
    )
