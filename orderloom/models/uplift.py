"""Estimation of the quantity uplift from item discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    sqrt,
    try_divide,
    when,
)

from orderloom.functions.dates import month_start
from orderloom.marts.facts import get_sold_lines
from orderloom.sources.tables import open_warehouse

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def estimate_discount_uplift(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Estimate the relative increase in quantity per order line from an item discount of `percent`, by category.

    Lines are compared only within the same item and month, to avoid confounding when bulk or seasonal items are
    the ones discounted. This is a fixed-effects regression of log quantity on the discount, with a 95% confidence
    interval from standard errors clustered by item, computed entirely from aggregated sums.

    `verdict` is 'pays' or 'does_not_pay' when the whole interval is above or below the revenue break-even uplift,
    and 'unclear' otherwise. Orders record only purchases, so the effect on conversion isn't measured.
    """
    x = col("item_discount").cast("double") / percent
    y = log("item_quantity")
    item_month_stats = (
        get_sold_lines(open_warehouse(spark, data_dir))
        .filter((col("item_quantity") > 0) & col("item_discount").between(0, 100))
        .groupBy("item_category_id", "item_id", month_start("created_at"))
        .agg(
            count("*").alias("lines"),
            count_if(x > 0).alias("discounted"),
            regr_sxx(y, x).alias("sxx"),
            regr_sxy(y, x).alias("sxy"),
        )
    )
    item_stats = item_month_stats.groupBy("item_category_id", "item_id").agg(
        *(F.sum(name).alias(name) for name in ("lines", "discounted", "sxx", "sxy"))
    )

    sxx, sxy = col("sxx"), col("sxy")
    slope = try_divide(F.sum(sxy), F.sum(sxx))
    num_clusters = count_if(sxx > 0)
    squared_scores = (
        F.sum(sxy * sxy)
        - 2 * slope * F.sum(sxy * sxx)
        + slope * slope * F.sum(sxx * sxx)
    )
    std_error = try_divide(
        sqrt(try_divide(F.abs(squared_scores) * num_clusters, num_clusters - 1)),
        F.sum(sxx),
    )
    break_even = percent / (100 - percent)
    verdict = when(col("uplift_low") > break_even, "pays").when(
        col("uplift_high") < break_even, "does_not_pay"
    )
    return (
        item_stats.groupBy("item_category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("discounted").alias("discounted_lines"),
            num_clusters.alias("compared_items"),
            expm1(slope).alias("uplift"),
            expm1(slope - Z_95 * std_error).alias("uplift_low"),
            expm1(slope + Z_95 * std_error).alias("uplift_high"),
        )
        .withColumns(
            {
                "break_even_uplift": lit(break_even),
                "verdict": verdict.otherwise("unclear"),
            }
        )
    )
