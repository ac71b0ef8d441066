"""Detect days whose sales suggest that an extract was incomplete or was loaded twice.

A faulty extract changes the daily order count or the number of lines per order, so both are scored. All windows run
over calendar days or order sizes, so they do not grow with sales volume.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    floor,
    greatest,
    grouping,
    lit,
    percentile,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from starsmith.functions.measures import sum_measures
from starsmith.plans.sales import compute_order_totals
from starsmith.plans.staging import filter_dated_orders
from starsmith.runtime.scratch import materialize
from starsmith.sources.locations import SourceLocation, open_sources

_DAY_KEYS = ["territoryid", "order_day"]
_MEASURES = ("order_count", "line_count", "revenue")
_BASELINE_HALF_WINDOW_DAYS = 14
# The median and the 90th percentile of the absolute value of a standard normal variable.
_NORMAL_P50, _NORMAL_P90 = 0.674, 1.645
# The square root of a Poisson count has a standard deviation below this, even at low counts.
_MIN_SPREAD = math.sqrt(0.5)
_INCOMPLETE_BELOW, _DOUBLED_ABOVE = 0.6, 1.6


def _orders_by_size(orders: DataFrame) -> DataFrame:
    """Aggregate sales by territory, day and order ``size``. Rows with a null territory hold the overall totals."""
    grouping_sets = [[*_DAY_KEYS, "size"], ["order_day", "size"]]
    grouped = orders.withColumn("size", col("line_count")).groupingSets(
        grouping_sets, *grouping_sets[0]
    )
    is_rollup = grouping("territoryid").alias("of_all")
    totals = grouped.agg(
        F.count("*").alias("order_count"),
        *sum_measures("line_count", "revenue"),
        is_rollup,
    )
    return materialize(
        totals.where("of_all = 1 OR territoryid IS NOT NULL").drop("of_all")
    )


def _trading_period(sales: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last order day within a year plus five median absolute deviations of the median day."""
    days = materialize(
        sales.select("order_day", unix_date("order_day").alias("number")).distinct()
    )
    median = "percentile_disc(0.5) WITHIN GROUP (ORDER BY {})"
    distances = days.withColumn(
        "distance",
        F.abs(col("number") - days.selectExpr(median.format("number")).scalar()),
    )
    inliers = distances.where(
        col("distance")
        <= 366 + 5 * distances.selectExpr(median.format("distance")).scalar()
    )
    return inliers.agg(F.min("order_day"), F.max("order_day")).first()


def _daily_sales(sales: DataFrame, last_day: date | None) -> DataFrame:
    """Return every day from a territory's first order through ``last_day``, with a rank-sum score of order sizes.

    Using ranks accounts for every line while preventing one bulk order from looking like a duplicated extract.
    """
    by_territory = Window.partitionBy("territoryid")
    orders = F.sum("order_count")
    by_size = by_territory.orderBy("size")
    midrank = (
        orders.over(by_size) - orders.over(by_size.rangeBetween(0, 0)) / 2
    ) / orders.over(by_territory)
    ranked = sales.withColumn("excess_rank", (midrank - 0.5) * col("order_count"))
    starts = sales.groupBy("territoryid").agg(F.min("order_day").alias("start"))
    offset = explode(sequence(lit(0), datediff(lit(last_day), "start")))
    calendar = starts.withColumn("later", offset).select(
        "territoryid", date_add("start", "later").alias("order_day")
    )
    size_score = coalesce(F.sum("excess_rank") * sqrt(12 / orders), lit(0.0))
    gap_filled = ranked.unionByName(calendar, allowMissingColumns=True)
    return gap_filled.groupBy(*_DAY_KEYS).agg(
        *sum_measures(*_MEASURES), size_score.alias("size_score")
    )


def _classify_anomaly(
    score: Column, actual: Column, expected: Column, threshold: float
) -> Column:
    """Return 'incomplete' or 'doubled' if the deviation is both significant and large, otherwise null."""
    incomplete = (score < -threshold) & (actual < _INCOMPLETE_BELOW * expected)
    return when(incomplete, "incomplete").when(
        (score > threshold) & (actual > _DOUBLED_ABOVE * expected), "doubled"
    )


def _with_order_score(
    days: DataFrame, level: Column, quantile: float, normal_quantile: float
) -> DataFrame:
    """Score order counts against ``level`` times the weekday mean, estimating the spread from ``trusted`` days."""
    days = days.withColumn("expected_orders", col("weekday_orders") * level)
    # The square root transform stabilizes the variance of the counts.
    residual = sqrt("order_count") - sqrt("expected_orders")
    spread = percentile(when(col("trusted"), F.abs(residual)), quantile).over(
        Window.partitionBy("territoryid")
    )
    return days.withColumn(
        "order_score", residual / greatest(spread / normal_quantile, lit(_MIN_SPREAD))
    )


def _with_expected_orders(days: DataFrame, threshold: float) -> DataFrame:
    """Flag outliers against each year's median weekly level, then estimate the level from nearby non-outlier days."""
    by_territory = Window.partitionBy("territoryid")
    orders = col("order_count")
    by_day = by_territory.orderBy("order_day")
    by_weekday = Window.partitionBy("territoryid", dayofweek("order_day"))
    day_count = F.count("*").over(by_territory)
    year = floor((row_number().over(by_day) - 1) * floor(day_count / 365) / day_count)
    days = days.repartition("territoryid").withColumns(
        {"weekday_orders": avg(orders).over(by_weekday), "year": year}
    )

    week = by_day.rowsBetween(-3, 3)
    days = days.withColumn(
        "week_level",
        try_divide(F.sum(orders).over(week), F.sum("weekday_orders").over(week)),
    )
    has_sales = col("week_level") > 0
    median = F.median(when(has_sales, col("week_level")))
    year_level = coalesce(
        median.over(Window.partitionBy("territoryid", "year")),
        median.over(by_territory),
    )
    days = days.withColumns({"year_level": year_level, "trusted": has_sales})
    days = _with_order_score(days, col("year_level"), 0.5, _NORMAL_P50)

    is_inlier = _classify_anomaly(
        col("order_score"), orders, col("expected_orders"), threshold
    ).isNull()
    baseline_window = by_day.rowsBetween(
        -_BASELINE_HALF_WINDOW_DAYS, _BASELINE_HALF_WINDOW_DAYS
    )
    inlier_counts = (
        when(col("trusted"), col(name)).otherwise(0)
        for name in ("order_count", "weekday_orders")
    )
    actual, expected = (
        F.sum(count).over(baseline_window) - count for count in inlier_counts
    )
    # The yearly level is a prior weighted as one average day, and the fallback when all nearby days are outliers.
    prior_weight = avg(orders).over(by_territory)
    level = (actual + prior_weight * col("year_level")) / (expected + prior_weight)
    return _with_order_score(
        days.withColumn("trusted", is_inlier), level, 0.9, _NORMAL_P90
    )


def unusual_sales_days(
    spark: SparkSession,
    source: SourceLocation,
    threshold: float = 4.0,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Classify each day in each territory as 'usual', 'incomplete' or 'doubled'.

    Rows with a null territory cover all orders. A faulty extract affects every territory, so these rows reveal it even
    when individual territories have too little volume.

    ``order_score`` is the z-score of the order count against ``expected_orders``, and ``size_score`` is the z-score
    for lines per order. An anomaly requires both a score beyond ``threshold`` and a large relative deviation. Every
    day in the period is classified, with or without sales. By default the period spans all order days except outliers
    years from the rest, such as mistyped dates. Sales outside it are returned in separate 'out_of_period' rows.
    """
    sales = _orders_by_size(
        filter_dated_orders(compute_order_totals(open_sources(spark, source)))
    )
    inferred_first_day, inferred_last_day = _trading_period(sales)
    first_day = first_day or inferred_first_day
    last_day = last_day or inferred_last_day
    in_period = col("order_day").between(first_day, last_day)
    days = _with_expected_orders(
        _daily_sales(sales.where(in_period), last_day), threshold
    )

    orders = col("order_count")
    lines = col("line_count")
    by_territory = Window.partitionBy("territoryid")
    expected_lines = orders * (
        F.sum(lines).over(by_territory) / F.sum(orders).over(by_territory)
    )
    label = coalesce(
        _classify_anomaly(
            col("order_score"), orders, col("expected_orders"), threshold
        ),
        _classify_anomaly(col("size_score"), lines, expected_lines, threshold),
        lit("usual"),
    )
    scored = days.select(
        *_DAY_KEYS,
        *_MEASURES,
        "expected_orders",
        "order_score",
        "size_score",
        label.alias("verdict"),
    )
    out_of_period = (
        sales.where(~in_period)
        .groupBy(*_DAY_KEYS)
        .agg(*sum_measures(*_MEASURES), lit("out_of_period").alias("verdict"))
    )
    return scored.unionByName(out_of_period, allowMissingColumns=True)
