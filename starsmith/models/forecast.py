"""Monthly revenue forecasts per territory.

Revenue is forecast as order count times order value, because a few bulk orders make monthly revenue far noisier than
monthly order counts. Seasonality and trend are pooled across territories; level and order value are per territory.
All historical months are used unfiltered, and medians limit the influence of bulk imports and very large orders.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations, groupby
from statistics import median, median_low

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, posexplode

from starsmith.functions.dates import month_index, month_key_at
from starsmith.functions.measures import sum_measures
from starsmith.functions.numbers import default_zero
from starsmith.plans.sales import compute_order_totals
from starsmith.runtime.scratch import materialize
from starsmith.schemas import LAST_LOAD_DAY
from starsmith.sources.locations import SourceLocation, open_sources

# Prior weight, in orders, used to shrink a territory's order value towards the overall value.
_VALUE_PRIOR_ORDERS = 2000
# Half-life, in months, of the exponential weights used to average a territory's share of orders.
_SHARE_HALF_LIFE = 12


def expected_orders(orders_by_age: dict[int, int]) -> list[float]:
    """Forecast order counts for the next twelve months from the months with orders. Age 1 is the latest month.

    The trend is the median slope between any two years of a calendar month (Hirsch et al., 1982). A month's seasonal
    index is the median, across years, of its ratio to the yearly level, so recurring effects stay and one-offs do not.
    """
    if not orders_by_age:
        return [0.0] * 12
    log_orders = {age: math.log(orders) for age, orders in orders_by_age.items()}
    ages_by_month = [
        [age for age in log_orders if (age + offset) % 12 == 0] for offset in range(12)
    ]
    slopes = [
        (log_orders[a] - log_orders[b]) / (b - a)
        for ages in ages_by_month
        for a, b in combinations(ages, 2)
    ]
    # Add two zero slopes so that a single pair of months cannot determine the trend.
    trend = median([0.0, 0.0, *slopes])
    detrended = {age: value + trend * age for age, value in log_orders.items()}
    ages_by_year = groupby(sorted(detrended), lambda age: (age - 1) // 12)
    year_level = {
        year: median(detrended[age] for age in ages) for year, ages in ages_by_year
    }
    seasonality = {
        offset: median_low(detrended[age] - year_level[(age - 1) // 12] for age in ages)
        for offset, ages in enumerate(ages_by_month)
        if ages
    }
    level = median_low(
        value - seasonality[-age % 12] for age, value in detrended.items()
    )
    # Forecast zero for a calendar month that never had an order, unless the history is too short to tell.
    default_seasonality = -math.inf if len(log_orders) >= 12 else 0.0
    return [
        math.exp(level + trend * offset + seasonality.get(offset, default_seasonality))
        for offset in range(12)
    ]


def territory_revenue_forecast(
    spark: SparkSession,
    source: SourceLocation,
    start: date = LAST_LOAD_DAY,
    months: int = 6,
) -> DataFrame:
    """Return forecast and actual revenue for up to twelve ``months``, beginning with the month of ``start``.

    The model is fitted on the full order history before that month and uses no later orders.
    """
    if not 1 <= months <= 12:
        raise ValueError("A forecast covers 1 to 12 months")
    sources = open_sources(spark, source)
    first_month = month_index(lit(start))
    month_offset = (month_index("orderdate") - first_month).alias("ahead")
    measures = [count("*").alias("orders"), *sum_measures("revenue")]
    monthly = (
        compute_order_totals(sources)
        .groupBy("territoryid", month_offset)
        .agg(*measures)
    )
    monthly = materialize(monthly.join(sources["src_territory"], "territoryid", "semi"))
    history = monthly.where("ahead < 0").withColumn(
        "revenue", col("revenue").cast("double")
    )

    pooled = history.groupBy("ahead").agg(*sum_measures("orders", "revenue")).collect()
    order_forecast = expected_orders({-month.ahead: month.orders for month in pooled})
    pooled_order_value = median(
        [month.revenue / month.orders for month in pooled] or [0.0]
    )
    latest = max((month.ahead for month in pooled), default=0)
    weight_sum = math.fsum(
        2.0 ** ((month.ahead - latest) / _SHARE_HALF_LIFE) for month in pooled
    )

    # Each window partition has one row per territory.
    share = col("orders") / F.sum("orders").over(Window.partitionBy("ahead"))
    weighted = history.withColumn(
        "share",
        share * 2.0 ** ((col("ahead") - latest) / _SHARE_HALF_LIFE) / weight_sum,
    )
    local_weight = F.sum("orders") / (F.sum("orders") + _VALUE_PRIOR_ORDERS)
    order_value = (
        local_weight * F.median(col("revenue") / col("orders"))
        + (1 - local_weight) * pooled_order_value
    )
    levels = weighted.groupBy("territoryid").agg(
        (F.sum("share") * greatest(order_value, lit(0.0))).alias("level")
    )
    forecast = levels.select(
        "*", posexplode(lit(order_forecast[:months])).alias("ahead", "all_orders")
    )
    return forecast.join(monthly, ["territoryid", "ahead"], "left").select(
        "territoryid",
        month_key_at(first_month + col("ahead")).alias("order_month"),
        default_zero("revenue").alias("actual_revenue"),
        (col("level") * col("all_orders")).alias("forecast_revenue"),
    )
