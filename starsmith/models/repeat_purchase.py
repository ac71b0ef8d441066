"""Predict which customers will order again."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    when,
)

from starsmith.plans.staging import filter_dated_orders
from starsmith.runtime.scratch import materialize
from starsmith.schemas import LAST_LOAD_DAY
from starsmith.sources.locations import SourceLocation, open_sources

_FEATURES = {
    "log_orders": "ln(order_count)",
    "log_recent_orders": "log1p(recent_orders)",
    "silent_years": "recency_days / 365",
    "log_tenure": "ln(tenure_days)",
    # Orders expected since the last one, given the customer's historical order rate.
    "log_missed_orders": "log1p(order_count * recency_days / tenure_days)",
}


def _customers_as_of(orders: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Build customer features from orders before ``as_of``, labelled by whether another followed within the horizon."""
    age_days = datediff(lit(as_of), "order_day")
    prior_order_age = when(age_days > 0, age_days)
    customers = orders.groupBy("customerid").agg(
        count(prior_order_age).alias("order_count"),
        F.min(prior_order_age).alias("recency_days"),
        F.max(prior_order_age).alias("tenure_days"),
        count_if(prior_order_age <= horizon_days).alias("recent_orders"),
        bool_or(age_days.between(1 - horizon_days, 0)).alias("ordered_again"),
    )
    return customers.where("order_count > 0").withColumns(
        {name: expr(sql) for name, sql in _FEATURES.items()}
    )


def _fit_logistic_regression(customers: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression over the feature columns."""
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(customers)
    examples = materialize(
        assembled.select("features", col("ordered_again").cast("double").alias("label"))
    )
    if examples.isEmpty():
        return lit(0.5)
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(examples)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def repeat_purchase_model(
    spark: SparkSession,
    source: SourceLocation,
    as_of: date = LAST_LOAD_DAY,
    horizon_days: int = 184,
) -> DataFrame:
    """Return each customer's probability of ordering within ``horizon_days`` from ``as_of``, and the actual outcome.

    The logistic regression is trained on a snapshot one horizon earlier, so orders from ``as_of`` on cannot leak in.
    Without that much history, every customer gets a probability of 0.5.
    """
    orders = filter_dated_orders(open_sources(spark, source)["src_header"]).where(
        "customerid IS NOT NULL"
    )
    train = _customers_as_of(orders, as_of - timedelta(days=horizon_days), horizon_days)
    customers = _customers_as_of(orders, as_of, horizon_days).withColumn(
        "probability", _fit_logistic_regression(train)
    )
    return customers.select(
        "customerid", "order_count", "recency_days", "ordered_again", "probability"
    )
