"""Predict a product's subcategory from its name and price using naive Bayes.

Prices are modelled as log-normal within a subcategory. Each word is weighted by how often products containing it share
a subcategory, so brands and adjectives, which occur in all subcategories, don't outweigh the noun. Word weights are
stored in a DataFrame with one row per word, so the vocabulary can be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    regexp_extract_all,
    sort_array,
    struct,
    var_pop,
    when,
    zip_with,
)

from starsmith.functions.numbers import default_zero, total
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import land
from starsmith.sources.locations import SourceLocation, open_sources

# Prior for a word's purity, from 0 to 1. A word that occurs in only one product gets exactly this value.
_ASSUMED_PURITY = 0.3
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class _SubcategoryStats:
    """Per-subcategory statistics as parallel lists, whose length does not grow with the number of products."""

    ids: list[int]
    shares: list[float]
    mean_log_prices: list[float]
    log_price_variance: float


def _fit_subcategories(train_df: DataFrame) -> _SubcategoryStats:
    rows = sorted(
        train_df.groupBy("known_subcategoryid")
        .agg(
            count("*").alias("products"),
            count("log_price").alias("priced"),
            total("log_price").alias("log_prices"),
            default_zero(var_pop("log_price")).alias("variance"),
        )
        .collect()
    )
    product_count = sum(row.products for row in rows)
    priced_count = sum(row.priced for row in rows)
    overall_mean = sum(row.log_prices for row in rows) / max(priced_count, 1)
    return _SubcategoryStats(
        ids=[row.known_subcategoryid for row in rows],
        shares=[row.products / product_count for row in rows],
        mean_log_prices=[
            row.log_prices / row.priced if row.priced else overall_mean for row in rows
        ],
        # Smooth with one pseudo-observation at distance 1 to keep the variance positive.
        log_price_variance=(sum(row.variance * row.priced for row in rows) + 1)
        / (priced_count + 1),
    )


def _fit_word_weights(
    train_df: DataFrame, subcategories: _SubcategoryStats
) -> DataFrame:
    """Return each informative ``word`` with ``votes``, its log-likelihood ratio for each subcategory."""
    counts = train_df.select(explode("words").alias("word"), "known_subcategoryid")
    counts = counts.groupBy("word", "known_subcategoryid").agg(
        count("*").cast("double").alias("n")
    )
    n = col("n")
    total_pairs = F.sum(n) * (F.sum(n) - 1)
    matching_pairs = F.sum(n * (n - 1))
    chance_rate = sum(prior**2 for prior in subcategories.shares)
    word_stats = counts.groupBy("word").agg(
        map_from_entries(collect_list(struct("known_subcategoryid", n))).alias("seen"),
        (
            (matching_pairs - chance_rate * total_pairs + _ASSUMED_PURITY)
            / ((1 - chance_rate) * total_pairs + 1)
        ).alias("purity"),
    )
    odds = col("purity") / greatest(1 - col("purity"), lit(1e-9))

    def compute_weight(subcategory: Column, prior: Column) -> Column:
        return log1p(odds * default_zero(col("seen")[subcategory]) / prior)

    weights = zip_with(
        lit(subcategories.ids), lit(subcategories.shares), compute_weight
    )
    return land(word_stats.where("purity > 0").select("word", weights.alias("votes")))


def _predict(
    products: DataFrame, subcategories: _SubcategoryStats, word_weights: DataFrame
) -> DataFrame:
    def score_price(prior: Column, mean: Column) -> Column:
        return log(prior) - default_zero(col("log_price") - mean) ** 2 / (
            2 * subcategories.log_price_variance
        )

    product_words = join_lookup(
        products.select("productid", explode("words").alias("word")),
        word_weights,
        "word",
    )
    # Each list is bounded by the words in one product name. Sorting it makes the sums independent of row order.
    product_weights = product_words.groupBy("productid").agg(
        sort_array(collect_list("votes")).alias("ballots")
    )
    scores = aggregate(
        coalesce("ballots", array()),
        zip_with(
            lit(subcategories.shares), lit(subcategories.mean_log_prices), score_price
        ),
        lambda acc, weights: zip_with(
            acc, weights, lambda score, weight: score + weight
        ),
    )
    best = array_max(
        arrays_zip(scores.alias("score"), lit(subcategories.ids).alias("id"))
    )
    return products.join(product_weights, "productid", "left").withColumn(
        "predicted", best["id"]
    )


def infer_product_subcategory(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Predict every product's subcategory, in order to suggest one for products that staging maps to UNKNOWN.

    Those products have the ``role`` 'unlabelled'. A fifth of the labelled products are held out as 'test' so that
    accuracy can be measured from the result; the rest are used for training. Predictions are null without training data.
    """
    sources = open_sources(spark, source, "src_product", "src_subcategory")
    known_ids = sources["src_subcategory"].selectExpr(
        "productsubcategoryid", "productsubcategoryid known_subcategoryid"
    )
    role = (
        when(isnull("known_subcategoryid"), "unlabelled")
        .when(col("productid") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    words = array_distinct(regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}]+"), 0))
    products = join_lookup(
        sources["src_product"], known_ids, "productsubcategoryid", "left"
    )
    products = products.withColumns(
        {"role": role, "words": words, "log_price": log("listprice")}
    )

    train_df = products.where("role = 'train'")
    subcategories = _fit_subcategories(train_df)
    if subcategories.ids:
        products = _predict(
            products, subcategories, _fit_word_weights(train_df, subcategories)
        )
    else:
        products = products.withColumn("predicted", lit(None))
    return products.selectExpr(
        "productid",
        "role",
        "known_subcategoryid",
        "bigint(predicted) predicted_subcategoryid",
    )
