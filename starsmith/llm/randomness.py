"""Statistical randomness tests for tokens, implemented as column expressions."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_distinct,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log2,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from starsmith.llm.text import let

# Alphabets used to encode secret keys, smallest first. A token is tested against the first that covers all its symbols.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# P-values are binned on a log scale with this many bins per power of two, down to 2**-64.
_GRID_STEPS = 16
_FINEST_STEP = 64 * _GRID_STEPS


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def approximate_tail(x: Column) -> Column:
        tail_prob = exp(-x * x / 2) / (
            math.sqrt(2 * math.pi) * (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function using a near-normal sum of roots (Canal, 2005)."""

    def standardize(n: Column) -> Column:
        roots = let(
            (statistic / n) ** (1 / 6), lambda root: root - root**2 / 2 + root**3 / 3
        )
        mean = 5 / 6 - 1 / (9 * n) - 7 / (648 * n**2) + 25 / (2187 * n**3)
        return (roots - mean) / sqrt(
            1 / (18 * n) + 1 / (162 * n**2) - 37 / (11664 * n**3)
        )

    return normal_tail(let(degrees_of_freedom, standardize))


def _array_sum(values: Column) -> Column:
    return aggregate(
        values, lit(0.0), lambda acc, value: acc + coalesce(value, lit(0.0))
    )


def _with_successors(values: Column) -> tuple[Column, Column]:
    return values, F.slice(values, 2, size(values))


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test that symbols are uniformly distributed over the alphabet."""
    length = F.length(token)
    expected = F.length(token) / F.length(alphabet)
    residuals = transform(
        split(alphabet, ""),
        lambda symbol: length - F.length(replace(token, symbol)) - expected,
    )
    return chi_squared_tail(
        _array_sum(transform(residuals, lambda r: r * r)) / expected,
        F.length(alphabet) - 1,
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return a chi-squared p-value over character classes, which separates words from keys even for short tokens."""
    terms = []
    for char_class in map(
        lit, ("[aeiou]", "[a-z&&[^aeiou]]", "[AEIOU]", "[A-Z&&[^AEIOU]]", "[^A-Za-z]")
    ):
        expected = (
            F.length(token)
            * regexp_count(alphabet, char_class).cast("double")
            / F.length(alphabet)
        )
        terms.append(
            try_divide((regexp_count(token, char_class) - expected) ** 2, expected)
        )
    return let(
        array_compact(array(*terms)),
        lambda non_null: when(
            size(non_null) > 1,
            chi_squared_tail(_array_sum(non_null), size(non_null) - 1),
        ),
    )


def _runs_test(values: Column, n_symbols: Column) -> Column:
    """Return the p-value of a runs test on transitions between the lower and upper halves of the alphabet."""
    is_upper_half = transform(values, lambda value: value * 2 >= n_symbols)
    transitions = _array_sum(
        zip_with(*_with_successors(is_upper_half), lambda x, y: (x != y).cast("double"))
    )
    n_pairs = size(values) - 1
    return 2 * normal_tail(
        greatest(F.abs(transitions - n_pairs / 2) - 0.5, lit(0.0)) / sqrt(n_pairs / 4)
    )


def _serial_correlation_test(values: Column, n_symbols: Column) -> Column:
    """Return the p-value of a lag-1 serial correlation test on the symbols' alphabet indices."""
    centered = transform(values, lambda value: value - (n_symbols - 1) / 2)
    product_sum = _array_sum(zip_with(*_with_successors(centered), lambda x, y: x * y))
    return 2 * normal_tail(
        F.abs(product_sum) / ((n_symbols * n_symbols - 1) / 12 * sqrt(size(values) - 1))
    )


def detect_encoding(token: Column) -> Column:
    """Return the first matching name in ``ENCODINGS``, or null if none match or ``token`` has under two symbols."""
    matches = {
        name: token.rlike(rf"\A[\Q{alphabet}\E]{{2,}}\z")
        for name, alphabet in ENCODINGS.items()
    }
    return coalesce(*(when(is_match, name) for name, is_match in matches.items()))


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``token``, the p-values of the ``tests``, and a Bonferroni-corrected ``p_value``.

    A small p-value indicates a non-random token. Tokens with no matching encoding or under two symbols are dropped.
    """
    token = col("token")
    with_encoding = tokens.withColumn("encoding", detect_encoding(token))
    alphabet = create_map(
        *(lit(part) for entry in ENCODINGS.items() for part in entry)
    )[col("encoding")]
    tests = let(
        transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1),
        lambda values: struct(
            _symbol_uniformity_test(token, alphabet).alias("symbols"),
            _class_uniformity_test(token, alphabet).alias("classes"),
            _runs_test(values, F.length(alphabet)).alias("runs"),
            _serial_correlation_test(values, F.length(alphabet)).alias("serial"),
        ),
    )
    results = with_encoding.dropna(subset="encoding").withColumn("tests", tests)
    names = results.schema["tests"].dataType.names
    return results.withColumn(
        "p_value", least(lit(1.0), *(len(names) * col("tests")[name] for name in names))
    )


def drop_structured_tokens(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Drop rows whose ``token`` is flagged as non-random by the Benjamini-Hochberg procedure on ``p_value``.

    The expected fraction of distinct dropped tokens that are actually random is at most ``false_discovery_rate``.
    Test power grows with token length, so each power-of-two length bucket has its own cutoff. This prevents a large
    number of short words from relaxing the cutoff for long keys. P-values are rounded up to bin edges, so a small
    histogram replaces a global sort.
    """
    bin_index = floor(-_GRID_STEPS * log2("p_value"))
    binned = test_results.withColumns(
        {
            "length_class": floor(log2(F.length("token"))),
            "step": least(bin_index, lit(_FINEST_STEP)),
        }
    )
    histogram = binned.groupBy("length_class", "step").agg(
        count_distinct("token").alias("tokens")
    )
    window = Window.partitionBy("length_class")
    cumulative_fraction = F.sum("tokens").over(window.orderBy(desc("step"))) / F.sum(
        "tokens"
    ).over(window)
    is_significant = (
        2.0 ** (-col("step") / _GRID_STEPS)
        <= false_discovery_rate * cumulative_fraction
    )
    significant_bins = histogram.select(
        "length_class", when(is_significant, col("step")).alias("step")
    )
    # Safe to broadcast: lengths fit in 31 bits, so there are at most 31 length buckets.
    cutoffs = broadcast(
        significant_bins.groupBy("length_class").agg(F.min("step").alias("cutoff"))
    )
    retained = binned.join(cutoffs, "length_class").where(
        "cutoff IS NULL OR step < cutoff"
    )
    return retained.select(*test_results.columns)
