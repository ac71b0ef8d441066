"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled in order of an
exponential key divided by the quality weight, so higher-quality documents are more likely to get an extra copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from starsmith.llm.corpus import join_as_struct, deduplicate_by_doc_id
from starsmith.llm.text import let, whole_text, words
from starsmith.operators.lookup import join_lookup
from starsmith.operators.ordered import OrderedGroups, OrderedRows, add_row_numbers
from starsmith.runtime.scratch import land

SourceWeights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-6
# Heaps' law exponent: prose with n words has roughly n ** exponent distinct words or more.
_VOCABULARY_GROWTH = 0.75


def prose_quality_score(text: Column) -> Column:
    """Score text quality from 0 to 1, penalizing a high symbol ratio and low lexical diversity."""
    diversity = let(
        words(text),
        lambda w: try_divide(size(array_distinct(w)), size(w) ** _VOCABULARY_GROWTH),
    )
    symbol_ratio = try_divide(regexp_count(text, lit(r"\p{Punct}")), length(text))
    return least(diversity, lit(1.0)) * (1 - symbol_ratio) ** 4


def _sampling_key(quality: Column, seed: int) -> Column:
    """Compute the sampling key from a hash of ``doc_id`` instead of an RNG, so task retries are deterministic."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), col("doc_id").cast("bigint")), 12) + 0.5
    ) / 2.0**52
    return -log(uniform) / greatest(
        nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)
    )


def _source_weight(weights: SourceWeights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("name")[0].eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]),
        ((col("number") - 1) % len(weights)).cast("int"),
    )


def _allocate_budget(
    doc_sizes: DataFrame, weights: SourceWeights, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity proportionally.

    Sources saturate in order of capacity per unit weight. Treating the first k as saturated gives a lower bound on the
    words per unit weight for the rest. The bound is tight for the correct k, so no iteration is needed.
    """
    totals = land(doc_sizes.groupBy("name").agg(F.sum("size").alias("source_size")))
    sources = add_row_numbers(
        totals, [col("name")[0].asc_nulls_last()], "number"
    ).withColumns(
        {
            "weight": _source_weight(weights),
            "capacity": col("source_size") * float(max_epochs),
        }
    )
    ordered = OrderedRows.of(
        sources, [try_divide("capacity", "weight").asc_nulls_last(), "number"]
    )
    budget = ordered.grand_total("source_size") * float(budget_share)
    remaining_words = budget - (ordered.running_total("capacity") - col("capacity"))
    remaining_weight = ordered.grand_total("weight") - (
        ordered.running_total("weight") - col("weight")
    )
    bounds = land(
        ordered.with_columns(
            rate=when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
        )
    )
    rate = coalesce(bounds.agg(F.max("rate")).scalar(), lit(0.0))
    target = least("capacity", col("weight") * rate)
    return land(bounds.select("name", "number", "source_size", target.alias("target")))


def plan_mixture(
    documents: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``source``, ``size`` in words and ``copies``, plus ``source_size`` and source ``target``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list assigned round-robin to
    the sources in code point order. The budget is ``budget_share`` of the total word count, and each source is capped
    at ``max_epochs`` epochs. Documents are never split, so a target may be missed by up to half a document.
    ``quality`` is an expression over ``documents`` that defaults to ``prose_quality_score``; nulls get the lowest weight.

    Null is treated as a separate source and sorts last. A null text has size 0. Ties are broken by ``doc_id``, so
    results are deterministic. Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget_share, max_epochs) < 0:
        raise ValueError(
            "A mixture needs weights, and no weight, budget or number of epochs may be negative"
        )
    doc_sizes = deduplicate_by_doc_id(documents).select(
        "doc_id",
        # Wrap the source in an array to make the join key null-safe.
        array(col("source").cast("string")).alias("name"),
        size(words(whole_text())).cast("bigint").alias("size"),
        _sampling_key(
            prose_quality_score(whole_text()) if quality is None else quality, seed
        ).alias("key"),
    )
    doc_sizes = land(doc_sizes)
    candidates = join_lookup(
        doc_sizes,
        _allocate_budget(doc_sizes, weights, budget_share, max_epochs),
        "name",
    )
    cumulative = (
        OrderedGroups.of(candidates, ["number"], ["key", "doc_id"])
        .with_running_total("through", "size")
        .rows()
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    is_sampled = col("through") - col("size") / 2 < col("target") - full_epochs * col(
        "source_size"
    )
    copies = (full_epochs + is_sampled.cast("int")).cast("int")
    return cumulative.select(
        "doc_id",
        col("name")[0].alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document copy in ``plan``, with a 1-based ``epoch`` column."""
    joined, plan_col = join_as_struct(
        deduplicate_by_doc_id(documents),
        plan.where("copies > 0").select("doc_id", "copies"),
    )
    return joined.withColumn(
        "epoch", explode(sequence(lit(1), col(plan_col)["copies"]))
    ).drop(plan_col)
