"""Detect benchmark contamination in documents using a size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity to a long document that contains it, so fixed-length signatures would
miss the pair. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition uses the
signature length required by its largest item. An item's signature consists of its smallest shingle hashes. A document's
sketch includes all its hashes up to the maximum hash of any partition whose items it is large enough to contain, so the
sketch grows with the document. A contained item can only be missing a few shingles, so the search has no false
negatives. Candidate pairs are then verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    col,
    concat,
    explode,
    greatest,
    inline,
    lit,
    log2,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from starsmith.llm.corpus import select_texts
from starsmith.llm.text import let, plain_words, encode_shingles, whole_text
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import land, materialize_step

# Prevents floating-point error from rounding a product such as 0.8 * 35 up to the next integer.
_EPSILON = 1e-9


def _shingles(length: int) -> Column:
    return array_distinct(
        encode_shingles(plain_words(whole_text()), length, lambda shingle: shingle)
    )


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum number of an item's ``size`` shingles that a matching document must contain."""
    return greatest(ceil(size * threshold - _EPSILON), lit(1)).cast("int")


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle each item and add a ``content`` hash, so identical shingle sets are searched for only once."""
    shingled = benchmark.select(
        "item_id", sort_array(_shingles(shingle_words)).alias("shingles")
    ).distinct()
    keyed = shingled.withColumns(
        {"content": unhex(sha2(to_json("shingles"), 256)), "size": F.size("shingles")}
    )
    return land(keyed).where("size > 0")


def _shingle_lengths(contents: DataFrame, shingle_words: int) -> list[int]:
    """Return the shingle lengths to search for: ``shingle_words`` and the word counts of any shorter items."""
    lengths = contents.select(F.size(col("shingles")[0])).distinct().collect()
    return sorted({shingle_words, *(length for (length,) in lengths)})


def _encode_ngrams(lengths: list[int], encode: Callable[[Column], Column]) -> Column:
    """Apply ``encode`` to every word n-gram in ``text``, for each n in ``lengths``."""
    return let(
        plain_words("text"),
        lambda words: concat(
            *(encode_shingles(words, length, encode) for length in lengths)
        ),
    )


def _build_index(contents: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index from signature ``hash`` to ``content``, size ``partition`` and ``needed`` overlap.

    The signature length is twice the number of shingles that an item in the partition may be missing. Indexing one
    more hash than an item may be missing is enough to find it, so the least frequent hashes are chosen. This prevents
    benchmark boilerplate from pairing every item with every document that contains the same phrases.
    """
    partition = ceil(log2("size")).cast("int")
    max_size = (2**partition).cast("int")
    length = 2 * (max_size - _min_overlap(max_size, threshold) + 1)
    signature = F.slice(
        sort_array(transform("shingles", lambda shingle: xxhash64(shingle))), 1, length
    )
    hashes = land(
        contents.select(
            "content",
            "size",
            partition.alias("partition"),
            explode(signature).alias("hash"),
        )
    )
    with_counts = join_lookup(hashes, hashes.groupBy("hash").count(), "hash")
    rank = row_number().over(Window.partitionBy("content").orderBy("count", "hash"))
    ranked = with_counts.withColumns(
        {"place": rank, "needed": _min_overlap(col("size"), threshold)}
    )
    return land(
        ranked.where("place <= size - needed + 1").select(
            "hash", "content", "partition", "needed"
        )
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, lengths: list[int]
) -> DataFrame:
    # Safe to collect: sizes fit in 31 bits, so there are at most 32 size partitions.
    partitions = (
        index.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )

    def build_sketch(hashes: Column) -> Column:
        cutoffs = [
            when(F.size(hashes) >= min_overlap, max_hash)
            for _, min_overlap, max_hash in partitions
        ]
        max_cutoff = array_max(array(lit(None).cast("bigint"), *cutoffs))
        sketch_hashes = let(
            max_cutoff, lambda cutoff: F.filter(hashes, lambda value: value <= cutoff)
        )
        return struct(F.size(hashes).alias("size"), sketch_hashes.alias("hashes"))

    ngram_hashes = _encode_ngrams(lengths, xxhash64)
    sketches = texts.select("doc_id", inline(array(let(ngram_hashes, build_sketch))))
    probes = sketches.select("doc_id", "size", explode("hashes").alias("hash"))
    return (
        probes.join(index, "hash")
        .where("size >= needed")
        .select("doc_id", "content")
        .distinct()
    )


def _count_shared_shingles(
    texts: DataFrame, contents: DataFrame, candidates: DataFrame, lengths: list[int]
) -> DataFrame:
    """For each candidate pair, count the item's shingles that have an exact match in the document."""
    item_shingles = join_lookup(candidates, contents, "content").select(
        "doc_id", "content", explode("shingles").alias("shingle")
    )
    candidate_docs = texts.join(candidates, "doc_id", "semi")
    doc_shingles = candidate_docs.select(
        "doc_id", explode(_encode_ngrams(lengths, lambda shingle: shingle))
    )
    item_hashes = land(
        contents.select(
            explode(transform("shingles", lambda shingle: F.hash(shingle)))
        ).distinct()
    )
    filtered = doc_shingles.toDF("doc_id", "shingle").join(
        item_hashes.toDF("hash"), F.hash("shingle") == col("hash"), "semi"
    )
    return (
        item_shingles.join(filtered.distinct(), ["doc_id", "shingle"], "semi")
        .groupBy("doc_id", "content")
        .count()
    )


def with_passages(benchmark: DataFrame, passage_words: int = 13) -> DataFrame:
    """Return the items plus a row for each sliding window of ``passage_words`` words, under the same ``item_id``.

    Passages may span lines. Searching for them detects a long quotation even if it is a small fraction of its item.
    """
    ngrams = encode_shingles(
        plain_words(whole_text()), passage_words, lambda ngram: array_join(ngram, " ")
    )
    passages = benchmark.select("item_id", explode(ngrams).alias("text"))
    return benchmark.select("item_id", whole_text().alias("text")).unionByName(passages)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return every (``doc_id``, ``item_id``) pair whose ``containment`` is at least ``threshold``.

    Containment is the fraction of the item's distinct shingles found in the document, ignoring case and punctuation.
    An item with fewer than ``shingle_words`` words is a single shingle and matches wherever those words appear
    consecutively. Null texts and texts without words never match. Each distinct (``item_id``, ``text``) row of
    ``benchmark`` is an item. Rows with the same ``doc_id`` are treated as one document, rows with a null ``doc_id``
    are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A containment threshold lies above 0 and at most at 1, not at {threshold}"
        )
    texts = select_texts(documents)
    items = _prepare_benchmark_items(benchmark, shingle_words)
    contents = land(items.drop("item_id").distinct())
    lengths = _shingle_lengths(contents, shingle_words)
    candidates = materialize_step(
        _find_candidates, texts, _build_index(contents, threshold), lengths
    )
    overlaps = materialize_step(
        _count_shared_shingles, texts, contents, candidates, lengths
    )
    pairs = overlaps.join(items.drop("shingles"), "content").where(
        col("count") >= _min_overlap(col("size"), threshold)
    )
    return pairs.select(
        "doc_id", "item_id", (col("count") / col("size")).alias("containment")
    )
