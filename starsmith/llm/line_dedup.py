"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from starsmith.llm import arrow_signatures
from starsmith.llm.corpus import join_as_struct, deduplicate_by_doc_id
from starsmith.llm.set_join import SET_ID, JaccardJoin, frequency_table, token_hashes
from starsmith.llm.text import has_words, let, whole_text, words
from starsmith.operators.lookup import Lookup, join_lookups, prefilter_by_keys
from starsmith.runtime.scratch import land, materialize_step


def _tokens(line: str = "line") -> Column:
    return words(line, lower=True, one_line=True)


def _lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.where(has_words("line"))


def _earliest_per_digest(lines: DataFrame) -> DataFrame:
    first = F.min(struct(*SET_ID, *lines.drop("digest", *SET_ID).columns))
    return lines.groupBy("digest").agg(first.alias("first")).select("first.*")


def _distinct_line_signatures(
    texts: DataFrame, join: JaccardJoin, counters: int, native: bool
) -> DataFrame:
    """Compute a signature for the first occurrence of each line. Exact duplicates skip the similarity search."""
    if not native:
        return _earliest_per_digest(
            arrow_signatures.compute_line_signatures(texts, join, counters)
        )
    digest = unhex(sha2("line", 256)).alias("digest")
    token_sets = _earliest_per_digest(
        _lines(texts).select(*SET_ID, digest, token_hashes(_tokens()).alias("hashes"))
    )
    # Count and rank in a single query, so both reuse the same shuffle and the text is tokenized only once.
    return join.signatures(token_sets, frequency_table(token_sets, counters), counters)


def _paired_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each ``line`` in ``pairs``, with its ``id``. A string is cheaper to store and shuffle than its tokens."""
    line_ids = pairs.select(inline(array("earlier", "later")))
    ids_by_doc = line_ids.groupBy("doc_id").agg(collect_set("line_no").alias("wanted"))
    candidate_docs = prefilter_by_keys(
        texts, land(ids_by_doc.select("doc_id")), ["doc_id"]
    ).join(ids_by_doc, "doc_id")
    selected = let(
        split("text", "\n"),
        lambda lines: transform("wanted", lambda line_no: get(lines, line_no)),
    )
    lines = candidate_docs.select(
        "doc_id", inline(arrays_zip("wanted", selected)).alias("line_no", "line")
    )
    return lines.select(struct(*SET_ID).alias("id"), "line")


def _verify_pairs(pairs: DataFrame, texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Verify ``pairs`` against their actual tokens and return the ID of the later line in each match.

    One match is enough, so a line's remaining candidates are compared only if its earliest candidate does not match.
    """
    lines = materialize_step(_paired_lines, pairs, texts)

    def find_matches(candidates: DataFrame) -> DataFrame:
        joined = join_lookups(
            land(candidates),
            *(Lookup(lines.toDF(side, f"{side}_line"), side) for side in pairs.columns),
        )
        token_sets = array(
            *(array_distinct(_tokens(f"{side}_line")) for side in pairs.columns)
        )
        return joined.where(
            let(token_sets, lambda pair: join.is_match(pair[0], pair[1]))
        ).select("later")

    first_matches = land(
        find_matches(pairs.groupBy("later").agg(F.min("earlier").alias("earlier")))
    )
    return first_matches.union(
        find_matches(pairs.join(first_matches, "later", "anti")).distinct()
    ).select("later.*")


def _retained_line_numbers(
    texts: DataFrame, join: JaccardJoin, counters: int, native: bool
) -> DataFrame:
    """For each document, return the numbers of the lines that do not match any earlier line."""
    signatures = materialize_step(
        _distinct_line_signatures, texts, join, counters, native
    )
    first_matches = materialize_step(
        _verify_pairs, materialize_step(join.likely_pairs, signatures), texts, join
    )
    other_matches = materialize_step(
        _verify_pairs,
        materialize_step(join.candidate_pairs, signatures, first_matches),
        texts,
        join,
    )
    duplicates = first_matches.union(other_matches).withColumnRenamed(
        "line_no", "copy_no"
    )
    line_numbers = (
        signatures.select(*SET_ID)
        .unionByName(duplicates, allowMissingColumns=True)
        .repartition("doc_id")
    )
    originals = array_except(collect_list("line_no"), collect_list("copy_no"))
    return line_numbers.groupBy("doc_id").agg(originals.alias("originals"))


def _rebuild_text(lines: Column, originals: Column) -> Column:
    blank_line_nos = array_compact(
        transform(lines, lambda line, line_no: when(~has_words(line), line_no))
    )
    return let(
        sort_array(concat(blank_line_nos, coalesce(originals, array()))),
        lambda retained_line_nos: struct(
            array_join(
                transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
            ).alias("text"),
            coalesce(size(lines) - size(retained_line_nos), lit(0)).alias("n_removed"),
        ),
    )


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    counters: int = 2**21,
    count_as: str = "n_removed_lines",
    native: bool = True,
) -> DataFrame:
    """Remove lines that match an earlier line, and record the number removed in the ``count_as`` column.

    Lines match if the Jaccard similarity of their lowercased word sets is at least ``threshold``. Lines are ordered by
    ``doc_id`` and then line number, and an earlier line counts even if it is itself removed. Blank lines, null texts
    and empty texts are preserved. Words are ranked using a frequency table that every task holds in memory. Its size
    in bytes is ``counters``, which must be a power of two. A larger table makes the filters more selective on large
    vocabularies. If ``native`` is true, no Python runs on the executors; otherwise NumPy ranks the words, using less
    CPU. Neither ``counters`` nor ``native`` affects the result.

    Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped. Other columns pass through.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )
    documents = deduplicate_by_doc_id(documents)
    texts = documents.select("doc_id", whole_text().alias("text"))
    join = JaccardJoin(Fraction(threshold).limit_denominator(10**6))
    joined, temp_col = join_as_struct(
        documents,
        materialize_step(_retained_line_numbers, texts, join, counters, native),
    )
    split_text = split(col("text").cast("string"), "\n")
    rebuilt = joined.withColumn(
        temp_col,
        let(split_text, lambda lines: _rebuild_text(lines, col(temp_col)["originals"])),
    )
    return rebuilt.withColumns(
        {"text": col(temp_col)["text"], count_as: col(temp_col)["n_removed"]}
    ).drop(temp_col)
