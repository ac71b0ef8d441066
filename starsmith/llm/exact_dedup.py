"""Find exact duplicate texts using content-defined chunking.

Chunk boundaries depend on content, so duplicates and shared passages produce the same chunks. Each chunk's bytes are
shuffled once to check for hash collisions. After that, a document is represented only by its recipe: the ordered
list of its chunk IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsmith.llm.corpus import select_texts
from starsmith.llm.text import let
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import materialize_step

# A clause ends at a punctuation mark or line break, or after at most 256 characters.
_CLAUSE = r"(?s)[^\n.,;]{0,255}."
_MAX_CHUNK_FACTOR = 4


def content_defined_chunks(text: Column, mean_clauses: int) -> Column:
    """Split ``text`` losslessly, starting a chunk at each clause whose hash is a multiple of ``mean_clauses``."""
    max_clauses = _MAX_CHUNK_FACTOR * mean_clauses

    def get_chunk_start(clause: Column, index: Column) -> Column:
        return when((index == 0) | (xxhash64(clause) % mean_clauses == 0), index + 1)

    def split_segment(clauses: Column, start: Column, next_start: Column) -> Column:
        end = coalesce(next_start, size(clauses) + 1)
        positions = sequence(start, end - 1, lit(max_clauses))
        return transform(
            positions,
            lambda pos: concat_ws(
                "", F.slice(clauses, pos, least(end - pos, lit(max_clauses)))
            ),
        )

    def build_chunks(clauses: Column, starts: Column) -> Column:
        return flatten(
            transform(
                starts,
                lambda start, i: split_segment(clauses, start, get(starts, i + 1)),
            )
        )

    return let(
        regexp_extract_all(text, lit(_CLAUSE), 0),
        lambda clauses: let(
            array_compact(transform(clauses, get_chunk_start)),
            lambda starts: build_chunks(clauses, starts),
        ),
    )


def _ambiguous_hashes(
    texts: DataFrame, chunks: Column, chunk_hash: Column
) -> DataFrame:
    """Return the hashes that collide across distinct chunks. Every other hash uniquely identifies a chunk."""
    distinct_chunks = texts.select(explode(chunks).alias("chunk")).distinct()
    return distinct_chunks.groupBy(chunk_hash.alias("hash")).count().where("count > 1")


def _recipes(texts: DataFrame, chunks: Column, chunk_hash: Column) -> DataFrame:
    collisions = materialize_step(_ambiguous_hashes, texts, chunks, chunk_hash)
    with_digest = texts.withColumn("digest", sha2("text", 256))
    chunk_rows = with_digest.select(
        "doc_id", "digest", posexplode_outer(chunks).alias("place", "chunk")
    )
    chunk_rows = chunk_rows.withColumn("hash", chunk_hash).join(
        collisions, "hash", "left"
    )
    # In the rare case of a hash collision, identify the chunk by its raw bytes.
    chunk_id = struct(
        "hash", when(col("count").isNotNull(), col("chunk")).alias("literal")
    )
    sorted_ids = sort_array(collect_list(struct("place", chunk_id.alias("identifier"))))
    return chunk_rows.groupBy("doc_id", col("digest").alias("text_sha256")).agg(
        sorted_ids["identifier"].alias("recipe")
    )


def exact_duplicates(
    documents: DataFrame, mean_clauses: int = 16, hash_bits: int = 64
) -> DataFrame:
    """Return each document's ``recipe``, ``text_sha256`` and duplicate group (``keep_id`` and ``group_size``).

    ``keep_id`` is the largest ``doc_id`` in the group. Texts are not normalized, and matching is exact regardless of
    ``hash_bits``. Null and empty texts form one group. Rows with the same ``doc_id`` are treated as one document,
    rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    chunks = content_defined_chunks(col("text"), mean_clauses)
    chunk_hash = shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits)
    recipes = materialize_step(_recipes, select_texts(documents), chunks, chunk_hash)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return join_lookup(recipes, groups, "recipe").select(
        "doc_id", "keep_id", "group_size", "text_sha256", "recipe"
    )
