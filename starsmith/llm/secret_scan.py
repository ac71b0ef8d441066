"""Detect credentials in text using known regex patterns and randomness tests on long tokens."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    desc,
    flatten,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starsmith.llm.corpus import select_texts
from starsmith.llm.randomness import (
    ENCODINGS,
    detect_encoding,
    with_randomness_tests,
    drop_structured_tokens,
)
from starsmith.llm.text import let
from starsmith.runtime.scratch import land


class SecretPattern(NamedTuple):
    """A regex rule: the full match of ``pattern`` is a secret if ``group`` has at least ``min_length`` characters."""

    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
KNOWN_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM = "random"
KINDS = [*KNOWN_PATTERNS, RANDOM]


def _matches(kind: str, rule: SecretPattern) -> Column:
    """Return each match in ``text`` with its ``length`` and ``advance`` (its end minus the previous match's end)."""

    def build_match_structs(tokens: Column) -> Column:
        full_matches = regexp_extract_all("text", lit(rule.pattern), 0)
        count = size(tokens)
        lengths = transform(full_matches, lambda match: F.length(match))
        advances = zip_with(
            split("text", rule.pattern),
            lengths,
            lambda gap, length: F.length(gap) + length,
        )
        kinds = array_repeat(lit(kind), count)
        ordinals = sequence(lit(1), count)
        matches = arrays_zip(
            kinds, ordinals, tokens, lengths, F.slice(advances, 1, count)
        )
        return matches.cast(
            "array<struct<kind: string, number: int, token: string, length: int, advance: int>>"
        )

    captures = regexp_extract_all("text", lit(rule.pattern), rule.group)
    return let(
        captures, lambda tokens: when(size(tokens) > 0, build_match_structs(tokens))
    )


def _find_match_spans(texts: DataFrame, rules: dict[str, SecretPattern]) -> DataFrame:
    """Find the leftmost non-overlapping matches of each rule. Only the matches are shuffled, never the texts."""
    matches = flatten(
        array_compact(array(*(_matches(kind, rule) for kind, rule in rules.items())))
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    min_length = coalesce(
        *(when(col("kind") == kind, rule.min_length) for kind, rule in rules.items())
    )
    spans = (
        texts.select("doc_id", inline(matches))
        .withColumn("end", end)
        .where(F.length("token") >= min_length)
    )
    return spans.select(
        "doc_id", "kind", (col("end") - col("length")).alias("start"), "end", "token"
    )


def _split_candidate_tokens(tokens: DataFrame, min_length: int) -> DataFrame:
    """Split ``tokens`` into spans of at least ``min_length`` characters that match an encoding.

    A key may itself contain '+/' or '-_', so each token is split on either pair as well as on both. Delimited lowercase
    words at either end of a segment are treated as the path surrounding the key and trimmed.
    """

    def path_prefix_length(token: Column) -> Column:
        return F.length(regexp_extract(token, "^(?:[a-z]{3,}+[+/_-])*+", 0))

    rules = {
        name: SecretPattern(rf"[\Q{ENCODINGS[name]}\E]{{{min_length},}}")
        for name in ("base62", "base64", "base64url")
    }
    segments = _find_match_spans(
        tokens.select(
            struct("doc_id", "start").alias("doc_id"), col("token").alias("text")
        ),
        rules,
    )
    parent, token = col("doc_id"), col("token")
    prefix_length = path_prefix_length(token)
    suffix_length = path_prefix_length(reverse(token))
    trimmed = segments.select(
        parent["doc_id"].alias("doc_id"),
        lit(RANDOM).alias("kind"),
        (parent["start"] + col("start") + prefix_length).alias("start"),
        (parent["start"] + col("end") - suffix_length).alias("end"),
        token.substr(
            prefix_length + 1, F.length(token) - prefix_length - suffix_length
        ).alias("token"),
    )
    return trimmed.where(F.length(token) >= min_length).distinct()


def find_secrets(
    documents: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind``, ``start`` and ``end`` (0-based code points, end exclusive).

    Every match of ``KNOWN_PATTERNS`` is reported in full, even where kinds overlap; assignments include the name. Any
    other token of at least ``min_length`` characters is reported as 'random', with its ``encoding`` and ``p_value``,
    unless the tests in ``randomness`` detect structure in it. Tokens that match no encoding, such as many paths, are
    tested segment by segment. Null and empty texts produce no rows. Rows sharing a ``doc_id`` are treated as one
    document, rows without one are dropped, and other columns are ignored.
    """
    spans = land(
        _find_match_spans(
            select_texts(documents),
            {
                **KNOWN_PATTERNS,
                RANDOM: SecretPattern(f"[A-Za-z0-9+/_-]{{{min_length},}}"),
            },
        )
    )
    is_known = col("kind") != RANDOM
    tokens = spans.where(~is_known)
    has_encoding = detect_encoding(col("token")).isNotNull()
    candidates = tokens.where(has_encoding).unionByName(
        _split_candidate_tokens(tokens.where(~has_encoding), min_length)
    )
    random_spans = drop_structured_tokens(
        land(with_randomness_tests(candidates)), false_discovery_rate
    )
    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), ~is_known)
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    all_spans = spans.where(is_known).unionByName(
        random_spans, allowMissingColumns=True
    )
    flagged = all_spans.withColumn(
        "is_new", coalesce(max_previous_end < col("end"), lit(True))
    )
    return flagged.where(is_known | col("is_new")).select(
        "doc_id", "kind", "start", "end", "encoding", "p_value"
    )
