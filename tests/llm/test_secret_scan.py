"""Tests for secret scanning. All credentials are fake, and most come from a seeded random generator."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from starsmith.llm import queries
from starsmith.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    normal_tail,
    with_randomness_tests,
    drop_structured_tokens,
)
from starsmith.llm.secret_scan import find_secrets
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.samples import create_dataframe

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def random_token(seed, encoding, length):
    return "".join(random.Random(str(seed)).choices(ENCODINGS[encoding], k=length))


def get_detected_labels(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(matches)]


def evaluate_tokens(spark, tokens):
    rows = with_randomness_tests(
        create_dataframe(spark, "token string", [(token,) for token in tokens])
    ).collect()
    return {row.token: row for row in rows}


def test_pattern_detection_matches_brute_force(spark, tables, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "MADEUP00",
        "0123456789ab",
        "short",
        "\n",
    ]
    fuzzed_texts = [
        "".join(random.Random(seed).choices(fragments, k=300)) for seed in range(60)
    ]
    edge_cases = ["AKIA" + "X" * 15, "AKIA" + "X" * 16, "a" * 23, "é token=" + "a" * 24]
    edge_cases += ["token=token: madeup", "ſecret=madeup"]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *edge_cases,
        "secret=madeup " * 20_000,
        *read_texts(tables("sf0.01")).values(),
    ]
    report = queries.secret_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    actual = collect_by_doc_id(
        report, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for doc_id, text in enumerate(texts):
        spans = get_detected_labels(text)
        kind_counts = Counter(span.split(":")[0] for span in spans)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert actual[doc_id][:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", actual[doc_id][4]) == spans


def test_reports_random_keys_but_not_words(spark):
    # Skip decimal and hex: long keys in these encodings are reported as pattern matches instead.
    encodings = [name for name in ENCODINGS if name not in ("decimal", "hex")]
    keys = [
        random_token((i, name), name, 20 + i) for name in encodings for i in range(50)
    ]
    words = [
        generate_text(seed, 6).replace(" ", separator)
        for seed in range(200)
        for separator in ("", "_", "/")
    ]
    words += [generate_text(seed, 7).title().replace(" ", "") for seed in range(200)]
    words += [
        "AbstractSingletonProxyFactoryBean",
        "INTERNATIONALISATIONS",
        "0" * 23,
        "-" * 40,
        "AbCdEf12" * 6,
    ]
    findings = collect_rows(
        find_secrets(
            create_documents_df(spark, [f"é {token}." for token in keys + words])
        ).drop("p_value")
    )
    spans_by_doc_id = {row[0]: row[1:4] for row in findings}
    assert all(
        span == ("random", 2, 2 + len((keys + words)[doc_id]))
        for doc_id, span in spans_by_doc_id.items()
    )
    assert sum(doc_id < len(keys) for doc_id in spans_by_doc_id) >= 0.96 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in spans_by_doc_id) <= 0.01 * len(words)


def test_detects_keys_embedded_in_tokens_matching_no_encoding(spark):
    key_a, key_b = (random_token(seed, "base62", 32) for seed in range(2))
    cases = [
        ("é https://example.com/my-service/{}", [key_a]),
        ("my-service/{}/sub_folder/{}-latest", [key_a, key_b]),
        (
            "example.com/my-service/{}/items",
            [f"{key_a[:12]}-{key_a[12:22]}_{key_a[22:]}"],
        ),
        ("example.com/my-service/{}", [f"{key_a[:25]}-{key_a[25:]}"]),
        ("signed_with-{}", [f"{key_a[:12]}+{key_a[12:22]}/{key_a[22:]}"]),
        ("example.com/my-service/AbstractSingletonProxyFactoryBean/release_notes", []),
        ("some-" + "folder/" * 20_000, []),
    ]
    texts = [template.format(*keys) for template, keys in cases]
    expected = Counter(
        (doc_id, "random", text.index(key), text.index(key) + len(key))
        for doc_id, (text, (_, keys)) in enumerate(zip(texts, cases))
        for key in keys
    )
    assert (
        collect_rows(
            find_secrets(create_documents_df(spark, texts)).select(
                "doc_id", "kind", "start", "end"
            )
        )
        == expected
    )


def test_pattern_match_is_not_also_reported_as_random(spark):
    findings = find_secrets(
        create_documents_df(spark, [f"token = {random_token(0, 'base62', 32)}"])
    )
    assert collect_rows(findings.select("kind", "start", "end")) == {
        ("assign", 0, 40): 1
    }


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    findings = find_secrets(
        create_documents_df(
            spark, ["password = short", '😀 "Secret": "madeup"', "token=" + "a" * 24]
        )
    )
    expected = [(1, "assign", 3, 19), (2, "assign", 0, 30), (2, "hex", 6, 30)]
    assert collect_rows(findings.select("doc_id", "kind", "start", "end")) == Counter(
        expected
    )


def test_each_randomness_test_detects_its_target_structure(spark):
    skewed = "0f" + "1e" * 30
    alternating = "08192a3b4c5d6e7f" * 4
    ascending = ENCODINGS["base62"]
    results = evaluate_tokens(
        spark, [skewed, alternating, ascending, "no such alphabet"]
    )
    encodings = {token: row.encoding for token, row in results.items()}
    assert encodings == {skewed: "hex", alternating: "hex", ascending: "base62"}
    assert results[skewed].tests.symbols < 1e-6
    assert results[alternating].tests.runs < 1e-6 < results[alternating].tests.symbols
    assert results[ascending].tests.serial < 1e-6 < results[ascending].tests.symbols


def test_p_values_are_calibrated_for_random_tokens(spark):
    results = evaluate_tokens(
        spark,
        [
            random_token(seed, name, 24 + seed % 200)
            for name in ("hex", "base62")
            for seed in range(1000)
        ],
    )
    for name in ("symbols", "classes", "runs", "serial"):
        assert (
            0.06
            < sum(row.tests[name] < 0.1 for row in results.values()) / len(results)
            < 0.13
        )


def test_tail_probabilities(spark):
    z_scores = [-3.0, -0.5, 0.0, 1.0, 2.5, 6.0]
    tails = [
        *(normal_tail(lit(z)) for z in z_scores),
        chi_squared_tail(lit(30.578), lit(15)),
    ]
    expected = [*(math.erfc(z / math.sqrt(2)) / 2 for z in z_scores), 0.01]
    assert list(spark.range(1).select(*tails).first()) == pytest.approx(
        expected, rel=0.01
    )


def test_fdr_control_applies_benjamini_hochberg_per_length_bucket(spark):
    short_p_values = [0.0, 2**-9, 2**-6, 2**-5, 2**-5, 0.25, 1.0]
    long_p_values = [2**-5, 0.25, 0.5, 1.0]
    rows = [(f"{i:020}", p) for i, p in enumerate(short_p_values)] + [
        (f"{i:040}", p) for i, p in enumerate(long_p_values)
    ]
    result = drop_structured_tokens(
        create_dataframe(spark, "token string, p_value double", rows + rows[7:8] * 50),
        0.05,
    )
    assert set(collect_rows(result)) == set(rows[5:])
