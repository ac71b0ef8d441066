import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsmith.llm.arrow_signatures import (
    frequency_levels,
    hash_words,
    compute_line_signatures,
)
from starsmith.llm.set_join import JaccardJoin
from tests.llm.corpora import create_documents_df, generate_text

NUM_COUNTERS = 2**20
JACCARD_JOIN = JaccardJoin(Fraction(1, 2))
# Covers words that share whole 8-byte blocks, and the byte values adjacent to the whitespace characters.
BYTE_FRAGMENTS = [
    b"a",
    b"aaaaaaaa",
    b"bbbbbbbb",
    b"\0",
    b"\x08",
    b"\x0e",
    b"\x1f",
    b"\xff",
    b" ",
    b"\t",
    b"\n",
    b"\v",
    b"\r",
]


@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), max_size=8
    )
)
def test_hashes_match_iff_words_are_equal(texts):
    hashes, counts = hash_words(texts)
    words = [word for text in texts for word in text.split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_frequency_levels_count_all_word_occurrences(spark):
    texts = [
        "",
        " ",
        "once",
        generate_text(0, 50_000, vocabulary=40),
        *(generate_text(seed, 3, vocabulary=8) for seed in range(3000)),
    ]
    counts = Counter(" ".join(texts).encode().split())
    expected = np.zeros(NUM_COUNTERS, np.uint8)
    hashes, _ = hash_words(list(counts))
    expected[hashes % NUM_COUNTERS] = [
        int(2 * math.log2(count + 1)) for count in counts.values()
    ]
    documents = create_documents_df(spark, texts).select(col("text").cast("binary"))
    assert np.array_equal(frequency_levels(documents, NUM_COUNTERS), expected)


def test_prefix_contains_rarest_words_ignoring_order_case_and_duplicates(spark):
    texts = [
        "rare usual common",
        "common USUAL\tcommon rare",
        "rare",
        "usual " * 20,
        "common " * 200,
    ]
    signatures = sorted(
        compute_line_signatures(
            create_documents_df(spark, texts), JACCARD_JOIN, NUM_COUNTERS
        ).collect()
    )
    original, shuffled, rare, usual, common = signatures
    for signature in (original, shuffled):
        assert signature.size == 3
        assert signature.parity == rare.parity ^ usual.parity ^ common.parity
        assert signature.prefix == rare.prefix + usual.prefix


@pytest.mark.parametrize(
    "texts", [[], ["", " \n\t\r\n"]], ids=["no texts", "blank texts"]
)
def test_texts_without_words_have_no_signatures(spark, texts):
    assert compute_line_signatures(
        create_documents_df(spark, texts), JACCARD_JOIN, NUM_COUNTERS
    ).isEmpty()
