import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from starsmith.llm import queries
from starsmith.llm.token_counts import DEFAULT_MODEL, UnigramCounter, piece_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    read_texts,
    write_corpus,
)

BYTE_FALLBACK_PIECES = [f"<0x{value:02X}>" for value in range(256)]
# Appending these bytes to a serialised model sets the model type in its trainer spec to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def serialised():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def build_reference_tokenizer(scores, byte_fallback):
    fallback_pieces = [
        (piece, max(scores.values())) for piece in ["<unk>", *BYTE_FALLBACK_PIECES]
    ]
    return Unigram([*fallback_pieces, *scores.items()], 0, byte_fallback)


def test_token_count_report_matches_unigram_tokenizer_on_full_texts(
    spark, tables, tmp_path, serialised
):
    model = SentencePieceProcessor(model_proto=serialised)
    tokenizer = build_reference_tokenizer(piece_scores(model), byte_fallback=True)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 41 + "x  ",
        "ab" * 100_000,
        "𓀀𓀁 𓀂",
        *read_texts(tables("sf0.001")).values(),
    ]
    report_df = queries.token_count_report(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    expected = {
        doc_id: (len(tokenizer.tokenize(model.normalize(text or ""))),)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(report_df, "n_tokens") == expected


def test_counts_match_sentencepiece_in_unigram_mode(tables, serialised):
    # SentencePiece sums in float32, where adding the -1e9 score for runs of spaces would round away the other scores.
    patched_proto = serialised.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -40_000)
    )
    model = SentencePieceProcessor(model_proto=patched_proto + UNIGRAM_TRAINER_SPEC)
    counter = UnigramCounter(piece_scores(model), byte_fallback=True)
    texts = [*filter(None, EDGE_CASE_TEXTS), *read_texts(tables("sf0.001")).values()]
    assert [counter.count(model.normalize(text)) for text in texts] == list(
        map(len, model.encode(texts))
    )


@settings(max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.integers(-3, -1).map(float),
        min_size=1,
        max_size=14,
    ),
    st.text("ab▁é梦", max_size=14),
    st.booleans(),
)
def test_tie_breaking_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    expected = len(build_reference_tokenizer(scores, byte_fallback).tokenize(text))
    assert UnigramCounter(scores, byte_fallback).count(text) == expected
