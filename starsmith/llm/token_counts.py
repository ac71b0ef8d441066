"""Count the tokens produced by a unigram tokenizer (Kudo, 2018) without materialising them.

An Aho-Corasick automaton finds the vocabulary pieces in a text, and the Viterbi algorithm tracks only the best score
and its token count. Pieces never cross word boundaries, so each task caches the count for each distinct word.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from starsmith.llm.text import whole_text

DEFAULT_MODEL = "piece_bpe_32k.model"

# Unigram tokenizers score an out-of-vocabulary character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_WORD = re.compile("▁*[^▁]+|▁+")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48


class UnigramCounter(dict):
    """A cache mapping each normalised word to its token count, computed on first access.

    Ties between segmentations are broken in favour of the longer last piece. With ``byte_fallback``, an
    out-of-vocabulary character counts as one token per UTF-8 byte; otherwise, consecutive ones count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY, True)
        self._byte_fallback = byte_fallback
        self._words_are_independent = "▁" in scores and all(
            _WORD.fullmatch(piece) for piece in scores
        )

    def count(self, normalised: str) -> int:
        """Count the tokens in a normalised text whose spaces are encoded as '▁'."""
        return sum(
            map(
                self.__getitem__,
                (
                    _WORD.findall(normalised)
                    if self._words_are_independent
                    else [normalised]
                ),
            )
        )

    def __missing__(self, word: str) -> int:
        num_tokens = self._viterbi(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = num_tokens
        return num_tokens

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        """Return the matching pieces ordered by end position, then by descending length."""
        pieces = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return pieces
        unknown_pieces = (
            (i, self._unknown)
            for i, character in enumerate(word)
            if character not in self._characters
        )
        return heapq.merge(pieces, unknown_pieces, key=itemgetter(0))

    def _viterbi(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        last_unknown_end = None
        for last_index, (length, score, is_unknown) in self._matches(word):
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                increment = 1
                if is_unknown:
                    increment = (
                        len(word[last_index].encode())
                        if self._byte_fallback
                        else last_unknown_end != last_index
                    )
                    last_unknown_end = end
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + increment,
                )
        return token_counts[-1]


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece that can match text, excluding control, unknown, unused and byte pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }


def with_token_counts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens in the best-scoring segmentation of each full text.

    ``model_file`` is the path to a SentencePiece model on the driver and defaults to ``DEFAULT_MODEL`` under
    ``TOKENIZER_DIR``. Its normaliser, pieces and scores are used as a unigram model regardless of how it was trained.
    Null and empty texts have zero tokens. Each row is counted independently, regardless of its other columns.
    """
    model_bytes = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        counter = UnigramCounter(
            piece_scores(model), model.is_byte(model.piece_to_id("<0x00>"))
        )
        for texts in batches:
            yield pa.array(
                [counter.count(model.normalize(text.as_py())) for text in texts],
                pa.int64(),
            )

    return documents.withColumn("n_tokens", count_tokens(make_valid_utf8(whole_text())))
