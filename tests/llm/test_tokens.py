from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import tokens
from shelfspark.llm.quality_classifier import QualityModel
from shelfspark.llm.tokens import (
    PIECE_BYTES,
    pieces,
    token_hashes,
    word_and_stem_hashes,
)
from tests.llm.corpora import generate_text

RANDOM_MODEL = QualityModel(
    np.random.default_rng(0).normal(size=(2, 1 << 19)), np.zeros(2), range(2, 5)
)


def test_chunks_are_bounded_and_split_on_character_boundaries():
    text = "a " + "二" * 300_000 + " b" * 100_000
    chunks = list(pieces(text.encode()))
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert max(map(len, chunks)) < 2 * PIECE_BYTES + 4


def test_token_hashes_are_position_independent():
    text = generate_text(random.Random(0), 80_000)
    words = text.split()
    hashes = token_hashes(text.upper().encode()).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_inflected_forms_share_stems_and_punctuation_is_dropped():
    first_hashes, second_hashes = word_and_stem_hashes("«Größere», größeren!".encode())
    assert (first_hashes == second_hashes).tolist() == [False, True, True]


def test_invalid_utf8_bytes_are_tokenized_as_symbols():
    # Synthetic input with invalid UTF-8.
    assert len(token_hashes(b"one\xff\xfetwo")) == 3


def test_word_spanning_multiple_chunks_is_one_token():
    word = "二x" * 200_000
    first_hash, _, repeated_hash, modified_hash = token_hashes(
        f"{word} and {word} {word[:-1]}y".encode()
    )
    assert first_hash == repeated_hash != modified_hash


# Synthetic fragments, including invalid UTF-8.
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"Bc", b" ", b" ab ab", b"!", b"\0", b"\xe4", "二".encode()]
        )
    ),
    st.integers(1, 5),
)
def test_tokens_and_features_are_independent_of_chunk_boundaries(
    fragments, piece_bytes
):
    text = b"".join(fragments) * 2
    words = token_hashes(text)
    stems = word_and_stem_hashes(text)
    score = RANDOM_MODEL.score(text)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(tokens, "PIECE_BYTES", piece_bytes)
        assert np.array_equal(token_hashes(text), words)
        assert np.array_equal(word_and_stem_hashes(text), stems)
        assert RANDOM_MODEL.score(text) == pytest.approx(score, abs=1e-12)
