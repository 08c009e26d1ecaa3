"""Test that word-by-word encoding produces the same token IDs as tokenizing the full text."""

from __future__ import annotations

import pyarrow as pa
import pytest
import tokenizers

from shelfspark.llm.encoding import Encoder, Tokenizer, iter_chunk_slices
from tests.llm.corpora import generate_fuzz_texts, load_reference_tokenizer


@pytest.mark.parametrize(
    "name, special_as_text",
    [
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("piece_bpe_32k.model", True),
    ],
)
def test_token_ids_match_reference_regardless_of_cache_state(name, special_as_text):
    tokenizer = Tokenizer.load(name, special_as_text=special_as_text)
    texts = [
        *generate_fuzz_texts(1, 20_000, "▁"),
        "x" * 5000,
        " " * 99,
        "",
        "",
        "a\n ",
        "b",
    ]
    prefixed = [
        " " * (tokenizer.is_sentencepiece and text != "") + text for text in texts
    ]
    prefixed, encoder = pa.array(prefixed, pa.binary()), Encoder(
        tokenizer, remembered_words=500
    )
    actual = [
        ids
        for chunk in iter_chunk_slices(prefixed, 9000)
        for ids in encoder.encode(prefixed[chunk])[0].tolist()
    ]
    assert encoder.cuts_texts and tokenizer.adds_space() == tokenizer.is_sentencepiece
    reference_encode = load_reference_tokenizer(name, special_as_text)
    for text, ids in zip(texts, actual, strict=True):
        assert ids == reference_encode(text), text


def test_text_is_not_split_when_tokenizer_merges_across_words():
    model = tokenizers.models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    encoder = Encoder(Tokenizer(tokenizers.Tokenizer(model).to_str().encode(), False))
    assert encoder.encode(pa.array(["e e", ""], pa.binary()))[0].tolist() == [
        [2, 0],
        [],
    ]


@pytest.mark.parametrize("texts", [[], [""], ["", ""]])
def test_encodes_empty_batches_and_empty_strings(texts):
    (ids,) = Encoder(Tokenizer.load("byte_bpe_50k.json")).encode(
        pa.array(texts, pa.binary())
    )
    assert ids.tolist() == [[] for _ in texts]
