from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfspark.llm import packing, queries
from shelfspark.llm.encoding import Tokenizer
from shelfspark.llm.packing import (
    ID_BYTES,
    BestFitPacker,
    DocumentPiece,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_fuzz_texts,
    load_reference_tokenizer,
    generate_text,
)

END, PAD = 1, 70_000


def make_piece(size: int, doc_id: int = 0) -> DocumentPiece:
    return DocumentPiece(doc_id, 0, size, bytes(size * ID_BYTES))


def get_piece_sizes(windows) -> list[list[int]]:
    return [[len(piece) for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(capacity=10, open_windows=2, max_padding=1)
    emitted = [
        get_piece_sizes(packer.add(make_piece(size))) for size in (5, 7, 2, 6, 24, 8, 9)
    ]
    assert emitted == [[], [], [], [[7, 2]], [[10], [10], [6, 4]], [], [[8, 2]]]
    assert get_piece_sizes(packer.windows) == [[7], [5]]
    assert get_piece_sizes(packer.close_all()) == [[7, 3], [2]]


@given(
    st.lists(st.integers(1, 50)),
    st.integers(1, 20),
    st.integers(1, 5),
    st.integers(0, 20),
)
def test_open_windows_and_padding_stay_bounded(
    sizes, capacity, open_windows, max_padding
):
    packer, windows = BestFitPacker(capacity, open_windows, max_padding), []
    for doc_id, size in enumerate(sizes):
        windows += packer.add(make_piece(size, doc_id))
        assert len(packer.windows) <= open_windows
    windows += packer.close_all()
    assert all(
        0 <= capacity - sum(piece_sizes) <= max_padding
        for piece_sizes in get_piece_sizes(windows)[:-1]
    )
    pieces = [piece for window in windows for piece in window.pieces]
    tokens = sorted((p.doc_id, p.start + i) for p in pieces for i in range(len(p)))
    assert tokens == [
        (doc_id, i) for doc_id, size in enumerate(sizes) for i in range(size)
    ]
    assert all(pieces)
    if max_padding >= capacity:
        assert len(pieces) == sum(-(-size // capacity) for size in sizes)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_sequences_contain_every_token_once_after_multiple_merges(
    spark, monkeypatch, name
):
    monkeypatch.setattr(packing, "_WINDOWS_PER_MERGE", 3)
    rows = [
        *enumerate(
            [*generate_fuzz_texts(4, 900), generate_text(random.Random(1), 100_000)]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, partitions=10)
    tokenizer = Tokenizer.load(name)
    sequences, rerun_sequences = (
        sorted(pack_documents(docs, tokenizer, 66, END, PAD, 4, 2).collect())
        for _ in range(2)
    )
    assert sequences == rerun_sequences and len(
        {row.sequence_id for row in sequences}
    ) == len(sequences)
    assert sum(row.n_tokens < 64 for row in sequences) <= 1

    actual = Counter()
    for _, n_tokens, token_ids, pieces in sequences:
        ids = np.frombuffer(token_ids, "<u4").tolist()
        assert ids[n_tokens:] == [PAD] * (
            0 if n_tokens.bit_count() == 1 else 66 - n_tokens
        )
        boundaries = [*accumulate((p.length for p in pieces), initial=0)]
        assert boundaries == [*(p.offset for p in pieces), n_tokens]
        for doc_id, start, length, size, offset in pieces:
            actual.update(
                (doc_id, size, start + i, ids[offset + i]) for i in range(length)
            )
    encode = load_reference_tokenizer(name)
    encoded_docs = [(doc_id, [*encode(text or ""), END]) for doc_id, text, *_ in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )


def test_pack_documents_handles_empty_input_and_rejects_zero_capacity(spark):
    tokenizer = Tokenizer.load(queries.PACKING_TOKENIZER)
    assert pack_documents(documents(spark, []), tokenizer, 8, END).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), tokenizer, 0, END)


def test_query_covers_every_document_with_low_padding(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    encode = load_reference_tokenizer(queries.PACKING_TOKENIZER, special_as_text=False)
    ids = {
        doc["doc_id"]: np.array([*encode(doc["text"] or ""), END], "<u4")
        for doc in docs
    }
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for row in sorted(queries.packed_sequences(spark, medium_data).collect()):
        assert (row.start, row.doc_tokens) == (
            tokens_per_doc[row.doc_id],
            len(ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        tokens_per_doc[row.doc_id] += row.length
        tokens_per_sequence[row.sequence_id] += row.length
    assert tokens_per_doc == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(
        tokens_per_sequence.values()
    ) == 2048 and tokens_per_sequence.total() > 0.995 * 2048 * len(tokens_per_sequence)
