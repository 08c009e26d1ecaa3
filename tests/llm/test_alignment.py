from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece

from shelfspark.llm import alignment, queries
from shelfspark.llm.alignment import align_tokens, count_links, parse_groups
from shelfspark.llm.encoding import Tokenizer
from tests.comparison import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_fuzz_texts,
    load_reference_tokenizer,
    generate_text,
)

RESULT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def pair() -> list[Tokenizer]:
    return [Tokenizer.load(name) for name in queries.ALIGNED_TOKENIZERS]


@cache
def sides() -> list[tuple]:
    """Return (prefix, encoder, token bytes) per tokenizer. A's bytes come from its rank file."""
    tokenizer_dir, (name_a, name_b) = (
        Path(os.environ["TOKENIZER_DIR"]),
        queries.ALIGNED_TOKENIZERS,
    )
    ranks = map(
        str.split,
        (tokenizer_dir / name_a).with_suffix(".tiktoken").read_text().splitlines(),
    )
    model = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_dir / name_b))
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(len(model))]
    bytes_b = [
        bytes([int(p[1:-1], 16)]) if re.match("<0x..>", p) else p.encode()
        for p in pieces
    ]
    bytes_a = {int(rank): base64.b64decode(token) for token, rank in ranks}
    return [
        (" ", load_reference_tokenizer(name_a), bytes_a),
        ("", load_reference_tokenizer(name_b), bytes_b),
    ]


def align_by_byte(text: str | None) -> tuple[list, list]:
    """Compute alignment groups and links by mapping each byte to its token in both tokenizers."""
    tokens_by_byte = []
    for prefix, encode, token_bytes in sides():
        ids = encode(prefix + text) if text else []
        if (
            not text
            or b"".join(token_bytes[token] for token in ids) != f" {text}".encode()
        ):
            return [], []
        tokens_by_byte.append(
            [(pos, token) for pos, token in enumerate(ids) for _ in token_bytes[token]]
        )
    links = sorted(set(zip(*tokens_by_byte)))
    starts_group = (a != c and b != d for (a, b), (c, d) in zip(links, links[1:]))
    groups = {}
    for group_id, link in zip(accumulate(starts_group, initial=0), links):
        for side, (pos, token) in zip(groups.setdefault(group_id, ({}, {})), link):
            side[pos] = token
    token_groups = [
        tuple(list(side.values()) for side in group) for group in groups.values()
    ]
    return token_groups, [(a, b) for (_, a), (_, b) in links]


def reference_alignment(texts: list[str | None]) -> tuple[list[tuple], list[tuple]]:
    aligned = [align_by_byte(text) for text in texts]
    counts = Counter(link for _, links in aligned for link in set(links))
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    doc_stats = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for groups, links in aligned
    ]
    return doc_stats, [
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    ]


@pytest.mark.parametrize("broadcast_pairs", [alignment.MAX_BROADCAST_PAIRS, 0])
def test_alignment_and_link_counts_match_brute_force(
    spark, pair, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "_LOT_BYTES", 2000)
    monkeypatch.setattr(alignment, "_PARTIAL_COUNTS", 500)
    texts = [
        *generate_fuzz_texts(3, 1500),
        "a▁b",
        "▁",
        generate_text(random.Random(1), 100_000),
        *["a copy"] * 700,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs, (doc_stats, expected_counts) = documents(spark, rows), reference_alignment(
        [row[1] for row in rows]
    )
    counts = count_links(docs, *pair)
    assert_same_rows(collect_rows(counts), expected_counts)
    result = align_tokens(docs, *pair, counts, broadcast_pairs=broadcast_pairs)
    expected = [(row[0], *stats) for row, stats in zip(rows, doc_stats)]
    assert_same_rows(collect_rows(result.select("doc_id", *RESULT_COLUMNS)), expected)
    assert_extra_columns_preserved(result)


def test_uses_counts_from_another_corpus_and_parses_groups(spark, pair):
    counts = count_links(documents(spark, [(1, "the"), (2, "the the")]), *pair)
    texts = ["the unbelievable 2024 the", ""]
    result = align_tokens(documents(spark, enumerate(texts)), *pair, counts).orderBy(
        "doc_id"
    )
    actual = result.select("n_best", "count_sum", parse_groups()).collect()
    assert actual == [(2, 4, align_by_byte(texts[0])[0]), (0, 0, [])]


@pytest.mark.parametrize("broadcast_pairs", [0, -1])
@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_corpora_without_tokens(spark, pair, texts, broadcast_pairs):
    docs = documents(spark, enumerate(texts))
    result = align_tokens(docs, *pair, broadcast_pairs=broadcast_pairs)
    assert collect_rows(result.select(*RESULT_COLUMNS)) == [
        (0, 0, 0, 0, 0, 0, "")
    ] * len(texts)


def test_query_matches_brute_force_without_shuffling_text(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected = [
        (doc_id, *stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*stats, groups) in zip(
            docs["doc_id"], reference_alignment(docs["text"])[0]
        )
    ]
    result = queries.token_alignment(spark, small_data)
    assert_same_rows(collect_rows(result), expected)
    plan = get_query_plan(result, "simple")
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
