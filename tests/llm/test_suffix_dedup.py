from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import queries, suffix_dedup, suffix_sort
from shelfspark.llm.suffix_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


def reference_suffix_dedup(rows, width):
    """Yield each row's ID, removed spans and remaining bytes, using a brute-force substring index."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_by_substring.setdefault(text[start : start + width], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1) if doc_id is not None else ():
            if first_doc_by_substring[text[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def test_difference_cover_generates_every_residue():
    differences = {
        (a - b) % suffix_sort.PERIOD
        for a, b in product(suffix_sort.DIFFERENCE_COVER, repeat=2)
    }
    assert len(differences) == suffix_sort.PERIOD


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 20, b"a" * 33]), min_size=1
    ),
    st.integers(1, 130),
)
def test_sort_suffixes_matches_lexicographic_prefix_order(fragments, depth):
    text = b"".join(fragments) * 2
    order, is_group_start = suffix_sort.sort_suffixes(
        text, np.arange(max(len(text) - depth + 1, 0)), depth
    )
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(order))) and prefixes == sorted(prefixes)
    assert is_group_start.tolist() == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize(
    "width, sizes",
    [
        (50, {}),
        (50, {"bin_suffixes": 400, "bucket_suffixes": 64}),
        (50, {"bin_suffixes": 3000, "fan_out": 16}),
        (9, {"bin_suffixes": 5000}),
    ],
)
def test_deduplication_matches_brute_force(spark, width, sizes):
    rng = random.Random(width)
    shared_text = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    rows = [
        (i, f"{generate_text(rng, 9)} {shared_text[i:]} {generate_text(rng, 9)}")
        for i in range(80)
    ]
    for doc_id in range(80, 300):
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 8)} a very common line {generate_text(rng, 8)}",
            )
        )
    rows += [
        (-5, long_text),
        (300, long_text[65_000:66_000] + "é" + long_text[-70:]),
        (2**40, long_text),
    ]
    rows += [
        (301, "é" * 24 + "x"),
        (302, "é" * 400),
        (303, "é" * 25),
        (304, "è" + "é" * 700),
    ]
    rows += [(305, "q" * 30), (306, "q" * 30), (307, "q" * 60), (308, "z" * 200)]
    rows += [
        (309, "k" * 70),
        (309, "k" * 71),
        (None, shared_text),
        (None, "n" * 99),
        (310, "n" * 99),
    ]
    rows += (
        [(doc_id, shared_text) for doc_id in range(400, 600)]
        + rows[:3] * 50
        + EDGE_CASE_ROWS
    )
    deduped_df = remove_repeated_passages(documents(spark, rows), width, **sizes)
    actual = collect_rows(deduped_df.select("doc_id", "removed", "kept"))
    actual = [
        (doc_id, [tuple(span.values()) for span in spans], kept_bytes)
        for doc_id, spans, kept_bytes in actual
    ]
    assert_same_rows(actual, reference_suffix_dedup(rows, width))
    assert_extra_columns_preserved(deduped_df)


def test_query_matches_brute_force_on_sample_corpus(spark, small_data):
    rows = collect_rows(queries.read_table(spark, small_data, "documents"))
    sizes = {doc_id: len(text.encode()) for doc_id, text, *_ in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_suffix_dedup(rows, 50)
    ]
    assert any(removed for _, _, removed, *_ in expected)
    assert_same_rows(
        collect_rows(queries.suffix_array_dedup(spark, small_data)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []


@pytest.mark.parametrize("gigabytes", [0, 0.5, 30, 300, 3000, 100_000])
def test_shuffle_layout_bounds_bin_size_and_packet_count(gigabytes):
    num_bins = gigabytes * 1e9 / suffix_dedup.BIN_SUFFIXES
    num_tasks, num_destinations, bins_per_packet = suffix_dedup._ShuffleLayout.of(
        num_bins, 8, suffix_dedup.FAN_OUT
    )
    assert (
        num_destinations * bins_per_packet >= num_bins
        and num_destinations <= suffix_dedup.FAN_OUT
    )
    assert num_tasks >= min(gigabytes, suffix_dedup.FAN_OUT)
