from __future__ import annotations

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import decontamination, queries
from shelfspark.llm.decontamination import (
    find_contamination,
    flag_contaminated,
    join_within_radius,
)
from tests.comparison import assert_same_rows, disable_broadcast_joins, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_dataframe,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def count_shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def max_window_similarity(text: str, item: str, all_items: list[str]) -> float:
    """Return the maximum weighted Jaccard similarity over all windows of the item's length."""
    item_frequency = Counter(
        shingle
        for other in all_items
        for shingle in count_shingles(extract_terms(other))
    )
    words = extract_terms(text)
    size = len(extract_terms(item))
    item_shingles = count_shingles(extract_terms(item))

    def sum_weights(counts: Counter) -> float:
        return sum(
            n / item_frequency[shingle] if shingle in item_shingles else n
            for shingle, n in counts.items()
        )

    windows = (
        count_shingles(words[max(i, 0) : i + size]) for i in range(1 - size, len(words))
    )
    return max(
        sum_weights(window & item_shingles) / sum_weights(window | item_shingles)
        for window in windows
    )


@pytest.mark.parametrize("scale", decontamination._SEARCH_SCALES[:3])
def test_window_fingerprints_match_reference_simhash(spark, scale):
    words = generate_text(random.Random(0), 2500, vocabulary=30).split()
    features = make_dataframe(
        spark, zip(words, [*words[1:], None]), "a string, b string"
    )
    hashes = [
        h
        for (h,) in collect_rows(
            features.select(F.xxhash64(*"ab"[: scale.feature_words]))
        )
    ]
    hashes = hashes[: len(words) - scale.feature_words + 1]
    expected = []
    for strides in (2, 15):
        for start in range(0, len(hashes) - strides * scale.stride + 1, scale.stride):
            window = hashes[start : start + strides * scale.stride]
            bits = (
                b
                for b in range(63)
                if 2 * sum(h >> b & 1 for h in window) > len(window)
            )
            expected.append((start, strides, sum(1 << bit for bit in bits)))
    docs = make_dataframe(spark, [(1, " ".join(words))], "key int, text string")
    windows = decontamination._document_windows(docs, scale, [2, 15], 99)
    assert_same_rows(
        collect_rows(windows.select("position", "strides", "fingerprint")), expected
    )


@pytest.mark.parametrize(
    "strides, indexed_bits", [(3, None), (1_000_003, None), (3, 1), (3, 0)]
)
def test_index_finds_all_fingerprints_within_radius(spark, strides, indexed_bits):
    rng = random.Random(1)
    indexed = [rng.getrandbits(63) for _ in range(20)]
    probes = {
        value ^ sum(1 << bit for bit in rng.sample(range(63), distance))
        for value in indexed
        for distance in [0, 12, 12, *[11] * 60]
    }
    sides = ([(strides, value) for value in side] for side in (probes, indexed))
    tables = (
        make_dataframe(spark, side, "strides int, fingerprint long") for side in sides
    )
    matches = (
        join_within_radius(*tables, 11, indexed_bits)
        .select("fingerprint", "match")
        .distinct()
    )
    expected = [(a, b) for a in probes for b in indexed if (a ^ b).bit_count() <= 11]
    assert_same_rows(collect_rows(matches), expected)


def test_detects_items_of_any_length_at_any_offset(spark):
    rng = random.Random(2)
    lengths = (1, 4, 11, 12, 13, 30, 67, 68, 263, 264)
    items = [" ".join(f"item{n}x{i}" for i in range(n)) for n in lengths]
    rows, expected = [], []
    for item_id, item in enumerate(items):
        for prefix_len, suffix_len in [
            (0, 0),
            (1, 3),
            (2, 0),
            (3, 9),
            (1021, 0),
            (1024, 500),
            (2047, 1),
        ]:
            expected.append((len(rows), item_id, 1.0, prefix_len))
            text = f"{generate_text(rng, prefix_len)} «{item.upper()}»,\n{generate_text(rng, suffix_len)}"
            rows.append((len(rows), text))
    benchmark = make_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    matches = find_contamination(documents(spark, rows), benchmark, index_bytes=150_000)
    assert_same_rows(
        collect_rows(matches.select("key.id", "item_id", "similarity", "start")),
        expected,
    )


@pytest.mark.parametrize("index_bytes, scans", [(700_000, 1), (60_000, 1), (30_000, 2)])
def test_scan_count_stays_low_when_fastest_index_exceeds_budget(
    spark, index_bytes, scans
):
    rng = random.Random(5)
    items = [generate_text(rng, rng.randrange(40, 60)) for _ in range(100)]
    texts = [
        f"{generate_text(rng, i)} {items[i]} {generate_text(rng, 5)}"
        for i in range(0, 100, 9)
    ]
    texts += [
        items[1].rsplit(" ", 1)[0] + " edited words follow",
        generate_text(rng, 200),
    ]
    expected = [(doc_id, 9 * doc_id, 1.0) for doc_id in range(12)]
    expected.append((12, 1, max_window_similarity(texts[12], items[1], items)))
    docs = documents(spark, enumerate(texts))
    benchmark = make_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    document_windows = decontamination._document_windows
    with patch.object(
        decontamination, "_document_windows", wraps=document_windows
    ) as scan_spy:
        with disable_broadcast_joins(spark):
            matches = find_contamination(docs, benchmark, index_bytes=index_bytes)
    assert_same_rows(
        collect_rows(matches.select("key.id", "item_id", "similarity")), expected
    )
    assert scan_spy.call_count == scans


def test_detects_article_length_item(spark):
    rng = random.Random(4)
    article = generate_text(rng, 3000)
    rows = [
        (1, f"{generate_text(rng, 45)} {article} {generate_text(rng, 9)}"),
        (2, generate_text(rng, 3100)),
    ]
    matches = find_contamination(
        documents(spark, rows), make_dataframe(spark, [(7, article)], ITEM_SCHEMA)
    )
    assert collect_rows(matches.select("key.id", "item_id", "similarity", "start")) == [
        (1, 7, 1.0, 45)
    ]


def test_edited_items_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    template = generate_text(rng, 50)
    items = [
        generate_text(rng, 60),
        *(f"{template} {suffix} end" for suffix in "abcdefgh"),
    ]
    words = items[0].split()
    passages = [
        " ".join([*words[:30], "edited", *words[31:]]),
        " ".join(words[:30]),
        " ".join(reversed(words)),
        " ".join(word if i % 9 else "edited" for i, word in enumerate(words)),
        f"{template} other end",
        items[3],
    ]
    rows = [
        *enumerate(
            f"{generate_text(rng, 21)} {text} {generate_text(rng, 8)}"
            for text in passages
        )
    ]
    rows += [
        (8, " ".join(words[2:])),
        (None, items[0]),
        (9005, items[0]),
        *EDGE_CASE_ROWS,
    ]
    rows += [(9, f"{generate_text(rng, 30_000)} {items[0]}")]
    benchmark = make_dataframe(
        spark, [*enumerate(items), (50, items[0]), (51, None), (None, "?")], ITEM_SCHEMA
    )
    flagged = flag_contaminated(documents(spark, rows), benchmark)

    expected = []
    for doc_id, text, *_ in rows:
        scores = [
            max_window_similarity((text or "")[-900:], item, items) for item in items
        ]
        best_score = max(scores)
        expected_match = (
            (True, scores.index(best_score), best_score)
            if best_score >= 0.8
            else (False, None, None)
        )
        expected.append((doc_id, *expected_match))
    assert sum(row[1] for row in expected) == 6
    actual = flagged.select("doc_id", "contaminated", "item_id", "similarity")
    assert_same_rows(collect_rows(actual), expected)
    assert_extra_columns_preserved(flagged)


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    def load_padded_terms(table_name: str) -> dict[int, str]:
        rows = collect_rows(queries.read_table(spark, medium_data, table_name))
        return {key: f" {' '.join(extract_terms(text))} " for key, text, *_ in rows}

    items = load_padded_terms("benchmark").values()
    docs = load_padded_terms("documents")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    actual = queries.benchmark_decontamination(spark, medium_data).select(
        "doc_id", "contaminated"
    )
    assert dict(collect_rows(actual)) == expected and any(expected.values())


def test_empty_input_flags_no_documents(spark):
    flagged = flag_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_dataframe(spark, [], ITEM_SCHEMA)
    )
    assert collect_rows(flagged.select("n_items")) == [(0,)] * len(EDGE_CASE_ROWS)
    assert (
        collect_rows(
            flag_contaminated(
                documents(spark, []), make_dataframe(spark, [(1, "a b")], ITEM_SCHEMA)
            )
        )
        == []
    )


def test_detects_items_in_text_without_spaces(spark):
    # Synthetic questions in Chinese, Japanese and Thai.
    items = [
        "长江和黄河哪一条河流的流域面积更大一些",
        "つぎのうちカタカナはどれですか",
        "แมวมีกี่ขา",
    ]
    texts = [
        f"他问道{items[0]}我不知道",
        f"abc{items[1]}と聞いた",
        f"ถามว่า{items[2]}ครับ",
        "长江很长",
    ]
    benchmark = make_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    flagged = flag_contaminated(documents(spark, enumerate(texts)), benchmark)
    assert dict(collect_rows(flagged.select("doc_id", "item_id"))) == {
        0: 0,
        1: 1,
        2: 2,
        3: None,
    }
