from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from shelfspark.llm import queries
from shelfspark.llm.components import connected_components
from shelfspark.llm.hamming_search import (
    PartitionLayout,
    allocate_thresholds,
    choose_partition_count,
    partition_bits_by_correlation,
    find_neighbor_links,
)
from shelfspark.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)
from tests.comparison import assert_same_rows, disable_broadcast_joins, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_dataframe,
    generate_text,
    split_words,
)


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + shingle_size]), 42).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(pairs) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in pairs:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    roots = reference_connected_components(
        find_hamming_pairs({value for _, value in fingerprints}, 4)
    )
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, v in fingerprints
            if roots[v] == roots[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def test_simhash_matches_reference():
    texts = [text for _, text, *_ in EDGE_CASE_ROWS] + ["A b", "a b c d e", "x " * 9]
    texts += ["a b c " + "é" * 200_000]
    for text in [
        *texts,
        generate_text(random.Random(0), 70_000),
        "a" + " " * 300_000 + "b",
    ]:
        assert simhash((text or "").encode(), 4) % 2**64 == reference_simhash(text)


def test_thresholds_have_minimum_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda u: costs[range(3), u, i].sum()
        )


def test_correlated_bits_share_a_partition_skipped_for_hot_keys():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (50_000, 64))
    bits[:, 0:63:3] = bits[:, :1]
    partitions = partition_bits_by_correlation(bits.T @ bits, len(bits), 3)
    assert sorted(partitions[0]) == list(range(0, 63, 3))
    assert sorted(sum(partitions, [])) == list(range(64))

    values = (bits << np.arange(64)).sum(axis=1)
    layout = PartitionLayout(partitions)
    selectivities = layout.neighbourhoods(layout.histograms(values), 4)
    hot_value = values[0]
    rare_value = values[0] ^ 0b1001001001
    costs = layout.costs(
        np.array([hot_value, rare_value]), selectivities, len(values), 4
    )
    assert allocate_thresholds(costs)[0].tolist() == [-1, 1]


@pytest.mark.parametrize(
    "radius, partitions, tile_rows", [(4, None, 2048), (4, 5, 8), (3, 2, 16)]
)
def test_neighbor_links_yield_same_components_as_all_pairs(
    spark, radius, partitions, tile_rows
):
    rng = random.Random(radius)
    values = {0, -1, -(2**63)}
    for cluster_size, bit_span in [(300, 14), *[(6, 64)] * 80]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(bit_span), rng.randint(0, 5))
            )
            values.add((centre ^ flip_mask) - 2**63)
    fingerprints = make_dataframe(spark, zip(values), "fingerprint long")
    links = collect_rows(
        find_neighbor_links(fingerprints, len(values), radius, partitions, tile_rows)
    )
    pairs = [(a, b) for a, b in find_hamming_pairs(values, radius) if a < b]
    assert reference_connected_components(links) == reference_connected_components(
        pairs
    ) and len(links) < len(pairs)


def test_connected_components_merge_across_blocks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    pairs = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 501),
        (7, 7),
    ]
    links = make_dataframe(spark, [*pairs, (None, 3)], "a int, b long").repartition(6)
    expected = {
        node: root
        for node, root in reference_connected_components(pairs).items()
        if node != root
    }
    assert_same_rows(
        collect_rows(connected_components(links, links_per_block=30)), expected.items()
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_text = generate_text(random.Random(2), 600)
    rows = [
        (7, base_text),
        (5, base_text + " more"),
        (6, base_text.upper()),
        (None, base_text),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    with disable_broadcast_joins(spark):
        grouped = group_near_duplicates(docs, 4, 4).select(
            "doc_id", "fingerprint", "component_id"
        )
        actual = [
            (doc_id, value % 2**64, component)
            for doc_id, value, component in collect_rows(grouped)
        ]
    assert_same_rows(actual, reference_duplicate_groups(rows))

    docs = docs.withColumnRenamed("lang", "fingerprint")
    deduplicated = drop_near_duplicates(docs, 4, 4)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated.select("doc_id")),
        zip([5, 9001, 9004, 9005, 9005, None]),
    )
    assert_extra_columns_preserved(deduplicated)


def test_query_matches_brute_force(spark, small_data):
    rows = collect_rows(queries.read_table(spark, small_data, "documents"))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(collect_rows(queries.simhash_groups(spark, small_data)), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []), 4, 4)) == []


def test_large_inputs_use_fewer_wider_bit_partitions():
    counts = (0, 10**8, 10**10)
    assert [choose_partition_count(count, radius=4) for count in counts] == [3, 3, 2]
    assert [choose_partition_count(count, radius=0) for count in counts] == [2, 2, 2]
