from __future__ import annotations

import random
import zlib
from functools import cache
from itertools import groupby

import pytest

from shelfspark.llm import queries
from shelfspark.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_dataframe,
)


def minimax_partition_size(sizes: list[int], num_parts: int) -> int:
    """Return the smallest possible maximum part size.

    Uses dynamic programming over all contiguous partitions.
    """

    @cache
    def solve(start: int, remaining_parts: int) -> int:
        if remaining_parts == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_parts - 1)) for end in ends
        )

    return solve(0, num_parts)


def get_group_sizes(assignments: list[tuple]) -> list[list[int]]:
    """Return the group sizes for each shard, given (shard, slot, group, size) rows.

    Also asserts that shard numbers and slots are consecutive and that each group is contiguous.
    """
    shards = [
        list(rows) for _, rows in groupby(sorted(assignments), key=lambda row: row[0])
    ]
    assert [rows[0][0] for rows in shards] == list(range(len(shards)))
    assert all([row[1] for row in rows] == list(range(len(rows))) for rows in shards)
    groups = [
        [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        for rows in shards
    ]
    assert sum(map(len, groups)) == len({row[2] for row in assignments})
    return [[sum(row[3] for row in run) for run in runs] for runs in groups]


@pytest.mark.parametrize(
    "groups, largest, copies, shards, cells",
    [
        (200, 1000, 1, 7, 8192),
        (200, 10**12, 1, 5, 16),
        (150, 50, 400, 6, 16),
        (25, 1, 1, 24, 64),
        (3, 9, 1, 24, 64),
        (20, 9, 1, 1, 64),
    ],
)
def test_assign_shards_minimizes_max_shard_size(
    spark, groups, largest, copies, shards, cells
):
    rng = random.Random(groups)
    rows = [
        (doc_id, f"text {doc_id}", rng.randint(1, largest)) for doc_id in range(groups)
    ]
    rows += [(0, "text 0", largest)] * (copies - 1)
    docs = make_dataframe(spark, rows, "doc_id long, text string, size long")
    sharded_df = assign_shards(docs, shards, cells_per_pass=cells)
    sizes = get_group_sizes(
        collect_rows(sharded_df.select("shard", "slot", "text", "size"))
    )
    assert len(sizes) == min(shards, groups)
    assert max(map(sum, sizes)) == minimax_partition_size(sum(sizes, []), shards)
    assert sum(map(sum, sizes)) == sum(size for *_, size in rows)


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "length(text) AS size", "'old' AS shard"
    )
    sharded_df = assign_shards(docs, 3)
    assert_extra_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).selectExpr(
        "shard", "slot", "text", "1"
    )
    sizes = get_group_sizes(collect_rows(stored_df))
    assert len(sizes) == 3 and sum(map(sum, sizes)) == len(EDGE_CASE_ROWS)
    assert collect_rows(assign_shards(docs.limit(0), 3)) == []


def test_sample_corpus_is_balanced_across_all_shards(spark, medium_data):
    docs = collect_rows(queries.read_table(spark, medium_data, "documents"))
    sharded_df = queries.minimax_shards(spark, medium_data)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text, *_ in docs
    ]
    assert_same_rows(
        collect_rows(sharded_df.select("doc_id", "size", "text_crc32")), expected
    )
    sizes = get_group_sizes(
        collect_rows(sharded_df.select("shard", "slot", "text_crc32", "size"))
    )
    shard_sizes = [sum(shard) for shard in sizes]
    assert len(shard_sizes) == 24 and max(shard_sizes) <= sum(shard_sizes) / 24 + max(
        map(max, sizes)
    )
