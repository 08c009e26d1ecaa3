from __future__ import annotations

import hashlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.llm import queries, sql
from shelfspark.llm.fill_in_middle import (
    CodePointIndex,
    SentinelTokens,
    fill_in_middle,
    restore_text,
)
from tests.comparison import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_fuzz_texts,
)

RESULT_COLUMNS = ["output", "form", "n_chars", "prefix_chars", "middle_chars"]


def reference_fill_in_middle(
    doc_id, text, seed, fim_percent, spm_percent, sentinels
) -> tuple:
    text, key = text or "", "" if doc_id is None else doc_id
    draws = np.frombuffer(
        hashlib.sha256(f"{seed}:{key}".encode()).digest(), ">u4"
    ).tolist()
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= fim_percent
    ):
        return text, "plain", len(text), None, None
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix, suffix, middle = map(
        str.__add__, sentinels, (text[:start], text[end:], text[start:end])
    )
    if draws[3] % 100 < spm_percent:
        return suffix + prefix + middle, "spm", len(text), start, end - start
    return prefix + suffix + middle, "psm", len(text), start, end - start


@given(
    st.text(st.sampled_from("a\x00\x7f\x80é\u07ff\u0800二\uffff\U00010000\U0010ffff"))
)
def test_code_point_index_finds_all_boundaries(text):
    boundaries = np.array(
        [*accumulate((len(character.encode()) for character in text), initial=0)]
    )
    index = CodePointIndex(np.frombuffer(text.encode(), np.uint8))
    assert index.count_before(boundaries).tolist() == [*range(len(text) + 1)]
    assert index.offset_after(np.arange(len(text) + 1)).tolist() == boundaries.tolist()


@pytest.mark.parametrize(
    "settings",
    [(1, 90, 20, ("<P>", "<S>", "<M>")), (7, 100, 50, ("«pre»", "«suffix»", "«m»"))],
)
def test_examples_match_reference_and_round_trip(spark, settings):
    texts = [
        *generate_fuzz_texts(2, 2000, "<", "<P", "S>", "<M>", "«", "m»"),
        "aé二\U0001f6d2 " * 400_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = fill_in_middle(
        documents(spark, rows), *settings[:3], SentinelTokens(*settings[3])
    )
    restored = restore_text(markers=SentinelTokens(*settings[3]))
    expected = [
        (doc_id, *reference_fill_in_middle(doc_id, text, *settings), text or "")
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        collect_rows(result.select("doc_id", *RESULT_COLUMNS, restored)), expected
    )
    assert_extra_columns_preserved(result)


def test_replaces_invalid_utf8_and_handles_empty_input(spark):
    # These bytes are deliberately invalid UTF-8.
    malformed = spark.range(30).withColumn(
        "text", F.lit(b"\x80a\xe4\xba").cast("string")
    )
    result = fill_in_middle(malformed, id_column="id").select("n_chars", restore_text())
    assert set(collect_rows(result)) == {(3, "\ufffda\ufffd")}
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("##", "S", "M"), ("", "S", "M")]
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError, match="could not be restored"):
        SentinelTokens(*markers)


def test_query_matches_reference_sql_without_shuffling(spark, medium_data):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'")
    result = queries.infill_examples(spark, medium_data)
    assert_same_rows(
        collect_rows(result), connection.sql(sql.INFILL_EXAMPLES).fetchall()
    )
    plan = get_query_plan(result, "simple")
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
