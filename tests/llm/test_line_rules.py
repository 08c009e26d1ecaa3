from __future__ import annotations

import random
import re
from collections import Counter

from shelfspark.llm import queries
from shelfspark.llm.line_rules import remove_frequent_lines, text_signals
from tests.comparison import (
    assert_same_rows,
    disable_broadcast_joins,
    capture_job_plans,
    collect_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_words,
)


def reference_signals(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference(spark):
    rng = random.Random(0)
    texts = ["a " * 5, "a " * 6, "x\nx\n x\n\n\nx\r\n#|<", "a b c d e f a b c d e"]
    texts += [generate_text(rng, 60, vocabulary=4) for _ in range(20)] + [
        generate_text(rng, 50_000, 40)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = documents(spark, rows).select(
        "doc_id", text_signals("text").alias("signals")
    )
    expected = [(doc_id, *reference_signals(text)) for doc_id, text, *_ in rows]
    assert_same_rows(collect_rows(actual.select("doc_id", "signals.*")), expected)


def test_removes_frequent_lines_per_host(spark):
    rng = random.Random(1)
    bodies = [generate_text(rng, 12) for _ in range(40)]
    boilerplate = generate_text(rng, 40)
    # Each case is (input row, expected n_lines_removed, expected depleted flag).
    paginated = [f"Page {i}  of 9\n\n{bodies[i]}\npage 77\tOF 9 " for i in range(3)]
    cases = [((i, text, "en", None), 2, False) for i, text in enumerate(paginated)]
    cases += [
        ((i, f"{boilerplate}\n{bodies[i]}", "en", "short"), 1, True)
        for i in range(3, 6)
    ]
    cases += [
        ((i, f"page 1 of 9\n{bodies[i]}", "en", "few"), 0, False) for i in (6, 7, 7, 7)
    ]
    cases += [((8, "\n".join([bodies[8]] * 9), "en", "few"), 0, False)]
    large_host_rows = [
        (i, "rare\n" * (i < 13) + bodies[i], "en", "big") for i in range(10, 40)
    ]
    cases += [(row, 0, False) for row in large_host_rows]
    cases += [(row, 0, True) for row in EDGE_CASE_ROWS]
    docs = documents(spark, [row for row, *_ in cases])
    with disable_broadcast_joins(spark):
        cleaned = remove_frequent_lines(docs, max_documents=2, max_share=0.1)
        actual = collect_rows(
            cleaned.select("doc_id", "clean_text", "n_lines_removed", "depleted")
        )
    expected = [
        (
            doc_id,
            "\n" * (num_removed - 1) + bodies[doc_id] if num_removed else text,
            num_removed,
            depleted,
        )
        for (doc_id, text, *_), num_removed, depleted in cases
    ]
    assert_same_rows(actual, expected)
    assert_extra_columns_preserved(cleaned)


def test_line_removal_matches_brute_force(spark):
    def normalise(line: str) -> str:
        return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))

    rng = random.Random(3)
    transforms = [str, str.upper, lambda line: f" {line}\t "]
    line_pool = [generate_text(rng, 4) + " 7" * (i % 3) for i in range(60)] + [
        "",
        "no 1",
        "No 22",
    ]
    texts = [
        [rng.choice(transforms)(s) for s in rng.sample(line_pool, 6)]
        for _ in range(150)
    ]
    counts = Counter(
        (i % 3, n) for i, text in enumerate(texts) for n in {*map(normalise, text)}
    )
    expected = []
    for i, lines in enumerate(texts):
        clean_lines = [
            s for s in lines if not normalise(s) or counts[i % 3, normalise(s)] <= 5
        ]
        words_after, words_before = (
            len(split_words(" ".join(doc_lines))) for doc_lines in (clean_lines, lines)
        )
        expected.append(
            (
                i,
                "\n".join(clean_lines),
                6 - len(clean_lines),
                words_after,
                words_after < max(10, 0.3 * words_before),
            )
        )
    rows = [(i, "\n".join(lines), "en", str(i % 3)) for i, lines in enumerate(texts)]
    columns = ["doc_id", "clean_text", "n_lines_removed", "n_words_left", "depleted"]
    assert_same_rows(
        collect_rows(remove_frequent_lines(documents(spark, rows))[columns]), expected
    )
    assert 20 < sum(row[-1] for row in expected) < 130


def test_removes_lines_above_frequency_cap_regardless_of_host_size(spark):
    rng = random.Random(2)
    footer = generate_text(rng, 12)
    quotation = generate_text(rng, 12)
    # Both lines are below the relative threshold of 120 documents (0.2% of this host).
    texts = (
        [footer] * 101
        + [quotation] * 100
        + [generate_text(rng, 12) for _ in range(59_799)]
    )
    docs = documents(spark, [(i, text, "en", "hot") for i, text in enumerate(texts)])
    changed = remove_frequent_lines(docs).filter("n_lines_removed > 0 OR depleted")
    actual = collect_rows(
        changed.select("doc_id", "clean_text", "n_lines_removed", "depleted")
    )
    assert_same_rows(actual, [(i, "", 1, True) for i in range(101)])


def test_query_keeps_most_documents_that_pass_base_rules(spark, medium_data):
    rows = collect_rows(queries.read_table(spark, medium_data, "documents"))
    signals = [(doc_id, *reference_signals(text)) for doc_id, text, *_ in rows]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in signals]
    result = queries.quality_rules(spark, medium_data)
    actual = collect_rows(result)
    assert_same_rows([row[:7] for row in actual], expected)
    flag_counts = Counter(row[6:8] for row in actual)
    assert (
        not flag_counts[True, True]
        and flag_counts[False, True] > 20 * flag_counts[False, False]
    )


def test_signals_are_computed_once_without_python_udfs(spark, small_data):
    plans = capture_job_plans(lambda: queries.quality_rules(spark, small_data))
    assert plans.count("[#*$%&|<>]") == 1 and "Python" not in plans


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_frequent_lines(documents(spark, []))) == []
